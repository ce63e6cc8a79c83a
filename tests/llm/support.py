"""Small test corpora and pure Python reference implementations of shared operator logic.

All texts, languages and offensive terms here are synthetic test data.
"""

import random
import re
from itertools import combinations

import pyarrow as pa

SYLLABLES = {
    "aa": "ka lo mi nu ra te".split(),
    "bb": "sch ü ber gen tz ich".split(),
    "cc": "да ро ве ни ст ка".split(),
}
DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "ONE",
    "One two\tthree\nfour",
    "É\N{NO-BREAK SPACE}é\0 😀 \x1c \N{LOWER ONE EIGHTH BLOCK} \uffff",
    "12345 !?",
    "x" * 70_000,
    "again " * 30_000,
]


def generate_text(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    """Generate ``num_words`` random words in one of the synthetic languages."""
    syllables = (
        rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, syllables))


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words in ``text`` with new ones."""
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"new{rng.getrandbits(40)}"
    return " ".join(words)


def documents(spark, texts, **columns):
    """Build a documents DataFrame with IDs starting at 0. Other columns default to null."""
    texts = list(texts)
    null_columns = dict.fromkeys(DOCUMENT_SCHEMA.names, [None] * len(texts))
    data = null_columns | {"doc_id": range(len(texts)), "text": texts} | columns
    return spark.createDataFrame(pa.table(data, DOCUMENT_SCHEMA)).coalesce(2)


def split_words(text: str | None) -> list[bytes]:
    """Tokenize on ASCII whitespace, lowercasing only ASCII letters."""
    return (text or "").encode().lower().split()


def split_alphanumeric_words(text: str | None) -> list[str]:
    """Tokenize into lowercase alphanumeric words, dropping punctuation."""
    return re.findall(r"[^\W_]+", (text or "").lower())


def brute_force_components(sets: list[set], threshold_pct: int = 75) -> list[int]:
    """Label each set with the lowest index in its connected component.

    Two non-empty sets are linked if their Jaccard similarity is at least ``threshold_pct`` percent.
    """
    labels = list(range(len(sets)))
    for i, j in combinations(range(len(sets)), 2):
        if labels[i] != labels[j] and sets[i]:
            overlap = len(sets[i] & sets[j])
            if 100 * overlap >= threshold_pct * (len(sets[i]) + len(sets[j]) - overlap):
                low, high = sorted((labels[i], labels[j]))
                labels = [low if label == high else label for label in labels]
    return labels
