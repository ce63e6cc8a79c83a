"""Language identification with a byte-level bidirectional gated recurrent unit (GRU) network.

The model is trained on a bounded sample. It then labels every byte of every text in 64-byte
windows, and mean-pools the byte probabilities per document. Inference requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyshop.llm.kernels.gru import ByteTagger
from tallyshop.llm.kernels.words import encode_utf8
from tallyshop.llm.lots import prefilter_sample_candidates
from tallyshop.llm.tasks import filter_by_derived_columns, with_text_columns
from tallyshop.primitives.frames import top_k_per_group

UNDETERMINED = "und"
_LETTER = regex.compile(r"\p{L}")


@dataclass(frozen=True)
class TrainingConfig:
    """Model hyperparameters and training sample limits.

    Documents are sampled by hash, up to ``rows_per_language`` per language and ``max_rows`` in
    total. Each contributes an excerpt of up to ``excerpt_chars`` from anywhere in its text.
    """

    hidden: int = 16
    steps: int = 300
    rows_per_language: int = 1000
    max_rows: int = 20_000
    excerpt_chars: int = 1024
    seed: int = 0


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained byte tagger and the language label for each of its classes."""

    languages: tuple[str, ...]
    tagger: ByteTagger

    def _can_judge(self, texts: pa.Array) -> np.ndarray:
        has_letter = [bool(text and _LETTER.search(text)) for text in texts.to_pylist()]
        return np.array(has_letter, bool) & bool(self.languages)

    def predict(self, texts: pa.Array) -> dict:
        """Return the most likely language of each text and its mean-pooled probability."""
        probs = self.tagger.pooled(encode_utf8(texts))
        is_valid = self._can_judge(texts)
        names = pa.array([*self.languages, UNDETERMINED])
        return {
            "lang_pred": names.take(
                np.where(is_valid, probs.argmax(1), len(self.languages))
            ),
            "lang_score": probs.max(1) * is_valid,
        }

    def spans(self, texts: pa.Array) -> dict:
        """Split texts into single-language spans, labelling each code point by its first byte."""
        encoded = encode_utf8(texts)
        labels = self.tagger.labels(encoded).where(encoded.values & 0xC0 != 0x80)

        def to_spans(row: np.ndarray) -> list[tuple[str, int, int]]:
            boundaries = [0, *(np.flatnonzero(np.diff(row)) + 1).tolist(), len(row)]
            return [
                (self.languages[row[start]], start, end)
                for start, end in pairwise(boundaries)
            ]

        rows = zip(labels, self._can_judge(texts))
        return {
            "lang_spans": [to_spans(row) if is_valid else [] for row, is_valid in rows]
        }


def _sample_training_docs(docs: DataFrame, config: TrainingConfig) -> pa.Table:
    labelled = docs.selectExpr("doc_id", "text", "string(lang) AS lang").dropna(
        subset="lang"
    )
    sample_size = config.rows_per_language
    max_chars = config.excerpt_chars
    candidates = prefilter_sample_candidates(
        labelled, ["doc_id", "text"], sample_size, config.seed, by=["lang"]
    )
    start = (
        F.pmod(F.hash("lot"), F.greatest(F.length("text") - max_chars + 1, F.lit(1)))
        + 1
    )
    excerpt = F.substring("text", start, max_chars).alias("excerpt")
    excerpts = candidates.where(F.col("text").rlike(_LETTER.pattern)).select(
        "lang", "lot", excerpt
    )
    sample = top_k_per_group(excerpts, ["lang"], sample_size, "lot", "excerpt")
    return sample.orderBy("place", "lang").limit(config.max_rows).toArrow()


def train_identifier(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageIdentifier:
    """Train on the ``(doc_id, text, lang)`` rows that are labelled and contain a letter.

    ``doc_id`` is used only for sampling. If no rows qualify, the identifier has no languages.
    """
    sample = _sample_training_docs(docs, config)
    rng = np.random.default_rng(config.seed)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    tagger = ByteTagger.random(config.hidden, max(len(languages), 1), rng)
    if len(languages) > 1:
        tagger.fit(
            encode_utf8(sample["excerpt"].combine_chunks()), labels, config.steps, rng
        )
    return LanguageIdentifier(tuple(languages), tagger)


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Add ``lang_pred`` and its probability ``lang_score``, predicted from ``text`` alone.

    Texts that are null or contain no letters get ``und`` and 0, as do all texts if the identifier
    has no languages. Ties go to the first language in code point order. Rows are classified
    independently, so duplicates are preserved. Existing output columns are overwritten.
    """
    return with_text_columns(
        docs, identifier.predict, "lang_pred string, lang_score double"
    )


def detect_language_spans(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Add ``lang_spans``: single-language spans with zero-based code point offsets.

    The spans cover the text without gaps. Texts that ``identify_languages`` labels ``und`` have no
    spans.
    """
    schema = "lang_spans array<struct<lang: string, start: long, end: long>>"
    return with_text_columns(docs, identifier.spans, schema)


def filter_by_language(
    docs: DataFrame,
    identifier: LanguageIdentifier,
    languages: Sequence[str] | None = None,
    min_score: float = 0.4,
) -> DataFrame:
    """Keep rows predicted to be in one of ``languages`` (by default, any known language).

    The default ``min_score`` keeps texts split evenly between two languages. If the identifier has
    no languages, it cannot classify anything, so ``docs`` is returned unfiltered.
    """
    if not identifier.languages:
        return docs
    is_allowed = F.col("lang_pred").isin(
        *(identifier.languages if languages is None else languages)
    )
    condition = is_allowed & (F.col("lang_score") >= min_score)
    return filter_by_derived_columns(
        docs, lambda df: identify_languages(df, identifier), condition
    )
