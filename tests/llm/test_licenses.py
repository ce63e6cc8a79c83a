"""Test winnowing, banded alignment and license notice detection."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyshop.llm.kernels.alignment import align, winnow
from tallyshop.llm.license_templates import TEMPLATES, Template
from tallyshop.llm.licenses import scan_licenses
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import collect_dicts


def full_alignment_score(pattern, text):
    scores = np.zeros((len(pattern) + 1, len(text) + 1), int)
    for i, j in np.ndindex(len(pattern), len(text)):
        diagonal = scores[i, j] + (2 if pattern[i] == text[j] else -1)
        scores[i + 1, j + 1] = max(
            0, diagonal, scores[i, j + 1] - 1, scores[i + 1, j] - 1
        )
    return scores.max()


def run_license_scan(spark, texts, *options):
    return collect_dicts(scan_licenses(documents(spark, texts), *options))


def test_full_width_band_finds_optimal_local_alignment():
    rng = random.Random(1)
    for _ in range(100):
        pattern, text = rng.choices("abc", k=12), rng.choices(
            "abc", k=rng.randrange(20)
        )
        score, matched_positions = align(pattern, text, range(-12, 20))
        assert score == full_alignment_score(pattern, text)
        assert all(pattern[i] == text[j] for i, j in matched_positions.items())
    assert align("abc", "xxxxabc", range(-1, 2)) == (0, {})


def test_winnowing_selects_fingerprint_in_every_window():
    positions = winnow(np.random.default_rng(0).integers(1 << 60, size=500), 4)
    assert np.diff([-1, *positions, 500]).max() <= 4 and len(positions) < 250


def test_detects_every_template_with_correct_license_and_span(spark):
    rows = run_license_scan(
        spark, [f"É😀 «{template.text.upper()}» kalo" for template in TEMPLATES]
    )
    for template, row in zip(TEMPLATES, rows, strict=True):
        [match] = row["license_matches"]
        assert (match["license"], match["coverage"]) == (template.license, 1.0)
        assert row["text"][
            match["start"] : match["end"]
        ] == template.text.upper().strip(". \n")


def test_detects_edited_license_with_partial_coverage(spark):
    words = [f"term{i}" for i in range(100)]
    edited_words = [
        *words[:20],
        "added",
        "twice",
        *words[20:50],
        "other",
        *words[51:70],
        *words[79:],
    ]
    texts = ["\n# ".join(edited_words), " ".join(words[:60])]
    edited_row, truncated_row = run_license_scan(
        spark, texts, [Template("Own", " ".join(words))]
    )
    expected_match = {
        "license": "Own",
        "coverage": 0.9,
        "start": 0,
        "end": len(texts[0]),
    }
    assert (edited_row["license_matches"], truncated_row["licenses"]) == (
        [expected_match],
        [],
    )


def test_unknown_license_name_or_version_does_not_match(spark):
    # These licenses are fictional.
    texts = [
        "Released under the Acme License.",
        "Licensed under CC BY-XY 4.0.",
        "It is licensed under the GNU General Public License, version 9.",
    ]
    assert [row["licenses"] for row in run_license_scan(spark, texts)] == [[], [], []]


def test_reports_all_notices_in_order_for_long_text(spark):
    filler = generate_text(random.Random(2), 200_000)
    notices = "All rights reserved. " * 3000
    [row] = run_license_scan(
        spark, [f"{notices}{filler} Released under the MIT License"]
    )
    assert row["licenses"] == ["LicenseRef-All-Rights-Reserved", "MIT"]
    assert [match["start"] for match in row["license_matches"][:-1]] == list(
        range(0, 63_000, 21)
    )
    assert row["license_matches"][-1]["end"] == len(row["text"])


def test_edge_case_and_duplicate_rows_have_no_matches(spark):
    docs = documents(spark, EDGE_CASE_TEXTS * 2).withColumn("licenses", F.lit(1))
    assert [row["licenses"] for row in collect_dicts(scan_licenses(docs))] == [
        []
    ] * 2 * len(EDGE_CASE_TEXTS)


@pytest.mark.parametrize(
    "template", [Template("A", "too short"), Template("B", "a b c", "d")]
)
def test_rejects_invalid_template(spark, template):
    with pytest.raises(ValueError):
        run_license_scan(spark, [], [template])
