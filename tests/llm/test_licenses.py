"""Tests that the filtered join matches exactly the same blocks as a brute-force comparison."""

import random
import re

import pytest

from loanlens.crosscheck import build_duckdb_sql
from loanlens.llm.licenses import LicenseScanner
from loanlens.llm.queries import document_licenses
from tests.llm.support import EDGE_CASE_TEXTS, documents
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    connect_duckdb,
    get_physical_plan,
)


def _brute_force(rows, scanner: LicenseScanner) -> list[tuple]:
    expected = []
    for doc_id, text in rows:
        tokens = re.findall(r"\w+", text or "")
        for start in range(0, max(len(tokens) - scanner.stride, 1), scanner.stride):
            block_tokens = set(tokens[start : start + 2 * scanner.stride])
            for template, label in scanner.templates.items():
                template_tokens = set(template.split())
                overlap = len(template_tokens & block_tokens)
                if 100 * overlap >= scanner.min_percent * len(template_tokens):
                    expected.append(
                        (doc_id, start, template, label, overlap / len(template_tokens))
                    )
    return expected


@pytest.mark.parametrize("min_percent", [50, 80, 100])
def test_filtered_join_matches_brute_force(spark, min_percent):
    rng = random.Random(min_percent)

    def generate_text(num_words: int) -> str:
        return " ".join(f"w{int(rng.expovariate(0.15))}" for _ in range(num_words))

    templates = {generate_text(rng.randint(2, 9)): f"label-{i}" for i in range(15)}
    scanner = LicenseScanner(templates, {}, min_percent, stride=8)
    rows = [(i % 50 or None, generate_text(rng.randrange(70))) for i in range(60)]
    expected = _brute_force(rows, scanner)
    assert len(expected) > 20
    assert_rows_equal(scanner.matches(documents(spark, rows)), expected)


def test_detects_license_notices_at_any_position(spark):
    # Synthetic documents containing real license notices.
    filler = "lorem " * 30_000
    rows = [
        (1, "CC BY-NC, see cc_by.nc; or under the\nMIT License"),
        (2, f"{filler}under the GNU General\nPublic License (version 3) {filler}"),
        (3, "Version 3 of the GNU Lesser General Public License applies."),
        (4, f"all {filler} rights {filler} reserved, cc by ncé"),
        (None, "All rights reserved."),
        (None, "All rights reserved."),
    ]
    scanned_df = LicenseScanner().scan(documents(spark, rows))
    assert_rows_equal(
        scanned_df,
        [
            (1, 12, 3, 0, 8, "cc-by-nc,mit", "cc-by-nc,mit", 1.0),
            (2, 60_008, 0, None, None, "", "gpl-3", 1.0),
            (3, 10, 0, None, None, "", "lgpl-3", 1.0),
            (4, 60_006, 0, None, None, "", "", 0.0),
            *[(None, 3, 0, None, None, "", "all-rights-reserved", 1.0)] * 2,
        ],
    )
    assert "Python" not in get_physical_plan(scanned_df)


def test_edge_case_texts_and_empty_input_have_no_matches(spark):
    scanned_df = LicenseScanner().scan(documents(spark, enumerate(EDGE_CASE_TEXTS)))
    token_counts = enumerate([0, 0, 0, 0, 3, 1, 4, 50_000])
    assert_rows_equal(
        scanned_df, [(*row, 0, None, None, "", "", 0.0) for row in token_counts]
    )
    assert LicenseScanner().scan(documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "settings", [{"stride": 5}, {"min_percent": 0}, {"phrases": {"--": "x"}}]
)
def test_rejects_settings_that_would_miss_notices(settings):
    with pytest.raises(ValueError):
        LicenseScanner(**settings)


def test_snapshot_license_phrases_match_duckdb(spark, medium_snapshot):
    phrases_df = document_licenses(spark, medium_snapshot).drop("labels", "score")
    assert_matches_sql(
        phrases_df, connect_duckdb(medium_snapshot), build_duckdb_sql("license_phrases")
    )
