"""Test that spaced seeds find the same overlaps as a brute-force search of all alignments."""

import random

import pytest

from loanlens.llm import decontamination
from loanlens.llm.decontamination import (
    SpacedSeeds,
    build_contamination_report,
    drop_contaminated,
    find_overlaps,
)
from loanlens.llm.queries import benchmark_contamination
from loanlens.operators import joins
from loanlens.operators.frames import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    words,
)
from tests.support import assert_rows_equal


def _create_benchmark_df(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "item_id long, text string")
    )


def _brute_force(text: list[str], item: list[str]) -> list[tuple]:
    window_size, min_matches = (
        (13, 11) if len(item) >= 13 else (len(item), max(len(item), 8))
    )
    overlaps = []
    for offset in range(-len(item), len(text)):
        matched_positions = set()
        for start in range(
            max(offset, 0), min(offset + len(item), len(text)) - window_size + 1
        ):
            matches = [
                i
                for i in range(start, start + window_size)
                if text[i] == item[i - offset]
            ]
            if len(matches) >= min_matches:
                matched_positions.update(matches)
        if matched_positions:
            overlaps.append(
                (
                    len(item),
                    min(matched_positions),
                    max(matched_positions),
                    len(matched_positions),
                )
            )
    return overlaps


@pytest.mark.parametrize("is_large", [False, True])
def test_overlaps_match_brute_force(spark, monkeypatch, is_large):
    if is_large:
        monkeypatch.setattr(joins, "MAX_LOOKUP_ROWS", 0)
        monkeypatch.setattr(decontamination, "_MAX_FILTER_BITS", 64)
    rng = random.Random(1)
    items = [words(rng, size) for size in (7, 8, 12, 13, 14, 30, 150)] + [["ha"] * 15]
    texts = [["ha"] * 140]
    # Generate documents that contain an item or its suffix, with deliberate word substitutions.
    for item in items * 8:
        substitution_rate, excerpt = (
            rng.choice([0, 0.1, 0.25]),
            item[rng.choice([0, 0, 3]) :],
        )
        perturbed = [
            "other" if rng.random() < substitution_rate else word for word in excerpt
        ]
        texts.append(
            words(rng, rng.choice([0, 55])) + perturbed + words(rng, rng.choice([0, 9]))
        )
    expected = [
        (doc_id, item_id, *overlap)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        for overlap in _brute_force(text, item)
    ]
    docs, benchmark = (enumerate(map(" ".join, corpus)) for corpus in (texts, items))
    assert_rows_equal(
        find_overlaps(documents(spark, docs), _create_benchmark_df(spark, benchmark)),
        expected,
    )


def test_drops_obfuscated_matches_and_keeps_edge_case_rows(spark):
    rng = random.Random(2)
    item = words(rng, 20)
    obfuscated = "“" + ",\n".join([*item[:6], "swapped", *item[7:]]).upper() + "”"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(50, f"{EDGE_CASE_TEXTS[-1]} {obfuscated}")] * 2,
        (None, obfuscated),
    ]
    items = [
        (2, " ".join(item)),
        (1, " ".join(item)),
        (None, "short"),
        (3, None),
        (4, ""),
    ]
    docs = documents(spark, rows)
    benchmark = _create_benchmark_df(spark, items)
    assert_rows_equal(
        build_contamination_report(docs, benchmark),
        [(doc_id, False, 0, 0, 0.0) for doc_id in range(len(EDGE_CASE_TEXTS))]
        + [(doc_id, True, 1, 19, 0.95) for doc_id in (50, 50, None)],
    )
    clean_docs = drop_contaminated(docs, benchmark)
    assert clean_docs.columns == docs.columns
    assert_rows_equal(clean_docs.select("doc_id", "text"), enumerate(EDGE_CASE_TEXTS))


def test_no_overlap_when_either_input_is_empty(spark):
    rows = [(1, "word " * 20)]
    assert (
        drop_contaminated(
            documents(spark, rows), _create_benchmark_df(spark, [])
        ).count()
        == 1
    )
    assert build_contamination_report(
        documents(spark, []), _create_benchmark_df(spark, rows)
    ).isEmpty()


@pytest.mark.parametrize(
    "settings", [{"substitutions": 3}, {"masks": ("1111111",)}, {"min_words": 6}]
)
def test_rejects_seed_settings_that_could_miss_overlaps(settings):
    with pytest.raises(ValueError):
        SpacedSeeds(**settings)


def test_flags_documents_containing_benchmark_passages(spark, medium_snapshot):
    docs, items = (
        spark.read.parquet(f"{medium_snapshot}/{name}.parquet").collect()
        for name in ("documents", "benchmark")
    )
    passages = [" ".join(item.text.lower().split()) for item in items]
    exact_match_ids = {
        row.doc_id
        for row in docs
        if any(map(" ".join(row.text.lower().split()).count, passages))
    }
    flagged = (
        benchmark_contamination(spark, medium_snapshot).filter("contaminated").collect()
    )
    assert exact_match_ids and exact_match_ids <= {row.doc_id for row in flagged}
    assert all(row.item_share > 0.8 for row in flagged)
