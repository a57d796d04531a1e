"""Tests that near-duplicate groups match a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from loanlens.crosscheck import build_duckdb_sql
from loanlens.llm import near_duplicates
from loanlens.llm.near_duplicates import drop_near_duplicates, duplicate_groups
from loanlens.llm.queries import near_duplicate_groups
from loanlens.llm.shingles import CirculantMinHash
from tests.llm.support import EDGE_CASE_TEXTS, documents, words
from tests.support import assert_matches_sql, assert_rows_equal, connect_duckdb


def _get_shingles(text: str | None) -> set[tuple]:
    tokens = (text or "").encode().lower().split()
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1)) if tokens}


def _brute_force(rows: list[tuple]) -> list[tuple]:
    shingle_sets = [(doc_id, _get_shingles(text)) for doc_id, text in rows]
    groups = {doc_id: {doc_id} for doc_id, _ in rows}
    for (left_id, left), (right_id, right) in combinations(shingle_sets, 2):
        if (
            None not in (left_id, right_id)
            and left
            and 4 * len(left & right) >= 3 * len(left | right)
        ):
            merged = groups[left_id] | groups[right_id]
            groups |= dict.fromkeys(merged, merged)
    return [
        (key, len(shingles), min(groups[key]), key == min(groups[key]))
        for key, shingles in shingle_sets
    ]


def _replace_random_words(
    rng: random.Random, tokens: list[str], num_edits: int
) -> list[str]:
    positions = set(rng.sample(range(len(tokens)), num_edits))
    return [
        words(rng, 1)[0] if i in positions else word for i, word in enumerate(tokens)
    ]


def _assign_random_ids(rng: random.Random, texts: list[list[str]]) -> list[tuple]:
    return list(zip(rng.sample(range(len(texts)), len(texts)), map(" ".join, texts)))


def test_signatures_estimate_jaccard_similarity():
    minhash = CirculantMinHash()
    rng = random.Random(1)
    estimates = []
    for _ in range(30):
        tokens = words(rng, 604)
        hashes = [
            minhash.shingle_hashes(" ".join(part))
            for part in (tokens[:504], tokens[100:])
        ]
        estimates.append(
            np.mean(minhash.signature(hashes[0]) == minhash.signature(hashes[1]))
        )
    assert (
        np.mean(estimates) == pytest.approx(400 / 600, abs=0.02)
        and np.std(estimates) < 0.05
    )


def test_duplicate_groups_match_brute_force(spark):
    rng = random.Random(2)
    base, passage, chain, boundary = (words(rng, count) for count in (120, 64, 400, 44))
    texts = [_replace_random_words(rng, base, rng.randint(1, 5)) for _ in range(80)]
    texts += [passage + words(rng, rng.randint(8, 30)) for _ in range(60)]
    texts += [chain[start : start + 100] for start in range(0, 300, 10)]
    # Jaccard similarity to the full text is exactly 0.75 for the prefix, just below for the suffix.
    texts += [boundary[:34], boundary, boundary[11:]]
    rows = _assign_random_ids(rng, texts) + list(enumerate(EDGE_CASE_TEXTS * 2, 1000))
    rows += [
        (2000, "One  TWO\x0bthree"),
        (2001, "one two three"),
        (2002, "one two\xa0three"),
    ]
    rows += [(2003, "É"), (2004, "é"), (None, "one two three"), rows[0], (2001, "a")]
    assert_rows_equal(duplicate_groups(documents(spark, rows)), _brute_force(rows))


def test_large_groups_and_shared_passages_avoid_candidate_pair_explosion(
    spark, monkeypatch
):
    original_verify = near_duplicates._verified
    pair_counts = []

    def count_and_verify(pairs_df, *args):
        pair_counts.append(pairs_df.distinct().count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_verified", count_and_verify)
    rng = random.Random(3)
    base = words(rng, 200)
    passage = words(rng, 60)
    duplicate = words(rng, 30)
    texts = [_replace_random_words(rng, base, 1) for _ in range(500)] + [
        _replace_random_words(rng, base, 12)
    ]
    texts += [passage + words(rng, 15) for _ in range(500)] + [duplicate] * 500
    groups_df = duplicate_groups(documents(spark, _assign_random_ids(rng, texts)))
    assert groups_df.filter("kept").count() == 1 + 1 + 500 + 1
    assert sum(pair_counts) < 10 * len(texts)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (2, "a b"),
        (1, "A B"),
        (1, "A B"),
        (1, "z"),
        (3, None),
        (4, None),
        (None, "a b"),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        [(1, "A B"), (3, None), (4, None), (None, "a b")],
    )


def test_deduplication_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_snapshot_duplicate_groups_match_duckdb(spark, small_snapshot):
    groups_df = near_duplicate_groups(spark, small_snapshot)
    assert_matches_sql(
        groups_df,
        connect_duckdb(small_snapshot),
        build_duckdb_sql("near_duplicate_groups"),
    )
