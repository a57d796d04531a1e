"""Tests that shards match recursive splitting, respect the size limit and handle data growth."""

import random

import pytest

from loanlens.llm.sharding import (
    HASH_BITS,
    assign_shards,
    compute_routing_hash,
    write_shards,
)
from tests.llm.support import documents
from tests.support import assert_rows_equal

_LIMIT = 1000


def _split_by_prefix(rows: list[tuple], prefix: str = "") -> list[tuple]:
    size_bytes = sum(len((text or "").encode()) for _, text, _ in rows)
    if size_bytes <= _LIMIT or len({bits for _, _, bits in rows}) == 1:
        shard = f"h{prefix}", len(prefix), len(rows), size_bytes, size_bytes > _LIMIT
        return [(*row[:2], *shard) for row in rows]
    buckets = {bit: [row for row in rows if row[2][len(prefix)] == bit] for bit in "01"}
    return [
        row
        for bit, bucket in buckets.items()
        for row in _split_by_prefix(bucket, prefix + bit)
    ]


def test_shard_assignment_matches_recursive_splitting(spark):
    rng = random.Random(1)
    rows = [(doc_id, "é" * rng.choice([1, 20, 450])) for doc_id in range(90)]
    rows += [
        (None, "no id"),
        (900, None),
        (901, ""),
        (902, "long" * 9000),
        *[(903, "x" * 600)] * 3,
    ]
    rows += [(904, f"one id, text {i}" * 9) for i in range(30)]
    docs_df = documents(spark, rows)
    hashed_rows = docs_df.select(
        "doc_id", "text", compute_routing_hash("doc_id", "text")
    ).collect()
    expected = _split_by_prefix(
        [
            (doc_id, text, f"{value:0{HASH_BITS}b}")
            for doc_id, text, value in hashed_rows
        ]
    )

    sharded_df = assign_shards(docs_df, _LIMIT)
    shard_columns = [
        "shard",
        "local_depth",
        "shard_documents",
        "shard_bytes",
        "oversized",
    ]
    assert_rows_equal(sharded_df.select("doc_id", "text", *shard_columns), expected)
    assert {row[0] for row in expected if row[-1]} == {902, 903}
    assert sharded_df.select("prefix", "hash").distinct().collect() == [
        ("extra", "extra")
    ]


def test_growth_splits_only_overflowing_shards_and_writes_one_file_per_shard(
    spark, tmp_path
):
    rows = [(doc_id, "x" * 100) for doc_id in range(70)]
    initial_df = assign_shards(documents(spark, rows[:55]), _LIMIT)
    written_df = write_shards(documents(spark, rows), str(tmp_path / "shards"), _LIMIT)
    before, after = (
        dict(df.select("doc_id", "shard").collect()) for df in (initial_df, written_df)
    )
    for doc_id, shard in before.items():
        exceeds_limit = (
            sum(name.startswith(shard) for name in after.values()) * 100 > _LIMIT
        )
        assert (
            after[doc_id].startswith(shard)
            and (after[doc_id] != shard) == exceeds_limit
        )
    partition_dirs = [path.parent.name for path in tmp_path.glob("shards/*/*.parquet")]
    assert sorted(partition_dirs) == sorted(
        f"shard={name}" for name in set(after.values())
    )
    assert_rows_equal(written_df.select("doc_id", "text"), rows)


def test_empty_input_has_no_shards_and_limit_must_be_positive(spark, tmp_path):
    assert write_shards(documents(spark, []), str(tmp_path / "shards")).isEmpty()
    with pytest.raises(ValueError):
        assign_shards(documents(spark, []), 0)
