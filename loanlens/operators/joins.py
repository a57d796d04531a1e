"""Joins that handle data skew, where one key accounts for a large share of the rows.

Adaptive query execution (AQE) cannot split a skewed join whose other side is aggregated on the
join key, which is the common case here, so these operators salt hot keys explicitly. When only
totals are needed, pre-aggregating both sides is even cheaper.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from loanlens.functions.names import column
from loanlens.operators.sketches import find_heavy_hitters

# A key is hot if it has more rows than an average task, and at least this many.
HOT_KEY_MIN_ROWS = 1000

# Bounds on a task's assumed share of a table. The lower bound is the sketch's finest resolution.
_LARGEST_TASK_SHARE = 1e-3
_SMALLEST_TASK_SHARE = 1e-5

# Maximum number of salt buckets per hot key; AQE can split those further.
MAX_SALTS = 1024

# Broadcast row limit for tables with a few fixed-width columns, about 100 MB in memory.
MAX_LOOKUP_ROWS = 1_000_000

_SALT_COLUMN = "_salt"


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def build_hot_key_predicate(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate that matches rows with hot keys, or None if no key is hot.

    Detection takes one pass over the key columns and does not shuffle the rows.
    """
    # The cast lets the predicate be applied to another table with narrower or wider key types.
    key_hash = xxhash64(
        *(column(key).try_cast(df.schema[key].dataType) for key in keys)
    )
    task_share = min(
        max(1 / _get_shuffle_partitions(df), _SMALLEST_TASK_SHARE), _LARGEST_TASK_SHARE
    )
    heavy_hitters = find_heavy_hitters(df, key_hash, task_share, task_share / 2)
    hot_key_hashes = [
        row.item
        for row in heavy_hitters.filter(col("count") >= HOT_KEY_MIN_ROWS).collect()
    ]
    return key_hash.isin(hot_key_hashes) if hot_key_hashes else None


def _get_salt_count(df: DataFrame) -> int:
    return min(_get_shuffle_partitions(df), MAX_SALTS)


def _salt(df: DataFrame, *extra_columns: Column) -> Column:
    # Unlike a random salt, a hash is deterministic across task retries.
    hashable_columns = [
        column(name) for name, dtype in df.dtypes if "map<" not in dtype
    ]
    return pmod(F.hash(*hashable_columns, *extra_columns), lit(_get_salt_count(df)))


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join in which null keys match each other."""
    right_aliases = {key: f"_partner_{position}" for position, key in enumerate(keys)}
    condition = [column(key).eqNullSafe(col(right_aliases[key])) for key in keys]
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a ``null_safe_join``, salting any hot keys on the left side.

    A hot key's left rows are spread across partitions and its right rows are replicated to each;
    other keys join as usual. Spark still broadcasts the right side if it turns out to be small.
    """
    is_hot = build_hot_key_predicate(left, keys)
    if is_hot is None:
        return null_safe_join(left, right, keys, how)
    # Include the input partition ID so that duplicate rows are spread out too.
    salt = _salt(left, spark_partition_id())
    salted_left = left.withColumn(_SALT_COLUMN, when(is_hot, salt).otherwise(0))
    max_salt = when(is_hot, _get_salt_count(left) - 1).otherwise(0)
    replicated_right = right.withColumn(
        _SALT_COLUMN, explode(sequence(lit(0), max_salt))
    )
    return null_safe_join(
        salted_left, replicated_right, [*keys, _SALT_COLUMN], how
    ).drop(_SALT_COLUMN)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``MAX_LOOKUP_ROWS`` rows.

    Triggers a count. The input should be materialized and have only a few fixed-width columns.
    """
    return broadcast(df) if df.count() <= MAX_LOOKUP_ROWS else df


def lookup_join(
    left: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join to a materialized lookup table of a few fixed-width columns, e.g. IDs and timestamps.

    If its row count is small enough, the lookup table is broadcast, so the left side is scanned
    once and not shuffled. Otherwise this falls back to ``salted_join``.
    """
    if lookup_df.count() <= MAX_LOOKUP_ROWS:
        return null_safe_join(left, broadcast(lookup_df), keys, how)
    return salted_join(left, lookup_df, keys, how)


def two_sided_salted_left_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform a left ``salted_join`` that also handles hot keys on the right side.

    Left rows with those keys always match, so they are inner-joined separately with the sides
    swapped.
    """
    is_hot = build_hot_key_predicate(right, keys)
    if is_hot is None:
        return salted_join(left, right, keys, "left")
    hot_right = right.filter(is_hot)
    # The sketch reports at most two keys per task, so the distinct hot keys are safe to broadcast.
    remaining_left = null_safe_join(
        left, broadcast(hot_right.select(*keys).distinct()), keys, "left_anti"
    )
    hot_matches = salted_join(hot_right, left.filter(is_hot), keys, "inner")
    return salted_join(remaining_left, right.filter(~is_hot), keys, "left").unionByName(
        hot_matches
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window but without shuffling a group to one task.

    The salt is a hash of the row, so the rows of a hot group should differ. Aggregates are
    replicated only to the salts that occur, so no extra pass is needed to detect hot groups.
    """
    salted_df = df.withColumn(_SALT_COLUMN, _salt(df))
    aggregated_df = salted_df.groupBy(*map(column, keys)).agg(
        collect_set(_SALT_COLUMN).alias(_SALT_COLUMN), *aggregates
    )
    replicated_df = aggregated_df.withColumn(_SALT_COLUMN, explode(_SALT_COLUMN))
    return null_safe_join(
        salted_df, replicated_df, [*keys, _SALT_COLUMN], "inner"
    ).drop(_SALT_COLUMN)
