"""Discover all minimal unique column combinations (candidate keys) of a table.

A column set is unique if and only if every pair of rows differs in at least one of its columns.
Instead of testing all subsets, the search tests only the minimal hitting sets of the known
difference sets, and derives new ones from rows that violate uniqueness (Birnick et al., "Hitting
Set Enumeration with Partial Information for Unique Column Combination Discovery", 2020).
"""

from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, struct

from loanlens.sources.scratch import temporary_tables

ColumnSet = frozenset[int]


def _minimal_sets(sets: Collection[ColumnSet]) -> set[ColumnSet]:
    return {
        candidate for candidate in sets if not any(other < candidate for other in sets)
    }


def _extend_candidates(
    candidates: set[ColumnSet], diff_sets: Iterable[ColumnSet]
) -> set[ColumnSet]:
    """Return the minimal extensions of the candidates that intersect every difference set."""
    for diff_set in sorted(diff_sets, key=len):
        non_unique = {candidate for candidate in candidates if not candidate & diff_set}
        if non_unique:
            extended = {
                candidate | {index} for candidate in non_unique for index in diff_set
            }
            candidates = _minimal_sets(candidates - non_unique | extended)
    return candidates


def _find_difference_sets(
    df: DataFrame, names: Sequence[str], candidates: Collection[ColumnSet]
) -> set[ColumnSet]:
    """Test all candidates in one aggregation and compare one row pair per duplicate key value."""
    grouping_sets = [[names[index] for index in candidate] for candidate in candidates]
    group_cols = sorted(
        {name for grouping_set in grouping_sets for name in grouping_set}
    )
    pairs = (
        df.groupingSets(grouping_sets, *group_cols)
        .agg(F.min("row_id").alias("first"), F.max("row_id").alias("second"))
        .filter("first < second")
        .select("first", "second")
    )
    for side in ("first", "second"):
        full_rows = df.select(
            col("row_id").alias(side), struct(*names).alias(f"{side}_row")
        )
        pairs = pairs.join(full_rows, side)
    diff_flags = [
        ~col("first_row")[name].eqNullSafe(col("second_row")[name]) for name in names
    ]
    return {
        frozenset(index for index, is_different in enumerate(row) if is_different)
        for row in pairs.select(*diff_flags).distinct().collect()
    }


def find_minimal_keys(table: DataFrame, max_columns: int = 20) -> list[list[str]]:
    """Return all minimal unique column combinations as sorted lists of column names.

    Rows are deduplicated first, and comparisons are null-safe. The result is exact.

    Args:
        max_columns: Wider tables raise an error. For n columns, up to 2**n difference sets are
            collected to the driver, and there can be almost as many keys.
    """
    if len(table.columns) > max_columns:
        raise ValueError(f"Choose at most {max_columns} columns to search for keys")
    names = [f"column_{index}" for index in range(len(table.columns))]
    indexed_df = (
        table.toDF(*names)
        .distinct()
        .withColumn("row_id", monotonically_increasing_id())
    )

    candidates = {frozenset([index]) for index in range(len(names))}
    tested: set[ColumnSet] = set()
    with temporary_tables(table.sparkSession) as save_temp:
        df = save_temp(indexed_df)
        while untested := candidates - tested:
            tested |= untested
            candidates = _extend_candidates(
                candidates, _find_difference_sets(df, names, untested)
            )
    return sorted(sorted(table.columns[index] for index in key) for key in candidates)
