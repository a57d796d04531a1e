"""Exact column profiles: types, missing values, uniqueness, ranges and frequent values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    least,
    lit,
    map_from_arrays,
    when,
)

from loanlens.functions.names import column
from loanlens.functions.values import to_integer, to_number, to_truth
from loanlens.operators.cells import Cells, hash_long_text
from loanlens.operators.frames import create_local_df, union_with_source_label
from loanlens.operators.ordering import get_top_n_per_group
from loanlens.operators.tallies import count_copies

_COUNT_COLUMNS = [
    "row_count",
    "missing_count",
    "integer_count",
    "number_count",
    "truth_count",
]

# Finding a duplicate in the first rows of a large table avoids shuffling the whole column.
_FIRST_ROWS = 20_000
_LARGE_TABLE_ROWS = 10 * _FIRST_ROWS


def count_type_matches(
    cells_df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Count the cells in each group that parse as an integer, a number or a boolean.

    ``aggregates`` may reference the parsed columns ``integer``, ``number`` and ``truth``.
    """
    text = col("text")
    number = when(~col("missing"), coalesce("number", to_number(text)))
    integer = coalesce("integer", when(col("number").isNotNull(), to_integer(text)))
    parsed_df = cells_df.withColumn("number", number).withColumns(
        {"integer": integer, "truth": to_truth(text)}
    )
    counts = [
        F.count("*"),
        count_if("missing"),
        *map(F.count, ("integer", "number", "truth")),
    ]
    return parsed_df.groupBy(*keys).agg(
        *(count.alias(name) for count, name in zip(counts, _COUNT_COLUMNS)), *aggregates
    )


def infer_data_type() -> Column:
    """Infer a column's data type from the output of ``count_type_matches``.

    As in CSV tools without nullable integers, missing values widen integers to FLOAT and booleans
    to VARCHAR, and a column with only missing values is FLOAT. Dates stay VARCHAR.
    """
    row_count = col("row_count")
    return (
        when(row_count == 0, "VARCHAR")
        .when(col("integer_count") == row_count, "INTEGER")
        .when(col("number_count") + col("missing_count") == row_count, "FLOAT")
        .when(col("truth_count") == row_count, "BOOLEAN")
        .otherwise("VARCHAR")
    )


def _compute_column_stats(tables: Mapping[str, DataFrame], raw: bool) -> DataFrame:
    cells = Cells(tables, markers=raw)
    int_value = coalesce("integer", "truth")
    type_stats_df = count_type_matches(
        cells.rows,
        ["column_id"],
        array(F.min(int_value), F.max(int_value))
        .cast("array<string>")
        .alias("whole_range"),
        array(F.min("number"), F.max("number"))
        .cast("array<string>")
        .alias("number_range"),
    )
    data_type = col("stored_type")
    if raw:
        needs_inference = data_type.isin("VARCHAR", "INTEGER") | (col("row_count") == 0)
        data_type = when(needs_inference, infer_data_type()).otherwise(data_type)
    has_fractions = col("number_count") > col("integer_count")
    value_range = when(has_fractions, col("number_range")).otherwise(col("whole_range"))
    bounds = when(data_type.isin("INTEGER", "FLOAT", "BOOLEAN"), value_range)
    stats_df = cells.labelled(type_stats_df, "left").fillna(0, _COUNT_COLUMNS)
    return stats_df.select(
        "dataset_name",
        "column_name",
        data_type.alias("data_type"),
        "row_count",
        "missing_count",
        bounds[0].alias("min_value"),
        bounds[1].alias("max_value"),
    )


def _select_values(cells_df: DataFrame, by: Sequence[str]) -> DataFrame:
    value_cols = [hash_long_text().alias("text"), "integer", "number"]
    return cells_df.select(*by, "column_id", "missing", *value_cols)


def count_values(cells_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the ``count`` of each distinct value per column, comparing long strings by hash."""
    values_df = _select_values(cells_df, by)
    return values_df.groupBy(*map(column, values_df.columns)).count()


def count_high_cardinality_values(
    cells_df: DataFrame, cell_count: int, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``count_values`` for up to ``cell_count`` cells from high-cardinality columns."""
    return count_copies(_select_values(cells_df, by), cell_count)


def _filter_unique_candidates(
    tables: Mapping[str, DataFrame],
    candidates: Mapping[tuple[str, str], int],
    raw: bool,
) -> dict[tuple[str, str], int]:
    """Filter ``candidates``, a mapping of columns to row counts, to those without duplicates."""
    if not candidates:
        return {}
    projections: dict[str, list[Column]] = {}
    for dataset, name in candidates:
        projections.setdefault(dataset, []).append(column(name))
    cells = Cells(
        {name: tables[name].select(cols) for name, cols in projections.items()},
        markers=raw,
    )
    counts_df = count_high_cardinality_values(cells.present(), sum(candidates.values()))
    duplicates = counts_df.filter("count > 1").select("column_id").distinct().collect()
    non_unique = {cells.columns[row.column_id][:2] for row in duplicates}
    return {
        key: row_count for key, row_count in candidates.items() if key not in non_unique
    }


def _find_unique_columns(
    tables: Mapping[str, DataFrame],
    candidates: Mapping[tuple[str, str], int],
    raw: bool,
) -> set[tuple[str, str]]:
    """Find unique columns, pruning on the first rows of large tables before a full scan."""
    sample_sizes = {
        key: _FIRST_ROWS
        for key, row_count in candidates.items()
        if row_count > _LARGE_TABLE_ROWS
    }
    samples = {
        dataset: tables[dataset].limit(_FIRST_ROWS) for dataset, _ in sample_sizes
    }
    non_unique = (
        sample_sizes.keys()
        - _filter_unique_candidates(samples, sample_sizes, raw).keys()
    )
    remaining = {
        key: row_count for key, row_count in candidates.items() if key not in non_unique
    }
    return set(_filter_unique_candidates(tables, remaining, raw))


def describe_columns(tables: Mapping[str, DataFrame], raw: bool = True) -> DataFrame:
    """Return one row per column with its type, nullability, uniqueness and min/max as strings.

    One pass computes statistics for all columns without shuffling any values. Missing cells
    compare equal, so two of them rule out uniqueness, and only the other columns are shuffled to
    check for duplicates. The result is computed eagerly, so reusing it triggers no recomputation.

    Args:
        tables: The tables by dataset name.
        raw: Whether the tables came from CSV files. If so, missing-value markers are recognised
            and types are inferred from the data. Otherwise columns keep their types and only null
            and NaN count as missing.
    """
    tables = {name: df for name, df in tables.items() if df.columns}
    column_stats = _compute_column_stats(tables, raw).collect() if tables else []
    candidates = {
        row[:2]: row.row_count for row in column_stats if row.missing_count < 2
    }
    unique_cols = _find_unique_columns(tables, candidates, raw)
    return create_local_df(
        SparkSession.active(),
        [
            (
                dataset,
                name,
                data_type,
                missing_count > 0,
                (dataset, name) in unique_cols,
                min_val,
                max_val,
            )
            for dataset, name, data_type, _, missing_count, min_val, max_val in column_stats
        ],
        "dataset_name string, column_name string, data_type string, nullable boolean,"
        " uniqueness boolean, min_value string, max_value string",
    )


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, missing and exact distinct counts, uniqueness and range for typed columns."""
    cells = Cells(tables, markers=False)
    is_missing = col("missing")
    count = col("count")
    number = when(~is_missing, col("number"))
    summary_df = (
        count_values(cells.rows)
        .groupBy("column_id")
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(when(is_missing, count)).alias("missing_count"),
            count_if(~is_missing).alias("distinct_count"),
            F.min(number).alias("min_value"),
            F.max(number).alias("max_value"),
        )
    )
    count_cols = ["row_count", "missing_count", "distinct_count"]
    distinct_with_missing = col("distinct_count") + least("missing_count", lit(1))
    is_numeric = col("stored_type").isin("INTEGER", "FLOAT")
    stats_df = cells.labelled(summary_df, "left").fillna(0, count_cols)
    return stats_df.select(
        col("dataset_name").alias("table_name"),
        "column_name",
        col("stored_type").alias("data_type"),
        *count_cols,
        (distinct_with_missing == col("row_count")).alias("uniqueness"),
        *(
            when(is_numeric, col(name)).alias(name)
            for name in ("min_value", "max_value")
        ),
    )


def count_missing_markers(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the occurrences of each missing-value marker per column."""
    cells = Cells(tables)
    marker = (
        when(col("is_null"), "(null)")
        .when(col("text").isNull(), "(nan)")
        .when(col("text") == "", "(empty)")
        .otherwise(col("text"))
    )
    counts_df = (
        cells.rows.filter("missing")
        .groupBy("column_id", marker.alias("marker"))
        .agg(F.count("*").alias("cell_count"))
    )
    return cells.labelled(counts_df).drop("stored_type")


def select_text_columns(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Select each table's string columns, omitting tables that have none."""
    string_cols = {
        dataset: [column(name) for name, dtype in df.dtypes if dtype == "string"]
        for dataset, df in tables.items()
    }
    return {
        dataset: tables[dataset].select(cols)
        for dataset, cols in string_cols.items()
        if cols
    }


def get_most_frequent_values(tables: Mapping[str, DataFrame], size: int) -> DataFrame:
    """Return each string column's most frequent values and their share of its non-missing cells."""
    cells = Cells(select_text_columns(tables))
    counts_df = (
        cells.present()
        .groupBy("column_id", "text")
        .agg(F.count("*").alias("row_count"))
    )
    totals_df = counts_df.groupBy("column_id").agg(
        F.sum("row_count").alias("value_count")
    )
    top_df = get_top_n_per_group(
        counts_df, ["column_id"], [desc("row_count"), "text"], size, "value_rank"
    )
    return cells.labelled(top_df.join(totals_df, "column_id")).select(
        "dataset_name",
        "column_name",
        "value_rank",
        col("text").alias("cell_text"),
        "row_count",
        (col("row_count") / col("value_count")).alias("row_share"),
    )


def count_nulls(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name``, ``column_name``, ``row_count`` and ``null_count`` for every column."""

    def count_table_nulls(df: DataFrame) -> DataFrame:
        null_counts = array(*(count_if(column(name).isNull()) for name in df.columns))
        counts_df = df.agg(F.count("*").alias("row_count"), null_counts.alias("nulls"))
        nulls_by_column = explode(map_from_arrays(lit(df.columns), "nulls"))
        return counts_df.select(
            "row_count", nulls_by_column.alias("column_name", "null_count")
        )

    stats_df = union_with_source_label(
        {name: count_table_nulls(df) for name, df in tables.items()}, "table_name"
    )
    return stats_df.select("table_name", "column_name", "row_count", "null_count")
