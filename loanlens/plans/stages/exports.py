"""Exports for downstream tools: sorted mart files and tables with declared column types."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    input_file_name,
    length,
    lit,
    monotonically_increasing_id,
)

from loanlens.functions.general import get_matching_labels
from loanlens.functions.names import column
from loanlens.operators.frames import create_local_df
from loanlens.operators.profiling import count_nulls
from loanlens.plans.cleaning.tables import LoanBook
from loanlens.plans.reports.marts import Mart, stack_marts, write_marts
from loanlens.sources.csv_files import export_csv, read_csv
from loanlens.sources.scratch import temporary_tables
from loanlens.sources.tables import VARCHAR_LENGTH, TableStore, sql_type


def export_marts(book: LoanBook, paths: Mapping[Mart, str]) -> dict[str, DataFrame]:
    """Overwrite each path with its mart as sorted CSV, then read back and return the exports."""

    def export_mart(mart: Mart, df: DataFrame) -> DataFrame:
        sorted_df = mart.with_headings(df.orderBy(*map(asc_nulls_last, mart.order)))
        export_csv(sorted_df, paths[mart])
        return mart.with_column_names(
            read_csv(df.sparkSession, paths[mart], sorted_df.schema)
        )

    return write_marts(book, paths, export_mart)


def with_export_row_numbers(exports: Mapping[str, DataFrame]) -> DataFrame:
    """Union the four mart exports and add each record's row number within its export."""
    # Each file is read sequentially by a single task, and file names follow the sort order.
    position_columns = {
        "file": input_file_name(),
        "line": monotonically_increasing_id(),
    }
    records = stack_marts(
        {name: df.withColumns(position_columns) for name, df in exports.items()},
        *position_columns,
    )
    file_keys = ["mart", "file"]
    row_offset = F.sum("count").over(Window.partitionBy("mart").orderBy("file")) - col(
        "count"
    )
    offsets = (
        records.groupBy(file_keys)
        .count()
        .select(*file_keys, row_offset.alias("before"))
    )
    row_number = col("before") + F.row_number().over(
        Window.partitionBy(file_keys).orderBy("line")
    )
    data_columns = records.drop("mart", *position_columns).columns
    return records.join(offsets, file_keys).select(
        "mart", row_number.alias("row_no"), *data_columns
    )


def load_typed_table(
    tables: TableStore, rejects: TableStore, name: str, df: DataFrame
) -> DataFrame:
    """Overwrite a table in a store with declared column types, without truncating values.

    Rows with a string longer than ``VARCHAR_LENGTH`` are quarantined intact in ``{name}_too_long``
    in ``rejects``, along with the names of the offending columns. Returns each column's declared
    type and its oversized value, row and null counts as stored.
    """
    string_columns = [col_name for col_name, dtype in df.dtypes if dtype == "string"]
    oversized_columns = get_matching_labels(
        (col_name, length(column(col_name)) > VARCHAR_LENGTH)
        for col_name in string_columns
    )
    is_valid = array_size("too_long") == 0
    with temporary_tables(df.sparkSession) as materialize:
        flagged_df = materialize(df.withColumn("too_long", oversized_columns))
        rejected_df = rejects.replace(f"{name}_too_long", flagged_df.filter(~is_valid))
        written_df = tables.replace(name, flagged_df.filter(is_valid).drop("too_long"))

    declared_types = create_local_df(
        df.sparkSession,
        [
            (field.name, position, sql_type(field.dataType))
            for position, field in enumerate(df.schema, 1)
        ],
        "column_name string, column_no int, sql_type string",
    )
    violations_by_column = rejected_df.select(
        explode("too_long").alias("column_name")
    ).groupBy("column_name")
    column_stats = count_nulls({name: written_df}).join(declared_types, "column_name")
    return column_stats.join(
        violations_by_column.count(), "column_name", "left"
    ).select(
        "table_name",
        *declared_types.columns,
        coalesce("count", lit(0)).alias("too_long_count"),
        col("row_count").alias("rows_written"),
        "null_count",
    )
