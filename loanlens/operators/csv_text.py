"""Parsing of uploaded CSV files, stored as text with one row per file, into one row per record.

Spark's CSV reader requires the same header for all files and hides which records are malformed.
Here every file has its own header, and structural errors are reported rather than repaired. A
record is malformed if it has more fields than the header or an unterminated quote.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    array_remove,
    array_size,
    col,
    count_distinct,
    count_if,
    explode,
    get,
    least,
    lit,
    posexplode,
    sequence,
    size,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import StringType

from loanlens.functions.csv_syntax import (
    parse_fields,
    extract_first_record,
    extract_records,
    strip_bom,
)
from loanlens.functions.general import evaluate_once
from loanlens.functions.names import normal_header
from loanlens.functions.values import missing_to_null
from loanlens.operators.cells import hash_long_text
from loanlens.operators.profiling import infer_data_type, count_type_matches


def _get_file_text() -> Column:
    return strip_bom(col("csv_text"))


def with_header(files: DataFrame) -> DataFrame:
    """Add ``header``, the fields of the first record, or null if it is missing or malformed."""
    raw_header_df = files.withColumn("header", extract_first_record(_get_file_text()))
    return raw_header_df.withColumn("header", parse_fields(col("header")))


def split_records(files: DataFrame) -> DataFrame:
    """Explode files into one row per record, keeping every input column except ``csv_text``.

    Adds ``header``, ``record_no`` (0 for the header itself), the raw ``record``, its parsed
    ``fields`` and a ``malformed`` flag.
    """
    records = posexplode(extract_records(_get_file_text()))
    fits_header = array_size("fields") <= array_size("header")
    files_with_header = files if "header" in files.columns else with_header(files)
    return (
        files_with_header.select("*", records.alias("record_no", "record"))
        .drop("csv_text")
        .withColumn("fields", evaluate_once(parse_fields(col("record"))))
        .withColumn("malformed", ~fits_header.eqNullSafe(True))
    )


def _is_valid_data_record() -> Column:
    return (col("record_no") > 0) & ~col("malformed")


def parse_named_columns(files: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Parse records into the named string columns.

    Malformed records are returned with a ``reason`` and the raw ``record``.

    Columns are resolved once per file by normalised header name, using the leftmost on a collision.
    Absent columns, the trailing fields of a short record and missing-value markers become null.
    """
    normalised_header = transform("header", normal_header)
    positions = transform(
        lit(list(column_names)), lambda name: array_position("positions", name)
    )
    files_with_positions = (
        with_header(files)
        .withColumn("positions", normalised_header)
        .withColumn("positions", positions)
    )
    columns = {
        name: get("fields", col("positions")[index].cast("int") - 1)
        for index, name in enumerate(column_names)
    }
    records = (
        split_records(files_with_positions)
        .filter(_is_valid_data_record() | col("malformed"))
        .withColumns(columns)
    )
    error_reason = when(col("fields").isNull(), "unclosed quote").otherwise(
        "too many fields"
    )
    return records.select(
        *files.drop("csv_text").columns,
        *(missing_to_null(name, StringType()).alias(name) for name in column_names),
        "record_no",
        when(col("malformed"), error_reason).alias("reason"),
        when(col("malformed"), col("record")).alias("record"),
    )


def well_formed(records: DataFrame) -> DataFrame:
    """Return the valid rows from ``parse_named_columns``, without the parsing metadata."""
    return records.filter(col("reason").isNull()).drop("record_no", "reason", "record")


def malformed(records: DataFrame) -> DataFrame:
    """Return the malformed rows from ``parse_named_columns``, with their raw text and reason."""
    malformed_df = records.filter(col("reason").isNotNull())
    return malformed_df.select("file_id", "record_no", "reason", "record")


def read_columns(files: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Return well-formed records as the file-level columns followed by the named string columns."""
    return well_formed(parse_named_columns(files, column_names))


def count_records(files: DataFrame) -> DataFrame:
    """Return the header width and record counts by category for each file with a valid header."""
    width = array_size("header")
    records = split_records(files).filter(col("header").isNotNull())
    return records.groupBy("file_id", width.alias("header_fields")).agg(
        count_if(_is_valid_data_record()).alias("record_count"),
        count_if(_is_valid_data_record() & (array_size("fields") < width)).alias(
            "short_count"
        ),
        count_if(_is_valid_data_record() & (col("fields") == col("header"))).alias(
            "header_repeats"
        ),
        count_if("malformed").alias("malformed_count"),
    )


def explode_header_columns(files: DataFrame) -> DataFrame:
    """Return ``column_no``, ``raw_name``, ``normal_name`` and ``collides`` per header field."""
    normalised_names = col("names")
    normalised_name = normalised_names[col("position")]
    return (
        with_header(files)
        .withColumn("names", transform("header", normal_header))
        .select("*", posexplode("header").alias("position", "raw_name"))
        .select(
            *files.drop("csv_text").columns,
            (col("position") + 1).alias("column_no"),
            "raw_name",
            normalised_name.alias("normal_name"),
            (
                size(normalised_names)
                - size(array_remove(normalised_names, normalised_name))
                > 1
            ).alias("collides"),
        )
    )


def describe_file_columns(files: DataFrame) -> DataFrame:
    """Infer the data type, nullability and uniqueness of every column in every file."""
    column_key = ["file_id", "column_no"]
    cells = (
        split_records(files)
        .filter(_is_valid_data_record())
        .withColumn("column_no", explode(sequence(lit(1), array_size("header"))))
        .select(*column_key, try_element_at("fields", "column_no").alias("text"))
        .withColumn("text", missing_to_null("text", StringType()))
        .withColumns(
            {
                "missing": col("text").isNull(),
                "integer": lit(None).cast("bigint"),
                "number": lit(None).cast("double"),
            }
        )
    )
    type_counts = count_type_matches(
        cells, column_key, count_distinct(hash_long_text()).alias("distinct_count")
    )
    distinct_count_with_null = col("distinct_count") + least("missing_count", lit(1))
    column_stats = (
        explode_header_columns(files).join(type_counts, column_key, "left").fillna(0)
    )
    return column_stats.select(
        *column_key,
        col("raw_name").alias("column_name"),
        infer_data_type().alias("data_type"),
        (col("missing_count") > 0).alias("nullable"),
        (distinct_count_with_null == col("row_count")).alias("uniqueness"),
    )
