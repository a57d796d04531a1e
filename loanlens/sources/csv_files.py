"""Lossless reading and writing of CSV files with a header and quotes escaped by doubling.

Use ``read_csv`` for the moderately sized, well-formed files that ``write_csv`` produces. For
external files use ``read_raw_csv``, which splits them across tasks and accounts for every record.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    count_if,
    lit,
    regexp_replace,
    substring_index,
)
from pyspark.sql.types import DataType, DoubleType, LongType, StringType, StructType

from loanlens.functions.names import column, normal_name
from loanlens.functions.values import missing_to_null, to_integer, to_number
from loanlens.operators.csv_records import CsvRecords, merge_column_names
from loanlens.session import run_concurrently
from loanlens.sources.csv_blocks import read_blocks
from loanlens.sources.files import Folder

MAX_RECORDS_PER_FILE = 1_000_000

# Spark names part files by task and per-task counter; exported files are numbered sequentially.
_WRITTEN_PART_PATTERN = re.compile(r"part-(\d+)-.*-c(\d+)\.csv")
_EXPORTED_PART_PATTERN = re.compile(r"part-\d{8}\.csv")

# Fast path: these common numeric formats always cast successfully, so they need no trial cast.
_SAFE_CAST_PATTERNS = {
    LongType(): r"\A-?\d{1,18}+(?:\.0)?\z",
    DoubleType(): r"\A-?\d++\.?\d*+\z",
}

_DIALECT = {
    "header": True,
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {
    **_DIALECT,
    "lineSep": "\n",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "maxRecordsPerFile": MAX_RECORDS_PER_FILE,
}
_READ_OPTIONS = {
    **_DIALECT,
    "multiLine": True,
    # Disabling this makes Spark validate each file's header against the schema.
    "enforceSchema": False,
    # The default is NUL, which causes NUL characters next to a quote to be dropped.
    "charToEscapeQuoteEscaping": '"',
}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a DataFrame as a folder of CSV files, with nulls as empty fields."""
    if len(df.columns) == 1:
        # A null would become a blank line, which readers skip; an empty string is written as "".
        (name,) = df.columns
        df = df.select(coalesce(column(name).cast("string"), lit("")).alias(name))
    df.write.mode(mode).options(**_WRITE_OPTIONS).csv(path)


def export_csv(df: DataFrame, path: str) -> None:
    """Export a DataFrame as sequentially numbered CSV files, replacing any previous export.

    Existing files are overwritten only after all rows are staged, so a failed job leaves them
    readable. Leftover part files are truncated. Files with other names are never modified.
    """
    spark = df.sparkSession
    folder = Folder(spark, path)
    with folder.staging() as staging:
        write_csv(df, f"{path}/{staging}", mode="append")
        staged_parts = filter(
            None, map(_WRITTEN_PART_PATTERN.fullmatch, folder.names(staging))
        )
        sorted_parts = sorted(
            staged_parts, key=lambda part: tuple(map(int, part.groups()))
        )
        source_by_target = {
            f"part-{i:08d}.csv": f"{staging}/{part[0]}"
            for i, part in enumerate(sorted_parts)
        }
        run_concurrently(
            spark,
            lambda name: folder.rename(source_by_target[name], name),
            source_by_target,
        )
    existing_parts = set(filter(_EXPORTED_PART_PATTERN.fullmatch, folder.names()))
    run_concurrently(spark, folder.touch, existing_parts - source_by_target.keys())


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files with a known schema, failing on a header mismatch or an unparseable value."""
    return spark.read.schema(schema).options(**_READ_OPTIONS, mode="FAILFAST").csv(path)


def _try_cast(value: Column, data_type: DataType | None) -> Column:
    if isinstance(data_type, DoubleType):
        return to_number(value)
    if isinstance(data_type, LongType):
        # Tools that store nullable integer columns as floats export 17 as "17.0".
        return to_integer(regexp_replace(value, r"\.0*\z", ""))
    return value if data_type is None else value.try_cast(data_type)


def with_expected_types(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast string columns to the types declared in the schema; unparseable values become null."""
    declared_types = {field.name: field.dataType for field in schema}
    target_types = {
        name: declared_types.get(normal_name(name))
        for name, dtype in df.dtypes
        if dtype == "string"
    }
    cast_cols = [
        _try_cast(column(name), target_types.get(name)).alias(name)
        for name in df.columns
    ]
    return df.select(cast_cols)


def _is_lost_on_cast(value: Column, data_type: DataType) -> Column:
    """Return whether casting would turn a non-null value into null."""
    is_unparseable = _try_cast(value, data_type).isNull()
    if data_type in _SAFE_CAST_PATTERNS:
        is_unparseable = ~value.rlike(_SAFE_CAST_PATTERNS[data_type]) & is_unparseable
    return value.isNotNull() & is_unparseable


def with_lossless_types(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast columns to their declared types only where no value is lost, checked in a single pass.

    A numeric column with even one ``abc`` stays a string, so data quality checks can see the value.
    """
    declared_types = {
        field.name: field.dataType for field in schema if field.dataType != StringType()
    }
    target_types = {
        name: dtype
        for name in df.columns
        if (dtype := declared_types.get(normal_name(name)))
    }
    cleaned_cols = {name: missing_to_null(name, StringType()) for name in target_types}
    failure_aggs = [
        count_if(_is_lost_on_cast(cleaned_cols[name], target_types[name]))
        for name in target_types
    ]
    failure_counts = df.agg(*failure_aggs).first() if failure_aggs else ()

    def cast_column(name: str) -> Column:
        # Every value is known to be parseable, so later passes can skip regex validation.
        is_integer = isinstance(target_types[name], LongType)
        value = (
            substring_index(cleaned_cols[name], ".", 1)
            if is_integer
            else cleaned_cols[name]
        )
        return value.try_cast(target_types[name]).alias(name)

    castable = {name for name, count in zip(target_types, failure_counts) if not count}
    return df.select(
        [cast_column(name) if name in castable else column(name) for name in df.columns]
    )


def read_raw_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    malformed_path: str | None = None,
) -> DataFrame:
    """Read external CSV files of any size and line ending, using each file's own header.

    Headers that match after normalisation map to the same column. Columns are read as strings and
    cast to the type declared in ``schema`` only if all their values can be cast.

    Args:
        malformed_path: A new Parquet folder in which to quarantine records with too many fields
            or an unclosed quote.

    Raises:
        ValueError: If there are malformed records and ``malformed_path`` is not set.
    """
    records = CsvRecords.from_blocks(read_blocks(spark, {path: path}))
    if malformed_path:
        records.malformed().drop("dataset_name").write.parquet(malformed_path)
    elif bad_row := records.malformed().drop("text").first():
        raise ValueError(
            f"Record {bad_row.record_no} of {bad_row.file_id} is {bad_row.status}"
        )
    headers = records.headers().get(path, [])
    columns = {name: name for name in merge_column_names(headers, normalise=True)}
    raw_df = records.table(path, columns, normalise=True, headers=headers)
    return raw_df if schema is None else with_lossless_types(raw_df, schema)
