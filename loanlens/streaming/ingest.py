"""Incremental file ingestion: loan deliveries are appended, customer uploads upserted by path."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from loanlens.datasets import ARRIVALS_SCHEMA, CUSTOMERS
from loanlens.functions.csv_syntax import format_quoted_record
from loanlens.operators.csv_records import CsvRecords
from loanlens.operators.csv_text import read_columns
from loanlens.operators.frames import create_local_df, union_by_name
from loanlens.plans.cleaning.tables import (
    LOAN_COLUMNS,
    LoanBook,
    clean_customer_rows,
    clean_loan_rows,
)
from loanlens.plans.reports.marts import publish_marts
from loanlens.plans.uploads.inspection import UPLOAD_ORDER, get_latest_uploads
from loanlens.sources.csv_blocks import read_blocks
from loanlens.sources.csv_files import with_expected_types
from loanlens.sources.scratch import temporary_tables
from loanlens.sources.tables import TableStore
from loanlens.sources.versions import VersionedTable
from loanlens.streaming.batches import deduplicate_stream, stream_to_table

_UPLOAD_COLUMNS = ["file_path", *UPLOAD_ORDER]

# Cap the files per batch when processing a backlog, as their paths are collected to the driver.
MAX_BATCH_FILES = 10_000

_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_QUARANTINE_SCHEMA = (
    "file_id string, record_no long, piece_no long, status string, text string"
)
_ARRIVALS_TABLE = "loan_arrivals"


def _to_stored_records(raw_df: DataFrame) -> DataFrame:
    records = clean_loan_rows(with_expected_types(raw_df, ARRIVALS_SCHEMA))
    return records.select("arrival_id", "delivery_id", "as_of", *LOAN_COLUMNS)


def open_quarantine_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Open the table of records rejected by ``ingest_loan_files``, with their file and reason."""
    return VersionedTable(
        spark, f"{output_dir}/set_aside", StructType.fromDDL(_QUARANTINE_SCHEMA)
    )


def _split_valid_and_malformed(csv_records: CsvRecords) -> tuple[DataFrame, DataFrame]:
    """Return the parsed records as string columns, and the records to quarantine.

    A record is quarantined if it is malformed or has no value in any expected column.
    """
    columns = {name: name for name in ARRIVALS_SCHEMA.names}
    metadata_columns = [
        "file_id",
        "record_no",
        format_quoted_record(col("fields")).alias("text"),
    ]
    parsed_df = csv_records.table(
        _ARRIVALS_TABLE, columns, normalise=True, leading=metadata_columns
    )
    all_null_df = parsed_df.filter(coalesce(*columns).isNull()).withColumn(
        "status", lit("foreign")
    )
    rejected_df = union_by_name([csv_records.malformed(), all_null_df]).select(
        StructType.fromDDL(_QUARANTINE_SCHEMA).names
    )
    return parsed_df.select(*columns), rejected_df


def ingest_loan_files(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    book: LoanBook,
    marts: TableStore,
) -> DataFrame:
    """Append the cleaned records of new CSV files to a table, then rebuild the marts from it.

    Only file paths are streamed. Each file is read in parallel using its own header. Unreadable
    records are quarantined (see ``open_quarantine_table``), so a bad file never blocks the others.

    Every record is appended, including late arrivals and duplicates. The marts use the stored
    records as their loans and take all other inputs from ``book``.
    """
    schema = _to_stored_records(create_local_df(spark, [], ARRIVALS_SCHEMA)).schema
    table = VersionedTable(spark, f"{output_dir}/records", schema)
    quarantine_table = open_quarantine_table(spark, output_dir)

    def write_batch(batch_df: DataFrame) -> None:
        # Spark lists a batch's files twice if one of their names looks like a glob.
        paths = sorted({path for (path,) in batch_df.collect()})
        escaped_paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]
        with temporary_tables(spark) as materialize:
            blocks = read_blocks(spark, {_ARRIVALS_TABLE: escaped_paths})
            raw_df, rejected_df = _split_valid_and_malformed(
                CsvRecords.from_blocks(blocks, materialize)
            )
            # After a failure between the two writes, the quarantine table is one version ahead.
            if quarantine_table.versions.next_number() == table.versions.next_number():
                quarantine_table.add(rejected_df)
            table.add(_to_stored_records(raw_df))

    reader = spark.readStream.format("binaryFile").schema(_FILE_LISTING_SCHEMA)
    path_stream = reader.load(landing_dir, maxFilesPerTrigger=MAX_BATCH_FILES).select(
        "path"
    )
    loans = stream_to_table(path_stream, table, write_batch)
    publish_marts(book.with_loans(loans), marts)
    return loans


def append_distinct_reports(arrivals: DataFrame, output_dir: str) -> DataFrame:
    """Append each distinct report once, no matter how late its duplicates arrive."""
    reports = clean_loan_rows(arrivals).select("as_of", *LOAN_COLUMNS)
    table = VersionedTable(arrivals.sparkSession, output_dir, reports.schema)
    return stream_to_table(deduplicate_stream(reports), table, table.add, mode="update")


def _load_customers_with_markers(files: DataFrame) -> DataFrame:
    """Return the cleaned customers in the files, plus one marker row per file of any dataset.

    The marker ensures that a file with no customers still replaces the existing rows for its path.
    """
    customer_files = files.filter(col("dataset_name") == CUSTOMERS.name).select(
        *_UPLOAD_COLUMNS, "csv_text"
    )
    raw_df = with_expected_types(
        read_columns(customer_files, CUSTOMERS.schema.names), CUSTOMERS.schema
    )
    records = clean_customer_rows(raw_df).withColumn("is_marker", lit(False))
    return union_by_name(
        [records, files.select(*_UPLOAD_COLUMNS, lit(True).alias("is_marker"))]
    )


def maintain_current_customers(uploads: DataFrame, output_dir: str) -> DataFrame:
    """Maintain the cleaned customers from the latest upload at each path, with their ``file_id``.

    A separate narrow index table tracks the current upload for each path. Each batch looks up its
    paths in the index, parses only newer files, and never reads the stored customers.
    """
    spark, key = uploads.sparkSession, ["file_path"]
    table = VersionedTable(
        spark, output_dir, _load_customers_with_markers(uploads).schema, key
    )
    upload_index = VersionedTable(
        spark, f"{output_dir}/current", uploads.select(_UPLOAD_COLUMNS).schema, key
    )

    def write_batch(batch_df: DataFrame) -> None:
        # After a failure between the two writes, the index is already one version ahead.
        if upload_index.versions.next_number() == table.versions.next_number():
            incoming = batch_df.select(_UPLOAD_COLUMNS)
            existing = upload_index.lookup(incoming)
            latest = get_latest_uploads(incoming.union(existing))
            upload_index.add(
                latest.join(existing.select("file_id"), "file_id", "left_anti")
            )
        new_file_ids = upload_index.read_last().select("file_id")
        table.add(
            _load_customers_with_markers(
                batch_df.join(new_file_ids, "file_id", "left_semi")
            )
        )

    df = stream_to_table(uploads, table, write_batch)
    return df.filter("NOT is_marker").drop("file_path", "arrived_at", "is_marker")
