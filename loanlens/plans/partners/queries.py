"""Queries over partner exports stored as text blocks in a snapshot folder."""

from datetime import UTC, datetime
from posixpath import commonprefix, dirname

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, when

from loanlens.functions.csv_syntax import parse_fields, format_quoted_record
from loanlens.operators.csv_records import CsvRecords
from loanlens.operators.joins import broadcast_if_small
from loanlens.operators.links import compute_column_overlap
from loanlens.plans.stages.extracts import MALFORMED_TABLE, Extracts, Store
from loanlens.plans.stages.restore import restore_catalog_and_suites
from loanlens.plans.stages.run import onboard
from loanlens.plans.stages.workspace import Workspace
from loanlens.sources.scratch import scratch_folder, temporary_tables
from loanlens.sources.snapshot import read_table
from loanlens.sources.tables import ParquetTables


def _blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    files_df = read_table(spark, data_dir, "export_files").select(
        "file_id", "dataset_name"
    )
    blocks_df = read_table(spark, data_dir, "export_blocks").withColumnRenamed(
        "block_text", "text"
    )
    return blocks_df.join(broadcast_if_small(files_df), "file_id")


def _load_exports(workspace: Workspace, data_dir: str, store: Store) -> Extracts:
    """Load the exported datasets, mapping each to its only file or its files' common directory."""
    files_by_dataset = read_table(workspace.spark, data_dir, "export_files").groupBy(
        "dataset_name"
    )
    paths = {
        name: (
            min_path
            if min_path == max_path
            else dirname(commonprefix([min_path, max_path]))
        )
        for name, min_path, max_path in files_by_dataset.agg(
            F.min("file_path"), F.max("file_path")
        ).collect()
    }
    return Extracts(workspace, paths, lambda: _blocks(workspace.spark, data_dir), store)


def load_raw_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return all raw export records, parsed in parallel; malformed ones are also quarantined."""
    tables = ParquetTables(spark, output_dir or scratch_folder(spark, "exports"))
    with temporary_tables(spark) as store:
        csv_records = CsvRecords.from_blocks(_blocks(spark, data_dir), store)
        valid_df = csv_records.records().filter("status IN ('ok', 'short')")
        stored_df = tables.replace("export_records", valid_df)
        quarantined_df = tables.replace(MALFORMED_TABLE, csv_records.malformed())
    fields = when(col("status") == "overlong", parse_fields(col("text")))
    malformed_df = (
        quarantined_df.filter("record_no > 0")
        .withColumn("fields", fields)
        .select(stored_df.columns)
    )
    return stored_df.union(malformed_df.distinct()).select(
        "file_id",
        "record_no",
        "status",
        array_size("fields").alias("field_count"),
        format_quoted_record(col("fields")).alias("field_values"),
    )


def onboard_datasets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run stages 1 to 3 on the exported datasets, inferring schemas from the files alone."""
    workspace = Workspace(spark, output_dir or scratch_folder(spark, "onboarding"))
    if not workspace.catalog.exists():
        restore_catalog_and_suites(workspace, data_dir)
    with temporary_tables(spark) as store:
        return onboard(
            _load_exports(workspace, data_dir, store), workspace, datetime.now(UTC)
        )


def discover_column_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate join keys between the exported datasets based on value overlap."""
    with temporary_tables(spark) as store:
        exports = _load_exports(
            Workspace(spark, scratch_folder(spark, "links")), data_dir, store
        )
        return compute_column_overlap(exports.tables, exports.under_own_names)
