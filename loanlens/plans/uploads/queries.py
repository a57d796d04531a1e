"""Upload queries over a snapshot folder."""

from pyspark.sql import DataFrame, SparkSession

from loanlens.datasets import LOANS
from loanlens.operators.csv_text import describe_file_columns
from loanlens.plans.uploads.inspection import audit_uploads, load_uploads, map_headers
from loanlens.sources.scratch import scratch_folder
from loanlens.sources.snapshot import read_table
from loanlens.sources.tables import ParquetTables


def csv_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all loan uploads into one table, aligning headers and quarantining malformed records."""
    table_store = ParquetTables(spark, output_dir or scratch_folder(spark, "uploads"))
    return load_uploads(
        read_table(spark, data_dir, "landing_files"), LOANS, table_store
    )


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each uploaded file's structure and whether a later upload has superseded it."""
    return audit_uploads(read_table(spark, data_dir, "landing_files"))


def csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types and catalog flags for each uploaded file, without sampling."""
    files = read_table(spark, data_dir, "landing_files")
    return describe_file_columns(files.select("file_id", "csv_text"))


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map uploaded headers to cleaned column names, reporting dropped columns and collisions."""
    return map_headers(read_table(spark, data_dir, "landing_files"))
