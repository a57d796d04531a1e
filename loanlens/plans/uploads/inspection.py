"""Loading, auditing and header mapping for uploads, which are stored as one row per file."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from loanlens.datasets import DATASETS, Dataset
from loanlens.operators import csv_text
from loanlens.operators.ordering import get_latest_per_key
from loanlens.sources.scratch import materialize
from loanlens.sources.tables import TableStore

# For each path, the upload that sorts last by these columns supersedes the others.
UPLOAD_ORDER = ["arrived_at", "file_id"]


def get_latest_uploads(files: DataFrame) -> DataFrame:
    """Return ``file_path``, ``arrived_at`` and ``file_id`` of the latest upload for each path."""
    return get_latest_per_key(
        files.select("file_path", *UPLOAD_ORDER), ["file_path"], UPLOAD_ORDER
    )


def load_uploads(
    files: DataFrame, dataset: Dataset, table_store: TableStore
) -> DataFrame:
    """Parse a dataset's files into its raw columns, all as strings, plus ``file_id``.

    Each file is parsed once. Malformed records are quarantined in the ``DATASET_malformed`` table.
    """
    contents = files.filter(col("dataset_name") == dataset.name).select(
        "file_id", "csv_text"
    )
    records = materialize(
        csv_text.parse_named_columns(contents, dataset.schema.names), "uploads"
    )
    table_store.replace(f"{dataset.name}_malformed", csv_text.malformed(records))
    return csv_text.well_formed(records)


def audit_uploads(files: DataFrame) -> DataFrame:
    """Report each file's header field count, record counts by status and whether it is current."""
    counts = csv_text.count_records(files.select("file_id", "csv_text"))
    latest = get_latest_uploads(files).select("file_id", lit(True).alias("is_current"))
    audit = (
        files.select("file_id")
        .join(counts, "file_id", "left")
        .join(latest, "file_id", "left")
    )
    return audit.fillna(0).fillna(False)


def map_headers(files: DataFrame) -> DataFrame:
    """Map each header field to its cleaned column name, or to null if the column is dropped."""
    name = col("normal_name")
    rename_expr = when(lit(False), name)
    for dataset in DATASETS.values():
        for old, new in {**dataset.renames, **dict.fromkeys(dataset.dropped)}.items():
            rename_expr = rename_expr.when(
                (col("dataset_name") == dataset.name) & (name == old), new
            )
    final_name = rename_expr.otherwise(name).alias("final_name")
    headers = csv_text.explode_header_columns(files)
    return headers.select(
        "file_id", "column_no", "raw_name", name, final_name, "collides"
    )
