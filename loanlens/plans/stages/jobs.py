"""The five pipeline stages. Each is idempotent and builds on the stored output of earlier ones."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from loanlens.datasets import DATASETS, LOANS, Dataset
from loanlens.functions.formats import fill_unknown
from loanlens.functions.values import to_number
from loanlens.operators.profiling import count_nulls
from loanlens.operators.rules import infer_rules, merge_rules
from loanlens.operators.validation import with_dataset_placeholders
from loanlens.plans.cleaning.tables import LoanBook, clean_dataset
from loanlens.plans.reports.marts import publish_marts
from loanlens.plans.stages.extracts import Extracts
from loanlens.plans.stages.workspace import Workspace
from loanlens.session import run_concurrently
from loanlens.sources.csv_files import export_csv, read_csv, with_expected_types

RULE_REPORT_TABLE = "rule_report"
CLEANED_TABLES = [dataset.table_name for dataset in DATASETS.values()]


def update_catalog(workspace: Workspace, extracts: Extracts) -> None:
    """Stage 1: register the datasets and upsert their column metadata."""
    catalog = workspace.catalog.load().register(extracts.paths)
    workspace.catalog.save(catalog.upsert_columns(extracts.description))


def update_suites(workspace: Workspace, extracts: Extracts) -> None:
    """Stage 2: infer rules for the catalogued columns and merge them into the stored suites.

    Also copies the inferred rules to the catalog and writes a report of each column's rules.
    """
    catalog = workspace.catalog.load()
    column_metadata = extracts.description
    inferred_rules = infer_rules(catalog.listed(column_metadata))
    merged_rules = merge_rules(workspace.suites.load().drop("origin"), inferred_rules)
    workspace.suites.save(with_dataset_placeholders(merged_rules, extracts.paths))
    catalog = workspace.catalog.save(catalog.attach_rules(column_metadata))
    workspace.tables.replace(
        RULE_REPORT_TABLE, catalog.rule_report(workspace.suites.load())
    )


def check_quality(workspace: Workspace, extracts: Extracts, run_time: datetime) -> None:
    """Stage 3: validate the raw datasets and archive the results. Rule failures are non-blocking."""
    results = with_dataset_placeholders(
        extracts.validate(workspace.suites.load()), extracts.paths
    )
    run_timestamp = lit(f"{run_time:%Y-%m-%d %H:%M:%S}").cast("timestamp_ntz")
    workspace.results.save(results.withColumn("run_at", run_timestamp))


def publish_cleaned(workspace: Workspace, raw: Mapping[str, DataFrame]) -> None:
    """Stage 4: overwrite each cleaned table and then, only on success, its CSV copy.

    Non-numeric values in numeric columns are preserved until this stage, which casts them to null.
    The loan term is published as a string, with ``Unknown`` for unparseable terms.
    """

    def publish_dataset(dataset: Dataset) -> None:
        cleaned_df = clean_dataset(
            with_expected_types(raw[dataset.name], dataset.schema), dataset
        )
        if dataset is LOANS:
            cleaned_df = cleaned_df.withColumn(
                "loan_term", fill_unknown(col("loan_term"))
            )
        written_df = workspace.tables.replace(dataset.table_name, cleaned_df)
        export_csv(written_df, workspace.published_path(dataset))

    run_concurrently(workspace.spark, publish_dataset, DATASETS.values())


def _read_csv_copy(
    workspace: Workspace, dataset: Dataset, tables: Mapping[str, DataFrame]
) -> DataFrame:
    schema = tables[dataset.table_name].schema
    return read_csv(workspace.spark, workspace.published_path(dataset), schema)


def compare_copies(workspace: Workspace) -> DataFrame:
    """Return per-column row and null counts for each published table and its CSV copy."""
    tables = workspace.read_tables(CLEANED_TABLES)
    csv_copies = {
        dataset.table_name: _read_csv_copy(workspace, dataset, tables)
        for dataset in DATASETS.values()
    }
    join_keys = ["table_name", "column_name"]
    table_counts = count_nulls(tables).toDF(*join_keys, "table_rows", "table_nulls")
    return table_counts.join(
        count_nulls(csv_copies).toDF(*join_keys, "csv_rows", "csv_empty"), join_keys
    )


def read_published_book(workspace: Workspace) -> LoanBook:
    """Return a ``LoanBook`` that reads the cleaned tables losslessly from their CSV copies."""
    tables = workspace.read_tables(CLEANED_TABLES)

    def load_dataset(dataset: Dataset) -> DataFrame:
        df = _read_csv_copy(workspace, dataset, tables)
        if dataset is LOANS:
            df = df.withColumn("loan_term", to_number(col("loan_term")))
        return df

    return LoanBook(load_dataset)


def rebuild_marts(workspace: Workspace) -> dict[str, DataFrame]:
    """Stage 5: rebuild the four mart tables from the published files and return them."""
    return publish_marts(read_published_book(workspace), workspace.tables)
