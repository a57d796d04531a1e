"""Queries that run the stages and exports on a snapshot restored into an isolated folder."""

import logging
import uuid
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit, when

from loanlens.datasets import CUSTOMERS, LOANS
from loanlens.operators.cleaning import nullify_missing
from loanlens.operators.frames import union_by_name
from loanlens.operators.rules import RULE_KEY, with_numeric_bounds
from loanlens.plans.cleaning.tables import LoanBook
from loanlens.plans.reports.marts import MARTS, stack_marts
from loanlens.plans.stages import exports, jobs
from loanlens.plans.stages.extracts import Extracts
from loanlens.plans.stages.restore import restore_snapshot
from loanlens.plans.stages.run import (
    Stage,
    StageFailed,
    find_outputs,
    run_all,
    run_stage,
)
from loanlens.plans.stages.workspace import Workspace
from loanlens.session import run_concurrently
from loanlens.sources.csv_files import export_csv, read_csv, read_raw_csv, write_csv
from loanlens.sources.scratch import scratch_folder, temporary_tables
from loanlens.sources.snapshot import read_table, read_tables
from loanlens.sources.tables import ParquetTables, TypedTables

logger = logging.getLogger(__name__)


def _run_stages(workspace: Workspace, *steps: tuple[Stage, datetime]) -> None:
    with temporary_tables(workspace.spark) as materialize:
        extracts = Extracts.of_raw_zone(workspace, workspace.root, materialize)
        for stage, run_time in steps:
            run_stage(stage, extracts, workspace, run_time)


def load_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 1: describe every raw column and upsert the metadata into the stored catalog."""
    workspace = restore_snapshot(
        spark, data_dir, scratch_folder(spark, "run"), suites=False
    )
    _run_stages(workspace, (Stage.LOAD_METADATA, datetime.now(UTC)))
    return workspace.catalog.load().entries()


def profile_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 2: infer rules for the catalogued columns and merge them into the stored suites."""
    workspace = restore_snapshot(spark, data_dir, scratch_folder(spark, "run"))
    _run_stages(workspace, (Stage.PROFILE_DATASETS, datetime.now(UTC)))
    return with_numeric_bounds(workspace.suites.load())


def run_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 3: validate the raw datasets against their suites and archive the results."""
    workspace = restore_snapshot(
        spark, data_dir, scratch_folder(spark, "run"), catalog=False
    )
    run_time = datetime.now(UTC)
    _run_stages(workspace, (Stage.RUN_QUALITY_CHECKS, run_time))
    results = workspace.results.documents(run_time).select(
        "dataset_name", inline("results")
    )
    return results.drop("min_value", "max_value", "regex", "offenders")


def archive_check_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, overwrite the rules and validate again.

    Returns the rules, results and sample failing values of both runs, read only from the archive.
    """
    workspace = restore_snapshot(spark, data_dir, scratch_folder(spark, "run"))
    first_run_time = datetime.now(UTC)
    second_run_time = first_run_time + timedelta(seconds=1)
    _run_stages(
        workspace,
        (Stage.RUN_QUALITY_CHECKS, first_run_time),
        (Stage.PROFILE_DATASETS, second_run_time),
        (Stage.RUN_QUALITY_CHECKS, second_run_time),
    )
    is_first_run = col("run_at") == lit(f"{first_run_time:%Y-%m-%d %H:%M:%S}").cast(
        "timestamp_ntz"
    )
    return with_numeric_bounds(workspace.results.evidence()).select(
        when(is_first_run, 1).otherwise(2).alias("run_no"),
        *RULE_KEY,
        *("sample_no", "min_value", "max_value", "regex"),
        *("success", "element_count", "unexpected_count", "value_text", "value_number"),
    )


def clean_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 4: publish each cleaned dataset as a table and as CSV, and compare the two."""
    root = scratch_folder(spark, "run")
    workspace = restore_snapshot(spark, data_dir, root, catalog=False, suites=False)
    _run_stages(workspace, (Stage.CLEAN_AND_PUBLISH, datetime.now(UTC)))
    return jobs.compare_copies(workspace)


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 5: reload the published files and overwrite the four mart tables."""
    workspace = Workspace(spark, scratch_folder(spark, "run"))
    jobs.publish_cleaned(workspace, read_tables(spark, data_dir))
    return stack_marts(jobs.rebuild_marts(workspace))


def end_to_end_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all five stages and return the row count of each output."""
    root = restore_snapshot(spark, data_dir, scratch_folder(spark, "run")).root
    return run_all(spark, root, root, datetime.now(UTC))


def resume_after_stop(
    spark: SparkSession, data_dir: str, stop_at: Stage = Stage.CLEAN_AND_PUBLISH
) -> DataFrame:
    """Test recovery: interrupt a run before ``stop_at``, record which outputs exist, and resume."""
    workspace = restore_snapshot(spark, data_dir, scratch_folder(spark, "run"))
    root, run_time = workspace.root, datetime.now(UTC)

    def inject_failure(stage: Stage) -> None:
        if stage is stop_at:
            raise InterruptedError("Stopped for a recovery drill")

    try:
        run_all(spark, root, root, run_time, before_stage=inject_failure)
    except StageFailed as error:
        if not isinstance(error.__cause__, InterruptedError):
            raise
        logger.warning("%s: %s", error, error.__cause__)
    outputs_at_stop = find_outputs(workspace, run_time).withColumnRenamed(
        "exists", "existed_at_stop"
    )
    return run_all(spark, root, root, run_time).join(
        outputs_at_stop, ["stage_no", "output_name"]
    )


def csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the raw loans, including multi-line notes, as CSV and read them back losslessly."""
    loans = nullify_missing(read_table(spark, data_dir, LOANS.name))
    path = f"{output_dir or scratch_folder(spark, 'export')}/{LOANS.file_name}"
    export_csv(loans, path)
    return read_csv(spark, path, loans.schema)


def csv_block_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw loans and read them back with the block reader used for all raw files."""
    path = scratch_folder(spark, "export")
    write_csv(nullify_missing(read_table(spark, data_dir, LOANS.name)), path)
    return nullify_missing(read_raw_csv(spark, path, LOANS.schema))


def csv_export_marts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the four marts as sorted CSV, each to its own path, for a dashboard tool."""
    export_dir = output_dir or scratch_folder(spark, "export")
    paths = {mart: f"{export_dir}/{mart.name}.csv" for mart in MARTS}
    exported_marts = exports.export_marts(
        LoanBook.from_snapshot(spark, data_dir), paths
    )
    return exports.with_export_row_numbers(exported_marts)


def typed_table_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load cleaned customers and loans into tables with declared types, without truncation."""
    book = LoanBook.from_snapshot(spark, data_dir)
    root = scratch_folder(spark, "typed")
    tables = TypedTables(spark, f"loans_{uuid.uuid4().hex}", f"{root}/database")
    rejects = ParquetTables(spark, f"{root}/set_aside")
    reports = run_concurrently(
        spark,
        lambda dataset: exports.load_typed_table(
            tables, rejects, dataset.table_name, book.load(dataset)
        ),
        (CUSTOMERS, LOANS),
    )
    return union_by_name(reports)
