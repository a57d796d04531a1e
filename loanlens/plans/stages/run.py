"""Pipeline orchestration: catalog, profile, validate, clean and report on the six raw files."""

import logging
from collections.abc import Callable
from datetime import datetime
from enum import IntEnum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, count, inline, lit

from loanlens.datasets import DATASETS, RAW_ZONE
from loanlens.operators.catalog import COLUMN_ATTRIBUTES
from loanlens.operators.csv_records import STORED_TABLES
from loanlens.operators.frames import (
    create_local_df,
    union_by_name,
    union_with_source_label,
)
from loanlens.operators.rules import COLUMN_KEY, RULE_KEY, with_numeric_bounds
from loanlens.operators.validation import with_dataset_placeholders
from loanlens.plans.reports.marts import MARTS
from loanlens.plans.stages import jobs
from loanlens.plans.stages.extracts import Extracts
from loanlens.plans.stages.workspace import Workspace
from loanlens.sources.files import Folder, listing_fingerprint
from loanlens.sources.scratch import resumable_tables
from loanlens.sources.tables import TableStore

logger = logging.getLogger(__name__)

_CATALOG_TABLES = ["catalog_datasets", "catalog_columns"]
_MART_TABLES = [mart.name for mart in MARTS]


class Stage(IntEnum):
    """Pipeline stages in execution order."""

    LOAD_METADATA = 1
    PROFILE_DATASETS = 2
    RUN_QUALITY_CHECKS = 3
    CLEAN_AND_PUBLISH = 4
    BUILD_MARTS = 5


class StageFailed(RuntimeError):
    """Raised when a stage fails, with the original error as its cause. Later stages are not run."""

    def __init__(self, stage: Stage):
        super().__init__(f"Stage {stage.value} ({stage.name.lower()}) failed")
        self.stage = stage


def run_stage(
    stage: Stage, extracts: Extracts, workspace: Workspace, run_time: datetime
) -> None:
    """Run a single stage using the stored output of earlier stages."""
    match stage:
        case Stage.LOAD_METADATA:
            jobs.update_catalog(workspace, extracts)
        case Stage.PROFILE_DATASETS:
            jobs.update_suites(workspace, extracts)
        case Stage.RUN_QUALITY_CHECKS:
            jobs.check_quality(workspace, extracts, run_time)
        case Stage.CLEAN_AND_PUBLISH:
            jobs.publish_cleaned(workspace, extracts.tables)
        case Stage.BUILD_MARTS:
            jobs.rebuild_marts(workspace)


def onboard(extracts: Extracts, workspace: Workspace, run_time: datetime) -> DataFrame:
    """Run stages 1 to 3 on arbitrary datasets and return their metadata and validation results.

    The output has one row per column and rule, with the column attributes, rule parameters and
    result. A column without rules has one row, and a rule without a column has null attributes.
    """
    for stage in (
        Stage.LOAD_METADATA,
        Stage.PROFILE_DATASETS,
        Stage.RUN_QUALITY_CHECKS,
    ):
        run_stage(stage, extracts, workspace, run_time)
    results = workspace.results.documents(run_time).select(
        "dataset_name", inline("results")
    )
    extract_results = results.filter(col("dataset_name").isin(*extracts.paths))
    rule_origins = workspace.suites.load().select(*RULE_KEY, "origin")
    rule_results = with_numeric_bounds(extract_results).join(rule_origins, RULE_KEY)
    column_results = extracts.description.select(*COLUMN_KEY, *COLUMN_ATTRIBUTES).join(
        rule_results, COLUMN_KEY, "full"
    )
    metric_columns = ["success", "element_count", "missing_count", "unexpected_count"]
    return column_results.select(
        *RULE_KEY,
        *COLUMN_ATTRIBUTES,
        "origin",
        "min_value",
        "max_value",
        "regex",
        *metric_columns,
    )


def run_all(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    run_time: datetime,
    tables: TableStore | None = None,
    before_stage: Callable[[Stage], None] | None = None,
) -> DataFrame:
    """Run all five stages and return the row count of each stored output.

    ``run_time`` identifies the run. Each completed stage writes a marker file to the output folder,
    so retrying with the same ``run_time`` resumes from the failed stage. A retry also reuses the
    previously parsed records, unless a raw file has changed.

    Args:
        spark: The Spark session.
        input_dir: The folder containing the raw zone.
        output_dir: The folder for all outputs. May be the same as ``input_dir``.
        run_time: The timestamp used to name the validation results, at second precision.
        tables: The store for published tables. Defaults to Parquet in the output folder.
        before_stage: Hook called before each stage. It can send a notification or raise to abort.

    Raises:
        StageFailed: If a stage fails. Failed validation rules do not stop the run.
    """
    workspace = Workspace(spark, output_dir, tables)
    checkpoint_dir = Folder(spark, f"{output_dir}/runs/{run_time:%Y%m%d_%H%M%S}")
    pending_stages = [
        stage for stage in Stage if not checkpoint_dir.has(f"{stage.name.lower()}.done")
    ]
    fingerprint = listing_fingerprint(spark, f"{input_dir}/{RAW_ZONE}")
    parsed_dir = Folder(spark, f"{checkpoint_dir.path}/parsed-{fingerprint}")
    with resumable_tables(spark, parsed_dir, STORED_TABLES) as materialize:
        extracts = Extracts.of_raw_zone(workspace, input_dir, materialize)
        for stage in pending_stages:
            logger.info("Stage %d (%s) begins", stage, stage.name.lower())
            try:
                if before_stage:
                    before_stage(stage)
                run_stage(stage, extracts, workspace, run_time)
            except Exception as error:
                raise StageFailed(stage) from error
            checkpoint_dir.touch(f"{stage.name.lower()}.done")
    return count_outputs(workspace, run_time)


def _count_rows(tables: dict[str, DataFrame]) -> DataFrame:
    counts = {
        name: df.agg(count("*").alias("row_count")) for name, df in tables.items()
    }
    return union_with_source_label(counts, "output_name")


def count_outputs(workspace: Workspace, run_time: datetime) -> DataFrame:
    """Return a completed run's row count per output and failed rule count per validated dataset."""
    catalog = workspace.catalog.load()
    output_name = col("dataset_name").alias("output_name")
    rules = workspace.suites.load().filter(col("dataset_name").isin(*DATASETS))
    stage_counts = [
        _count_rows(dict(zip(_CATALOG_TABLES, (catalog.datasets, catalog.columns)))),
        with_dataset_placeholders(rules, DATASETS)
        .groupBy(output_name)
        .agg(count("rule").alias("row_count")),
        workspace.results.documents(run_time).select(
            output_name,
            array_size("results").alias("row_count"),
            col("unsuccessful_expectations").alias("failed_count"),
        ),
        _count_rows(workspace.read_tables(jobs.CLEANED_TABLES)),
        _count_rows(workspace.read_tables(_MART_TABLES)),
    ]
    return union_by_name(
        df.select(lit(stage.value).alias("stage_no"), "*")
        for stage, df in zip(Stage, stage_counts)
    )


def find_outputs(workspace: Workspace, run_time: datetime) -> DataFrame:
    """List a run's expected outputs, with an ``exists`` flag for those currently in storage."""
    outputs = [
        dict.fromkeys(_CATALOG_TABLES, workspace.catalog.exists()),
        {name: workspace.suites.exists(name) for name in DATASETS},
        {name: workspace.results.exists(name, run_time) for name in DATASETS},
        {name: workspace.tables.exists(name) for name in jobs.CLEANED_TABLES},
        {name: workspace.tables.exists(name) for name in _MART_TABLES},
    ]
    return create_local_df(
        workspace.spark,
        [
            (stage.value, *entry)
            for stage, stage_outputs in zip(Stage, outputs)
            for entry in stage_outputs.items()
        ],
        "stage_no int, output_name string, exists boolean",
    )
