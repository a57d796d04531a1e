"""Restore a snapshot into the folder layout the stages expect, without modifying any rows."""

from functools import partial

from pyspark.sql import SparkSession

from loanlens.datasets import DATASETS, Dataset
from loanlens.plans.stages.extracts import raw_path
from loanlens.plans.stages.workspace import Workspace
from loanlens.session import run_concurrently
from loanlens.sources.csv_files import write_csv
from loanlens.sources.files import Folder
from loanlens.sources.snapshot import read_as_stored, read_table
from loanlens.sources.stores import read_catalog


def restore_snapshot(
    spark: SparkSession,
    data_dir: str,
    root: str,
    catalog: bool = True,
    suites: bool = True,
) -> Workspace:
    """Restore a snapshot's raw datasets as CSV, and optionally its catalog and suites, to ``root``.

    Raises:
        FileExistsError: If ``root`` is not empty.
    """
    if Folder(spark, root).names():
        raise FileExistsError(
            f"A snapshot is restored only into an empty folder, not {root}"
        )
    workspace = Workspace(spark, root)

    def restore_extract(dataset: Dataset) -> None:
        df = read_as_stored(spark, data_dir, dataset.name)
        write_csv(df, f"{root}/{raw_path(dataset)}")

    tasks = [partial(restore_extract, dataset) for dataset in DATASETS.values()]
    if catalog:
        tasks.append(lambda: workspace.catalog.save(read_catalog(spark, data_dir)))
    if suites:
        tasks.append(
            lambda: workspace.suites.save(read_table(spark, data_dir, "stored_rules"))
        )
    run_concurrently(spark, lambda task: task(), tasks)
    return workspace


def restore_catalog_and_suites(workspace: Workspace, data_dir: str) -> None:
    """Restore a snapshot's stored suites and then its catalog into a workspace."""
    workspace.suites.save(read_table(workspace.spark, data_dir, "stored_rules"))
    workspace.catalog.save(read_catalog(workspace.spark, data_dir))
