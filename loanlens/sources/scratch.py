"""Persist intermediate results to shared storage so that they survive executor loss."""

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from itertools import count
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from loanlens.sources.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def _scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="loanlens-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return f"{checkpoint_dir.rstrip('/')}/loanlens"


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under ``spark.checkpoint.dir``.

    Lazy DataFrames may still read from it, so cleanup is left to the folder's retention policy.
    """
    return f"{_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as Parquet to a new path and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize a DataFrame as Parquet, giving later scans column pruning and size statistics."""
    return write_and_read(df, scratch_folder(df.sparkSession, prefix))


def read_in_one_scan(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Read materialized tables in one scan, as a union would repeat downstream codegen for each."""
    files = (file for df in (first, *others) for file in df.inputFiles()[:1])
    folders = [unquote(file.rpartition("/")[0]) for file in files]
    return first.sparkSession.read.schema(first.schema).parquet(*folders)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that materializes DataFrames as temporary tables, deleted on exit."""
    folder = Folder(spark, _scratch_root(spark))
    with folder.staging() as staging:
        yield lambda df: write_and_read(
            df, f"{folder.path}/{staging}/{uuid.uuid4().hex}"
        )


@contextmanager
def resumable_tables(
    spark: SparkSession, notes: Folder, table_count: int
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Like ``temporary_tables``, but keep a complete sequence of tables for reuse after a failure.

    Once ``table_count`` tables are written, a completion marker is created in ``notes``. A retry
    with the same folder reads the tables back in order without recomputing them, or rewrites them
    all if any file is missing. Tables from previous attempts are left to the scratch folder's
    retention policy.
    """
    scratch = Folder(spark, _scratch_root(spark))
    table_numbers = count(1)

    def get_marker_path(name: str) -> str:
        return f"{name}/{scratch.size(name)}"

    def is_complete(name: str) -> bool:
        return scratch.has(name) and notes.has(get_marker_path(name))

    def read_next(name: str, df: DataFrame) -> DataFrame:
        return spark.read.schema(df.schema).parquet(
            f"{scratch.path}/{name}/{next(table_numbers)}"
        )

    def write_next(name: str, df: DataFrame) -> DataFrame:
        table_number = next(table_numbers)
        stored_df = write_and_read(df, f"{scratch.path}/{name}/{table_number}")
        if table_number == table_count:
            notes.touch(get_marker_path(name))
        return stored_df

    if previous_staging := next(filter(is_complete, notes.names()), None):
        yield partial(read_next, previous_staging)
    else:
        with scratch.staging(keep_on_error=lambda: is_complete(staging)) as staging:
            yield partial(write_next, staging)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly write a narrow DataFrame to a reliable checkpoint, preserving its partitioning."""
    _scratch_root(df.sparkSession)
    return df.checkpoint()
