"""Read a snapshot, which is a folder that stores each input table as ``NAME.parquet``."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from loanlens.datasets import DATASETS, TABLE_SCHEMAS
from loanlens.session import run_concurrently

# Cap the micro-batch size so that little work is lost if a stream stops while processing a backlog.
MAX_BATCH_BYTES = 256 * 2**30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, if any; columns missing from the files are null."""
    reader = (
        spark.read.schema(TABLE_SCHEMAS[name]) if name in TABLE_SCHEMAS else spark.read
    )
    return reader.parquet(f"{data_dir}/{name}.parquet")


def read_as_stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with the merged schema of its files, for profiling and data quality checks."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet", mergeSchema=True)


def read_tables(
    spark: SparkSession, data_dir: str, names: Sequence[str] = tuple(DATASETS)
) -> dict[str, DataFrame]:
    """Read tables with their stored schemas, keyed by name. Defaults to the six raw datasets."""
    return dict(
        zip(
            names,
            run_concurrently(spark, partial(read_as_stored, spark, data_dir), names),
        )
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a file stream, including files that are added later."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    # Use a glob so that the streaming source accepts a single file as well as a folder.
    return reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES).parquet(
        f"{data_dir}/{{{name}.parquet}}"
    )
