"""Read text files of any size as numbered blocks, in parallel across input splits."""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, make_valid_utf8

from loanlens.operators.frames import union_by_name
from loanlens.session import run_concurrently, add_package_to_worker_path
from loanlens.sources.files import read_first_bytes

BLOCK_BYTES = 2 * 2**20

_SAMPLE_BYTES = 2**16
_BLOCK_SCHEMA = "dataset_name string, file_id string, block_no long, text binary"


def _iter_line_runs(
    batches: Iterator[pa.RecordBatch], separator: bytes
) -> Iterator[tuple[tuple, bytes]]:
    """Concatenate consecutive lines from the same split, prefixing each with the separator."""
    for batch in batches:
        *keys, lines = batch.columns
        key_changes = [
            pc.not_equal(key[1:], key[:-1]).to_numpy(zero_copy_only=False)
            for key in keys
        ]
        offsets = [0, *(np.flatnonzero(np.any(key_changes, axis=0)) + 1)]
        runs = pa.ListArray.from_arrays([*offsets, len(batch)], lines)
        for offset, run in zip(
            offsets, pc.binary_join(runs, pa.scalar(separator, lines.type))
        ):
            yield tuple(key[offset].as_py() for key in keys), separator + run.as_py()


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], dataset: str, separator: bytes
) -> Iterator[pa.RecordBatch]:
    def build_block(file_path: str, block_no: int, buffer: bytearray) -> pa.RecordBatch:
        values = dataset, file_path, block_no, bytes(buffer if block_no else buffer[1:])
        names = "dataset_name", "file_id", "block_no", "text"
        return pa.RecordBatch.from_pylist([dict(zip(names, values))])

    for (file_path, split_offset), runs in groupby(
        _iter_line_runs(batches, separator), lambda run: run[0]
    ):
        # A split of n bytes has fewer than 2n blocks, so block numbers never collide across splits.
        block_no, buffer = 2 * split_offset, bytearray()
        for _, run in runs:
            buffer += run
            # Cut before a line separator to avoid splitting a multi-byte character.
            while (end := buffer.find(separator, BLOCK_BYTES)) > 0:
                yield build_block(file_path, block_no, buffer[:end])
                del buffer[:end]
                block_no += 1
        yield build_block(file_path, block_no, buffer)


def _blocks(spark: SparkSession, dataset: str, paths: str | Sequence[str]) -> DataFrame:
    """Read files as blocks, splitting lines on either LF or CR and preserving all other bytes.

    Both separators produce the same records, but the more frequent one produces shorter lines.
    """
    separator = "\n"
    text_df = spark.read.text(paths, lineSep=separator)
    for file_path in text_df.inputFiles()[:1]:
        sample = read_first_bytes(spark, file_path, _SAMPLE_BYTES)
        if sample.count(b"\r") > 2 * sample.count(b"\n"):
            separator = "\r"
            text_df = spark.read.text(paths, lineSep=separator)
    line = col("value").cast("binary")
    lines = text_df.select("_metadata.file_path", "_metadata.file_block_start", line)
    lines_to_blocks = partial(
        _iter_blocks, dataset=dataset, separator=separator.encode()
    )
    return lines.mapInArrow(lines_to_blocks, _BLOCK_SCHEMA)


def _with_fixed_splits(df: DataFrame) -> DataFrame:
    """Pin the input splits, which Spark may otherwise resize between scans as executors change."""
    spark, jdf = df.sparkSession, df._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.rdd(), jdf.schema()), spark
    )


def read_blocks(
    spark: SparkSession, paths: Mapping[str, str | Sequence[str]]
) -> DataFrame:
    """Read files into rows of ``dataset_name``, ``file_id`` (the path), ``block_no`` and ``text``.

    Concatenating a file's blocks in order gives its text without the trailing line separator.
    Block boundaries are stable across repeated scans of the result.

    Args:
        paths: Mapping of dataset name to a file, folder or glob, or a list of these.
    """
    add_package_to_worker_path(spark)
    blocks = union_by_name(
        run_concurrently(spark, lambda name: _blocks(spark, name, paths[name]), paths)
    )
    return _with_fixed_splits(blocks).withColumn(
        "text", make_valid_utf8(expr("string(text)"))
    )
