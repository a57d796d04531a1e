"""Exact counts and bottom-k values, computed without holding whole input partitions in memory."""

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array
from pyspark.sql.pandas.types import from_arrow_schema

from loanlens.functions.names import column
from loanlens.session import add_package_to_worker_path

# Target number of distinct rows per aggregation task, regardless of input size.
ROWS_PER_TASK = 400_000

_VALUE_COLUMN_BY_TYPE = {"string": "value_text", "double": "value_number"}
_VIOLATION_COUNTS_SCHEMA = pa.schema(
    {
        "position": pa.int32(),
        "element_count": pa.int64(),
        "missing_count": pa.int64(),
        "unexpected_count": pa.int64(),
        "value_text": pa.string(),
        "value_number": pa.float64(),
        "copies": pa.int64(),
    }
)


def _count_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
        yield from groups.aggregate([([], "count_all")]).to_batches()


def count_copies(df: DataFrame, row_count: int) -> DataFrame:
    """Return the ``count`` of each distinct row in up to ``row_count`` high-cardinality rows.

    A plain ``groupBy`` holds all distinct rows of an input split in memory, which can be many
    millions for narrow columns. This pre-aggregates only within each Arrow batch, which is enough
    to limit skew from frequent values, then scales the shuffle partition count to the row count.
    """
    keys = [column(name) for name in df.columns]
    if row_count <= ROWS_PER_TASK:
        return df.groupBy(keys).count()
    spark = df.sparkSession
    add_package_to_worker_path(spark)
    schema = df.schema.toNullable().add("count_all", "long")
    batch_counts_df = df.mapInArrow(_count_within_batches, schema)
    num_partitions = max(
        math.ceil(row_count / ROWS_PER_TASK), spark.sparkContext.defaultParallelism
    )
    return (
        batch_counts_df.repartition(num_partitions, *keys)
        .groupBy(keys)
        .agg(F.sum("count_all").alias("count"))
    )


def _unzip_arrays(arrays: pa.ListArray, width: int) -> Iterator[pa.Array]:
    values = arrays.flatten()
    return (values.take(np.arange(index, len(values), width)) for index in range(width))


def _count_batch_violations(
    batches: Iterator[pa.RecordBatch], layout: Mapping[str, Sequence[int]], size: int
) -> Iterator[pa.RecordBatch]:
    num_checks, bottom_k = len(layout["missing"]), {}
    element_counts, missing_counts, unexpected_counts = np.zeros(
        (3, num_checks), np.int64
    )
    for batch in batches:
        row_weights = batch["copies"].to_numpy()
        element_counts += row_weights.sum()
        missing_counts += row_weights @ np.asarray(batch["missing"].flatten()).reshape(
            -1, num_checks
        )
        for field in layout.keys() - {"missing"}:
            for position, values in zip(
                layout[field], _unzip_arrays(batch[field], len(layout[field]))
            ):
                if values.null_count < len(values):
                    violation_weights = row_weights[np.asarray(values.is_valid())]
                    unexpected_counts[position] += violation_weights.sum()
                    violations = pa.table(
                        {field: values.drop_null(), "copies": violation_weights}
                    )
                    violations = pa.concat_tables(
                        [bottom_k.get(position, violations[:0]), violations]
                    )
                    indices = pc.bottom_k_unstable(
                        violations[field].combine_chunks(), size
                    )
                    bottom_k[position] = violations.take(indices)
    totals = pa.table(
        [np.arange(num_checks), element_counts, missing_counts, unexpected_counts],
        _VIOLATION_COUNTS_SCHEMA.names[:4],
    )
    parts = [_VIOLATION_COUNTS_SCHEMA.empty_table(), totals]
    for position, violations in bottom_k.items():
        parts.append(
            violations.append_column("position", pa.repeat(position, len(violations)))
        )
    yield from pa.concat_tables(parts, promote_options="permissive").cast(
        _VIOLATION_COUNTS_SCHEMA
    ).to_batches()


def count_violations(
    df: DataFrame, copies: Column, checks: Sequence[tuple[Column, Column]], size: int
) -> DataFrame:
    """Count violations per partition and check, in one pass and without sorting.

    For each ``position`` in ``checks``, one row holds the partition's ``element_count``,
    ``missing_count`` and ``unexpected_count``. Up to ``size`` more rows hold the smallest invalid
    values, in ``value_text`` or ``value_number``, with their weights in ``copies``.

    Args:
        df: The rows to validate.
        copies: The row weight, i.e. the number of occurrences that each row represents.
        checks: Pairs of a missing-value flag and the cell's string or double value, which must
            be null unless it violates the check.
        size: The number of invalid values needed in the final result.
    """
    missing_flags, invalid_values = zip(*checks)
    exprs_by_field = {"missing": dict(enumerate(missing_flags))}
    for position, (_, dtype) in enumerate(df.select(*invalid_values).dtypes):
        if dtype != "void":
            exprs_by_field.setdefault(_VALUE_COLUMN_BY_TYPE[dtype], {})[position] = (
                invalid_values[position]
            )
    # Serialising rows to Python has a high per-column cost, so pack the values into a few arrays.
    arrays = [
        array(*exprs.values()).alias(field) for field, exprs in exprs_by_field.items()
    ]
    layout = {field: list(exprs) for field, exprs in exprs_by_field.items()}
    add_package_to_worker_path(df.sparkSession)
    return df.select(copies.cast("long").alias("copies"), *arrays).mapInArrow(
        partial(_count_batch_violations, layout=layout, size=max(size, 1)),
        from_arrow_schema(_VIOLATION_COUNTS_SCHEMA),
    )
