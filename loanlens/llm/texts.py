"""Helpers for running Arrow UDFs on size-bounded text slices and normalizing and hashing words."""

import sys
import unicodedata
import uuid
from collections.abc import Callable, Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType
from xxhash import xxh3_64_intdigest

from loanlens.functions.general import evaluate_once
from loanlens.session import add_package_to_worker_path

# Approximate amount of text that Python processes at a time. A longer text is never split.
SLICE_BYTES = 2 * 2**20

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SPACE = ord(" ")


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with replacement characters."""
    return coalesce(make_valid_utf8(text), lit(""))


def _iter_slices(values: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices of a string or binary array, each about ``SLICE_BYTES`` in size."""
    sizes = pc.binary_length(values).to_numpy()
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // SLICE_BYTES
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], len(values)]):
        yield values[start:end]


def map_slices(
    values: Column, func: Callable[[list], Sequence], return_type: str
) -> Column:
    """Apply ``func`` to slices of a non-null string or binary column using an Arrow UDF.

    ``return_type`` is a DDL type string. This also lowers the Arrow batch size unless the session
    already sets it, because the default lets each task hold several copies of a 64 MB batch.
    """
    spark = SparkSession.active()
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in _iter_slices(batch):
                yield pa.array(func(batch_slice.to_pylist()), arrow_type)

    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, 2 * SLICE_BYTES)
    add_package_to_worker_path(spark)
    return arrow_udf(process_batches, data_type)(values)


def map_texts(
    text: Column | str, func: Callable[[str], object], return_type: str
) -> Column:
    """Apply ``func`` to each text via ``map_slices``, treating null as an empty string."""
    return map_slices(
        sanitize_text(text), lambda texts: list(map(func, texts)), return_type
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as columns, evaluating it only once even if they are filtered on."""
    temp_col = f"_{uuid.uuid4().hex}"
    struct_df = df.withColumn(temp_col, evaluate_once(struct_col))
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def to_code_points(text: str) -> np.ndarray:
    """Convert text to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


@cache
def _build_normalization_table(categories: str) -> np.ndarray:
    characters = map(chr, range(sys.maxunicode + 1))
    normalized = (
        ord(char.lower()[0]) if unicodedata.category(char)[0] in categories else _SPACE
        for char in characters
    )
    return np.fromiter(normalized, "<u4")


def normalize_words(text: str, categories: str) -> str:
    """Return the lowercased words, separated and surrounded by single spaces.

    Args:
        categories: Initials of the Unicode categories treated as word characters, such as ``LM``.
    """
    code_points = _build_normalization_table(categories).take(
        to_code_points(f" {text} ")
    )
    keep_mask = code_points != _SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[0] = True
    return code_points[keep_mask].tobytes().decode("utf-32-le")


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """Compute a 64-bit hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


@cache
def _build_mask_weights(mask: str) -> np.ndarray:
    odd_weights = hash_words(
        [f"{mask} {position}".encode() for position in range(len(mask))]
    ) | np.uint64(1)
    return odd_weights * np.array([bit == "1" for bit in mask], np.uint64)


def hash_windows(hashes: np.ndarray, mask: str) -> np.ndarray:
    """Hash each sliding window of ``len(mask)`` words to 64 bits, ignoring positions masked 0."""
    if len(hashes) < len(mask):
        return hashes[:0]
    return np.correlate(hashes, _build_mask_weights(mask), "valid")
