"""Schema-agnostic cleaning transformations. All are shuffle-free and support streaming."""

from collections import Counter
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from loanlens.functions.names import column, normal_name
from loanlens.functions.values import missing_to_null


def nullify_missing(df: DataFrame, markers: bool = True) -> DataFrame:
    """Convert NaN and, if ``markers`` is set, empty strings and missing-value markers to null."""
    return df.select(
        [
            missing_to_null(field.name, field.dataType, markers).alias(field.name)
            for field in df.schema
        ]
    )


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Trim and lowercase column names, replacing spaces with underscores.

    Raises:
        ValueError: If two columns normalize to the same name.
    """
    names = [normal_name(name) for name in df.columns]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise ValueError(f"Several headers normalise to: {', '.join(duplicates)}")
    return df.toDF(*names)


def has_non_null_keys(keys: Sequence[str]) -> Column:
    """Return a predicate that is true when all key columns are non-null."""
    return reduce(and_, (column(key).isNotNull() for key in keys), lit(True))


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows with any null key. Unlike ``dropna``, this is pushed down to Parquet scans."""
    return df.filter(has_non_null_keys(keys))
