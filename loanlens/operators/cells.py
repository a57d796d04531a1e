"""Unpivot tables to one row per cell, so a single scan and aggregation cover all columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    isnan,
    lit,
    octet_length,
    sha2,
    stack,
    timestamp_add,
    timestamp_diff,
    timestamp_micros,
    to_json,
    transform,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    FractionalType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from loanlens.functions.names import column
from loanlens.functions.values import is_marker
from loanlens.operators.frames import create_local_df, union_by_name

# Catalog label for each family of Spark types; all other types map to TEXT.
TYPE_LABELS = (
    (IntegralType, "INTEGER"),
    (FractionalType, "FLOAT"),
    (StringType, "VARCHAR"),
    (BooleanType, "BOOLEAN"),
    ((TimestampType, TimestampNTZType), "TIMESTAMP"),
)

# Two cells in a column are equal if and only if all of these slots match.
VALUE_SLOTS = ("text", "integer", "number")

_DIGEST_LENGTH = 64
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def get_type_label(data_type: DataType) -> str:
    """Return the catalog label for a Spark type."""
    return next(
        (
            label
            for spark_types, label in TYPE_LABELS
            if isinstance(data_type, spark_types)
        ),
        "TEXT",
    )


def _normalize_negative_zero(cell: Column, data_type: DataType) -> Column:
    if isinstance(data_type, ArrayType):
        return transform(
            cell, lambda item: _normalize_negative_zero(item, data_type.elementType)
        )
    return cell + 0.0 if isinstance(data_type, (FloatType, DoubleType)) else cell


def _cell_to_slots(cell: Column, data_type: DataType) -> dict[str, Column]:
    match data_type:
        case StringType():
            return {"text": cell}
        case IntegralType() | BooleanType():
            return {"integer": cell.cast("bigint"), "number": cell.cast("double")}
        case DecimalType():
            return {"text": cell.cast("string"), "number": cell.cast("double")}
        case FractionalType():
            return {"number": cell.cast("double")}
        case TimestampType():
            return {"integer": unix_micros(cell)}
        case TimestampNTZType():
            epoch = lit("1970-01-01").cast(data_type)
            return {"integer": timestamp_diff("MICROSECOND", epoch, cell)}
    return {
        "text": to_json(
            array(_normalize_negative_zero(cell, data_type)), _LOSSLESS_JSON_OPTIONS
        )
    }


def cell_from_slots(data_type: DataType) -> Column:
    """Decode a cell of the given type from its value slots. Numeric types become doubles."""
    match data_type:
        case StringType():
            return col("text")
        case NumericType():
            return col("number")
        case BooleanType():
            return col("integer").cast(data_type)
        case TimestampType():
            return timestamp_micros("integer")
        case TimestampNTZType():
            epoch = lit("1970-01-01").cast(data_type)
            return timestamp_add("MICROSECOND", "integer", epoch)
    return from_json("text", ArrayType(data_type), _LOSSLESS_JSON_OPTIONS)[0]


def hash_long_text() -> Column:
    """Replace long ``text`` values with their SHA-256 digest to make comparisons cheaper."""
    text = col("text")
    return when(octet_length(text) >= _DIGEST_LENGTH, sha2(text, 256)).otherwise(text)


class Cells:
    """An unpivoted (long-format) view of several named tables.

    Args:
        tables: DataFrames keyed by dataset name.
        markers: Whether empty strings and markers such as ``n/a`` count as missing, in addition
            to null and NaN.
        keep: Identifier columns to repeat on every cell row instead of unpivoting.

    Attributes:
        rows: One row per cell: ``column_id``, ``is_null``, ``missing`` and the value slots.
        columns: ``(dataset_name, column_name, stored_type)`` per column, indexed by ``column_id``.
    """

    def __init__(
        self,
        tables: Mapping[str, DataFrame],
        markers: bool = True,
        keep: Sequence[str] = (),
    ):
        self.columns: list[tuple[str, str, str]] = []
        cells_df = union_by_name(
            [self._unpivot(name, df, keep) for name, df in tables.items()]
        )
        is_missing = col("is_null") | isnan("number")
        if markers:
            is_missing = is_missing | (col("text").isNotNull() & is_marker("text"))
        self.rows = cells_df.withColumn("missing", is_missing)

    def _unpivot(self, dataset: str, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        slot_types = zip(VALUE_SLOTS, ("string", "bigint", "double"))
        null_slots = {slot: lit(None).cast(dtype) for slot, dtype in slot_types}
        fields = [field for field in df.schema if field.name not in keep]
        stack_args = []
        for field in fields:
            cell = column(field.name)
            slots = null_slots | _cell_to_slots(cell, field.dataType)
            stack_args += [lit(len(self.columns)), cell.isNull(), *slots.values()]
            self.columns.append((dataset, field.name, get_type_label(field.dataType)))
        cells = stack(lit(len(fields)), *stack_args).alias(
            "column_id", "is_null", *VALUE_SLOTS
        )
        return df.select(*keep, cells)

    def present(self) -> DataFrame:
        """Return the rows for non-missing cells."""
        return self.rows.filter(~col("missing"))

    def labelled(self, summary_df: DataFrame, how: str = "inner") -> DataFrame:
        """Replace ``column_id`` with ``dataset_name``, ``column_name`` and ``stored_type``.

        With ``how="left"``, a column missing from the summary gets one row of nulls.
        """
        labels_df = create_local_df(
            summary_df.sparkSession,
            [(column_id, *label) for column_id, label in enumerate(self.columns)],
            "column_id int, dataset_name string, column_name string, stored_type string",
        )
        return labels_df.join(summary_df, "column_id", how).drop("column_id")
