"""Column expressions for parsing missing values, numbers and booleans in CSV data."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnan, octet_length, regexp_extract, when
from pyspark.sql.types import DataType, DoubleType, FloatType, StringType

from loanlens.functions.names import column, quote_identifier

# Missing-value markers used in exports besides the empty string. Case- and whitespace-sensitive.
MISSING_MARKERS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "n/a",
    "nan",
    "null",
)

# Spark's casts also accept "1d", "0x1p3" and "NaN", so validate strings before casting.
_NUMBER_PATTERN = (
    r"\A\s*+[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|(?i:inf(?:inity)?))\s*+\z"
)
_INTEGER_PATTERN = r"\A\s*+[+-]?\d++\s*+\z"


# Cache frequently used expressions, since each step of building one is a call into the JVM.
@cache
def is_marker(name: str) -> Column:
    """Return whether a string column's value is empty or a missing-value marker."""
    markers_sql = ", ".join(f"'{marker}'" for marker in ("", *MISSING_MARKERS))
    max_length = max(map(len, MISSING_MARKERS))
    return expr(
        f"octet_length({quote_identifier(name)}) <= {max_length} AND {quote_identifier(name)} IN ({markers_sql})"
    )


@cache
def missing_to_null(name: str, data_type: DataType, markers: bool = True) -> Column:
    """Convert NaN and, if ``markers`` is set, empty strings and missing-value markers to null."""
    value = column(name)
    if isinstance(data_type, (FloatType, DoubleType)):
        return when(~isnan(value), value)
    if markers and isinstance(data_type, StringType):
        return when(~is_marker(name), value)
    return value


def to_number(text: Column) -> Column:
    """Parse text like ``.5``, `` 1e3 `` or ``inf`` as a double; null for ``12%`` or ``1,000``."""
    # Checking the first byte rejects most non-numeric text and is much cheaper than a regex match.
    may_be_number = (text < ":") | text.startswith("i") | text.startswith("I")
    return when(may_be_number & text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def to_integer(text: Column) -> Column:
    """Parse optionally signed digits as a 64-bit integer; null on invalid input or overflow."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def to_truth(text: Column) -> Column:
    """Parse ``true`` as 1 and ``false`` as 0 (case-insensitive, no trimming); otherwise null."""
    byte_length = octet_length(text)
    is_true = (byte_length == 4) & text.rlike("(?i)true")
    is_false = (byte_length == 5) & text.rlike("(?i)false")
    return when(is_true, 1).when(is_false, 0)


def first_digits(text: Column) -> Column:
    """Extract the first digit sequence as a double, ignoring sign and decimals: ``-1.5y`` is 1."""
    return regexp_extract(text, "[0-9]+", 0).try_cast("double")


def is_finite(number: Column) -> Column:
    """Return whether a double is finite. NaN is excluded because Spark orders it above infinity."""
    return F.abs(number) < float("inf")
