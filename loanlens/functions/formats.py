"""Number formatting for reports. All formats round half to even and render null as ``Unknown``."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_number,
    isnan,
    lit,
    regexp_replace,
    replace,
    when,
)

UNKNOWN = "Unknown"


def fill_unknown(value: Column) -> Column:
    """Cast the value to a string, replacing null with ``Unknown``."""
    return coalesce(value.cast("string"), lit(UNKNOWN))


def _format_with_commas(number: Column, decimals: int) -> Column:
    # format_number rounds a double's exact value; format_string rounds its shortest representation.
    formatted = replace(
        format_number(number, decimals), lit("\N{INFINITY}"), lit("inf")
    )
    # format_number still zero-pads that representation, so convert large numbers to exact decimals.
    integer_part = number.try_cast("bigint")
    exact_decimal = integer_part.cast("decimal(19, 0)") + (
        number - integer_part
    ).try_cast("decimal(14, 13)")
    is_large = (F.abs(number) >= 1e12) & (F.abs(number) < 2.0**63)
    return (
        when(isnan(number), "nan")
        .when(is_large, format_number(exact_decimal, decimals))
        .otherwise(formatted)
    )


def _format_without_commas(number: Column, decimals: int) -> Column:
    return replace(_format_with_commas(number, decimals), lit(","))


def format_amount(amount: Column) -> Column:
    """Format an amount with two decimal places, e.g. ``12,345.68``."""
    return fill_unknown(_format_with_commas(amount, 2))


def format_currency(amount: Column) -> Column:
    """Format an amount as dollars, e.g. ``$12,345.68`` or ``$-5.00``."""
    return fill_unknown(concat(lit("$"), _format_with_commas(amount, 2)))


def format_whole_amount(amount: Column) -> Column:
    """Format an amount with no decimal places, e.g. ``1,234,568``."""
    return fill_unknown(_format_with_commas(amount, 0))


def format_percent(fraction: Column, decimals: int = 2) -> Column:
    """Format a fraction as a percentage with no thousands separator, e.g. ``13.25%`` or ``12%``."""
    return fill_unknown(
        concat(_format_without_commas(fraction * 100, decimals), lit("%"))
    )


def format_two_digits(number: Column) -> Column:
    """Format a number as an integer zero-padded to two digits, e.g. ``06``, ``42`` or ``120``."""
    return fill_unknown(
        regexp_replace(_format_without_commas(number, 0), r"\A\d\z", "0$0")
    )
