"""Diagnostics for how cleaning affects raw ids, numeric values and row counts."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    translate,
    when,
)

from loanlens.datasets import CUSTOMERS, LOANS
from loanlens.functions.customer_ids import (
    decode_cp866,
    is_bytes_literal,
    literal_bytes,
)
from loanlens.functions.values import first_digits, is_marker, to_number
from loanlens.operators.frames import union_by_name, union_with_source_label
from loanlens.plans.cleaning.tables import decode_customer_ids


def build_id_crosswalk(*raw_tables: DataFrame) -> DataFrame:
    """Map each distinct raw customer id to its bytes, decoded text and cleaned id."""
    raw_id = col("raw_id")
    id_literal = col("customer_id")
    ids = union_by_name(
        table.select(id_literal.alias("raw_id")) for table in raw_tables
    )
    return (
        ids.filter(~is_marker("raw_id"))
        .distinct()
        .withColumn("customer_id", when(is_bytes_literal(raw_id), raw_id))
        .withColumn("bytes", literal_bytes(id_literal))
        .transform(decode_customer_ids)
        .select(
            raw_id,
            isnotnull("bytes").alias("well_formed"),
            translate(F.hex("bytes"), "ABCDEF", "abcdef").alias("bytes_hex"),
            decode_cp866(col("bytes")).alias("decoded_text"),
            "customer_id",
        )
    )


def profile_numeric_formats(
    raw_customers: DataFrame, raw_loans: DataFrame
) -> DataFrame:
    """Return each distinct income, rate and term string with both parsed values and a row count."""
    text = col("cell_text")
    unpivoted = union_by_name(
        table.unpivot([], col_names, "column_name", "cell_text")
        for table, col_names in (
            (raw_customers, ["annual_inc"]),
            (raw_loans, ["int_rate", "term"]),
        )
    )
    grouped = unpivoted.filter(~is_marker("cell_text")).groupBy(
        "column_name", "cell_text"
    )
    return grouped.agg(
        to_number(text).alias("number_value"),
        first_digits(text).alias("first_digits"),
        count("*").alias("row_count"),
    )


def _is_missing(col_name: str) -> Column:
    return col(col_name).isNull() | is_marker(col_name)


def _count_cleaning_outcomes(
    raw_df: DataFrame,
    numbers: Mapping[str, Callable[[Column], Column]],
    lacks_loan_id: Column,
    is_filled: Column,
) -> DataFrame:
    raw_id = col("customer_id")
    outcomes = {
        "dropped_missing_id": _is_missing("customer_id"),
        "dropped_malformed_id": ~is_bytes_literal(raw_id),
        "dropped_no_loan_id": lacks_loan_id,
        "rows_out": lit(True),
    }
    outcome = coalesce(*(when(condition, name) for name, condition in outcomes.items()))
    is_retained = col("fate") == "rows_out"
    parse_failures = sum(
        count_if(is_retained & ~_is_missing(name) & parse(col(name)).isNull())
        for name, parse in numbers.items()
    )
    classified = raw_df.withColumn("fate", outcome).withColumn(
        "customer_id", when(is_retained, raw_id)
    )
    return decode_customer_ids(classified).agg(
        count("*").alias("rows_in"),
        *(count_if(col("fate") == name).alias(name) for name in outcomes),
        count_if(is_retained & isnull("customer_id")).alias("emptied_ids"),
        parse_failures.alias("unreadable_numbers"),
        count_if(is_retained & is_filled).alias("filled_unknown"),
    )


def summarize_cleaning_losses(
    raw_customers: DataFrame, raw_loans: DataFrame
) -> DataFrame:
    """Count each dataset's dropped rows by first reason, and nulled or filled values in the rest."""
    always_false = lit(False)
    outcome_counts = {
        CUSTOMERS.name: _count_cleaning_outcomes(
            raw_customers,
            numbers={"annual_inc": to_number},
            lacks_loan_id=always_false,
            is_filled=_is_missing("emp_length"),
        ),
        LOANS.name: _count_cleaning_outcomes(
            raw_loans,
            numbers={"term": first_digits, "int_rate": to_number},
            lacks_loan_id=col("loan_id").isNull(),
            is_filled=always_false,
        ),
    }
    return union_with_source_label(outcome_counts, "dataset_name")
