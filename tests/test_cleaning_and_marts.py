"""Tests for data cleaning and the four data marts, using hand-calculated expected results."""

import pytest

from loanlens.datasets import DATASETS
from loanlens.operators.cleaning import normalize_column_names
from loanlens.operators.frames import create_local_df
from loanlens.plans.cleaning.tables import LoanBook, clean_customer_rows, clean_dataset
from loanlens.plans.reports import marts
from loanlens.sources.tables import ParquetTables
from tests.support import assert_rows_equal, create_dataframe

# Synthetic borrowers and loans. Loan 4 has no matching customer; cleaning drops the last two loans.
_RAW_ROWS = {
    "customers": [
        (r"b'\xa3A-'", None, "2 years", "RENT", "Verified"),
        ("b'B'", None, "n/a", "OWN", "Not Verified"),
    ],
    "loan_data": [
        (1, "b'A'", "Current", 1000.0, " 36 months", "0.10", None, "car", 2018.0),
        (
            2,
            r"b'\x41'",
            "Late (16-30 days)",
            3000.0,
            " 60 months",
            "0.20",
            None,
            "car",
            2018.0,
        ),
        (3, "b'B'", "In Grace Period", 2000.0, "36", "0.05", None, "house", 2019.0),
        (4, "b'Z'", "Fully Paid", 4000.0, "36", "pending", None, "car", 2019.0),
        (None, "b'A'", "Current", 9.0),
        (5, "A", "Current", 9.0),
    ],
    "loan_with_region": [
        (1, 1000.0, "West"),
        (2, 3000.0, "West"),
        (3, 2000.0, "South"),
        (4, 4000.0, "South"),
    ],
    "state_with_region": [("W", "w", "West")] * 2 + [("S", "s", "South")] * 3,
    "loan_purposes": [("car",)],
    "loan_count_yearwise": [(2018.0, 100)],
}


@pytest.fixture(scope="module")
def book(spark):
    return LoanBook(
        lambda dataset: clean_dataset(
            create_dataframe(spark, dataset.name, _RAW_ROWS[dataset.name]), dataset
        )
    )


def test_approval_rate_drops_loans_without_a_customer(book):
    assert_rows_equal(
        marts.APPROVAL_RATE.build(book),
        [
            ("OWN", "Unknown", "Not Verified", 2000.0, "0%", "$2,000.00"),
            ("RENT", "2 years", "Verified", 2000.0, "50%", "$2,000.00"),
        ],
    )


def test_regional_trends_count_each_loan_once_per_state(book):
    expected = [("South", "18,000", "5.00%", "36"), ("West", "8,000", "15.00%", "48")]
    assert_rows_equal(marts.REGIONAL_LOAN_TRENDS.build(book), expected)
    true_totals_df = marts.compute_regional_totals(book.bookings, book.loans).select(
        "region", "total_amount"
    )
    assert_rows_equal(true_totals_df, [("South", 6000.0), ("West", 4000.0)])


def test_purpose_trends_keep_unmatched_purposes_and_years(book):
    expected = [
        ("car", 2018.0, 2, 100),
        ("car", 2019.0, 1, None),
        ("house", 2019.0, 1, None),
    ]
    assert_rows_equal(marts.LOAN_PURPOSE_TRENDS.build(book), expected)


def test_default_rate_includes_late_loans(book):
    assert_rows_equal(
        marts.PERFORMANCE_BY_SEGMENT.build(book),
        [
            ("OWN", "Not Verified", "2,100.00", "0.00%"),
            ("RENT", "Verified", "2,350.00", "50.00%"),
        ],
    )


def test_published_marts_use_display_column_names(spark, book, tmp_path):
    tables = ParquetTables(spark, str(tmp_path))
    marts.publish_marts(book, tables)
    approval_df = tables.read("approval_rate")
    segments_df = tables.read("performance_by_segment")
    assert approval_df.columns[-2:] == [
        "Loan Approval Rate",
        "Average Loan Amount (USD)",
    ]
    assert segments_df.columns[-2:] == ["Average Return (USD)", "Default Rate (%)"]


def test_aggregates_many_to_many_join_without_row_explosion(spark, book):
    range_df = spark.range(100_000)
    loans_df = range_df.selectExpr(
        "'A' AS customer_id",
        "if(id < 25000, 'Current', 'Default') AS loan_status",
        *(f"10D AS {name}" for name in ("loan_amount", "interest_rate", "loan_term")),
    )
    customers_df = loans_df.selectExpr(
        "customer_id", *(f"'x' AS {key}" for key in marts.APPROVAL_KEYS)
    )
    report_df = marts.approval_report(
        marts.compute_demographic_totals(loans_df, customers_df)
    )
    assert_rows_equal(report_df, [("x", "x", "x", 10.0, "25%", "$10.00")])


def test_mean_just_above_tie_is_not_double_rounded(spark):
    loan = (1, "b'A'", "Current", 1234.125000004, "36", "0")
    loans_df = clean_dataset(
        create_dataframe(spark, "loan_data", [loan]), DATASETS["loan_data"]
    )
    customers_df = clean_customer_rows(
        create_dataframe(spark, "customers", _RAW_ROWS["customers"])
    )
    totals_df = marts.compute_demographic_totals(loans_df, customers_df)
    assert (
        marts.approval_report(totals_df).first().average_loan_amount_usd == "$1,234.13"
    )
    assert marts.segment_report(totals_df).first().average_return_usd == "1,234.13"


def test_normalizes_column_names_and_preserves_unknown_columns(spark):
    raw_df = create_local_df(
        spark,
        [("b'NA'", "", " 1e3", "n/a"), ("b'-'", "1 year", "1,000", "kept")],
        "` Customer Id` string, EMP_LENGTH string, `Annual Inc` string, `Zip.Code` string",
    )
    cleaned_df = clean_customer_rows(raw_df)
    assert cleaned_df.columns == [
        "customer_id",
        "employment_length",
        "annual_income",
        "zip.code",
    ]
    assert_rows_equal(
        cleaned_df, [("NA", "Unknown", 1000.0, None), (None, "1 year", None, "kept")]
    )


def test_rejects_duplicate_normalized_column_names(spark):
    with pytest.raises(ValueError, match="loan_id"):
        normalize_column_names(create_local_df(spark, [], "`Loan Id` int, loan_id int"))


@pytest.mark.parametrize("name", DATASETS)
def test_cleaning_handles_empty_input(spark, name):
    assert clean_dataset(create_dataframe(spark, name, []), DATASETS[name]).isEmpty()
