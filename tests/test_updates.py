"""Test that upserts and incremental aggregates handle replays, late data and extreme values."""

import math
from datetime import date, datetime

from loanlens.crosscheck import build_duckdb_sql
from loanlens.plans.cleaning.tables import (
    LoanBook,
    clean_customer_rows,
    clean_loan_rows,
    read_arrivals,
)
from loanlens.plans.updates.history import rebuild_days
from loanlens.plans.updates.merge import upsert_records, open_loan_table
from loanlens.plans.updates.segment_ledger import SegmentLedger
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    connect_duckdb,
    create_dataframe,
    collect_sorted_rows,
)


def test_late_and_replayed_upserts_do_not_overwrite_newer_rows(
    spark, awkward_snapshot, tmp_path
):
    table = open_loan_table(
        str(tmp_path), LoanBook.from_snapshot(spark, awkward_snapshot).loans
    )
    arrivals_df = read_arrivals(spark, awkward_snapshot)
    upsert_records(table, arrivals_df.filter("arrived_at >= '2024-03-01'"))
    upsert_records(table, arrivals_df.filter("arrived_at < '2024-03-01'"))
    merged_rows = collect_sorted_rows(table.read())
    upsert_records(table, arrivals_df)

    assert (
        table.read_last().isEmpty() and collect_sorted_rows(table.read()) == merged_rows
    )
    expected_sql = (
        f"SELECT * EXCLUDE (merge_action) FROM ({build_duckdb_sql('merge_arrivals')})"
    )
    stored_df = table.read().drop("arrival_id", "merge_action")
    assert_matches_sql(stored_df, connect_duckdb(awkward_snapshot), expected_sql)


def test_aggregates_track_segment_changes_and_retract_extreme_returns(spark, tmp_path):
    def make_loan(loan_id, borrower, status, amount, rate="0"):
        return (loan_id, f"b'{borrower}'", status, amount, "36", rate)

    customers = [
        (f"b'{name}'", None, None, name, "v") for name in ("RENT", "OWN", "OWN", "GONE")
    ]
    initial_loans = [
        make_loan(1, "RENT", "Current", 1e200),
        make_loan(2, "RENT", "Current", 1.0, "inf"),
        make_loan(3, "RENT", "Current", 0.5),
        *[make_loan(4, "GONE", "Current", 7.0)] * 2,
    ]
    updated_loans = [
        make_loan(1, "RENT", "Default", 1.5),
        make_loan(2, "RENT", None, None),
    ]
    updated_loans.append(make_loan(4, "OWN", "Current", 9.0))
    month_end = datetime(2024, 1, 31)
    arrivals = [
        (index, 1, month_end, month_end, *loan)
        for index, loan in enumerate(updated_loans)
    ]

    ledger = SegmentLedger(spark, str(tmp_path))
    ledger.start(
        clean_loan_rows(create_dataframe(spark, "loan_data", initial_loans)),
        clean_customer_rows(create_dataframe(spark, "customers", customers)),
    )
    assert_rows_equal(
        ledger.report(), [("RENT", "v", 3, 0, math.inf), ("GONE", "v", 2, 0, 7.0)]
    )
    for _ in range(2):
        ledger.apply_by_month(
            clean_loan_rows(create_dataframe(spark, "loan_arrivals", arrivals))
        )
        assert_rows_equal(
            ledger.report(), [("RENT", "v", 3, 1, 1.0), ("OWN", "v", 2, 0, 9.0)]
        )


def test_rebuild_overwrites_only_requested_days(spark, tmp_path):
    days = [date(2024, 1, 1), date(2024, 1, 2)]
    loans_df = clean_loan_rows(
        create_dataframe(spark, "loan_data", [(1, "b'A'", "Current", math.inf)] * 2)
    )
    loan_update = (1, 1, datetime(2024, 1, 1, 23), None, 1, "b'A'", "Default", 5.0)
    for records, days_to_rebuild in (([], days), ([loan_update], days[1:])):
        arrivals_df = clean_loan_rows(create_dataframe(spark, "loan_arrivals", records))
        history_df = rebuild_days(str(tmp_path), loans_df, arrivals_df, days_to_rebuild)
    assert_rows_equal(
        history_df.drop("purpose", "mean_return"),
        [(days[0], "Approved", 2, math.inf), (days[1], "Defaulted", 1, 5.0)],
    )
