"""Physical plans avoid unnecessary scans, shuffles and Python calls so they scale to large tables."""

import re

import pytest

from loanlens.datasets import RULES_SCHEMA
from loanlens.operators.frames import create_local_df
from loanlens.operators.profiling import get_most_frequent_values, profile_tables
from loanlens.operators.rules import BETWEEN, NOT_NULL, UNIQUE
from loanlens.operators.text_patterns import learn_patterns
from loanlens.operators.validation import validate, validate_with_examples
from loanlens.plans.audits.queries import referential_integrity
from loanlens.plans.cleaning.tables import LoanBook, read_arrivals
from loanlens.plans.quality.queries import unexpected_sample
from loanlens.plans.reports import marts, portfolio
from loanlens.plans.updates.statuses import build_status_periods
from loanlens.sources import csv_blocks
from loanlens.sources.snapshot import read_table
from tests.support import configured, get_physical_plan


@pytest.fixture(scope="module")
def book(spark, small_snapshot):
    return LoanBook.from_snapshot(spark, small_snapshot)


def test_cleaning_prunes_columns_and_pushes_down_filters_without_shuffle(book):
    plan = get_physical_plan(book.loans)
    assert "Exchange" not in plan and "notes" not in plan
    assert "PushedFilters: [IsNotNull(customer_id), IsNotNull(loan_id)]" in plan


@pytest.mark.parametrize("mart", marts.MARTS, ids=lambda mart: mart.name)
def test_marts_run_in_jvm_and_decode_each_id_at_most_once(book, mart):
    plan = get_physical_plan(mart.build(book))
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan)
    assert plan.count("AS _stripped") == (2 if "home_ownership" in mart.order else 0)


def test_top_n_queries_apply_partial_limit_before_shuffle(book):
    top_borrowers_df = portfolio.get_top_borrowers(book.loans, book.customers)
    for top_n_df in (
        top_borrowers_df,
        get_most_frequent_values({"customers": book.customers}, 10),
    ):
        assert re.search(r"WindowGroupLimit .* Partial", get_physical_plan(top_n_df))


def test_status_periods_use_one_shuffle_without_hot_keys(spark, small_snapshot):
    assert (
        get_physical_plan(
            build_status_periods(read_arrivals(spark, small_snapshot))
        ).count("Exchange")
        == 1
    )


def test_scan_count_is_independent_of_column_and_rule_count(spark, small_snapshot):
    tables = {"t": read_table(spark, small_snapshot, "loan_data")}
    rules = [
        ("t", column_name, rule_type, "0", None, None)
        for column_name in tables["t"].columns
        for rule_type in (NOT_NULL, UNIQUE, BETWEEN)
    ]
    assert get_physical_plan(profile_tables(tables)).count("FileScan") == 1
    assert (
        get_physical_plan(
            validate(tables, create_local_df(spark, rules, RULES_SCHEMA))
        ).count("FileScan")
        == 2
    )


def _count_loan_scans(spark, df) -> int:
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        return get_physical_plan(df).count("loan_data.parquet")


def test_violation_samples_and_integrity_checks_do_not_scan_per_rule_or_foreign_key(
    spark, small_snapshot
):
    assert _count_loan_scans(spark, unexpected_sample(spark, small_snapshot)) == 2
    assert _count_loan_scans(spark, referential_integrity(spark, small_snapshot)) == 1


def test_patterns_are_learned_in_two_passes(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = spark.range(500).selectExpr(
        "string(id) AS code", "repeat(sha(string(id)), 9) AS note"
    )
    assert learn_patterns({"t": df.mapInArrow(count_rows, df.schema)}).count() == 2
    assert rows_read.value == 2 * 500


def test_violation_counts_and_examples_are_computed_in_one_pass(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    tables = {"t": spark.range(500).mapInArrow(count_rows, "id long")}
    rules_df = create_local_df(
        spark, [("t", "id", BETWEEN, "100", None, None)], RULES_SCHEMA
    )
    (result,) = validate_with_examples(tables, rules_df).collect()
    assert (result.unexpected_count, len(result.offenders), rows_read.value) == (
        100,
        20,
        500,
    )


def test_read_blocks_sends_no_constant_columns_to_python_workers(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "part.csv").write_text("a\n1\n")
    monkeypatch.setattr(csv_blocks, "_with_fixed_splits", lambda scan: scan)
    plan = get_physical_plan(csv_blocks.read_blocks(spark, {"d": str(tmp_path)}))
    udf_inputs = re.search(r"MapInArrow .*?\((.*?)\)#", plan)[1]
    assert re.findall(r"(\w+)#", udf_inputs) == [
        "file_path",
        "file_block_start",
        "value",
    ]
