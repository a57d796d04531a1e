"""Test that validation returns exact counts and violation examples with bounded memory per task."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from loanlens.operators import profiling, tallies
from loanlens.operators.frames import create_local_df
from loanlens.operators.rules import BETWEEN, MATCH, NOT_NULL, UNIQUE
from loanlens.operators.validation import (
    get_violation_examples,
    validate,
    validate_with_examples,
)
from tests.support import (
    assert_rows_equal,
    configured,
    create_dataframe,
    get_physical_plan,
)


@pytest.fixture
def small_tasks(spark, monkeypatch):
    monkeypatch.setattr(tallies, "ROWS_PER_TASK", 100)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "64"}):
        yield


def test_duplicate_check_partition_count_scales_with_table_size(spark, small_tasks):
    rules_df = create_dataframe(spark, "stored_rules", [("d", "id", UNIQUE)])
    for num_tasks in (1000, 6000):
        tables = {"d": spark.range(100 * num_tasks)}
        for df in (
            validate(tables, rules_df),
            get_violation_examples(tables, rules_df, 20),
        ):
            _, pre_shuffle_plan = get_physical_plan(df).split(
                f", {num_tasks}), REPARTITION_BY_NUM"
            )
            assert "Aggregate" not in pre_shuffle_plan


def test_violation_examples_are_limited_before_sorting(spark):
    rules_df = create_dataframe(
        spark, "stored_rules", [("d", "id", BETWEEN, None, "-1")]
    )
    plan = get_physical_plan(
        get_violation_examples({"d": spark.range(1000)}, rules_df, 20)
    )
    assert "MapInArrow" in plan.rpartition("Sort")[2]


def test_violation_counts_and_examples_are_exact_across_batches_and_tasks(
    spark, small_tasks
):
    df = spark.range(999, -1, -1, 3).selectExpr(
        "CASE WHEN id > 899 THEN NULL WHEN id > 599 THEN 9 WHEN id = 599 THEN 3 ELSE id END AS n",
        "if(id % 10 = 0, 'n/a', concat('é', id % 500)) AS t",
    )
    rules = [("d", "n", NOT_NULL), ("d", "n", UNIQUE), ("d", "n", BETWEEN, "1", "500")]
    rules += [
        ("d", "t", MATCH, None, None, "^é1"),
        ("d", "t", UNIQUE),
        ("d", "absent", UNIQUE),
    ]
    rules += [("empty", "n", UNIQUE), ("empty", "n", NOT_NULL)]
    tables = {"d": df, "empty": df.limit(0)}
    rules = create_dataframe(spark, "stored_rules", rules)
    results_df = validate_with_examples(tables, rules, size=3)
    baseline_df = validate(tables, rules)
    assert_rows_equal(results_df.select(baseline_df.columns), baseline_df.collect())
    violations = {
        (row.column_name, row.rule): [
            row.unexpected_count,
            *(example.value_text or example.value_number for example in row.offenders),
        ]
        for row in results_df.filter("offenders IS NOT NULL").collect()
    }
    assert violations == {
        ("n", UNIQUE): [303, 3.0, 3.0, 9.0],
        ("n", BETWEEN): [99, 0.0, 501.0, 502.0],
        ("t", MATCH): [700, "é2", "é2", "é201"],
        ("t", UNIQUE): [900, "é1", "é1", "é101"],
    }


def test_duplicate_examples_preserve_values_across_data_types(spark):
    row = (True, date(2024, 3, 1), datetime(2024, 3, 1, 2), Decimal("1.50"), ["a", "b"])
    schema = "a boolean, b date, c timestamp_ntz, d decimal(4, 2), e array<string>"
    rules_df = create_dataframe(
        spark, "stored_rules", [("d", name, UNIQUE) for name in "abcde"]
    )
    examples_df = get_violation_examples(
        {"d": create_local_df(spark, [row, row], schema)}, rules_df, 1
    )
    expected_texts = ["true", "2024-03-01", "2024-03-01 02:00:00", "[a, b]"]
    expected = [*((text, None) for text in expected_texts), (None, 1.5)]
    assert_rows_equal(examples_df.select("value_text", "value_number"), expected)


def test_full_uniqueness_check_skips_columns_with_duplicates_in_sample(
    spark, small_tasks, monkeypatch
):
    row_counts = []

    def count_copies_spy(values_df, row_count):
        row_counts.append(row_count)
        return tallies.count_copies(values_df, row_count)

    monkeypatch.setattr(profiling, "count_copies", count_copies_spy)
    monkeypatch.setattr(profiling, "_FIRST_ROWS", 10)
    monkeypatch.setattr(profiling, "_LARGE_TABLE_ROWS", 100)
    df = spark.range(0, 1000, 1, 4).selectExpr(
        "id", "id % 2 AS early", "id % 999 AS late"
    )
    profile_df = profiling.describe_columns({"d": df}).select(
        "column_name", "uniqueness"
    )
    assert_rows_equal(profile_df, [("id", True), ("early", False), ("late", False)])
    assert row_counts == [3 * 10, 2 * 1000]
