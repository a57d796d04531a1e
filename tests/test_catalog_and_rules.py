"""Tests for column profiling, validation rule inference and merging, and catalog updates."""

import json
import math

import pytest

from loanlens.crosscheck import build_duckdb_sql
from loanlens.operators.catalog import Catalog
from loanlens.operators.frames import create_local_df
from loanlens.operators.profiling import describe_columns
from loanlens.operators.rules import (
    BETWEEN,
    MATCH,
    NOT_NULL,
    UNIQUE,
    infer_rules,
    merge_rules,
)
from loanlens.operators.validation import validate
from loanlens.plans.catalog.queries import attach_rules
from loanlens.sources.snapshot import read_tables
from tests.support import (
    assert_rows_equal,
    connect_duckdb,
    create_dataframe,
    collect_sorted_rows,
)


def _describe(spark, **values_by_table):
    tables = {
        name: create_local_df(spark, zip(values), "c string")
        for name, values in values_by_table.items()
    }
    return describe_columns(tables)


def test_infers_types_and_constraints_from_values(spark):
    profile_df = _describe(
        spark,
        integers=["1", str(2**53 + 1)],
        gap=["1", "2", "NA"],
        two_gaps=["1", None, ""],
        truth=["True", "false"],
        truth_gap=["True", None],
        dates=["2020-01-01", "2020-01-01"],
        only_gaps=["n/a"],
        empty=[],
    )
    assert_rows_equal(
        profile_df.drop("column_name"),
        [
            ("integers", "INTEGER", False, True, "1", str(2**53 + 1)),
            ("gap", "FLOAT", True, True, "1", "2"),
            ("two_gaps", "FLOAT", True, False, "1", "1"),
            ("truth", "BOOLEAN", False, True, "0", "1"),
            ("truth_gap", "VARCHAR", True, True, None, None),
            ("dates", "VARCHAR", False, False, None, None),
            ("only_gaps", "FLOAT", True, True, None, None),
            ("empty", "VARCHAR", False, True, None, None),
        ],
    )


def test_profiles_and_validates_columns_with_special_names(spark):
    rows = [(1, "a", 2), (2, "b", 3)]
    tables = {"t": create_local_df(spark, rows, "`a.b` int, `x``y` string, count int")}
    results = validate(tables, infer_rules(describe_columns(tables))).collect()
    assert {row.column_name for row in results} == {"a.b", "x`y", "count"}
    assert len(results) == 9 and all(row.success for row in results)


def test_uniqueness_can_be_declared(spark):
    profile_df = _describe(spark, t=["a", "a"])
    assert UNIQUE not in {row.rule for row in infer_rules(profile_df).collect()}
    assert UNIQUE in {row.rule for row in infer_rules(profile_df, ["c"]).collect()}


def test_datasets_pass_inferred_rules_except_regex_rules(spark, awkward_snapshot):
    tables = read_tables(spark, awkward_snapshot)
    results = validate(tables, infer_rules(describe_columns(tables))).collect()
    assert {row.rule for row in results if not row.success} == {MATCH}


def test_merge_replaces_only_rules_of_same_type(spark):
    stored_df = create_dataframe(
        spark, "stored_rules", [("t", "c", NOT_NULL), ("t", "c", BETWEEN, "1", "2")]
    )
    merged_df = merge_rules(
        stored_df, infer_rules(_describe(spark, t=["0", "9", "9", None]))
    )
    assert_rows_equal(
        merged_df.select("rule", "min_value", "max_value", "origin"),
        [(NOT_NULL, None, None, "kept"), (BETWEEN, "0", "9", "inferred")],
    )


@pytest.fixture
def catalog(spark):
    return Catalog(
        create_dataframe(spark, "catalog_datasets", [(2, "known", "old.csv")]),
        create_dataframe(
            spark,
            "catalog_columns",
            [
                (2, "c", "FLOAT", True, False, "[]"),
                (2, "vanished", "TEXT", True, False, None),
                (7, "c", "TEXT", True, False, "orphan"),
            ],
        ),
    )


def test_register_preserves_existing_datasets_and_avoids_id_collisions(catalog):
    updated_catalog = catalog.register({"known": "new.csv", "fresh": "fresh.csv"})
    assert_rows_equal(
        updated_catalog.datasets, [(2, "known", "old.csv"), (8, "fresh", "fresh.csv")]
    )


def test_upsert_preserves_rules_and_unmatched_rows_and_is_idempotent(spark, catalog):
    profile_df = _describe(spark, known=["1"], fresh=["x", "x"])
    first_upsert = catalog.register({"fresh": "f"}).upsert_columns(profile_df)
    second_upsert = first_upsert.register({"fresh": "f"}).upsert_columns(profile_df)
    expected = [
        (2, "c", "INTEGER", False, True, "[]"),
        (2, "vanished", "TEXT", True, False, None),
        (7, "c", "TEXT", True, False, "orphan"),
        (8, "c", "VARCHAR", False, False, None),
    ]
    assert (
        collect_sorted_rows(first_upsert.columns)
        == collect_sorted_rows(second_upsert.columns)
        == expected
    )


@pytest.mark.parametrize("snapshot", ["small_snapshot", "awkward_snapshot"])
def test_attached_json_contains_inferred_rules_in_order(spark, request, snapshot):
    data_dir = request.getfixturevalue(snapshot)
    connection = connect_duckdb(data_dir)
    dataset_names = dict(
        connection.sql(
            "SELECT dataset_id, dataset_name FROM catalog_datasets"
        ).fetchall()
    )
    original_rows = {
        row[:2]: row for row in connection.sql("FROM catalog_columns").fetchall()
    }
    inferred_rules = {
        row[:2]: []
        for row in connection.sql(build_duckdb_sql("column_metadata")).fetchall()
    }
    suite = connection.sql(build_duckdb_sql("infer_suite")).fetchall()
    for row in sorted(
        suite, key=lambda row: [NOT_NULL, UNIQUE, BETWEEN, MATCH].index(row[2])
    ):
        fields = zip(("rule", "min", "max", "regex"), row[2:])
        inferred_rules[row[:2]].append(
            {key: value for key, value in fields if value is not None}
        )

    rows = attach_rules(spark, data_dir).collect()
    assert sorted(row[:5] for row in rows) == sorted(
        row[:5] for row in original_rows.values()
    )
    for row in rows:
        expected_rules = inferred_rules.get(
            (dataset_names.get(row.dataset_id), row.column_name)
        )
        assert row.refreshed == (expected_rules is not None)
        if expected_rules is None:
            assert row.validation_rules == original_rows[row[:2]][-1]
        else:
            stored_rules = json.loads(
                row.validation_rules, parse_int=float, parse_constant=pytest.fail
            )
            assert (stored_rules, row.rule_count) == (
                expected_rules,
                len(expected_rules),
            )


def test_validation_metrics_for_each_rule_type(spark):
    df = create_local_df(
        spark,
        [
            (0.0, "a b"),
            (1.0, "10+"),
            (1.0, "é"),
            (6.0, "\xa0"),
            (math.nan, None),
            (None, "n/a"),
        ],
        "n double, t string",
    )
    rules = [("d", "n", NOT_NULL), ("d", "n", UNIQUE), ("d", "n", BETWEEN, "1", "6")]
    rules += [("d", "t", MATCH, None, None, r"^[a-z\s]*$"), ("d", "T", NOT_NULL)]
    results_df = validate({"d": df}, create_dataframe(spark, "stored_rules", rules))
    assert_rows_equal(
        results_df.drop("dataset_name", "success", "error"),
        [
            ("n", NOT_NULL, 6, 2, 2, 100 / 3),
            ("n", UNIQUE, 6, 2, 2, 50.0),
            ("n", BETWEEN, 6, 2, 1, 25.0),
            ("t", MATCH, 6, 2, 2, 50.0),
            ("T", NOT_NULL, None, None, None, None),
        ],
    )


@pytest.mark.parametrize(
    ("low", "high", "offending"),
    [
        (None, str(2**53), 2),
        (str(2**53 + 1), None, 3),
        ("-0.5", "0.5", 4),
        ("-1e999", "1e999999999", 0),
        (str(2**63), None, 5),
        (None, str(-(2**63) - 1), 5),
        ("1e-999999999", None, 2),
    ],
)
def test_integer_range_checks_are_exact(spark, low, high, offending):
    df = create_local_df(
        spark, zip([-(2**63), 0, 2**53, 2**53 + 1, 2**63 - 1]), "n bigint"
    )
    rules_df = create_dataframe(spark, "stored_rules", [("d", "n", BETWEEN, low, high)])
    assert validate({"d": df}, rules_df).first().unexpected_count == offending


def test_empty_table_passes_valid_rules(spark):
    rules_df = create_dataframe(
        spark, "stored_rules", [("d", "n", NOT_NULL), ("d", "n", UNIQUE)]
    )
    results_df = validate({"d": create_local_df(spark, [], "n int")}, rules_df)
    passing_result = (True, 0, 0, 0, None, None)
    assert_rows_equal(
        results_df, [("d", "n", rule, *passing_result) for rule in (NOT_NULL, UNIQUE)]
    )
