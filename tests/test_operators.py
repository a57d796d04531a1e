"""Distributed algorithms match brute-force results, including with hot keys and many partitions."""

import math
import random
import statistics
from datetime import datetime, timedelta
from itertools import combinations, groupby, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from loanlens.crosscheck import build_duckdb_sql
from loanlens.datasets import CUSTOMER_MEASURES, LOAN_MEASURES
from loanlens.operators import joins, markov
from loanlens.operators.components import connected_components
from loanlens.operators.frames import create_local_df
from loanlens.operators.joins import (
    build_hot_key_predicate,
    lookup_join,
    null_safe_join,
    salted_join,
    two_sided_salted_left_join,
    with_group_aggregates,
)
from loanlens.operators.ordering import (
    compute_exact_quantiles,
    count_numeric_values,
    with_running_total,
)
from loanlens.operators.outliers import trim_outliers
from loanlens.operators.sequences import Timeline
from loanlens.operators.unique_keys import find_minimal_keys
from loanlens.plans.profiling.queries import minimal_unique_keys, robust_range_rules
from loanlens.plans.updates.queries import eventual_default_probability
from tests.support import (
    assert_rows_equal,
    configured,
    connect_duckdb,
    get_physical_plan,
    collect_sorted_rows,
)


@pytest.fixture
def as_on_a_cluster(spark):
    """Disable auto-broadcast joins and AQE partition coalescing, which would mask partitioning."""
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, spark_conf):
        yield


def _largest_partition_share(df) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def _create_skewed_df(spark):
    """Create a DataFrame where a third of keys are 0, a sixth are null and the rest vary."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 > 1 THEN id % 500 END AS k"
    return spark.range(12_000).selectExpr(key_expr, "id")


def _create_small_df(spark):
    rows = [(0, "a"), (0, "b"), (None, "c"), (7, "d"), (-1, "e")]
    return create_local_df(spark, rows, "k bigint, v string")


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    join_args = _create_skewed_df(spark), _create_small_df(spark), ["k"], how
    assert collect_sorted_rows(salted_join(*join_args)) == collect_sorted_rows(
        null_safe_join(*join_args)
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_hot_keys_are_distributed_across_partitions(spark):
    left = _create_skewed_df(spark)
    right = spark.range(500).selectExpr("id AS k", "1 AS v")
    assert _largest_partition_share(null_safe_join(left, right, ["k"], "left")) > 0.33
    assert _largest_partition_share(salted_join(left, right, ["k"], "left")) < 0.2
    group_sizes_df = with_group_aggregates(left, ["k"], F.count("*").alias("size"))
    assert _largest_partition_share(group_sizes_df) < 0.3
    assert collect_sorted_rows(
        group_sizes_df.drop("id").distinct()
    ) == collect_sorted_rows(left.groupBy("k").count())


@pytest.mark.usefixtures("as_on_a_cluster")
def test_two_sided_salting_handles_right_side_skew(spark):
    left = _create_small_df(spark)
    joined_df = two_sided_salted_left_join(left, _create_skewed_df(spark), ["k"])
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        null_safe_join(left, _create_skewed_df(spark), ["k"], "left")
    )
    assert _largest_partition_share(joined_df) < 0.3


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("limit", [9, 10])
def test_lookup_join_broadcasts_only_within_row_limit(spark, monkeypatch, limit):
    monkeypatch.setattr(joins, "MAX_LOOKUP_ROWS", limit)
    matched_df = lookup_join(
        _create_skewed_df(spark), spark.range(10).toDF("k"), ["k"], "left_semi"
    )
    assert ("Broadcast" in get_physical_plan(matched_df)) == (limit == 10)
    assert collect_sorted_rows(matched_df) == collect_sorted_rows(
        _create_skewed_df(spark).filter("k < 10")
    )


def test_low_frequency_key_is_hot_if_it_fills_multiple_partitions(spark):
    df = spark.range(2_000_000).selectExpr("if(id % 1250 = 0, 0, id) AS k")
    with configured(spark, {"spark.sql.shuffle.partitions": "5000"}):
        is_hot = build_hot_key_predicate(df, ["k"])
    assert df.filter(is_hot).groupBy("k").count().collect() == [(0, 1600)]


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("count", [0, 1])
def test_no_hot_keys_for_empty_or_single_row_input(spark, count):
    assert (
        build_hot_key_predicate(
            _create_skewed_df(spark).filter(col("id") < count), ["k"]
        )
        is None
    )


def test_salted_join_handles_mixed_int_and_bigint_keys(spark):
    right = create_local_df(spark, [(0, "a")], "k int, v string")
    left = _create_skewed_df(spark)
    assert (
        salted_join(left, right, ["k"], "inner").count() == left.filter("k = 0").count()
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_running_totals_accumulate_across_partitions(spark):
    df = spark.range(600).selectExpr("nullif(id % 2, 0) AS k", "id")
    totals_df = with_running_total(df, ["k"], [desc("id")], lit(1), "n")
    assert_rows_equal(totals_df, [(n % 2 or None, n, 300 - n // 2) for n in range(600)])


@pytest.mark.usefixtures("as_on_a_cluster")
def test_exact_quantiles_match_brute_force(spark):
    rng = random.Random(1)
    columns = {
        "spread": [rng.uniform(-5, 5) for _ in range(997)],
        "hot": [
            rng.choice([1.0, 1.0, None, math.inf, rng.random()]) for _ in range(997)
        ],
        "few": [3.0, 1.0, 2.0, *[None] * 994],
        "none": [None] * 997,
    }
    df = create_local_df(
        spark, zip(*columns.values()), ", ".join(f"{c} double" for c in columns)
    )
    sorted_values = {
        name: sorted(v for v in values if v is not None)
        for name, values in columns.items()
    }
    assert compute_exact_quantiles(count_numeric_values(df, list(columns)), 10) == {
        name: [values[-(-k * len(values) // 10) - 1] for k in range(1, 10)]
        for name, values in sorted_values.items()
        if values
    }


@pytest.mark.usefixtures("as_on_a_cluster")
def test_hot_key_timeline_is_continuous_across_partitions(spark):
    rng = random.Random(2)
    start = datetime(1969, 12, 31, 23, 40)
    events = []
    for seq_no in range(4000):
        offset_seconds = rng.randrange(3000)
        state = rng.choice(["ab"[offset_seconds // 200 % 2]] * 60 + ["c", None])
        key = rng.choice([0, rng.randrange(300)])
        events.append((key, start + timedelta(seconds=offset_seconds), state, seq_no))
    events_df = create_local_df(
        spark, events, "k int, t timestamp_ntz, s string, n int"
    )
    assert build_hot_key_predicate(events_df, ["k"]) is not None

    deduplicated_events = sorted(
        {event[:2]: event for event in events if event[2]}.values()
    )
    expected_transitions, expected_periods = [], []
    for key, key_events in groupby(deduplicated_events, lambda event: event[0]):
        key_events = list(key_events)
        expected_transitions += [
            (*current, previous[2]) for previous, current in pairwise(key_events)
        ]
        runs = [list(run) for _, run in groupby(key_events, lambda event: event[2])]
        end_times = [*(run[0][1] for run in runs[1:]), None]
        for seq_no, (run, end_time) in enumerate(zip(runs, end_times), 1):
            expected_periods.append(
                (key, seq_no, run[0][2], run[0][1], end_time, len(run))
            )
    timeline = Timeline(key="k", time="t", state="s", tiebreak="n")
    assert_rows_equal(timeline.moves(events_df), expected_transitions)
    assert_rows_equal(timeline.periods(events_df), expected_periods)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_connected_components_of_path_star_and_cycle_graphs(spark):
    nodes = [f"n{number}" for number in random.Random(3).sample(range(10_000), 700)]
    path = nodes[:400]
    star = nodes[400:690]
    cycle = nodes[690:]
    edges = [
        *pairwise(path),
        *((star[0], node) for node in star),
        *pairwise(cycle * 2),
        ("x", "x"),
    ]
    components_df = connected_components(
        create_local_df(spark, edges, "a string, b string"), chunk_edges=200
    )
    assert_rows_equal(
        components_df,
        [(node, min(group)) for group in (path, star, cycle) for node in group],
    )
    assert connected_components(create_local_df(spark, [], "a int, b int")).isEmpty()


def _brute_force_keys(rows, columns):
    distinct_rows, minimal_keys = set(rows), []
    for size in range(1, len(columns) + 1):
        for key in map(set, combinations(range(len(columns)), size)):
            is_unique = len(
                {tuple(row[i] for i in key) for row in distinct_rows}
            ) == len(distinct_rows)
            if is_unique and not any(
                existing_key < key for existing_key in minimal_keys
            ):
                minimal_keys.append(key)
    return sorted(sorted(columns[i] for i in key) for key in minimal_keys)


@pytest.mark.parametrize("size", [0, 1, 12, 200])
def test_minimal_keys_match_brute_force_on_random_tables(spark, size):
    rng = random.Random(size)
    domains = [[None, *range(cardinality)] for cardinality in (0, 1, 2, 3, 4, 9)]
    rows = [tuple(map(rng.choice, domains)) for _ in range(size)]
    df = create_local_df(
        spark, rows * 2, "a int, b int, c int, d int, e int, row_id int"
    )
    assert find_minimal_keys(df) == _brute_force_keys(rows, df.columns)


@pytest.mark.parametrize("snapshot", ["small_snapshot", "awkward_snapshot"])
def test_minimal_keys_match_brute_force_on_cleaned_tables(spark, request, snapshot):
    data_dir = request.getfixturevalue(snapshot)
    conn, expected = connect_duckdb(data_dir), []
    for dataset, query_name in (
        ("loan_data", "clean_loans"),
        ("loan_with_region", "clean_bookings"),
    ):
        table = conn.sql(build_duckdb_sql(query_name))
        keys = _brute_force_keys(table.fetchall(), table.columns)
        expected += [(dataset, ",".join(key), len(key)) for key in keys]
    assert_rows_equal(minimal_unique_keys(spark, data_dir), expected)


def _brute_force_trim(name, values):
    inliers = finite_values = [
        value for value in values if value is not None and math.isfinite(value)
    ]
    while inliers:
        mean, max_deviation = statistics.mean(inliers), 3 * statistics.pstdev(inliers)
        next_inliers = [
            value for value in inliers if abs(value - mean) <= max_deviation
        ]
        if next_inliers == inliers:
            return (
                name,
                min(inliers),
                max(inliers),
                mean,
                len(inliers),
                len(finite_values) - len(inliers),
            )
        inliers = next_inliers
    return name, None, None, None, 0, 0


def test_trim_outliers_handles_extreme_magnitudes(spark):
    rng = random.Random(4)
    columns = {
        "wild": [
            1e300,
            -1e200,
            math.inf,
            *(rng.lognormvariate(0, 1) for _ in range(197)),
        ],
        "offset": [0.0, *(1e12 + rng.gauss(0, 1) for _ in range(198)), 1e12 + 50],
        "constant": [0.1] * 199 + [5.0],
        "nothing": [None, math.nan] * 100,
    }
    df = create_local_df(
        spark, zip(*columns.values()), ", ".join(f"{c} double" for c in columns)
    )
    trimmed_df = trim_outliers(
        count_numeric_values(df, list(columns)), list(columns), 3
    )
    assert_rows_equal(
        trimmed_df, [_brute_force_trim(*column) for column in columns.items()]
    )


@pytest.mark.parametrize("snapshot", ["small_snapshot", "awkward_snapshot"])
def test_robust_ranges_match_brute_force_on_cleaned_tables(spark, request, snapshot):
    data_dir = request.getfixturevalue(snapshot)
    conn, expected = connect_duckdb(data_dir), []
    for query_name, measures in (
        ("clean_loans", LOAN_MEASURES),
        ("clean_customers", CUSTOMER_MEASURES),
    ):
        columns = zip(
            *conn.sql(build_duckdb_sql(query_name)).select(*measures).fetchall()
        )
        expected += map(_brute_force_trim, measures, columns)
    assert_rows_equal(robust_range_rules(spark, data_dir), expected)


def test_hitting_probability_with_cycles_and_absorbing_states(spark):
    transitions = [
        *(("a", "a", 0.5), ("a", "b", 0.01), ("a", "lost", 0.24), ("a", "paid", 0.25)),
        *(("b", "a", 0.05), ("b", "trap", 0.95), ("trap", "trap", 1.0)),
        *(("paid", "lost", 1.0), ("lost", "paid", 1.0)),
    ]
    df = create_local_df(spark, transitions, "s string, t string, p double")
    probability = 0.24 / (0.5 - 0.01 * 0.05)
    assert_rows_equal(
        markov.compute_hitting_probability(
            df, targets=["lost", "unseen"], final=["paid"]
        ),
        [
            ("a", probability),
            ("b", 0.05 * probability),
            ("trap", 0.0),
            ("paid", 0.0),
            ("lost", 1.0),
        ],
    )


def test_hitting_probability_with_slow_absorption_and_closed_cycle(spark):
    exit_prob = 1e-4
    transitions = [("a", "b", 1 - exit_prob), ("a", "lost", exit_prob), ("b", "c", 1.0)]
    transitions += [
        ("c", "a", 1 - 3 * exit_prob),
        ("c", "x", 3 * exit_prob),
        *zip("xyz", "yzx", [1.0] * 3),
    ]
    df = create_local_df(spark, transitions, "s string, t string, p double")
    probability = 1 / (4 - 3 * exit_prob)
    expected = [
        probability,
        *[probability * (1 - 3 * exit_prob)] * 2,
        0.0,
        0.0,
        0.0,
        1.0,
    ]
    assert_rows_equal(
        markov.compute_hitting_probability(df, ["lost"]),
        zip([*"abcxyz", "lost"], expected),
    )


@pytest.mark.parametrize("snapshot", ["medium_snapshot", "awkward_snapshot"])
def test_default_probability_matches_limiting_transition_matrix(
    spark, request, snapshot
):
    data_dir = request.getfixturevalue(snapshot)
    conn = connect_duckdb(data_dir)
    roll_rates = conn.sql(build_duckdb_sql("status_roll_rates")).fetchall()
    statuses = sorted({status for row in roll_rates for status in row[:2]})
    matrix = np.zeros((len(statuses), len(statuses)))
    for from_status, to_status, _, rate, _ in roll_rates:
        if from_status not in ("Default", "Charged Off", "Fully Paid"):
            matrix[statuses.index(from_status), statuses.index(to_status)] = rate
    matrix += np.diag(matrix.sum(axis=1) == 0)
    probabilities = np.linalg.matrix_power(matrix, 2**14) @ np.isin(
        statuses, ["Default", "Charged Off"]
    )
    loans = (
        conn.sql(build_duckdb_sql("clean_loans"))
        .select("loan_status", "loan_amount")
        .fetchall()
    )
    expected = []
    for status, probability in zip(statuses, probabilities.tolist()):
        amounts = [
            amount or 0.0 for loan_status, amount in loans if loan_status == status
        ]
        total = math.fsum(amounts)
        expected.append((status, probability, len(amounts), total, probability * total))
    assert_rows_equal(eventual_default_probability(spark, data_dir), expected)
