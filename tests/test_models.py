"""Models preserve all rows, outperform simple baselines and handle degenerate training data."""

import random
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from loanlens.crosscheck import build_duckdb_sql
from loanlens.datasets import CUSTOMER_MEASURES
from loanlens.operators.frames import create_local_df
from loanlens.operators.rules import BETWEEN
from loanlens.operators.text_patterns import learn_patterns
from loanlens.operators.validation import validate
from loanlens.plans.cleaning.tables import (
    LoanBook,
    clean_customer_rows,
    clean_loan_rows,
)
from loanlens.plans.models import features, queries
from loanlens.plans.models.anomalies import score_anomalies
from loanlens.plans.models.clusters import cluster_customers
from loanlens.plans.models.default_risk import (
    evaluate_on_test_loans,
    score_default_risk,
)
from loanlens.plans.models.rates import fill_interest_rates
from loanlens.plans.profiling.queries import learn_text_patterns
from loanlens.sources.snapshot import read_tables
from loanlens.sources.tables import ParquetTables
from tests.support import assert_rows_equal, connect_duckdb, create_dataframe


def _assert_preserves_rows(
    df, data_dir: str, query_name: str, columns: list[str]
) -> None:
    with connect_duckdb(data_dir) as conn:
        expected = conn.sql(build_duckdb_sql(query_name)).select(*columns).fetchall()
    assert_rows_equal(df.select(columns), expected)


def _roc_auc(scores: pd.Series, is_high_risk: pd.Series) -> float:
    n_pos = is_high_risk.sum()
    n_neg = (~is_high_risk).sum()
    return (
        scores.rank(na_option="top")[is_high_risk].sum() - n_pos * (n_pos + 1) / 2
    ) / (n_pos * n_neg)


def _log_loss(probabilities, is_high_risk: pd.Series) -> float:
    return -np.log(np.where(is_high_risk, probabilities, 1 - probabilities)).mean()


def test_risk_model_outperforms_interest_rate_and_class_prior_baselines(
    spark, medium_snapshot, tmp_path
):
    scores_df = queries.default_risk_model(spark, medium_snapshot, str(tmp_path))
    _assert_preserves_rows(
        scores_df, medium_snapshot, "classed_loans", scores_df.columns[:5]
    )
    scores_pdf = scores_df.toPandas()
    train, test = (
        scores_pdf[scores_pdf.split_role == role] for role in ("train", "test")
    )
    assert train.issue_year.max() == 2022 and test.issue_year.min() == 2023

    is_high_risk = test.risk == "High"
    auc = _roc_auc(test.risk_probability, is_high_risk)
    loss = _log_loss(test.risk_probability, is_high_risk)
    assert auc > _roc_auc(test.interest_rate, is_high_risk)
    assert loss < _log_loss((train.risk == "High").mean(), is_high_risk)
    metrics = ParquetTables(spark, str(tmp_path)).read("default_risk_metrics").first()
    assert tuple(metrics) == pytest.approx((len(test), auc, loss), abs=1e-3)


def test_risk_model_has_no_test_label_leakage(spark, awkward_snapshot):
    book = LoanBook.from_snapshot(spark, awkward_snapshot)
    relabelled_status = when(col("issue_year") > 2022, "Default").otherwise(
        col("loan_status")
    )
    scores_df, relabelled_df = (
        score_default_risk(loans_df, book.customers)
        for loans_df in (
            book.loans,
            book.loans.withColumn("loan_status", relabelled_status),
        )
    )
    _assert_preserves_rows(
        scores_df, awkward_snapshot, "classed_loans", scores_df.columns[:5]
    )
    probabilities = sorted(row.risk_probability for row in scores_df.collect())
    assert probabilities[0] > 0 and probabilities[-1] < 1
    assert sorted(
        row.risk_probability for row in relabelled_df.collect()
    ) == pytest.approx(probabilities)


def test_imputation_outperforms_term_means_on_masked_rates(spark, medium_snapshot):
    book = LoanBook.from_snapshot(spark, medium_snapshot)
    masked_rate = when(F.hash("loan_id") > 0, col("interest_rate"))
    imputed_df = fill_interest_rates(
        book.loans.withColumn("interest_rate", masked_rate), book.customers
    )
    ground_truth = book.loans.where(
        "interest_rate > 0 AND interest_rate < 1"
    ).toPandas()
    ground_truth["by_term"] = ground_truth.groupby(
        "loan_term", dropna=False
    ).interest_rate.transform("mean")
    holdout = ground_truth.merge(
        imputed_df.where("is_imputed").select("loan_id", "filled_rate").toPandas()
    )
    mae = (
        holdout[["filled_rate", "by_term"]]
        .sub(holdout.interest_rate, axis=0)
        .abs()
        .mean()
    )
    assert mae.filled_rate < 0.9 * mae.by_term


@pytest.mark.parametrize("broadcast_limit", [0, 1000])
def test_target_encoding_preserves_rarest_category(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(features, "MAX_LOOKUP_ROWS", broadcast_limit)
    train_rows = [(f"c{n}", float(n == 79)) for n in range(80) for _ in range(99 - n)]
    train_df = create_local_df(spark, train_rows, "kind string, label double")
    df = create_local_df(spark, [("c79",), ("unseen",), (None,)], "kind string")
    df, encoded_cols = features.with_target_encoding(
        df, train_df, ["kind"], mean_label=0.0
    )
    assert_rows_equal(
        df.select("kind", *encoded_cols), [("c79", 0.5), ("unseen", 0.0), (None, 0.0)]
    )


def test_imputation_fills_only_null_rates(spark, awkward_snapshot):
    imputed_df = queries.impute_interest_rate(spark, awkward_snapshot)
    _assert_preserves_rows(
        imputed_df, awkward_snapshot, "clean_loans", imputed_df.columns[:3]
    )
    for _, _, rate, is_imputed, predicted_rate, filled_rate in imputed_df.collect():
        assert 0 < predicted_rate < 1 and is_imputed == (rate is None)
        assert filled_rate == (predicted_rate if is_imputed else rate)


@pytest.mark.parametrize(
    "loans", [[], [(1, "b'A'", "Current", *[None] * 5, 2020.0), (2, "b''")]]
)
def test_models_handle_empty_or_degenerate_training_data(spark, loans):
    loans_df = clean_loan_rows(create_dataframe(spark, "loan_data", loans))
    empty_customers_df = clean_customer_rows(create_dataframe(spark, "customers", []))
    scores_df = score_default_risk(loans_df, empty_customers_df)
    assert [row.risk_probability for row in scores_df.collect()] == [1 / 3] * len(loans)
    assert evaluate_on_test_loans(scores_df).collect() == [(0, None, None)]
    assert fill_interest_rates(loans_df, empty_customers_df).count() == len(loans)
    assert cluster_customers(empty_customers_df).isEmpty()
    arrivals_df = loans_df.withColumn("arrival_id", col("loan_id"))
    assert score_anomalies(loans_df, arrivals_df, empty_customers_df).count() == len(
        loans
    )


@pytest.mark.parametrize("snapshot", ["medium_snapshot", "awkward_snapshot"])
def test_clusters_converge_and_are_tighter_than_balance_quintiles(
    spark, request, snapshot
):
    data_dir = request.getfixturevalue(snapshot)
    clustered_df = queries.customer_clusters(spark, data_dir)
    _assert_preserves_rows(
        clustered_df, data_dir, "clean_customers", clustered_df.columns[:4]
    )
    clustered_pdf = clustered_df.toPandas().sort_values("total_current_balance")
    measures = clustered_pdf[list(CUSTOMER_MEASURES)]
    assert clustered_pdf.is_clustered.equals(
        (np.isfinite(measures) & (measures > 0)).all(axis=1)
    )
    assert clustered_pdf.is_clustered.equals(clustered_pdf.cluster_no.notna())

    log_measures = np.log(measures[clustered_pdf.is_clustered].to_numpy())
    labels = clustered_pdf.cluster_no.dropna().to_numpy()
    points = (log_measures - log_measures.mean(axis=0)) / log_measures.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    baseline_sse = sum(
        ((quintile - quintile.mean(axis=0)) ** 2).sum()
        for quintile in np.array_split(points, 5)
    )
    assert ((points - centroids[labels.astype(int)]) ** 2).sum() <= baseline_sse


@pytest.mark.parametrize("incomes", [[1.0], [1.0, 1.0001, 1.0002, 1.0003, 1e9]])
def test_up_to_k_distinct_points_get_separate_clusters(spark, incomes):
    rows = [("A", income, 0.1, 0.1) for income in incomes + incomes[:1] * 300]
    schema = ", ".join(
        ["customer_id string", *(f"{name} double" for name in CUSTOMER_MEASURES)]
    )
    clustered_rows = cluster_customers(create_local_df(spark, rows, schema)).collect()
    assert len({row.cluster_no for row in clustered_rows}) == len(incomes)
    assert len({(row.annual_income, row.cluster_no) for row in clustered_rows}) == len(
        incomes
    )


def test_multivariate_anomalies_outrank_extreme_but_consistent_values(spark):
    # Synthetic borrowers each borrow about a fifth of their income. Shop loans have the top rates.
    rng = random.Random(6)
    incomes = sorted(rng.lognormvariate(11, 0.5) for _ in range(2000))
    customers = [
        {"customer_id": f"b'{n}'", "annual_inc": str(x)} for n, x in enumerate(incomes)
    ]

    def make_loan(borrower_id: int, amount: float) -> dict:
        rate = rng.uniform(0.1, 0.2)
        purpose = "shop" if rate > 0.19 else "car"
        terms = {"loan_amount": amount, "int_rate": str(rate), "purpose": purpose}
        return {"loan_id": 1, "customer_id": f"b'{borrower_id}'", **terms}

    loans = [
        make_loan(n, income / 5 * rng.lognormvariate(0, 0.2))
        for n, income in enumerate(incomes)
    ]
    outliers = [
        make_loan(60, incomes[1940] / 5),
        make_loan(1990, incomes[1990] / 5),
        make_loan(900, 1e9),
    ]
    outliers.append({**loans[900], "purpose": "shop", "int_rate": "0.101"})
    outliers += [max(loans, key=lambda loan: loan["loan_amount"])] * 2
    arrivals = [
        {**loan, "arrival_id": n} for n, loan in enumerate(outliers + loans[::10])
    ]
    scores_df = score_anomalies(
        clean_loan_rows(create_dataframe(spark, "loan_data", loans)),
        clean_loan_rows(create_dataframe(spark, "loan_arrivals", arrivals)),
        clean_customer_rows(create_dataframe(spark, "customers", customers)),
    )
    income_mismatch, extreme, out_of_range, rate_mismatch, *_ = rows = sorted(
        scores_df.collect()
    )
    assert len(rows) == len(arrivals)
    assert (income_mismatch.anomaly_rank, income_mismatch.oddest_pair) == (
        1,
        "loan_amount,annual_income",
    )
    assert (rate_mismatch.anomaly_rank, rate_mismatch.oddest_pair) == (
        2,
        "interest_rate,purpose",
    )
    assert extreme.passes_column_rules and extreme.anomaly_score < 0
    assert not out_of_range.passes_column_rules and out_of_range.anomaly_rank is None
    assert out_of_range.broken_rules == f"loan_amount:{BETWEEN}"
    valid_rows = [row for row in rows if row is not out_of_range]
    distinct_scores = sorted({row.anomaly_score for row in valid_rows}, reverse=True)
    assert len(distinct_scores) < len(valid_rows)
    assert all(
        row.anomaly_rank == distinct_scores.index(row.anomaly_score) + 1
        for row in valid_rows
    )


def test_every_arrival_gets_a_finite_anomaly_score(spark, awkward_snapshot):
    scores_df = queries.loan_anomaly_scores(spark, awkward_snapshot)
    _assert_preserves_rows(
        scores_df, awkward_snapshot, "clean_arrivals", scores_df.columns[:7]
    )
    assert np.isfinite(scores_df.toPandas().anomaly_score).all()


def test_patterns_learned_from_edge_case_text_are_valid_rules(spark, awkward_snapshot):
    patterns = learn_text_patterns(spark, awkward_snapshot).collect()
    rules_df = create_dataframe(
        spark, "stored_rules", [row.asDict() for row in patterns]
    )
    results = validate(read_tables(spark, awkward_snapshot), rules_df).collect()
    assert len(results) == 16
    assert all(row.error is None and row.unexpected_percent < 10 for row in results)


def test_learned_patterns_accept_valid_and_reject_malformed_values(spark):
    # Synthetic state codes, months and IDs, with a few deliberately malformed rows.
    rng = random.Random(7)
    valid_rows = [
        (
            rng.choice(["AB", "CD"]),
            f"{rng.choice(['Jan', 'Feb'])}-{n}",
            repr(rng.randbytes(12)),
        )
        for n in range(2000, 5000)
    ]
    malformed_rows = [
        ("ab", "2021/03", "unknown"),
        (" AB", "Jan-21", "b'cut"),
        ("ABC", "january", "12345"),
    ]
    rows = [*valid_rows, *malformed_rows, (None, "n/a", "")]
    df = create_local_df(spark, rows, "code string, month string, id string")
    patterns = {row.column_name: row for row in learn_patterns({"t": df}).collect()}
    assert (
        patterns["code"].regex == "^(?:[A-Z]{2})$"
        and patterns["id"].method == "alphabet"
    )
    for index, name in enumerate(df.columns):
        matches = re.compile(patterns[name].regex).search
        assert all(matches(row[index]) for row in valid_rows)
        assert not any(matches(row[index]) for row in malformed_rows) and not matches(
            "x"
        )


def test_repeated_long_text_uses_character_class_pattern(spark):
    notes = ["Paid 1 of 2. " * 10_000] * 3 + ["Called"] * 97
    (rule,) = learn_patterns(
        {"t": create_local_df(spark, zip(notes), "note string")}
    ).collect()
    assert rule.method == "alphabet" and all(
        re.search(rule.regex, note) for note in notes
    )


def test_learned_patterns_match_held_out_values(spark, medium_snapshot):
    patterns = learn_text_patterns(spark, medium_snapshot).collect()
    with connect_duckdb(medium_snapshot) as conn:
        cells_pdf = (
            conn.sql(build_duckdb_sql("raw_cells")).filter("cell IS NOT NULL").df()
        )
    cells_by_column = cells_pdf.groupby(["dataset_name", "column_name"]).cell
    assert len(patterns) == 16
    for row in patterns:
        texts = cells_by_column.get_group((row.dataset_name, row.column_name))
        assert row.learned_count + row.held_out_count == len(texts)
        assert row.match_rate > 0.93
        assert texts.str.contains(row.regex).mean() == pytest.approx(
            row.match_rate, abs=0.02
        )
