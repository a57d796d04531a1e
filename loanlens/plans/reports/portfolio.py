"""Loan portfolio reports beyond the four marts. Metrics are numeric and unrounded."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count_if,
    desc,
    grouping_id,
    isnull,
    lit,
    rank,
    struct,
    try_divide,
    when,
)

from loanlens.functions.formats import UNKNOWN
from loanlens.functions.general import sum_or_zero
from loanlens.functions.loans import (
    approval_class,
    is_high_risk,
    loan_return,
    risk_class,
)
from loanlens.operators.cleaning import drop_null_keys
from loanlens.operators.joins import two_sided_salted_left_join
from loanlens.operators.ordering import (
    get_bin_index,
    compute_exact_quantiles,
    count_numeric_values,
    get_top_n_per_group,
)
from loanlens.plans.reports.marts import APPROVAL_KEYS, PURPOSE_KEYS, SEGMENT_KEYS
from loanlens.plans.reports.totals import (
    borrower_join_key,
    mean,
    compute_pair_totals,
    share,
    sum_totals,
    total_amount,
)


def loan_facts(loans: DataFrame, customers: DataFrame) -> DataFrame:
    """Add approval class, risk class and return to each loan and left join customer attributes.

    A loan appears once per matching customer row, or once if there is no match.
    """
    status = col("loan_status")
    classified_loans = loans.withColumns(
        {
            "loan_approval": approval_class(status),
            "risk": risk_class(status),
            "loan_return": loan_return(col("loan_amount"), col("interest_rate")),
        }
    )
    borrowers = customers.select(
        "customer_id",
        lit(True).alias("has_customer"),
        *APPROVAL_KEYS,
        "annual_income",
        "state",
    )
    return two_sided_salted_left_join(
        classified_loans, borrowers, ["customer_id"]
    ).fillna(False, ["has_customer"])


def cube_by_segment(loans: DataFrame, customers: DataFrame) -> DataFrame:
    """Cube volume, approval, risk and return by segment, purpose and year (16 grouping sets).

    The input is pre-aggregated at the finest grain to avoid expanding each loan 16 times.
    """
    loans = drop_null_keys(loans, PURPOSE_KEYS)
    customers = drop_null_keys(customers, SEGMENT_KEYS)
    base_totals = compute_pair_totals(loans, customers, SEGMENT_KEYS, PURPOSE_KEYS)
    dimensions = (*SEGMENT_KEYS, *PURPOSE_KEYS)
    subtotals = base_totals.cube(*dimensions).agg(*sum_totals())
    return subtotals.select(
        *dimensions,
        "pair_count",
        total_amount().alias("total_amount"),
        share("approved").alias("approved_share"),
        share("high_risk").alias("high_risk_share"),
        mean("return").alias("mean_return"),
    )


def roll_up_geography(
    loans: DataFrame, customers: DataFrame, states: DataFrame
) -> DataFrame:
    """Roll up loans by the borrower's state, subregion and region, with a grand total.

    Duplicate states resolve to the first (region, subregion) in ascending order, nulls last.
    Missing geography values are labelled ``Unknown``.
    """
    geo_columns = ["region", "sub_region", "state"]
    sort_key = struct(isnull("region"), "region", isnull("sub_region"), "sub_region")
    state_lookup = states.groupBy("state").agg(F.min(sort_key).alias("listing"))
    state_totals = compute_pair_totals(loans, customers, ["state"]).join(
        state_lookup.select("state", "listing.region", "listing.sub_region"),
        "state",
        "left",
    )
    levels = lit([*reversed(geo_columns), "total"])
    rollup_df = (
        state_totals.fillna(UNKNOWN, geo_columns)
        .rollup(*geo_columns)
        .agg(levels[bit_count(grouping_id())].alias("geo_level"), *sum_totals())
    )
    return rollup_df.select(
        "geo_level",
        *geo_columns,
        "pair_count",
        total_amount().alias("total_amount"),
        mean("rate").alias("mean_rate"),
        mean("term").alias("mean_term"),
    )


def compute_purpose_growth(loans: DataFrame) -> DataFrame:
    """Compute each purpose's yearly count, share, rank, year-over-year growth and running count."""
    count = col("loan_count")
    year = col("issue_year")
    grouped_loans = drop_null_keys(loans, PURPOSE_KEYS).groupBy(*PURPOSE_KEYS)
    year_window = Window.partitionBy(year)
    purpose_window = Window.partitionBy("purpose").orderBy(year)
    prior_year_count = F.sum(count).over(purpose_window.rangeBetween(-1, -1))
    return grouped_loans.agg(F.count("*").alias("loan_count")).withColumns(
        {
            "year_share": count / F.sum(count).over(year_window),
            "year_rank": rank().over(year_window.orderBy(count.desc())),
            "growth": (count - prior_year_count) / prior_year_count,
            "running_count": F.sum(count).over(purpose_window),
        }
    )


def summarize_vintages(loans: DataFrame) -> DataFrame:
    """Aggregate outcomes, volume and amount-weighted rate by issue year and term."""
    keys = ["issue_year", "loan_term"]
    outcome = col("outcome")
    amount = col("loan_amount")
    rate = col("interest_rate")
    weight = when(rate.isNotNull() & (amount > 0), amount)
    classified_loans = drop_null_keys(loans, keys).withColumn(
        "outcome", approval_class(col("loan_status"))
    )
    return classified_loans.groupBy(*keys).agg(
        *(
            count_if(outcome == name).alias(f"{name.lower()}_count")
            for name in ("Approved", "Late", "Defaulted", "Other")
        ),
        sum_or_zero(amount).alias("total_amount"),
        sum_or_zero(when(outcome == "Defaulted", amount)).alias("defaulted_amount"),
        try_divide(F.sum(weight * rate), F.sum(weight)).alias("weighted_rate"),
    )


def summarize_income_bands(
    loans: DataFrame, customers: DataFrame, num_bands: int = 10
) -> DataFrame:
    """Aggregate risk and return by exact customer income quantile. Band 0 is unknown income."""
    income = col("annual_income")
    boundaries = compute_exact_quantiles(
        count_numeric_values(customers, ["annual_income"]), num_bands
    ).get("annual_income", [])
    banded_customers = customers.withColumn(
        "income_band", coalesce(get_bin_index(income, boundaries) + 1, lit(0))
    )
    band_stats = banded_customers.groupBy("income_band").agg(
        F.count("*").alias("customer_count"),
        F.min(income).alias("min_income"),
        F.max(income).alias("max_income"),
    )
    return band_stats.join(
        compute_pair_totals(loans, banded_customers, ["income_band"]),
        "income_band",
        "left",
    ).select(
        *band_stats.columns,
        coalesce("pair_count", lit(0)).alias("pair_count"),
        share("high_risk").alias("high_risk_share"),
        mean("return").alias("mean_return"),
    )


def get_top_borrowers(
    loans: DataFrame, customers: DataFrame, size: int = 10
) -> DataFrame:
    """Return the top borrowers per state by total loan amount. Duplicate customers count once."""
    amount = col("loan_amount")
    totals = loans.groupBy(borrower_join_key()).agg(
        F.count("customer_id").alias("loan_count"),
        sum_or_zero(amount).alias("total_amount"),
        sum_or_zero(when(is_high_risk(col("loan_status")), amount)).alias(
            "high_risk_amount"
        ),
    )
    borrower_states = (
        drop_null_keys(customers, ["state"])
        .select(borrower_join_key(), "state")
        .distinct()
    )
    # Drop null ids by filtering on loan_count; filtering on the id would decode every id twice.
    totals_with_state = totals.filter("loan_count > 0").join(
        borrower_states, "borrower"
    )
    top_borrowers = get_top_n_per_group(
        totals_with_state,
        ["state"],
        [desc("total_amount"), "borrower"],
        size,
        "state_rank",
    )
    ranking = top_borrowers.select("state", "state_rank", *totals.columns)
    return ranking.withColumnRenamed("borrower", "customer_id")
