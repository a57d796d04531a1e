"""Detect duplicate loan ids, customer id collisions and linked borrower ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, count_distinct, when

from loanlens.functions.customer_ids import is_bytes_literal, literal_bytes
from loanlens.operators.components import connected_components
from loanlens.operators.joins import lookup_join, with_group_aggregates
from loanlens.plans.cleaning.tables import LOAN_COLUMNS, decode_customer_ids
from loanlens.plans.reports.totals import borrower_join_key
from loanlens.sources.scratch import materialize, temporary_tables


def find_id_collisions(raw_customers: DataFrame, loans: DataFrame) -> DataFrame:
    """Find cleaned ids produced by multiple distinct byte strings, and count the affected rows.

    Ids with no alphanumeric characters are grouped together under an empty string.
    """
    raw_id = col("customer_id")
    valid_customers = raw_customers.filter(is_bytes_literal(raw_id))
    decoded = decode_customer_ids(
        valid_customers.withColumn("bytes", literal_bytes(raw_id))
    )
    id_counts = decoded.groupBy(borrower_join_key()).agg(
        count_distinct("bytes").alias("byte_strings"), count("*").alias("customer_rows")
    )
    loan_counts = loans.groupBy(borrower_join_key()).agg(count("*").alias("loan_rows"))
    collisions = id_counts.filter("byte_strings > 1").join(
        loan_counts, "borrower", "left"
    )
    return collisions.fillna(0).withColumnRenamed("borrower", "customer_id")


def _find_duplicate_ids(loans: DataFrame) -> DataFrame:
    return loans.groupBy("loan_id").count().filter("count > 1").drop("count")


def _has_multiple_values(col_name: str) -> Column:
    """Check whether a column has multiple distinct values in a group, counting null as a value."""
    is_partly_null = count(col_name).between(1, count("*") - 1)
    return is_partly_null | (F.min(col_name) != F.max(col_name))


def find_duplicate_loans(loans: DataFrame) -> DataFrame:
    """Return duplicate loan ids with their row counts, version counts and differing columns.

    Duplicate ids are rare, so they are identified first and only their rows are compared.
    """
    duplicate_ids = materialize(_find_duplicate_ids(loans), "repeated-ids")
    duplicate_rows = lookup_join(loans, duplicate_ids, ["loan_id"], "left_semi")
    compare_cols = sorted(name for name in LOAN_COLUMNS if name != "loan_id")
    differing_cols = concat_ws(
        ",", *(when(_has_multiple_values(name), name) for name in compare_cols)
    )
    versions = duplicate_rows.groupBy(*LOAN_COLUMNS).count()
    return versions.groupBy("loan_id").agg(
        F.sum("count").alias("row_count"),
        count("*").alias("version_count"),
        differing_cols.alias("differing_columns"),
    )


def find_borrower_components(loans: DataFrame) -> DataFrame:
    """Find the connected components of borrower ids that share loans, directly or transitively.

    Each borrower is linked only to the loan's minimum borrower id, which connects them all without
    generating every pairwise edge.
    """
    with temporary_tables(loans.sparkSession) as save_temp:
        # Only loans with multiple records can link borrowers, so only their ids need decoding.
        duplicate_ids = save_temp(_find_duplicate_ids(loans))
        loan_borrowers = loans.select("loan_id", "customer_id")
        candidates = save_temp(
            lookup_join(
                loan_borrowers, duplicate_ids, ["loan_id"], "left_semi"
            ).distinct()
        ).dropna()
        edges = with_group_aggregates(
            candidates, ["loan_id"], F.min("customer_id").alias("least")
        )
        components = connected_components(edges.select("customer_id", "least"))
    groups = components.toDF("customer_id", "group_id")
    return with_group_aggregates(groups, ["group_id"], count("*").alias("group_size"))
