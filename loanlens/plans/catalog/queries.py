"""Catalog queries over a snapshot directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loanlens.operators.profiling import describe_columns
from loanlens.operators.rules import json_array_size
from loanlens.sources.scratch import scratch_folder
from loanlens.sources.snapshot import read_table, read_tables
from loanlens.sources.stores import CatalogStore, read_catalog


def attach_rules(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Infer validation rules and store them as JSON on the catalog's existing column rows."""
    profile = describe_columns(read_tables(spark, data_dir))
    store = CatalogStore(spark, output_dir or scratch_folder(spark, "catalog"))
    saved_catalog = store.save(read_catalog(spark, data_dir).attach_rules(profile))
    columns = saved_catalog.mark_described(profile, "refreshed")
    return columns.withColumn("rule_count", json_array_size(col("validation_rules")))


def lookup_column_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog column's description and rules, and whether its suite contains them."""
    return read_catalog(spark, data_dir).unpack_rules(
        read_table(spark, data_dir, "stored_rules")
    )


def rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the stored rules for each catalog column, including columns with no rules."""
    return read_catalog(spark, data_dir).rule_report(
        read_table(spark, data_dir, "stored_rules")
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the columns added, removed or changed since the catalog was last loaded."""
    return read_catalog(spark, data_dir).drift(
        describe_columns(read_tables(spark, data_dir))
    )
