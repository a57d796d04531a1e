"""Profiling and validating records as they arrive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    bool_or,
    col,
    count,
    count_if,
    length,
    lit,
    when,
)
from pyspark.sql.types import StructType

from loanlens.functions.general import get_matching_labels
from loanlens.functions.names import column
from loanlens.operators.cells import Cells
from loanlens.operators.checks import Check
from loanlens.operators.joins import with_group_aggregates
from loanlens.sources.scratch import temporary_tables
from loanlens.sources.versions import VersionedTable
from loanlens.streaming.batches import stream_to_table

_DELIVERY_RESULT_SCHEMA = (
    "delivery_id bigint, record_count bigint, offending_records bigint, failed_rules bigint,"
    " success boolean"
)


def maintain_column_profile(records: DataFrame, output_dir: str) -> DataFrame:
    """Maintain each raw column's row count, missing count, and numeric range or maximum length."""
    cells = Cells({"records": records})
    is_present = ~col("missing")
    numeric_value = when(is_present, col("number"))
    profile = cells.rows.groupBy("column_id").agg(
        count("*").alias("row_count"),
        count_if("missing").alias("missing_count"),
        F.min(numeric_value).alias("min_value"),
        F.max(numeric_value).alias("max_value"),
        F.max(when(is_present, length("text"))).cast("bigint").alias("max_length"),
    )

    def with_column_names(stats: DataFrame) -> DataFrame:
        column_stats = cells.labelled(stats, "left").drop("dataset_name", "stored_type")
        return column_stats.fillna(0, ["row_count", "missing_count"])

    def write_batch(batch_df: DataFrame) -> None:
        # Materialize first: a join may skip partitions, whose state would then never be committed.
        with temporary_tables(batch_df.sparkSession) as materialize:
            table.replace(with_column_names(materialize(batch_df)))

    table = VersionedTable(
        records.sparkSession, output_dir, with_column_names(profile).schema
    )
    return stream_to_table(profile, table, write_batch, mode="complete")


def _value_column_name(check: Check) -> str:
    return f"value_of_{check.column_name}"


def _extract_violations_and_keys(
    records: DataFrame, checks: Sequence[Check]
) -> DataFrame:
    """Select each record's delivery ID, violated row-level rules and uniqueness check values."""
    violations = [
        (check.label, check.offends) for check in checks if check.is_row_level
    ]
    return records.select(
        "delivery_id",
        get_matching_labels(violations).alias("broken"),
        *(
            check.value.alias(_value_column_name(check))
            for check in checks
            if check.is_uniqueness
        ),
    )


def _counted(df: DataFrame) -> DataFrame:
    return df.groupBy(*map(column, df.columns)).count()


def _summarize_deliveries(state_df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    violations = [
        array_contains("broken", check.label) for check in checks if check.is_row_level
    ]
    for index, check in enumerate(check for check in checks if check.is_uniqueness):
        value_column = _value_column_name(check)
        count_column = f"copies_{index}"
        state_df = with_group_aggregates(
            state_df, ["delivery_id", value_column], F.sum("count").alias(count_column)
        )
        violations.append(column(value_column).isNotNull() & (col(count_column) > 1))
    has_violation = array_max(array(lit(False), *violations))
    failed_rule_count = sum(
        (bool_or(violation).cast("int") for violation in violations), lit(0)
    ).cast("bigint")
    return state_df.groupBy("delivery_id").agg(
        F.sum("count").alias("record_count"),
        F.sum(col("count") * has_violation.cast("int")).alias("offending_records"),
        failed_rule_count.alias("failed_rules"),
        (failed_rule_count == 0).alias("success"),
    )


def validate_deliveries(
    arrivals: DataFrame, checks: Sequence[Check], output_dir: str
) -> DataFrame:
    """Return one result per delivery from the usable checks; failed checks do not stop the stream.

    Uniqueness is checked within each delivery, even one that spans batches. A narrow state table of
    violations and keys is kept for this, and only the deliveries in a batch are revalidated.
    """
    spark = arrivals.sparkSession
    stream = _extract_violations_and_keys(arrivals, checks)
    key = ["delivery_id"]
    state_schema = _counted(stream).schema
    state_table = VersionedTable(
        spark, f"{output_dir}/evidence", state_schema, key, upsert=False
    )
    results_table = VersionedTable(
        spark,
        f"{output_dir}/verdicts",
        StructType.fromDDL(_DELIVERY_RESULT_SCHEMA),
        key,
    )

    def write_batch(batch_df: DataFrame) -> None:
        # After a failure between the two writes, the state table is already one version ahead.
        if state_table.versions.next_number() == results_table.versions.next_number():
            state_table.add(_counted(batch_df))
        with temporary_tables(spark) as materialize:
            delivery_ids = materialize(
                state_table.read_last().select("delivery_id").distinct()
            )
            results_table.add(
                _summarize_deliveries(state_table.lookup(delivery_ids), checks)
            )

    return stream_to_table(stream, results_table, write_batch)
