"""Validate tables against rules: per-rule counts, summaries, violation samples and row flags."""

from collections.abc import Iterable, Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    explode,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import DataType, NumericType

from loanlens.functions.general import (
    evaluate_once,
    constant,
    get_matching_labels,
    percent,
    sum_or_zero,
)
from loanlens.functions.names import column
from loanlens.operators.cells import VALUE_SLOTS, Cells, cell_from_slots
from loanlens.operators.checks import Check, bind_rules
from loanlens.operators.frames import create_local_df, union_by_name
from loanlens.operators.joins import salted_join
from loanlens.operators.ordering import get_top_n_per_group
from loanlens.operators.profiling import describe_columns, count_high_cardinality_values
from loanlens.operators.rules import (
    NOT_NULL,
    RULE_KEY,
    infer_rules,
    with_numeric_bounds,
)
from loanlens.operators.tallies import count_copies, count_violations
from loanlens.session import run_concurrently
from loanlens.sources.scratch import materialize

_COUNT_COLUMNS = ["element_count", "missing_count", "unexpected_count"]
_RULE_KEY_SCHEMA = "dataset_name string, column_name string, rule string"
_VIOLATION_SCHEMA = "value_text string, value_number double, copies bigint"


def _explode_check_counts(
    totals: DataFrame, dataset: str, checks: Sequence[Check], by: Sequence[str]
) -> DataFrame:
    """Explode ``figures``, an array holding either three counts or null for each check."""
    labels = [[dataset, check.column_name, check.rule, check.error] for check in checks]
    label = constant(labels, "array<array<string>>")[col("position")]
    return totals.select(
        *by, posexplode("figures").alias("position", "figures")
    ).select(*by, label.alias("label"), "figures")


def _count_row_violations(
    table: DataFrame, checks: Sequence[Check], by: Sequence[str]
) -> DataFrame:
    row_count = F.count("*")
    metrics = [
        (
            array(row_count, row_count - F.count(check.value), count_if(check.offends))
            if check.is_row_level
            else lit(None)
        )
        for check in checks
    ]
    return table.groupBy(*by).agg(
        array(*metrics).cast("array<array<bigint>>").alias("figures")
    )


def _count_duplicates(
    table: DataFrame, checks: Sequence[Check], by: Sequence[str]
) -> DataFrame:
    values = [check.value.alias(f"value_{index}") for index, check in enumerate(checks)]
    cells = Cells({"checked": table.select(*by, *values)}, markers=False, keep=by)
    is_missing = col("missing")
    count = col("count")
    metrics = [
        array(
            *(
                sum_or_zero(when((col("column_id") == index) & condition, count))
                for condition in (lit(True), is_missing, ~is_missing & (count > 1))
            )
        )
        for index in range(len(checks))
    ]
    value_counts = count_high_cardinality_values(
        cells.rows, table.count() * len(checks), by
    )
    return value_counts.groupBy(*by).agg(array(*metrics).alias("figures"))


def _result_columns() -> list[Column | str]:
    unexpected_count = col("unexpected_count")
    return [
        *RULE_KEY,
        unexpected_count.eqNullSafe(0).alias("success"),
        *_COUNT_COLUMNS,
        percent(unexpected_count, evaluated_count()).alias("unexpected_percent"),
        "error",
    ]


def validate(
    tables: Mapping[str, DataFrame],
    rules: DataFrame,
    markers: bool = True,
    by: Sequence[str] = (),
) -> DataFrame:
    """Validate the datasets and return one result per rule. Any violation fails the rule.

    A table's not-null, range and pattern rules share one scan that does not shuffle rows, and its
    uniqueness rules share another. Only the not-null rule treats missing values as violations and
    computes its percentage over all rows. An invalid rule fails with an error and null counts.

    Args:
        tables: DataFrames keyed by dataset name.
        rules: Validation rules for those datasets.
        markers: Whether empty strings and markers like ``n/a`` are missing, as null and NaN are.
        by: Columns that group each table into batches, which are validated separately.
    """
    if not tables:
        return validate({"": rules}, rules.limit(0))
    results = []
    for name, checks in bind_rules(rules, tables, markers).items():
        unique_checks = [check for check in checks if check.is_uniqueness]
        other_checks = [check for check in checks if not check.is_uniqueness]
        totals = _count_row_violations(
            tables[name] if other_checks else tables[name].limit(0), other_checks, by
        )
        results.append(_explode_check_counts(totals, name, other_checks, by))
        if unique_checks:
            totals = _count_duplicates(tables[name], unique_checks, by)
            results.append(_explode_check_counts(totals, name, unique_checks, by))
    unpacked_cols = {
        name: col(array_col)[index]
        for array_col, names in (
            ("label", [*RULE_KEY, "error"]),
            ("figures", _COUNT_COLUMNS),
        )
        for index, name in enumerate(names)
    }
    return (
        union_by_name(results)
        .withColumns(unpacked_cols)
        .select(*by, *_result_columns())
    )


def evaluated_count() -> Column:
    """Return how many values a rule evaluated: all for not-null, otherwise only non-missing."""
    ignored_count = when(col("rule") == NOT_NULL, 0).otherwise(col("missing_count"))
    return col("element_count") - ignored_count


def summary_aggregates() -> list[Column]:
    """Return aggregates that summarize validation results. A group with no results succeeds."""
    evaluated = F.count("success")
    passed = count_if("success")
    return [
        (passed == evaluated).alias("success"),
        evaluated.alias("evaluated_expectations"),
        passed.alias("successful_expectations"),
        (evaluated - passed).alias("unsuccessful_expectations"),
        percent(passed, evaluated).alias("success_percent"),
    ]


def with_dataset_placeholders(df: DataFrame, datasets: Iterable[str]) -> DataFrame:
    """Append a null placeholder row per dataset to rules or results, so each forms a group."""
    placeholders = create_local_df(
        df.sparkSession, [(name,) for name in datasets], "dataset_name string"
    )
    return union_by_name([df, placeholders])


def summarize_results(results: DataFrame, datasets: Iterable[str]) -> DataFrame:
    """Return one validation summary row per dataset."""
    return (
        with_dataset_placeholders(results, datasets)
        .groupBy("dataset_name")
        .agg(*summary_aggregates())
    )


def validate_against(
    baseline: DataFrame, batch: DataFrame, raw: bool = True
) -> DataFrame:
    """Validate a batch against rules inferred from a baseline. Results include the rule bounds."""
    rules = infer_rules(describe_columns({"batch": baseline}, raw))
    results = validate({"batch": batch}, rules, markers=raw)
    return (
        with_numeric_bounds(rules).join(results, RULE_KEY).drop("dataset_name", "regex")
    )


def find_duplicate_values(
    table: DataFrame, check: Check, by: Sequence[str] = ()
) -> DataFrame:
    """Return each non-missing ``value`` that violates a uniqueness rule, with its ``count``."""
    values = table.select(*by, check.value.alias("value")).filter(
        col("value").isNotNull()
    )
    return values.groupBy(*by, "value").count().filter("count > 1")


def _cast_for_display(value: Column, data_type: DataType) -> Column:
    return value.cast("double" if isinstance(data_type, NumericType) else "string")


def _aggregate_row_checks(
    table: DataFrame, checks: Sequence[Check], size: int
) -> DataFrame:
    """Count total and missing values for valid checks, and violations for row-level checks."""
    data_types = [
        field.dataType
        for field in table.select([check.value for check in checks]).schema
    ]
    check_exprs = []
    for check, data_type in zip(checks, data_types):
        has_examples = check.is_row_level and check.rule != NOT_NULL
        violation = (
            when(check.offends, _cast_for_display(check.value, data_type))
            if has_examples
            else lit(None)
        )
        check_exprs.append((check.value.isNull(), violation))
    return count_violations(table, lit(1), check_exprs, size)


def _aggregate_unique_checks(
    table: DataFrame, checks: Sequence[Check], size: int
) -> DataFrame:
    """Count and sample the violations of uniqueness checks."""
    values = table.select(
        [check.value.alias(f"value_{index}") for index, check in enumerate(checks)]
    )
    cells = (
        Cells({"checked": values}, markers=False)
        .present()
        .select("column_id", *VALUE_SLOTS)
    )
    duplicates = count_copies(cells, table.count() * len(checks)).filter("count > 1")
    check_exprs = [
        (
            lit(False),
            when(
                col("column_id") == index,
                _cast_for_display(cell_from_slots(data_type), data_type),
            ),
        )
        for index, data_type in enumerate(field.dataType for field in values.schema)
    ]
    violations = count_violations(duplicates, col("count"), check_exprs, size)
    return violations.drop("element_count", "missing_count")


def _aggregate_checks(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    checks: Mapping[str, Sequence[Check]],
    size: int,
) -> DataFrame:
    """Return the ``count_violations`` rows for all valid checks, labeled with their rule keys."""

    def aggregate_dataset(dataset: str) -> list[DataFrame]:
        valid_checks = [check for check in checks[dataset] if check.error is None]
        unique_checks = [check for check in valid_checks if check.is_uniqueness]
        results = []
        for aggregate, check_group in (
            (_aggregate_row_checks, valid_checks),
            (_aggregate_unique_checks, unique_checks),
        ):
            if check_group:
                labels = [
                    [dataset, check.column_name, check.rule] for check in check_group
                ]
                label = constant(labels, "array<array<string>>")[col("position")]
                key_cols = {key: label[index] for index, key in enumerate(RULE_KEY)}
                results.append(
                    aggregate(tables[dataset], check_group, size).withColumns(key_cols)
                )
        return results

    schema = ", ".join(
        [
            _RULE_KEY_SCHEMA,
            *(f"{name} bigint" for name in _COUNT_COLUMNS),
            _VIOLATION_SCHEMA,
        ]
    )
    all_results = chain.from_iterable(
        run_concurrently(spark, aggregate_dataset, checks)
    )
    return union_by_name([create_local_df(spark, [], schema), *all_results])


def _select_smallest_violations(check_stats: DataFrame, size: int) -> DataFrame:
    copy_numbers = sequence(lit(1), least("copies", lit(size)))
    exploded = check_stats.filter("copies IS NOT NULL").withColumn(
        "copy_no", explode(copy_numbers)
    )
    sort_cols = ["value_text", "value_number"]
    examples = get_top_n_per_group(exploded, RULE_KEY, sort_cols, size, "sample_no")
    return examples.select(*RULE_KEY, "sample_no", *sort_cols)


def get_violation_examples(
    tables: Mapping[str, DataFrame], rules: DataFrame, size: int
) -> DataFrame:
    """Return the ``size`` smallest violating values for each unique, range and pattern rule.

    Taking the smallest instead of the first makes the examples independent of row order. A table's
    range and pattern rules share one scan, in which each task holds at most ``size`` values per
    rule, and its uniqueness rules share another.
    """
    checks = bind_rules(rules.filter(col("rule") != NOT_NULL), tables)
    return _select_smallest_violations(
        _aggregate_checks(rules.sparkSession, tables, checks, size), size
    )


def validate_with_examples(
    tables: Mapping[str, DataFrame], rules: DataFrame, size: int = 20
) -> DataFrame:
    """Like ``validate``, but add rule parameters and the smallest violations as ``offenders``.

    Results remain interpretable after a rule is overwritten. Counts and examples come from the
    same scans, so each value is evaluated once.
    """
    spark = rules.sparkSession
    checks = bind_rules(rules, tables)
    check_stats = materialize(_aggregate_checks(spark, tables, checks, size), "tallies")
    unexpected_count = when(col("rule") == NOT_NULL, col("missing_count"))
    totals = (
        check_stats.groupBy(*RULE_KEY)
        .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
        .withColumn(
            "unexpected_count", unexpected_count.otherwise(col("unexpected_count"))
        )
    )
    labels = [
        (dataset, check.column_name, check.rule, check.error)
        for dataset in checks
        for check in checks[dataset]
    ]
    # Tasks emit no counts for an empty table, so default to zero to let its valid rules pass.
    metrics = {
        name: when(col("error").isNull(), zeroifnull(name)) for name in _COUNT_COLUMNS
    }
    example = struct("sample_no", "value_text", "value_number")
    sorted_examples = sort_array(collect_list(example)).alias("offenders")
    examples_by_rule = (
        _select_smallest_violations(check_stats, size)
        .groupBy(*RULE_KEY)
        .agg(sorted_examples)
    )
    return (
        create_local_df(spark, labels, f"{_RULE_KEY_SCHEMA}, error string")
        .join(totals, RULE_KEY, "left")
        .withColumns(metrics)
        .select(_result_columns())
        .join(
            rules.select(*RULE_KEY, "min_value", "max_value", "regex"), RULE_KEY, "left"
        )
        .join(examples_by_rule, RULE_KEY, "left")
    )


def with_failed_rules(table: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Add ``broken_rules``, the sorted labels of the valid checks that each row fails.

    Each column's duplicate values are materialized first. Their size is then known, so Spark can
    broadcast a small result instead of shuffling the whole table.
    """
    flagged, violations = table, []
    for index, check in enumerate(sorted(checks, key=lambda check: check.label)):
        if check.is_uniqueness:
            join_key = f"_value_{index}"
            count_col = f"_count_{index}"
            duplicates = materialize(
                find_duplicate_values(table, check).toDF(join_key, count_col), "repeats"
            )
            flagged = salted_join(
                flagged.withColumn(join_key, check.value),
                duplicates,
                [join_key],
                "left",
            )
            violations.append((check.label, col(count_col).isNotNull()))
        elif check.is_row_level:
            violations.append((check.label, check.offends))
    failed_rules = evaluate_once(get_matching_labels(violations))
    return flagged.select(
        *map(column, table.columns), failed_rules.alias("broken_rules")
    )
