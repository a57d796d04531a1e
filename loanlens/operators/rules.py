"""Validation rules: inference from column profiles, suite merging and JSON serialisation.

A rules DataFrame has one row per ``dataset_name``, ``column_name`` and ``rule``, with the
parameters ``min_value``, ``max_value`` and ``regex``. Bounds are stored as strings, so 64-bit
integers keep full precision.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    btrim,
    col,
    concat,
    concat_ws,
    exists,
    from_json,
    inline,
    isnull,
    json_array_length,
    left,
    length,
    lit,
    replace,
    struct,
    to_json,
    transform,
    try_parse_json,
    when,
)

from loanlens.functions.values import to_number

# Rule names used in stored suites, and the default pattern for every string column.
NOT_NULL = "expect_column_values_to_not_be_null"
UNIQUE = "expect_column_values_to_be_unique"
BETWEEN = "expect_column_values_to_be_between"
MATCH = "expect_column_values_to_match_regex"
PLAIN_TEXT_PATTERN = r"^[A-Za-z0-9_\s]*$"

COLUMN_KEY = ["dataset_name", "column_name"]
RULE_KEY = [*COLUMN_KEY, "rule"]


def _build_candidate_rules(declared_unique: Collection[str] = ()) -> Column:
    """Build an array of the rules that apply to a row of ``describe_columns``."""
    null_str = lit(None).cast("string")

    def build_rule(rule_name: str, **parameters: Column) -> Column:
        fields = {
            "rule": lit(rule_name),
            "min_value": null_str,
            "max_value": null_str,
            "regex": null_str,
        }
        return struct(
            *(value.alias(name) for name, value in (fields | parameters).items())
        )

    min_val = col("min_value")
    max_val = col("max_value")
    is_unique = col("uniqueness") | col("column_name").isin(*declared_unique)
    return array_compact(
        array(
            when(~col("nullable"), build_rule(NOT_NULL)),
            when(is_unique, build_rule(UNIQUE)),
            when(
                min_val.isNotNull(),
                build_rule(BETWEEN, min_value=min_val, max_value=max_val),
            ),
            when(
                col("data_type") == "VARCHAR",
                build_rule(MATCH, regex=lit(PLAIN_TEXT_PATTERN)),
            ),
        )
    )


def infer_rules(
    profile_df: DataFrame, declared_unique: Collection[str] = ()
) -> DataFrame:
    """Infer validation rules from the output of ``describe_columns``.

    Columns without missing values get a not-null rule, unique columns a uniqueness rule and
    numeric columns a range rule. Every string column gets the plain-text pattern, whether or not
    its values match. Columns in ``declared_unique`` get a uniqueness rule regardless of the data.
    """
    return profile_df.select(
        *COLUMN_KEY, inline(_build_candidate_rules(declared_unique))
    )


def merge_rules(stored_df: DataFrame, inferred_df: DataFrame) -> DataFrame:
    """Upsert inferred rules into the stored rules, recording each rule's source in ``origin``."""
    retained_df = stored_df.join(inferred_df, RULE_KEY, "left_anti").withColumn(
        "origin", lit("kept")
    )
    return inferred_df.withColumn("origin", lit("inferred")).unionByName(retained_df)


def with_numeric_bounds(rules_df: DataFrame) -> DataFrame:
    """Convert rule bounds to doubles for display. Missing or unparseable bounds become null."""
    return rules_df.withColumns(
        {name: to_number(col(name)) for name in ("min_value", "max_value")}
    )


def _rule_to_json(rule: Column) -> Column:
    def format_bound(key: str, text: Column) -> Column:
        # JSON has no infinity literal, but parsers read an overflowing number as infinity.
        return concat(lit(f',"{key}":'), replace(text, lit("Infinity"), lit("1e999")))

    base_json = to_json(
        struct(rule["rule"].alias("rule"), rule["regex"].alias("regex"))
    )
    # Append the bounds verbatim, since to_json would have to round them to doubles.
    bounds = [
        format_bound("min", rule["min_value"]),
        format_bound("max", rule["max_value"]),
    ]
    return concat_ws("", left(base_json, length(base_json) - 1), *bounds, lit("}"))


def rules_to_json(profile_df: DataFrame) -> DataFrame:
    """Serialise each profiled column's inferred rules to a JSON array in ``validation_rules``."""
    json_objects = array_join(transform(_build_candidate_rules(), _rule_to_json), ",")
    return profile_df.select(
        *COLUMN_KEY, concat(lit("["), json_objects, lit("]")).alias("validation_rules")
    )


def rules_from_json(text: Column) -> Column:
    """Parse a JSON array of objects into rules with numeric bounds; return null for other input."""
    parsed = from_json(
        text,
        "array<struct<rule: string, min: string, max: string, regex: string>>",
        {"allowSingleQuotes": "false"},
    )
    rules = transform(
        parsed,
        lambda rule: struct(
            rule["rule"].alias("rule"),
            to_number(btrim(rule["min"], lit('"'))).alias("min_value"),
            to_number(btrim(rule["max"], lit('"'))).alias("max_value"),
            rule["regex"].alias("regex"),
        ),
    )
    return when(json_array_size(text).isNotNull() & ~exists(parsed, isnull), rules)


def json_array_size(text: Column) -> Column:
    """Return the length of a JSON array, or null for any other input."""
    # Spark ignores trailing content after a top-level JSON value, so nest the input to detect it.
    is_single_value = json_array_length(concat(lit("["), text, lit(",0]"))) == 2
    return when(
        is_single_value & try_parse_json(text).isNotNull(), json_array_length(text)
    )
