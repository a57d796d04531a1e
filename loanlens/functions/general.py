"""General-purpose column expression helpers shared by the operators."""

import json
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    explode,
    from_json,
    lit,
    transform,
    try_divide,
    when,
)


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return ``100 * numerator / denominator``, or null if the denominator is zero."""
    return try_divide(numerator * 100.0, denominator)


def constant(value: list | Mapping, data_type: str) -> Column:
    """Build a nested literal, sent to Spark as one JSON string and constant-folded at plan time."""
    return from_json(lit(json.dumps(value)), data_type)


def evaluate_once(value: Column) -> Column:
    """Wrap an expression in a generator so that Spark cannot inline it into downstream filters."""
    return explode(array(value))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it in a lambda."""
    return transform(array(value), lambda x: func(x))[0]


def get_matching_labels(conditions: Iterable[tuple[str, Column]]) -> Column:
    """Return an array of the non-empty labels whose condition is true, in input order."""
    # Avoid array_compact: it uses a lambda, which would disable codegen for the conditions.
    empty_label = lit("")
    labels = [
        when(condition, label).otherwise(empty_label) for label, condition in conditions
    ]
    return array_remove(array(empty_label, *labels), "")
