"""Bind stored validation rules to table schemas as column expressions."""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from decimal import Decimal
from functools import cache, partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import call_function, coalesce, col, lit
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
)

from loanlens.functions.names import column
from loanlens.functions.patterns import is_valid_pattern, to_java_regex
from loanlens.functions.values import missing_to_null, to_integer, to_number, to_truth
from loanlens.operators.frames import collect_if_small
from loanlens.operators.rules import BETWEEN, MATCH, NOT_NULL, UNIQUE

# Column metadata key that tags a string column as containing only numbers.
_READ_AS_KEY = "read_as"
_NUMERIC_PARSERS = {
    "INTEGER": (to_integer, LongType()),
    "FLOAT": (to_number, DoubleType()),
}

_LONG_LIMIT = 2**63


class InvalidRuleError(ValueError):
    """Raised when a rule cannot be applied to a table."""


@dataclass(frozen=True, eq=False)
class Check:
    """A validation rule bound to a table.

    Attributes:
        column_name: Name of the column being validated.
        rule: Name of the rule.
        value: The column value, with missing values converted to null.
        offends: Whether a row violates the rule. None for uniqueness, which is not row-level.
        error: Why the rule is invalid. If set, ``value`` and ``offends`` are None.
    """

    column_name: str
    rule: str
    value: Column | None = None
    offends: Column | None = None
    error: str | None = None

    @property
    def is_row_level(self) -> bool:
        """Whether the rule is valid and can be evaluated on each row independently."""
        return self.offends is not None

    @property
    def is_uniqueness(self) -> bool:
        """Whether this is a valid uniqueness rule."""
        return self.error is None and self.rule == UNIQUE

    @property
    def label(self) -> str:
        """The column and rule names, joined by a colon."""
        return f"{self.column_name}:{self.rule}"


def tag_numeric_columns(df: DataFrame, data_types: Mapping[str, str]) -> DataFrame:
    """Tag INTEGER and FLOAT string columns so range and pattern rules treat them as numeric.

    The values remain strings, so uniqueness checks still distinguish ``7`` from ``7.0``.
    """
    tagged_cols = [
        (
            column(name).alias(name, metadata={_READ_AS_KEY: data_types[name]})
            if dtype == "string" and data_types.get(name) in _NUMERIC_PARSERS
            else column(name)
        )
        for name, dtype in df.dtypes
    ]
    return df.select(tagged_cols)


def _to_integer_bound(
    raw_bound: str, parsed_bound: float, round_func: Callable[[Decimal], int]
) -> int | float:
    """Return the equivalent integer bound, or signed infinity if it overflows 64 bits."""
    rounded = (
        round_func(Decimal(raw_bound)) if math.isfinite(parsed_bound) else parsed_bound
    )
    return (
        rounded
        if -_LONG_LIMIT <= rounded < _LONG_LIMIT
        else math.copysign(math.inf, parsed_bound)
    )


def _is_in_range(cell: Column, data_type: DataType, rule: Row) -> Column:
    if rule.min_value is None and rule.max_value is None:
        raise InvalidRuleError("The range has no bounds")
    if (rule.min_value is None, rule.max_value is None) != (
        rule.low is None,
        rule.high is None,
    ):
        raise InvalidRuleError("A bound is not a number")
    low = -math.inf if rule.low is None else rule.low
    high = math.inf if rule.high is None else rule.high

    if isinstance(data_type, IntegralType):
        numeric_value = cell
        low = _to_integer_bound(rule.min_value, low, math.ceil)
        high = _to_integer_bound(rule.max_value, high, math.floor)
    elif isinstance(data_type, StringType):
        numeric_value = coalesce(to_number(cell), to_truth(cell))
    elif isinstance(data_type, (NumericType, BooleanType)):
        numeric_value = cell.cast("double")
    else:
        raise InvalidRuleError(f"A range does not apply to {data_type.simpleString()}")
    # Unlike Column.between, the SQL function evaluates its input only once.
    return call_function("between", numeric_value, lit(low), lit(high)).eqNullSafe(True)


def _matches(
    cell: Column,
    data_type: DataType,
    pattern: str | None,
    is_valid_regex: Callable[[str], bool],
) -> Column:
    if pattern is None:
        raise InvalidRuleError("The rule has no pattern")
    if not isinstance(data_type, StringType):
        raise InvalidRuleError(
            f"A pattern does not apply to {data_type.simpleString()}"
        )
    if not is_valid_regex(pattern):
        raise InvalidRuleError("The pattern is invalid")
    return cell.rlike(to_java_regex(pattern))


def bind_rules(
    rules_df: DataFrame,
    tables: Mapping[str, DataFrame],
    markers: bool = True,
    max_rules: int = 100_000,
) -> dict[str, list[Check]]:
    """Build each table's checks, sorted by column and rule. Rules for other datasets are ignored.

    An invalid rule produces a check with ``error`` set, so one bad edit cannot fail the whole run.

    Args:
        rules_df: Validation rules for any number of datasets.
        tables: Batch or streaming DataFrames keyed by dataset name; only their schemas are used.
        markers: Whether empty strings and markers such as ``n/a`` count as missing, in addition
            to null and NaN.
        max_rules: Maximum number of rules, since they become part of the query plan. Exceeding
            it raises an error.
    """
    relevant_rules_df = rules_df.filter(col("dataset_name").isin(*tables)).withColumns(
        {"low": to_number(col("min_value")), "high": to_number(col("max_value"))}
    )
    rule_rows = collect_if_small(relevant_rules_df, max_rules)
    if rule_rows is None:
        raise ValueError(f"More than {max_rules} rules; check fewer datasets at a time")
    fields_by_dataset = {
        name: {f.name: f for f in tables[name].schema} for name in tables
    }
    is_valid_regex = cache(partial(is_valid_pattern, rules_df.sparkSession))

    def bind_rule(rule: Row) -> Check:
        field = fields_by_dataset[rule.dataset_name].get(rule.column_name)
        if field is None:
            raise InvalidRuleError("The dataset has no such column")
        cell = column(field.name)
        data_type = field.dataType
        value = missing_to_null(field.name, data_type, markers)
        if _READ_AS_KEY in field.metadata:
            parser, data_type = _NUMERIC_PARSERS[field.metadata[_READ_AS_KEY]]
            cell = parser(cell)
        if rule.rule == NOT_NULL:
            is_violation = value.isNull()
        elif rule.rule == UNIQUE:
            is_violation = None
        elif rule.rule == BETWEEN:
            is_violation = ~_is_in_range(cell, data_type, rule) & value.isNotNull()
        elif rule.rule == MATCH:
            is_violation = (
                ~_matches(cell, data_type, rule.regex, is_valid_regex)
                & value.isNotNull()
            )
        else:
            raise InvalidRuleError("The kind of rule is unknown")
        return Check(rule.column_name, rule.rule, value, is_violation)

    checks: dict[str, list[Check]] = {name: [] for name in tables}
    for rule in sorted(rule_rows, key=lambda row: (row.column_name, row.rule)):
        try:
            check = bind_rule(rule)
        except InvalidRuleError as exc:
            check = Check(rule.column_name, rule.rule, error=str(exc))
        checks[rule.dataset_name].append(check)
    return checks
