"""Predicates and conditional expressions with explicit null handling."""

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    format_string,
    isnotnull,
    lit,
    when,
)

from ballotlink.functions.text import Text, as_column


def null_as_false(condition: Column) -> Column:
    """Coalesce a null condition to false so that it can be negated without dropping rows."""
    return coalesce(condition, lit(False))


def matches(text: Text, pattern: str) -> Column:
    """Check whether the regex matches anywhere in the text. Null input returns false."""
    return null_as_false(as_column(text).rlike(pattern))


def is_one_of(value: Text, members: Iterable[Any]) -> Column:
    """Check whether the value is one of the given literals. Null input returns false."""
    return isnotnull(value) & as_column(value).isin(*members)


def if_else(condition: Column, true_value: Any, false_value: Any) -> Column:
    """Return ``true_value`` or ``false_value`` based on the condition, or null if it is null."""
    return when(condition, true_value).when(~condition, false_value)


def first_matching_case(
    cases: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the name of the first case whose condition is true."""
    (name, condition), *remaining_cases = cases.items()
    result = when(condition, name)
    for name, condition in remaining_cases:
        result = result.when(condition, name)
    return result.otherwise(otherwise)


def all_matching_cases(cases: Mapping[str, Column]) -> Column:
    """Return an array of the names of all cases whose condition is true, in input order."""
    return array_compact(
        array(*[when(condition, name) for name, condition in cases.items()])
    )


def override_by_pattern(value: Column, text: Text, rules: Mapping[str, str]) -> Column:
    """Override the value where the text matches a rule's pattern. Later rules take precedence."""
    for pattern, replacement in rules.items():
        value = when(as_column(text).rlike(pattern), replacement).otherwise(value)
    return value


def whole_number_text(number: Text) -> Column:
    """Format an integral float without decimals or an exponent. Other values return null."""
    value = as_column(number).cast("double")
    # Adding 0.0 normalizes negative zero.
    return when(value % 1 == 0, format_string("%.0f", value + 0.0))
