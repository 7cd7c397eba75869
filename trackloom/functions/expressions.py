"""General-purpose helpers for building Column expressions."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Spark does not eliminate common subexpressions inside lambdas or across ``when`` branches, so an expensive value
    used twice there is computed twice. Unlike ``transform``, ``aggregate`` does not copy the result of ``body``.
    """
    return F.aggregate(F.array(), value, lambda acc, _: acc, lambda acc: body(acc))


def first_match(
    *branches: tuple[Column, Column], otherwise: Column | None = None
) -> Column:
    """Return the value of the first matching ``(condition, value)`` branch. Cheaper than ``when`` inside a lambda."""
    result = F.lit(None) if otherwise is None else otherwise
    for condition, value in reversed(branches):
        result = F.call_function("if", condition, value, result)
    return result


def lookup_constant(key: Column, mapping: Mapping[str, str | int]) -> Column:
    """Look up ``key`` in a small constant ``mapping``. Return null if it is missing."""
    if not mapping:
        return F.lit(None).cast("string")
    return F.try_element_at(
        F.create_map(*(F.lit(item) for pair in mapping.items() for item in pair)), key
    )


def null_if_empty(text: Column) -> Column:
    """Replace an empty string with null."""
    return F.when(text != "", text)


def or_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def or_zero(column_name: str) -> Column:
    """Fill nulls in a count column with zero, such as for unmatched rows of an outer join."""
    return F.coalesce(column_name, F.lit(0)).alias(column_name)


def flag_first_occurrences(values: Column) -> Column:
    """Return an array's elements as ``(value, is_first)``, with ``is_first`` true once per distinct value.

    Summing the flag counts the rows that contain a value without a distinct aggregation over row IDs.
    """
    return let(
        F.sort_array(values),
        lambda sorted_values: F.transform(
            sorted_values,
            lambda value, index: F.struct(
                value.alias("value"),
                ((index == 0) | (value != F.get(sorted_values, index - 1))).alias(
                    "is_first"
                ),
            ),
        ),
    )
