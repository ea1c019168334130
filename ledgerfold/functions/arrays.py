"""Helpers for higher-order functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_array(items: Column, value_fn: Callable[[Column], Column]) -> Column:
    """Sum ``value_fn`` over an array as a bigint. Null values and empty arrays count as 0."""
    zero = F.expr("0L")
    return F.aggregate(
        items, zero, lambda acc, item: acc + F.coalesce(value_fn(item), zero)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once; Spark lambdas re-evaluate it per use."""
    return F.aggregate(F.array(), value, lambda acc, _: acc, body)
