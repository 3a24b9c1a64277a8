"""Helpers built on Spark's higher-order array functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, array, expr, get, lit, transform, when


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` only once even if it is referenced repeatedly."""
    return get(transform(array(value), body), 0)


def find_first(items: Column | str, predicate: Callable[[Column], Column]) -> Column:
    """Return the first array element that matches ``predicate``, or null if none does."""
    return get(F.filter(items, predicate), 0)


def bisect_right(sorted_array: Column, value: Column, max_size: int) -> Column:
    """Count elements <= ``value`` by binary search in an ascending array of at most ``max_size`` elements."""
    steps = ", ".join(
        str(2**power) for power in reversed(range(max(max_size, 1).bit_length()))
    )

    def advance(index: Column, step: Column) -> Column:
        return when(get(sorted_array, index + step) <= value, index + step).otherwise(
            index
        )

    return aggregate(expr(f"array({steps})"), lit(-1), advance) + 1
