"""General helpers for building column expressions."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    """The conjunction of one or more conditions."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """The disjunction of one or more conditions."""
    return reduce(operator.or_, conditions)


def all_not_null(names: Iterable[str]) -> Column:
    """Whether all the named columns have a value."""
    return all_of(F.col(name).isNotNull() for name in names)


def is_in(value: Column, wanted: Iterable) -> Column:
    """Whether a value is among the wanted ones; false for null."""
    return value.isin(list(wanted)).eqNullSafe(True)


def explode_range(count: Column | int) -> Column:
    """A generator that repeats a row ``count`` times, numbering the copies from 0."""
    return F.explode(F.sequence(F.lit(0), F.lit(count) - 1, F.lit(1)))


def with_pushdown_barrier(value: Column) -> Column:
    """``value`` behind a one-row generator.

    Filters are pushed below a projection by copying its expressions, which would repeat a costly
    parse for every condition. They are not pushed below a generator.
    """
    return F.explode(F.array(value))
