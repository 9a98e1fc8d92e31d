"""Multi-column predicates."""

from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import isnotnull


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)


def all_not_null(columns: Iterable[str]) -> Column:
    """Return a predicate that is true if none of the columns is null."""
    return all_of(isnotnull(name) for name in columns)
