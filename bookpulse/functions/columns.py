"""Small helpers for building Column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and hand it to ``body`` as a lambda variable.

    Expressions referenced inside a higher-order function's lambda are
    evaluated once per element; binding them first keeps that cost per row.
    """
    return F.get(F.transform(F.array(value), body), 0)
