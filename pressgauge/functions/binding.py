"""Let bindings for column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once no matter how often `func` references it.

    Spark's subexpression elimination does not apply inside conditionals, generators or lambdas.
    """
    return F.get(F.transform(F.array(value), lambda x: func(x)), 0)
