"""Small plan-building helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def scalar(one_value: DataFrame) -> F.Column:
    """A global aggregate (one row, one column) as a scalar subquery column.

    Spark runs the subquery once and inlines its value, so adding a total to
    every row needs neither a join nor a shuffle of the large side.
    """
    return one_value.scalar()


def count_if(cond) -> F.Column:
    """Count rows where ``cond`` holds (0, never null)."""
    return F.coalesce(F.sum(F.when(cond, 1).otherwise(0)), F.lit(0)).cast("long")
