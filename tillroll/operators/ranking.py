"""Sorting and top-k selection with deterministic tie-breaking."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def descending_order(measure: str, *tie_breakers: str) -> list[Column]:
    """Build sort expressions: ``measure`` descending, then tie-breakers ascending, nulls last."""
    return [F.desc_nulls_last(measure), *map(F.asc_nulls_last, tie_breakers)]


def sort_by_measure(df: DataFrame, measure: str, *tie_breakers: str) -> DataFrame:
    """Sort rows by ``measure`` in descending order."""
    return df.orderBy(descending_order(measure, *tie_breakers))


def sort_by_period(df: DataFrame, *period_columns: str) -> DataFrame:
    """Sort rows chronologically, with null periods last."""
    return df.orderBy(*map(F.asc_nulls_last, period_columns))


def top_k_per_group(
    df: DataFrame, group_columns: Sequence[str], order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a one-based rank in ``position``.

    Spark also applies the limit before the shuffle, so each task emits up to ``k`` rows per group.
    """
    position = F.row_number().over(
        Window.partitionBy(*group_columns).orderBy(*order_by)
    )
    return df.withColumn("position", position).filter(F.col("position") <= k)
