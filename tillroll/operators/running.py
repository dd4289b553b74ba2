"""Running aggregates and exact percentiles that scale to groups of any size.

A standard window processes an entire group in one task. This module instead splits the sorted
rows into slices of similar size. When a group spans multiple slices, each slice gets two boundary
rows that aggregate the preceding and following slices. A window over one slice then gives the
same result as a window over the whole group.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.relational import union_by_name
from tillroll.scratch import materialize

_BEFORE, _INSIDE, _AFTER = -1, 0, 1
# Fractional increase in size from one slice to the next.
_SLICE_GROWTH_RATE = 1 / 32


class Aggregate(NamedTuple):
    """An aggregate function that can merge partial results (sum, min or max), and its input."""

    function: Callable[[str], Column]
    value: Column


def with_running_aggregates(
    df: DataFrame,
    order_by: Sequence[Column | str],
    aggregates: Mapping[str, Aggregate],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add three columns per aggregate, each over a different window frame of the row's group.

    ``earlier_<name>`` covers the preceding rows, ``running_<name>`` also includes the current row,
    and ``overall_<name>`` covers all rows. ``order_by`` must have no ties within a group.
    """
    values = {
        f"value_{name}": aggregate.value for name, aggregate in aggregates.items()
    }
    sliced_df = _assign_slices(df.withColumns(values), [*group_cols, *order_by])

    slice_window = Window.partitionBy(*group_cols, "slice").orderBy("side", *order_by)
    frame_ends = {"earlier": -1, "running": 0, "overall": Window.unboundedFollowing}
    window_exprs = {
        f"{prefix}_{name}": agg_fn(f"value_{name}").over(
            slice_window.rowsBetween(Window.unboundedPreceding, end)
        )
        for name, (agg_fn, _) in aggregates.items()
        for prefix, end in frame_ends.items()
    }
    data_rows = sliced_df.withColumn("side", F.lit(_INSIDE))
    return (
        union_by_name(
            [data_rows, _build_slice_boundary_rows(sliced_df, aggregates, group_cols)]
        )
        .withColumns(window_exprs)
        .filter(F.col("side") == _INSIDE)
        .select(*df.columns, *window_exprs)
    )


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    amounts: Mapping[str, Column],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Apply :func:`with_running_aggregates` with a sum for each of ``amounts``."""
    sums = {name: Aggregate(F.sum, amount) for name, amount in amounts.items()}
    return with_running_aggregates(df, order_by, sums, group_cols)


def exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute ``value_count``, ``value_sum`` and the named percentiles of ``value_col`` per group.

    Uses the nearest-rank method, without interpolation: the p-th percentile of n values is the
    value at rank ceil(p * n / 100).
    """
    frequencies = df.groupBy(*group_cols, value_col).agg(
        F.count("*").alias("frequency")
    )
    ranked = with_running_totals(
        frequencies, [value_col], {"rank": F.col("frequency")}, group_cols
    )

    def value_at_or_above(percent: int) -> Column:
        return F.when(
            F.col("running_rank") * 100 >= F.col("overall_rank") * percent,
            F.col(value_col),
        )

    return ranked.groupBy(*group_cols).agg(
        F.sum("frequency").alias("value_count"),
        F.sum(F.col(value_col) * F.col("frequency")).alias("value_sum"),
        *(
            F.min(value_at_or_above(percent)).alias(name)
            for name, percent in percentiles.items()
        ),
    )


def _assign_slices(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort the rows and assign a ``slice`` ID to each run of consecutive rows.

    Slices are much smaller than partitions, so hash partitioning distributes them evenly. Slice
    size grows geometrically within a partition, so even billions of rows produce only a few
    hundred slices, which keeps the number of boundary rows per group small.
    """
    min_slice_size = 10 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = sorted_df.withColumn("slice", F.monotonically_increasing_id())
    return materialize(
        indexed_df.withColumn("slice", _slice_id(F.col("slice"), min_slice_size)),
        "slices",
    )


def _slice_id(row_id: Column, min_slice_size: int) -> Column:
    """Map a row ID to a monotonically non-decreasing slice ID.

    The lower 33 bits of ``row_id`` hold the row's position within its partition.
    """
    position = row_id.bitwiseAND(2**33 - 1)
    return (
        row_id
        - position
        + F.floor(
            F.log1p(position * (_SLICE_GROWTH_RATE / min_slice_size))
            / _SLICE_GROWTH_RATE
        )
    )


def _build_slice_boundary_rows(
    sliced_df: DataFrame, aggregates: Mapping[str, Aggregate], group_cols: Sequence[str]
) -> DataFrame:
    """Build the two boundary rows for each slice of a group that spans multiple slices.

    The windows used here process only one pre-aggregated row per slice.
    """
    agg_fns = {
        f"value_{name}": aggregate.function for name, aggregate in aggregates.items()
    }
    group_window = Window.partitionBy(*group_cols)

    def build_boundary_row(side: int, slice_order: Column) -> Column:
        preceding = group_window.orderBy(slice_order).rowsBetween(
            Window.unboundedPreceding, -1
        )
        merged = (
            agg_fn(name).over(preceding).alias(name) for name, agg_fn in agg_fns.items()
        )
        return F.struct(F.lit(side).alias("side"), *merged)

    boundary_rows = F.array(
        build_boundary_row(_BEFORE, F.asc("slice")),
        build_boundary_row(_AFTER, F.desc("slice")),
    )
    return (
        sliced_df.groupBy(*group_cols, "slice")
        .agg(*(agg_fn(name).alias(name) for name, agg_fn in agg_fns.items()))
        .withColumn("slices", F.count("*").over(group_window))
        .filter(F.col("slices") > 1)
        .withColumn("sides", boundary_rows)
        .select(*group_cols, "slice", F.inline("sides"))
    )
