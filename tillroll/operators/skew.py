"""Skew-aware shuffles, with separate handling for hot keys that would overload a task."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.relational import union_by_name

_SAMPLES_PER_HOT_KEY = 30
_MAX_HOT_KEYS = 10_000
# Grouping and sorting this many invoice lines takes about 200 MB.
_ROWS_PER_TASK = 500_000
# A task that only computes sums holds one entry per group, so it can process many more rows.
_AGG_ROWS_PER_TASK = 4_000_000


def estimate_num_partitions(spark: SparkSession, row_count: int) -> int:
    """Estimate the number of partitions needed to group or sort ``row_count`` rows in memory.

    The result is a multiple of the core count. Spark coalesces small shuffle partitions but does
    not split large ones for a grouping or sort, so with the session's fixed partition count every
    row of a large table would spill to disk.
    """
    cores = spark.sparkContext.defaultParallelism
    return cores * max(math.ceil(row_count / cores / _ROWS_PER_TASK), 1)


def repartition_by_range(
    rows: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Range-partition about ``row_count`` rows by ``keys`` so each partition fits in memory."""
    if row_count <= _ROWS_PER_TASK:
        return rows.repartitionByRange(*keys)
    return rows.repartitionByRange(
        estimate_num_partitions(rows.sparkSession, row_count), *keys
    )


def coalesce_input_splits(df: DataFrame) -> DataFrame:
    """Coalesce a stored table's input splits before summing by keys that span many splits.

    Each task shuffles one partial sum per key, so fewer tasks means less shuffle data.
    Every core still gets a task, and coalescing does not itself require a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(
        cores * max(math.ceil(df.count() / cores / _AGG_ROWS_PER_TASK), 1)
    )


def is_crowded(rows: DataFrame, keys: Sequence[str], size: int) -> Column:
    """Return a predicate for hot keys: the most frequent keys with about ``size`` rows or more.

    Hot keys are detected by sampling, so only use the predicate to choose between equivalent
    execution paths. It is never null and has the same value for all rows with the same key.
    """
    key_hash = F.xxhash64(*keys)
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / size)
    counts = (
        rows.select(key_hash.alias("key"))
        .sample(fraction, seed=1)
        .groupBy("key")
        .count()
    )
    hot_key_counts = counts.filter(F.col("count") >= size * fraction).orderBy(
        F.desc("count")
    )
    hot_key_hashes = [row.key for row in hot_key_counts.take(_MAX_HOT_KEYS)]
    return key_hash.isin(hot_key_hashes) if hot_key_hashes else F.lit(False)


def aggregate_by_range(
    rows: DataFrame,
    keys: Sequence[str],
    agg_fn: Callable[[DataFrame], DataFrame],
    hot_key_threshold: int = 5_000,
) -> DataFrame:
    """Aggregate to one row per key, range-partitioned by ``keys``, with a single full shuffle.

    ``agg_fn`` must group by the keys and accept its own output. Range partitioning keeps adjacent
    rows together, so they compress well. It cannot split hot keys, so those are pre-aggregated.
    """
    is_hot_key = is_crowded(rows, keys, hot_key_threshold)
    pre_aggregated = union_by_name(
        [rows.filter(~is_hot_key), agg_fn(rows.filter(is_hot_key))]
    )
    return agg_fn(repartition_by_range(pre_aggregated, keys, rows.count()))
