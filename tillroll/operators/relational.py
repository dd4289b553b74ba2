"""General-purpose DataFrame utilities."""

import functools
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return functools.reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. Supports inner and left-sided join types."""
    right_keys = {key: f"right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def join_skewed_aggregate(
    df: DataFrame, aggregated: DataFrame, key: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join a per-key aggregate back to a DataFrame that may be skewed on ``key``.

    Spark's skew join optimization only applies if both sides come directly from a shuffle. The
    aggregate is already partitioned by its key, so a rebalance hint is needed to force one.
    """
    return df.join(aggregated.hint("rebalance"), key, how)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match the order and types of ``schema``."""
    casts = (
        f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema
    )
    return df.selectExpr(*casts)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty and prunes from query plans."""
    nulls = (f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema)
    return spark.range(0).selectExpr(*nulls).limit(0)


def repartition_evenly(df: DataFrame) -> DataFrame:
    """Repartition round-robin before a step that is expensive relative to its input size."""
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism)
    )


def repeat_rows(
    df: DataFrame, times: Column, index_column: str, chunk_size: int = 100_000
) -> DataFrame:
    """Repeat each row ``times`` times (at least once), numbered from 1 in ``index_column``.

    A row may be repeated billions of times, so copies are generated in chunks across many tasks.
    """
    times = times.cast("long")
    chunk_starts = F.sequence(F.lit(1), times, F.lit(chunk_size))
    chunk_end = F.least(times, F.col(index_column) + (chunk_size - 1))
    chunks = repartition_evenly(df.withColumn(index_column, F.explode(chunk_starts)))
    return chunks.withColumn(
        index_column, F.explode(F.sequence(index_column, chunk_end))
    )


def largest(df: DataFrame, column: Column | str) -> int:
    """Return the maximum of an integer column, or 0 if the DataFrame is empty."""
    return df.agg(F.max(column)).first()[0] or 0


def aggregate_grouping_sets(
    df: DataFrame, levels: Mapping[str, Sequence[str]], measures: Sequence[Column]
) -> DataFrame:
    """Aggregate several grouping sets in one pass. ``levels`` maps names to grouping columns.

    The ``level`` column distinguishes nulls in subtotal rows from null group keys.
    """
    columns = list(
        dict.fromkeys(column for level in levels.values() for column in level)
    )

    def grouping_id(level: Sequence[str]) -> int:
        return sum(
            2**bit
            for bit, column in enumerate(reversed(columns))
            if column not in level
        )

    level_name = F.coalesce(
        *(
            F.when(F.grouping_id() == grouping_id(level), name)
            for name, level in levels.items()
        )
    )
    totals = df.groupingSets([list(level) for level in levels.values()], *columns).agg(
        *measures, level_name.alias("level")
    )
    return totals.select("level", *totals.columns[:-1])
