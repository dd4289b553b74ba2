"""Maximum co-occurrence counts between each column value and the values of every other column.

Most value pairs occur only once, so there are too many to shuffle. Instead, the table is
repartitioned by each column in turn, keeping that column and the ones after it. Each task then
has all rows for its values and counts their pairs locally. Only pairs for hot keys are aggregated
across partitions. Both paths compare the actual values, so all counts are exact.
"""

import math
import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.relational import union_by_name
from tillroll.operators.skew import is_crowded
from tillroll.session import run_concurrently

_ROWS_PER_TASK = 1_000_000
_MIN_HOT_KEY_ROWS = 1_000

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def max_cooccurrence_counts(df: DataFrame) -> DataFrame:
    """Return ``(a, b, rows, most)`` for each value of column ``a`` and each other column ``b``.

    ``a`` and ``b`` are column indices. ``rows`` is the value's row count, and ``most`` is the
    largest number of those rows that share a value in ``b``. Null is treated as a regular value.
    The input is scanned several times. Earlier columns are shuffled less, so put wide ones first.
    """
    spark = df.sparkSession
    columns = df.columns
    row_count = df.count()
    num_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / _ROWS_PER_TASK)
    )
    hot_key_threshold = max(row_count // (2 * num_partitions), _MIN_HOT_KEY_ROWS)
    hot_key_filters = run_concurrently(
        spark, [partial(is_crowded, df, [c], hot_key_threshold) for c in columns[:-1]]
    )

    count_dfs = []
    pair_dfs = [_build_value_pairs(df.select(columns[-1]), len(columns) - 1)]
    for a, is_hot_key in enumerate(hot_key_filters):
        projected_df = df.select(columns[a:])
        count_dfs.append(
            _count_within_partitions(
                projected_df.filter(~is_hot_key).repartition(
                    num_partitions, columns[a]
                ),
                a,
            )
        )
        pair_dfs.append(_build_value_pairs(projected_df.filter(is_hot_key), a))
    count_dfs.append(_count_across_partitions(union_by_name(pair_dfs), len(columns)))

    # Every value co-occurs at least once, so tasks can omit counts of 1.
    max_counts = F.array(
        *(F.coalesce(F.max(f"most_{b}"), F.lit(1)) for b in range(len(columns)))
    )
    return (
        union_by_name(count_dfs)
        .groupBy("a", "value")
        .agg(F.sum("rows").alias("rows"), max_counts.alias("most"))
        .select("a", F.posexplode("most").alias("b", "most"), "rows")
        .filter(F.col("a") != F.col("b"))
    )


def _build_value_pairs(df: DataFrame, a: int) -> DataFrame:
    """Pair each row's first value (from column ``a``) with itself and with each later value."""
    string_cols = [F.col(name).cast("string") for name in df.columns]
    pairs = (
        F.struct(F.lit(a), F.lit(b), string_cols[0], col)
        for b, col in enumerate(string_cols, a)
    )
    return df.select(F.inline(F.array(*pairs)).alias("a", "b", "value_a", "value_b"))


def _count_across_partitions(pairs: DataFrame, num_columns: int) -> DataFrame:
    symmetric_pairs_expr = (
        "stack(2, a, b, value_a, if(a = b, count, 0L), b, a, value_b, 0L)"
    )
    count_cols = (
        F.when(F.col("b") == b, F.col("count")).alias(f"most_{b}")
        for b in range(num_columns)
    )
    return (
        pairs.groupBy(pairs.columns)
        .count()
        .selectExpr(f"{symmetric_pairs_expr} AS (a, b, value, rows)", "count")
        .select("a", "value", "rows", *count_cols)
    )


def _count_within_partitions(partitioned_df: DataFrame, a: int) -> DataFrame:
    metric_cols = [
        "rows",
        *(f"most_{b}" for b, _ in enumerate(partitioned_df.columns, a)),
    ]
    metrics_ddl = ", ".join(f"{name} long" for name in metric_cols)
    schema = f"a int, {partitioned_df.schema.toNullable().toDDL()}, {metrics_ddl}"
    value = F.coalesce(*(F.col(name).cast("string") for name in partitioned_df.columns))
    counts_df = partitioned_df.mapInArrow(
        partial(_count_partition, a, metric_cols), schema
    )
    return counts_df.select("a", value.alias("value"), *metric_cols)


def _count_partition(
    a: int, figures: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield counts for first-column values and for values that repeatedly co-occur with them."""
    if not (batches := list(batches)):
        return
    table = pa.Table.from_batches(batches)
    types = dict(zip(table.column_names, table.schema.types)) | dict.fromkeys(
        figures, pa.int64()
    )

    def build_batch(
        col_index: int, values: pa.Array, metrics: dict[str, np.ndarray]
    ) -> pa.RecordBatch:
        nulls = {
            name: pa.nulls(len(values), data_type) for name, data_type in types.items()
        }
        indices = {"a": np.full(len(values), col_index, np.int32)}
        return pa.record_batch(
            indices | nulls | {table.column_names[col_index - a]: values} | metrics
        )

    values_a, codes_a = _dictionary_encode(table.column(0))
    metrics_a = {"rows": np.bincount(codes_a)}
    for b, column in enumerate(table.columns[1:], a + 1):
        values_b, codes_b = _dictionary_encode(column)
        pairs, counts = np.unique(codes_a * len(values_b) + codes_b, return_counts=True)
        pairs = pairs[counts > 1]
        counts = counts[counts > 1]
        metrics_a[f"most_{b}"] = _max_by_index(
            pairs // len(values_b), counts, len(values_a)
        )
        max_counts = _max_by_index(pairs % len(values_b), counts, len(values_b))
        if len(pairs):
            yield build_batch(
                b,
                values_b.filter(max_counts > 1),
                {f"most_{a}": max_counts[max_counts > 1]},
            )
    yield build_batch(a, values_a, metrics_a)


def _dictionary_encode(column: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct values and each row's index into them."""
    chunks = column.dictionary_encode(null_encoding="encode").chunks
    codes = np.concatenate(
        [chunk.indices.to_numpy() for chunk in chunks], dtype=np.int64
    )
    return chunks[-1].dictionary, codes


def _max_by_index(indices: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    max_counts = np.ones(size, np.int64)
    np.maximum.at(max_counts, indices, counts)
    return max_counts
