"""Approximate aggregates from fixed-size, mergeable sketches, for when exact ones are too slow."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillroll.functions.measures import line_count
from tillroll.functions.text import fingerprint
from tillroll.operators.profiling import CARDINALITY_COLUMNS, unpivot_metrics
from tillroll.operators.relational import aggregate_grouping_sets
from tillroll.schemas import LINE_COLUMNS, LINE_REVENUE_TYPE, MONTH_KEY_COLUMNS

# A HyperLogLog sketch of 2**15 registers takes 32 KiB, and has a standard error of 0.6%.
_HLL_REGISTER_BITS = 15
# A quantile's rank error is at most the row count divided by this value.
_QUANTILE_ACCURACY = 2_000
# A frequent value's count error is at most 3.5 times the row count divided by this value.
_TRACKED_VALUES = 10_000

# Sketches are merged in two stages, so no single task receives a sketch from every other task.
_TASKS_PER_MERGE = 1_000

_QUANTILE_MEASURES = ["quantity", "unit_price", "revenue"]
_PERIOD_LEVELS = {
    "country_year": ("country", "year"),
    "quarter": ("year", "quarter"),
    "year": ("year",),
    "total": (),
}


def unique_counts(raw_df: DataFrame) -> DataFrame:
    """Estimate the profiled column cardinalities and the distinct row count in a single scan."""
    metric_cols = {metric: [column] for metric, column in CARDINALITY_COLUMNS.items()}
    metric_cols["unique_rows"] = LINE_COLUMNS
    sketches = (
        _distinct_sketch(fingerprint(*cols)).alias(name)
        for name, cols in metric_cols.items()
    )
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name) for name in metric_cols
    )
    return unpivot_metrics(
        _group_by_partition_range(raw_df).agg(*sketches).agg(*estimates), "estimate"
    )


def line_quantiles(
    clean_df: DataFrame, percentiles: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Estimate quantiles of quantity, unit price and line revenue per country."""
    fractions = [percent / 100 for percent in percentiles]

    def estimate_quantiles(measure: str) -> Column:
        quantiles = F.percentile_approx(measure, fractions, _QUANTILE_ACCURACY)
        amounts = quantiles.cast(ArrayType(LINE_REVENUE_TYPE))
        return F.map_from_arrays(F.lit(list(percentiles)), amounts).alias(measure)

    return (
        clean_df.groupBy("country")
        .agg(line_count(), *map(estimate_quantiles, _QUANTILE_MEASURES))
        .unpivot(["country", "line_count"], _QUANTILE_MEASURES, "measure", "estimates")
        .select("*", F.explode("estimates").alias("percent", "estimate"))
        .select("country", "measure", "percent", "line_count", "estimate")
    )


def frequent_values(raw_df: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find the invoices, products, customers and countries in at least ``min_share`` of the rows.

    The result may include values below the threshold, but none below half of it.
    """
    columns = list(CARDINALITY_COLUMNS.values())
    cutoff = 0.75 * min_share
    top_k = math.ceil(1 / cutoff)
    max_items_tracked = max(_TRACKED_VALUES, 20 * top_k)

    def build_sketch(column: str) -> Column:
        arguments = F.col(column), F.lit(max_items_tracked)
        return F.call_function("approx_top_k_accumulate", *arguments).alias(column)

    def estimate_top_k(column: str) -> Column:
        merged = F.call_function(
            "approx_top_k_combine", F.col(column), F.lit(max_items_tracked)
        )
        arguments = merged, F.lit(top_k)
        return F.call_function("approx_top_k_estimate", *arguments).alias(column)

    return (
        _group_by_partition_range(raw_df)
        .agg(F.count("*").alias("rows"), *map(build_sketch, columns))
        .groupBy(F.lit("all"))
        .agg(F.sum("rows").alias("total_rows"), *map(estimate_top_k, columns))
        .unpivot("total_rows", columns, "column_name", "leaders")
        .select("*", F.inline("leaders").alias("value", "estimated_rows"))
        .filter(F.col("value").isNotNull())
        .filter(F.col("estimated_rows") >= F.col("total_rows") * cutoff)
        .select("column_name", "value", "estimated_rows")
    )


def monthly_sketches(sales: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of distinct customers and orders per country and month."""

    def build_sketch(column: str) -> Column:
        # Hash non-null values first, because the sketch would otherwise skip empty strings.
        return _distinct_sketch(F.when(F.col(column).isNotNull(), F.xxhash64(column)))

    return sales.groupBy("country", *MONTH_KEY_COLUMNS).agg(
        build_sketch("customer_id").alias("customer_sketch"),
        build_sketch("invoice_no").alias("order_sketch"),
    )


def period_estimates(sketches: DataFrame) -> DataFrame:
    """Roll up :func:`monthly_sketches` to estimate distinct customers and orders per period."""
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg("customer_sketch")).alias("customers"),
        F.hll_sketch_estimate(F.hll_union_agg("order_sketch")).alias("orders"),
    ]
    with_quarter = sketches.withColumn(
        "quarter", F.ceil(F.col("month") / 3).cast("string")
    )
    year = F.col("year").cast("string")
    period = F.coalesce(F.concat(year, F.lit("-Q"), "quarter"), year, F.lit("all"))
    return aggregate_grouping_sets(with_quarter, _PERIOD_LEVELS, estimates).select(
        "level", period.alias("period"), "country", "customers", "orders"
    )


def _group_by_partition_range(df: DataFrame) -> GroupedData:
    return df.groupBy(F.floor(F.spark_partition_id() / _TASKS_PER_MERGE))


def _distinct_sketch(hashes: Column) -> Column:
    return F.hll_sketch_agg(hashes, _HLL_REGISTER_BITS)
