"""Approximate queries with known error bounds."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import sketches
from tillroll.plans.tables import MONTHLY_SKETCHES
from tillroll.queries.common import read_clean, read_raw, read_sales
from tillroll.sources.warehouse import Warehouse


def approx_unique_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the raw table's cardinalities to about 1% in one scan, without shuffling rows."""
    return sketches.unique_counts(read_raw(spark, data_dir))


def approx_line_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of quantity, price and line revenue per country."""
    return sketches.line_quantiles(read_clean(spark, data_dir))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys that appear in at least 0.5% of raw rows and can cause data skew."""
    return sketches.frequent_values(read_raw(spark, data_dir))


def approx_period_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store sketches per country and month, then estimate customer and order counts from them."""
    warehouse = Warehouse.in_scratch(spark)
    warehouse.replace(
        MONTHLY_SKETCHES, sketches.monthly_sketches(read_sales(spark, data_dir))
    )
    return sketches.period_estimates(warehouse.read(MONTHLY_SKETCHES))
