"""Aggregate expressions shared across reports, with their published column names and types."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.schemas import MONEY_TOTAL_TYPE


def money_sum(amount: Column | str) -> Column:
    """Sum monetary amounts exactly, returning null if there are no non-null values."""
    return F.sum(amount).cast(MONEY_TOTAL_TYPE)


def money_sum_or_zero(amount: Column | str) -> Column:
    """Sum monetary amounts exactly, returning zero if there are no non-null values."""
    return F.coalesce(money_sum(amount), F.lit(0).cast(MONEY_TOTAL_TYPE))


def sum_or_zero(count: Column | str) -> Column:
    """Sum counts, returning zero if there are no non-null values."""
    return F.coalesce(F.sum(count), F.lit(0))


def total_revenue() -> Column:
    """Sum revenue across invoice lines."""
    return money_sum("revenue").alias("total_revenue")


def total_quantity() -> Column:
    """Sum quantity across invoice lines."""
    return F.sum("quantity").alias("total_quantity")


def total_orders() -> Column:
    """Return the exact distinct count of invoice numbers, ignoring nulls."""
    return F.count_distinct("invoice_no").alias("total_orders")


def total_customers() -> Column:
    """Return the exact distinct count of customer IDs, including the empty string but not null."""
    return F.count_distinct("customer_id").alias("total_customers")


def line_count() -> Column:
    """Count invoice lines."""
    return F.count("*").alias("line_count")
