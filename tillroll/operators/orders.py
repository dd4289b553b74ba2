"""Order-level operators: invoice totals, conflict checks, value percentiles and sampling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.lines import has_invoice
from tillroll.functions.measures import line_count, total_quantity, total_revenue
from tillroll.functions.text import empty_as_null
from tillroll.operators.cleaning import clean_lines, filter_sale_lines
from tillroll.operators.running import exact_percentiles
from tillroll.schemas import LINE_COLUMNS, MONTH_KEY_COLUMNS
from tillroll.scratch import materialize

SAMPLE_SEED = 2024


def invoice_totals(clean: DataFrame) -> DataFrame:
    """Aggregate lines by invoice, taking the minimum timestamp, customer ID and country."""
    return (
        clean.filter(has_invoice())
        .groupBy("invoice_no")
        .agg(
            F.min("invoice_date").alias("invoice_date"),
            F.min(empty_as_null(F.col("customer_id"))).alias("customer_id"),
            F.min(empty_as_null(F.col("country"))).alias("country"),
            line_count(),
            F.count_distinct("stock_code").alias("product_count"),
            total_quantity(),
            total_revenue(),
        )
    )


def invoice_conflicts(raw: DataFrame) -> DataFrame:
    """Find invoices that span multiple customers, countries, months or hours.

    Reports double-count these invoices. Nearly all invoices have a single combination of these
    values and can be ruled out without deduplicating lines, so only the remaining invoices'
    lines are cleaned and counted.
    """
    attributes = filter_sale_lines(raw).select(
        "invoice_no", "customer_id", "country", *MONTH_KEY_COLUMNS, "hour"
    )
    inconsistent = (
        attributes.distinct().groupBy("invoice_no").count().filter(F.col("count") > 1)
    )
    candidates = materialize(inconsistent.select("invoice_no"), "varied-invoices")
    distinct_counts = {
        "customers": F.count_distinct(empty_as_null(F.col("customer_id"))),
        "countries": F.count_distinct("country")
        + F.max(F.isnull("country").cast("int")),
        "months": F.count_distinct(*MONTH_KEY_COLUMNS),
        "hours": F.count_distinct("hour"),
    }
    return (
        clean_lines(raw.join(candidates, "invoice_no", "left_semi"))
        .groupBy("invoice_no")
        .agg(
            line_count(),
            *(count.alias(name) for name, count in distinct_counts.items()),
        )
        .filter(F.greatest(*distinct_counts) > 1)
    )


def order_value_percentiles(clean: DataFrame) -> DataFrame:
    """Compute exact order value percentiles per country. Multi-country invoices count in each."""
    orders = (
        clean.filter(has_invoice())
        .groupBy("country", "invoice_no")
        .agg(total_revenue())
    )
    percentiles = {"p50": 50, "p90": 90, "p99": 99, "max_value": 100}
    return exact_percentiles(orders, ["country"], "total_revenue", percentiles).select(
        "country",
        F.col("value_count").alias("total_orders"),
        (F.col("value_sum").cast("double") / F.col("value_count")).alias("mean_value"),
        *percentiles,
    )


def sample_invoices(
    clean: DataFrame, fraction: float = 0.1, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Deterministically sample a ``fraction`` of invoices and return all their lines.

    Selection depends only on the invoice number and the seed, so it is stable across reruns and
    new data, and Spark applies the filter at the scan, before any shuffle.
    """
    normalized_hash = F.xxhash64(F.lit(seed), "invoice_no") / 2.0**64 + 0.5
    return clean.filter(has_invoice() & (normalized_hash < fraction)).select(
        *LINE_COLUMNS, "revenue"
    )
