"""Data for the four sales charts. Each operator takes the rows of one report."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import year_month_label
from tillroll.functions.text import short_label
from tillroll.operators import reports
from tillroll.operators.ranking import descending_order, sort_by_period
from tillroll.operators.relational import union_by_name
from tillroll.schemas import MONEY_TOTAL_TYPE, MONTH_KEY_COLUMNS, PRODUCT_KEY_COLUMNS

# The number of bars in a ranking chart.
MAX_BARS = 10


def top_countries(sales_by_country: DataFrame, k: int = MAX_BARS) -> DataFrame:
    """Return the top ``k`` countries by revenue."""
    ranked = reports.sales_by_country.sort(
        sales_by_country.select("country", "total_revenue")
    )
    return ranked.limit(k)


def top_labelled_products(top_products: DataFrame, k: int = MAX_BARS) -> DataFrame:
    """Return the top ``k`` products by revenue. Products sharing a short label are not merged."""
    top_k = reports.top_products.sort(top_products).limit(k)
    return top_k.withColumn("description_short", short_label(F.col("description")))


def monthly_revenue_trend(monthly_sales: DataFrame) -> DataFrame:
    """Return revenue per ``year_month`` in chronological order. Gaps are not filled."""
    months = sort_by_period(_with_month_labels(monthly_sales), *MONTH_KEY_COLUMNS)
    return months.select("year_month", "total_revenue")


def orders_by_hour(hourly_sales: DataFrame) -> DataFrame:
    """Return order counts per hour of day, sorted by hour. Gaps are not filled."""
    return sort_by_period(
        drop_incomplete(hourly_sales.select("hour", "total_orders")), "hour"
    )


def drop_incomplete(
    report: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Drop rows with a null in any of ``columns`` (default: all), as they cannot be plotted."""
    return report.na.drop(subset=columns)


def chart_points(
    sales_by_country: DataFrame,
    top_products: DataFrame,
    monthly_sales: DataFrame,
    hourly_sales: DataFrame,
) -> DataFrame:
    """Return all four charts as ``(chart, position, label, value)`` rows for any plotting tool."""
    country_order = descending_order("total_revenue", "country")
    product_order = descending_order("total_revenue", *PRODUCT_KEY_COLUMNS)
    charts = {
        "top_10_countries": _to_chart_points(
            top_countries(sales_by_country), country_order, "country"
        ),
        "top_10_products": _to_chart_points(
            top_labelled_products(top_products), product_order, "description_short"
        ),
        "monthly_revenue_trend": _to_chart_points(
            _with_month_labels(monthly_sales), MONTH_KEY_COLUMNS, "year_month"
        ),
        "orders_by_hour": _to_chart_points(
            orders_by_hour(hourly_sales), ["hour"], "hour", "total_orders"
        ),
    }
    return union_by_name(
        df.select(F.lit(name).alias("chart"), "*") for name, df in charts.items()
    )


def _with_month_labels(monthly_sales: DataFrame) -> DataFrame:
    complete = drop_incomplete(monthly_sales, [*MONTH_KEY_COLUMNS, "total_revenue"])
    return complete.withColumn(
        "year_month", year_month_label(F.col("year"), F.col("month"))
    )


def _to_chart_points(
    df: DataFrame,
    order_by: Sequence[Column | str],
    label_col: str,
    value_col: str = "total_revenue",
) -> DataFrame:
    # An unpartitioned window is safe here: the input is ten bars, or one row per month or hour.
    return df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("position"),
        F.col(label_col).cast("string").alias("label"),
        F.col(value_col).cast(MONEY_TOTAL_TYPE).alias("value"),
    )
