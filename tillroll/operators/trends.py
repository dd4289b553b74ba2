"""Sales trends over time.

Windows run over daily or monthly aggregates, so their size is bounded by the date range,
regardless of how many lines a country has.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import month_index, month_parts
from tillroll.functions.lines import sale_date
from tillroll.functions.measures import (
    money_sum,
    money_sum_or_zero,
    sum_or_zero,
    total_orders,
    total_quantity,
    total_revenue,
)
from tillroll.schemas import MONEY_TOTAL_TYPE, MONTH_KEY_COLUMNS


def daily_sales_trend(clean_df: DataFrame) -> DataFrame:
    """Compute daily sales per country with rolling 7-day and 28-day revenue.

    Missing dates between a country's first and last sale are filled with zeros.
    """
    daily_window = Window.partitionBy("country").orderBy("sale_date")
    gap_end = F.coalesce(
        F.date_sub(F.lead("sale_date").over(daily_window), 1), "sale_date"
    )
    has_sales = F.col("days_after") == 0

    def sum_trailing_revenue(days: int) -> Column:
        revenue = F.sum("total_revenue").over(daily_window.rowsBetween(1 - days, 0))
        return revenue.cast(MONEY_TOTAL_TYPE).alias(f"revenue_{days}d")

    return (
        clean_df.groupBy("country", sale_date())
        .agg(total_revenue(), total_orders())
        .withColumn("days", F.sequence("sale_date", gap_end))
        .select("*", F.posexplode("days").alias("days_after", "day"))
        .select(
            "country",
            F.col("day").alias("sale_date"),
            F.when(has_sales, F.col("total_revenue"))
            .otherwise(0)
            .alias("total_revenue"),
            F.when(has_sales, F.col("total_orders")).otherwise(0).alias("total_orders"),
        )
        .select("*", sum_trailing_revenue(7), sum_trailing_revenue(28))
    )


def country_monthly_growth(clean_df: DataFrame) -> DataFrame:
    """Compute monthly revenue and growth metrics per country.

    Includes month-over-month and year-over-year ratios, year-to-date revenue, and the country's
    share of the month's total revenue.
    """
    revenue = F.col("total_revenue")
    monthly_window = Window.partitionBy("country").orderBy(
        month_index(F.col("year"), F.col("month"))
    )
    ytd_window = Window.partitionBy("country", "year").orderBy("month")

    def ratio_to(baseline: Column) -> Column:
        return revenue.cast("double") / baseline.cast("double")

    return (
        clean_df.groupBy("country", *MONTH_KEY_COLUMNS)
        .agg(total_revenue())
        .select(
            "*",
            ratio_to(F.sum(revenue).over(monthly_window.rangeBetween(-1, -1))).alias(
                "month_ratio"
            ),
            ratio_to(F.sum(revenue).over(monthly_window.rangeBetween(-12, -12))).alias(
                "year_ratio"
            ),
            F.sum(revenue).over(ytd_window).cast(MONEY_TOTAL_TYPE).alias("revenue_ytd"),
            ratio_to(F.sum(revenue).over(Window.partitionBy(*MONTH_KEY_COLUMNS))).alias(
                "month_share"
            ),
        )
    )


def revenue_bridge(clean_df: DataFrame) -> DataFrame:
    """Break down the revenue change from the previous calendar month, for each month with sales.

    Products sold in only one of the two months are new or lost. For the rest, ``volume_effect`` is
    the change in units at the previous average price, and ``price_effect`` is the remainder.
    """
    period = month_index(F.col("year"), F.col("month")).alias("period")
    monthly_sales = clean_df.groupBy("stock_code", period).agg(
        total_quantity(), total_revenue()
    )

    def sum_at_lag(months_back: int, measure: str) -> Column:
        return F.sum(F.when(F.col("months_back") == months_back, F.col(measure)))

    product_changes = (
        monthly_sales.withColumn("months_back", F.explode(F.lit([0, 1])))
        .groupBy("stock_code", (F.col("period") + F.col("months_back")).alias("period"))
        .agg(
            sum_at_lag(0, "total_revenue").alias("revenue"),
            sum_at_lag(1, "total_revenue").alias("before"),
            (sum_at_lag(0, "total_quantity") / sum_at_lag(1, "total_quantity")).alias(
                "unit_ratio"
            ),
        )
    )
    current = F.col("revenue")
    previous = F.col("before")
    revenue_at_previous_prices = previous * F.col("unit_ratio")
    return (
        product_changes.groupBy(month_parts(F.col("period")))
        .agg(
            money_sum_or_zero(previous).alias("previous_revenue"),
            money_sum_or_zero(F.when(previous.isNull(), current)).alias("new_products"),
            money_sum_or_zero(F.when(current.isNull(), -previous)).alias(
                "lost_products"
            ),
            sum_or_zero(revenue_at_previous_prices - previous).alias("volume_effect"),
            sum_or_zero(current - revenue_at_previous_prices).alias("price_effect"),
            total_revenue(),
        )
        .filter(F.col("total_revenue").isNotNull())
    )


def weekday_hour_sales(clean_df: DataFrame) -> DataFrame:
    """Aggregate orders, revenue and selling days by weekday (1 is Monday) and hour."""
    orders = clean_df.groupBy(sale_date(), "hour", "invoice_no").agg(
        money_sum("revenue").alias("revenue")
    )
    return orders.groupBy((F.weekday("sale_date") + 1).alias("weekday"), "hour").agg(
        total_orders(),
        total_revenue(),
        F.count_distinct("sale_date").alias("selling_days"),
    )
