"""Standard sales reports and their chart series, computed directly from the raw table."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import charts, reports
from tillroll.queries.common import WITH_CLEAN, read_clean, read_sales


def sales_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, orders and customers by country, highest revenue first."""
    return reports.sales_by_country(read_clean(spark, data_dir))


SALES_BY_COUNTRY_SQL = f"""{WITH_CLEAN}
SELECT country, sum(revenue) AS total_revenue, count(DISTINCT invoice_no) AS total_orders,
    count(DISTINCT customer_id) AS total_customers
FROM clean GROUP BY ALL ORDER BY total_revenue DESC, country
"""


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate quantity and revenue by stock code and description, highest revenue first."""
    return reports.top_products(read_clean(spark, data_dir))


TOP_PRODUCTS_SQL = f"""{WITH_CLEAN}
SELECT stock_code, description, sum(quantity)::BIGINT AS total_quantity,
    sum(revenue) AS total_revenue
FROM clean GROUP BY ALL ORDER BY total_revenue DESC, stock_code, description
"""


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue and orders by calendar month, in chronological order."""
    return reports.monthly_sales(read_clean(spark, data_dir))


MONTHLY_SALES_SQL = f"""{WITH_CLEAN}
SELECT year, month, sum(revenue) AS total_revenue, count(DISTINCT invoice_no) AS total_orders
FROM clean GROUP BY ALL ORDER BY year, month
"""


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, spend and mean line revenue by known customer, highest spend first."""
    return reports.customer_summary(read_clean(spark, data_dir))


# Round the mean with integer arithmetic, because decimal division would return a double.
CUSTOMER_SUMMARY_SQL = f"""{WITH_CLEAN}
SELECT customer_id, count(DISTINCT invoice_no) AS total_orders, sum(revenue) AS total_spent,
    (((total_spent * 2000000)::HUGEINT + count(*)) // (2 * count(*)))::DECIMAL(25, 0) * 0.000001
        AS avg_item_revenue
FROM clean WHERE customer_id <> '' GROUP BY customer_id ORDER BY total_spent DESC, customer_id
"""


def hourly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders and revenue by hour of day across all dates."""
    return reports.hourly_sales(read_clean(spark, data_dir))


HOURLY_SALES_SQL = f"""{WITH_CLEAN}
SELECT hour, count(DISTINCT invoice_no) AS total_orders, sum(revenue) AS total_revenue
FROM clean GROUP BY ALL ORDER BY hour
"""


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact subtotals by country, year and month.

    Distinct counts are not additive, so these cannot be derived by summing report rows.
    """
    return reports.sales_rollup(read_clean(spark, data_dir))


SALES_ROLLUP_SQL = f"""{WITH_CLEAN}
SELECT CASE grouping(country, year, month)
        WHEN 0 THEN 'country_month' WHEN 1 THEN 'country_year' WHEN 3 THEN 'country'
        WHEN 4 THEN 'month' WHEN 5 THEN 'year' ELSE 'total' END AS level,
    country, year, month, sum(revenue) AS total_revenue,
    count(DISTINCT invoice_no) AS total_orders, count(DISTINCT customer_id) AS total_customers
FROM clean GROUP BY ROLLUP (country), ROLLUP (year, month) HAVING count(*) > 0
"""


def top_10_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data for the top ten countries by revenue."""
    return charts.top_countries(reports.revenue_by_country(read_clean(spark, data_dir)))


TOP_10_COUNTRIES_SQL = (
    f"SELECT country, total_revenue FROM ({SALES_BY_COUNTRY_SQL} LIMIT 10)"
)


def top_10_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data for the top ten products by revenue, with truncated labels."""
    return charts.top_labelled_products(
        reports.top_products.aggregate(read_clean(spark, data_dir))
    )


TOP_10_PRODUCTS_SQL = f"""
SELECT *, substring(description, 1, 35) AS description_short FROM ({TOP_PRODUCTS_SQL} LIMIT 10)
"""


def monthly_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data for revenue by month."""
    monthly_df = reports.monthly_sales.aggregate(read_clean(spark, data_dir))
    return charts.monthly_revenue_trend(monthly_df)


MONTHLY_REVENUE_TREND_SQL = f"""
SELECT printf('%d-%02d', year, month) AS year_month, total_revenue FROM ({MONTHLY_SALES_SQL})
"""


def orders_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data for order counts by hour of day."""
    return charts.orders_by_hour(
        reports.hourly_sales.aggregate(read_sales(spark, data_dir))
    )


ORDERS_BY_HOUR_SQL = f"SELECT hour, total_orders FROM ({HOURLY_SALES_SQL})"
