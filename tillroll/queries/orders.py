"""Queries for orders, returns and sales trends."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import orders, returns, trends
from tillroll.queries.common import (
    LINE_COLUMNS_SQL,
    WITH_CLEAN,
    WITH_MEDIAN_PRICES,
    read_clean,
    read_raw,
)


def invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per invoice with its customer, item counts and revenue."""
    return orders.invoice_totals(read_clean(spark, data_dir))


INVOICE_TOTALS_SQL = f"""{WITH_CLEAN}
SELECT invoice_no, min(invoice_date) AS invoice_date, min(nullif(customer_id, '')) AS customer_id,
    min(nullif(country, '')) AS country, count(*) AS line_count,
    count(DISTINCT stock_code) AS product_count, sum(quantity)::BIGINT AS total_quantity,
    sum(revenue) AS total_revenue
FROM clean WHERE invoice_no IS NOT NULL GROUP BY invoice_no
"""


def invoice_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices with conflicting line attributes, which cause order count mismatches."""
    return orders.invoice_conflicts(read_raw(spark, data_dir))


INVOICE_CONFLICTS_SQL = f"""{WITH_CLEAN}
SELECT invoice_no, count(*) AS line_count, count(DISTINCT nullif(customer_id, '')) AS customers,
    count(DISTINCT [country]) AS countries, count(DISTINCT (year, month)) AS months,
    count(DISTINCT hour) AS hours
FROM clean WHERE invoice_no IS NOT NULL GROUP BY invoice_no
HAVING greatest(customers, countries, months, hours) > 1
"""


def order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, exact percentiles and maximum of order values per country."""
    return orders.order_value_percentiles(read_clean(spark, data_dir))


ORDER_VALUE_PERCENTILES_SQL = f"""{WITH_CLEAN},
order_values AS (
    SELECT country, sum(revenue) AS amount FROM clean WHERE invoice_no IS NOT NULL
    GROUP BY country, invoice_no
)
SELECT country, n AS total_orders, mean_value, amounts[(50 * n + 99) // 100] AS p50,
    amounts[(90 * n + 99) // 100] AS p90, amounts[(99 * n + 99) // 100] AS p99,
    amounts[n] AS max_value
FROM (
    SELECT country, count(*) AS n, avg(amount) AS mean_value, list_sort(list(amount)) AS amounts
    FROM order_values GROUP BY country
)
"""


def invoice_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 10% sample of invoices with all their lines, for desktop tools."""
    return orders.sample_invoices(read_clean(spark, data_dir))


def daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily revenue per country with rolling 7- and 28-day totals."""
    return trends.daily_sales_trend(read_clean(spark, data_dir))


DAILY_SALES_TREND_SQL = f"""{WITH_CLEAN},
sold AS (
    SELECT country, invoice_date::DATE AS sale_date, sum(revenue) AS revenue,
        count(DISTINCT invoice_no) AS orders
    FROM clean GROUP BY ALL
),
days AS (
    SELECT country,
        unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS sale_date
    FROM sold GROUP BY country
)
SELECT days.*, coalesce(revenue, 0) AS total_revenue, coalesce(orders, 0) AS total_orders,
    sum(coalesce(revenue, 0)) OVER (by_day ROWS 6 PRECEDING) AS revenue_7d,
    sum(coalesce(revenue, 0)) OVER (by_day ROWS 27 PRECEDING) AS revenue_28d
FROM days LEFT JOIN sold
    ON days.country IS NOT DISTINCT FROM sold.country AND days.sale_date = sold.sale_date
WINDOW by_day AS (PARTITION BY days.country ORDER BY days.sale_date)
"""


def country_monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue per country with growth ratios, YTD total and revenue share."""
    return trends.country_monthly_growth(read_clean(spark, data_dir))


COUNTRY_MONTHLY_GROWTH_SQL = f"""{WITH_CLEAN},
months AS (SELECT country, year, month, sum(revenue) AS total_revenue FROM clean GROUP BY ALL)
SELECT m.*, m.total_revenue / last_month.total_revenue AS month_ratio,
    m.total_revenue / last_year.total_revenue AS year_ratio,
    sum(m.total_revenue) OVER (PARTITION BY m.country, m.year ORDER BY m.month) AS revenue_ytd,
    m.total_revenue / sum(m.total_revenue) OVER (PARTITION BY m.year, m.month) AS month_share
FROM months m
LEFT JOIN months last_month ON last_month.country IS NOT DISTINCT FROM m.country
    AND last_month.year * 12 + last_month.month = m.year * 12 + m.month - 1
LEFT JOIN months last_year ON last_year.country IS NOT DISTINCT FROM m.country
    AND last_year.year = m.year - 1 AND last_year.month = m.month
"""


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute month-over-month revenue changes to new and lost products, volume and price."""
    return trends.revenue_bridge(read_clean(spark, data_dir))


REVENUE_BRIDGE_SQL = f"""{WITH_CLEAN},
sold AS (
    SELECT [stock_code] AS code, make_date(year, month, 1) AS first_day, sum(revenue) AS amount,
        sum(quantity) AS units
    FROM clean GROUP BY ALL
),
earlier AS (
    SELECT code, (first_day + INTERVAL 1 MONTH)::DATE AS first_day, amount AS old_amount,
        units AS old_units
    FROM sold
)
SELECT year(first_day)::INT AS year, month(first_day)::INT AS month,
    coalesce(sum(old_amount), 0) AS previous_revenue,
    coalesce(sum(amount) FILTER (old_amount IS NULL), 0) AS new_products,
    coalesce(-sum(old_amount) FILTER (amount IS NULL), 0) AS lost_products,
    coalesce(sum((units - old_units) * (old_amount / old_units)), 0) AS volume_effect,
    coalesce(sum(units * (amount / units - old_amount / old_units)), 0) AS price_effect,
    sum(amount) AS total_revenue
FROM sold FULL JOIN earlier USING (code, first_day) GROUP BY first_day HAVING count(amount) > 0
"""


def weekday_hour_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders and revenue by weekday and hour, for planning shifts."""
    return trends.weekday_hour_sales(read_clean(spark, data_dir))


WEEKDAY_HOUR_SALES_SQL = f"""{WITH_CLEAN}
SELECT isodow(invoice_date)::INT AS weekday, hour, count(DISTINCT invoice_no) AS total_orders,
    sum(revenue) AS total_revenue, count(DISTINCT invoice_date::DATE) AS selling_days
FROM clean GROUP BY ALL
"""

_WITH_MOVEMENTS = """
WITH movements AS (
    SELECT DISTINCT *, quantity * unit_price::DECIMAL(21, 2) AS revenue FROM invoice_lines
    WHERE description IS NOT NULL AND invoice_date IS NOT NULL AND quantity <> 0 AND unit_price > 0
)"""


def net_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gross, returned and net revenue per country and month."""
    return returns.net_monthly_sales(read_raw(spark, data_dir))


NET_MONTHLY_SALES_SQL = f"""{_WITH_MOVEMENTS}
SELECT country, year(invoice_date)::INT AS year, month(invoice_date)::INT AS month,
    sum(greatest(revenue, 0)) AS gross_revenue, sum(greatest(-revenue, 0)) AS returned_value,
    sum(revenue) AS net_revenue
FROM movements GROUP BY ALL
"""


def product_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return rate for each product."""
    return returns.product_return_rates(read_raw(spark, data_dir))


PRODUCT_RETURN_RATES_SQL = f"""{_WITH_MOVEMENTS}
SELECT stock_code, sum(greatest(quantity, 0))::BIGINT AS sold_quantity,
    -sum(least(quantity, 0))::BIGINT AS returned_quantity,
    sum(greatest(-revenue, 0)) AS returned_value,
    returned_quantity / nullif(sold_quantity, 0) AS return_rate
FROM movements WHERE stock_code IS NOT NULL GROUP BY stock_code
"""


def match_returns_to_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return line to its most likely original sale."""
    return returns.match_returns_to_sales(read_raw(spark, data_dir))


MATCH_RETURNS_TO_SALES_SQL = f"""{_WITH_MOVEMENTS},
sales AS (
    SELECT customer_id AS buyer, stock_code AS code, invoice_no AS sale_invoice_no,
        invoice_date AS sale_date, unit_price AS sale_price
    FROM movements WHERE quantity > 0 AND customer_id <> ''
)
SELECT {LINE_COLUMNS_SQL}, sale_invoice_no, sale_date, sale_price,
    (invoice_date::DATE - sale_date::DATE)::INT AS days_to_return
FROM (SELECT * FROM movements WHERE quantity < 0)
LEFT JOIN sales ON buyer = customer_id AND code = stock_code AND sale_date <= invoice_date
QUALIFY 1 = row_number() OVER (
    PARTITION BY {LINE_COLUMNS_SQL} ORDER BY sale_date DESC, sale_invoice_no, sale_price
)
"""


def undone_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales reversed by later returns, which overstate revenue in the gross reports."""
    return returns.reversed_sales(read_raw(spark, data_dir))


UNDONE_SALES_SQL = f"""{_WITH_MOVEMENTS},
balances AS (
    SELECT *, row_number() OVER in_order AS step, sum(quantity) OVER in_order AS held
    FROM movements WHERE customer_id <> '' AND stock_code IS NOT NULL
    WINDOW in_order AS (
        PARTITION BY customer_id, stock_code ORDER BY invoice_date, quantity < 0,
            invoice_no NULLS FIRST, description, quantity, unit_price, country NULLS FIRST
    )
)
SELECT {LINE_COLUMNS_SQL}, least(
        quantity, held - min(held) OVER (PARTITION BY customer_id, stock_code ORDER BY step DESC)
    )::INT AS returned_quantity, returned_quantity * unit_price::DECIMAL(21, 2) AS returned_value
FROM balances QUALIFY returned_quantity > 0
"""


def excess_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer-product pairs whose cumulative returns ever exceeded the units purchased."""
    return returns.excess_returns(read_raw(spark, data_dir))


EXCESS_RETURNS_SQL = f"""{_WITH_MOVEMENTS},
balances AS (
    SELECT *, sum(quantity) OVER (PARTITION BY customer_id, stock_code ORDER BY invoice_date::DATE)
        AS held
    FROM movements WHERE customer_id <> '' AND stock_code IS NOT NULL
)
SELECT customer_id, stock_code, min(invoice_date::DATE) FILTER (held < 0) AS first_excess_date,
    -min(held)::BIGINT AS peak_excess_quantity, sum(quantity)::BIGINT AS net_quantity
FROM balances GROUP BY ALL HAVING min(held) < 0
"""


def stock_write_offs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cost of breakage and stock adjustments by product and write-off note."""
    return returns.stock_write_offs(read_raw(spark, data_dir))


STOCK_WRITE_OFFS_SQL = f"""{WITH_MEDIAN_PRICES}
SELECT stock_code, description AS note, count(*) AS line_count,
    -sum(quantity)::BIGINT AS lost_quantity, median_price,
    lost_quantity * median_price AS lost_value
FROM (SELECT DISTINCT * FROM invoice_lines WHERE quantity < 0 AND unit_price = 0)
LEFT JOIN medians USING (stock_code) GROUP BY stock_code, description, median_price
"""
