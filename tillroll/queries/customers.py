"""Customer value, retention and purchase frequency queries."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import customers
from tillroll.queries.common import WITH_CLEAN, read_clean, read_sales


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recency, frequency and monetary (RFM) quintile scores for each known customer."""
    return customers.rfm_scores(read_clean(spark, data_dir))


CUSTOMER_RFM_SQL = f"""{WITH_CLEAN}
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY -recency_days) - 1) // count(*) OVER ())::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY total_orders) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY total_spent) - 1) // count(*) OVER ())::INT AS monetary_score
FROM (
    SELECT customer_id,
        ((max(max(invoice_date)) OVER ())::DATE - max(invoice_date)::DATE)::INT AS recency_days,
        count(DISTINCT invoice_no) AS total_orders, sum(revenue) AS total_spent
    FROM clean WHERE customer_id <> '' GROUP BY customer_id
)
"""

_WITH_COHORTS = f"""{WITH_CLEAN},
cohorts AS (
    SELECT *, date_diff('month', cohort_month, invoice_date)::INT AS months_since FROM (
        SELECT *, date_trunc('month', min(invoice_date) OVER (PARTITION BY customer_id))::DATE
            AS cohort_month
        FROM clean
    )
)"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly retention and revenue for each first-purchase cohort."""
    return customers.cohort_retention(read_clean(spark, data_dir))


COHORT_RETENTION_SQL = f"""{_WITH_COHORTS},
known AS (FROM cohorts WHERE customer_id <> ''),
sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM known GROUP BY ALL)
SELECT cohort_month, months_since, cohort_size, count(DISTINCT customer_id) AS active_customers,
    sum(revenue) AS total_revenue, active_customers / cohort_size AS retention
FROM known JOIN sizes USING (cohort_month) GROUP BY cohort_month, months_since, cohort_size
"""


def new_vs_returning_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly sales by new, returning and unknown customers."""
    return customers.new_vs_returning_sales(read_clean(spark, data_dir))


NEW_VS_RETURNING_SALES_SQL = f"""{_WITH_COHORTS}
SELECT year, month,
    CASE WHEN coalesce(customer_id, '') = '' THEN 'unknown'
        WHEN months_since = 0 THEN 'new' ELSE 'returning' END AS buyer_type,
    sum(revenue) AS total_revenue, count(DISTINCT invoice_no) AS total_orders,
    count(DISTINCT nullif(customer_id, '')) AS total_customers
FROM cohorts GROUP BY ALL
"""


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active customers per day and over trailing 7-, 28- and 90-day windows."""
    return customers.rolling_active_customers(read_sales(spark, data_dir))


ROLLING_ACTIVE_CUSTOMERS_SQL = f"""{WITH_CLEAN},
visits AS (
    SELECT DISTINCT nullif(customer_id, '') AS customer, invoice_date::DATE AS visit FROM clean
),
days AS (
    SELECT unnest(generate_series(min(visit), max(visit), INTERVAL 1 DAY))::DATE AS sale_date
    FROM visits
)
SELECT sale_date, count(DISTINCT customer) FILTER (visit = sale_date) AS customers_1d,
    count(DISTINCT customer) FILTER (visit > sale_date - 7) AS customers_7d,
    count(DISTINCT customer) FILTER (visit > sale_date - 28) AS customers_28d,
    count(DISTINCT customer) AS customers_90d
FROM days LEFT JOIN visits ON visit BETWEEN sale_date - 89 AND sale_date GROUP BY sale_date
"""


def reorder_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reorder intervals per customer and product, for timing reminders."""
    return customers.reorder_intervals(read_sales(spark, data_dir))


REORDER_INTERVALS_SQL = f"""{WITH_CLEAN},
gaps AS (
    SELECT *, visit - lag(visit) OVER (PARTITION BY customer_id, stock_code ORDER BY visit) AS gap
    FROM (SELECT DISTINCT customer_id, stock_code, invoice_date::DATE AS visit FROM clean)
    WHERE customer_id <> '' AND stock_code IS NOT NULL
)
SELECT customer_id, stock_code, count(*) AS purchase_days, max(visit) AS last_purchase,
    median(gap) AS median_gap_days, max(gap)::INT AS max_gap_days
FROM gaps GROUP BY ALL HAVING count(*) > 1
"""


def second_purchase_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate time to second purchase per cohort (Kaplan-Meier), for timing a welcome offer."""
    return customers.second_purchase_curve(read_sales(spark, data_dir))


SECOND_PURCHASE_CURVE_SQL = f"""{WITH_CLEAN},
waits AS (
    SELECT year(visits[1])::INT AS cohort_year, len(visits) > 1 AS is_back,
        coalesce(visits[2], (SELECT max(invoice_date)::DATE FROM clean)) - visits[1] AS waited
    FROM (
        SELECT list_sort(list(DISTINCT invoice_date::DATE)) AS visits
        FROM clean WHERE customer_id <> '' GROUP BY customer_id
    )
),
steps AS (
    SELECT cohort_year, days_waited,
        count(*) FILTER (is_back AND waited = days_waited) AS customers_back,
        count(*) FILTER (waited >= days_waited) AS customers_waiting
    FROM (SELECT DISTINCT cohort_year, waited::INT AS days_waited FROM waits WHERE is_back)
    JOIN waits USING (cohort_year) GROUP BY ALL
)
SELECT *, 1 - product(1 - customers_back / customers_waiting)
    OVER (PARTITION BY cohort_year ORDER BY days_waited) AS share_back
FROM steps
"""
