"""Queries over new, late-arriving and corrected invoices delivered after the initial load."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import deliveries
from tillroll.operators.reports import monthly_sales
from tillroll.plans import incremental, refreshing
from tillroll.plans.publishing import publish_report
from tillroll.plans.tables import CLEAN, INVOICE_HISTORY
from tillroll.queries.common import (
    IS_SALE,
    LINE_COLUMNS_SQL,
    WITH_CLEAN,
    clean_sql,
    read_clean,
    read_raw,
    create_warehouse_with_clean_table,
)
from tillroll.sources.datasets import read_table
from tillroll.sources.warehouse import Warehouse

_WITH_MERGED = f"""{WITH_CLEAN},
latest AS (
    SELECT {LINE_COLUMNS_SQL} FROM delivered_lines WHERE invoice_no IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY invoice_no ORDER BY received_at DESC, delivery_id DESC) = 1
),
merged_lines AS (FROM invoice_lines ANTI JOIN latest USING (invoice_no) UNION ALL FROM latest),
merged AS ({clean_sql("merged_lines")})"""


def _read_delivered(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "delivered_lines")


def append_new_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append delivered lines missing from the clean table and return only the appended rows."""
    warehouse = create_warehouse_with_clean_table(spark, data_dir)
    return incremental.append_new_lines(warehouse, _read_delivered(spark, data_dir))


APPEND_NEW_LINES_SQL = f"""
SELECT {LINE_COLUMNS_SQL}, quantity * unit_price::DECIMAL(21, 2) AS revenue,
    year(invoice_date)::INT AS year, month(invoice_date)::INT AS month,
    day(invoice_date)::INT AS day, hour(invoice_date)::INT AS hour,
    min(received_at) AS first_received_at
FROM (FROM delivered_lines UNION ALL BY NAME FROM invoice_lines) WHERE {IS_SALE}
GROUP BY {LINE_COLUMNS_SQL} HAVING count(received_at) = count(*)
"""


def upsert_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest version of each delivered invoice and return the updated clean table."""
    warehouse = create_warehouse_with_clean_table(spark, data_dir)
    incremental.upsert_invoices(warehouse, _read_delivered(spark, data_dir))
    return warehouse.read(CLEAN)


UPSERT_INVOICES_SQL = f"{_WITH_MERGED} SELECT * FROM merged"


def refresh_changed_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh only the months changed by deliveries and return the stored monthly report."""
    warehouse = create_warehouse_with_clean_table(spark, data_dir)
    publish_report(warehouse, monthly_sales)
    incremental.upsert_invoices(warehouse, _read_delivered(spark, data_dir))
    refreshing.refresh_reports(warehouse, [monthly_sales])
    return refreshing.read_monthly_report(warehouse)


REFRESH_CHANGED_MONTHS_SQL = f"""{_WITH_MERGED},
differing AS ((FROM clean EXCEPT FROM merged) UNION ALL (FROM merged EXCEPT FROM clean))
SELECT year, month, sum(revenue) AS total_revenue, count(DISTINCT invoice_no) AS total_orders,
    year * 100 + month IN (SELECT year * 100 + month FROM differing) AS changed
FROM merged GROUP BY year, month
"""


def customer_report_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers whose published metrics would change if the deliveries were merged."""
    delivered_lines = _read_delivered(spark, data_dir)
    return deliveries.customer_changes(read_clean(spark, data_dir), delivered_lines)


CUSTOMER_REPORT_CHANGES_SQL = f"""{_WITH_MERGED}
SELECT customer_id,
    CASE WHEN old_spent IS NULL THEN 'added' WHEN new_spent IS NULL THEN 'removed'
        ELSE 'changed' END AS change_type,
    old_orders, new_orders, old_spent, new_spent
FROM (
    SELECT customer_id, count(DISTINCT invoice_no) AS old_orders, sum(revenue) AS old_spent
    FROM clean WHERE customer_id <> '' GROUP BY ALL
) FULL JOIN (
    SELECT customer_id, count(DISTINCT invoice_no) AS new_orders, sum(revenue) AS new_spent
    FROM merged WHERE customer_id <> '' GROUP BY ALL
) USING (customer_id)
WHERE old_orders IS DISTINCT FROM new_orders OR old_spent IS DISTINCT FROM new_spent
"""


def invoice_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the version history of every invoice, for auditing earlier reports."""
    warehouse = Warehouse.in_scratch(spark)
    delivered_lines = _read_delivered(spark, data_dir)
    incremental.store_invoice_history(
        warehouse, read_raw(spark, data_dir), delivered_lines
    )
    return warehouse.read(INVOICE_HISTORY)


INVOICE_VERSIONS_SQL = f"""
SELECT invoice_no, row_number() OVER in_order::INT AS version_no, delivery_id,
    received_at AS valid_from, lead(received_at) OVER in_order AS valid_to,
    count(*) FILTER ({IS_SALE}) AS line_count,
    coalesce(sum(quantity * unit_price::DECIMAL(21, 2)) FILTER ({IS_SALE}), 0) AS total_revenue
FROM (FROM delivered_lines UNION BY NAME FROM invoice_lines) WHERE invoice_no IS NOT NULL
GROUP BY invoice_no, received_at, delivery_id
WINDOW in_order AS (PARTITION BY invoice_no ORDER BY received_at NULLS FIRST, delivery_id)
"""


def monthly_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return changes to monthly revenue by delivery date, for explaining report restatements."""
    delivered_lines = _read_delivered(spark, data_dir)
    return deliveries.monthly_restatements(read_raw(spark, data_dir), delivered_lines)


MONTHLY_RESTATEMENTS_SQL = f"""
WITH booked AS (
    SELECT invoice_date, unnest([valid_from, valid_to]) AS booked_at,
        unnest([1, -1]) * quantity * unit_price::DECIMAL(21, 2) AS amount
    FROM (FROM delivered_lines UNION BY NAME FROM invoice_lines) lines
    JOIN ({INVOICE_VERSIONS_SQL}) versions USING (invoice_no)
    WHERE {IS_SALE} AND received_at IS NOT DISTINCT FROM valid_from
        AND lines.delivery_id IS NOT DISTINCT FROM versions.delivery_id
)
SELECT booked_at::DATE AS received_date, year(invoice_date)::INT AS year,
    month(invoice_date)::INT AS month, sum(greatest(amount, 0)) AS added_revenue,
    sum(greatest(-amount, 0)) AS removed_revenue, sum(amount) AS revenue_change
FROM booked WHERE booked_at IS NOT NULL GROUP BY ALL
"""
