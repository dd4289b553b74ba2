"""Warehouse maintenance: report refreshes, merge rollbacks and customer erasure."""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.relational import union_by_name
from tillroll.plans import erasure, incremental, refreshing
from tillroll.plans.loading import replace_raw_table
from tillroll.plans.publishing import publish_reports, read_reports
from tillroll.plans.tables import CLEAN, RAW_BY_MONTH
from tillroll.queries.common import (
    LINE_COLUMNS_SQL,
    clean_sql,
    read_raw,
    create_warehouse_with_clean_table,
)
from tillroll.queries.deliveries import UPSERT_INVOICES_SQL
from tillroll.queries.publishing import PUBLISH_REPORTS_SQL
from tillroll.schemas import LINE_COLUMNS
from tillroll.session import run_concurrently
from tillroll.sources.datasets import read_table
from tillroll.sources.warehouse import Warehouse


def refresh_all_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the deliveries, incrementally refresh all five reports and return their union."""
    warehouse = create_warehouse_with_clean_table(spark, data_dir)
    publish_reports(warehouse)
    incremental.upsert_invoices(
        warehouse, read_table(spark, data_dir, "delivered_lines")
    )
    refreshing.refresh_reports(warehouse)
    return read_reports(warehouse)


REFRESH_ALL_REPORTS_SQL = f"""
WITH after_merge AS ({UPSERT_INVOICES_SQL})
FROM (WITH invoice_lines AS (FROM after_merge) {PUBLISH_REPORTS_SQL})
"""


def roll_back_merges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the deliveries, roll back the last seven days of them and return the changed lines."""
    return incremental.roll_back_merges(*_prepare_rollback_scenario(spark, data_dir))


ROLL_BACK_MERGES_SQL = f"""
WITH with_all AS ({UPSERT_INVOICES_SQL}),
in_time AS (
    FROM delivered_lines QUALIFY received_at <= max(received_at) OVER () - INTERVAL 7 DAY
),
rolled_back AS (WITH delivered_lines AS (FROM in_time) FROM ({UPSERT_INVOICES_SQL}))
SELECT 'removed' AS action, {LINE_COLUMNS_SQL}, revenue FROM (FROM with_all EXCEPT FROM rolled_back)
UNION ALL SELECT 'restored', {LINE_COLUMNS_SQL}, revenue FROM (FROM rolled_back EXCEPT FROM with_all)
"""


def clean_sales_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the deliveries and read the clean table as of seven days before the latest delivery."""
    return incremental.read_as_of(*_prepare_rollback_scenario(spark, data_dir))


CLEAN_SALES_AS_OF_SQL = f"""
WITH in_time AS (
    FROM delivered_lines QUALIFY received_at <= max(received_at) OVER () - INTERVAL 7 DAY
)
FROM (WITH delivered_lines AS (FROM in_time) FROM ({UPSERT_INVOICES_SQL}))
"""


def erase_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase the requested customer IDs and return the union of the stored raw and clean tables."""
    warehouse = create_warehouse_with_clean_table(spark, data_dir)
    write_raw = partial(
        replace_raw_table, warehouse, read_raw(spark, data_dir), by_month=True
    )
    run_concurrently(spark, [write_raw, partial(publish_reports, warehouse)])
    erasure.erase_customers(warehouse, read_table(spark, data_dir, "erasure_requests"))
    tables = {"raw": RAW_BY_MONTH, "clean": CLEAN}
    dfs = (
        warehouse.read(table).withColumn("stored_table", F.lit(name))
        for name, table in tables.items()
    )
    return union_by_name(dfs).select("stored_table", *LINE_COLUMNS, "revenue")


ERASE_CUSTOMERS_SQL = f"""
SELECT * REPLACE (
    CASE WHEN customer_id IN (SELECT customer_id FROM erasure_requests WHERE customer_id <> '')
    THEN NULL ELSE customer_id END AS customer_id
) FROM (
    SELECT 'clean' AS stored_table, {LINE_COLUMNS_SQL}, revenue FROM ({clean_sql("invoice_lines")})
    UNION ALL SELECT 'raw', {LINE_COLUMNS_SQL}, NULL FROM invoice_lines
)
"""


def _prepare_rollback_scenario(
    spark: SparkSession, data_dir: str
) -> tuple[Warehouse, datetime]:
    warehouse = create_warehouse_with_clean_table(spark, data_dir)
    delivered_lines = read_table(spark, data_dir, "delivered_lines")
    incremental.upsert_invoices(warehouse, delivered_lines)
    max_received_at = (
        delivered_lines.agg(F.max("received_at")).first()[0] or datetime.max
    )
    return warehouse, max_received_at - timedelta(days=7)
