"""End-to-end pipeline runs and their outputs: tables, CSV folders, chart data and databases."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.cleaning import clean_lines_minimal_shuffle
from tillroll.operators.reports import top_products
from tillroll.plans import full_run, publishing
from tillroll.plans.loading import replace_raw_table
from tillroll.plans.star_schema import publish_star_schema, read_daily_sales
from tillroll.plans.tables import CHART_POINTS, CLEAN, VERIFICATION
from tillroll.queries import reports
from tillroll.queries.common import (
    clean_sql,
    read_clean,
    read_raw,
    create_warehouse_with_clean_table,
    create_workbook_folder,
)
from tillroll.queries.sheets import NORMALIZE_SALES_SQL, normalize_sales
from tillroll.scratch import materialize, generate_scratch_path
from tillroll.sources.database import Database
from tillroll.sources.report_csv import write_report_csv
from tillroll.sources.text import read_records_in_order
from tillroll.sources.warehouse import Warehouse


def _create_published_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = create_warehouse_with_clean_table(spark, data_dir)
    publishing.publish_reports(warehouse)
    return warehouse


def publish_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five reports as tables and CSV folders, and return the union of the tables."""
    return publishing.read_reports(_create_published_warehouse(spark, data_dir))


PUBLISH_REPORTS_SQL = f"""
SELECT report, country, stock_code, description, year, month, customer_id, hour, total_revenue,
    total_orders, total_customers, total_quantity, total_spent, avg_item_revenue
FROM (
    SELECT 'sales_by_country' AS report, * FROM ({reports.SALES_BY_COUNTRY_SQL})
    UNION ALL BY NAME SELECT 'top_products' AS report, * FROM ({reports.TOP_PRODUCTS_SQL})
    UNION ALL BY NAME SELECT 'monthly_sales' AS report, * FROM ({reports.MONTHLY_SALES_SQL})
    UNION ALL BY NAME SELECT 'customer_summary' AS report, * FROM ({reports.CUSTOMER_SUMMARY_SQL})
    UNION ALL BY NAME SELECT 'hourly_sales' AS report, * FROM ({reports.HOURLY_SALES_SQL})
)
"""


def workbooks_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the uploaded workbooks and return the union of the reports."""
    warehouse = Warehouse.in_scratch(spark)
    full_run.workbooks_to_reports(warehouse, create_workbook_folder(spark, data_dir))
    return publishing.read_reports(warehouse)


def sheets_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on pre-extracted sheets and return the union of the reports."""
    warehouse = Warehouse.in_scratch(spark)
    load_raw = partial(replace_raw_table, warehouse, normalize_sales(spark, data_dir))
    full_run.run_stages(warehouse, full_run.build_report_stages(warehouse, load_raw))
    return publishing.read_reports(warehouse)


SHEETS_TO_REPORTS_SQL = (
    f"WITH invoice_lines AS ({NORMALIZE_SALES_SQL}) {PUBLISH_REPORTS_SQL}"
)


def chart_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the data points for the four charts from the published CSV reports."""
    warehouse = _create_published_warehouse(spark, data_dir)
    publishing.store_charts(warehouse)
    return warehouse.read(CHART_POINTS)


CHART_DATASETS_SQL = f"""
SELECT 'top_10_countries' AS chart,
    row_number() OVER (ORDER BY total_revenue DESC, nullif(country, ''))::INT AS position,
    nullif(country, '') AS label, total_revenue AS value
FROM ({reports.SALES_BY_COUNTRY_SQL}) QUALIFY position <= 10
UNION ALL
SELECT 'top_10_products',
    row_number() OVER (
        ORDER BY total_revenue DESC, nullif(stock_code, ''), nullif(description, '')
    )::INT AS position,
    nullif(substring(description, 1, 35), ''), total_revenue
FROM ({reports.TOP_PRODUCTS_SQL}) QUALIFY position <= 10
UNION ALL
SELECT 'monthly_revenue_trend', row_number() OVER (ORDER BY year, month)::INT,
    printf('%d-%02d', year, month), total_revenue
FROM ({reports.MONTHLY_SALES_SQL})
UNION ALL
SELECT 'orders_by_hour', row_number() OVER (ORDER BY hour)::INT, hour::VARCHAR, total_orders
FROM ({reports.HOURLY_SALES_SQL})
"""


def verify_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each published report with its CSV copy and with the clean table."""
    warehouse = _create_published_warehouse(spark, data_dir)
    publishing.verify_reports(warehouse)
    return warehouse.read(VERIFICATION)


VERIFY_REPORTS_SQL = f"""
WITH names AS (
    SELECT unnest(
        ['sales_by_country', 'top_products', 'monthly_sales', 'customer_summary', 'hourly_sales']
    ) AS name
)
SELECT name AS report, count(report) AS table_rows, table_rows AS csv_rows,
    sum(coalesce(total_revenue, total_spent, 0)) AS table_revenue, table_revenue AS csv_revenue,
    table_revenue AS clean_revenue, true AS passed
FROM names LEFT JOIN ({PUBLISH_REPORTS_SQL}) ON report = name GROUP BY name
"""


def export_report_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the sorted product report as CSV and return the raw records in file order."""
    output_dir = generate_scratch_path(spark, "report")
    report = top_products.aggregate(read_clean(spark, data_dir))
    write_report_csv(report, output_dir, top_products.order())
    return read_records_in_order(spark, output_dir)


EXPORT_REPORT_CSV_SQL = f"""
SELECT row_number() OVER (ORDER BY total_revenue DESC, stock_code, description) AS position,
    array_to_string(list_transform(
        [stock_code, description, total_quantity::VARCHAR, total_revenue::VARCHAR],
        lambda field: '"' || replace(coalesce(field, ''), '"', '""') || '"'
    ), ',') AS line
FROM ({reports.TOP_PRODUCTS_SQL})
"""


def write_jdbc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the clean table in the session's database, replace it, and read it back."""
    database = Database.from_session(spark)
    clean_lines = materialize(read_clean(spark, data_dir), "clean")
    for _ in ("create", "replace"):
        database.replace_table(CLEAN.name, clean_lines)
    return database.read_table(spark, CLEAN.name, split_by="invoice_date")


WRITE_JDBC_SQL = clean_sql("invoice_lines")


def star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the daily sales fact and dimension tables and return the denormalized view."""
    warehouse = Warehouse.in_scratch(spark)
    publish_star_schema(
        warehouse, clean_lines_minimal_shuffle(read_raw(spark, data_dir))
    )
    return read_daily_sales(warehouse)
