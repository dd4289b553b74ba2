"""Input readers, setup helpers and SQL fragments shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.cleaning import clean_lines, filter_sale_lines
from tillroll.plans.cleaning import store_clean_table
from tillroll.schemas import LINE_COLUMNS
from tillroll.scratch import generate_scratch_path
from tillroll.sources.datasets import read_table
from tillroll.sources.uploads import unpack_workbooks
from tillroll.sources.warehouse import Warehouse

LINE_COLUMNS_SQL = ", ".join(LINE_COLUMNS)
IS_SALE = "description IS NOT NULL AND invoice_date IS NOT NULL AND quantity > 0 AND unit_price > 0"


def clean_sql(source_table: str) -> str:
    """Build the SQL that selects the clean lines from ``source_table``."""
    return f"""
    SELECT DISTINCT {LINE_COLUMNS_SQL}, quantity * unit_price::DECIMAL(21, 2) AS revenue,
        year(invoice_date)::INT AS year, month(invoice_date)::INT AS month,
        day(invoice_date)::INT AS day, hour(invoice_date)::INT AS hour
    FROM {source_table} WHERE {IS_SALE}
    """


WITH_CLEAN = f"WITH RECURSIVE clean AS ({clean_sql('invoice_lines')})"
WITH_MEDIAN_PRICES = f"""{WITH_CLEAN},
medians AS (
    SELECT stock_code, list_sort(list(unit_price))[(count(*) + 1) // 2] AS median_price
    FROM clean GROUP BY stock_code
)"""


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw invoice lines."""
    return read_table(spark, data_dir, "invoice_lines")


def read_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw invoice lines and clean them on the fly."""
    return clean_lines(read_raw(spark, data_dir))


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid sale lines without deduplicating, for queries unaffected by duplicates."""
    return filter_sale_lines(read_raw(spark, data_dir))


def create_warehouse_with_clean_table(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse and populate its clean table."""
    warehouse = Warehouse.in_scratch(spark)
    store_clean_table(warehouse, read_raw(spark, data_dir))
    return warehouse


def create_workbook_folder(spark: SparkSession, data_dir: str) -> str:
    """Write the uploaded workbooks to a new folder as .xlsx files and return its path."""
    folder = generate_scratch_path(spark, "workbooks")
    unpack_workbooks(read_table(spark, data_dir, "workbooks"), folder)
    return folder
