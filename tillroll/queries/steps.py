"""Standalone loading, cleaning and reporting steps, for tracing where a value changes."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import dates, lines, parsing, text
from tillroll.operators import charts, orders, profiling, ranking, reports, sheets
from tillroll.queries.common import LINE_COLUMNS_SQL, read_clean, read_raw
from tillroll.queries.orders import INVOICE_TOTALS_SQL
from tillroll.queries.quality import MONTHLY_PROFILE_SQL
from tillroll.queries.reports import MONTHLY_SALES_SQL, TOP_PRODUCTS_SQL
from tillroll.queries.sheets import (
    NORMALIZE_SALES_SQL,
    WHITESPACE_CHARS_SQL,
    UNION_SHEETS_SQL,
    union_sheets,
)
from tillroll.schemas import MONTH_KEY_COLUMNS
from tillroll.sources.datasets import read_table


def _apply_step_to_column(
    spark: SparkSession,
    data_dir: str,
    column: str,
    transform: Callable[[Column], Column],
) -> DataFrame:
    """Transform one column of all sheet rows, keeping the original value as ``cell_value``."""
    raw_col = F.col(column)
    rows_df = union_sheets(spark, data_dir)
    return rows_df.select(
        "sheet_id",
        "row_no",
        raw_col.alias("cell_value"),
        transform(raw_col).alias(column),
    )


def _typed_cells_sql(column: str) -> str:
    return f"""
    SELECT sheet_id, row_no, untyped.{column} AS cell_value, typed.{column}
    FROM ({UNION_SHEETS_SQL}) untyped JOIN ({NORMALIZE_SALES_SQL}) typed USING (sheet_id, row_no)
    """


def coerce_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invoice date cell with its parsed timestamp."""
    return _apply_step_to_column(
        spark, data_dir, "invoice_date", parsing.coerce_timestamp
    )


COERCE_TIMESTAMP_SQL = _typed_cells_sql("invoice_date")


def coerce_integer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quantity cell with its parsed integer value."""
    return _apply_step_to_column(spark, data_dir, "quantity", parsing.coerce_integer)


COERCE_INTEGER_SQL = _typed_cells_sql("quantity")


def coerce_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unit price cell with its parsed decimal value."""
    return _apply_step_to_column(spark, data_dir, "unit_price", parsing.coerce_number)


COERCE_NUMBER_SQL = _typed_cells_sql("unit_price")


def canonical_customer_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer ID cell with its canonical form."""
    return _apply_step_to_column(
        spark, data_dir, "customer_id", parsing.canonical_customer_id
    )


CANONICAL_CUSTOMER_ID_SQL = _typed_cells_sql("customer_id")


def blank_null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer ID cell with its trimmed value, converting null tokens to null."""
    return _apply_step_to_column(spark, data_dir, "customer_id", text.blank_null_tokens)


BLANK_NULL_TOKENS_SQL = f"""
SELECT sheet_id, row_no, customer_id AS cell_value,
    CASE WHEN lower(stripped) NOT IN ('', 'nan', '<na>') THEN stripped END AS customer_id
FROM (SELECT *, trim(customer_id, {WHITESPACE_CHARS_SQL}) AS stripped FROM ({UNION_SHEETS_SQL}))
"""


def scrub_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each description cell with its single-line form."""
    return _apply_step_to_column(spark, data_dir, "description", text.scrub_description)


SCRUB_DESCRIPTION_SQL = _typed_cells_sql("description")


def select_canonical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the delivered lines onto the raw table schema."""
    return sheets.select_canonical(read_table(spark, data_dir, "delivered_lines"))


SELECT_CANONICAL_SQL = f"SELECT {LINE_COLUMNS_SQL} FROM delivered_lines"


def dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw rows on all columns."""
    return read_raw(spark, data_dir).distinct()


DEDUP_ROWS_SQL = "SELECT DISTINCT * FROM invoice_lines"


def ensure_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows with ``invoice_date`` cast to a timestamp without time zone."""
    invoice_ts = dates.ensure_timestamp(F.col("invoice_date"))
    return read_raw(spark, data_dir).withColumn("invoice_date", invoice_ts)


ENSURE_TIMESTAMP_SQL = """
SELECT * REPLACE (TRY_CAST(invoice_date AS TIMESTAMP) AS invoice_date) FROM invoice_lines
"""


def filter_has_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows with a non-null description."""
    return read_raw(spark, data_dir).filter(lines.has_description())


FILTER_HAS_DESCRIPTION_SQL = "SELECT * FROM invoice_lines WHERE description IS NOT NULL"


def filter_positive_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows with a positive quantity."""
    return read_raw(spark, data_dir).filter(lines.has_positive_quantity())


FILTER_POSITIVE_QUANTITY_SQL = "SELECT * FROM invoice_lines WHERE quantity > 0"


def filter_positive_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows with a positive unit price."""
    return read_raw(spark, data_dir).filter(lines.has_positive_price())


FILTER_POSITIVE_PRICE_SQL = "SELECT * FROM invoice_lines WHERE unit_price > 0"


def filter_has_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows with a non-null invoice date."""
    return read_raw(spark, data_dir).filter(lines.has_date())


FILTER_HAS_DATE_SQL = "SELECT * FROM invoice_lines WHERE invoice_date IS NOT NULL"


def filter_known_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rows with a non-null, non-empty customer ID."""
    return read_raw(spark, data_dir).filter(lines.has_known_customer())


FILTER_KNOWN_CUSTOMER_SQL = "SELECT * FROM invoice_lines WHERE customer_id <> ''"


def line_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a revenue column to the raw rows. Revenue is negative for returned items."""
    return read_raw(spark, data_dir).withColumn("revenue", lines.line_revenue())


LINE_REVENUE_SQL = (
    "SELECT *, quantity * unit_price::DECIMAL(21, 2) AS revenue FROM invoice_lines"
)


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the year, month, day and hour of ``invoice_date`` to the raw rows."""
    return read_raw(spark, data_dir).withColumns(
        dates.calendar_parts(F.col("invoice_date"))
    )


CALENDAR_PARTS_SQL = """
SELECT *, year(invoice_date)::INT AS year, month(invoice_date)::INT AS month,
    day(invoice_date)::INT AS day, hour(invoice_date)::INT AS hour
FROM invoice_lines
"""


def sort_by_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort invoice totals by revenue in descending order."""
    totals_df = orders.invoice_totals(read_clean(spark, data_dir))
    return ranking.sort_by_measure(totals_df, "total_revenue", "invoice_no")


SORT_BY_MEASURE_SQL = f"{INVOICE_TOTALS_SQL} ORDER BY total_revenue DESC, invoice_no"


def sort_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the monthly data quality metrics chronologically, with null dates last."""
    return ranking.sort_by_period(
        profiling.monthly_profile(read_raw(spark, data_dir)), *MONTH_KEY_COLUMNS
    )


SORT_BY_PERIOD_SQL = f"{MONTHLY_PROFILE_SQL} ORDER BY year, month"


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rows containing any null from the product report."""
    return charts.drop_incomplete(
        reports.top_products.aggregate(read_clean(spark, data_dir))
    )


DROP_INCOMPLETE_SQL = f"SELECT * FROM ({TOP_PRODUCTS_SQL}) WHERE COLUMNS(*) IS NOT NULL"


def short_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a truncated description to the product report for use as a chart label."""
    products_df = reports.top_products.aggregate(read_clean(spark, data_dir))
    return products_df.withColumn(
        "description_short", text.short_label(F.col("description"))
    )


SHORT_LABEL_SQL = f"""
SELECT *, substring(description, 1, 35) AS description_short FROM ({TOP_PRODUCTS_SQL})
"""


def year_month_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a year-month chart label to the monthly report."""
    monthly_df = reports.monthly_sales.aggregate(read_clean(spark, data_dir))
    return monthly_df.withColumn(
        "year_month", dates.year_month_label(F.col("year"), F.col("month"))
    )


YEAR_MONTH_LABEL_SQL = f"""
SELECT *, printf('%d-%02d', year, month) AS year_month FROM ({MONTHLY_SALES_SQL})
"""
