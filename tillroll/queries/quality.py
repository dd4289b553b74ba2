"""Data quality queries: raw table profiling and cleaning audits."""

import itertools

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import audits, cleaning, profiling
from tillroll.plans.cleaning import store_rejected_lines
from tillroll.plans.summaries import log_preview
from tillroll.plans.tables import CLEAN, REJECTED_LINES
from tillroll.queries.common import (
    IS_SALE,
    LINE_COLUMNS_SQL,
    WITH_CLEAN,
    clean_sql,
    read_clean,
    read_raw,
    create_warehouse_with_clean_table,
)
from tillroll.schemas import LINE_COLUMNS, RAW_LINES_SCHEMA
from tillroll.sources.warehouse import Warehouse


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the raw table."""
    return profiling.row_count(read_raw(spark, data_dir))


ROW_COUNT_SQL = "SELECT count(*) AS total_rows FROM invoice_lines"


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate raw rows, excluding the first occurrence of each."""
    return profiling.duplicate_count(read_raw(spark, data_dir))


DUPLICATE_COUNT_SQL = f"""
SELECT count(*) - count(DISTINCT ({LINE_COLUMNS_SQL})) AS duplicate_rows FROM invoice_lines
"""


def invalid_quantity_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows with a zero or negative quantity."""
    return profiling.invalid_counts(read_raw(spark, data_dir)).select(
        "invalid_quantity"
    )


INVALID_QUANTITY_COUNT_SQL = """
SELECT count(*) AS invalid_quantity FROM invoice_lines WHERE quantity <= 0
"""


def invalid_price_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows with a zero or negative unit price."""
    return profiling.invalid_counts(read_raw(spark, data_dir)).select("invalid_price")


INVALID_PRICE_COUNT_SQL = """
SELECT count(*) AS invalid_price FROM invoice_lines WHERE unit_price <= 0
"""


def missing_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column of the raw table."""
    return profiling.null_counts_by_column(read_raw(spark, data_dir))


MISSING_BY_COLUMN_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, count(*) - count({name}) AS missing_rows FROM invoice_lines"
    for name in LINE_COLUMNS
)


def unique_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct counts of invoices, products, customers and countries.

    Null counts as a distinct value.
    """
    return profiling.unique_counts(read_raw(spark, data_dir))


UNIQUE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{metric}' AS metric, count(*) AS value FROM (SELECT DISTINCT {column} FROM invoice_lines)"
    for metric, column in profiling.CARDINALITY_COLUMNS.items()
)


def profile_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all sixteen data quality metrics for the raw table."""
    return profiling.profile(read_raw(spark, data_dir))


PROFILE_SALES_SQL = f"""{UNIQUE_COUNTS_SQL}
UNION ALL SELECT 'total_rows', ({ROW_COUNT_SQL})
UNION ALL SELECT 'duplicate_rows', ({DUPLICATE_COUNT_SQL})
UNION ALL SELECT 'invalid_quantity', ({INVALID_QUANTITY_COUNT_SQL})
UNION ALL SELECT 'invalid_price', ({INVALID_PRICE_COUNT_SQL})
UNION ALL SELECT 'missing_' || column_name, missing_rows FROM ({MISSING_BY_COLUMN_SQL})
"""


def monthly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data quality metrics per month to help detect bad exports and duplicate loads."""
    return profiling.monthly_profile(read_raw(spark, data_dir))


MONTHLY_PROFILE_SQL = f"""
SELECT year(invoice_date)::INT AS year, month(invoice_date)::INT AS month, count(*) AS total_rows,
    count(*) - count(DISTINCT ({LINE_COLUMNS_SQL})) AS duplicate_rows,
    count(*) FILTER (quantity <= 0) AS invalid_quantity,
    count(*) FILTER (unit_price <= 0) AS invalid_price,
    count(*) - count(description) AS missing_description,
    count(*) - count(customer_id) AS missing_customer_id,
    count(DISTINCT ({LINE_COLUMNS_SQL})) FILTER ({IS_SALE}) AS clean_rows
FROM invoice_lines GROUP BY ALL
"""


def column_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score functional dependencies between raw columns to help find join keys for reports."""
    return profiling.column_dependencies(read_raw(spark, data_dir))


COLUMN_DEPENDENCIES_SQL = " UNION ALL ".join(f"""
    SELECT '{determinant}' AS determinant, '{dependent}' AS dependent, count(*) AS determinant_values,
        count(*) FILTER (kinds > 1) AS conflicting_values,
        coalesce(sum(total - most), 0)::BIGINT AS violating_rows,
        coalesce(sum(most) / sum(total), 1) AS strength
    FROM (
        SELECT count(*) AS kinds, sum(copies) AS total, max(copies) AS most
        FROM (SELECT {determinant}, count(*) AS copies FROM invoice_lines GROUP BY {determinant}, {dependent}) GROUP BY {determinant}
    )
    """ for determinant, dependent in itertools.permutations(LINE_COLUMNS, 2))


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the raw table's size, column types and null counts, and log a five-row preview."""
    raw_df = read_raw(spark, data_dir)
    log_preview("The raw table", raw_df, 5)
    return profiling.table_overview(raw_df)


TABLE_OVERVIEW_SQL = " UNION ALL ".join(f"""
    SELECT '{field.name}' AS column_name, {position} AS position,
        '{field.dataType.simpleString()}' AS data_type, count({field.name}) AS non_null_rows,
        count(*) - count({field.name}) AS null_rows, count(*) AS total_rows, 8 AS total_columns
    FROM invoice_lines
    """ for position, field in enumerate(RAW_LINES_SCHEMA, start=1))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic ten-row preview of the raw table."""
    return profiling.preview_rows(read_raw(spark, data_dir), 10)


PREVIEW_ROWS_SQL = "SELECT * FROM invoice_lines ORDER BY ALL LIMIT 10"


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the clean table."""
    return create_warehouse_with_clean_table(spark, data_dir).read(CLEAN)


CLEAN_SALES_SQL = clean_sql("invoice_lines")


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts before and after cleaning, and the number of rows removed."""
    return cleaning.cleaning_audit(
        read_raw(spark, data_dir), read_clean(spark, data_dir)
    )


CLEANING_AUDIT_SQL = f"""{WITH_CLEAN}
SELECT ({ROW_COUNT_SQL}) AS raw_rows, count(*) AS clean_rows,
    ({ROW_COUNT_SQL}) - count(*) AS removed_rows
FROM clean
"""


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rows removed by cleaning to a quarantine table, with their rejection reasons."""
    warehouse = Warehouse.in_scratch(spark)
    store_rejected_lines(warehouse, read_raw(spark, data_dir))
    return warehouse.read(REJECTED_LINES)


REJECTED_LINES_SQL = f"""
SELECT *, CASE
        WHEN row_number() OVER (PARTITION BY {LINE_COLUMNS_SQL}) > 1 THEN 'duplicate'
        WHEN description IS NULL THEN 'no_description'
        WHEN coalesce(quantity, 0) <= 0 THEN 'bad_quantity'
        WHEN coalesce(unit_price, 0) <= 0 THEN 'bad_price'
        WHEN invoice_date IS NULL THEN 'no_date' END AS reason
FROM invoice_lines QUALIFY reason IS NOT NULL
"""


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants of stock codes, descriptions and countries, with their revenue."""
    return audits.spelling_variants(read_clean(spark, data_dir))


SPELLING_VARIANTS_SQL = rf"""{WITH_CLEAN},
spellings AS (
    SELECT column_name, value, count(*) AS line_count, sum(revenue) AS total_revenue
    FROM clean UNPIVOT (value FOR column_name IN (stock_code, description, country)) GROUP BY ALL
)
SELECT column_name, value, first(value) OVER (
        PARTITION BY column_name, regexp_extract_all(lower(value), '[^ \t\r\n]+')
        ORDER BY line_count DESC, value
    ) AS usual_value, line_count, total_revenue
FROM spellings QUALIFY value <> usual_value
"""


def monthly_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month distribution drift to detect changes in the source export."""
    return audits.monthly_drift(read_raw(spark, data_dir))


_SIZE_BUCKET_SQL = """CASE WHEN {0} <= 0 THEN 'up to 0' WHEN {0} <= 1 THEN 'up to 1'
    WHEN {0} <= 10 THEN 'up to 10' WHEN {0} <= 100 THEN 'up to 100' WHEN {0} > 100 THEN 'over 100'
    END"""
MONTHLY_DRIFT_SQL = f"""
WITH traits AS (
    SELECT date_trunc('month', invoice_date) AS first_day,
        unnest(['country', 'hour', 'buyer', 'quantity', 'unit_price']) AS trait,
        unnest([
            country, hour(invoice_date)::VARCHAR, CASE WHEN customer_id <> '' THEN 'known' END,
            {_SIZE_BUCKET_SQL.format("quantity")}, {_SIZE_BUCKET_SQL.format("unit_price")}
        ]) AS value
    FROM invoice_lines WHERE invoice_date IS NOT NULL
),
shares AS (
    SELECT first_day, trait, coalesce(value, '(missing)') AS bucket,
        count(*) / sum(count(*)) OVER (PARTITION BY first_day, trait) AS share
    FROM traits GROUP BY 1, 2, 3
),
changes AS (
    SELECT *, coalesce(share, 0) - coalesce(old_share, 0) AS change
    FROM shares FULL JOIN (
        SELECT first_day + INTERVAL 1 MONTH AS first_day, trait, bucket, share AS old_share
        FROM shares
    ) USING (first_day, trait, bucket)
)
SELECT year(first_day)::INT AS year, month(first_day)::INT AS month, trait,
    sum(abs(change)) / 2 AS drift, first(bucket ORDER BY abs(change) DESC, bucket) AS main_bucket,
    first(change ORDER BY abs(change) DESC, bucket) AS main_change
FROM changes GROUP BY first_day, trait HAVING count(share) > 0 AND count(old_share) > 0
"""
