"""Definitions of all warehouse tables maintained by the batch jobs."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tillroll.operators.reports import Report, monthly_sales
from tillroll.schemas import (
    CHARTS_SCHEMA,
    CLEAN_LINES_SCHEMA,
    DELIVERED_LINES_SCHEMA,
    LINE_COLUMNS,
    MONTH_KEY_COLUMNS,
    RAW_LINES_SCHEMA,
)
from tillroll.sources import files
from tillroll.sources.warehouse import Table, Warehouse


def _extend_schema(schema: StructType, **extra_fields: str) -> StructType:
    extended = StructType(list(schema))
    for name, data_type in extra_fields.items():
        extended.add(name, data_type)
    return extended


RAW = Table("raw_sales", RAW_LINES_SCHEMA)
# The raw table partitioned for per-month overwrites. Rows without a date go to year=0/month=0.
RAW_BY_MONTH = Table(
    RAW.name,
    _extend_schema(RAW_LINES_SCHEMA, year="integer", month="integer"),
    partition_by=MONTH_KEY_COLUMNS,
)
# Sorting co-locates each invoice's lines, so readers can partially aggregate before the shuffle.
CLEAN = Table(
    "clean_sales",
    CLEAN_LINES_SCHEMA,
    partition_by=MONTH_KEY_COLUMNS,
    sort_by=LINE_COLUMNS,
)

PROFILE = Table("raw_profile")
CHART_POINTS = Table("chart_points", CHARTS_SCHEMA, partition_by=("chart",))
VERIFICATION = Table("report_verification")
INVOICE_HISTORY = Table("invoice_history")
MONTHLY_SKETCHES = Table("monthly_sketches")
LINEAGE = Table(
    "line_origins",
    _extend_schema(
        RAW_LINES_SCHEMA, workbook_id="long", sheet_no="integer", row_no="long"
    ),
)

CHANGES = Table(
    "clean_sales_changes",
    _extend_schema(DELIVERED_LINES_SCHEMA, role="string", change_no="integer"),
    partition_by=("change_no",),
)
CUSTOMER_LINES = Table(
    "customer_lines",
    _extend_schema(
        StructType(), country="string", customer_id="string", line_count="long"
    ),
)

UNREADABLE_WORKBOOKS = Table(
    "unreadable_workbooks",
    _extend_schema(
        StructType(), workbook_id="long", file_name="string", error="string"
    ),
)
BAD_STAGED_LINES = Table("bad_staged_lines")
REJECTED_LINES = Table(
    "rejected_lines", _extend_schema(RAW_LINES_SCHEMA, reason="string")
)
UNMERGED_LINES = Table("unmerged_lines", DELIVERED_LINES_SCHEMA)

SALES_FACTS = Table("fact_daily_sales")
DATE_DIMENSION = Table("dim_date")
PRODUCT_DIMENSION = Table("dim_product")
CUSTOMER_DIMENSION = Table("dim_customer")
COUNTRY_DIMENSION = Table("dim_country")


def resolve_raw_table(warehouse: Warehouse) -> Table:
    """Return the raw table definition that matches its partition layout in this warehouse."""
    is_partitioned = files.has_glob_match(
        warehouse.spark, warehouse.table_folder(RAW), "year=*"
    )
    return RAW_BY_MONTH if is_partitioned else RAW


def read_raw_table(warehouse: Warehouse) -> DataFrame:
    """Read the stored raw lines, regardless of partition layout."""
    return warehouse.read(resolve_raw_table(warehouse)).select(*LINE_COLUMNS)


def report_table(report: Report) -> Table:
    """Return a report's table. The monthly report is partitioned to allow per-month restatement."""
    return Table(
        report.name, report.schema, MONTH_KEY_COLUMNS if report is monthly_sales else ()
    )
