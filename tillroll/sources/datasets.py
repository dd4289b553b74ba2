"""Readers for input tables, each a ``<table>.parquet`` file or directory in the data directory.

All built-in queries read their input through this module, so it also applies the planning
defaults to caller-provided sessions without overriding existing settings.
"""

from pyspark.sql import DataFrame, SparkSession

from tillroll.schemas import DELIVERED_LINES_SCHEMA, RAW_LINES_SCHEMA
from tillroll.session import apply_planning_defaults
from tillroll.sources.files import create_file_stream_reader

# Explicit schemas avoid a schema inference job and are required for streaming reads.
INPUT_SCHEMAS = {
    "invoice_lines": RAW_LINES_SCHEMA,
    "delivered_lines": DELIVERED_LINES_SCHEMA,
    "workbooks": "workbook_id bigint, file_name string, file_bytes binary",
    "sheets": "sheet_id bigint, sheet_name string, headers array<string>",
    "sheet_rows": "sheet_id bigint, row_no bigint, cells array<string>",
    "staged_files": "file_id bigint, file_name string, file_text string",
    "erasure_requests": "request_id bigint, customer_id string, requested_at timestamp_ntz",
}


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table as a batch DataFrame."""
    apply_planning_defaults(spark)
    return spark.read.schema(INPUT_SCHEMAS[table]).parquet(
        f"{data_dir}/{table}.parquet"
    )


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table as a streaming DataFrame that also picks up newly added files."""
    apply_planning_defaults(spark)
    # Braces make the path a glob, the only form in which a streaming source accepts a single file.
    return create_file_stream_reader(spark, INPUT_SCHEMAS[table]).parquet(
        f"{data_dir}/{{{table}.parquet}}"
    )
