"""Header mapping, type coercion and validation queries for untyped spreadsheet data."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import overlaps, sheets
from tillroll.plans.loading import replace_raw_table
from tillroll.queries.common import LINE_COLUMNS_SQL
from tillroll.schemas import HEADER_ALIASES
from tillroll.scratch import materialize
from tillroll.sources.datasets import read_table
from tillroll.sources.warehouse import Warehouse

WHITESPACE_CHARS_SQL = "chr(32) || chr(9) || chr(13) || chr(10)"
_NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d(:[0-5]\d(\.\d+)?)?)?"


def _cast_sql(column: str, pattern: str, data_type: str) -> str:
    trimmed_sql = f"trim({column}, {WHITESPACE_CHARS_SQL})"
    validated_sql = f"CASE WHEN regexp_full_match({trimmed_sql}, '{pattern}') THEN {trimmed_sql} END"
    return f"TRY_CAST({validated_sql} AS {data_type})"


def _cast_integer_sql(column: str, data_type: str) -> str:
    decimal_sql = _cast_sql(column, _NUMBER_PATTERN, "DECIMAL(38, 18)")
    return f"TRY_CAST(CASE WHEN {decimal_sql} = floor({decimal_sql}) THEN {decimal_sql} END AS {data_type})"


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each sheet header to its canonical column name."""
    return sheets.match_headers(read_table(spark, data_dir, "sheets"))


_HEADER_MAPPING_SQL = " ".join(
    f"WHEN header IN {aliases} THEN '{name}'"
    for name, aliases in HEADER_ALIASES.items()
)
NORMALIZE_HEADERS_SQL = f"""
SELECT *, CASE {_HEADER_MAPPING_SQL} END AS column_name FROM (
    SELECT sheet_id, generate_subscripts(headers, 1)::INT AS column_no, unnest(headers) AS header
    FROM sheets
)
"""


def union_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all sheets into the eight canonical columns as strings, regardless of sheet layout."""
    headers_df = read_table(spark, data_dir, "sheets")
    rows_df = read_table(spark, data_dir, "sheet_rows")
    return sheets.union_sheets(headers_df, rows_df)


_FIRST_NON_EMPTY_CELLS_SQL = ", ".join(
    f"list_filter(cells, lambda cell, i: cell <> '' AND headers[i] IN {aliases})[1] AS {name}"
    for name, aliases in HEADER_ALIASES.items()
)
UNION_SHEETS_SQL = f"""
SELECT sheet_id, row_no, {_FIRST_NON_EMPTY_CELLS_SQL} FROM sheet_rows JOIN sheets USING (sheet_id)
"""


def normalize_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all sheet rows into typed invoice lines. Unparseable cells become null."""
    return sheets.parse_lines(union_sheets(spark, data_dir))


NORMALIZE_SALES_SQL = f"""
SELECT * REPLACE (
    translate(description, chr(9) || chr(10) || chr(13), '   ') AS description,
    {_cast_integer_sql("quantity", "INT")} AS quantity,
    {_cast_sql("invoice_date", _TIMESTAMP_PATTERN, "TIMESTAMP")} AS invoice_date,
    {_cast_sql("unit_price", _NUMBER_PATTERN, "DECIMAL(10, 2)")} AS unit_price,
    {_cast_integer_sql("customer_id", "BIGINT")}::VARCHAR AS customer_id
) FROM ({UNION_SHEETS_SQL})
"""


def resolve_date_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sheets, inferring MDY or DMY order per sheet for slash-separated dates."""
    lines_df = sheets.parse_lines_with_date_layouts(
        union_sheets(spark, data_dir), ["mdy", "dmy"]
    )
    lines_df = materialize(lines_df, "typed-lines")
    replace_raw_table(Warehouse.in_scratch(spark), lines_df)
    return lines_df


RESOLVE_DATE_LAYOUTS_SQL = rf"""
WITH slashed AS (
    SELECT sheet_id, row_no, trim(invoice_date, {WHITESPACE_CHARS_SQL}) AS cell,
        try_strptime(cell, ['%m/%d/%Y', '%m/%d/%Y %H:%M', '%m/%d/%Y %H:%M:%S']) AS mdy,
        try_strptime(cell, ['%d/%m/%Y', '%d/%m/%Y %H:%M', '%d/%m/%Y %H:%M:%S']) AS dmy
    FROM ({UNION_SHEETS_SQL})
    WHERE regexp_full_match(cell, '\d\d?/\d\d?/\d{{4}}( \d\d?:\d\d(:\d\d)?)?')
), resolved AS (
    SELECT sheet_id, row_no,
        if(count(mdy) OVER sheet >= count(dmy) OVER sheet, 'mdy', 'dmy') AS layout,
        if(layout = 'mdy', mdy, dmy) AS time
    FROM slashed WINDOW sheet AS (PARTITION BY sheet_id)
)
SELECT typed.* REPLACE (coalesce(invoice_date, time) AS invoice_date),
    CASE WHEN time IS NOT NULL THEN layout WHEN invoice_date IS NOT NULL THEN 'iso' END
        AS date_layout
FROM ({NORMALIZE_SALES_SQL}) typed LEFT JOIN resolved USING (sheet_id, row_no)
"""


def sheet_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each sheet's missing, duplicate and unknown headers before loading."""
    headers_df = read_table(spark, data_dir, "sheets")
    rows_df = read_table(spark, data_dir, "sheet_rows")
    return sheets.check_headers(headers_df, rows_df)


_HEADER_MATCH_COUNTS_SQL = ", ".join(
    f"len(list_filter(headers, lambda header: header IN {aliases}))"
    for aliases in HEADER_ALIASES.values()
)
SHEET_HEADER_CHECK_SQL = f"""
SELECT sheet_id, list_filter(names, lambda name, i: matches[i] = 0) AS missing_columns,
    list_filter(names, lambda name, i: matches[i] > 1) AS repeated_columns,
    (len(headers) - list_sum(matches))::INT AS unknown_headers,
    (SELECT count(*) FROM sheet_rows WHERE sheet_rows.sheet_id = sheet.sheet_id) AS data_rows
FROM (SELECT *, {list(HEADER_ALIASES)} AS names, [{_HEADER_MATCH_COUNTS_SQL}] AS matches FROM sheets) sheet
"""


def coercion_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cells that fail type coercion so they can be fixed at the source."""
    return sheets.find_coercion_failures(union_sheets(spark, data_dir))


COERCION_LOSSES_SQL = f"""
SELECT sheet_id, row_no, column_name, cell_value FROM (
    SELECT sheet_id, row_no,
        unnest(['quantity', 'invoice_date', 'unit_price', 'customer_id']) AS column_name,
        unnest([u.quantity, u.invoice_date, u.unit_price, u.customer_id]) AS cell_value,
        unnest([t.quantity IS NULL, t.invoice_date IS NULL, t.unit_price IS NULL,
            t.customer_id IS NULL]) AS is_lost
    FROM ({UNION_SHEETS_SQL}) u JOIN ({NORMALIZE_SALES_SQL}) t USING (sheet_id, row_no)
)
WHERE is_lost AND trim(cell_value, {WHITESPACE_CHARS_SQL}) <> ''
    AND NOT (column_name = 'customer_id' AND lower(trim(cell_value, {WHITESPACE_CHARS_SQL})) IN ('nan', '<na>'))
"""


def sheet_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of sheets that share invoice lines, e.g. from overlapping export periods."""
    return overlaps.sheet_overlap(normalize_sales(spark, data_dir))


SHEET_OVERLAP_SQL = f"""
WITH lines AS (
    SELECT *, count(*) OVER (PARTITION BY sheet_id) AS lines,
        dense_rank() OVER (ORDER BY {LINE_COLUMNS_SQL}) AS line_id
    FROM (SELECT DISTINCT sheet_id, {LINE_COLUMNS_SQL} FROM ({NORMALIZE_SALES_SQL}))
    WHERE invoice_no IS NOT NULL
)
SELECT a.sheet_id AS sheet_a, b.sheet_id AS sheet_b, count(*) AS shared_lines,
    a.lines AS lines_a, b.lines AS lines_b
FROM lines a JOIN lines b ON a.line_id = b.line_id AND a.sheet_id < b.sheet_id GROUP BY ALL
"""
