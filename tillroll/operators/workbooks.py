"""Extract cells, invoice lines and summaries from :mod:`tillroll.sources.workbooks` rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.lines import is_sale, line_revenue
from tillroll.functions.measures import money_sum_or_zero
from tillroll.operators.relational import union_by_name
from tillroll.operators.sheets import (
    map_cells_to_columns,
    parse_lines_with_date_layouts,
)
from tillroll.schemas import LINE_COLUMNS

_SHEET_KEY = ("workbook_id", "sheet_no")
_ROW_KEY = (*_SHEET_KEY, "row_no")


def workbook_cells(decoded_df: DataFrame) -> DataFrame:
    """Return one row per non-empty data cell, with its address and column header."""
    return (
        decoded_df.filter(_is_data_row())
        .select("*", F.posexplode("cells").alias("index", "cell_value"))
        .filter(F.col("cell_value").isNotNull())
        .select(
            *_ROW_KEY,
            (F.col("index") + 1).alias("column_no"),
            "sheet_name",
            F.get("headers", "index").alias("header"),
            "cell_value",
        )
    )


def workbook_lines(
    decoded_df: DataFrame, date_layouts: Sequence[str] = ()
) -> DataFrame:
    """Parse each data row into a typed invoice line, keeping its source workbook, sheet and row."""
    text_lines = map_cells_to_columns(decoded_df.filter(_is_data_row()), _ROW_KEY)
    return parse_lines_with_date_layouts(text_lines, date_layouts, _SHEET_KEY).drop(
        "date_layout"
    )


def sheet_contributions(lines: DataFrame) -> DataFrame:
    """Summarize cleaning outcomes and revenue for each sheet in :func:`workbook_lines`.

    Identical rows are attributed to their first occurrence, and the rest count as duplicates.
    ``sole_revenue`` is the revenue from lines unique to the sheet, which the reports would lose
    without it.
    """
    revenue = F.when(is_sale(), line_revenue()).alias("revenue")
    is_unique_to_sheet = (
        F.min(F.struct(*_SHEET_KEY)) == F.max(F.struct(*_SHEET_KEY))
    ).alias("is_sole")
    deduplicated = lines.groupBy(*LINE_COLUMNS).agg(
        F.min(F.struct(*_SHEET_KEY)).alias("first"), is_unique_to_sheet
    )
    row_counts = lines.groupBy(*_SHEET_KEY).agg(F.count("*").alias("loaded"))
    return (
        union_by_name([row_counts, deduplicated.select("first.*", "is_sole", revenue)])
        .groupBy(*_SHEET_KEY)
        .agg(
            F.sum("loaded").alias("loaded_rows"),
            (F.sum("loaded") - F.count("is_sole")).alias("duplicate_rows"),
            (F.count("is_sole") - F.count("revenue")).alias("invalid_rows"),
            F.count("revenue").alias("clean_rows"),
            money_sum_or_zero("revenue").alias("total_revenue"),
            money_sum_or_zero(F.when(F.col("is_sole"), F.col("revenue"))).alias(
                "sole_revenue"
            ),
        )
    )


def header_rows(decoded_df: DataFrame) -> DataFrame:
    """Return the header row of each sheet that has one, including sheets with no data rows."""
    return decoded_df.filter(F.col("row_no") == 1)


def unreadable_workbooks(decoded_df: DataFrame) -> DataFrame:
    """Return the files that could not be fully read, each with its ``error``."""
    return decoded_df.filter(F.col("error").isNotNull()).select(
        "workbook_id", "file_name", "error"
    )


def first_sheet_overview(decoded_df: DataFrame) -> DataFrame:
    """Count populated and missing values per named column in each workbook's first sheet."""
    is_filled = _is_data_row() & F.get("cells", "index").isNotNull()
    return (
        decoded_df.filter(F.col("sheet_no") == 1)
        .select("*", F.posexplode("headers").alias("index", "header"))
        .filter(F.col("header").isNotNull())
        .groupBy("workbook_id", (F.col("index") + 1).alias("column_no"), "header")
        .agg(
            F.count_if(_is_data_row()).alias("total_rows"),
            F.count_if(is_filled).alias("filled_rows"),
        )
        .withColumn("missing_rows", F.col("total_rows") - F.col("filled_rows"))
    )


def _is_data_row() -> Column:
    return F.col("row_no") > 1
