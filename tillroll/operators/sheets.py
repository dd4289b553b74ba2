"""Convert untyped spreadsheet rows with varying headers into typed invoice lines.

Row 1 of a sheet is stored as a ``headers`` array and each later row as a ``cells`` array. Headers
are data rather than schema, so a single query plan handles any number of sheet layouts.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.errors import MissingColumnsError
from tillroll.functions.parsing import (
    canonical_customer_id,
    coerce_integer,
    coerce_layout,
    coerce_number,
    coerce_timestamp,
)
from tillroll.functions.text import (
    blank_null_tokens,
    empty_as_null,
    scrub_description,
    strip_padding,
)
from tillroll.operators.relational import join_skewed_aggregate, union_by_name
from tillroll.schemas import HEADER_ALIASES, LINE_COLUMNS

_ROW_KEY = ("sheet_id", "row_no")
_PARSERS = {
    "quantity": coerce_integer,
    "invoice_date": coerce_timestamp,
    "unit_price": coerce_number,
    "customer_id": canonical_customer_id,
}


def union_sheets(sheets: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Combine the rows of all sheets into the eight line columns, leaving values as strings.

    Fails if a column is missing from every sheet. Headers are matched once per sheet and the
    mapping is joined to the rows, which lets Spark split a very large sheet across many tasks.
    """
    require_columns(sheets)
    column_mappings = sheets.select("sheet_id", _column_mapping())
    return _coalesce_cells(sheet_rows.join(column_mappings, "sheet_id"), _ROW_KEY)


def map_cells_to_columns(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Map cells to the eight string columns using each row's ``headers``, keeping ``keys``."""
    return _coalesce_cells(df.select(*keys, "cells", _column_mapping()), keys)


def parse_lines(text_lines: DataFrame) -> DataFrame:
    """Convert the eight string columns to their target types. Unparseable values become null."""
    parsed_cols = {name: parse(F.col(name)) for name, parse in _PARSERS.items()}
    return text_lines.withColumns(
        {**parsed_cols, "description": scrub_description(F.col("description"))}
    )


def parse_lines_with_date_layouts(
    text_lines: DataFrame,
    date_layouts: Sequence[str],
    sheet_keys: Sequence[str] = ("sheet_id",),
) -> DataFrame:
    """Apply :func:`parse_lines`, also accepting dates in one of the ``date_layouts`` formats.

    A value such as ``3/4/2024`` is ambiguous, so each sheet (identified by ``sheet_keys``) uses
    the format that parses the most of its dates, preferring the first on ties. ``date_layout``
    records what parsed each row's date: that format, or "iso".
    """
    raw_date = F.col("date_cell")
    lines = parse_lines(text_lines.withColumn("date_cell", F.col("invoice_date")))
    date = F.col("invoice_date")
    layout = F.when(F.col("invoice_date").isNotNull(), "iso")
    if date_layouts:
        candidates = [coerce_layout(raw_date, name) for name in date_layouts]
        parse_counts = F.array(*map(F.count, candidates))
        best_index = (
            F.array_position(parse_counts, F.array_max(parse_counts)) - 1
        ).alias("best")
        lines = join_skewed_aggregate(
            lines, lines.groupBy(*sheet_keys).agg(best_index), list(sheet_keys)
        )
        fallback_date = F.coalesce(
            *(F.when(F.col("best") == i, ts) for i, ts in enumerate(candidates))
        )
        date = F.coalesce(date, fallback_date)
        layout = layout.when(
            fallback_date.isNotNull(), F.get(F.lit(list(date_layouts)), "best")
        )
    resolved = lines.withColumns({"invoice_date": date, "date_layout": layout})
    return resolved.select(*text_lines.columns, "date_layout")


def require_columns(sheets: DataFrame) -> None:
    """Fail unless each line column is matched by the ``headers`` of at least one sheet."""
    headers = sheets.select(F.explode("headers").alias("header"))
    _require_line_columns(
        headers.agg(F.collect_set(_canonical_column_name(F.col("header")))).first()[0]
    )


def match_headers(sheets: DataFrame) -> DataFrame:
    """Return one row per header with its canonical column name, or null if unrecognized."""
    return sheets.select(
        "sheet_id", F.posexplode("headers").alias("index", "header")
    ).select(
        "sheet_id",
        (F.col("index") + 1).alias("column_no"),
        "header",
        _canonical_column_name(F.col("header")).alias("column_name"),
    )


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename columns that match a header alias to their canonical names.

    Columns that map to the same name are coalesced, keeping the leftmost non-null value.
    """
    for name, aliases in HEADER_ALIASES.items():
        matched_cols = [column for column in df.columns if column in aliases]
        if matched_cols:
            other_cols = [
                df[f"`{column}`"] for column in df.columns if column not in matched_cols
            ]
            df = df.select(*other_cols, F.coalesce(*matched_cols).alias(name))
    return df


def select_canonical(df: DataFrame) -> DataFrame:
    """Select the eight line columns in schema order. Fails if any is missing."""
    _require_line_columns(df.columns)
    return df.select(*LINE_COLUMNS)


def normalize_frames(
    dfs: Sequence[DataFrame], date_layouts: Sequence[str] = ()
) -> DataFrame:
    """Build typed lines from DataFrames with source headers as column names, e.g. CSV exports."""
    normalized_df = union_by_name(
        normalize_headers(_cast_to_string(df)).withColumn("sheet_id", F.lit(sheet_id))
        for sheet_id, df in enumerate(dfs)
    )
    _require_line_columns(normalized_df.columns)
    text_lines = normalized_df.select("sheet_id", *LINE_COLUMNS)
    return select_canonical(parse_lines_with_date_layouts(text_lines, date_layouts))


def check_headers(sheets: DataFrame, sheet_rows: DataFrame) -> DataFrame:
    """Report missing, duplicate and unknown headers per sheet, with the affected row count."""
    line_columns = F.lit(list(LINE_COLUMNS))

    def count_matches(name: Column) -> Column:
        return F.size("layout") - F.size(F.array_remove("layout", name))

    row_counts = sheet_rows.groupBy("sheet_id").agg(F.count("*").alias("data_rows"))
    return (
        sheets.select("sheet_id", _column_mapping())
        .join(row_counts, "sheet_id", "left")
        .select(
            "sheet_id",
            F.filter(line_columns, lambda name: count_matches(name) == 0).alias(
                "missing_columns"
            ),
            F.filter(line_columns, lambda name: count_matches(name) > 1).alias(
                "repeated_columns"
            ),
            F.size(F.filter("layout", lambda name: name.isNull())).alias(
                "unknown_headers"
            ),
            F.zeroifnull("data_rows").alias("data_rows"),
        )
    )


def find_coercion_failures(text_lines: DataFrame) -> DataFrame:
    """Find non-empty cells in the output of :func:`union_sheets` that parse to null."""

    def get_unparseable_value(name: str) -> Column:
        cell = F.col(name)
        content = (
            blank_null_tokens(cell) if name == "customer_id" else strip_padding(cell)
        )
        return F.when((content != "") & _PARSERS[name](cell).isNull(), cell).alias(name)

    return (
        text_lines.select(*_ROW_KEY, *map(get_unparseable_value, _PARSERS))
        .unpivot(list(_ROW_KEY), list(_PARSERS), "column_name", "cell_value")
        .filter(F.col("cell_value").isNotNull())
    )


def _canonical_column_name(header: Column) -> Column:
    """Return the canonical column name for a header, or null if unrecognized."""
    alias_to_name = {
        alias: name for name, aliases in HEADER_ALIASES.items() for alias in aliases
    }
    lookup = F.create_map(
        *(F.lit(text) for entry in alias_to_name.items() for text in entry)
    )
    return F.try_element_at(lookup, header)


def _column_mapping() -> Column:
    """Map each header position to its canonical column name, or null if unrecognized."""
    return F.transform("headers", _canonical_column_name).alias("layout")


def _coalesce_cells(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select the leftmost non-null, non-empty cell for each line column."""
    populated_names = F.zip_with(
        "layout", "cells", lambda name, cell: F.when(cell != "", name)
    )
    line_cols = (
        F.get("cells", F.array_position("filled", c) - 1).alias(c) for c in LINE_COLUMNS
    )
    return df.withColumn("filled", populated_names).select(*keys, *line_cols)


def _cast_to_string(df: DataFrame) -> DataFrame:
    string_cols = {
        name: empty_as_null(F.col(f"`{name}`").cast("string")) for name in df.columns
    }
    return df.withColumns(string_cols)


def _require_line_columns(columns: Collection[str]) -> None:
    if missing := [name for name in LINE_COLUMNS if name not in columns]:
        raise MissingColumnsError(missing)
