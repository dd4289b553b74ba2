"""Tests for header matching and type coercion of sheet rows and DataFrames."""

import pytest

from tests.samples import (
    HEADERS,
    EDGE_CASE_SHEET_ROWS,
    EDGE_CASE_SHEETS,
    ALTERNATE_HEADERS,
)
from tests.support import assert_same_rows, create_df, line, collect_rows
from tests.workbook_builder import as_cells
from tillroll.errors import MissingColumnsError
from tillroll.operators import sheets
from tillroll.sources.datasets import INPUT_SCHEMAS

STRING_COLUMNS_SCHEMA = ", ".join(f"c{index} string" for index in range(8))


@pytest.fixture
def headers(spark):
    return create_df(spark, EDGE_CASE_SHEETS, INPUT_SCHEMAS["sheets"])


@pytest.fixture
def rows(spark):
    return create_df(spark, EDGE_CASE_SHEET_ROWS, INPUT_SCHEMAS["sheet_rows"])


def test_parsed_lines_are_independent_of_layout_and_formatting(headers, rows):
    parsed_df = sheets.parse_lines(sheets.union_sheets(headers, rows))
    lines = {row[:2]: row[2:] for row in collect_rows(parsed_df)}

    expected = line(quantity=6, price="2.50", customer_id="42", country="UK")
    assert lines[-1, 2] == lines[-1, 5] == lines[-2, 2] == expected
    assert lines[-1, 4] == lines[-4, 2] == (None,) * 8
    assert lines[-1, 6] == line(None, None, "a  b c", None, None, None, None, None)
    assert lines[-3, 2] == line("3", None, None, None, None, "4.50", None, None)
    assert (-9, 2) not in lines


def test_column_missing_from_all_sheets_raises(spark, rows):
    without_country_df = create_df(
        spark, [(1, "short", HEADERS[:-1])], INPUT_SCHEMAS["sheets"]
    )
    with pytest.raises(MissingColumnsError) as exc_info:
        sheets.union_sheets(without_country_df, rows)
    assert exc_info.value.columns == ["country"]


def test_check_headers_reports_missing_and_duplicate_columns(headers, rows):
    findings = {
        row[0]: row[1:] for row in collect_rows(sheets.check_headers(headers, rows))
    }
    missing = [
        "stock_code",
        "description",
        "quantity",
        "invoice_date",
        "customer_id",
        "country",
    ]
    assert findings[-3] == (missing, ["invoice_no", "unit_price"], 4, 1)
    assert findings[-5] == ([], [], 0, 0)


def test_coercion_failures_exclude_blank_cells_and_null_tokens(headers, rows):
    expected = [
        (-1, 6, "quantity", "6.5"),
        (-1, 6, "invoice_date", "45310"),
        (-1, 6, "unit_price", "1,200"),
        (-1, 6, "customer_id", "walk-in"),
        (-1, 7, "invoice_date", "2023-02-29"),
        (-1, 7, "unit_price", "1e9"),
    ]
    assert_same_rows(
        sheets.find_coercion_failures(sheets.union_sheets(headers, rows)), expected
    )


def test_normalize_frames_unions_inputs_with_different_headers_and_types(spark):
    sale = line(time="2024-03-10 02:30")
    string_df = create_df(spark, [as_cells(sale)], STRING_COLUMNS_SCHEMA).toDF(*HEADERS)
    typed_df = (
        create_df(spark, [sale])
        .toDF(*ALTERNATE_HEADERS)
        .selectExpr("1 AS `extra.column`", "*")
    )
    assert collect_rows(sheets.normalize_frames([string_df, typed_df])) == [sale, sale]
    with pytest.raises(MissingColumnsError):
        sheets.normalize_frames([string_df.drop("Price")])
