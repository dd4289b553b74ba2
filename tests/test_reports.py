"""Tests for profiling, cleaning, the five reports and the charts against hand-computed values."""

from collections import Counter
from decimal import Decimal

import pytest

from tests.samples import SAMPLE_LINES, EDGE_CASE_LINES
from tests.support import assert_same_rows, create_df, line, collect_rows
from tillroll import schemas
from tillroll.operators import charts, cleaning, profiling, reports


@pytest.fixture
def raw(spark):
    return create_df(spark, SAMPLE_LINES)


@pytest.fixture
def clean(raw):
    return cleaning.clean_lines(raw)


def test_profile_counts_null_as_distinct_but_not_invalid(raw):
    null_counts = dict(zip(schemas.LINE_COLUMNS, [1, 0, 1, 2, 1, 2, 3, 1]))
    assert dict(collect_rows(profiling.profile(raw))) == {
        "total_rows": 15,
        "duplicate_rows": 2,
        "invalid_quantity": 2,
        "invalid_price": 2,
        **{f"missing_{name}": count for name, count in null_counts.items()},
        "unique_invoices": 12,
        "unique_products": 3,
        "unique_customers": 5,
        "unique_countries": 4,
    }


def test_cleaning_drops_duplicate_and_invalid_lines(raw, clean):
    expected = [SAMPLE_LINES[index] for index in (0, 2, 3, 4, 5, 7, 14)]
    assert clean.dtypes == [
        (f.name, f.dataType.simpleString()) for f in schemas.CLEAN_LINES_SCHEMA
    ]
    assert_same_rows(clean.select(*schemas.LINE_COLUMNS), expected)
    assert collect_rows(cleaning.cleaning_audit(raw, clean)) == [(15, 7, 8)]


def test_rejected_line_gets_first_matching_reason(raw):
    reason_counts = Counter(
        row[-1] for row in collect_rows(cleaning.rejected_lines(raw))
    )
    assert reason_counts == {
        "duplicate": 2,
        "no_description": 1,
        "bad_quantity": 3,
        "bad_price": 1,
        "no_date": 1,
    }


def test_clean_and_rejected_lines_reconcile_with_raw_table(spark):
    raw_df = create_df(spark, EDGE_CASE_LINES)
    combined_rows = collect_rows(cleaning.clean_lines(raw_df)) + collect_rows(
        cleaning.rejected_lines(raw_df)
    )
    assert_same_rows([row[:8] for row in combined_rows], EDGE_CASE_LINES)


EXPECTED_REPORTS = {
    "sales_by_country": [
        ("UK", Decimal("29.50"), 3, 3),
        ("Bermuda", Decimal("5.00"), 1, 0),
        ("France", Decimal("3.75"), 1, 1),
        (None, Decimal("1.25"), 0, 1),
    ],
    "top_products": [
        ("B", 'FRAME, 7"', 2, Decimal("20.00")),
        ("A", "MUG", 7, Decimal("8.75")),
        ("M", "", 1, Decimal("7.00")),
        ("A", "MUG RED", 3, Decimal("3.75")),
    ],
    "monthly_sales": [(2010, 12, Decimal("12.50"), 1), (2011, 1, Decimal("27.00"), 4)],
    "customer_summary": [
        ("11", 2, Decimal("16.25"), Decimal("5.416667")),
        ("12", 1, Decimal("7.00"), Decimal("7.000000")),
        ("13", 0, Decimal("1.25"), Decimal("1.250000")),
    ],
    "hourly_sales": [
        (8, 1, Decimal("2.50")),
        (9, 2, Decimal("13.75")),
        (10, 2, Decimal("15.00")),
        (11, 1, Decimal("7.00")),
        (12, 0, Decimal("1.25")),
    ],
}


@pytest.mark.parametrize("report", reports.REPORTS, ids=lambda report: report.name)
def test_report_returns_expected_rows_in_order_despite_duplicate_loads(
    spark, clean, report
):
    loaded_twice_df = cleaning.clean_lines(
        create_df(spark, SAMPLE_LINES + SAMPLE_LINES[::-1])
    )
    assert report(clean).schema.simpleString() == report.schema.simpleString()
    assert collect_rows(report(clean)) == EXPECTED_REPORTS[report.name]
    assert collect_rows(report(loaded_twice_df)) == EXPECTED_REPORTS[report.name]


def test_rollup_distinguishes_null_country_from_subtotal(clean):
    rollup = {row[:4]: row[4:] for row in collect_rows(reports.sales_rollup(clean))}
    assert rollup["total", None, None, None] == (Decimal("39.50"), 5, 4)
    assert rollup["country", None, None, None] == (Decimal("1.25"), 0, 1)


def test_top_countries_breaks_ties_by_name_with_nulls_last(spark):
    names = [None, *"kjihgfedcba"]
    clean_df = cleaning.clean_lines(
        create_df(spark, [line(country=name) for name in names])
    )
    top_countries_df = charts.top_countries(reports.sales_by_country(clean_df))
    assert [country for country, _ in collect_rows(top_countries_df)] == list(
        "abcdefghij"
    )


def test_charts_keep_duplicate_labels_separate_and_drop_unplottable_rows(spark):
    one = Decimal("1.00")
    two = Decimal("2.00")
    prefix = "X" * 35
    monthly_rows = [(2024, 10, one, 1), (2024, 2, two, 1), (2024, None, two, 1)]
    points_df = charts.chart_points(
        create_df(
            spark,
            [("UK", None, 1, 1), (None, one, 1, 1)],
            schemas.SALES_BY_COUNTRY_SCHEMA,
        ),
        create_df(
            spark,
            [("A", prefix + "1", 1, one), ("A", prefix + "2", 1, two)],
            schemas.TOP_PRODUCTS_SCHEMA,
        ),
        create_df(spark, monthly_rows, schemas.MONTHLY_SALES_SCHEMA),
        create_df(
            spark,
            [(10, 2, None), (9, 1, one), (11, None, one)],
            schemas.HOURLY_SALES_SCHEMA,
        ),
    )
    expected = [
        ("top_10_countries", 1, None, one),
        ("top_10_countries", 2, "UK", None),
        ("top_10_products", 1, prefix, two),
        ("top_10_products", 2, prefix, one),
        ("monthly_revenue_trend", 1, "2024-02", two),
        ("monthly_revenue_trend", 2, "2024-10", one),
        ("orders_by_hour", 1, "9", one),
        ("orders_by_hour", 2, "10", two),
    ]
    assert_same_rows(points_df, expected)
