"""Hand-computed expected results for the queries' tie-breaking, null handling and boundaries.

Every input is written twice and mixed with invalid lines. Neither the duplicates nor the invalid
lines should affect the results.
"""

import math
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.support import (
    append_parquet_file,
    assert_same_rows,
    delivered,
    line,
    collect_rows,
)
from tillroll.queries import discover_queries
from tillroll.schemas import DELIVERED_LINES_SCHEMA

INVALID_LINES = [
    line(description=None, time="2030-01-01"),
    line(quantity=0, time="2030-01-01"),
    line(price="0.00", time="2030-01-01"),
    line(time=None),
]
parse_datetime = datetime.fromisoformat


def day(number: int) -> date:
    """Return the date for a day number, where day 1 is 2024-01-01."""
    return date(2024, 1, 1) + timedelta(days=number - 1)


def datetime_on_day(number: int, time: str = "10:00") -> datetime:
    return parse_datetime(f"{day(number)} {time}")


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name: str, lines: list[tuple], deliveries: tuple = ()):
        append_parquet_file(
            tmp_path / "invoice_lines.parquet", lines * 2 + INVALID_LINES
        )
        append_parquet_file(
            tmp_path / "delivered_lines.parquet", deliveries * 2, DELIVERED_LINES_SCHEMA
        )
        return discover_queries()[name](spark, str(tmp_path))

    return run_query


def test_return_matches_latest_sale_with_ties_broken_by_invoice_then_price(run):
    sales = [
        line("0", time=datetime_on_day(1)),
        line(None, time=datetime_on_day(2, "23:59"), price="0.10"),
        line("9", time=datetime_on_day(2, "23:59"), price="0.20"),
        line("10", time=datetime_on_day(2, "23:59"), price="3.00"),
        line("10", time=datetime_on_day(2, "23:59"), price="2.00"),
        line("5", time=datetime_on_day(4)),
        line("6", time=datetime_on_day(1), customer_id=""),
        line("7", None, time=datetime_on_day(1)),
    ]
    matches = {
        line("C1", quantity=-9, time=datetime_on_day(3, "00:00")): (
            "10",
            datetime_on_day(2, "23:59"),
            Decimal(2),
            1,
        ),
        line("8", quantity=-1, time=datetime_on_day(4)): (
            "5",
            datetime_on_day(4),
            Decimal(1),
            0,
        ),
        line("C3", quantity=-1, time=datetime_on_day(9)): (
            "5",
            datetime_on_day(4),
            Decimal(1),
            5,
        ),
    }
    unmatched = [
        line("C4", quantity=-1, time=datetime_on_day(1, "09:59")),
        line("C5", quantity=-1, customer_id=""),
        line("C6", None, quantity=-1),
        line("C7", "a", quantity=-1),
        line("C8", quantity=-1, customer_id="12"),
    ]
    matches |= dict.fromkeys(unmatched, (None,) * 4)
    write_off = line("C9", quantity=-1, price="0.00")
    result_df = run("match_returns_to_sales", [*sales, *matches, write_off])
    assert_same_rows(
        result_df, [return_line + sale for return_line, sale in matches.items()]
    )


def test_invoice_versions_order_by_arrival_then_delivery_and_include_voided_versions(
    run,
):
    deliveries = [
        delivered(9, "2024-02-01", line("1", quantity=2)),
        delivered(3, "2024-02-02", line("1", quantity=0)),
        delivered(2, "2024-02-02", line("1", quantity=2)),
        delivered(2, "2024-02-02", line("2", quantity=5)),
        delivered(2, "2024-02-02", line(None)),
    ]
    first_arrival = parse_datetime("2024-02-01")
    second_arrival = parse_datetime("2024-02-02")
    expected = [
        ("1", 1, None, None, first_arrival, 2, 2),
        ("1", 2, 9, first_arrival, second_arrival, 1, 2),
        ("1", 3, 2, second_arrival, second_arrival, 1, 2),
        ("1", 4, 3, second_arrival, None, 0, 0),
        ("2", 1, 2, second_arrival, None, 1, 5),
    ]
    lines = [line("1", "A"), line("1", "B"), line(None)]
    assert_same_rows(run("invoice_versions", lines, deliveries), expected)


def test_customer_report_changes_excludes_unchanged_customers(run):
    lines = [
        line("1", customer_id="loses it"),
        line("2", customer_id="same"),
        line("3", quantity=2, customer_id="splits it"),
        line(None, customer_id="no number"),
        line("5", customer_id="no number"),
        line("6", customer_id=""),
    ]
    updates = [
        line("1", customer_id="gains it"),
        line("2", "B", customer_id="same"),
        line("3", customer_id="splits it"),
        line("4", customer_id="splits it"),
        line("5", quantity=0, customer_id="no number"),
        line("6", quantity=7, customer_id=""),
        line(None, customer_id="never merged"),
    ]
    outdated = delivered(9, "2024-02-01", line("2", quantity=8, customer_id="same"))
    deliveries = [outdated, *(delivered(1, "2024-02-02", row) for row in updates)]
    expected = [
        ("loses it", "removed", 1, None, 1, None),
        ("gains it", "added", None, 1, None, 1),
        ("splits it", "changed", 1, 2, 2, 2),
        ("no number", "changed", 1, 0, 2, 1),
    ]
    assert_same_rows(run("customer_report_changes", lines, deliveries), expected)


def test_rfm_scores_count_strictly_lower_ranked_customers(run):
    lines = [
        line(None, time=datetime_on_day(1), customer_id="a"),
        line("1", time=datetime_on_day(5, "23:59"), price="4.00", customer_id="b"),
        line("2", time=datetime_on_day(5, "00:00"), price="4.00", customer_id="c"),
        line("3", time=datetime_on_day(2), customer_id="d"),
        line("4", time=datetime_on_day(9), customer_id="d"),
        line("5", time=datetime_on_day(10, "00:00"), customer_id=""),
    ]
    expected = [
        ("a", 9, 0, 1, 1, 1, 1),
        ("b", 5, 1, 4, 2, 2, 3),
        ("c", 5, 1, 4, 2, 2, 3),
        ("d", 1, 2, 2, 4, 4, 2),
    ]
    assert_same_rows(run("customer_rfm", lines), expected)


def test_abc_class_uses_cumulative_share_of_preceding_products(run):
    expected = [
        ("Z", "MUG", 75, 1, 75, "A"),
        ("B", "", 5, 2, 80, "A"),
        ("B", "MUG", 5, 3, 85, "B"),
        ("a", "MUG", 5, 4, 90, "B"),
        (None, "JUG", 5, 5, 95, "B"),
        (None, "MUG", 5, 6, 100, "C"),
    ]
    lines = [
        line("1", code, description, revenue)
        for code, description, revenue, *_ in expected
    ]
    assert_same_rows(run("product_abc_classes", lines), expected)


def test_price_history_uses_daily_mode_and_extends_periods_across_gaps(run):
    prices_by_day = {1: "221", 2: "23", 9: "2", 10: "1", 11: "2"}
    lines = [
        line(str(invoice_no), time=datetime_on_day(number), price=price)
        for number, prices in prices_by_day.items()
        for invoice_no, price in enumerate(prices)
    ]
    expected = [
        ("A", day(1), day(10), 2, 3),
        ("A", day(10), day(11), 1, 1),
        ("A", day(11), None, 2, 1),
    ]
    assert_same_rows(
        run("price_history", [*lines, *[lines[2]] * 5, line("1", None)]), expected
    )


def test_price_outliers_differ_from_lower_median_by_factor_of_five_or_more(run):
    prices = ["2.00", "2.01", "10.00", "11.00", "49.99", "50.00"]
    lines = [
        line(price=price, stock_code=code) for code in ("A", None) for price in prices
    ]
    result_df = run("price_outliers", [*lines, *[lines[5]] * 9])
    assert_same_rows(result_df, [(*lines[0], 10), (*lines[5], 10)])


def test_elasticity_requires_thirty_lines_with_varying_price_and_quantity(run):
    def make_sales(code, points, repeats) -> list[tuple]:
        return [
            line(str(n), code, quantity=q, price=p)
            for p, q in points
            for n in range(repeats)
        ]

    lines = [
        *make_sales("exact", [("1", 16), ("2", 4), ("4", 1)], 10),
        *make_sales("noisy", [("1", 2), ("1", 8), ("2", 1), ("2", 4)], 8),
        *make_sales("too few", [("1", 16), ("2", 4), ("4", 1)], 10)[1:],
        *make_sales("one price", [("1", 1), ("1", 2)], 15),
        *make_sales("one quantity", [("1", 1), ("2", 1)], 15),
        *make_sales(None, [("1", 2), ("2", 1)], 15),
    ]
    expected = [
        ("exact", 30, -2.0, math.log(16), 1.0),
        ("noisy", 32, -1.0, math.log(4), 0.2),
    ]
    assert_same_rows(run("price_elasticity", lines), expected)


def test_catalogue_picks_description_by_frequency_then_recency_then_sort_order(run):
    names_by_code = {
        "most": [("", 1), ("", 2), ("NEW", 3)],
        "latest": [("ALPHA", 1), ("OMEGA", 2)],
        "smallest": [("a", 1), ("B", 1)],
        None: [("NO CODE", 1)],
    }
    lines = [
        line("1", code, name, 2, datetime_on_day(n))
        for code, entries in names_by_code.items()
        for name, n in entries
    ]
    expected = [
        ("most", "", 2, datetime_on_day(1), datetime_on_day(3), 6, 6),
        ("latest", "OMEGA", 2, datetime_on_day(1), datetime_on_day(2), 4, 4),
        ("smallest", "B", 2, datetime_on_day(1), datetime_on_day(1), 4, 4),
    ]
    assert_same_rows(run("product_catalogue", [*lines, *[lines[2]] * 5]), expected)


def test_cohort_retention_uses_calendar_months_without_filling_gaps(run):
    purchases = {
        "a": ["2023-12-31 23:59", "2024-01-01 00:00", "2024-01-20", "2024-03-01"],
        "b": ["2023-12-01"],
        "c": ["2024-01-31"],
        "": ["2023-11-01"],
        None: ["2023-12-01"],
    }
    lines = [
        line(time=time, customer_id=customer)
        for customer, times in purchases.items()
        for time in times
    ]
    december = date(2023, 12, 1)
    january = date(2024, 1, 1)
    expected = [
        (december, 0, 2, 2, 2, 1.0),
        (december, 1, 2, 1, 2, 0.5),
        (december, 3, 2, 1, 1, 0.5),
        (january, 0, 1, 1, 1, 1.0),
    ]
    assert_same_rows(run("cohort_retention", lines), expected)


def test_rolling_active_customers_respects_window_boundaries(run):
    purchases = [("", 1), ("a", 2), ("a", 3), ("b", 2), (None, 95)]
    lines = [
        line(time=datetime_on_day(number), customer_id=customer)
        for customer, number in purchases
    ]
    actual = {
        row[0]: row[1:] for row in collect_rows(run("rolling_active_customers", lines))
    }
    expected = {
        1: (0, 0, 0, 0),
        2: (2, 2, 2, 2),
        3: (1, 2, 2, 2),
        8: (0, 2, 2, 2),
        9: (0, 1, 2, 2),
        29: (0, 0, 2, 2),
        30: (0, 0, 1, 2),
        91: (0, 0, 0, 2),
        92: (0, 0, 0, 1),
        93: (0, 0, 0, 0),
    }
    assert sorted(actual) == list(map(day, range(1, 96)))
    assert {number: actual[day(number)] for number in expected} == expected


def test_reorder_intervals_use_distinct_purchase_days_and_interpolated_median(run):
    purchase_days = {
        ("11", "A"): [1, 2, 4, 9, 19],
        ("11", "B"): [1, 3, 4, 11],
        ("11", "C"): [5],
    }
    purchase_days |= {("", "A"): [1, 2], ("11", None): [1, 2]}
    lines = [
        line(time, code, time=datetime_on_day(number, time), customer_id=customer)
        for (customer, code), day_numbers in purchase_days.items()
        for number in day_numbers
        for time in ("00:00", "23:59")
    ]
    expected = [("11", "A", 5, day(19), 3.5, 10), ("11", "B", 4, day(11), 2.0, 7)]
    assert_same_rows(run("reorder_intervals", lines), expected)


def test_trailing_totals_use_calendar_days_within_per_country_date_range(run):
    lines = [
        line("1", "A", time=datetime_on_day(1)),
        line("1", "B", time=datetime_on_day(1)),
        line(None, quantity=10, time=datetime_on_day(7)),
        line("2", quantity=100, time=datetime_on_day(29)),
        line("3", time=datetime_on_day(5), country=None),
    ]
    actual = {row[:2]: row[2:] for row in collect_rows(run("daily_sales_trend", lines))}
    expected = {
        1: (2, 1, 2, 2),
        7: (10, 0, 12, 12),
        8: (0, 0, 10, 12),
        14: (0, 0, 0, 12),
        28: (0, 0, 0, 12),
        29: (100, 1, 100, 110),
    }
    assert actual.pop((None, day(5))) == (1, 1, 1, 1) and len(actual) == 29
    assert {number: actual["Veldoria", day(number)] for number in expected} == expected


def test_monthly_growth_compares_only_with_exact_reference_month(run):
    expected = [
        ("Veldoria", 2023, 1, 10, None, None, 10, 1.0),
        ("Veldoria", 2023, 12, 20, None, None, 30, 1.0),
        ("Veldoria", 2024, 1, 30, 1.5, 3.0, 30, 0.75),
        ("Veldoria", 2024, 3, 5, None, None, 35, 1.0),
        (None, 2024, 1, 10, None, None, 10, 0.25),
        (None, 2024, 2, 5, 0.5, None, 15, 1.0),
    ]
    lines = [
        line(quantity=revenue, time=datetime(year, month, 1), country=country)
        for country, year, month, revenue, *_ in expected
    ]
    assert_same_rows(run("country_monthly_growth", lines), expected)


def test_invoice_conflicts_count_missing_countries_but_ignore_missing_customers(run):
    lines = [
        *(line("buyers", customer_id=customer) for customer in ("11", "12", "", None)),
        *(line("one buyer", customer_id=customer) for customer in ("11", "", None)),
        *(
            line("countries", customer_id=None, country=country)
            for country in ("", None)
        ),
        *(
            line("months", time=time)
            for time in ("2023-01-10 10:00", "2024-01-10 10:59")
        ),
        *(line("hours", time=datetime_on_day(1, time)) for time in ("10:59", "11:00")),
        *(line("one hour", time=datetime_on_day(number)) for number in (1, 2)),
        *(line(None, customer_id=customer) for customer in ("11", "12")),
    ]
    expected = [
        ("buyers", 4, 2, 1, 1, 1),
        ("countries", 2, 0, 2, 1, 1),
        ("months", 2, 1, 1, 2, 1),
        ("hours", 2, 1, 1, 1, 2),
    ]
    assert_same_rows(run("invoice_conflicts", lines), expected)


def test_association_rules_require_minimum_support_and_confidence(run):
    baskets = ["AB"] * 10 + ["A"] * 10 + ["B"] * 11 + ["CD"] * 9
    lines = [
        line(str(invoice_no), code)
        for invoice_no, codes in enumerate(baskets)
        for code in codes
    ]
    lines += [
        line(None, "C"),
        line(None, "D"),
        line("0", "A", quantity=2),
        line("no code", None),
    ]
    assert_same_rows(
        run("association_rules", lines), [(["A"], "B", 10, 0.25, 0.5, 0.5 * 40 / 21)]
    )


def test_write_offs_use_lower_median_price_and_exclude_refunds(run):
    lines = [
        *(line(price=price) for price in "1249"),
        *(line("2", "A", "damaged", quantity, price="0") for quantity in (-3, -4)),
        line("3", "A", None, -1, None, "0"),
        line("4", "UNSOLD", "lost", -5, price="0"),
        line("C5", "A", "damaged", -9),
    ]
    expected = [
        ("A", "damaged", 2, 7, 2, 14),
        ("A", None, 1, 1, 2, 2),
        ("UNSOLD", "lost", 1, 5, None, None),
    ]
    assert_same_rows(run("stock_write_offs", lines), expected)


def test_canonical_spelling_is_chosen_by_line_count_then_sort_order(run):
    lines = [
        line("1", "a", "red mug", country="Veldoria"),
        line("2", "A", "red mug", 2, country=None),
        line("3", "B", " RED\tMUG", 50, country="Vel doria"),
    ]
    expected = [
        ("stock_code", "a", "A", 1, 1),
        ("description", " RED\tMUG", "red mug", 1, 50),
    ]
    assert_same_rows(run("spelling_variants", [*lines, *[lines[2]] * 5]), expected)


def test_column_dependencies_treat_null_as_a_value_and_count_duplicate_rows(
    spark, tmp_path
):
    customer_countries = [
        ("a", "X"),
        ("a", "X"),
        ("a", None),
        ("a", ""),
        (None, "X"),
        (None, "Y"),
        ("", "Y"),
    ]
    append_parquet_file(
        tmp_path / "invoice_lines.parquet",
        [line(customer_id=a, country=b) for a, b in customer_countries],
    )
    rows = collect_rows(discover_queries()["column_dependencies"](spark, str(tmp_path)))
    actual = {row[:2]: row[2:] for row in rows}
    assert len(actual) == len(rows) == 56
    assert actual["customer_id", "country"] == (3, 2, 3, pytest.approx(4 / 7))
    assert actual["country", "customer_id"] == (4, 2, 2, pytest.approx(5 / 7))
    assert actual["country", "quantity"] == (4, 0, 0, 1.0)
