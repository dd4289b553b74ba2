"""Tests for returns, revenue trends and audits against simulations and hand-computed results."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.support import assert_same_rows, create_df, line
from tillroll.operators import audits, customers, returns, trends
from tillroll.operators.cleaning import clean_lines


def test_reversed_sales_match_lifo_simulation(spark):
    rng = random.Random(2)
    lines = []
    stacks = defaultdict(list)
    reversed_units = Counter()
    for step in range(600):
        customer, quantity = rng.choice(["1", "1", "2", "", None]), rng.randint(-6, 7)
        time = datetime(2024, 1, 1) + timedelta(hours=step)
        lines.append(
            line(str(step), quantity=quantity, time=time, customer_id=customer)
        )
        stack = stacks[customer] if customer else []
        stack += [lines[-1]] * quantity
        reversed_units.update(stack.pop() for _ in range(min(-quantity, len(stack))))

    expected = [
        (*sale, units, Decimal(units)) for sale, units in reversed_units.items()
    ]
    assert_same_rows(
        returns.reversed_sales(create_df(spark, lines + lines[:50])), expected
    )


def test_later_purchase_does_not_offset_excess_return(spark):
    quantity_by_day = {
        "2024-01-01": 2,
        "2024-01-02": -3,
        "2024-01-03": -4,
        "2024-01-04": 9,
    }
    early_return_lines = [
        line(quantity=quantity, time=day) for day, quantity in quantity_by_day.items()
    ]
    same_day_lines = [line(quantity=quantity, customer_id="12") for quantity in (-5, 5)]
    actual_df = returns.excess_returns(
        create_df(spark, early_return_lines + same_day_lines)
    )
    assert_same_rows(actual_df, [("11", "A", date(2024, 1, 2), 5, 4)])


def test_revenue_bridge_reconciles_month_over_month(spark):
    lines = [
        line("1", "kept", quantity=10, price="2.00", time="2023-12-05"),
        line("1", "lost", quantity=1, price="7.00", time="2023-12-05"),
        line("2", "kept", quantity=15, price="3.00", time="2024-01-05"),
        line("2", None, quantity=1, price="4.00", time="2024-01-05"),
        line("3", "kept", quantity=1, price="3.00", time="2024-03-05"),
    ]
    expected = [
        (2023, 12, 0, 27, 0, 0.0, 0.0, 27),
        (2024, 1, 27, 4, -7, 10.0, 15.0, 49),
        (2024, 3, 0, 3, 0, 0.0, 0.0, 3),
    ]
    assert_same_rows(
        trends.revenue_bridge(clean_lines(create_df(spark, lines))), expected
    )


def test_second_purchase_curve_censors_recent_customers(spark):
    purchase_days = {
        "quick": [1, 3, 4],
        "slow": [1, 11],
        "gone": [1],
        "new": [15],
        None: [20],
    }
    lines = [
        line(time=datetime(2024, 1, day), customer_id=customer)
        for customer in purchase_days
        for day in purchase_days[customer]
    ]
    curve_df = customers.second_purchase_curve(create_df(spark, lines))
    assert_same_rows(curve_df, [(2024, 2, 1, 4, 0.25), (2024, 10, 1, 2, 0.625)])


def test_detects_drift_when_prices_are_exported_in_cents(spark):
    prices = {
        "2024-01-10": ["2", "3", "4", "50"],
        "2024-02-10": ["200", "300", "400", "5000"],
    }
    lines = [line(time=day, price=price) for day in prices for price in prices[day]]
    drift_df = audits.monthly_drift(
        create_df(spark, [*lines, line(time="2024-04-10"), line(time=None)])
    )
    assert drift_df.count() == 5
    assert_same_rows(
        drift_df.filter("drift > 0"), [(2024, 2, "unit_price", 1.0, "over 100", 1.0)]
    )
