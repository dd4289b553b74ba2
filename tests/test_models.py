"""Tests for the models against simple baselines on a holdout period."""

import itertools
import random
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tests.support import (
    assert_same_rows,
    create_df,
    line,
    collect_rows,
    run_duckdb_sql,
)
from tillroll.models import (
    anomalies,
    customer_outlook,
    demand,
    segments,
)
from tillroll.models.fitting import fit_amount
from tillroll.operators.cleaning import clean_lines
from tillroll.queries.common import WITH_CLEAN
from tillroll.queries.customers import CUSTOMER_RFM_SQL

WITH_AGES = f"""{WITH_CLEAN},
aged AS (SELECT *, max(invoice_date::DATE) OVER () - invoice_date::DATE AS age FROM clean)"""


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def data_dir(request, data_root) -> str:
    return f"{data_root}/{request.param}"


def run(query, spark, data_dir: str, reference_sql: str) -> pd.DataFrame:
    """Run a query, check its non-model columns against the reference SQL and return the result."""
    result = query(spark, data_dir).toArrow()
    expected = run_duckdb_sql(data_dir, reference_sql)
    assert_same_rows(result.select(expected.column_names), expected)
    return result.to_pandas()


def mean_squared_error(actual: pd.Series, predicted: pd.Series | float) -> float:
    return float(
        np.mean(np.square(actual.to_numpy(float) - np.asarray(predicted, float)))
    )


def log_transform(amounts: pd.Series | pd.DataFrame):
    return np.log1p(amounts.astype(float))


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


@pytest.mark.parametrize("prices", [["1"], ["1.10"] * 7, ["9", "1", "1"]])
def test_customers_with_identical_features_share_a_segment(spark, prices):
    lines = [line(customer_id=str(i), price=price) for i, price in enumerate(prices)]
    segments_df = segments.segment_customers(clean_lines(create_df(spark, lines)))
    expected = [
        (str(i), sorted(set(prices)).index(price)) for i, price in enumerate(prices)
    ]
    assert_same_rows(segments_df.select("customer_id", "segment"), expected)


@pytest.mark.parametrize(
    ("model", "observed"),
    [
        (customer_outlook.repeat_purchase_scores, "bought_again"),
        (customer_outlook.spend_forecast, "actual_spent"),
        (demand.product_demand_forecast, "actual_quantity"),
        (demand.daily_orders_forecast, "actual_orders"),
    ],
)
def test_holdout_data_does_not_leak_into_predictions(spark, data_root, model, observed):
    lines = collect_rows(
        run_duckdb_sql(f"{data_root}/sf0.001", f"{WITH_AGES} FROM aged")
    )
    full_df = model(clean_lines(create_df(spark, [row[:8] for row in lines])))
    without_recent_weeks = [row[:8] for *row, age in lines if not 0 < age < 28]
    reduced_df = model(clean_lines(create_df(spark, without_recent_weeks)))
    assert_same_rows(reduced_df.drop(observed), full_df.drop(observed))


def test_forecast_without_holdout_continues_weekly_seasonality(spark):
    mondays = [datetime(2024, 1, 1) + timedelta(weeks=week) for week in range(8)]
    lines = [
        line(f"{monday} {order}", time=monday)
        for monday in mondays
        for order in range(3)
    ]
    forecast_df = demand.daily_orders_forecast(
        clean_lines(create_df(spark, lines)), holdout_days=0
    )
    days = [mondays[-1].date() + timedelta(days=offset) for offset in range(1, 29)]
    expected = [(day, 3.0 if day.weekday() == 0 else 0.0) for day in days]
    assert_same_rows(forecast_df.select("sale_date", "predicted_orders"), expected)


def test_fit_amount_extrapolates_beyond_training_range(spark):
    log_amount = F.log1p("id")
    predicted = fit_amount(spark.range(1, 101), [log_amount], log_amount)
    assert spark.range(1000, 1001).select(predicted).first()[0] == pytest.approx(
        1000, rel=0.02
    )


def test_training_data_covers_full_history(spark, monkeypatch):
    mondays = [datetime(2020, 1, 6) + timedelta(weeks=week) for week in range(205)]
    lines = [
        line(quantity=week, time=monday) for week, monday in enumerate(mondays, start=1)
    ]
    clean_df = clean_lines(create_df(spark, lines))
    training_sets = []

    def capture_training_set(training_df, *_):
        training_sets.append(training_df.collect())
        return F.lit(0.0)

    for module in (demand, customer_outlook):
        monkeypatch.setattr(module, "fit_amount", capture_training_set)
    demand.product_demand_forecast(clean_df)
    customer_outlook.spend_forecast(clean_df, horizon_days=84, holdout_days=0)

    weekly, quarterly = training_sets
    assert sorted(units for row in weekly for units in row.actuals) == list(
        range(5, 201)
    )
    assert all(row.weeks_on_sale == row.actuals[0] - 1 for row in weekly)
    trailing_year_sum = log_transform(pd.Series(range(145, 197))).sum()
    assert max(row.last_52 for row in weekly) == pytest.approx(trailing_year_sum)
    assert sum(row.actual_spent for row in quarterly) == sum(range(2, 206))


def test_duplicate_rows_do_not_affect_anomaly_scores(spark):
    lines = [line("1"), line("2"), line("3", price="50.00")]
    scored_df = anomalies.score_invoice_anomalies(create_df(spark, lines))
    assert_same_rows(
        anomalies.score_invoice_anomalies(create_df(spark, lines + lines[-1:] * 3)),
        scored_df,
    )
    assert collect_rows(
        scored_df.where("price_deviation > 0").select("invoice_no")
    ) == [("3",)]


def test_timing_deviation_wraps_around_midnight(spark):
    lines = [
        line(str(day), time=datetime(2024, 1, day, 23, 59)) for day in range(1, 31)
    ]
    lines += [
        line("just after", time="2024-02-01 00:01"),
        line("noon", time="2024-02-01 12:00"),
    ]
    flagged_df = anomalies.score_invoice_anomalies(create_df(spark, lines)).where(
        "abs(timing_deviation) > 1"
    )
    assert collect_rows(flagged_df.select("invoice_no")) == [("noon",)]


def test_invoices_are_scored_against_per_customer_baseline(spark):
    rng = random.Random(3)

    def make_invoice(
        invoice_no, customer, quantity, hour=10, price="2.00", codes="ABCD"
    ) -> list[tuple]:
        time = datetime(2024, 1, 1, hour) + timedelta(days=rng.randrange(300))
        units = (quantity + rng.randrange(2) for _ in codes)
        return [
            line(invoice_no, c, c, n, time, price, customer)
            for c, n in zip(codes, units)
        ]

    lines = [
        *(row for i in range(60) for row in make_invoice(f"small {i}", "kiosk", 2)),
        *(row for i in range(60) for row in make_invoice(f"large {i}", "chain", 20)),
        *make_invoice("value", "kiosk", 5000),
        *make_invoice("timing", "kiosk", 2, hour=3),
        *make_invoice("price", "chain", 2, price="20.00"),
        *make_invoice("novelty", "kiosk", 2, codes="WXYZ"),
    ]
    scored_df = anomalies.score_invoice_anomalies(clean_lines(create_df(spark, lines)))
    flagged_df = scored_df.where("needs_review").select("invoice_no", "main_reason")
    assert_same_rows(
        flagged_df,
        [(reason, reason) for reason in ("value", "timing", "price", "novelty")],
    )
