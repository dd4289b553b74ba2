"""Repeat purchase and spend predictions for known customers.

Both models train on historical snapshots, taken one horizon apart back to the first sale. Each
snapshot pairs a customer's point-in-time features with their spend over the following horizon.
Training uses no data after the cutoff, which is ``holdout_days`` before the latest sale.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.lines import has_known_customer, sale_day_number
from tillroll.functions.measures import money_sum, money_sum_or_zero
from tillroll.models.fitting import fit_amount, fit_logistic_regression
from tillroll.scratch import materialize

HORIZON_DAYS = 90


def repeat_purchase_scores(
    sales: DataFrame, horizon_days: int = HORIZON_DAYS, holdout_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return purchase probability and actual outcome for the ``horizon_days`` after the cutoff."""
    train_df, scoring_df = _build_snapshots(sales, horizon_days, holdout_days)
    bought_again = F.col("actual_spent") > 0
    return scoring_df.select(
        "customer_id",
        "recency_days",
        bought_again.alias("bought_again"),
        fit_logistic_regression(
            train_df, _build_features(horizon_days), bought_again
        ).alias("probability"),
    )


def spend_forecast(
    clean: DataFrame, horizon_days: int = HORIZON_DAYS, holdout_days: int = HORIZON_DAYS
) -> DataFrame:
    """Return spend for the horizon before the cutoff, and actual and predicted spend after it."""
    train_df, scoring_df = _build_snapshots(clean, horizon_days, holdout_days)
    predicted = fit_amount(
        train_df, _build_features(horizon_days), F.log1p("actual_spent")
    )
    return scoring_df.select(
        "customer_id",
        "previous_spent",
        "actual_spent",
        predicted.alias("predicted_spent"),
    )


def _build_snapshots(
    lines: DataFrame, horizon_days: int, holdout_days: int
) -> tuple[DataFrame, DataFrame]:
    """Return training snapshots, whose label windows end by the cutoff, and the cutoff snapshot."""
    visits = materialize(
        lines.groupBy("customer_id", sale_day_number()).agg(
            money_sum("revenue").alias("spent")
        ),
        "visits",
    )
    first_day, last_day = (
        visits.agg(F.min("day_number"), F.max("day_number")).na.fill(0).first()
    )
    cutoff = last_day - holdout_days
    origins = [cutoff, *range(cutoff - horizon_days, first_day - 1, -horizon_days)]

    age_days = F.col("origin") - F.col("day_number")
    spent = F.col("spent")
    is_observed = age_days >= 0
    is_recent = age_days.between(0, horizon_days - 1)
    snapshots = materialize(
        visits.filter(has_known_customer())
        .withColumn("origin", F.explode(F.lit(origins)))
        .filter(age_days >= -horizon_days)
        .groupBy("customer_id", "origin")
        .agg(
            F.min(F.when(is_observed, age_days)).alias("recency_days"),
            F.max(age_days).alias("tenure_days"),
            F.count_if(is_observed).alias("visits"),
            F.count_if(is_recent).alias("recent_visits"),
            F.avg(F.when(is_observed, F.log1p(spent))).alias("usual_log_spend"),
            money_sum_or_zero(F.when(is_recent, spent)).alias("previous_spent"),
            money_sum_or_zero(F.when(~is_observed, spent)).alias("actual_spent"),
        )
        .filter(F.col("visits") > 0),
        "snapshots",
    )
    is_at_cutoff = F.col("origin") == cutoff
    return snapshots.filter(~is_at_cutoff), snapshots.filter(is_at_cutoff)


def _build_features(horizon_days: int) -> list[Column]:
    # Add one horizon to the tenure so a new customer's first visit does not inflate the visit rate.
    visits_per_day = F.col("visits") / (F.col("tenure_days") + horizon_days)
    missed_visits = F.col("recency_days") * visits_per_day
    return [
        F.log(visits_per_day),
        F.log1p(missed_visits),
        F.log1p("recency_days"),
        F.log1p("recent_visits"),
        F.log1p("previous_spent"),
        F.col("usual_log_spend"),
    ]
