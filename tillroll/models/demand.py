"""Four-week forecasts of units per product and of orders per country."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.lines import has_stock_code, sale_day_number
from tillroll.functions.measures import sum_or_zero, total_orders, total_quantity
from tillroll.models.fitting import fit_amount
from tillroll.operators.relational import largest
from tillroll.scratch import materialize

HORIZON_WEEKS = 4

# A product's features are its mean log demand over the last week, month, quarter and year.
_LOOKBACK_WEEKS = (1, 4, 13, 52)

_HORIZON_DAYS = 7 * HORIZON_WEEKS
_QUARTER_DAYS = 91
_YEAR_DAYS = 364
# A country's own weekday distribution outweighs the global prior once it has this many orders.
_RHYTHM_PRIOR_ORDERS = 200


def product_demand_forecast(
    clean: DataFrame, holdout_weeks: int = HORIZON_WEEKS
) -> DataFrame:
    """Return four weeks of predicted and actual units per stock code.

    The forecast starts ``holdout_weeks`` before the latest week. One global model learns the
    weights of recent and long-term demand, since most products sell too rarely to fit their own.
    Training examples use rolling forecast origins, four weeks apart and going back to the first
    sale, so each earlier week contributes to one label.
    """
    monday = (sale_day_number() - F.weekday("invoice_date")).alias("monday")
    weeks = materialize(
        clean.groupBy("stock_code", monday).agg(total_quantity()), "weeks"
    )
    first_test_week = largest(weeks, "monday") - 7 * holdout_weeks

    weeks_ahead = (F.col("monday") - F.col("origin")) / 7
    units = F.col("total_quantity")
    actuals = (
        sum_or_zero(F.when(weeks_ahead == week, units)) for week in range(HORIZON_WEEKS)
    )
    snapshots = materialize(
        _with_forecast_origins(weeks.filter(has_stock_code()), first_test_week)
        .groupBy("stock_code", "origin")
        .agg(
            F.max(-weeks_ahead).alias("weeks_on_sale"),
            F.array(*actuals).alias("actuals"),
            *(
                sum_or_zero(F.when(weeks_ahead.between(-n, -1), F.log1p(units))).alias(
                    f"last_{n}"
                )
                for n in _LOOKBACK_WEEKS
            ),
        )
        .filter(F.col("weeks_on_sale") > 0),
        "snapshots",
    )

    is_holdout = F.col("origin") == first_test_week
    features = [
        F.col(f"last_{n}") / F.least("weeks_on_sale", F.lit(n)) for n in _LOOKBACK_WEEKS
    ]
    label = (
        sum(F.log1p(F.col("actuals")[week]) for week in range(HORIZON_WEEKS))
        / HORIZON_WEEKS
    )
    predicted = fit_amount(snapshots.filter(~is_holdout), features, label)
    return (
        snapshots.filter(is_holdout)
        .select("*", F.posexplode("actuals").alias("week", "actual_quantity"))
        .select(
            "stock_code",
            F.date_from_unix_date(F.col("origin") + 7 * F.col("week")).alias(
                "week_start"
            ),
            "actual_quantity",
            predicted.alias("predicted_quantity"),
        )
    )


def daily_orders_forecast(
    sales: DataFrame, holdout_days: int = _HORIZON_DAYS
) -> DataFrame:
    """Return 28 days of predicted and actual orders per country.

    The forecast begins with the last ``holdout_days`` of the data. Each country's expected total
    is allocated to days according to its weekday distribution.
    """
    days = materialize(
        sales.groupBy("country", sale_day_number()).agg(total_orders()), "days"
    )
    first_test_day = largest(days, "day_number") - holdout_days + 1
    days = days.withColumn("ahead", F.col("day_number") - first_test_day)

    offset = F.col("ahead")
    by_weekday = F.array(
        *(_orders((offset < 0) & (F.pmod(offset, 7) == day)) for day in range(7))
    )
    overall = days.agg(
        by_weekday.alias("by_weekday"), _seasonal_ratio().alias("season")
    ).first()
    num_orders = sum(overall.by_weekday)
    global_shares = [
        orders / num_orders if num_orders else 1 / 7 for orders in overall.by_weekday
    ]

    # Average the last four weeks with a seasonally adjusted estimate from the last quarter.
    expected_total = _orders(offset.between(-_HORIZON_DAYS, -1))
    if overall.season is not None:
        seasonal_estimate = _orders(offset.between(-_QUARTER_DAYS, -1)) * overall.season
        expected_total = (expected_total + seasonal_estimate) / 2

    weekday_share = (
        F.col("by_weekday")[offset % 7]
        + _RHYTHM_PRIOR_ORDERS * F.lit(global_shares)[offset % 7]
    ) / (F.col("past_orders") + _RHYTHM_PRIOR_ORDERS)
    return (
        days.filter(F.col("country").isNotNull())
        .groupBy("country")
        .agg(
            F.min(offset).alias("first_seen"),
            _orders(offset < 0).alias("past_orders"),
            by_weekday.alias("by_weekday"),
            expected_total.alias("expected_total"),
            F.array(*(_orders(offset == day) for day in range(_HORIZON_DAYS))).alias(
                "actuals"
            ),
        )
        .filter(F.col("first_seen") < 0)
        .select("*", F.posexplode("actuals").alias("ahead", "actual_orders"))
        .select(
            "country",
            F.date_from_unix_date(offset + first_test_day).alias("sale_date"),
            "actual_orders",
            (F.col("expected_total") / HORIZON_WEEKS * weekday_share).alias(
                "predicted_orders"
            ),
        )
    )


def _with_forecast_origins(weeks: DataFrame, latest: int) -> DataFrame:
    """Explode each week into one row per forecast ``origin`` whose label or features use it.

    A product's first week is included for all later origins, to record that the product exists.
    """
    monday = F.col("monday")
    # Each window partition has one row per week, regardless of the product's sales volume.
    is_first_week = monday == F.min(monday).over(Window.partitionBy("stock_code"))
    max_offset = F.floor((latest - monday + _HORIZON_DAYS - 1) / _HORIZON_DAYS)
    lookback_cutoff = F.ceil(
        (latest - monday - 7 * max(_LOOKBACK_WEEKS)) / _HORIZON_DAYS
    )
    min_offset = F.when(is_first_week, 0).otherwise(
        F.greatest(lookback_cutoff, F.lit(0))
    )
    return (
        weeks.withColumn("nearest", min_offset)
        .filter(max_offset >= 0)
        .withColumn("back", F.explode(F.sequence("nearest", max_offset)))
        .withColumn("origin", (latest - _HORIZON_DAYS * F.col("back")).cast("int"))
    )


def _seasonal_ratio() -> Column:
    """Return last year's ratio of forecast-period to prior-quarter orders, or null if unknown."""
    last_year_offset = F.col("ahead") + _YEAR_DAYS
    ratio = F.try_divide(
        _orders(last_year_offset.between(0, _HORIZON_DAYS - 1)),
        _orders(last_year_offset.between(-_QUARTER_DAYS, -1)),
    )
    return F.when(F.min(last_year_offset) <= -_QUARTER_DAYS, ratio)


def _orders(condition: Column) -> Column:
    return sum_or_zero(F.when(condition, F.col("total_orders")))
