"""Analytics for known customers: RFM scores, cohorts, activity and repeat purchases.

To avoid skew, lines are aggregated to one row per customer and day or month before any window
function, so the largest customer costs no more than one who buys every day.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import month_index
from tillroll.functions.lines import (
    has_known_customer,
    has_stock_code,
    sale_date,
    sale_day_number,
)
from tillroll.functions.measures import (
    money_sum,
    sum_or_zero,
    total_customers,
    total_orders,
    total_revenue,
)
from tillroll.functions.text import empty_as_null
from tillroll.operators.relational import join_skewed_aggregate, largest, union_by_name
from tillroll.operators.running import exact_percentiles
from tillroll.schemas import MONEY_TOTAL_TYPE, MONTH_KEY_COLUMNS
from tillroll.scratch import materialize

_QUINTILES = {f"p{percent}": percent for percent in (20, 40, 60, 80)}


def rfm_metrics(clean: DataFrame) -> DataFrame:
    """Return recency (as of the latest sale overall), order count and spend per known customer."""
    customers = materialize(
        clean.groupBy("customer_id").agg(
            F.max(sale_day_number()).alias("last_day"),
            total_orders(),
            money_sum("revenue").alias("total_spent"),
        ),
        "buyers",
    )
    recency_days = (largest(customers, "last_day") - F.col("last_day")).alias(
        "recency_days"
    )
    known_customers = customers.filter(has_known_customer())
    return known_customers.select(
        "customer_id", recency_days, "total_orders", "total_spent"
    )


def rfm_scores(clean: DataFrame) -> DataFrame:
    """Score each RFM metric from 1 to 5 by the share of customers who rank strictly lower.

    A score is one plus the number of exact quintile thresholds exceeded. Scoring needs only these
    twelve thresholds, which avoids sorting or joining the customer rows.
    """
    customers = rfm_metrics(clean)
    metrics = {
        "recency_score": -F.col("recency_days").cast(MONEY_TOTAL_TYPE),
        "frequency_score": F.col("total_orders").cast(MONEY_TOTAL_TYPE),
        "monetary_score": F.col("total_spent"),
    }
    values = customers.withColumns(metrics).unpivot(
        [], list(metrics), "score_name", "merit"
    )
    quintiles = exact_percentiles(values, ["score_name"], "merit", _QUINTILES)
    thresholds = dict(
        quintiles.select("score_name", F.array(*_QUINTILES)).take(len(metrics))
    )

    def score_metric(name: str) -> Column:
        exceeded = (
            (metrics[name] > threshold).cast("int")
            for threshold in thresholds.get(name, [])
        )
        return sum(exceeded, F.lit(1))

    return customers.withColumns({name: score_metric(name) for name in metrics})


def cohort_retention(clean: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first-purchase month."""
    activity = (
        clean.filter(has_known_customer())
        .groupBy(
            "customer_id", F.make_date("year", "month", F.lit(1)).alias("active_month")
        )
        .agg(money_sum("revenue").alias("revenue"))
        .withColumn(
            "cohort_month",
            F.min("active_month").over(Window.partitionBy("customer_id")),
        )
    )
    months_since = _to_month_index(F.col("active_month")) - _to_month_index(
        F.col("cohort_month")
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        activity.groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count("*").alias("active_customers"), total_revenue())
        .select(
            "cohort_month",
            "months_since",
            cohort_size.alias("cohort_size"),
            "active_customers",
            "total_revenue",
            (F.col("active_customers") / cohort_size).alias("retention"),
        )
    )


def new_vs_returning_sales(clean: DataFrame) -> DataFrame:
    """Aggregate monthly sales by ``buyer_type``. A customer is new throughout their first month."""
    orders = materialize(
        clean.withColumn("customer_id", empty_as_null(F.col("customer_id")))
        .groupBy("customer_id", *MONTH_KEY_COLUMNS, "invoice_no")
        .agg(money_sum("revenue").alias("revenue")),
        "monthly-orders",
    )
    month = month_index(F.col("year"), F.col("month"))
    first_months = orders.groupBy("customer_id").agg(F.min(month).alias("first_month"))
    buyer_type = (
        F.when(F.isnull("customer_id"), "unknown")
        .when(month == F.col("first_month"), "new")
        .otherwise("returning")
    )
    return (
        join_skewed_aggregate(orders, first_months, "customer_id", "left")
        .groupBy(*MONTH_KEY_COLUMNS, buyer_type.alias("buyer_type"))
        .agg(total_revenue(), total_orders(), total_customers())
    )


def rolling_active_customers(
    sales: DataFrame, window_days: Sequence[int] = (1, 7, 28, 90)
) -> DataFrame:
    """Return exact daily counts of known customers active in each trailing window.

    A purchase opens an activity interval that ends at window expiry or the customer's next
    purchase. A cumulative sum of interval starts and ends avoids a distinct count per day.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("day")
    days_to_next = F.lead("day").over(customer_window) - F.col("day")
    purchases = materialize(
        sales.select("customer_id", sale_day_number().alias("day"))
        .distinct()
        .withColumn("gap", F.least(days_to_next, F.lit(max(window_days))))
        .groupBy("day", "gap")
        .agg(F.count_if(has_known_customer()).alias("customers")),
        "purchase-gaps",
    )
    first_day, last_day = purchases.agg(F.min("day"), F.max("day")).first()
    calendar = purchases.sparkSession.range(
        first_day or 0, 0 if last_day is None else last_day + 1
    )

    col_names = {days: f"customers_{days}d" for days in window_days}
    starts = purchases.select(
        "day", *(F.col("customers").alias(name) for name in col_names.values())
    )
    ends = [
        purchases.select(
            (F.col("day") + F.least("gap", F.lit(days))).alias("day"),
            (-F.col("customers")).alias(name),
        )
        for days, name in col_names.items()
    ]
    # An unpartitioned window is safe here: there is only one row per calendar day.
    cumulative_window = Window.orderBy("day")
    return (
        union_by_name(
            [calendar.select(F.col("id").cast("int").alias("day")), starts, *ends]
        )
        .filter(F.col("day") <= F.lit(last_day))
        .groupBy("day")
        .agg(*(sum_or_zero(name).alias(name) for name in col_names.values()))
        .select(
            F.date_from_unix_date("day").alias("sale_date"),
            *(
                F.sum(name).over(cumulative_window).alias(name)
                for name in col_names.values()
            ),
        )
    )


def reorder_intervals(sales: DataFrame) -> DataFrame:
    """Return the median and max gap between purchase days per customer and reordered product."""
    keys = ["customer_id", "stock_code"]
    previous_day = F.lag("sale_date").over(
        Window.partitionBy(keys).orderBy("sale_date")
    )
    return (
        sales.filter(has_known_customer() & has_stock_code())
        .select(*keys, sale_date())
        .distinct()
        .withColumn("gap", F.datediff("sale_date", previous_day))
        .filter(F.col("gap").isNotNull())
        .groupBy(keys)
        .agg(
            (F.count("*") + 1).alias("purchase_days"),
            F.max("sale_date").alias("last_purchase"),
            F.median("gap").alias("median_gap_days"),
            F.max("gap").alias("max_gap_days"),
        )
    )


def second_purchase_curve(sales: DataFrame) -> DataFrame:
    """Estimate the cumulative second-purchase rate by elapsed days, per first-purchase year.

    Uses the Kaplan-Meier estimator. Customers without a second purchase are right-censored at the
    latest sale, so recently acquired customers are not treated as churned.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("day_number")
    customers = materialize(
        sales.select("customer_id", sale_day_number())
        .distinct()
        .withColumn("next_day", F.lead("day_number").over(customer_window))
        .groupBy("customer_id")
        .agg(
            F.min("day_number").alias("first_day"),
            F.min("next_day").alias("second_day"),
            F.max("day_number").alias("last_day"),
        ),
        "buyers",
    )
    duration = F.coalesce("second_day", F.lit(largest(customers, "last_day"))) - F.col(
        "first_day"
    )
    cohort_year = F.year(F.date_from_unix_date("first_day")).alias("cohort_year")
    cohort_window = Window.partitionBy("cohort_year")
    survival = F.product(1 - F.col("customers_back") / F.col("customers_waiting"))
    return (
        customers.filter(has_known_customer())
        .groupBy(cohort_year, duration.alias("days_waited"))
        .agg(F.count("*").alias("ended"), F.count("second_day").alias("customers_back"))
        .withColumn(
            "customers_waiting",
            F.sum("ended").over(cohort_window.orderBy(F.desc("days_waited"))),
        )
        .withColumn(
            "share_back", 1 - survival.over(cohort_window.orderBy("days_waited"))
        )
        .filter(F.col("customers_back") > 0)
        .drop("ended")
    )


def _to_month_index(date: Column) -> Column:
    return month_index(F.year(date), F.month(date))
