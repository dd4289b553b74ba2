"""Invoice anomaly detection against per-customer baselines."""

import math

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillroll.functions.lines import has_invoice, has_stock_code
from tillroll.functions.measures import total_revenue
from tillroll.functions.text import empty_as_null
from tillroll.operators.cleaning import clean_lines_minimal_shuffle
from tillroll.operators.products import median_prices
from tillroll.operators.relational import join_null_safe, union_by_name
from tillroll.scratch import materialize

REVIEW_THRESHOLD = 5.0

_FEATURES = ("value", "breadth", "price", "timing", "novelty")
# Time of day is encoded cyclically, so that 23:59 is close to 00:01.
_MEASURES = ("value", "breadth", "price", "novelty", "clock_x", "clock_y")
# Typical prices and repeat purchases are never anomalous, so only positive deviations count.
_ONE_SIDED_FEATURES = ("price", "novelty")
# Prior strength: each customer's baseline is smoothed with this many average invoices.
_PRIOR_INVOICES = 3
_MIN_VARIANCE = 1e-4


def score_invoice_anomalies(
    raw: DataFrame, review_threshold: float = REVIEW_THRESHOLD
) -> DataFrame:
    """Score each invoice by its deviation from the customer's other invoices.

    Five features are compared: invoice value, line count, largest deviation from a product's
    median price, time of day, and share of products on none of the customer's other invoices.
    Each ``<feature>_deviation`` is a z-score, and ``score`` is their Euclidean norm. Unknown
    customers are treated as a single customer, and an invoice with multiple customer ids is
    scored once per customer.
    """
    invoices = materialize(_build_invoice_features(raw), "invoice-traits")
    global_stats = invoices.agg(
        *(F.struct(F.avg(m), F.var_pop(m)).alias(m) for m in _MEASURES)
    ).first()
    customer_stats = invoices.groupBy("customer_id").agg(
        (F.count("*") - 1).alias("other_invoices"),
        *(F.sum(measure).alias(f"{measure}_sum") for measure in _MEASURES),
        *(
            F.sum(F.col(measure) ** 2).alias(f"{measure}_squares")
            for measure in _MEASURES
        ),
    )
    deviations = join_null_safe(
        invoices, materialize(customer_stats, "habits"), ["customer_id"]
    ).select(
        "invoice_no",
        "customer_id",
        "invoice_date",
        "line_count",
        "total_revenue",
        "other_invoices",
        *(
            _deviation(feature, global_stats).alias(f"{feature}_deviation")
            for feature in _FEATURES
        ),
    )
    squares = {feature: F.col(f"{feature}_deviation") ** 2 for feature in _FEATURES}
    # Round so that floating-point error from summation order cannot break ties between features.
    rounded_squares = {
        feature: F.round(square, 9) for feature, square in squares.items()
    }
    top_feature = F.greatest(
        *(
            F.struct(sq, F.lit(name).alias("trait"))
            for name, sq in rounded_squares.items()
        )
    )
    score = F.sqrt(sum(squares.values()))
    return deviations.withColumns(
        {
            "score": score,
            "main_reason": top_feature.trait,
            "needs_review": score >= review_threshold,
        }
    )


def _build_invoice_features(raw: DataFrame) -> DataFrame:
    """Return one row per invoice and customer, with its totals and the five features."""
    customer_id = empty_as_null(F.col("customer_id"))
    clean = materialize(
        clean_lines_minimal_shuffle(raw).drop("description", "country"), "clean-lines"
    )
    sales = clean.filter(has_invoice()).withColumn("customer_id", customer_id)
    # Hash invoice numbers, since min/max on strings would force a sort-based aggregation.
    invoice_hash = F.xxhash64("invoice_no")
    novel_code_counts = (
        sales.filter(has_stock_code())
        .groupBy("customer_id", "stock_code")
        .agg(
            F.min(invoice_hash).alias("invoice"),
            (F.min(invoice_hash) == F.max(invoice_hash)).alias("once"),
        )
        .filter("once")
        .groupBy("customer_id", "invoice")
        .agg(F.count("*").alias("novel_codes"))
    )
    price_gap = F.abs(F.log("unit_price") - F.log("median_price"))
    # Pass only prices through the join, since it shuffles an invoice's lines across all partitions.
    price_gaps = sales.join(median_prices(clean), "stock_code").select(
        "invoice_no", "customer_id", price_gap.alias("price_gap")
    )
    invoices = (
        union_by_name([sales, price_gaps.filter(F.col("price_gap") > 0)])
        .groupBy("invoice_no", "customer_id")
        .agg(
            F.min("invoice_date").alias("invoice_date"),
            F.count("quantity").alias("line_count"),
            total_revenue(),
            F.zeroifnull(F.max("price_gap")).alias("price"),
        )
        .withColumn("invoice", invoice_hash)
    )
    angle = (F.hour("invoice_date") + F.minute("invoice_date") / 60) * (math.tau / 24)
    return join_null_safe(
        invoices, novel_code_counts, ["customer_id", "invoice"], "left"
    ).withColumns(
        {
            "value": F.log1p("total_revenue"),
            "breadth": F.log("line_count"),
            "clock_x": F.cos(angle),
            "clock_y": F.sin(angle),
            "novelty": F.zeroifnull("novel_codes") / F.col("line_count"),
        }
    )


def _deviation(feature: str, global_stats: Row) -> Column:
    """Return the feature's leave-one-out z-score, so an outlier cannot skew its own baseline."""
    if feature == "timing":
        x, y = F.col("clock_x"), F.col("clock_y")
        (mean_x, variance_x), (mean_y, variance_y) = (
            _compute_customer_baseline(f"clock_{axis}", global_stats) for axis in "xy"
        )
        angle = F.atan2(mean_x * y - mean_y * x, mean_x * x + mean_y * y)
        return angle / F.sqrt(variance_x + variance_y)
    mean, variance = _compute_customer_baseline(feature, global_stats)
    z_score = (F.col(feature) - mean) / F.sqrt(variance)
    return (
        F.greatest(z_score, F.lit(0.0)) if feature in _ONE_SIDED_FEATURES else z_score
    )


def _compute_customer_baseline(
    measure: str, global_stats: Row
) -> tuple[Column, Column]:
    """Return the smoothed mean and variance of a measure over the customer's other invoices."""
    value = F.col(measure)
    prior_mean = global_stats[measure][0] or 0.0
    prior_variance = max(global_stats[measure][1] or 0.0, _MIN_VARIANCE)
    weight = F.col("other_invoices") + _PRIOR_INVOICES
    mean = (F.col(f"{measure}_sum") - value + _PRIOR_INVOICES * prior_mean) / weight
    prior_squares = _PRIOR_INVOICES * (prior_variance + prior_mean**2)
    variance = (
        F.col(f"{measure}_squares") - value**2 + prior_squares
    ) / weight - mean**2
    # Floor the variance so small changes do not yield huge z-scores for very consistent customers.
    return mean, F.greatest(variance, F.lit(prior_variance / 4))
