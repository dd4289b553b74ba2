"""Dataset-level data quality checks: inconsistent spellings and month-over-month drift."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import month_index, month_parts
from tillroll.functions.lines import has_date, has_known_customer
from tillroll.functions.measures import line_count, total_revenue
from tillroll.functions.text import fold_spelling
from tillroll.operators.relational import join_skewed_aggregate, union_by_name
from tillroll.scratch import materialize

# Reports group by these columns, so a spelling variant splits one group into two.
SPELLING_CHECK_COLUMNS = ["stock_code", "description", "country"]

_MISSING = "(missing)"


def spelling_variants(clean: DataFrame) -> DataFrame:
    """Find values that differ from a more frequent value only in case or whitespace.

    ``usual_value`` is the most frequent spelling, with ties broken by the smallest value.
    """
    spellings = materialize(
        clean.unpivot("revenue", SPELLING_CHECK_COLUMNS, "column_name", "value")
        .filter(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(line_count(), total_revenue())
        .withColumn("folded", fold_spelling(F.col("value"))),
        "spellings",
    )
    group_keys = ["column_name", "folded"]
    usual_value = F.min_by("value", F.struct(-F.col("line_count"), "value")).alias(
        "usual_value"
    )
    canonical = spellings.groupBy(group_keys).agg(
        usual_value, F.count("*").alias("spellings")
    )
    return (
        join_skewed_aggregate(
            spellings, canonical.filter(F.col("spellings") > 1), group_keys
        )
        .filter(F.col("value") != F.col("usual_value"))
        .select("column_name", "value", "usual_value", "line_count", "total_revenue")
    )


def monthly_drift(raw: DataFrame) -> DataFrame:
    """Measure each month's distribution drift from the previous calendar month.

    ``drift`` is the total variation distance for a feature (``trait``): the share of rows that
    must change bucket for the months to match. ``main_bucket`` has the largest change in share.
    """
    timestamp = F.col("invoice_date")
    features = {
        "country": F.col("country"),
        "hour": F.hour(timestamp),
        "buyer": F.when(has_known_customer(), "known"),
        "quantity": _magnitude_bucket(F.col("quantity")),
        "unit_price": _magnitude_bucket(F.col("unit_price")),
    }
    buckets = (
        F.coalesce(c.cast("string"), F.lit(_MISSING)).alias(n)
        for n, c in features.items()
    )
    counts = materialize(
        raw.filter(has_date())
        .select(
            month_index(F.year(timestamp), F.month(timestamp)).alias("period"), *buckets
        )
        .unpivot("period", list(features), "trait", "bucket")
        .groupBy("period", "trait", "bucket")
        .count(),
        "buckets",
    )
    totals = counts.groupBy("period", "trait").agg(F.sum("count").alias("rows"))
    shares = join_skewed_aggregate(counts, totals, ["period", "trait"]).select(
        "period", "trait", "bucket", (F.col("count") / F.col("rows")).alias("share")
    )
    previous_month = shares.withColumns(
        {"period": F.col("period") + 1, "share": -F.col("share")}
    )

    largest_shift = F.min(F.struct(-F.abs("change"), "bucket", "change"))
    return (
        union_by_name([shares, previous_month])
        .groupBy("period", "trait", "bucket")
        .agg(
            F.sum("share").alias("change"),
            F.bool_or(F.col("share") > 0).alias("in_this_month"),
            F.bool_or(F.col("share") < 0).alias("in_month_before"),
        )
        .groupBy("period", "trait")
        .agg(
            (F.sum(F.abs("change")) / 2).alias("drift"),
            largest_shift.bucket.alias("main_bucket"),
            largest_shift.change.alias("main_change"),
            (F.bool_or("in_this_month") & F.bool_or("in_month_before")).alias(
                "has_both_months"
            ),
        )
        .filter("has_both_months")
        .select(
            *month_parts(F.col("period")),
            "trait",
            "drift",
            "main_bucket",
            "main_change"
        )
    )


def _magnitude_bucket(number: Column) -> Column:
    """Bucket by order of magnitude to expose misplaced decimal points and unit changes."""
    return (
        F.when(number <= 0, "up to 0")
        .when(number <= 1, "up to 1")
        .when(number <= 10, "up to 10")
        .when(number <= 100, "up to 100")
        .when(number > 100, "over 100")
    )
