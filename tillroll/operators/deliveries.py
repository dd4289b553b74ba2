"""Merge logic and change tracking for incremental deliveries of new, late and corrected invoices.

A delivery contains complete invoices. Rows with the same invoice number, arrival time and
delivery id form one version of that invoice. Versions are ordered by time, then by id.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import calendar_parts
from tillroll.functions.lines import (
    has_invoice,
    has_known_customer,
    is_sale,
    line_revenue,
)
from tillroll.functions.measures import money_sum, money_sum_or_zero
from tillroll.operators.cleaning import with_sale_columns
from tillroll.operators.relational import join_null_safe, union_by_name
from tillroll.operators.running import Aggregate, with_running_aggregates
from tillroll.schemas import LINE_COLUMNS, MONEY_TOTAL_TYPE, MONTH_KEY_COLUMNS
from tillroll.scratch import materialize

VERSION_COLUMNS = ("received_at", "delivery_id")

_VERSION_KEY = ("invoice_no", "valid_from", "delivery_id")


def latest_versions(delivered: DataFrame) -> DataFrame:
    """Return the latest version (``received_at``, ``delivery_id``) of each delivered invoice."""
    versions = (
        delivered.filter(has_invoice())
        .select("invoice_no", *VERSION_COLUMNS)
        .distinct()
    )
    latest = versions.groupBy("invoice_no").agg(
        F.max(F.struct(*VERSION_COLUMNS)).alias("version")
    )
    return materialize(latest.select("invoice_no", "version.*"), "latest-versions")


def drop_superseded_versions(latest: DataFrame, merged: DataFrame) -> DataFrame:
    """Drop versions in ``latest`` that are older than an already ``merged`` version."""
    existing = merged.select(
        "invoice_no", F.struct(*VERSION_COLUMNS).alias("merged_version")
    )
    stale = latest.join(existing, "invoice_no").filter(
        F.struct(*VERSION_COLUMNS) < F.col("merged_version")
    )
    current = latest.join(
        stale.select("invoice_no").distinct(), "invoice_no", "left_anti"
    )
    return materialize(current, "current-versions")


def get_replacement_lines(delivered: DataFrame, latest: DataFrame) -> DataFrame:
    """Return the clean lines of the ``latest`` versions. Voided invoices produce no rows."""
    sales = delivered.filter(is_sale()).select(*VERSION_COLUMNS, *LINE_COLUMNS)
    # The join co-locates duplicates, so deduplicating afterwards needs no second shuffle.
    current = sales.join(
        latest, ["invoice_no", *VERSION_COLUMNS], "left_semi"
    ).distinct()
    return with_sale_columns(current.select(*LINE_COLUMNS))


def deduplicate_delivered_lines(delivered: DataFrame) -> DataFrame:
    """Deduplicate valid delivered lines, keeping the earliest arrival as ``first_received_at``."""
    first_received_at = F.min("received_at").alias("first_received_at")
    lines = delivered.filter(is_sale()).groupBy(*LINE_COLUMNS).agg(first_received_at)
    return with_sale_columns(lines)


def customer_changes(clean: DataFrame, delivered: DataFrame) -> DataFrame:
    """Return known customers whose order count or spend would change if deliveries were merged."""

    def aggregate_orders(lines: DataFrame) -> DataFrame:
        customer_lines = lines.filter(has_known_customer())
        return customer_lines.groupBy("customer_id", "invoice_no").agg(
            money_sum("revenue").alias("spent")
        )

    def build_metrics(state: str) -> list[Column]:
        in_state = F.col(f"is_{state}")
        orders = F.when(F.bool_or(in_state), F.count_if(in_state & has_invoice()))
        spent = money_sum(F.when(in_state, F.col("spent")))
        return [orders.alias(f"{state}_orders"), spent.alias(f"{state}_spent")]

    latest = latest_versions(delivered)
    existing = (
        aggregate_orders(clean)
        .join(latest, "invoice_no", "left")
        .withColumns({"is_old": F.lit(True), "is_new": F.isnull("delivery_id")})
    )
    incoming = aggregate_orders(get_replacement_lines(delivered, latest)).withColumn(
        "is_new", F.lit(True)
    )
    has_changed = (F.col("old_orders") != F.col("new_orders")) | (
        F.col("old_spent") != F.col("new_spent")
    )
    change_type = (
        F.when(F.isnull("old_spent"), "added")
        .when(F.isnull("new_spent"), "removed")
        .when(has_changed, "changed")
    )
    return (
        union_by_name([existing, incoming])
        .groupBy("customer_id")
        .agg(*build_metrics("old"), *build_metrics("new"))
        .withColumn("change_type", change_type)
        .filter(F.col("change_type").isNotNull())
        .select(
            "customer_id",
            "change_type",
            "old_orders",
            "new_orders",
            "old_spent",
            "new_spent",
        )
    )


def version_lines(lines: DataFrame) -> DataFrame:
    """Return lines that have an invoice number, with ``revenue`` set only for valid sales."""
    revenue = F.when(is_sale(), line_revenue()).alias("revenue")
    return lines.filter(has_invoice()).select(*VERSION_COLUMNS, *LINE_COLUMNS, revenue)


def version_totals(distinct_version_lines: DataFrame) -> DataFrame:
    """Return the sale line count and revenue per invoice version. Both can be zero."""
    return distinct_version_lines.groupBy("invoice_no", *VERSION_COLUMNS).agg(
        F.count("revenue").alias("line_count"),
        money_sum_or_zero("revenue").alias("total_revenue"),
    )


def invoice_history(raw: DataFrame, delivered: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of every invoice. ``raw`` supplies the initial versions."""
    return _with_validity_intervals(
        version_totals(version_lines(union_by_name([raw, delivered])).distinct())
    )


def monthly_restatements(raw: DataFrame, delivered: DataFrame) -> DataFrame:
    """Return the revenue added and removed per delivery date and sale month.

    A version's revenue is added on arrival and reversed when it is superseded, so a month's
    changes reconcile its originally published revenue with its revenue after all deliveries.
    """
    invoices = materialize(
        delivered.select("invoice_no").distinct(), "delivered-invoices"
    )
    originals = raw.join(invoices, "invoice_no", "left_semi")
    lines = materialize(
        version_lines(union_by_name([originals, delivered])).distinct(), "version-lines"
    )
    amounts = (
        lines.filter(is_sale())
        .withColumns(
            {
                "valid_from": F.col("received_at"),
                **calendar_parts(F.col("invoice_date")),
            }
        )
        .groupBy(*_VERSION_KEY, *MONTH_KEY_COLUMNS)
        .agg(money_sum("revenue").alias("revenue"))
    )
    intervals = join_null_safe(
        amounts, _with_validity_intervals(version_totals(lines)), _VERSION_KEY
    )

    def sum_revenue(event: str) -> Column:
        return money_sum_or_zero(F.when(F.col("event") == event, F.col("revenue")))

    return (
        intervals.unpivot(
            [*MONTH_KEY_COLUMNS, "revenue"], ["valid_from", "valid_to"], "event", "time"
        )
        .filter(F.col("time").isNotNull())
        .groupBy(F.col("time").cast("date").alias("received_date"), *MONTH_KEY_COLUMNS)
        .agg(
            sum_revenue("valid_from").alias("added_revenue"),
            sum_revenue("valid_to").alias("removed_revenue"),
            (sum_revenue("valid_from") - sum_revenue("valid_to"))
            .cast(MONEY_TOTAL_TYPE)
            .alias("revenue_change"),
        )
    )


def _with_validity_intervals(versions: DataFrame) -> DataFrame:
    # Sort newest first, so the rows preceding a version are the ones that superseded it.
    history = with_running_aggregates(
        versions,
        list(map(F.desc_nulls_last, VERSION_COLUMNS)),
        {
            "count": Aggregate(F.sum, F.lit(1)),
            "arrival": Aggregate(F.min, F.col("received_at")),
        },
        ["invoice_no"],
    )
    return history.select(
        "invoice_no",
        (F.col("overall_count") - F.col("running_count") + 1)
        .cast("int")
        .alias("version_no"),
        "delivery_id",
        F.col("received_at").alias("valid_from"),
        F.col("earlier_arrival").alias("valid_to"),
        "line_count",
        "total_revenue",
    )
