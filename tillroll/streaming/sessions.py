"""Incremental sessionisation of customer orders from invoice lines that may arrive out of order.

Spark's built-in session windows either drop late data or rewrite every session in every batch,
and they process all of a customer's lines in one task. This module buckets time into slots as
wide as the session gap. A customer's lines in a slot always share a session, so they are
pre-aggregated to at most one row per customer and slot. Each batch rewrites only affected sessions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.functions.dates import clock_micros
from tillroll.functions.lines import has_known_customer
from tillroll.functions.measures import (
    line_count,
    money_sum,
    total_orders,
    total_revenue,
)
from tillroll.operators.relational import union_by_name
from tillroll.streaming.ingest import new_clean_lines
from tillroll.streaming.runtime import StreamingJob
from tillroll.streaming.tables import KeyedTable, hash_bucket, hold_batch

SESSION_GAP_MINUTES = 30

_MICROS_PER_DAY = 86_400_000_000
_SESSION_KEY = ["customer_id", "session_start"]
_SLOT_KEY = ["customer_id", "slot", "invoice_no"]
_SESSIONS_SCHEMA = (
    "customer_id string, session_start timestamp_ntz, session_end timestamp_ntz, "
    "line_count bigint, total_orders bigint, total_revenue decimal(31,2)"
)
_INVOICE_SLOTS_SCHEMA = "customer_id string, slot bigint, invoice_no string"


def order_sessions(
    lines: DataFrame, location: str, gap_minutes: int = SESSION_GAP_MINUTES
) -> StreamingJob:
    """Build a job that sessionises known customers' orders, splitting on gaps over ``gap_minutes``."""
    spark = lines.sparkSession
    gap_micros = gap_minutes * 60_000_000
    customer_bucket = hash_bucket(spark, f"{location}/sessions", ["customer_id"])
    sessions_table = KeyedTable(
        spark,
        f"{location}/sessions",
        StructType.fromDDL(_SESSIONS_SCHEMA),
        _SESSION_KEY,
        customer_bucket,
    )
    day_bucket = _slot_to_epoch_day(F.col("slot"), gap_micros)
    slots_table = KeyedTable(
        spark,
        f"{location}/invoice_slots",
        StructType.fromDDL(_INVOICE_SLOTS_SCHEMA),
        _SLOT_KEY,
        day_bucket,
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_slots_df = hold_batch(
            _aggregate_invoice_slots(batch_df, gap_micros), f"{location}/arrived", spark
        )
        slots_table.upsert(new_slots_df, batch_id)
        new_spans_df = _merge_spans(new_slots_df, "customer_id", "slot")
        affected_df = _find_affected_spans(
            new_spans_df,
            sessions_table.read_matching(new_slots_df, ["customer_id"]),
            gap_micros,
        )
        spans_df = hold_batch(affected_df, f"{location}/touched", spark)
        sessions_table.upsert(
            _compute_session_changes(spans_df, slots_table, gap_micros), batch_id
        )

    changes_df = new_clean_lines(lines.filter(has_known_customer()))
    return StreamingJob(location, changes_df, upsert_batch, sessions_table.read)


def _aggregate_invoice_slots(clean_df: DataFrame, gap_micros: int) -> DataFrame:
    return clean_df.groupBy(
        "customer_id",
        _timestamp_to_slot("invoice_date", gap_micros).alias("slot"),
        "invoice_no",
    ).agg(
        F.min("invoice_date").alias("first_time"),
        F.max("invoice_date").alias("last_time"),
        line_count(),
        total_revenue(),
    )


def _find_affected_spans(
    new_spans_df: DataFrame, sessions_df: DataFrame, gap_micros: int
) -> DataFrame:
    """Return new spans and the existing sessions they merge with, each with its new ``session_start``."""
    existing_df = sessions_df.withColumnsRenamed(
        {"session_start": "first_time", "session_end": "last_time"}
    )
    spans_df = union_by_name(
        [
            new_spans_df.withColumn("held", F.lit(False)),
            existing_df.withColumn("held", F.lit(True)),
        ]
    )
    customer_window = Window.partitionBy("customer_id").orderBy("first_time")
    prev_max_end = F.max("last_time").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    idle_micros = clock_micros(F.col("first_time")) - clock_micros(prev_max_end)
    return (
        spans_df.withColumn(
            "opening",
            F.when(idle_micros <= gap_micros, None).otherwise(F.col("first_time")),
        )
        .withColumn("session_start", F.max("opening").over(customer_window))
        .withColumn(
            "untouched", F.bool_and("held").over(Window.partitionBy(_SESSION_KEY))
        )
        .filter(~F.col("untouched"))
    )


def _compute_session_changes(
    spans_df: DataFrame, slots_table: KeyedTable, gap_micros: int
) -> DataFrame:
    """Return upserts for the merged sessions and deletes for the existing sessions they supersede.

    An invoice can span two sessions that are being merged, so distinct orders are recounted. This
    reads only the invoice slots for the days that the affected sessions cover.
    """
    first_slot = _timestamp_to_slot("first_time", gap_micros)
    last_slot = _timestamp_to_slot("last_time", gap_micros)
    days_df = spans_df.select(
        F.explode(
            F.sequence(
                _slot_to_epoch_day(first_slot, gap_micros),
                _slot_to_epoch_day(last_slot, gap_micros),
            )
        )
    )
    slots_df = slots_table.read([row[0] for row in days_df.distinct().collect()])

    merged_df = _merge_spans(spans_df, *_SESSION_KEY)
    upserts_df = (
        merged_df.withColumn("slot", F.explode(F.sequence(first_slot, last_slot)))
        .join(slots_df, ["customer_id", "slot"])
        .groupBy(merged_df.columns)
        .agg(total_orders())
        .withColumns({"session_end": F.col("last_time"), "removed": F.lit(False)})
    )
    deletes_df = spans_df.filter(
        F.col("held") & (F.col("first_time") != F.col("session_start"))
    ).select(
        "customer_id",
        F.col("first_time").alias("session_start"),
        F.lit(True).alias("removed"),
    )
    return union_by_name([upserts_df, deletes_df])


def _merge_spans(spans_df: DataFrame, *keys: str) -> DataFrame:
    return spans_df.groupBy(*keys).agg(
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.sum("line_count").alias("line_count"),
        money_sum("total_revenue").alias("total_revenue"),
    )


def _timestamp_to_slot(timestamp_col: str, gap_micros: int) -> Column:
    micros = clock_micros(F.col(timestamp_col))
    return F.call_function(
        "div", micros - F.pmod(micros, gap_micros), F.lit(gap_micros)
    )


def _slot_to_epoch_day(slot: Column, gap_micros: int) -> Column:
    """Return the day on which a slot starts, as days since the Unix epoch."""
    return F.floor(slot * gap_micros / _MICROS_PER_DAY)
