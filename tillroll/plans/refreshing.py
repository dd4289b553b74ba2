"""Incrementally refresh published reports from the change log, without reading the clean table.

The log stores complete invoices, so subtracting the aggregated before images from the aggregated
after images gives exact deltas for revenue, units and orders. Customer counts are the exception
because customers span invoices. They are derived from a table of line counts per country and
customer, which is refreshed from the log in the same way.

Each table records its last applied change, so a refresh is idempotent and restartable.
A table that is missing or based on an earlier build of the clean table is fully rebuilt.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators import reports
from tillroll.operators.relational import union_by_name
from tillroll.operators.reports import REPORTS, Report
from tillroll.plans import change_log, publishing
from tillroll.plans.tables import CLEAN, CUSTOMER_LINES, report_table
from tillroll.session import run_concurrently
from tillroll.sources.warehouse import Partition, Table, Warehouse

_ADDITIVE_MEASURES = (
    "total_revenue",
    "total_spent",
    "total_quantity",
    "total_orders",
    "line_count",
)


def refresh_reports(
    warehouse: Warehouse,
    selected_reports: Sequence[Report] = REPORTS,
    single_file: bool = False,
) -> None:
    """Refresh each report's table and CSV export to match the result of a full rebuild."""
    warehouse.finish_pending(CLEAN)
    if any(report in reports.CUSTOMER_COUNT_REPORTS for report in selected_reports):
        _refresh_customer_lines(warehouse)
    incremental_tables = (
        table
        for table in map(report_table, selected_reports)
        if _can_refresh_incrementally(warehouse, table)
    )
    months_since = {
        last_applied: change_log.get_changed_months(
            change_log.read(warehouse, last_applied)
        )
        for last_applied in {
            warehouse.version(table).change for table in incremental_tables
        }
    }
    steps = [
        partial(_refresh_report, warehouse, r, months_since, single_file)
        for r in selected_reports
    ]
    run_concurrently(warehouse.spark, steps)


def read_monthly_report(warehouse: Warehouse) -> DataFrame:
    """Read the monthly report, with ``changed`` flagging the months in its latest restatement."""
    table = report_table(reports.monthly_sales)
    is_restated = table.within(warehouse.version(table).restated)
    return reports.monthly_sales.sort(
        warehouse.read(table).withColumn("changed", is_restated)
    )


def _refresh_customer_lines(warehouse: Warehouse) -> None:
    if not _can_refresh_incrementally(warehouse, CUSTOMER_LINES):
        publishing.store_customer_lines(warehouse)
    elif (changes := _read_pending_changes(warehouse, CUSTOMER_LINES)) is not None:
        existing_df = warehouse.read(CUSTOMER_LINES)
        counts = _apply_aggregate_deltas(
            existing_df, changes, reports.customer_lines, existing_df.columns[:-1]
        )
        counts = counts.filter(F.col("line_count") > 0)
        warehouse.replace_partitions(
            CUSTOMER_LINES, counts, [()], warehouse.version(CLEAN)
        )


def _refresh_report(
    warehouse: Warehouse,
    report: Report,
    months_since: Mapping[int, list[Partition]],
    single_file: bool,
) -> None:
    """Refresh one report. ``months_since`` maps a change number to the months changed after it."""
    table = report_table(report)
    if not _can_refresh_incrementally(warehouse, table):
        publishing.publish_report(warehouse, report, single_file)
        return
    if (changes := _read_pending_changes(warehouse, table)) is not None:
        months = months_since[warehouse.version(table).change]
        partitions = [()] if months and not table.partition_by else months
        report_df = _apply_aggregate_deltas(
            warehouse.read(table), changes, report.aggregate, report.keys
        )
        # Every line has positive revenue, so a group's total is zero exactly when it has no lines.
        report_df = report_df.filter(
            table.within(partitions) & (F.col(report.revenue_column) > 0)
        )
        if report in reports.CUSTOMER_COUNT_REPORTS:
            report_df = reports.recompute_non_additive_measure(
                report, report_df, warehouse.read(CUSTOMER_LINES)
            )
        version = warehouse.version(CLEAN)._replace(restated=partitions)
        warehouse.replace_partitions(table, report_df, partitions, version)
    publishing.export_report(warehouse, report, single_file)


def _can_refresh_incrementally(warehouse: Warehouse, table: Table) -> bool:
    warehouse.finish_pending(table)
    is_same_build = warehouse.version(table).build == warehouse.version(CLEAN).build
    return warehouse.holds(table) and is_same_build


def _read_pending_changes(warehouse: Warehouse, table: Table) -> DataFrame | None:
    last_applied = warehouse.version(table).change
    latest = warehouse.version(CLEAN).change
    return (
        change_log.read(warehouse, after=last_applied)
        if last_applied < latest
        else None
    )


def _apply_aggregate_deltas(
    existing_df: DataFrame,
    changes: DataFrame,
    aggregate: Callable[[DataFrame, Sequence[str]], DataFrame],
    group_keys: Sequence[str],
) -> DataFrame:
    """Add each change's after-image totals to the existing sums and subtract its before images."""
    measures = [name for name in existing_df.columns if name in _ADDITIVE_MEASURES]
    change_totals = aggregate(
        change_log.get_signed_lines(changes), ["change_no", "sign"]
    )
    deltas = change_totals.select(
        *group_keys, *((F.col("sign") * F.col(name)).alias(name) for name in measures)
    )
    combined_df = union_by_name([existing_df.select(*group_keys, *measures), deltas])
    return combined_df.groupBy(*group_keys).agg(
        *(F.sum(name).alias(name) for name in measures)
    )
