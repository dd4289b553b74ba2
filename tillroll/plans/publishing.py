"""Publish reports and chart data from the clean table, and verify the published reports."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.lines import has_known_customer
from tillroll.functions.measures import money_sum_or_zero
from tillroll.operators import reports
from tillroll.operators.charts import chart_points
from tillroll.operators.relational import union_by_name
from tillroll.operators.reports import REPORTS, Report
from tillroll.operators.skew import coalesce_input_splits
from tillroll.plans.summaries import log_preview, log_shape
from tillroll.plans.tables import (
    CHART_POINTS,
    CLEAN,
    CUSTOMER_LINES,
    RAW,
    VERIFICATION,
    read_raw_table,
    report_table,
)
from tillroll.session import run_concurrently
from tillroll.sources.database import Database
from tillroll.sources.report_csv import read_report_csv, write_report_csv
from tillroll.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def publish_reports(warehouse: Warehouse, single_file: bool = False) -> None:
    """Overwrite the table and CSV export of each of the five reports."""
    log_shape("The clean table", warehouse.read(CLEAN))
    steps = [
        partial(publish_report, warehouse, report, single_file) for report in REPORTS
    ]
    run_concurrently(
        warehouse.spark, [*steps, partial(store_customer_lines, warehouse)]
    )


def publish_report(
    warehouse: Warehouse, report: Report, single_file: bool = False
) -> None:
    """Compute a report once, write it to its table and export that table to CSV."""
    clean_df = warehouse.read(CLEAN)
    report_df = report.aggregate(
        coalesce_input_splits(clean_df) if report is reports.top_products else clean_df
    )
    warehouse.replace(report_table(report), report_df, warehouse.version(CLEAN))
    export_report(warehouse, report, single_file)


def store_customer_lines(warehouse: Warehouse) -> None:
    """Overwrite the line counts that keep customer metrics exact during incremental refreshes."""
    counts = reports.customer_lines(coalesce_input_splits(warehouse.read(CLEAN)))
    warehouse.replace(CUSTOMER_LINES, counts, warehouse.version(CLEAN))


def export_report(
    warehouse: Warehouse, report: Report, single_file: bool = False
) -> None:
    """Overwrite a report's CSV export from its table in report sort order, and log a preview."""
    report_df = warehouse.read(report_table(report))
    write_report_csv(
        report_df, warehouse.csv_folder(report.name), report.order(), single_file
    )
    log_preview(f"The published {report.name}", report.sort(report_df), 10)


def read_reports(warehouse: Warehouse) -> DataFrame:
    """Return the union of the five stored reports."""
    return reports.union_reports(
        {r.name: warehouse.read(report_table(r)) for r in REPORTS}
    )


def copy_to_database(warehouse: Warehouse, database: Database) -> None:
    """Overwrite the raw, clean and report tables in a reporting database."""
    database.replace_table(RAW.name, read_raw_table(warehouse))
    for table in (CLEAN, *map(report_table, REPORTS)):
        database.replace_table(table.name, warehouse.read(table))


def store_charts(warehouse: Warehouse) -> None:
    """Overwrite the chart data, deriving it from the CSV exports to match what consumers see."""
    points = chart_points(
        _read_csv_export(warehouse, reports.sales_by_country),
        _read_csv_export(warehouse, reports.top_products),
        _read_csv_export(warehouse, reports.monthly_sales),
        _read_csv_export(warehouse, reports.hourly_sales),
    )
    warehouse.replace(CHART_POINTS, points)


def verify_reports(warehouse: Warehouse) -> bool:
    """Reconcile each report with its CSV export and the clean table, and store the results.

    Returns whether all reports passed, and raises if an output is missing. Order counts are not
    reconciled, since an invoice can belong to several groups.
    """
    metric_dfs = [_expected_revenues(warehouse.read(CLEAN))]
    for report in REPORTS:
        metric_dfs.append(
            _row_count_and_revenue(
                report, "table", warehouse.read(report_table(report))
            )
        )
        metric_dfs.append(
            _row_count_and_revenue(report, "csv", _read_csv_export(warehouse, report))
        )
    metric_names = (
        "table_rows",
        "csv_rows",
        "table_revenue",
        "csv_revenue",
        "clean_revenue",
    )
    totals_match = (
        (F.col("table_rows") == F.col("csv_rows"))
        & (F.col("table_revenue") == F.col("clean_revenue"))
        & (F.col("csv_revenue") == F.col("clean_revenue"))
    )
    results_df = (
        union_by_name(metric_dfs)
        .groupBy("report")
        .agg(*(F.max(name).alias(name) for name in metric_names))
    )
    warehouse.replace(VERIFICATION, results_df.withColumn("passed", totals_match))

    failed_reports = [
        row.report for row in warehouse.read(VERIFICATION).collect() if not row.passed
    ]
    if failed_reports:
        log.error("Verification failed for %s", ", ".join(failed_reports))
    else:
        log.info("Verification passed")
    return not failed_reports


def _read_csv_export(warehouse: Warehouse, report: Report) -> DataFrame:
    return read_report_csv(
        warehouse.spark, warehouse.csv_folder(report.name), report.schema
    )


def _row_count_and_revenue(report: Report, prefix: str, df: DataFrame) -> DataFrame:
    return df.agg(
        F.lit(report.name).alias("report"),
        F.count("*").alias(f"{prefix}_rows"),
        money_sum_or_zero(report.revenue_column).alias(f"{prefix}_revenue"),
    )


def _expected_revenues(clean_df: DataFrame) -> DataFrame:
    """Sum expected revenue per report in one scan. The customer summary omits unknown customers."""
    revenue = F.col("revenue")
    revenue_by_report = {report.name: revenue for report in REPORTS}
    revenue_by_report[reports.customer_summary.name] = F.when(
        has_known_customer(), revenue
    )
    totals = clean_df.agg(
        *(
            money_sum_or_zero(amount).alias(name)
            for name, amount in revenue_by_report.items()
        )
    )
    return totals.unpivot([], list(revenue_by_report), "report", "clean_revenue")
