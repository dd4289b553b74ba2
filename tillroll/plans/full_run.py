"""End-to-end pipeline: load, profile, clean, publish the reports and derive the chart data.

Each step fully overwrites its output, so it is safe to rerun. A completed step writes a marker
under the run ID and is skipped when the run is resumed with that ID.
"""

import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.measures import money_sum_or_zero
from tillroll.operators.relational import union_by_name
from tillroll.operators.reports import REPORTS
from tillroll.plans.cleaning import store_clean_table, store_profile
from tillroll.plans.loading import load_workbooks
from tillroll.plans.publishing import (
    copy_to_database,
    publish_report,
    store_charts,
    store_customer_lines,
)
from tillroll.plans.tables import CLEAN, resolve_raw_table, read_raw_table, report_table
from tillroll.session import run_concurrently
from tillroll.sources import files
from tillroll.sources.database import Database
from tillroll.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

Step = Callable[[], object]
Stage = Mapping[str, Step]


def workbooks_to_reports(
    warehouse: Warehouse, folder: str, run_id: str | None = None
) -> None:
    """Run the pipeline on a folder of workbooks. Pass an interrupted run's ID to resume it."""
    load_step = partial(load_workbooks, warehouse, folder)
    run_stages(warehouse, build_report_stages(warehouse, load_step), run_id)


def build_report_stages(
    warehouse: Warehouse,
    load_step: Step,
    database: Database | None = None,
    single_file: bool = False,
) -> list[Stage]:
    """Build the stages, each a set of independent steps. ``load_step`` populates the raw table."""
    export_stage = {"charts": partial(store_charts, warehouse)}
    if database is not None:
        export_stage["database"] = partial(copy_to_database, warehouse, database)
    return [
        {"load": load_step},
        {
            "profile": lambda: store_profile(warehouse, read_raw_table(warehouse)),
            "clean": lambda: store_clean_table(warehouse, read_raw_table(warehouse)),
        },
        {
            **{
                r.name: partial(publish_report, warehouse, r, single_file)
                for r in REPORTS
            },
            "customer_lines": partial(store_customer_lines, warehouse),
        },
        export_stage,
    ]


def run_stages(
    warehouse: Warehouse, stages: Sequence[Stage], run_id: str | None = None
) -> None:
    """Run the stages in order, skipping completed steps. No later stage starts after a failure."""
    run_id = run_id or uuid.uuid4().hex
    log.info("Starting run %s", run_id)

    def run_once(name: str, step: Step) -> None:
        marker_path = f"{warehouse.location}/runs/{run_id}/{name}.done"
        if files.exists(warehouse.spark, marker_path):
            log.info("Skipping %s, which is finished", name)
            return
        step()
        files.write_marker(warehouse.spark, marker_path)

    for stage in stages:
        run_concurrently(
            warehouse.spark, [partial(run_once, *step) for step in stage.items()]
        )


def output_totals(warehouse: Warehouse) -> DataFrame:
    """Return the row count and total revenue of each output table, for comparing runs."""
    outputs = [
        ("raw", resolve_raw_table(warehouse), F.lit(None)),
        ("clean", CLEAN, money_sum_or_zero("revenue")),
        *(
            (r.name, report_table(r), money_sum_or_zero(r.revenue_column))
            for r in REPORTS
        ),
    ]
    return union_by_name(
        warehouse.read(table).agg(
            F.lit(name).alias("output_name"),
            F.count("*").alias("row_count"),
            revenue.alias("total_revenue"),
        )
        for name, table, revenue in outputs
    )
