"""Process erasure requests by removing customer IDs from a warehouse while retaining their sales.

IDs are set to null without adding or dropping rows, so monthly revenue is unchanged. The job is
idempotent and restartable. It covers the raw and clean tables, the reports and their CSV exports,
the change log, the lineage table and the quarantine tables of typed lines. It does not cover the
star schema, bad staging lines or external copies, and later deliveries can reintroduce an ID.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.lines import has_known_customer
from tillroll.operators import reports
from tillroll.operators.key_sets import KeySet
from tillroll.operators.relational import union_by_name
from tillroll.plans import tables
from tillroll.plans.publishing import export_report
from tillroll.plans.refreshing import refresh_reports
from tillroll.plans.tables import CUSTOMER_LINES, report_table
from tillroll.scratch import materialize, release
from tillroll.session import run_concurrently
from tillroll.sources.warehouse import Partition, Table, Warehouse

log = logging.getLogger(__name__)

_LINE_TABLES = (
    tables.CLEAN,
    tables.CHANGES,
    tables.LINEAGE,
    tables.REJECTED_LINES,
    tables.UNMERGED_LINES,
)


def erase_customers(warehouse: Warehouse, requests: DataFrame) -> None:
    """Erase every non-null, non-empty ``customer_id`` listed in ``requests``.

    Only partitions containing a requested ID are rewritten. A raw table that is not partitioned
    by month is treated as a single partition.
    """
    requested_ids = (
        requests.filter(has_known_customer()).select("customer_id").distinct()
    )
    ids = KeySet(materialize(requested_ids, "ids"))
    line_tables = (tables.resolve_raw_table(warehouse), *_LINE_TABLES)
    run_concurrently(
        warehouse.spark, [partial(_anonymise, warehouse, t, ids) for t in line_tables]
    )

    # These IDs are now null in the change log, so the tables refreshed from it must match.
    customer_table, country_table = map(
        report_table, (reports.customer_summary, reports.sales_by_country)
    )
    if _find_partitions_with_ids(warehouse, CUSTOMER_LINES, ids):
        counts = _erase_ids(warehouse.read(CUSTOMER_LINES), ids).groupBy(
            "country", "customer_id"
        )
        counts = counts.agg(F.sum("line_count").alias("line_count"))
        warehouse.replace_partitions(CUSTOMER_LINES, counts, [()])
    if _find_partitions_with_ids(warehouse, customer_table, ids):
        warehouse.replace_partitions(
            customer_table, ids.others(warehouse.read(customer_table)), [()]
        )
    refresh_reports(warehouse)
    recomputed_df = reports.recompute_non_additive_measure(
        reports.sales_by_country,
        warehouse.read(country_table),
        warehouse.read(CUSTOMER_LINES),
    )
    warehouse.replace_partitions(country_table, recomputed_df, [()])
    export_report(warehouse, reports.sales_by_country)
    ids.release()
    release(ids.keys)


def _anonymise(warehouse: Warehouse, table: Table, ids: KeySet) -> None:
    if partitions := _find_partitions_with_ids(warehouse, table, ids):
        df = warehouse.read(table).filter(table.within(partitions))
        warehouse.replace_partitions(table, _erase_ids(df, ids), partitions)
        log.info("Erased ids from %d partitions of %s", len(partitions), table.name)


def _find_partitions_with_ids(
    warehouse: Warehouse, table: Table, ids: KeySet
) -> list[Partition]:
    warehouse.finish_pending(table)
    warehouse.clear_set_aside(table)
    if not warehouse.holds(table):
        return []
    return table.partitions_of(ids.matching(warehouse.read(table)))


def _erase_ids(df: DataFrame, ids: KeySet) -> DataFrame:
    candidates_df, unmatched_df = ids.split(df)
    flagged_df = candidates_df.join(
        ids.keys.withColumn("is_erased", F.lit(True)), "customer_id", "left"
    )
    masked_id = F.when(F.isnull("is_erased"), F.col("customer_id"))
    return union_by_name(
        [
            unmatched_df,
            flagged_df.withColumn("customer_id", masked_id).drop("is_erased"),
        ]
    )
