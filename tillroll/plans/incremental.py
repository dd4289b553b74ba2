"""Apply and roll back deliveries on the clean table, rewriting as few month partitions as possible.

Each job is idempotent and can be restarted after a failure. Changes are recorded in the
:mod:`tillroll.plans.change_log`, which drives the incremental report refresh.
"""

import logging
from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.lines import has_invoice
from tillroll.operators import deliveries
from tillroll.operators.cleaning import clean_lines_sorted
from tillroll.operators.key_sets import KeySet
from tillroll.operators.relational import (
    join_null_safe,
    join_skewed_aggregate,
    union_by_name,
)
from tillroll.plans import change_log
from tillroll.plans.change_log import (
    AFTER,
    BEFORE,
    DELIVERED,
    FIRST_DELIVERED,
    UNDONE_ROLE,
)
from tillroll.plans.tables import CLEAN, INVOICE_HISTORY, UNMERGED_LINES
from tillroll.schemas import CLEAN_LINES_SCHEMA, DELIVERED_LINES_SCHEMA, LINE_COLUMNS
from tillroll.scratch import materialize
from tillroll.session import run_concurrently
from tillroll.sources.warehouse import Partition, Version, Warehouse

log = logging.getLogger(__name__)

_VERSION_KEY = ["invoice_no", *deliveries.VERSION_COLUMNS]


def append_new_lines(warehouse: Warehouse, delivered: DataFrame) -> DataFrame:
    """Append and return the cleaned delivered lines that are not yet in the clean table.

    The load is append-only, so a corrected line is inserted as a new line.
    """
    new_lines = find_new_lines(warehouse, delivered)
    if not new_lines.isEmpty():
        existing_lines = _read_invoice_lines(
            warehouse, KeySet(_materialize_invoice_keys(new_lines))
        )
        change_log.append_change(
            warehouse,
            {BEFORE: existing_lines, AFTER: union_by_name([existing_lines, new_lines])},
        )
        version = warehouse.version(CLEAN)
        # The append is not atomic, so reports must not treat the log as complete until it finishes.
        warehouse.set_version(CLEAN, Version.new()._replace(change=version.change))
        warehouse.append(CLEAN, new_lines)
        warehouse.set_version(CLEAN, version.next())
    return new_lines


def find_new_lines(warehouse: Warehouse, delivered: DataFrame) -> DataFrame:
    """Return cleaned delivered lines not in the clean table, with their ``first_received_at``."""
    warehouse.finish_pending(CLEAN)
    incoming_lines = materialize(
        deliveries.deduplicate_delivered_lines(delivered), "arrivals"
    )
    existing_lines = warehouse.read(CLEAN).filter(
        CLEAN.within(CLEAN.partitions_of(incoming_lines))
    )
    existing_lines, _ = KeySet(_materialize_invoice_keys(incoming_lines)).split(
        existing_lines
    )
    # Only the right side of an anti-join can be broadcast, so reduce it to the duplicates first.
    duplicates = join_null_safe(
        existing_lines, incoming_lines.select(*LINE_COLUMNS), LINE_COLUMNS, "left_semi"
    )
    new_lines = join_null_safe(
        incoming_lines, duplicates.select(*LINE_COLUMNS), LINE_COLUMNS, "left_anti"
    )
    return materialize(
        new_lines.select(*CLEAN_LINES_SCHEMA.names, "first_received_at"), "added-lines"
    )


def upsert_invoices(warehouse: Warehouse, delivered: DataFrame) -> list[Partition]:
    """Upsert the latest version of each delivered invoice and return the changed months.

    An older version never overwrites a newer one that was already merged. Rows without an
    invoice number are quarantined.
    """
    delivered = delivered.select(*DELIVERED_LINES_SCHEMA.names)
    steps = [
        partial(_merge, warehouse, delivered.filter(has_invoice())),
        partial(_quarantine, warehouse, delivered.filter(~has_invoice())),
    ]
    return run_concurrently(warehouse.spark, steps)[0]


def roll_back_merges(warehouse: Warehouse, restore_point: datetime) -> DataFrame:
    """Roll back all versions merged into the clean table that arrived after ``restore_point``.

    Each invoice reverts to its latest version as of that time, falls back to its pre-merge lines,
    or is deleted if it has neither. Rolled-back deliveries can be merged again. Returns the
    changed lines, each with an ``action`` of "removed" or "restored".
    """
    warehouse.finish_pending(CLEAN)
    start_change_no = warehouse.version(CLEAN).change
    invoices, rows_by_role = _plan_rollback(warehouse, restore_point)
    if not invoices.keys.isEmpty():
        _apply_change(
            warehouse, invoices, *_log_replacement(warehouse, invoices, rows_by_role)
        )
    action = F.when(F.col("gain") > 0, "restored").otherwise("removed").alias("action")
    net_changes = change_log.get_net_changes(
        change_log.read(warehouse, after=start_change_no)
    )
    return net_changes.select(action, *LINE_COLUMNS, "revenue")


def read_as_of(warehouse: Warehouse, timestamp: datetime) -> DataFrame:
    """Return the clean table as :func:`roll_back_merges` would leave it, modifying no tables.

    Use this to audit a past report or preview a rollback. Like a rollback, it cannot go back
    beyond the table's last full build, and it retains appended lines.
    """
    invoices, rows_by_role = _plan_rollback(warehouse, timestamp)
    unchanged_lines = invoices.others(warehouse.read(CLEAN))
    return union_by_name([unchanged_lines, rows_by_role[AFTER]]).select(
        *CLEAN_LINES_SCHEMA.names
    )


def store_invoice_history(
    warehouse: Warehouse, raw_df: DataFrame, delivered: DataFrame
) -> None:
    """Overwrite the history table with all invoice versions."""
    warehouse.replace(INVOICE_HISTORY, deliveries.invoice_history(raw_df, delivered))


def _merge(warehouse: Warehouse, delivered: DataFrame) -> list[Partition]:
    warehouse.finish_pending(CLEAN)
    latest = deliveries.latest_versions(delivered)
    rows_by_role = {FIRST_DELIVERED: delivered}
    if warehouse.version(CLEAN).change:
        merged = change_log.merged_versions(change_log.read(warehouse))
        merged = materialize(
            merged.join(latest, "invoice_no", "left_semi"), "merged-versions"
        )
        latest = deliveries.drop_superseded_versions(latest, merged)
        new_version_lines = delivered.join(merged, _VERSION_KEY, "left_anti")
        merged_invoices = merged.select("invoice_no").distinct()
        rows_by_role = {
            FIRST_DELIVERED: join_skewed_aggregate(
                new_version_lines, merged_invoices, "invoice_no", "left_anti"
            ),
            DELIVERED: join_skewed_aggregate(
                new_version_lines, merged_invoices, "invoice_no", "left_semi"
            ),
        }
    rows_by_role[AFTER] = deliveries.get_replacement_lines(delivered, latest)
    invoices = KeySet(latest.select("invoice_no"))
    change, months = _log_replacement(warehouse, invoices, rows_by_role)
    if (
        months
        or not change.filter(change_log.has_role(FIRST_DELIVERED, DELIVERED)).isEmpty()
    ):
        _apply_change(warehouse, invoices, change, months)
    return months


def _plan_rollback(
    warehouse: Warehouse, restore_point: datetime
) -> tuple[KeySet, dict[str, DataFrame]]:
    """Return the invoices to roll back to ``restore_point`` and the log entry that reverts them."""
    changes = change_log.read(warehouse)
    versions = materialize(change_log.merged_versions(changes), "merged-versions")
    is_after_cutoff = F.col("received_at") > F.lit(restore_point.isoformat()).cast(
        "timestamp_ntz"
    )
    invoices = _materialize_invoice_keys(versions.filter(is_after_cutoff))
    prior_versions = versions.filter(~is_after_cutoff).join(
        invoices, "invoice_no", "left_semi"
    )
    latest = deliveries.latest_versions(prior_versions)
    prior_lines = join_skewed_aggregate(
        changes, prior_versions, [*_VERSION_KEY, "change_no"], "left_semi"
    )
    original_lines = change_log.get_original_lines(
        changes, invoices.join(latest, "invoice_no", "left_anti")
    )
    restored_lines = union_by_name(
        [deliveries.get_replacement_lines(prior_lines, latest), original_lines]
    )
    return KeySet(invoices), {
        AFTER: restored_lines,
        UNDONE_ROLE: versions.filter(is_after_cutoff),
    }


def _materialize_invoice_keys(df: DataFrame) -> DataFrame:
    return materialize(df.select("invoice_no").distinct(), "invoices")


def _quarantine(warehouse: Warehouse, invalid_lines: DataFrame) -> None:
    """Append lines to the quarantine table. Replaying a delivery adds no duplicates."""
    warehouse.finish_pending(UNMERGED_LINES)
    if warehouse.holds(UNMERGED_LINES):
        warehouse.append(
            UNMERGED_LINES, invalid_lines.exceptAll(warehouse.read(UNMERGED_LINES))
        )
    else:
        warehouse.replace(UNMERGED_LINES, invalid_lines)


def _log_replacement(
    warehouse: Warehouse, invoices: KeySet, rows_by_role: Mapping[str, DataFrame]
) -> tuple[DataFrame, list[Partition]]:
    """Log the replacement of the invoices' lines and return the change and the affected months."""
    change = change_log.append_change(
        warehouse, {BEFORE: _read_invoice_lines(warehouse, invoices), **rows_by_role}
    )
    months = change_log.get_changed_months(change)
    log.info("%d months change: %s", len(months), months)
    return change, months


def _apply_change(
    warehouse: Warehouse, invoices: KeySet, change: DataFrame, months: list[Partition]
) -> None:
    unchanged_lines = invoices.others(
        warehouse.read(CLEAN).filter(CLEAN.within(months))
    )
    new_lines = change_log.get_lines_by_role(change, AFTER).filter(CLEAN.within(months))
    lines = union_by_name([unchanged_lines, clean_lines_sorted(new_lines)])
    warehouse.replace_partitions(CLEAN, lines, months, warehouse.version(CLEAN).next())


def _read_invoice_lines(warehouse: Warehouse, invoices: KeySet) -> DataFrame:
    """Read the invoices' lines, first scanning only the key column to prune month partitions."""
    lines = invoices.matching(warehouse.read(CLEAN))
    return lines.filter(CLEAN.within(CLEAN.partitions_of(lines)))
