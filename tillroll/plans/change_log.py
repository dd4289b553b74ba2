"""Change log for the clean table, covering all changes since its last full build.

Each change stores before and after images of every line of the affected invoices, so reports can
refresh incrementally without reading the table. A merge also logs each delivered version to
support rollback. Changes are written ahead and are committed once the clean table's version
records their change number. Rebuilding the table resets that number to zero, invalidating the log.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import calendar_parts
from tillroll.operators.cleaning import with_sale_columns
from tillroll.operators.deliveries import VERSION_COLUMNS
from tillroll.operators.relational import (
    join_skewed_aggregate,
    create_empty_df,
    union_by_name,
)
from tillroll.operators.skew import aggregate_by_range
from tillroll.plans.tables import CHANGES, CLEAN
from tillroll.schemas import LINE_COLUMNS
from tillroll.sources.warehouse import Partition, Warehouse

# Values of the role column. The before or after image of a stored line:
BEFORE, AFTER = "before", "after"
# A delivered row for an invoice without or with a previously merged version, respectively:
FIRST_DELIVERED = "first_delivered"
DELIVERED = "delivered"
# A version reverted by a rollback:
UNDONE_ROLE = "undone"


def has_role(*roles: str) -> Column:
    """Return a predicate matching log rows with any of the given roles."""
    return F.col("role").isin(*roles)


def append_change(
    warehouse: Warehouse, rows_by_role: Mapping[str, DataFrame]
) -> DataFrame:
    """Write the rows to the log under the next change number and return the stored rows."""
    change_no = warehouse.version(CLEAN).change + 1
    labelled_dfs = (
        df.withColumn("role", F.lit(role)) for role, df in rows_by_role.items()
    )
    entry = union_by_name(
        [create_empty_df(warehouse.spark, CHANGES.schema), *labelled_dfs]
    )
    entry = entry.withColumn("change_no", F.lit(change_no))
    if change_no == 1:
        warehouse.replace(CHANGES, entry)
    else:
        warehouse.replace_partitions(CHANGES, entry, [(change_no,)])
    return warehouse.read(CHANGES).filter(F.col("change_no") == change_no)


def read(warehouse: Warehouse, after: int = 0) -> DataFrame:
    """Read the committed changes with a change number greater than ``after``."""
    latest_change_no = warehouse.version(CLEAN).change
    if latest_change_no <= after:
        return create_empty_df(warehouse.spark, CHANGES.schema)
    warehouse.finish_pending(CHANGES)
    return warehouse.read(CHANGES).filter(
        F.col("change_no").between(after + 1, latest_change_no)
    )


def get_lines_by_role(changes: DataFrame, role: str) -> DataFrame:
    """Return the before or after images, selected by ``role``, as clean lines."""
    return with_sale_columns(changes.filter(has_role(role)).select(*LINE_COLUMNS))


def get_signed_lines(changes: DataFrame) -> DataFrame:
    """Return the before images (``sign`` -1) and after images (``sign`` 1) per ``change_no``."""
    sign = F.when(has_role(AFTER), 1).otherwise(-1).alias("sign")
    lines = changes.filter(has_role(BEFORE, AFTER)).select(
        "change_no", sign, *LINE_COLUMNS
    )
    return with_sale_columns(lines)


def get_net_changes(changes: DataFrame) -> DataFrame:
    """Return the net inserted (positive ``gain``) and deleted (negative ``gain``) lines."""

    def sum_gain_by_line(df: DataFrame) -> DataFrame:
        return df.groupBy(*LINE_COLUMNS).agg(F.sum("gain").alias("gain"))

    deltas = get_signed_lines(changes).select(
        *LINE_COLUMNS, F.col("sign").cast("long").alias("gain")
    )
    net_changes = aggregate_by_range(deltas, LINE_COLUMNS, sum_gain_by_line)
    return with_sale_columns(net_changes.filter(F.col("gain") != 0))


def get_changed_months(changes: DataFrame) -> list[Partition]:
    """Return the month partitions that contain a line from :func:`get_net_changes`.

    Hashes of lines inserted and deleted equally often cancel out under XOR, so a nonzero checksum
    proves that a month changed. Hashes can collide, so all other months are compared line by line.
    """
    xor_hash = F.bit_xor(F.xxhash64(*LINE_COLUMNS))
    checksums = (
        get_signed_lines(changes).groupBy(*CLEAN.partition_by).agg(xor_hash).collect()
    )
    changed = [tuple(month) for *month, checksum in checksums if checksum]
    candidates = [tuple(month) for *month, checksum in checksums if not checksum]
    dated_changes = changes.withColumns(calendar_parts(F.col("invoice_date")))
    return sorted(
        changed
        + CLEAN.partitions_of(
            get_net_changes(dated_changes.filter(CLEAN.within(candidates)))
        )
    )


def merged_versions(changes: DataFrame) -> DataFrame:
    """Return merged invoice versions with their ``change_no``, excluding any since rolled back."""
    last_rollback_no = F.max(F.when(has_role(UNDONE_ROLE), F.col("change_no")))
    return (
        changes.filter(has_role(FIRST_DELIVERED, DELIVERED, UNDONE_ROLE))
        .groupBy("invoice_no", *VERSION_COLUMNS)
        .agg(F.nullif(F.max("change_no"), last_rollback_no).alias("change_no"))
        .filter(F.col("change_no").isNotNull())
    )


def get_original_lines(changes: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return the lines of the given invoices as they were before their first merge."""
    first_deliveries = changes.filter(has_role(FIRST_DELIVERED)).groupBy("invoice_no")
    latest = first_deliveries.agg(F.max("change_no").alias("change_no")).join(
        invoices, "invoice_no"
    )
    return get_lines_by_role(
        join_skewed_aggregate(
            changes, latest, ["invoice_no", "change_no"], "left_semi"
        ),
        BEFORE,
    )
