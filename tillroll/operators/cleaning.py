"""Validate and deduplicate raw invoice lines for reporting, and audit the rejected rows.

Deduplication hashes the whole line and uses partial aggregation before the shuffle, so neither
a high-volume customer nor a heavily duplicated row causes partition skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import calendar_parts, ensure_timestamp
from tillroll.functions.lines import is_sale, line_revenue, sale_rules
from tillroll.operators.key_sets import split_duplicate_candidates
from tillroll.operators.relational import repeat_rows, union_by_name
from tillroll.operators.skew import aggregate_by_range
from tillroll.schemas import LINE_COLUMNS, MONTH_KEY_COLUMNS
from tillroll.scratch import materialize

# Put invoice-level columns first and the longest text last. Adjacent rows then share long runs
# of identical bytes, which improves shuffle compression.
_INVOICE_COLUMNS = ("invoice_date", "country", "customer_id", "invoice_no")
_SHUFFLE_COLUMNS = (
    *MONTH_KEY_COLUMNS,
    *_INVOICE_COLUMNS,
    "stock_code",
    "quantity",
    "unit_price",
    "description",
)


def with_sale_columns(lines: DataFrame) -> DataFrame:
    """Add ``revenue``, ``year``, ``month``, ``day`` and ``hour``."""
    return lines.withColumns(
        {"revenue": line_revenue(), **calendar_parts(F.col("invoice_date"))}
    )


def clean_lines(raw: DataFrame) -> DataFrame:
    """Return deduplicated valid lines with revenue and calendar columns.

    Revenue is gross: returns are dropped, not netted. Sales to unknown customers are kept.
    """
    return with_sale_columns(_filter_valid_lines(raw).distinct())


def clean_lines_minimal_shuffle(raw: DataFrame) -> DataFrame:
    """Like :func:`clean_lines`, but shuffle only the potential duplicates.

    ``raw`` is scanned several times, so it should be a materialized table.
    """
    candidates, unique = split_duplicate_candidates(_filter_valid_lines(raw))
    return with_sale_columns(
        union_by_name([unique, materialize(candidates.distinct(), "repeated-lines")])
    )


def clean_lines_sorted(raw: DataFrame) -> DataFrame:
    """Like :func:`clean_lines`, but also sort by month and line columns using the same shuffle."""
    sort_keys = [*MONTH_KEY_COLUMNS, *LINE_COLUMNS]
    lines = aggregate_by_range(
        filter_sale_lines(raw).select(*_SHUFFLE_COLUMNS),
        sort_keys,
        lambda df: df.distinct(),
    )
    date_parts = calendar_parts(F.col("invoice_date"))
    date_cols = (
        name if name in MONTH_KEY_COLUMNS else part.alias(name)
        for name, part in date_parts.items()
    )
    revenue = line_revenue().alias("revenue")
    return lines.sortWithinPartitions(sort_keys).select(
        *LINE_COLUMNS, revenue, *date_cols
    )


def filter_sale_lines(raw: DataFrame) -> DataFrame:
    """Like :func:`clean_lines`, but skip deduplication to avoid a shuffle."""
    return with_sale_columns(_filter_valid_lines(raw))


def count_line_occurrences(raw: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct line as ``copies``. Nulls compare equal."""
    return raw.groupBy(*LINE_COLUMNS).agg(F.count("*").alias("copies"))


def rejected_lines(raw: DataFrame) -> DataFrame:
    """Return every row that cleaning removes, with its rejection ``reason``.

    Among identical rows, one is validated against the sale rules and the rest are ``duplicate``.
    """
    first_violation = F.coalesce(
        *(F.when(rule, None).otherwise(reason) for reason, rule in sale_rules().items())
    )
    flagged_lines = (
        count_line_occurrences(raw)
        .withColumn("fault", first_violation)
        .filter((F.col("copies") > 1) | F.col("fault").isNotNull())
    )
    reason = F.when(F.col("copy_no") > 1, "duplicate").otherwise(F.col("fault"))
    return (
        repeat_rows(flagged_lines, F.col("copies"), "copy_no")
        .select(*LINE_COLUMNS, reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def cleaning_audit(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Return a single row with the raw, clean and removed row counts."""
    counts = union_by_name(
        [
            raw.agg(F.count("*").alias("raw_rows")),
            clean.agg(F.count("*").alias("clean_rows")),
        ]
    )
    return counts.agg(*(F.max(name).alias(name) for name in counts.columns)).withColumn(
        "removed_rows", F.col("raw_rows") - F.col("clean_rows")
    )


def _filter_valid_lines(raw: DataFrame) -> DataFrame:
    return (
        raw.select(*LINE_COLUMNS)
        .withColumn("invoice_date", ensure_timestamp(F.col("invoice_date")))
        .filter(is_sale())
    )
