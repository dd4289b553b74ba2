"""Exact data quality metrics for the raw table, computed before cleaning."""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import calendar_parts
from tillroll.functions.lines import is_sale, quality_violations
from tillroll.functions.measures import sum_or_zero
from tillroll.operators.cleaning import count_line_occurrences
from tillroll.operators.key_sets import split_duplicate_candidates
from tillroll.operators.relational import union_by_name
from tillroll.operators.value_pairs import max_cooccurrence_counts
from tillroll.schemas import LINE_COLUMNS, MONTH_KEY_COLUMNS

# Maps each cardinality metric in the profile to its source column.
CARDINALITY_COLUMNS = {
    "unique_invoices": "invoice_no",
    "unique_products": "stock_code",
    "unique_customers": "customer_id",
    "unique_countries": "country",
}

# The columns that contribute most to shuffle size, widest first.
_WIDE_COLUMNS = (
    "description",
    "stock_code",
    "invoice_no",
    "invoice_date",
    "customer_id",
)


def profile(raw: DataFrame) -> DataFrame:
    """Return 16 ``(metric, value)`` rows of total, duplicate, invalid, missing and distinct counts.

    Violation counts overlap and include duplicates, so they do not sum to the number of rows
    removed by cleaning.
    """
    candidates, unique_rows = split_duplicate_candidates(raw.select(*LINE_COLUMNS))
    lines = union_by_name(
        [count_line_occurrences(candidates), unique_rows.withColumn("copies", F.lit(1))]
    )
    totals = lines.agg(*_quality_aggregates(*LINE_COLUMNS))
    return union_by_name([unpivot_metrics(totals), unique_counts(raw)])


def monthly_profile(raw: DataFrame) -> DataFrame:
    """Compute data quality metrics per sale month. Rows with a null date form their own group."""
    return (
        count_line_occurrences(raw)
        .withColumns(calendar_parts(F.col("invoice_date")))
        .groupBy(*MONTH_KEY_COLUMNS)
        .agg(
            *_quality_aggregates("description", "customer_id"),
            F.count_if(is_sale()).alias("clean_rows"),
        )
    )


def row_count(df: DataFrame) -> DataFrame:
    """Return a single row with the ``total_rows`` count."""
    return df.agg(F.count("*").alias("total_rows"))


def duplicate_count(raw: DataFrame) -> DataFrame:
    """Return a single row with the ``duplicate_rows`` count, excluding first occurrences."""
    return (
        count_line_occurrences(raw).agg(*_quality_aggregates()).select("duplicate_rows")
    )


def invalid_counts(raw: DataFrame) -> DataFrame:
    """Return a single row with the counts of non-positive quantities and prices."""
    return raw.agg(
        *(
            F.count_if(violation).alias(name)
            for name, violation in quality_violations().items()
        )
    )


def null_counts_by_column(df: DataFrame) -> DataFrame:
    """Count the nulls in each column. Empty strings do not count as missing."""
    return table_overview(df).select(
        "column_name", F.col("null_rows").alias("missing_rows")
    )


def unique_counts(raw: DataFrame) -> DataFrame:
    """Return four ``(metric, value)`` rows of exact distinct counts, counting null as a value."""
    distinct_values = raw.unpivot(
        [], list(CARDINALITY_COLUMNS.values()), "column_name", "value"
    ).distinct()
    counts = (
        F.count_if(F.col("column_name") == column).alias(metric)
        for metric, column in CARDINALITY_COLUMNS.items()
    )
    return unpivot_metrics(distinct_values.agg(*counts))


def table_overview(df: DataFrame) -> DataFrame:
    """Return one row per column with its type, null and non-null counts, and the table's shape."""
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(position).alias("position"),
            F.lit(data_type).alias("data_type"),
            F.count(name).alias("non_null_rows"),
            (F.count("*") - F.count(name)).alias("null_rows"),
            F.count("*").alias("total_rows"),
            F.lit(len(df.columns)).alias("total_columns"),
        )
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    ]
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))


def column_dependencies(raw: DataFrame) -> DataFrame:
    """Measure the functional dependency for each ``(determinant, dependent)`` pair of columns.

    ``violating_rows`` is the minimum number of rows to remove for the dependency to hold exactly,
    and ``strength`` is the fraction of rows remaining. Null is treated as a regular value.
    """
    columns_by_width = list(dict.fromkeys([*_WIDE_COLUMNS, *LINE_COLUMNS]))
    names = F.lit(columns_by_width)
    indices = range(len(columns_by_width))
    value_stats = max_cooccurrence_counts(raw.select(columns_by_width)).withColumn(
        "violating", F.col("rows") - F.col("most")
    )
    column_pairs = raw.sparkSession.createDataFrame(
        itertools.permutations(indices, 2), "a int, b int"
    )
    return (
        union_by_name([value_stats, column_pairs])
        .groupBy(
            names[F.col("a")].alias("determinant"), names[F.col("b")].alias("dependent")
        )
        .agg(
            F.count("rows").alias("determinant_values"),
            F.count_if(F.col("violating") > 0).alias("conflicting_values"),
            sum_or_zero("violating").alias("violating_rows"),
            (1 - F.zeroifnull(F.sum("violating") / F.sum("rows"))).alias("strength"),
        )
    )


def preview_rows(df: DataFrame, num_rows: int) -> DataFrame:
    """Return the first ``num_rows`` rows, sorted by all columns for a deterministic preview."""
    return df.orderBy(*map(F.asc_nulls_last, df.columns)).limit(num_rows)


def unpivot_metrics(metrics: DataFrame, value_name: str = "value") -> DataFrame:
    """Unpivot a single row of metrics into one row per metric, with its name in ``metric``."""
    return metrics.unpivot([], metrics.columns, "metric", value_name)


def _quality_aggregates(*required_columns: str) -> list[Column]:
    """Build data quality aggregates over deduplicated lines, weighting each line by ``copies``."""
    copies = F.col("copies")
    count_exprs = {
        "total_rows": copies,
        "duplicate_rows": copies - 1,
        **{
            name: F.when(violation, copies)
            for name, violation in quality_violations(*required_columns).items()
        },
    }
    return [sum_or_zero(expr).alias(name) for name, expr in count_exprs.items()]
