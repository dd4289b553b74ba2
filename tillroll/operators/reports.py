"""The five standard sales reports, and a rollup with subtotals.

An invoice whose lines span multiple groups is counted in each, so order and customer counts are
not additive across rows. Groups with no sales are omitted.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll import schemas
from tillroll.functions.lines import has_known_customer
from tillroll.functions.measures import (
    line_count,
    money_sum,
    total_customers,
    total_orders,
    total_quantity,
    total_revenue,
)
from tillroll.operators.ranking import descending_order
from tillroll.operators.relational import (
    aggregate_grouping_sets,
    join_null_safe,
    union_by_name,
)
from tillroll.schemas import MONTH_KEY_COLUMNS, PRODUCT_KEY_COLUMNS

_UNION_GROUP_COLUMNS = (
    "country",
    *PRODUCT_KEY_COLUMNS,
    *MONTH_KEY_COLUMNS,
    "customer_id",
    "hour",
)
_UNION_MEASURE_COLUMNS = (
    "total_revenue",
    "total_orders",
    "total_customers",
    "total_quantity",
    "total_spent",
    "avg_item_revenue",
)
_ROLLUP_LEVELS = {
    "country_month": ("country", "year", "month"),
    "country_year": ("country", "year"),
    "country": ("country",),
    "month": ("year", "month"),
    "year": ("year",),
    "total": (),
}


@dataclass(frozen=True)
class Report:
    """Definition of a published report: its aggregation over clean lines and its sort order.

    ``aggregate`` takes the clean lines and, optionally, additional grouping columns.
    """

    name: str
    schema: StructType
    keys: tuple[str, ...]
    aggregate: Callable[..., DataFrame]
    revenue_column: str = "total_revenue"
    in_time_order: bool = False

    def __call__(self, clean: DataFrame) -> DataFrame:
        """Compute the report and sort it in its published order."""
        return self.sort(self.aggregate(clean))

    def sort(self, df: DataFrame) -> DataFrame:
        """Sort report rows in the published order."""
        return df.orderBy(self.order())

    def order(self) -> list[Column]:
        """Return sort expressions: chronological if ``in_time_order``, else revenue descending."""
        if self.in_time_order:
            return list(map(F.asc_nulls_last, self.keys))
        return descending_order(self.revenue_column, *self.keys)


def _preaggregate_orders(clean: DataFrame, *group_columns: str) -> DataFrame:
    """Pre-aggregate to order level, since each additional distinct count replicates its input."""
    revenue = money_sum("revenue").alias("revenue")
    return clean.groupBy(*group_columns, "invoice_no", "customer_id").agg(revenue)


def _aggregate_by_country(
    clean: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Aggregate revenue, orders and customers by country.

    Grouping sets deduplicate orders and customers in one shuffle, so plain counts are exact.
    """
    keys = (*extra_keys, "country")
    levels = {"order": (*keys, "invoice_no"), "customer": (*keys, "customer_id")}
    preaggregated = aggregate_grouping_sets(clean, levels, [total_revenue()])
    return preaggregated.groupBy(*keys).agg(
        money_sum(F.when(F.col("level") == "order", F.col("total_revenue"))).alias(
            "total_revenue"
        ),
        F.count("invoice_no").alias("total_orders"),
        F.count("customer_id").alias("total_customers"),
    )


def _aggregate_by_product(
    clean: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    return clean.groupBy(*extra_keys, *PRODUCT_KEY_COLUMNS).agg(
        total_quantity(), total_revenue()
    )


def _aggregate_by_month(clean: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    return clean.groupBy(*extra_keys, *MONTH_KEY_COLUMNS).agg(
        total_revenue(), total_orders()
    )


def _aggregate_by_known_customer(
    clean: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    total_spent = money_sum("revenue").alias("total_spent")
    avg_item_revenue = F.avg("revenue").alias("avg_item_revenue")
    known_customer_lines = clean.filter(has_known_customer())
    return known_customer_lines.groupBy(*extra_keys, "customer_id").agg(
        total_orders(), total_spent, avg_item_revenue
    )


def _aggregate_by_hour(clean: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    return clean.groupBy(*extra_keys, "hour").agg(total_orders(), total_revenue())


sales_by_country = Report(
    "sales_by_country",
    schemas.SALES_BY_COUNTRY_SCHEMA,
    ("country",),
    _aggregate_by_country,
)
top_products = Report(
    "top_products",
    schemas.TOP_PRODUCTS_SCHEMA,
    PRODUCT_KEY_COLUMNS,
    _aggregate_by_product,
)
monthly_sales = Report(
    "monthly_sales",
    schemas.MONTHLY_SALES_SCHEMA,
    MONTH_KEY_COLUMNS,
    _aggregate_by_month,
    in_time_order=True,
)
customer_summary = Report(
    "customer_summary",
    schemas.CUSTOMER_SUMMARY_SCHEMA,
    ("customer_id",),
    _aggregate_by_known_customer,
    revenue_column="total_spent",
)
hourly_sales = Report(
    "hourly_sales",
    schemas.HOURLY_SALES_SCHEMA,
    ("hour",),
    _aggregate_by_hour,
    in_time_order=True,
)

REPORTS = (
    sales_by_country,
    top_products,
    monthly_sales,
    customer_summary,
    hourly_sales,
)
CUSTOMER_COUNT_REPORTS = (sales_by_country, customer_summary)


def customer_lines(clean: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Count lines per country and customer ID."""
    return clean.groupBy(*extra_keys, "country", "customer_id").agg(line_count())


def recompute_non_additive_measure(
    report: Report, df: DataFrame, line_counts: DataFrame
) -> DataFrame:
    """Recompute the country or customer report's non-additive measure from ``line_counts``."""
    if report is sales_by_country:
        customer_counts = line_counts.groupBy("country").agg(
            F.count("customer_id").alias("total_customers")
        )
        return join_null_safe(df.drop("total_customers"), customer_counts, ["country"])
    lines_per_customer = line_counts.groupBy("customer_id").agg(
        F.sum("line_count").alias("lines")
    )
    avg_item_revenue = F.col("total_spent") / F.col("lines")
    return df.join(lines_per_customer, "customer_id").withColumn(
        "avg_item_revenue", avg_item_revenue
    )


def revenue_by_country(clean: DataFrame) -> DataFrame:
    """Compute revenue per country, skipping the full report's distinct counts."""
    return clean.groupBy("country").agg(total_revenue())


def union_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Union the five reports, labelling each row in ``report``. Missing columns are null."""
    labelled = (df.withColumn("report", F.lit(name)) for name, df in reports.items())
    return union_by_name(labelled).select(
        "report", *_UNION_GROUP_COLUMNS, *_UNION_MEASURE_COLUMNS
    )


def sales_rollup(clean: DataFrame) -> DataFrame:
    """Roll up revenue, orders and customers by country, year and month, with exact subtotals."""
    orders = _preaggregate_orders(clean, "country", *MONTH_KEY_COLUMNS)
    return aggregate_grouping_sets(
        orders, _ROLLUP_LEVELS, [total_revenue(), total_orders(), total_customers()]
    )
