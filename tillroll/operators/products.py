"""Product analytics on clean lines: catalogue, pricing, rankings and entity resolution."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import clock_micros
from tillroll.functions.lines import has_stock_code, sale_date
from tillroll.functions.measures import (
    line_count,
    money_sum,
    total_quantity,
    total_revenue,
)
from tillroll.operators.cleaning import clean_lines, filter_sale_lines
from tillroll.operators.graphs import connected_components
from tillroll.operators.ranking import descending_order, top_k_per_group
from tillroll.operators.relational import join_skewed_aggregate
from tillroll.operators.running import exact_percentiles, with_running_totals
from tillroll.schemas import (
    LINE_COLUMNS,
    MONEY_TOTAL_TYPE,
    MONTH_KEY_COLUMNS,
    PRODUCT_KEY_COLUMNS,
)
from tillroll.scratch import materialize


def product_catalogue(clean: DataFrame) -> DataFrame:
    """Build a catalogue with one row per stock code, using its most frequent description.

    Ties are broken by most recent sale, then by description in ascending order.
    """
    description_stats = (
        clean.filter(has_stock_code())
        .groupBy(*PRODUCT_KEY_COLUMNS)
        .agg(
            line_count(),
            F.min("invoice_date").alias("first_sold"),
            F.max("invoice_date").alias("last_sold"),
            F.sum("quantity").alias("quantity"),
            money_sum("revenue").alias("revenue"),
        )
    )
    sort_key = F.struct(
        -F.col("line_count"), -clock_micros(F.col("last_sold")), "description"
    )
    return description_stats.groupBy("stock_code").agg(
        F.min_by("description", sort_key).alias("description"),
        F.count("*").alias("description_count"),
        F.min("first_sold").alias("first_sold"),
        F.max("last_sold").alias("last_sold"),
        total_quantity(),
        total_revenue(),
    )


def price_history(clean: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history per stock code from each day's most frequent price."""
    daily_prices = (
        clean.filter(has_stock_code())
        .groupBy("stock_code", sale_date(), "unit_price")
        .count()
        .groupBy("stock_code", "sale_date")
        .agg(
            F.min_by("unit_price", F.struct(-F.col("count"), "unit_price")).alias(
                "unit_price"
            )
        )
    )
    date_window = Window.partitionBy("stock_code").orderBy("sale_date")
    period_starts = daily_prices.select(
        "*",
        F.lag("unit_price").over(date_window).alias("previous_price"),
        F.row_number().over(date_window).alias("day_no"),
        F.count("*").over(Window.partitionBy("stock_code")).alias("all_days"),
    ).filter(~F.col("unit_price").eqNullSafe(F.col("previous_price")))
    next_start_day_no = F.coalesce(
        F.lead("day_no").over(date_window), F.col("all_days") + 1
    )
    return period_starts.select(
        "stock_code",
        F.col("sale_date").alias("valid_from"),
        F.lead("sale_date").over(date_window).alias("valid_to"),
        "unit_price",
        (next_start_day_no - F.col("day_no")).alias("selling_days"),
    )


def median_prices(clean: DataFrame) -> DataFrame:
    """Compute the exact ``median_price`` of each stock code's lines, not weighted by quantity."""
    lines = clean.filter(has_stock_code())
    medians = exact_percentiles(
        lines, ["stock_code"], "unit_price", {"median_price": 50}
    )
    return materialize(medians.select("stock_code", "median_price"), "median-prices")


def price_outliers(raw: DataFrame, factor: int = 5) -> DataFrame:
    """Find clean lines priced at least ``factor`` times above or below the stock code's median."""
    price = F.col("unit_price")
    median = F.col("median_price")
    # Filter first, so the second deduplication runs on the few outliers rather than on all lines.
    outliers = (
        filter_sale_lines(raw)
        .join(median_prices(clean_lines(raw)), "stock_code")
        .filter((price >= median * factor) | (price * factor <= median))
    )
    return outliers.select(*LINE_COLUMNS, "median_price").distinct()


def top_products_by_country_month(clean: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` products by revenue for each country and month."""
    group_columns = ["country", *MONTH_KEY_COLUMNS]
    products = clean.groupBy(*group_columns, *PRODUCT_KEY_COLUMNS).agg(
        total_quantity(), total_revenue()
    )
    top_k = top_k_per_group(
        products,
        group_columns,
        descending_order("total_revenue", *PRODUCT_KEY_COLUMNS),
        k,
    )
    return top_k.select(
        *group_columns,
        "position",
        *PRODUCT_KEY_COLUMNS,
        "total_quantity",
        "total_revenue",
    )


def abc_classes(
    clean: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products by revenue and assign ABC classes.

    A product's class depends on the cumulative revenue share of the products ranked above it.
    """
    ranked = with_running_totals(
        clean.groupBy(*PRODUCT_KEY_COLUMNS).agg(total_revenue()),
        descending_order("total_revenue", *PRODUCT_KEY_COLUMNS),
        {"products": F.lit(1), "revenue": F.col("total_revenue")},
    )
    cumulative_revenue = F.col("running_revenue").cast(MONEY_TOTAL_TYPE)

    def is_prior_share_below(percent: int) -> Column:
        prior_revenue = cumulative_revenue - F.col("total_revenue")
        return (
            prior_revenue * 100
            < F.col("overall_revenue").cast(MONEY_TOTAL_TYPE) * percent
        )

    abc_class = F.when(is_prior_share_below(a_percent), "A").when(
        is_prior_share_below(b_percent), "B"
    )
    return ranked.select(
        *PRODUCT_KEY_COLUMNS,
        "total_revenue",
        F.col("running_products").alias("position"),
        cumulative_revenue.alias("cumulative_revenue"),
        abc_class.otherwise("C").alias("abc_class"),
    )


def group_codes_by_shared_name(clean: DataFrame) -> DataFrame:
    """Group stock codes transitively by shared description, keyed by each group's smallest code."""
    products = materialize(
        clean.filter(has_stock_code())
        .groupBy(*PRODUCT_KEY_COLUMNS)
        .agg(total_revenue()),
        "products",
    )
    # Edges to each description's smallest code give the same components as all pairwise edges.
    shared_names = (
        products.filter(F.trim("description") != "")
        .groupBy("description")
        .agg(F.min("stock_code").alias("first_code"), F.count("*").alias("codes"))
        .filter(F.col("codes") > 1)
    )
    edges = join_skewed_aggregate(products, shared_names, "description").select(
        "stock_code", "first_code"
    )
    components = connected_components(edges).toDF("stock_code", "component")

    grouped_codes = materialize(
        products.groupBy("stock_code")
        .agg(money_sum("total_revenue").alias("revenue"))
        .join(components, "stock_code", "left")
        .withColumn("group_code", F.coalesce("component", "stock_code")),
        "grouped-codes",
    )
    group_totals = grouped_codes.groupBy("group_code").agg(
        F.count("*").alias("group_size"), money_sum("revenue").alias("group_revenue")
    )
    return join_skewed_aggregate(grouped_codes, group_totals, "group_code").select(
        "stock_code", "group_code", "group_size", "group_revenue"
    )


def price_elasticity(clean: DataFrame, min_lines: int = 30) -> DataFrame:
    """Fit a least-squares regression of log quantity on log price per stock code where both vary.

    The slope measures association, not causation: it also reflects volume discounts.
    """
    log_quantity = F.log("quantity")
    log_price = F.log("unit_price")
    has_variance = (F.min("quantity") < F.max("quantity")) & (
        F.min("unit_price") < F.max("unit_price")
    )
    return (
        clean.filter(has_stock_code())
        .groupBy("stock_code")
        .agg(
            line_count(),
            F.regr_slope(log_quantity, log_price).alias("elasticity"),
            F.regr_intercept(log_quantity, log_price).alias("intercept"),
            F.regr_r2(log_quantity, log_price).alias("r_squared"),
            has_variance.alias("varies"),
        )
        .filter((F.col("line_count") >= min_lines) & F.col("varies"))
        .drop("varies")
    )
