"""Reports on returns and stock write-offs, which the standard reports exclude."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.lines import (
    has_known_customer,
    has_stock_code,
    is_return,
    is_sale,
    is_write_off,
    sale_date,
)
from tillroll.functions.measures import line_count, money_sum_or_zero, sum_or_zero
from tillroll.operators.cleaning import clean_lines, with_sale_columns
from tillroll.operators.products import median_prices
from tillroll.operators.relational import join_skewed_aggregate, union_by_name
from tillroll.operators.running import (
    Aggregate,
    with_running_aggregates,
    with_running_totals,
)
from tillroll.schemas import LINE_COLUMNS, MONEY_TOTAL_TYPE, MONTH_KEY_COLUMNS
from tillroll.scratch import materialize

_PURCHASE_KEY = ["customer_id", "stock_code"]


def net_monthly_sales(raw_df: DataFrame) -> DataFrame:
    """Compute net revenue per country and month. Returns count in the month they occur."""
    return (
        _sales_and_returns(raw_df)
        .groupBy("country", *MONTH_KEY_COLUMNS)
        .agg(
            money_sum_or_zero(_sold_amount("revenue")).alias("gross_revenue"),
            money_sum_or_zero(_returned_amount("revenue")).alias("returned_value"),
            money_sum_or_zero("revenue").alias("net_revenue"),
        )
    )


def product_return_rates(raw_df: DataFrame) -> DataFrame:
    """Compute units sold, units returned and the return rate per stock code.

    The rate can exceed 1, and is null for products with no sales.
    """
    return (
        _sales_and_returns(raw_df)
        .filter(has_stock_code())
        .withColumn("units", F.col("quantity").cast("long"))
        .groupBy("stock_code")
        .agg(
            sum_or_zero(_sold_amount("units")).alias("sold_quantity"),
            sum_or_zero(_returned_amount("units")).alias("returned_quantity"),
            money_sum_or_zero(_returned_amount("revenue")).alias("returned_value"),
        )
        .withColumn("return_rate", F.try_divide("returned_quantity", "sold_quantity"))
    )


def match_returns_to_sales(raw_df: DataFrame) -> DataFrame:
    """Match each return to the customer's latest purchase of the product at or before it.

    This as-of join avoids generating sale/return pairs: it unions both into one timeline and
    forward-fills the latest sale. Only sales of products the customer returned are included.
    """
    returns = materialize(
        raw_df.select(*LINE_COLUMNS).filter(is_return()).distinct(), "returns"
    )
    has_join_keys = has_known_customer() & has_stock_code()
    matchable = returns.filter(has_join_keys)
    return_keys = matchable.select(_PURCHASE_KEY).distinct()
    sales = join_skewed_aggregate(
        raw_df.filter(is_sale()), return_keys, _PURCHASE_KEY, "left_semi"
    )
    sales = _deduplicate_simultaneous_sales(sales)

    # On equal timestamps, sales sort before returns. The hash spreads tied returns across slices.
    order_by = ["invoice_date", F.isnull("sale"), F.xxhash64(*LINE_COLUMNS)]
    latest_sale = {"sale": Aggregate(F.max, F.col("sale"))}
    timeline = with_running_aggregates(
        union_by_name([matchable, sales]), order_by, latest_sale, _PURCHASE_KEY
    )
    matched = timeline.filter(F.isnull("sale")).withColumn(
        "sale", F.col("running_sale")
    )
    return union_by_name(
        [matched, returns.filter(~has_join_keys.eqNullSafe(True))]
    ).select(
        *LINE_COLUMNS,
        F.col("sale.invoice_no").alias("sale_invoice_no"),
        F.col("sale.invoice_date").alias("sale_date"),
        F.col("sale.unit_price").alias("sale_price"),
        F.datediff("invoice_date", "sale.invoice_date").alias("days_to_return"),
    )


def reversed_sales(raw_df: DataFrame) -> DataFrame:
    """Find the clean sales lines that later returns fully or partially reverse.

    Returns are allocated last in, first out (LIFO) per customer and product, and each unit is
    reversed at most once. The reversed quantity is how far the running balance later falls below
    its level after the sale, capped at the quantity sold. This avoids pairing sales with returns.
    """
    lines = raw_df.filter(has_known_customer() & has_stock_code())
    return_keys = materialize(
        lines.filter(is_return()).select(_PURCHASE_KEY).distinct(), "returned-goods"
    )
    movements = _sales_and_returns(lines.join(return_keys, _PURCHASE_KEY, "left_semi"))

    # On equal timestamps, sales sort before returns. The remaining columns break ties.
    quantity = F.col("quantity")
    order_by = [F.col("invoice_date"), quantity < 0, *map(F.col, LINE_COLUMNS)]
    balances = with_running_totals(
        movements, order_by, {"units": quantity}, _PURCHASE_KEY
    )
    with_min_future_balance = with_running_aggregates(
        balances.select(*LINE_COLUMNS, "running_units"),
        [key.desc() for key in order_by],
        {"low": Aggregate(F.min, F.col("running_units"))},
        _PURCHASE_KEY,
    )
    returned_quantity = F.least(
        F.col("running_units") - F.col("running_low"), quantity
    ).cast("int")
    return with_min_future_balance.filter(returned_quantity > 0).select(
        *LINE_COLUMNS,
        returned_quantity.alias("returned_quantity"),
        (returned_quantity * F.col("unit_price")).alias("returned_value"),
    )


def excess_returns(raw_df: DataFrame) -> DataFrame:
    """Find customers whose cumulative returns of a product exceeded purchases at any day's end.

    Either a sale is missing from the data, or a refund was paid for goods that were never sold.
    """
    # Pre-aggregation limits the window to one row per day for each customer and product.
    balance = F.sum("units").over(
        Window.partitionBy(_PURCHASE_KEY).orderBy("sale_date")
    )
    return (
        _sales_and_returns(raw_df.filter(has_known_customer() & has_stock_code()))
        .groupBy(*_PURCHASE_KEY, sale_date())
        .agg(F.sum("quantity").alias("units"))
        .withColumn("balance", balance)
        .groupBy(_PURCHASE_KEY)
        .agg(
            F.min(F.when(F.col("balance") < 0, F.col("sale_date"))).alias(
                "first_excess_date"
            ),
            (-F.min("balance")).alias("peak_excess_quantity"),
            F.sum("units").alias("net_quantity"),
        )
        .filter(F.col("peak_excess_quantity") > 0)
    )


def stock_write_offs(raw_df: DataFrame) -> DataFrame:
    """Sum written-off units per stock code and ``note``, valued at the median selling price.

    The value is null for products with no sales.
    """
    write_offs = (
        raw_df.select(*LINE_COLUMNS)
        .filter(is_write_off())
        .distinct()
        .groupBy("stock_code", F.col("description").alias("note"))
        .agg(line_count(), (-F.sum("quantity")).alias("lost_quantity"))
    )
    lost_value = (F.col("lost_quantity") * F.col("median_price")).cast(MONEY_TOTAL_TYPE)
    prices = median_prices(clean_lines(raw_df))
    return write_offs.join(prices, "stock_code", "left").withColumn(
        "lost_value", lost_value
    )


def _deduplicate_simultaneous_sales(sales: DataFrame) -> DataFrame:
    """Keep one sale per customer, product and timestamp.

    Prefer the smallest invoice number (nulls last), then the lowest price.
    """
    is_unnumbered = F.isnull("invoice_no").alias("unnumbered")
    sale = F.struct("invoice_date", is_unnumbered, "invoice_no", "unit_price")
    return sales.groupBy(*_PURCHASE_KEY, "invoice_date").agg(F.min(sale).alias("sale"))


def _sales_and_returns(raw_df: DataFrame) -> DataFrame:
    return with_sale_columns(
        raw_df.select(*LINE_COLUMNS).filter(is_sale() | is_return()).distinct()
    )


def _sold_amount(amount_col: str) -> Column:
    return F.when(F.col("quantity") > 0, F.col(amount_col))


def _returned_amount(amount_col: str) -> Column:
    return F.when(F.col("quantity") < 0, -F.col(amount_col))
