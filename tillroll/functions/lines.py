"""Single source of truth for row-level business rules on invoice lines."""

import functools
import operator

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.schemas import LINE_REVENUE_TYPE


def has_description() -> Column:
    """Check that the description is not null. An empty string is valid."""
    return F.col("description").isNotNull()


def has_positive_quantity() -> Column:
    """Check that the quantity is positive."""
    return F.col("quantity") > 0


def has_positive_price() -> Column:
    """Check that the unit price is positive."""
    return F.col("unit_price") > 0


def has_date() -> Column:
    """Check that the invoice date is not null."""
    return F.col("invoice_date").isNotNull()


def has_invoice() -> Column:
    """Check that the invoice number is not null."""
    return F.col("invoice_no").isNotNull()


def has_stock_code() -> Column:
    """Check that the stock code is not null."""
    return F.col("stock_code").isNotNull()


def has_known_customer() -> Column:
    """Check that the customer ID is neither null nor empty."""
    return F.col("customer_id") != ""


def sale_rules() -> dict[str, Column]:
    """Return the sale validation rules in evaluation order, keyed by rejection reason."""
    return {
        "no_description": has_description(),
        "bad_quantity": has_positive_quantity(),
        "bad_price": has_positive_price(),
        "no_date": has_date(),
    }


def is_sale() -> Column:
    """Check that the line passes every sale rule and therefore counts towards revenue."""
    return functools.reduce(operator.and_, sale_rules().values())


def is_return() -> Column:
    """Check whether the line is a refunded return. Zero-price write-offs are excluded."""
    return (
        has_description() & (F.col("quantity") < 0) & has_positive_price() & has_date()
    )


def is_write_off() -> Column:
    """Check whether the line is a stock write-off: a negative quantity at zero price.

    The description of a write-off, if present, is a warehouse note.
    """
    return (F.col("quantity") < 0) & (F.col("unit_price") == 0)


def quality_violations(*required_columns: str) -> dict[str, Column]:
    """Return profiling predicates for invalid values and for nulls in ``required_columns``.

    A null quantity or price counts as missing rather than invalid.
    """
    return {
        "invalid_quantity": ~has_positive_quantity(),
        "invalid_price": ~has_positive_price(),
        **{f"missing_{name}": F.col(name).isNull() for name in required_columns},
    }


def line_revenue() -> Column:
    """Return quantity times unit price as an exact decimal."""
    return (F.col("quantity") * F.col("unit_price")).cast(LINE_REVENUE_TYPE)


def sale_date() -> Column:
    """Return the calendar date of the sale."""
    return F.col("invoice_date").cast("date").alias("sale_date")


def sale_day_number() -> Column:
    """Return the sale date as days since the Unix epoch."""
    return F.unix_date(F.col("invoice_date").cast("date")).alias("day_number")
