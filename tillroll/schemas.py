"""Schemas for invoice lines and published reports."""

from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PRICE_TYPE = DecimalType(10, 2)
LINE_REVENUE_TYPE = DecimalType(21, 2)
MONEY_TOTAL_TYPE = DecimalType(31, 2)
MONEY_MEAN_TYPE = DecimalType(25, 6)


def _build_fields(**columns: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in columns.items()]


# Timestamps use TIMESTAMP_NTZ so that results do not depend on the session time zone.
RAW_LINES_SCHEMA = StructType(
    _build_fields(
        invoice_no=StringType(),
        stock_code=StringType(),
        description=StringType(),
        quantity=IntegerType(),
        invoice_date=TimestampNTZType(),
        unit_price=PRICE_TYPE,
        customer_id=StringType(),
        country=StringType(),
    )
)
LINE_COLUMNS = tuple(RAW_LINES_SCHEMA.fieldNames())

CLEAN_LINES_SCHEMA = StructType(
    RAW_LINES_SCHEMA.fields
    + _build_fields(
        revenue=LINE_REVENUE_TYPE,
        year=IntegerType(),
        month=IntegerType(),
        day=IntegerType(),
        hour=IntegerType(),
    )
)

DELIVERED_LINES_SCHEMA = StructType(
    _build_fields(delivery_id=LongType(), received_at=TimestampNTZType())
    + RAW_LINES_SCHEMA.fields
)

MONTH_KEY_COLUMNS = ("year", "month")
PRODUCT_KEY_COLUMNS = ("stock_code", "description")

# Accepted sheet headers per canonical column. Matching is case- and whitespace-sensitive.
HEADER_ALIASES = {
    "invoice_no": ("invoice_no", "Invoice", "InvoiceNo"),
    "stock_code": ("stock_code", "StockCode"),
    "description": ("description", "Description"),
    "quantity": ("quantity", "Quantity"),
    "invoice_date": ("invoice_date", "InvoiceDate"),
    "unit_price": ("unit_price", "Price", "UnitPrice"),
    "customer_id": ("customer_id", "Customer ID", "CustomerID"),
    "country": ("country", "Country"),
}

# Bulk load length limits for string columns, in code points. Descriptions have no limit.
MAX_TEXT_LENGTHS = {
    "invoice_no": 30,
    "stock_code": 50,
    "customer_id": 50,
    "country": 100,
}

SALES_BY_COUNTRY_SCHEMA = StructType(
    _build_fields(
        country=StringType(),
        total_revenue=MONEY_TOTAL_TYPE,
        total_orders=LongType(),
        total_customers=LongType(),
    )
)
TOP_PRODUCTS_SCHEMA = StructType(
    _build_fields(
        stock_code=StringType(),
        description=StringType(),
        total_quantity=LongType(),
        total_revenue=MONEY_TOTAL_TYPE,
    )
)
MONTHLY_SALES_SCHEMA = StructType(
    _build_fields(
        year=IntegerType(),
        month=IntegerType(),
        total_revenue=MONEY_TOTAL_TYPE,
        total_orders=LongType(),
    )
)
CUSTOMER_SUMMARY_SCHEMA = StructType(
    _build_fields(
        customer_id=StringType(),
        total_orders=LongType(),
        total_spent=MONEY_TOTAL_TYPE,
        avg_item_revenue=MONEY_MEAN_TYPE,
    )
)
HOURLY_SALES_SCHEMA = StructType(
    _build_fields(
        hour=IntegerType(), total_orders=LongType(), total_revenue=MONEY_TOTAL_TYPE
    )
)
CHARTS_SCHEMA = StructType(
    _build_fields(
        chart=StringType(),
        position=IntegerType(),
        label=StringType(),
        value=MONEY_TOTAL_TYPE,
    )
)
