"""Helpers for building test inputs and comparing results."""

import contextlib
import io
import math
import uuid
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyarrow import parquet
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.schemas import RAW_LINES_SCHEMA
from tillroll.sources.datasets import INPUT_SCHEMAS

Rows = DataFrame | pa.Table | Iterable[tuple]


def line(
    invoice_no="1",
    stock_code="A",
    description="MUG",
    quantity=1,
    time="2024-01-10 10:00",
    price="1.00",
    customer_id="11",
    country="Veldoria",
) -> tuple:
    """Build a raw invoice line, using valid defaults for unspecified fields."""
    invoice_date = datetime.fromisoformat(time) if isinstance(time, str) else time
    unit_price = None if price is None else Decimal(price)
    item_fields = (stock_code, description, quantity)
    return (invoice_no, *item_fields, invoice_date, unit_price, customer_id, country)


def delivered(delivery_id: int, received_at: str, raw_line: tuple) -> tuple:
    """Prepend the delivery ID and received timestamp to a raw invoice line."""
    return (delivery_id, datetime.fromisoformat(received_at), *raw_line)


def create_df(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: StructType | str = RAW_LINES_SCHEMA,
) -> DataFrame:
    """Create a DataFrame from the rows, using the raw invoice line schema by default."""
    return spark.createDataFrame(_to_arrow_table(rows, schema), _to_struct_type(schema))


def append_parquet_file(
    table_dir: Path, rows: Iterable[tuple], schema: StructType | str = RAW_LINES_SCHEMA
) -> None:
    """Write the rows to a new Parquet file in the table directory."""
    table_dir.mkdir(parents=True, exist_ok=True)
    parquet.write_table(
        _to_arrow_table(rows, schema), table_dir / f"{uuid.uuid4().hex}.parquet"
    )


def apply_column_function(
    spark: SparkSession,
    function: Callable[[Column], Column],
    values: Sequence,
    data_type: str = "string",
) -> list:
    """Apply a column function to each value and return the results."""
    df = create_df(spark, [(value,) for value in values], f"value {data_type}")
    return df.select(function(F.col("value"))).toArrow().column(0).to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def list_data_files(table_dir: str | Path) -> set[str]:
    """Return the relative paths of a table's data files. Rewritten files get new names."""
    return {
        str(path.relative_to(table_dir)) for path in Path(table_dir).rglob("part-*")
    }


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect()
    for table in INPUT_SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table)
    return connection


def run_duckdb_sql(data_dir: str | Path, sql: str) -> pa.Table:
    """Run a DuckDB query against the input tables in `data_dir`."""
    return connect_duckdb(data_dir).sql(sql).to_arrow_table()


def collect_rows(rows: Rows) -> list[tuple]:
    """Collect the rows as plain tuples, preserving order."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return list(map(tuple, rows))


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert that the rows are equal, ignoring order. Only floats are compared with a tolerance."""
    if hasattr(actual, "schema") and hasattr(expected, "schema"):
        assert actual.schema.names == expected.schema.names
    actual_rows, expected_rows = (
        sorted(collect_rows(rows), key=_row_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row:
            pairs = zip(actual_row, expected_row, strict=True)
            assert all(
                _values_match(a, b) for a, b in pairs
            ), f"got {actual_row}, wanted {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _to_struct_type(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def _to_arrow_table(rows: Iterable[tuple], schema: StructType | str) -> pa.Table:
    arrow_schema = to_arrow_schema(_to_struct_type(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, arrow_schema)


def _row_sort_key(row: tuple) -> list:
    return [
        () if value is None or isinstance(value, float) else (value,) for value in row
    ]


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-10)
    return a == b
