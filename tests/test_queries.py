"""Tests for every built-in query against its reference SQL, on dirty and empty tables."""

import inspect
import re
import shutil
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.samples import EDGE_CASE_SHEETS, EDGE_CASE_TABLES
from tests.support import (
    append_parquet_file,
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    run_duckdb_sql,
)
from tillroll.queries import discover_queries
from tillroll.sources.datasets import INPUT_SCHEMAS

QUERIES = discover_queries()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}
ORDERED_QUERIES = {
    "sales_by_country",
    "top_products",
    "monthly_sales",
    "customer_summary",
    "hourly_sales",
    "top_10_countries",
    "top_10_products",
    "monthly_revenue_trend",
    "orders_by_hour",
    "sort_by_measure",
    "sort_by_period",
    "preview_rows",
}
# These queries intentionally fail when there is no workbook; their own tests cover that case.
FILE_BASED_QUERIES = {"workbooks_to_reports"}
CASES = [
    *(("dirty", name) for name in SQL_STATEMENTS),
    *(("empty", name) for name in QUERIES if name not in FILE_BASED_QUERIES),
]


@pytest.fixture(scope="module")
def folders(spark, data_root, tmp_path_factory):
    """Create the dirty (generated plus edge-case rows) and empty (sheet headers only) datasets."""
    dirty_dir = tmp_path_factory.mktemp("dirty")
    empty_dir = tmp_path_factory.mktemp("empty")
    for table, edge_case_rows in EDGE_CASE_TABLES.items():
        name = f"{table}.parquet"
        schema = INPUT_SCHEMAS[table]
        append_parquet_file(dirty_dir / name, edge_case_rows, schema)
        shutil.copyfile(f"{data_root}/sf0.01/{name}", dirty_dir / name / name)
    for table, schema in INPUT_SCHEMAS.items():
        append_parquet_file(
            empty_dir / f"{table}.parquet",
            EDGE_CASE_SHEETS if table == "sheets" else [],
            schema,
        )
    return {"dirty": str(dirty_dir), "empty": str(empty_dir)}


@pytest.fixture(scope="module")
def outcomes(request, spark, folders):
    """Run the selected cases concurrently, since a single small query leaves most cores idle."""

    def run_query(tables: str, name: str):
        df = QUERIES[name](spark, folders[tables])
        return df, df.toArrow()

    selected_cases = [
        (item.callspec.params["tables"], item.callspec.params["name"])
        for item in request.session.items
        if item.function is test_query
    ]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run_query, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_query(outcomes, folders, tables, name):
    df, result = outcomes.pop((tables, name)).result()

    plan = get_physical_plan(df)
    for slow_operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython"):
        assert slow_operator not in plan
    if name in SQL_STATEMENTS:
        expected = run_duckdb_sql(folders[tables], SQL_STATEMENTS[name])
        assert expected.num_rows or tables == "empty"
        assert_same_rows(result, expected)
        assert name not in ORDERED_QUERIES or collect_rows(result) == collect_rows(
            expected
        )
    elif name == "approx_unique_counts":
        assert result["estimate"].to_pylist() == [0] * 5
    else:
        assert result.num_rows == 0


def test_every_query_has_a_docstring():
    assert all(query.__doc__ for query in QUERIES.values())
