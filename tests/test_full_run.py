"""Tests for the end-to-end pipeline run, restart, verification and star schema."""

import shutil
from functools import partial
from pathlib import Path

import pytest

from tests.samples import EDGE_CASE_LINES
from tests.support import (
    append_parquet_file,
    assert_same_rows,
    collect_rows,
    run_duckdb_sql,
)
from tillroll.operators.cleaning import clean_lines
from tillroll.operators.reports import REPORTS, hourly_sales, top_products
from tillroll.queries import publishing as publishing_queries
from tillroll.queries.common import WITH_CLEAN


class InjectedFailure(Exception):
    """Raised by tests to simulate a failure."""


def stop() -> None:
    raise InjectedFailure


def test_star_schema_preserves_sales_and_has_unique_dimension_keys(
    spark, data_root, tmp_path
):
    generated_lines = collect_rows(
        run_duckdb_sql(f"{data_root}/sf0.001", "FROM invoice_lines")
    )
    append_parquet_file(
        tmp_path / "invoice_lines.parquet", generated_lines + EDGE_CASE_LINES
    )
    daily_sales_sql = f"""{WITH_CLEAN}
        SELECT invoice_date::DATE, stock_code, description, customer_id, country,
            sum(quantity)::BIGINT, sum(revenue)
        FROM clean GROUP BY ALL"""

    facts = collect_rows(publishing_queries.star_schema(spark, str(tmp_path)))

    assert_same_rows(
        [fact[:7] for fact in facts], run_duckdb_sql(tmp_path, daily_sales_sql)
    )
    for natural_key_index, surrogate_key_index in [(slice(1, 3), 7), (3, 8), (4, 9)]:
        natural_keys, surrogate_keys = zip(
            *{(fact[natural_key_index], fact[surrogate_key_index]) for fact in facts}
        )
        assert (
            len(set(natural_keys))
            == len(set(surrogate_keys) - {None})
            == len(surrogate_keys)
        )
