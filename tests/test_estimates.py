"""Tests that sketches and sampling stay within their documented error bounds."""

import math
from collections import Counter

import pytest

from tests.samples import EDGE_CASE_LINES
from tests.support import (
    append_parquet_file,
    assert_same_rows,
    collect_rows,
    run_duckdb_sql,
)
from tillroll.operators.orders import sample_invoices
from tillroll.queries import estimates
from tillroll.queries.common import LINE_COLUMNS_SQL, WITH_CLEAN, read_clean
from tillroll.queries.orders import invoice_sample
from tillroll.queries.quality import UNIQUE_COUNTS_SQL


@pytest.fixture(scope="module", params=["generated", "odd"])
def data_dir(request, spark, data_root, tmp_path_factory) -> str:
    if request.param == "generated":
        return f"{data_root}/sf0.1"
    edge_case_dir = tmp_path_factory.mktemp("odd")
    append_parquet_file(edge_case_dir / "invoice_lines.parquet", EDGE_CASE_LINES)
    return str(edge_case_dir)


def approx_count(count: int):
    return pytest.approx(count, abs=max(2, 0.05 * count))


def test_approx_unique_counts_are_within_tolerance(spark, data_dir):
    distinct_rows_sql = (
        f"SELECT 'unique_rows', count(DISTINCT ({LINE_COLUMNS_SQL})) FROM invoice_lines"
    )
    exact = collect_rows(
        run_duckdb_sql(data_dir, f"{UNIQUE_COUNTS_SQL} UNION ALL {distinct_rows_sql}")
    )
    estimated = dict(collect_rows(estimates.approx_unique_counts(spark, data_dir)))
    assert estimated == {metric: approx_count(count) for metric, count in exact}


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    sorted_values_sql = f"""{WITH_CLEAN}
        SELECT country, unnest(['quantity', 'unit_price', 'revenue']), unnest([
            list_sort(list(quantity)), list_sort(list(unit_price)), list_sort(list(revenue))
        ]) FROM clean GROUP BY country"""
    exact = {
        row[:2]: row[2]
        for row in collect_rows(run_duckdb_sql(data_dir, sorted_values_sql))
    }

    estimated = collect_rows(estimates.approx_line_quantiles(spark, data_dir))

    assert len(estimated) == 5 * len(exact)
    for country, measure, percentile, line_count, estimate in estimated:
        values = exact[country, measure]
        min_rank = max(1, math.floor((percentile - 0.5) * len(values) / 100))
        max_rank = min(len(values), math.ceil((percentile + 0.5) * len(values) / 100))
        assert line_count == len(values)
        assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_frequent_values_include_heavy_hitters_and_exclude_rare_values(spark, data_dir):
    value_counts_sql = """
        SELECT name, value, count(*) FROM invoice_lines
        UNPIVOT (value FOR name IN (invoice_no, stock_code, customer_id, country)) GROUP BY ALL"""
    exact = {
        row[:2]: row[2]
        for row in collect_rows(run_duckdb_sql(data_dir, value_counts_sql))
    }
    [(total,)] = collect_rows(
        run_duckdb_sql(data_dir, "SELECT count(*) FROM invoice_lines")
    )

    estimated = {
        row[:2]: row[2]
        for row in collect_rows(estimates.approx_frequent_values(spark, data_dir))
    }

    assert estimated.keys() >= {
        value for value, count in exact.items() if count >= 0.005 * total
    }
    for value, estimate in estimated.items():
        assert exact[value] >= 0.0025 * total >= abs(estimate - exact[value])


def test_monthly_sketches_roll_up_to_longer_periods(spark, data_dir):
    period_counts_sql = f"""{WITH_CLEAN}
        SELECT level, period, place, count(DISTINCT customer_id), count(DISTINCT invoice_no) FROM (
            SELECT customer_id, invoice_no,
                unnest(['quarter', 'year', 'country_year', 'total']) AS level,
                unnest([year || '-Q' || quarter(invoice_date), year::TEXT, year::TEXT, 'all'])
                    AS period,
                unnest([NULL, NULL, country, NULL]) AS place
            FROM clean
        ) GROUP BY ALL"""
    exact = collect_rows(run_duckdb_sql(data_dir, period_counts_sql))
    estimated = collect_rows(estimates.approx_period_customers(spark, data_dir))
    assert len(estimated) == len(exact)
    assert {r[:3]: r[3:] for r in estimated} == {
        r[:3]: (approx_count(r[3]), approx_count(r[4])) for r in exact
    }


def test_sample_contains_ten_percent_of_invoices_with_all_their_lines(spark, data_dir):
    all_lines_sql = f"{WITH_CLEAN} SELECT {LINE_COLUMNS_SQL}, revenue FROM clean WHERE invoice_no IS NOT NULL"
    lines = collect_rows(run_duckdb_sql(data_dir, all_lines_sql))
    sample = collect_rows(invoice_sample(spark, data_dir))
    sampled_invoices = {row[0] for row in sample}

    assert_same_rows(sample, [row for row in lines if row[0] in sampled_invoices])
    strata = {
        (s, row[0])
        for row in lines
        for s in ((), (row[7],), (row[4].year, row[4].month))
    }
    sample_counts = Counter(
        stratum for stratum, invoice_no in strata if invoice_no in sampled_invoices
    )
    for stratum, invoice_count in Counter(stratum for stratum, _ in strata).items():
        assert invoice_count < 100 or abs(
            sample_counts[stratum] - invoice_count / 10
        ) <= 1.5 * math.sqrt(invoice_count)


def test_invoice_sampling_is_independent_of_other_rows(spark, data_root):
    clean_df = read_clean(spark, f"{data_root}/sf0.001")
    single_year_df = spark.createDataFrame(
        clean_df.filter("year = 2024").toArrow(), clean_df.schema
    )
    expected_df = sample_invoices(clean_df).filter("year(invoice_date) = 2024")
    assert_same_rows(sample_invoices(single_year_df), expected_df)
