"""Tests for staging files and report CSVs: byte-exact output and round-trip reads."""

from decimal import Decimal

import pytest

from tests.samples import SPECIAL_CHARACTER_LINES, STAGED_LINE
from tests.support import (
    assert_same_rows,
    list_data_files,
    create_df,
    line,
    collect_rows,
)
from tillroll.errors import MissingInputError
from tillroll.schemas import HOURLY_SALES_SCHEMA, LINE_COLUMNS, TOP_PRODUCTS_SCHEMA
from tillroll.sources.report_csv import read_report_csv, write_report_csv

HOURS_HEADER = '"hour","total_orders","total_revenue"\n'


def make_staged_line(**overrides: str) -> str:
    """Return the valid sample staged line with the given fields overridden."""
    return "\t".join(
        (dict(zip(LINE_COLUMNS, STAGED_LINE.split("\t"))) | overrides).values()
    )


def test_write_report_csv_overwrites_folder_and_supports_single_sorted_file(
    spark, tmp_path
):
    hourly_df = create_df(
        spark, [(9, None, Decimal("1.5")), (8, 1, Decimal(2))], HOURLY_SALES_SCHEMA
    )
    folder = tmp_path / "hours"
    write_report_csv(hourly_df, str(folder))
    assert len(list_data_files(folder)) == 2

    write_report_csv(hourly_df, str(folder), ["hour"], single_file=True)
    [part_file] = folder.glob("part-*.csv")
    assert part_file.read_text() == HOURS_HEADER + '"8","1","2.00"\n"9","","1.50"\n'


def test_report_csv_round_trips_text_and_reads_only_part_files(spark, tmp_path):
    products = [
        (code, name, 1, Decimal("0.10"))
        for _, code, name, *_ in SPECIAL_CHARACTER_LINES
    ]
    folder = tmp_path / "products"
    write_report_csv(create_df(spark, products, TOP_PRODUCTS_SCHEMA), str(folder))
    (folder / "notes.csv").write_text("not,part,of,it\n1,2,3,4\n")

    expected = [
        (code or None, name or None, *measures) for code, name, *measures in products
    ]
    assert_same_rows(read_report_csv(spark, str(folder), TOP_PRODUCTS_SCHEMA), expected)


def test_read_report_csv_reads_single_file_with_invalid_measures_as_null(
    spark, tmp_path
):
    path = tmp_path / "hours.csv"
    path.write_text(HOURS_HEADER + '"8","many","2.00"\n9.0,3,n/a\n')
    hourly_df = read_report_csv(spark, str(path), HOURLY_SALES_SCHEMA)
    assert collect_rows(hourly_df) == [(8, None, Decimal("2.00")), (9, 3, None)]


def test_read_report_csv_raises_without_part_files(spark, tmp_path):
    (tmp_path / "other.csv").write_text(HOURS_HEADER)
    for path in (tmp_path, tmp_path / "absent"):
        with pytest.raises(MissingInputError):
            read_report_csv(spark, str(path), HOURLY_SALES_SCHEMA)
