"""Tests for reading .xlsx files and loading them into the raw table."""

import io
import re
import zipfile
from collections import Counter

import pytest
from py4j.java_gateway import JavaMember
from pyarrow import parquet
from tests.support import assert_same_rows
from tests.workbook_builder import (
    BUILT_IN_DATE,
    CUSTOM_DATE,
    CUSTOM_MONEY,
    Cell,
    number,
    workbook,
)
from tillroll.operators.workbooks import first_sheet_overview, workbook_cells
from tillroll.plans.tables import LINEAGE
from tillroll.schemas import LINE_COLUMNS
from tillroll.sources import workbooks, xlsx
from tillroll.sources.workbooks import read_workbooks


def read_cell(cell: str | Cell, from_1904: bool = False) -> str | None:
    book = xlsx.Workbook(workbook({"Sheet": [[cell, "end"]]}, from_1904))
    [(_, cells)] = book.rows(book.sheets[0][1])
    return cells[0]


@pytest.mark.parametrize(
    ("cell", "expected"),
    [
        (" a & <b>\r\n", " a & <b>\r\n"),
        ("", None),
        ("a_x000D_b _x005F_x000D_", "a\rb _x000D_"),
        (
            Cell('t="inlineStr"', "<is><r><t>RED </t></r><r><t>MUG</t></r></is>"),
            "RED MUG",
        ),
        (Cell('t="inlineStr"', "<is><t>MUG</t><rPh><t>hint</t></rPh></is>"), "MUG"),
        (Cell('t="b"', "<v>1</v>"), "TRUE"),
        (Cell('t="b"', "<v>0</v>"), "FALSE"),
        (Cell('t="e"', "<v>#N/A</v>"), None),
        (Cell('t="str"', "<f>A2</f><v>stored</v>"), "stored"),
        (Cell("", "<f>1+1</f>"), None),
        (number("2.5499999999999998"), "2.5499999999999998"),
        (number("4.5", CUSTOM_MONEY), "4.5"),
        (number("40513.5", BUILT_IN_DATE), "2010-12-01 12:00:00"),
        (number("40513.999999", CUSTOM_DATE), "2010-12-02 00:00:00"),
        (number("59", BUILT_IN_DATE), "1900-02-28 00:00:00"),
        (number("1e30", BUILT_IN_DATE), "1e30"),
    ],
)
def test_cell_is_decoded_to_text(cell, expected):
    assert read_cell(cell) == expected


def test_dates_use_workbook_date_system():
    assert (
        read_cell(number("39051.5", BUILT_IN_DATE), from_1904=True)
        == "2010-12-01 12:00:00"
    )


@pytest.fixture
def two_tabs(spark, tmp_path):
    first_sheet = [
        ["Code", None, "Code"],
        ["A", "stray"],
        [],
        [Cell('t="e"', "<v>#REF!</v>"), None, " "],
    ]
    (tmp_path / "7.xlsx").write_bytes(
        workbook({"First": first_sheet, "Second": [[], ["B"]]})
    )
    (tmp_path / "8.xlsx").write_bytes(workbook({"Only": [["Code"]]}))
    return read_workbooks(spark, str(tmp_path))


def test_workbook_cells_include_sheet_address_and_header(two_tabs):
    expected = [
        (7, 1, 2, 1, "First", "Code", "A"),
        (7, 1, 2, 2, "First", None, "stray"),
        (7, 1, 4, 3, "First", "Code", " "),
        (7, 2, 2, 1, "Second", None, "B"),
    ]
    assert_same_rows(workbook_cells(two_tabs), expected)


def test_first_sheet_overview_covers_only_columns_with_headers(two_tabs):
    expected = [
        (7, 1, "Code", 2, 1, 1),
        (7, 3, "Code", 2, 1, 1),
        (8, 1, "Code", 0, 0, 0),
    ]
    assert_same_rows(first_sheet_overview(two_tabs), expected)


def test_workbook_exceeding_buffer_limit_streams_all_rows_or_none(monkeypatch):
    rows = [[f"cell {n}"] for n in range(100)]
    # The last cell is intentionally corrupt: its shared string index is out of range.
    valid, corrupt = (
        workbook({"S": [*rows, [last_cell]]})
        for last_cell in ("", Cell('t="s"', "<v>999</v>"))
    )
    monkeypatch.setattr(workbooks, "_ROWS_PER_BATCH", 10)
    buffered = workbooks._decode_file({}, valid)
    monkeypatch.setattr(workbooks, "_MOST_HELD_BYTES", 2 * buffered[0].nbytes)

    streamed = workbooks._decode_file({}, valid)
    assert [next(streamed), *streamed] == buffered and len(buffered) == 10
    [error_batch] = workbooks._decode_file({}, corrupt)
    assert error_batch["error"].to_pylist() == ["IndexError: list index out of range"]


def test_jvm_call_count_does_not_grow_with_file_count(spark, tmp_path, monkeypatch):
    call_counts = Counter()
    original_call = JavaMember.__call__

    def record_call(member, *args):
        call_counts[file_count] += 1
        return original_call(member, *args)

    monkeypatch.setattr(JavaMember, "__call__", record_call)
    for file_count in (1, 2, 300):
        for index in range(file_count):
            (tmp_path / f"{index}.xlsx").touch()
        assert read_workbooks(spark, str(tmp_path)).count() == file_count
    assert call_counts[300] == call_counts[2]


def _count_non_empty_cells(content: bytes) -> int:
    """Count the non-empty cells below row 1 using regexes rather than an XML parser."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return 0
    archive = zipfile.ZipFile(io.BytesIO(content))
    xml = "".join(archive.read(name).decode() for name in archive.namelist())
    shared_strings = re.findall("<si>(.*?)</si>", xml, re.DOTALL)

    def has_value(attributes: str, body: str) -> bool:
        value = re.sub("<f>.*?</f>|<[^>]*>", "", body)
        if 't="s"' in attributes:
            value = re.sub("<[^>]*>", "", shared_strings[int(value)])
        return value != "" and 't="e"' not in attributes

    cells = re.findall(r'<c r="[A-Z]+(\d+)"([^>/]*)>(.*?)</c>', xml, re.DOTALL)
    return sum(row_no != "1" and has_value(*cell) for row_no, *cell in cells)
