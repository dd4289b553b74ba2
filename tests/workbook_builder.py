"""Build small .xlsx files with known contents for testing workbook readers."""

import io
import zipfile
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from xml.sax.saxutils import escape

_MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

BUILT_IN_DATE, CUSTOM_DATE, CUSTOM_MONEY = 1, 2, 3
_STYLES_XML = f"""<styleSheet xmlns="{_MAIN_NS}"><numFmts>
<numFmt numFmtId="164" formatCode="dd/mm/yyyy\\ hh:mm"/>
<numFmt numFmtId="165" formatCode="[Red]0.00&quot; marks&quot;"/></numFmts>
<cellXfs><xf numFmtId="0"/><xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>
</styleSheet>"""


@dataclass(frozen=True)
class Cell:
    """A worksheet cell defined by its raw XML attributes and content."""

    attributes: str
    content: str


def number(literal: str, style: int = 0) -> Cell:
    return Cell(f's="{style}"', f"<v>{literal}</v>")


Sheet = Sequence[Sequence[str | Cell | None]]


def workbook(sheets: Mapping[str, Sheet], from_1904: bool = False) -> bytes:
    """Build an .xlsx file, storing text as shared strings and omitting None cells.

    Worksheet parts are numbered in reverse to simulate a workbook with reordered tabs.
    """
    shared_strings: dict[str, int] = {}
    parts = {name: f"sheet{len(sheets) - index}" for index, name in enumerate(sheets)}
    members = {
        f"xl/worksheets/{parts[name]}.xml": _build_sheet_xml(
            sheets[name], shared_strings
        )
        for name in sheets
    }
    sheets_xml = "".join(
        f'<sheet name="{name}" r:id="{part}"/>' for name, part in parts.items()
    )
    strings_xml = "".join(
        f"<si><t>{escape(text, {chr(13): '&#13;'})}</t></si>" for text in shared_strings
    )
    members |= {
        "_rels/.rels": _build_relationships_xml(
            [("book", "officeDocument", "xl/workbook.xml")]
        ),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_MAIN_NS}" xmlns:r="{_RELATIONSHIPS_NS}">'
            f'<workbookPr date1904="{from_1904:d}"/><sheets>{sheets_xml}</sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(
            [
                ("texts", "sharedStrings", "sharedStrings.xml"),
                ("looks", "styles", "/xl/styles.xml"),
                *(
                    (part, "worksheet", f"worksheets/{part}.xml")
                    for part in parts.values()
                ),
            ]
        ),
        "xl/sharedStrings.xml": f'<sst xmlns="{_MAIN_NS}">{strings_xml}</sst>',
        "xl/styles.xml": _STYLES_XML,
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def as_cells(raw_line: tuple) -> list[str | None]:
    """Convert a typed invoice line to a row of string cells, preserving nulls."""
    return [None if value is None else str(value) for value in raw_line]


def _build_sheet_xml(rows: Sheet, shared_strings: dict[str, int]) -> str:
    def build_cell_xml(address: str, cell: str | Cell) -> str:
        if isinstance(cell, str):
            cell = Cell(
                't="s"',
                f"<v>{shared_strings.setdefault(cell, len(shared_strings))}</v>",
            )
        return f'<c r="{address}" {cell.attributes}>{cell.content}</c>'

    def build_row_xml(row_no: int, cells: Sequence[str | Cell | None]) -> str:
        cells_by_address = {
            f"{chr(ord('A') + index)}{row_no}": cell for index, cell in enumerate(cells)
        }
        cell_elements = (
            build_cell_xml(*entry)
            for entry in cells_by_address.items()
            if entry[1] is not None
        )
        return f'<row r="{row_no}">{"".join(cell_elements)}</row>'

    rows_xml = "".join(
        build_row_xml(row_no, cells) for row_no, cells in enumerate(rows, start=1)
    )
    return (
        f'<worksheet xmlns="{_MAIN_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
    )


def _build_relationships_xml(relationships: Sequence[tuple[str, str, str]]) -> str:
    elements = "".join(
        f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, rel_type, target in relationships
    )
    return f'<Relationships xmlns="{_PACKAGE_NS}">{elements}</Relationships>'
