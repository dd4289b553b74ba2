"""Parse cell text from an .xlsx file (ECMA-376). Runs on executors using only the standard library."""

import functools
import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from xml.etree.ElementTree import Element, fromstring, iterparse

# IDs of the built-in date and time number formats.
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
# Matches literal text and colour or locale specifiers in a format code.
_FORMAT_LITERALS = re.compile(r'"[^"]*"|[\\_*].|\[(?![hms]+\])[^\]]*\]', re.IGNORECASE)
_ESCAPED_CHARACTER = re.compile(r"_x(?![Dd][89A-Fa-f])([0-9A-Fa-f]{4})_")
_PARSED_AT_ONCE_BYTES = 2**20


class Workbook:
    """An .xlsx reader. Opening the file or reading rows raises if a required part is corrupt."""

    def __init__(self, content: bytes):
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        main_part = self._related_parts("")["officeDocument"]
        parts = self._related_parts(main_part)
        root = fromstring(self._archive.read(main_part))
        self._ns = root.tag.removesuffix("workbook")
        self._from_1904 = any(
            properties.get("date1904") in ("1", "true")
            for properties in root.findall("{*}workbookPr")
        )
        self._strings = [
            self._text(si) for si in self._elements(parts.get("sharedStrings"), "si")
        ]
        self._date_styles = self._find_date_styles(parts.get("styles"))
        self.sheets = [
            (
                sheet.get("name"),
                parts[next(v for k, v in sheet.items() if k.endswith("}id"))],
            )
            for sheet in root.findall("{*}sheets/{*}sheet")
        ]

    def rows(self, sheet_part: str) -> Iterator[tuple[int, list[str | None]]]:
        """Yield the row number and cell values of each non-empty row. Empty cells are None."""
        row_no = 0
        get_column_number = functools.cache(_column_letters_to_number)
        for row in self._elements(sheet_part, "row"):
            row_no = int(row.get("r", row_no + 1))
            values, column_no = {}, 0
            for cell in row.findall(self._ns + "c"):
                letters = cell.get("r", "").rstrip("0123456789")
                column_no = get_column_number(letters) if letters else column_no + 1
                if value := self._value(cell):
                    values[column_no] = value
            if values:
                yield row_no, list(map(values.get, range(1, max(values) + 1)))

    def _value(self, cell: Element) -> str | None:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            return "".join(map(self._text, cell.findall(self._ns + "is")))
        raw_value = cell.findtext(self._ns + "v")
        if not raw_value or cell_type == "e":
            return None
        if cell_type == "s":
            return self._strings[int(raw_value)]
        if cell_type == "b":
            return "TRUE" if raw_value in ("1", "true") else "FALSE"
        if cell_type == "n" and cell.get("s", "0") in self._date_styles:
            return _format_serial_date(raw_value, self._from_1904)
        return _unescape(raw_value)

    def _text(self, element: Element) -> str:
        """Concatenate plain text and rich text runs, ignoring phonetic hints."""
        plain_text = _unescape(element.findtext(self._ns + "t", ""))
        return plain_text + "".join(map(self._text, element.findall(self._ns + "r")))

    def _find_date_styles(self, styles_part: str | None) -> set[str]:
        if styles_part is None:
            return set()
        styles = fromstring(self._archive.read(styles_part))
        is_date_format = dict.fromkeys(_DATE_FORMAT_IDS, True)
        for custom_format in styles.findall("{*}numFmts/{*}numFmt"):
            placeholders = _FORMAT_LITERALS.sub(
                "", custom_format.get("formatCode", "")
            ).lower()
            is_date_format[int(custom_format.get("numFmtId"))] = any(
                c in placeholders for c in "ymdhs"
            )
        return {
            str(index)
            for index, style in enumerate(styles.findall("{*}cellXfs/{*}xf"))
            if is_date_format.get(int(style.get("numFmtId", 0)))
        }

    def _related_parts(self, part: str) -> dict[str, str]:
        """Return the archive paths a part references, keyed by both relationship ID and type."""
        folder, name = posixpath.split(part)
        targets = {}
        for rel in fromstring(
            self._archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
        ):
            target = posixpath.normpath(
                posixpath.join(folder, rel.get("Target"))
            ).lstrip("/")
            targets[rel.get("Id")] = targets[posixpath.basename(rel.get("Type"))] = (
                target
            )
        return targets

    def _elements(self, part: str | None, tag: str) -> Iterator[Element]:
        """Yield a part's ``tag`` elements. Large parts are streamed, which is slower but saves memory."""
        if part is None:
            return
        qualified_tag = self._ns + tag
        if self._archive.getinfo(part).file_size <= _PARSED_AT_ONCE_BYTES:
            yield from fromstring(self._archive.read(part)).iter(qualified_tag)
            return
        with self._archive.open(part) as stream:
            for _, element in iterparse(stream):
                if element.tag == qualified_tag:
                    yield element
                    element.clear()


def _column_letters_to_number(letters: str) -> int:
    if not re.fullmatch("[A-Z]{1,3}", letters):
        raise ValueError(f"{letters!r} is no column")
    return functools.reduce(
        lambda acc, letter: acc * 26 + ord(letter) - ord("@"), letters, 0
    )


def _unescape(text: str) -> str:
    if "_x" not in text:
        return text
    return _ESCAPED_CHARACTER.sub(lambda match: chr(int(match.group(1), 16)), text)


def _format_serial_date(serial: str, from_1904: bool) -> str:
    """Format an Excel serial date as a timestamp to the nearest second, or return it as is if invalid."""
    try:
        days = Decimal(serial)
        # Excel's 1900 date system includes the nonexistent 29 February 1900 as day 60.
        epoch = (
            datetime(1904, 1, 1)
            if from_1904
            else datetime(1899, 12, 31 if days < 60 else 30)
        )
        seconds = int((days * 86_400).to_integral_value(ROUND_HALF_UP))
        return (epoch + timedelta(seconds=seconds)).isoformat(" ")
    except (ArithmeticError, ValueError):
        return serial
