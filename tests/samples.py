"""Small test datasets covering data quality issues and edge cases. All rows are synthetic."""

from datetime import datetime

from tests.support import delivered, line

HEADERS = [
    "Invoice",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "Price",
    "Customer ID",
    "Country",
]
ALTERNATE_HEADERS = ["InvoiceNo", *HEADERS[1:5], "UnitPrice", "CustomerID", "Country"]

# Fifteen invoice lines whose expected profile and reports are hand-computed in the tests.
SAMPLE_LINES = [
    line("1001", "A", "MUG", 2, "2010-12-01 08:59", "1.25", "11", "UK"),
    line("1001", "A", "MUG", 2, "2010-12-01 08:59", "1.25", "11", "UK"),
    line("1001", "B", 'FRAME, 7"', 1, "2010-12-01 09:00", "10.00", "11", "UK"),
    line("1002", "A", "MUG RED", 3, "2011-01-05 09:30", "1.25", "11", "France"),
    line("1003", "A", "MUG", 4, "2011-01-05 10:00", "1.25", None, "Bermuda"),
    line("1004", "B", 'FRAME, 7"', 1, "2011-01-06 10:00", "10.00", "", "UK"),
    line("C1005", "A", "MUG", -2, "2011-01-07 11:00", "1.25", "11", "UK"),
    line("C1006", "M", "", 1, "2011-01-07 11:00", "7.00", "12", "UK"),
    line("1007", "A", None, 1, "2011-01-08 12:00", "1.25", "12", "UK"),
    line("1008", "A", "MUG", 0, "2011-01-08 12:00", "0.00", "12", "UK"),
    line("1009", "A", "MUG", 1, "2011-01-08 12:00", "-1.25", "12", "UK"),
    line("1010", "A", "MUG", 1, None, "1.25", "12", "UK"),
    line("1011", "A", "MUG", None, "2011-01-08 12:00", None, None, "UK"),
    line("1011", "A", "MUG", None, "2011-01-08 12:00", None, None, "UK"),
    line(None, "A", "MUG", 1, "2011-01-09 12:00", "1.25", "13", None),
]

# Values prone to corruption by text formats, databases and time zone conversions.
SPECIAL_CHARACTER_LINES = [
    line("#1", " A ", '  "QUOTED", with\\slash\\  ', country=" padded "),
    line("007", "0012", "two\nlines\r\nand\ta tab\r", customer_id=" "),
    line("", "", "", customer_id="", country=""),
    line(None, None, "NAMELESS", customer_id=None, country=None),
    line("8", "\uff21", "CAF\u00c9", country="\U0001f338"),
    line("8", "\U0001f338", "CAFE\u0301", country="\uff21"),
    line("9", "L", "LONG " * 1800),
    line("10", time="2024-03-10 02:30"),
    line("10", time="2024-11-03 01:30:00.250"),
    line("11", "T\tAB", country='"\n'),
    (None,) * 8,
]

EDGE_CASE_LINES = [
    *SAMPLE_LINES,
    *SPECIAL_CHARACTER_LINES,
    *[line("20", "COPY")] * 50,
    line("21", "HUGE", "HUGE", 2**31 - 1, "2012-06-30 23:59", "99999999.99", "21"),
    line("C22", "HUGE", "HUGE", -(2**31), "2012-07-01 00:00", "99999999.99", "21"),
    line("23", "HUGE", None, -(2**31), None, "0.00", None),
    line("24", time="2024-01-31 23:59", customer_id="24"),
    line("24", time="2024-02-01 00:29", customer_id="25", country=None),
    line("26", "TIE", price="2.00", customer_id="26"),
    line("26", "TIE", price="1.00", customer_id="26"),
    line(None, "TIE", price="0.50", customer_id="26"),
    line("C27", "TIE", quantity=-5, customer_id="26"),
    line("C28", "TIE", quantity=-1, time="2024-01-10 09:59", customer_id="26"),
    line("C29", None, quantity=-1, customer_id=""),
]

EDGE_CASE_DELIVERIES = [
    delivered(2, "2025-03-20 08:00", line("1001", quantity=5, time="2011-02-01 10:00")),
    delivered(2, "2025-03-20 08:00", line("1001", quantity=5, time="2011-02-01 10:00")),
    delivered(1, "2025-03-20 08:00", line("1001", quantity=9, time="2010-12-01 08:59")),
    delivered(9, "2025-03-19 08:00", line("1001", quantity=7)),
    delivered(3, "2025-03-21 08:00", line("21", quantity=0, customer_id="21")),
    delivered(3, "2025-03-21 08:00", SAMPLE_LINES[3]),
    delivered(
        4, "2025-03-09 02:30", line("30", time="2025-03-08 02:30", customer_id="30")
    ),
    delivered(
        4, "2025-03-09 02:30", line("30", time="2025-03-08 02:29", customer_id="30")
    ),
    delivered(4, "2025-03-09 02:30", line("31", time="2025-03-09 03:00")),
    *(
        delivered(5, "2025-03-22 08:00", raw_line)
        for raw_line in SPECIAL_CHARACTER_LINES
    ),
]

_VALID_CELLS = ["1", "A", "MUG", "6", "2024-01-10 10:00:00", "2.50", "42", "UK"]

EDGE_CASE_SHEETS = [
    (-1, "usual", HEADERS),
    (-2, "reversed", ALTERNATE_HEADERS[::-1]),
    (
        -3,
        "doubled",
        ["Invoice", None, "", "invoice_no", "price", " Country", "Price", "UnitPrice"],
    ),
    (-4, "no headers", []),
    (-5, "no rows", HEADERS),
]
EDGE_CASE_SHEET_ROWS = [
    (-1, 2, _VALID_CELLS),
    (-1, 3, _VALID_CELLS),
    (-1, 4, []),
    (-1, 5, [*_VALID_CELLS, "surplus"]),
    (-1, 6, ["", None, "a\r\nb\tc", "6.5", "45310", "1,200", "walk-in"]),
    (-1, 7, [" 2 ", " ", " ", " \t", "2023-02-29", "1e9", " <Na> ", ""]),
    (-2, 2, ["UK", "0042.0", "2.495", "2024-01-10T10:00", " 0.6e1\n", "MUG", "A", "1"]),
    (-3, 2, ["", "x", "y", "3", "9", "UK", None, "4.5"]),
    (-4, 2, ["remark"]),
    (-9, 2, _VALID_CELLS),
]

STAGED_HEADER = "\t".join(HEADERS)
STAGED_LINE = "\t".join(_VALID_CELLS)
EDGE_CASE_STAGED_FILES = [
    (-1, "empty", ""),
    (-2, "header only", STAGED_HEADER),
    (-3, "no header", f"{STAGED_LINE}\r\n{STAGED_LINE}"),
    (-4, "blank first", f"\n{STAGED_HEADER}\n\r\n{STAGED_LINE}\n \n{STAGED_LINE}\t\n"),
    (-5, "quoted", f'{STAGED_HEADER}\n"1"\t""\t"a\t""b"""\t"+6"\t\t-.5e1\t7"\t"open\n'),
    (-6, "all null", STAGED_HEADER + "\n" + "\t" * 7),
    (-7, "cut off", f"{STAGED_HEADER}\r\n{STAGED_LINE}\r"),
]

EDGE_CASE_ERASURE_REQUESTS = [
    (-index, customer_id, datetime(2025, 4, 1))
    for index, customer_id in enumerate(
        ["12", "12", "26", "", None, "11 ", "011"], start=1
    )
]

EDGE_CASE_TABLES = {
    "invoice_lines": EDGE_CASE_LINES,
    "delivered_lines": EDGE_CASE_DELIVERIES,
    "sheets": EDGE_CASE_SHEETS,
    "sheet_rows": EDGE_CASE_SHEET_ROWS,
    "staged_files": EDGE_CASE_STAGED_FILES,
    "erasure_requests": EDGE_CASE_ERASURE_REQUESTS,
}
