"""Column expressions for normalizing, truncating and hashing strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lowercased placeholders that spreadsheet exports use for missing values.
NULL_TOKENS = ("", "nan", "<na>")

# Maximum length of a product label on a chart, in code points.
LABEL_WIDTH = 35


def strip_padding(text: Column) -> Column:
    """Trim leading and trailing spaces, tabs, CRs and LFs."""
    return F.btrim(text, F.lit(" \t\r\n"))


def empty_as_null(text: Column) -> Column:
    """Replace empty strings with null, leaving other values unchanged."""
    return F.nullif(text, F.lit(""))


def blank_null_tokens(cell: Column) -> Column:
    """Trim a cell and replace ``NULL_TOKENS`` (case-insensitive) with null."""
    text = strip_padding(cell)
    return F.when(~F.lower(text).isin(*NULL_TOKENS), text)


def scrub_description(description: Column) -> Column:
    """Replace each tab, LF and CR with a space so it is not read as a field or row delimiter."""
    return F.regexp_replace(description, r"[\t\n\r]", " ")


def fold_spelling(text: Column) -> Column:
    """Normalize text by collapsing whitespace, trimming and lowercasing."""
    return F.lower(F.trim(F.regexp_replace(text, r"[ \t\r\n]+", " ")))


def short_label(description: Column, width: int = LABEL_WIDTH) -> Column:
    """Truncate a description to ``width`` characters for use as a bar chart label."""
    return F.substring(description, 1, width)


def fingerprint(*columns: str) -> Column:
    """Return a 64-bit hash of the columns that, unlike a plain hash, encodes null positions."""
    return F.xxhash64(*columns, *(F.col(name).isNull() for name in columns))
