"""Read a folder of workbooks into a batch or streaming DataFrame of sheet rows.

Python tasks only unzip the files and extract cell text; Spark handles header matching and casting.
Workbooks are not splittable, so parallelism depends on the number of files.
"""

import itertools
import sys
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillroll.errors import MissingInputError
from tillroll.operators.relational import union_by_name
from tillroll.sources import files, xlsx

_FILE_PATTERN = "*.[xX][lL][sS][xX]"
_BINARY_FILES = "path string, modificationTime timestamp, length bigint, content binary"
_ROWS_PER_BATCH = 10_000
_MOST_HELD_BYTES = 2**26
_DECODED = pa.schema(
    {
        "workbook_id": pa.int64(),
        "file_name": pa.string(),
        "sheet_no": pa.int32(),
        "sheet_name": pa.string(),
        "row_no": pa.int64(),
        "headers": pa.list_(pa.string()),
        "cells": pa.list_(pa.string()),
        "error": pa.string(),
    }
)

# Pickle the decoding modules by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def require_workbooks(spark: SparkSession, folder: str) -> None:
    """Raise ``MissingInputError`` if ``folder`` contains no .xlsx files."""
    if not files.has_glob_match(spark, folder, _FILE_PATTERN):
        raise MissingInputError(f"There is no workbook in {folder}")


def read_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Read all .xlsx files (case-insensitive) in ``folder``. See :func:`decode` for the output."""
    files_df = _scan_workbook_files(spark, folder)
    return union_by_name([decode(files_df), _find_skipped_files(files_df, folder)])


def stream_workbooks(
    spark: SparkSession, folder: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Decode .xlsx files as they arrive, except those reported by :func:`find_skipped_workbooks`."""
    reader = files.create_file_stream_reader(
        spark, _BINARY_FILES, files_per_batch
    ).format("binaryFile")
    return decode(_add_file_name(reader.load(folder, pathGlobFilter=_FILE_PATTERN)))


def deduplicate_file_reads(batch_df: DataFrame) -> DataFrame:
    """Drop rows read more than once from a materialised micro-batch of :func:`stream_workbooks`.

    Spark re-lists every file in a batch for each file name that contains a glob metacharacter.
    """
    if batch_df.where(F.col("file_name").rlike(r"[{}\[\]*?\\]")).isEmpty():
        return batch_df
    return batch_df.dropDuplicates(["file_name", "sheet_no", "row_no"])


def find_skipped_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Return an ``error`` row for each empty or hidden workbook, which Spark's file scans skip."""
    return _find_skipped_files(_scan_workbook_files(spark, folder), folder)


def decode(files_df: DataFrame) -> DataFrame:
    """Decode ``(file_name, content)`` into one row per non-empty sheet row.

    Each row has its sheet and row number, its ``cells`` and the ``headers`` from row 1 of its sheet.
    A file that cannot be fully parsed yields a single ``error`` row with null sheet and row fields.
    """
    with_id_df = files_df.select(
        _derive_workbook_id().alias("workbook_id"), "file_name", "content"
    )
    return with_id_df.mapInArrow(_decode_files, from_arrow_schema(_DECODED))


def _scan_workbook_files(spark: SparkSession, folder: str) -> DataFrame:
    return _add_file_name(
        spark.read.load(folder, "binaryFile", pathGlobFilter=_FILE_PATTERN)
    )


def _find_skipped_files(scanned_df: DataFrame, folder: str) -> DataFrame:
    listed_df = _add_file_name(
        files.list_paths(scanned_df.sparkSession, folder, _FILE_PATTERN)
    )
    error = F.when(
        F.col("file_name").rlike("^[_.]"),
        "The name starts with _ or a dot, which hides the file",
    ).otherwise("The file is empty")
    skipped_df = listed_df.join(
        scanned_df.select("file_name"), "file_name", "left_anti"
    )
    return skipped_df.select(
        _derive_workbook_id().alias("workbook_id"), "file_name", error.alias("error")
    )


def _add_file_name(df: DataFrame) -> DataFrame:
    return df.withColumn("file_name", F.substring_index("path", "/", -1))


def _derive_workbook_id() -> Column:
    """Parse the ID from a ``<number>.xlsx`` file name, falling back to a hash of the name."""
    id_text = F.regexp_extract("file_name", r"\A(0|-?[1-9]\d*)\.xlsx\z", 1)
    return F.coalesce(id_text.try_cast("bigint"), F.xxhash64("file_name"))


def _decode_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for workbook_id, file_name, content in zip(*batch.columns):
            source = {
                "workbook_id": workbook_id.as_py(),
                "file_name": file_name.as_py(),
            }
            yield from _decode_file(source, content.as_py())


def _decode_file(source: dict, content: bytes) -> Iterable[pa.RecordBatch]:
    """Return all of a file's rows or one error row. Corrupt files can raise almost any exception.

    Files whose rows exceed the buffer limit are parsed twice: first to validate, then to emit rows.
    """
    buffered_batches, total_bytes = [], 0
    try:
        for batch in _iter_record_batches(source, content):
            total_bytes += batch.nbytes
            buffered_batches = (
                [*buffered_batches, batch] if total_bytes <= _MOST_HELD_BYTES else []
            )
    except MemoryError:
        raise
    except Exception as exc:
        error_row = {**source, "error": f"{type(exc).__name__}: {exc}"}
        return [pa.RecordBatch.from_pylist([error_row], _DECODED)]
    return (
        buffered_batches
        if total_bytes <= _MOST_HELD_BYTES
        else _iter_record_batches(source, content)
    )


def _iter_record_batches(source: dict, content: bytes) -> Iterator[pa.RecordBatch]:
    rows = _iter_sheet_rows(source, content)
    while chunk := list(itertools.islice(rows, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, _DECODED)


def _iter_sheet_rows(source: dict, content: bytes) -> Iterator[dict]:
    workbook = xlsx.Workbook(content)
    for sheet_no, (sheet_name, sheet_part) in enumerate(workbook.sheets, start=1):
        sheet_metadata = {
            **source,
            "sheet_no": sheet_no,
            "sheet_name": sheet_name,
            "headers": [],
        }
        for row_no, cells in workbook.rows(sheet_part):
            if row_no == 1:
                sheet_metadata["headers"] = cells
            yield {**sheet_metadata, "row_no": row_no, "cells": cells}
