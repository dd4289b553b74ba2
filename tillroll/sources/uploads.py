"""Extract files stored as table rows into the loaders' input folders."""

from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.sources.files import get_absolute_path, make_folder


def unpack_workbooks(workbooks_df: DataFrame, folder: str) -> None:
    """Write each upload as ``<workbook_id>.xlsx``, since uploaded file names are not unique."""
    _write_uploads(
        workbooks_df,
        F.format_string("%d.xlsx", "workbook_id"),
        F.col("file_bytes"),
        folder,
    )


def unpack_staged_files(staged_files_df: DataFrame, folder: str) -> None:
    """Write each staged file as UTF-8 text to ``<file_id>.tsv``."""
    content_col = F.col("file_text").cast("binary")
    _write_uploads(
        staged_files_df, F.format_string("%d.tsv", "file_id"), content_col, folder
    )


def _write_uploads(
    uploads_df: DataFrame, name_col: Column, content_col: Column, folder: str
) -> None:
    """Write one file per row from the executors. Task retries are idempotent."""
    spark = uploads_df.sparkSession
    arrow_uri = quote(get_absolute_path(spark, folder), safe=":/@").replace(
        "s3a://", "s3://", 1
    )

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = fs.FileSystem.from_uri(arrow_uri)
        for batch in batches:
            for file_name, data in zip(batch["name"], batch["content"]):
                with file_system.open_output_stream(f"{path}/{file_name}") as stream:
                    stream.write(data.as_py())
            yield batch.select(["name"])

    make_folder(spark, folder)
    files_df = uploads_df.select(name_col.alias("name"), content_col.alias("content"))
    files_df.mapInArrow(write_files, "name string").write.format("noop").mode(
        "append"
    ).save()
