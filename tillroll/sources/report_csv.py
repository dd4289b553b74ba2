"""Read and write CSV reports with a header, all fields quoted, inner quotes doubled and no trimming."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from tillroll.errors import MissingInputError
from tillroll.functions.parsing import coerce_integer, coerce_number
from tillroll.sources import files
from tillroll.sources.text import RECORDS_PER_FILE


def write_report_csv(
    report_df: DataFrame,
    folder: str,
    order_by: Sequence[Column | str] = (),
    single_file: bool = False,
) -> None:
    """Overwrite ``folder`` with the report, sorted by ``order_by`` across part files in name order.

    ``single_file`` is convenient for desktop tools, but sorts and writes all rows in a single task.
    """
    files.require_safe_to_overwrite(report_df.sparkSession, folder)
    output_df = report_df.repartition(1) if single_file else report_df
    if order_by:
        output_df = (
            output_df.sortWithinPartitions(*order_by)
            if single_file
            else output_df.orderBy(*order_by)
        )
    output_df.write.option(
        "maxRecordsPerFile", 0 if single_file else RECORDS_PER_FILE
    ).csv(
        folder,
        mode="overwrite",
        lineSep="\n",
        header=True,
        quoteAll=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_report_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a report from a folder of part files or from a single CSV file.

    Empty strings and non-numeric measure values are read as null. The read fails if the folder
    has no part files or a header does not match the schema's column names.
    """
    string_schema = StructType(
        [StructField(field.name, StringType()) for field in schema]
    )
    reader = spark.read.schema(string_schema)
    if not files.is_file(spark, path):
        if not files.has_glob_match(spark, path, files.CSV_PART_GLOB):
            raise MissingInputError(f"There is no {files.CSV_PART_GLOB} file in {path}")
        reader = reader.option("pathGlobFilter", files.CSV_PART_GLOB)
    raw_df = reader.csv(
        path, header=True, enforceSchema=False, escape='"', multiLine=True
    )
    return raw_df.select([_cast_field(field).alias(field.name) for field in schema])


def _cast_field(field: StructField) -> Column:
    raw_col = F.col(field.name)
    if isinstance(field.dataType, DecimalType):
        return coerce_number(raw_col, field.dataType)
    if isinstance(field.dataType, IntegralType):
        return coerce_integer(raw_col, field.dataType)
    return raw_col.try_cast(field.dataType)
