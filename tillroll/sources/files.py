"""Helpers for directories, file streams and marker files on any Hadoop-compatible file system."""

from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tillroll.errors import OutputPathConflictError

CSV_PART_GLOB = "part-*.csv"
# Matches everything Spark writes to the output folder of a completed or interrupted export.
_EXPORT_FILES_GLOB = f"{{{CSV_PART_GLOB},.*.crc,_SUCCESS,_temporary}}"


def create_file_stream_reader(
    spark: SparkSession, schema: StructType | str, files_per_batch: int = 1000
) -> DataStreamReader:
    """Create a file stream reader that picks up new files regardless of modification time."""
    # By default, Spark ignores files more than a week older than the newest file.
    reader = spark.readStream.schema(schema)
    return reader.options(maxFilesPerTrigger=files_per_batch, maxFileAge="36500d")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def has_glob_match(spark: SparkSession, folder: str, pattern: str) -> bool:
    """Return whether any entry in ``folder`` matches the glob pattern."""
    return len(_list_matching_statuses(spark, folder, pattern)) > 0


def list_paths(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Return the ``path`` of each glob match in ``folder``, including files Spark's readers skip.

    The listing stays in the JVM, so the Python-side cost does not grow with the number of files.
    """
    apache = spark._jvm.org.apache
    collections = apache.commons.collections4
    fs, hadoop_path = get_fs_and_path(spark, folder)
    statuses = fs.listStatus(hadoop_path, apache.hadoop.fs.GlobFilter(pattern))
    path_strings = collections.CollectionUtils.collect(
        collections.IteratorUtils.getIterator(
            apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        ),
        collections.TransformerUtils.stringValueTransformer(),
    )
    paths_rdd = spark._jsc.parallelize(path_strings).rdd()
    paths_ds = spark._jsparkSession.createDataset(
        paths_rdd, apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(paths_ds.toDF(), spark).toDF("path")


def require_safe_to_overwrite(spark: SparkSession, folder: str) -> None:
    """Raise unless ``folder`` is new or has only export files, so a typo cannot cause data loss."""
    export_file_count = len(_list_matching_statuses(spark, folder, _EXPORT_FILES_GLOB))
    if (
        is_file(spark, folder)
        or len(_list_matching_statuses(spark, folder, "*")) > export_file_count
    ):
        raise OutputPathConflictError(f"{folder} holds more than an earlier export")


def get_absolute_path(spark: SparkSession, path: str) -> str:
    """Fully qualify ``path``, since a catalog resolves relative paths against its own directory."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create or overwrite a marker file with ``text``."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_marker(spark: SparkSession, path: str) -> str:
    """Return the contents of a marker file, or an empty string if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _list_matching_statuses(
    spark: SparkSession, folder: str, pattern: str
) -> Sequence[JavaObject]:
    fs, hadoop_path = get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return fs.listStatus(
        hadoop_path, spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    )
