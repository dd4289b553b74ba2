"""Scratch storage for intermediate results that must survive executor loss."""

import functools
import tempfile
import uuid
import weakref

from pyspark.sql import DataFrame, SparkSession

from tillroll.errors import ConfigurationError
from tillroll.session import is_local_mode
from tillroll.sources.files import get_fs_and_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_own_folders: list[str] = []
_own_namespaces: list[str] = []
_materialized_paths: weakref.WeakKeyDictionary[DataFrame, str] = (
    weakref.WeakKeyDictionary()
)


def generate_scratch_path(spark: SparkSession, label: str) -> str:
    """Generate a unique path under the session's scratch root and register it for cleanup."""
    path = f"{_get_scratch_root(spark).rstrip('/')}/tillroll-{label}-{uuid.uuid4().hex}"
    _own_folders.append(path)
    return path


def generate_scratch_namespace() -> str:
    """Generate a unique catalog namespace name and register it for cleanup."""
    namespace = f"tillroll_{uuid.uuid4().hex}"
    _own_namespaces.append(namespace)
    return namespace


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to scratch storage as Parquet and return a DataFrame backed by those files.

    This truncates the lineage and freezes generated IDs and sampled partition bounds. It also
    gives Spark accurate size statistics and enables skew join optimization, which Spark cannot
    apply when joining directly against the output of an aggregation.
    """
    path = generate_scratch_path(rows.sparkSession, label)
    rows.write.parquet(path)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def release(*materialized_dfs: DataFrame) -> None:
    """Delete the files backing :func:`materialize` results, which must not be read afterwards."""
    for df in materialized_dfs:
        fs, hadoop_path = get_fs_and_path(df.sparkSession, _materialized_paths.pop(df))
        fs.delete(hadoop_path, True)


def cleanup_scratch(spark: SparkSession) -> None:
    """Delete only the scratch directories and namespaces registered by this process.

    DataFrames may still read from these directories, so write results elsewhere before calling.
    """
    while _own_namespaces:
        spark.sql(f"DROP DATABASE IF EXISTS {_own_namespaces.pop()} CASCADE")
    while _own_folders:
        fs, hadoop_path = get_fs_and_path(spark, _own_folders.pop())
        fs.delete(hadoop_path, True)


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise ConfigurationError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can read and write."
        )
    return _get_process_temp_dir().name


@functools.cache
def _get_process_temp_dir() -> tempfile.TemporaryDirectory:
    """Return the fallback scratch root for local mode, which is deleted on process exit."""
    return tempfile.TemporaryDirectory(prefix="tillroll-", ignore_cleanup_errors=True)
