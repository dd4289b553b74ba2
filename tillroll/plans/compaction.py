"""Compact the small files created by frequent appends into fewer, larger files."""

import logging
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sources.warehouse import Partition, Table, Warehouse

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 * 2**20


def compact(
    warehouse: Warehouse, table: Table, target_bytes: int = TARGET_FILE_BYTES
) -> list[Partition]:
    """Rewrite and return the partitions that have too many files. The data is unchanged.

    Each partition is allowed one file, plus one per ``target_bytes / 2`` of data.
    The job is restartable and idempotent: a second run rewrites no files.
    """
    warehouse.finish_pending(table)
    compacted = {}
    # Compaction improves compression, so another pass may reduce the file count further.
    while target_counts := {
        partition: num_files
        for partition, num_files in _find_fragmented_partitions(
            warehouse, table, target_bytes
        ).items()
        if num_files < compacted.get(partition, math.inf)
    }:
        df = warehouse.read(table).filter(table.within(target_counts))
        warehouse.replace_partitions(
            table, df, list(target_counts), files_each=list(target_counts.values())
        )
        compacted |= target_counts
    log.info("Compacted %d partitions of %s", len(compacted), table.name)
    return sorted(compacted)


def file_counts(warehouse: Warehouse, table: Table) -> DataFrame:
    """Return ``files`` and ``bytes`` totals per partition without reading any data columns."""
    metadata_columns = (
        *table.partition_by,
        "_metadata.file_path",
        "_metadata.file_size",
    )
    metadata_df = warehouse.read(table).select(*metadata_columns)
    totals = F.count("*").alias("files"), F.sum("file_size").alias("bytes")
    return metadata_df.distinct().groupBy(*table.partition_by).agg(*totals)


def _find_fragmented_partitions(
    warehouse: Warehouse, table: Table, target_bytes: int
) -> dict[Partition, int]:
    """Return the target file count for each partition that has too many files."""
    ideal_count = F.col("bytes") / target_bytes
    fragmented_df = file_counts(warehouse, table).filter(
        F.col("files") > 1 + F.floor(2 * ideal_count)
    )
    rows = fragmented_df.select(*table.partition_by, F.ceil(ideal_count)).collect()
    return {tuple(partition): num_files for *partition, num_files in rows}
