"""Helpers that bound the data a task processes: Arrow blocks, packed records and grid tiles."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tillroll.llm.arrays import binary_array, bytes_of, find_runs, slice_by_weight

BLOCK_BYTES = 2**19
PACKED_RECORDS_SCHEMA = "bucket int, records binary"

_ROW_BYTES = 128


def iter_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks of about ``block_bytes``. An oversized row gets its own block.

    Tasks allocate arrays many times the size of their input. Small blocks bound memory usage and
    keep those arrays in the CPU cache.
    """
    for batch in batches:
        row_sizes = np.full(batch.num_rows, _ROW_BYTES)
        for column in batch.columns:
            if pa.types.is_list(column.type):
                row_sizes += pc.list_value_length(column).fill_null(0).to_numpy()
            elif column.type in (
                pa.string(),
                pa.large_string(),
                pa.binary(),
                pa.large_binary(),
            ):
                row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
        for row_slice in slice_by_weight(row_sizes, block_bytes):
            yield batch[row_slice]


def map_blocks(
    df: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Apply ``func`` to each block. It must return the columns of ``schema``, keyed by name."""

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            yield pa.record_batch(func(block))

    return df.mapInArrow(apply, schema)


def block_udf(
    func: Callable[..., pa.Array], return_type: DataType | str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` with the columns of one block at a time."""

    def apply(*columns: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            list(columns), names=[str(i) for i in range(len(columns))]
        )
        return pa.concat_arrays(
            [func(*block.columns) for block in iter_blocks([batch])]
        )

    return F.arrow_udf(apply, return_type)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model along with its class definitions, which standard pickling omits."""
    return spark.sparkContext.broadcast(_PickledByValue(cloudpickle.dumps(model)))


class _PickledByValue(NamedTuple):
    pickled: bytes

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.pickled,)


def pack_records(records: np.ndarray, buckets: np.ndarray) -> pa.RecordBatch:
    """Pack records into one binary row per bucket to cut the cost of shuffling small records."""
    order = np.argsort(buckets)
    starts, lengths = find_runs(buckets[order])
    packed = binary_array(records.take(order), lengths)
    return pa.record_batch(
        {"bucket": np.int32(buckets[order[starts]]), "records": packed}
    )


def unpack_records(packed: pa.Table | pa.RecordBatch, dtype: np.dtype) -> np.ndarray:
    """Unpack rows produced by :func:`pack_records` into a single array of records."""
    return bytes_of(packed["records"])[0].view(dtype)


def group_round_robin(df: DataFrame, id_col: str) -> GroupedData:
    """Group by consecutive ids, partitioned round-robin to avoid the skew of hash partitioning."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionById(num_partitions, F.col(id_col)).groupBy(id_col)


def tile_ids_in_row(key: Column, num_rows: Column, num_columns: Column) -> Column:
    """Return the ids of the tiles in the grid row that ``key`` hashes to.

    Each row intersects each column in exactly one tile. Replicating one side of a comparison
    along rows and the other along columns therefore spreads it over many tasks and covers all pairs.
    """
    first_tile_id = F.pmod(F.xxhash64(key), num_rows) * num_columns
    return F.sequence(first_tile_id, first_tile_id + num_columns - 1)


def tile_ids_in_column(key: Column, num_rows: Column, num_columns: Column) -> Column:
    """Return the ids of the tiles in the grid column that ``key`` hashes to."""
    num_columns = num_columns.cast("long")
    return F.sequence(
        F.pmod(F.xxhash64(key), num_columns), num_rows * num_columns - 1, num_columns
    )
