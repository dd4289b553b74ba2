"""Exact word counts for a corpus, keyed by 64-bit word hash."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import find_runs
from tillroll.llm.tasks import (
    PACKED_RECORDS_SCHEMA,
    iter_blocks,
    pack_records,
    unpack_records,
)

_WORD_COUNT_DTYPE = np.dtype([("word", np.int64), ("count", np.int64)])
_BUFFER_BYTES = 2**24


def count_words(
    docs: DataFrame, hash_words: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Return ``(word, count)`` for the hashes ``hash_words`` extracts from the ``text`` column.

    Tasks pre-aggregate millions of words at a time before the shuffle, so frequent words do not
    become hot keys.
    """
    num_buckets = 8 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes in _rebatch_arrays(
            hash_words(block["text"]) for block in iter_blocks(batches)
        ):
            counts = _to_count_records(
                *np.unique(hashes.view(np.int64), return_counts=True)
            )
            yield pack_records(counts, (counts["word"] >> 16) % num_buckets)

    packed = docs.select("text").mapInArrow(count_partition, PACKED_RECORDS_SCHEMA)
    return packed.groupBy("bucket").applyInArrow(
        _sum_partial_counts, "word long, count long"
    )


def get_top_word_counts(counts: DataFrame, limit: int) -> pd.Series:
    """Return up to ``limit`` of the highest counts, indexed by word, in descending order.

    Words with tied counts are included or excluded together. The limit keeps the result small
    enough to broadcast; callers handle the remaining words separately.
    """
    histogram = counts.groupBy("count").agg(F.count("*").alias("words"))
    histogram = histogram.orderBy(F.desc("count")).limit(limit).toArrow()
    top_counts = histogram["count"].to_numpy()[
        np.cumsum(histogram["words"].to_numpy()) <= limit
    ]
    is_frequent = (
        F.col("count") >= int(top_counts[-1]) if len(top_counts) else F.lit(False)
    )
    top_words = counts.where(is_frequent).toArrow()
    top_words = top_words.sort_by([("count", "descending"), ("word", "ascending")])
    return pd.Series(
        top_words["count"].to_numpy(), top_words["word"].to_numpy().view(np.uint64)
    )


def _sum_partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = np.empty(0, _WORD_COUNT_DTYPE)
    for partials in _rebatch_arrays(
        unpack_records(batch, _WORD_COUNT_DTYPE) for batch in batches
    ):
        counts = np.concatenate([totals, partials])
        counts = counts.take(np.argsort(counts["word"]))
        starts, _ = find_runs(counts["word"])
        totals = _to_count_records(
            counts["word"][starts], np.add.reduceat(counts["count"], starts)
        )
    yield pa.record_batch({"word": totals["word"], "count": totals["count"]})


def _to_count_records(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.column_stack([hashes, counts]).view(_WORD_COUNT_DTYPE).reshape(-1)


def _rebatch_arrays(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate consecutive arrays into fewer, larger batches."""
    buffer, buffered_bytes = [], 0
    for array in arrays:
        buffer.append(array)
        buffered_bytes += array.nbytes
        if buffered_bytes >= _BUFFER_BYTES:
            yield np.concatenate(buffer)
            buffer, buffered_bytes = [], 0
    if buffered_bytes:
        yield np.concatenate(buffer)
