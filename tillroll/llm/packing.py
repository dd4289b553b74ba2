"""Sequence packing by power-of-two decomposition (Pouransari et al., "Dataset Decomposition", 2024).

Each document is split into maximum-length chunks, and the remainder is split according to the
binary representation of its length. Each chunk becomes one sequence in the bucket for its length.
Sequences are never padded and never span documents, and no token is dropped.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
)
from tillroll.llm.corpus import select_id_and_text, deduplicate_by_doc_id
from tillroll.llm.tasks import map_blocks, share
from tillroll.llm.tokens import TextEncoder
from tillroll.operators.running import with_running_totals

_SEQUENCES_SCHEMA = (
    "sequence_id long, bucket int, doc_id long, start long, length long, doc_tokens long, "
    "ids binary"
)


def pack_sequences(
    docs: DataFrame, tokenizer_path: str, end_id: int, max_length: int = 4096
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split the result into one row per sequence.

    A sequence has ``length = 2**bucket`` token ids, stored in ``ids`` as little-endian uint32.
    It begins at token offset ``start`` of document ``doc_id``, which has ``doc_tokens`` tokens.
    ``sequence_id`` is unique and deterministic, but not consecutive. A null or empty text yields
    only ``end_id``. Input rows go through :func:`deduplicate_by_doc_id`, and other columns are
    ignored.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError("max_length must be a power of two")
    # Spark limits a string to 2**31 bytes, which bounds the number of chunks per document.
    max_chunks = 2**32 // max_length + 32
    encoder = share(docs.sparkSession, TextEncoder(tokenizer_path))

    def pack_block(block: pa.RecordBatch) -> dict:
        ids, token_counts = encoder.value.encode(block["text"])
        ids = np.insert(ids, lengths_to_offsets(token_counts)[1:], end_id)
        token_counts = token_counts + 1
        buckets, chunk_counts = _decompose_lengths(token_counts, max_length)
        lengths = 1 << buckets
        doc_idx = lengths_to_run_ids(chunk_counts)
        return {
            "sequence_id": concat_ranges(
                block["number"].to_numpy() * max_chunks, chunk_counts
            ),
            "bucket": buckets.astype(np.int32),
            "doc_id": block["doc_id"].take(doc_idx),
            "start": lengths_to_offsets(lengths)[:-1]
            - lengths_to_offsets(token_counts)[doc_idx],
            "length": lengths,
            "doc_tokens": token_counts[doc_idx],
            "ids": binary_array(ids.astype("<u4", copy=False), lengths),
        }

    numbered_docs = _assign_doc_numbers(
        deduplicate_by_doc_id(select_id_and_text(docs)), 2**63 // max_chunks
    )
    return map_blocks(numbered_docs, pack_block, _SEQUENCES_SCHEMA)


def write_buckets(sequences: DataFrame, output_dir: str) -> None:
    """Write sequences to a new Parquet directory, partitioned by bucket, shuffled for training."""
    sort_keys = ["bucket", F.xxhash64("sequence_id")]
    shuffled = sequences.repartition("sequence_id").sortWithinPartitions(*sort_keys)
    shuffled.write.partitionBy("bucket").parquet(output_dir)


def _decompose_lengths(
    token_counts: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log2 chunk lengths (longest first per document) and per-document chunk counts."""
    exponents = np.arange(max_length.bit_length())[::-1]
    digits = token_counts[:, None] >> exponents
    digits[:, 1:] &= 1
    return np.repeat(np.tile(exponents, len(token_counts)), digits.ravel()), digits.sum(
        axis=1
    )


def _assign_doc_numbers(docs: DataFrame, limit: int) -> DataFrame:
    """Add a unique ``number`` below ``limit``, avoiding a shuffle if all ids are in range."""
    doc_id = F.col("doc_id")
    if docs.filter((doc_id < 0) | (doc_id >= limit)).isEmpty():
        return docs.withColumn("number", doc_id)
    ranked = with_running_totals(docs.select(doc_id), ["doc_id"], {"rank": F.lit(1)})
    return docs.join(
        ranked.select(doc_id, (F.col("running_rank") - 1).alias("number")), "doc_id"
    )
