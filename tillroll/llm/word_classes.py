"""Within-class word prediction for the language model.

The softmaxes of a class depend only on its own tokens, so each class is trained by one task and
stored as one row, and tokens are shuffled by class. No process holds the full vocabulary or all
the weights.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import binary_array, find_runs
from tillroll.llm.maxent import (
    HISTORY_LENGTH,
    CLASS_BRANCHING_FACTOR,
    Events,
    OutcomeTree,
    Tree,
    Weights,
    run_gradient_ascent,
    build_histories,
    log10_probabilities_from_factors,
    hash_tokens,
)
from tillroll.llm.tasks import (
    PACKED_RECORDS_SCHEMA,
    iter_blocks,
    group_round_robin,
    share,
    unpack_records,
)

_TOKEN_DTYPE = np.dtype(
    [("word", np.uint64), ("history", np.uint32, (HISTORY_LENGTH,))]
)
_KEYED_TOKEN_DTYPE = np.dtype([*_TOKEN_DTYPE.descr, ("key", np.int64)])
_CLASSES_SCHEMA = "bucket int, words binary, counts binary, weights binary"
_SCORE_SUMS_SCHEMA = "key long, tokens long, known long, gain double, score double"
_TOKENS_PER_ROW = 4
_SPARE_ROWS = 2**12
_BUFFER_TOKENS = 2**18


class _WordClass(NamedTuple):
    """A deserialized word class. Leaf 0 represents out-of-vocabulary words."""

    words: pd.Index
    gains: np.ndarray
    tree: Tree
    factors: np.ndarray

    @classmethod
    def read(
        cls,
        smoothing: float,
        words: bytes = b"",
        counts: bytes = b"",
        weights: bytes = b"",
    ) -> "_WordClass":
        smoothed_counts = _smooth_counts(np.frombuffer(counts, np.int64), smoothing)
        weight_table = np.frombuffer(weights, np.float16).astype(np.float32)
        return cls(
            pd.Index(np.frombuffer(words, np.uint64)),
            np.log10(smoothed_counts / smoothing),
            Tree.over(smoothed_counts, CLASS_BRANCHING_FACTOR),
            np.exp(weight_table, out=weight_table).reshape(-1, CLASS_BRANCHING_FACTOR),
        )

    def score(self, tokens: np.ndarray) -> pa.RecordBatch:
        leaves = self.words.get_indexer(tokens["word"]) + 1
        scores = log10_probabilities_from_factors(
            Events(leaves, tokens["history"]), self.tree, self.factors
        )
        starts, lengths = find_runs(tokens["key"])
        metrics = {"known": leaves > 0, "gain": self.gains[leaves], "score": scores}
        sums = {
            name: np.add.reduceat(values, starts) for name, values in metrics.items()
        }
        return pa.record_batch(
            {"key": tokens["key"][starts], "tokens": lengths, **sums}
        )


def fit_classes(
    docs: DataFrame, outcome_tree: OutcomeTree, smoothing: float, learning_rate: float
) -> DataFrame:
    """Fit each class and return a row with its words, counts and weights, sized by token count."""

    def fit_class(packed: pa.Table) -> pa.Table:
        # Sort so that the weights do not depend on shuffle order.
        tokens = unpack_records(packed.sort_by("records"), _TOKEN_DTYPE)
        word_indices, words = pd.factorize(tokens["word"], sort=True)
        counts = np.bincount(word_indices)
        weights = Weights.zero(
            _SPARE_ROWS + len(tokens) // _TOKENS_PER_ROW, CLASS_BRANCHING_FACTOR
        )
        if learning_rate:
            tree = Tree.over(_smooth_counts(counts, smoothing), CLASS_BRANCHING_FACTOR)
            run_gradient_ascent(
                Events(word_indices + 1, tokens["history"]),
                tree,
                weights,
                learning_rate,
            )
        arrays = {
            "words": words,
            "counts": counts,
            "weights": weights.rows.astype(np.float16),
        }
        serialized = {name: [array.tobytes()] for name, array in arrays.items()}
        return pa.table({"bucket": packed["bucket"][:1], **serialized})

    packed_tokens = _bucket_tokens_by_class(
        docs.select("text"), outcome_tree, _TOKEN_DTYPE
    )
    return group_round_robin(packed_tokens, "bucket").applyInArrow(
        fit_class, _CLASSES_SCHEMA
    )


def score_within_classes(
    docs: DataFrame, outcome_tree: OutcomeTree, classes: DataFrame, smoothing: float
) -> DataFrame:
    """Return ``(key, tokens, known, gain, score)``, summed by ``key`` over tokens with a class.

    ``score`` is the within-class log10 probability of the tokens. ``gain`` is how much their
    training counts raise the unigram score relative to the same number of unseen words.
    """

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_bucket = None
        for batch in batches:
            buckets = batch["bucket"].to_numpy()
            for start, length in zip(*find_runs(buckets)):
                rows = batch.slice(start, length)
                num_models = rows["records"].null_count
                if buckets[start] != current_bucket:
                    model_rows = rows[:num_models].select(
                        ["words", "counts", "weights"]
                    ).to_pylist() or [{}]
                    current_bucket = buckets[start]
                    word_class = _WordClass.read(smoothing, **model_rows[0])
                if length > num_models:
                    yield word_class.score(
                        unpack_records(rows[num_models:], _KEYED_TOKEN_DTYPE)
                    )

    # Sort each class's model row (if it was trained) first, so any number of tokens can be streamed.
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partial_sums = (
        _bucket_tokens_by_class(
            docs.select("key", "text"), outcome_tree, _KEYED_TOKEN_DTYPE
        )
        .unionByName(classes, allowMissingColumns=True)
        .repartitionById(num_partitions, F.col("bucket"))
        .sortWithinPartitions("bucket", F.col("records").isNotNull())
        .mapInArrow(score_partition, _SCORE_SUMS_SCHEMA)
    )
    return partial_sums.groupBy("key").agg(
        *(F.sum(name).alias(name) for name in partial_sums.columns[1:])
    )


def _smooth_counts(counts: np.ndarray, smoothing: float) -> np.ndarray:
    return np.r_[0, counts] + smoothing


def _bucket_tokens_by_class(
    docs: DataFrame, outcome_tree: OutcomeTree, dtype: np.dtype
) -> DataFrame:
    """Pack tokens and their histories into one bucket per class, skipping tokens with no class."""
    broadcast_tree = share(docs.sparkSession, outcome_tree)

    def classify(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        tokens, lengths = hash_tokens(block["text"])
        class_ids = broadcast_tree.value.leaves(tokens) - len(
            broadcast_tree.value.frequent
        )
        token_indices = np.flatnonzero(class_ids >= 0)
        records = np.empty(len(token_indices), dtype)
        records["word"] = tokens[token_indices]
        records["history"] = build_histories(tokens, lengths).take(
            token_indices, axis=0
        )
        if "key" in dtype.names:
            records["key"] = np.repeat(block["key"].to_numpy(), lengths)[token_indices]
        return records, class_ids[token_indices]

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_tokens = [], 0
        for block in iter_blocks(batches):
            buffer.append(classify(block))
            buffered_tokens += len(buffer[-1][0])
            if buffered_tokens >= _BUFFER_TOKENS:
                yield _pack_ordered_batch(buffer)
                buffer, buffered_tokens = [], 0
        if buffered_tokens:
            yield _pack_ordered_batch(buffer)

    return docs.mapInArrow(pack_partition, PACKED_RECORDS_SCHEMA)


def _pack_ordered_batch(chunks: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """Pack records by class, keeping each text's tokens contiguous for pre-aggregation."""
    records, class_ids = map(np.concatenate, zip(*chunks))
    order = np.argsort(
        class_ids.astype(np.min_scalar_type(class_ids.max())), kind="stable"
    )
    starts, lengths = find_runs(class_ids[order])
    packed = binary_array(records.take(order), lengths)
    return pa.record_batch(
        {"bucket": np.int32(class_ids[order[starts]]), "records": packed}
    )
