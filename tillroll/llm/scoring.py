"""Train the :mod:`tillroll.llm.maxent` language model on a corpus and score texts with it."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import bytes_of, lengths_to_offsets
from tillroll.llm.corpus import select_id_and_text
from tillroll.llm.maxent import (
    NUM_SUFFIX_BUCKETS,
    BRANCHING_FACTOR,
    OutcomeTree,
    Tree,
    Weights,
    run_gradient_ascent,
    assign_token_classes,
    log10_probabilities_from_factors,
    hash_tokens,
)
from tillroll.llm.tasks import iter_blocks, map_blocks, share
from tillroll.llm.vocabulary import count_words, get_top_word_counts
from tillroll.llm.word_classes import fit_classes, score_within_classes
from tillroll.operators.relational import union_by_name
from tillroll.scratch import materialize, release

_NUM_WEIGHT_SHARDS = 64
_TASKS_PER_SUM = 256
# Target tokens per class when splitting a large suffix bucket, for small and large corpora.
_CLASS_TOKENS = (2**14, 2**19)
# Tokens take more shuffle space than the source text, so they are scored in multiple passes.
_SCORING_PASSES = 2


class LanguageModel(NamedTuple):
    """A trained language model. Word classes stay in a DataFrame, however many there are."""

    classes: DataFrame
    tokens: int
    distinct_tokens: int
    smoothing: float
    outcomes: OutcomeTree
    weights: Weights


def fit_language_model(
    docs: DataFrame,
    smoothing: float = 0.1,
    hash_bits: int | None = None,
    mixes: int = 2,
    learning_rate: float = 0.3,
    broadcast_words: int = 2**19,
) -> LanguageModel:
    """Train on every token of every row. Null text is treated as empty, and duplicates are counted.

    The top-level tree is trained by iterative parameter mixing (McDonald et al., 2010): the rows
    are divided into ``mixes`` splits, each task runs gradient ascent on its partition of a split,
    and the weights are averaged before the next split. They therefore vary slightly with the
    partitioning. The tree has ``2**hash_bits`` weight rows, which by default scales with the cube
    root of the token count. Word classes have their own weights, which scale linearly with it.
    With ``mixes=0``, all weights stay zero. ``broadcast_words`` only limits how many words each
    task holds in memory; the rest are looked up through their classes.
    """
    docs = select_id_and_text(docs)
    counts = materialize(
        count_words(docs, lambda texts: hash_tokens(texts)[0]), "token-counts"
    )
    outcomes, num_tokens, vocab_size = _build_outcome_tree(
        counts, smoothing, broadcast_words
    )
    release(counts)

    if hash_bits is None:
        hash_bits = max(16, num_tokens.bit_length() // 3 + 10)
    weights = Weights.zero(2**hash_bits, BRANCHING_FACTOR)
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    for split_df in _split_by_doc_id(docs, mixes):
        # Each task returns the full weight matrix, so it should process at least that many tokens.
        num_tasks = parallelism * max(
            1, num_tokens // (mixes * parallelism * weights.rows.size)
        )
        weights = _train_and_mix(
            split_df.coalesce(num_tasks), outcomes, weights, learning_rate
        )
    classes = fit_classes(docs, outcomes, smoothing, learning_rate if mixes else 0)
    classes = materialize(classes, "word-classes")
    return LanguageModel(classes, num_tokens, vocab_size, smoothing, outcomes, weights)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``(doc_id, n_tokens, n_known, base_score, score)`` for the full text of each row.

    ``score`` is the log10 probability of the tokens under the model, and ``base_score`` under the
    smoothed unigram model. ``n_known`` counts the tokens seen in training. Null or empty text is
    scored as just the end token. Duplicate rows and rows with a null id are scored like any other,
    and other columns are ignored. The input is scanned more than once.
    """
    smoothing = model.smoothing
    shared_model = share(
        docs.sparkSession, (model.outcomes, np.exp(model.weights.rows))
    )

    def score_block(block: pa.RecordBatch) -> dict:
        outcomes, factors = shared_model.value
        tokens, lengths = hash_tokens(block["text"])
        events = outcomes.events(tokens, lengths)
        scores = log10_probabilities_from_factors(events, outcomes.tree, factors)
        gains = np.r_[np.log10(1 + outcomes.frequent.to_numpy() / smoothing), 0]
        starts = lengths_to_offsets(lengths)[:-1]
        return {
            "doc_id": block["doc_id"],
            "key": block["key"],
            "n_tokens": lengths,
            "in_classes": np.add.reduceat(
                events.leaves >= len(outcomes.frequent), starts
            ),
            "first_gain": np.add.reduceat(
                gains.take(events.leaves, mode="clip"), starts
            ),
            "first_score": np.add.reduceat(scores, starts),
        }

    docs = select_id_and_text(docs).withColumn("key", F.xxhash64("doc_id", "text"))
    class_scores = [
        materialize(
            score_within_classes(split_df, model.outcomes, model.classes, smoothing),
            "word-scores",
        )
        for split_df in _split_by_doc_id(docs, _SCORING_PASSES)
    ]
    schema = (
        "doc_id long, key long, n_tokens long, in_classes long, first_gain double, "
        "first_score double"
    )
    top_level_scores = materialize(map_blocks(docs, score_block, schema), "scores")

    def average_over_duplicates(name: str) -> Column:
        """Divide a per-key sum by the number of duplicate rows, which all contributed equally."""
        return F.zeroifnull(F.col(name) / (F.col("tokens") / F.col("in_classes")))

    n_tokens = F.col("n_tokens")
    gain = F.col("first_gain") + average_over_duplicates("gain")
    oov_probability = smoothing / (
        model.tokens + smoothing * (model.distinct_tokens + 1)
    )
    return top_level_scores.join(union_by_name(class_scores), "key", "left").select(
        "doc_id",
        n_tokens,
        (
            n_tokens
            - F.col("in_classes")
            + average_over_duplicates("known").cast("long")
        ).alias("n_known"),
        (n_tokens * F.log10(F.lit(oov_probability)) + gain).alias("base_score"),
        (F.col("first_score") + average_over_duplicates("score")).alias("score"),
    )


def _split_by_doc_id(docs: DataFrame, num_splits: int) -> Iterator[DataFrame]:
    for split_id in range(num_splits):
        yield docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(num_splits)) == split_id)


def _build_outcome_tree(
    counts: DataFrame, smoothing: float, max_words: int
) -> tuple[OutcomeTree, int, int]:
    """Return the top-level tree for the word counts, the token count and the vocabulary size."""
    suffix_bucket = F.pmod("word", F.lit(NUM_SUFFIX_BUCKETS)).cast("int")
    token_counts, distinct_counts = _count_by_group(
        counts, suffix_bucket, NUM_SUFFIX_BUCKETS
    )
    totals = int(token_counts.sum()), int(distinct_counts.sum())

    # Frequent words need no class, so they skip the shuffle and cannot skew a class.
    tokens_per_class = int(
        np.clip(totals[0] // (2 * NUM_SUFFIX_BUCKETS), *_CLASS_TOKENS)
    )
    target_words = max(
        BRANCHING_FACTOR**2 - NUM_SUFFIX_BUCKETS, totals[0] // tokens_per_class
    )
    frequent = get_top_word_counts(counts, min(target_words, max_words))
    words = frequent.index.to_numpy()
    masses = frequent.to_numpy() + smoothing
    np.subtract.at(token_counts, words.astype(np.uint8), frequent.to_numpy())
    splits = np.maximum(1, -(-token_counts // tokens_per_class))

    offset, num_classes = (
        F.lit(arr)[suffix_bucket] for arr in (lengths_to_offsets(splits), splits)
    )
    word_class = offset + F.pmod(F.shiftright("word", 8), num_classes)
    token_counts, distinct_counts = _count_by_group(counts, word_class, splits.sum())
    # Each class reserves one pseudocount for out-of-vocabulary words.
    class_masses = token_counts + smoothing * (distinct_counts + 1)
    np.subtract.at(class_masses, assign_token_classes(words, splits), masses)
    return (
        OutcomeTree(
            frequent, splits, Tree.over(np.r_[masses, class_masses], BRANCHING_FACTOR)
        ),
        *totals,
    )


def _count_by_group(
    counts: DataFrame, group_col: Column, num_groups: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct token counts as arrays indexed by group id."""
    token_counts = np.zeros(num_groups, np.int64)
    distinct_counts = np.zeros(num_groups, np.int64)
    group_totals = counts.groupBy(group_col.alias("group")).agg(
        F.sum("count"), F.count("*")
    )
    for group_id, *totals in group_totals.collect():
        token_counts[group_id], distinct_counts[group_id] = totals
    return token_counts, distinct_counts


def _train_and_mix(
    docs: DataFrame,
    outcomes: OutcomeTree,
    initial_weights: Weights,
    learning_rate: float,
) -> Weights:
    """Train each task from ``initial_weights``, then average each row weighted by visit count."""
    shared_model = share(docs.sparkSession, (outcomes, initial_weights))

    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        outcomes, initial_weights = shared_model.value
        weights = initial_weights.copy()
        for block in iter_blocks(batches):
            tokens, lengths = hash_tokens(block["text"])
            events = outcomes.events(tokens, lengths)
            run_gradient_ascent(events, outcomes.tree, weights, learning_rate)
        visits = (weights.visits - initial_weights.visits).astype(np.float32)[:, None]
        if visits.any():
            for shard in range(_NUM_WEIGHT_SHARDS):
                rows = weights.rows[shard::_NUM_WEIGHT_SHARDS]
                row_visits = visits[shard::_NUM_WEIGHT_SHARDS]
                sums = np.hstack([rows * row_visits, row_visits, row_visits > 0])
                yield pa.record_batch({"slab": [shard], "sums": [sums.tobytes()]})

    schema = "slab long, sums binary"
    shards = (
        docs.select("text")
        .mapInArrow(train_partition, schema)
        .withColumn("tasks", F.floor(F.spark_partition_id() / _TASKS_PER_SUM))
        .groupBy("slab", "tasks")
        .applyInArrow(_sum_weight_shards, schema)
        .groupBy("slab")
        .applyInArrow(_sum_weight_shards, schema)
        .toArrow()
    )
    mixed = initial_weights.copy()
    for shard, data in zip(shards["slab"].to_pylist(), shards["sums"]):
        sums = np.frombuffer(data.as_py(), np.float32).reshape(-1, BRANCHING_FACTOR + 2)
        weighted_sum, visits, task_counts = sums[:, :-2], sums[:, -2:-1], sums[:, -1]
        np.divide(
            weighted_sum,
            visits,
            out=mixed.rows[shard::_NUM_WEIGHT_SHARDS],
            where=visits > 0,
        )
        mixed.visits[shard::_NUM_WEIGHT_SHARDS] += visits[:, 0] / np.maximum(
            task_counts, 1
        )
    return mixed


def _sum_weight_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = 0.0
    for batch in batches:
        shard = batch["slab"][:1]
        partial_sums = (
            bytes_of(batch["sums"])[0].view(np.float32).reshape(batch.num_rows, -1)
        )
        total += partial_sums.sum(axis=0, dtype=np.float64)
    yield pa.record_batch({"slab": shard, "sums": [total.astype(np.float32).tobytes()]})
