"""Toxicity classification with a classifier chain (Read et al., 2011).

Each category has a logistic regression over the terms of a text and the probabilities of the
preceding categories. Later models are trained on out-of-fold probabilities, so they learn how
reliable the earlier models are on unseen texts.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tillroll.llm.arrays import bytes_of, list_array, lengths_to_run_ids
from tillroll.llm.corpus import select_id_and_text, sample_by_doc_id
from tillroll.llm.tasks import block_udf, map_blocks
from tillroll.llm.texts import is_space, mask_to_spans
from tillroll.operators.relational import repartition_evenly
from tillroll.scratch import materialize, release

_STEM_BYTES = 5
_NO_FOLD = -1
# Log-likelihood ratio threshold for term significance (p = 0.001).
_LEAST_EVIDENCE = 5.4
_IN_WORD = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])


class Features(NamedTuple):
    """A sparse document-term matrix in COO format, with the length of each text."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    lengths: np.ndarray


class CategoryClassifier(NamedTuple):
    """A logistic regression model for one category."""

    term_weights: np.ndarray
    # Weights for the intercept, the text length and the probability of each preceding category.
    context_weights: np.ndarray

    def predict(self, features: Features, earlier: Sequence[np.ndarray]) -> np.ndarray:
        """Return the probability of the category for each text."""
        contributions = features.values * self.term_weights[features.columns]
        term_logits = np.bincount(features.rows, contributions, len(features.lengths))
        logits = term_logits + (
            _build_context_features(features, earlier) * self.context_weights
        ).sum(axis=1)
        return np.exp(-np.logaddexp(0, -logits))


class ClassifierChain(NamedTuple):
    """The hashes of the significant terms and one classifier per category, in chain order."""

    terms: pd.Index
    links: dict[str, CategoryClassifier]

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the probability of every category for each text."""
        features = _build_features(texts, self.terms)
        probabilities = []
        for classifier in self.links.values():
            probabilities.append(classifier.predict(features, probabilities))
        return pa.StructArray.from_arrays(probabilities, list(self.links))


def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_examples: int = 20_000,
    folds: int = 4,
    l1_penalty: float = 0.5,
) -> ClassifierChain:
    """Train a chain for ``categories``, which are 0/1 columns of ``labels``, in the given order.

    Training uses at most ``max_examples`` labelled documents, sampled by id hash. Texts are
    deduplicated, and conflicting labels resolve to positive. A null label excludes a document
    from that category only. Labels with no matching document are ignored. A category with no
    positive labels always gets a probability near zero. ``l1_penalty`` regularizes the term
    weights, which removes terms that merely co-occur with the predictive ones.
    """
    examples = materialize(
        _build_examples(docs, labels, categories, max_examples, folds), "examples"
    )
    last_step = len(categories) - 1
    fit_keys = [(step, _NO_FOLD) for step in range(last_step + 1)]
    fit_keys += [(step, fold) for step in range(last_step) for fold in range(folds)]
    terms, term_masks = _select_significant_terms(examples, fit_keys)
    features, fold_ids, targets = _collect_training_data(
        examples, terms, len(categories)
    )
    release(examples)

    classifiers, out_of_fold = {}, []

    def fit(step: int, holdout_fold: int) -> CategoryClassifier:
        target = np.where(fold_ids == holdout_fold, np.nan, targets[:, step])
        return _fit_link(
            features, out_of_fold, target, term_masks[step, holdout_fold], l1_penalty
        )

    for step, category in enumerate(categories):
        classifiers[category] = fit(step, _NO_FOLD)
        if step < last_step:
            fold_preds = [
                fit(step, fold).predict(features, out_of_fold) for fold in range(folds)
            ]
            out_of_fold.append(np.choose(fold_ids, fold_preds))
    return ClassifierChain(terms, classifiers)


def category_probabilities(text: Column | str, chain: ClassifierChain) -> Column:
    """Return a struct column with the probability of each category, computed over the full text.

    A null text is treated as empty. It has no terms, so it is scored as a non-toxic text.
    """
    schema = StructType(
        [StructField(category, DoubleType()) for category in chain.links]
    )
    return block_udf(chain.predict, schema)(text)


def drop_toxic(
    docs: DataFrame,
    chain: ClassifierChain,
    category: str = "toxic",
    threshold: float = 0.5,
) -> DataFrame:
    """Keep rows whose ``category`` probability is below ``threshold``, preserving all columns.

    Only the text is scored, so duplicate rows and rows without an id get no special handling.
    """
    return docs.where(category_probabilities("text", chain)[category] < threshold)


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every lowercased word, word stem and run of symbols."""
    data, offsets = bytes_of(pc.utf8_lower(texts))
    in_word = _IN_WORD[data]
    # Typographic quotes and dashes (U+2000 to U+203F) start with these two bytes in UTF-8.
    punctuation = np.flatnonzero((data[:-1] == 0xE2) & (data[1:] == 0x80))
    in_word[punctuation[:, None] + np.arange(3)] = False
    words = mask_to_spans(in_word, data, offsets)
    symbols = mask_to_spans(~in_word & ~is_space(data), data, offsets)
    long_words = np.flatnonzero(words.lengths > _STEM_BYTES)
    stems = words._replace(
        starts=words.starts[long_words], lengths=np.full(len(long_words), _STEM_BYTES)
    )
    rows = lengths_to_run_ids(words.counts)
    return (
        np.concatenate([rows, rows[long_words], lengths_to_run_ids(symbols.counts)]),
        np.concatenate([words.hashes(), ~stems.hashes(), symbols.hashes()]).view(
            np.int64
        ),
    )


def _build_features(texts: pa.Array, terms: pd.Index) -> Features:
    rows, hashes = _extract_terms(texts)
    columns = terms.get_indexer(hashes)
    in_vocab = columns >= 0
    cell_keys, counts = np.unique(
        rows[in_vocab] << 32 | columns[in_vocab], return_counts=True
    )
    lengths = np.bincount(rows, minlength=len(texts))
    return Features(
        cell_keys >> 32, cell_keys & 0xFFFFFFFF, np.log2(1 + counts), lengths
    )


def _distinct_terms(texts: pa.Array) -> pa.Array:
    rows, hashes = _extract_terms(texts)
    columns, terms = pd.factorize(hashes)
    cell_keys, _ = np.unique(rows << 32 | columns, return_counts=True)
    return list_array(
        terms[cell_keys & 0xFFFFFFFF],
        np.bincount(cell_keys >> 32, minlength=len(texts)),
    )


def _build_context_features(
    features: Features, earlier: Sequence[np.ndarray]
) -> np.ndarray:
    log_lengths = np.log1p(features.lengths / 1000)
    return np.column_stack([np.ones(len(log_lengths)), log_lengths, *earlier])


def _build_examples(
    docs: DataFrame, labels: DataFrame, categories: Sequence[str], size: int, folds: int
) -> DataFrame:
    """Return ``(text, fold, targets)``. Folds are by text hash to prevent duplicate leakage."""
    docs = select_id_and_text(docs)
    target_cols = [f"target_{step}" for step in range(len(categories))]
    target_aggs = [F.max(name).alias(name) for name in target_cols]
    cast_labels = labels.select(
        "doc_id", *(labels[name].cast("double") for name in categories)
    )
    matched_labels = cast_labels.toDF("doc_id", *target_cols).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sample = sample_by_doc_id(matched_labels.groupBy("doc_id").agg(*target_aggs), size)
    texts = docs.join(F.broadcast(sample), "doc_id").groupBy("text").agg(*target_aggs)
    fold = F.pmod(F.xxhash64("text"), F.lit(folds))
    return texts.select(
        "text", fold.alias("fold"), F.array(*target_cols).alias("targets")
    )


def _select_significant_terms(
    examples: DataFrame, fit_keys: Sequence[tuple[int, int]]
) -> tuple[pd.Index, dict[tuple[int, int], np.ndarray]]:
    """Select terms with a significant positive association to a category, with a mask per fit."""
    train_targets = [
        F.when(F.col("fold") != fold, F.col("targets")[step]) for step, fold in fit_keys
    ]
    base_rates = examples.agg(*(F.avg(target) for target in train_targets)).first()

    def is_significant(target: Column, base_rate: float | None) -> Column:
        if base_rate in (None, 0, 1):
            return F.lit(False)
        doc_count = F.count(target)
        positives = F.sum(target)
        negatives = doc_count - positives
        llr = positives * F.log(
            F.try_divide(positives, doc_count * base_rate)
        ) + F.zeroifnull(
            negatives * F.log(F.try_divide(negatives, doc_count * (1 - base_rate)))
        )
        return (
            (positives > doc_count * base_rate) & (llr >= _LEAST_EVIDENCE)
        ).eqNullSafe(True)

    terms = block_udf(_distinct_terms, "array<long>")("text")
    significant_terms = (
        repartition_evenly(examples)
        .select(F.explode(terms).alias("term"), "fold", "targets")
        .groupBy("term")
        .agg(F.array(*map(is_significant, train_targets, base_rates)).alias("fits"))
        .where(F.array_contains("fits", True))
        .toArrow()
        .sort_by("term")
    )
    term_masks = (
        pc.list_flatten(significant_terms["fits"]).to_numpy().reshape(-1, len(fit_keys))
    )
    return pd.Index(significant_terms["term"].to_numpy()), dict(
        zip(fit_keys, term_masks.T)
    )


def _collect_training_data(
    examples: DataFrame, terms: pd.Index, num_categories: int
) -> tuple[Features, np.ndarray, np.ndarray]:
    """Collect features, folds and targets to the driver in an order independent of partitioning."""

    def featurize(block: pa.RecordBatch) -> dict:
        features = _build_features(block["text"], terms)
        counts = np.bincount(features.rows, minlength=block.num_rows)
        return {
            **{name: block[name] for name in ("key", "fold", "targets")},
            "columns": list_array(features.columns, counts),
            "values": list_array(features.values, counts),
            "length": features.lengths,
        }

    schema = (
        "key long, fold long, targets array<double>, "
        "columns array<long>, values array<double>, length long"
    )
    keyed_examples = examples.withColumn("key", F.xxhash64("text"))
    table = map_blocks(keyed_examples, featurize, schema).toArrow().sort_by("key")
    columns, values, targets = (
        pc.list_flatten(table[name]).to_numpy()
        for name in ("columns", "values", "targets")
    )
    rows = lengths_to_run_ids(pc.list_value_length(table["columns"]).to_numpy())
    features = Features(rows, columns, values, table["length"].to_numpy())
    return features, table["fold"].to_numpy(), targets.reshape(-1, num_categories)


def _fit_link(
    features: Features,
    earlier: Sequence[np.ndarray],
    target: np.ndarray,
    term_mask: np.ndarray,
    l1_penalty: float,
    num_iterations: int = 300,
) -> CategoryClassifier:
    """Fit a logistic regression with sparse, non-negative term weights using Rprop.

    Terms can only increase the probability, so benign words cannot offset toxic ones. Rows with a
    NaN target are excluded from training.
    """
    train_mask = term_mask[features.columns] & ~np.isnan(target[features.rows])
    features = Features(
        *(array[train_mask] for array in features[:3]), features.lengths
    )
    context = _build_context_features(features, earlier)
    num_terms = len(term_mask)
    # A weak prior towards non-toxic keeps the weights finite when the classes are separable.
    prior = np.r_[-4.0, np.zeros(context.shape[1] - 1)]
    weights = np.r_[np.zeros(num_terms), prior]
    classifier = CategoryClassifier(weights[:num_terms], weights[num_terms:])
    step_sizes = np.full(len(weights), 0.05)
    directions = np.zeros(len(weights))
    for _ in range(num_iterations):
        errors = np.nan_to_num(classifier.predict(features, earlier) - target)
        gradients = np.r_[
            np.bincount(
                features.columns, errors[features.rows] * features.values, num_terms
            )
            + l1_penalty,
            errors @ context + 0.5 * (classifier.context_weights - prior),
        ]
        sign_agreement = np.sign(gradients) * directions
        step_sizes *= np.select(
            [sign_agreement > 0, sign_agreement < 0], [1.2, 0.5], 1.0
        )
        step_sizes = step_sizes.clip(1e-4, 0.25)
        directions = np.where(sign_agreement < 0, 0, np.sign(gradients))
        weights -= step_sizes * directions
        negative_indices = np.flatnonzero(classifier.term_weights < 0)
        weights[negative_indices] = directions[negative_indices] = 0
    return classifier
