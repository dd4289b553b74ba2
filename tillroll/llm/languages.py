"""Language identification using character n-gram models with interpolated Kneser-Ney smoothing.

Each text is assigned the language whose model gives the lowest cross-entropy per character.
Confidence scores and rejection thresholds are calibrated on held-out texts.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.arrays import (
    GOLDEN_RATIO_64,
    binary_array,
    bytes_of,
    find_sorted,
    list_array,
    mix64,
    lengths_to_offsets,
)
from tillroll.llm.corpus import broadcast_if_small, select_id_and_text
from tillroll.llm.tasks import BLOCK_BYTES, block_udf, map_blocks, share
from tillroll.llm.texts import code_points
from tillroll.scratch import materialize, release

UNDETERMINED = "und"

_START, _SPACE = 0, ord(" ")
_ALPHABET_SIZE = 0x110000
_CALIBRATION_MODULUS = 5


class NgramLevel(NamedTuple):
    """Parameters for one n-gram order: sorted n-gram and context hashes, each with a value array.

    Each value array has one extra trailing entry, used as the default for unseen hashes.
    """

    grams: np.ndarray
    shares: np.ndarray
    contexts: np.ndarray
    backoffs: np.ndarray


class LanguageIdentifier(NamedTuple):
    """Per-language n-gram levels, from unigrams upward, and their calibration parameters."""

    models: dict[str, list[NgramLevel]]
    # Inverse temperature that scales cross-entropy differences into log odds.
    sharpness: float
    # Per-language cross-entropy threshold above which a text is rejected as an unknown language.
    limits: np.ndarray

    def identify(self, texts: pa.Array) -> dict:
        """Compute the prediction columns of :func:`identify_languages` for a block of texts."""
        best_index = np.full(len(texts), -1)
        score = np.zeros(len(texts))
        best_entropy = np.full(len(texts), np.inf)
        if self.models:
            entropies, lengths = cross_entropies(list(self.models.values()), texts)
            has_letter = np.asarray(
                pc.match_substring_regex(texts, r"\pL").fill_null(False)
            )
            is_scorable = has_letter & (lengths > 0)
            best_index[is_scorable] = entropies.argmin(axis=1)[is_scorable]
            best_entropy[is_scorable] = entropies.min(axis=1)[is_scorable]
            score[is_scorable] = _compute_posteriors(
                entropies, lengths, self.sharpness
            ).max(axis=1)[is_scorable]
        labels = np.array([*self.models, UNDETERMINED], object)
        return {
            "lang_pred": pa.array(labels[best_index], pa.string()),
            "score": score,
            "cross_entropy": pa.array(best_entropy, mask=best_index < 0),
            "rejected": best_entropy > np.r_[self.limits, 0][best_index],
        }


def fit_identifier(
    docs: DataFrame,
    order: int = 4,
    max_documents: int = 2000,
    false_rejections: float = 0.01,
) -> LanguageIdentifier:
    """Train a character n-gram model of the given ``order`` for each value of ``lang``.

    Up to ``max_documents`` full documents per language are sampled by hash. One in five is held
    out for calibration, which targets a false rejection rate of ``false_rejections``. A language
    with too few documents to calibrate never rejects a text. Texts are deduplicated, so copies
    neither skew the sample nor leak into the held-out set. Rows with a null language or with no
    letters are ignored.
    """
    sample = _sample_per_language(docs, max_documents)
    is_held_out = F.col("draw") % _CALIBRATION_MODULUS == 0
    models = _train(sample.where(~is_held_out), order)
    identifier = _calibrate(models, sample.where(is_held_out), false_rejections)
    release(sample)
    return identifier


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Return ``(doc_id, lang_pred, score, cross_entropy, rejected)`` for each row's full text.

    ``lang_pred`` is the best-fitting language, with ties broken by name, and ``score`` is its
    calibrated probability among the known languages. ``rejected`` is true if the cross-entropy
    exceeds that language's threshold. Null texts, texts with no letters, and all texts when no
    model was trained are labelled ``und``, scored 0 and rejected. Rows are scored independently,
    duplicate rows are preserved, and other columns are ignored.
    """
    shared_identifier = share(docs.sparkSession, identifier)
    return map_blocks(
        select_id_and_text(docs),
        lambda block: {
            "doc_id": block["doc_id"],
            **shared_identifier.value.identify(block["text"]),
        },
        "doc_id long, lang_pred string, score double, cross_entropy double, rejected boolean",
    )


def cross_entropies(
    models: Sequence[Sequence[NgramLevel]], texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's bits per character under each model, and its normalized length."""
    order = len(models[0])
    bits = np.zeros((len(texts), len(models)))
    lengths = np.zeros(len(texts), np.int64)
    for ngrams, ngram_ids, counts in _iter_ngrams(texts, order):
        level_hashes = [
            (_hash_ngrams(ngrams[:, -n:]), _hash_ngrams(ngrams[:, -n:-1]))
            for n in range(1, order + 1)
        ]
        text_indices = np.flatnonzero(counts)
        starts = lengths_to_offsets(counts)[text_indices]
        for model_index, levels in enumerate(models):
            probability = np.full(len(ngrams), 1 / _ALPHABET_SIZE)
            for level, (ngram_hashes, context_hashes) in zip(levels, level_hashes):
                probability *= level.backoffs[
                    find_sorted(level.contexts, context_hashes)
                ]
                probability += level.shares[find_sorted(level.grams, ngram_hashes)]
            bits[text_indices, model_index] -= np.add.reduceat(
                np.log2(probability)[ngram_ids], starts
            )
        lengths += counts
    return bits / np.maximum(lengths, 1)[:, None], lengths


def fit_kneser_ney(ngrams: np.ndarray, counts: np.ndarray) -> list[NgramLevel]:
    """Fit a Kneser-Ney model to distinct n-grams (one per row) and their counts.

    Lower orders use continuation counts: the number of distinct characters preceding an n-gram.
    Each order's discount is Ney's estimate, based on the number of n-grams seen once and twice.
    """
    levels = []
    while ngrams.shape[1]:
        hashes, first_indices, inverse = np.unique(
            _hash_ngrams(ngrams), return_index=True, return_inverse=True
        )
        ngrams = ngrams[first_indices]
        counts = np.bincount(inverse, counts)
        n1, n2 = (counts == 1).sum(), (counts == 2).sum()
        discount = np.clip(n1 / max(n1 + 2 * n2, 1), 0.1, 0.9)
        contexts, context_ids = np.unique(
            _hash_ngrams(ngrams[:, :-1]), return_inverse=True
        )
        context_totals = np.bincount(context_ids, counts)
        discounted_probs = (counts - discount) / context_totals[context_ids]
        backoffs = discount * np.bincount(context_ids) / context_totals
        levels.append(
            NgramLevel(
                hashes, np.r_[discounted_probs, 0.0], contexts, np.r_[backoffs, 1.0]
            )
        )
        ngrams, counts = ngrams[:, 1:], np.ones(len(ngrams))
    return levels[::-1]


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(ngrams), np.uint64)
    for column in ngrams.T:
        hashes *= GOLDEN_RATIO_64
        hashes += column.view(np.uint32)
    return mix64(hashes)


def _normalize_code_point(code: int) -> int:
    character = chr(code)
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else _SPACE
    )


def _iter_ngrams(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each chunk's distinct n-grams, n-gram id per position, and n-gram count per text.

    Letters are lowercased, and the separators after each word are collapsed to a single space.
    """
    padded = [" " * (order - 1) + (text or "") + " " for text in texts.to_pylist()]
    offsets = lengths_to_offsets(np.array([len(text) for text in padded]))
    codes = code_points("".join(padded))
    code_to_symbol = np.bincount(codes).astype(np.int32)
    distinct_codes = np.flatnonzero(code_to_symbol)
    code_to_symbol[distinct_codes] = [
        _normalize_code_point(code) for code in distinct_codes
    ]
    symbols = code_to_symbol[codes]
    symbols[offsets[:-1, None] + np.arange(order - 1)] = _START
    keep_mask = (symbols != _SPACE) | (np.roll(symbols, 1) > _SPACE)
    symbols = symbols[keep_mask]
    offsets = lengths_to_offsets(np.add.reduceat(keep_mask, offsets[:-1]))

    for start in range(order - 1, len(symbols), BLOCK_BYTES):
        chunk = symbols[start - order + 1 : start + BLOCK_BYTES]
        windows = np.lib.stride_tricks.sliding_window_view(chunk, order)
        positions = np.flatnonzero(windows[:, -1] != _START)
        ngram_ids, distinct_hashes = pd.factorize(_hash_ngrams(windows)[positions])
        ngram_positions = np.empty(len(distinct_hashes), np.int64)
        ngram_positions[ngram_ids] = positions
        yield windows[ngram_positions], ngram_ids, np.diff(
            np.searchsorted(positions, offsets - start)
        )


def _compute_posteriors(
    entropies: np.ndarray, lengths: np.ndarray, sharpness: float
) -> np.ndarray:
    """Compute language posteriors. Logits scale with sqrt(length), as characters are correlated."""
    entropy_deltas = entropies - entropies.min(axis=1, keepdims=True)
    odds = np.exp(-sharpness * np.sqrt(lengths)[:, None] * entropy_deltas)
    return odds / odds.sum(axis=1, keepdims=True)


def _sample_per_language(docs: DataFrame, sample_size: int) -> DataFrame:
    """Materialize a ``(lang, text, draw)`` sample. Pre-sampling keeps window partitions small."""
    is_valid = F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    labelled = docs.select(
        *(F.col(name).cast("string") for name in ("lang", "text"))
    ).where(is_valid)
    sampling_rate = 2 * sample_size / F.approx_count_distinct("text")
    sampling_rates = materialize(
        labelled.groupBy("lang").agg(sampling_rate.alias("rate")), "language-rates"
    )
    sample = (
        labelled.join(broadcast_if_small(sampling_rates), "lang")
        .withColumn("lot", F.pmod(F.xxhash64("text"), F.lit(2**52)) / 2**52)
        .where(F.col("lot") < F.col("rate"))
        .distinct()
        .withColumn(
            "draw", F.row_number().over(Window.partitionBy("lang").orderBy("lot"))
        )
        .where(F.col("draw") <= sample_size)
    )
    sample = materialize(sample.select("lang", "text", "draw"), "language-sample")
    release(sampling_rates)
    return sample


def _train(sample: DataFrame, order: int) -> dict[str, list[NgramLevel]]:
    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                for ngrams, ngram_ids, _ in _iter_ngrams(texts, order):
                    encoded_ngrams = binary_array(ngrams, np.full(len(ngrams), order))
                    columns = [
                        pa.repeat(language, len(ngrams)),
                        encoded_ngrams,
                        np.bincount(ngram_ids),
                    ]
                    yield pa.record_batch(columns, names=["lang", "gram", "count"])

    partial_counts = sample.mapInArrow(
        count_ngrams, "lang string, gram binary, count long"
    )
    counts = (
        partial_counts.groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    models = {}
    for language in sorted(counts["lang"].unique().to_pylist()):
        language_counts = counts.filter(pc.field("lang") == language)
        ngrams = bytes_of(language_counts["gram"])[0].view(np.int32).reshape(-1, order)
        models[language] = fit_kneser_ney(ngrams, language_counts["count"].to_numpy())
    return models


def _calibrate(
    models: dict[str, list[NgramLevel]], held_out: DataFrame, false_rejections: float
) -> LanguageIdentifier:
    """Tune sharpness by log loss and set each language's threshold to a cross-entropy quantile."""
    if not models:
        return LanguageIdentifier(models, 1.0, np.empty(0))
    shared_models = share(held_out.sparkSession, list(models.values()))

    def compute_metrics(texts: pa.Array) -> pa.Array:
        metrics = np.column_stack(cross_entropies(shared_models.value, texts))
        return list_array(metrics.ravel(), np.full(len(texts), metrics.shape[1]))

    metrics = block_udf(compute_metrics, "array<double>")("text").alias("figures")
    table = held_out.select("lang", metrics).toArrow()
    metrics = pc.list_flatten(table["figures"]).to_numpy().reshape(-1, len(models) + 1)
    entropies = metrics[:, :-1]
    lengths = metrics[:, -1]
    label_mask = table["lang"].to_numpy()[:, None] == np.array(list(models), object)

    def compute_loss(sharpness: float) -> float:
        # The regularization term determines the optimum when no text is misclassified.
        true_label_probs = _compute_posteriors(entropies, lengths, sharpness)[
            label_mask
        ]
        return -np.log(true_label_probs + 1e-6).sum() + np.log(sharpness) ** 2

    def compute_threshold(language_entropies: np.ndarray) -> float:
        rank = int(np.ceil((len(language_entropies) + 1) * (1 - false_rejections)))
        return (
            np.sort(language_entropies)[rank - 1]
            if rank <= len(language_entropies)
            else np.finfo(float).max
        )

    thresholds = [
        compute_threshold(column[mask])
        for column, mask in zip(entropies.T, label_mask.T)
    ]
    return LanguageIdentifier(
        models, min(np.geomspace(0.01, 100, 81), key=compute_loss), np.array(thresholds)
    )
