"""Tests for the maximum-entropy language model and its unigram baseline."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    documents,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, collect_rows
from tillroll.llm import maxent, queries
from tillroll.llm.maxent import (
    Events,
    assign_token_classes,
    log10_probabilities,
    hash_tokens,
)
from tillroll.llm.scoring import fit_language_model, score_texts


def tokens(text):
    return [*words(re.sub("[A-Z]", lambda match: match[0].lower(), text or "")), None]


def reference_scores(train_texts, rows):
    counts = Counter(token for text in train_texts for token in tokens(text))
    total = counts.total() + 0.1 * (len(counts) + 1)
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokens(text)]
        base_score = sum(math.log10((count + 0.1) / total) for count in token_counts)
        yield doc_id, len(token_counts), sum(map(bool, token_counts)), base_score


def bracketed(seed, matching=True):
    """Generate word triples with a random middle word. If `matching`, the first predicts the third."""
    rng = random.Random(seed)
    triples = [
        (rng.randrange(8), rng.randrange(200), rng.randrange(8)) for _ in range(100)
    ]
    return " ".join(
        f"open{a} filler{b} close{a if matching else c}" for a, b, c in triples
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(corpus(spark, map(bracketed, range(1500))).repartition(2))


@pytest.fixture(scope="module")
def rare_model(spark):
    """Fit a model on 1,000 common words plus phrases of rare words with equal suffix and frequency."""
    rng = random.Random(0)
    phrases = [f"common{i}" for i in range(1000)] * 100
    for i in list(range(100)) * 60:
        phrases.append(f"lead{i}xx follow{i}xx")
        phrases.append(f"open{i}xx common{rng.randrange(1000)} close{i}xx")
    for first, second in [(0, 0), (0, 1), (1, 0), (1, 1)] * 30:
        phrases.append(f"first{first}xx second{second}xx third{first ^ second}xx")
    rng.shuffle(phrases)
    texts = (
        " ".join(phrases[start : start + 100]) for start in range(0, len(phrases), 100)
    )
    return fit_language_model(corpus(spark, texts).repartition(2))


@pytest.mark.parametrize("broadcast_words", [0, 40, 2**19])
def test_baseline_is_exact_for_any_broadcast_size(spark, broadcast_words):
    train_texts = [
        *EDGE_CASE_TEXTS,
        "BA Ba É é",
        *(generate_text(100, seed) for seed in range(20)),
    ] * 2
    rows = [
        *enumerate([*train_texts, generate_text(150_000, "long")]),
        (3, "again"),
        (None, "ba be"),
    ]
    model = fit_language_model(
        corpus(spark, train_texts), broadcast_words=broadcast_words, mixes=0
    )
    docs_df = with_conflicting_columns(documents(spark, rows), "row word count score")
    scored = collect_rows(score_texts(docs_df, model))
    assert_same_rows([row[:4] for row in scored], reference_scores(train_texts, rows))
    # An untrained model differs from the baseline only by the probability mass reserved for unseen words.
    assert all(
        abs(score - base_score) < 0.005 * n_tokens
        for _, n_tokens, _, base_score, score in scored
    )


def test_outcome_probabilities_sum_to_one(model):
    tree = model.outcomes.tree
    outcome_ids = np.arange(len(model.outcomes.frequent) + model.outcomes.splits.sum())
    history = model.outcomes.events(
        *hash_tokens(pa.array(["open3 filler40"]))
    ).histories[-1]
    events = Events(outcome_ids, np.tile(history, (len(outcome_ids), 1)))
    log_probs = log10_probabilities(events, tree, model.weights.rows)
    assert model.weights.rows.any() and (10**log_probs).sum() == pytest.approx(
        1, abs=1e-5
    )


def test_skip_features_are_learned(spark, model):
    texts = [bracketed("new"), bracketed("new", matching=False)]
    (*_, base_score, match_score), (*_, mismatch_score) = sorted(
        collect_rows(score_texts(corpus(spark, texts), model))
    )
    assert match_score > base_score + 150 and match_score > mismatch_score + 50


@pytest.mark.parametrize(
    ("phrase", "kinds"),
    [
        ("lead{}xx follow{}xx", 100),
        ("open{}xx unseen close{}xx", 100),
        ("first0xx second{}xx third{}xx", 2),
    ],
    ids=["bigram", "skip", "trigram"],
)
def test_collocations_of_rare_words_are_learned(spark, rare_model, phrase, kinds):
    texts = [
        phrase.format(n, (n + shift) % kinds) for n in range(kinds) for shift in (0, 1)
    ]
    scores = [
        row[-1]
        for row in sorted(collect_rows(score_texts(corpus(spark, texts), rare_model)))
    ]
    assert min(np.subtract(scores[::2], scores[1::2])) > math.log10(2)


def test_word_probabilities_sum_to_one(spark, monkeypatch):
    monkeypatch.setattr("tillroll.llm.scoring._CLASS_TOKENS", (500, 500))
    train_texts = [generate_text(300, seed) for seed in range(250)]
    model = fit_language_model(corpus(spark, train_texts))
    outcomes, rng = model.outcomes, random.Random(0)
    unseen_words = [
        "new" + "".join(map(chr, rng.choices(range(33, 127), k=6)))
        for _ in range(20_000)
    ]
    classes = assign_token_classes(
        hash_tokens(pa.array(unseen_words))[0][::2], outcomes.splits
    )
    class_representatives = dict(zip(classes, unseen_words)).values()
    assert (
        len(class_representatives) == outcomes.splits.sum()
        and outcomes.splits.max() > 1
    )

    texts = [
        f"ba be {word}"
        for word in (*set(words(" ".join(train_texts))), *class_representatives)
    ]
    scores = [
        row[-1]
        for row in sorted(collect_rows(score_texts(corpus(spark, texts), model)))
    ]
    # The other three tokens of each text are frequent, so they are scored by the first tree only.
    events = outcomes.events(*hash_tokens(pa.array([*texts, "ba be"])))
    log_probs = log10_probabilities(events, outcomes.tree, model.weights.rows)
    context_scores = log_probs[:-3].reshape(-1, 4)[:, [0, 1, 3]].sum(axis=1)
    end_score = log_probs[-1]
    assert (10 ** (scores - context_scores)).sum() + 10**end_score == pytest.approx(
        1, abs=1e-5
    )


def test_duplicate_rows_do_not_affect_scores(spark, rare_model):
    text = "lead1xx follow1xx unseen common1"
    rows = [(doc_id, text) for doc_id in (1, 2, 2, 2, None, None)]
    scored = [
        row[1:] for row in collect_rows(score_texts(documents(spark, rows), rare_model))
    ]
    assert scored[0][:2] == (5, 4) and scored == [pytest.approx(scored[0])] * len(rows)


def test_score_is_independent_of_adjacent_rows(spark, model):
    texts = ["open1 filler2", "close1", "open5 filler7", "close1", None, "close1"]
    scores = sorted(collect_rows(score_texts(corpus(spark, texts).coalesce(1), model)))
    assert [row[-1] for row in scores[3::2]] == pytest.approx([scores[1][-1]] * 2)


def test_empty_corpus_yields_empty_vocabulary(spark):
    untrained_model = fit_language_model(corpus(spark, []))
    [(_, n_tokens, n_known, base_score, score)] = collect_rows(
        score_texts(corpus(spark, ["a b"]), untrained_model)
    )
    assert (n_tokens, n_known, base_score) == (3, 0, 0.0) and -math.inf < score < 0
    assert score_texts(corpus(spark, []), untrained_model).isEmpty()


def test_query_outperforms_baseline_on_held_out_documents(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    docs = collect_rows(
        queries.read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    train_texts = [text for doc_id, text in docs if zlib.crc32(b"%d" % doc_id) % 10]
    scored = queries.language_model_scores(spark, data_dir).toArrow()
    baseline = scored.select(["doc_id", "n_tokens", "n_known", "base_score"])
    assert_same_rows(baseline, reference_scores(train_texts, docs))
    held_out = scored.filter(scored["held_out"]).to_pandas()
    assert len(held_out) == len(docs) - len(train_texts)
    assert set(held_out.train_tokens) == {
        sum(len(tokens(text)) for text in train_texts)
    }
    assert (
        held_out.score.sum() > held_out.base_score.sum() + 0.1 * held_out.n_tokens.sum()
    )


@pytest.mark.parametrize("rows", [1, 64, 1000, 2**20 + 2**18])
def test_vectorized_gradient_updates_match_reference(rows):
    rng = np.random.default_rng(0)
    tree = maxent.Tree.over(np.arange(1.0, 101), 16)
    events = Events(
        rng.integers(100, size=9000), rng.integers(50, size=(9000, 3), dtype="u4")
    )
    weights = maxent.Weights.zero(rows, 16).copy()
    maxent.run_gradient_ascent(events, tree, weights, 0.3)

    expected_weights = np.zeros((rows, 16))
    visits = np.zeros(rows)
    for _, features, nodes, choices in maxent._iter_softmaxes(
        events, tree, expected_weights, 4096
    ):
        odds = (
            np.exp(sum(expected_weights[indices] for indices in features))
            * tree.priors[nodes]
        )
        errors = np.eye(16)[choices] - odds / odds.sum(axis=1, keepdims=True)
        for indices in features:
            counts = np.bincount(indices, minlength=rows)
            np.add.at(
                expected_weights,
                indices,
                errors / (1 / 0.3 + visits[indices] / 16 + counts[indices])[:, None],
            )
            visits += counts
    assert weights.rows.any() and np.allclose(weights.rows, expected_weights, atol=1e-5)
    assert np.array_equal(weights.visits, visits)
