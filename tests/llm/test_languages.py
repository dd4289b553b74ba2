"""Tests for language identification, using synthetic languages."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, collect_rows
from tillroll.llm import queries
from tillroll.llm.languages import cross_entropies, fit_identifier, identify_languages

LABELLED_SCHEMA = "doc_id long, text string, lang string"
SYLLABLES = {
    "north": "ka ki ko ta ti to na ni".split(),
    "south": "ka la lé lo ma mé no ti".split(),
    "east": "жа жи до да ру ри".split(),
}


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (n, generate_text(40, n, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(700)
    ]
    rows += [(0, text, "north") for text in EDGE_CASE_TEXTS[:3]] + [
        (None, "unlabelled", None)
    ]
    docs = with_conflicting_columns(
        create_df(spark, rows, LABELLED_SCHEMA), "rate lot draw count"
    )
    return fit_identifier(docs, max_documents=300, false_rejections=0.05)


def reference_cross_entropy(training_texts, text, order):
    def extract_ngrams(text):
        padded = "\0" * (order - 1) + " ".join(
            [*re.findall("[a-zé]+", text.lower()), ""]
        )
        return [padded[n : n + order] for n in range(len(padded) - order + 1)]

    counts_by_order = [
        Counter(ngram for text in training_texts for ngram in extract_ngrams(text))
    ]
    while len(counts_by_order) < order:
        counts_by_order.insert(0, Counter(ngram[1:] for ngram in counts_by_order[0]))

    def probability(ngram):
        if not ngram:
            return 1 / 0x110000
        counts = counts_by_order[len(ngram) - 1]
        singletons, doubletons = (list(counts.values()).count(n) for n in (1, 2))
        discount = min(max(singletons / max(singletons + 2 * doubletons, 1), 0.1), 0.9)
        successor_counts = [
            count for other, count in counts.items() if other[:-1] == ngram[:-1]
        ]
        if not successor_counts:
            return probability(ngram[1:])
        backoff_mass = discount * len(successor_counts) * probability(ngram[1:])
        return (max(counts[ngram] - discount, 0) + backoff_mass) / sum(successor_counts)

    return -sum(math.log2(probability(ngram)) for ngram in extract_ngrams(text)) / len(
        extract_ngrams(text)
    )


@pytest.mark.parametrize("order", [1, 3, 5])
def test_cross_entropy_matches_interpolated_kneser_ney(spark, order):
    training_texts = [generate_text(50, n, SYLLABLES["south"]) for n in range(4)]
    docs = create_df(
        spark,
        [(n, text, "south") for n, text in enumerate(training_texts)],
        LABELLED_SCHEMA,
    )
    texts = [generate_text(20, "new", SYLLABLES["south"]), " Kala, 12 MÉ!  zzz", "k"]
    actual, _ = cross_entropies(
        [fit_identifier(docs, order).models["south"]], pa.array(texts)
    )
    assert actual[:, 0] == pytest.approx(
        [reference_cross_entropy(training_texts, t, order) for t in texts]
    )


def test_identifies_unseen_texts_with_low_rejection_rate(spark, identifier):
    texts = [
        generate_text(40, -n, syllables)
        for syllables in SYLLABLES.values()
        for n in range(1, 201)
    ]
    predictions = sorted(
        collect_rows(identify_languages(corpus(spark, texts), identifier))
    )
    assert [row[1] for row in predictions] == [
        lang for lang in SYLLABLES for _ in range(200)
    ]
    assert min(row[2] for row in predictions) > 0.9
    assert 0 < sum(row[4] for row in predictions) < 0.12 * len(predictions)


def test_duplicates_and_ids_do_not_affect_model_or_calibration(spark):
    texts = [generate_text(30, n, SYLLABLES["north"]) for n in range(100)]
    baseline, with_duplicates = (
        fit_identifier(
            create_df(spark, [(*row, "north") for row in rows], LABELLED_SCHEMA),
            3,
            30,
            0.2,
        )
        for rows in (enumerate(texts), enumerate(texts[:2] * 5000 + texts))
    )
    assert baseline.limits[0] < 10
    np.testing.assert_equal(tuple(with_duplicates), tuple(baseline))


def test_rejects_unknown_language(identifier):
    predictions = identifier.identify(
        pa.array([generate_text(40, 1, "wu xu fy gy".split()), "漢字漢字"])
    )
    assert predictions["rejected"].all() and set(
        predictions["lang_pred"].to_pylist()
    ) <= set(SYLLABLES)


def test_scores_long_text_without_truncation(identifier):
    text = generate_text(120_000, 1, SYLLABLES["north"]) + generate_text(
        200_000, 2, SYLLABLES["east"]
    )
    assert identifier.identify(pa.array([text]))["lang_pred"].to_pylist() == ["east"]


def test_texts_without_letters_are_undetermined(spark, identifier):
    rows = [(n, text) for n, text in enumerate([None, "", " \n", "12 !", "🙂 ́"])] * 2
    docs = with_conflicting_columns(
        documents(spark, [*rows, (None, None)]), "lang lang_pred score"
    )
    expected = [(doc_id, "und", 0.0, None, True) for doc_id, _ in [*rows, (None, None)]]
    assert_same_rows(identify_languages(docs, identifier), expected)
    assert identify_languages(corpus(spark, []), identifier).isEmpty()


def test_breaks_ties_by_language_name(spark):
    tied_identifier = fit_identifier(
        create_df(spark, [(1, "kata", "b"), (2, "kata", "a")], LABELLED_SCHEMA)
    )
    predictions = tied_identifier.identify(pa.array(["taka"]))
    assert (predictions["lang_pred"][0].as_py(), predictions["score"][0]) == ("a", 0.5)
    assert not predictions["rejected"][0]


def test_predicts_undetermined_without_training_data(spark):
    untrained = fit_identifier(create_df(spark, [], LABELLED_SCHEMA))
    predictions = identify_languages(corpus(spark, ["kata"]), untrained)
    assert collect_rows(predictions) == [(0, "und", 0.0, None, True)]


def test_query_identifies_held_out_documents(spark, data_root):
    docs = queries.read_table(spark, f"{data_root}/sf0.01", "documents")
    predictions = queries.language_predictions(spark, f"{data_root}/sf0.01").join(
        docs, "doc_id"
    )
    is_correct = (F.col("lang") == F.col("lang_pred")).cast("int")
    held_out_count, accuracy = (
        predictions.filter("held_out").agg(F.count("*"), F.avg(is_correct)).first()
    )
    assert 0.15 < held_out_count / docs.count() < 0.25 and accuracy > 0.98
