"""Tests for the toxicity classifier chain. Insults and threats are synthetic nonsense words."""

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, collect_rows
from tillroll.llm import queries, toxicity
from tillroll.llm.toxicity import category_probabilities, drop_toxic, fit_chain

LABELS_SCHEMA = "doc_id long, insult int, threat int, toxic int"
CATEGORIES = ["insult", "threat", "toxic"]


def make_labelled_data(spark, count=400):
    flags = [(n % 7 == 0, n % 11 == 0) for n in range(count)]
    insults = ["Snarg snarg", "snarglet snarg", "SNARGLET"]
    texts = [
        f"{generate_text(60, n)}, {insults[n % 3] * insult}! “{'zorkle ZORKLE' * threat}”"
        for n, (insult, threat) in enumerate(flags)
    ]
    labels = [
        (n, int(insult), int(threat), int(insult or threat))
        for n, (insult, threat) in enumerate(flags)
    ]
    edge_case_labels = [
        (1, None, None, None),
        (None, 1, 1, 1),
        (10**9, 1, 1, 1),
        (count, 0, None, 0),
    ]
    docs_df = with_conflicting_columns(
        corpus(spark, texts + EDGE_CASE_TEXTS), "fold targets toxic term key"
    )
    return docs_df, create_df(
        spark, labels + labels[:20] + edge_case_labels, LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def chain(spark):
    return fit_chain(*make_labelled_data(spark), CATEGORIES)


def predict_categories(spark, chain, texts):
    predictions_df = corpus(spark, texts).select(
        "doc_id", category_probabilities("text", chain)
    )
    return [
        [name for name in CATEGORIES if row[name] >= 0.5]
        for _, row in sorted(collect_rows(predictions_df))
    ]


def test_detects_each_category_in_unseen_texts(spark, chain):
    texts = [
        generate_text(80, "new") + suffix
        for suffix in ("", " SNARG snarg", " zorkle—zorkle")
    ]
    assert predict_categories(spark, chain, texts) == [
        [],
        ["insult", "toxic"],
        ["threat", "toxic"],
    ]


def test_detects_toxicity_at_end_of_long_text(spark, chain):
    long_text = generate_text(150_000, "long")
    predictions = predict_categories(
        spark, chain, [long_text, long_text + " snarg" * 300]
    )
    assert predictions == [[], ["insult", "toxic"]]


def test_last_model_uses_upstream_probabilities(chain):
    assert [len(link.context_weights) for link in chain.links.values()] == [2, 3, 4]
    assert (chain.links["toxic"].context_weights[2:] > 0.1).all()


def test_downstream_models_train_on_out_of_fold_probabilities(spark, monkeypatch):
    fit_calls = []
    original_fit_link = toxicity._fit_link

    def spy_fit_link(features, upstream_probs, target, *args):
        link = original_fit_link(features, upstream_probs, target, *args)
        fit_calls.append(
            (
                list(upstream_probs),
                np.isnan(target),
                link.predict(features, upstream_probs),
            )
        )
        return link

    monkeypatch.setattr(toxicity, "_fit_link", spy_fit_link)
    fit_chain(
        *make_labelled_data(spark), ["insult", "toxic"], max_examples=300, folds=3
    )
    (_, _, in_sample_probs), *fold_calls, ([input_probs], _, _) = fit_calls
    assert len(input_probs) == 300 and len(fold_calls) == 3
    assert (sum(held_out_mask for _, held_out_mask, _ in fold_calls) == 1).all()
    for _, held_out_mask, fold_probs in fold_calls:
        assert (input_probs[held_out_mask] == fold_probs[held_out_mask]).all()
    assert (input_probs != in_sample_probs).all()


def test_drop_toxic_preserves_edge_cases_duplicates_and_columns(spark, chain):
    non_toxic_rows = [*enumerate(EDGE_CASE_TEXTS), (3, "x"), (None, "no id")]
    docs_df = with_conflicting_columns(
        documents(spark, [*non_toxic_rows, (50, "snarg snarg snarglet")]), "toxic"
    )
    assert_same_rows(
        drop_toxic(docs_df, chain), [(*row, "toxic") for row in non_toxic_rows]
    )
    assert drop_toxic(corpus(spark, []), chain).isEmpty()


@pytest.mark.parametrize("labels", [[], [(0, 0, 0, 0)], [(0, None, None, None)]])
def test_predicts_non_toxic_without_positive_labels(spark, labels):
    docs_df = corpus(spark, ["snarg"] * len(labels))
    untrained_chain = fit_chain(
        docs_df, create_df(spark, labels, LABELS_SCHEMA), CATEGORIES
    )
    assert max(untrained_chain.predict(pa.array(["snarg"]))[0].as_py().values()) < 0.05


def test_held_out_labels_are_predicted(spark, data_root):
    tables = (
        queries.read_table(spark, f"{data_root}/sf0.1", t)
        for t in ("documents", "labels")
    )
    docs_df, labels_df = tables
    chain = queries.fit_toxicity_chain(docs_df, labels_df.filter("doc_id % 4 > 0"))
    held_out_df = docs_df.join(labels_df.filter("doc_id % 4 = 0"), "doc_id")
    rejected = (
        (category_probabilities("text", chain)["toxic"] >= 0.5)
        .cast("int")
        .alias("rejected")
    )
    rejection_rates = dict(
        collect_rows(
            held_out_df.select("toxic", rejected).groupBy("toxic").avg("rejected")
        )
    )
    assert rejection_rates[1] > 0.9 and rejection_rates[0] < 0.005


def test_query_scores_every_document(spark, data_root):
    rows = collect_rows(queries.toxicity_scores(spark, f"{data_root}/sf0.001"))
    assert (
        len(rows)
        == queries.read_table(spark, f"{data_root}/sf0.001", "documents").count()
    )
    assert all(
        toxic == (toxic_prob >= 0.5) and 0 <= spam_prob <= 1
        for _, toxic, toxic_prob, spam_prob in rows
    )
