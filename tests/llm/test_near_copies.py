"""Tests for ProbMinHash and near-duplicate clustering, checked against a brute-force reference."""

import itertools
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, collect_rows
from tillroll.llm import queries
from tillroll.llm.near_copies import drop_near_duplicates, cluster_near_duplicates
from tillroll.llm.probminhash import (
    probability_jaccard,
    extract_shingles,
    compute_probminhash,
)

WEIGHTED_TEXTS = [
    "a a a a a a b c",
    "a b b b b c c d",
    "a b c",
    "a a b b c c",
    "d e",
    "a",
    "",
]


def count_shingles(text, width):
    tokens = words(text)
    starts = range(max(len(tokens) - width + 1, bool(tokens)))
    return Counter(tuple(tokens[start : start + width]) for start in starts)


def reference_probability_jaccard(x, y):
    weight_pairs = Counter((x[shingle], y[shingle]) for shingle in x | y)
    return sum(
        count
        / sum(
            n * max(Fraction(a, x_i), Fraction(b, y_i))
            for (a, b), n in weight_pairs.items()
        )
        for (x_i, y_i), count in weight_pairs.items()
        if x_i and y_i
    )


def brute_force_clusters(rows):
    shingles = {doc_id: count_shingles(text, 5) for doc_id, text in rows}
    cluster_ids = {doc_id: doc_id for doc_id in shingles}
    for (left_id, x), (right_id, y) in itertools.combinations(shingles.items(), 2):
        if not x.keys().isdisjoint(y) and reference_probability_jaccard(
            x, y
        ) >= Fraction(4, 5):
            to_merge = {cluster_ids[left_id], cluster_ids[right_id]}
            cluster_ids = {
                n: min(to_merge) if old_id in to_merge else old_id
                for n, old_id in cluster_ids.items()
            }
    return list(cluster_ids.items())


@pytest.mark.parametrize("width", [1, 2, 5])
def test_probability_jaccard_matches_reference(width):
    texts = [*WEIGHTED_TEXTS, *(generate_text(60, seed, "a") for seed in range(6))]
    pairs = np.array(list(itertools.product(range(len(texts)), repeat=2)))
    actual = probability_jaccard(extract_shingles(pa.array(texts), width), *pairs.T)
    expected = [
        reference_probability_jaccard(
            count_shingles(texts[a], width), count_shingles(texts[b], width)
        )
        for a, b in pairs
    ]
    assert actual == pytest.approx(np.array(expected, float))


def test_sketch_collision_rate_approximates_probability_jaccard():
    sketches = compute_probminhash(extract_shingles(pa.array(WEIGHTED_TEXTS), 1), 8192)
    for i, j in itertools.combinations(range(len(WEIGHTED_TEXTS)), 2):
        similarity = reference_probability_jaccard(
            count_shingles(WEIGHTED_TEXTS[i], 1), count_shingles(WEIGHTED_TEXTS[j], 1)
        )
        assert (sketches[i] == sketches[j]).mean() == pytest.approx(
            float(similarity), abs=0.025
        )


def test_sketch_is_independent_of_other_texts_in_batch():
    texts = [generate_text(3000, 1), "tiny", None, generate_text(20, 2)]
    unbatched = [
        compute_probminhash(extract_shingles(pa.array([text], pa.string()), 5), 125)[0]
        for text in texts
    ]
    assert (
        compute_probminhash(extract_shingles(pa.array(texts), 5), 125) == unbatched
    ).all()


@pytest.mark.parametrize("tile_bytes", [2**21, 8000])
def test_clusters_match_brute_force(spark, tile_bytes):
    vocabulary = [f"w{n}" for n in range(400)]
    article = generate_text(150, 1)
    passage = generate_text(80, 2)
    long_text = generate_text(120_000, 3)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        # The first variant is dissimilar to the others, yet comes first in many of their buckets.
        *(
            replace_random_words(article, edits, n)
            for n, edits in enumerate([5] + [2] * 50 + [3, 4] * 10)
        ),
        *(f"{passage} {generate_text(4 + n, n)}" for n in range(30, 0, -1)),
        # A transitive chain of near-duplicates whose endpoints share no shingles.
        *(" ".join(vocabulary[start : start + 100]) for start in range(120, 0, -8)),
        # One pair exactly at the 0.8 similarity threshold and one just below it.
        *(" ".join(vocabulary[300:end]) for end in (344, 354)),
        *(" ".join(vocabulary[300:end]).upper() for end in (343, 354)),
        *(
            long_text,
            replace_random_words(long_text, 9, 1),
            long_text[: len(long_text) // 2],
        ),
    ]
    docs = with_conflicting_columns(
        corpus(spark, texts), "class_id digest size bands bucket"
    )
    assert_same_rows(
        cluster_near_duplicates(docs, tile_bytes=tile_bytes),
        brute_force_clusters(enumerate(texts)),
    )


def test_keeps_smallest_id_per_cluster_and_preserves_columns(spark):
    text = generate_text(200, 1)
    expected = [
        (-5, replace_random_words(text, 1, 1)),
        (8, None),
        (9, None),
        (10, ""),
        (11, ""),
    ]
    rows = [*expected, *expected, *((n, text) for n in range(100, 400)), (None, text)]
    docs = with_conflicting_columns(documents(spark, rows), "copy class_id")
    assert_same_rows(
        drop_near_duplicates(docs), [(*row, "copy", "class_id") for row in expected]
    )


def test_empty_corpus_returns_no_clusters(spark):
    assert collect_rows(cluster_near_duplicates(corpus(spark, []))) == []


def test_query_matches_brute_force(spark, data_root):
    sf_dir = f"{data_root}/sf0.001"
    docs = collect_rows(
        queries.read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    expected = [
        (doc_id, cluster_id, doc_id == cluster_id)
        for doc_id, cluster_id in brute_force_clusters(docs)
    ]
    assert_same_rows(queries.near_copy_classes(spark, sf_dir), expected)
