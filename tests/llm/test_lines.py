"""Tests for near-duplicate line removal, checked against a brute-force reference."""

import random
from fractions import Fraction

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
from tillroll.llm.lines import (
    drop_similar_lines,
    find_similar_lines,
    strip_similar_lines,
)

TIGHT_LIMITS = {"ranked_words": 5, "bucket_postings": 10, "max_partners": 2}


def build_word_sets(rows):
    return {
        (doc_id, line_no): set(words(line))
        for doc_id, text in sorted(rows)
        for line_no, line in enumerate((text or "").split("\n"))
        if words(line)
    }


def assert_exact_matches(actual, rows, threshold=Fraction(4, 5)):
    word_sets = build_word_sets(rows)

    def is_match(later, earlier):
        intersection_size = (
            len(word_sets[later] & word_sets[earlier]) if earlier < later else 0
        )
        union_size = len(word_sets[later]) + len(word_sets[earlier]) - intersection_size
        return (
            intersection_size * threshold.denominator
            >= union_size * threshold.numerator
        )

    expected = [
        line for line in word_sets if any(is_match(line, other) for other in word_sets)
    ]
    assert sorted(row[:2] for row in actual) == expected
    assert all(is_match(row[:2], row[2:]) for row in actual)


@pytest.mark.parametrize(
    ("threshold", "limits"),
    [
        ("0.8", {}),
        ("0.8", TIGHT_LIMITS),
        ("0.8", {"max_partners": 1}),
        ("0.55", {}),
        ("1", {}),
    ],
)
def test_similar_lines_match_brute_force(spark, threshold, limits):
    rng = random.Random(1)
    vocabulary = [f"w{n}" for n in range(22)]
    lines = [
        *(" ".join(rng.choices(vocabulary, k=rng.randint(1, 30))) for _ in range(500)),
        *(
            replace_random_words(generate_text(30, "hot"), rng.randint(0, 4), n)
            for n in range(200)
        ),
        # These lines are too long for the bitmap filter to prune any candidates.
        *(
            replace_random_words(generate_text(900, "long"), rng.randint(20, 70), n)
            for n in range(25)
        ),
    ]
    rng.shuffle(lines)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *("\n".join(lines[n : n + 5]) for n in range(0, len(lines), 5)),
    ]
    actual = collect_rows(
        find_similar_lines(corpus(spark, texts), float(threshold), **limits)
    )
    assert_exact_matches(actual, enumerate(texts), Fraction(threshold))


@pytest.mark.parametrize("most_split", [0, 2])
def test_finds_all_matches_in_unsplit_oversized_buckets(spark, monkeypatch, most_split):
    monkeypatch.setattr("tillroll.llm.lines._MOST_SPLIT_BUCKETS", most_split)
    texts = [
        replace_random_words(generate_text(30, n % 3), n % 5, n) for n in range(300)
    ]
    actual = collect_rows(find_similar_lines(corpus(spark, texts), bucket_postings=10))
    assert_exact_matches(actual, enumerate(texts))


def test_removes_line_at_exact_threshold_even_if_its_match_is_removed(spark):
    texts = [
        "a b c d\n\nx y z",
        "d c b a e\n \nx y z w\nb c d e",
        None,
        "x y z\r\nx  x y z",
    ]
    docs = with_conflicting_columns(
        corpus(spark, texts), "line line_no matches size word"
    )
    actual = sorted(collect_rows(strip_similar_lines(docs)))
    assert [row[1:3] for row in actual] == [
        (0, texts[0]),
        (2, " \nx y z w"),
        (0, None),
        (2, ""),
    ]
    assert [tuple(match.values()) for match in actual[1][3]] == [(0, 0, 0), (3, 1, 0)]
    assert actual[0][3] == actual[2][3] == []


def test_compares_long_lines_and_texts_without_truncation(spark):
    long_line = " ".join(f"w{n}" for n in range(100_000))
    prefix = long_line[: len(long_line) // 2]
    many_lines = "\n".join(f"line{n % 20_000}" for n in range(40_000))
    texts = [long_line, replace_random_words(long_line, 500, 1), prefix, many_lines]
    actual = strip_similar_lines(corpus(spark, texts)).select("doc_id", "n_removed")
    assert_same_rows(actual, [(0, 0), (1, 1), (2, 0), (3, 20_000)])


def test_drop_similar_lines_preserves_columns_and_unaffected_documents(spark):
    rows = [
        (-1, "a b"),
        (-1, "a b"),
        (2, "b a\nc"),
        (3, "a b\n \n"),
        (4, None),
        (5, ""),
    ]
    docs = with_conflicting_columns(documents(spark, [*rows, (None, "z")]), "row cut")
    expected = [(-1, "a b"), (2, "c"), (4, None), (5, "")]
    assert_same_rows(
        drop_similar_lines(docs), [(*row, "row", "cut") for row in expected]
    )


def test_empty_corpus_returns_no_rows(spark):
    assert collect_rows(strip_similar_lines(corpus(spark, []))) == []


def test_query_matches_brute_force(spark, data_root):
    sf_dir = f"{data_root}/sf0.001"
    docs = collect_rows(
        queries.read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    actual = queries.deduplicated_lines(spark, sf_dir).selectExpr(
        "doc_id", "inline(matches)"
    )
    assert_exact_matches(collect_rows(actual), docs)
