"""Tests for suffix arrays and repeated passage removal, checked against a brute-force reference."""

import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    documents,
    replace_random_words,
    generate_text,
    run_corpus_sql,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows
from tillroll.llm import passages, queries
from tillroll.llm.passages import drop_repeated_passages, strip_repeats
from tillroll.llm.suffix_array import suffix_arrays

STRINGS = st.binary(max_size=20) | st.text("ab", max_size=40).map(str.encode)


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.lists(STRINGS, max_size=4), max_size=4))
def test_suffix_arrays_match_sorted_suffixes(collections):
    strings = sum(collections, [])
    suffixes = [
        (collection_id, string[start:])
        for collection_id, collection in enumerate(collections)
        for string in collection
        for start in range(len(string))
    ]
    actual = suffix_arrays(
        np.frombuffer(b"".join(strings), np.uint8),
        np.array([len(string) for string in strings], int),
        np.array([len(collection) for collection in collections], int),
    )
    assert actual.tolist() == sorted(range(len(suffixes)), key=suffixes.__getitem__)


def brute_force_strip_repeats(texts, min_length):
    texts = [(text or "").encode() for text in texts]
    windows = [
        [text[n : n + min_length] for n in range(len(text) - min_length + 1)]
        for text in texts
    ]
    counts = Counter(itertools.chain(*windows))
    for doc_id, text in enumerate(texts):
        keep_mask = bytearray(b"\1" * len(text))
        for start, window in enumerate(windows[doc_id]):
            if counts[window] > 1:
                keep_mask[start : start + min_length] = bytes(min_length)
        runs = re.finditer(b"\0+", keep_mask)
        spans = [{"start": run.start(), "length": len(run[0])} for run in runs]
        yield doc_id, len(text), spans, bytes(itertools.compress(text, keep_mask))


def assert_stripped(spark, texts, min_length, **options):
    docs = with_conflicting_columns(corpus(spark, texts), "repeats anchor start kept")
    actual = sorted(collect_rows(strip_repeats(docs, min_length, **options)))
    assert actual == list(brute_force_strip_repeats(texts, min_length))


@pytest.mark.parametrize("max_variants", [1, 64, 1000])
def test_200_byte_repeats_match_brute_force(spark, max_variants):
    passage = generate_text(70, "passage")
    article = generate_text(400, "article")
    exact, short, split = (
        generate_text(99, seed)[:200] for seed in ("exact", "short", "split")
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(30, n)} {passage} {generate_text(30, -n)}"
            for n in range(1, 100)
        ),
        *(replace_random_words(article, 3, n) for n in range(10)),
        *[generate_text(100, "copied")] * 3,
        *(exact, f"<{exact}>", f"({short[:199]})", f"[{short[:199]}]"),
        *(split[:100], split[100:], split),
        *(
            "q" * 200,
            "r" * 201,
            "é" * 101,
            "uvw" * 300,
            f"{generate_text(60, 'own')}!" * 2,
        ),
    ]
    assert_stripped(spark, texts, 200, max_variants=max_variants)


@pytest.mark.parametrize("length", [1, 2, 9, 17, 33])
def test_dense_repeats_of_any_length_match_brute_force(spark, length):
    rng = random.Random(length)
    texts = [
        "".join(rng.choices("ab", [length, 4], k=rng.randrange(90))) for _ in range(25)
    ]
    assert_stripped(spark, [*texts, "xyz"], length, max_variants=12)


def test_searches_long_text_without_truncation(spark):
    long_text = generate_text(120_000, "long")
    excerpts = [
        long_text[start : start + 260] for start in (0, 2**17 - 130, 2**18 - 1, -261)
    ]
    assert_stripped(spark, [long_text, *excerpts], 200)


def test_drop_repeated_passages_preserves_columns_and_utf8_boundaries(spark):
    passage = generate_text(60, 1)
    rows = [(1, f"a {passage}é b"), (2, f"c{passage}è d"), (3, f" {passage}\n")]
    rows += [
        (4, None),
        (5, ""),
        (6, generate_text(90, 2)),
        (6, generate_text(90, 2)),
        (None, generate_text(90, 2)),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "row cut")
    expected = [(1, "a b"), (2, "c d"), (4, None), (5, ""), (6, generate_text(90, 2))]
    assert_same_rows(
        drop_repeated_passages(docs), [(*row, "row", "cut") for row in expected]
    )


def test_empty_corpus_returns_no_rows(spark):
    assert collect_rows(strip_repeats(corpus(spark, []))) == []


def test_query_matches_reference_sql(spark, data_root):
    sf_dir = f"{data_root}/sf0.001"
    expected = run_corpus_sql(sf_dir, queries.REPEATED_PASSAGES_SQL)
    assert_same_rows(queries.repeated_passages(spark, sf_dir), expected)


def test_fully_removes_periodic_text_using_few_snippets(spark):
    texts = [
        "<" + "-" * 1_000_000 + ">",
        "[" + "to and fro " * 50_000 + "]",
        "(" + "-" * 200 + ")",
    ]
    docs = corpus(spark, texts)
    assert passages._extract_snippets(docs, 200).count() < 100
    stripped_df = passages.strip_repeats(docs).select("doc_id", "kept")
    assert sorted(collect_rows(stripped_df)) == [(0, b"<>"), (1, b"[]"), (2, b"()")]
