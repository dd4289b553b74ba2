"""Tests for tokenization and packing into sequences with power-of-two lengths."""

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows
from tillroll.llm import queries, tokens
from tillroll.llm.packing import pack_sequences, write_buckets
from tillroll.llm.tokens import TextEncoder


@pytest.fixture(scope="module")
def path():
    return queries.resolve_tokenizer_path(queries.PACKING_TOKENIZER_FILE)


@pytest.fixture(
    scope="module", params=[queries.PACKING_TOKENIZER_FILE, "byte_bpe_50k.json"]
)
def encoders(request):
    path = queries.resolve_tokenizer_path(request.param)
    return TextEncoder(path), Tokenizer.from_file(path)


def reference_token_ids(tokenizer, texts):
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def assert_matches_tokenizer(encoder, tokenizer, texts):
    ids, counts = encoder.encode(pa.array(texts, pa.string()))
    ids_per_text = [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])]
    assert ids_per_text == reference_token_ids(tokenizer, texts)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text() | st.text(" 'sΣa1.́ \x85") | st.sampled_from(EDGE_CASE_TEXTS),
        min_size=1,
    )
)
def test_token_ids_match_reference_tokenizer(encoders, texts):
    assert_matches_tokenizer(*encoders, texts)


def test_token_ids_are_correct_after_word_cache_overflow(path, monkeypatch):
    monkeypatch.setattr(tokens, "_SLOTS", 16)
    monkeypatch.setattr(tokens, "_MOST_IDS", 300)
    encoder = TextEncoder(path)
    tokenizer = Tokenizer.from_file(path)
    for size in (20, 20, 2000, 20, 20):
        assert_matches_tokenizer(
            encoder, tokenizer, [generate_text(size, 1), generate_text(size, size)]
        )


def test_sequence_lengths_are_binary_decomposition_of_token_count(spark, path):
    texts = [
        *EDGE_CASE_TEXTS,
        *("a " * n for n in (62, 63, 64, 127, 200)),
        generate_text(120_000, 1),
    ]
    docs = with_conflicting_columns(corpus(spark, texts), "number length ids start")
    sequences = pack_sequences(docs, path, end_id=2, max_length=64).toArrow()
    rows_by_doc = defaultdict(list)
    for row in sequences.sort_by("start").to_pylist():
        rows_by_doc[row["doc_id"]].append(row)
    for doc_id, ids in enumerate(reference_token_ids(Tokenizer.from_file(path), texts)):
        doc_rows, (num_full, remainder) = rows_by_doc[doc_id], divmod(len(ids) + 1, 64)
        lengths = [64] * num_full + [
            2**bit for bit in range(5, -1, -1) if remainder >> bit & 1
        ]
        assert (
            b"".join(row["ids"] for row in doc_rows)
            == np.array([*ids, 2], "<u4").tobytes()
        )
        assert [row["length"] for row in doc_rows] == lengths
        assert [row["start"] for row in doc_rows] == np.cumsum(
            [0, *lengths[:-1]]
        ).tolist()
        assert all(
            2 ** row["bucket"] == row["length"] == len(row["ids"]) // 4
            for row in doc_rows
        )
        assert {row["doc_tokens"] for row in doc_rows} == {len(ids) + 1}
    assert len(sequences["sequence_id"].unique()) == len(sequences)


@pytest.mark.parametrize("ids", [(0, 1, 2**42), (-(2**63), 7, 2**63 - 1)])
def test_sequence_ids_are_unique_and_deterministic(spark, path, ids):
    docs = documents(spark, [(doc_id, "a b c d e f") for doc_id in (*ids, *ids, None)])
    first_run, second_run = (
        pack_sequences(docs.repartition(n), path, 2).toArrow() for n in (1, 4)
    )
    assert_same_rows(first_run, second_run)
    assert len(first_run["sequence_id"].unique()) == len(first_run) == 9


def test_output_is_partitioned_by_length_bucket(spark, path, tmp_path):
    sequences = pack_sequences(corpus(spark, ["a b c d", "a b c"]), path, 2)
    write_buckets(sequences, str(tmp_path / "packed"))
    assert {partition.name for partition in tmp_path.glob("packed/bucket=*")} == {
        "bucket=0",
        "bucket=2",
    }
    written_df = spark.read.parquet(str(tmp_path / "packed"))
    assert_same_rows(written_df.select(sequences.columns), sequences)


def test_accepts_empty_input_and_rejects_invalid_max_length(spark, path):
    assert collect_rows(pack_sequences(corpus(spark, []), path, 2)) == []
    with pytest.raises(ValueError, match="power of two"):
        pack_sequences(corpus(spark, []), path, 2, max_length=100)


def test_query_covers_every_token_exactly_once(spark, path, data_root):
    sf_dir = f"{data_root}/sf0.001"
    texts = dict(
        collect_rows(
            queries.read_table(spark, sf_dir, "documents").select("doc_id", "text")
        )
    )
    ids_per_text = reference_token_ids(Tokenizer.from_file(path), texts.values())
    remaining_ids = {
        doc_id: np.array([*ids, 2], "<u4") for doc_id, ids in zip(texts, ids_per_text)
    }
    for row in sorted(queries.packed_sequences(spark, sf_dir).collect()):
        assert (
            row.doc_tokens - row.start == len(remaining_ids[row.doc_id])
            and row.offset == 0
        )
        chunk, remaining_ids[row.doc_id] = np.split(
            remaining_ids[row.doc_id], [row.length]
        )
        assert row.ids_crc32 == zlib.crc32(chunk.tobytes()) and row.length <= 4096
    assert not any(map(len, remaining_ids.values()))
