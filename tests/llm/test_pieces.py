"""Tests for subword sampling: distribution, seeding and encode/decode round trips."""

import math
import struct
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import apply_column_function, assert_same_rows, collect_rows
from tillroll.llm import pieces, queries
from tillroll.llm.pieces import PieceModel, decode_pieces, sample_pieces


@pytest.fixture(scope="module")
def model():
    return PieceModel(queries.resolve_tokenizer_path(queries.PIECE_MODEL_FILE))


def draw(model, texts, alpha=0.5):
    seeds = pa.array([n * 1_000_003 for n in range(len(texts))], pa.int64())
    return model.sample(pa.array(texts, pa.string()), seeds, alpha)


def enumerate_segmentations(model, text):
    if not text:
        yield ()
    for length in range(1, len(text) + 1):
        if text[:length] in model.pieces:
            for suffix_ids in enumerate_segmentations(model, text[length:]):
                yield (model.pieces[text[:length]], *suffix_ids)


@pytest.mark.parametrize("alpha", [0.0, 0.2, 1.0])
def test_segmentation_frequencies_match_weights(model, alpha):
    weights = {
        ids: math.exp(alpha * model.log_probabilities[list(ids)].sum())
        for ids in enumerate_segmentations(model, " tones in")
    }
    counts = Counter(map(tuple, draw(model, ["tones in"] * 40_000, alpha).to_pylist()))
    assert counts.keys() <= weights.keys()
    for ids, weight in weights.items():
        expected = 40_000 * weight / sum(weights.values())
        assert abs(counts[ids] - expected) < 5 * math.sqrt(expected) + 2


def build_unigram_model_proto(probabilities):
    """Build a serialized protobuf for a SentencePiece unigram model with byte fallback."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text, piece_type, score=0.0):
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )

    normal_type, unknown_type, byte_type = 1, 2, 6
    unigram_with_byte_fallback = encode_field(2, b"\x18\x01\x98\x02\x01")
    byte_pieces = (encode_piece(f"<0x{value:02X}>", byte_type) for value in range(256))
    normal_pieces = (
        encode_piece(text, normal_type, math.log(prob))
        for text, prob in probabilities.items()
    )
    return b"".join(
        [
            encode_piece("<unk>", unknown_type),
            *byte_pieces,
            *normal_pieces,
            unigram_with_byte_fallback,
        ]
    )


def test_unigram_sampling_follows_model_probabilities(tmp_path):
    # These pieces and probabilities are synthetic test data.
    path = tmp_path / "unigram.model"
    path.write_bytes(
        build_unigram_model_proto(
            {"▁": 0.3, "a": 0.2, "b": 0.1, "▁a": 0.15, "ab": 0.25}
        )
    )
    model = PieceModel(str(path))
    processor = SentencePieceProcessor(model_file=str(path))

    samples = draw(model, ["ab"] * 20_000, alpha=1).to_pylist()
    counts = Counter(" ".join(processor.id_to_piece(ids)) for ids in samples)
    weights = {"▁ a b": 0.3 * 0.2 * 0.1, "▁a b": 0.15 * 0.1, "▁ ab": 0.3 * 0.25}
    expected = {
        segmentation: 20_000 * weight / sum(weights.values())
        for segmentation, weight in weights.items()
    }
    assert counts == pytest.approx(expected, rel=0.1)

    texts = ["ab a abba", "baa é aab"]
    assert draw(model, texts, alpha=100).to_pylist() == processor.encode(texts)


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text() | st.text(" a▁\r"), min_size=1, max_size=5))
def test_arbitrary_text_round_trips(model, texts):
    assert model.decode(draw(model, texts)).to_pylist() == texts


def test_sentencepiece_decodes_sampled_ids_to_original_text(model):
    processor = SentencePieceProcessor(
        model_file=queries.resolve_tokenizer_path(queries.PIECE_MODEL_FILE)
    )
    texts = [*EDGE_CASE_TEXTS[1:], generate_text(100, 1)]
    assert [processor.decode(ids) for ids in draw(model, texts).to_pylist()] == texts


def test_long_text_sampling_is_independent_of_chunk_size(model, monkeypatch):
    texts = [generate_text(3000, 1), "a" * 3000 + " " * 500 + "漢字" * 500]
    baseline = draw(model, texts)
    monkeypatch.setattr(pieces, "_STRETCH", 100)
    assert draw(model, texts) == baseline
    assert model.decode(baseline).to_pylist() == texts


def test_sampling_is_determined_by_key_and_seed(spark, model):
    docs = documents(
        spark, [(key, generate_text(200, 1)) for key in (1, 1, 2, None, None)]
    )

    def sample_ids(df, seed):
        return df.select(
            "doc_id", sample_pieces("text", "doc_id", model, seed=seed).alias("ids")
        )

    assert_same_rows(
        sample_ids(docs.repartition(5), 0), sample_ids(docs.coalesce(1), 0)
    )
    assert sample_ids(docs, 0).distinct().count() == 3
    assert sample_ids(docs, 0).intersect(sample_ids(docs, 1)).isEmpty()


def test_edge_case_and_long_texts_round_trip_on_spark(spark, model):
    docs = with_conflicting_columns(
        corpus(spark, [*EDGE_CASE_TEXTS, generate_text(150_000, 1)]), "ids"
    )
    round_trip = decode_pieces(sample_pieces("text", "doc_id", model), model)
    assert_same_rows(docs.withColumn("text", round_trip), docs)
    assert corpus(spark, []).select(round_trip).collect() == []


def test_decode_skips_control_and_invalid_ids(spark, model):
    id_lists = [
        None,
        [],
        [1, model.pieces[" the"], None, -5, 10**6, 2],
        [int(model.byte_ids[0xFF])],
    ]
    decoded = apply_column_function(
        spark, lambda ids: decode_pieces(ids, model), id_lists, "array<int>"
    )
    assert decoded == [None, "", "the", "�"]


def test_query_is_lossless(spark, data_root):
    rows = collect_rows(queries.sampled_pieces(spark, f"{data_root}/sf0.001"))
    assert rows and all(
        lossless and len(ids) == count for _, ids, count, lossless in rows
    )
