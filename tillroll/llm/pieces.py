"""SentencePiece subword sampling and lossless decoding.

The possible segmentations of a text form a lattice. A forward pass sums the path weights up to
each character, and a backward pass samples one path in proportion to its weight (Kudo, "Subword
Regularization", 2018). The lattice splits into independent segments at every character boundary
that no piece crosses, so both passes are vectorised across all segments of a block.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tillroll.llm.arrays import (
    GOLDEN_RATIO_64,
    bytes_of,
    list_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    hash_to_uniform,
)
from tillroll.llm.tasks import block_udf
from tillroll.llm.texts import code_points

# Sentinel lattice edges: a missing edge, and byte fallback for a single character.
_NO_EDGE, _BYTES = -1, -2
# Outside the Unicode range, so no piece can cross a text boundary.
_SEPARATOR = 0x110000
_STRETCH = 2**17


class PieceModel:
    """The vocabulary of a SentencePiece model with byte fallback, stored as a trie.

    Unigram models provide their own log probabilities. BPE models only rank their pieces, so
    probabilities are derived from those ranks using Zipf's law. Text is never normalised.
    """

    def __init__(self, path: str):
        model = SentencePieceProcessor(model_file=path)
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32
        )
        if not all(model.is_byte(self.byte_ids.tolist())):
            raise ValueError(
                f"{path} has no byte fallback, so it cannot spell every text"
            )
        self.prefix = " " if model.encode("a", out_type=str)[0].startswith("▁") else ""

        ids = list(range(len(model)))
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        self.pieces = {
            model.id_to_piece(piece_id).replace("▁", " "): piece_id
            for piece_id in ids
            if not any(is_special(piece_id) for is_special in special_checks)
        }
        id_to_bytes = {
            piece_id: piece.encode() for piece, piece_id in self.pieces.items()
        }
        id_to_bytes.update(
            {piece_id: bytes([b]) for b, piece_id in enumerate(self.byte_ids)}
        )
        self.spellings = pa.array(
            [id_to_bytes.get(piece_id, b"") for piece_id in [*ids, None]]
        )

        self.log_probabilities = np.array(model.get_score(ids))
        if (self.log_probabilities % 1 == 0).all():
            zipf = 1 / (1 + np.arange(len(ids)))
            self.log_probabilities = np.log(
                zipf / zipf[list(self.pieces.values())].sum()
            )

        prefixes = sorted(
            {piece[:n] for piece in self.pieces for n in range(len(piece) + 1)}
        )
        prefix_to_node = {prefix: node for node, prefix in enumerate(prefixes)}
        self._steps = pd.Index(
            [prefix_to_node[p[:-1]] << 21 | ord(p[-1]) for p in prefixes[1:]]
        )
        self._piece_at = np.array(
            [self.pieces.get(p, _NO_EDGE) for p in prefixes], np.int32
        )
        self._longest = max(map(len, prefixes))

    def sample(self, texts: pa.Array, seeds: pa.Array, alpha: float) -> pa.Array:
        """Sample one segmentation per text. Each random draw depends only on seed and position."""
        padded_texts = [
            (self.prefix + text if text else "") + "\0" for text in texts.to_pylist()
        ]
        lengths = np.array([len(text) for text in padded_texts])
        offsets = lengths_to_offsets(lengths)
        codes = code_points("".join(padded_texts)).copy()
        codes[offsets[1:] - 1] = _SEPARATOR
        rng_states = np.repeat(seeds.to_numpy(), lengths).view(np.uint64)
        rng_states += concat_ranges(0, lengths).view(np.uint64) * GOLDEN_RATIO_64
        scores = (
            alpha * np.r_[self.log_probabilities, self.log_probabilities.min() - 10]
        )
        path = self._sample_path(codes, rng_states, np.r_[scores, -np.inf])

        path[offsets[1:] - 1] = _NO_EDGE
        token_counts = (path >= 0).astype(np.int64)
        fallback_codes = codes[path == _BYTES]
        token_counts[path == _BYTES] = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], fallback_codes, "right"
        )
        ids = np.repeat(path, token_counts)
        utf8 = fallback_codes.tobytes().decode("utf-32-le").encode()
        ids[ids == _BYTES] = self.byte_ids[np.frombuffer(utf8, np.uint8)]
        id_lists = list_array(ids, np.add.reduceat(token_counts, offsets[:-1]))
        return (
            pc.if_else(texts.is_valid(), id_lists, None)
            if texts.null_count
            else id_lists
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of piece ids to text."""
        ids = pc.list_flatten(id_lists).fill_null(-1).to_numpy()
        empty_id = len(self.spellings) - 1
        piece_bytes = self.spellings.take(
            np.where((ids < 0) | (ids > empty_id), empty_id, ids)
        )
        data, offsets = bytes_of(piece_bytes)
        boundaries = offsets[
            lengths_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        ]
        texts = [
            data[start:end].tobytes().decode(errors="replace").removeprefix(self.prefix)
            for start, end in zip(boundaries, boundaries[1:])
        ]
        return pa.array(texts, pa.string(), mask=np.asarray(id_lists.is_null()))

    def _sample_path(
        self, codes: np.ndarray, rng_states: np.ndarray, scores: np.ndarray
    ) -> np.ndarray:
        """Return the sampled edge ending at each character, working in chunks of whole segments."""
        path_chunks, offset, chunk_size = [], 0, _STRETCH
        while offset < len(codes):
            edges, is_segment_end = self._lattice(codes[offset : offset + chunk_size])
            if offset + chunk_size < len(codes):
                is_segment_end[-self._longest :] = False
            if not is_segment_end.any():
                chunk_size *= 2
                continue
            is_segment_end = is_segment_end[: np.flatnonzero(is_segment_end)[-1] + 1]
            log_exclusive, log_inclusive = _filter_forward(
                edges, is_segment_end, scores
            )
            path_chunks.append(
                _sample_backward(
                    edges,
                    is_segment_end,
                    scores,
                    log_exclusive,
                    log_inclusive,
                    rng_states[offset:],
                )
            )
            offset = offset + len(is_segment_end)
            chunk_size = _STRETCH
        return np.concatenate(path_chunks)

    def _lattice(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the lattice edges, indexed by length and end position, and a segment-end mask."""
        edges = np.full((self._longest, len(codes)), _NO_EDGE, np.int32)
        positions = np.arange(len(codes))
        max_ends = np.arange(len(codes))
        nodes = np.zeros(len(codes), np.int64)
        codes = np.append(codes, _SEPARATOR)
        for lookback, row in enumerate(edges):
            transitions = self._steps.get_indexer(nodes << 21 | codes[positions])
            active = np.flatnonzero(transitions >= 0)
            nodes = transitions[active] + 1
            positions = positions[active]
            row[positions] = piece_ids = self._piece_at[nodes]
            piece_ends = positions[piece_ids >= 0]
            max_ends[piece_ends - lookback] = piece_ends
            positions += 1
        edges[0, edges[0] == _NO_EDGE] = _BYTES
        return edges, np.maximum.accumulate(max_ends) == np.arange(len(max_ends))


def sample_pieces(
    text: Column | str,
    key: Column | str,
    model: PieceModel,
    alpha: float = 0.5,
    seed: int = 0,
) -> Column:
    """Return the piece ids of a segmentation sampled in proportion to ``probability ** alpha``.

    The result is deterministic for a given text, key and seed, regardless of partitioning or task
    retries; change the seed for each epoch. Null is a valid key. A null text returns null and an
    empty text returns an empty array. Out-of-vocabulary characters use byte fallback.
    """
    sample_udf = block_udf(
        lambda texts, seeds: model.sample(texts, seeds, alpha), "array<int>"
    )
    return sample_udf(text, F.xxhash64(F.lit(seed), key))


def decode_pieces(ids: Column | str, model: PieceModel) -> Column:
    """Decode piece ids to text. Sampled ids round-trip exactly to the original text.

    A null array returns null. Null, unknown and control ids are skipped, and invalid UTF-8 is
    replaced with U+FFFD.
    """
    return block_udf(model.decode, "string")(ids)


def _filter_forward(
    edges: np.ndarray, is_segment_end: np.ndarray, scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return log total path weights from segment start to each character (exclusive, inclusive)."""
    log_exclusive = np.zeros(len(is_segment_end))
    log_inclusive = np.empty(len(is_segment_end))
    positions = np.flatnonzero(np.roll(is_segment_end, 1))
    depth = 1
    while len(positions):
        path_scores = scores.take(edges[:depth].take(positions, axis=1))
        path_scores += log_exclusive.take(positions - np.arange(depth)[:, None])
        max_scores = path_scores.max(axis=0)
        log_inclusive[positions] = totals = max_scores + np.log(
            np.exp(path_scores - max_scores).sum(axis=0)
        )
        active = np.flatnonzero(~is_segment_end[positions])
        positions = positions[active] + 1
        depth = min(depth + 1, len(edges))
        log_exclusive[positions] = totals[active]
    return log_exclusive, log_inclusive


def _sample_backward(
    edges: np.ndarray,
    is_segment_end: np.ndarray,
    scores: np.ndarray,
    log_exclusive: np.ndarray,
    log_inclusive: np.ndarray,
    rng_states: np.ndarray,
) -> np.ndarray:
    """Backtrack from the end of each segment, sampling edges in proportion to their path weight."""
    path = np.full(len(is_segment_end), _NO_EDGE, np.int32)
    positions = np.flatnonzero(is_segment_end)
    while len(positions):
        sampled_rows = np.zeros(len(positions), np.int64)
        pending = np.arange(len(positions))
        residuals = hash_to_uniform(mix64(rng_states[positions]))
        for lookback, row in enumerate(edges[: len(is_segment_end)]):
            edge_ends = positions[pending]
            residuals -= np.exp(
                scores[row[edge_ends]]
                + log_exclusive[edge_ends - lookback]
                - log_inclusive[edge_ends]
            )
            # If rounding leaves a positive residual, use the one-character edge, which always exists.
            sampled_rows[pending[residuals < 0]] = lookback
            remaining = np.flatnonzero(residuals >= 0)
            if not len(remaining):
                break
            pending = pending[remaining]
            residuals = residuals[remaining]
        path[positions] = edges[sampled_rows, positions]
        positions = positions - sampled_rows - 1
        positions = positions[~is_segment_end[positions]]
    return path
