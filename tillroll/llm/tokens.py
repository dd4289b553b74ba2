"""Tokenization from a ``tokenizers`` file, with a word cache to avoid encoding texts in full."""

import functools
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import Tokenizer

from tillroll.llm.arrays import lengths_to_offsets, concat_ranges
from tillroll.llm.texts import Spans, find_word_spans

_PROBE = " One  word,\tit's 42\nÉté .\r\n\x0b\x0cend "
_SLOTS = 2**22
_MOST_IDS = 2**23
_WORDS_PER_CALL = 500
_ENTRY = np.dtype([("word", np.uint64), ("start", np.int32), ("length", np.int32)])


class TextEncoder:
    """Encodes texts to the same token ids as the tokenizer, without adding special tokens.

    A tokenizer that discards whitespace encodes each word independently, so its token ids are
    cached per word in a fixed-size hash table. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._tokenize = None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count per text (zero for null texts)."""
        if self._tokenize is None:
            self._start()
        if not self._is_word_by_word:
            ids_per_text = [
                np.uint32(self._tokenize(text or "").ids) for text in texts.to_pylist()
            ]
            return np.concatenate(ids_per_text), np.array(
                [len(ids) for ids in ids_per_text]
            )
        words = find_word_spans(texts)
        entries = self._look_up(words)
        counts = np.diff(
            lengths_to_offsets(entries["length"])[lengths_to_offsets(words.counts)]
        )
        return self._pool[concat_ranges(entries["start"], entries["length"])], counts

    def _start(self) -> None:
        """Lazily build the tokenizer and cache on each worker; they are too large to serialize."""
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenize = functools.partial(tokenizer.encode, add_special_tokens=False)
        pretokenized = self._tokenize(_PROBE.split(), is_pretokenized=True)
        self._is_word_by_word = pretokenized.ids == self._tokenize(_PROBE).ids
        self._forget()

    def _forget(self) -> None:
        self._table = np.zeros(_SLOTS, _ENTRY)
        self._pool, self._used = np.empty(_MOST_IDS, np.uint32), 0

    def _look_up(self, words: Spans) -> np.ndarray:
        """Return the location of each word's token ids in the pool, encoding any cache misses."""
        if self._used >= _MOST_IDS:
            self._forget()
        hashes = words.hashes()
        slots = hashes.view(np.int64) & (_SLOTS - 1)
        entries = self._table.take(slots)
        misses = np.flatnonzero(entries["word"] != hashes)
        codes, unique_hashes = pd.factorize(hashes[misses])
        unique_misses = np.empty(len(unique_hashes), np.int64)
        unique_misses[codes] = misses

        data = words.data.tobytes()
        spans = zip(
            words.starts[unique_misses].tolist(), words.lengths[unique_misses].tolist()
        )
        new_entries = self._add(
            [data[start : start + length].decode() for start, length in spans]
        )
        new_entries["word"] = unique_hashes
        self._table[slots[unique_misses]] = new_entries
        entries[misses] = new_entries.take(codes)
        return entries

    def _add(self, words: list[str]) -> np.ndarray:
        entries = np.empty(len(words), _ENTRY)
        for batch_start in range(0, len(words), _WORDS_PER_CALL):
            batch = slice(batch_start, batch_start + _WORDS_PER_CALL)
            encoding = self._tokenize(words[batch], is_pretokenized=True)
            offsets = np.searchsorted(
                encoding.word_ids, np.arange(len(entries[batch]) + 1)
            )
            entries["start"][batch] = self._used + offsets[:-1]
            entries["length"][batch] = np.diff(offsets)
            start, self._used = self._used, self._used + len(encoding)
            if self._used > len(self._pool):
                self._pool = np.resize(self._pool, self._used + self._used // 8)
            self._pool[start : self._used] = encoding.ids
        return entries
