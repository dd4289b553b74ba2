"""Exact substring deduplication: remove every repeated passage from a corpus using suffix arrays.

A *window* is a substring of the minimum repeat length. Identical windows are adjacent in a suffix
array, but a single task cannot sort all suffixes of a corpus, so the work is partitioned:

1. The *anchor* (minimizer) of a window is its half-length substring with the smallest hash.
   Identical windows have identical anchors. Consecutive windows sharing an anchor form a *snippet*.
2. An anchor that occurs once has no repeated window. Snippets are deduplicated into counted
   *variants*, so a passage with a million copies is sorted at most once. For nearby duplicates,
   such as in a long run of dashes, only two copies are shuffled.
3. If an anchor has too many variants for one small suffix array, they are split into shorter
   snippets. These have fewer windows and so more bytes in common, which serve as a longer anchor.
4. A suffix array is built over the variants of each anchor to find the windows they share.
"""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import (
    binary_array,
    bytes_of,
    list_array,
    mix64,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    find_runs,
    slice_by_weight,
)
from tillroll.llm.corpus import (
    select_id_and_text,
    deduplicate_by_doc_id,
    apply_text_removals,
)
from tillroll.llm.suffix_array import suffix_arrays
from tillroll.llm.tasks import block_udf, iter_blocks, map_blocks
from tillroll.llm.texts import Spans, sliding_uint64_view, mask_to_spans
from tillroll.operators.relational import join_skewed_aggregate, union_by_name
from tillroll.scratch import materialize, release

# A run of consecutive windows in a document: the first window's offset and the window count.
_LOCATION_COLUMNS = ["doc_id", "start", "windows"]
_LOCATIONS_SCHEMA = "doc_id long, start int, windows int"
_STRIPPED_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, length: long>>, kept binary"
_STRETCH = 2**17
_POSITION_BITS = 24
_SORT_BATCH_SIZE = 2**19
_PARTS_PER_SPLIT = 5


def strip_repeats(
    docs: DataFrame, length: int = 200, max_variants: int = 64
) -> DataFrame:
    """Remove repeated bytes from each text and return ``(doc_id, n_bytes, spans, kept)``.

    Texts are processed as UTF-8. A byte is removed if it lies in a substring of ``length`` bytes
    that also occurs elsewhere in the input, in the same document or another. All occurrences are
    removed, including the first, and they may overlap. ``spans`` lists the ``start`` and ``length``
    of each maximal removed span, and ``kept`` holds the remaining bytes. A null text is treated as
    empty. Input rows go through :func:`deduplicate_by_doc_id`, and other columns are ignored.
    ``max_variants`` limits the snippets per suffix array and does not affect the result.
    """
    docs = deduplicate_by_doc_id(select_id_and_text(docs))

    def strip_block(block: pa.RecordBatch) -> dict:
        removed, offsets, kept_bytes = _remove_spans(block["text"], block["repeats"])
        starts = removed.starts - np.repeat(offsets[:-1], removed.counts)
        spans = pa.StructArray.from_arrays(
            [starts, removed.lengths], ["start", "length"]
        )
        return {
            "doc_id": block["doc_id"],
            "n_bytes": np.diff(offsets),
            "spans": list_array(spans, removed.counts),
            "kept": kept_bytes,
        }

    docs_with_repeats = docs.join(
        _find_repeated_spans(docs, length, max_variants), "doc_id", "left"
    )
    return map_blocks(docs_with_repeats, strip_block, _STRIPPED_SCHEMA)


def drop_repeated_passages(
    docs: DataFrame, length: int = 200, max_variants: int = 64
) -> DataFrame:
    """Remove repeated passages from ``text`` as in :func:`strip_repeats`, preserving all columns.

    Partially removed multi-byte characters are dropped entirely. A document is dropped if only
    whitespace remains after removal. Texts without repeats are unchanged, even if null or empty.
    """
    docs = deduplicate_by_doc_id(docs)

    def remove_repeats(texts: pa.Array, repeats: pa.Array) -> pa.Array:
        kept_bytes = _remove_spans(texts, repeats)[2].to_pylist()
        decoded = [data.decode(errors="ignore") for data in kept_bytes]
        return pa.array(decoded, pa.string(), mask=np.asarray(texts.is_null()))

    repeats = _find_repeated_spans(select_id_and_text(docs), length, max_variants)
    return apply_text_removals(docs, repeats, block_udf(remove_repeats, "string"))


def _find_repeated_spans(docs: DataFrame, length: int, max_variants: int) -> DataFrame:
    """Return materialized ``(doc_id, repeats)``, listing the ``(start, end)`` spans to remove."""
    all_snippets = materialize(_extract_snippets(docs, length), "snippets")
    repeated_anchors = (
        all_snippets.groupBy("anchor")
        .count()
        .filter(F.col("count") > 1)
        .select("anchor")
    )
    snippets = materialize(
        join_skewed_aggregate(all_snippets, repeated_anchors, "anchor", "left_semi"),
        "snippets",
    )
    local_duplicates = materialize(
        all_snippets.filter(F.isnull("anchor")).select(*_LOCATION_COLUMNS),
        "close-copies",
    )
    release(all_snippets)

    variants = _deduplicate_snippets(snippets, "digest")
    candidate_dfs = [
        materialize(
            _with_snippet_bytes(_filter_unresolved_variants(variants), docs, length),
            "snippet-bytes",
        )
    ]
    location_dfs = [
        local_duplicates,
        _find_duplicate_snippets(snippets, variants, "digest"),
    ]
    materialized_dfs = [local_duplicates, snippets, variants]
    is_skewed = F.col("variants") > max_variants
    max_windows = length // 2 + 1
    while not (skewed := candidate_dfs[-1].filter(is_skewed)).isEmpty():
        max_windows = math.ceil(max_windows / _PARTS_PER_SPLIT)
        snippets = materialize(_split_snippets(skewed, max_windows, length), "snippets")
        variants = _deduplicate_snippets(snippets, "bytes")
        candidate_dfs.append(
            materialize(_filter_unresolved_variants(variants), "snippet-bytes")
        )
        location_dfs.append(_find_duplicate_snippets(snippets, variants, "bytes"))
        materialized_dfs += [snippets, variants]
    location_dfs.append(
        _match_by_suffix_array(union_by_name(candidate_dfs).filter(~is_skewed), length)
    )

    span = F.struct(
        "start", (F.col("start") + F.col("windows") + (length - 1)).alias("end")
    )
    repeats = (
        union_by_name(location_dfs)
        .groupBy("doc_id")
        .agg(F.collect_list(span).alias("repeats"))
    )
    repeats = materialize(repeats, "repeats")
    release(*materialized_dfs, *candidate_dfs)
    return repeats


def _deduplicate_snippets(snippets: DataFrame, content_col: str) -> DataFrame:
    """Materialize distinct snippets, each with a ``copies`` count and one arbitrary location."""
    location_aggs = (
        F.first(name).alias(name) for name in (*_LOCATION_COLUMNS, "phase")
    )
    variants = snippets.groupBy("anchor", content_col).agg(
        F.count("*").alias("copies"), *location_aggs
    )
    return materialize(variants, "variants")


def _find_duplicate_snippets(
    snippets: DataFrame, variants: DataFrame, content_col: str
) -> DataFrame:
    """Return the locations of snippets that have an exact duplicate and so repeat in full."""
    duplicates = variants.filter(F.col("copies") > 1)
    return snippets.join(duplicates, ["anchor", content_col], "left_semi").select(
        *_LOCATION_COLUMNS
    )


def _filter_unresolved_variants(variants: DataFrame) -> DataFrame:
    """Return the variants that still need matching, with their anchor's ``variants`` count.

    Anchors are skipped if they have a single variant (nothing to compare against) or if every
    variant is already a known duplicate.
    """
    anchors = variants.groupBy("anchor").agg(
        F.count("*").alias("variants"), F.min("copies").alias("fewest")
    )
    is_unresolved = (F.col("variants") > 1) & (F.col("fewest") == 1)
    return join_skewed_aggregate(
        variants, anchors.filter(is_unresolved).drop("fewest"), "anchor"
    )


def _extract_snippets(docs: DataFrame, length: int) -> DataFrame:
    """Return the location, ``anchor`` hash and content ``digest`` of every snippet.

    ``phase`` is the index of the snippet's first window among all windows containing the anchor,
    from left to right. Identical windows have the same anchor and the same index.
    """

    def extract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, _STRETCH):
            data, offsets = bytes_of(block["text"])
            for start in range(0, len(data) - length + 1, _STRETCH):
                chunk = data[start : start + _STRETCH + length - 1]
                snippets = _extract_chunk_snippets(
                    block["doc_id"], chunk, offsets - start, length
                )
                yield _merge_local_duplicates(snippets)

    return docs.mapInArrow(
        extract_partition, f"{_LOCATIONS_SCHEMA}, phase int, anchor long, digest long"
    )


def _extract_chunk_snippets(
    doc_ids: pa.Array, data: np.ndarray, offsets: np.ndarray, length: int
) -> pa.RecordBatch:
    anchor_length = (length + 1) // 2
    hashes = sliding_uint64_view(data)[
        : len(data) - min(anchor_length, 8) + 1
    ] << 8 * max(8 - anchor_length, 0)
    hashes = mix64(
        _reduce_sliding_windows(
            hashes, 8, anchor_length, lambda left, right: mix64(left) + right
        )
    )
    # Break hash ties by position so that every copy of a window selects the same anchor.
    tagged_hashes = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
        len(hashes), dtype=np.uint64
    )
    minimizers = _reduce_sliding_windows(
        tagged_hashes, 1, length - anchor_length + 1, np.minimum
    )
    starts, counts = find_runs(minimizers)
    anchors = minimizers[starts].view(np.int64) & (2**_POSITION_BITS - 1)

    doc_idx = np.searchsorted(offsets, anchors, "right") - 1
    ends = np.minimum(starts + counts + length - 1, offsets[doc_idx + 1])
    starts = np.maximum(starts, offsets[doc_idx])
    has_window = ends - starts >= length
    doc_idx = doc_idx[has_window]
    anchors = anchors[has_window]
    starts = starts[has_window]
    ends = ends[has_window]
    digests = (ends - starts).view(np.uint64)
    for part in range(3):
        digests = mix64(
            digests
            + hashes[np.minimum(starts + part * anchor_length, ends - anchor_length)]
        )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "start": (starts - offsets[doc_idx]).astype(np.int32),
            "windows": (ends - starts - length + 1).astype(np.int32),
            "phase": (starts - anchors + length - anchor_length).astype(np.int32),
            "anchor": hashes[anchors].view(np.int64),
            "digest": digests.view(np.int64),
        }
    )


def _merge_local_duplicates(snippets: pa.RecordBatch) -> pa.RecordBatch:
    """Merge adjacent snippets that are third or later occurrences, and null their ``anchor``.

    These are known repeats, and the first two occurrences represent them in all comparisons.
    """
    digests = snippets["digest"].to_numpy()
    order = np.argsort(digests, kind="stable")
    is_redundant = np.empty(len(order), bool)
    is_redundant[order] = concat_ranges(0, find_runs(digests[order])[1]) >= 2
    if not is_redundant.any():
        return snippets
    starts, _ = find_runs(
        snippets["doc_id"].to_numpy(), np.where(is_redundant, -1, np.arange(len(order)))
    )
    columns = dict(zip(snippets.column_names, snippets.take(starts).columns))
    columns["windows"] = np.add.reduceat(
        snippets["windows"].to_numpy(), starts, dtype=np.int32
    )
    columns["anchor"] = pa.array(
        columns["anchor"].to_numpy(), mask=is_redundant[starts]
    )
    return pa.record_batch(columns)


def _reduce_sliding_windows(
    values: np.ndarray, width: int, target_width: int, combine: Callable
) -> np.ndarray:
    """Widen sliding-window aggregates from ``width`` to ``target_width`` elements by doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _with_snippet_bytes(snippets: DataFrame, docs: DataFrame, length: int) -> DataFrame:
    """Add each snippet's ``bytes``. Each text is shuffled once, regardless of its snippet count."""
    field_names = ["start", "windows", "phase", "anchor", "variants"]

    def extract_bytes(block: pa.RecordBatch) -> dict:
        data, offsets = bytes_of(block["text"])
        doc_idx = lengths_to_run_ids(pc.list_value_length(block["wanted"]).to_numpy())
        fields = dict(zip(field_names, block["wanted"].flatten().flatten()))
        starts = offsets[doc_idx] + fields["start"].to_numpy()
        sizes = fields["windows"].to_numpy() + (length - 1)
        snippet_bytes = binary_array(data[concat_ranges(starts, sizes)], sizes)
        return {
            "doc_id": block["doc_id"].take(doc_idx),
            **fields,
            "bytes": snippet_bytes,
        }

    snippets_by_doc = snippets.groupBy("doc_id").agg(
        F.collect_list(F.struct(*field_names)).alias("wanted")
    )
    schema = f"{_LOCATIONS_SCHEMA}, phase int, anchor long, variants long, bytes binary"
    return map_blocks(docs.join(snippets_by_doc, "doc_id"), extract_bytes, schema)


def _split_snippets(snippets: DataFrame, max_windows: int, length: int) -> DataFrame:
    """Split snippets at aligned phases and re-anchor each part on the bytes its windows share."""
    phase, data = F.col("phase"), F.col("bytes")
    end_phase = phase + F.col("windows")
    split_points = F.sequence(
        phase - phase % max_windows, end_phase - 1, F.lit(max_windows)
    )
    split_start = F.col("cut")
    split_end = F.col("cut") + max_windows
    first_phase = F.greatest(phase, split_start)
    num_windows = F.least(end_phase, split_end) - first_phase
    shared_bytes = data.substr(split_end - phase, F.lit(length - max_windows + 1))
    return snippets.withColumn("cut", F.explode(split_points)).select(
        "doc_id",
        (F.col("start") + first_phase - phase).alias("start"),
        num_windows.alias("windows"),
        (first_phase - split_start).alias("phase"),
        F.xxhash64("anchor", split_start, shared_bytes).alias("anchor"),
        data.substr(first_phase - phase + 1, num_windows + (length - 1)).alias("bytes"),
    )


def _match_by_suffix_array(snippets: DataFrame, length: int) -> DataFrame:
    """Return the locations of windows that occur more than once among an anchor's snippets."""

    def match_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            variant_counts = batch["variants"].to_numpy()
            for anchor_slice in slice_by_weight(
                variant_counts * length, _SORT_BATCH_SIZE
            ):
                yield _find_shared_windows(
                    batch["snippets"][anchor_slice].flatten(),
                    variant_counts[anchor_slice],
                    length,
                )

    snippet_list = F.collect_list(F.struct("doc_id", "start", "bytes")).alias(
        "snippets"
    )
    anchors = snippets.groupBy("anchor", "variants").agg(snippet_list)
    # A batch of suffix arrays takes as many steps as its largest, so batch similar sizes together.
    return anchors.sortWithinPartitions("variants").mapInArrow(
        match_partition, _LOCATIONS_SCHEMA
    )


def _find_shared_windows(
    snippets: pa.Array, variant_counts: np.ndarray, length: int
) -> pa.RecordBatch:
    data, offsets = bytes_of(snippets.field("bytes"))
    sizes = np.diff(offsets)
    is_window_start = np.zeros(len(data), bool)
    is_window_start[concat_ranges(offsets[:-1], sizes - length + 1)] = True
    suffixes = suffix_arrays(data, sizes, variant_counts)
    suffixes = suffixes[is_window_start[suffixes]]

    windows = np.ndarray(len(data) - length + 1, f"V{length}", data, strides=(1,))[
        suffixes
    ]
    match_idx = np.flatnonzero(windows[1:] == windows[:-1])
    is_shared = np.zeros(len(data), bool)
    is_shared[suffixes[match_idx]] = is_shared[suffixes[match_idx + 1]] = True

    shared = mask_to_spans(is_shared, data, offsets)
    snippet_idx = lengths_to_run_ids(shared.counts)
    starts = (
        snippets.field("start").to_numpy()[snippet_idx]
        + shared.starts
        - offsets[snippet_idx]
    )
    columns = [
        snippets.field("doc_id").take(snippet_idx),
        np.int32(starts),
        np.int32(shared.lengths),
    ]
    return pa.record_batch(columns, names=_LOCATION_COLUMNS)


def _remove_spans(
    texts: pa.Array, repeats: pa.Array
) -> tuple[Spans, np.ndarray, pa.Array]:
    """Return the merged removed spans, the original text offsets and the remaining bytes."""
    data, offsets = bytes_of(texts)
    spans = repeats.flatten()
    base_offsets = np.repeat(
        offsets[:-1], pc.list_value_length(repeats).fill_null(0).to_numpy()
    )
    starts, ends = (
        np.sort(spans.field(name).to_numpy() + base_offsets)
        for name in ("start", "end")
    )
    # With starts and ends sorted, clipping each span at the next start covers the same bytes.
    ends[:-1] = np.minimum(ends[:-1], starts[1:])
    boundaries = np.r_[0, np.column_stack([starts, ends]).ravel(), len(data)]
    is_removed = np.repeat(np.arange(len(boundaries) - 1) % 2 == 1, np.diff(boundaries))
    removed = mask_to_spans(is_removed, data, offsets)
    removed_sizes = np.diff(
        lengths_to_offsets(removed.lengths)[lengths_to_offsets(removed.counts)]
    )
    return (
        removed,
        offsets,
        binary_array(data[~is_removed], np.diff(offsets) - removed_sizes),
    )
