"""Near-duplicate line removal using an exact set similarity join.

Lines with identical word sets are deduplicated first. The distinct sets are joined on the rare
words in their prefixes, and the filters in :mod:`tillroll.llm.set_join` prune most candidates. One
match is enough to remove a line, so the first pass verifies only its closest candidates. This
resolves even a very large cluster of similar lines without enumerating its pairs. A second pass
joins the unresolved lines with all of their candidates.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import (
    find_sorted,
    mix64,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
)
from tillroll.llm.corpus import (
    MAX_BROADCAST_IDS,
    select_id_and_text,
    deduplicate_by_doc_id,
    let,
    apply_text_removals,
    words,
)
from tillroll.llm.set_join import (
    POSTING_DTYPE,
    Threshold,
    compute_line_signatures,
    postings_of,
    prefix_words,
    find_candidate_matches,
)
from tillroll.llm.tasks import (
    PACKED_RECORDS_SCHEMA,
    iter_blocks,
    tile_ids_in_column,
    group_round_robin,
    pack_records,
    tile_ids_in_row,
    share,
    unpack_records,
)
from tillroll.llm.texts import find_word_spans
from tillroll.llm.vocabulary import count_words, get_top_word_counts
from tillroll.operators.relational import join_skewed_aggregate, union_by_name
from tillroll.scratch import materialize, release

_LINE_KEY = ["doc_id", "line_no"]
_MATCH_KEY = ["match_doc_id", "match_line_no"]
_WORD_SET_COLUMNS = ["digest", "size", "low_bits", "high_bits"]
_WORD_SETS_SCHEMA = "doc_id long, line_no int, size int, digest long, low_bits long, high_bits long, prefix binary"
_CANDIDATES_SCHEMA = (
    "doc_id long, line_no int, word int, size int, rest int, low_bits long, high_bits long, "
    "match_doc_id long, match_line_no int, has_more boolean"
)
# Caps the broadcast list of skewed buckets at 16 MB. If there are more, only the largest are split.
_MOST_SPLIT_BUCKETS = 2**20


def find_similar_lines(
    docs: DataFrame,
    threshold: float = 0.8,
    ranked_words: int = 2**19,
    bucket_postings: int = 2**17,
    max_partners: int = 256,
) -> DataFrame:
    """Return ``(doc_id, line_no, match_doc_id, match_line_no)`` for each near-duplicate line.

    Lines are split on line feeds, numbered from 0, and ordered by document id, then line number. A
    line matches an earlier one, even one that is itself removed, if the Jaccard similarity of their
    word sets is at least ``threshold``. One match is reported per line. Blank lines and null texts
    never match. The input is deduplicated with :func:`deduplicate_by_doc_id`. The other parameters
    limit the memory and work per task and do not affect which lines are found.
    """
    docs = deduplicate_by_doc_id(select_id_and_text(docs))
    min_similarity = Threshold.of(threshold)
    word_sets = materialize(
        _build_word_sets(docs, min_similarity, ranked_words), "line-sets"
    )
    distinct_sets = word_sets.groupBy(*_WORD_SET_COLUMNS).agg(
        F.min(F.struct(*_LINE_KEY)).alias("first"),
        F.count("*").alias("copies"),
        F.first("prefix").alias("prefix"),
    )
    distinct_sets = materialize(
        distinct_sets.select(*_WORD_SET_COLUMNS, "first.*", "copies", "prefix"),
        "distinct-sets",
    )
    first_occurrences = _add_match_prefix(
        distinct_sets.filter(F.col("copies") > 1).select(
            *_WORD_SET_COLUMNS, *_LINE_KEY
        ),
        _LINE_KEY,
    )
    exact_matches = (
        word_sets.join(first_occurrences, _WORD_SET_COLUMNS)
        .filter(_is_after_match())
        .select(*_LINE_KEY, *_MATCH_KEY)
    )

    postings = materialize(
        _generate_candidates(
            distinct_sets, min_similarity, bucket_postings, max_partners
        ),
        "postings",
    )
    line_texts = materialize(_lookup_line_texts(postings, docs), "candidate-lines")
    closest_matches = materialize(
        _verify_candidates(
            postings.filter(_is_after_match()), line_texts, min_similarity
        ),
        "closest-matches",
    )
    unresolved = postings.filter("has_more").join(
        closest_matches, _LINE_KEY, "left_anti"
    )
    unresolved = materialize(unresolved, "doubtful-postings")
    remaining_matches = _verify_candidates(
        _find_all_candidates(unresolved, postings, min_similarity, max_partners),
        line_texts,
        min_similarity,
    )

    matches = materialize(
        union_by_name([exact_matches, closest_matches, remaining_matches]),
        "line-matches",
    )
    release(word_sets, distinct_sets, postings, line_texts, closest_matches, unresolved)
    return matches


def strip_similar_lines(docs: DataFrame, **options: float) -> DataFrame:
    """Return ``(doc_id, n_removed, text, matches)`` for every document.

    Lines found by :func:`find_similar_lines` are removed from ``text``, and ``matches`` pairs each
    removed line with the earlier line it matches. A null text stays null.
    """
    docs = deduplicate_by_doc_id(select_id_and_text(docs))
    sorted_matches = F.sort_array(
        F.collect_list(F.struct("line_no", *_MATCH_KEY))
    ).alias("matches")
    matches = find_similar_lines(docs, **options).groupBy("doc_id").agg(sorted_matches)
    return docs.join(matches, "doc_id", "left").select(
        "doc_id",
        F.zeroifnull(F.array_size("matches")).cast("long").alias("n_removed"),
        _remove_lines(F.col("text"), F.col("matches.line_no")).alias("text"),
        F.coalesce("matches", F.array()).alias("matches"),
    )


def drop_similar_lines(docs: DataFrame, **options: float) -> DataFrame:
    """Remove the lines found by :func:`find_similar_lines`, preserving all document columns.

    A document is dropped if the removal leaves no words. Texts with no lines to remove are
    unchanged, including null and empty ones.
    """
    docs = deduplicate_by_doc_id(docs)
    removals = (
        find_similar_lines(docs, **options)
        .groupBy("doc_id")
        .agg(F.collect_list("line_no"))
    )
    return apply_text_removals(docs, removals, _remove_lines)


def _remove_lines(text: Column, numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_line_nos = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), numbers
        )
        return F.array_join(
            F.transform(remaining_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    return F.when(numbers.isNull(), text).otherwise(
        let(F.split(text, "\n"), join_remaining_lines)
    )


def _add_match_prefix(df: DataFrame, column_names: Iterable[str]) -> DataFrame:
    return df.withColumnsRenamed({name: f"match_{name}" for name in column_names})


def _is_after_match() -> Column:
    is_later_in_same_doc = (F.col("doc_id") == F.col("match_doc_id")) & (
        F.col("line_no") > F.col("match_line_no")
    )
    return (F.col("doc_id") > F.col("match_doc_id")) | is_later_in_same_doc


def _build_word_sets(
    docs: DataFrame, min_similarity: Threshold, ranked_words: int
) -> DataFrame:
    word_counts = materialize(
        count_words(docs, lambda texts: find_word_spans(texts).hashes()), "word-counts"
    )
    frequent_words = share(
        docs.sparkSession, get_top_word_counts(word_counts, ranked_words).index
    )
    release(word_counts)

    def compute_signatures(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for lines in iter_blocks(map(_split_lines, batches)):
            yield pa.record_batch(
                compute_line_signatures(lines, frequent_words.value, min_similarity)
            )

    return docs.mapInArrow(compute_signatures, _WORD_SETS_SCHEMA)


def _split_lines(docs: pa.RecordBatch) -> pa.RecordBatch:
    lines = pc.split_pattern(docs["text"], "\n")
    counts = lines.value_lengths().fill_null(0).to_numpy()
    columns = [
        docs["doc_id"].take(lengths_to_run_ids(counts)),
        np.int32(concat_ranges(0, counts)),
        lines.flatten(),
    ]
    return pa.record_batch(columns, names=[*_LINE_KEY, "line"])


def _lookup_line_texts(line_keys: DataFrame, docs: DataFrame) -> DataFrame:
    """Look up the ``line`` for each ``(doc_id, line_no)``. Only referenced documents are split."""

    def select_lines(all_lines: Column) -> Column:
        return F.transform(
            "numbers", lambda line_no: F.struct(line_no, all_lines[line_no])
        )

    line_nos_by_doc = line_keys.groupBy("doc_id").agg(
        F.collect_set("line_no").alias("numbers")
    )
    # If the ids fit in a broadcast, semi-join first to avoid shuffling unreferenced texts.
    if line_nos_by_doc.count() <= MAX_BROADCAST_IDS:
        docs = docs.join(
            F.broadcast(line_nos_by_doc.select("doc_id")), "doc_id", "left_semi"
        )
    exploded_lines = F.inline(let(F.split("text", "\n"), select_lines)).alias(
        "line_no", "line"
    )
    return docs.join(line_nos_by_doc, "doc_id").select("doc_id", exploded_lines)


class _BucketPlan(NamedTuple):
    """Partitions postings by word into ``whole`` base buckets, splitting the skewed ones."""

    whole: int
    overfull: np.ndarray
    # Boundaries of each skewed bucket's sub-bucket id range. These ids follow the base bucket ids.
    borders: np.ndarray

    def of(self, postings: np.ndarray) -> np.ndarray:
        """Return the bucket or sub-bucket id of each posting."""
        buckets = postings["word"].astype(np.int64) % self.whole
        skew_indices = find_sorted(self.overfull, buckets)
        skewed_rows = np.flatnonzero(skew_indices >= 0)
        starts = self.borders[skew_indices[skewed_rows]]
        ends = self.borders[skew_indices[skewed_rows] + 1]
        salts = mix64(
            (postings["doc_id"][skewed_rows] ^ postings["line_no"][skewed_rows]).view(
                np.uint64
            )
        )
        buckets[skewed_rows] = starts + salts.view(np.int64) % (ends - starts)
        return buckets


def _plan_buckets(
    word_sets: DataFrame, min_similarity: Threshold, bucket_size: int
) -> _BucketPlan:
    """Choose a bucket count for the estimated postings and split heavily skewed buckets."""
    estimated_postings = F.sum(
        F.col("size") * (1 - min_similarity.shared / min_similarity.total) + 1
    )
    num_buckets = (
        1 + int(word_sets.agg(estimated_postings).first()[0] or 0) // bucket_size
    )

    def count_postings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bucket_counts = np.unique(
                prefix_words(batch)[0] % num_buckets, return_counts=True
            )
            yield pa.record_batch(list(bucket_counts), names=["bucket", "size"])

    partial_counts = word_sets.select("prefix").mapInArrow(
        count_postings, "bucket long, size long"
    )
    split_counts = partial_counts.groupBy("bucket").agg(
        F.ceil(F.sum("size") / bucket_size).alias("parts")
    )
    largest_first = split_counts.filter(F.col("parts") > 4).orderBy(
        F.desc("parts"), "bucket"
    )
    buckets_to_split = (
        largest_first.limit(_MOST_SPLIT_BUCKETS).toArrow().sort_by("bucket")
    )
    skewed_buckets, num_splits = (
        column.to_numpy() for column in buckets_to_split.columns
    )
    return _BucketPlan(
        num_buckets, skewed_buckets, num_buckets + lengths_to_offsets(num_splits)
    )


def _generate_candidates(
    word_sets: DataFrame, min_similarity: Threshold, bucket_size: int, max_partners: int
) -> DataFrame:
    """Partition the postings into buckets by word and find candidate matches in each bucket."""
    bucket_plan = share(
        word_sets.sparkSession, _plan_buckets(word_sets, min_similarity, bucket_size)
    )

    def partition_postings(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for postings in map(postings_of, batches):
            yield pack_records(postings, bucket_plan.value.of(postings))

    def find_bucket_candidates(packed_postings: pa.Table) -> pa.Table:
        is_unsplit = packed_postings["bucket"][0].as_py() < bucket_plan.value.whole
        return find_candidate_matches(
            unpack_records(packed_postings, POSTING_DTYPE),
            min_similarity,
            max_partners,
            is_unsplit,
        )

    packed_postings = word_sets.drop("digest", "copies").mapInArrow(
        partition_postings, PACKED_RECORDS_SCHEMA
    )
    return group_round_robin(packed_postings, "bucket").applyInArrow(
        find_bucket_candidates, _CANDIDATES_SCHEMA
    )


def _find_all_candidates(
    probes: DataFrame, postings: DataFrame, min_similarity: Threshold, max_partners: int
) -> DataFrame:
    """Pair each probe with all earlier lines that pass the filters. Hot keys are joined in tiles."""
    num_tiles = F.ceil(F.count("*") / (16 * max_partners))
    grid_sizes = probes.groupBy("word").agg(num_tiles.alias("rows"))
    grid_sizes = grid_sizes.join(
        postings.groupBy("word").agg(num_tiles.alias("columns")), "word"
    )
    grid_args = (F.struct(*_LINE_KEY), F.col("rows"), F.col("columns"))

    def replicate_to_tiles(df: DataFrame, numbers: Column) -> DataFrame:
        with_grid_sizes = join_skewed_aggregate(df, grid_sizes, "word")
        return with_grid_sizes.select(
            *POSTING_DTYPE.names, F.explode(numbers).alias("tile")
        )

    candidates = _add_match_prefix(
        replicate_to_tiles(postings, tile_ids_in_column(*grid_args)),
        set(POSTING_DTYPE.names) - {"word"},
    )
    total_size = F.col("size").cast("long") + F.col("match_size")
    hamming_distance = sum(
        F.bit_count(F.col(bitmap_col).bitwiseXOR(F.col(f"match_{bitmap_col}")))
        for bitmap_col in ("low_bits", "high_bits")
    )
    max_overlap = F.least(
        "rest", "match_rest", F.shiftright(total_size - hamming_distance, 1)
    )
    pairs = replicate_to_tiles(probes, tile_ids_in_row(*grid_args)).join(
        candidates, ["word", "tile"]
    )
    return pairs.filter(
        _is_after_match() & min_similarity.is_reached(max_overlap, total_size)
    )


def _verify_candidates(
    pairs: DataFrame, line_texts: DataFrame, min_similarity: Threshold
) -> DataFrame:
    """Verify candidate pairs by exact Jaccard similarity and return each line's earliest match."""
    line_words, match_words = (
        F.array_distinct(words(F.col(name))) for name in ("line", "match_line")
    )

    def is_similar(word_sets: Column) -> Column:
        overlap = F.size(F.array_intersect(word_sets[0], word_sets[1])).cast("long")
        return min_similarity.is_reached(
            overlap, F.size(word_sets[0]).cast("long") + F.size(word_sets[1])
        )

    return (
        pairs.select(*_LINE_KEY, *_MATCH_KEY)
        .distinct()
        .join(line_texts, _LINE_KEY)
        .join(_add_match_prefix(line_texts, line_texts.columns), _MATCH_KEY)
        .filter(let(F.array(line_words, match_words), is_similar))
        .groupBy(*_LINE_KEY)
        .agg(F.min(F.struct(*_MATCH_KEY)).alias("match"))
        .select(*_LINE_KEY, "match.*")
    )
