"""Near-duplicate clustering using ProbMinHash, LSH banding and exact verification.

Exact duplicates are collapsed first. The remaining documents share an LSH bucket for each sketch
band they have in common. Enumerating all pairs in a bucket is quadratic in its size, so the same
clusters are found in two steps instead:

1. Verify each member against its bucket's representative (the smallest id). This links most
   near duplicates.
2. In buckets that still contain multiple clusters, compare each member outside the largest cluster
   with all other members. This runs in tiles and emits only edges that merge two clusters.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import list_array, mix64
from tillroll.llm.corpus import select_id_and_text, deduplicate_by_doc_id
from tillroll.llm.probminhash import (
    probability_jaccard,
    shared_weight,
    extract_shingles,
    compute_probminhash,
)
from tillroll.llm.tasks import tile_ids_in_column, map_blocks, tile_ids_in_row
from tillroll.operators.graphs import connected_components
from tillroll.operators.relational import join_skewed_aggregate
from tillroll.scratch import materialize, release

_EDGES_SCHEMA = "one long, other long"
_SKETCHES_SCHEMA = "doc_id long, digest binary, size long, bands array<long>"
# Similarity is a floating-point sum; rounding must not reject a pair exactly at the threshold.
_TOLERANCE = 1e-9
# Per-document overhead added to the text size. This bounds the number of documents in a tile.
_ROW_BYTES = 1024


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_size: int = 5,
    bands: int = 25,
    band_size: int = 5,
    tile_bytes: int = 2**21,
) -> DataFrame:
    """Return ``(doc_id, class_id)`` per document; ``class_id`` is the smallest id in its cluster.

    Two documents share an edge if the probability Jaccard index of their count-weighted shingles
    is at least ``threshold``, and clusters are the connected components. Every edge is verified
    exactly. A pair with index J is missed with probability ``(1 - J**band_size) ** bands``, by
    default 1 in 20,000 at 0.8 and 1 in 5 billion at 0.9. A text with fewer than ``shingle_size``
    words matches only the same word sequence. A null or blank text forms a singleton cluster.
    Input rows go through :func:`deduplicate_by_doc_id`, and other columns are ignored.
    ``tile_bytes`` does not affect the result.
    """
    docs = deduplicate_by_doc_id(select_id_and_text(docs))
    min_similarity = threshold - _TOLERANCE
    sketches = materialize(
        _compute_sketches(docs, shingle_size, bands, band_size), "sketches"
    )
    unique_sketches = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"),
        *(F.first(name).alias(name) for name in ("size", "bands"))
    )
    unique_sketches = materialize(unique_sketches, "originals")
    members = materialize(_find_bucket_members(unique_sketches), "bucket-members")
    candidates = unique_sketches.select("doc_id", "bands").join(
        members, "doc_id", "left_semi"
    )
    texts = materialize(docs.join(candidates, "doc_id"), "candidate-texts")

    initial_components = connected_components(
        _link_to_representatives(members, texts, shingle_size, min_similarity)
    )
    labeled_members = _relabel_clusters(
        members.withColumn("class_id", F.col("doc_id")), initial_components
    )
    tiles = (
        _assign_tiles(labeled_members, tile_bytes)
        .join(texts, "doc_id")
        .withColumn("tile", F.explode("tiles"))
    )
    cross_cluster_edges = (
        tiles.select("bucket", "tile", "band", "class_id", "is_stray", "bands", "text")
        .groupBy("bucket", "tile")
        .applyInArrow(
            lambda tile: _find_edges_in_tile(tile, shingle_size, min_similarity),
            _EDGES_SCHEMA,
        )
    )
    merged_components = connected_components(cross_cluster_edges)

    clusters = unique_sketches.select("digest", F.col("doc_id").alias("class_id"))
    clusters = sketches.join(
        _relabel_clusters(
            _relabel_clusters(clusters, initial_components), merged_components
        ),
        "digest",
    )
    duplicates = clusters.filter(F.col("doc_id") != F.col("class_id")).select(
        "doc_id", "class_id"
    )
    duplicates = materialize(duplicates, "near-copies")
    release(sketches, unique_sketches, members, texts)
    cluster_id = F.coalesce("class_id", "doc_id").alias("class_id")
    return docs.join(duplicates, "doc_id", "left").select("doc_id", cluster_id)


def drop_near_duplicates(docs: DataFrame, **options: float) -> DataFrame:
    """Keep the smallest-id document per :func:`cluster_near_duplicates` cluster, all columns."""
    docs = deduplicate_by_doc_id(docs)
    duplicates = cluster_near_duplicates(docs, **options).filter(
        F.col("doc_id") != F.col("class_id")
    )
    duplicates = duplicates.select(F.col("doc_id").alias("copy"))
    return docs.join(duplicates, F.col("doc_id") == duplicates["copy"], "left_anti")


def _compute_sketches(
    docs: DataFrame, shingle_size: int, bands: int, band_size: int
) -> DataFrame:
    """Compute the digest, size and per-band LSH buckets of each text with at least one word."""

    def sketch_block(block: pa.RecordBatch) -> dict:
        shingles = extract_shingles(block["text"], shingle_size)
        has_words = shingles.counts > 0
        registers = compute_probminhash(shingles, bands * band_size)[has_words].reshape(
            -1, bands, band_size
        )
        buckets = np.arange(bands, dtype=np.uint64)
        for register_idx in range(band_size):
            buckets = mix64(buckets + registers[:, :, register_idx])
        return {
            **{
                name: block[name].filter(has_words)
                for name in ("doc_id", "digest", "size")
            },
            "bands": list_array(
                buckets.view(np.int64).ravel(), np.full(len(buckets), bands)
            ),
        }

    size = F.octet_length("text").cast("long") + _ROW_BYTES
    hashed_docs = docs.withColumns(
        {"digest": F.unhex(F.sha2("text", 256)), "size": size}
    )
    return map_blocks(hashed_docs, sketch_block, _SKETCHES_SCHEMA)


def _find_bucket_members(unique_sketches: DataFrame) -> DataFrame:
    """Return the members of non-singleton buckets, with the representative's id in ``first``."""
    members = unique_sketches.select(
        "doc_id", "size", F.posexplode("bands").alias("band", "bucket")
    )
    buckets = members.groupBy("bucket").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("n")
    )
    return join_skewed_aggregate(
        members, buckets.filter(F.col("n") > 1).drop("n"), "bucket"
    )


def _link_to_representatives(
    members: DataFrame, texts: DataFrame, shingle_size: int, min_similarity: float
) -> DataFrame:
    def verify_pairs(block: pa.RecordBatch) -> dict:
        shingles = extract_shingles(
            pa.concat_arrays([block["text"], block["first_text"]]), shingle_size
        )
        member_idx = np.arange(block.num_rows)
        is_similar = (
            probability_jaccard(shingles, member_idx, member_idx + len(member_idx))
            >= min_similarity
        )
        return {
            "one": block["doc_id"].filter(is_similar),
            "other": block["first"].filter(is_similar),
        }

    texts = texts.select("doc_id", "text")
    pairs = (
        members.filter(F.col("doc_id") != F.col("first"))
        .select("doc_id", "first")
        .distinct()
    )
    text_pairs = pairs.join(texts, "doc_id").join(
        texts.toDF("first", "first_text"), "first"
    )
    return map_blocks(text_pairs, verify_pairs, _EDGES_SCHEMA)


def _relabel_clusters(df: DataFrame, components: DataFrame) -> DataFrame:
    """Replace each ``class_id`` with its connected component id, if it has one."""
    joined = df.join(
        components.withColumnRenamed("node", "class_id"), "class_id", "left"
    )
    return joined.withColumn("class_id", F.coalesce("component", "class_id")).drop(
        "component"
    )


def _assign_tiles(members: DataFrame, tile_bytes: int) -> DataFrame:
    """Return the members of multi-cluster buckets, each with its assigned ``tiles``."""
    # Cap the size: a text cannot be split, so a finer grid would only replicate a huge one more.
    size = F.sum(F.least("size", F.lit(tile_bytes // 2))).alias("size")
    clusters = members.groupBy("bucket", "class_id").agg(size)
    buckets = clusters.groupBy("bucket").agg(
        F.sum("size").alias("total"),
        F.max(F.struct("size", "class_id")).alias("largest"),
    )
    probe_bytes = F.col("total") - F.col("largest.size")
    grid = (
        F.col("doc_id"),
        F.ceil(probe_bytes / tile_bytes),
        F.ceil(F.col("total") / tile_bytes),
    )
    is_probe = F.col("class_id") != F.col("largest.class_id")
    column_tiles = tile_ids_in_column(*grid)
    tiles = F.when(
        is_probe, F.array_union(tile_ids_in_row(*grid), column_tiles)
    ).otherwise(column_tiles)
    return join_skewed_aggregate(
        members, buckets.filter(probe_bytes > 0), "bucket"
    ).select(
        "doc_id",
        "bucket",
        "band",
        "class_id",
        is_probe.alias("is_stray"),
        tiles.alias("tiles"),
    )


def _find_edges_in_tile(
    tile: pa.Table, shingle_size: int, min_similarity: float
) -> pa.Table:
    """Find cross-cluster edges among the pairs whose first shared band is this tile's band."""
    shingles = extract_shingles(tile["text"], shingle_size)
    is_candidate = shared_weight(shingles) >= min_similarity
    cluster_ids = tile["class_id"].to_numpy().copy()
    bands = pc.list_flatten(tile["bands"]).to_numpy().reshape(len(tile), -1)
    earlier_bands = bands[:, : tile["band"][0].as_py()]

    edges = []
    for probe in np.flatnonzero(is_candidate & tile["is_stray"].to_numpy()):
        is_candidate[probe] = False
        pending = np.flatnonzero(is_candidate & (cluster_ids != cluster_ids[probe]))
        pending = pending[(earlier_bands[pending] != earlier_bands[probe]).all(axis=1)]
        # Start with a small batch so that an early match can skip the rest of its cluster.
        batch_size = 8
        while len(pending):
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = 4 * batch_size
            similarities = probability_jaccard(
                shingles, np.full(len(batch), probe), batch
            )
            for matched_cluster in set(
                cluster_ids[batch[similarities >= min_similarity]]
            ):
                edges.append((cluster_ids[probe], matched_cluster))
                cluster_ids[cluster_ids == matched_cluster] = cluster_ids[probe]
            pending = pending[cluster_ids[pending] != cluster_ids[probe]]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["one", "other"])
