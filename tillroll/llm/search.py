"""Exact maximum inner product search.

Query blocks and corpus shards form a grid of tiles. Each tile multiplies its two matrices and
selects the top k per query, and these partial results are merged in a tree reduction.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tillroll.llm.arrays import find_runs
from tillroll.llm.tasks import tile_ids_in_column, tile_ids_in_row

_MAX_SCORES_PER_BATCH = 2**21


def find_top_k_matches(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    exclude_own: bool = True,
    tile_values: int = 2**22,
    fan_in: int = 64,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for up to ``k`` best matches per query.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Ties go to the smaller
    id. Integer vectors get exact long scores, clamped to the range of that type; others get
    doubles. Shorter vectors are zero-padded. Rows with a null id and vectors that fail
    :func:`is_finite` are dropped. Rows with the same id are deduplicated to the lexicographically
    greatest vector. A tile holds about ``tile_values`` vector components from each input, and each
    merge combines at most ``fan_in`` top-k lists.
    """
    element_types = (
        df.schema["embedding"].dataType.elementType for df in (queries, corpus)
    )
    sql_type = (
        "long" if all(isinstance(t, IntegralType) for t in element_types) else "double"
    )
    queries, corpus = _filter_valid_vectors(queries, sql_type), _filter_valid_vectors(
        corpus, sql_type
    )
    num_blocks, num_shards = _plan_grid(queries, corpus, tile_values)

    grid = (F.col("vec_id"), F.lit(num_blocks), F.lit(num_shards))
    query_tiles = queries.select(
        "*", F.lit(True).alias("asks"), F.explode(tile_ids_in_row(*grid))
    )
    corpus_tiles = corpus.select(
        "*", F.lit(False), F.explode(tile_ids_in_column(*grid))
    )
    tiles = (
        query_tiles.union(corpus_tiles).withColumnRenamed("col", "tile").groupBy("tile")
    )

    def search(tile: pa.Table) -> pa.Table:
        matches = _search_tile(tile, k, exclude_own)
        return matches.append_column(
            "list", [np.full(len(matches), tile["tile"][0].as_py() % num_shards)]
        )

    top_k = tiles.applyInArrow(
        search, f"query_id long, vec_id long, score {sql_type}, list long"
    )
    window = Window.partitionBy("query_id", "list").orderBy(F.desc("score"), "vec_id")
    num_lists = max(num_shards, 2)
    while num_lists > 1:
        merged = top_k.withColumn("list", F.expr(f"list div {fan_in}"))
        top_k = merged.withColumn("rank", F.row_number().over(window)).filter(
            F.col("rank") <= k
        )
        num_lists = math.ceil(num_lists / fan_in)
    return top_k.select("query_id", "rank", "vec_id", "score")


def is_finite(vector: Column) -> Column:
    """Return true for a non-null vector with no null, infinite or NaN component."""
    return F.forall(
        vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < math.inf)
    )


def _filter_valid_vectors(df: DataFrame, sql_type: str) -> DataFrame:
    df = df.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast(f"array<{sql_type}>")
    )
    return df.filter(F.col("vec_id").isNotNull() & is_finite(F.col("embedding")))


def _plan_grid(
    queries: DataFrame, corpus: DataFrame, tile_values: int
) -> tuple[int, int]:
    """Choose query block and corpus shard counts that bound the tile size and use every core."""
    shapes = [
        df.agg(F.count("*"), F.max(F.size("embedding"))).first()
        for df in (queries, corpus)
    ]
    dim = max(shape[1] or 1 for shape in shapes)
    num_blocks, num_shards = (
        max(1, math.ceil(shape[0] * dim / tile_values)) for shape in shapes
    )
    parallelism = corpus.sparkSession.sparkContext.defaultParallelism
    return num_blocks, max(num_shards, math.ceil(2 * parallelism / num_blocks))


def _search_tile(tile: pa.Table, k: int, exclude_own: bool) -> pa.Table:
    dim = pc.max(pc.list_value_length(tile["embedding"])).as_py()
    query_ids, queries = _to_matrix(tile.filter(tile["asks"]), dim)
    ids, vectors = _to_matrix(tile.filter(pc.invert(tile["asks"])), dim)
    dtype = vectors.dtype
    exact_dtype = _choose_exact_dtype(queries, vectors)
    queries = queries.astype(exact_dtype)
    vectors = vectors.astype(exact_dtype)

    results = [(query_ids[:0], ids[:0], np.empty(0, dtype))]
    batch_size = max(1, _MAX_SCORES_PER_BATCH // max(len(ids), 1))
    for start in range(0, len(query_ids) if len(ids) else 0, batch_size):
        scores = queries[start : start + batch_size] @ vectors.T
        if exact_dtype is object:
            scores = scores.clip(-(2**63), 2**63 - 1).astype(dtype)
        rows, columns = _top_k_per_row(scores, min(k + exclude_own, len(ids)))
        results.append(
            (query_ids[start + rows], ids[columns], scores[rows, columns].astype(dtype))
        )
    matches = pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )
    is_not_self = pc.not_equal(matches["query_id"], matches["vec_id"])
    return matches.filter(is_not_self) if exclude_own else matches


def _to_matrix(table: pa.Table, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ids in ascending order and their vectors as a zero-padded matrix."""
    ids = table["vec_id"].to_numpy()
    values = pc.list_flatten(table["embedding"]).to_numpy()
    matrix = np.zeros((len(ids), dim), values.dtype)
    matrix[
        np.arange(dim) < pc.list_value_length(table["embedding"]).to_numpy()[:, None]
    ] = values
    order = np.argsort(ids)
    starts, lengths = find_runs(ids[order])
    if len(starts) < len(ids):
        order = np.lexsort([*matrix.T[::-1], ids])[starts + lengths - 1]
    return ids[order], matrix[order]


def _choose_exact_dtype(queries: np.ndarray, vectors: np.ndarray) -> type:
    """Return the fastest dtype that keeps integer products exact. Doubles are exact up to 2**53."""
    if vectors.dtype == np.float64:
        return np.float64
    bound = vectors.shape[1]
    for matrix in (queries, vectors):
        bound *= max(int(matrix.max(initial=0)), -int(matrix.min(initial=0)))
    return np.float64 if bound < 2**53 else np.int64 if bound < 2**63 else object


def _top_k_per_row(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's ``k`` largest scores. Ties go to the lowest column."""
    cutoffs = np.partition(scores, -k, axis=1)[:, -k]
    rows, columns = np.divmod(
        np.flatnonzero(scores >= cutoffs[:, None]), scores.shape[1]
    )
    is_tied = scores[rows, columns] == cutoffs[rows]
    starts, lengths = find_runs(rows)
    cumulative_ties = np.cumsum(is_tied)
    remaining_ties = (
        np.repeat(cumulative_ties[starts + lengths - 1], lengths) - cumulative_ties
    )
    is_top_k = ~is_tied | (remaining_ties >= np.repeat(lengths - k, lengths))
    return rows[is_top_k], columns[is_top_k]
