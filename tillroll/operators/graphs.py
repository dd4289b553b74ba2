"""Connected components and PageRank, implemented as iterative joins over an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.relational import join_skewed_aggregate
from tillroll.scratch import materialize, release

_CHECKPOINT_INTERVAL = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node except the smallest in each component.

    ``edges`` has two node columns. Uses the alternating large-star/small-star algorithm from
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The iteration count is
    logarithmic in the length of the longest path, and the edge count never increases.
    """
    src, dst = edges.columns
    current_edges = _materialize_edges(
        edges.select(F.greatest(src, dst), F.least(src, dst))
    )
    while not _is_star_forest(current_edges):
        previous_edges = current_edges
        current_edges = _materialize_edges(_small_star(_large_star(current_edges)))
        release(previous_edges)
    return current_edges.toDF("node", "component")


def page_rank(
    edges: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    edges_per_shard: int = 100_000,
) -> DataFrame:
    """Compute PageRank on a weighted undirected graph, returning ``(node, neighbours, score)``.

    ``edges`` has one row per edge, with two node columns and a weight column. To avoid skew, the
    edges of a high-degree node are split into shards and its score is replicated to each shard.
    """
    forward_edges = materialize(edges.toDF("node", "target", "weight"), "edges")
    symmetric_edges = forward_edges.union(
        forward_edges.select("target", "node", "weight")
    )
    nodes = materialize(
        symmetric_edges.groupBy("node")
        .agg(F.count("*").alias("neighbours"), F.sum("weight").alias("total_weight"))
        .withColumn("shards", F.ceil(F.col("neighbours") / edges_per_shard)),
        "nodes",
    )
    targets = nodes.select(
        F.col("node").alias("target"), F.col("shards").alias("target_shards")
    )
    transitions = materialize(
        symmetric_edges.join(nodes, "node")
        .join(targets, "target")
        .select(
            "node",
            F.pmod(F.xxhash64("target"), F.col("shards")).alias("shard"),
            "target",
            "target_shards",
            (F.col("weight") / F.col("total_weight")).alias("share"),
        ),
        "transitions",
    )

    uniform_score = 1 / max(nodes.count(), 1)
    new_score = (1 - damping) * uniform_score + damping * F.sum(
        F.col("score") * F.col("share")
    )
    scores = nodes.select("node", "shards", F.lit(uniform_score).alias("score"))
    to_release = [forward_edges]
    for iteration in range(1, iterations + 1):
        shard = F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard")
        scores = (
            transitions.join(scores.select("node", shard, "score"), ["node", "shard"])
            .groupBy("target", "target_shards")
            .agg(new_score)
            .toDF("node", "shards", "score")
        )
        if iteration % _CHECKPOINT_INTERVAL == 0:
            scores = materialize(scores, "scores")
            release(*to_release)
            to_release = [scores]
    return nodes.join(scores, "node").select("node", "neighbours", "score")


def _materialize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, deduplicate and materialize edges given as ``(high, low)`` node pairs."""
    non_loop_edges = edges.toDF("high", "low").filter(F.col("high") != F.col("low"))
    return materialize(non_loop_edges.distinct(), "links")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's smallest lower neighbour, if any."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined = join_skewed_aggregate(edges, min_neighbours, "low", "left")
    return joined.select("high", F.coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower neighbours to the smallest of those neighbours."""
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return join_skewed_aggregate(edges, _min_neighbours(edges), "high").select(
        new_high, "lowest"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree one."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    not_converged = F.bool_or(F.col("end") == "high") & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(not_converged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
