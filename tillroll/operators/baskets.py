"""Market basket analysis. A basket is the set of stock codes on one invoice."""

import math
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.lines import has_invoice, has_stock_code
from tillroll.operators.graphs import page_rank
from tillroll.operators.overlaps import after, overlapping_members
from tillroll.operators.relational import repeat_rows, union_by_name
from tillroll.scratch import materialize, release
from tillroll.session import run_concurrently

MIN_BASKETS = 10
MIN_SUPPORT = 0.002

_HEADS_PER_CHUNK = 64


def product_pairs(sales: DataFrame, min_baskets: int = MIN_BASKETS) -> DataFrame:
    """Return stock code pairs in at least ``min_baskets`` baskets, with confidences and lift."""
    items = _basket_items(sales)
    jobs = [
        partial(overlapping_members, items, min_baskets),
        partial(_count_baskets, sales),
    ]
    pairs, total_baskets = run_concurrently(sales.sparkSession, jobs)
    pairs = pairs.toDF("code_a", "code_b", "pair_baskets", "baskets_a", "baskets_b")
    confidence_ab = F.col("pair_baskets") / F.col("baskets_a")
    return pairs.select(
        "*",
        confidence_ab.alias("confidence_ab"),
        (F.col("pair_baskets") / F.col("baskets_b")).alias("confidence_ba"),
        (confidence_ab * total_baskets / F.col("baskets_b")).alias("lift"),
    )


def product_centrality(sales: DataFrame, min_baskets: int = MIN_BASKETS) -> DataFrame:
    """Compute PageRank on the co-purchase graph, with edges weighted by shared basket count."""
    edges = overlapping_members(_basket_items(sales), min_baskets)
    ranks = page_rank(edges.select("member_a", "member_b", "shared"))
    return ranks.withColumnRenamed("node", "stock_code")


def frequent_itemsets(
    sales: DataFrame, min_baskets: int = MIN_BASKETS, min_support: float = MIN_SUPPORT
) -> DataFrame:
    """Return all itemsets of two or more stock codes that meet both thresholds."""
    items = _basket_items(sales)
    return _mine_frequent_itemsets(
        items, _count_baskets(sales), min_baskets, min_support
    )


def association_rules(
    sales: DataFrame,
    min_confidence: float = 0.5,
    min_baskets: int = MIN_BASKETS,
    min_support: float = MIN_SUPPORT,
) -> DataFrame:
    """Derive association rules (``given`` -> ``stock_code``) from the frequent itemsets."""
    items = _basket_items(sales)
    total_baskets = _count_baskets(sales)
    itemsets = _mine_frequent_itemsets(items, total_baskets, min_baskets, min_support)
    counts = items.groupBy("stock_code").agg(F.count("*").alias("baskets"))
    codes = materialize(counts.filter(F.col("baskets") >= min_baskets), "codes")

    antecedents = union_by_name(
        [itemsets, codes.withColumn("items", F.array("stock_code"))]
    )
    confidence = F.col("baskets") / F.col("given_baskets")
    lift = confidence * total_baskets / F.col("code_baskets")
    return (
        itemsets.withColumn("stock_code", F.explode("items"))
        .withColumn("given", F.array_remove("items", F.col("stock_code")))
        .join(
            antecedents.select("items", "baskets").toDF("given", "given_baskets"),
            "given",
        )
        .filter(confidence >= min_confidence)
        .join(codes.toDF("stock_code", "code_baskets"), "stock_code")
        .withColumns({"confidence": confidence, "lift": lift})
        .select("given", "stock_code", "baskets", "support", "confidence", "lift")
    )


def _mine_frequent_itemsets(
    items: DataFrame, total_baskets: int, min_baskets: int, min_support: float
) -> DataFrame:
    """Mine frequent itemsets level by level, adding one item per pass until none can be extended.

    Each basket is represented as rows of a frequent ``prefix`` and a ``tail`` of later items that
    each form a frequent itemset with it, so a candidate is counted only if both parent itemsets
    are frequent. Tails contain only frequent items, so their length is bounded by the mean basket
    size divided by ``min_support``.
    """
    threshold = max(min_baskets, math.ceil(Fraction(str(min_support)) * total_baskets))

    pairs = overlapping_members(items, threshold).select(
        F.array("member_a"), "member_b", "shared"
    )
    levels = [materialize(pairs.toDF("prefix", "last", "baskets"), "itemsets")]
    paired_codes = levels[0].select(F.explode(F.array_append("prefix", F.col("last"))))
    prefixes = _extend_prefixes(
        items.join(paired_codes.toDF("stock_code"), "stock_code", "left_semi")
        .groupBy("invoice_no")
        .agg(F.sort_array(F.collect_list("stock_code")).alias("tail"))
        .select(
            F.array().cast("array<string>").alias("prefix"),
            "tail",
            F.lit(1).alias("baskets"),
        )
    )
    to_release = []
    while not levels[-1].isEmpty():
        tails = _prune_tails(prefixes, levels[-1])
        release(*to_release)
        prefixes = _extend_prefixes(tails)
        to_release = [tails]
        candidates = (
            prefixes.select("prefix", F.explode("tail").alias("last"), "baskets")
            .groupBy("prefix", "last")
            .agg(F.sum("baskets").alias("baskets"))
        )
        levels.append(
            materialize(candidates.filter(F.col("baskets") >= threshold), "itemsets")
        )

    return union_by_name(levels).select(
        F.array_append("prefix", F.col("last")).alias("items"),
        (F.size("prefix") + 1).alias("item_count"),
        "baskets",
        (F.col("baskets") / total_baskets).alias("support"),
    )


def _extend_prefixes(df: DataFrame) -> DataFrame:
    """Emit one row per tail item, appending it to the prefix and keeping later items as the tail.

    The cost is quadratic in tail length, so long tails are split across tasks.
    """
    return (
        repeat_rows(df, F.size("tail"), "place", _HEADS_PER_CHUNK)
        .withColumn("index", F.col("place").cast("int") - 1)
        .select(
            F.array_append("prefix", F.get("tail", "index")).alias("prefix"),
            after("tail", "index").alias("tail"),
            "baskets",
        )
    )


def _prune_tails(df: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Keep tail items that form a frequent itemset with the prefix, then merge identical rows."""
    extensions = itemsets.groupBy("prefix").agg(
        F.collect_list("last").alias("extensions")
    )
    pruned = (
        df.filter(F.size("tail") > 1)
        .join(
            materialize(extensions.filter(F.size("extensions") > 1), "extensions"),
            "prefix",
        )
        .groupBy("prefix", F.array_intersect("tail", "extensions").alias("tail"))
        .agg(F.sum("baskets").alias("baskets"))
    )
    return materialize(pruned.filter(F.size("tail") > 1), "tails")


def _basket_items(sales: DataFrame) -> DataFrame:
    items = sales.filter(has_invoice() & has_stock_code()).select(
        "invoice_no", "stock_code"
    )
    return materialize(items.distinct(), "basket-items")


def _count_baskets(sales: DataFrame) -> int:
    """Count baskets from sale lines, as a basket's materialized items span many partitions."""
    return (
        sales.filter(has_invoice() & has_stock_code())
        .select("invoice_no")
        .distinct()
        .count()
    )
