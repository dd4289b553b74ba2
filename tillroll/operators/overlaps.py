"""Exact set overlap join: find pairs of members that share at least a given number of groups.

Pair generation is quadratic in group size. Five optimizations reduce the cost without
affecting the result:

1. Prune members that belong to too few groups, and groups with a single member.
2. *Defer* members whose large-group count is below the overlap threshold. Any qualifying pair
   with a deferred member also shares a small group, so these members are excluded from pair
   generation in large groups. Their few large-group memberships are looked up afterwards, only
   for candidate pairs that can still reach the threshold.
3. Split the rest of each large group into bounded-size tiles, so no task holds the whole group.
4. Deduplicate identical tiles and expand each once, weighted by its count.
5. Pre-aggregate pairs of frequent members before the shuffle. Other pairs rarely repeat within a
   task, so they are shuffled as adjacency lists of rare members and exploded after the shuffle.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.lines import has_invoice
from tillroll.operators.key_sets import KeySet
from tillroll.operators.relational import largest, repartition_evenly, union_by_name
from tillroll.schemas import LINE_COLUMNS
from tillroll.scratch import materialize

_TILE_SIZE = 128
# The low bits of a member ID store its large-group count, capped at the largest value that fits.
_VISIT_BITS = 4
_MOST_VISITS = 2**_VISIT_BITS - 1
# Members with less than 1 / _MOST_FREQUENT of all memberships are rare and get negative IDs.
_MOST_FREQUENT = 2048
_PAIRS_PER_TASK = 4_000_000


def overlapping_members(
    memberships: DataFrame, min_shared: int = 1, tile_size: int = _TILE_SIZE
) -> DataFrame:
    """Find pairs of members that share at least ``min_shared`` groups.

    Returns ``(member_a, member_b, shared, groups_a, groups_b)`` with ``member_a < member_b``.
    ``memberships`` must contain distinct ``(group, member)`` rows with no nulls. It is read
    several times, so it should be materialized.
    """
    memberships = memberships.toDF("group", "member")
    large_group_sizes = (
        memberships.groupBy("group").count().filter(F.col("count") > tile_size)
    )
    tile_counts = large_group_sizes.select(
        "group", F.ceil(F.col("count") / tile_size).alias("tiles")
    )
    large_groups = materialize(tile_counts, "large-groups")
    candidates, unmatched = KeySet(large_groups.select("group")).split(memberships)
    with_tile_counts = union_by_name(
        [unmatched, candidates.join(large_groups, "group", "left")]
    )
    members = _assign_member_ids(
        with_tile_counts, min_shared, memberships.count() / _MOST_FREQUENT
    )

    with_ids = with_tile_counts.join(members.select("member", "id"), "member")
    is_large = F.col("tiles").isNotNull()
    non_deferred = with_ids.filter(
        ~(is_large & _has_few_large_groups("id", min_shared))
    )
    pair_counts = _count_pairs(_build_tiles(non_deferred))
    pairs = _add_large_group_counts(
        pair_counts, with_ids.filter(is_large).select("group", "id"), min_shared
    )

    for side in "ab":
        details = members.select("id", F.struct("member", "groups")).toDF(
            f"id_{side}", side
        )
        pairs = pairs.join(details, f"id_{side}")
    smaller = F.least("a", "b")
    larger = F.greatest("a", "b")
    return pairs.select(
        smaller.member.alias("member_a"),
        larger.member.alias("member_b"),
        "shared",
        smaller.groups.alias("groups_a"),
        larger.groups.alias("groups_b"),
    )


def sheet_overlap(sheet_lines: DataFrame) -> DataFrame:
    """Find pairs of sheets that share lines, comparing parsed values rather than cell text."""
    line = F.struct(*LINE_COLUMNS).alias("line")
    memberships = sheet_lines.filter(has_invoice()).select(line, "sheet_id").distinct()
    return overlapping_members(materialize(memberships, "sheet-lines")).toDF(
        "sheet_a", "sheet_b", "shared_lines", "lines_a", "lines_b"
    )


def after(array_column: str, index_column: str) -> Column:
    """Return the array elements after a zero-based index."""
    return F.slice(array_column, F.col(index_column) + 2, F.size(array_column))


def _assign_member_ids(
    memberships: DataFrame, min_groups: int, rare_threshold: float
) -> DataFrame:
    """Assign a compact integer ``id`` to each member in at least ``min_groups`` groups."""
    num_partitions = memberships.sparkSession.sparkContext.defaultParallelism
    index_in_partition = F.monotonically_increasing_id() % 2**33
    base_id = index_in_partition * num_partitions + F.spark_partition_id() + 1
    signed_id = F.when(F.col("groups") < rare_threshold, -F.col("number")).otherwise(
        F.col("number")
    )
    member_id = signed_id * 2**_VISIT_BITS + F.least("large", F.lit(_MOST_VISITS))
    members = materialize(
        memberships.groupBy("member")
        .agg(F.count("*").alias("groups"), F.count("tiles").alias("large"))
        .filter(F.col("groups") >= min_groups)
        .repartition(num_partitions, F.xxhash64("member"))
        .withColumn("number", base_id)
        .select("member", "groups", member_id.alias("id")),
        "members",
    )
    id_type = "int" if largest(members, F.abs("id")) < 2**31 else "long"
    return members.withColumn("id", F.col("id").cast(id_type))


def _large_group_count(id_column: str) -> Column:
    return F.col(id_column).bitwiseAND(_MOST_VISITS)


def _has_few_large_groups(id_column: str, min_shared: int) -> Column:
    return _large_group_count(id_column) < min(min_shared, _MOST_VISITS)


def _build_tiles(memberships: DataFrame) -> DataFrame:
    """Hash-partition each group into tiles of sorted ``ids``. Small groups have a single tile."""
    return (
        memberships.withColumn("tiles", F.coalesce("tiles", F.lit(1)))
        .groupBy(
            "group", "tiles", F.pmod(F.xxhash64("id"), F.col("tiles")).alias("tile")
        )
        .agg(F.sort_array(F.collect_list("id")).alias("ids"))
    )


def _count_pairs(tiles: DataFrame) -> DataFrame:
    """Count ID pairs within each tile and across tiles of the same group."""
    replicated = tiles.filter(F.col("tiles") > 1).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    )
    left = replicated.filter(F.col("tile") < F.col("other"))
    right = replicated.select("group", "other", "tile", "ids").toDF(
        "group", "tile", "other", "partners"
    )
    tile_pairs = left.join(right, ["group", "tile", "other"])
    single_tiles = tiles.filter(F.size("ids") > 1)
    weighted = materialize(
        union_by_name([single_tiles, tile_pairs]).groupBy("ids", "partners").count(),
        "tiles",
    )
    size = F.size("ids").cast("double")
    num_pairs = F.when(F.isnull("partners"), size * (size - 1) / 2).otherwise(
        size * F.size("partners")
    )
    num_partitions = math.ceil(
        (weighted.agg(F.sum(num_pairs)).first()[0] or 0) / _PAIRS_PER_TASK
    )
    num_partitions = max(
        num_partitions, tiles.sparkSession.sparkContext.defaultParallelism
    )

    adjacency = _list_higher_ids(repartition_evenly(weighted))
    is_rare = F.col("id_a") < 0
    return union_by_name(
        df.select("id_a", F.explode("partners").alias("id_b"), "count")
        .groupBy("id_a", "id_b")
        .agg(F.sum("count").alias("shared"))
        for df in (
            adjacency.filter(is_rare).repartition(num_partitions, "id_a"),
            adjacency.filter(~is_rare),
        )
    )


def _list_higher_ids(tiles: DataFrame) -> DataFrame:
    """For each ID in a tile or tile pair, list the higher IDs it is paired with."""
    is_single_tile = F.isnull("partners")
    member_ids = F.when(is_single_tile, F.col("ids")).otherwise(
        F.concat("ids", "partners")
    )
    other_tile_ids = F.when(
        F.col("index") < F.size("ids"), F.col("partners")
    ).otherwise(F.col("ids"))
    higher_ids = F.when(is_single_tile, after("ids", "index")).otherwise(
        F.filter(other_tile_ids, lambda other_id: other_id > F.col("id_a"))
    )
    exploded = tiles.select("*", F.posexplode(member_ids).alias("index", "id_a"))
    return exploded.select("id_a", higher_ids.alias("partners"), "count")


def _add_large_group_counts(
    pair_counts: DataFrame, large_group_memberships: DataFrame, min_shared: int
) -> DataFrame:
    """Add deferred large-group overlaps to the counts and keep pairs that reach ``min_shared``."""
    if min_shared == 1:
        return pair_counts
    # Pairs with no deferred member were already counted in large groups, so their counts are final.
    has_deferred = _has_few_large_groups("id_a", min_shared) | _has_few_large_groups(
        "id_b", min_shared
    )
    max_increase = F.when(
        has_deferred, F.least(_large_group_count("id_a"), _large_group_count("id_b"))
    ).otherwise(0)
    upper_bound = F.col("shared") + max_increase
    candidates = materialize(
        pair_counts.filter(upper_bound >= min_shared), "candidate-pairs"
    )
    memberships = materialize(large_group_memberships, "visits")

    a_is_rarer = _large_group_count("id_a") <= _large_group_count("id_b")
    join_keys = {
        "id": F.when(a_is_rarer, F.col("id_a")).otherwise(F.col("id_b")),
        "partner": F.when(a_is_rarer, F.col("id_b")).otherwise(F.col("id_a")),
    }
    probes = candidates.withColumns(join_keys).join(
        memberships.filter(_has_few_large_groups("id", min_shared)), "id"
    )
    shared_groups = KeySet(memberships.toDF("group", "partner")).matching(probes)
    increments = shared_groups.select("id_a", "id_b", F.lit(1).alias("shared"))
    return (
        union_by_name([candidates, increments])
        .groupBy("id_a", "id_b")
        .agg(F.sum("shared").alias("shared"))
        .filter(F.col("shared") >= min_shared)
    )
