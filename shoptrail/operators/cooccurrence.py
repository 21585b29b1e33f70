"""Top-k item co-occurrences across groups such as baskets, with exact counts for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.joins import skew_safe_join
from shoptrail.operators.ranking import with_running_totals, top_per_group
from shoptrail.session import materialize

# Groups up to this size are self-joined directly, which produces a bounded number of rows per member.
MAX_SMALL_GROUP_SIZE = 256


def find_large_groups(members: DataFrame, small_group: int) -> DataFrame:
    """Return the `group_id` and `size` of groups with more than `small_group` members."""
    return (
        members.groupBy("group_id")
        .agg(F.expr("count(*) AS size"))
        .filter(f"size > {small_group:d}")
    )


def salted_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort-merge join on salted `keys`. The `tiles` column on both sides gives each key's number of salt buckets."""
    left = left.withColumn("tile", F.expr("pmod(xxhash64(item), tiles)"))
    right = right.withColumn("tile", F.expr("explode(sequence(0L, tiles - 1))")).drop(
        "tiles"
    )
    return left.join(right.hint("merge"), [*keys, "tile"]).drop("tile")


def find_top_cooccurrences(
    members: DataFrame,
    limit: int,
    min_support: int = 1,
    small_group: int = MAX_SMALL_GROUP_SIZE,
) -> DataFrame:
    """Return the `limit` partners that co-occur with each `item` in the most groups.

    `members` holds distinct (`group_id`, `item`) rows with two flags: `seeks` marks a query item to
    find partners for in that group, and `offered` marks an eligible partner. It is read several
    times, so materialize it first. The result has `item`, `rank`, `partner` and `together` (the
    co-occurrence count). Ties are broken by ascending partner.

    Large groups are not fully self-joined: query items are paired only with the partners from
    `_select_large_group_candidates`. Pruned members are then looked up for just the pairs found,
    which keeps the counts exact.
    """
    query_items = members.filter("seeks").select("group_id", "item")
    partners = members.filter("offered").selectExpr("group_id", "item AS partner")
    large_groups = find_large_groups(members, small_group)
    if large_groups.isEmpty():
        pair_counts = _count_pairs(query_items.join(partners, "group_id"))
    else:
        large_groups = materialize(
            large_groups.withColumn("tiles", F.expr(f"ceil(size / {small_group:d})"))
        )
        pair_counts = _count_pairs_with_large_groups(
            large_groups, query_items, partners, limit
        )
    ranked = top_per_group(
        pair_counts.filter(f"together >= {min_support:d}"),
        ["item"],
        [F.desc("together"), "partner"],
        limit,
    )
    return ranked.select("item", "rank", "partner", "together")


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return (
        pairs.filter("item != partner")
        .groupBy("item", "partner")
        .agg(F.expr("count(*) AS together"))
    )


def _count_pairs_with_large_groups(
    large_groups: DataFrame, query_items: DataFrame, partners: DataFrame, limit: int
) -> DataFrame:
    large_group_items = skew_safe_join(
        query_items, large_groups.drop("size"), ["group_id"]
    )
    large_group_partners = skew_safe_join(partners, large_groups, ["group_id"])
    candidates = materialize(
        _select_large_group_candidates(large_group_partners, limit)
    )
    small_group_pairs = skew_safe_join(
        query_items, large_groups, ["group_id"], "anti"
    ).join(skew_safe_join(partners, large_groups, ["group_id"], "anti"), "group_id")
    large_group_pairs = salted_join(large_group_items, candidates, ["group_id"]).drop(
        "tiles"
    )
    partial_counts = materialize(
        _count_pairs(small_group_pairs.unionByName(large_group_pairs))
    )

    pruned_partners = large_group_partners.join(
        candidates, ["group_id", "partner"], "anti"
    ).select("group_id", "partner")
    missing_counts = skew_safe_join(
        skew_safe_join(partial_counts, pruned_partners, ["partner"]),
        large_group_items,
        ["group_id", "item"],
        "semi",
    ).selectExpr("item", "partner", "1L AS together")
    return (
        partial_counts.union(missing_counts)
        .groupBy("item", "partner")
        .agg(F.expr("sum(together) AS together"))
    )


def _select_large_group_candidates(
    large_group_partners: DataFrame, limit: int
) -> DataFrame:
    """Return the members of each large group that could reach the top `limit` because of that group.

    Order the large groups by descending size, and treat two members of a group as equivalent if they
    belong to the same preceding groups. If this is the last group that an item shares with a partner,
    every equivalent member co-occurs with the item at least as often, and smaller ones win ties. So
    each equivalence class only needs its first `limit` members, plus one in case the item itself is
    among them. The largest group therefore has `limit` + 1 candidates, as does every duplicate of it.

    The set of preceding groups is fingerprinted by two running sums of independent 64-bit hashes.
    """
    hashes = {
        name: F.expr(f"CAST(xxhash64('{name}', group_id) AS DECIMAL(20))")
        for name in ("high", "low")
    }
    fingerprinted = with_running_totals(
        large_group_partners.withColumns({"order": F.expr("-size"), **hashes}),
        ["partner"],
        ["order", "group_id"],
        list(hashes),
    )
    equivalence_keys = ["group_id", "high_before", "low_before"]
    return top_per_group(
        fingerprinted, equivalence_keys, ["partner"], limit + 1
    ).select("group_id", "partner", "tiles")
