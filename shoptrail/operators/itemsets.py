"""Frequent itemsets of bounded size, and the association rules derived from them.

Uses a level-wise Apriori search (Agrawal and Srikant, 1994). MLlib's FP-growth cannot limit itemset
size, so a few large baskets with the same items would produce exponentially many itemsets.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.operators.cooccurrence import (
    MAX_SMALL_GROUP_SIZE,
    find_large_groups,
    salted_join,
)
from shoptrail.operators.joins import skew_safe_join
from shoptrail.operators.ranking import with_running_totals
from shoptrail.session import MaterializedFrame, materialize

# An itemset is represented by its greatest `item` and `prefix`, a sorted array of the remaining items.
_ITEMSET_KEYS = ["prefix", "item"]


def mine_frequent_itemsets(
    members: DataFrame,
    min_support: int,
    max_size: int,
    small_group: int = MAX_SMALL_GROUP_SIZE,
) -> DataFrame:
    """Return all itemsets of up to `max_size` items that occur in at least `min_support` groups.

    `members` must be materialized and hold distinct (`group_id`, `item`) rows. The result has `items`
    (sorted) and `support` (the group count). Candidates are generated only from two frequent itemsets
    that differ in their last item and occur in the same group.

    Every frequent itemset also occurs outside the `min_support` - 1 largest groups. Any of those that
    exceed `small_group` are therefore excluded from candidate generation and only used to count support.
    """
    singletons = members.selectExpr(
        "group_id", "slice(array(item), 1, 0) AS prefix", "item"
    )
    levels = [
        materialize(_count_support(singletons).filter(f"support >= {min_support:d}"))
    ]
    candidates, count_only = _split_off_largest_groups(
        _filter_to_itemsets(singletons, levels[0]), min_support - 1, small_group
    )
    num_count_only_groups = (
        0 if count_only is None else count_only.select("group_id").distinct().count()
    )
    materialized = None
    while len(levels) < max_size:
        materialized = (
            materialized.followed_by(candidates)
            if materialized
            else MaterializedFrame(candidates)
        )
        candidates = _extend_itemsets(materialized.rows)
        counts = _count_support(candidates)
        if count_only is not None:
            counts = materialize(
                counts.filter(f"support + {num_count_only_groups} >= {min_support:d}")
            )
            count_only = materialize(
                _find_candidate_occurrences(counts.select(*_ITEMSET_KEYS), count_only)
            )
            counts = (
                counts.union(_count_support(count_only))
                .groupBy(*_ITEMSET_KEYS)
                .agg(F.expr("sum(support) AS support"))
            )
        levels.append(materialize(counts.filter(f"support >= {min_support:d}")))
        candidates = _filter_to_itemsets(candidates, levels[-1])
        count_only = (
            None if count_only is None else _filter_to_itemsets(count_only, levels[-1])
        )
    if materialized:
        materialized.release()
    return reduce(DataFrame.union, levels).selectExpr(
        "array_append(prefix, item) AS items", "support"
    )


def generate_association_rules(itemsets: DataFrame, num_groups: int) -> DataFrame:
    """Generate single-consequent rules, with confidence and lift, from the output of `mine_frequent_itemsets`.

    `num_groups` is the total number of groups, used to compute lift.
    """
    rules = itemsets.filter("size(items) > 1").selectExpr(
        "items", "support", "explode(items) AS consequent"
    )
    rules = rules.withColumn("antecedent", F.expr("array_remove(items, consequent)"))
    antecedents = itemsets.selectExpr(
        "items AS antecedent", "support AS antecedent_support"
    )
    consequents = itemsets.filter("size(items) = 1").selectExpr(
        "items[0] AS consequent", "support AS consequent_support"
    )
    return skew_safe_join(
        skew_safe_join(rules, antecedents, ["antecedent"]), consequents, ["consequent"]
    ).selectExpr(
        "antecedent",
        "consequent",
        "support",
        "support / antecedent_support AS confidence",
        f"(support / antecedent_support) / (consequent_support / {num_groups:d}) AS lift",
    )


def _count_support(occurrences: DataFrame) -> DataFrame:
    return occurrences.groupBy(*_ITEMSET_KEYS).agg(F.expr("count(*) AS support"))


def _filter_to_itemsets(occurrences: DataFrame, itemsets: DataFrame) -> DataFrame:
    return skew_safe_join(occurrences, itemsets, _ITEMSET_KEYS, "semi")


def _split_off_largest_groups(
    occurrences: DataFrame, max_groups: int, small_group: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split occurrences into rows for candidate generation, with salt bucket counts in `tiles`, and count-only rows."""
    large_groups = find_large_groups(occurrences, small_group)
    if large_groups.isEmpty():
        return occurrences.withColumn("tiles", F.expr("1L")), None
    with_sort_key = large_groups.selectExpr("*", "-size AS order", "1 AS groups")
    ranked = with_running_totals(with_sort_key, [], ["order", "group_id"], ["groups"])
    group_metadata = ranked.selectExpr(
        "group_id",
        f"groups_before < {max_groups:d} AS passive",
        f"ceil(size / {small_group:d}) AS tiles",
    )
    flagged = materialize(
        skew_safe_join(occurrences, group_metadata, ["group_id"], "left").fillna(
            {"passive": False, "tiles": 1}
        )
    )
    return flagged.filter("NOT passive").drop("passive"), flagged.filter(
        "passive"
    ).select("group_id", *_ITEMSET_KEYS)


def _extend_itemsets(occurrences: DataFrame) -> DataFrame:
    """Self-join k-itemset occurrences to generate (k+1)-itemset occurrences."""
    extensions = occurrences.withColumnRenamed("item", "extension")
    return (
        salted_join(occurrences, extensions, ["group_id", "prefix"])
        .filter("item < extension")
        .selectExpr(
            "group_id",
            "array_append(prefix, item) AS prefix",
            "extension AS item",
            "tiles",
        )
    )


def _find_candidate_occurrences(
    candidates: DataFrame, occurrences: DataFrame
) -> DataFrame:
    """Find the occurrences of candidate (k+1)-itemsets, given the k-itemset `occurrences`."""
    left_parents = occurrences.selectExpr(
        "group_id", "prefix AS stem", "array_append(prefix, item) AS prefix"
    )
    right_parents = occurrences.withColumnRenamed("prefix", "stem")
    prefix_matches = skew_safe_join(candidates, left_parents, ["prefix"])
    return skew_safe_join(
        prefix_matches, right_parents, ["group_id", "stem", "item"], "semi"
    ).select("group_id", *_ITEMSET_KEYS)
