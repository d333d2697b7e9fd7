"""Parallel resolution of merge calls, with exactly the same result as sequential execution.

A call succeeds if neither entity has been merged away and the two share no unique key; the target then
inherits the source's unique keys. Calls depend on one another only through shared entities, so they are
partitioned into groups that tasks resolve independently. Two techniques bound the size of a group:

- A *hub*, the target of many calls and the source of none, is never merged away. Its calls conflict only if
  they add the same new unique key to it, so otherwise they stay in separate groups. A hot target's outgoing
  calls that already conflict can never succeed, since key sets only grow, and are ignored.
- A group that is still too large is split in two, and its earlier calls are resolved before its later ones.
  The split point is a hot target's outgoing call, before which that target is a hub, or else the median call.
  All other groups are resolved immediately.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.operators.graphs import connected_components
from tallyfold.operators.joins import (
    anti_join,
    flag_matches,
    lookup,
    prefilter,
    semi_join,
)
from tallyfold.operators.relational import union_by_name
from tallyfold.operators.task_code import fold_groups
from tallyfold.session import materialize, materialize_as_table

MAX_GROUP_ROWS = 200_000
MIN_HUB_CALLS = 1_000


def merge_in_order(
    calls: DataFrame,
    unique_keys: DataFrame,
    max_group_rows: int = MAX_GROUP_ROWS,
    min_hub_calls: int = MIN_HUB_CALLS,
) -> DataFrame:
    """Return the successful calls as `pairs` for the mutation operators, with `to_id` set to the final survivor.

    `calls` has `request_id`, `from_id` and a different `to_id`. `unique_keys` has the entity id in `holder`,
    plus the key columns. `precedence` orders an entity before those previously merged into it, and earlier
    merges before later ones, which matches how conflicts are resolved when the calls run sequentially.
    """
    # Every pass joins the unique keys several times, and only those of entities referenced by a call are relevant.
    unique_keys = materialize_as_table(
        prefilter(
            unique_keys, calls.selectExpr("explode(array(from_id, to_id)) AS holder")
        )
    )

    def resolve_batch(batch: DataFrame, prior_pairs: DataFrame | None) -> DataFrame:
        current_keys = unique_keys
        if prior_pairs is not None:
            batch = _filter_applicable_calls(batch, prior_pairs)
            current_keys = _reassign_claims(unique_keys, prior_pairs)
        batch, has_hubs = _flag_hubs(batch, current_keys, min_hub_calls)
        groups = _split_independent_groups(
            batch, current_keys, has_hubs, max_group_rows
        )
        oversized = groups.groupBy("component").agg(
            F.count("*").alias("rows"), F.count("request_id").alias("calls")
        )
        oversized = oversized.filter(f"rows > {max_group_rows} AND calls > 1").select(
            "component"
        )
        if oversized.isEmpty():
            return _fold(groups, prior_pairs)
        halves = materialize_as_table(
            _flag_first_half(
                semi_join(groups.filter("request_id IS NOT NULL"), oversized)
            )
        )
        pairs = _fold(anti_join(groups, oversized), prior_pairs)
        for predicate in ("is_early", "NOT is_early"):
            pairs = resolve_batch(halves.filter(predicate).drop("is_early"), pairs)
        return pairs

    # Merges are permanent and key sets only grow, so a duplicate of an earlier call can never succeed.
    return resolve_batch(
        calls.groupBy("from_id", "to_id").agg(F.min("request_id").alias("request_id")),
        None,
    )


def _fold(groups: DataFrame, prior_pairs: DataFrame | None) -> DataFrame:
    """Resolve each group within a single task, and combine the successful calls with `prior_pairs`."""
    pairs = (
        groups.drop("is_exit")
        .repartition("component")
        .sortWithinPartitions("component", F.asc_nulls_first("request_id"))
        .mapInArrow(
            fold_groups,
            "request_id bigint, from_id bigint, to_id bigint, precedence array<bigint>",
        )
    )
    return materialize_as_table(
        pairs
        if prior_pairs is None
        else _compose_merge_pairs(prior_pairs, materialize(pairs))
    )


def _flag_first_half(calls: DataFrame) -> DataFrame:
    """Flag the calls that precede their group's split point. The first call of a group is always flagged."""
    # Unlike percentile_approx, the KLL sketch preserves all 64 bits of an id.
    median = F.expr(
        "kll_sketch_get_quantile_bigint(kll_sketch_agg_bigint(request_id), 0.5) AS median"
    )
    split_points = (
        calls.groupBy("component", "is_exit")
        .agg(median, F.min("request_id").alias("first"))
        .groupBy("component")
        .agg(F.expr("greatest(max_by(median, is_exit), min(first) + 1) AS cut"))
    )
    joined = lookup(calls, split_points, ["component"])
    return joined.selectExpr(
        "request_id", "holder AS from_id", "to_id", "request_id < cut AS is_early"
    )


def _flag_hubs(
    calls: DataFrame, unique_keys: DataFrame, min_hub_calls: int
) -> tuple[DataFrame, bool]:
    """Return the calls with `to_hub` and `is_exit` (source is a hot target), and whether any hot target exists."""
    calls = materialize_as_table(calls)
    hot_targets = (
        calls.groupBy("to_id")
        .count()
        .filter(F.col("count") >= min_hub_calls)
        .select("to_id")
    )
    if hot_targets.isEmpty():
        return calls.selectExpr("*", "false AS is_exit", "false AS to_hub"), False
    calls = flag_matches(calls, hot_targets.toDF("from_id"), "is_exit")
    target_keys = lookup(
        unique_keys.withColumnRenamed("holder", "to_id"),
        calls.filter("is_exit"),
        ["to_id"],
        "inner",
    )
    conflicting_ids = semi_join(
        target_keys, unique_keys.withColumnRenamed("holder", "from_id")
    ).select("request_id")
    calls = materialize_as_table(anti_join(calls, conflicting_ids))
    hubs = anti_join(
        hot_targets, calls.filter("is_exit").selectExpr("from_id AS to_id")
    )
    return materialize_as_table(flag_matches(calls, hubs, "to_hub")), True


def _split_independent_groups(
    calls: DataFrame, unique_keys: DataFrame, has_hubs: bool, max_rows: int
) -> DataFrame:
    """Return the calls and their potentially conflicting unique keys, labelled by `component`."""
    key_cols = [name for name in unique_keys.columns if name != "holder"]
    edges = calls.selectExpr(
        "from_id", f"if({has_hubs} AND to_hub, from_id, to_id) AS to_id"
    )
    components = connected_components(edges).withColumnRenamed("node", "holder")
    grouped_calls = lookup(
        calls.withColumnRenamed("from_id", "holder"), components, ["holder"]
    )
    grouped_keys = lookup(unique_keys, components, ["holder"], "inner")
    if has_hubs:
        if _exceeds_fanout_limit(grouped_calls, grouped_keys, max_rows):
            return _split_independent_groups(calls, unique_keys, False, max_rows)
        grouped_calls, grouped_keys = _merge_conflicting_groups(
            grouped_calls, grouped_keys, unique_keys
        )
    # A key that belongs to only one member of a group cannot cause a conflict.
    duplicate_keys = (
        grouped_keys.groupBy("component", *key_cols)
        .count()
        .filter("count > 1")
        .drop("count")
    )
    rows = union_by_name([grouped_calls, semi_join(grouped_keys, duplicate_keys)])
    return materialize(
        rows.select("component", "request_id", "holder", "to_id", *key_cols, "is_exit")
    )


def _exceeds_fanout_limit(calls: DataFrame, keys: DataFrame, max_rows: int) -> bool:
    """Return whether replicating any group's unique keys for each of its hubs would add more than `max_rows` rows."""
    groups = union_by_name(
        [
            calls.filter("to_hub").select("component", "to_id"),
            keys.select("component", "holder"),
        ]
    )
    fanout = groups.groupBy("component").agg(
        F.expr("(count(DISTINCT to_id) - 1) * count(holder) AS rows")
    )
    return not fanout.filter(F.col("rows") > max_rows).isEmpty()


def _merge_conflicting_groups(
    calls: DataFrame, keys: DataFrame, all_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Merge groups that may add the same new key to a hub, and add the hubs' matching existing keys to each group."""
    hub_key_cols = all_keys.columns
    group_hubs = (
        calls.filter("to_hub").selectExpr("component", "to_id AS holder").distinct()
    )
    candidates = materialize(
        flag_matches(
            keys.drop("holder").distinct().join(group_hubs, "component"),
            all_keys,
            "taken",
        )
    )
    new_keys = candidates.filter("NOT taken")
    min_components = new_keys.groupBy(*hub_key_cols).agg(
        F.min("component").alias("rival")
    )
    conflicts = (
        lookup(new_keys, min_components, hub_key_cols)
        .filter("component <> rival")
        .select("component", "rival")
    )
    component_map = connected_components(conflicts).toDF("component", "union")

    def remap_components(df: DataFrame) -> DataFrame:
        return lookup(df, component_map, ["component"]).withColumn(
            "component", F.coalesce("union", "component")
        )

    return remap_components(calls), remap_components(
        union_by_name([keys, candidates.filter("taken")])
    )


def _filter_applicable_calls(calls: DataFrame, prior_pairs: DataFrame) -> DataFrame:
    return anti_join(
        anti_join(calls, prior_pairs.select("from_id")),
        prior_pairs.selectExpr("from_id AS to_id"),
    )


def _reassign_claims(unique_keys: DataFrame, prior_pairs: DataFrame) -> DataFrame:
    joined = lookup(
        unique_keys,
        prior_pairs.selectExpr("from_id AS holder", "to_id AS heir"),
        ["holder"],
    )
    return joined.withColumn("holder", F.coalesce("heir", "holder")).drop("heir")


def _compose_merge_pairs(prior_pairs: DataFrame, new_pairs: DataFrame) -> DataFrame:
    """Combine both sets of pairs, remapping prior targets that have since been merged to their final survivor."""
    survivor_map = new_pairs.selectExpr(
        "from_id AS to_id", "to_id AS survivor", "precedence AS carrier"
    )
    remapped_pairs = lookup(prior_pairs, survivor_map, ["to_id"]).selectExpr(
        "request_id",
        "from_id",
        "coalesce(survivor, to_id) AS to_id",
        "coalesce(concat(carrier, precedence), precedence) AS precedence",
    )
    return remapped_pairs.unionByName(new_pairs)
