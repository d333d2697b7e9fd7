"""Chain traversal and connected components over bigint ids, in a logarithmic number of iterations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyfold.operators.joins import lookup
from tallyfold.operators.relational import union_by_name
from tallyfold.operators.task_code import label_by_lowest
from tallyfold.session import materialize_as_table


def find_terminal_nodes(edges: DataFrame, node: str, successor: str) -> DataFrame:
    """Resolve each `node` to its terminal node, given at most one outgoing edge per node.

    `successor` is replaced by the terminal node, and `hops` is the path length. Both are null for a
    path that runs into a cycle. Uses pointer jumping: each iteration doubles the distance covered.
    """
    next_hop_exprs = (
        f"{node} AS {successor}",
        f"{successor} AS _next",
        "hops AS _more",
        "_ended AS _next_ended",
    )
    updates = {
        successor: F.coalesce("_next", successor),
        "hops": F.expr("hops + coalesce(_more, 0)"),
        "_ended": F.expr("coalesce(_next_ended, true)"),
    }
    active = materialize_as_table(
        edges.selectExpr("*", "1L AS hops", "false AS _ended")
    )
    resolved = []
    while True:
        next_hops = union_by_name([active, *resolved]).selectExpr(*next_hop_exprs)
        paths = materialize_as_table(
            lookup(active, next_hops, [successor])
            .withColumns(updates)
            .select(*active.columns)
        )
        active = paths.filter("NOT _ended")
        finished = paths.filter("_ended")
        # A finite path contains a path of every shorter length, so if none finished in this iteration, none will.
        if finished.isEmpty():
            return union_by_name(
                [*resolved, active.drop(successor, "hops"), finished]
            ).select(*edges.columns, "hops")
        resolved.append(finished)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` of a two-column edge list with its `component`, the minimum id it is connected to.

    Each task first labels the components of its local edges. A node with several labels yields edges
    between those labels, and the algorithm recurses on this contracted graph, which excludes finished
    components. Contraction and `_compress_paths` are the small-star and large-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond", 2014. Neither collects a node's neighbours in one task.
    """
    local = _condense(edges)
    labels = local.groupBy("node").agg(
        F.min("label").alias("lowest"), F.max("label").alias("highest")
    )
    conflicts = labels.filter("lowest <> highest")
    if conflicts.isEmpty():
        return labels.selectExpr("node", "lowest AS component")
    contracted = (
        lookup(local, conflicts, ["node"], "inner")
        .filter("label <> lowest")
        .select("label", "lowest")
        .distinct()
    )
    components = connected_components(
        _compress_paths(materialize_as_table(contracted))
    ).toDF("lowest", "component")
    relabelled = lookup(labels, components, ["lowest"]).selectExpr(
        "node", "coalesce(component, lowest) AS component"
    )
    return materialize_as_table(relabelled)


def _condense(edges: DataFrame) -> DataFrame:
    # The labels depend on the order in which a task reads its edges. Materialize them before any shuffle,
    # so that the output of a lost task is never mixed with that of its retry.
    return materialize_as_table(
        edges.mapInArrow(label_by_lowest, "node bigint, label bigint")
    )


def _compress_paths(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum lower neighbour, halving long paths."""
    parents = edges.groupBy("label").agg(F.min("lowest")).toDF("lowest", "beyond")
    return lookup(edges, parents, ["lowest"]).selectExpr(
        "label", "coalesce(beyond, lowest) AS lowest"
    )
