"""Reachability and connected components using iterative joins. Each iteration is materialized to avoid recomputation."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct, when

from grantwatch.operators.joins import join_dimension, join_stored_table, union_all
from grantwatch.workspace import materialize, materialize_measured

_MAX_PARTS = 16


def _extend_paths(
    known_paths: DataFrame, heads: DataFrame, tails: DataFrame, scope: list[str]
) -> DataFrame:
    """Extend ``heads`` with ``tails``, union with ``known_paths``, and keep the minimum hop count per node pair."""
    heads = heads.withColumnsRenamed({"target": "_via", "hops": "_head_hops"})
    extended_paths = (
        join_stored_table(
            heads, tails.withColumnRenamed("source", "_via"), [*scope, "_via"]
        )
        .filter("source <> target")
        .selectExpr(*scope, "source", "target", "_head_hops + hops AS hops")
    )
    return (
        known_paths.unionByName(extended_paths)
        .groupBy(*scope, "source", "target")
        .agg(expr("min(hops) AS hops"))
    )


def _compute_transitive_closure(edges: DataFrame, scope: list[str]) -> DataFrame:
    """Compute the transitive closure by extending the longest known paths until none reaches the search depth.

    While the closure is sparse, the depth doubles on each iteration, so long chains converge quickly. Otherwise,
    paths are extended one edge at a time, since a self-join of all paths would have cubic cost.
    """
    edges, metrics = materialize_measured(edges, paths=count("*"))
    edge_count = path_count = frontier_count = metrics["paths"]
    paths, depth = edges, 1
    while frontier_count:
        is_sparse = path_count <= depth * edge_count
        extended_paths = _extend_paths(
            paths, paths.filter(f"hops = {depth}"), paths if is_sparse else edges, scope
        )
        new_paths = extended_paths.filter(f"hops > {depth}")
        depth += depth if is_sparse else 1
        new_paths, metrics = materialize_measured(
            new_paths, paths=count("*"), longest=expr(f"count_if(hops = {depth})")
        )
        paths = paths.unionByName(new_paths)
        path_count = path_count + metrics["paths"]
        frontier_count = metrics["longest"]
    return paths


def find_reachable_pairs(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Return each ``source`` with every other node it can reach (``target``) and the minimum number of ``hops``.

    Each value of the ``scope`` columns defines a separate graph. Cycles are allowed and there is no depth limit.
    Most edges start at a node with no incoming edges, such as a login; these are joined only once, at the end.
    """
    scope = list(scope)
    edges = edges.filter("source <> target").selectExpr(
        *scope, "source", "target", "1 AS hops"
    )
    edges = materialize(edges.distinct())
    target_nodes = edges.selectExpr(*scope, "target AS source").distinct()
    closure = _compute_transitive_closure(
        join_dimension(edges, target_nodes, [*scope, "source"], "left_semi"), scope
    )
    return _extend_paths(edges, edges, closure, scope)


def _propagate_labels_backward(
    edges: DataFrame,
    labels: DataFrame,
    scope: list[str],
    onward: Callable[[Column], Column],
) -> DataFrame:
    """Return the minimum ``label`` for each node (``source``) that can reach a labelled node.

    ``onward`` derives the label of an edge's source from that of its target. Any additional columns in ``labels`` act
    as grouping keys. Each iteration expands only the frontier: the nodes whose labels improved in the previous one.
    """
    keys = [name for name in labels.columns if name != "label"]
    label_parts = [frontier := materialize(labels)]
    while True:
        candidates = join_stored_table(
            edges, frontier.withColumnRenamed("source", "target"), [*scope, "target"]
        )
        grouped = union_all(
            candidates.select(*keys, onward(col("label")).alias("offer")), *label_parts
        ).groupBy(*keys)
        min_labels = grouped.agg(
            F.min("offer").alias("offer"), F.min("label").alias("label")
        )
        frontier, metrics = materialize_measured(
            min_labels.filter("label IS NULL OR offer < label").selectExpr(
                *keys, "offer AS label"
            ),
            nodes=count("*"),
        )
        if not metrics["nodes"]:
            return (
                union_all(*label_parts)
                .groupBy(*keys)
                .agg(F.min("label").alias("label"))
            )
        label_parts = (
            [*label_parts, frontier]
            if len(label_parts) < _MAX_PARTS
            else [materialize(union_all(*label_parts, frontier))]
        )


def find_reachable_goals(
    edges: DataFrame, goals: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Return the minimum ``hops`` from each ``source`` to each reachable ``goal``. A goal is zero hops from itself."""
    labels = goals.selectExpr(*scope, "goal", "goal AS source", "0 AS label").distinct()
    edges = materialize(edges.select(*scope, "source", "target").distinct())
    return _propagate_labels_backward(
        edges, labels, list(scope), lambda hops: hops + 1
    ).withColumnRenamed("label", "hops")


def find_min_cost_paths(
    edges: DataFrame, goals: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Return the minimum ``cost``, counted in ``paid`` edges, for each ``source`` that can reach any ``goal``.

    ``first_paid`` is the smallest target of the first paid edge on any minimum-cost path, or null if the cost is zero.
    """

    def add_edge_cost(label: Column) -> Column:
        paid_label = struct(
            (label["cost"] + 1).alias("cost"), col("target").alias("first_paid")
        )
        return when(col("paid"), paid_label).otherwise(label)

    zero_cost_label = "struct(0 AS cost, nullif(goal, goal) AS first_paid) AS label"
    labels = goals.selectExpr(*scope, "goal AS source", zero_cost_label).distinct()
    edges = materialize(edges.select(*scope, "source", "target", "paid").distinct())
    return _propagate_labels_backward(edges, labels, list(scope), add_edge_cost).select(
        *scope, "source", "label.*"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge to another node with the smallest node in its ``component``.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). The edge count never grows, and a long chain converges in a logarithmic number of iterations.
    """
    canonical_edges = edges.filter("source <> target").selectExpr(
        "greatest(source, target) AS high", "least(source, target) AS low"
    )
    while True:
        canonical_edges = materialize(canonical_edges.distinct())
        adjacency = canonical_edges.selectExpr(
            "stack(2, high, low, low, high) AS (node, neighbour)"
        )
        nodes, metrics = materialize_measured(
            adjacency.groupBy("node").agg(
                expr("least(node, min(neighbour)) AS component"),
                expr("count(*) AS degree"),
            ),
            unsettled=expr("count_if(component < node AND degree > 1)"),
        )
        if not metrics["unsettled"]:
            return nodes.drop("degree")
        labelled_edges = join_stored_table(
            canonical_edges, nodes.withColumnRenamed("node", "low"), ["low"]
        )
        large_stars = labelled_edges.selectExpr("high", "component AS low")
        centres = large_stars.groupBy("high").agg(expr("min(low) AS centre"))
        canonical_edges = join_dimension(large_stars, centres, ["high"]).selectExpr(
            "if(low = centre, high, low) AS high", "centre AS low"
        )
