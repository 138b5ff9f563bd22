"""Graph algorithms on edge DataFrames.

Connected components and nearest-source search process many independent graphs at once, given as
distinct undirected edges (`graph`, `low`, `high`) with low < high. Graphs that fit in one task are
solved in a single shuffle. Only larger graphs use iterative joins, in which no task holds a node's
entire adjacency list.
"""

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    dense_rank,
    expr,
    floor,
    lit,
)

from tallyhouse.plans import in_task
from tallyhouse.plans.scratch import union_materialized, as_table, materialize
from tallyhouse.plans.skew import GroupSizes, skew_safe_join, task_rows

_NODE_KEY = ["graph", "node"]
_LABELLED_NODE_KEY = ["graph", "label", "node"]


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated `node` of each `graph` with the lowest node ID in its `component`."""
    sizes = GroupSizes.measure(edges, ["graph"])
    small_components = (
        sizes.small(edges)
        .groupBy("graph")
        .applyInArrow(
            in_task.label_components, "graph string, node bigint, component bigint"
        )
    )
    if sizes.all_fit:
        return small_components
    return small_components.union(
        connected_components_by_joins(as_table(sizes.large(edges)))
    )


def connected_components_by_joins(edges: DataFrame) -> DataFrame:
    """Compute `connected_components` of materialized edges using joins, even for small graphs."""
    stars = _contract_to_stars(edges)
    roots = stars.selectExpr("graph", "low AS node", "low AS component").distinct()
    return roots.union(stars.select("graph", "high", "low"))


def _contract_to_stars(edges: DataFrame) -> DataFrame:
    """Contract each component into a star rooted at its lowest node ID.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which converge in few iterations even for long chains.
    """
    while not _is_star_forest(edges):
        lowest_neighbours = _find_lowest_neighbour(edges).withColumnRenamed(
            "high", "low"
        )
        large_star_edges = as_table(
            skew_safe_join(edges, lowest_neighbours, ["graph", "low"])
            .select("graph", coalesce("lowest", "low").alias("low"), "high")
            .distinct()
        )
        new_high = expr("if(low = lowest, high, low)")
        edges = as_table(
            skew_safe_join(
                large_star_edges,
                _find_lowest_neighbour(large_star_edges),
                ["graph", "high"],
            )
            .select("graph", col("lowest").alias("low"), new_high.alias("high"))
            .distinct()
        )
    return edges


def _find_lowest_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("graph", "high").agg(F.min("low").alias("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a lower neighbour has degree 1."""
    node_stats = (
        _symmetrize_edges(edges)
        .groupBy(*_NODE_KEY)
        .agg(count("*").alias("degree"), F.min("neighbour").alias("lowest"))
    )
    return node_stats.filter("lowest < node AND degree > 1").isEmpty()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    both_directions = "stack(2, low, high, high, low) AS (node, neighbour)"
    return edges.selectExpr("graph", both_directions)


def find_nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """For each label, find every reachable node's nearest `source` and its distance in `hops`.

    Args:
        edges: The edges of all graphs.
        sources: Distinct rows of `graph`, `label` and `node`. Ties go to the lowest node ID.
    """
    graph_rows = edges.select("graph").union(sources.select("graph"))
    sizes = GroupSizes.measure(graph_rows, ["graph"])
    # Each label can reach every node, so batch labels by graph size to bound the rows per task.
    label_index = dense_rank().over(Window.partitionBy("graph").orderBy("label")) - 1
    labels_per_batch = floor(task_rows(edges.sparkSession) / col("count"))
    batched_sources = (
        sizes.small(sources)
        .join(graph_rows.groupBy("graph").count(), "graph")
        .select(
            *_LABELLED_NODE_KEY, floor(label_index / labels_per_batch).alias("batch")
        )
    )
    batches = (
        batched_sources.select("graph", "batch").distinct().toDF("graph", "edge_batch")
    )
    small_results = (
        edges.join(batches, "graph")
        .groupBy("graph", "edge_batch")
        .cogroup(batched_sources.groupBy("graph", "batch"))
        .applyInArrow(
            in_task.find_nearest,
            "graph string, label bigint, node bigint, hops bigint, source bigint",
        )
    )
    if sizes.all_fit:
        return small_results
    levels = _distributed_bfs(
        as_table(_symmetrize_edges(sizes.large(edges))), sizes.large(sources)
    )
    return small_results.unionByName(union_materialized(levels))


def _distributed_bfs(symmetric_edges: DataFrame, sources: DataFrame) -> list[DataFrame]:
    """Run a breadth-first search from the sources and return one DataFrame per level."""
    levels = [
        as_table(
            sources.selectExpr(*_LABELLED_NODE_KEY, "0L AS hops", "node AS source")
        )
    ]
    while not levels[-1].isEmpty():
        candidates = (
            levels[-1]
            .join(symmetric_edges, _NODE_KEY)
            .groupBy("graph", "label", col("neighbour").alias("node"))
            .agg((F.min("hops") + 1).alias("hops"), F.min("source").alias("source"))
        )
        # Edges are undirected, so any visited neighbour is in one of the last two levels.
        visited = union_materialized(levels[-2:]).select(*_LABELLED_NODE_KEY)
        levels.append(
            as_table(candidates.join(visited, _LABELLED_NODE_KEY, "left_anti"))
        )
    return levels


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float, iterations: int
) -> DataFrame:
    """Compute each `node`'s PageRank `score` over a fixed number of iterations from uniform scores.

    The edges are partitioned once and cached; each iteration shuffles only the scores.

    Args:
        nodes: The distinct values of `node`.
        edges: Distinct pairs of `node` and `target`, each with a positive `weight`. A dangling
            node (one without outgoing edges) distributes its score evenly across all nodes.
    """
    transitions = _shares(nodes, edges).repartition("node", "salt").persist()
    try:
        contributions = transitions.filter("share = 0").selectExpr(
            "node", "salts", "0D AS received"
        )
        node_count = contributions.count() or 1
        score = lit(1 / node_count)
        for _ in range(iterations):
            salt = expr("explode(sequence(0, salts - 1)) AS salt")
            scores, observation = (
                contributions.select("node", salt, score.alias("score")),
                Observation(),
            )
            contributions = materialize(
                transitions.join(scores.hint("shuffle_hash"), ["node", "salt"])
                .groupBy(col("target").alias("node"))
                .agg(
                    F.max("salts").alias("salts"),
                    expr("sum(score * share) AS received"),
                )
                .observe(observation, F.sum("received").alias("total"))
            )
            # Scores sum to 1, so any mass not propagated along edges is redistributed uniformly.
            residual_mass = 1 - damping * (observation.get["total"] or 0)
            score = damping * col("received") + residual_mass / node_count
    finally:
        transitions.unpersist()
    return contributions.select("node", score.alias("score"))


def _shares(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each edge with its normalized weight (`share`), salted to limit the edges per task.

    Every node also gets a self-loop with a share of 0. This keeps nodes without incoming edges in
    the scores, and carries the number of salt buckets (`salts`) used for the node's outgoing edges.
    """
    salt_count = ceil(count("*") / task_rows(edges.sparkSession))
    totals = edges.groupBy("node").agg(
        F.sum("weight").alias("total"), salt_count.alias("salts")
    )
    salted_edges = skew_safe_join(edges, totals, ["node"]).selectExpr(
        "node", "pmod(hash(target), salts)", "target", "weight / total", "0"
    )
    self_loops = nodes.join(totals, "node", "left").selectExpr(
        "node", "0", "node", "0", "nvl(salts, 1)"
    )
    return materialize(
        salted_edges.union(self_loops).toDF("node", "salt", "target", "share", "salts")
    )
