"""Test single-task and iterative-join graph algorithms against brute-force results."""

from collections import Counter
from random import Random

import pytest

from tallyhouse.plans import in_task
from tallyhouse.plans.graphs import connected_components, find_nearest_sources
from tallyhouse.plans.skew import TASK_ROWS_SETTING
from tallyhouse.queries.chat import chat_influence_rank
from tests.support import read_tables, values

EDGE_SCHEMA = "graph string, low bigint, high bigint"
PARAMETRIZE_BOTH_PLANS = pytest.mark.parametrize("task_rows", [10, 10000])


def compute_distances(edges, graph, start):
    distances, hops = {start: 0}, 0
    while hops in distances.values():
        for edge_graph, *endpoints in edges:
            for node, neighbor in (endpoints, endpoints[::-1]):
                if edge_graph == graph and distances.get(node) == hops:
                    distances.setdefault(neighbor, hops + 1)
        hops += 1
    return distances


@PARAMETRIZE_BOTH_PLANS
def test_connected_components_of_chain_star_and_pair(spark, settings, task_rows):
    settings(TASK_ROWS_SETTING, task_rows)
    chain = Random(0).sample(range(2**33, 2**33 + 60), 60)
    edges = [("big", min(pair), max(pair)) for pair in zip(chain, chain[1:])]
    edges += [("big", leaf, 99) for leaf in range(-5, 20)] + [("small", 1, 2)]
    nodes = sorted({(graph, node) for graph, *endpoints in edges for node in endpoints})
    result_df = connected_components(spark.createDataFrame(edges, EDGE_SCHEMA))
    assert values(result_df, "graph", "node", "component") == [
        (graph, node, min(compute_distances(edges, graph, node)))
        for graph, node in nodes
    ]


@PARAMETRIZE_BOTH_PLANS
def test_nearest_sources_breaks_ties_by_lowest_source_id(spark, settings, task_rows):
    settings(TASK_ROWS_SETTING, task_rows)
    rng = Random(1)
    edges = sorted({("big", *sorted(rng.sample(range(40), 2))) for _ in range(60)})
    edges += [("no sources", 1, 2)]
    sources = [
        ("big", label, node) for label in (1, 2) for node in rng.sample(range(45), 4)
    ]
    sources += [("no edges", 1, 7)]
    nearest = {}
    for graph, label, source in sources:
        for node, hops in compute_distances(edges, graph, source).items():
            key = (graph, label, node)
            nearest[key] = min(nearest.get(key, (hops, source)), (hops, source))
    result_df = find_nearest_sources(
        spark.createDataFrame(edges, EDGE_SCHEMA),
        spark.createDataFrame(sources, "graph string, label bigint, node bigint"),
    )
    assert values(result_df, *result_df.columns) == sorted(
        key + match for key, match in nearest.items()
    )


def test_small_graph_with_many_labels_is_searched_in_batches(
    spark, settings, monkeypatch
):
    settings(TASK_ROWS_SETTING, 100)
    find_nearest = in_task.find_nearest

    def find_nearest_with_row_limit(edges, sources):
        result = find_nearest(edges, sources)
        return result if len(result) <= 100 else result[:0]

    monkeypatch.setattr(in_task, "find_nearest", find_nearest_with_row_limit)
    chain_df = spark.range(19).selectExpr("'g' AS graph", "id AS low", "id + 1 AS high")
    sources_df = spark.range(30).selectExpr("'g' AS graph", "id AS label", "0L AS node")
    assert (
        find_nearest_sources(chain_df, sources_df).filter("hops = node").count()
        == 20 * 30
    )


@pytest.mark.parametrize("tables", ["sample", "rough"])
def test_influence_rank_matches_twenty_pagerank_iterations(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    players, weights = set(), Counter()
    for message in read_tables(input_dir)["messages"]:
        sender = message["sender"]
        likers = set((message["interactions"] or {}).get("likes") or []) - {None}
        players |= likers | {sender} - {None}
        weights.update(
            (liker, sender) for liker in likers if sender not in (None, liker)
        )
    out_weights = Counter()
    for (liker, _), weight in weights.items():
        out_weights[liker] += weight
    scores = dict.fromkeys(players, 1 / len(players))
    for _ in range(20):
        dangling_mass = sum(
            scores[player] for player in players if not out_weights[player]
        )
        contributions = dict.fromkeys(players, dangling_mass / len(players))
        for (liker, sender), weight in weights.items():
            contributions[sender] += scores[liker] * weight / out_weights[liker]
        scores = {
            player: 0.15 / len(players) + 0.85 * contributions[player]
            for player in players
        }
    assert dict(chat_influence_rank(spark, input_dir).collect()) == pytest.approx(
        scores, rel=1e-10
    )
