import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.neighbours import build_index, search_index
from tallyhouse.llm.neighbours.graph import Graph
from tests.llm.corpus import collect_rows


def embeddings(spark, vectors, ids=None):
    columns = {
        "vec_id": pa.array(ids or range(len(vectors)), pa.int64()),
        "embedding": pa.array(vectors, pa.list_(pa.float32())),
    }
    return spark.createDataFrame(pa.table(columns)).selectExpr(
        "*", "7 shard", "'mine' vector"
    )


def collect_hits(results_df):
    hits = {}
    for row in collect_rows(results_df.orderBy("query_id", "rank")):
        hits.setdefault(row["query_id"], []).append((row["vec_id"], row["score"]))
        assert row["rank"] == len(hits[row["query_id"]])
    return hits


def compute_recall(hits, vectors):
    """Return mean recall@10 against brute force and check each score. IDs must be row indices."""
    recalls = []
    for query_id, neighbours in hits.items():
        distances = np.linalg.norm(
            vectors.astype(float) - vectors[query_id].astype(float), axis=1
        )
        distances[query_id] = np.inf
        ids, scores = map(list, zip(*neighbours))
        assert scores == pytest.approx(distances[ids], abs=1e-12) and scores == sorted(
            scores
        )
        recalls.append(np.isin(np.argsort(distances, kind="stable")[:10], ids).mean())
    return np.mean(recalls)


def test_recall_across_multiple_shards_and_blocks(spark):
    vectors = np.random.default_rng(0).normal(size=(4000, 48)).astype(np.float32)
    embeddings_df = embeddings(spark, vectors.tolist())
    index = build_index(embeddings_df, max_shard_rows=1500)
    assert index.count() == 4000 and index.select("shard").distinct().count() == 3
    hits = collect_hits(
        search_index(index, embeddings_df.filter("vec_id % 20 = 0"), block_rows=90)
    )
    assert len(hits) == 200 and compute_recall(hits, vectors) >= 0.97


def test_recall_with_tight_clusters_duplicate_vectors_and_outlier(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(8, 32))[rng.integers(8, size=2400)]
    vectors = (vectors + rng.normal(scale=0.01, size=vectors.shape)).astype(np.float32)
    vectors[::3], vectors[7] = vectors[0], 1e30
    embeddings_df = embeddings(spark, vectors.tolist())
    hits = collect_hits(
        search_index(
            build_index(embeddings_df), embeddings_df.filter("vec_id % 20 = 0")
        )
    )
    assert compute_recall(hits, vectors) >= 0.97
    assert hits[0] == [(duplicate_id, 0.0) for duplicate_id in range(3, 33, 3)]


def test_pruning_keeps_one_edge_per_direction_and_higher_alpha_keeps_long_edges():
    points = np.array([[0, 0], [1, 0], [2, 0], [0, 3], [30, 0]], np.float32)
    graph = Graph(points, np.empty((5, 0), int))
    candidates = np.array([[4, 3, 2, 1]])
    assert graph._prune(np.array([0]), candidates, 4, alpha=1.0).tolist() == [
        [1, 3, 5, 5]
    ]
    assert graph._prune(np.array([0]), candidates, 4, alpha=1.2).tolist() == [
        [1, 3, 4, 5]
    ]


def test_all_nodes_are_reachable_in_sparse_graph():
    points = np.random.default_rng(2).normal(size=(300, 16)).astype(np.float32)
    beam, _ = Graph.build(points, degree=1, beam_width=4, alpha=1.0).search(
        points[:1], 300
    )
    assert sorted(beam[0]) == list(range(300))


def test_handles_edge_case_rows_and_ties(spark):
    rows = [
        (0, [1, 0]),
        (9, [1, 1]),
        (5, [1, -1]),
        (5, [1, -1]),
        (6, [4, 4]),
        (6, [9, 9]),
        (1, None),
        (2, [0, 0]),
        (3, [1, None]),
        (4, [1, float("nan")]),
        (7, [float("-inf"), 0]),
        (8, []),
        (10, [1, 0, 0]),
        (None, [1, 0]),
    ]
    embeddings_df = embeddings(
        spark, [vector for _, vector in rows], [vec_id for vec_id, _ in rows]
    )
    hits = collect_hits(search_index(build_index(embeddings_df), embeddings_df))
    assert hits[0] == [(5, 1.0), (9, 1.0), (6, 5.0)]
    assert set(hits) == {0, 5, 6, 9}


def test_returns_self_match_when_exclude_self_is_false(spark):
    embeddings_df = embeddings(spark, [[1, 2]])
    assert collect_hits(
        search_index(build_index(embeddings_df), embeddings_df, exclude_self=False)
    ) == {0: [(0, 0.0)]}


def test_handles_empty_index_or_queries(spark):
    empty_df = embeddings(spark, [])
    single_row_df = embeddings(spark, [[1.0]])
    assert search_index(build_index(empty_df), single_row_df).isEmpty()
    assert search_index(build_index(single_row_df), empty_df).isEmpty()


def test_recall_on_sample_data(spark, data_dir):
    embeddings_table = pq.read_table(data_dir / "sf0.1/embeddings.parquet").sort_by(
        "vec_id"
    )
    hits = collect_hits(queries.nearest_neighbours(spark, str(data_dir / "sf0.1")))
    assert sorted(hits) == list(range(0, len(embeddings_table), 100))
    assert (
        compute_recall(hits, np.array(embeddings_table["embedding"].to_pylist()))
        >= 0.97
    )
