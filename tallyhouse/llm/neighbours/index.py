"""Build and search a nearest neighbour index over a table with `vec_id` and `embedding` columns.

Vectors are hash-partitioned into shards by id, so shards are balanced regardless of the data, and
each shard has its own graph. Queries are run against every shard in blocks of bounded size.

A row is ignored if its id is null, or if its vector is null, all zeros, or contains a null or
non-finite component. Duplicate ids are deduplicated by keeping the lexicographically smallest
vector. Only vectors of the same dimension are compared.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, row_number, size, xxhash64

from tallyhouse.llm.neighbours.graph import BATCH_SIZE, Frame, Graph
from tallyhouse.llm.support import arrays
from tallyhouse.llm.support.frames import stored

_HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def build_index(
    embeddings: DataFrame,
    *,
    degree: int = 32,
    beam_width: int = 64,
    alpha: float = 1.2,
    max_shard_rows: int = 32_768,
) -> DataFrame:
    """Index all valid vectors. The result is a plain DataFrame that can be saved and reloaded.

    Args:
        embeddings: The vectors to index.
        degree: The maximum number of neighbours a node keeps when pruned.
        beam_width: The beam width used to search for candidate neighbours.
        alpha: The pruning relaxation factor; must be at least 1.
        max_shard_rows: The target shard size. Tables with under a million rows use smaller shards
            so that the build still runs in parallel.

    Returns:
        One row per `dimension`, `shard` and `node`, with the node's `vector`, its `neighbours` and
        the sorted `vec_ids` that share the vector.
    """
    if min(degree, beam_width, alpha, max_shard_rows) < 1:
        raise ValueError(
            "degree, beam_width, alpha and max_shard_rows must be at least 1."
        )
    num_rows = embeddings.count()
    num_shards = max(
        1, math.ceil(num_rows / max_shard_rows), math.ceil(math.sqrt(num_rows) / 32)
    )
    vectors_df = _filter_valid_vectors(embeddings).withColumn(
        "shard", pmod(xxhash64("vec_id"), lit(num_shards))
    )

    def build_graph(shard: pa.Table) -> pa.Table:
        return _build_shard(shard.sort_by("vec_id"), degree, beam_width, alpha)

    index_schema = (
        "dimension int, shard bigint, node int, vec_ids array<bigint>,"
        f" vector {vectors_df.schema['vector'].dataType.simpleString()}, neighbours array<int>"
    )
    # Shards are small but compute-heavy, so fix the partition count to prevent AQE coalescing.
    partitioned_df = vectors_df.repartition(4 * num_shards, "dimension", "shard")
    return stored(
        partitioned_df.groupBy("dimension", "shard").applyInArrow(
            build_graph, index_schema
        )
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    *,
    beam_width: int = 128,
    exclude_self: bool = True,
    block_rows: int = 32_768,
) -> DataFrame:
    """Find the approximate `k` nearest neighbours of each query by Euclidean distance.

    Args:
        index: The result of `build_index`.
        queries: Query vectors with `vec_id` and `embedding` columns.
        k: The number of neighbours per query. Fewer are returned only if fewer are available.
        beam_width: The beam width for each shard's search; larger values improve recall.
        exclude_self: Whether to exclude the indexed vector with the same id as the query.
        block_rows: The target number of queries that one task runs against a shard.

    Returns:
        `query_id`, a 1-based `rank`, `vec_id` and `score`, the double-precision distance between
        the original vectors. Ties are broken by the smaller id.
    """
    num_shards = 1 + (index.agg(F.max("shard")).first()[0] or 0)
    num_blocks = max(1, math.ceil(queries.count() / block_rows))
    replicated_queries = _filter_valid_vectors(queries).withColumns(
        {
            "block": pmod(xxhash64("vec_id"), lit(num_blocks)),
            "shard": expr(f"explode(sequence(0L, {num_shards - 1}L))"),
        }
    )
    replicated_index = index.withColumn(
        "block", expr(f"explode(sequence(0L, {num_blocks - 1}L))")
    )

    def search_block(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(query_block) or not len(shard):
            return _HITS_SCHEMA.empty_table()
        return _search_shard(
            query_block, shard.sort_by("node"), k + exclude_self, beam_width
        )

    group_keys = ["dimension", "shard", "block"]
    grouped_queries, grouped_index = (
        df.repartition(num_shards * num_blocks, *group_keys).groupBy(*group_keys)
        for df in (replicated_queries, replicated_index)
    )
    hits_df = grouped_queries.cogroup(grouped_index).applyInArrow(
        search_block, "query_id bigint, vec_id bigint, score double"
    )
    if exclude_self:
        hits_df = hits_df.filter("vec_id != query_id")
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return hits_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    return (
        embeddings.selectExpr("bigint(vec_id) AS vec_id", "embedding AS vector")
        .filter("vec_id IS NOT NULL AND exists(vector, x -> x != 0)")
        .filter("forall(vector, x -> abs(x) < double('inf'))")
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
        .withColumn("dimension", size("vector"))
    )


def _to_matrix(table: pa.Table) -> np.ndarray:
    values = table["vector"].combine_chunks().flatten().to_numpy()
    return values.astype(np.float64).reshape(len(table), -1)


def _build_shard(
    shard: pa.Table, degree: int, beam_width: int, alpha: float
) -> pa.Table:
    # Deduplicate identical vectors into one node so they do not fill each other's neighbour lists.
    vectors, first_indices, inverse = np.unique(
        _to_matrix(shard), axis=0, return_index=True, return_inverse=True
    )
    num_nodes = len(vectors)
    points = Frame.of(vectors).points(vectors)
    order = np.random.default_rng(0).permutation(num_nodes)
    medoid = np.square(points[order]).sum(axis=1).argmin()
    order[[0, medoid]] = order[[medoid, 0]]
    neighbours = Graph.build(points[order], degree, beam_width, alpha).neighbours

    node_ids = np.argsort(order)[inverse]
    row_order = np.argsort(node_ids, kind="stable")
    edge_sources, edge_slots = np.nonzero(neighbours != num_nodes)
    nodes = shard.take(first_indices[order])
    return pa.table(
        {
            "dimension": nodes["dimension"],
            "shard": nodes["shard"],
            "node": np.arange(num_nodes, dtype=np.int32),
            "vec_ids": arrays.to_list_array(
                node_ids[row_order], shard["vec_id"].to_numpy()[row_order], num_nodes
            ),
            "vector": nodes["vector"],
            "neighbours": arrays.to_list_array(
                edge_sources, neighbours[edge_sources, edge_slots], num_nodes
            ),
        }
    )


def _search_shard(
    query_block: pa.Table, shard: pa.Table, k: int, beam_width: int
) -> pa.Table:
    """Find each query's `k` nearest nodes and return the `k` smallest vector ids of each node."""
    vectors, num_nodes = _to_matrix(shard), len(shard)
    scaler = Frame.of(vectors)
    graph = Graph(
        scaler.points(vectors),
        _build_neighbour_table(shard["neighbours"].combine_chunks()),
    )
    vec_ids = pc.list_slice(shard["vec_ids"].combine_chunks(), 0, k)
    min_ids = pc.list_element(vec_ids, 0).to_numpy()
    hits = []
    for start in range(0, len(query_block), BATCH_SIZE):
        batch = query_block[start : start + BATCH_SIZE]
        queries = _to_matrix(batch)
        # Every node is reachable, so capping the beam at the shard size leaves no empty slots.
        beam, _ = graph.search(
            scaler.points(queries), min(num_nodes, max(beam_width, k))
        )
        distances = np.array(
            [
                np.linalg.norm(vectors[nodes] - query, axis=1)
                for query, nodes in zip(queries, beam)
            ]
        )
        top_k = np.lexsort((min_ids[beam], distances))[:, :k]
        hit_ids = vec_ids.take(np.take_along_axis(beam, top_k, axis=1).ravel())
        parent_indices = hit_ids.value_parent_indices().to_numpy()
        scores = np.take_along_axis(distances, top_k, axis=1).ravel()[parent_indices]
        query_ids = batch["vec_id"].take(parent_indices // top_k.shape[1])
        hits.append(
            pa.table([query_ids, hit_ids.flatten(), scores], schema=_HITS_SCHEMA)
        )
    return pa.concat_tables(hits)


def _build_neighbour_table(adjacency: pa.ListArray) -> np.ndarray:
    degrees = adjacency.value_lengths().to_numpy()
    table = np.full((len(adjacency), max(1, degrees.max())), len(adjacency), np.int32)
    table[np.arange(table.shape[1]) < degrees[:, None]] = adjacency.flatten().to_numpy()
    return table
