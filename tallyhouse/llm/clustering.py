"""Exact integer k-means, using a pivot table to prune distance computations.

Vectors are quantized to integers, so sums, ties and results are independent of row order and
partitioning. The distances from each vector to a few fixed pivots are materialized once. By the
triangle inequality, the difference between a vector's and a centroid's distances to any pivot is a
lower bound on the distance between them. Each iteration visits centroids in ascending order of this
bound and stops once it exceeds the best distance so far (LAESA; Micó, Oncina and Vidal, 1994). The
result is identical to a brute-force search.

Each iteration scans the materialized table and shuffles only one partial sum per task and centroid,
regardless of cluster size.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    col,
    concat,
    expr,
    floor,
    forall,
    lit,
    posexplode,
    sha2,
    size,
    transform,
)

from tallyhouse.llm.support.frames import stored

MAX_VECTOR_NORM = 1.5e9
"""Maximum norm of a quantized vector, chosen so that squared distances fit in 64 bits."""

# Relative margin subtracted from the lower bounds; far larger than their floating-point error.
_ROUNDING_TOLERANCE = 1e-12
_BOUNDS_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class ClusteringResult:
    """The result of `cluster_vectors`.

    Attributes:
        members: One row per vector, with `vec_id`, `cluster`, the squared `distance` to its
            centroid, and `n_measured`, the number of exact distances computed in the final
            assignment.
        clusters: One row per `cluster`, with `centroid`, `size` and `inertia` (the sum of its
            members' squared distances).
    """

    members: DataFrame
    clusters: DataFrame


def cluster_vectors(
    vectors: DataFrame,
    *,
    dimensions: int,
    clusters: int,
    rounds: int = 5,
    scale: int = 256,
    pivots: int = 8,
    seed: int = 0,
) -> ClusteringResult:
    """Run k-means on the `embedding` column, quantizing each component x to floor(scale * x).

    The initial centroids are the vectors with the smallest SHA-256 of `<seed>:<vec_id>`, in that
    order; duplicate ids are ordered by vector, and null ids sort last. Each iteration assigns every
    vector to its nearest centroid, breaking ties by lowest cluster id, and updates each non-empty
    cluster's centroid to the floor of its mean. A final assignment follows the last iteration.

    Vectors that are null, have the wrong dimension, or contain a null or non-finite component are
    dropped. Rows are not deduplicated. With fewer vectors than `clusters`, each vector seeds one
    cluster, so empty input gives empty results. A quantized vector whose norm exceeds
    `MAX_VECTOR_NORM` raises an error.

    Args:
        vectors: DataFrame with `vec_id` and `embedding`. Other columns are ignored.
        dimensions: Number of components per vector.
        clusters: Number of centroids. All are held in memory on the driver and in every task.
        rounds: Maximum number of iterations.
        scale: Quantization scale factor.
        pivots: Number of pivot distances stored per vector. Affects performance, not the result.
        seed: Seed for centroid initialization.
    """
    if min(dimensions, clusters, scale, pivots) < 1 or rounds < 0:
        raise ValueError(
            "rounds must not be negative, and all other numbers must be positive."
        )
    points = _quantize_vectors(vectors, dimensions, scale)
    centroids = _init_centroids(points, clusters, seed).reshape(-1, dimensions)
    pivot_points = select_farthest_points(centroids, pivots)
    pivot_table = _build_pivot_table(points, pivot_points)
    for _ in range(rounds):
        previous = centroids
        centroids = _update_centroids(pivot_table, PivotSearch(centroids, pivot_points))
        if np.array_equal(previous, centroids):
            break
    members = stored(
        _assign_clusters(pivot_table, PivotSearch(centroids, pivot_points))
    )
    return ClusteringResult(members, _summarize_clusters(members, centroids))


def assign_vectors(
    vectors: DataFrame, clusters: DataFrame, *, scale: int = 256, pivots: int = 8
) -> DataFrame:
    """Assign new vectors to the `clusters` of a previous run without updating the centroids.

    The result has the schema of `ClusteringResult.members` and requires no shuffle. Invalid
    vectors, duplicate rows and ties are handled as in `cluster_vectors`. `scale` must match the
    previous run.

    Raises:
        ValueError: If `clusters` is empty or its ids are not consecutive from 0.
    """
    if min(scale, pivots) < 1:
        raise ValueError("scale and pivots must be positive.")
    centroid_table = clusters.select("cluster", "centroid").toArrow().sort_by("cluster")
    if len(centroid_table) == 0 or centroid_table["cluster"].to_pylist() != list(
        range(len(centroid_table))
    ):
        raise ValueError("Give all the clusters of one run, each once.")
    centroids = _to_matrix(centroid_table["centroid"].combine_chunks())
    pivot_points = select_farthest_points(centroids, pivots)
    pivot_table = _build_pivot_table(
        _quantize_vectors(vectors, centroids.shape[1], scale), pivot_points
    )
    return _assign_clusters(pivot_table, PivotSearch(centroids, pivot_points))


class PivotSearch:
    """Nearest-centroid search that prunes candidates using precomputed pivot distances."""

    def __init__(self, centroids: np.ndarray, pivots: np.ndarray):
        self.centroids = centroids
        self._to_pivots = pivot_distances(centroids, pivots)

    def lower_bounds(self, pivot_dists: np.ndarray) -> np.ndarray:
        """Return a lower bound on the distance from each vector to each centroid."""
        bounds = np.zeros((len(pivot_dists), len(self.centroids)))
        for vector_dists, centroid_dists in zip(pivot_dists.T, self._to_pivots.T):
            np.maximum(
                bounds, np.abs(vector_dists[:, None] - centroid_dists), out=bounds
            )
        return bounds - _ROUNDING_TOLERANCE * (
            pivot_dists.max(axis=1, keepdims=True) + self._to_pivots.max()
        )

    def nearest(
        self, points: np.ndarray, pivot_dists: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each vector's cluster, squared distance and number of distances computed."""
        bounds = self.lower_bounds(pivot_dists)
        labels, n_measured = np.zeros((2, len(points)), np.int32)
        best_dists = np.full(len(points), np.iinfo(np.int64).max)
        active = np.arange(len(points))
        for next_candidates in np.argsort(bounds, axis=1).T:
            within_bound = bounds[active, next_candidates[active]] <= np.sqrt(
                best_dists[active]
            )
            active = active[within_bound]
            if len(active) == 0:
                break
            candidates = next_candidates[active]
            current_best = best_dists[active]
            dists = _squared_norms(points[active] - self.centroids[candidates])
            is_better = (dists < current_best) | (dists == current_best) & (
                candidates < labels[active]
            )
            best_dists[active[is_better]], labels[active[is_better]] = (
                dists[is_better],
                candidates[is_better],
            )
            n_measured[active] += 1
        return labels, best_dists, n_measured

    def over(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Yield each chunk of the pivot table with its vectors and their `nearest` results."""
        chunk_size = max(_BOUNDS_PER_BATCH // max(len(self.centroids), 1), 1)
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                chunk = batch.slice(start, chunk_size)
                points = _to_matrix(chunk["point"])
                yield chunk, points, self.nearest(
                    points, _to_matrix(chunk["to_pivots"])
                )


def pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance from each point to each pivot."""
    squared_dists = [_squared_norms(points - pivot) for pivot in pivots]
    return np.sqrt(squared_dists).reshape(len(pivots), len(points)).T


def select_farthest_points(points: np.ndarray, count: int) -> np.ndarray:
    """Select up to `count` distinct points by farthest-first traversal from the first point."""
    selected = []
    min_dists = np.full(len(points), np.inf)
    while len(selected) < count and min_dists.any():
        selected.append(min_dists.argmax())
        min_dists = np.minimum(min_dists, _squared_norms(points - points[selected[-1]]))
    return points[selected]


def _squared_norms(points: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", points, points)


def _to_matrix(list_array: pa.ListArray) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    offsets = matrix.shape[1] * np.arange(len(matrix) + 1, dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def _quantize_vectors(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    embedding = col("embedding").cast("array<double>")
    # Spark orders NaN above infinity, so a single comparison rejects both.
    is_finite = forall(embedding, lambda x: F.abs(x) < float("inf"))
    valid_vectors = vectors.filter((size(embedding) == dimensions) & is_finite)
    point = transform(embedding, lambda x: floor(x * scale))
    return valid_vectors.select("vec_id", point.alias("point"))


def _init_centroids(points: DataFrame, count: int, seed: int) -> np.ndarray:
    sample_key = sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256)
    keyed_points = points.select(sample_key.alias("draw"), "point")
    sampled_rows = keyed_points.orderBy(asc_nulls_last("draw"), "point").take(count)
    return np.array([row.point for row in sampled_rows], np.int64)


def _build_pivot_table(points: DataFrame, pivots: np.ndarray) -> DataFrame:
    @arrow_udf("array<double>")
    def pivot_distances_udf(list_array: pa.Array) -> pa.Array:
        batch = _to_matrix(list_array)
        if _squared_norms(batch.astype(float)).max() > MAX_VECTOR_NORM**2:
            raise ValueError(
                "A vector is too long for exact distances; choose a smaller scale."
            )
        return _to_list_array(pivot_distances(batch, pivots))

    return stored(points.withColumn("to_pivots", pivot_distances_udf("point")))


def _update_centroids(pivot_table: DataFrame, search: PivotSearch) -> np.ndarray:
    """Run one k-means iteration and return the updated centroids."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros_like(search.centroids)
        sizes = np.zeros(len(search.centroids), np.int64)
        for _, points, (labels, _, _) in search.over(batches):
            np.add.at(sums, labels, points)
            sizes += np.bincount(labels, minlength=len(sizes))
        non_empty = np.flatnonzero(sizes)
        yield pa.record_batch(
            {
                "cluster": non_empty,
                "size": sizes[non_empty],
                "sums": _to_list_array(sums[non_empty]),
            }
        )

    means = (
        pivot_table.select("point", "to_pivots")
        .mapInArrow(
            compute_partial_sums, "cluster bigint, size bigint, sums array<bigint>"
        )
        .select("cluster", "size", posexplode("sums").alias("component", "total"))
        .groupBy("cluster", "component")
        .agg(
            expr("sum(CAST(total AS decimal(28))) AS total"),
            F.sum("size").alias("size"),
        )
        .selectExpr("cluster", "component", "(total - pmod(total, size)) DIV size")
    )
    cluster, component, mean = (column.to_numpy() for column in means.toArrow().columns)
    centroids = search.centroids.copy()
    centroids[cluster, component] = mean
    return centroids


def _assign_clusters(pivot_table: DataFrame, search: PivotSearch) -> DataFrame:
    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, _, assignments in search.over(batches):
            yield pa.record_batch([chunk["vec_id"], *assignments], column_names)

    output_template = pivot_table.selectExpr(
        "vec_id", "0 AS cluster", "0L AS distance", "0 AS n_measured"
    )
    column_names = output_template.columns
    return pivot_table.mapInArrow(assign_partition, output_template.schema.toNullable())


def _summarize_clusters(members: DataFrame, centroids: np.ndarray) -> DataFrame:
    cluster_ids = np.arange(len(centroids), dtype=np.int32)
    centroid_table = pa.table(
        {"cluster": cluster_ids, "centroid": _to_list_array(centroids)}
    )
    cluster_stats = members.groupBy("cluster").agg(
        F.count("*").alias("size"), F.sum("distance").alias("inertia")
    )
    return (
        members.sparkSession.createDataFrame(centroid_table)
        .join(cluster_stats, "cluster", "left")
        .fillna(0)
    )
