import math
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.errors import PySparkException

from tallyhouse.llm import clustering, queries
from tests.llm.corpus import collect_rows


def create_vectors_df(spark, rows, partitions=3):
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    return df.selectExpr("*", "'mine' AS point", "'mine' AS cluster").repartition(
        partitions
    )


def nearest(point, centroids):
    distances = [
        sum((a - b) ** 2 for a, b in zip(point, centroid)) for centroid in centroids
    ]
    return distances.index(min(distances)), min(distances)


def reference_k_means(rows, dimensions, clusters, rounds=5, seed=0):
    """Run brute-force k-means using Python's exact integer arithmetic."""
    points = [
        (vec_id, [math.floor(256 * x) for x in vector])
        for vec_id, vector in rows
        if len(vector or ()) == dimensions
        and all(x is not None and math.isfinite(x) for x in vector)
    ]

    def sampling_key(row):
        return row[0] is None, sha256(f"{seed}:{row[0]}".encode()).hexdigest(), row[1]

    centroids = [point for _, point in sorted(points, key=sampling_key)[:clusters]]
    for _ in range(rounds):
        points_by_cluster = [[] for _ in centroids]
        for _, point in points:
            points_by_cluster[nearest(point, centroids)[0]].append(point)
        centroids = [
            [sum(values) // len(cluster_points) for values in zip(*cluster_points)]
            or centroid
            for cluster_points, centroid in zip(points_by_cluster, centroids)
        ]
    return [(vec_id, *nearest(point, centroids)) for vec_id, point in points], centroids


def assert_matches_reference(spark, rows, partitions=3, pivots=8, **kwargs):
    vectors_df = create_vectors_df(spark, rows, partitions)
    result = clustering.cluster_vectors(vectors_df, pivots=pivots, **kwargs)
    assignments, centroids = reference_k_means(rows, **kwargs)
    assert Counter(map(tuple, result.members.drop("n_measured").collect())) == Counter(
        assignments
    )
    summary = collect_rows(result.clusters.orderBy("cluster"))
    assert [row["centroid"] for row in summary] == centroids
    for row in summary:
        distances = [
            distance
            for _, cluster, distance in assignments
            if cluster == row["cluster"]
        ]
        assert (row["size"], row["inertia"]) == (len(distances), sum(distances))
    return result


@given(
    arrays(np.int64, (30, 2), elements=st.integers(-3, 3)),
    st.sampled_from([1, 100_000_007]),
    st.integers(1, 4),
)
@settings(database=None, deadline=None)
def test_pivot_bounds_never_prune_nearest_or_tied_centroid(points, scale, pivot_count):
    points = points * scale
    centroids = points[:9]
    pivots = clustering.select_farthest_points(points[9:], pivot_count)
    search = clustering.PivotSearch(centroids, pivots)
    cluster, distance, _ = search.nearest(
        points, clustering.pivot_distances(points, pivots)
    )
    expected = [nearest(point, centroids.tolist()) for point in points.tolist()]
    assert list(zip(cluster.tolist(), distance.tolist())) == expected


@pytest.mark.parametrize("partitions, pivots", [(1, 8), (5, 3)])
def test_well_separated_clusters_need_few_distance_computations(
    spark, partitions, pivots
):
    rng = np.random.default_rng(3)
    vectors = rng.normal(0, 5, (12, 6))[rng.integers(12, size=500)] + rng.normal(
        0, 0.1, (500, 6)
    )
    rows = list(enumerate(vectors.tolist()))
    params = dict(dimensions=6, clusters=20, rounds=3)
    result = assert_matches_reference(spark, rows, partitions, pivots, **params)
    assert result.members.groupBy().avg("n_measured").first()[0] < 5


def test_handles_invalid_vectors_ties_and_many_duplicates(spark):
    invalid = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [None, 1.0],
        [math.nan, 0.0],
        [0.0, -math.inf],
    ]
    valid = (
        [[0.0, 0.0]] * 10
        + [[-0.001 * n, float(n % 3)] for n in range(20)]
        + [[1e6, -1e6]]
    )
    rows = [
        *enumerate(invalid + valid),
        (9, [0.0, 0.0]),
        (9, [4.0, 4.0]),
        (None, [2.0, 2.0]),
    ]
    assert_matches_reference(spark, rows, dimensions=2, clusters=12, rounds=2, seed=7)


def test_handles_fewer_vectors_than_clusters_and_empty_input(spark):
    assert_matches_reference(
        spark, [(1, [0.5]), (None, [0.5]), (2, [9.0])], dimensions=1, clusters=5
    )
    assert_matches_reference(spark, [], dimensions=4, clusters=5)


def test_raises_when_vector_norm_is_too_large_for_exact_distances(spark):
    with pytest.raises(PySparkException, match="smaller scale"):
        clustering.cluster_vectors(
            create_vectors_df(spark, [(1, [1e30])]), dimensions=1, clusters=1
        )


def test_query_matches_reference_k_means_on_sample_data(spark, sample):
    rows = (
        queries.read_table(spark, sample, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    assignments, centroids = reference_k_means(rows, dimensions=64, clusters=40, seed=2)
    digests = [
        sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids
    ]
    inertia = Counter()
    for _, cluster, distance in assignments:
        inertia[cluster] += distance
    result_df = queries.embedding_clusters(spark, sample).drop("n_measured")
    assert sorted(map(tuple, result_df.collect())) == sorted(
        (vec_id, cluster, distance, inertia[cluster], inertia.total(), digests[cluster])
        for vec_id, cluster, distance in assignments
    )


def test_assigns_new_vectors_to_nearest_stored_centroid(spark, tmp_path):
    rng = np.random.default_rng(8)
    train_rows, new_rows = (
        list(enumerate((rng.integers(-4, 5, (60, 2)) / 2).tolist())) for _ in "ab"
    )
    result = clustering.cluster_vectors(
        create_vectors_df(spark, train_rows), dimensions=2, clusters=9, rounds=0
    )
    result.clusters.write.parquet(f"{tmp_path}/clusters")
    clusters_df = spark.read.parquet(f"{tmp_path}/clusters")
    centroids = [
        row["centroid"] for row in collect_rows(clusters_df.orderBy("cluster"))
    ]

    valid = new_rows + new_rows[:1]
    invalid = [(70, None), (71, [1.0]), (72, [math.nan, 0.0])]
    assignments_df = clustering.assign_vectors(
        create_vectors_df(spark, valid + invalid), clusters_df
    )
    assert Counter(map(tuple, assignments_df.drop("n_measured").collect())) == Counter(
        (vec_id, *nearest([int(256 * x) for x in vector], centroids))
        for vec_id, vector in valid
    )
    assert clustering.assign_vectors(
        create_vectors_df(spark, []), clusters_df
    ).isEmpty()
    with pytest.raises(ValueError, match="all the clusters"):
        clustering.assign_vectors(
            create_vectors_df(spark, new_rows), clusters_df.filter("cluster > 0")
        )
