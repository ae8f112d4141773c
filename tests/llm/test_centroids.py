"""Bounded k-means against the plain method, on vectors made up for the tests."""

import numpy as np
import pytest

from logsieve.llm import centroids


def plain(vectors, start, rounds):
    now = np.array(start, object)
    measure = lambda: (((vectors[:, None] - now[None]) ** 2).sum(axis=2)).astype(object)
    for _ in range(rounds):
        nearest = [min(range(len(now)), key=lambda k: (d[k], k)) for d in measure()]
        for k in set(nearest):
            own = vectors[[i for i, n in enumerate(nearest) if n == k]]
            now[k] = own.sum(axis=0) // len(own)
    return [min((x, k) for k, x in enumerate(d)) for d in measure()], now


@pytest.mark.parametrize("size", [3, 200, 1 << 26])
def test_clusters_equal_the_plain_method(spark, size):
    rng = np.random.default_rng(4)
    groups = rng.integers(-size, size, (6, 5))
    vectors = np.clip(groups[rng.integers(0, 6, 700)] + rng.integers(-size // 8 - 1, size // 8 + 2, (700, 5)), -size, size).astype(object)
    start = vectors[[0, 1, 2, 3, 4, 5, 5, 6]].tolist()      # one centroid twice: ties go to the first
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, v array<long>")
    found, now = centroids.cluster_vectors(df, start, 4)
    got = found.collect()
    want, means = plain(vectors, start, 4)
    assert {r.id: (r.distance, r.cluster) for r in got} == dict(enumerate(want))
    assert (now == means).all()
    if size == 200:
        assert sum(r.measured for r in got) < 350       # the bounds spare most vectors


def test_no_vector_of_a_sphere_comes_nearer_than_told():
    rng = np.random.default_rng(1)
    for _ in range(200):
        before, after = rng.normal(size=(2, 4, 3))
        radius = rng.random(4) * 2
        told = centroids.loosening(before, after, radius)
        for i in range(4):
            x = rng.normal(size=(300, 3))
            x = before[i] + x / np.linalg.norm(x, axis=1)[:, None] * radius[i] * rng.random((300, 1)) ** 0.2
            for j in {0, 1, 2, 3} - {i}:
                nearer = np.linalg.norm(x - before[j], axis=1) - np.linalg.norm(x - after[j], axis=1)
                assert nearer.max() <= told[i] + 1e-9
        assert (told <= np.linalg.norm(after - before, axis=1).max() + 1e-9).all()


def test_unusable_vectors_take_no_part(spark, tmp_path):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.5] * 64), (2, None), (3, [nan] + [0.0] * 63), (4, [inf] * 64), (5, [0.1] * 63), (6, [None] * 64), (7, [1e30] * 64), (8, [-0.001] * 64)]
    schema = "vec_id long, embedding array<double>"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "embeddings.parquet"))
    got = {r.vec_id: (r.distance, r.inertia) for r in centroids.cluster_embeddings(spark, str(tmp_path)).collect()}
    assert got == {1: (0, 0), 8: (0, 0)}
    assert centroids.whole_vectors(spark.createDataFrame(rows[-1:], schema), "vec_id", "embedding").first().v == [-1] * 64
    spark.createDataFrame([], schema).write.parquet(str(tmp_path / "none/embeddings.parquet"))
    assert centroids.cluster_embeddings(spark, str(tmp_path / "none")).collect() == []
