"""Test nearest-neighbour search against brute force."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from seismark.llm.neighbours import (
    KdTree,
    NeighbourIndex,
    chi_square_quantile,
    nearest_neighbours,
)
from tests.support import make_df, collect_tuples

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def table(spark, rows):
    return make_df(
        spark,
        VECTOR_SCHEMA,
        ({"vec_id": vec_id, "embedding": vector} for vec_id, vector in rows),
    )


def test_chi_square_quantiles():
    assert chi_square_quantile(0.95, 16) == pytest.approx(26.2962, abs=1e-4)
    assert chi_square_quantile(0.5, 1) == pytest.approx(0.4549, abs=1e-4)


def test_kd_tree_yields_all_points_in_distance_order():
    points = np.random.default_rng(0).normal(size=(3000, 3)).round(1)
    indices, distances = map(
        np.concatenate, zip(*KdTree(points).nearest_first(points[7]))
    )
    assert sorted(indices) == list(range(3000)) and np.all(np.diff(distances) >= 0)
    assert distances == pytest.approx(((points[indices] - points[7]) ** 2).sum(axis=1))


@pytest.mark.parametrize("shard_rows", [10_000, 900])
def test_recall_and_exact_scores(spark, shard_rows):
    rng = np.random.default_rng(0)
    vectors = (rng.normal(size=(4000, 64)) * rng.uniform(0.1, 9, (4000, 1))).astype(
        np.float32
    )
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    cosines = unit_vectors @ unit_vectors.T - 3 * np.eye(4000)
    df = table(spark, enumerate(vectors))
    actual = collect_tuples(
        nearest_neighbours(
            df, df.filter("vec_id % 50 = 0"), shard_rows=shard_rows, block_rows=50
        )
    )

    assert [row[:2] for row in actual] == [
        (query, rank) for query in range(0, 4000, 50) for rank in range(1, 6)
    ]
    assert [score for *_, score in actual] == pytest.approx(
        [cosines[query, neighbour] for query, _, neighbour, _ in actual], abs=1e-14
    )
    assert (
        np.mean(
            [
                neighbour in np.argsort(-cosines[query])[:5]
                for query, _, neighbour, _ in actual
            ]
        )
        >= 0.9
    )


def test_fraction_of_shards_probed_decreases_as_clustered_data_grows(
    spark, monkeypatch
):
    probed_fractions = []
    original_visits = NeighbourIndex.visits

    def record_visits(index, queries_df, limit):
        visits_df = original_visits(index, queries_df, limit)
        if limit is not None:
            probed_fractions.append(
                visits_df.count() / queries_df.count() / index.parts.sum()
            )
        return visits_df

    monkeypatch.setattr(NeighbourIndex, "visits", record_visits)
    for count in (1000, 16_000):
        rng = np.random.default_rng(0)
        vectors = rng.normal(size=(count // 100, 32))[
            rng.integers(count // 100, size=count)
        ]
        vectors = (vectors + rng.normal(0, 0.15, vectors.shape)).astype(np.float32)
        unit_vectors, df = vectors / np.linalg.norm(
            vectors, axis=1, keepdims=True
        ), table(spark, enumerate(vectors))
        actual = collect_tuples(
            nearest_neighbours(df, df.filter("vec_id % 50 = 0"), shard_rows=300)
        )
        hits = sum(
            neighbour in np.argsort(-(unit_vectors @ unit_vectors[query]))[:6]
            for query, _, neighbour, _ in actual
        )
        assert hits >= 0.9 * 5 * count / 50
    assert probed_fractions[1] < probed_fractions[0] / 2


def test_breaks_ties_between_duplicate_vectors_by_lowest_id(spark):
    df = table(spark, [(vec_id, [0.3, -0.7, 0.1]) for vec_id in range(2000, 0, -1)])
    result_df = nearest_neighbours(df, df.filter("vec_id = 2"), 3, shard_rows=700)
    assert collect_tuples(result_df, "rank", "vec_id") == [(1, 1), (2, 3), (3, 4)]


def test_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [0.0, 2.0]),
        (1, [0.0, 2.0]),
        (2, [1.0, 0.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    df = table(spark, [*valid_rows, *enumerate(invalid_vectors, 10)]).withColumns(
        {"score": F.lit("x"), "shard": F.lit("x")}
    )
    assert collect_tuples(nearest_neighbours(df, df)) == [
        (0, 1, 1, 0.0),
        (1, 1, 0, 0.0),
    ]
    assert collect_tuples(nearest_neighbours(df.limit(0), df)) == []
