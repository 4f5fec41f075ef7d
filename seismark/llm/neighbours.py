"""Approximate nearest neighbour search by cosine similarity, using stable random projections and a kd-tree.

Vectors are L2-normalized, so Euclidean distance and cosine similarity give the same ranking, and projected
onto m Gaussian directions. A squared projected distance is then the true squared distance times a
chi-square variable with m degrees of freedom. The kd-tree yields candidates in order of projected distance,
and each is rescored on its original vector. The search terminates early once any row closer than the
current k-th best would already have been seen, with the requested confidence.

The top levels of the tree are fitted on a sample, and the resulting cells partition all rows into shards.
Each query probes its own cell first. The same termination test then prunes the cells that are unlikely to
improve the result. Each task processes one shard and one block of queries, regardless of data skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seismark.llm.arrays import ranges
from seismark.llm.frames import deduplicate_by_id, materialize
from seismark.operators.keys import join_lookup

_LEAF_ROWS = 64
_INITIAL_STEP_SIZE = 128
_SAMPLES_PER_CELL = 16

# Prevents identical vectors from being missed due to floating-point error in their projections.
_TOLERANCE = 1e-9


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    *,
    confidence: float = 0.97,
    projections: int = 16,
    shard_rows: int = 16_384,
    block_rows: int = 16_384,
    sample_rows: int = 65_536,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return the approximate top ``k`` per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    The score is the double-precision cosine similarity of the original vectors, and the smaller id wins ties.
    Each true neighbour is found with probability at least ``confidence``. A query is compared with vectors of
    the same dimension, excluding the one with its own id, and returns all of them if there are fewer than ``k``.
    Rows with a null id are ignored, as are vectors that are null, zero, or contain a null or non-finite value.
    Rows are deduplicated by id, and other columns are dropped. The top levels of the tree are fitted
    on at most ``sample_rows`` rows, sampled by a hash of their id.
    """
    if k < 1 or projections < 1 or not 0 < confidence < 1:
        raise ValueError(
            "k and the projections must be positive, and the confidence between 0 and 1"
        )
    index = NeighbourIndex.of(
        _select_valid_vectors(vectors, id_column, vector_column),
        projections,
        shard_rows,
        sample_rows,
    )
    chi2_limit = chi_square_quantile(confidence, projections)
    return index.search(
        _select_valid_vectors(queries, id_column, vector_column),
        k,
        chi2_limit,
        block_rows,
    )


@dataclass(frozen=True)
class NeighbourIndex:
    """``rows`` sharded by ``cell`` and ``part``, with the id, bounding box and part count of each non-empty cell.

    There is at most one cell per 16 sampled rows, so the bounding boxes are small enough to ship in task closures.
    A cell that exceeds the shard size, such as one full of duplicates, is hash-partitioned into parts by id.
    """

    rows: DataFrame
    projections: int
    cells: np.ndarray
    parts: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(
        cls, rows: DataFrame, projections: int, shard_rows: int, sample_rows: int
    ) -> NeighbourIndex:
        target_cells = min(
            math.ceil(rows.count() / shard_rows), sample_rows // _SAMPLES_PER_CELL
        )
        projected = _with_projection(rows, projections)
        sample = (
            projected.select(F.xxhash64("id").alias("turn"), "point")
            .orderBy("turn")
            .limit(sample_rows)
        )
        split_dims, split_values = _fit_top_splits(
            _points(sample.toArrow()["point"].combine_chunks(), projections),
            target_cells,
        )

        def assign_cells(column: pa.Array) -> pa.Array:
            points = _points(column, projections)
            node = np.ones(len(column), np.int64)
            while len(node) and node[0] < len(split_values):
                node = 2 * node + (
                    points[np.arange(len(node)), split_dims[node]] > split_values[node]
                )
            return pa.array(node)

        assigned = materialize(
            projected.withColumn("cell", F.arrow_udf(assign_cells, "long")("point")),
            "cells",
        )
        low, high = (
            F.array(*(agg_fn(F.col("point")[dim]) for dim in range(projections)))
            for agg_fn in (F.min, F.max)
        )
        cell_stats = assigned.groupBy("cell").agg(
            F.ceil(F.count("*") / shard_rows).alias("parts"),
            low.alias("low"),
            high.alias("high"),
        )
        cell_stats = materialize(cell_stats, "boxes")
        with_part_counts = assigned.drop("point").join(
            F.broadcast(cell_stats.select("cell", "parts")), "cell"
        )
        cells, parts, low, high = (
            column.combine_chunks()
            for column in cell_stats.toArrow().sort_by("cell").columns
        )
        return cls(
            with_part_counts.withColumn("part", F.pmod(F.xxhash64("id"), "parts")).drop(
                "parts"
            ),
            projections,
            cells.to_numpy(),
            parts.to_numpy(),
            _points(low, projections),
            _points(high, projections),
        )

    def search(
        self, queries: DataFrame, k: int, chi2_limit: float, block_rows: int
    ) -> DataFrame:
        """Return the top ``k`` per query, probing its home shard and then any shards not pruned by ``chi2_limit``."""
        projected = _with_projection(queries, self.projections).withColumn(
            "floor", F.lit(-math.inf)
        )
        home_probes = materialize(self.visits(projected, None), "home-visits")
        home_matches = materialize(
            self._verified(home_probes, k, chi2_limit, block_rows), "near"
        )
        min_scores = home_matches.groupBy(F.col("query_id").alias("id")).agg(
            F.when(F.count("*") == k, F.min("score")).alias("floor")
        )
        with_home = home_probes.selectExpr(
            "* EXCEPT (floor, cell, part)", "struct(cell, part) AS home"
        )
        all_probes = self.visits(
            with_home.join(min_scores, "id", "left").fillna({"floor": -math.inf}),
            chi2_limit,
        )
        extra_probes = materialize(
            all_probes.filter("struct(cell, part) != home").drop("home", "point"),
            "visits",
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        matches = home_matches.union(
            self._verified(extra_probes, k, chi2_limit, block_rows)
        )
        return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
            F.col("rank") <= k
        )

    def visits(self, asked: DataFrame, chi2_limit: float | None) -> DataFrame:
        """Explode each query into one row per ``cell`` and ``part`` that may beat its minimum score, ``floor``.

        If ``chi2_limit`` is None, each query is routed to a single part of its nearest cell.
        """
        cells = self.cells
        parts = self.parts
        low = self.low
        high = self.high
        projections = self.projections

        def select_shards(
            ids: pa.Array, points: pa.Array, min_scores: pa.Array
        ) -> pa.Array:
            selected = []
            for query_id, point, min_score in zip(
                ids.to_pylist(), _points(points, projections), min_scores.to_pylist()
            ):
                sq_distances = _squares(np.clip(point, low, high) - point)
                if chi2_limit is None:
                    selected.append(
                        [
                            (cells[i], *[query_id % parts[i]] * 2)
                            for i in np.argsort(sq_distances)[:1]
                        ]
                    )
                else:
                    in_radius = np.flatnonzero(
                        sq_distances <= _squared_search_radius(min_score, chi2_limit)
                    )
                    selected.append([(cells[i], 0, parts[i] - 1) for i in in_radius])
            return pa.array(
                selected,
                pa.list_(
                    pa.struct(dict.fromkeys(("cell", "first", "last"), pa.int64()))
                ),
            )

        shard_ranges = F.arrow_udf(
            select_shards, "array<struct<cell long, first long, last long>>"
        )("id", "point", "floor")
        exploded = asked.withColumn("shards", shard_ranges).selectExpr(
            "* EXCEPT (shards)", "inline(shards)"
        )
        return exploded.selectExpr(
            "* EXCEPT (first, last)", "explode(sequence(first, last)) AS part"
        )

    def _verified(
        self, probes: DataFrame, k: int, chi2_limit: float, block_rows: int
    ) -> DataFrame:
        """Search each shard for the queries routed to it, replicating hot shards once per block of queries."""
        shard_keys = ["length", "cell", "part"]
        projections = self.projections
        block_counts = probes.groupBy(shard_keys).agg(
            F.ceil(F.count("*") / block_rows).alias("blocks")
        )
        rows = join_lookup(self.rows, block_counts, shard_keys).selectExpr(
            "*", "explode(sequence(0L, blocks - 1)) AS block"
        )
        queries = join_lookup(
            probes.drop("point"), block_counts, shard_keys
        ).selectExpr("*", "pmod(xxhash64(id), blocks) AS block")
        cogrouped = rows.groupBy(*shard_keys, "block").cogroup(
            queries.groupBy(*shard_keys, "block")
        )
        return cogrouped.applyInArrow(
            lambda shard, block: _search(shard, block, k, projections, chi2_limit),
            "query_id long, vec_id long, score double",
        )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the chi-square quantile at ``probability`` for ``dof`` degrees of freedom, found by bisection."""

    def cdf(value: float) -> float:
        shapes = (dof / 2 + i for i in range(int(value) + 200))
        return sum(
            math.exp(shape * math.log(value / 2) - value / 2 - math.lgamma(shape + 1))
            for shape in shapes
        )

    low, high = 0.0, 4.0 * dof + 100
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


class KdTree:
    """A kd-tree that splits at the median of the widest dimension and stores a bounding box per leaf."""

    def __init__(self, points: np.ndarray):
        leaves, pending = [], [np.arange(len(points))]
        while pending:
            rows = pending.pop()
            if len(rows) <= _LEAF_ROWS:
                leaves.append(rows)
            else:
                split_dim = np.ptp(points[rows], axis=0).argmax()
                pending += np.array_split(
                    rows[np.argpartition(points[rows, split_dim], len(rows) // 2)], 2
                )
        self._rows = np.concatenate(leaves)
        self._points = points[self._rows]
        self._sizes = np.array([len(leaf) for leaf in leaves])
        self._starts = np.cumsum(self._sizes) - self._sizes
        self._low, self._high = (
            ufunc.reduceat(self._points, self._starts)
            for ufunc in (np.minimum, np.maximum)
        )

    def nearest_first(
        self, point: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all row indices and squared distances, nearest first, in growing batches. Leaves are scanned lazily."""
        lower_bounds = _squares(np.clip(point, self._low, self._high) - point)
        leaves = np.argsort(lower_bounds)
        positions = np.zeros(0, np.int64)
        distances = np.zeros(0)
        num_scanned = 0
        batch_size = _INITIAL_STEP_SIZE
        while num_scanned < len(leaves):
            next_leaves = leaves[num_scanned : 4 * num_scanned + 4]
            num_scanned += len(next_leaves)
            new_positions = ranges(self._starts[next_leaves], self._sizes[next_leaves])
            positions = np.concatenate([positions, new_positions])
            distances = np.concatenate(
                [distances, _squares(self._points.take(new_positions, axis=0) - point)]
            )

            ready = distances <= (
                lower_bounds[leaves[num_scanned]]
                if num_scanned < len(leaves)
                else np.inf
            )
            order = np.flatnonzero(ready)[np.argsort(distances[ready])]
            while len(order):
                yield self._rows[positions[order[:batch_size]]], distances[
                    order[:batch_size]
                ]
                order = order[batch_size:]
                batch_size = batch_size + batch_size // 4
            positions = positions[~ready]
            distances = distances[~ready]


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    renamed_df = df.select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector")
    )
    is_valid = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
    valid_df = deduplicate_by_id(renamed_df, "id", "vector").filter(
        f"id IS NOT NULL AND {is_valid}"
    )
    return valid_df.withColumn("length", F.size("vector"))


def _squares(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def _squared_search_radius(cosine: float, chi2_limit: float) -> float:
    """Return the squared projected distance expected to contain any row with at least this cosine similarity."""
    return chi2_limit * (2 - 2 * cosine) + _TOLERANCE


def _to_matrix_and_norms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return equal-length vectors as a matrix, with their norms. Power-of-two scaling is exact and avoids overflow."""
    vectors = column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)
    vectors = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1))[1][:, None])
    return vectors, np.sqrt(_squares(vectors))


def _random_projection(
    vectors: np.ndarray, norms: np.ndarray, projections: int
) -> np.ndarray:
    return (
        vectors
        @ np.random.default_rng(0).standard_normal((vectors.shape[1], projections))
        / norms[:, None]
    )


def _points(column: pa.Array, projections: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), projections)


def _with_projection(df: DataFrame, projections: int) -> DataFrame:
    def project(column: pa.Array) -> pa.Array:
        lengths = column.value_lengths().to_numpy()
        points = np.zeros((len(column), projections))
        for length in np.unique(lengths):
            points[lengths == length] = _random_projection(
                *_to_matrix_and_norms(column.filter(lengths == length)), projections
            )
        return pa.FixedSizeListArray.from_arrays(points.ravel(), projections).cast(
            pa.list_(pa.float64())
        )

    return df.withColumn(
        "point", F.arrow_udf(project, "array<double>").asNondeterministic()("vector")
    )


def _fit_top_splits(
    points: np.ndarray, min_leaves: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit split dimensions and values for a full tree with at least ``min_leaves`` leaves; node n has children 2n, 2n + 1."""
    num_leaves = 2 ** max(min_leaves - 1, 0).bit_length()
    split_dims = np.zeros(num_leaves, np.int64)
    split_values = np.zeros(num_leaves)
    points_by_node = {1: points}
    for node in range(1, num_leaves):
        node_points = points_by_node.pop(node)
        if len(node_points):
            split_dims[node] = node_points.var(axis=0).argmax()
            split_values[node] = np.median(node_points[:, split_dims[node]])
        is_right = node_points[:, split_dims[node]] > split_values[node]
        points_by_node[2 * node], points_by_node[2 * node + 1] = (
            node_points[~is_right],
            node_points[is_right],
        )
    return split_dims, split_values


def _search(
    shard: pa.Table, block: pa.Table, k: int, projections: int, chi2_limit: float
) -> pa.Table:
    """Return each query's top ``k`` matches in a shard, among the rows that score at least its ``floor``."""
    query_ids, neighbour_ids, scores = [], [], []
    if len(shard) and len(block):
        (vectors, norms), query_arrays = (
            _to_matrix_and_norms(table["vector"].combine_chunks())
            for table in (shard, block)
        )
        ids = shard["id"].to_numpy()
        tree = KdTree(_random_projection(vectors, norms, projections))
        queries = zip(
            block["id"].to_numpy(),
            block["floor"].to_numpy(),
            _random_projection(*query_arrays, projections),
            *query_arrays,
        )
        for query_id, min_score, point, query, norm in queries:
            top_ids = np.zeros(0, np.int64)
            top_scores = np.zeros(0)
            for rows, distances in tree.nearest_first(point):
                rows = rows[ids[rows] != query_id]
                cosines = np.einsum("ij,j->i", vectors.take(rows, axis=0), query) / (
                    norms[rows] * norm
                )
                is_candidate = cosines >= min_score
                top_ids = np.append(top_ids, ids[rows[is_candidate]])
                top_scores = np.append(top_scores, cosines[is_candidate])
                top_indices = np.lexsort((top_ids, -top_scores))[:k]
                top_ids = top_ids[top_indices]
                top_scores = top_scores[top_indices]
                min_score = top_scores[-1] if len(top_ids) == k else min_score
                if distances[-1] > _squared_search_radius(min_score, chi2_limit):
                    break
            query_ids += [query_id] * len(top_ids)
            neighbour_ids += top_ids.tolist()
            scores += top_scores.tolist()
    columns = {
        "query_id": pa.array(query_ids, pa.int64()),
        "vec_id": pa.array(neighbour_ids, pa.int64()),
    }
    return pa.table({**columns, "score": pa.array(scores, pa.float64())})
