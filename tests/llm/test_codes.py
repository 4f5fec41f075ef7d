"""Test product quantization against a brute-force comparison of every subvector with every codebook entry."""

import hashlib
import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from seismark.llm import gnat
from seismark.llm.codes import Codebooks, fit_codebooks
from seismark.llm.gnat import Gnat
from tests.support import make_df, records, collect_tuples


def table(spark, rows):
    vectors = ({"vec_id": vec_id, "embedding": vector} for vec_id, vector in rows)
    return make_df(spark, "vec_id long, embedding array<float>", vectors).repartition(3)


def brute_force_nearest(points, entries):
    sq_distances = ((points[:, None] - entries) ** 2).sum(axis=2)
    return sq_distances.argmin(axis=1), sq_distances.min(axis=1)


def brute_force_quantize(vectors, num_subvectors=16, codebook_size=64, iterations=2):
    """Return the codes, quantization errors and codebook digest for vectors sorted by ID."""
    codebooks, codes, errors = [], [], 0
    for points in np.split(
        np.floor(256 * np.array(vectors, float)).astype(int), num_subvectors, axis=1
    ):
        entries = points[:codebook_size].copy()
        for _ in range(iterations):
            assignments, _ = brute_force_nearest(points, entries)
            for index in set(assignments):
                entries[index] = points[assignments == index].sum(
                    axis=0
                ) // np.count_nonzero(assignments == index)
        assignments, sq_distances = brute_force_nearest(points, entries)
        codebooks, codes, errors = (
            [*codebooks, *entries.ravel()],
            [*codes, assignments],
            errors + sq_distances,
        )
    digest = hashlib.sha256(",".join(map(str, codebooks)).encode()).hexdigest()
    return (
        [bytes(code) for code in np.transpose(codes).tolist()],
        errors.tolist(),
        digest,
    )


@settings(deadline=None, max_examples=150)
@given(
    st.integers(0, 999),
    st.integers(1, 5),
    st.integers(1, 120),
    st.sampled_from([1, 3, 99]),
    st.booleans(),
)
def test_gnat_finds_nearest_entry_with_lowest_index(
    seed, dim, num_entries, max_coord, scaled
):
    """Small lattices produce many ties and collinear points; scaled up, squared distances exceed double precision."""
    rng = np.random.default_rng(seed)
    scale = 3**13 if scaled else 1
    entries, points = (
        scale * rng.integers(-max_coord, max_coord + 1, (count, dim))
        for count in (num_entries, 300)
    )
    points[::2] += rng.integers(-1, 2, (150, dim))
    actual = Gnat(entries, degree=2 + seed % 7).nearest(points)
    assert np.array_equal(actual, brute_force_nearest(points, entries))


def test_gnat_prunes_most_entries(monkeypatch):
    rng = np.random.default_rng(0)
    batch_sizes = []
    original_fn = gnat.squared_distances
    tree = Gnat(rng.integers(-99, 99, (256, 4)))
    monkeypatch.setattr(
        gnat,
        "squared_distances",
        lambda *args: batch_sizes.append(len(args[0])) or original_fn(*args),
    )
    tree.nearest(rng.integers(-99, 99, (1000, 4)))
    assert sum(batch_sizes) < 256 * 1000 / 4


@pytest.mark.parametrize("rows, spread", [(700, 0.2), (700, 0.004), (9, 0.2)])
def test_codes_match_brute_force(spark, rows, spread):
    vectors = np.random.default_rng(0).normal(0, spread, (rows, 32)).astype(np.float32)
    vectors[1::3] = vectors[1]
    df = table(spark, enumerate(vectors, -5))
    codebooks = fit_codebooks(df)
    codes, errors, digest = brute_force_quantize(vectors)
    assert collect_tuples(codebooks.encode(df), "vec_id", "code", "error") == list(
        zip(range(-5, rows), codes, errors)
    )
    assert codebooks.digest() == digest


def test_reconstruction_error_matches_reported_error(spark):
    df = table(spark, enumerate(np.random.default_rng(1).normal(0, 0.2, (200, 7))))
    codebooks = fit_codebooks(df, parts=3, size=16)
    for row in records(codebooks.decode(codebooks.encode(df))):
        quantized = np.floor(256 * np.array([row["embedding"], row["decoded"]]))
        assert (
            len(row["code"]) == 3
            and ((quantized[0] - quantized[1]) ** 2).sum() == row["error"]
        )


@pytest.mark.parametrize("fitted_on", [0, 40])
def test_codebooks_save_load_round_trip(spark, tmp_path, fitted_on):
    df = table(spark, enumerate(np.random.default_rng(2).normal(0, 0.2, (40, 7))))
    codebooks = fit_codebooks(df.limit(fitted_on), parts=3, size=8, scale=100)
    codebooks.save(spark, str(tmp_path / "books"))
    loaded = Codebooks.load(spark, str(tmp_path / "books"))
    encoded_df = codebooks.encode(df)
    assert loaded.digest() == codebooks.digest() and collect_tuples(
        loaded.decode(encoded_df)
    ) == collect_tuples(codebooks.decode(encoded_df))


def test_handles_edge_case_rows_and_empty_input(spark):
    invalid_vectors = [
        None,
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [math.inf, 1.0],
    ]
    unencodable_rows = [(20, []), (21, [1.0] * 5000), (22, [1e30, 0.0])]
    encodable_rows = [
        (None, [0.0, 0.0]),
        (2, [1.0, 2.0]),
        (2, [1.0, 2.0]),
        (1, [-0.001, 2.0]),
    ]
    df = table(
        spark, [*enumerate(invalid_vectors, -9), *unencodable_rows, *encodable_rows]
    )
    df = df.withColumns(
        {name: F.lit("mine") for name in ("code", "error", "vector", "_coded")}
    )
    codebooks = fit_codebooks(df, parts=2)
    assert codebooks.entries[..., 0].tolist() == [[-1, 256, 256, 0], [512, 512, 512, 0]]
    result_df = codebooks.decode(codebooks.encode(df))
    assert collect_tuples(
        result_df, "vec_id", "code", "error", "_coded", F.isnull("decoded")
    ) == [
        (1, b"\0\0", 0, "mine", False),
        *[(2, b"\1\0", 0, "mine", False)] * 2,
        *((vec_id, None, None, "mine", True) for vec_id, _ in unencodable_rows),
        (None, b"\3\3", 0, "mine", False),
    ]
    empty_codebooks = fit_codebooks(df.limit(0), parts=2)
    assert (
        empty_codebooks.digest() == hashlib.sha256().hexdigest()
        and collect_tuples(empty_codebooks.encode(df.limit(0))) == []
    )
    assert collect_tuples(empty_codebooks.encode(df).select("code").distinct()) == [
        (None,)
    ]
