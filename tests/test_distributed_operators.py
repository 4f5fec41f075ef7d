"""Compare generic operators with plain Python references, using groups that span multiple partitions."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from seismark.operators import keys
from seismark.operators.components import connected_components
from seismark.operators.ordering import OrderedGroups, number_rows
from seismark.operators.percentiles import exact_percentiles
from tests.support import assert_same_rows, make_df, physical_plan, collect_tuples

pytestmark = pytest.mark.usefixtures("many_partitions")

SCHEMA = "key string, step bigint, value bigint"


@pytest.fixture(scope="module")
def rows():
    """Generate skewed rows: about half share one key, and some values are null."""
    rng = random.Random(1)
    return [
        {
            "key": rng.choice(["hot", f"k{rng.randrange(30)}"]),
            "step": step,
            "value": rng.choice([None, *range(-9, 90)]),
        }
        for step in rng.sample(range(10**12), 400)
    ]


def test_number_rows(spark, rows):
    numbered_df = number_rows(make_df(spark, SCHEMA, rows), ["key", F.desc("step")])
    sorted_rows = sorted(rows, key=lambda row: (row["key"], -row["step"]))
    assert collect_tuples(numbered_df, "position", "step") == [
        (i, row["step"]) for i, row in enumerate(sorted_rows, 1)
    ]


def test_number_rows_handles_empty_input(spark):
    assert number_rows(make_df(spark, SCHEMA, []), ["step"]).count() == 0


@pytest.mark.parametrize("grouping", [[], ["key"]])
def test_running_aggregates(spark, rows, grouping):
    accumulated = OrderedGroups.of(
        make_df(spark, SCHEMA, rows), grouping, ["step"]
    ).accumulate(sums={"total": "value"}, maxima={"largest": "value"})
    preceding_values, expected = defaultdict(list), []
    for row in sorted(rows, key=lambda row: row["step"]):
        values = preceding_values[tuple(row[name] for name in grouping)]
        expected.append((row["step"], sum(values), max(values, default=None)))
        values.extend([] if row["value"] is None else [row["value"]])
    assert collect_tuples(accumulated.result(), "step", "total", "largest") == expected
    assert "SinglePartition" not in physical_plan(accumulated.result())


def test_first_and_last_per_key_keep_whole_rows(spark, rows):
    sorted_rows = sorted(rows, key=lambda row: row["step"])
    for deduplicate, reference_rows in (
        (keys.first_per_key, sorted_rows[::-1]),
        (keys.last_per_key, sorted_rows),
    ):
        expected = {row["key"]: tuple(row.values()) for row in reference_rows}
        assert_same_rows(
            collect_tuples(
                deduplicate(make_df(spark, SCHEMA, rows), ["key"], ["step"])
            ),
            expected.values(),
        )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_salts_hot_key_and_matches_unsalted_join(spark, how):
    left_df = spark.range(30_000).selectExpr("if(id % 3 = 0, 0, id) AS key", "id")
    right_df = spark.range(0, 30_000, 2).selectExpr(
        "id AS key", "explode(array('a', 'b')) AS tag"
    )
    salted_df = keys.join_salted(left_df, right_df, ["key"], how)
    unsalted_df = left_df.join(right_df, "key", how)
    assert "_piece" in physical_plan(salted_df)
    assert collect_tuples(salted_df) == collect_tuples(unsalted_df)


@pytest.mark.parametrize("limit", [keys.BROADCAST_BYTES, 0])
def test_key_matching_is_the_same_with_and_without_broadcast(spark, monkeypatch, limit):
    monkeypatch.setattr(keys, "BROADCAST_BYTES", limit)
    batch_df, table_df = (
        spark.range(*bounds).selectExpr("CAST(id AS string) AS key")
        for bounds in ((3, 8), (6,))
    )
    assert keys.fits_broadcast(batch_df) == (limit > 0)
    assert collect_tuples(keys.exclude_existing_keys(batch_df, table_df, ["key"])) == [
        ("6",),
        ("7",),
    ]
    assert collect_tuples(keys.filter_by_keys(table_df, batch_df, ["key"])) == [
        ("3",),
        ("4",),
        ("5",),
    ]
    assert collect_tuples(
        keys.join_lookup(table_df, batch_df, ["key"], "left_anti")
    ) == [("0",), ("1",), ("2",)]


def test_materialize_with_size_reports_row_count_and_broadcast_eligibility(
    spark, monkeypatch
):
    monkeypatch.setattr(keys, "BROADCAST_BYTES", 1_000)
    wide_df = (
        spark.range(10)
        .selectExpr("id AS key", "CAST(repeat('x', 100) AS binary) AS content")
        .repartition(3)
    )
    full_result = keys.materialize_with_size(wide_df)
    key_result = keys.materialize_with_size(wide_df, ["key"])
    assert (full_result.rows, full_result.small, key_result.rows, key_result.small) == (
        10,
        False,
        10,
        True,
    )
    assert (
        collect_tuples(key_result.table, "key") == collect_tuples(wide_df, "key")
        and key_result.table.columns == wide_df.columns
    )


@pytest.mark.parametrize("nothing", ["false", "key < rand() - 1"])
def test_materialize_with_size_handles_empty_input(spark, nothing):
    df = spark.range(10).toDF("key")
    result = keys.materialize_with_size(df.join(df.filter(nothing).distinct(), "key"))
    assert (result.rows, result.small, result.table.isEmpty()) == (0, True, True)


def brute_force_components(edges):
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    component_by_node = {}
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_by_node:
                component_by_node[node] = root
                stack.extend(neighbours[node])
    return sorted(component_by_node.items())


def test_connected_components_on_chains_stars_and_random_edges(spark):
    rng = random.Random(2)
    shuffled_nodes = rng.sample(range(10_000, 20_000), 150)
    edges = [
        *((node, node + 1) for node in range(2000)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((2**62, leaf) for leaf in range(30_000, 30_500)),
        *((rng.randrange(-400, -1), rng.randrange(-400, -1)) for _ in range(200)),
        (7777, 7777),
    ]
    edges_df = make_df(spark, "a long, b long", [{"a": a, "b": b} for a, b in edges])
    assert collect_tuples(
        connected_components(edges_df, edges_per_chunk=1)
    ) == brute_force_components(edges)


def test_exact_percentiles(spark, rows):
    non_null_rows = [row for row in rows if row["value"] is not None]
    values_by_key = defaultdict(list)
    for row in non_null_rows:
        values_by_key[row["key"]].append(row["value"])
    percentiles = (1, 50, 95, 100)
    expected = [
        (
            key,
            *(
                min(
                    v
                    for v in group
                    if 100 * sum(x <= v for x in group) >= p * len(group)
                )
                for p in percentiles
            ),
        )
        for key, group in values_by_key.items()
    ]
    actual_df = exact_percentiles(
        make_df(spark, SCHEMA, non_null_rows),
        "key",
        "value",
        percentiles,
        bucket_bits=3,
    )
    assert_same_rows(collect_tuples(actual_df), expected)
