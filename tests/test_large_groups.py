"""Test operators that split large groups across tasks against brute-force implementations.

Size thresholds are lowered so that a few hundred rows exercise the large-data code paths.
"""

import itertools
import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from brackish import schemas
from brackish.operators.components import find_component_roots
from brackish.operators.medians import medians
from brackish.operators.nearest import nearest, neighbour_links
from brackish.operators.ordering import add_row_numbers, running_total, add_range_slices
from brackish.runtime import create_local_dataframe
from tests.compare import to_sorted_tuples

pytestmark = pytest.mark.usefixtures("many_partitions")

VALUES_SCHEMA = schemas.struct(key=schemas.TEXT, value=schemas.NUMBER)
EDGES_SCHEMA = schemas.struct(a=schemas.TEXT, b=schemas.TEXT)
POINTS_SCHEMA = schemas.struct(
    key=schemas.TEXT, name=schemas.TEXT, e=schemas.NUMBER, n=schemas.NUMBER
)


def compute_component_labels(edges) -> dict[str, str]:
    labels = {node: node for edge in edges for node in edge}
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return {node: label for node, label in labels.items() if node != label}


@pytest.mark.parametrize(
    ("lower", "max_sorted"), [(False, 4), (True, 50), (False, 10_000)]
)
def test_medians_are_exact_regardless_of_sort_threshold(spark, lower, max_sorted):
    rng = random.Random(1)
    groups = {
        "spread": [rng.lognormvariate(0, 3) for _ in range(600)],
        "cluster with outliers": [6.5e6 + rng.random() for _ in range(301)]
        + [-1e9, 1e12],
        "middle in a gap": [
            rng.random() + offset for offset in (0, 1000) for _ in range(100)
        ],
        "repeats": [float(rng.randint(-40, 40)) for _ in range(500)],
        "extremes": [-1.7e308, -1e308, -0.0, 0.0, 3.0, 1e308, 1.7e308],
        None: [4.0, 1.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    rows += [("spread", invalid_value) for invalid_value in (None, math.nan, math.inf)]
    actual = medians(
        create_local_dataframe(spark, rows, VALUES_SCHEMA),
        ["key"],
        lower=lower,
        max_sorted=max_sorted,
    )

    median_fn = statistics.median_low if lower else statistics.median
    expected = {key: (len(values), median_fn(values)) for key, values in groups.items()}
    assert {row.key: (row.results, row.median) for row in actual.collect()} == expected


def test_rows_are_numbered_across_slices_with_nulls_last(spark):
    sorted_rows = [("hot", float(i)) for i in range(300)] + [
        ("rare", -1.0),
        (None, -2.0),
    ]
    df = create_local_dataframe(
        spark, random.Random(2).sample(sorted_rows, len(sorted_rows)), VALUES_SCHEMA
    )
    numbered = add_row_numbers(df, ["key", "value"], "place")
    assert to_sorted_tuples(numbered, "place", "key", "value") == [
        (i, *r) for i, r in enumerate(sorted_rows, 1)
    ]


def test_running_totals_accumulate_across_slices(spark):
    sizes = {"hot": 200, "rare": 3, None: 2}
    rows = [(key, float(i)) for key, size in sizes.items() for i in range(size)]
    sliced = add_range_slices(
        create_local_dataframe(spark, rows, VALUES_SCHEMA), ["key"], "value"
    )
    assert sliced.where("key = 'hot'").select("_slice").distinct().count() > 1

    totals = running_total(sliced, ["key"], "value", F.col("value"), "up")
    totals = running_total(
        totals, ["key"], "value", F.col("value"), "down", descending=True
    )
    expected = {
        (k, v, sum(range(int(v) + 1)), sum(range(int(v), sizes[k]))) for k, v in rows
    }
    assert set(to_sorted_tuples(totals, "key", "value", "up", "down")) == expected


def test_connected_components_handle_long_chain_hub_and_degenerate_edges(spark):
    rng = random.Random(3)
    chain = rng.sample([f"chain{i:03d}" for i in range(120)], 120)
    edges = list(itertools.pairwise(chain)) + [("zhub", f"spoke{i}") for i in range(60)]
    edges += [("self", "self"), ("x", "y"), ("y", "x"), ("\U0001f41f", "Ａ")]
    rng.shuffle(edges)
    roots = find_component_roots(
        create_local_dataframe(spark, [*edges, ("x", None)], EDGES_SCHEMA)
    )
    assert to_sorted_tuples(roots) == sorted(compute_component_labels(edges).items())


def test_connected_components_handle_empty_input(spark):
    assert (
        find_component_roots(create_local_dataframe(spark, [], EDGES_SCHEMA)).count()
        == 0
    )


@pytest.mark.parametrize("fan_out", [9, 64])
def test_nearest_neighbour_handles_dense_clusters_outliers_and_ties(spark, fan_out):
    rng = random.Random(4)

    def generate_points(prefix: str, count: int) -> list[tuple]:
        sigmas = [rng.choice([5, 1e5]) for _ in range(count)]
        return [
            ("a", f"{prefix}{i}", rng.gauss(0, sigma), rng.gauss(0, sigma))
            for i, sigma in enumerate(sigmas)
        ]

    targets = generate_points("t", 150) + [("a", "far", 7e6, -7e6)]
    targets += [("b", "z", 10.0, 0.0), ("b", "y", 10.0, 0.0), ("b", "x", -10.0005, 0.0)]
    targets += [("b", "w", 0.0, 10.002), (None, "only", 1.0, 1.0)]
    query_points = generate_points("s", 60) + [
        ("a", "lost", -9e6, 9e6),
        ("b", "tied", 0.0, 0.0),
    ]
    query_points += [(None, "keyless", 4.0, 5.0), ("c", "no target", 0.0, 0.0)]

    expected = {}
    for key, name, *coords in query_points:
        distances = {t[1]: math.dist(coords, t[2:]) for t in targets if t[0] == key}
        if distances:
            nearest_name = min(
                t for t, d in distances.items() if d <= min(distances.values()) + 0.001
            )
            expected[name] = (nearest_name, pytest.approx(distances[nearest_name]))

    input_dfs = [
        create_local_dataframe(spark, rows, POINTS_SCHEMA)
        for rows in (query_points, targets)
    ]
    actual = nearest(*input_dfs, ["key"], tolerance=0.001, fan_out=fan_out).collect()
    assert {row.name: (row.nearest_name, row.distance) for row in actual} == expected
    assert expected["tied"][0] == "x"


def test_neighbour_links_match_all_pairs_connectivity_with_fewer_edges(spark):
    rng = random.Random(5)
    coords = [(rng.uniform(-4000, 4000), rng.uniform(-4000, 4000)) for _ in range(250)]
    coords += [(9000 + rng.uniform(0, 400), rng.uniform(0, 50)) for _ in range(200)]
    coords += [(20000.0, 0.0), (20300.0, 400.0), (20300.0, 900.001), (20000.0, 0.0)]
    points = [(None, f"p{i:03d}", *coord) for i, coord in enumerate(coords)]
    pairs = [
        (a[1], b[1])
        for a, b in itertools.combinations(points, 2)
        if math.dist(a[2:], b[2:]) <= 500
    ]
    edges = to_sorted_tuples(
        neighbour_links(
            create_local_dataframe(spark, points, POINTS_SCHEMA), 500.0, fan_out=16
        )
    )
    assert compute_component_labels(edges) == compute_component_labels(pairs)
    assert len(edges) < 3 * len(points) < len(pairs) / 10
