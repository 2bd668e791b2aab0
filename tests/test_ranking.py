"""Tests for distributed ranks, medians and connected components, checked against brute-force results.

These operators avoid collecting a whole group into a single task.
"""

import random
import statistics

from pyspark.sql.types import DoubleType

from barwright.operators.components import find_connected_components
from barwright.operators.ranking import exact_median, with_rank_counts
from barwright.schemas import COUNT_TYPE, TEXT_TYPE, schema
from tests.support import in_order, collect_sorted_rows, table

VALUES_SCHEMA = schema(name=TEXT_TYPE, value=DoubleType())


def groups() -> dict[str, list[float]]:
    rng = random.Random(3)
    return {
        "wide": [rng.choice([-1, 1]) * 10 ** rng.uniform(-9, 18) for _ in range(400)],
        "narrow": [1e9 + rng.random() for _ in range(301)],
        "tied": [rng.choice([0.0, 0.0, 1.0, -1.0]) for _ in range(300)],
        "split": [-5.0, -4.0, 700.0, 900.0],
        "single": [2.5],
    }


def create_values_df(spark):
    return table(
        spark,
        [(name, value) for name, values in groups().items() for value in values],
        VALUES_SCHEMA,
    )


def test_rank_counts_match_brute_force(spark):
    expected = [
        (
            name,
            value,
            sum(other > value for other in values),
            sum(other < value for other in values),
            len(values),
        )
        for name, values in groups().items()
        for value in values
    ]
    assert collect_sorted_rows(
        with_rank_counts(create_values_df(spark), ["name"], "value")
    ) == in_order(expected)


def test_exact_median_matches_brute_force(spark):
    expected = {name: statistics.median(values) for name, values in groups().items()}
    assert (
        dict(
            collect_sorted_rows(
                exact_median(create_values_df(spark), ["name"], "value")
            )
        )
        == expected
    )


def test_finds_connected_components_in_chain_star_and_ring_graphs(spark):
    nodes = random.Random(4).sample(range(10_000), 700)
    chain = nodes[:300]
    star = nodes[300:690]
    ring = nodes[690:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        *zip(ring, [*ring[1:], ring[0]]),
    ]
    expected = {
        node: min(component)
        for component in (chain, star, ring)
        for node in component
        if node != min(component)
    }
    assert collect_sorted_rows(
        find_connected_components(
            table(spark, edges * 2, schema(a=COUNT_TYPE, b=COUNT_TYPE))
        )
    ) == sorted(expected.items())
