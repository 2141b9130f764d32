"""Tests for hierarchies and connected components with long chains and cycles, against a pure Python reference."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starwright.errors import IntegrityError
from starwright.operators.graphs import (
    transitive_closure,
    label_components,
    parent_links,
    paths_from_root,
    subtree_totals,
    trace_to_root,
)
from starwright.sources.literals import create_literal_df
from tests.compare import assert_rows_equal


@pytest.fixture(scope="module")
def parents() -> dict[int, int | None]:
    """Map shuffled node IDs to parents: a 70-node chain and cycles of 1, 2, 16 and 150 nodes with tails of up to 300."""
    ids = iter(random.Random(2).sample(range(-100, 900), 1000))
    parent_by_node = {}
    for cycle_size, tail_size in [(0, 70), (0, 1), (1, 3), (2, 300), (16, 0), (150, 5)]:
        nodes = [next(ids) for _ in range(tail_size + cycle_size)]
        parent_by_node.update(
            zip(
                nodes,
                [*nodes[1:], nodes[tail_size] if cycle_size else None],
                strict=True,
            )
        )
    return parent_by_node


@pytest.fixture(scope="module")
def walks(parents) -> dict[int, list[int]]:
    """Return the path from each node through its ancestors, stopping at a root or before revisiting a node."""
    paths = {node: [node] for node in parents}
    for path in paths.values():
        while parents[path[-1]] not in (None, *path):
            path.append(parents[path[-1]])
    return paths


@pytest.fixture
def links(spark, parents):
    return create_literal_df(spark, parents.items(), "node bigint, parent bigint")


def test_trace_to_root(links, parents, walks):
    expected = []
    for node, path in walks.items():
        has_cycle = parents[path[-1]] is not None
        depth = path.index(parents[path[-1]]) if has_cycle else len(path) - 1
        expected.append(
            (node, has_cycle, min(path[depth:]), depth, path.index(min(path[depth:])))
        )
    assert_rows_equal(trace_to_root(links), expected)


def test_paths_from_root(links, parents, walks):
    expected = [
        (node, path[::-1]) for node, path in walks.items() if parents[path[-1]] is None
    ]
    assert_rows_equal(paths_from_root(links), expected)


def test_transitive_closure(links, walks):
    assert_rows_equal(
        transitive_closure(links),
        [
            (node, ancestor, distance)
            for node, path in walks.items()
            for distance, ancestor in enumerate(path)
        ],
    )


def test_subtree_totals(links, walks):
    sizes = Counter(ancestor for path in walks.values() for ancestor in path)
    assert_rows_equal(
        subtree_totals(links, links.withColumn("size", F.lit(1)), ["size"]),
        sizes.items(),
    )


def test_connected_components(links, walks):
    components = {}
    for node, path in walks.items():
        components.setdefault(min(walks[path[-1]]), []).append(node)
    labelled_df = label_components(links.select("node"), "node", links, "component")
    assert_rows_equal(
        labelled_df,
        [
            (node, min(component))
            for component in components.values()
            for node in component
        ],
    )


def test_parent_links_rejects_duplicate_keys(links):
    with pytest.raises(IntegrityError, match="repeats a key"):
        parent_links(links.union(links.limit(1)), "node", "parent")
