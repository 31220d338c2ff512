"""Connected components of link tables against a plain search."""

import random

import pytest

from strata.llm.components import component_roots


def groups(pairs):
    """The sets of connected nodes, by merging."""
    found = []
    for a, b in pairs:
        if a == b:
            continue
        touched = [g for g in found if a in g or b in g]
        found = [g for g in found if g not in touched] + [set().union({a, b}, *touched)]
    return sorted(map(sorted, found))


def scattered(n, links, seed):
    rng = random.Random(seed)
    return [(rng.randrange(n), rng.randrange(n)) for _ in range(links)]


@pytest.mark.parametrize("pairs", [
    [(i, i + 1) for i in range(200)],
    [(i, (i * 89) % 97) for i in range(97)] + [(5, 5), (1, 89), (89, 1)],
    [(0, i) for i in range(1, 50)] + [(100 - i, 100) for i in range(1, 40)],
    scattered(120, 90, 1),
    [],
], ids=["chain in order", "cycles", "stars", "random", "empty"])
def test_components_equal_a_plain_search(spark, pairs):
    roots = component_roots(spark.createDataFrame(pairs, "a BIGINT, b BIGINT")).collect()
    members = {}
    for row in roots:
        members.setdefault(row.root, []).append(row.node)
    assert all(root in nodes for root, nodes in members.items())
    assert sorted(map(sorted, members.values())) == groups(pairs)
