"""Merkle proofs against trees built level by level. All rows are made up for the tests."""

import hashlib

import pytest
from pyspark.sql import functions as F

from strata.llm.manifest import BLOCK, addresses, field_digest, hash_block, prove_rows, siblings, tree_size


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def levels_of(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        low = levels[-1]
        levels.append([sha("".join(low[i : i + 3])) for i in range(0, len(low), 3)])
    return levels


def beside(levels, at):
    found = []
    for row in levels[:-1]:
        run = at // 3 * 3
        found.append(("".join(row[run:at]), "".join(row[at + 1 : run + 3])))
        at //= 3
    return found


def expected(rows):
    groups = {}
    for doc_id, source, leaf, claimed in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2])):
        groups.setdefault(source, []).append((doc_id, leaf, claimed))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [levels_of([leaf for _, leaf, _ in groups[name]]) for name in names]
    top = levels_of([tree[-1][0] for tree in trees])
    out = []
    for k, name in enumerate(names):
        for i, (doc_id, leaf, claimed) in enumerate(groups[name]):
            path = beside(trees[k], i) + beside(top, k)
            for before, after in path:
                claimed = sha(before + claimed + after)
            proof = sha("".join(before + after for before, after in path))
            out.append((doc_id, leaf, trees[k][-1][0], top[-1][0], proof, claimed, claimed == top[-1][0]))
    return sorted(out, key=str)


ROWS = "doc_id BIGINT, source STRING, leaf STRING, claimed STRING"


@pytest.mark.parametrize("sizes", [
    {"a": 1},
    {"a": 3, "b": 4, None: 1},
    {"a": BLOCK, "A": BLOCK + 1, "é": 2 * BLOCK + 5, "": 10},
    {f"s{i}": 1 + i % 3 for i in range(BLOCK + 20)},
])
def test_proofs_equal_those_of_whole_trees(spark, sizes):
    rows = [(i, source, sha(f"{source} {i}"), sha(f"{source} {i}" if i % 4 else "changed")) for source, n in sizes.items() for i in range(n)]
    assert sorted(map(tuple, prove_rows(spark.createDataFrame(rows, ROWS)).collect()), key=str) == expected(rows)


def test_repeated_rows_and_null_ids_are_leaves_of_their_own(spark):
    rows = [(1, "a", sha("x"), sha("x")), (1, "a", sha("x"), sha("x")), (1, "a", sha("y"), None or sha("z")), (None, "a", sha("n"), sha("n"))]
    found = sorted(map(tuple, prove_rows(spark.createDataFrame(rows, ROWS)).collect()), key=str)
    assert found == expected(rows) and [r[-1] for r in found].count(True) == 3


def test_empty_table(spark):
    assert prove_rows(spark.createDataFrame([], ROWS)).count() == 0


def test_fields_are_told_apart(spark):
    df = spark.createDataFrame([("é", None, 12), ("", "-", -1)], "a STRING, b STRING, n BIGINT")
    found = [r.d for r in df.select(field_digest(F.col("a"), F.col("b"), F.col("n")).alias("d")).collect()]
    assert found == [sha("2:é-2:12"), sha("0:1:-2:-1")]


def test_lower_subtrees_lie_together():
    for levels in range(1, 7):
        places = addresses(levels)
        assert sorted(at for row in places for at in row) == list(range(tree_size(levels)))
        top = levels // 2
        for i in range(3**top if top else 0):
            below = [at for d in range(top, levels) for at in places[d][i * 3 ** (d - top) : (i + 1) * 3 ** (d - top)]]
            assert max(below) - min(below) + 1 == len(below)


def test_siblings_come_from_the_block():
    leaves = [sha(str(i)) for i in range(14)]
    tree = levels_of(leaves)
    nodes = hash_block(leaves, 3)
    assert nodes[0] == tree[-1][0]
    for i in range(14):
        path = siblings(nodes, 3, i)
        assert list(zip(path[::2], path[1::2])) == beside(tree, i)
