"""A Merkle manifest of a dataset: one digest for all rows, and a short proof for each row.

The rows of each group, in order, are the leaves of the group's tree: every ``FANOUT`` consecutive
nodes are hashed into their parent until one node, the subroot, remains. The subroots, in order of
their groups, form the tree of the whole dataset in the same way. A row's proof holds the siblings
of its node and of all nodes above it, so that anyone with the root can tell whether the row is the one
that was hashed.

Trees are built in tiers of blocks, each an aligned subtree of up to ``BLOCK`` leaves. The roots of the
blocks of one tier are the leaves of the next, so a group of any size is spread over many tasks. A block
keeps its digests in van Emde Boas order: the upper half of the levels first, then every subtree that
hangs below it, each stored in the same way. Nodes that a path visits together thus lie together.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.storage import stored

FANOUT = 3

#: Levels of runs that are hashed within one block.
LEVELS = 5
BLOCK = FANOUT**LEVELS

DIGEST_BYTES = 32


def field_digest(*fields: Column) -> Column:
    """Hex SHA-256 of values written one after the other: ``-`` for null, else byte count, ``:``, value."""
    parts = []
    for value in fields:
        text = value.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def tree_size(levels: int) -> int:
    """Nodes of a full tree with so many levels of nodes."""
    return (FANOUT**levels - 1) // (FANOUT - 1)


@functools.cache
def addresses(levels: int) -> list[list[int]]:
    """Where a full tree with so many levels of nodes keeps each node, by depth and position."""
    if levels == 1:
        return [[0]]
    top = levels // 2
    below = addresses(levels - top)
    heads = [tree_size(top) + tree_size(levels - top) * i for i in range(FANOUT**top)]
    return addresses(top) + [[head + at for head in heads for at in row] for row in below]


def block_levels(size: int) -> int:
    """Levels of runs to hash in the blocks of a tree with ``size`` leaves."""
    levels = 0
    while levels < LEVELS and FANOUT**levels < size:
        levels += 1
    return levels


def hash_block(leaves: Sequence[str], levels: int) -> list[str]:
    """The digests of a block at their addresses, its root first; empty where the last run is short."""
    nodes = [""] * tree_size(levels + 1)
    row = leaves
    for places in reversed(addresses(levels + 1)):
        for at, node in zip(places, row):
            nodes[at] = node
        row = [digest("".join(row[i : i + FANOUT])) for i in range(0, len(row), FANOUT)]
    return nodes


def siblings(nodes: Sequence[str], levels: int, position: int) -> list[str]:
    """What stands before and after each node on the way from a leaf to the block's root, in turn."""
    path = []
    for places in addresses(levels + 1)[:0:-1]:
        own = position % FANOUT
        run = [nodes[at] for at in places[position - own : position - own + FANOUT]]
        path += ["".join(run[:own]), "".join(run[own + 1 :])]
        position //= FANOUT
    return path


def fold(leaf: str, path: Sequence[str]) -> str:
    """The root that follows from a leaf and what stands beside the nodes above it."""
    for before, after in zip(path[::2], path[1::2]):
        leaf = digest(before + leaf + after)
    return leaf


def _packed(nodes: Sequence[str]) -> bytes:
    return b"".join(bytes.fromhex(node) if node else bytes(DIGEST_BYTES) for node in nodes)


def _unpacked(packed: bytes, size: int, levels: int, block: int) -> list[str]:
    """The digests of a stored block; places beyond the block's share of the tree's leaves are empty."""
    text = packed.hex()
    nodes = [""] * tree_size(levels + 1)
    count = min(BLOCK, size - block * BLOCK)
    for places in reversed(addresses(levels + 1)):
        for at in places[:count]:
            nodes[at] = text[2 * DIGEST_BYTES * at : 2 * DIGEST_BYTES * (at + 1)]
        count = -(-count // FANOUT)
    return nodes


def numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add each row's ``position`` among the rows of its ``tree`` and their number, ``size``.

    Rows are sorted by range over all tasks, and counted per range, so no tree has to fit in one task.
    """
    keys = ["tree", *order]
    placed = stored(rows.repartitionByRange(*keys).sortWithinPartitions(*keys))
    placed = placed.withColumn("_at", F.monotonically_increasing_id()).withColumn("_part", F.shiftright("_at", 33))
    parts = placed.groupBy("tree", "_part").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    tree = Window.partitionBy("tree")
    before = F.sum("_rows").over(tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("tree", "_part", (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"), F.sum("_rows").over(tree).alias("size"))
    return placed.join(parts, ["tree", "_part"]).withColumn("position", F.col("_at") + F.col("_shift")).drop("_at", "_part", "_shift")


def _hashed_group(table: pa.Table) -> pa.Table:
    table = table.sort_by("position")
    size, block = table["size"][0].as_py(), table["position"][0].as_py() // BLOCK
    nodes = hash_block(table["digest"].to_pylist(), block_levels(size))
    columns = {"tree": table["tree"][:1], "block": [block], "size": [size], "root": [nodes[0]], "nodes": [_packed(nodes)]}
    return pa.table(columns)


def build_tiers(leaves: DataFrame) -> list[DataFrame]:
    """Blocks over ``leaves`` (tree, position, size, digest), then blocks over their roots, up to one per tree.

    Each tier has the columns tree, block, size (leaves of the tree at this tier), root and nodes.
    """
    largest = leaves.agg(F.max("size")).first()[0] or 0
    tiers = []
    while True:
        groups = leaves.select("tree", "position", "size", "digest").groupBy("tree", F.floor(F.col("position") / BLOCK))
        tiers.append(stored(groups.applyInArrow(_hashed_group, "tree STRING, block BIGINT, size BIGINT, root STRING, nodes BINARY")))
        if largest <= BLOCK:
            return tiers
        largest = -(-largest // BLOCK)
        above = F.ceil(F.col("size") / BLOCK).alias("size")
        leaves = tiers[-1].select("tree", F.col("block").alias("position"), above, F.col("root").alias("digest"))


def _leaf_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            levels, first = block_levels(row["size"]), row["block"] * BLOCK
            nodes = _unpacked(row["nodes"], row["size"], levels, row["block"])
            count = min(BLOCK, row["size"] - first)
            paths = [siblings(nodes, levels, i) + row["path"] for i in range(count)]
            names = pa.array([row["tree"]] * count, pa.string())
            yield pa.RecordBatch.from_arrays([names, pa.array(range(first, first + count), pa.int64()), pa.array(paths, pa.list_(pa.string()))], ["tree", "block", "path"])


def descend(tiers: Sequence[DataFrame], paths: DataFrame) -> DataFrame:
    """The lowest tier's blocks with the ``path`` from each block's root to the top.

    ``paths`` has what lies above each tree: tree, block (0) and path.
    """
    for tier in reversed(tiers[1:]):
        paths = tier.join(paths, ["tree", "block"]).mapInArrow(_leaf_paths, "tree STRING, block BIGINT, path ARRAY<STRING>")
    return tiers[0].join(paths, ["tree", "block"])


def _proven_group(rows: pa.Table, blocks: pa.Table) -> pa.Table:
    block = blocks.to_pylist()[0]
    levels = block_levels(block["size"])
    nodes = _unpacked(block["nodes"], block["size"], levels, block["block"])
    proofs, folded = [], []
    for position, claimed in zip(rows["position"].to_pylist(), rows["claimed"].to_pylist()):
        path = siblings(nodes, levels, position % BLOCK) + block["path"]
        proofs.append(digest("".join(path)))
        folded.append(fold(claimed, path))
    kept = rows.select(["doc_id", "leaf"])
    return kept.append_column("subroot", pa.array([block["subroot"]] * len(rows), pa.string())).append_column("proof_sha256", pa.array(proofs, pa.string())).append_column("folded_root", pa.array(folded, pa.string()))


def prove_rows(rows: DataFrame) -> DataFrame:
    """Build the manifest of ``rows`` and check each row's claimed digest against it.

    ``rows`` has doc_id, source (its group), leaf (the digest that enters the manifest) and claimed (the
    digest of the row as somebody now holds it). Returns doc_id, leaf, subroot (of its group), root,
    proof_sha256 (digest of the row's siblings, from the leaf up), folded_root (what claimed and the siblings lead
    to) and verified (whether that is the root).

    Groups are ordered by name, null first; rows by doc_id, null first, equal ids by their digests, so
    repeated rows are leaves of their own. A row alone in the dataset is its own root and has an empty
    proof. An empty table gives no rows.
    """
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    leaves = numbered(stored(rows.select(tree.alias("tree"), "doc_id", "leaf", "claimed")), ["doc_id", "leaf"])
    tiers = build_tiers(leaves.withColumnRenamed("leaf", "digest"))
    groups = tiers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("root").alias("digest"))
    groups = stored(numbered(groups, ["name"]))
    over = build_tiers(groups)
    top = over[-1].select("root").first()
    start = over[-1].select("tree", "block", F.array().cast("array<string>").alias("path"))
    ends = descend(over, start).mapInArrow(_leaf_paths, "tree STRING, block BIGINT, path ARRAY<STRING>")
    named = groups.select(F.col("position").alias("block"), "name", F.col("digest").alias("subroot"))
    ends = stored(ends.drop("tree").join(named, "block").select(F.col("name").alias("tree"), F.lit(0).cast("bigint").alias("block"), "path", "subroot"))
    blocks = descend(tiers, ends.drop("subroot")).join(ends.select("tree", "subroot"), "tree")
    pairs = leaves.withColumn("block", F.floor(F.col("position") / BLOCK)).groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    proven = pairs.applyInArrow(_proven_group, f"doc_id {id_type}, leaf STRING, subroot STRING, proof_sha256 STRING, folded_root STRING")
    root = F.lit(top.root if top else None).cast("string")
    return proven.select("doc_id", "leaf", "subroot", root.alias("root"), "proof_sha256", "folded_root", (F.col("folded_root") == root).alias("verified"))
