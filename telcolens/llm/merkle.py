"""Merkle manifest of a table: one root digest, and a proof for every row that it belongs to it.

Digests are SHA-256 in lowercase hex. A tree has its rows as leaves; every two neighbouring digests are joined and hashed, and a single one left
over at the end of a level is hashed alone, until one is left. The trees' roots, in the order of their names, form one more tree.

A tree is worked through in blocks of neighbouring leaves. Within a block, digests travel forward in time: nodes are labelled
level by level, and a priority queue ordered by label hands every digest to the parent it is for. Between blocks, Spark's shuffle
does the same with the blocks' top digests. A sweep in the reverse order then hands every node the siblings on its way to the root.
"""

from __future__ import annotations

import hashlib
import heapq

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telcolens.llm.common import stored
from telcolens.llm.scans import running_totals

LEVELS = 12
TREE, INDEX, BLOCK, DIGEST = "_tree", "_index", "_block", "_digest"


def row_digest(columns: list[str | Column]) -> Column:
    """Digest of a row's values: each is written as UTF-8 bytes with their count and a colon before them, a null as a dash."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _joined(digests: list[str]) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def _climb(digests: list[str], levels: int, whole: bool) -> tuple[str, list[dict[int, list[str]]]]:
    """The digest on top of a block, and the children of every node by level.

    A block that is a whole tree ends where one node is left; else it goes on to its full height.
    """
    queue = [(0, i, d) for i, d in enumerate(digests)]  # sorted, so already a heap
    runs: list[dict[int, list[str]]] = [{} for _ in range(levels)]
    nodes = len(digests)
    for level in range(levels):
        if nodes == 1 and whole:
            return queue[0][2], runs[:level]
        for parent in range((nodes + 1) // 2):
            run = []
            while queue and queue[0][0] == level and queue[0][1] // 2 == parent:
                run.append(heapq.heappop(queue)[2])
            runs[level][parent] = run
            heapq.heappush(queue, (level + 1, parent, _joined(run)))
        nodes = (nodes + 1) // 2
    return queue[0][2], runs


def _block_of(rows: pa.Table, levels: int) -> tuple[pa.Table, str, list[dict[int, list[str]]]]:
    """A block's rows in order, its top digest, and the children of its nodes."""
    rows = rows.sort_by(INDEX)
    whole = rows[BLOCK][0].as_py() == 0 and rows.num_rows < 1 << levels
    return rows, *_climb(rows[DIGEST].to_pylist(), levels, whole)


def _tops(nodes: DataFrame, levels: int) -> DataFrame:
    """The top digest of every block, numbered like the blocks."""

    def top(rows: pa.Table) -> pa.Table:
        rows, digest, _ = _block_of(rows, levels)
        return pa.table({TREE: rows[TREE][:1], INDEX: rows[BLOCK][:1], DIGEST: [digest]})

    return nodes.select(TREE, INDEX, BLOCK, DIGEST).groupBy(TREE, BLOCK).applyInArrow(top, f"{TREE} string, {INDEX} long, {DIGEST} string")


def _proofs(nodes: DataFrame, above: DataFrame, levels: int) -> DataFrame:
    """Hand every node its siblings up to the root: those within its block, then those of the block's top.

    A proof has one text per level: L or R and the digest of the sibling on that side, or nothing where a node is hashed alone.
    """
    schema = nodes.select("*", F.array().cast("array<string>").alias("proof"), F.lit("").alias("subroot"), F.lit("").alias("root")).schema

    def hand_down(rows: pa.Table, top: pa.Table) -> pa.Table:
        rows, _, runs = _block_of(rows, levels)
        paths = {0: top["proof"][0].as_py()}
        for level in reversed(runs):
            below = {}
            for parent, run in level.items():
                rest = paths[parent]
                if len(run) == 1:
                    below[2 * parent] = ["", *rest]
                else:
                    below[2 * parent], below[2 * parent + 1] = [f"R{run[1]}", *rest], [f"L{run[0]}", *rest]
            paths = below
        n = rows.num_rows
        added = [pa.array([paths[i] for i in range(n)], pa.list_(pa.string())), *(pa.array([top[c][0].as_py()] * n) for c in ("subroot", "root"))]
        return pa.table([*rows.columns, *added], names=schema.names)

    return nodes.groupBy(TREE, BLOCK).cogroup(above.groupBy(TREE, INDEX)).applyInArrow(hand_down, schema)


def _forest(leaves: DataFrame, levels: int) -> tuple[list[DataFrame], DataFrame]:
    """Every tree's blocks, level by level of blocks, and the trees' roots."""
    block = F.shiftright(INDEX, levels).alias(BLOCK)
    steps = [stored(leaves.select("*", block), "merkle")]
    while True:
        tops = stored(_tops(steps[-1], levels), "merkle")
        if not tops.agg(F.max(INDEX)).first()[0]:
            return steps, tops
        steps.append(tops.select("*", block))


def manifest(rows: DataFrame, tree: str, order: list[str], leaf: str = "leaf", levels: int = LEVELS) -> DataFrame:
    """Add `subroot` (of the row's tree), `root` and `proof` to rows that have their digest in `leaf`.

    `tree` names a text column; rows with equal values form a tree (null too, which comes first), sorted by `order` and then by
    digest. Rows equal in these may swap places, which changes no digest of the trees. Keep the other columns narrow, since they travel with
    the rows; `subroot`, `root` and `proof` among them are replaced. A table with one row has its leaf as root and an empty proof, an empty table gives no rows.

    Tasks hold 2 ** levels leaves at most, so neither the size of a tree nor the number of trees is bound by a task's memory.
    """
    rows = rows.drop("subroot", "root", "proof")
    named = rows.select("*", F.coalesce(F.concat(F.lit("="), F.col(tree)), F.lit("")).alias(TREE), F.col(leaf).alias(DIGEST), F.lit(1).cast("long").alias("_one"))
    leaves = running_totals(named, [TREE], [*order, leaf], {INDEX: "_one"}).drop("_one")
    steps, roots = _forest(leaves, levels)
    trees = running_totals(roots.select(F.col(TREE).alias("_name"), DIGEST, F.lit("").alias(TREE)), [], ["_name"], index=INDEX)
    top_steps, root = _forest(trees, levels)
    above = root.select(TREE, INDEX, F.array().cast("array<string>").alias("proof"), F.lit("").alias("subroot"), F.col(DIGEST).alias("root"))
    for nodes in reversed(top_steps):
        above = _proofs(nodes, above, levels)
    above = above.select(F.col("_name").alias(TREE), F.lit(0).cast("long").alias(INDEX), "proof", F.col(DIGEST).alias("subroot"), "root")
    for nodes in reversed(steps):
        above = _proofs(nodes, above, levels)
    return above.select(*rows.columns, "subroot", "root", "proof")


def siblings_digest(proof: str = "proof") -> Column:
    """Digest of a proof's siblings, from leaf to root."""
    return F.sha2(F.array_join(F.transform(F.col(proof), lambda s: F.substring(s, 2, 64)), ""), 256)


def folded_root(leaf: str | Column, proof: str = "proof") -> Column:
    """The root that a leaf and its proof lead to; it equals the manifest's root only if the row is unchanged."""

    def step(digest: Column, sibling: Column) -> Column:
        other = F.substring(sibling, 2, 64)
        return F.sha2(F.when(sibling.startswith("L"), F.concat(other, digest)).otherwise(F.concat(digest, other)), 256)

    return F.aggregate(F.col(proof), F.col(leaf) if isinstance(leaf, str) else leaf, step)
