"""Prefix tree of conversations: which openings they share, and how many words sharing them saves."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telcolens.llm.common import stored
from telcolens.llm.list_ranking import END, LAST_ITEMS, rank_list
from telcolens.llm.mixing import word_count
from telcolens.llm.scans import running_totals

NODE = ["depth", "a", "b"]


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, last_items: int = LAST_ITEMS) -> DataFrame:
    """One row per distinct opening (the first `depth` turns) of any conversation, down from the empty one at depth 0.

    `turns` has conv_id, turn, role and text; `conversations` (conv_id) adds conversations without a turn. Result, all long but the digest:
    conv_id (the smallest that begins this way; with depth it identifies the node), depth, parent_conv_id (null at the root), n_convs,
    n_children, n_leaves (nodes without children in the subtree, itself included), saved_tokens (words that need not be
    read again in the subtree if shared turns are read once), ends_sha256 (over the ascending ids of the conversations that end here).

    Turns sort by `turn`, null first, and equal turn numbers by a hash of role and text. A null role or text counts as empty, repeated
    rows are repeated turns, and turns without conv_id are left out. An empty table has no node. Other columns are ignored.
    """
    openings = stored(_openings(turns), "trie")
    last = openings.groupBy("conv_id").agg(F.max_by(F.struct(*NODE), "depth").alias("_end")).select("conv_id", "_end.*")
    if conversations is not None:
        last = conversations.select("conv_id").where("conv_id is not null").distinct().join(last, "conv_id", "left")
    ends = stored(last.select("conv_id", *(F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in NODE)), "trie")
    nodes = _with_parents(_nodes(openings, ends), ends)
    numbered = running_totals(
        nodes.withColumn("_one", F.lit(1).cast("long")), ["depth", "parent_conv_id"], ["conv_id"], {"older": "_one"}, index="id"
    )
    return _subtree_totals(stored(numbered.drop("_one"), "trie"), last_items)


def _openings(turns: DataFrame) -> DataFrame:
    """Each conversation's openings: conv_id, depth, a and b (a 128-bit hash of the turns so far), those of the parent, words of the last turn.

    The hash combines one hash per (position, role, text) by exclusive or, so it is a running total and a conversation of any length
    can be spread over many tasks.
    """
    said = [F.coalesce(F.col(c), F.lit("")) for c in ("role", "text")]
    narrow = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.xxhash64(F.lit(1), *said).alias("h1"), F.xxhash64(F.lit(2), *said).alias("h2"),
        word_count().alias("words"), F.lit(1).cast("long").alias("one"),
    )
    placed = running_totals(stored(narrow, "trie"), ["conv_id"], ["turn", "h1", "h2"], {"before": "one"})
    keyed = placed.select(
        "conv_id", (F.col("before") + 1).alias("depth"), "words",
        F.xxhash64("h1", "before").alias("own_a"), F.xxhash64(F.lit(3), "h2", "before").alias("own_b"),
    )
    hashed = running_totals(keyed, ["conv_id"], ["depth"], xors={"parent_a": "own_a", "parent_b": "own_b"})
    return hashed.select(
        "conv_id", "depth", F.col("parent_a").bitwiseXOR(F.col("own_a")).alias("a"), F.col("parent_b").bitwiseXOR(F.col("own_b")).alias("b"),
        "parent_a", "parent_b", "words",
    )


def _nodes(openings: DataFrame, ends: DataFrame) -> DataFrame:
    """One row per opening, with the digest of the conversations that end there."""
    below = openings.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("words").alias("words"),
        F.min("parent_a").alias("parent_a"), F.min("parent_b").alias("parent_b"),
    )
    none = F.lit(None).cast("long")
    root = ends.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        *(F.lit(0).cast("long").alias(c) for c in NODE), "conv_id", "n_convs", F.lit(0).cast("long").alias("words"),
        none.alias("parent_a"), none.alias("parent_b"),
    )
    sorted_ends = ends.select(*NODE, "conv_id").repartition(*NODE).sortWithinPartitions(*NODE, "conv_id")
    digests = sorted_ends.mapInArrow(_digest_ends, "depth long, a long, b long, ends_sha256 string")
    return below.unionByName(root).join(digests, NODE, "left").fillna(hashlib.sha256().hexdigest(), ["ends_sha256"])


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids. The rows come sorted, so memory doesn't grow with the number of ids of a node."""
    node, digest = None, hashlib.sha256()
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch.column(i).to_numpy() for i in range(3)], axis=1)
        ids = batch.column(3).to_pylist()
        cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(ids)]
        done = []
        for start, end in zip(cuts, cuts[1:], strict=False):
            here = tuple(keys[start].tolist())
            if here != node:
                if node is not None:
                    done.append((*node, digest.hexdigest()))
                node, digest = here, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(",".join(map(str, ids[start:end])).encode())
        yield _digest_rows(done)
    if node is not None:
        yield _digest_rows([(*node, digest.hexdigest())])


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * 4
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=[*NODE, "ends_sha256"])


def _with_parents(nodes: DataFrame, ends: DataFrame) -> DataFrame:
    """Replace the parent's hash by the smallest conversation that begins like it. Children of the root need no join."""
    nodes = stored(nodes, "trie")
    kept = ["conv_id", "depth", "n_convs", "words", "ends_sha256"]
    root = ends.agg(F.min("conv_id")).first()[0]
    top = nodes.where("depth <= 1").select(*kept, F.when(F.col("depth") == 1, F.lit(root)).cast("long").alias("parent_conv_id"))
    parents = nodes.select(
        (F.col("depth") + 1).alias("depth"), F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id")
    )
    return top.union(nodes.where("depth > 1").join(parents, ["depth", "parent_a", "parent_b"]).select(*kept, "parent_conv_id"))


def _subtree_totals(nodes: DataFrame, last_items: int) -> DataFrame:
    """Add up leaves and savings of every subtree along an Euler tour.

    The tour enters and leaves each node once (items 2 * id and 2 * id + 1). What is found between both is the node's subtree, so
    the difference of two running totals gives its sum, however deep the tree is.
    """
    enter, leave = F.col("id") * 2, F.col("id") * 2 + 1
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent_conv_id").alias("conv_id")).agg(
        F.min("id").alias("first"), F.max("id").alias("last"), F.count("*").alias("n_children")
    )
    family = stored(nodes.join(children, ["depth", "conv_id"], "left").fillna(0, ["n_children"]), "trie")
    is_leaf = F.col("n_children") == 0

    def link(item: Column, to: Column) -> Column:
        return F.struct(item.cast("long").alias("item"), to.cast("long").alias("next"))

    steps = F.array(
        link(enter, F.when(is_leaf, leave).otherwise(F.col("first") * 2)),
        F.when(~is_leaf, link(F.col("last") * 2 + 1, leave)),
        F.when(F.col("older") > 0, link(leave - 2, enter)),
        F.when(F.col("depth") == 0, link(leave, F.lit(END))),
    )
    tour = rank_list(family.select(F.explode(steps).alias("_step")).where("_step is not null").select("_step.*"), last_items)
    values = family.select(enter.alias("item"), is_leaf.cast("long").alias("leaf"), ((F.col("n_convs") - 1) * F.col("words")).alias("saving"))
    summed = running_totals(tour.join(values, "item", "left"), [], ["position"], {"leaves": "leaf", "savings": "saving"})
    totals = summed.groupBy(F.shiftright("item", 1).alias("id")).agg(
        (F.max("leaves") - F.min("leaves")).alias("n_leaves"), (F.max("savings") - F.min("savings")).alias("saved_tokens")
    )
    return family.join(totals, "id").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"
    )
