"""List ranking and the prefix tree against plain sequential versions."""

import hashlib
import random

from telcolens.llm.list_ranking import rank_list
from telcolens.llm.prefix_trie import prefix_tree


def test_rank_list(spark):
    items = random.Random(5).sample(range(10_000), 700)
    links = spark.createDataFrame(list(zip(items, [*items[1:], -1], strict=True)), "item long, next long").repartition(4)
    assert {r.item: r.position for r in rank_list(links, last_items=20).collect()} == {x: i for i, x in enumerate(items)}
    assert rank_list(links.where("false")).count() == 0


def expected_tree(turns, ids):
    """Every node by walking through whole conversations."""
    by_conv = {c: [] for c in ids}
    for conv, turn, role, text in turns:
        if conv is not None:
            by_conv.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(rows)) for c, rows in by_conv.items()}
    members = {}
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members.setdefault(path[:d], []).append(c)
    rows = set()
    for path, convs in members.items():
        subtree = [p for p in members if p[: len(path)] == path]
        leaves = [p for p in subtree if not any(q[:-1] == p for q in members if q)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].split()) for p in subtree if p)
        ends = ",".join(str(c) for c in sorted(convs) if len(paths[c]) == len(path))
        children = sum(1 for p in subtree if len(p) == len(path) + 1)
        parent = min(members[path[:-1]]) if path else None
        rows.add((min(convs), len(path), parent, len(convs), children, len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def test_prefix_tree(spark, no_docs):
    """Made-up chat turns: a common opening, a long conversation, null turns, roles and texts, and a repeated row."""
    draw = random.Random(3)
    turns = [(c, t, "user" if t % 2 == 0 else "assistant", draw.choice(["hi", "yes please", "a b c"])) for c in range(60) for t in range(c % 5)]
    turns += [(100, t, "user", "hi" if t < 3 else f"turn {t}") for t in range(300)]
    turns += [(101, None, "user", "hi"), (101, 0, None, "yes please"), (102, 0, "user", None), (103, 0, "user", "hi"), (103, 0, "user", "hi"), (None, 0, "user", "x")]
    table = spark.createDataFrame([(*t, "extra") for t in turns], "conv_id long, turn long, role string, text string, depth string").repartition(6)
    ids = sorted({t[0] for t in turns if t[0] is not None} | {7, 10, 500})
    found = prefix_tree(table, spark.createDataFrame([(i,) for i in [*ids, 500]], "conv_id long"), last_items=50).collect()
    assert len(found) == len({(r.conv_id, r.depth) for r in found})
    assert {tuple(r) for r in found} == expected_tree(turns, ids)
    assert {tuple(r) for r in prefix_tree(table).collect()} == expected_tree(turns, [])
    assert prefix_tree(table.where("false")).count() == 0
