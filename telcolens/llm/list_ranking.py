"""Positions in a linked list that is spread over a cluster."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telcolens.llm.common import stored

LAST_ITEMS = 10_000
END = -1


def rank_list(links: DataFrame, last_items: int = LAST_ITEMS) -> DataFrame:
    """Position (from 0) of every item of one linked list: item, position.

    `links` has one row per item (item, next: long); the last item's next is END. In each round every item draws a coin, and an item
    with heads that follows one with tails leaves the list: its predecessor takes over its link and remembers the distance. A quarter of
    the list leaves per round on average. Once at most `last_items` are left, one task numbers these by their distances, and the
    items return in the reverse order of leaving, each placed by its predecessor. Every round is one join on unique keys, so no
    task gets more than its share. An empty list gives no rows.
    """
    chain = stored(links.select("item", "next", F.lit(1).cast("long").alias("steps")), "list")
    left = []
    while chain.count() > last_items:
        heads = F.xxhash64("item", F.lit(len(left))) % 2 == 0
        stays = chain.where(~heads)
        may_leave = chain.where(heads).select(F.col("item").alias("leaver"), F.col("next").alias("its_next"), F.col("steps").alias("its_steps"))
        met = stored(stays.join(may_leave, stays.next == may_leave.leaver, "full_outer"), "list")
        follows = F.col("item").isNotNull() & F.col("leaver").isNotNull()
        left.append(met.where(follows).select(F.col("leaver"), F.col("item").alias("after"), "steps"))
        chain = met.select(
            F.coalesce("item", "leaver").alias("item"),
            F.when(F.col("leaver").isNull(), F.col("next")).otherwise(F.col("its_next")).alias("next"),
            F.when(follows, F.col("steps") + F.col("its_steps")).otherwise(F.coalesce("steps", "its_steps")).alias("steps"),
        )
    placed = chain.coalesce(1).mapInPandas(_walk, "item long, position long")
    while left:
        placed = stored(placed, "list")
        back = left.pop()
        placed = placed.union(
            back.join(placed, back.after == placed.item).select(back.leaver.alias("item"), (F.col("position") + F.col("steps")).alias("position"))
        )
    return stored(placed, "list")


def _walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Number the few remaining items from the one that follows no other."""
    rest = list(batches)
    if not rest:
        return
    rows = pd.concat(rest)
    after = {item: (to, steps) for item, to, steps in zip(rows["item"].tolist(), rows["next"].tolist(), rows["steps"].tolist(), strict=True)}
    items, positions, position = [], [], 0
    item = next(iter(after.keys() - {to for to, _ in after.values()}), END)
    while item != END:
        items.append(item)
        positions.append(position)
        item, steps = after[item]
        position += steps
    yield pd.DataFrame({"item": items, "position": positions}, dtype="int64")
