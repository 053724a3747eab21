"""Turn one wide row into several narrow rows (an in-place unpivot, no shuffle)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def explode_rows(rows: list[dict[str, Column]]) -> Column:
    """inline() over an array of structs whose fields are named by the dict keys."""
    return F.inline(F.array(*[F.struct(*[c.alias(k) for k, c in r.items()]) for r in rows]))


def metric_rows(pairs, name: str = "Metric", value: str = "Value") -> Column:
    """(label, long column) pairs as (name, value) rows."""
    return explode_rows([{name: F.lit(label), value: c.cast("long")} for label, c in pairs])


REPEAT_BLOCK = 10_000


def repeat_rows(rows: DataFrame, count: str, number: str, block: int = REPEAT_BLOCK) -> DataFrame:
    """Each row as often as its `count` says, numbered from 0 in `number`; `count` goes.

    A row with a huge count is first cut into blocks, which are dealt over the tasks, so no task unfolds it alone.
    """
    blocks = rows.withColumn("_block", F.explode(F.expr(f"sequence(0L, ({count} - 1) div {block})"))).repartition(*rows.columns, "_block")
    first = F.col("_block") * block
    numbers = F.sequence(first, F.least(first + block, F.col(count)) - 1)
    return blocks.where(F.col(count) > 0).withColumn(number, F.explode(numbers)).drop("_block", count)
