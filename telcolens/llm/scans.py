"""Running totals over sorted tables, also where one segment fills many partitions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telcolens.llm.common import stored

PART, ROW, OPEN, LOCAL = "_part", "_row_in_part", "_open", "_local_"
WRAP = 1 << 64


def _segment_starts(batch: pa.RecordBatch, segment: list[str], last: tuple | None) -> tuple[np.ndarray, tuple]:
    """Which rows begin a new segment, and the segment of the last row."""
    starts = np.zeros(batch.num_rows, bool)
    for name in segment:
        codes = batch.column(name).dictionary_encode(null_encoding="encode").indices.to_numpy(zero_copy_only=False)
        starts[1:] |= codes[1:] != codes[:-1]
    keys = [tuple(batch.column(name)[i].as_py() for name in segment) for i in (0, batch.num_rows - 1)]
    starts[0] = keys[0] != last
    return starts, keys[1]


def _before(values: np.ndarray, starts: np.ndarray, carry: int, xor: bool) -> tuple[np.ndarray, int]:
    """Total of the earlier rows of each row's segment, and the total up to the end of the batch."""
    add = np.bitwise_xor if xor else np.add
    through = add.accumulate(values)
    before = np.concatenate([[np.int64(0)], through[:-1]])
    first = np.maximum.accumulate(np.where(starts, np.arange(len(values)), -1))
    offset = np.where(first >= 0, before[np.maximum(first, 0)], 0)
    out = before ^ offset if xor else before - offset
    out = np.where(first >= 0, out, out ^ carry if xor else out + carry)
    return out, int(out[-1] ^ values[-1] if xor else out[-1] + values[-1])


def running_totals(
    rows: DataFrame, segment: list[str], order: list[str | Column], sums: dict[str, str] | None = None, xors: dict[str, str] | None = None,
    index: str | None = None,
) -> DataFrame:
    """Add to every row the totals of the rows that come before it in its segment.

    `sums` and `xors` map new column names to long columns that are added up or combined by exclusive or; a null counts as 0.
    `index` names a column for the row's number in the whole sorted table, from 0. Rows sort by segment (nulls first), then by
    `order`; rows equal in both may swap places.

    The table is range-partitioned once, each task runs through its sorted part batch by batch, and one row per partition carries
    the totals into the next one. So a segment may be longer than any task's share. An empty table gives no rows.
    """
    sums, xors = sums or {}, xors or {}
    spark, totals = rows.sparkSession, {**sums, **xors}
    keys = [F.col(c) for c in segment] + [F.col(c) if isinstance(c, str) else c for c in order]
    schema = rows.select(
        "*", F.lit(0).alias(PART), F.lit(0).cast("long").alias(ROW), F.lit(True).alias(OPEN), *(F.lit(0).cast("long").alias(LOCAL + n) for n in totals)
    ).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, row, last, still_open, carry = TaskContext.get().partitionId(), 0, None, True, dict.fromkeys(totals, 0)
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            if last is None:
                last = tuple(batch.column(name)[0].as_py() for name in segment)
            starts, last = _segment_starts(batch, segment, last)
            opened = still_open & ~np.maximum.accumulate(starts)
            still_open = bool(opened[-1])
            columns = [pa.array(np.full(n, part, np.int32)), pa.array(np.arange(row, row + n)), pa.array(opened)]
            for name, source in totals.items():
                values = batch.column(source).fill_null(0).to_numpy(zero_copy_only=False)
                before, carry[name] = _before(values, starts, carry[name], name in xors)
                columns.append(pa.array(before))
            row += n
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=schema.names)

    parts = stored(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema), "running")
    of_part = F.struct(*(F.col(c) for c in segment), F.lit(0).alias("_"))
    tail = F.struct(F.col(OPEN), *(F.col(LOCAL + n) for n in totals), *(F.coalesce(F.col(c), F.lit(0)).alias(f"_own_{n}") for n, c in totals.items()))
    ends = parts.groupBy(PART).agg(
        F.min_by(of_part, ROW).alias("first"), F.max_by(of_part, ROW).alias("last"), F.max_by(tail, ROW).alias("tail"), F.count("*").alias("rows")
    )
    carries, carry, rows_before, last = [], dict.fromkeys(totals, 0), 0, None
    for end in sorted(ends.collect(), key=lambda r: r[PART]):  # one row per partition
        if end["first"] != last:
            carry = dict.fromkeys(totals, 0)
        carries.append((end[PART], rows_before, *(_signed(carry[n]) for n in totals)))
        rows_before, last = rows_before + end["rows"], end["last"]
        own = {n: _combined(end["tail"][LOCAL + n], end["tail"][f"_own_{n}"], n in xors) for n in totals}
        carry = {n: _combined(carry[n], own[n], n in xors) if end["tail"][OPEN] else own[n] for n in totals}
    offsets = spark.createDataFrame(carries, ", ".join([f"{PART} int", "_rows_before long", *(f"`_carry_{n}` long" for n in totals)]))

    def total(name: str) -> Column:
        local, carried = F.col(LOCAL + name), F.when(F.col(OPEN), F.col(f"_carry_{name}")).otherwise(F.lit(0))
        return (local.bitwiseXOR(carried) if name in xors else local + carried).alias(name)

    position = [(F.col(ROW) + F.col("_rows_before")).alias(index)] if index else []
    return parts.join(F.broadcast(offsets), PART).select(*rows.columns, *(total(n) for n in totals), *position)


def _combined(a: int, b: int, xor: bool) -> int:
    return (a % WRAP) ^ (b % WRAP) if xor else a + b


def _signed(x: int) -> int:
    return (x + WRAP // 2) % WRAP - WRAP // 2
