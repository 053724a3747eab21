"""Contiguous shards of nearly equal bytes, cut from global prefix sums of row sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telcolens.llm.common import stored


def text_size(text: str = "text"):
    """UTF-8 bytes of a text plus one for its line end; a null text has only the line end."""
    return F.coalesce(F.octet_length(F.col(text)), F.lit(0)).cast("long") + 1


def assign_byte_shards(rows: DataFrame, order: list[str], size: str, shards: int) -> DataFrame:
    """Add `shard` (0 to shards - 1) and `slot` (position within the shard, from 0) to narrow rows.

    Rows are range-partitioned in the given order, each partition adds up its sizes, and the few partition totals give
    every partition its global offset. A row belongs to the shard in whose equal byte range its middle byte lies, so
    shards are contiguous in the order and differ from the mean by less than one row. Each row needs a size of at
    least 0. Equal order values are spread over partitions by a running number, so a value held by a large share of the
    rows does not fill one task. Rows without anything else to order them by (exact repeats) may swap places. An empty table gives no rows.
    Columns `shard` and `slot` of the input are replaced.
    """
    rows = rows.drop("shard", "slot")
    keys = [F.col(c) for c in order] + [F.col("_row")]
    parts = stored(
        rows.withColumn("_row", F.monotonically_increasing_id())
        .repartitionByRange(*keys)
        .withColumn("_part", F.spark_partition_id()),
        "shards",
    )
    totals = parts.groupBy("_part").agg(F.sum(size).alias("_bytes"), F.count("*").alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_part",
        F.coalesce(F.sum("_bytes").over(before), F.lit(0)).alias("_bytes_before"),
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rows_before"),
        F.sum("_bytes").over(Window.partitionBy()).alias("_total"),
    )
    within = Window.partitionBy("_part").orderBy(*keys)
    middle = F.col("_bytes_before") + F.sum(size).over(within) - F.expr(f"({size} + 1) div 2")
    placed = parts.join(F.broadcast(offsets), "_part").select(
        *rows.columns,
        F.least(F.floor(middle / F.greatest("_total", F.lit(1)) * shards), F.lit(shards - 1)).cast("int").alias("shard"),
        (F.col("_rows_before") + F.row_number().over(within) - 1).alias("_index"),
    )
    firsts = placed.groupBy("shard").agg(F.min("_index").alias("_first"))
    return placed.join(F.broadcast(firsts), "shard").select(
        *rows.columns, "shard", (F.col("_index") - F.col("_first")).alias("slot")
    )


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Shard of each document in doc_id order: doc_id, size, text_crc32, shard, slot.

    The checksum is that of the text's UTF-8 bytes (null for a null text) and lets a reader verify a moved shard.
    """
    narrow = docs.select("doc_id", text_size().alias("size"), F.crc32("text").alias("text_crc32"))
    return assign_byte_shards(narrow, ["doc_id", "text_crc32"], "size", shards)
