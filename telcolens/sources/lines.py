"""Positional helpers over line tables (file_name, line_no, line).

Landing files arrive as one row per text line. Record boundaries (blank lines, section
markers) need "the last marker at or before this line" and "the k-th record of this file".
A window partitioned by file alone would put a whole multi-GB export into one task, so both
are computed in two levels: a bounded window inside fixed-size chunks of each file, plus a
small per-chunk carry (one row per chunk) that is scanned per file.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telcolens import schemas
from telcolens.sources.landing import files_in, unsound_files

logger = logging.getLogger(__name__)

# Lines per chunk: a chunk is the largest group any single task has to sort.
DEFAULT_CHUNK = 1 << 16


def last_marker(df: DataFrame, file_col: str, pos_col: str, marker: Column, out: str,
                chunk: int = DEFAULT_CHUNK, value: Column | None = None) -> DataFrame:
    """Add `out` = greatest `pos_col` of a marker row at or before each row of the same file (NULL if none).

    With `value`, `out` is instead the struct (pos, value) of that marker row.
    """
    mark = F.col(pos_col) if value is None else F.struct(F.col(pos_col).alias("pos"), value.alias("value"))
    tagged = df.withColumn("_chunk", F.floor(F.col(pos_col) / chunk).cast("long")).withColumn(
        "_mark", F.when(marker, mark))
    in_chunk = Window.partitionBy(file_col, "_chunk").orderBy(pos_col).rowsBetween(Window.unboundedPreceding, 0)
    tagged = tagged.withColumn("_local", F.max("_mark").over(in_chunk))
    carry = tagged.groupBy(file_col, "_chunk").agg(F.max("_mark").alias("_chunk_mark"))
    before = Window.partitionBy(file_col).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = carry.select(file_col, "_chunk", F.max("_chunk_mark").over(before).alias("_carry"))
    return (
        tagged.join(carry, [file_col, "_chunk"], "left")
        .withColumn(out, F.coalesce(F.col("_local"), F.col("_carry")))
        .drop("_chunk", "_mark", "_local", "_carry")
    )


def number_within_file(df: DataFrame, file_col: str, pos_col: str, out: str,
                       chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Add `out` = 1-based rank of each row's `pos_col` within its file; rows with equal positions share a number."""
    tagged = df.withColumn("_chunk", F.floor(F.col(pos_col) / chunk).cast("long"))
    in_chunk = Window.partitionBy(file_col, "_chunk").orderBy(pos_col)
    tagged = tagged.withColumn("_local", F.dense_rank().over(in_chunk))
    sizes = tagged.groupBy(file_col, "_chunk").agg(F.max("_local").alias("_n"))
    before = Window.partitionBy(file_col).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(file_col, "_chunk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        tagged.join(sizes, [file_col, "_chunk"], "left")
        .withColumn(out, (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_chunk", "_local", "_offset")
    )


def _readable(spark: SparkSession, paths) -> list[str]:
    """Files under `paths` without damaged compressed ones, which are logged. Any other fault still fails the job."""
    files = files_in(spark, paths)
    broken = {r["path"] for r in unsound_files(files).collect()}
    for path in sorted(broken):
        logger.warning("left out unreadable file %s", path)
    return [r["path"] for r in files.select("path").collect() if r["path"] not in broken]


def read_text_lines(spark: SparkSession, paths, skip_unreadable: bool = False) -> DataFrame:
    """Raw landing files as a line table. line_no orders lines within a file, from 1 (not dense).

    By default an unreadable file (for example a truncated gzip) fails the job, which is what a
    subscriber load needs; porting loads pass `skip_unreadable=True` to log such files and leave them
    out whole.

    A line's position is (ordinal of its split within the file, row index inside the split), both
    taken at the scan before any shuffle, so file order survives however a file is split. Gzip files
    are read whole by one task each; that task only decompresses and tags lines, and the parsers'
    first shuffle on (file, chunk) spreads the rest.
    """
    if skip_unreadable:
        paths = _readable(spark, paths)
        if not paths:
            return spark.createDataFrame([], schemas.LINES)
    raw = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        # row index inside the split: the low 33 bits of the monotonically increasing id
        F.expr("monotonically_increasing_id() & 8589934591").alias("_row"),
        F.col("value").alias("line"),
    )
    splits = raw.select("_path", "_block").distinct().withColumn(
        "_split", F.dense_rank().over(Window.partitionBy("_path").orderBy("_block")) - 1)
    return raw.join(splits, ["_path", "_block"]).select(
        F.regexp_extract("_path", r"([^/]*)$", 1).alias("file_name"),
        (F.col("_split").cast("long") * F.lit(1 << 33) + F.col("_row") + 1).alias("line_no"),
        "line",
    )
