"""Helpers shared by the text operators."""

from __future__ import annotations

import functools
import uuid
from collections.abc import Callable, Iterable
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HELD_OUT_REMAINDER = 2
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
STORED_HERE: ContextVar[list[str] | None] = ContextVar("stored_here", default=None)


def shared_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job under the cluster's shared `spark.checkpoint.dir`."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    return f"{root.rstrip('/')}/{job}-{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write a table to the shared folder once and read it back, which ends its lineage.

    Shuffle files of the write go as soon as it ends, so a job of many steps needs disk for its largest step only.
    """
    spark = df.sparkSession
    path = shared_folder(spark, job)
    before = spark.conf.get(CLEAN_UP)
    spark.conf.set(CLEAN_UP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEAN_UP, before)
    if (own := STORED_HERE.get()) is not None:
        own.append(path)
    return spark.read.schema(df.schema).parquet(path)


def only_result_stays(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Store an operator's result at once and remove the tables that it stored on the way, so they take no disk from later steps."""

    @functools.wraps(operator)
    def run(*args, **kwargs) -> DataFrame:
        before = STORED_HERE.set([])
        try:
            result = operator(*args, **kwargs)
            steps = list(STORED_HERE.get())
        finally:
            STORED_HERE.reset(before)
        result = stored(result, operator.__name__)
        context = result.sparkSession.sparkContext
        for step in steps:
            path = context._jvm.org.apache.hadoop.fs.Path(step)
            path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
        return result

    return run


def is_held_out(key: str) -> Column:
    """Rows kept away from every training set: a quarter of the keys, chosen by checksum."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 4 == HELD_OUT_REMAINDER, F.lit(False))


def sample_limit(share: float) -> int:
    """The 64-bit hash below which a share of all hashes lies; above 0 for any share, however small."""
    return max(-(1 << 63) + 1, min((1 << 63) - 1, int(share * (1 << 64)) - (1 << 63)))


def sample_hash(key: str) -> Column:
    """A hash of a row's key over the whole 64-bit range, to compare with `sample_limit`."""
    return F.xxhash64(key, F.lit("sample"))


def at_most(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About `rows` rows at most, chosen by a hash of the key, without gathering them in one task.

    The share is set a little low, so that chance rarely lifts the count above the bound.
    """
    share = min(1.0, 0.95 * rows / max(1, df.count()))
    return df if share == 1.0 else df.where(sample_hash(key) < sample_limit(share))


def number_table(values: Iterable[float], kind: str = "double") -> Column:
    """A constant array that plans carry once; for tables of a fixed length only."""
    text = ",".join(f"{v:.6g}" if kind == "double" else str(int(v)) for v in values)
    return F.split(F.lit(text), ",").cast(f"array<{kind}>")
