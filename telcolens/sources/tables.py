"""Read the named Parquet tables of a data folder (`<folder>/<name>.parquet`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telcolens import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_lake(spark: SparkSession, path: str, schema=schemas.SUBSCRIBER_LAKE) -> DataFrame:
    """Scan a lake with its declared schema.

    Declared columns missing from a stored file read as NULL, undeclared columns are not returned,
    and files whose names start with '_' or '.' (unfinished writes) are skipped by the Parquet source.
    """
    return spark.read.schema(schema).option("mergeSchema", "false").parquet(path)


def of_dates(lake: DataFrame, dates) -> DataFrame:
    """Rows of a few dates of a lake partitioned by year, month and day; other partitions are not read."""
    wanted = F.lit(False)
    for d in dates:
        wanted = wanted | ((F.col("year") == d.year) & (F.col("month") == d.month) & (F.col("day") == d.day))
    return lake.where(wanted & F.col("CDRtime").isin(list(dates)))


def snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The subscriber lake table of a data folder."""
    return read_table(spark, folder, "subscriber_snapshot")


def porting(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "porting_records")


def enum_lake(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "enum_records")
