"""Writing tables: full replacement, date-partition replacement, retention and lookup layout.

Date replacement goes through Spark's own INSERT OVERWRITE with a static partition per date, so a
reloaded date is cleared even when it gets no new rows, other dates' files are never touched, and
the job never deletes paths itself. Rewrites that change layout write a new version beside the old
one and then switch a one-row pointer table.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date as _date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


FIELDS_CONF = "spark.sql.codegen.maxFields"
MOST_FIELDS = 40


@contextmanager
def wide_rows(spark: SparkSession) -> Iterator[None]:
    """Run steps over rows of more than MOST_FIELDS columns without whole-stage code.

    Spark puts such a row's columns into one generated method, which is too long for the JVM to compile. Each row would then
    be interpreted, at about four times the cost. Narrower steps of the same query keep their whole-stage code.
    """
    before = spark.conf.get(FIELDS_CONF)
    spark.conf.set(FIELDS_CONF, str(min(int(before), MOST_FIELDS)))
    try:
        yield
    finally:
        spark.conf.set(FIELDS_CONF, before)


def publish(df: DataFrame, path: str, partition_by=None, cluster_by=None) -> None:
    """Replace the table at `path` with `df` (Snappy Parquet).

    With `partition_by`, rows are first range-partitioned on the partition columns plus `cluster_by`,
    so each task writes few partition directories and a large partition is split across tasks.
    """
    if partition_by:
        df = df.repartitionByRange(*partition_by, *(cluster_by or []))
    w = df.write.mode("overwrite").option("compression", "snappy")
    if partition_by:
        w = w.partitionBy(*partition_by)
    with wide_rows(df.sparkSession):
        w.parquet(path)


def save_result(df: DataFrame, path: str, order: list[str]) -> DataFrame:
    """Store a report's rows under `path`, with a headed CSV copy beside them, and return the stored rows in order."""
    spark = df.sparkSession
    publish(df, f"{path}/rows")
    stored = spark.read.schema(df.schema).parquet(f"{path}/rows").orderBy(*order)
    stored.write.mode("overwrite").option("header", True).csv(f"{path}/csv")
    return stored


def _ddl(schema: StructType, skip=()) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields if f.name not in skip)


def _with_table(spark: SparkSession, path: str, schema: StructType, partition_cols, body) -> None:
    """Run `body(table_name)` against an external catalog table over `path` (dropped afterwards, data kept)."""
    name = f"telcolens_{uuid.uuid4().hex}"
    cols = _ddl(schema)
    spark.sql(f"CREATE TABLE {name} ({cols}) USING parquet PARTITIONED BY ({', '.join(partition_cols)}) "
              f"LOCATION '{path}'")
    try:
        body(name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _partition_spec(d: _date) -> str:
    return f"year={d.year}, month={d.month}, day={d.day}"


def replace_dates(spark: SparkSession, rows: DataFrame, lake_path: str, dates) -> None:
    """Idempotent reload of a year/month/day-partitioned lake: each date in `dates` gets exactly `rows` of it.

    A date without new rows ends up empty; dates outside `dates` are left untouched.
    """
    schema = rows.schema
    data_cols = [f"`{f.name}`" for f in schema.fields if f.name not in ("year", "month", "day")]
    view = f"telcolens_rows_{uuid.uuid4().hex}"
    rows.createOrReplaceTempView(view)

    def body(table: str) -> None:
        for d in sorted(dates):
            spark.sql(
                f"INSERT OVERWRITE TABLE {table} PARTITION ({_partition_spec(d)}) "
                f"SELECT {', '.join(data_cols)} FROM {view} WHERE CDRtime = DATE '{d.isoformat()}'")

    try:
        _with_table(spark, lake_path, schema, ["year", "month", "day"], body)
    finally:
        spark.catalog.dropTempView(view)


def clear_dates(spark: SparkSession, lake_path: str, schema: StructType, dates,
                partition_cols=("year", "month", "day")) -> None:
    """Empty the given dates of a date-partitioned table (retention).

    Partitioned by year/month/day, or by a single date column when `partition_cols` names one.
    """
    data_cols = [f"`{f.name}`" for f in schema.fields if f.name not in partition_cols]
    empty = spark.createDataFrame([], schema)
    view = f"telcolens_empty_{uuid.uuid4().hex}"
    empty.createOrReplaceTempView(view)

    def spec(d: _date) -> str:
        if tuple(partition_cols) == ("year", "month", "day"):
            return _partition_spec(d)
        return f"{partition_cols[0]}='{d.isoformat()}'"

    def body(table: str) -> None:
        for d in sorted(dates):
            spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({spec(d)}) SELECT {', '.join(data_cols)} FROM {view}")

    try:
        _with_table(spark, lake_path, schema, list(partition_cols), body)
    finally:
        spark.catalog.dropTempView(view)


def write_version(df: DataFrame, table_root: str, partition_by=None, options=None) -> str:
    """Write `df` as a new version under `table_root/versions/` and point `table_root/current` at it."""
    spark = df.sparkSession
    version = f"{table_root}/versions/{uuid.uuid4().hex}"
    w = df.write.mode("errorifexists").option("compression", "snappy")
    for k, v in (options or {}).items():
        w = w.option(k, v)
    if partition_by:
        w = w.partitionBy(*partition_by)
    with wide_rows(spark):
        w.parquet(version)
    spark.createDataFrame([(version,)], "path string").coalesce(1).write.mode("overwrite").parquet(
        f"{table_root}/current")
    return version


def read_if_there(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A stored table, or an empty one of the given schema if it was never written."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return spark.createDataFrame([], schema)


def has_version(spark: SparkSession, table_root: str) -> bool:
    """Whether a versioned table was ever written."""
    return not read_if_there(spark, f"{table_root}/current", "path string").isEmpty()


def current_version(spark: SparkSession, table_root: str) -> str:
    """Path of the table version the pointer table names."""
    return spark.read.parquet(f"{table_root}/current").first()["path"]


# Parquet options for point lookups by number: bloom filters on MSISDN and IMSI (dictionary off for them).
LOOKUP_INDEX_OPTIONS = {
    "parquet.bloom.filter.enabled#MSISDN": "true",
    "parquet.bloom.filter.enabled#IMSI": "true",
    "parquet.enable.dictionary#MSISDN": "false",
    "parquet.enable.dictionary#IMSI": "false",
}


def compact_for_lookup(df: DataFrame, table_root: str, date_col: str = "CDRtime",
                       partition_by=("year", "month", "day")) -> str:
    """Rewrite a snapshot table merged and sorted by (date, MSISDN, IMSI) with lookup indexes, as a new version.

    Range partitioning on (date, MSISDN, IMSI, mscid) spreads every date over many evenly sized
    tasks; the trailing keys let range boundaries split a number held by a large share of rows, so a
    hot number never lands in a single file or task.
    """
    # The order starts with the partition columns: a partitioned write sorts by them, and would drop any other order.
    order = [*partition_by, date_col, "MSISDN", "IMSI"]
    laid_out = df.repartitionByRange(*order, "mscid").sortWithinPartitions(*order)
    return write_version(laid_out, table_root, partition_by=list(partition_by), options=LOOKUP_INDEX_OPTIONS)
