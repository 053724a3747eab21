"""The daily run from landing folders of raw files.

A run loads its subscriber and porting exports whole or not at all. A damaged subscriber file stops its run before anything is
written; a damaged porting file is logged and left out. Every file of a run gets a row in the load log, which is written last: a run
without log rows was broken off, and repeating it replaces what it had written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telcolens.operators import directory, porting_load
from telcolens.plans import storage
from telcolens.plans.lifecycle_jobs import LAKE_PARTITIONS, finish_day, lake_rows, store_porting
from telcolens.session import new_run_folder
from telcolens.sources.landing import file_lines, run_manifest, unsound_files
from telcolens.sources.ldif import read_porting_ldif
from telcolens.sources.tables import read_lake, read_table

LOG_COLUMNS = "path string, run_date date, kind string, status string, rows long, subscribers long"


def judge_files(files: DataFrame, loaded_dates: DataFrame) -> DataFrame:
    """The manifest of every run with the status of each file: ignored, unreadable, aborted or loaded.

    `loaded_dates` (file_date) are the porting dates loaded before. Runs are judged by themselves.
    """
    known = loaded_dates.where("file_date is not null").distinct().withColumn("_known", F.lit(True))
    broken = unsound_files(files).withColumn("_broken", F.lit(True))
    listed = run_manifest(files).join(known, "file_date", "left").join(broken, "path", "left")
    ignored = ~F.col("usable") | ((F.col("kind") == "porting") & F.col("_known").isNotNull())
    first = listed.withColumn("_own", F.when(ignored, "ignored").when(F.col("_broken"), "unreadable"))
    stopped = first.where("kind = 'subscriber' and _own = 'unreadable'").select("run_date").distinct().withColumn("_stopped", F.lit(True))
    status = F.coalesce(F.col("_own"), F.when(F.col("_stopped"), "aborted"), F.lit("loaded"))
    return first.join(stopped, "run_date", "left").select("path", "run_date", "kind", "file_date", status.alias("status"))


def _overwrite(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace the partitions that `df` has rows for."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)


def _store_subscribers(spark: SparkSession, lines: DataFrame, chosen: DataFrame, path: str) -> None:
    """Replace the runs' dates in the subscriber lake, also by nothing if the files have no entry."""
    dated = F.col("run_date")
    merged = directory.merge_export_lines(lines).join(chosen.select(F.col("path").alias("source_file"), "run_date"), "source_file")
    rows = lake_rows(merged.withColumns({
        "CDRtime": dated, "processing_time": F.current_timestamp(), "year": F.year(dated), "month": F.month(dated), "day": F.dayofmonth(dated),
    }))
    _overwrite(rows, path, LAKE_PARTITIONS)
    dates = {r[0] for r in chosen.select("run_date").distinct().collect()}
    filled = _stored_files(read_lake(spark, path), "CDRtime", chosen).select("_date").distinct()
    emptied = dates - {r[0] for r in filled.collect()}
    if emptied:
        storage.clear_dates(spark, path, rows.schema, emptied)


def _stored_files(stored: DataFrame, date_column: str, chosen: DataFrame) -> DataFrame:
    """Stored rows of the chosen files: path, date and MSISDN."""
    rows = stored.select(F.col("source_file").alias("path"), F.col(date_column).alias("_date"), "MSISDN")
    return rows.join(chosen.select("path"), "path", "left_semi")


def load_runs(spark: SparkSession, files: DataFrame, loaded_dates: DataFrame, root: str) -> DataFrame:
    """Load all runs among the given files (path, content) into the tables under `root`; returns the runs' log.

    subscriber_lake   one row per file and directory key, by date; a run replaces its own date
    porting_details   porting rows by Date, and porting_counts their number per prefix and code
    load_log          one row per export file, by run_date
    landing_lines     the lines of the files loaded last, landing_files their status

    Rows name their file by its whole path. Everything is parsed from stored lines, so a file is unpacked twice: to check it, and to load it.
    """
    storage.publish(judge_files(files, loaded_dates), f"{root}/landing_files")
    judged = spark.read.parquet(f"{root}/landing_files")
    chosen = judged.where("status = 'loaded'")
    storage.publish(file_lines(files.join(chosen, "path", "left_semi")), f"{root}/landing_lines")
    lines = spark.read.parquet(f"{root}/landing_lines")
    subscribers, ported = chosen.where("kind = 'subscriber'"), chosen.where("kind = 'porting'")
    rows = spark.createDataFrame([], "path string, _date date, MSISDN string")
    if not subscribers.isEmpty():
        _store_subscribers(spark, lines, subscribers, f"{root}/subscriber_lake")
        rows = rows.union(_stored_files(read_lake(spark, f"{root}/subscriber_lake"), "CDRtime", subscribers))
    if not ported.isEmpty():
        details = porting_load.porting_details(read_porting_ldif(lines), ported.select(F.col("path").alias("file_name"), "file_date"))
        dates = [r[0] for r in ported.select("file_date").distinct().collect()]
        stored = store_porting(spark, details, dates, f"{root}/porting_details", f"{root}/porting_counts")
        rows = rows.union(_stored_files(stored.where(F.col("Date").isin(dates)), "Date", ported))
    per_file = rows.groupBy("path", "MSISDN").agg(F.count("*").alias("n")).groupBy("path").agg(
        F.sum("n").alias("rows"), F.count("MSISDN").alias("subscribers"))
    log = judged.select("path", "run_date", "kind", "status").join(per_file, "path", "left").fillna(0, ["rows", "subscribers"])
    _overwrite(log, f"{root}/load_log", ["run_date"])
    runs = [r[0] for r in judged.select("run_date").distinct().collect()]
    return spark.read.schema(LOG_COLUMNS).parquet(f"{root}/load_log").where(F.col("run_date").isin(runs))


def run_landing_day(spark: SparkSession, files: DataFrame, root: str, as_of: str) -> DataFrame:
    """The whole daily job from raw files: load them, then refresh the serving table, reports and expiry for the loaded dates.

    Needs `report_log` under `root`. Returns the load log of the runs. A porting date counts as loaded before if it has rows of other
    files than these, so a run that is repeated loads its files again.
    """
    details = storage.read_if_there(spark, f"{root}/porting_details", "Date date, source_file string")
    others = details.join(files.select(F.col("path").alias("source_file")), "source_file", "left_anti")
    log = load_runs(spark, files, others.select(F.col("Date").alias("file_date")), root)
    dates = [r[0].isoformat() for r in log.where("kind = 'subscriber' and status = 'loaded'").select("run_date").distinct().collect()]
    if dates:
        finish_day(spark, root, dates, as_of)
    return log


def landing_run(spark: SparkSession, folder: str) -> DataFrame:
    """Load every landing run of a data folder into fresh tables; return the load log."""
    landed = read_table(spark, folder, "landing_files").select("path", F.unbase64("content").alias("content"))
    known = read_table(spark, folder, "porting_records").select(F.col("Date").alias("file_date"))
    log = load_runs(spark, landed, known, new_run_folder(spark, "landing_run"))
    return log.select("path", "run_date", "kind", "status", "rows", "subscribers")
