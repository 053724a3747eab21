"""Table lifecycle jobs: daily loads, reloads, serving table, compaction, retention, reports, ENUM audit.

The library functions take explicit paths. The `(spark, folder)` jobs below run them against a data
folder and a fresh run folder under the shared work root (see `session.work_root`) and return what
was stored, read back from storage.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telcolens import config as C
from telcolens import schemas
from telcolens.operators import catalog, directory, enum, history, porting, porting_load, profiles, reports, volte
from telcolens.plans import storage
from telcolens.session import new_run_folder
from telcolens.sources import enum_tsv
from telcolens.sources.manifest import export_manifest
from telcolens.sources.tables import of_dates, read_lake, read_table, snapshot

LAKE_PARTITIONS = ["year", "month", "day"]
ENUM_STATUS_COLUMNS = (
    "process_date date, msisdn string, sipw_pattern string, kipw_pattern string, yipw_pattern string, "
    "in_sipw boolean, in_kipw boolean, in_yipw boolean, status string, missing_from string")


# ---------------------------------------------------------------- library jobs with explicit paths

def lake_rows(df: DataFrame) -> DataFrame:
    """Rows in lake column order and types."""
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schemas.SUBSCRIBER_LAKE.fields])


def load_subscriber_day(spark: SparkSession, lines: DataFrame, lake_path: str,
                        run_date: str = C.DEFAULT_RUN_DATE, log_path: str | None = None) -> DataFrame:
    """Parse the run date's usable subscriber files and replace that date in the lake (idempotent).

    Returns rows and subscribers per loaded file, read back from the lake. With `log_path` they are stored there
    too, partitioned by run_date; a repeated load replaces its entries.
    """
    rows = lake_rows(directory.daily_subscriber_rows(lines, run_date))
    day = date.fromisoformat(run_date)
    storage.replace_dates(spark, rows, lake_path, [day])
    counts = of_dates(read_lake(spark, lake_path), [day]).groupBy("source_file", "MSISDN").agg(F.count(F.lit(1)).alias("_n")).groupBy(
        "source_file").agg(F.sum("_n").alias("rows"), F.count("MSISDN").alias("subscribers"))
    if log_path is None:
        return counts
    entries = counts.select(
        F.col("source_file").alias("path"), F.lit("subscriber").alias("kind"), F.lit("loaded").alias("status"), "rows", "subscribers", F.lit(day).alias("run_date"))
    entries.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_date").parquet(log_path)
    logged = spark.read.parquet(log_path).where(F.col("run_date") == F.lit(day))
    return logged.select(F.col("path").alias("source_file"), "rows", "subscribers")


def load_or_catch_up(spark: SparkSession, lines: DataFrame, lake_path: str, run_date: str, catch_up: bool = False) -> list[date]:
    """Load the run date, or, if no file of that date has landed and `catch_up` is set, every landed subscriber file under its own date.

    Returns the dates replaced in the lake; the others stay as they are. Without `catch_up` a run without files changes nothing.
    """
    usable = export_manifest(lines, run_date).where("kind = 'subscriber' AND usable")
    if not usable.isEmpty():
        load_subscriber_day(spark, lines, lake_path, run_date)
        return [date.fromisoformat(run_date)]
    if not catch_up:
        return []
    staged = f"{lake_path}_catch_up"
    storage.publish(lake_rows(directory.catch_up_rows(lines, run_date)), staged)  # parsed once, then written date by date
    rows = spark.read.parquet(staged)
    dates = sorted(r[0] for r in rows.select("CDRtime").distinct().collect())
    storage.replace_dates(spark, rows, lake_path, dates)
    return dates


def reload_dates(spark: SparkSession, lines: DataFrame, lake_path: str, dates) -> None:
    """Replace each date in `dates` with the rows freshly parsed for it; dates without files end up empty."""
    new = None
    for d in dates:
        part = lake_rows(directory.daily_subscriber_rows(lines, d))
        new = part if new is None else new.unionByName(part)
    storage.replace_dates(spark, new, lake_path, [date.fromisoformat(d) for d in dates])


def serving_rows(lake: DataFrame) -> DataFrame:
    """Serving table rows: NULL text as '', NULL load stamp as the load time, no partition columns."""
    return lake.select(
        "CDRtime", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in schemas.TEXT_COLUMNS],
        F.coalesce(F.col("processing_time"), F.current_timestamp()).alias("processing_time"),
    ).select(*schemas.SERVING_COLUMNS)


def refresh_serving(spark: SparkSession, lake: DataFrame, serving_path: str, dates, check_path: str | None = None) -> None:
    """Replace the given dates of the serving table (partitioned by CDRtime) with the lake's rows.

    A date that the lake no longer has ends up empty. With `check_path`, rows and subscribers of these dates in both tables are
    stored there as they were before and after (stage, table_name, rows, subscribers, min_date, max_date).
    """
    wanted = [date.fromisoformat(d) for d in dates]
    chosen = of_dates(lake, wanted)

    def compare(stage: str) -> None:
        served = storage.read_if_there(spark, serving_path, "MSISDN string, CDRtime date").where(F.col("CDRtime").isin(wanted))
        catalog.sync_check(chosen, served).write.mode("overwrite").parquet(f"{check_path}/stage={stage}")

    if check_path:
        compare("before")
    emptied = set(wanted) - {r[0] for r in chosen.select("CDRtime").distinct().collect()}
    rows = serving_rows(chosen)
    if emptied:
        storage.clear_dates(spark, serving_path, rows.schema, emptied, partition_cols=("CDRtime",))
    rows = rows.repartitionByRange("CDRtime", "MSISDN", "mscid")
    with storage.wide_rows(spark):
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("CDRtime").parquet(serving_path)
    if check_path:
        compare("after")


def store_porting(spark: SparkSession, details: DataFrame, dates, details_path: str, counts_path: str) -> DataFrame:
    """Store new detail rows and count those dates, each table partitioned by Date; other dates are neither read nor written.

    Returns the whole detail table.
    """
    details = details.withColumn("processing_time", F.current_timestamp())
    details.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("Date").parquet(
        details_path)
    stored = spark.read.schema(details.schema).parquet(details_path)  # without any pending date there are no files yet
    porting.porting_counts(stored.where(F.col("Date").isin(list(dates)))).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("Date").parquet(counts_path)
    return stored


def load_porting_gaps(spark: SparkSession, lines: DataFrame, porting_lake: DataFrame, details_path: str,
                      counts_path: str, run_date: str = C.DEFAULT_RUN_DATE) -> DataFrame:
    """Load every pending porting date: detail rows and per-date counts."""
    pending = [r["file_date"] for r in porting_load.pending_porting_dates(lines, porting_lake, run_date).collect()]
    details = porting_load.pending_porting_details(lines, porting_lake, run_date)
    return store_porting(spark, details, pending, details_path, counts_path)


def stage_enum_run(spark: SparkSession, dump_lines: DataFrame, root: str) -> DataFrame:
    """Parse a new ENUM run beside the stored one, store what it changes, and return its reconciliation.

    The changes (`enum_changes`) are held against the newest date of `enum_status`, which must not have been replaced yet.
    """
    if dump_lines.join(enum_tsv.chosen_dumps(dump_lines).select("file_name"), "file_name", "left_semi").isEmpty():
        raise RuntimeError("no ENUM node dump found")
    records = enum_tsv.read_enum_tsv(dump_lines).select(
        "process_date", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("msisdn", "naptrTxt", "source_file")])
    storage.publish(records, f"{root}/enum_incoming")
    status = enum.enum_reconciliation(spark.read.parquet(f"{root}/enum_incoming"))
    stored = storage.read_if_there(spark, f"{root}/enum_status", ENUM_STATUS_COLUMNS)
    storage.publish(enum.run_changes(enum.latest_status(stored), enum.latest_status(status)), f"{root}/enum_changes")
    return status


def enum_audit(spark: SparkSession, dump_lines: DataFrame, snap: DataFrame, root: str) -> DataFrame:
    """ENUM audit run: store what this run changes, replace the ENUM lake with it, store status, counts and the VoLTE summary."""
    status = stage_enum_run(spark, dump_lines, root)
    storage.publish(spark.read.parquet(f"{root}/enum_incoming"), f"{root}/enum_records")
    stored = spark.read.parquet(f"{root}/enum_records")
    storage.publish(stored.groupBy("process_date", "source_file").count(), f"{root}/enum_load_log")
    storage.publish(status, f"{root}/enum_status", partition_by=["process_date"], cluster_by=["msisdn"])
    status = spark.read.parquet(f"{root}/enum_status")
    storage.publish(enum.enum_summary(status), f"{root}/enum_summary")
    newest = status.agg(F.max("process_date")).first()[0]
    if newest is not None:
        summary = volte.volte_summary(snap, status.where(F.col("process_date") == F.lit(newest)), str(newest))
        store_volte_summary(spark, summary, root)
    return status


def store_volte_summary(spark: SparkSession, summary: DataFrame, root: str) -> DataFrame:
    """Add a newly computed VoLTE summary to all those stored in `volte_summary`, and return the history: one row per ENUM date.

    Of a date computed more than once the newest row counts (`volte_summary_latest`). No date is dropped for its age.
    """
    summary.write.mode("append").parquet(f"{root}/volte_summary")
    latest = volte.latest_summary_per_date(spark.read.parquet(f"{root}/volte_summary"))
    return spark.read.parquet(storage.write_version(latest, f"{root}/volte_summary_latest"))


def update_profile_history(spark: SparkSession, snap: DataFrame, root: str) -> DataFrame:
    """Extend the stored history of profiles by the lake's snapshots, and return it with `is_current`.

    Run it after each load and before old dates expire. The known snapshot dates are stored first: a run broken off after
    that finds the new dates in the lake again.
    """
    periods, known = f"{root}/profile_history", f"{root}/profile_history_dates"

    def stored(path: str, schema: str) -> DataFrame:
        return spark.read.parquet(storage.current_version(spark, path)) if storage.has_version(spark, path) else spark.createDataFrame([], schema)

    text = ", ".join(f"{c} string" for c in ("mscid", *history.PROFILE))
    new, dates = history.extend_history(stored(periods, f"{text}, valid_from date, valid_to date"), stored(known, "date date"), snap)
    dates = spark.read.parquet(storage.write_version(dates, known))
    new = spark.read.parquet(storage.write_version(new, periods))
    return new.withColumn("is_current", F.col("valid_to") == dates.agg(F.max("date")).scalar())


# ---------------------------------------------------------------- jobs over a data folder

def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "export_lines")


def _seed_lake(spark: SparkSession, folder: str, root: str) -> str:
    """Copy the folder's subscriber lake into the run folder as the lake the job maintains."""
    path = f"{root}/subscriber_lake"
    storage.publish(lake_rows(snapshot(spark, folder)), path, partition_by=LAKE_PARTITIONS,
                    cluster_by=["MSISDN", "mscid"])
    return path


def daily_subscriber_load(spark: SparkSession, folder: str, run_date: str = C.DEFAULT_RUN_DATE) -> DataFrame:
    """Load the next run's subscriber files into lake and serving table; return the loaded date.

    Only this date is written, whatever else a lake holds.
    """
    root = new_run_folder(spark, "daily_subscriber_load")
    lake = f"{root}/subscriber_lake"
    load_subscriber_day(spark, _lines(spark, folder), lake, run_date, f"{root}/load_log")
    refresh_serving(spark, read_lake(spark, lake), f"{root}/serving", [run_date], f"{root}/sync_check")
    return of_dates(read_lake(spark, lake), [date.fromisoformat(run_date)])


def reload_snapshot_dates(spark: SparkSession, folder: str, dates=(C.DEFAULT_RUN_DATE,)) -> DataFrame:
    """Reload chosen dates beside the folder's lake; return the whole lake with these dates replaced."""
    lake = f"{new_run_folder(spark, 'reload_snapshot_dates')}/subscriber_lake"
    reload_dates(spark, _lines(spark, folder), lake, list(dates))
    others = lake_rows(snapshot(spark, folder)).where(~F.col("CDRtime").isin([date.fromisoformat(d) for d in dates]))
    return others.unionByName(read_lake(spark, lake))


def reload_all_exports(spark: SparkSession, folder: str, run_date: str = "2025-01-12") -> DataFrame:
    """Catch-up load for a day without exports of its own; returns the dates it loaded."""
    lake = f"{new_run_folder(spark, 'reload_all_exports')}/subscriber_lake"
    dates = load_or_catch_up(spark, _lines(spark, folder), lake, run_date, catch_up=True)
    return of_dates(read_lake(spark, lake), dates) if dates else spark.createDataFrame([], schemas.SUBSCRIBER_LAKE)


def daily_porting_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load every pending porting date into a fresh porting table; return the detail rows."""
    root = new_run_folder(spark, "daily_porting_load")
    stored = load_porting_gaps(spark, _lines(spark, folder), read_table(spark, folder, "porting_records"),
                               f"{root}/porting_details", f"{root}/porting_counts")
    return stored.select("Date", "MSISDN", "Prefix", "NPREFIX", "SUBSTYPE", "source_file")


def enum_audit_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the ENUM audit on the node dumps and return the stored reconciliation."""
    root = new_run_folder(spark, "enum_audit_run")
    return enum_audit(spark, read_table(spark, folder, "enum_dump_lines"), snapshot(spark, folder), root).select(
        "process_date", "msisdn", "sipw_pattern", "kipw_pattern", "yipw_pattern", "in_sipw", "in_kipw", "in_yipw",
        "status", "missing_from")


def enum_run_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What the new node dumps change against the stored ENUM run."""
    root = new_run_folder(spark, "enum_run_changes")
    storage.publish(enum.enum_reconciliation(enum.refresh_enum(read_table(spark, folder, "enum_records"))), f"{root}/enum_status")
    stage_enum_run(spark, read_table(spark, folder, "enum_dump_lines"), root)
    return spark.read.parquet(f"{root}/enum_changes")


def volte_summary_history(spark: SparkSession, folder: str) -> DataFrame:
    """The stored VoLTE summaries after the current ENUM run, one per ENUM date."""
    root = new_run_folder(spark, "volte_summary_history")
    stored = read_table(spark, folder, "volte_summaries")
    storage.publish(stored, f"{root}/volte_summary")
    status = enum.latest_status(enum.enum_reconciliation(enum.refresh_enum(read_table(spark, folder, "enum_records"))))
    newest = status.agg(F.max("process_date")).first()[0]
    if newest is None:
        return volte.latest_summary_per_date(stored)
    return store_volte_summary(spark, volte.volte_summary(snapshot(spark, folder), status, str(newest)).select(*stored.columns), root)


def profile_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every directory entry's profiles as periods without change."""
    return update_profile_history(spark, snapshot(spark, folder), new_run_folder(spark, "profile_history"))


def materialize_subscribers(spark: SparkSession, folder: str) -> DataFrame:
    """Serving table for every loaded date, written partitioned by date and read back."""
    root = new_run_folder(spark, "materialize_subscribers")
    lake = snapshot(spark, folder)
    dates = [r[0].isoformat() for r in lake.select("CDRtime").distinct().collect()]
    refresh_serving(spark, lake, f"{root}/serving", dates, f"{root}/sync_check")
    return spark.read.parquet(f"{root}/serving").select(*schemas.SERVING_COLUMNS)


def compact_serving_table(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the lake sorted and indexed for point lookups; return the new version."""
    root = new_run_folder(spark, "compact_serving_table")
    storage.compact_for_lookup(lake_rows(snapshot(spark, folder)), f"{root}/lake")
    return read_lake(spark, storage.current_version(spark, f"{root}/lake"))


def sync_check(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, numbers and date range of the lake and its serving table."""
    lake = snapshot(spark, folder)
    return catalog.sync_check(lake, serving_rows(lake))


def partition_stats(spark: SparkSession, folder: str, newest: int = 10) -> DataFrame:
    """Files and bytes per stored date partition of the serving table, newest first."""
    root = new_run_folder(spark, "partition_stats")
    lake = snapshot(spark, folder)
    serving_rows(lake).write.mode("overwrite").partitionBy("CDRtime").parquet(f"{root}/serving")
    files = spark.read.parquet(f"{root}/serving").select(
        "CDRtime", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size")).distinct()
    return files.groupBy(F.col("CDRtime").alias("partition")).agg(
        F.count(F.lit(1)).cast("long").alias("files"), F.sum("size").cast("long").alias("bytes"),
    ).orderBy(F.col("partition").desc()).limit(newest)


def apply_retention(spark: SparkSession, folder: str, as_of: str = C.DEFAULT_AS_OF) -> DataFrame:
    """Which dates each table keeps, after expiring the others from copies of the folder's tables."""
    plan = catalog.retention_plan({
        "subscriber_snapshot": (snapshot(spark, folder), "CDRtime"),
        "porting_records": (read_table(spark, folder, "porting_records"), "Date"),
        "report_log": (read_table(spark, folder, "report_log"), "report_date"),
    }, as_of)
    root = new_run_folder(spark, "apply_retention")
    storage.publish(plan, f"{root}/plan")
    seed_tables(spark, folder, root)
    expire_tables(spark, root, as_of)
    return spark.read.parquet(f"{root}/plan")


def reports_due(spark: SparkSession, folder: str, as_of: str = C.DEFAULT_AS_OF) -> DataFrame:
    """Snapshot dates whose daily report must be produced or refreshed."""
    return reports.reports_due(snapshot(spark, folder), read_table(spark, folder, "report_log"), as_of)


def daily_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the report tables of every snapshot date and return their rows: KPI summary and six distributions with shares."""
    root = new_run_folder(spark, "daily_report")
    rows = reports.daily_report(snapshot(spark, folder))
    write_report_tables(rows, root)
    schema = rows.drop("section").schema
    stored = [spark.read.schema(schema).parquet(f"{root}/{s}").withColumn("section", F.lit(s)) for s in REPORT_SECTIONS]
    return reduce(DataFrame.unionByName, stored).select(*rows.columns)


def export_result_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the default subscriber search as a headed CSV and read it back."""
    root = new_run_folder(spark, "export_result_csv")
    result = profiles.search_subscribers(snapshot(spark, folder), profiles.SearchFilters(ticks=("215",)))
    path = f"{root}/search.csv"
    reports.export_csv(result, path)
    return spark.read.option("header", True).schema(result.schema).csv(path)


# ---------------------------------------------------------------- daily report tables and the daily run

REPORT_SECTIONS = ("kpi", "cs_service", "network", "vowifi", "call_features", "roaming_country", "roaming_operator")


def write_report_tables(rows: DataFrame, reports_root: str) -> None:
    """Store report rows as one table per section, partitioned by report_date; dates with rows are replaced."""
    for section in REPORT_SECTIONS:
        rows.where(F.col("section") == section).drop("section").write.mode("overwrite") \
            .option("partitionOverwriteMode", "dynamic").partitionBy("report_date").parquet(
                f"{reports_root}/{section}")


def write_daily_reports(spark: SparkSession, snap: DataFrame, report_log_path: str, reports_root: str,
                        as_of: str = C.DEFAULT_AS_OF) -> DataFrame:
    """Write the report tables for the dates that are due, log them, and expire reports past retention.

    Each section is its own table partitioned by report_date; a due date's partition is replaced.
    Returns the due dates with their reason.
    """
    log = spark.read.parquet(report_log_path)
    due = reports.reports_due(snap, log, as_of)
    storage.publish(due, f"{reports_root}/_due")
    due = spark.read.parquet(f"{reports_root}/_due")
    rows = reports.daily_report(snap.where(F.col("CDRtime").isin([r["report_date"] for r in due.collect()])))
    write_report_tables(rows, reports_root)
    logged = due.select("report_date", F.current_timestamp().alias("generated_at"),
                        F.concat(F.lit("daily_report_"), F.date_format("report_date", "yyyyMMdd")).alias("file_name"))
    kept_log = log.join(due.select("report_date"), "report_date", "left_anti").unionByName(
        logged.select(*log.columns))
    storage.publish(kept_log, f"{reports_root}/_report_log")
    storage.publish(spark.read.parquet(f"{reports_root}/_report_log"), report_log_path)  # what the next run reads
    cutoff = F.date_sub(F.to_date(F.lit(as_of)), C.RETENTION_DAYS["report_log"])
    expired = [r[0] for r in spark.read.parquet(f"{reports_root}/_report_log").where(
        F.col("report_date") < cutoff).select("report_date").distinct().collect()]
    for section in REPORT_SECTIONS:
        path = f"{reports_root}/{section}"
        schema = rows.drop("section").schema
        present = {r[0] for r in spark.read.schema(schema).parquet(path).select("report_date").distinct().collect()}
        old = [d for d in expired if d in present]
        if old:
            storage.clear_dates(spark, path, schema, old, partition_cols=("report_date",))
    return due


def finish_day(spark: SparkSession, root: str, dates: list[str], as_of: str) -> None:
    """What follows a load: refresh the loaded dates in the serving table, write due reports, expire old dates."""
    lake = f"{root}/subscriber_lake"
    lake_df = read_lake(spark, lake)
    refresh_serving(spark, lake_df, f"{root}/serving", dates, f"{root}/sync_check")
    write_daily_reports(spark, lake_df, f"{root}/report_log", f"{root}/reports", as_of)
    update_profile_history(spark, lake_df, root)
    expire_tables(spark, root, as_of)


def expire_tables(spark: SparkSession, root: str, as_of: str) -> None:
    """Empty the dates past retention in the subscriber lake and its serving table, the porting tables, and the report log."""
    lake, serving = f"{root}/subscriber_lake", f"{root}/serving"

    def expired(table: DataFrame, name: str, date_col: str) -> list:
        return [r["date"] for r in catalog.retention_plan({name: (table, date_col)}, as_of).where("not kept").collect()]

    if old := expired(read_lake(spark, lake), "subscriber_snapshot", "CDRtime"):
        storage.clear_dates(spark, lake, schemas.SUBSCRIBER_LAKE, old)
        storage.clear_dates(spark, serving, spark.read.parquet(serving).schema, old, partition_cols=("CDRtime",))
    for table in ("porting_details", "porting_counts"):
        stored = storage.read_if_there(spark, f"{root}/{table}", "Date date")
        if old := expired(stored, "porting_records", "Date"):
            storage.clear_dates(spark, f"{root}/{table}", stored.schema, old, partition_cols=("Date",))
    log = spark.read.parquet(f"{root}/report_log")
    if old := expired(log, "report_log", "report_date"):
        storage.publish(log.where(~F.col("report_date").isin(old)), f"{root}/report_log_kept")
        storage.publish(spark.read.parquet(f"{root}/report_log_kept"), f"{root}/report_log")


def run_daily(spark: SparkSession, lines: DataFrame, root: str, run_date: str = C.DEFAULT_RUN_DATE,
              as_of: str | None = None) -> DataFrame:
    """The daily job over one landing run: load subscribers and porting, refresh the serving table,
    write due reports, expire old dates and return the lake/serving sync check.

    `root` holds the maintained tables: subscriber_lake, serving, porting_details, porting_counts,
    reports/ and report_log.
    """
    as_of = as_of or run_date
    lake = f"{root}/subscriber_lake"
    load_subscriber_day(spark, lines, lake, run_date, f"{root}/load_log")
    porting_lake = spark.read.parquet(f"{root}/porting_details")
    load_porting_gaps(spark, lines, porting_lake, f"{root}/porting_details", f"{root}/porting_counts", run_date)
    finish_day(spark, root, [run_date], as_of)
    return catalog.sync_check(read_lake(spark, lake), spark.read.parquet(f"{root}/serving"))


def daily_run(spark: SparkSession, folder: str, run_date: str = C.DEFAULT_RUN_DATE) -> DataFrame:
    """The daily job against copies of the folder's lakes and report log in a fresh run folder."""
    root = new_run_folder(spark, "daily_run")
    seed_tables(spark, folder, root)
    return run_daily(spark, _lines(spark, folder), root, run_date)


def seed_tables(spark: SparkSession, folder: str, root: str) -> None:
    """Copy a folder's subscriber lake, porting lake and report log into the tables that the daily job maintains under `root`."""
    _seed_lake(spark, folder, root)
    refresh_serving(spark, snapshot(spark, folder), f"{root}/serving",
                    [r[0].isoformat() for r in snapshot(spark, folder).select("CDRtime").distinct().collect()])
    storage.publish(read_table(spark, folder, "porting_records"), f"{root}/porting_details", partition_by=["Date"],
                    cluster_by=["MSISDN"])
    storage.publish(read_table(spark, folder, "report_log"), f"{root}/report_log")
