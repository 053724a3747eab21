"""Table jobs run twice, and raw files that are broken or in an unusual order."""

import gzip
from datetime import date, datetime

from pyspark.sql import functions as F
from telcolens.plans import lifecycle_jobs, signalling_reports, storage
from telcolens.sources.lines import read_text_lines
from telcolens.sources.switch_dumps import extract_mml_groups
from telcolens.sources.tables import read_table, snapshot


def test_unreadable_file_is_left_out_whole(spark, tmp_path):
    """The cut file is made up for the test."""
    whole = gzip.compress("\n".join(f"line {i}" for i in range(50_000)).encode())
    (tmp_path / "good.ldif.gz").write_bytes(whole)
    (tmp_path / "cut.ldif.gz").write_bytes(whole[: len(whole) // 2])
    found = read_text_lines(spark, str(tmp_path), skip_unreadable=True)
    assert [r.file_name for r in found.select("file_name").distinct().collect()] == ["good.ldif.gz"]
    assert tuple(found.agg(F.count("*"), F.min("line_no")).first()) == (50_000, 1)


def test_undone_reservation_stays_undone(spark, sf001, tmp_path):
    root = str(tmp_path)
    requests = read_table(spark, sf001, "reservation_requests")
    lists = signalling_reports._lists(spark, sf001)
    signalling_reports.reserve_codes(spark, lists, requests, root)
    after = signalling_reports.release_codes(spark, requests, root)
    log = spark.read.parquet(storage.current_version(spark, f"{root}/reservation_log"))
    again = signalling_reports.reserve_codes(spark, after, requests.limit(0), root)
    assert again.count() == log.count()
    now = spark.read.parquet(storage.current_version(spark, f"{root}/audit_lists"))
    assert now.count() == lists.count() and now.exceptAll(after).isEmpty()


def test_reported_date_is_not_due_again(spark, sf001, tmp_path):
    snap = snapshot(spark, sf001).where("CDRtime >= date'2025-01-09'").withColumn("processing_time", F.lit(datetime(2025, 1, 10)))
    log = f"{tmp_path}/report_log"
    storage.publish(read_table(spark, sf001, "report_log").limit(0), log)
    first = lifecycle_jobs.write_daily_reports(spark, snap, log, f"{tmp_path}/reports").count()
    second = lifecycle_jobs.write_daily_reports(spark, snap, log, f"{tmp_path}/reports")
    assert first == 2 and {r.report_date for r in second.collect()} <= {date(2025, 1, 10)}


def test_emptied_date_leaves_the_serving_table(spark, sf001, tmp_path):
    lake, path = snapshot(spark, sf001).where("CDRtime >= date'2025-01-09'"), f"{tmp_path}/serving"
    lifecycle_jobs.refresh_serving(spark, lake, path, ["2025-01-09", "2025-01-10"])
    lifecycle_jobs.refresh_serving(spark, lake.where("CDRtime = date'2025-01-09'"), path, ["2025-01-10"])
    assert [r[0] for r in spark.read.parquet(path).select("CDRtime").distinct().collect()] == [date(2025, 1, 9)]


def test_compacted_files_are_sorted(spark, sf001, tmp_path):
    storage.compact_for_lookup(lifecycle_jobs.lake_rows(snapshot(spark, sf001)), str(tmp_path))
    rows = spark.read.parquet(storage.current_version(spark, str(tmp_path))).select(
        F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("n"), "MSISDN", "IMSI").toPandas()
    for _, own in rows.groupby("file"):
        keys = [(m, i or "") for m, i in zip(own.sort_values("n").MSISDN, own.sort_values("n").IMSI, strict=True)]
        assert keys == sorted(keys)
