"""Histories that outlive their source tables. Rows are made up for the tests."""

from datetime import date, datetime, timedelta

from pyspark.sql import functions as F
from telcolens.plans import lifecycle_jobs
from telcolens.sources.tables import read_table, snapshot

DAY = date(2025, 1, 1)
SNAP = "mscid string, CDRtime date, source_file string, MSISDN string, IMSI string, TICK string, PDPCP string, EpsProfileId string, processing_time timestamp"


def rows_of(spark, days):
    """A snapshot from {day: {mscid: TICK}}."""
    rows = [(k, DAY + timedelta(day), "f", "201", None, tick, "", None, datetime(2025, 2, 1)) for day, ticks in days.items() for k, tick in ticks.items()]
    return spark.createDataFrame(rows, SNAP)


def periods(df):
    return sorted((r.mscid, r.TICK, (r.valid_from - DAY).days, (r.valid_to - DAY).days, r.is_current) for r in df.collect())


DAYS = {0: {"a": "1", "b": "1"}, 1: {"a": "1", "b": "2"}, 3: {"a": "1"}, 4: {"a": "1", "b": "2"}, 5: {"a": "3", "b": "2"}, 6: {"a": "1", "c": "1"}}
WANT = [("a", "1", 0, 4, False), ("a", "1", 6, 6, True), ("a", "3", 5, 5, False), ("b", "1", 0, 0, False), ("b", "2", 1, 1, False), ("b", "2", 4, 5, False), ("c", "1", 6, 6, True)]


def test_profile_periods(spark, tmp_path):
    snap = rows_of(spark, DAYS)
    older = snap.withColumn("processing_time", F.lit(datetime(2024, 1, 1))).withColumn("TICK", F.lit("0"))
    found = lifecycle_jobs.update_profile_history(spark, snap.union(snap).union(older), str(tmp_path))
    assert periods(found) == WANT


def test_periods_outlive_the_lake(spark, tmp_path):
    """Each run sees the last three dates only; the last one is also repeated."""
    days = sorted(DAYS)
    for i in [*range(1, len(days) + 1), len(days)]:
        lake = {d: DAYS[d] for d in days[max(0, i - 3) : i]}
        found = lifecycle_jobs.update_profile_history(spark, rows_of(spark, lake), str(tmp_path))
    assert periods(found) == WANT
    changed = lifecycle_jobs.update_profile_history(spark, rows_of(spark, {4: {"a": "9"}, 5: {"a": "3"}, 6: {"a": "1"}}), str(tmp_path))
    assert [p for p in periods(changed) if p[0] == "a"] == [("a", "1", 0, 3, False), ("a", "1", 6, 6, True), ("a", "3", 5, 5, False), ("a", "9", 4, 4, False)]
    assert periods(lifecycle_jobs.update_profile_history(spark, rows_of(spark, DAYS).limit(0), str(tmp_path))) == periods(changed)


def test_one_volte_summary_per_date(spark, sf001):
    stored = read_table(spark, sf001, "volte_summaries").collect()
    want = {}
    for r in stored:
        if r.process_date not in want or want[r.process_date].computed_at < r.computed_at:
            want[r.process_date] = r
    found = {r.process_date: r for r in lifecycle_jobs.volte_summary_history(spark, sf001).collect()}
    newest = date(2025, 1, 10)
    assert found.keys() == want.keys() | {newest}
    assert all(found[d].asDict() == want[d].asDict() for d in want if d != newest)
    assert found[newest].computed_at.year > 2025 and found[newest].total_volte > 0
