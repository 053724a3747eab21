"""Invariants: ladders add up, counts agree with details, reloads are idempotent, undo reverses reserve."""

from pyspark.sql import functions as F
from telcolens.operators import  porting, signalling
from telcolens.plans import lifecycle_jobs, storage
from telcolens.session import new_run_folder
from telcolens.sources.tables import porting as porting_table, read_lake, read_table, snapshot


def test_porting_counts_sum_to_details(spark, sf001):
    p = porting_table(spark, sf001)
    assert porting.porting_counts(p).agg(F.sum("Count")).first()[0] == p.count()


def test_undo_reverses_reserve(spark, sf001):
    lists = signalling.split_audit_grid(read_table(spark, sf001, "audit_grid"))
    requests = read_table(spark, sf001, "reservation_requests")
    log = signalling.reservation_log(lists, requests)
    reserved = signalling.reserved_lists(lists, log)
    undo_all = log.select("code_type", "code", F.lit("undo").alias("action"))
    restored, remaining = signalling.undo_reservations(reserved, log, undo_all)
    assert remaining.count() == 0
    key = ["list", "row_no"]
    a = {tuple(r[k] for k in key): (r.status, r.node, r.comment) for r in lists.collect()}
    b = {tuple(r[k] for k in key): (r.status, r.node, r.comment) for r in restored.collect()}
    changed = [k for k in a if a[k] != b[k]]
    # restored GT rows may turn NULL node/comment into '' (the previous state's empty text)
    assert all(k[0] == "GT" and a[k][0] == b[k][0] and (a[k][1] or "") == b[k][1] and (a[k][2] or "") == b[k][2]
               for k in changed)


def test_earliest_request_wins(spark, sf001):
    lists = signalling.split_audit_grid(read_table(spark, sf001, "audit_grid"))
    requests = read_table(spark, sf001, "reservation_requests")
    log = signalling.reservation_log(lists, requests)
    assert log.groupBy("code_type", "code").count().where("count > 1").count() == 0
    assert log.where(F.coalesce(F.col("assigned_name"), F.lit("")) == "").count() == 0


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from telcolens.operators import subscribers
    snap = snapshot(spark, sf001)
    a = sorted(map(tuple, subscribers.voice_kpis(snap).collect()))
    b = sorted(map(tuple, subscribers.voice_kpis(snap.repartition(37, "mscid")).collect()))
    assert a == b


def test_daily_run_keeps_serving_in_step_and_writes_due_reports(spark, sf001):
    result = {r.table_name: r for r in lifecycle_jobs.daily_run(spark, sf001).collect()}
    lake, serving = result["lake"], result["serving"]
    assert (lake.rows, lake.min_date, lake.max_date) == (serving.rows, serving.min_date, serving.max_date)
    assert lake.max_date.isoformat() == "2025-01-11" and lake.min_date.isoformat() == "2025-01-04"


def test_enum_audit_keeps_newest_summary_per_date(spark, sf001):
    root = new_run_folder(spark, "test_enum_audit")
    dumps, snap = read_table(spark, sf001, "enum_dump_lines"), snapshot(spark, sf001)
    lifecycle_jobs.enum_audit(spark, dumps, snap, root)
    lifecycle_jobs.enum_audit(spark, dumps, snap, root)
    assert spark.read.parquet(f"{root}/volte_summary").count() == 2
    latest = spark.read.parquet(storage.current_version(spark, f"{root}/volte_summary_latest"))
    assert latest.count() == 1
    newest = spark.read.parquet(f"{root}/volte_summary").agg(F.max("computed_at")).first()[0]
    assert latest.first().computed_at == newest


def test_sample_ported_is_reproducible_and_qualifying(spark, sf001):
    import pytest

    p = porting_table(spark, sf001)
    a = sorted(map(tuple, porting.sample_ported(p, "HOME", "out", n=20, seed=3).collect()))
    b = sorted(map(tuple, porting.sample_ported(p, "HOME", "out", n=20, seed=3).collect()))
    c = sorted(map(tuple, porting.sample_ported(p, "HOME", "out", n=20, seed=4).collect()))
    assert a == b and len(a) == 20 and a != c
    assert all(r[2] == "2011" and r[3] in ("QPI", "QPE", "QPQ") for r in a)
    qualifying = p.where((F.col("Prefix") == "2015") & (F.col("NPREFIX") == "QPM")).count()
    assert porting.sample_ported(p, "WE", "out", n=100, seed=1).count() == min(100, qualifying)
    with pytest.raises(ValueError):
        porting.sample_ported(p, "HOME", "out", n=4)


def test_approximate_counts_within_five_percent(spark, sf001, odd):
    from telcolens.operators import subscribers, trends
    for folder in (sf001, odd):
        snap = snapshot(spark, folder)
        exact = {r.CDRtime: r for r in trends.daily_trends(snap).collect()}
        approx = {r.CDRtime: r for r in trends.daily_trends(snap, approximate=True).collect()}
        assert exact.keys() == approx.keys()
        for d, e in exact.items():
            for col in trends.TREND_ORDER + ["total"]:
                x, y = e[col], approx[d][col]
                assert (x == 0) == (y == 0) and abs(y - x) <= 0.05 * x
        ex = {(r.CDRtime, r.country): r.subscribers for r in subscribers.top_roaming_countries(snap).collect()}
        ap = {(r.CDRtime, r.country): r.subscribers
              for r in subscribers.top_roaming_countries(snap, approximate=True).collect()}
        for k, v in ap.items():
            if k in ex:
                assert abs(v - ex[k]) <= 0.05 * ex[k]
