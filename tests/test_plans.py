"""Plan shape: native expressions only, no count-distinct expansion, filters reach the scan."""

import re

from pyspark.sql import DataFrameWriter

from telcolens.operators import subscribers
from telcolens.plans import lifecycle_jobs, storage, volte_reports
from telcolens.sources.tables import snapshot


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_kpis_have_no_expand_and_no_python(spark, sf001):
    snap = snapshot(spark, sf001)
    for df in (subscribers.voice_kpis(snap), subscribers.data_sim_kpis(snap), subscribers.call_feature_adoption(snap)):
        p = plan_text(df)
        assert "Expand" not in p
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_date_filter_reaches_the_scan(spark, sf001):
    p = plan_text(volte_reports.top_wrong_apn(spark, sf001))
    assert "PushedFilters: [IsNotNull(CDRtime), EqualTo(CDRtime,2025-01-10)" in p


def test_volte_counts_join_pre_aggregated_rows(spark, sf001):
    p = plan_text(volte_reports.volte_health(spark, sf001))
    # the directory side is aggregated per (number, checks) before the join with the reconciliation
    assert re.search(r"HashAggregate\(keys=\[MSISDN#\d+, _no_profile", p)
    assert "BatchEvalPython" not in p


def _read_schemas(spark, df):
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    text = df._jdf.queryExecution().explainString(mode)
    return [line for line in text.split("\n") if line.startswith("ReadSchema")]


def test_scans_read_only_needed_columns(spark, sf001):
    from telcolens.plans import subscriber_reports
    (schema,) = _read_schemas(spark, subscriber_reports.voice_kpis(spark, sf001))
    assert schema == ("ReadSchema: struct<CDRtime:date,MSISDN:string,VLRADD:string,PDPCP:string,TICK:string,"
                      "EpsAccessRestriction:string,EpsProfileId:string>")
    for s in _read_schemas(spark, volte_reports.volte_health(spark, sf001)):
        assert s.count(":") <= 7


def test_wide_tables_are_copied_without_whole_stage_code(spark, sf001, monkeypatch):
    plans = []
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path: plans.append(plan_text(self._df)))
    before = spark.conf.get(storage.FIELDS_CONF)
    lake = snapshot(spark, sf001)
    storage.publish(lifecycle_jobs.lake_rows(lake), "lake")  # 60 columns
    storage.publish(lake.select("MSISDN", "CDRtime"), "numbers")
    assert ["*(1)" in p for p in plans] == [False, True]
    assert spark.conf.get(storage.FIELDS_CONF) == before
