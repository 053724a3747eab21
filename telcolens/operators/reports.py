"""Daily report tables and the choice of dates whose report must be (re)produced."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telcolens import config as C
from telcolens.operators import subscribers as A


def _section(df: DataFrame, name: str, label, category=None) -> DataFrame:
    return df.select(
        F.col("CDRtime").alias("report_date"), F.lit(name).alias("section"),
        (category if category is not None else F.lit(None).cast("string")).alias("category"),
        label.alias("label"), F.col("subscribers").cast("long").alias("subscribers"), F.col("pct").alias("pct"))


def daily_report(snap: DataFrame) -> DataFrame:
    """KPI summary and six distributions per snapshot date as (date, section, category, label) rows."""
    parts = [
        _section(A.kpi_summary(snap), "kpi", F.col("metric"), F.col("category")),
        _section(A.cs_service_distribution(snap), "cs_service", F.col("service")),
        _section(A.network_distribution(snap), "network", F.col("network")),
        _section(A.vowifi_distribution(snap), "vowifi", F.col("access")),
        _section(A.call_feature_adoption(snap), "call_features", F.col("feature")),
        _section(A.top_roaming_countries(snap), "roaming_country", F.col("country")),
        _section(A.top_roaming_operators(snap), "roaming_operator",
                 F.concat(F.col("country"), F.lit(" - "), F.col("operator"))),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reports_due(snap: DataFrame, report_log: DataFrame, as_of: str = C.DEFAULT_AS_OF,
                candidates: int = C.REPORT_CANDIDATE_DATES) -> DataFrame:
    """Among the newest dates: today, dates without a report, dates loaded after their report."""
    per_date = snap.groupBy(F.col("CDRtime").alias("report_date")).agg(F.max("processing_time").alias("_loaded"))
    newest = per_date.withColumn("_rank", F.row_number().over(Window.orderBy(F.col("report_date").desc()))).where(
        F.col("_rank") <= candidates)
    log = report_log.select("report_date", "generated_at")
    j = newest.join(log, "report_date", "left")
    reason = (
        F.when(F.col("report_date") == F.to_date(F.lit(as_of)), "today")
        .when(F.col("generated_at").isNull(), "missing")
        .when(F.col("_loaded") > F.col("generated_at"), "stale")
    )
    return j.select("report_date", reason.alias("reason")).where(F.col("reason").isNotNull()).orderBy("report_date")


def export_csv(df: DataFrame, path: str) -> None:
    """Headed CSV of a result, one file per task."""
    df.write.mode("overwrite").option("header", True).csv(path)
