"""Number-portability reports over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telcolens.operators import porting as P
from telcolens.sources.keys import read_key_list
from telcolens.sources.tables import porting, read_table, snapshot


def _keys(spark: SparkSession, folder: str) -> DataFrame:
    return read_key_list(read_table(spark, folder, "lookup_keys"))


def read_key_list_job(spark: SparkSession, folder: str) -> DataFrame:
    """Uploaded key lists as one stripped key per non-blank line."""
    return _keys(spark, folder)


def porting_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Porting rows per date, prefix and code."""
    return P.porting_counts(porting(spark, folder))


def label_porting(spark: SparkSession, folder: str) -> DataFrame:
    """Porting counts labelled with operator and porting type."""
    return P.label_porting(P.porting_counts(porting(spark, folder)))


def porting_daily_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Ported in, out and net per competitor and home for the report day."""
    return P.porting_daily_flows(porting(spark, folder))


def porting_period_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Porting totals and daily averages per operator over the default month."""
    return P.porting_period_summary(porting(spark, folder))


def porting_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Daily porting counts per competitor and direction with day-over-day change."""
    return P.porting_trend(porting(spark, folder))


def porting_home_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Daily porting counts of the home operator and of each competitor, with changes."""
    return P.porting_trend(porting(spark, folder), with_home=True)


def porting_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-lake porting totals as metric rows."""
    return P.porting_totals(porting(spark, folder))


def porting_history(spark: SparkSession, folder: str) -> DataFrame:
    """Newest ten porting records of each listed number."""
    return P.porting_history(porting(spark, folder), _keys(spark, folder))


def sample_ported(spark: SparkSession, folder: str) -> DataFrame:
    """Reproducible random sample of numbers ported out of home."""
    return P.sample_ported(porting(spark, folder), "HOME", "out", n=20, seed=7)


def porting_status(spark: SparkSession, folder: str) -> DataFrame:
    """Original operator, latest porting status and latest profile of each listed number."""
    return P.porting_status(_keys(spark, folder), porting(spark, folder), snapshot(spark, folder))


def latest_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Newest known profile of each listed number."""
    return P.latest_profile(snapshot(spark, folder), _keys(spark, folder))
