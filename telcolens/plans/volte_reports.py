"""ENUM reconciliation and VoLTE health reports over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telcolens import config as C
from telcolens.operators import enum, enum_repair, volte
from telcolens.plans.storage import publish, save_result
from telcolens.session import new_run_folder
from telcolens.sources.tables import enum_lake, snapshot


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return enum.refresh_enum(enum_lake(spark, folder))


def _latest_status(spark: SparkSession, folder: str) -> DataFrame:
    return enum.latest_status(enum.enum_reconciliation(_records(spark, folder)))


def refresh_enum(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the ENUM table with this run's typed records (a fresh table) and return it."""
    path = f"{new_run_folder(spark, 'enum_records')}/enum_records"
    publish(_records(spark, folder), path)
    return spark.read.parquet(path)


def dedupe_enum_latest(spark: SparkSession, folder: str) -> DataFrame:
    """One ENUM record per date, node and number."""
    return enum.dedupe_enum_latest(_records(spark, folder))


def enum_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per date and number: the three ENUM replicas compared."""
    return enum.enum_reconciliation(_records(spark, folder))


def enum_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per ENUM date: numbers OK, missing and mismatching."""
    return enum.enum_summary(enum.enum_reconciliation(_records(spark, folder)))


def enum_load_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows loaded per ENUM node and date."""
    return enum.enum_load_counts(_records(spark, folder))


def volte_health(spark: SparkSession, folder: str) -> DataFrame:
    """VoLTE health of the report day by exclusive failure bucket."""
    return volte.volte_health(snapshot(spark, folder), _latest_status(spark, folder), C.DEFAULT_AS_OF)


def volte_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summary for the snapshot dated on the newest ENUM run."""
    records = _records(spark, folder)
    newest = records.agg(F.max("process_date")).first()[0]
    date = str(newest) if newest is not None else C.DEFAULT_AS_OF
    status = enum.enum_reconciliation(records.where(F.col("process_date") == F.to_date(F.lit(date))))
    return volte.volte_summary(snapshot(spark, folder), status, date)


def volte_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Failing VoLTE subscribers of the report day, also stored as CSV."""
    issues = volte.volte_issues(snapshot(spark, folder), _latest_status(spark, folder), C.DEFAULT_AS_OF)
    return save_result(issues, new_run_folder(spark, "volte_issues"), ["MSISDN"])


def drift_summary(spark: SparkSession, folder: str) -> DataFrame:
    """ENUM numbers not provisioned for VoLTE in the directory: total and per node."""
    return volte.drift_summary(_latest_status(spark, folder), snapshot(spark, folder), C.DEFAULT_AS_OF)


def drift_details(spark: SparkSession, folder: str) -> DataFrame:
    """The ENUM-directory drift rows, also stored as CSV."""
    details = volte.drift_details(_latest_status(spark, folder), snapshot(spark, folder), C.DEFAULT_AS_OF)
    return save_result(details, new_run_folder(spark, "drift_details"), ["msisdn", "tick"])


def lookup_volte(spark: SparkSession, folder: str, msisdn: str = "201100000003") -> DataFrame:
    """VoLTE check of one number."""
    return volte.lookup_volte(snapshot(spark, folder), _latest_status(spark, folder), msisdn, C.DEFAULT_AS_OF)


def top_wrong_apn(spark: SparkSession, folder: str) -> DataFrame:
    """Most frequent unhealthy APN mappings among VoLTE rows."""
    return volte.top_wrong_apn(snapshot(spark, folder), C.DEFAULT_AS_OF)


def enum_repair_plan(spark: SparkSession, folder: str) -> DataFrame:
    """What to add, replace or remove on each ENUM node, stored as one list per node."""
    path = f"{new_run_folder(spark, 'enum_repair_plan')}/repairs"
    plan = enum_repair.enum_repair_plan(_latest_status(spark, folder), snapshot(spark, folder))
    publish(plan, path, partition_by=["node"], cluster_by=["msisdn"])
    return spark.read.schema(plan.schema).parquet(path).select(*plan.columns)
