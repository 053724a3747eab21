"""Subscriber reports over the snapshot table of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from telcolens.operators import catalog, profiles, roaming, subscribers, trends
from telcolens.plans.storage import save_result
from telcolens.session import new_run_folder
from telcolens.sources import tables
from telcolens.sources.keys import read_key_list
from telcolens.sources.tables import porting, read_table, snapshot


def voice_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Daily voice KPIs with shares."""
    return subscribers.voice_kpis(snapshot(spark, folder))


def cs_service_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Daily circuit-switched service mix with shares."""
    return subscribers.cs_service_distribution(snapshot(spark, folder))


def network_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Daily network mix with shares."""
    return subscribers.network_distribution(snapshot(spark, folder))


def network_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Numbers that stay in, join, leave or change their network class between snapshots."""
    return subscribers.network_migration(snapshot(spark, folder))


def vowifi_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Daily VoWiFi access mix with shares."""
    return subscribers.vowifi_distribution(snapshot(spark, folder))


def call_feature_adoption(spark: SparkSession, folder: str) -> DataFrame:
    """Daily call-feature adoption with shares."""
    return subscribers.call_feature_adoption(snapshot(spark, folder))


def top_roaming_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Daily top ten visited countries by roaming numbers."""
    return subscribers.top_roaming_countries(snapshot(spark, folder))


def top_roaming_countries_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Daily top ten visited countries with approximate distinct counts."""
    return subscribers.top_roaming_countries(snapshot(spark, folder), approximate=True)


def top_roaming_operators(spark: SparkSession, folder: str) -> DataFrame:
    """Daily top ten visited networks by roaming numbers."""
    return subscribers.top_roaming_operators(snapshot(spark, folder))


def schar_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Daily numbers per subscriber-character class."""
    return subscribers.schar_distribution(snapshot(spark, folder))


def data_sim_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Daily data-SIM counts."""
    return subscribers.data_sim_kpis(snapshot(spark, folder))


def top_data_sim_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Daily top ten LTE profiles among data SIMs."""
    return subscribers.top_data_sim_profiles(snapshot(spark, folder))


def kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Daily twelve-line KPI summary."""
    return subscribers.kpi_summary(snapshot(spark, folder))


def roaming_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Visited country and network of every snapshot row."""
    return roaming.roaming_labels(snapshot(spark, folder))


def subscriber_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-lake subscriber totals as metric rows."""
    return subscribers.subscriber_totals(snapshot(spark, folder))


def daily_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Eight-day segment and VoLTE-health trend, exact counts."""
    return trends.daily_trends(snapshot(spark, folder))


def daily_trends_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Eight-day segment and VoLTE-health trend, approximate counts."""
    return trends.daily_trends(snapshot(spark, folder), approximate=True)


def network_mix_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Daily network mix of the trend window as shares of its sum."""
    return trends.network_mix_trend(trends.daily_trends(snapshot(spark, folder)))


def trend_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Daily adoption and health rates of the trend window."""
    return trends.trend_rates(trends.daily_trends(snapshot(spark, folder)))


def trend_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """Day-over-day changes of the trend counts."""
    return trends.trend_deltas(trends.daily_trends(snapshot(spark, folder)))


def latest_vs_previous(spark: SparkSession, folder: str) -> DataFrame:
    """Newest trend values and their change from the previous date."""
    return trends.latest_vs_previous(trends.daily_trends(snapshot(spark, folder)))


def split_apn_ip(spark: SparkSession, folder: str) -> DataFrame:
    """APN code and IP address of every snapshot row."""
    return profiles.split_apn_ip(snapshot(spark, folder))


def describe_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Service, network and VoWiFi labels and feature flags of every snapshot row."""
    return profiles.describe_profile(snapshot(spark, folder))


def lookup_subscriber(spark: SparkSession, folder: str, field: str = "MSISDN",
                      value: str = "201100000001") -> DataFrame:
    """Profile of one subscriber on the report day."""
    return profiles.lookup_subscriber(snapshot(spark, folder), field, value)


# The dashboard's default search: VoLTE subscribers on 5G or 4G+ networks with an APN set.
DEFAULT_SEARCH = profiles.SearchFilters(ticks=("215",), networks=("5", "4"), apn="set")


def search_subscribers(spark: SparkSession, folder: str,
                       filters: profiles.SearchFilters = DEFAULT_SEARCH) -> DataFrame:
    """Filtered subscriber search on the report day."""
    return profiles.search_subscribers(snapshot(spark, folder), filters)


def search_summary(spark: SparkSession, folder: str,
                   filters: profiles.SearchFilters = DEFAULT_SEARCH) -> DataFrame:
    """Summary counts of the subscriber search."""
    return profiles.search_summary(profiles.search_subscribers(snapshot(spark, folder), filters))


def bulk_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Profiles of the listed numbers on the report day with row counts, also stored as CSV."""
    found = profiles.bulk_lookup(snapshot(spark, folder), read_key_list(read_table(spark, folder, "lookup_keys")))
    return save_result(found, new_run_folder(spark, "bulk_lookup"), found.columns[:-1])


def snapshot_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Loaded dates of the subscriber and porting lakes."""
    return catalog.snapshot_catalog(snapshot(spark, folder), porting(spark, folder))


def read_lake(spark: SparkSession, folder: str) -> DataFrame:
    """The subscriber lake read with its declared schema."""
    return tables.read_lake(spark, tables.table_path(folder, "subscriber_snapshot"))


def bulk_lookup_found(spark: SparkSession, folder: str) -> DataFrame:
    """Number of distinct listed numbers found on the bulk-lookup date."""
    return profiles.bulk_lookup_found(snapshot(spark, folder), read_key_list(read_table(spark, folder, "lookup_keys")))
