"""Parses of the landing line tables of a data folder (next run's export files and ENUM dumps)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telcolens import config as C
from telcolens.operators import directory, porting_load
from telcolens.sources import enum_tsv, ldif, manifest
from telcolens.sources.tables import porting, read_table


def _export_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "export_lines")


def export_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Landing LDIF files of the next run with kind, file date, size and whether this run loads them."""
    return manifest.export_manifest(_export_lines(spark, folder), C.DEFAULT_RUN_DATE)


def read_subscriber_ldif(spark: SparkSession, folder: str) -> DataFrame:
    """Subscriber LDIF entries: the value each entry keeps per attribute name."""
    return ldif.read_subscriber_ldif(_export_lines(spark, folder))


def subscriber_key(spark: SparkSession, folder: str) -> DataFrame:
    """Directory key (mscid) of every parsed subscriber entry."""
    e = ldif.subscriber_entries(_export_lines(spark, folder))
    return e.select("file_name", "entry_pos", "dn", ldif.subscriber_key(F.col("dn")).alias("mscid"))


def merge_subscribers(spark: SparkSession, folder: str) -> DataFrame:
    """One subscriber row per export file and directory key, decoded and merged over entries."""
    return directory.merge_export_lines(_export_lines(spark, folder))


def decode_forwarding(spark: SparkSession, folder: str) -> DataFrame:
    """Base64 call-forwarding numbers of the export lines decoded to digits."""
    return directory.decode_forwarding_lines(_export_lines(spark, folder))


def decode_schar(spark: SparkSession, folder: str) -> DataFrame:
    """Base64 subscriber-character values of the export lines decoded to numbers."""
    return directory.decode_schar_lines(_export_lines(spark, folder))


def daily_subscriber_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot rows the next run would load from its usable subscriber files."""
    return directory.daily_subscriber_rows(_export_lines(spark, folder), C.DEFAULT_RUN_DATE)


def read_porting_ldif(spark: SparkSession, folder: str) -> DataFrame:
    """Porting LDIF entries: number, porting code and subscriber type per entry."""
    return ldif.read_porting_ldif(_export_lines(spark, folder))


def porting_details(spark: SparkSession, folder: str) -> DataFrame:
    """Dated porting detail rows of the usable porting files."""
    return porting_load.landing_porting_details(_export_lines(spark, folder), C.DEFAULT_RUN_DATE)


def pending_porting_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Porting file dates present in the landing files but missing from the porting lake."""
    return porting_load.pending_porting_dates(_export_lines(spark, folder), porting(spark, folder))


def pending_porting_details(spark: SparkSession, folder: str) -> DataFrame:
    """Detail rows of the porting files dated on a pending date."""
    return porting_load.pending_porting_details(_export_lines(spark, folder), porting(spark, folder))


def read_enum_tsv(spark: SparkSession, folder: str) -> DataFrame:
    """ENUM records of the run folders' node dumps, malformed lines dropped."""
    return enum_tsv.read_enum_tsv(read_table(spark, folder, "enum_dump_lines"))
