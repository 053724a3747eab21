"""Porting files -> porting detail rows, with gap filling against the porting lake."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telcolens import config as C
from telcolens.functions.text import is_set
from telcolens.sources.ldif import read_porting_ldif
from telcolens.sources.manifest import export_manifest


def usable_porting_files(lines: DataFrame, run_date: str = C.DEFAULT_RUN_DATE) -> DataFrame:
    """Porting files the manifest marks usable, with their file date."""
    return export_manifest(lines, run_date).where((F.col("kind") == "porting") & F.col("usable")).select(
        F.col("path").alias("file_name"), "file_date")


def porting_details(entries: DataFrame, files: DataFrame) -> DataFrame:
    """Parsed entries of the given files as dated detail rows (MSISDN of 4+ characters, code set)."""
    return (
        entries.join(files, "file_name")
        .where((F.length("MSISDN") >= 4) & is_set("NPREFIX"))
        .select(
            F.col("file_date").alias("Date"), "MSISDN", F.substring("MSISDN", 1, 4).alias("Prefix"), "NPREFIX",
            F.coalesce(F.col("SUBSTYPE"), F.lit("")).alias("SUBSTYPE"), F.col("file_name").alias("source_file"),
        )
    )


def landing_porting_details(lines: DataFrame, run_date: str = C.DEFAULT_RUN_DATE) -> DataFrame:
    """Detail rows of every usable porting file of a line table."""
    files = usable_porting_files(lines, run_date)
    chosen = lines.join(files.select("file_name"), "file_name", "left_semi")
    return porting_details(read_porting_ldif(chosen), files)


def pending_porting_dates(lines: DataFrame, porting: DataFrame, run_date: str = C.DEFAULT_RUN_DATE) -> DataFrame:
    """File dates of usable porting files not yet present in the porting lake, with their file count."""
    files = usable_porting_files(lines, run_date)
    loaded = porting.select(F.col("Date").alias("file_date")).distinct()
    return (
        files.join(loaded, "file_date", "left_anti")
        .groupBy("file_date").agg(F.count(F.lit(1)).cast("long").alias("files"))
        .orderBy("file_date")
    )


def pending_porting_details(lines: DataFrame, porting: DataFrame, run_date: str = C.DEFAULT_RUN_DATE) -> DataFrame:
    """Detail rows of every usable file dated on a pending date; loaded dates are never reloaded."""
    files = usable_porting_files(lines, run_date)
    loaded = porting.select(F.col("Date").alias("file_date")).distinct()
    pending = files.join(loaded, "file_date", "left_anti")
    chosen = lines.join(pending.select("file_name"), "file_name", "left_semi")
    return porting_details(read_porting_ldif(chosen), pending)
