"""Manifest of landing export files: kind, file date, size and whether this run loads them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telcolens import config as C


def base_name(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)$", 1)


def first_date_in_name(name: Column) -> Column:
    """The first run of 8 digits read as yyyymmdd; NULL when absent or not a date."""
    digits = F.regexp_extract(name, r"(\d{8})", 1)
    return F.when(digits != "", F.try_to_date(digits, "yyyyMMdd"))


def is_porting_name(name: Column) -> Column:
    u = F.upper(name)
    return u.startswith("MNP_") | u.startswith("MNP.")


def export_columns(files: DataFrame, path: str, run_date: Column) -> DataFrame:
    """The LDIF files (.ldif / .ldif.gz) of a table with `bytes`, with kind, file_date and usable: whether the run of `run_date` loads them."""
    name = base_name(F.col(path))
    porting = is_porting_name(name)
    dated = first_date_in_name(name)
    usable = F.when(
        porting,
        F.upper(name).startswith("MNP_") & dated.isNotNull() & (F.col("bytes") >= 100),
    ).otherwise(name.contains(F.date_format(run_date, "yyyyMMdd")))
    return files.where(F.col(path).endswith(".ldif") | F.col(path).endswith(".ldif.gz")).withColumns({
        "kind": F.when(porting, "porting").otherwise("subscriber"),
        "file_date": F.when(porting, dated).otherwise(F.coalesce(dated, run_date)),
        "usable": F.coalesce(usable, F.lit(False)),
    })


def export_manifest(lines: DataFrame, run_date: str = C.DEFAULT_RUN_DATE) -> DataFrame:
    """One row per LDIF file of the line table."""
    ldif = lines.where(F.col("file_name").endswith(".ldif") | F.col("file_name").endswith(".ldif.gz"))
    sized = ldif.groupBy("file_name").agg(F.sum(F.octet_length("line") + 1).cast("long").alias("bytes"))
    return export_columns(sized, "file_name", F.to_date(F.lit(run_date))).select(
        F.col("file_name").alias("path"), "kind", "file_date", "bytes", "usable")
