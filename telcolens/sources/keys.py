"""Uploaded key lists (numbers or SIM ids), one key per line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def read_key_list(lines: DataFrame) -> DataFrame:
    """One row per non-blank line: the key with leading and trailing space, tab, CR and LF removed."""
    key = F.regexp_replace(F.col("line"), r"^[ \t\r\n]+|[ \t\r\n]+$", "")
    return lines.select("key_list", "line_no", key.alias("key")).where(F.col("key") != "")
