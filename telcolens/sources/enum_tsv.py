"""ENUM node dumps: one headed TSV (enumDn, naptrTxt) per node and run folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telcolens import config as C
from telcolens.sources.manifest import base_name, first_date_in_name


def _node_of(name) -> "F.Column":
    expr = None
    for node in C.ENUM_NODES:
        cond = name.endswith(f"{node}.txt")
        expr = F.when(cond, node) if expr is None else expr.when(cond, node)
    return expr


def chosen_dumps(lines: DataFrame) -> DataFrame:
    """Per run folder and node the lexicographically first matching file: file_name, node, process_date."""
    files = lines.select("file_name").distinct().select(
        "file_name",
        F.regexp_extract("file_name", r"^(.*)/[^/]*$", 1).alias("folder"),
        _node_of(F.col("file_name")).alias("node"),
    ).where(F.col("node").isNotNull())
    first = files.groupBy("folder", "node").agg(F.min("file_name").alias("file_name"))
    return first.select("file_name", "node", first_date_in_name(base_name(F.col("file_name"))).alias("process_date"))


def read_enum_tsv(lines: DataFrame) -> DataFrame:
    """Data rows of the chosen dumps: exactly two non-empty, non-null-token fields, header lines dropped."""
    dumps = chosen_dumps(lines)
    fields = F.split(F.col("line"), "\t", -1)
    f1, f2 = F.get(fields, 0), F.get(fields, 1)
    bad = list(C.ENUM_NULL_TOKENS) + [""]
    data = (
        lines.join(dumps, "file_name")
        .where(F.col("line_no") != 1)
        .select("process_date", "node", fields.alias("_f"))
        .where(F.size("_f") == 2)
    )
    f1, f2 = F.get(F.col("_f"), 0), F.get(F.col("_f"), 1)
    return data.where(~f1.isin(*bad) & ~f2.isin(*bad) & (f1 != "enumDn")).select(
        "process_date", f1.alias("msisdn"), f2.alias("naptrTxt"), F.col("node").alias("source_file"))
