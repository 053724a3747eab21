"""Repair list for the ENUM nodes: what to add, replace or remove so that all three match the directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telcolens import config as C
from telcolens.functions.rows import explode_rows
from telcolens.functions.segments import volte


def agreed_pattern(patterns: Column) -> Column:
    """The pattern that more nodes have than any other; '' without one."""
    votes = F.transform(F.array_distinct(patterns), lambda p: F.struct(F.size(F.filter(patterns, lambda x: x == p)).alias("n"), p.alias("p")))
    ranked = F.sort_array(votes, asc=False)
    ahead = F.get(ranked, F.lit(0))["n"] > F.coalesce(F.get(ranked, F.lit(1))["n"], F.lit(0))
    return F.when(ahead, F.get(ranked, F.lit(0))["p"]).otherwise("")


def enum_repair_plan(enum_status: DataFrame, snap: DataFrame, date: str = C.DEFAULT_AS_OF) -> DataFrame:
    """One row per number and node that needs an action: msisdn, node, action, pattern.

    Numbers provisioned for VoLTE on the date belong on all nodes with one pattern: 'add', 'replace', or 'review' where the nodes
    have no pattern in common to go by. Other numbers of the home country code are to 'remove'. The directory is reduced to distinct numbers
    before the join, so a number with many rows is one row there.
    """
    provisioned = snap.where((F.col("CDRtime") == F.to_date(F.lit(date))) & volte() & (F.col("MSISDN") != "")).select(
        F.col("MSISDN").alias("msisdn")).distinct().withColumn("_volte", F.lit(True))
    met = enum_status.join(provisioned, "msisdn", "full_outer")
    nodes = {n: (F.coalesce(F.col(f"in_{n.lower()}"), F.lit(False)), F.coalesce(F.col(f"{n.lower()}_pattern"), F.lit(""))) for n in C.ENUM_NODES}
    held = F.filter(F.array(*[F.when(has, pattern) for has, pattern in nodes.values()]), lambda p: p != "")
    met = met.withColumn("_target", agreed_pattern(held))
    target = F.col("_target")

    def action(has: Column, pattern: Column) -> Column:
        repair = F.when(~has, "add").when(target == "", "review").when(pattern != target, "replace")
        return F.when(F.col("_volte"), repair).when(has & F.col("msisdn").startswith("201"), "remove")

    rows = met.select("msisdn", explode_rows([
        {"node": F.lit(n), "action": action(*state), "pattern": F.when(F.col("_volte"), target).otherwise("")} for n, state in nodes.items()]))
    return rows.where("action IS NOT NULL")
