"""Connected components of large link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telcolens.llm.common import stored

SALTS = 16


def salted_join(rows: DataFrame, lookup: DataFrame, on: str, spread: str, how: str = "inner") -> DataFrame:
    """Join many rows with a table of one row per key, dealing each key's rows over several tasks.

    `spread` is a column of `rows` whose hash chooses the part. The lookup is repeated once per part.
    """
    parts = lookup.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(spread), F.lit(SALTS)).cast("int"))
    return salted.join(parts, [on, "_salt"], how).drop("_salt")


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node of a link table (a, b: long): node, component (the smallest node it reaches).

    Alternates two steps until nothing changes: every node hands its larger neighbours, then its smaller ones, to the
    smallest node it knows. The number of rounds grows with the logarithm of the longest chain. Rounds are written to the
    shared folder. Links of a node with itself or with null are ignored.
    """

    def hand_over(edges: DataFrame) -> DataFrame:
        """(v, smallest neighbour of u) for each edge (u, v)."""
        least = edges.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        return salted_join(edges, least, "u", "v")

    def digest(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())

    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    before = digest(edges)
    while before[0]:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = hand_over(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = hand_over(large).select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        edges = stored(small.select("e.*").where("u > v").distinct(), "links")
        after = digest(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
