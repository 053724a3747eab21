"""Mix sources to target weights, to the exact word."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telcolens.llm.common import stored
from telcolens.llm.components import salted_join
from telcolens.llm.scans import running_totals

SEED = 17


def word_count(text: str = "text") -> Column:
    """Words between white space (space, tab to carriage return); 0 for a null text."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: DataFrame, most_epochs: int = 3) -> DataFrame:
    """Words to take from each source: source, source_size, target (double).

    `sizes` has one row per source (source, source_size), `weights` one per source (source, weight above 0). Together the targets
    are all words there are, shared by weight. No source is repeated more than `most_epochs` times: what a small source can't give is
    shared among the others by weight. That fixes one level of words per unit of weight, at which the sources that reach their
    bound and the rest add up; sorting the sources by the level at which each reaches its bound finds it with one running total.
    """
    ratio = F.lit(float(most_epochs)) * F.col("source_size") / F.col("weight")
    same = sizes.source.eqNullSafe(weights.source)
    rated = sizes.join(weights, same).select(sizes.source, "source_size", F.col("weight").cast("long"), ratio.alias("_ratio"))
    ranked = running_totals(rated, [], ["_ratio", "source"], {"_size_before": "source_size", "_weight_before": "weight"})
    whole = ranked.agg(F.sum("source_size").alias("size"), F.sum("weight").alias("weight")).first()
    left = F.lit(whole["size"]) - most_epochs * F.col("_size_before")
    level = left / (F.lit(whole["weight"]) - F.col("_weight_before"))
    found = ranked.select(level.alias("level"), "_ratio").where("level <= _ratio").agg(F.min_by("level", "_ratio")).first()[0]
    target = F.least(F.lit(float(most_epochs)) * F.col("source_size"), F.lit(found or 0.0) * F.col("weight"))
    return ranked.select("source", "source_size", target.alias("target"))


def rotating_weights(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Weights given in turn to the sources in code point order, null last: source, weight."""
    numbered = running_totals(sizes.select("source", F.col("source").isNull().alias("_last")), [], ["_last", "source"], index="_number")
    return numbered.select("source", F.element_at(F.array(*map(F.lit, weights)), (F.col("_number") % len(weights) + 1).cast("int")).alias("weight"))


def mix(docs: DataFrame, weights: DataFrame | None = None, most_epochs: int = 3, seed: int = SEED) -> DataFrame:
    """Words that a mix of all sources takes from each document: doc_id, source, size, source_size, target, taken.

    Each source's documents are put in an order of random hashes, and the mix reads them in this order until the source's target is
    reached, beginning anew as often as needed. The last document is cut at the target, so each source gives its target to the
    word. `taken` counts repeats: size * n, plus the part read in the last, unfinished pass.

    `weights` holds one row per source (source, weight); without it, sources get 1, 2 and 3 in turn. A null source is a source of its own.
    Null, empty and blank texts have no words and give none; a source of such texts only has the target 0. Equal rows may swap what
    is taken from them, so a second run gives the same rows. An empty table gives no rows. Other columns are ignored.
    """
    sized = stored(docs.select("doc_id", "source", word_count().alias("size")), "mix")
    sizes = stored(sized.groupBy("source").agg(F.sum("size").alias("source_size")), "mix")
    targets = source_targets(sizes, weights if weights is not None else rotating_weights(sizes), most_epochs)
    draw = F.xxhash64(F.lit(seed), "doc_id")
    placed = running_totals(sized.withColumn("_draw", draw), ["source"], ["_draw", "doc_id", "size"], {"_before": "size"})
    named = F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("_name")  # null gets a name too, to join on
    joined = salted_join(placed.select("*", named), targets.select(named, "source_size", "target"), "_name", "_draw")
    budget = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.expr("cast(round(target) as long) div source_size")).otherwise(F.lit(0))
    rest = budget - passes * F.col("source_size") - F.col("_before")
    taken = passes * F.col("size") + F.greatest(F.lit(0), F.least(rest, F.col("size")))
    return joined.select("doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken"))
