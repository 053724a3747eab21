"""Visited country and network of a subscriber from its visitor-register address (VLRADD).

The prefix rules are tiny and fixed, so they are compiled into map literals: one lookup per
distinct prefix length, longest first, all inside generated code (no join, no broadcast).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telcolens import config as C


def _prefix_lookup(pairs, value: Column) -> Column:
    by_len: dict[int, dict[str, str]] = {}
    for prefix, label in pairs:
        by_len.setdefault(len(prefix), {})[prefix] = label
    lookups = []
    for length in sorted(by_len, reverse=True):
        m = F.create_map(*[F.lit(x) for kv in sorted(by_len[length].items()) for x in kv])
        lookups.append(F.when(F.length(value) >= length, F.try_element_at(m, F.substring(value, 1, length))))
    return F.coalesce(*lookups)


def country_of(vlradd: Column) -> Column:
    """Country whose prefix starts the address, else NULL."""
    return _prefix_lookup([(p, country) for country, p in C.ROAMING_COUNTRY_PREFIXES], vlradd)


def operator_of(vlradd: Column) -> Column:
    """'<country> - <operator>' of the longest matching operator prefix, else NULL."""
    return _prefix_lookup(C.operator_prefix_pairs(), vlradd)


def roaming_labels(snap: DataFrame) -> DataFrame:
    """Every snapshot row with its visited country and operator label."""
    v = F.col("VLRADD")
    return snap.select(
        "mscid", "CDRtime", "source_file", "VLRADD",
        country_of(v).alias("country"), operator_of(v).alias("operator"),
    )
