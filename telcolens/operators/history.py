"""History of subscriber profiles as periods without change, kept longer than the snapshots themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telcolens.functions.text import nz

PROFILE = ("MSISDN", "IMSI", "TICK", "PDPCP", "EpsProfileId")
PERIOD = ("mscid", *PROFILE, "valid_from", "valid_to")


def daily_profiles(snap: DataFrame) -> DataFrame:
    """One profile per entry and snapshot date, as a period of one day.

    Of several rows that with the newest load stamp counts, then the smallest file name, then the smallest values.
    """
    newest_first = F.coalesce(-F.unix_micros("processing_time"), F.lit((1 << 63) - 1)).alias("_age")
    best = F.min(F.struct(newest_first, F.col("source_file"), *[nz(c).alias(c) for c in PROFILE])).alias("_p")
    found = snap.where("mscid IS NOT NULL AND CDRtime IS NOT NULL").groupBy("mscid", "CDRtime").agg(best)
    return found.select("mscid", *[f"_p.{c}" for c in PROFILE], F.col("CDRtime").alias("valid_from"), F.col("CDRtime").alias("valid_to"))


def join_periods(periods: DataFrame, dates: DataFrame) -> DataFrame:
    """Join an entry's periods with equal profile that follow each other without a snapshot date between them.

    `dates` (date) are all snapshot dates. A window holds the periods of one entry, so its size is bounded by the number of dates.
    """
    after = dates.select(F.col("date").alias("valid_to"), F.lead("date").over(Window.orderBy("date")).alias("_next_date"))
    w = Window.partitionBy("mscid").orderBy("valid_from")
    changed = F.lit(False)
    for c in PROFILE:
        changed = changed | (F.col(c) != F.lag(c).over(w))
    starts = changed | (F.col("valid_from") != F.lag("_next_date").over(w))
    numbered = periods.join(after, "valid_to", "left").withColumn("_start", F.coalesce(starts, F.lit(True)).cast("int"))
    numbered = numbered.withColumn("_n", F.sum("_start").over(w))
    return numbered.groupBy("mscid", "_n", *PROFILE).agg(F.min("valid_from").alias("valid_from"), F.max("valid_to").alias("valid_to")).select(*PERIOD)


def extend_history(stored: DataFrame, stored_dates: DataFrame, snap: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The history after reading today's lake: periods and all snapshot dates known.

    From its oldest date on the lake decides, so reloaded dates are corrected. What the history says of earlier dates stays, cut at the last of
    them, and goes on where the lake begins with the same profile. Periods that ended before are passed through without a join.
    """
    in_lake = snap.where("CDRtime IS NOT NULL").select(F.col("CDRtime").alias("date")).distinct()
    first = in_lake.agg(F.min("date")).first()[0]
    if first is None:
        return stored, stored_dates
    older = stored_dates.where(F.col("date") < F.lit(first))
    last_older = older.agg(F.max("date")).first()[0]
    dates = older.union(in_lake)
    kept = stored.where(F.col("valid_from") < F.lit(first)).withColumn("valid_to", F.least("valid_to", F.lit(last_older)))
    closed, reaching = kept.where(F.col("valid_to") < F.lit(last_older)), kept.where(F.col("valid_to") == F.lit(last_older))
    return closed.unionByName(join_periods(reaching.unionByName(daily_profiles(snap)), dates)), dates
