"""A number held by a third of all rows: results stay exact and the plan aggregates before shuffling."""

import re

from pyspark.sql import functions as F

from telcolens import config as C
from telcolens.operators import subscribers


def _rows(spark, n=30000):
    # Made-up subscriber rows: every third row carries the same placeholder number.
    base = spark.range(n).select(
        F.col("id"),
        F.when(F.col("id") % 3 == 0, F.lit("201100000000")).otherwise(
            F.concat(F.lit("2011"), F.lpad((F.col("id") % 5000).cast("string"), 8, "0"))).alias("MSISDN"),
    )
    cols = {a: F.lit(None).cast("string") for a in C.SUBSCRIBER_ATTRIBUTES if a != "MSISDN"}
    cols["TICK"] = F.when(F.col("id") % 4 == 0, F.lit("215")).otherwise(F.lit(""))
    cols["EpsAccessRestriction"] = F.when(F.col("id") % 5 == 0, F.lit("0"))
    cols["VLRADD"] = F.when(F.col("id") % 7 == 0, F.lit("1996650123")).otherwise(F.lit("1920117900123"))
    cols["EpsProfileId"] = F.when(F.col("id") % 2 == 0, F.lit("401"))
    cols["EpsIndMappingContextId"] = F.lit("15$2008300586")
    cols["IMPI"] = F.lit("x@ims")
    return base.select(
        F.concat(F.lit("k"), F.col("id").cast("string")).alias("mscid"),
        F.to_date(F.lit("2025-01-10")).alias("CDRtime"), F.lit("f").alias("source_file"), "MSISDN",
        *[c.alias(a) for a, c in cols.items()],
    )


def test_voice_kpis_exact_with_hot_number(spark):
    snap = _rows(spark)
    got = subscribers.voice_kpis(snap).first()
    pdf = snap.select("MSISDN", "TICK", "EpsAccessRestriction", "VLRADD").toPandas()
    assert got.total == pdf.MSISDN.nunique()
    assert got.volte == pdf[pdf.TICK == "215"].MSISDN.nunique()
    assert got.vowifi == pdf[pdf.EpsAccessRestriction == "0"].MSISDN.nunique()
    assert got.roaming == pdf[~pdf.VLRADD.str.startswith(C.LOCAL_VLR_PREFIX)].MSISDN.nunique()
    plan = subscribers.voice_kpis(snap)._jdf.queryExecution().executedPlan().toString()
    # partial aggregation on (date, MSISDN) before the exchange collapses the hot number map-side
    assert re.search(r"HashAggregate\(keys=\[[^\]]*MSISDN#\d+\], functions=\[partial_max", plan)
