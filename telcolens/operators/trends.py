"""Eight-day segment and VoLTE-health trends and the figures derived from them.

The trend itself is one flag pass per (date, MSISDN) and one count per date. The derived
figures work on the trend rows: one row per date, so their windows hold a handful of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telcolens import config as C
from telcolens.functions import segments as S
from telcolens.functions.rounding import round_half_up, safe_div_one
from telcolens.operators.subscribers import DATE, count_flags, day_flags

TREND_ORDER = ["volte", "vowifi", "five_g", "cs_4g", "cs_2g3g", "healthy", "unhealthy"]


def _trend_flags():
    return {
        "volte": S.volte(), "vowifi": S.vowifi(), "five_g": S.five_g(),
        "cs_4g": S.cs_4g(), "cs_2g3g": S.cs_2g3g(),
        "healthy": S.healthy_volte_row(), "unhealthy": S.unhealthy_volte_row(),
    }


def daily_trends(snap: DataFrame, as_of: str = C.DEFAULT_AS_OF, days: int = 7,
                 approximate: bool = False) -> DataFrame:
    """Per date from as_of - days: numbers in each segment; healthy and unhealthy may overlap."""
    window = snap.where(F.col(DATE) >= F.date_sub(F.to_date(F.lit(as_of)), days)).where(F.col("MSISDN").isNotNull())
    if approximate:
        flags = _trend_flags()
        c = window.groupBy(DATE).agg(
            F.approx_count_distinct("MSISDN", rsd=0.01).alias("total"),
            *[F.approx_count_distinct(F.when(e, F.col("MSISDN")), rsd=0.01).alias(n) for n, e in flags.items()],
        )
    else:
        c = count_flags(day_flags(window, _trend_flags()), TREND_ORDER)
    return c.select(DATE, F.col("total").cast("long").alias("total"),
                    *[F.col(n).cast("long").alias(n) for n in TREND_ORDER])


def network_mix_trend(tr: DataFrame) -> DataFrame:
    """5G, VoLTE, 4G CS and 2G/3G as shares of their own sum (0 read as 1)."""
    s = F.col("five_g") + F.col("volte") + F.col("cs_4g") + F.col("cs_2g3g")
    s = safe_div_one(s).cast("double")
    return tr.select(DATE, *[(F.lit(100.0) * F.col(n) / s).alias(f"{n}_share")
                             for n in ["five_g", "volte", "cs_4g", "cs_2g3g"]])


def trend_rates(tr: DataFrame) -> DataFrame:
    """VoLTE, VoWiFi and 5G over total, healthy over VoLTE; two decimals; newest first."""
    total, volte = safe_div_one(F.col("total")), safe_div_one(F.col("volte"))
    return tr.select(
        DATE,
        round_half_up("volte", total, 2).alias("volte_rate"),
        round_half_up("vowifi", total, 2).alias("vowifi_rate"),
        round_half_up("five_g", total, 2).alias("five_g_rate"),
        round_half_up("healthy", volte, 2).alias("healthy_rate"),
    ).orderBy(F.col(DATE).desc())


DELTA_COLUMNS = ["total", "volte", "vowifi", "five_g", "healthy", "unhealthy"]


def _with_changes(tr: DataFrame, first_zero: bool) -> DataFrame:
    # One row per date: a single ordered window over the trend rows is bounded by the date count.
    w = Window.orderBy(DATE)
    out = tr
    for n in DELTA_COLUMNS:
        ch = F.col(n) - F.lag(n).over(w)
        out = out.withColumn(f"{n}_change", F.coalesce(ch, F.lit(0)) if first_zero else ch)
    return out


def trend_deltas(tr: DataFrame) -> DataFrame:
    """Change of each main count from the previous date present; 0 on the first date."""
    return _with_changes(tr, True).select(DATE, *[F.col(f"{n}_change").cast("long") for n in DELTA_COLUMNS])


def latest_vs_previous(tr: DataFrame) -> DataFrame:
    """The newest date's counts and their change from the previous date (NULL if none)."""
    return (
        _with_changes(tr, False)
        .select(DATE, *DELTA_COLUMNS, *[F.col(f"{n}_change").cast("long") for n in DELTA_COLUMNS])
        .orderBy(F.col(DATE).desc())
        .limit(1)
    )
