"""Daily subscriber KPIs and distributions over snapshot rows.

All counts are exact numbers of distinct MSISDN per snapshot date. The plan shape is the same
everywhere: flags are reduced per (date, MSISDN) with a hash aggregate (map-side partial
aggregation collapses hot numbers such as SIM-stock placeholders before the shuffle), then
counted per date. No count-distinct Expand, no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telcolens import config as C
from telcolens.functions import segments as S
from telcolens.functions.rounding import pct1, round_half_up_sql
from telcolens.functions.rows import metric_rows
from telcolens.functions.text import empty
from telcolens.operators import roaming as R

DATE = "CDRtime"


def _subscriber_rows(snap: DataFrame) -> DataFrame:
    return snap.where(F.col("MSISDN").isNotNull())


def day_flags(snap: DataFrame, flags: dict[str, Column]) -> DataFrame:
    """One row per (date, MSISDN) with bool_or of each flag over the number's rows of that date."""
    aggs = [F.bool_or(expr).alias(name) for name, expr in flags.items()]
    return _subscriber_rows(snap).groupBy(DATE, "MSISDN").agg(*aggs)


def count_flags(flags_df: DataFrame, names, by=(DATE,)) -> DataFrame:
    """Per date: count of numbers (total) and of numbers with each flag."""
    return flags_df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("total"), *[F.count_if(F.col(n)).alias(n) for n in names]
    )


def voice_flags() -> dict[str, Column]:
    """Voice segment predicates by output name."""
    return {
        "volte": S.volte(), "vowifi": S.vowifi(), "five_g": S.five_g(),
        "roaming": S.roaming(), "local": S.local(), "fixed_fvno": S.fixed_fvno(),
    }


VOICE_ORDER = ["volte", "vowifi", "five_g", "roaming", "local", "fixed_fvno"]

def data_sim_flags() -> dict[str, Column]:
    """Data-SIM predicates by output name."""
    return {
        "data_sims": S.data_sim(), "data_2g3g": S.data_sim_2g3g(), "data_5g": S.data_sim_5g(),
        "corporate": S.corporate(),
    }


def voice_kpis(snap: DataFrame) -> DataFrame:
    """Per date: total, VoLTE, VoWiFi, 5G, roaming, local and fixed FVNO numbers with shares of total."""
    counts = count_flags(day_flags(snap, voice_flags()), VOICE_ORDER)
    return counts.select(
        DATE, F.col("total").cast("long").alias("total"),
        *[F.col(n).cast("long").alias(n) for n in VOICE_ORDER],
        *[pct1(n, "total").alias(f"{n}_pct") for n in VOICE_ORDER],
    )


def data_sim_kpis(snap: DataFrame) -> DataFrame:
    """Per date: data SIMs, their 2G/3G, 4G (remainder, floored at 0) and 5G parts, and corporate numbers."""
    flags = data_sim_flags()
    c = count_flags(day_flags(snap, flags), list(flags))
    return c.select(
        DATE,
        F.col("data_sims").cast("long").alias("data_sims"),
        F.col("data_2g3g").cast("long").alias("data_2g3g"),
        F.greatest(F.lit(0), F.col("data_sims") - F.col("data_2g3g") - F.col("data_5g")).cast("long").alias("data_4g"),
        F.col("data_5g").cast("long").alias("data_5g"),
        F.col("corporate").cast("long").alias("corporate"),
    )


def kpi_summary(snap: DataFrame) -> DataFrame:
    """Twelve (category, metric) lines per date from one shared flag pass; data-SIM tiers divide by data SIMs."""
    flags = {**voice_flags(), **data_sim_flags()}
    c = count_flags(day_flags(snap, flags), list(flags)).withColumn(
        "data_4g", F.greatest(F.lit(0), F.col("data_sims") - F.col("data_2g3g") - F.col("data_5g"))
    )
    lines = [
        ("Voice", "Total Subscribers", "total", "total"),
        ("Voice", "VoLTE Subscribers", "volte", "total"),
        ("Voice", "VoWiFi Subscribers", "vowifi", "total"),
        ("Voice", "5G Subscribers", "five_g", "total"),
        ("Roaming", "Roaming Subscribers", "roaming", "total"),
        ("Roaming", "Egypt/Local Subscribers", "local", "total"),
        ("Roaming", "Fixed FVNO Subscribers", "fixed_fvno", "total"),
        ("Data SIMs", "Total Data SIMs", "data_sims", "total"),
        ("Data SIMs", "2G/3G Data SIMs", "data_2g3g", "data_sims"),
        ("Data SIMs", "4G Data SIMs", "data_4g", "data_sims"),
        ("Data SIMs", "5G Data SIMs", "data_5g", "data_sims"),
        ("Data SIMs", "Corporate Data", "corporate", "total"),
    ]
    # one stack() expression yields the twelve lines of a date
    args = ", ".join(f"'{cat}', '{metric}', CAST(`{n}` AS BIGINT), {round_half_up_sql(f'`{n}`', f'`{d}`')}"
                     for cat, metric, n, d in lines)
    return c.select(DATE, F.expr(f"stack({len(lines)}, {args}) AS (category, metric, subscribers, pct)"))


def class_distribution(snap: DataFrame, class_expr: Column, name: str, with_pct: bool = True) -> DataFrame:
    """Numbers per date and class (rows without a class dropped), with share of the date's class sum."""
    counted = (
        _subscriber_rows(snap)
        .select(DATE, class_expr.alias(name), "MSISDN")
        .where(F.col(name).isNotNull())
        .distinct()
        .groupBy(DATE, name)
        .agg(F.count(F.lit(1)).alias("subscribers"))
    )
    if not with_pct:
        return counted
    w = Window.partitionBy(DATE)
    return counted.withColumn("pct", pct1("subscribers", F.sum("subscribers").over(w)))


def cs_service_distribution(snap: DataFrame) -> DataFrame:
    """Numbers per circuit-switched service class per date, with shares."""
    return class_distribution(snap, S.cs_service_class(), "service")


def network_distribution(snap: DataFrame) -> DataFrame:
    """Numbers per network class per date, with shares."""
    return class_distribution(snap, S.network_class(), "network")


def network_migration(snap: DataFrame) -> DataFrame:
    """Numbers per network class on a snapshot date and on the one before it, for every date but the first.

    A number has its best class of the date: 'Other' if no row has one, 'Absent' if it has no row. Each number's row of a
    date counts as the later side of that date and as the earlier side of the next, so no date is joined with another.
    """
    classes = F.array(*[F.lit(c) for c in ("5G", "4G VoLTE", "4G", "2G/3G", "Other")])
    place = F.array_position(classes, F.coalesce(S.network_class(), F.lit("Other"))).cast("int")
    best = _subscriber_rows(snap).where(F.col(DATE).isNotNull()).groupBy(DATE, "MSISDN").agg(F.min(place).alias("place"))
    in_order = Window.orderBy(DATE)
    dates = snap.select(DATE).where(F.col(DATE).isNotNull()).distinct().select(
        DATE, F.lag(DATE).over(in_order).alias("before"), F.lead(DATE).over(in_order).alias("after"))
    own, none = F.element_at(classes, F.col("place")), F.lit(None).cast("string")
    later = F.struct(F.col(DATE).alias(DATE), F.col("before").alias("previous_date"), none.alias("old"), own.alias("new"))
    earlier = F.struct(F.col("after").alias(DATE), F.col(DATE).alias("previous_date"), own.alias("old"), none.alias("new"))
    sides = best.join(dates, DATE).select("MSISDN", F.explode(F.array(later, earlier)).alias("side")).select("MSISDN", "side.*")
    moves = sides.where(F.col(DATE).isNotNull() & F.col("previous_date").isNotNull()).groupBy(
        DATE, "previous_date", "MSISDN").agg(
        F.coalesce(F.max("old"), F.lit("Absent")).alias("from_network"),
        F.coalesce(F.max("new"), F.lit("Absent")).alias("to_network"))
    return moves.groupBy(DATE, "previous_date", "from_network", "to_network").agg(F.count(F.lit(1)).alias("subscribers"))


def vowifi_distribution(snap: DataFrame) -> DataFrame:
    """Numbers per VoWiFi access class per date, with shares."""
    return class_distribution(snap, S.vowifi_access_class(), "access")


def schar_distribution(snap: DataFrame) -> DataFrame:
    """Numbers per subscriber-character class per date."""
    return class_distribution(snap, S.schar_class(), "schar_class", with_pct=False)


def call_feature_adoption(snap: DataFrame) -> DataFrame:
    """Seven rows per date: numbers with each call feature set to '1', share of all numbers of the date."""
    flags = {label: F.coalesce(F.col(attr) == "1", F.lit(False)) for label, attr in C.CALL_FEATURES}
    c = count_flags(day_flags(snap, flags), list(flags))
    rows = F.array(*[
        F.struct(F.lit(label).alias("feature"), F.col(label).cast("long").alias("subscribers"),
                 pct1(label, "total").alias("pct"))
        for label in flags
    ])
    return c.select(DATE, F.inline(rows))


def top_per_date(counted: DataFrame, label_cols, k: int = 10, measure: str = "subscribers") -> DataFrame:
    """Keep the k largest rows per date, ties by label ascending (planned as a window group limit)."""
    w = Window.partitionBy(DATE).orderBy(F.col(measure).desc(), *[F.col(c).asc() for c in label_cols])
    return counted.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k).drop("_rank")


def _share_of_kept(df: DataFrame) -> DataFrame:
    return df.withColumn("pct", pct1("subscribers", F.sum("subscribers").over(Window.partitionBy(DATE))))


def _roaming_rows(snap: DataFrame) -> DataFrame:
    return _subscriber_rows(snap).where(S.roaming())


def _distinct_count(rows: DataFrame, label: str, approximate: bool) -> DataFrame:
    rows = rows.where(F.col(label).isNotNull())
    if approximate:
        return rows.groupBy(DATE, label).agg(
            F.approx_count_distinct("MSISDN", rsd=0.01).cast("long").alias("subscribers"))
    return rows.select(DATE, label, "MSISDN").distinct().groupBy(DATE, label).agg(
        F.count(F.lit(1)).alias("subscribers"))


def top_roaming_countries(snap: DataFrame, k: int = 10, approximate: bool = False) -> DataFrame:
    """Top k visited countries per date by roaming numbers; share of the k shown."""
    rows = _roaming_rows(snap).withColumn("country", R.country_of(F.col("VLRADD")))
    top = top_per_date(_distinct_count(rows, "country", approximate), ["country"], k)
    return _share_of_kept(top).select(DATE, "country", "subscribers", "pct")


def top_roaming_operators(snap: DataFrame, k: int = 10, approximate: bool = False) -> DataFrame:
    """Top k visited networks per date by roaming numbers; label split into country and operator."""
    rows = _roaming_rows(snap).withColumn("label", R.operator_of(F.col("VLRADD")))
    top = top_per_date(_distinct_count(rows, "label", approximate), ["label"], k)
    return _share_of_kept(top).select(
        DATE,
        F.split_part("label", F.lit(" - "), F.lit(1)).alias("country"),
        F.regexp_extract("label", r"^.*? - (.*)$", 1).alias("operator"),
        "subscribers", "pct",
    )


def top_data_sim_profiles(snap: DataFrame, k: int = 10) -> DataFrame:
    """Top k LTE profiles among data SIMs per date (empty profile reads '2G/3G')."""
    rows = _subscriber_rows(snap).where(S.data_sim()).withColumn(
        "profile", F.when(empty("EpsProfileId"), F.lit("2G/3G")).otherwise(F.col("EpsProfileId")))
    return top_per_date(_distinct_count(rows, "profile", False), ["profile"], k).select(
        DATE, "profile", "subscribers")


def subscriber_totals(snap: DataFrame) -> DataFrame:
    """Whole-lake totals as (Metric, Value) rows from one aggregate pass."""
    per_number = snap.where(F.col("MSISDN").isNotNull()).groupBy("MSISDN").agg(
        F.bool_or(S.volte()).alias("volte"), F.bool_or(S.vowifi()).alias("vowifi"))
    n = per_number.agg(
        F.count(F.lit(1)).alias("subs"), F.count_if("volte").alias("volte"), F.count_if("vowifi").alias("vowifi"))
    t = snap.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(DATE).alias("dates"))
    lake_rows = t.select(metric_rows([("Total Records", F.col("rows")), ("Dates", F.col("dates"))]))
    number_rows = n.select(metric_rows([
        ("Unique Subscribers", F.col("subs")), ("VoLTE Users", F.col("volte")), ("VoWiFi Users", F.col("vowifi"))]))
    return lake_rows.unionByName(number_rows)
