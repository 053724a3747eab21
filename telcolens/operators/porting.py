"""Number-portability analytics over the porting lake (one row per entry per porting file).

A competitor's flows: in = its prefix with the port-in code, out = home numbers with its out
code. Daily and period figures are conditional sums in one aggregate; per-number reports
join the porting rows to a key list and keep the newest rows per number with a window
group limit (partial top-k before the shuffle, so a hot number never reaches one task whole).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telcolens import config as C
from telcolens.functions.rows import explode_rows, metric_rows, repeat_rows
from telcolens.functions.text import nz

OPERATOR_NAMES = {prefix: name for name, prefix, _ in C.COMPETITORS} | {C.HOME_PREFIX: C.HOME_NAME}


def porting_counts(porting: DataFrame) -> DataFrame:
    """Rows per date, prefix and code, all files of a date together."""
    return porting.groupBy("Date", "Prefix", F.col("NPREFIX").alias("value")).agg(
        F.count(F.lit(1)).cast("long").alias("Count"))


def operator_of_prefix(prefix: Column, default: str) -> Column:
    """Operator name of a number prefix, else `default`."""
    expr = None
    for p, name in OPERATOR_NAMES.items():
        expr = F.when(prefix == p, name) if expr is None else expr.when(prefix == p, name)
    return expr.otherwise(F.lit(default))


def porting_type(code: Column) -> Column:
    """Porting-type label of a code: 'Ported In' or 'Ported to <operator>'; other codes unchanged."""
    expr = F.when(code == C.PORT_IN_CODE, "Ported In")
    for name, _, out_code in C.COMPETITORS:
        expr = expr.when(code == out_code, f"Ported to {name}")
    return expr.otherwise(code)


def status_label(code: Column) -> Column:
    """Label of one porting record for per-number reports."""
    expr = F.when(code == C.PORT_IN_CODE, f"Ported IN to {C.HOME_NAME}")
    for name, _, out_code in C.COMPETITORS:
        expr = expr.when(code == out_code, f"Ported OUT to {name}")
    return expr.otherwise(code)


def label_porting(counts: DataFrame) -> DataFrame:
    """Porting counts with operator and porting-type labels."""
    return counts.select(
        "Date", operator_of_prefix(F.col("Prefix"), "Other").alias("Operator"), "Prefix", "value",
        porting_type(F.col("value")).alias("PortingType"), "Count",
    )


def _flow_columns() -> list[Column]:
    """Conditional row counts: <name>_in and <name>_out for each competitor."""
    cols = []
    for name, prefix, out_code in C.COMPETITORS:
        cols.append(F.count_if((F.col("Prefix") == prefix) & (F.col("NPREFIX") == C.PORT_IN_CODE)).alias(f"{name}_in"))
        cols.append(F.count_if((F.col("Prefix") == C.HOME_PREFIX) & (F.col("NPREFIX") == out_code)).alias(f"{name}_out"))
    return cols


def _operator_rows(values: dict[str, tuple[Column, ...]], names: tuple[str, ...]) -> Column:
    return explode_rows([{"operator": F.lit(op), **{n: v.cast("long") for n, v in zip(names, values[op])}}
                         for op in values])


def porting_daily_flows(porting: DataFrame, date: str = C.DEFAULT_AS_OF) -> DataFrame:
    """Four rows: in, out and net per competitor and the home totals for one day."""
    day = porting.where(F.col("Date") == F.to_date(F.lit(date))).agg(*_flow_columns())
    names = [n for n, _, _ in C.COMPETITORS]
    values = {n: (F.col(f"{n}_in"), F.col(f"{n}_out"), F.col(f"{n}_in") - F.col(f"{n}_out")) for n in names}
    home_in = sum((F.col(f"{n}_in") for n in names), F.lit(0))
    home_out = sum((F.col(f"{n}_out") for n in names), F.lit(0))
    values[C.HOME_NAME] = (home_in, home_out, home_in - home_out)
    return day.select(_operator_rows(values, ("ported_in", "ported_out", "net")))


def porting_period_summary(porting: DataFrame, start: str = "2024-12-11", end: str = C.DEFAULT_AS_OF) -> DataFrame:
    """Totals over an inclusive date range and whole-number daily averages (halves to even).

    A competitor's average divides by the dates on which it has any flow (at least 1); home
    divides by the calendar days of the range.
    """
    names = [n for n, _, _ in C.COMPETITORS]
    per_day = (
        porting.where(F.col("Date").between(F.to_date(F.lit(start)), F.to_date(F.lit(end))))
        .groupBy("Date").agg(*_flow_columns())
    )
    totals = per_day.agg(
        *[F.sum(f"{n}_{d}").alias(f"{n}_{d}") for n in names for d in ("in", "out")],
        *[F.count_if((F.col(f"{n}_in") > 0) | (F.col(f"{n}_out") > 0)).alias(f"{n}_days") for n in names],
    )
    # An empty range still yields one aggregate row; sums are NULL there.
    z = {c: F.coalesce(F.col(c), F.lit(0)) for n in names for c in (f"{n}_in", f"{n}_out")}
    calendar_days = F.datediff(F.to_date(F.lit(end)), F.to_date(F.lit(start))) + 1

    def avg(x: Column, days: Column) -> Column:
        return F.bround(x / days.cast("double"), 0)

    values = {}
    for n in names:
        days = F.greatest(F.col(f"{n}_days"), F.lit(1))
        i, o = z[f"{n}_in"], z[f"{n}_out"]
        values[n] = (i, o, i - o, avg(i, days), avg(o, days), avg(i - o, days))
    hi = sum((z[f"{n}_in"] for n in names), F.lit(0))
    ho = sum((z[f"{n}_out"] for n in names), F.lit(0))
    values[C.HOME_NAME] = (hi, ho, hi - ho, avg(hi, calendar_days), avg(ho, calendar_days),
                           avg(hi - ho, calendar_days))
    return totals.select(_operator_rows(
        values, ("ported_in", "ported_out", "net", "avg_in", "avg_out", "avg_net")))


def porting_trend(porting: DataFrame, start: str = "2024-12-11", end: str = C.DEFAULT_AS_OF,
                  with_home: bool = False) -> DataFrame:
    """Per competitor, direction and date present in range: count and change from the previous listed date.

    `with_home` adds the home operator, whose counts are the sums over the competitors.
    """
    names = [n for n, _, _ in C.COMPETITORS]
    per_day = (
        porting.where(F.col("Date").between(F.to_date(F.lit(start)), F.to_date(F.lit(end))))
        .groupBy("Date").agg(*_flow_columns())
    )
    rows = per_day.select("Date", explode_rows([
        {"operator": F.lit(n), "direction": F.lit(d), "count": F.col(f"{n}_{d}").cast("long")}
        for n in names for d in ("in", "out")
    ] + [
        {"operator": F.lit(C.HOME_NAME), "direction": F.lit(d),
         "count": sum((F.col(f"{n}_{d}") for n in names), F.lit(0)).cast("long")}
        for d in ("in", "out") if with_home
    ]))
    w = Window.partitionBy("operator", "direction").orderBy("Date")
    return rows.select(
        "operator", "direction", "Date", "count",
        F.coalesce(F.col("count") - F.lag("count").over(w), F.lit(0)).cast("long").alias("change"),
    )


def porting_totals(porting: DataFrame) -> DataFrame:
    """Whole-lake rows, dates and rows per known code as (Metric, Value) rows."""
    t = porting.agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("Date").alias("dates"),
        *[F.count_if(F.col("NPREFIX") == code).alias(code) for code in C.PORTING_CODES],
    )
    return t.select(metric_rows(
        [("Total Records", F.col("rows")), ("Dates", F.col("dates"))]
        + [(code, F.col(code)) for code in C.PORTING_CODES]))


def _keys_side(keys: DataFrame) -> DataFrame:
    return keys.select(F.col("key").alias("_key")).distinct()


def porting_history(porting: DataFrame, keys: DataFrame, k: int = 10) -> DataFrame:
    """Newest k porting records per listed number, labelled and ranked from 1."""
    rows = porting.join(_keys_side(keys), F.col("MSISDN") == F.col("_key"), "left_semi")
    w = Window.partitionBy("MSISDN").orderBy(
        F.col("Date").desc(), F.col("processing_time").desc(), F.col("source_file").asc())
    return (
        rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
        .select("MSISDN", "rank", "Date", "NPREFIX", status_label(F.col("NPREFIX")).alias("status"), "source_file")
    )


SAMPLE_DIRECTIONS = ("in", "out")


def sample_ported(porting: DataFrame, operator: str, direction: str, n: int = 20, seed: int = 0) -> DataFrame:
    """n (5 to 100) uniformly random qualifying rows; the same seed gives the same rows.

    Each row gets a seeded 64-bit hash of all its values and the n smallest are kept: a
    distributed top-n, reproducible for a given table. Repeated rows are numbered first, and the number
    is hashed too, so each copy is drawn by itself.
    """
    if not 5 <= n <= 100:
        raise ValueError("n must be between 5 and 100")
    if direction not in SAMPLE_DIRECTIONS:
        raise ValueError("direction must be 'in' or 'out'")
    prefix, code = F.col("Prefix"), F.col("NPREFIX")
    out_codes = {c: name for name, _, c in C.COMPETITORS}
    comp = {name: (p, c) for name, p, c in C.COMPETITORS}
    if operator == C.HOME_NAME and direction == "out":
        cond = (prefix == C.HOME_PREFIX) & code.isin(*out_codes)
        counterpart = F.coalesce(*[F.when(code == c, F.lit(nm)) for c, nm in out_codes.items()])
    elif operator == C.HOME_NAME:
        cond = (code == C.PORT_IN_CODE) & (prefix != C.HOME_PREFIX)
        counterpart = F.coalesce(*[F.when(prefix == p, F.lit(nm)) for nm, (p, _) in comp.items()], F.lit("Unknown"))
    elif operator in comp and direction == "out":
        cond = (prefix == comp[operator][0]) & (code == C.PORT_IN_CODE)
        counterpart = F.lit(operator)
    elif operator in comp:
        cond = (prefix == C.HOME_PREFIX) & (code == comp[operator][1])
        counterpart = F.lit(operator)
    else:
        raise ValueError(f"unknown operator {operator!r}")
    key = F.xxhash64(F.lit(seed), *porting.columns, "_copy")
    copies = repeat_rows(porting.where(cond).groupBy(*porting.columns).agg(F.count(F.lit(1)).alias("_n")), "_n", "_copy")
    return (
        copies.select("Date", "MSISDN", "Prefix", "NPREFIX", counterpart.alias("counterpart"), key.alias("_k"))
        .orderBy("_k", "Date", "MSISDN").limit(n)
        .drop("_k")
    )


def latest_per_key(rows: DataFrame, key: str, order: list[Column]) -> DataFrame:
    """The first row per key under `order` (row_number = 1, planned with a partial group limit)."""
    w = Window.partitionBy(key).orderBy(*order)
    return rows.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_profile(snap: DataFrame, keys: DataFrame) -> DataFrame:
    """Newest profile of each listed number across all snapshot dates; NULL text as ''."""
    rows = snap.join(_keys_side(keys), F.col("MSISDN") == F.col("_key"), "left_semi")
    best = latest_per_key(rows, "MSISDN", [F.col("CDRtime").desc(), F.col("processing_time").desc(),
                                          F.col("source_file").asc(), F.col("mscid").asc()])
    cols = ["MSISDN", "IMSI", "TICK", "PDPCP", "CFU", "CFB", "HOLD", "CAW", "EpsAccessRestriction"]
    return best.select(*[nz(c).alias(c) for c in cols], "CDRtime")


def porting_status(keys: DataFrame, porting: DataFrame, snap: DataFrame) -> DataFrame:
    """Per listed number: original operator, latest porting status and date, latest TICK and PDPCP."""
    k = _keys_side(keys)
    p = porting.join(k, F.col("MSISDN") == F.col("_key"), "left_semi")
    last = latest_per_key(p, "MSISDN", [F.col("Date").desc(), F.col("processing_time").desc(),
                                       F.col("source_file").asc()]).select(
        F.col("MSISDN").alias("_p_msisdn"), F.col("NPREFIX").alias("_code"), F.col("Date").alias("porting_date"))
    prof = latest_profile(snap, keys.select("key")).select(
        F.col("MSISDN").alias("_s_msisdn"), "TICK", "PDPCP", F.col("CDRtime").alias("profile_date"))
    j = (k.join(last, F.col("_key") == F.col("_p_msisdn"), "left")
         .join(prof, F.col("_key") == F.col("_s_msisdn"), "left"))
    return j.select(
        F.col("_key").alias("msisdn"),
        operator_of_prefix(F.substring("_key", 1, 4), "Unknown").alias("original_operator"),
        F.when(F.col("_p_msisdn").isNull(), F.lit("Not Ported")).otherwise(status_label(F.col("_code")))
        .alias("porting_status"),
        "porting_date", "TICK", "PDPCP", "profile_date",
    )
