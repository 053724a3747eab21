"""Signalling audit: the audit sheet's code lists, GT reconciliation against switch dumps, reservations."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telcolens.functions.rows import explode_rows
from telcolens.functions.text import nz
from telcolens.sources.lines import number_within_file

LISTS = ("2-PC", "3-PC", "GT")


def _cell(c: str) -> Column:
    v = F.regexp_replace(F.col(c), r"^\s+|\s+$", "")
    return F.when((v != "") & (v != "0"), v)


def split_audit_grid(grid: DataFrame) -> DataFrame:
    """One row per listed code: list, row_no, code, status, node, comment (node/comment NULL for PCs)."""
    gt = F.regexp_replace(_cell("g"), r"^(\d+)\.0$", "$1")
    none = F.lit(None).cast("string")
    rows = grid.where(F.col("row_no") != 0).select("row_no", explode_rows([
        {"list": F.lit("2-PC"), "code": _cell("a"), "status": _cell("b"), "node": none, "comment": none},
        {"list": F.lit("3-PC"), "code": _cell("d"), "status": _cell("e"), "node": none, "comment": none},
        {"list": F.lit("GT"), "code": gt, "status": _cell("h"), "node": _cell("i"), "comment": _cell("j")},
    ]))
    return rows.where(F.col("code").isNotNull()).select(
        "list", F.col("row_no").cast("long").alias("row_no"), "code", "status", "node", "comment")


def _norm(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def is_free() -> Column:
    """A PC is free when its status is 'not defined'; a GT also needs 'free to use' in comment or node."""
    not_defined = F.coalesce(_norm("status") == "not defined", F.lit(False))
    free_text = F.coalesce(_norm("comment").contains("free to use"), F.lit(False)) | F.coalesce(
        _norm("node").contains("free to use"), F.lit(False))
    return F.when(F.col("list") == "GT", not_defined & free_text).otherwise(not_defined)


def is_defined() -> Column:
    """A PC counts as defined unless 'not defined'; a GT only when 'defined'."""
    st = _norm("status")
    return F.when(F.col("list") == "GT", F.coalesce(st == "defined", F.lit(False))).otherwise(
        ~F.coalesce(st == "not defined", F.lit(False)))


def available_codes(lists: DataFrame) -> DataFrame:
    """List rows whose code is free for reservation."""
    return lists.where(is_free()).select("list", "row_no", "code")


def audit_summary(lists: DataFrame) -> DataFrame:
    """Total, defined and free per list; every list gets a row."""
    aggs = []
    for name in LISTS:
        in_list = F.col("list") == name
        aggs += [F.count_if(in_list).alias(f"{name}_t"), F.count_if(in_list & is_defined()).alias(f"{name}_d"),
                 F.count_if(in_list & is_free()).alias(f"{name}_f")]
    return lists.agg(*aggs).select(explode_rows([
        {"list": F.lit(n), "total": F.col(f"{n}_t").cast("long"), "defined": F.col(f"{n}_d").cast("long"),
         "free": F.col(f"{n}_f").cast("long")} for n in LISTS]))


def search_columns(df: DataFrame, term: str, cols) -> DataFrame:
    """Rows where the regular expression matches any listed column, ignoring case; '' keeps all."""
    if not term:
        return df
    hits = [F.coalesce(F.col(c).rlike("(?i)" + term), F.lit(False)) for c in cols]
    return df.where(reduce(lambda a, b: a | b, hits))


ISSUES = ("Missing in Audit CSV", "Missing in Huawei", "Missing in Ericsson", "Node name mismatch")


def reconcile_gt(lists: DataFrame, mml: DataFrame, printout: DataFrame) -> DataFrame:
    """One row per GT in any source with presence, each source's first row and the issue list.

    The three sources are unioned and grouped once by GT (one shuffle) instead of two full outer joins.
    `mml` and `printout` carry file_name and line_no for their "first row" order.
    """
    csv = lists.where(F.col("list") == "GT").select(
        F.col("code").alias("gt"), F.lit("csv").alias("src"),
        F.struct(F.lit("").alias("f"), F.col("row_no").alias("l"), F.lit("").alias("p")).alias("o"),
        F.struct(nz("node").alias("node"), nz("status").alias("status"), nz("comment").alias("comment"),
                 F.lit("").alias("pc")).alias("v"))
    hw = mml.select(
        "gt", F.lit("huawei").alias("src"),
        F.struct(F.col("file_name").alias("f"), F.col("line_no").alias("l"), F.lit("").alias("p")).alias("o"),
        F.struct(nz("node").alias("node"), F.lit("").alias("status"), F.lit("").alias("comment"),
                 F.lit("").alias("pc")).alias("v"))
    er = printout.select(
        "gt", F.lit("ericsson").alias("src"),
        F.struct(F.col("file_name").alias("f"), F.col("line_no").alias("l"), nz("pc").alias("p")).alias("o"),
        F.struct(nz("node").alias("node"), F.lit("").alias("status"), F.lit("").alias("comment"),
                 nz("pc").alias("pc")).alias("v"))
    allrows = csv.unionByName(hw).unionByName(er)

    def first(src: str) -> Column:
        hit = F.col("src") == src
        return F.min_by(F.when(hit, F.col("v")), F.when(hit, F.col("o"))).alias(src)

    g = allrows.groupBy("gt").agg(first("csv"), first("huawei"), first("ericsson"))
    in_csv, in_hw, in_er = (F.col(s).isNotNull() for s in ("csv", "huawei", "ericsson"))
    names = F.array_distinct(F.filter(
        F.array(*[F.upper(F.regexp_replace(F.coalesce(F.col(f"{s}.node"), F.lit("")), r"^\s+|\s+$", ""))
                  for s in ("csv", "huawei", "ericsson")]),
        lambda x: x != ""))
    issues = F.concat_ws("; ", F.when(~in_csv, ISSUES[0]), F.when(~in_hw, ISSUES[1]), F.when(~in_er, ISSUES[2]),
                         F.when(F.size(names) > 1, ISSUES[3]))

    def yes(c: Column) -> Column:
        return F.when(c, "Yes").otherwise("No")

    return g.select(
        "gt", yes(in_csv).alias("in_csv"), yes(in_hw).alias("in_huawei"), yes(in_er).alias("in_ericsson"),
        F.coalesce(F.col("csv.node"), F.lit("")).alias("csv_node"),
        F.coalesce(F.col("csv.status"), F.lit("")).alias("csv_status"),
        F.coalesce(F.col("csv.comment"), F.lit("")).alias("csv_comment"),
        F.coalesce(F.col("huawei.node"), F.lit("")).alias("huawei_node"),
        F.coalesce(F.col("ericsson.node"), F.lit("")).alias("ericsson_node"),
        F.coalesce(F.col("ericsson.pc"), F.lit("")).alias("ericsson_pc"),
        F.when(issues == "", "OK").otherwise(issues).alias("audit_result"),
    ).orderBy("gt")


def gt_reconciliation_summary(recon: DataFrame) -> DataFrame:
    """Total, OK and issue counts of a GT reconciliation."""
    return recon.agg(F.count(F.lit(1)).alias("total"), F.count_if(F.col("audit_result") == "OK").alias("ok")).select(
        F.col("total").cast("long"), F.col("ok").cast("long"), (F.col("total") - F.col("ok")).cast("long").alias("issues"))


ISSUE_KINDS = ("all", "issues", "missing_csv", "missing_huawei", "missing_ericsson", "node_mismatch")


def filter_gt_issues(recon: DataFrame, kind: str = "issues") -> DataFrame:
    """Reconciled GTs of one issue kind."""
    conds = {
        "all": F.lit(True),
        "issues": F.col("audit_result") != "OK",
        "missing_csv": F.col("in_csv") == "No",
        "missing_huawei": F.col("in_huawei") == "No",
        "missing_ericsson": F.col("in_ericsson") == "No",
        "node_mismatch": F.col("audit_result").contains(ISSUES[3]),
    }
    if kind not in conds:
        raise ValueError(f"kind must be one of {ISSUE_KINDS}")
    return recon.where(conds[kind])


def reservation_log(lists: DataFrame, requests: DataFrame) -> DataFrame:
    """Granted reservations: the earliest valid request per free code, with the code's previous state."""
    free_rows = lists.where(is_free())
    first_free = free_rows.groupBy(F.col("list").alias("code_type"), "code").agg(
        F.min_by(F.struct("status", "node", "comment"), "row_no").alias("previous_state"))
    valid = requests.where((F.col("action") == "reserve") & (nz("assigned_name") != "")).join(
        first_free, ["code_type", "code"])
    granted = valid.groupBy("code_type", "code").agg(
        F.min_by(F.struct("request_id", "assigned_name", "comment", "requested_at", "requested_by", "previous_state"),
                 F.struct("requested_at", "request_id")).alias("r"))
    return granted.select(
        F.col("r.request_id").cast("long").alias("request_id"), "code_type", "code",
        F.col("r.assigned_name").alias("assigned_name"), F.col("r.comment").alias("comment"),
        F.col("r.requested_at").alias("reserved_at"), F.col("r.requested_by").alias("reserved_by"),
        F.col("r.previous_state").alias("previous_state"))


def reserved_lists(lists: DataFrame, log: DataFrame) -> DataFrame:
    """Audit lists with granted codes marked reserved: PC 'Reserved/<name>'; GT 'Reserved' with name and comment."""
    g = log.select(F.col("code_type").alias("list"), "code", F.col("assigned_name").alias("_name"),
                   F.col("comment").alias("_comment"))
    j = lists.join(g, ["list", "code"], "left")
    hit = F.col("_name").isNotNull()
    is_gt = F.col("list") == "GT"
    return j.select(
        "list", "row_no", "code",
        F.when(hit & is_gt, F.lit("Reserved")).when(hit, F.concat(F.lit("Reserved/"), F.col("_name")))
        .otherwise(F.col("status")).alias("status"),
        F.when(hit & is_gt, F.col("_name")).otherwise(F.col("node")).alias("node"),
        F.when(hit & is_gt, F.col("_comment")).otherwise(F.col("comment")).alias("comment"),
    )


def undo_reservations(lists: DataFrame, log: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Restore codes named by undo requests that have a log entry; returns (lists, remaining log)."""
    undos = requests.where(F.col("action") == "undo").select("code_type", "code").distinct()
    undone = log.join(undos, ["code_type", "code"], "left_semi")
    remaining = log.join(undos, ["code_type", "code"], "left_anti")
    prev = undone.select(F.col("code_type").alias("list"), "code", F.col("previous_state").alias("_prev"),
                         F.lit(True).alias("_undo"))
    j = lists.join(prev, ["list", "code"], "left")
    hit = F.coalesce(F.col("_undo"), F.lit(False))
    is_gt = F.col("list") == "GT"
    restored = j.select(
        "list", "row_no", "code",
        F.when(hit, F.coalesce(F.col("_prev.status"), F.lit("Not defined"))).otherwise(F.col("status")).alias("status"),
        F.when(hit & is_gt, F.coalesce(F.col("_prev.node"), F.lit(""))).otherwise(F.col("node")).alias("node"),
        F.when(hit & is_gt, F.coalesce(F.col("_prev.comment"), F.lit(""))).otherwise(F.col("comment")).alias("comment"),
    )
    return restored, remaining


def _status_class(status: Column, gt: bool) -> Column:
    s = F.lower(status)
    expr = F.when(s.contains("reserved"), "reserved").when(s.contains("not defined"), "not defined")
    if gt:
        return expr.when(s.contains("defined"), "defined").otherwise("")
    return expr.otherwise("defined")


def assemble_audit_grid(lists: DataFrame) -> DataFrame:
    """Side-by-side sheet: the k-th row of each list (by row_no) on grid row k, with a status class per cell."""
    numbered = number_within_file(lists, "list", "row_no", "row")

    def pick(name: str, c: str) -> Column:
        return F.max_by(F.when(F.col("list") == name, F.col(c)), F.when(F.col("list") == name, F.col("row_no")))

    g = numbered.groupBy("row").agg(
        pick("2-PC", "code").alias("pc2"), pick("2-PC", "status").alias("pc2_status"),
        F.bool_or(F.col("list") == "2-PC").alias("_has2"),
        pick("3-PC", "code").alias("pc3"), pick("3-PC", "status").alias("pc3_status"),
        F.bool_or(F.col("list") == "3-PC").alias("_has3"),
        pick("GT", "code").alias("gt"), pick("GT", "status").alias("gt_status"),
        pick("GT", "node").alias("gt_node"), pick("GT", "comment").alias("gt_comment"),
        F.bool_or(F.col("list") == "GT").alias("_hasg"),
    )
    return g.select(
        F.col("row").cast("long").alias("row"), "pc2", "pc2_status",
        F.when(F.col("_has2"), _status_class(nz("pc2_status"), False)).alias("pc2_class"),
        "pc3", "pc3_status", F.when(F.col("_has3"), _status_class(nz("pc3_status"), False)).alias("pc3_class"),
        "gt", "gt_status", "gt_node", "gt_comment",
        F.when(F.col("_hasg"), _status_class(nz("gt_status"), True)).alias("gt_class"),
    ).orderBy("row")


def source_metadata(sources: dict[str, tuple[DataFrame, Column | None]], user: str) -> DataFrame:
    """One metadata row per source: rows, sorted distinct file names, publisher and time."""
    out = None
    for name, (df, file_col) in sources.items():
        files = F.array_sort(F.collect_set(file_col)) if file_col is not None else F.array(F.lit("audit_grid"))
        part = df.agg(F.count(F.lit(1)).cast("long").alias("rows"), files.alias("files")).select(
            F.lit(name).alias("source"), "rows", "files", F.lit(user).alias("published_by"),
            F.current_timestamp().alias("published_at"))
        out = part if out is None else out.unionByName(part)
    return out


def route_summary(routes: DataFrame) -> DataFrame:
    """Route entries and distinct route names."""
    return routes.agg(F.count(F.lit(1)).cast("long").alias("entries"),
                      F.count_distinct("RSNAME").cast("long").alias("route_names"))
