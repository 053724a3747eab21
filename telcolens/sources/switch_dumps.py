"""Switch MML dumps and exchange printouts as line tables (file_name, line_no, line).

MML commands are one per line, so they parse with regular expressions row by row. Printout
sections (from a '<c7...' command to the next 'END') are followed across bounded chunks of a file, so
no file is ever grouped into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telcolens.sources.lines import DEFAULT_CHUNK

PC = r"\d+-\d+"


def mml_lines(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("file_name").startswith("mml_"))


def printout_lines(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("file_name").startswith("printout_"))


def _hex_to_long(h: Column) -> Column:
    return F.when(h != "", F.conv(h, 16, 10).cast("long"))


def extract_mml_groups(lines: DataFrame) -> DataFrame:
    """GT groups: source_file, gtgnm, opc (hex as number), last definition in the file wins."""
    name, code = r"""(?i)GTGNM="([^"]*)\"""", r"""(?i)OPC="H'([0-9A-F]+)\""""
    found = F.col("line").rlike("(?i)ADD SCCPGTG") & F.col("line").rlike(name) & F.col("line").rlike(code)
    m = mml_lines(lines).where(found).select(
        "file_name", "line_no",
        F.regexp_replace(F.regexp_extract("line", name, 1), r"^\s+|\s+$", "").alias("gtgnm"),
        _hex_to_long(F.regexp_extract("line", code, 1)).alias("opc"),
    )
    return m.groupBy(F.col("file_name").alias("source_file"), "gtgnm").agg(F.max_by("opc", "line_no").alias("opc"))


_GT_PAT = r"""ADD SCCPGT:GTNM="([^"]*)".*?ADDR=K'([^,]*).*?GTGNM="([^"]*)\""""


def mml_gt_rows(lines: DataFrame) -> DataFrame:
    """extract_mml_gt rows with their line_no kept for ordering."""
    ml = mml_lines(lines).where(F.col("line").rlike(_GT_PAT))

    def grp(i: int) -> Column:
        return F.regexp_replace(F.regexp_extract("line", _GT_PAT, i), r"^\s+|\s+$", "")

    before_group = F.regexp_extract("line", r"^(.*?)GTGNM=", 1)
    spc_hex = F.regexp_extract(before_group, r"""(SPC="H'[0-9A-Fa-f]+")""", 1)
    spc_dec = _hex_to_long(F.regexp_extract(before_group, r"""SPC="H'([0-9A-Fa-f]+)\"""", 1))
    rows = ml.select(
        "file_name", "line_no", grp(2).alias("gt"), grp(1).alias("node"), grp(3).alias("gtgnm"),
        spc_hex.alias("spc_hex"), spc_dec.alias("spc_dec"),
    ).where(F.col("gt").rlike(r"^201179\d{6}$"))
    type_digit = F.when(F.upper(F.substring("node", 2, 1)).isin("B", "R"), F.lit("3")).otherwise(F.lit("2"))
    return rows.select(
        "file_name", "line_no", "gt", "node", "gtgnm", "spc_hex", "spc_dec",
        F.when(F.col("spc_dec").isNotNull() & (F.col("spc_dec") != 0),
               F.concat(type_digit, F.lit("-"), F.col("spc_dec").cast("string"))).otherwise("").alias("spc_pc"),
        F.concat(type_digit, F.lit("-PC")).alias("pc_type"),
    )


def extract_mml_gt(lines: DataFrame) -> DataFrame:
    return mml_gt_rows(lines).select("gt", "node", "gtgnm", "spc_hex", "spc_dec", "spc_pc", "pc_type",
                                     F.col("file_name").alias("source_file"))


def resolve_mml_gt_rows(lines: DataFrame) -> DataFrame:
    """MML GTs with their group's origin point code from the same dump (line_no kept)."""
    gts = mml_gt_rows(lines)
    groups = extract_mml_groups(lines).select(
        F.col("source_file").alias("file_name"), "gtgnm", F.col("opc").alias("group_opc_dec"))
    j = gts.join(groups, ["file_name", "gtgnm"], "left")
    return j.select(
        "file_name", "line_no", "gt", "node", "gtgnm", "spc_hex", "spc_dec", "spc_pc", "pc_type", "group_opc_dec",
        F.when(F.col("group_opc_dec").isNotNull() & (F.col("group_opc_dec") != 0),
               F.concat(F.substring("pc_type", 1, 1), F.lit("-"), F.col("group_opc_dec").cast("string")))
        .otherwise("").alias("group_opc_pc"),
    )


def resolve_mml_gt(lines: DataFrame) -> DataFrame:
    return resolve_mml_gt_rows(lines).select(
        "gt", "node", "gtgnm", "spc_hex", "spc_dec", "spc_pc", "pc_type", "group_opc_dec", "group_opc_pc",
        F.col("file_name").alias("source_file"))


# Printout sections by their opening command.
SECTION_KINDS = (("<c7gsp;", "gsp"), ("<c7gcp:gtrc=all;", "gcp"), ("<c7spp:sp=all;", "spp"))
SECTION_END = "END"
PARTS_PER_LINE = 1 << 20  # room for the parts of one line in a position


def printout_sections(lines: DataFrame, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Text inside closed printout sections: file_name, place, section, kind, line.

    A section runs from its opening command to the next END, even inside a word or in the middle of a line; one that is never closed
    is dropped. Each kind of section is tracked by itself, so another command within a section doesn't end it, and a line can lie in sections
    of several kinds. `place` orders the text within its file, `section` is the place of the opening command.

    Lines are cut at every END. Between two ENDs each kind has one section at most, from its first command on. Windows over
    bounded chunks of a file find these commands, and one row per chunk carries open sections into the next one.
    """
    parts = printout_lines(lines).select(
        "file_name", F.floor(F.col("line_no") / chunk).alias("_chunk"), "line_no", F.posexplode(F.split("line", SECTION_END)).alias("_part", "line"))
    parts = parts.select("file_name", "_chunk", (F.col("line_no") * PARTS_PER_LINE + F.col("_part")).alias("place"), "line", (F.col("_part") > 0).alias("_cut"))
    kinds = [kind for _, kind in SECTION_KINDS]
    upto = Window.partitionBy("file_name", "_chunk").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    since_end = Window.partitionBy("file_name", "_chunk", "_end").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    parts = parts.withColumn("_end", F.max(F.when(F.col("_cut"), F.col("place"))).over(upto)).select(
        "*", *[F.min(F.when(F.col("line").contains(command), F.col("place"))).over(since_end).alias(kind) for command, kind in SECTION_KINDS])

    chunks = parts.groupBy("file_name", "_chunk").agg(F.max("_end").alias("_end"), *[F.max_by(k, "place").alias(k) for k in kinds])
    in_order = Window.partitionBy("file_name").orderBy("_chunk")
    chunks = chunks.withColumn("_last_end", F.max("_end").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    same_gap = Window.partitionBy("file_name", "_last_end").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, 0)
    chunks = chunks.select("file_name", "_chunk", F.max("_end").over(Window.partitionBy("file_name")).alias("_file_end"), *[F.min(k).over(same_gap).alias(k) for k in kinds])
    carried = chunks.select("file_name", "_chunk", "_file_end", *[F.lag(k).over(in_order).alias(f"_open_{k}") for k in kinds])

    def text_in(command: str, kind: str) -> Column:
        opened = F.when(F.col("_end").isNotNull(), F.col(kind)).otherwise(F.coalesce(F.col(f"_open_{kind}"), F.col(kind)))
        after = F.expr(f"substr(line, locate('{command}', line) + {len(command)})")
        text = F.when(F.col("place") == opened, after).otherwise(F.col("line"))
        return F.when(opened.isNotNull(), F.struct(opened.alias("section"), F.lit(kind).alias("kind"), text.alias("line")))

    inside = parts.join(carried, ["file_name", "_chunk"]).where(F.col("place") < F.col("_file_end"))
    found = inside.select("file_name", "place", F.explode(F.array(*[text_in(*names) for names in SECTION_KINDS])).alias("_in"))
    return found.where("_in is not null").select("file_name", "place", "_in.*")


def _tokens(line: Column) -> Column:
    return F.split(F.regexp_replace(line, r"^\s+|\s+$", ""), r"\s+")


def printout_entries(lines: DataFrame) -> DataFrame:
    """What all printout sections say, from one pass: file_name, place, kind, name, value.

    gsp rows give a GT and its routing case, gcp rows a routing case and a point code, spp rows a point code and its node.
    """
    s = printout_sections(lines).withColumn("_t", _tokens(F.col("line")))
    t, stripped = F.col("_t"), F.regexp_replace("line", r"^\s+|\s+$", "")
    is_int = [F.coalesce(F.get(t, i).rlike(r"^\d+$"), F.lit(False)) for i in range(5)]

    def entry(name: Column, value: Column) -> Column:
        return F.struct(name.alias("name"), value.alias("value"))

    is_gt = is_int[0] & is_int[1] & is_int[2] & is_int[4] & F.get(t, 3).rlike(r"^201179\d{6,}$")

    # routing cases: the table's layout and the case of continuation lines hold on within a section
    header = stripped.startswith("GTRC") & (stripped.contains("PSP") | stripped.contains("PRIO"))
    w = Window.partitionBy("file_name", "kind", "section").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    layout = F.coalesce(F.last(F.when(header, F.when(stripped.contains("PSP"), 1).otherwise(2)), True).over(w), F.lit(1))
    s = s.withColumn("_layout", layout)
    four = (F.size(t) == 4) & is_int[0] & is_int[1] & is_int[2] & F.get(t, 3).rlike("^" + PC)
    three = (F.size(t) == 3) & is_int[0] & is_int[1] & F.get(t, 2).rlike("^" + PC)
    s = s.withColumn("_case", F.last(F.when(four & (F.col("_layout") == 2), F.get(t, 0)), True).over(w))
    first_layout = F.transform(F.filter(t, lambda x: x.rlike("^" + PC)), lambda x: entry(F.get(t, 0), x))
    routes = (
        F.when((F.col("_layout") == 1) & (F.size(t) >= 4) & is_int[0], first_layout)
        .when((F.col("_layout") == 2) & four, F.array(entry(F.get(t, 0), F.get(t, 3))))
        .when((F.col("_layout") == 2) & three & F.col("_case").isNotNull(), F.array(entry(F.col("_case"), F.get(t, 2))))
    )

    node = r"^(\d+-\d+)\s+(?:OWNSP\s+)?(\S+)$"
    no_node = stripped.startswith("CCITT") | stripped.startswith("SP") | stripped.startswith("OPERATING")
    found = (
        F.when((F.col("kind") == "gsp") & is_gt, F.array(entry(F.get(t, 3), F.get(t, 4))))
        .when((F.col("kind") == "gcp") & ~header, routes)
        .when((F.col("kind") == "spp") & ~no_node & stripped.rlike(node), F.array(entry(F.regexp_extract(stripped, node, 1), F.regexp_extract(stripped, node, 2))))
    )
    return s.select("file_name", "place", "kind", F.explode(found).alias("_e")).select("file_name", "place", "kind", "_e.*")


def _last_values(entries: DataFrame, kind: str, name: str, value: str) -> DataFrame:
    """The last value of each name per file, with its place."""
    rows = entries.where(F.col("kind") == kind).groupBy("file_name", F.col("name").alias(name))
    return rows.agg(F.max_by("value", "place").alias(value), F.max("place").alias("place"))


def _routes(entries: DataFrame) -> DataFrame:
    return entries.where("kind = 'gcp'").select("file_name", F.col("name").alias("gtrc"), F.col("value").alias("pc")).distinct()


def extract_printout_gt(lines: DataFrame) -> DataFrame:
    """GT -> routing case per printout file; the last line wins."""
    return _last_values(printout_entries(lines), "gsp", "gt", "gtrc").select(F.col("file_name").alias("source_file"), "gt", "gtrc")


def extract_printout_routes(lines: DataFrame) -> DataFrame:
    """Distinct (file, routing case, pc) from c7gcp sections in both table layouts."""
    return _routes(printout_entries(lines)).select(F.col("file_name").alias("source_file"), "gtrc", "pc")


def extract_printout_nodes(lines: DataFrame) -> DataFrame:
    """pc -> node name per printout file from c7spp sections; the last line wins."""
    return _last_values(printout_entries(lines), "spp", "pc", "node").select(F.col("file_name").alias("source_file"), "pc", "node")


def resolve_entries(entries: DataFrame) -> DataFrame:
    """GT -> routing case -> each pc -> node within a file; '' for a missing pc or node. line_no orders a file's rows.

    Give it a stored table of `printout_entries`, which it reads once for each kind.
    """
    last = _last_values(entries, "gsp", "gt", "gtrc")
    nodes = _last_values(entries, "spp", "pc", "node").drop("place")
    j = last.join(_routes(entries), ["file_name", "gtrc"], "left").join(nodes, ["file_name", "pc"], "left")
    return j.select("file_name", F.col("place").alias("line_no"), "gt", "gtrc", F.coalesce("pc", F.lit("")).alias("pc"),
                    F.coalesce("node", F.lit("")).alias("node"))


def resolve_printout_gt_rows(lines: DataFrame) -> DataFrame:
    """resolve_entries of a line table."""
    return resolve_entries(printout_entries(lines))


def resolve_printout_gt(lines: DataFrame) -> DataFrame:
    return resolve_printout_gt_rows(lines).select("gt", "gtrc", "pc", "node", F.col("file_name").alias("source"))


_BANNER = r"\*\s*MOC\s*=\s*(\S+)\s*\*"


def extract_routes(lines: DataFrame) -> DataFrame:
    """Call-routing prefixes (PFX -> RSNAME) inside each MML dump's CNACLD block."""
    ml = mml_lines(lines)
    banner = F.regexp_extract("line", _BANNER, 1)
    is_add = F.col("line").contains("ADD CNACLD")
    starts = ml.groupBy("file_name").agg(
        F.min(F.when(banner == "CNACLD", F.col("line_no"))).alias("_banner"),
        F.min(F.when(is_add, F.col("line_no"))).alias("_first_add"),
    ).select("file_name", F.coalesce("_banner", "_first_add").alias("_start")).where(F.col("_start").isNotNull())
    others = ml.where((banner != "") & (banner != "CNACLD")).select("file_name", F.col("line_no").alias("_other"))
    ends = starts.join(others, "file_name").where(F.col("_other") > F.col("_start")).groupBy("file_name").agg(
        F.min("_other").alias("_end"))
    block = starts.join(ends, "file_name", "left")
    rows = ml.where(is_add & F.col("line").contains("PFX=")).join(block, "file_name").where(
        (F.col("line_no") >= F.col("_start")) & (F.col("_end").isNull() | (F.col("line_no") < F.col("_end"))))
    pfx = F.regexp_extract("line", r"PFX=([^,]*)", 1)
    rs = F.regexp_extract("line", r'RSNAME="([^"]*)"', 1)
    return rows.select(F.col("file_name").alias("source_file"), pfx.alias("PFX"), rs.alias("RSNAME")).where(
        F.col("RSNAME") != "")
