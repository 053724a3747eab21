"""Distributed parsers compared with a plain sequential reading of the same line tables (sf0.01)."""

import base64
import os
import re
from itertools import chain

import pyarrow.parquet as pq
import pytest

from telcolens import config as C
from telcolens.sources import enum_tsv, switch_dumps
from telcolens.sources.tables import read_table


def files_of(folder, table, key="file_name"):
    t = pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pylist()
    out = {}
    for r in sorted(t, key=lambda r: (r[key], r["line_no"])):
        out.setdefault(r[key], []).append(r["line"])
    return out


def is_subscriber(name):
    base = name.rsplit("/", 1)[-1].upper()
    return (name.endswith(".ldif") or name.endswith(".ldif.gz")) and not (
        base.startswith("MNP_") or base.startswith("MNP."))


def py_subscriber_entries(lines):
    entries, cur = [], []
    for raw in lines + [""]:
        line = raw[:-1] if raw.endswith("\r") else raw
        if line.strip() == "":
            if cur:
                entries.append(cur)
            cur = []
            continue
        cur.append(line)
    out = []
    for e in entries:
        kept, dn = {}, None
        for line in e:
            s = line.strip()
            if s.startswith("#") or ":" not in line:
                continue
            name, value = line.split(":", 1)
            name, value = name.strip(), value.strip()
            if name == "dn":
                dn = value if dn is None else dn
                continue
            if name not in kept:
                kept[name] = value
            elif name == "EpsIndMappingContextId" and value in C.HEALTHY_APNS:
                kept[name] = value
        if dn is not None:
            out.append((dn, kept))
    return out


def b64(raw):
    raw = re.sub(r"^:\s*", "", raw.strip())
    if raw == "" or not re.fullmatch(r"(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?", raw):
        return None
    return base64.b64decode(raw)


def py_decode(attr, value):
    if attr in C.FORWARDING_ATTRIBUTES:
        b = b64(value)
        if b is None:
            return None
        h = b.hex()[2:]
        d = "".join(h[i + 1] + h[i] for i in range(0, len(h) - 1, 2))
        return d or None
    if attr == "SCHAR":
        b = b64(value)
        if b is None or not 1 <= len(b) <= 8:
            return None
        return str(int.from_bytes(b, "little"))
    return value


def py_merge(files):
    rows = {}
    for name, lines in files.items():
        if not is_subscriber(name):
            continue
        merged = {}
        for dn, kept in py_subscriber_entries(lines):
            m = re.search(r"(?i)mscid=([^,]*)", dn)
            if not m or m.group(1) == "":
                continue
            acc = merged.setdefault(m.group(1), {})
            for a in C.SUBSCRIBER_ATTRIBUTES:
                if a in kept and a not in acc:
                    v = py_decode(a, kept[a])
                    if v not in (None, ""):
                        acc[a] = v
        for key, acc in merged.items():
            if acc.get("MSISDN"):
                rows[(name, key)] = tuple(acc.get(a) for a in C.SUBSCRIBER_ATTRIBUTES)
    return rows


@pytest.fixture(scope="module")
def export_files(sf001):
    return files_of(sf001, "export_lines")


def py_porting(lines):
    entries, cur = [], []
    for line in lines + [""]:
        if line == "":
            if cur:
                entries.append(cur)
            cur = []
            continue
        cur.append(line)
    out = []
    for e in entries:
        vals = {}
        for line in e:
            if line.startswith("#") or ":" not in line:
                continue
            if "::" in line:
                name, value = line.split("::", 1)
                value = value.strip().rstrip("=")
            else:
                name, value = line.split(":", 1)
                value = value.strip()
            vals[name.strip()] = value
        if "MSISDN" in vals:
            out.append((vals["MSISDN"], vals.get("NPREFIX"), vals.get("SUBSTYPE")))
    return out


def test_enum_tsv_matches(spark, sf001):
    files = files_of(sf001, "enum_dump_lines")
    chosen = {}
    for name in sorted(files):
        folder = name.rsplit("/", 1)[0]
        for node in C.ENUM_NODES:
            if name.endswith(f"{node}.txt") and (folder, node) not in chosen:
                chosen[(folder, node)] = name
    want = []
    for (folder, node), name in chosen.items():
        for line in files[name][1:]:
            f = line.split("\t")
            bad = set(C.ENUM_NULL_TOKENS) | {""}
            if len(f) == 2 and f[0] not in bad and f[1] not in bad and f[0] != "enumDn":
                want.append((f[0], f[1], node))
    got = [(r.msisdn, r.naptrTxt, r.source_file)
           for r in enum_tsv.read_enum_tsv(read_table(spark, sf001, "enum_dump_lines")).collect()]
    assert sorted(got) == sorted(want)


def py_sections(lines, command):
    """The lines of each closed section, found in the whole text."""
    return [body.split("\n") for body in re.findall(re.escape(command) + "(.*?)END", "\n".join(lines), re.DOTALL)]


def test_printout_tables_match(spark, sf001):
    files = files_of(sf001, "switch_dump_lines")
    want_gt, want_nodes = {}, {}
    for name, lines in files.items():
        if not name.startswith("printout_"):
            continue
        for line in chain(*py_sections(lines, "<c7gsp;")):
            t = line.split()
            if len(t) >= 5 and all(x.isdigit() for x in t[:5]) and re.fullmatch(r"201179\d{6,}", t[3]):
                want_gt[(name, t[3])] = t[4]
        for line in chain(*py_sections(lines, "<c7spp:sp=all;")):
            s = line.strip()
            if s.startswith(("CCITT", "SP", "OPERATING")) or s == "OWNSP":
                continue
            m = re.fullmatch(r"(\d+-\d+)\s+(?:OWNSP\s+)?(\S+)", s)
            if m:
                want_nodes[(name, m.group(1))] = m.group(2)
    lines_df = read_table(spark, sf001, "switch_dump_lines")
    got_gt = {(r.source_file, r.gt): r.gtrc for r in switch_dumps.extract_printout_gt(lines_df).collect()}
    got_nodes = {(r.source_file, r.pc): r.node for r in switch_dumps.extract_printout_nodes(lines_df).collect()}
    assert got_gt == want_gt
    assert got_nodes == want_nodes


def test_routes_match(spark, sf001):
    files = files_of(sf001, "switch_dump_lines")
    want = []
    for name, lines in files.items():
        if not name.startswith("mml_"):
            continue
        banner = [i for i, x in enumerate(lines) if re.search(r"\*\s*MOC\s*=\s*CNACLD\s*\*", x)]
        adds = [i for i, x in enumerate(lines) if "ADD CNACLD" in x]
        if not banner and not adds:
            continue
        start = banner[0] if banner else adds[0]
        end = len(lines)
        for i in range(start + 1, len(lines)):
            m = re.search(r"\*\s*MOC\s*=\s*(\S+)\s*\*", lines[i])
            if m and m.group(1) != "CNACLD":
                end = i
                break
        for x in lines[start:end]:
            if "ADD CNACLD" in x and "PFX=" in x:
                rs = re.search(r'RSNAME="([^"]*)"', x)
                if rs and rs.group(1):
                    want.append((name, re.search(r"PFX=([^,]*)", x).group(1), rs.group(1)))
    got = [(r.source_file, r.PFX, r.RSNAME)
           for r in switch_dumps.extract_routes(read_table(spark, sf001, "switch_dump_lines")).collect()]
    assert sorted(got) == sorted(want)


def test_mml_gt_matches(spark, sf001):
    files = files_of(sf001, "switch_dump_lines")
    pat = re.compile(r'ADD SCCPGT:GTNM="([^"]*)".*?ADDR=K\'([^,]*).*?GTGNM="([^"]*)"')
    want = []
    for name, lines in files.items():
        if not name.startswith("mml_"):
            continue
        groups = {}
        for line in lines:
            g = re.search(r'(?i)ADD SCCPGTG.*GTGNM="([^"]*)".*OPC="H\'([0-9A-F]+)"', line)
            if g:
                groups[g.group(1).strip()] = int(g.group(2), 16)
        for line in lines:
            m = pat.search(line)
            if not m:
                continue
            node, gt, grp = m.group(1).strip(), m.group(2).strip(), m.group(3).strip()
            if not re.fullmatch(r"201179\d{6}", gt):
                continue
            before = line[:line.index("GTGNM=")]
            spc = re.search(r'SPC="H\'([0-9A-Fa-f]+)"', before)
            digit = "3" if len(node) > 1 and node[1].upper() in "BR" else "2"
            dec = int(spc.group(1), 16) if spc else None
            opc = groups.get(grp)
            want.append((gt, node, grp, f'SPC="H\'{spc.group(1)}"' if spc else "", dec,
                         f"{digit}-{dec}" if dec else "", f"{digit}-PC", opc, f"{digit}-{opc}" if opc else "", name))
    got = [tuple(r) for r in switch_dumps.resolve_mml_gt(read_table(spark, sf001, "switch_dump_lines")).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_printout_routes_match(spark, sf001):
    files = files_of(sf001, "switch_dump_lines")
    want = set()
    for name, lines in files.items():
        if not name.startswith("printout_"):
            continue
        for sec in py_sections(lines, "<c7gcp:gtrc=all;"):
            layout, case = 1, None
            for line in sec:
                s = line.lstrip()
                if s.startswith("GTRC") and ("PSP" in s or "PRIO" in s):
                    layout = 1 if "PSP" in s else 2
                    continue
                t = line.split()
                if layout == 1:
                    if len(t) >= 4 and t[0].isdigit():
                        for x in t:
                            if re.match(r"\d+-\d+", x):
                                want.add((name, t[0], x))
                else:
                    if len(t) == 4 and all(x.isdigit() for x in t[:3]) and re.match(r"\d+-\d+", t[3]):
                        case = t[0]
                        want.add((name, t[0], t[3]))
                    elif len(t) == 3 and all(x.isdigit() for x in t[:2]) and re.match(r"\d+-\d+", t[2]):
                        if case is not None:
                            want.add((name, case, t[2]))
    got = {tuple(r) for r in switch_dumps.extract_printout_routes(read_table(spark, sf001, "switch_dump_lines")).collect()}
    assert got == want


def _py_lists(folder):
    grid = pq.read_table(os.path.join(folder, "audit_grid.parquet")).to_pylist()

    def cell(v):
        if v is None:
            return None
        v = v.strip()
        return None if v in ("", "0") else v

    out = []
    for r in sorted(grid, key=lambda r: r["row_no"]):
        if r["row_no"] == 0:
            continue
        if cell(r["a"]):
            out.append(("2-PC", r["row_no"], cell(r["a"]), cell(r["b"]), None, None))
        if cell(r["d"]):
            out.append(("3-PC", r["row_no"], cell(r["d"]), cell(r["e"]), None, None))
        g = cell(r["g"])
        if g:
            g = re.sub(r"^(\d+)\.0$", r"\1", g)
            out.append(("GT", r["row_no"], g, cell(r["h"]), cell(r["i"]), cell(r["j"])))
    return out


def _py_free(row):
    lst, _, _, status, node, comment = row
    nd = (status or "").strip().lower() == "not defined" if status is not None else False
    if lst != "GT":
        return nd
    return nd and ("free to use" in (comment or "").strip().lower() or "free to use" in (node or "").strip().lower())


def test_reservations_match_sequential_processing(spark, sf001):
    from telcolens.operators import signalling
    lists = _py_lists(sf001)
    requests = pq.read_table(os.path.join(sf001, "reservation_requests.parquet")).to_pylist()
    free = {}
    for row in lists:
        if _py_free(row):
            free.setdefault((row[0], row[2]), row)
    granted = []
    for r in sorted(requests, key=lambda r: (r["requested_at"], r["request_id"])):
        key = (r["code_type"], r["code"])
        if r["action"] == "reserve" and (r["assigned_name"] or "") != "" and key in free:
            row = free.pop(key)
            granted.append((r["request_id"], r["code_type"], r["code"], r["assigned_name"], (row[3], row[4], row[5])))
    got = signalling.reservation_log(signalling.split_audit_grid(read_table(spark, sf001, "audit_grid")),
                                     read_table(spark, sf001, "reservation_requests")).collect()
    got = sorted((r.request_id, r.code_type, r.code, r.assigned_name, tuple(r.previous_state)) for r in got)
    assert got == sorted(granted)


def test_assembled_grid_matches(spark, sf001):
    from telcolens.operators import signalling
    lists = _py_lists(sf001)
    per = {n: [r for r in lists if r[0] == n] for n in ("2-PC", "3-PC", "GT")}
    n_rows = max(len(v) for v in per.values())

    def cls(status, gt):
        s = (status or "").lower()
        if "reserved" in s:
            return "reserved"
        if "not defined" in s:
            return "not defined"
        if gt:
            return "defined" if "defined" in s else ""
        return "defined"

    want = []
    for k in range(n_rows):
        a = per["2-PC"][k] if k < len(per["2-PC"]) else None
        b = per["3-PC"][k] if k < len(per["3-PC"]) else None
        g = per["GT"][k] if k < len(per["GT"]) else None
        want.append((k + 1,
                     a[2] if a else None, a[3] if a else None, cls(a[3], False) if a else None,
                     b[2] if b else None, b[3] if b else None, cls(b[3], False) if b else None,
                     g[2] if g else None, g[3] if g else None, g[4] if g else None, g[5] if g else None,
                     cls(g[3], True) if g else None))
    got = [tuple(r) for r in signalling.assemble_audit_grid(
        signalling.split_audit_grid(read_table(spark, sf001, "audit_grid"))).collect()]
    assert got == want
