"""Daily run from raw files: every status, damaged files, and a second run. All files are made up for the tests."""

import gzip
from datetime import date

import pytest

from telcolens.plans import storage
from telcolens.plans.landing_run import load_runs, run_landing_day
from telcolens.sources.landing import file_lines, files_in, unsound_files

FILES = "path string, content binary"


def subscribers(*numbers, end="\n"):
    return end.join(f"dn: mscId=k{n},dc=udc{end}MSISDN: {n}{end}TICK: 215{end}" for n in numbers).encode()


def ported(*numbers, end="\n"):
    return end.join(f"dn: MSISDN={n},dc=mnp{end}NPREFIX:: QPM={end}MSISDN: {n}{end}" for n in numbers).encode()


def statuses(log):
    return {r.path.removeprefix("in/"): (r.status, r.rows, r.subscribers) for r in log.collect()}


def test_lines_of_whole_files(spark):
    text = b"a\r\nb\xff\xc3\xa9\n\n" + b"x" * 3_000_000 + b"\nlast"
    rows = [("d/plain.ldif", text), ("e/plain.ldif", b"other\n"), ("d/packed.ldif.gz", gzip.compress(text[:9]) + gzip.compress(text[9:])), ("d/none.ldif", b""), ("d/null.ldif", None)]
    found = {}
    for r in file_lines(spark.createDataFrame(rows, FILES)).orderBy("file_name", "line_no").collect():
        found.setdefault(r.file_name, []).append((r.line_no, r.line))
    want = list(enumerate(["a", "bé", "", "x" * 3_000_000, "last"], 1))
    assert found == {"d/plain.ldif": want, "d/packed.ldif.gz": want, "e/plain.ldif": [(1, "other")]}


def test_every_cut_of_a_packed_file_is_found(spark):
    whole = gzip.compress(subscribers(*range(30)))
    spoiled = bytearray(whole)
    spoiled[len(whole) // 2] ^= 0xFF
    rows = [(f"{i}.ldif.gz", whole[:i]) for i in range(len(whole))] + [("spoiled.ldif.gz", bytes(spoiled))]
    assert unsound_files(spark.createDataFrame([*rows, ("whole.ldif.gz", whole), ("cut.ldif", whole[:9])], FILES)).count() == len(rows)


@pytest.fixture
def landed(spark):
    good = gzip.compress(subscribers(*range(2000)))
    return spark.createDataFrame([
        ("in/20250111/UDC_31_202501110600.ldif.gz", gzip.compress(subscribers("201", "202", "202"))),
        ("in/20250111/UDC_32_202501111800.ldif", subscribers("201", end="\r\n")),
        ("in/20250111/UDC_31_202501100600.ldif", subscribers("209")),
        ("in/20250111/MNP_1_20250105.ldif", ported("2011001", "2011002", "2011002", end="\r\n")),
        ("in/20250111/MNP_1_20250109.ldif", ported("2011003", "2011004")),
        ("in/20250111/MNP_1_20250111.ldif.gz", gzip.compress(ported(*range(2011000, 2011900)))[:-5]),
        ("in/20250111/readme.txt", b"hello"),
        ("in/20250112/UDC_31_202501120600.ldif", subscribers("203")),
        ("in/20250112/UDC_32_202501121800.ldif.gz", good[: len(good) // 2]),
        ("in/20250112/MNP_1_20250112.ldif", ported("2011005", "2011006")),
        ("in/20250113/MNP_1_20250105.ldif", ported("2011007", "2011008")),
        ("elsewhere/UDC_31_202501110600.ldif", subscribers("208")),
    ], FILES)


EXPECTED = {
    "20250111/UDC_31_202501110600.ldif.gz": ("loaded", 2, 2), "20250111/UDC_32_202501111800.ldif": ("loaded", 1, 1),
    "20250111/UDC_31_202501100600.ldif": ("ignored", 0, 0), "20250111/MNP_1_20250105.ldif": ("loaded", 3, 2),
    "20250111/MNP_1_20250109.ldif": ("ignored", 0, 0), "20250111/MNP_1_20250111.ldif.gz": ("unreadable", 0, 0),
    "20250112/UDC_31_202501120600.ldif": ("aborted", 0, 0), "20250112/UDC_32_202501121800.ldif.gz": ("unreadable", 0, 0),
    "20250112/MNP_1_20250112.ldif": ("aborted", 0, 0), "20250113/MNP_1_20250105.ldif": ("loaded", 2, 2),
}


def test_each_status_and_what_is_stored(spark, landed, tmp_path):
    root, known = str(tmp_path), spark.createDataFrame([(date(2025, 1, 9),), (None,)], "file_date date")
    for _ in range(2):  # a repeated run replaces what it wrote
        assert statuses(load_runs(spark, landed, known, root)) == EXPECTED
    lake = spark.read.parquet(f"{root}/subscriber_lake")
    assert sorted((r.CDRtime, r.MSISDN) for r in lake.collect()) == [(date(2025, 1, 11), n) for n in ("201", "201", "202")]
    details = spark.read.parquet(f"{root}/porting_details")
    assert sorted((r.Date, r.MSISDN) for r in details.collect()) == [(date(2025, 1, 5), f"201100{n}") for n in (1, 2, 2, 7, 8)]
    assert [tuple(r) for r in spark.read.parquet(f"{root}/porting_counts").select("Prefix", "value", "Count", "Date").collect()] == [("2011", "QPM", 5, date(2025, 1, 5))]
    assert spark.read.parquet(f"{root}/load_log").count() == len(EXPECTED)
    for table in ("subscriber_lake", "porting_details", "landing_lines"):
        name = "file_name" if table == "landing_lines" else "source_file"
        assert spark.read.parquet(f"{root}/{table}").where(f"{name} like '%20250112%'").isEmpty()


def test_day_from_files_on_disk(spark, tmp_path):
    landing, root = tmp_path / "landing", f"{tmp_path}/tables"
    storage.publish(spark.createDataFrame([], "report_date date, generated_at timestamp, file_name string"), f"{root}/report_log")
    for day, numbers in (("20250110", ["201", "202"]), ("20250111", ["201"]), ("20250112", ["204"])):
        (landing / day).mkdir(parents=True)
        content = subscribers(*numbers)
        packed = gzip.compress(content * 50)
        (landing / day / f"UDC_31_{day}.ldif.gz").write_bytes(packed[:-9] if day == "20250112" else packed)
        log = run_landing_day(spark, files_in(spark, str(landing / day)), root, f"{day[:4]}-{day[4:6]}-{day[6:]}")
        assert log.count() == 1
    serving = spark.read.parquet(f"{root}/serving")
    assert sorted((r.CDRtime.day, r.MSISDN) for r in serving.select("CDRtime", "MSISDN").collect()) == [(10, "201"), (10, "202"), (11, "201")]
    assert {r.report_date.day for r in spark.read.parquet(f"{root}/reports/kpi").select("report_date").collect()} == {10, 11}
    assert {r.status for r in spark.read.parquet(f"{root}/load_log").where("run_date = date'2025-01-12'").collect()} == {"unreadable"}
