"""Values that the table jobs store and return, on small tables made up for the tests."""

import csv
from pathlib import Path

import pytest
from telcolens.functions.rows import repeat_rows
from telcolens.plans import storage
from telcolens.sources.tables import read_lake


def test_result_with_headed_csv(spark, tmp_path):
    rows = [(3, 'a,"b"'), (1, None), (2, "é")]
    stored = storage.save_result(spark.createDataFrame(rows, "n long, text string"), str(tmp_path), ["n"])
    assert [tuple(r) for r in stored.collect()] == [(1, None), (2, "é"), (3, 'a,"b"')]
    files = sorted(Path(tmp_path, "csv").glob("part-*.csv"))
    texts = [line for f in files for line in csv.reader(f.read_text().splitlines(), escapechar="\\", doublequote=False)]
    assert [t for t in texts if t != ["n", "text"]] == [["1", ""], ["2", "é"], ["3", 'a,"b"']] and ["n", "text"] in texts


def test_rows_are_repeated_by_count(spark):
    rows = spark.createDataFrame([("a", 1), ("b", 25), ("c", 10), ("none", 0)], "name string, n long")
    found = repeat_rows(rows, "n", "i", block=10).collect()
    assert sorted(map(tuple, found)) == [("a", 0), *(("b", i) for i in range(25)), *(("c", i) for i in range(10))]
