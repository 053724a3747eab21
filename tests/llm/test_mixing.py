"""Running totals and source mixing against plain sequential versions."""

from collections import Counter
from itertools import groupby

import pytest

from telcolens.llm import mixing
from telcolens.llm.scans import running_totals


def test_running_totals_across_partitions(spark):
    rows = [("hot" if i % 3 else ("b" if i % 2 else None), i, (i * 7919) % 101 - 50, None if i % 11 == 0 else i) for i in range(900)]
    table = spark.createDataFrame(rows, "seg string, at long, v long, w long").repartition(5)
    found = running_totals(table, ["seg"], ["at"], {"before": "v"}, {"mixed": "w"}, index="n").collect()
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[1]))
    want, n = {}, 0
    for _, group in groupby(ordered, key=lambda r: r[0]):
        total = mixed = 0
        for seg, at, v, w in group:
            want[at] = (seg, total, mixed, n)
            total, mixed, n = total + v, mixed ^ (w or 0), n + 1
    assert {r["at"]: (r.seg, r.before, r.mixed, r.n) for r in found} == want
    assert running_totals(table.where("false"), ["seg"], ["at"], {"before": "v"}).count() == 0


def shared_out(sizes, weights, most):
    """Targets by sharing the excess again and again."""
    targets, full = dict.fromkeys(sizes, 0.0), set()
    while True:
        left = sum(sizes.values()) - sum(most * sizes[s] for s in full)
        open_weight = sum(weights[s] for s in sizes if s not in full)
        targets = {s: most * sizes[s] if s in full else left * weights[s] / open_weight for s in sizes}
        over = {s for s in sizes if s not in full and targets[s] > most * sizes[s]}
        if not over:
            return targets
        full |= over


@pytest.fixture(scope="module")
def sources(spark):
    """Made-up documents: one large source, small ones, one of blank texts, a null source and repeated rows."""
    rows = [(i, ["hot", "hot", "hot", "a", "é", None][i % 6], "w " * (i % 17), 1.5) for i in range(600)]
    rows += [(700 + i, "tiny", "two words", 0.0) for i in range(3)] + [(800, "blank", " \n", 0.0), (801, "blank", None, 0.0)] + [rows[9]] * 3
    return spark.createDataFrame(rows, "doc_id long, source string, text string, target double")


def test_mix_reaches_each_target(sources):
    found = mixing.mix(sources).collect()
    sizes = Counter()
    for r in sources.collect():
        sizes[r.source] += len((r.text or "").split())
    ordered = sorted(sizes, key=lambda s: (s is None, s or ""))
    want = shared_out(sizes, {s: 1 + i % 3 for i, s in enumerate(ordered)}, 3)
    taken = Counter()
    for r in found:
        taken[r.source] += r.taken
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
        assert 0 <= r.taken <= 3 * r.size
        assert abs(r.taken - r.size * r.target / max(1, r.source_size)) <= r.size
    assert len(found) == sources.count()
    assert all(taken[s] == pytest.approx(want[s], abs=1) for s in sizes)
    assert sorted(map(tuple, map(str, found))) == sorted(map(tuple, map(str, mixing.mix(sources.repartition(7)).collect())))


def test_mix_with_given_weights_and_odd_tables(spark, sources, no_docs):
    weights = spark.createDataFrame([(s, 5 if s == "hot" else 1) for s in ("hot", "a", "é", None, "tiny", "blank")], "source string, weight int")
    taken = Counter()
    for r in mixing.mix(sources, weights).collect():
        taken[r.source] += r.taken
    assert taken["hot"] == pytest.approx(5 * taken["a"], rel=0.01)
    assert mixing.mix(no_docs.selectExpr("*", "lang as source")).count() == 0
    blank = spark.createDataFrame([(1, None, None), (2, "a", "")], "doc_id long, source string, text string")
    assert [(r.target, r.taken) for r in mixing.mix(blank).collect()] == [(0.0, 0), (0.0, 0)]
