"""Line dedup, n-gram join, benchmark passages, and components against plain sequential versions."""

import random
import re
import uuid
from itertools import combinations

from telcolens.llm import common, decontaminate, jaccard_join, line_dedup
from telcolens.llm.components import connected_components


def components_of(nodes, links):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (5, 5), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def test_similar_documents_match_all_pairs(odd_docs, no_docs):
    docs = {r.doc_id: shingles(r.text, 4) for r in odd_docs.collect() if r.doc_id is not None}
    links = [(a, b) for a, b in combinations(sorted(docs), 2) if docs[a] and docs[b] and 100 * len(docs[a] & docs[b]) >= 85 * len(docs[a] | docs[b])]
    want = components_of(docs, links)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_documents(odd_docs).collect()}
    assert got.pop(None)[1] is None
    assert got == {d: (len(s), want[d]) for d, s in docs.items()}
    assert jaccard_join.similar_documents(no_docs).count() == 0


def test_only_first_members_are_repeated_for_the_parts_of_a_group(odd_docs, monkeypatch):
    lookups, salted = [], jaccard_join.salted_join
    monkeypatch.setattr(jaccard_join, "salted_join", lambda rows, lookup, on, *rest: lookups.append((on, lookup.columns)) or salted(rows, lookup, on, *rest))
    jaccard_join.similar_documents(odd_docs)
    assert [columns for on, columns in lookups if on == "gram"] == [["gram", "center"]]


def test_one_of_each_group_stays(odd_docs):
    kept = jaccard_join.keep_one_of_each(odd_docs)
    assert kept.columns == odd_docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert {1, 4, 5, 7, 10, None} <= ids and not ids & {2, 3, 8}


def test_repeated_lines_match_all_pairs(odd_docs, no_docs):
    seen, want = [], {}
    for doc, text in sorted({(r.doc_id, r.text or "") for r in odd_docs.collect() if r.doc_id is not None}):
        for i, line in enumerate(text.split("\n")):
            words = set(re.findall(r"[^\x20\x09-\x0D]+", line))
            if words and any(100 * len(words & s) >= 80 * len(words | s) for s in seen):
                want.setdefault(doc, []).append(i)
            if words:
                seen.append(words)
    once = odd_docs.dropDuplicates(["doc_id"])
    assert {r.doc_id: r.lines for r in line_dedup.repeated_lines(once).collect()} == want
    cleaned = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(once).collect()}
    assert 2 not in cleaned and cleaned[4] is None and cleaned[5] == "" and cleaned[12].endswith("\n\n") and not cleaned[12].startswith("shared")
    assert line_dedup.repeated_lines(no_docs).count() == 0


def test_large_groups_lose_no_match(spark, monkeypatch):
    """Made-up lines that share one word set but for a word each; words that occur over twice need a second one as key."""
    monkeypatch.setattr(line_dedup, "FREQUENT", 2)
    base = [f"w{i}" for i in range(20)]
    rows = [(i, " ".join([*base, f"own{i}"])) for i in range(6)] + [(9, "w1 w2 w3")]
    found = line_dedup.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id for r in found.collect()} == {1, 2, 3, 4, 5}


def test_lines_of_two_large_groups(spark, monkeypatch):
    """The copy in document 3 shares `apple` with document 1 and the other rare words with document 2, its only match."""
    monkeypatch.setattr(line_dedup, "FREQUENT", 2)
    often = [f"often{i}" for i in range(7)]
    lines = [["apple", *often[:4]], ["birch", "cedar", *often], ["apple", "birch", "cedar", *often]]
    lines += [[rare, often[i]] for rare in ("apple", "birch", "cedar") for i in range(3)] + [[w] * 20 for w in often]
    rows = [(i, " ".join(words)) for i, words in enumerate(lines, 1)]
    found = line_dedup.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.lines for r in found.collect()} == {3: [0]}


def test_benchmark_passages(spark, odd_docs, no_docs):
    long = odd_docs.where("doc_id = 1").first().text
    items = [(7, " ".join(long.split()[20:32]).upper()), (8, "ONE, two!"), (9, None), (10, " . "), (11, "never there")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    for block in (4_000_000, 20):  # one block, then several
        got = {r.doc_id: (r.n_hit, r.item_ids) for r in decontaminate.mark_passages(odd_docs, bench, block_bytes=block).collect()}
        assert got[1] == got[2] == got[3] == (12, [7]) and got[7] == got[8] == (2, [8]) and got[4] == got[10] == (0, [])
    kept = decontaminate.remove_passages(odd_docs, bench)
    assert kept.columns == odd_docs.columns and not {1, 2, 3, 7, 8} & {r.doc_id for r in kept.collect()}
    cut = {r.doc_id: r.text for r in decontaminate.remove_passages(odd_docs, bench, whole_documents=False).collect()}
    assert cut[7] == "" and cut[10] == odd_docs.where("doc_id = 10").first().text and len(cut[1].split()) == 48
    assert decontaminate.mark_passages(no_docs, bench).count() == 0


def test_lines_unlike_the_first_of_their_group(spark):
    """Made-up lines in chains: each is like the one before it, but at the edge of the similarity to the first or beyond."""
    chance = random.Random(5)
    lines = []
    for chain in range(8):
        words = [f"c{chain}w{i}" for i in range(chance.choice((12, 20, 40)))]
        for step in range(10):
            lines.append(" ".join(chance.sample(words, len(words))))
            for _ in range(chance.choice((1, 2, len(words) // 8, len(words) // 5))):
                words[chance.randrange(len(words))] = f"c{chance.randrange(3)}x{chance.randrange(30)}"
    sets = [set(line.split()) for line in lines]
    want = {b for a, b in combinations(range(len(lines)), 2) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}
    found = line_dedup.repeated_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string"))
    assert {r.doc_id for r in found.collect()} == want and 20 < len(want) < 72


def test_long_lines_match_all_pairs(spark):
    """Made-up lines of over 200 words from a small vocabulary: near copies beside unlike ones."""
    chance = random.Random(3)
    lines = []
    for _ in range(12):
        line = [f"w{i}" for i in chance.sample(range(1000), chance.choice((190, 230, 320)))]
        lines += [line, [*line[:-12], *(f"x{i}" for i in range(12))], [*line[: len(line) * 3 // 4], *(f"y{i}" for i in range(40))]]
    rows = [(i, " ".join(line)) for i, line in enumerate(lines)]
    want = {b for a, b in combinations(range(len(lines)), 2) if 100 * len({*lines[a]} & {*lines[b]}) >= 80 * len({*lines[a]} | {*lines[b]})}
    found = line_dedup.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id for r in found.collect()} == want and len(want) >= 12


def test_near_copies_make_no_pairs_among_themselves(spark, monkeypatch):
    """Made-up near copies whose every word is also the rarest of an earlier, unlike line."""
    pairs, stored = [], line_dedup.stored
    monkeypatch.setattr(line_dedup, "stored", lambda df, job: (job == "line-pairs" and pairs.append(df.count())) or stored(df, job))
    base = [f"base{i}" for i in range(20)]
    unlike = [" ".join([word, *[f"often{k}" for k in range(19)] * 4]) for word in base]
    lines = [*unlike, *(" ".join([*base, f"own{i}"]) for i in range(30))]
    found = line_dedup.repeated_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string"))
    assert {r.doc_id for r in found.collect()} == set(range(50)) - {0, 20} and sum(pairs) < 4 * 50


def test_only_lines_with_unequal_partners_are_stored_with_keys(spark, monkeypatch):
    """Made-up lines: copies and lines without a partner need no rows for their keys."""
    rows, stored = {}, line_dedup.stored
    monkeypatch.setattr(line_dedup, "stored", lambda df, job: rows.setdefault(job, df.count()) and None or stored(df, job))
    lines = [" ".join(f"w{i}x{k}" for k in range(12)) for i in range(20)]
    found = line_dedup.repeated_lines(spark.createDataFrame(list(enumerate(lines + lines[:5])), "doc_id long, text string"))
    assert sorted(r.doc_id for r in found.collect()) == [20, 21, 22, 23, 24]
    assert rows["line-keys"] == 0


def test_tables_of_single_steps_are_removed(spark, odd_docs, tmp_path, monkeypatch):
    monkeypatch.setattr(common, "shared_folder", lambda spark, job: f"{tmp_path}/{job}-{uuid.uuid4().hex}")
    found = [line_dedup.repeated_lines(odd_docs), jaccard_join.similar_documents(odd_docs)]
    assert len(list(tmp_path.iterdir())) == len(found)
    assert all(df.count() for df in found)
