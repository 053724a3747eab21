"""Removal of repeated and nearly repeated lines by an exact set-similarity join.

A line is the set of its words, ordered from long to short ones, since long words are rare in most texts. Two similar lines differ in
so few words that somewhere near the start of both, two words follow each other that they share. Each such pair of neighbours is a
key, so a line has a number of keys that depends on its own length alone, and few unlike lines meet at one.

Most keys belong to one line only. They are shuffled as packed numbers, and only those that several lines share become rows. Each
line is first compared with the earliest lines of its keys, beginning with that with which it shares most of them, so a group of near
copies makes no pairs among its members. Only a line without a match there is compared with all others at its keys. Sizes and parity sketches rule out most pairs; the
rest are compared word by word. Lines of equal word sets count as one, at the place of the earliest.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telcolens.llm.common import only_result_stays, stored
from telcolens.llm.expressions import let
from telcolens.llm.words import MULTIPLIER, WHITE_SPACE, find_words, hash_words, mix

LINES_AT_ONCE = 1 << 14
KEYS_AT_ONCE = 1 << 20
BUCKETS = 1 << 11  # groups of keys that are searched for shared ones at a time
SKETCH_PARTS = 4
SIZE_SHIFT = 55  # an id is the size of the set, as far as it fits, and a hash of this many bits
LARGEST_SIZE = 255
FAR_APART = 8  # lines at one key from which a line is also compared with one in the middle, since the first may be unlike the rest
FREQUENT = 1_000  # open lines at one key that a task compares with the others there


class WordSets(NamedTuple):
    """Word sets of the lines that have words: positions of these lines, their sizes and ids, and all words on end from `starts` on."""

    lines: np.ndarray
    sizes: np.ndarray
    ids: np.ndarray
    words: np.ndarray
    starts: np.ndarray


def run_starts(values: np.ndarray) -> np.ndarray:
    """Where runs of equal values begin."""
    return np.flatnonzero(np.concatenate((np.ones(min(1, len(values)), bool), values[1:] != values[:-1])))


def word_sets(lines: pa.Array) -> WordSets:
    """Distinct words of up to LINES_AT_ONCE lines as 48-bit numbers, which sort from long to short words. Ids sort by size first."""
    found = find_words(lines, WHITE_SPACE, lower=False)
    owner = np.repeat(np.arange(len(lines), dtype=np.uint64), np.diff(found.bounds))
    shortness = np.uint64(63) - np.minimum(found.ends - found.starts, 63).astype(np.uint64)
    words = np.sort(owner << np.uint64(48) | shortness << np.uint64(42) | hash_words(found) >> np.uint64(22))
    words = words[run_starts(words)]
    owner, words = (words >> np.uint64(48)).astype(np.int64), words & np.uint64((1 << 48) - 1)
    starts = run_starts(owner)
    sizes = np.diff(np.append(starts, len(words)))
    hashes = mix(np.add.reduceat(mix(words), starts) + sizes.astype(np.uint64)) if len(starts) else words
    ids = np.minimum(sizes, LARGEST_SIZE) << SIZE_SHIFT | (hashes >> np.uint64(64 - SIZE_SHIFT)).astype(np.int64)
    return WordSets(owner[starts], sizes, ids, words, starts)


def sets_of(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, WordSets]]:
    """doc_id, line number and word set of each line with a word in a batch of documents."""
    split = pc.split_pattern(batch["text"].fill_null(""), "\n")
    lines, row = split.flatten(), pc.list_parent_indices(split).to_numpy()
    number = np.arange(len(row)) - np.searchsorted(row, row)
    doc_id = batch["doc_id"].to_numpy()
    for at in range(0, len(lines), LINES_AT_ONCE):
        sets = word_sets(lines[at : at + LINES_AT_ONCE])
        yield doc_id[row[at + sets.lines]], number[at + sets.lines], sets


def sketches(sets: WordSets) -> np.ndarray:
    """Parity sketches of SKETCH_PARTS times 64 bits: each word flips one. Two sets differ in at least as many words as these in bits."""
    mixed = mix(sets.words)
    bit, part = np.uint64(1) << (mixed & np.uint64(63)), mixed >> np.uint64(6) & np.uint64(SKETCH_PARTS - 1)
    own = [np.bitwise_xor.reduceat(np.where(part == k, bit, np.uint64(0)), sets.starts) for k in range(SKETCH_PARTS)]
    return np.stack(own, axis=1).view(np.int64)


def keys_of(sets: WordSets, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of which any two similar, unequal lines share one, and for each the position of its line among the sets.

    Each word that only one of two lines has parts at most two neighbours of its own line and one pair of the other. So among the first
    2 * (100 - percent) % of a line's words and one more, one is followed by the same word in both. The last word has no follower.
    """
    line = np.repeat(np.arange(len(sets.sizes)), sets.sizes)
    follower = np.append(sets.words[1:], np.uint64(0))
    follower[sets.starts[1:] - 1] = 0
    first = sets.sizes * (2 * (100 - percent)) // 100 + 1
    first[sets.sizes * (100 - percent) < percent] = 0  # too short to be similar to any other set
    wanted = np.arange(len(line)) - sets.starts[line] < first[line]
    return mix(sets.words[wanted] * MULTIPLIER + follower[wanted]), line[wanted]


def described_lines(docs: DataFrame) -> DataFrame:
    """doc_id, line_no, id of the word set, its size n and sketch, for each line with a word."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, number, sets in sets_of(batch):
                if len(sets.ids):
                    sketch = pa.FixedSizeListArray.from_arrays(sketches(sets).ravel(), SKETCH_PARTS).cast(pa.list_(pa.int64()))
                    columns = [pa.array(doc_id), pa.array(number.astype(np.int32)), pa.array(sets.ids), pa.array(sets.sizes.astype(np.int32)), sketch]
                    yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "line_no", "id", "n", "sketch"])

    return docs.mapInArrow(describe, "doc_id long, line_no int, id long, n int, sketch array<long>")


def packed_keys(docs: DataFrame, percent: int) -> DataFrame:
    """Keys of all lines, many to a row: bucket, and lists of keys, ids of the lines and their doc_ids."""

    def pack(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        keys, ids, docs = (np.concatenate(own) for own in zip(*parts, strict=True))
        order = np.argsort(keys)
        keys = keys[order]
        buckets = (keys >> np.uint64(32)).astype(np.int32)
        starts = run_starts(buckets)
        offsets = pa.array(np.append(starts, len(keys)).astype(np.int32))
        lists = [pa.ListArray.from_arrays(offsets, own) for own in (keys.astype(np.uint32).view(np.int32), ids[order], docs[order])]
        return pa.RecordBatch.from_arrays([pa.array(buckets[starts]), *lists], names=["bucket", "keys", "ids", "docs"])

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            for doc_id, _, sets in sets_of(batch):
                keys, line = keys_of(sets, percent) if len(sets.ids) else (sets.words, sets.lines)
                once = np.zeros(len(sets.ids), bool)  # of equal lines, the earliest here will do
                order = np.lexsort((doc_id, sets.ids))
                once[order[run_starts(sets.ids[order])]] = True
                keys, line = keys[once[line]], line[once[line]]
                parts.append((keys & np.uint64((BUCKETS << 32) - 1), sets.ids[line], doc_id[line]))
                size += len(keys)
                if size >= KEYS_AT_ONCE:
                    yield pack(parts)
                    parts, size = [], 0
        if size:
            yield pack(parts)

    return docs.mapInArrow(collect, "bucket int, keys array<int>, ids array<long>, docs array<long>")


def shared_keys(packed: DataFrame, percent: int) -> DataFrame:
    """A row for each line at each key that it shares with an unequal one of fitting size: key, id, first, middle and follows.

    `first` is the earliest line there, and `middle` one halfway between it and the line, if they are FAR_APART. A line follows if another one there may stand before it.
    """

    def search(group: pa.Table) -> pa.Table:
        keys, ids, docs = (group[c].combine_chunks().flatten().to_numpy() for c in ("keys", "ids", "docs"))
        order = np.argsort(keys)
        again = keys[order][1:] == keys[order][:-1]
        order = order[np.append(again, False) | np.append(False, again)] if len(order) else order
        order = order[np.lexsort((docs[order], ids[order], keys[order]))]
        keys, ids, docs = keys[order], ids[order], docs[order]
        unequal = np.union1d(run_starts(keys), run_starts(ids))
        keys, ids, docs = keys[unequal], ids[unequal], docs[unequal]

        sizes = ids >> SIZE_SHIFT  # in order within a key, so the next size is the closest
        fit = (keys[1:] == keys[:-1]) & (sizes[:-1] * 100 >= sizes[1:] * percent)
        fitting = np.flatnonzero(np.append(fit, False) | np.append(False, fit)) if len(keys) else unequal
        order = fitting[np.lexsort((ids[fitting], docs[fitting], keys[fitting]))]
        keys, ids, docs = keys[order], ids[order], docs[order]
        starts = run_starts(keys)
        first = np.repeat(starts, np.diff(np.append(starts, len(keys))))
        rank = np.arange(len(keys)) - first
        middle = pa.array(ids[first + rank // 2], mask=rank < FAR_APART)
        follows = (rank > 0) | (docs[first + 1] == docs[first])
        whole = np.int64(group["bucket"][0].as_py()) << 32 | keys.view(np.uint32).astype(np.int64)
        return pa.table({"key": whole, "id": ids, "first": ids[first], "middle": middle, "follows": follows})

    return packed.groupBy("bucket").applyInArrow(search, "key long, id long, first long, middle long, follows boolean")


def may_match(percent: int) -> Column:
    """Whether the sizes and sketches of the lines a and b allow the similarity."""
    n, m = F.col("a.n"), F.col("b.n")
    apart = sum(F.bit_count(F.get("a.sketch", F.lit(k)).bitwiseXOR(F.get("b.sketch", F.lit(k)))) for k in range(SKETCH_PARTS))
    return (F.least(n, m) * 100 >= F.greatest(n, m) * percent) & (apart * (100 + percent) <= (n + m) * (100 - percent))


def with_line(rows: DataFrame, lines: DataFrame, side: str) -> DataFrame:
    """Rows with the line whose id is in column `side` in its place: id, doc_id, line_no, n and sketch."""
    own = lines.select(F.col("id").alias(side), F.struct("id", "doc_id", "line_no", "n", "sketch").alias("_line"))
    return rows.join(own, side).drop(side).withColumnRenamed("_line", side)


def in_order(pairs: DataFrame) -> DataFrame:
    """Ids of pairs of lines, the earlier one as a."""
    place = lambda side: F.struct(f"{side}.doc_id", f"{side}.line_no")
    swapped = place("b") < place("a")
    return pairs.select(F.when(swapped, F.col("b.id")).otherwise(F.col("a.id")).alias("a"), F.when(swapped, F.col("a.id")).otherwise(F.col("b.id")).alias("b"))


def chosen_pairs(overlaps: DataFrame, lines: DataFrame, percent: int) -> DataFrame:
    """Pairs of a line (id) and one chosen for it (first) that may be similar."""
    pairs = overlaps.select(F.col("first").alias("a"), F.col("id").alias("b"))
    return in_order(with_line(with_line(pairs, lines, "a"), lines, "b").where(may_match(percent)))


def other_pairs(shared: DataFrame, lines: DataFrame, settled: DataFrame, percent: int) -> DataFrame:
    """Pairs (a before b) of lines at one key that may be similar, for each b that is not settled.

    Where many lines of a key are open, they are dealt over several tasks, each with all lines that they are compared with.
    """
    still_open = stored(shared.where("follows").select("key", "id").join(settled, "id", "left_anti"), "open-lines")
    parts = still_open.groupBy("key").agg(F.ceil(F.count("*") / FREQUENT).alias("parts"))
    part = F.pmod(F.xxhash64("id"), F.col("parts"))
    right = with_line(still_open.join(parts, "key").select("key", part.alias("part"), F.col("id").alias("b")), lines, "b")
    left = with_line(shared.join(parts, "key").select("key", "parts", F.col("id").alias("a")), lines, "a")
    left = left.select("key", "a", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    earlier = F.struct("a.doc_id", "a.line_no") < F.struct("b.doc_id", "b.line_no")
    return left.join(right, ["key", "part"]).where(earlier & may_match(percent)).select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct()


def words_at(docs: DataFrame, lines: DataFrame, pairs: DataFrame) -> DataFrame:
    """Words of the lines in pairs: id, words."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), LINES_AT_ONCE):
                sets = word_sets(batch["line"][at : at + LINES_AT_ONCE])
                words = pa.ListArray.from_arrays(np.append(sets.starts, len(sets.words)).astype(np.int32), sets.words.view(np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(sets.ids), words], names=["id", "words"])

    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    wanted = lines.join(ids, "id", "left_semi").groupBy("doc_id").agg(F.collect_set("line_no").alias("wanted"))
    picked = let(F.split("text", "\n"), lambda own: F.transform("wanted", lambda i: F.get(own, i)))
    texts = docs.join(wanted, "doc_id").select(F.explode(picked).alias("line")).where("line is not null")
    return texts.mapInArrow(read, "id long, words array<long>").dropDuplicates(["id"])


def similar(pairs: DataFrame, docs: DataFrame, lines: DataFrame, percent: int) -> DataFrame:
    """Ids of the lines b in pairs whose word sets reach the similarity."""
    pairs = stored(pairs, "line-pairs")
    words = stored(words_at(docs, lines, pairs), "line-words")
    left, right = (words.select(F.col("id").alias(side), F.col("words").alias(f"words_{side}")) for side in ("a", "b"))
    common = F.size(F.array_intersect("words_a", "words_b"))
    alike = common * 100 >= (F.size("words_a") + F.size("words_b") - common) * percent
    return stored(pairs.join(left, "a").join(right, "b").where(alike).select(F.col("b").alias("id")).distinct(), "repeated-lines")


@only_result_stays
def repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Lines that repeat an earlier one: doc_id, lines (sorted numbers from 0), for documents that have any.

    A line repeats an earlier one (by doc_id, then line number) if the Jaccard similarity of their word sets is at least
    `percent`. Lines without a word never repeat; rows without a doc_id are left out. Rows with equal doc_id count as one document.
    """
    if percent <= 50:
        raise ValueError("percent must be above 50: below, two unequal lines may share a single word")
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    every = stored(described_lines(docs), "lines")
    place = F.min(F.struct("doc_id", "line_no", "n", "sketch")).alias("at")
    lines = stored(every.groupBy("id").agg(place).select("id", "at.*"), "unequal-lines")
    shared = stored(shared_keys(packed_keys(docs, percent), percent), "line-keys")
    overlaps = stored(shared.where("id <> first").groupBy("id", "first").agg(F.count("*").alias("keys")), "line-overlaps")

    closest = overlaps.groupBy("id").agg(F.max(F.struct("keys", "first")).alias("best")).select("id", "best.first")
    settled = similar(chosen_pairs(closest, lines, percent), docs, lines, percent)
    several = overlaps.where("keys > 1").select("id", "first")  # most near copies share more keys than one
    further = several.union(shared.where("middle is not null").select("id", "middle")).distinct().join(settled, "id", "left_anti")
    settled = settled.union(similar(chosen_pairs(further, lines, percent), docs, lines, percent))
    settled = settled.union(similar(other_pairs(shared, lines, settled, percent), docs, lines, percent))
    kept = lines.join(settled, "id", "left_anti").select("id", "doc_id", "line_no")
    repeated = every.select("id", "doc_id", "line_no").join(kept, ["id", "doc_id", "line_no"], "left_anti")
    return repeated.groupBy("doc_id").agg(F.sort_array(F.collect_set("line_no")).alias("lines"))


def without_repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Documents without their repeated lines, in their own columns.

    Only the first of similar lines stays. A document that had words but loses every line with one goes; null, empty
    and blank texts stay as they are.
    """
    found = repeated_lines(docs, percent).select("doc_id", F.col("lines").alias("_repeated"))
    others = lambda lines: F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_repeated"))
    kept = let(F.split("text", "\n"), lambda lines: F.array_join(F.transform(others(lines), lambda i: F.get(lines, i)), "\n"))
    text = F.when(F.col("_repeated").isNull(), F.col("text")).otherwise(kept)
    cleaned = docs.join(found, "doc_id", "left").withColumn("text", text)
    return cleaned.where(F.col("_repeated").isNull() | F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(*docs.columns)
