"""Find and remove benchmark passages in training documents.

Benchmark texts are cut into windows of consecutive words. Their hashes go to every executor, where the word windows of
each document are looked up in one vectorised pass; every hit is then confirmed on the words themselves.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telcolens.llm.common import stored
from telcolens.llm.words import NOT_ALPHANUMERIC, Words, find_words, hash_windows, hash_words

FILTER_BITS = 20
FOUND = "n_words long, runs array<struct<first:long,last:long>>, item_ids array<long>"


class PassageIndex:
    """Windows of one block of benchmark items, by number of words.

    `windows[size]` maps the words of a window, joined by spaces, to the items that hold it. An item shorter than
    `width` words is one window of its own size; an item without words has none.
    """

    def __init__(self, items: list[tuple[int, str | None]], width: int):
        texts = pa.array([text for _, text in items], pa.string())
        words = find_words(texts, NOT_ALPHANUMERIC)
        found: dict[int, dict[bytes, set[int]]] = defaultdict(lambda: defaultdict(set))
        codes = hash_words(words)
        hashes: dict[int, set[int]] = defaultdict(set)
        for (item, _), low, high in zip(items, words.bounds[:-1], words.bounds[1:], strict=True):
            size = min(width, high - low)
            if size and item is not None:
                hashes[size].update(hash_windows(codes[low:high], size).tolist())
                for i in range(low, high - size + 1):
                    found[size][window_key(words, i, size)].add(item)
        self.windows = {size: {k: sorted(v) for k, v in keys.items()} for size, keys in found.items()}
        self.filters = {}
        for size, values in hashes.items():
            bits = np.zeros(1 << FILTER_BITS, bool)
            bits[np.fromiter(values, np.uint64) >> np.uint64(64 - FILTER_BITS)] = True
            self.filters[size] = bits


def window_key(words: Words, first: int, size: int) -> bytes:
    """The words of a window joined by single spaces."""
    return b" ".join(words.data[words.starts[i] : words.ends[i]].tobytes() for i in range(first, first + size))


def find_passages(texts: pa.Array, index: PassageIndex) -> list[tuple[int, list[dict], list[int]]]:
    """For each text: its number of words, the runs of hit words (first and last position), and the items found."""
    words = find_words(texts, NOT_ALPHANUMERIC)
    codes = hash_words(words)
    hit = np.zeros(len(codes) + 1, np.int8)
    items: dict[int, set[int]] = defaultdict(set)
    for size, bits in index.filters.items():
        known = index.windows[size]
        maybe = np.flatnonzero(bits[hash_windows(codes, size) >> np.uint64(64 - FILTER_BITS)])
        rows = np.searchsorted(words.bounds, maybe, side="right") - 1
        inside = maybe + size <= words.bounds[rows + 1]
        for first, row in zip(maybe[inside].tolist(), rows[inside].tolist(), strict=True):
            if found := known.get(window_key(words, first, size)):
                hit[first : first + size] = 1
                items[row].update(found)
    out = []
    for row, (low, high) in enumerate(zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True)):
        runs = []
        if row in items:
            steps = np.diff(hit[low:high], prepend=0, append=0)
            ends = np.flatnonzero(steps == -1) - 1
            runs = [{"first": a, "last": b} for a, b in zip(np.flatnonzero(steps == 1).tolist(), ends.tolist(), strict=True)]
        out.append((high - low, runs, sorted(items.get(row, ()))))
    return out


def cut_runs(texts: pa.Array, runs: pa.Array) -> list[str | None]:
    """Texts without the given runs of words; a text without runs comes back as it is."""
    out: list[str | None] = []
    for text, cuts in zip(texts, runs.to_pylist(), strict=True):
        plain = text.as_py()
        if plain is not None and cuts:
            words, raw, kept, at = find_words(pa.array([plain]), NOT_ALPHANUMERIC), plain.encode(), [], 0
            for cut in sorted(cuts, key=lambda c: c["first"]):
                kept.append(raw[at : max(at, words.starts[cut["first"]])])
                at = max(at, int(words.ends[cut["last"]]))
            plain = b"".join([*kept, raw[at:]]).decode()
        out.append(plain)
    return out


def benchmark_blocks(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """The benchmark in as many parts as keep each near `block_bytes` of text."""
    total = benchmark.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    n = int(total // block_bytes) + 1
    return [benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == i) for i in range(n)]


def finder(index: Broadcast):
    """A column function that looks texts up in a shared index."""

    @F.arrow_udf(FOUND)
    def find(texts: pa.Array) -> pa.Array:
        found = find_passages(texts, index.value)
        run = pa.struct([("first", pa.int64()), ("last", pa.int64())])
        kinds = {"n_words": pa.int64(), "runs": pa.list_(run), "item_ids": pa.list_(pa.int64())}
        return pa.StructArray.from_arrays([pa.array([f[k] for f in found], t) for k, t in enumerate(kinds.values())], names=list(kinds))

    return find.asNondeterministic()


def mark_passages(docs: DataFrame, benchmark: DataFrame, width: int = 10, block_bytes: int = 4_000_000) -> DataFrame:
    """Add n_words, n_hit, runs (of hit words) and item_ids (sorted) to each document.

    Words are runs of ASCII letters and digits and of all other characters beyond ASCII, with A-Z in lower case. A word
    is hit if it lies in an occurrence of a benchmark window. Only one block of the benchmark, of bounded size, is sent
    to the executors at a time; with more blocks, the documents are stored between the passes. Null and empty texts have
    no words; items without an id or words are never found; an empty benchmark hits nothing. Columns of the added names are replaced.
    """
    docs = docs.drop("n_words", "n_hit", "runs", "item_ids")
    kept = docs.columns
    blocks = benchmark_blocks(benchmark.select("item_id", "text"), block_bytes)
    for i, block in enumerate(blocks):
        items = [(r["item_id"], r["text"]) for r in block.collect()]
        index = docs.sparkSession.sparkContext.broadcast(PassageIndex(items, width))

        docs = docs.withColumn("_found", finder(index)("text"))
        if i:
            docs = docs.select(
                *kept, "_found.n_words", F.concat("runs", "_found.runs").alias("runs"),
                F.array_union("item_ids", "_found.item_ids").alias("item_ids"),
            )
        else:
            docs = docs.select(*kept, "_found.*")
        if i < len(blocks) - 1:
            docs = stored(docs, "passages")
    hit_words = F.expr("size(array_distinct(flatten(transform(runs, r -> sequence(r.first, r.last)))))").cast("long")
    return docs.select(*kept, "n_words", hit_words.alias("n_hit"), "runs", F.array_sort("item_ids").alias("item_ids"))


def remove_passages(docs: DataFrame, benchmark: DataFrame, whole_documents: bool = True, width: int = 10) -> DataFrame:
    """Documents without benchmark passages, in their own columns.

    Drops every document with a hit word, or, with `whole_documents` off, cuts the hit words out of its text.
    """
    marked = mark_passages(docs, benchmark, width)
    if whole_documents:
        return marked.where("n_hit = 0").select(*docs.columns)

    @F.arrow_udf("string")
    def cut(texts: pa.Array, runs: pa.Array) -> pa.Array:
        return pa.array(cut_runs(texts, runs), pa.string())

    return marked.withColumn("text", cut("text", "runs")).select(*docs.columns)
