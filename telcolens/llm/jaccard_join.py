"""Exact similarity join of documents by the Jaccard overlap of their word n-grams.

The overlaps of all pairs are the product of the document by n-gram incidence matrix with its transpose. Only the part that
can matter is formed: each document enters with its rarest n-grams, as many as two sets must share one of to reach the
threshold. The first product over those columns counts shared n-grams per pair and drops pairs whose sizes rule them out;
the remaining pairs get their full overlap, block by block. Documents with equal sets are one row of the matrix.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telcolens.llm.common import only_result_stays, stored
from telcolens.llm.components import connected_components, salted_join
from telcolens.llm.words import WHITE_SPACE, find_words, hash_windows, hash_words

BUCKETS = 1 << 22
BLOCK = 1 << 16
ROWS_AT_ONCE = 500
SKETCH_BITS = 512


def ngram_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Sorted distinct n-gram hashes of each text; a shorter text is one n-gram, one without words has none."""
    for at in range(0, len(texts), ROWS_AT_ONCE):
        words = find_words(texts[at : at + ROWS_AT_ONCE], WHITE_SPACE)
        codes = hash_words(words)
        for low, high in zip(words.bounds[:-1], words.bounds[1:], strict=True):
            found = np.sort(hash_windows(codes[low:high], max(1, min(width, high - low))))
            yield found[np.concatenate(([True], found[1:] != found[:-1]))] if len(found) else found


def sketch_of(grams: np.ndarray, bits: int) -> bytes:
    """A parity sketch: each n-gram flips one bit, so two sets differ in at least as many n-grams as their sketches in bits."""
    flips = np.bincount((grams % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(flips.astype(np.uint8)).tobytes()


def bucket_classes(docs: DataFrame, width: int) -> np.ndarray:
    """How frequent the n-grams of each hash bucket are, from all documents, as a rank from 0 to 255.

    Each task counts all buckets and hands them on in blocks, which are added up one after another. The table that reaches the driver
    and the tasks has a fixed size. A bucket's rank is the same for all documents, so where many n-grams share a bucket only speed suffers.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(BUCKETS, np.uint32)
        for batch in batches:
            for found in ngram_sets(batch["text"], width):
                np.add.at(totals, (found & np.uint64(BUCKETS - 1)).astype(np.int64), 1)
        for block, own in enumerate(totals.reshape(-1, BLOCK)):
            seen = np.flatnonzero(own)
            if len(seen):
                columns = [pa.array([x.tobytes()], pa.binary()) for x in (seen.astype(np.uint16), own[seen])]
                yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), *columns], names=["block", "seen", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, seen, counts in zip(batch["block"].to_pylist(), batch["seen"], batch["counts"], strict=True):
                own = totals.setdefault(block, np.zeros(BLOCK))
                own[np.frombuffer(seen.as_buffer(), np.uint16)] += np.frombuffer(counts.as_buffer(), np.uint32)
        for block, own in totals.items():
            ranks = np.rint(8 * np.log2(np.maximum(own, 1))).clip(0, 255).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([ranks.tobytes()], pa.binary())], names=["block", "ranks"])

    counted = docs.select("text").mapInArrow(count, "block int, seen binary, counts binary")
    classes = np.zeros(BUCKETS, np.uint8)
    for r in counted.repartition("block").mapInArrow(add, "block int, ranks binary").collect():
        classes[r["block"] * BLOCK : (r["block"] + 1) * BLOCK] = np.frombuffer(r["ranks"], np.uint8)
    return classes


def with_sets(docs: DataFrame, width: int, threshold: int, classes: np.ndarray) -> DataFrame:
    """doc_id, n_shingles, set_key (a digest of the set), rare (the n-grams of which two similar sets share one) and sketch.

    The sketch is a short one of SKETCH_BITS and one that grows with the set by powers of two. `short` has the short one as numbers.
    """
    shared = docs.sparkSession.sparkContext.broadcast(classes)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, rare, sketches, shorts = [], [], [], [], []
            for found in ngram_sets(batch["text"], width):
                n = len(found)
                first = n - -(-threshold * n // 100) + 1 if n else 0
                ranked = shared.value[found & np.uint64(BUCKETS - 1)].astype(np.uint64) << np.uint64(55) | found >> np.uint64(9)
                rare.append(np.partition(ranked, first - 1)[:first].view(np.int64) if n else ranked.view(np.int64))
                sizes.append(n)
                keys.append(hashlib.blake2b(found, digest_size=16).digest())
                shorts.append(sketch_of(found, SKETCH_BITS))
                sketches.append(shorts[-1] + sketch_of(found, SKETCH_BITS << max(0, (n // SKETCH_BITS).bit_length())))
            offsets = np.concatenate(([0], np.cumsum([len(r) for r in rare]))).astype(np.int32)
            values = np.concatenate([np.zeros(0, np.int64), *rare])
            short = pa.FixedSizeListArray.from_arrays(np.frombuffer(b"".join(shorts), np.int64), SKETCH_BITS // 64).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.ListArray.from_arrays(offsets, values), pa.array(sketches, pa.binary()), short],
                names=["doc_id", "n_shingles", "set_key", "rare", "sketch", "short"],
            )

    schema = "doc_id long, n_shingles long, set_key binary, rare array<long>, sketch binary, short array<long>"
    return docs.select("doc_id", "text").mapInArrow(describe, schema)


def may_link(a: str, b: str, threshold: int):
    """Whether two set sizes allow the threshold."""
    return F.least(a, b) * 100 >= F.greatest(a, b) * threshold


def sketches_allow(threshold: int):
    """Whether the short sketches of two documents allow the threshold, as a join condition: most pairs end here."""
    apart = sum(F.bit_count(F.get("short", F.lit(k)).bitwiseXOR(F.get("short_b", F.lit(k)))) for k in range(SKETCH_BITS // 64))
    return apart * (100 + threshold) <= (F.col("n") + F.col("n_b")) * (100 - threshold)


def bits_apart(x: bytes, y: bytes) -> int:
    """Bits in which two sketches differ, the longer one folded to the length of the other."""
    long, short = (np.frombuffer(s, np.uint64) for s in sorted((x, y), key=len, reverse=True))
    return int(np.bitwise_count(np.bitwise_xor.reduce(long.reshape(-1, len(short)), axis=0) ^ short).sum())


def plausible(pairs: DataFrame, nodes: DataFrame, threshold: int) -> DataFrame:
    """Distinct pairs (a, b) whose set sizes and sketches allow the threshold. `nodes`: node, n, sketch."""

    short = SKETCH_BITS // 8

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            most = (batch["n"].to_numpy() + batch["n_b"].to_numpy()) * (100 - threshold) // (100 + threshold)
            sketches = [batch[c].to_pylist() for c in ("sketch", "sketch_b")]
            x, y = (np.frombuffer(b"".join([s[:short] for s in own]), np.uint64).reshape(-1, short // 8) for own in sketches)
            keep = np.bitwise_count(x ^ y).sum(axis=1, dtype=np.int64) <= most
            for i in np.flatnonzero(keep):
                keep[i] = bits_apart(*(own[i][short:] for own in sketches)) <= most[i]
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    left = nodes.select(F.col("node").alias("a"), "n", "sketch")
    right = nodes.select(F.col("node").alias("b"), F.col("n").alias("n_b"), F.col("sketch").alias("sketch_b"))
    sized = pairs.select("a", "b").distinct().join(left, "a").join(right, "b").where(may_link("n", "n_b", threshold))
    return sized.mapInArrow(close, "a long, b long")


def confirm(pairs: DataFrame, docs: DataFrame, width: int, threshold: int) -> DataFrame:
    """Pairs (a, b) of documents whose full overlap reaches the threshold, counted on their whole texts."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = [found.tobytes() for found in ngram_sets(batch["text"], width)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(grams, pa.binary())], names=["node", "grams"])

    def overlap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch["left"], batch["right"], strict=True):
                x, y = (np.frombuffer(s.as_buffer(), np.uint64) for s in (left, right))
                both = np.sort(np.concatenate([x, y]))
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(100 * common >= threshold * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    pairs = stored(pairs, "ngram-pairs")
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = stored(docs.select("doc_id", "text").join(ids, "doc_id").mapInArrow(pack, "node long, grams binary"), "ngram-sets")
    left = sets.select(F.col("node").alias("a"), F.col("grams").alias("left"))
    right = sets.select(F.col("node").alias("b"), F.col("grams").alias("right"))
    return stored(pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(overlap, "a long, b long"), "ngram-links")


@only_result_stays
def similar_documents(docs: DataFrame, width: int = 4, threshold: int = 85) -> DataFrame:
    """Similarity class of every document: doc_id, n_shingles, component_id.

    Two documents link when their sets of distinct `width`-word n-grams have a Jaccard similarity of `threshold` percent or
    more; words are runs of anything but ASCII white space, with A-Z in lower case. component_id is the smallest doc_id
    that links lead to. A text of fewer words is one n-gram; a text without words links with nothing. Rows that repeat a
    doc_id are one document if their texts are equal. Rows without a doc_id get no component. No pair is left out: in a
    group of near copies, documents are first compared with the one member that they share most n-grams with, then with the first
    member of each n-gram, and only those still in different components with one another.
    """
    rows = stored(with_sets(docs, width, threshold, bucket_classes(docs, width)), "ngrams")
    groups = rows.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"))
    groups = stored(groups.where("node is not null"), "ngram-groups")
    owners = groups.select(F.col("node").alias("doc_id"), "set_key")
    nodes = rows.join(owners, ["doc_id", "set_key"]).select(F.col("doc_id").alias("node"), F.col("n_shingles").alias("n"), "sketch", "short", "rare")
    nodes = stored(nodes, "ngram-nodes")
    incidence = nodes.select("node", "n", F.explode("rare").alias("gram"))

    centers = incidence.groupBy("gram").agg(F.min("node").alias("center"), F.max("node").alias("last")).where("last > center").drop("last")
    common = stored(salted_join(incidence, centers, "gram", "node"), "ngram-columns")
    overlaps = common.where("node > center").groupBy(F.col("center").alias("a"), F.col("node").alias("b")).agg(F.count("*").alias("shared"))
    overlaps = stored(overlaps, "ngram-overlaps")
    closest = overlaps.groupBy("b").agg(F.max_by("a", F.struct("shared", -F.col("a"))).alias("a"))
    links = confirm(plausible(closest, nodes, threshold), docs, width, threshold)
    found = stored(connected_components(links), "ngram-components")

    def still_apart(pairs: DataFrame) -> DataFrame:
        for side in ("a", "b"):
            own = found.select(F.col("node").alias(side), F.col("component").alias(f"of_{side}"))
            pairs = pairs.join(own, side, "left").withColumn(f"of_{side}", F.coalesce(f"of_{side}", side))
        return pairs.where("of_a <> of_b").select("a", "b")

    links = links.union(confirm(plausible(still_apart(overlaps), nodes, threshold), docs, width, threshold))
    found = connected_components(links)

    placed = common.select("gram", "node", "n").join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    open_grams = placed.groupBy("gram").agg(F.count("*").alias("members"), F.min("component").alias("low"), F.max("component").alias("high"))
    open_grams = open_grams.where("members > 2 and low < high")  # of two members, one is the center
    left = placed.join(open_grams.select("gram"), "gram", "left_semi").join(nodes.select("node", "short"), "node")
    left = stored(left, "ngram-open")
    other = left.select("gram", *[F.col(c).alias(f"{c}_b") for c in ("node", "n", "component", "short")])
    apart = (F.col("node") < F.col("node_b")) & (F.col("component") != F.col("component_b")) & may_link("n", "n_b", threshold) & sketches_allow(threshold)
    pairs = left.join(other, "gram").where(apart).select(F.col("node").alias("a"), F.col("node_b").alias("b"))
    found = connected_components(links.union(confirm(plausible(pairs, nodes, threshold), docs, width, threshold)))

    classes = groups.join(found, "node", "left").withColumn("component_id", F.coalesce("component", "node"))
    classes = classes.where("copies > 1 or component_id <> node").select("set_key", "component_id")
    result = salted_join(rows.drop("rare", "sketch", "short"), classes, "set_key", "doc_id", "left")
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return result.select("doc_id", "n_shingles", own.alias("component_id"))


def keep_one_of_each(docs: DataFrame, width: int = 5, threshold: int = 80) -> DataFrame:
    """Documents without those similar to one of a smaller id, in their own columns. Rows without a doc_id stay."""
    later = similar_documents(docs, width, threshold).where("component_id < doc_id").select("doc_id").distinct()
    return docs.join(later, "doc_id", "left_anti").select(*docs.columns)
