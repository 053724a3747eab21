"""Quality rules: count-based checks and the likeness of a text to trusted documents, in native expressions only.

Likeness compares two multinomials over hashed word n-grams: one of trusted documents, one of the whole raw corpus. A
text's value is the mean log-likelihood ratio of its n-grams, so long and short texts compare, and one fixed threshold
decides every document alike.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telcolens.llm.common import at_most, number_table
from telcolens.llm.expressions import let, words_of

NOT_SPACE = r"[^\x20\x09-\x0D]"
SYMBOL = r"[#*$%&|<>]"
BINS = 16_384
REPEAT_WIDTH = 5


def windows(codes: Column, width: int) -> Column:
    """Hashes of each run of `width` consecutive values of an array."""

    def hashed(all_codes: Column) -> Column:
        heads = F.slice(all_codes, F.lit(1), F.greatest(F.size(all_codes) - (width - 1), F.lit(0)))
        return F.transform(heads, lambda x, i: F.xxhash64(x, *[F.get(all_codes, i + k) for k in range(1, width)]))

    return let(codes, hashed)


def covered_by_repeats(found: Column, width: int) -> Column:
    """Number of words within windows whose hash occurs more than once, from all window hashes of a text."""
    placed = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def starts(rows: Column) -> Column:
        twice = F.filter(rows, lambda e, k: (e.h == F.get(rows, k + 1).h) | (e.h == F.get(rows, k - 1).h))
        return F.sort_array(F.transform(twice, lambda e: e.i))

    def cover(at: Column) -> Column:
        steps = F.transform(at, lambda x, k: F.least(F.lit(width), F.coalesce(F.get(at, k + 1) - x, F.lit(width))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    repeats = F.size(F.array_distinct(found)) < F.size(found)
    return F.when(repeats, let(let(placed, starts), cover)).otherwise(0)


def with_word_codes(docs: DataFrame) -> DataFrame:
    """Add _words (their strings), _codes (word hashes) and _grams (bins of single words and of word pairs)."""
    coded = docs.withColumn("_words", words_of(F.col("text"))).withColumn("_codes", F.transform("_words", lambda w: F.xxhash64(w)))
    return coded.withColumn(
        "_grams", F.transform(F.concat("_codes", windows(F.col("_codes"), 2)), lambda h: F.pmod(h, F.lit(BINS)).cast("int"))
    )


def fit_ratios(docs: DataFrame, trusted: DataFrame, most_trusted: int = 200_000) -> list[float]:
    """Log ratio of trusted to raw frequency for each n-gram bin.

    Raw counts cover every document. Trusted ones cover the documents whose id is in `trusted`, or a sample of about `most_trusted` of them
    if there are more: their ids are then few enough to send to every task, so no text is shuffled. Counts are added up before the shuffle,
    and only the fixed number of bins reaches the driver.
    """
    ids = at_most(trusted.select("doc_id").where("doc_id is not null").distinct(), "doc_id", most_trusted)
    ids = F.broadcast(ids.withColumn("_trusted", F.lit(1)))
    grams = with_word_codes(docs.select("doc_id", "text").join(ids, "doc_id", "left")).select(F.explode_outer("_grams").alias("bin"), "_trusted")
    counts = grams.where("bin is not null").groupBy("bin").agg(F.count("*").alias("raw"), F.count("_trusted").alias("trusted")).collect()
    raw, good = [1.0] * BINS, [1.0] * BINS
    for r in counts:
        raw[r["bin"]] += r["raw"]
        good[r["bin"]] += r["trusted"]
    shift = math.log(sum(raw) / sum(good))
    return [math.log(g / r) + shift for g, r in zip(good, raw, strict=True)]


def judge(docs: DataFrame, ratios: list[float], least: float = -0.1) -> DataFrame:
    """Add the base counts, base_failed, likeness and kept to every document.

    n_words, word_chars (characters in words), n_symbols, n_dup_lines (lines with a word that equal an earlier line),
    n_repeat_words (words in five-word windows that occur twice or more). base_failed: fewer than 10 words, or over a
    fifth of them repeated. kept: the base rules hold and the mean log ratio is at least `least`. A null or blank text
    has zero counts and fails. Columns of the added names are replaced.
    """
    added = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "likeness", "kept")
    passed = [c for c in docs.columns if c not in added]
    lines = F.filter(F.split(F.coalesce("text", F.lit("")), "\n"), lambda x: x.rlike(NOT_SPACE))
    table = number_table(ratios)
    coded = with_word_codes(docs.select(*passed)).withColumn("_lines", F.transform(lines, lambda x: F.xxhash64(x)))
    coded = coded.withColumn("_windows", windows(F.col("_codes"), REPEAT_WIDTH))
    total = F.aggregate("_grams", F.lit(0.0), lambda acc, b: acc + F.get(table, b))
    counted = coded.select(
        *passed,
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.coalesce(F.regexp_count("text", F.lit(SYMBOL)), F.lit(0)).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        covered_by_repeats(F.col("_windows"), REPEAT_WIDTH).cast("long").alias("n_repeat_words"),
        (total / F.greatest(F.size("_grams"), F.lit(1))).alias("likeness"),
    )
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return counted.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("likeness") >= least))
