"""Find licence notices: a paragraph classifier over word n-grams, confirmed by comparison with known notices.

A sparse logistic regression gives each paragraph a probability per licence family and for "unknown". Only n-grams of the
known notices have weights, so ordinary prose scores the bias alone. Scoring uses native expressions only; the small model
is fitted on the driver from the notices below and a bounded sample of paragraphs.
"""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telcolens.llm.common import at_most, number_table
from telcolens.llm.expressions import let

# Wordings of each family's usual notices, without names and years.
NOTICES = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "BSD": (
        "Released under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ),
    "CC-BY": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "CC-BY-NC": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "GPL": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    ),
    "MIT": (
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License, version 2.0.",
    ),
}
# Sentences about licences that grant none; examples of the unknown class.
MENTIONS = (
    "The driver showed a valid license to the officer.", "A public version of the work is free of charge.",
    "The general terms are under review and the permission is not granted.", "She lost her fishing license in the source of the river.",
    "The license fee rose in the second version of the contract.", "This work is under the free public road.",
)
UNKNOWN = "unknown"
WORDS = "[^\\p{L}\\p{N}]+"
REACH = 40  # words; a third more than the longest notice above, for words put in between


def word_codes(text: Column) -> Column:
    """Hashes of a text's words in lower case, in their order."""
    return F.transform(F.array_remove(F.split(F.lower(text), WORDS), ""), lambda w: F.xxhash64(w))


def grams(codes: Column) -> Column:
    """Hashes of single words and of word pairs."""
    pairs = lambda words: F.transform(F.slice(words, F.lit(2), F.greatest(F.size(words) - 1, F.lit(0))), lambda w, i: F.xxhash64(F.get(words, i), w))
    return let(codes, lambda words: F.concat(words, pairs(words)))


def grams_of_texts(spark, texts: list[str]) -> list[list[int]]:
    """The distinct n-grams of a few texts, by the same expression that scores documents."""
    rows = spark.range(1).select(F.posexplode(F.split(F.lit("\n".join(texts)), "\n")).alias("i", "text"))
    return [r["grams"] for r in rows.select("i", F.array_distinct(grams(word_codes(F.col("text")))).alias("grams")).orderBy("i").collect()]


class LicenseModel:
    """Classes (families, then unknown), n-grams of the notices, their weights (n-grams x classes), biases, and each notice's n-grams by family."""

    def __init__(self, classes: list[str], known: list[int], weights: np.ndarray, bias: np.ndarray, templates: dict[str, list[list[int]]]):
        self.classes, self.known, self.weights, self.bias, self.templates = classes, known, weights, bias, templates


def fit(docs: DataFrame, documents: int = 500, paragraphs: int = 4_000, false_share: float = 0.001, steps: int = 300) -> LicenseModel:
    """Train on varied copies of the notices, and on at most `paragraphs` paragraphs of at most about `documents` documents as unknown.

    The paragraphs are those with the smallest hashes, so a second run learns the same.

    The unknown class is calibrated on paragraphs kept out of the training: its bias rises until at most `false_share` of
    them would be taken for a notice.
    """
    chance = random.Random(5)
    plain = at_most(docs.select("doc_id", "text").where("text is not null"), "doc_id", documents).select(F.explode(F.split("text", "\n")).alias("text"))
    plain = plain.where(~F.col("text").rlike("(?i)licen[sc]e|copyright|permission") & (F.length("text") > 20))
    templates = {f: grams_of_texts(docs.sparkSession, list(NOTICES[f])) for f in NOTICES}
    columns = sorted({g for found in templates.values() for notice in found for g in notice})
    place = {g: i for i, g in enumerate(columns)}
    known = F.array_intersect(grams(word_codes(F.col("text"))), number_table(columns, "bigint"))
    other = [r["known"] for r in plain.select(known.alias("known"), F.xxhash64("text").alias("draw")).orderBy("draw").limit(paragraphs).collect()]
    classes = [*NOTICES, UNKNOWN]
    texts, labels = [], []
    for k, family in enumerate(NOTICES):
        for notice in NOTICES[family]:
            for share in (0, *[0.12] * 24):
                texts.append(" ".join(w for w in notice.split() if chance.random() >= share))
                labels.append(k)
    varied = grams_of_texts(docs.sparkSession, [*texts, *MENTIONS])
    cut = len(other) // 2
    padded = [[*b, *chance.choice(other)] if other and i % 3 == 1 else b for i, b in enumerate(varied[: len(texts)])]
    rows = [*padded, *varied[len(texts) :] * 10, *other[:cut]]
    labels += [len(NOTICES)] * (len(rows) - len(labels))

    def matrix(sets: list[list[int]]) -> np.ndarray:
        out = np.zeros((len(sets), len(columns)))
        for i, found in enumerate(sets):
            out[i, [place[g] for g in found if g in place]] = 1
        return out

    x, y = matrix(rows), np.eye(len(classes))[labels]
    balance = (1 / y.sum(axis=0))[labels][:, None] / len(classes)
    w, bias = np.zeros((len(columns), len(classes))), np.zeros(len(classes))
    for _ in range(steps):
        logits = x @ w + bias
        p = np.exp(logits - logits.max(axis=1, keepdims=True))
        error = (p / p.sum(axis=1, keepdims=True) - y) * balance
        w -= 4.0 * (x.T @ error + 1e-4 * w)
        bias -= 4.0 * error.sum(axis=0)
    if other[cut:]:
        logits = matrix(other[cut:]) @ w + bias
        bias[-1] += max(0.0, float(np.quantile(logits[:, :-1].max(axis=1) - logits[:, -1], 1 - false_share)))
    return LicenseModel(classes, columns, w, bias, templates)


def find_notices(docs: DataFrame, model: LicenseModel, least_share: float = 0.6) -> DataFrame:
    """Licence notices of all documents: doc_id, paragraph (line number from 0), family, probability, template_share.

    A line holds a notice if a family is likelier than unknown and the line has at least `least_share` of the n-grams of one
    of that family's notices. Long lines are read in overlapping parts, and the n-grams must stand close together, so scattered
    words do not add up. Lines without a notice of their own are also read together with the words that follow them; a notice
    wrapped over several lines is reported once, at the line it starts in. Null, empty and blank texts have no notices.
    """
    known = number_table(model.known, "bigint")
    tables = [number_table(model.weights[:, k]) for k in range(len(model.classes))]
    families = F.array(*[F.lit(f) for f in model.classes[:-1]])
    notices = {f: [number_table(g, "bigint") for g in model.templates[f]] for f in model.classes[:-1]}

    def best_share(found: Column, family: str) -> Column:
        return F.greatest(F.lit(0.0), *[F.size(F.array_intersect(found, own)) / F.size(own) for own in notices[family]])

    def verdict(found: Column) -> Column:
        """The likeliest family of some known n-grams with its probability and template share; null for unknown or a low share."""
        places = F.transform(found, lambda g: F.array_position(known, g).cast("int") - 1)
        own = lambda at, k: F.aggregate(at, F.lit(float(model.bias[k])), lambda total, i: total + F.get(tables[k], i))

        def choose(values: Column) -> Column:
            top = F.array_max(values)
            best = F.array_position(values, top).cast("int") - 1
            total = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + F.exp(x - top))
            share = F.get(F.array(*[best_share(found, f) for f in notices]), best)
            return F.when(best < len(notices), F.struct(share.alias("template_share"), (1 / total).alias("probability"), F.get(families, best).alias("family")))

        likeliest = let(let(places, lambda at: F.array(*[own(at, k) for k in range(len(model.classes))])), choose)
        possible = F.greatest(*[best_share(found, f) for f in notices]) >= least_share
        return F.when(possible, let(likeliest, lambda v: F.when(v.template_share >= least_share, v)))

    def dense_share(words: Column, notice: list[int]) -> Column:
        """Largest share of a notice within any run of words half as long again as the notice."""
        span, own = len(notice) * 3 // 4, number_table(notice, "bigint")  # n words have about 2n n-grams
        starts = F.sequence(F.lit(0), F.greatest(F.size(words) - span, F.lit(0)))
        return F.array_max(F.transform(starts, lambda at: F.size(F.array_intersect(grams(F.slice(words, at + 1, F.lit(span))), own)))) / len(notice)

    def judged(words: Column) -> Column:
        """The verdict on some words, with the share that stands close together."""
        def dense(all_words: Column, v: Column) -> Column:
            share = F.coalesce(*[F.when(v.family == f, F.greatest(F.lit(0.0), *[dense_share(all_words, g) for g in model.templates[f]])) for f in notices])
            return let(share, lambda x: F.when(x >= least_share, F.struct(x.alias("template_share"), v.probability.alias("probability"), v.family.alias("family"))))

        return let(words, lambda w: let(let(F.array_intersect(grams(w), known), verdict), lambda v: F.when(v.isNotNull(), dense(w, v))))

    def of_line(words: Column) -> Column:
        """The best verdict of each family on a line, from parts that overlap by the length of a notice."""
        starts = F.sequence(F.lit(0), F.greatest(F.size(words) - REACH - 1, F.lit(0)), F.lit(REACH))
        found = F.array_compact(F.transform(starts, lambda at: judged(F.slice(words, at + 1, F.lit(2 * REACH)))))
        best = lambda all_found: F.transform(F.array_distinct(F.transform(all_found, lambda v: v.family)), lambda f: F.array_max(F.filter(all_found, lambda v: v.family == f)))
        return let(found, best)

    def across(lines: Column) -> Column:
        """The verdict on the end of each line with the words after it; null where these are no notice."""
        heads = F.transform(lines, lambda x: F.slice(x.words, F.lit(1), F.lit(REACH)))

        def joined(starts: Column) -> Column:
            end = lambda words: F.slice(words, F.greatest(F.size(words) - REACH, F.lit(0)) + 1, F.lit(REACH))
            after = lambda i: F.slice(F.flatten(F.slice(starts, i + 2, F.lit(REACH))), F.lit(1), F.lit(REACH))
            return F.transform(lines, lambda x, i: F.struct(x.paragraph.alias("paragraph"), judged(F.concat(end(x.words), after(i))).alias("found")))

        return let(heads, joined)

    def starts_here(rows: Column) -> Column:
        """Of neighbouring lines that see the same notice, the last one that sees most of it."""
        share = lambda x, near: F.when(near.found.family == x.found.family, near.found.template_share)
        best = lambda x, i: F.coalesce(x.found.template_share > share(x, F.get(rows, i + 1)), F.lit(True)) & F.coalesce(
            x.found.template_share >= share(x, F.get(rows, i - 1)), F.lit(True)
        )
        return F.filter(rows, lambda x, i: x.found.isNotNull() & best(x, i))

    # A notice in any part of a text has its n-grams in the whole text, so most texts need no closer look.
    whole = let(F.array_intersect(grams(word_codes(F.col("text"))), known), lambda found: F.greatest(*[best_share(found, f) for f in notices]))
    lines = F.transform(F.split("text", "\n"), lambda line, i: F.struct(i.alias("paragraph"), word_codes(line).alias("words")))
    # Each step comes out of a generator, so that later steps do not compute it again.
    once = lambda rows, value, name: rows.select("doc_id", F.explode(F.array(value)).alias(name))
    read = once(docs.where(whole >= least_share), F.filter(lines, lambda x: F.size(x.words) > 0), "lines")
    read = once(read, F.transform("lines", lambda x: F.struct(x.paragraph.alias("paragraph"), x.words.alias("words"), of_line(x.words).alias("found"))), "lines")
    single = F.flatten(F.transform("lines", lambda x: F.transform(x.found, lambda v: F.struct(x.paragraph.alias("paragraph"), v.alias("found")))))
    wrapped = let(let(F.filter("lines", lambda x: F.size(x.found) == 0), across), starts_here)
    found = read.select("doc_id", F.explode(F.concat(single, wrapped)).alias("at"))
    return found.select("doc_id", "at.paragraph", *[f"at.found.{c}" for c in ("family", "probability", "template_share")])
