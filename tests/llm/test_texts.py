"""Encoding, sharding, archives, and the learned scores."""

import os
import random
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from telcolens.llm import common, language_id, license_scan, piece_bpe, quality_gam, sharding, target_likeness, warc
from tests.llm.conftest import prose


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_pieces_equal_the_library(spark, odd_docs, no_docs, model_file):
    from sentencepiece import SentencePieceProcessor

    library, own, chance = SentencePieceProcessor(model_file=model_file), piece_bpe.PieceCodec(model_file), random.Random(3)
    parts = [*"abtehin \n\t▁é中😀.<>0x", "tttt", "the", "ing", "    "]
    for _ in range(3000):
        text = "".join(chance.choice(parts) for _ in range(chance.randint(0, 25)))
        ids = library.encode(text)
        assert own.encode(text) == ids and own.decode(ids) == library.decode(ids)
    coded = piece_bpe.encode_documents(odd_docs, model_file)
    assert all(r.token_ids == library.encode(r.text or "") for r in coded.collect())
    back = {r.doc_id: r.text for r in piece_bpe.decode_documents(coded, model_file).collect()}
    assert back[1] == odd_docs.where("doc_id = 1").first().text and back[4] == ""
    assert piece_bpe.round_trip(no_docs, model_file).count() == 0


def test_blocks_of_texts_equal_the_library_and_leave_no_words_behind(model_file):
    from sentencepiece import SentencePieceProcessor

    library, own, chance = SentencePieceProcessor(model_file=model_file), piece_bpe.PieceCodec(model_file), random.Random(5)
    parts = [*"abtehin \n\t▁é中😀.<>0x", "tttt", "the", "ing", "    ", "e" * 70]  # made up for this test
    texts = ["", " ", "▁", *["".join(chance.choice(parts) for _ in range(chance.randint(0, 40))) for _ in range(2000)], ""]
    held = lambda: sum(len(x) for name, x in vars(own).items() if isinstance(x, dict) and name not in ("apart", "borders"))
    before = held()
    sizes, ids, plain = own.round_trip(pa.array(texts))
    for text, size, listed, back in zip(texts, sizes, ids.to_pylist(), plain.to_pylist(), strict=True):
        right = library.encode(text)
        assert size == len(right) and listed.decode() == "".join(f"{i}," for i in right)
        assert back.decode().removeprefix(" ") == library.decode(right)
    assert held() == before


def test_shards_are_contiguous_and_even(spark, odd_docs, no_docs):
    many = spark.range(5000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("é"), (F.col("id") % 50).cast("int")).alias("text"))
    rows = sharding.shard_documents(many).orderBy("doc_id").collect()
    sizes = Counter()
    for r in rows:
        sizes[r.shard] += r["size"]
    assert [r.shard for r in rows] == sorted(r.shard for r in rows) and max(sizes.values()) - min(sizes.values()) <= 200
    for k in range(16):
        own = [r.slot for r in rows if r.shard == k]
        assert own == list(range(len(own)))
    assert sharding.shard_documents(odd_docs).count() == odd_docs.count() and sharding.shard_documents(no_docs).count() == 0
    same = spark.range(1000).select(F.lit(1).cast("long").alias("doc_id"), F.lit("x").alias("text"))  # one id for all rows
    assert [r["count"] for r in sharding.shard_documents(same).groupBy("shard").count().collect()] == pytest.approx([62.5] * 16, abs=1)


def test_archives_round_trip(spark):
    rows = [(5, "http://a/", "<p>é</p>"), (2, None, "<p>é</p>"), (9, "http://b/", None), (8, "x\r\ny", ""), (3, "u", "z" * 3_000_000), (5, "http://a/", "<p>é</p>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    archives = warc.write_archives(pages, warc.shared_folder(spark, "warc"))
    got = {r.page_id: r for r in warc.read_archives(archives).collect()}
    assert {k: (r.record_type, r.refers_to, r.payload_bytes) for k, r in got.items()} == {
        2: ("response", None, 9), 5: ("revisit", 2, 9), 8: ("response", None, 0), 9: ("revisit", 8, 0), 3: ("response", None, 3_000_000),
    }
    assert bytes(got[2].payload).decode() == "<p>é</p>" and got[5].payload_digest == warc.payload_digest("<p>é</p>".encode())
    assert warc.read_archives(warc.write_archives(pages.limit(0), warc.shared_folder(spark, "warc"))).count() == 0


def test_broken_records_are_refused():
    record = zlib.decompress(warc.record_bytes(1, "u", b"abc", None), 31)
    assert warc.parse_record(record)["payload"] == b"abc"
    with pytest.raises(ValueError):
        warc.parse_record(record.replace(b"abc", b"abd"))
    with pytest.raises(ValueError):
        list(warc.members([warc.record_bytes(1, "u", b"abc", None)[:-12]]))


def test_base_counts(odd_docs, no_docs, spark):
    again = prose(5, 12)
    docs = odd_docs.union(spark.createDataFrame([(20, f"{again} {again}\n# a\n# a", "en", 7, 7, "extra")], odd_docs.schema))
    judged = target_likeness.judge(docs, target_likeness.fit_ratios(docs, docs.where("doc_id = 10")))
    for r in judged.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        runs = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        hit = {i + k for i in range(len(words) - 4) if runs[tuple(words[i : i + 5])] > 1 for k in range(5)}
        lines = [x for x in (r.text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        symbols = len(re.findall(r"[#*$%&|<>]", r.text or ""))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(hit))
        assert r.base_failed == (len(words) < 10 or 100 * len(hit) > 20 * len(words)) and not (r.base_failed and r.kept)
    assert target_likeness.judge(no_docs, target_likeness.fit_ratios(no_docs, no_docs)).count() == 0


def test_every_trusted_document_counts(spark):
    docs = spark.range(25_000).select(F.col("id").alias("doc_id"), F.lit("one two").alias("text"))
    assert set(target_likeness.fit_ratios(docs, docs)) == {0.0}  # all are trusted, so no n-gram tells them apart


@pytest.fixture(scope="module")
def data(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    return [spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels")]


def test_languages_of_held_out_documents(data, odd_docs, no_docs):
    docs, _ = data
    net = language_id.fit(docs)
    held = language_id.identify(docs.where(language_id.is_held_out("doc_id")), net).collect()
    assert sum(r.lang_pred == r.lang for r in held) >= 0.95 * len(held)
    odd = {r.doc_id: (r.lang_pred, r.score) for r in language_id.identify(odd_docs, net).collect()}
    assert odd[4] == odd[5] == odd[6] == ("und", 0.0)
    assert language_id.identify(no_docs, language_id.fit(no_docs)).count() == 0


def test_quality_of_held_out_documents(data, odd_docs, no_docs):
    docs, labels = data
    model = quality_gam.fit(docs, labels)
    held = quality_gam.score_quality(docs.join(labels.where(quality_gam.is_held_out("doc_id")), "doc_id"), model).collect()
    assert sum(r.predicted == r.quality for r in held) >= 0.95 * len(held)
    assert all(0 <= r.score <= 1 for r in quality_gam.score_quality(odd_docs, model).collect())
    assert quality_gam.score_quality(no_docs, quality_gam.fit(no_docs, labels.limit(0))).count() == 0


def test_license_notices(data, spark, odd_docs, no_docs):
    docs, _ = data
    model = license_scan.fit(docs)
    rows = [(1, "Intro\nReleased under the MIT License."), (2, "The show was released under the new law."), (3, None), (4, "Licensed under CC BY-NC 4.0."), (5, "")]
    found = license_scan.find_notices(spark.createDataFrame(rows, "doc_id long, text string"), model)
    assert {(r.doc_id, r.paragraph, r.family) for r in found.collect()} == {(1, 1, "MIT"), (4, 0, "CC-BY-NC")}
    assert license_scan.find_notices(odd_docs, model).count() == license_scan.find_notices(no_docs, model).count() == 0


def test_license_notices_over_several_lines(data, spark):
    """Usual licence headers as they are wrapped in source files, and one at the end of a long made-up line."""
    mit = """MIT License

Copyright (c) 2020 Some Name

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:"""
    bsd = """Copyright (c) 2020, Some Name

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer."""
    gpl = """/*
 * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version.
 */"""
    rows = [(1, mit), (2, bsd), (3, gpl), (4, f"{prose(1, 300)} {' '.join(mit.split()[7:60])}")]
    found = license_scan.find_notices(spark.createDataFrame(rows, "doc_id long, text string"), license_scan.fit(data[0]))
    assert sorted((r.doc_id, r.paragraph, r.family) for r in found.collect()) == [(1, 4, "MIT"), (2, 2, "BSD"), (3, 1, "GPL"), (4, 0, "MIT")]


def test_scattered_words_are_no_license_notice(data, spark):
    """A long made-up line with every word of the known notices, far apart."""
    notices = " ".join(n for family in license_scan.NOTICES.values() for n in family).split()
    scattered = " ".join(f"{w} {prose(i, 12)}" for i, w in enumerate(notices))
    docs = spark.createDataFrame([(1, scattered)], "doc_id long, text string")
    assert license_scan.find_notices(docs, license_scan.fit(data[0])).count() == 0


def test_pages_with_one_id_keep_their_html(spark, tmp_path):
    """Made-up pages: an id given twice, with other html that an earlier page has too."""
    rows = [(1, "u", "same"), (2, "u", "same"), (2, "v", "other"), (3, "w", "other"), (2, "x", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    archives = warc.write_archives(pages, f"file://{tmp_path}/warc")
    found = {(r.page_id, r.url, r.refers_to, bytes(r.payload).decode() if r.payload is not None else None) for r in warc.read_archives(archives).collect()}
    assert found == {(1, "u", None, "same"), (2, "u", 1, None), (2, "v", None, "other"), (3, "w", 2, None), (2, "x", None, "")}


def test_archive_cut_at_every_byte():
    """The cut archives are made up for the test."""
    records = [warc.record_bytes(i, "u", b"text %d" % i, None) for i in range(2)]
    whole, ends = b"".join(records), {0, len(records[0])}
    assert len(list(warc.members([whole]))) == 2
    for cut in set(range(len(whole))) - ends:
        with pytest.raises(ValueError):
            list(warc.members([whole[:cut]]))


def test_samples_of_huge_tables_are_not_empty():
    """The share of a sample of 300 among ten billion rows, as a part of all hashes."""
    for share in (300 / 1e10, 0.25, 1.0):
        assert (common.sample_limit(share) + 2**63) / 2**64 == pytest.approx(share, rel=1e-6)


def test_languages_are_learned_from_whole_texts(spark):
    """Made-up texts that begin alike and differ after 30,000 characters."""
    same = "zz " * 10_000
    rows = [(i, "en" if i % 2 else "fr", same + ("the and with " if i % 2 else "les avec dans ") * 8_000) for i in range(24)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    tests = spark.createDataFrame([(100, "the and with the"), (101, "les avec dans les")], "doc_id long, text string")
    found = language_id.identify(tests, language_id.fit(docs)).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {100: "en", 101: "fr"}
