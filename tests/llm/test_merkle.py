"""Merkle manifest against a plain version that hashes level by level."""

import hashlib
from itertools import groupby

from pyspark.sql import functions as F

from telcolens.llm import merkle


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf_of(*values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(leaves):
    """Root, and every leaf's siblings."""
    proofs, groups = [[] for _ in leaves], [[i] for i in range(len(leaves))]
    while len(leaves) > 1:
        for at in range(0, len(leaves) - 1, 2):
            for here, other in ((at, at + 1), (at + 1, at)):
                for i in groups[here]:
                    proofs[i].append(leaves[other])
        leaves = [digest(*leaves[i : i + 2]) for i in range(0, len(leaves), 2)]
        groups = [sum(groups[i : i + 2], []) for i in range(0, len(groups), 2)]
    return leaves[0], proofs


def expected(rows):
    """(doc_id, leaf, subroot, root, siblings) of every (doc_id, lang, text)."""
    rows = sorted(((r[1] or "").encode(), r[1] is not None, r[0], leaf_of(*r)) for r in rows)
    trees = [list(g) for _, g in groupby(rows, key=lambda r: (r[1], r[0]))]
    below = [tree([r[3] for r in t]) for t in sorted(trees, key=lambda t: (t[0][1], t[0][0]))]
    trees.sort(key=lambda t: (t[0][1], t[0][0]))
    root, above = tree([subroot for subroot, _ in below])
    return sorted(
        (row[2], row[3], subroot, root, digest(*proof, *over))
        for rows, (subroot, proofs), over in zip(trees, below, above, strict=True) for row, proof in zip(rows, proofs, strict=True)
    )


def test_manifest_matches_level_by_level_hashing(spark):
    sizes = {"en": 77, "é": 1, None: 4, "": 3, "de": 8, "fr": 65}
    rows = [(i * 10 + k, lang, None if i % 9 == 0 else f"text {i}") for k, (lang, n) in enumerate(sizes.items()) for i in range(n)]
    rows += [rows[5]] * 2 + [(10**17 + 1, "en", "")]
    table = spark.createDataFrame(rows, "doc_id long, lang string, text string").repartition(5)
    signed = table.select("doc_id", "lang", merkle.row_digest(["doc_id", "lang", "text"]).alias("leaf"), F.lit("other").alias("root"))
    found = merkle.manifest(signed, "lang", ["doc_id"], levels=2).withColumn("siblings", merkle.siblings_digest()).cache()
    assert sorted((r.doc_id, r.leaf, r.subroot, r.root, r.siblings) for r in found.collect()) == expected(rows)
    assert found.where(merkle.folded_root("leaf") != F.col("root")).count() == 0
    assert found.where(merkle.folded_root(F.sha2("leaf", 256)) == F.col("root")).count() == 0
    larger = merkle.manifest(signed, "lang", ["doc_id"]).first()
    assert larger.root == found.first().root


def test_tables_of_one_row_and_none(spark, no_docs):
    one = spark.createDataFrame([(None, None, leaf_of(None))], "doc_id long, lang string, leaf string")
    assert [(r.subroot, r.root, r.proof) for r in merkle.manifest(one, "lang", ["doc_id"]).collect()] == [(leaf_of(None), leaf_of(None), [])]
    assert merkle.manifest(no_docs.select("doc_id", "lang", F.col("text").alias("leaf")), "lang", ["doc_id"]).count() == 0
