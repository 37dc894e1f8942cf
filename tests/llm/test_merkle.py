"""The Merkle manifest against a version that builds the whole tree in memory."""

from hashlib import sha256

import pytest
from corpora import documents
from pyspark.sql import functions as F

from reelsmith.llm import merkle


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    values = (row.doc_id, row.source, row.lang, row.n_chars, row.text)
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes):
    """Root of some digests, and the siblings that each of them meets on the way up."""
    proofs, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i in range(0, len(nodes) - 1, 2):
            for below, sibling in ((members[i], nodes[i + 1]), (members[i + 1], nodes[i])):
                for m in below:
                    proofs[m].append(sibling)
        members = [sum(members[i : i + 2], []) for i in range(0, len(nodes), 2)]
        nodes = [digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], proofs


def expected(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: (r.doc_id is not None, r.doc_id, leaf(r))):
        groups.setdefault(row.lang, []).append(leaf(row))
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = [tree(groups[name]) for name in names]
    root, tops = tree([subroot for subroot, _ in trees])
    return sorted((one, subroot, root, "".join(proof + top)) for name, (subroot, proofs), top in zip(names, trees, tops)
                  for one, proof in zip(groups[name], proofs))


@pytest.mark.parametrize("levels", [1, 3, 12])
def test_roots_and_witnesses_equal_those_of_the_whole_tree(spark, levels):
    docs = documents(spark, root="clash", pos=1).withColumn(
        "lang", F.when(F.col("doc_id") % 9 == 0, None).when(F.col("doc_id") == 7, "fr").otherwise("en"))
    docs = docs.unionByName(docs.where("doc_id < 4")).withColumn(
        "leaf", merkle.leaf_digest("doc_id", "source", "lang", "n_chars", "text"))
    got = merkle.manifest(docs, "lang", "doc_id", levels).withColumn(
        "folded", merkle.folded_root(F.col("leaf"), F.col("siblings"), F.col("path"))).collect()
    assert sorted((r.leaf, r.subroot, r.root, "".join(r.siblings)) for r in got) == expected(docs.collect())
    assert all(r.folded == r.root and r.pos == 1 for r in got)


def test_a_changed_leaf_gives_another_root(spark):
    docs = documents(spark, ["a", "b", "c"]).withColumn("leaf", merkle.leaf_digest("text"))
    proofs = merkle.manifest(docs, "lang", "doc_id")
    folded = proofs.select("root", merkle.folded_root(merkle.leaf_digest(F.lit("x")), F.col("siblings"), F.col("path")).alias("folded"))
    assert all(r.root != r.folded for r in folded.collect())


def test_no_rows_and_a_single_row(spark):
    docs = documents(spark, ["a"]).withColumn("leaf", merkle.leaf_digest("text"))
    assert merkle.manifest(docs.limit(0), "lang", "doc_id").count() == 0
    only = merkle.manifest(docs, "lang", "doc_id").first()
    assert only.leaf == only.subroot == only.root and only.siblings == []


def test_verified_documents_finds_exactly_the_altered_ones(spark, tmp_path):
    documents(spark).write.parquet(str(tmp_path / "documents.parquet"))
    got = merkle.verified_documents(spark, str(tmp_path))
    assert got.where("verified = (crc32(cast(doc_id AS string)) % 7 = 0)").count() == 0
    assert {r.proof_sha256 for r in got.collect()} == {digest(proof) for *_, proof in expected(documents(spark).collect())}
