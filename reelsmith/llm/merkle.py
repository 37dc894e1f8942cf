"""Merkle manifest of a dataset: one root for all rows, and a witness for each row.

Rows become leaves of one tree per group, and the groups' roots are the leaves of a last tree.
Leaves are appended one by one to blocks of a fixed size.  Every open subtree of a block keeps a
partial witness, which grows whenever a sibling is completed.  The finished blocks' roots are
then appended to further blocks in the same way, until each tree has one root.  So no task ever
sees more than one block, and the number of passes follows the logarithm of the number of rows.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from ..operators.genres import sequential_ids
from ..operators.joins import materialize, null_safe_on, stored

#: A block has two to the power of this many leaves.
BLOCK_LEVELS = 12


def leaf_digest(*columns: Column | str) -> Column:
    """SHA-256 of several values, each as its length in bytes, a colon and its text; `-` for null.

    The lengths keep the limits between values apart, so different rows never read the same.
    """
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]), 256)


class OpenBlock:
    """Subtrees of the digests appended so far; ``siblings[level, i]`` is leaf i's witness at that level.

    A node without a sibling has an empty one there.
    """

    def __init__(self, capacity: int, height: int):
        self.height, self.size = height, 0
        self.siblings = np.zeros((height, capacity), "S64")
        self._open: list[tuple[int, int, bytes]] = []  # level, first leaf and digest, highest level first

    def _join(self, level: int, first: int, digest: bytes) -> tuple[int, bytes]:
        """Complete the open subtree of this level with its right sibling, and extend both witnesses."""
        _, left_first, left = self._open.pop()
        self.siblings[level, left_first:first] = digest
        self.siblings[level, first : self.size] = left
        return left_first, sha256(left + digest).hexdigest().encode()

    def append(self, digest: bytes) -> None:
        level, first = 0, self.size
        self.size += 1
        while self._open and self._open[-1][0] == level:
            first, digest = self._join(level, first, digest)
            level += 1
        self._open.append((level, first, digest))

    def close(self) -> bytes:
        """Root of the block; last nodes without a sibling are hashed alone."""
        level, first, digest = self._open.pop()
        while level < self.height:
            if self._open and self._open[-1][0] == level:
                first, digest = self._join(level, first, digest)
            else:
                digest = sha256(digest).hexdigest().encode()
            level += 1
        return digest


def _fill_block(nodes: pa.Table, levels: int) -> pa.Table:
    """Append the nodes of one block in order; its root goes to the row of the first node."""
    nodes = nodes.sort_by("pos")
    size = nodes["tree_size"][0].as_py()
    block = OpenBlock(len(nodes), levels if size > 1 << levels else (size - 1).bit_length())
    for digest in nodes["digest"].to_pylist():
        block.append(digest.encode())
    root = block.close().decode()
    offsets = np.arange(len(nodes) + 1, dtype=np.int32) * block.height
    siblings = pa.ListArray.from_arrays(offsets, pa.array(block.siblings.T.ravel().tolist(), pa.binary()).cast(pa.string()))
    return (nodes.append_column("siblings", siblings)
            .append_column("block_root", pa.array([root] + [None] * (len(nodes) - 1), pa.string())))


def witnesses(nodes: DataFrame, levels: int = BLOCK_LEVELS) -> DataFrame:
    """``nodes`` with ``siblings``, ``path`` and ``tree_root``.

    ``nodes`` has the columns ``tree``, ``tree_size`` (nodes in the tree), ``pos`` (from 0 on)
    and ``digest``; others are kept.  ``siblings`` holds the sibling on each level from the leaf
    up, empty where there is none; bit i of ``path`` is 1 if the sibling on level i stands left.
    """
    block = F.shiftright("pos", levels)
    schema = StructType([*nodes.schema, StructField("siblings", ArrayType(StringType())), StructField("block_root", StringType())])
    filled = materialize(nodes.groupBy("tree", block).applyInArrow(lambda key, table: _fill_block(table, levels), schema))
    roots = filled.where("block_root IS NOT NULL").select(
        "tree", F.shiftright(F.col("tree_size") + F.lit((1 << levels) - 1), levels).alias("tree_size"),
        block.alias("pos"), F.col("block_root").alias("digest"))
    if roots.where("tree_size > 1").isEmpty():
        above = roots.select("tree", "pos", F.array().cast("array<string>").alias("more"), F.lit(0).cast("long").alias("turns"),
                             F.col("digest").alias("tree_root"))
    else:
        above = witnesses(roots, levels).select(
            "tree", "pos", F.col("siblings").alias("more"), F.col("path").alias("turns"), "tree_root")
    above = stored(above.select(F.col("tree").alias("above_tree"), F.col("pos").alias("above_pos"), "more", "turns", "tree_root"))
    path = F.col("pos") % (1 << levels) + F.col("turns") * F.expr("shiftleft(1L, size(siblings))")
    joined = filled.join(above, (F.col("tree") == F.col("above_tree")) & (block == F.col("above_pos")))
    return joined.select(*nodes.columns, F.concat("siblings", "more").alias("siblings"), path.alias("path"), "tree_root")


def manifest(rows: DataFrame, group: str, order: str, levels: int = BLOCK_LEVELS) -> DataFrame:
    """``rows`` with ``subroot``, ``root``, ``siblings`` and ``path``, for rows with a digest in ``leaf``.

    Rows with the same value of ``group`` form a tree, ordered by ``order`` and then by ``leaf``;
    nulls come first and form a tree of their own.  The trees' roots, ordered by ``group``, form
    the tree of the whole dataset.  Two nodes each are hashed together, a single last one alone.
    Repeated rows are leaves of their own.  No rows give no tree.  Other columns are kept; only
    those with the names of the four new ones are replaced.
    """
    columns = [name for name in rows.columns if name not in ("subroot", "root", "siblings", "path")]
    rows = rows.select(F.struct(*columns).alias("row"), F.col(group).alias("group"), F.col(order).alias("order"), "leaf")
    numbered = materialize(sequential_ids(rows, ["group", "order", "leaf"], "number", 0))
    groups = numbered.groupBy("group").agg(F.min("number").alias("tree"), F.count("*").alias("tree_size"))
    groups = stored(sequential_ids(groups, ["group"], "rank", 0).withColumnRenamed("group", "name"))
    leaves = numbered.join(groups, null_safe_on(numbered, groups, [("group", "name")])).select(
        "row", "rank", "tree", "tree_size", (F.col("number") - F.col("tree")).alias("pos"), F.col("leaf").alias("digest"))
    leaves = materialize(witnesses(leaves, levels))
    subroots = leaves.where("pos = 0").select(
        F.lit(0).cast("long").alias("tree"), F.lit(groups.count()).cast("long").alias("tree_size"),
        F.col("rank").alias("pos"), F.col("tree_root").alias("digest"))
    tops = stored(witnesses(subroots, levels).select(
        F.col("pos").alias("rank"), F.col("siblings").alias("more"), F.col("path").alias("turns"), F.col("tree_root").alias("root")))
    path = F.col("path") + F.col("turns") * F.expr("shiftleft(1L, size(siblings))")
    return leaves.join(tops, "rank").select(
        "row.*", F.col("tree_root").alias("subroot"), "root", F.concat("siblings", "more").alias("siblings"), path.alias("path"))


def folded_root(leaf: Column, siblings: Column, path: Column) -> Column:
    """Root that follows from a leaf and its witness; equal to the true one only for the true leaf."""

    def up(node: Column, sibling: Column) -> Column:
        pair = F.when(node["path"] % 2 == 1, F.concat(sibling, node["digest"])).otherwise(F.concat(node["digest"], sibling))
        return F.struct(F.sha2(pair, 256).alias("digest"), F.shiftright(node["path"], 1).alias("path"))

    return F.aggregate(siblings, F.struct(leaf.alias("digest"), path.alias("path")), up, lambda node: node["digest"])


def verified_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Leaf, roots and proof of every document, and whether its proof still holds after tampering.

    About every seventh document, chosen by the CRC-32 of its id, is checked with a changed length.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    altered = leaf_digest("doc_id", "source", "lang", F.col("n_chars") + 1, "text")
    chosen = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    leaves = materialize(docs.select(
        "doc_id", "lang", leaf_digest(*fields).alias("leaf"), F.when(chosen, altered).alias("altered")))
    proofs = manifest(leaves, "lang", "doc_id")
    folded = folded_root(F.coalesce("altered", "leaf"), F.col("siblings"), F.col("path"))
    return proofs.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(F.array_join("siblings", ""), 256).alias("proof_sha256"),
        folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
