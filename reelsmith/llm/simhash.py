"""Near-duplicate documents by SimHash fingerprints.

A fingerprint's 64 bits are cut into blocks.  Two fingerprints that differ in few bits agree
in some of the blocks, so it is enough to compare fingerprints that share those; the Hamming
distance is then checked exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import materialize
from .components import connected_components

SHINGLE_WORDS, MAX_BITS = 3, 3

#: Blocks on which close fingerprints must agree; more make the groups to compare smaller.
SHARED_BLOCKS = 3

_SEED = 42


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's shingles, repeats included, as a signed 64-bit number; 0 without words.

    A to Z are lower-cased; words are parted by ASCII white space.  A bit is 1 if it is set in
    over half of the shingles' XXH64 values.  A text of fewer words is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, shingle = b" ".join(words), min(shingle, len(words))
    bounds = np.cumsum([0, *map(len, words)]) + np.arange(len(words) + 1)
    starts, ends = bounds[: len(words) - shingle + 1].tolist(), (bounds[shingle:] - 1).tolist()
    ones = np.zeros(64, np.int64)
    for at in range(0, len(starts), 1 << 16):  # bounds the memory that a very long text takes
        some = zip(starts[at : at + (1 << 16)], ends[at : at + (1 << 16)])
        hashes = b"".join([xxhash.xxh64_digest(joined[start:end], _SEED) for start, end in some])
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big", signed=True)


def with_fingerprint(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with the column ``fingerprint`` of the whole ``text``."""

    @F.pandas_udf("long")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for some in texts:
            yield pd.Series([fingerprint(text, shingle) for text in some], dtype="int64")

    return docs.withColumn("fingerprint", of("text"))


def block_masks(max_bits: int) -> list[int]:
    """Masks of which at least one hides every difference of two fingerprints at most ``max_bits`` apart."""
    bounds = np.linspace(0, 64, max_bits + SHARED_BLOCKS + 1).astype(int).tolist()
    blocks = [(1 << hi) - (1 << lo) for lo, hi in zip(bounds, bounds[1:])]
    masks = [sum(some) for some in combinations(blocks, SHARED_BLOCKS)]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def _link_group(prints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, int]]:
    """Fingerprints found from a common start by steps of at most ``max_bits`` bits, with that start.

    Each fingerprint is compared only with those not yet found, so a dense group takes few rounds.
    """
    left = prints
    while len(left) > 1:
        start, left, found = left[0], left[1:], []
        waiting = [start]
        while waiting and len(left):
            near = np.bitwise_count(left ^ waiting.pop()) <= max_bits
            if near.any():
                found.append(left[near])
                waiting.extend(left[near])
                left = left[~near]
        if found:
            yield np.concatenate(found), start


def _links(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links that connect the close fingerprints of each block value; rows come sorted by that value."""
    keys, prints = np.empty(0, np.int64), np.empty(0, np.uint64)

    def linked(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        bounds = np.append(np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)]), len(keys))
        a, b = [np.empty(0, np.uint64)], [np.empty(0, np.uint64)]
        for i in np.flatnonzero(np.diff(bounds) > 1):
            for found, start in _link_group(prints[bounds[i] : bounds[i + 1]], max_bits):
                a.append(found)
                b.append(np.full(len(found), start))
        return pa.RecordBatch.from_arrays([np.concatenate(a).view(np.int64), np.concatenate(b).view(np.int64)], ["a", "b"])

    for batch in batches:
        keys = np.concatenate([keys, np.array(batch["block"])])
        prints = np.concatenate([prints, np.array(batch["fingerprint"]).view(np.uint64)])
        if len(keys):
            whole = np.searchsorted(keys, keys[-1])  # the last group may go on in the next batch
            yield linked(keys[:whole], prints[:whole])
            keys, prints = keys[whole:], prints[whole:]
    yield linked(keys, prints)


def close_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints at most ``max_bits`` bits apart.

    Not every close pair gets a link of its own, but each is joined by links of close pairs.
    """
    blocks = F.explode(F.array(*[
        F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(mask).cast("long")))
        for i, mask in enumerate(block_masks(max_bits))]))
    return (prints.select("fingerprint", blocks.alias("block")).repartition("block").sortWithinPartitions("block")
            .mapInArrow(lambda batches: _links(batches, max_bits), "a long, b long"))


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row of ``docs``.

    Documents link when their fingerprints differ in at most ``max_bits`` bits; ``component_id``
    is the smallest ``doc_id`` reachable over links, a document's own included.

    Equal fingerprints are joined before any comparison, so exact copies cost nothing there.
    Null and blank texts have the fingerprint 0 and link like any others.  Null ids are passed
    over when the smallest is taken.  Repeated rows are returned as often as they occur.
    """
    docs = materialize(with_fingerprint(docs.select("doc_id", "text"), shingle).drop("text"))
    prints = materialize(docs.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    groups = connected_components(close_fingerprints(prints, max_bits)).withColumnRenamed("node", "fingerprint")
    named = prints.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    firsts = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = materialize(named.join(firsts, "component").select("fingerprint", "component_id"))
    return docs.join(found, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    found = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
