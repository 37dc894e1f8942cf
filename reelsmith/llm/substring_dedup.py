"""Removal of passages that occur earlier in the corpus.

Every window of a fixed number of words gets a Rabin-Karp hash.  The hashes are shuffled by
value, so that one task sees all occurrences of a window and keeps the first of them; the
positions of the others go back to their documents, where they merge into maximal intervals.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .packed import bucket_count, bucket_slices, expand_all, squeeze
from .words import hash_windows, hash_words, pieces, split_words

WINDOW = 20

#: Text whose windows one task compares at once, and text of the documents that it rewrites at once.
WINDOW_TEXT_BYTES, DOCUMENT_TEXT_BYTES = 16 << 20, 4 << 20

_WINDOW_ROWS = "bucket int, hash binary, start binary, doc_id binary, twin binary, windows binary"
_REPEAT_ROWS = "part int, doc_id binary, twin binary, start binary"
_RESULT = "doc_id long, n_words long, n_removed long, removed array<struct<start:long,end:long>>, kept_text string"


def _windows(batches: Iterator[pa.RecordBatch], length: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """For each piece of text and bucket of hash values: the windows' hashes and where they start."""
    shift = np.uint64(64 - (buckets.bit_length() - 1))
    for piece in pieces(batches, "text"):
        words = split_words(piece["text"])
        hashes = hash_windows(hash_words(words), length)
        text = words.text_of_word()[: len(hashes)]
        whole = np.flatnonzero(np.arange(len(hashes)) + length <= words.first[text + 1])
        hashes, text, start = hashes[whole], text[whole], whole - words.first[text[whole]]
        ids, twins = np.array(piece["doc_id"]), np.array(piece["twin"])
        order, bounds = bucket_slices((hashes >> shift).astype(np.int64), buckets)
        # The bucket tells the highest bits; 56 more bits are kept of each hash.
        hashes &= np.uint64((1 << 56) - 1)
        rows = []
        for bucket, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
            if lo < hi:
                at = order[lo:hi]
                texts, windows = np.unique(text[at], return_counts=True)
                steps = np.diff(start[at], prepend=0).astype(np.int32)
                rows.append((bucket, *map(squeeze, (hashes[at], steps, ids[texts], twins[texts], windows.astype(np.int32)))))
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(zip(*rows) if rows else [[]] * 6, [pa.int32(), *[pa.binary()] * 5])],
            ["bucket", "hash", "start", "doc_id", "twin", "windows"])


def _repeats(table: pa.Table, parts: int) -> pa.Table:
    """Where the windows of one bucket start that also start earlier in the corpus."""
    hashes = expand_all(table["hash"], np.uint64)
    start = np.concatenate([np.cumsum(expand_all([blob], np.int32), dtype=np.int64) for blob in table["start"]])
    windows = expand_all(table["windows"], np.int32)
    ids, twins = (np.repeat(expand_all(table[name], np.int64), windows) for name in ("doc_id", "twin"))
    order = np.argsort(hashes)
    ordered = hashes[order]
    same = ordered[1:] == ordered[:-1]
    order = order[np.append(same, False) | np.append(False, same)]
    order = order[np.lexsort((start[order], twins[order], ids[order], hashes[order]))]
    # A window is a repeat unless it is the first of its hash, or is that very window in a repeated row.
    new = np.append(True, hashes[order][1:] != hashes[order][:-1])[: len(order)]
    first = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    order = order[(ids[order] != ids[first]) | (twins[order] != twins[first]) | (start[order] != start[first])]
    by_part, bounds = bucket_slices(twins[order] % parts, parts)
    rows = [(part, *(squeeze(values[order[by_part[lo:hi]]]) for values in (ids, twins, start)))
            for part, (lo, hi) in enumerate(zip(bounds, bounds[1:])) if lo < hi]
    return pa.table([pa.array(column, kind) for column, kind in zip(zip(*rows) if rows else [[]] * 4, [pa.int32(), *[pa.binary()] * 3])],
                    ["part", "doc_id", "twin", "start"])


def _rewrite(docs: pa.Table, repeats: pa.Table, length: int) -> pa.Table:
    """Cut the words that repeated windows cover out of some documents."""
    ids, twins, start = (expand_all(repeats[name], np.int64) for name in ("doc_id", "twin", "start"))
    order = np.lexsort((start, twins, ids))
    ids, twins, start = ids[order], twins[order], start[order]
    new = np.flatnonzero(np.append(True, (np.diff(ids) != 0) | (np.diff(twins) != 0))[: len(ids)])
    found = {key: span for *key_parts, span in zip(ids[new], twins[new], np.split(start, new[1:])) for key in [tuple(key_parts)]}
    rows = []
    for doc_id, key, twin, text in zip(*(docs[name].to_pylist() for name in ("doc_id", "key", "twin", "text"))):
        words = (text or "").encode().split()
        at = found.get((key, twin), start[:0])
        gaps = np.flatnonzero(np.diff(at) > length)
        begins, ends = at[np.append(0, gaps + 1)[: len(at)]], at[np.append(gaps, len(at) - 1)[: len(at)]] + length
        keep = np.ones(len(words), bool)
        for begin, end in zip(begins, ends):
            keep[begin:end] = False
        rows.append((doc_id, len(words), len(words) - int(keep.sum()),
                     [{"start": b, "end": e} for b, e in zip(begins.tolist(), ends.tolist())],
                     b" ".join(compress(words, keep.tolist())).decode()))
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    return pa.table([pa.array(column, kind) for column, kind in zip(zip(*rows), [pa.int64(), pa.int64(), pa.int64(), span, pa.string()])],
                    ["doc_id", "n_words", "n_removed", "removed", "kept_text"])


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove each word covered by a window of ``window`` words that also starts earlier.

    Earlier means in a document with a smaller ``doc_id``, or further to the front of the same
    one.  Windows are judged on the input, not on what is left of it.  Returns one row per row
    of ``docs``: ``doc_id``, ``n_words``, ``n_removed``, ``removed`` (maximal intervals of word
    positions, the end excluded) and ``kept_text`` (kept words joined by one space).

    Words are runs of anything but ASCII white space.  A null text has none and gives an empty
    one.  A null ``doc_id`` counts as smaller than any other.  Rows with the same ``doc_id`` and
    different texts are ordered by a hash of the text; a row repeated as a whole counts once and
    each of its rows gets the same result.  Other columns are ignored.

    Two different windows share a hash with a probability of about one in 2**60.
    """
    docs = docs.select(
        "doc_id", "text", F.coalesce("doc_id", F.lit(-(1 << 63))).alias("key"),
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 32)).alias("twin"))
    buckets = bucket_count(docs, "text", WINDOW_TEXT_BYTES)
    parts = max(16, buckets * WINDOW_TEXT_BYTES // DOCUMENT_TEXT_BYTES)
    windows = docs.select(F.col("key").alias("doc_id"), "twin", "text").mapInArrow(
        lambda batches: _windows(batches, window, buckets), _WINDOW_ROWS)
    repeats = windows.groupBy("bucket").applyInArrow(lambda table: _repeats(table, parts), _REPEAT_ROWS)
    return docs.withColumn("part", (F.col("twin") % parts).cast("int")).groupBy("part").cogroup(
        repeats.groupBy("part")).applyInArrow(lambda some, found: _rewrite(some, found, window), _RESULT)


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Digest of what is left of every document without the 20-word passages seen earlier."""
    kept = remove_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"), "removed")
