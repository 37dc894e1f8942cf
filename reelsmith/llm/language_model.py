"""Perplexity scores from a hierarchical Pitman-Yor model that is trained on the corpus itself.

The model predicts a token from the one before it.  Every preceding token is a context with a
restaurant of its own; all of them share one parent restaurant.

Pairs of context and word are dealt out over a square of cells: the context's hash chooses the
row and the word's hash the column.  So the pairs of a very frequent context are spread over a
row by word, and those of a very frequent word over a column by context.  A cell seats the
customers of its pairs.  The totals of contexts and words are summed per row and per column, and
sent back to the cells for the next round.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import materialize
from ..session import checkpoint_root
from .packed import bucket_slices, expand, expand_all, squeeze
from .seating import draw_tables, expected_tables
from .words import hash_words, pieces, split_words

DISCOUNT, STRENGTH = 0.75, 1.0

#: Gibbs rounds; in each, all customers of all restaurants are seated anew.
ROUNDS = 2

#: Text of the tokens that one cell holds, and the least number of rows and columns.
CELL_TEXT_BYTES, LEAST_SIDE = 16 << 20, 4

#: Text whose pairs are sent together; the more, the fewer pairs are sent twice.
PIECE_TEXT_BYTES = 8 << 20

#: Hash of the token that ends every text; the first word of a text follows it.
END = np.uint64(0xE4D0F7E87)

#: Contexts are told apart by this many bits of their hashes, words by all 64.
CONTEXT_BITS = np.uint64((1 << 48) - 1)

_PIECE_ROWS = "cell int, word binary, pairs binary, context binary, tokens binary, doc binary, row_key binary, training binary"
_CELL_ROWS = "cell int, word binary, pairs binary, context binary, pair_context binary, n binary, tokens binary, doc binary, row_key binary"
_TOTAL_ROWS = "line int, cell int, name binary, n binary, tables binary"
_SHARE_ROWS = "line int, cell int, mass binary, n binary, customers long, tables long, tokens long, types long"
_SCORE_ROWS = "bucket int, row_key binary, n_tokens binary, n_known binary, base binary, score binary"
_DOCUMENT_ROWS = "row_key long, n_tokens long, n_known long, base double, score double"


@dataclass
class Parent:
    """Totals of the parent restaurant: its customers and tables, and all training tokens and different ones."""

    customers: int
    tables: int
    tokens: int
    types: int

    def opening(self) -> float:
        """Weight of a new table for any one word."""
        return (STRENGTH + DISCOUNT * self.tables) / (self.types + 1)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, each text followed by its end, and the text of each token."""
    words = split_words(texts, lower=True)
    hashes = np.insert(hash_words(words), words.first[1:], END)
    return hashes, np.repeat(np.arange(len(texts)), np.diff(words.first) + 1)


def _names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def _table(rows: list[tuple], schema: str) -> pa.Table:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    return pa.table([pa.array([row[i] for row in rows], kinds[field.split()[1]]) for i, field in enumerate(schema.split(", "))],
                    _names(schema))


def _starts(*keys: np.ndarray) -> np.ndarray:
    """Where a new combination of ``keys`` begins."""
    changes = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(np.append(True, changes)[: len(keys[0])])


def _deal_pairs(batches: Iterator[pa.RecordBatch], side: int) -> Iterator[pa.RecordBatch]:
    """Send each pair of context and word to its cell, once for a piece of text, with the documents that hold it."""
    for piece in pieces(batches, "text", PIECE_TEXT_BYTES):
        keys, training = np.array(piece["row_key"]), np.array(piece["training"].cast(pa.int8()))
        words, text = _tokens(piece["text"])
        contexts = np.append(END, words[:-1])[: len(words)] & CONTEXT_BITS
        order = np.lexsort((contexts, words))
        words, contexts, text = words[order], contexts[order], text[order]
        cells = (contexts % np.uint64(side)) * np.uint64(side) + words % np.uint64(side)
        # All names in a cell leave the same remainder, so the quotients tell them apart in fewer bits.
        words, contexts = words // np.uint64(side), contexts // np.uint64(side)
        order, bounds = bucket_slices(cells, side * side)
        rows = []
        for cell, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
            if lo < hi:
                word, context = words[order[lo:hi]], contexts[order[lo:hi]]
                docs, doc = np.unique(text[order[lo:hi]], return_inverse=True)
                pair = _starts(word, context)
                name = _starts(word[pair])
                rows.append((cell, *map(squeeze, (
                    word[pair][name], np.diff(name, append=len(pair)), context[pair], np.diff(pair, append=hi - lo),
                    doc.astype(np.int32), keys[docs], training[docs]))))
        yield from _table(rows, _PIECE_ROWS).to_batches()


def _merge_pairs(table: pa.Table) -> pa.Table:
    """One row with all pairs of a cell, how often each occurs in training texts, and the documents of its tokens."""
    words = np.repeat(expand_all(table["word"], np.uint64), expand_all(table["pairs"], np.int64))
    contexts, tokens = expand_all(table["context"], np.uint64), expand_all(table["tokens"], np.int64)
    keys = [expand(blob.as_py(), np.int64) for blob in table["row_key"]]
    docs = np.concatenate([expand(blob.as_py(), np.int32) + first for blob, first in zip(
        table["doc"], np.cumsum([0, *map(len, keys)]))])
    training = expand_all(table["training"], np.int8)[docs]
    keys, place = np.unique(np.concatenate(keys), return_inverse=True)
    context_names, contexts = np.unique(contexts, return_inverse=True)
    order = np.lexsort((contexts, words))
    pair = _starts(words[order], contexts[order])
    number = np.empty(len(order), np.int64)
    number[order] = np.repeat(np.arange(len(pair)), np.diff(pair, append=len(order)))
    words, contexts = words[order[pair]], contexts[order[pair]]
    number = np.repeat(number, tokens)
    name, by_pair = _starts(words), np.argsort(number, kind="stable")
    return _table([(table["cell"][0].as_py(), *map(squeeze, (
        words[name], np.diff(name, append=len(words)), context_names, contexts.astype(np.int32),
        np.bincount(number, training, len(words)).astype(np.int64), np.bincount(number, minlength=len(words)),
        place[docs][by_pair].astype(np.int32), keys)))], _CELL_ROWS)


@dataclass
class Cell:
    """Pairs of one cell: the places of word and context among the cell's names, and the number of customers."""

    number: int
    names: tuple[np.ndarray, np.ndarray]
    word: np.ndarray
    context: np.ndarray
    n: np.ndarray

    @classmethod
    def read(cls, row: dict) -> Cell:
        names = expand(row["word"], np.uint64), expand(row["context"], np.uint64)
        return cls(row["cell"], names, np.repeat(np.arange(len(names[0])), expand(row["pairs"], np.int64)),
                   expand(row["pair_context"], np.int32), expand(row["n"], np.int64))

    def totals(self, tables: np.ndarray, side: int) -> pa.Table:
        """Customers and tables of each word, for the cell's column, and of each context, for its row."""
        lines = self.number % side, side + self.number // side
        return _table([(line, self.number, squeeze(names), *(squeeze(np.bincount(at, x, len(names)).astype(np.int64)) for x in (self.n, tables)))
                       for line, names, at in zip(lines, self.names, (self.word, self.context))], _TOTAL_ROWS)

    def weights(self, shares: pa.Table, parent: Parent, side: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each pair the weight of a new table and the customers in its context; for each word its training tokens."""
        words, contexts = sorted(shares.to_pylist(), key=lambda row: row["line"])
        likely = (expand(words["mass"], np.float64) + parent.opening()) / (STRENGTH + parent.customers)
        opening = (STRENGTH + DISCOUNT * expand(contexts["mass"], np.float64))[self.context] * likely[self.word]
        return opening, expand(contexts["n"], np.int64)[self.context], expand(words["n"], np.int64)


def _first_totals(batches: Iterator[pa.RecordBatch], side: int) -> Iterator[pa.RecordBatch]:
    """Totals when all customers of a pair share one table."""
    for batch in batches:
        for row in batch.to_pylist():
            cell = Cell.read(row)
            yield from cell.totals(np.minimum(cell.n, 1), side).to_batches()


def _seat(pairs: pa.Table, shares: pa.Table, parent: Parent, side: int, seed: int) -> pa.Table:
    """Seat all customers of a cell anew."""
    cell = Cell.read(pairs.to_pylist()[0])
    opening, _, _ = cell.weights(shares, parent, side)
    return cell.totals(draw_tables(cell.n, opening, DISCOUNT, np.random.default_rng([seed, cell.number])), side)


def _share(table: pa.Table, parent: Parent | None, side: int, seed: int) -> pa.Table:
    """Sum the totals of one line of cells and tell each of its cells those of its own names.

    Tables of the contexts are the customers of the parent, who are seated here.
    """
    line = table["line"][0].as_py()
    names = [expand(blob.as_py(), np.uint64) for blob in table["name"]]
    known, place = np.unique(np.concatenate(names), return_inverse=True)
    n, mass = (np.bincount(place, expand_all(table[column], np.int64), len(known)).astype(np.int64) for column in ("n", "tables"))
    sums = (0, 0, 0, 0)
    if line < side:
        tables = np.minimum(mass, 1) if parent is None else draw_tables(
            mass, np.full(len(mass), parent.opening()), DISCOUNT, np.random.default_rng([seed, line]))
        sums = tuple(int(x) for x in (mass.sum(), tables.sum(), n.sum(), (n > 0).sum()))
        mass = mass - DISCOUNT * tables
    places = np.split(place, np.cumsum([len(some) for some in names])[:-1])
    return _table([(line, cell, squeeze(mass[at].astype(np.float64)), squeeze(n[at]), *(sums if i == 0 else (0, 0, 0, 0)))
                   for i, (cell, at) in enumerate(zip(table["cell"].to_pylist(), places))], _SHARE_ROWS)


def _score(pairs: pa.Table, shares: pa.Table, parent: Parent, side: int, buckets: int) -> pa.Table:
    """Sums over each document's tokens in one cell, packed by the documents' keys.

    A pair's probability is the mean over all seatings of its customers.
    """
    row = pairs.to_pylist()[0]
    cell = Cell.read(row)
    opening, eaters, counts = cell.weights(shares, parent, side)
    score = np.log10((cell.n - DISCOUNT * expected_tables(cell.n, opening, DISCOUNT) + opening) / (STRENGTH + eaters))
    keys, docs = expand(row["row_key"], np.int64), expand(row["doc"], np.int32)
    tokens, count = expand(row["tokens"], np.int64), counts[cell.word]
    sums = [np.bincount(docs, np.repeat(x, tokens), len(keys)) for x in (np.ones(len(count)), count > 0, np.log10(count + 1), score)]
    order, bounds = bucket_slices(keys % buckets, buckets)
    kinds = np.int32, np.int32, np.float64, np.float32
    return _table([(bucket, squeeze(keys[order[lo:hi]]), *(squeeze(x[order[lo:hi]].astype(kind)) for x, kind in zip(sums, kinds)))
                   for bucket, (lo, hi) in enumerate(zip(bounds, bounds[1:])) if lo < hi], _SCORE_ROWS)


def _sum_documents(table: pa.Table) -> pa.Table:
    keys, place = np.unique(expand_all(table["row_key"], np.int64), return_inverse=True)
    kinds = {"n_tokens": np.int32, "n_known": np.int32, "base": np.float64, "score": np.float32}
    sums = {name: np.bincount(place, expand_all(table[name], kind), len(keys)) for name, kind in kinds.items()}
    return pa.table([keys, *(x.astype(np.int64) if name.startswith("n_") else x for name, x in sums.items())], _names(_DOCUMENT_ROWS))


def _store_cells(cells: DataFrame, count: int) -> str:
    """Name of a new table of ``cells`` in the shared folder, bucketed so that no later step has to shuffle them."""
    name = f"token_pairs_{uuid.uuid4().hex}"
    cells.write.bucketBy(count, "cell").option("path", f"{checkpoint_root(cells.sparkSession)}/{name}").saveAsTable(name, format="parquet")
    return name


def _agree(totals: DataFrame, parent: Parent | None, side: int, seed: int) -> tuple[DataFrame, Parent]:
    """Shares of all cells after one round, and the parent's new totals."""
    shares = materialize(totals.groupBy("line").applyInArrow(lambda table: _share(table, parent, side, seed), _SHARE_ROWS))
    sums = shares.agg(*(F.coalesce(F.sum(name), F.lit(0)) for name in ("customers", "tables", "tokens", "types"))).first()
    return shares.select("line", "cell", "mass", "n"), Parent(*sums)


def score_texts(docs: DataFrame, held_out, rounds: int = ROUNDS) -> DataFrame:
    """Train on the rows of ``docs`` for which the column ``held_out`` is not true, and score all rows.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability under add-one word frequencies) and
    ``score`` (that of the model).  ``score / n_tokens`` gives the perplexity.

    A to Z are lower-cased; tokens are runs of anything but ASCII white space, and one end for
    each text.  A null or empty text is just an end.  Rows repeated as a whole are all returned,
    with one score.  Without any training text every token is unknown.
    """
    held_out = F.coalesce(held_out, F.lit(False))
    docs = docs.select("doc_id", "text", held_out.alias("held_out"), F.xxhash64("doc_id", "text", held_out).alias("row_key"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    side = max(LEAST_SIDE, ceil(sqrt(size / CELL_TEXT_BYTES)))
    dealt = docs.select("row_key", (~F.col("held_out")).alias("training"), "text").mapInArrow(
        lambda batches: _deal_pairs(batches, side), _PIECE_ROWS)
    table = _store_cells(dealt.groupBy("cell").applyInArrow(_merge_pairs, _CELL_ROWS), side * side)
    cells = docs.sparkSession.table(table)
    pairs = cells.select("cell", "word", "pairs", "context", "pair_context", "n")
    shares, parent = _agree(pairs.mapInArrow(lambda batches: _first_totals(batches, side), _TOTAL_ROWS), None, side, 0)
    for seed in range(1, rounds + 1):
        totals = pairs.groupBy("cell").cogroup(shares.groupBy("cell")).applyInArrow(
            lambda some, known: _seat(some, known, parent, side, seed), _TOTAL_ROWS)
        shares, parent = _agree(totals, parent, side, seed)
    parts = cells.groupBy("cell").cogroup(shares.groupBy("cell")).applyInArrow(
        lambda some, known: _score(some, known, parent, side, side * side), _SCORE_ROWS)
    sums = materialize(parts.groupBy("bucket").applyInArrow(_sum_documents, _DOCUMENT_ROWS))
    docs.sparkSession.sql(f"DROP TABLE {table}")  # leaves the files, as it does for any table with a path of its own
    rows = docs.groupBy("row_key").agg(F.first("doc_id").alias("doc_id"), F.first("held_out").alias("held_out"), F.count("*").alias("rows"))
    scale = float(np.log10(parent.tokens + parent.types + 1))
    tokens = F.expr("n_tokens div rows")
    return rows.join(sums, "row_key").select(
        F.explode(F.sequence(F.lit(1), F.col("rows").cast("int"))), "doc_id", "held_out", tokens.alias("n_tokens"),
        F.expr("n_known div rows").alias("n_known"), F.lit(parent.tokens).cast("long").alias("train_tokens"),
        (F.col("base") / F.col("rows") - tokens * scale).alias("base_score"), (F.col("score") / F.col("rows")).alias("score")).drop("col")


def in_test_fold(doc_id):
    """Every seventh document or so, chosen by the CRC-32 of its id, is kept out of training."""
    return F.crc32(doc_id.cast("string")) % 7 == 2


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Model and baseline log-probabilities of every document."""
    return score_texts(spark.read.parquet(f"{folder}/documents.parquet"), in_test_fold(F.col("doc_id")))
