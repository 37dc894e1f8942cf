"""Byte-pair encoding and decoding of whole documents.

A word's merges are not replayed one by one.  An Aho-Corasick automaton finds the longest
token from a position on; such tokens are taken from left to right as long as each fits the
one before it, stepping back to a shorter token where none does.  Two tokens fit if
merging their joined symbols would give just these two again.  Only the exact result of all
merges passes that test at every border.
"""

from __future__ import annotations

import json
import math
import os
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer
from tokenizers.pre_tokenizers import Split

WORD_END = "</w>"

#: Encoded words, and runs of text between white space, that a Python worker remembers.
REMEMBERED_WORDS = 1 << 18

#: Longer words (in characters) and runs (in bytes) are rarely met again and are not remembered.
REMEMBERED_LENGTH = 64

#: The first combining character.  Unicode versions agree on the printable ones before it, which are all in normal form.
COMBINING = "\u0300"

#: Pairs of tokens that a Python worker remembers before it starts anew.
REMEMBERED_PAIRS = 1 << 20

#: Tokens whose bytes are looked up at once, which bounds the memory that takes.
DECODED_TOKENS = 1 << 18


class PairTable(dict):
    """Whether merging the symbols of two adjacent tokens gives just these two again.

    Pairs are worked out when they are asked for, and remembered.  Any token fits after None.
    """

    def __init__(self, ranks: dict[tuple[int, int], int], halves: dict[int, tuple[int, int]]):
        super().__init__()
        self._ranks, self._halves = ranks, halves
        self._edge = lru_cache(None)(self._edge_tokens)

    def __missing__(self, pair: tuple[int | None, int]) -> bool:
        # A merge over the border happens if its turn comes before either part is merged with
        # its own side; of equal merges, the one further left goes first.
        fits = pair[0] is None or not any(
            (rank := self._ranks.get((a, b))) is not None and rank < a_until and rank <= b_until
            for a, a_until in self._edge(pair[0], 1) for b, b_until in self._edge(pair[1], 0))
        if len(self) >= REMEMBERED_PAIRS:
            self.clear()
        self[pair] = fits
        return fits

    def _edge_tokens(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens that stood at one edge of ``token`` while it was merged, each with the merge that ended it."""
        found = [(token, math.inf)]
        while halves := self._halves.get(token):
            token = halves[side]
            found.append((token, self._ranks[halves]))
        return found


class TokenTexts:
    """The texts of all tokens in one run of bytes, and the offsets at which they begin."""

    def __init__(self, specification: str):
        spec = json.loads(specification)
        tokens = spec["model"]["vocab"] | {token["content"]: token["id"] for token in spec["added_tokens"]}
        texts = {token: text.encode() for text, token in tokens.items()}
        texts = [texts.get(token, b"") + b" " for token in range(max(texts) + 1)]
        self._bytes = np.frombuffer(b"".join(texts), np.uint8)
        self._offsets = np.cumsum([0, *map(len, texts)])

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes and bounds of texts, given the ids of all their tokens and the bounds of each text's ids.

        The file names no decoder, so a text is its tokens' texts joined by one space.
        """
        size = self._offsets[ids + 1] - self._offsets[ids]
        size[bounds[1:][np.diff(bounds) > 0] - 1] -= 1  # no space after the last token
        ends = np.append(0, np.cumsum(size))
        texts = np.empty(ends[-1], np.uint8)
        for at in range(0, len(ids), DECODED_TOKENS):
            some = slice(at, at + DECODED_TOKENS)
            place = np.repeat(self._offsets[ids[some]] - ends[:-1][some], size[some])
            place += np.arange(ends[at], ends[at] + len(place))
            texts[ends[at] : ends[at] + len(place)] = self._bytes[place]
        return texts, ends[bounds]


class BytePairEncoder:
    """Encoder for a tokenizer file whose words are split before they are merged.

    ``specification`` is the text of the file.  Inside, a word is a string of symbols: each of
    its bytes is one character, and its last byte has 256 added, as the word's end belongs to it.
    """

    def __init__(self, specification: str):
        spec = json.loads(specification)
        vocabulary = spec["model"]["vocab"]
        # What counts as a letter depends on the Unicode version, so the library's own steps decide it beyond Latin.
        self._normalizer = Tokenizer.from_str(specification).normalizer
        split = spec["pre_tokenizer"]["pretokenizers"][0]
        self._lowers = any(step["type"] == "Lowercase" for step in spec["normalizer"]["normalizers"])
        self._latin_word = regex.compile(split["pattern"]["Regex"])
        self._split = Split(Regex(split["pattern"]["Regex"]), split["behavior"].lower(), split["invert"])
        self._special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        longest_first = sorted(self._special, key=len, reverse=True)
        self._special_text = regex.compile(f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})")

        byte_of = {character: byte for byte, character in enumerate(_byte_characters())}
        symbols = {vocabulary[c]: chr(b) for c, b in byte_of.items()}
        symbols |= {vocabulary[c + WORD_END]: chr(b + 256) for c, b in byte_of.items()}
        ranks: dict[tuple[int, int], int] = {}
        halves: dict[int, tuple[int, int]] = {}
        for rank, (left, right) in enumerate(spec["model"]["merges"]):
            pair, merged = (vocabulary[left], vocabulary[right]), vocabulary[left + right]
            ranks[pair] = rank
            halves.setdefault(merged, pair)
            symbols.setdefault(merged, symbols[pair[0]] + symbols[pair[1]])

        self._length = {token: len(text) for token, text in symbols.items()}
        self._automaton = ahocorasick.Automaton()
        for token, text in symbols.items():
            self._automaton.add_word(text, token)
        self._automaton.make_automaton()
        by_text = {text: token for token, text in symbols.items()}
        self._shorter = {
            token: next((by_text[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in by_text), None)
            for token, text in symbols.items()}
        self._fits = PairTable(ranks, halves)
        self.encode_word = lru_cache(REMEMBERED_WORDS)(self._encode_word)
        self.encode_run = lru_cache(REMEMBERED_WORDS)(self._encode_run)

    def encode(self, text: str) -> list[int]:
        """Token ids of a text; the file's special tokens are recognised where they stand in it.

        No token holds white space, so the runs between it are encoded one by one.
        """
        return list(chain.from_iterable(
            self.encode_run(run) if len(run) <= REMEMBERED_LENGTH else self._encode_run(run) for run in text.encode().split()))

    def _encode_run(self, run: bytes) -> tuple[int, ...]:
        ids: list[int] = []
        for i, part in enumerate(self._special_text.split(run.decode())):
            if i % 2:
                ids.append(self._special[part])
                continue
            for word in self._words(part):
                ids += self.encode_word(word) if len(word) <= REMEMBERED_LENGTH else self._encode_word(word)
        return tuple(ids)

    def _words(self, part: str) -> list[str]:
        if part.isprintable() and (part.isascii() or max(part) < COMBINING):
            return self._latin_word.findall(part.lower() if self._lowers else part)
        return [word for word, _ in self._split.pre_tokenize_str(self._normalizer.normalize_str(part))]

    def _encode_word(self, word: str) -> tuple[int, ...]:
        symbols = word.encode().decode("latin-1")
        symbols = symbols[:-1] + chr(ord(symbols[-1]) + 256)
        length, shorter, fits = self._length, self._shorter, self._fits
        tokens: list[int] = []
        position, dead_ends, token, before = 0, set(), self._longest(symbols, 0), None
        while True:
            while token is not None and (position + length[token] in dead_ends or not fits[before, token]):
                token = shorter[token]
            if token is None:
                dead_ends.add(position)
                token = tokens.pop()
                position -= length[token]
            else:
                tokens.append(token)
                position += length[token]
                if position == len(symbols):
                    return tuple(tokens)
                token = self._longest(symbols, position)
            before = tokens[-1] if tokens else None

    def _longest(self, symbols: str, position: int) -> int:
        return next(self._automaton.iter_long(symbols, position))[1]


def _byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = iter(range(256, 512))
    return [chr(byte if byte in shown else next(hidden)) for byte in range(256)]


@lru_cache(1)
def encoder_of(specification: str) -> BytePairEncoder:
    """The encoder for a file's text, built once in each Python worker."""
    return BytePairEncoder(specification)


@lru_cache(1)
def token_texts_of(specification: str) -> TokenTexts:
    """The decoding table for a file's text, built once in each Python worker."""
    return TokenTexts(specification)


def _sent(spark: SparkSession, tokenizer_file: str):
    """The file's text for all executors; only the driver reads the file."""
    with open(tokenizer_file, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def _encoded(texts: pa.Array, specification: str) -> pa.Array:
    encoder = encoder_of(specification)
    found = [np.array(encoder.encode(text.as_py() or ""), np.int32) for text in texts]
    bounds = np.cumsum([0, *map(len, found)])
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), np.concatenate([np.empty(0, np.int32), *found]))


def _decoded(ids: pa.Array, specification: str) -> pa.Array:
    bounds = np.cumsum(np.append(0, pc.list_value_length(ids).fill_null(0)))
    data, bounds = token_texts_of(specification).decode(np.asarray(ids.flatten()), bounds)
    texts = pa.LargeStringArray.from_buffers(len(ids), pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data))
    return texts.cast(pa.string())


def encode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``docs`` with the column ``token_ids`` (array of int) of the whole ``text``; null counts as empty."""
    specification = _sent(docs.sparkSession, tokenizer_file)
    ids = F.arrow_udf(lambda texts: _encoded(texts, specification.value), "array<int>")
    # Declared nondeterministic so that Spark does not encode again for every use of the column.
    return docs.withColumn("token_ids", ids.asNondeterministic()("text"))


def decode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``docs`` with the column ``decoded_text`` of the array ``token_ids``; null counts as empty."""
    specification = _sent(docs.sparkSession, tokenizer_file)
    texts = F.arrow_udf(lambda ids: _decoded(ids, specification.value), "string")
    return docs.withColumn("decoded_text", texts("token_ids"))


def encode_and_decode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``docs`` with the struct column ``coded``: ``token_ids`` and the ``decoded_text`` made from them.

    One Python worker does both, which takes half the memory of two columns made one by one.
    """
    specification = _sent(docs.sparkSession, tokenizer_file)

    def coded(texts: pa.Array) -> pa.Array:
        ids = _encoded(texts, specification.value)
        return pa.StructArray.from_arrays([ids, _decoded(ids, specification.value)], ["token_ids", "decoded_text"])

    both = F.arrow_udf(coded, "struct<token_ids:array<int>,decoded_text:string>")
    return docs.withColumn("coded", both("text"))


def word_tokenizer_file() -> str:
    """The lower-casing word tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_round_trip(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Number and digest of every document's tokens, and the digest of the text decoded from them."""
    coded = encode_and_decode(docs.select("doc_id", "text"), tokenizer_file).select("doc_id", "coded.*")
    return coded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"))


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token and round-trip digests of every document under the word tokenizer."""
    return token_round_trip(spark.read.parquet(f"{folder}/documents.parquet"), word_tokenizer_file())
