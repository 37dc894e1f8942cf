"""License notices in texts, found by templates with optional and replaceable wording.

A template is the words of a notice with two kinds of markup: ``[...]`` may be left out and
``{n}`` stands for up to n words of any kind, such as a name or a year.  Each template is
compiled into an automaton over words, which accepts a passage only if all mandatory words
stand there in order with nothing else in between.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .words import ALPHANUMERIC, Words, hash_words, slices, split_words

#: Short phrases that name a license, and its label.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Notices of common licenses: words in lower case, without punctuation.
TEMPLATES = {
    "mit": """permission is hereby granted free of charge to any person obtaining a copy of this software
        and associated documentation files the software to deal in the software without restriction
        including without limitation the rights to use copy modify merge publish distribute sublicense
        and or sell copies of the software and to permit persons to whom the software is furnished to do so
        subject to the following conditions the above copyright notice and this permission notice
        [including the next paragraph] shall be included in all copies or substantial portions of the software""",
    "isc": """permission to use copy modify and [or] distribute this software for any purpose with or without fee
        is hereby granted provided that the above copyright notice and this permission notice appear in all copies""",
    "bsd": """redistribution and use in source and binary forms with or without modification are permitted
        provided that the following conditions are met [1] redistributions of source code must retain the
        above copyright notice this list of conditions and the following disclaimer [2] redistributions in
        binary form must reproduce the above copyright notice this list of conditions and the following
        disclaimer in the documentation and or other materials provided with the distribution""",
    "apache-2": "licensed under the apache license version 2 0 [the license]",
    "gpl": """this program is free software you can redistribute it and or modify it under the terms of the
        gnu general public license as published by the free software foundation either version {1}
        [of the license] or [at your option] any later version""",
    "mpl-2": """this source code form is subject to the terms of the mozilla public license v 2 0""",
    "cc-by": "[this work is] licensed under [a] [the] creative commons attribution {2} [international] license",
    "cc-by-nc-4": "licensed under cc by nc 4 0",
    "mit-notice": "[released] [licensed] [distributed] under the [terms of the] mit license",
    "all-rights-reserved": "copyright [c] {8} all rights reserved",
}

_RESULT = ("struct<n_words:long,n_base:long,first_word:long,last_word:long,base_labels:string,labels:string,"
           "score:double,notices:array<struct<label:string,start:long,end:long>>>")


class Automaton:
    """States are places in a template; state i waits for the i-th item of it."""

    def __init__(self, template: str):
        self.items: list[tuple[str | None, int]] = []  # a word, or None for any word; and where one may go on without it
        for part in re.findall(r"\[[^]]*\]|\{\d+\}|\S+", template):
            if part[0] == "{":
                self.items += [(None, len(self.items) + i + 1) for i in range(int(part[1:-1]))]
            else:
                words = part.strip("[]").split()
                after = len(self.items) + len(words)
                optional = part[0] == "["
                self.items += [(word, after if optional and i == 0 else -1) for i, word in enumerate(words)]
        self.mandatory = sum(skip < 0 for _, skip in self.items)
        self.openings = {self.items[i][0] for i in self._reach({0}) if i < len(self.items)}

    def _reach(self, states: set[int]) -> set[int]:
        """``states`` and those reached by leaving out optional items."""
        waiting, found = list(states), set(states)
        while waiting:
            state = waiting.pop()
            if state < len(self.items) and (skip := self.items[state][1]) >= 0 and skip not in found:
                found.add(skip)
                waiting.append(skip)
        return found

    def match(self, word_at, start: int, stop: int) -> int | None:
        """End of the longest accepted passage that begins with word ``start``, or None."""
        states, end = self._reach({0}), None
        for at in range(start, stop):
            word = word_at(at)
            states = self._reach({s + 1 for s in states if s < len(self.items) and self.items[s][0] in (None, word)})
            if not states:
                break
            if len(self.items) in states:
                end = at + 1
        return end


@lru_cache(4)
def _compiled(templates: tuple[tuple[str, str], ...]) -> list[tuple[str, Automaton]]:
    return [(label, Automaton(text)) for label, text in templates]


def _hashed(texts: list[str]) -> Words:
    return split_words(pa.array(texts), ALPHANUMERIC)


def _phrase_places(hashes: np.ndarray, words: Words, phrases: dict[str, str]) -> list[tuple[int, str]]:
    """First word and label of every place where the words of a phrase stand one after the other."""
    places = []
    for phrase, label in phrases.items():
        wanted = hash_words(_hashed([phrase]))
        starts = np.flatnonzero(hashes[: max(0, len(hashes) - len(wanted) + 1)] == wanted[0])
        for i, word in enumerate(wanted):
            starts = starts[hashes[starts + i] == word]
        text = np.searchsorted(words.first, starts, "right")
        places += [(int(at), label) for at in starts[starts + len(wanted) <= words.first[text]]]
    return sorted(places)


def _scan(texts: pa.Array, phrases: dict[str, str], templates: dict[str, str]) -> pa.Array:
    words = split_words(texts, ALPHANUMERIC, lower=True)
    hashes = hash_words(words)

    def word_at(i: int) -> str:
        return words.data[words.start[i] : words.end[i]].tobytes().decode()

    base: list[list[tuple[int, str]]] = [[] for _ in texts]
    for at, label in _phrase_places(hashes, words, phrases):
        base[np.searchsorted(words.first, at, "right") - 1].append((at, label))
    notices: list[list[tuple[str, int, int]]] = [[] for _ in texts]
    for label, automaton in _compiled(tuple(templates.items())):
        openings = hash_words(_hashed(sorted(automaton.openings)))
        done = 0
        for at in np.flatnonzero(np.isin(hashes, openings)).tolist():
            if at >= done:
                text = int(np.searchsorted(words.first, at, "right")) - 1
                if end := automaton.match(word_at, at, int(words.first[text + 1])):
                    notices[text].append((label, at, end))
                    done = end  # passages of one template don't overlap
    rows = []
    for text, first in enumerate(words.first[:-1].tolist()):
        n_words = int(words.first[text + 1]) - first
        starts, named = [at - first for at, _ in base[text]], {label for _, label in base[text]}
        covered = np.zeros(n_words, bool)
        for _, begin, end in notices[text]:
            covered[begin - first : end - first] = True
        rows.append({
            "n_words": n_words, "n_base": len(starts), "first_word": min(starts, default=None), "last_word": max(starts, default=None),
            "base_labels": ",".join(sorted(named)), "labels": ",".join(sorted(named | {label for label, *_ in notices[text]})),
            "score": float(covered.mean()) if n_words else 0.0,
            "notices": [{"label": label, "start": begin - first, "end": end - first} for label, begin, end in notices[text]]})
    notice = pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    return pa.array(rows, pa.struct([
        *((name, pa.int64()) for name in ("n_words", "n_base", "first_word", "last_word")),
        ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()), ("notices", pa.list_(notice))]))


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES) -> DataFrame:
    """``docs`` with the struct column ``licenses`` for the whole ``text``.

    It holds ``n_words``; ``n_base``, places where the words of a phrase stand one after the
    other, with the smallest and largest start, counted in words from 0, in ``first_word`` and
    ``last_word`` (null without any) and their labels in ``base_labels``; ``notices``, the
    passages that a template accepts; ``labels``, those of phrases and templates together; and
    ``score``, the share of the words that stand in accepted passages.  Labels are distinct,
    sorted and joined by commas.

    A to Z are lower-cased; words are runs of letters, digits and non-ASCII characters.  A null
    or blank text has no words, no labels and the score 0.  All rows and columns are returned as
    they came; only a column named ``licenses`` would be replaced.
    """

    @F.arrow_udf(_RESULT)
    def scanned(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([_scan(texts[rows], phrases, templates) for rows in slices(texts)] or [_scan(texts, phrases, templates)])

    return docs.withColumn("licenses", scanned("text"))


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices of every document."""
    return scan_licenses(spark.read.parquet(f"{folder}/documents.parquet")).select("doc_id", "licenses.*")
