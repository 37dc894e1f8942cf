"""Quality rules for documents: counts over words and lines, and a line labeller that tells content from boilerplate."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .line_crf import LineModel, train
from .words import NOT_SPACE, hash_spans, hash_windows, hash_words, mix, slices, split_words, text_bytes

#: Documents of fewer words, or with a larger share of words in repeated windows, fail at once.
LEAST_WORDS, MOST_REPEATED, REPEAT_WINDOW = 50, 0.5, 3

#: Share of a document's words that must stand in content lines.
LEAST_CONTENT = 0.5

#: The labeller learns from at most so many runs of lines, and a run has at most so many lines.
TRAINING_RUNS, RUN_LINES = 2000, 16

_BYTES = np.arange(256)
_SYMBOL = np.isin(_BYTES, list(b"#*$%&|<>"))
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_LETTER = _UPPER | (_BYTES >= 97) & (_BYTES <= 122) | (_BYTES >= 128)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_MARK = NOT_SPACE & ~(_SYMBOL | _LETTER | _DIGIT)
_FIRST_BYTE = (_BYTES & 0xC0) != 0x80

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_RESULT = ("struct<" + ",".join(f"{name}:long" for name in _COUNTS)
           + ",base_failed:boolean,kept:boolean,content_share:double,content_lines:array<boolean>>")


def measure(texts: pa.Array) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """Counts of every text; features and words of every line with a word; and where each text's lines begin."""
    words = split_words(texts)
    data, bounds = text_bytes(texts)
    text_of_word = words.text_of_word()

    def counted(flags: np.ndarray):
        total = np.append(0, np.cumsum(flags, dtype=np.int64))
        return lambda begin, end: total[end] - total[begin]

    breaks = np.flatnonzero(data == 0x0A)
    begin = np.sort(np.concatenate([bounds[:-1], breaks + 1]), kind="stable")
    text_of_line = np.sort(np.concatenate([np.arange(len(texts)), np.searchsorted(bounds, breaks, "right") - 1]), kind="stable")
    end = np.append(begin[1:], len(data)) - np.append(text_of_line[1:] == text_of_line[:-1], False)  # without the line break
    first_word, last_word = np.searchsorted(words.start, begin), np.searchsorted(words.start, end)
    with_word = last_word > first_word
    begin, end, text_of_line, first_word, last_word = (x[with_word] for x in (begin, end, text_of_line, first_word, last_word))

    salt = mix(text_of_line.astype(np.uint64))
    _, first = np.unique(hash_spans(data, begin, end) + salt, return_index=True)
    copied = np.ones(len(begin), bool)
    copied[first] = False

    windows = hash_windows(hash_words(words), REPEAT_WINDOW)
    inside = np.flatnonzero(np.arange(len(windows)) + REPEAT_WINDOW <= words.first[text_of_word[: len(windows)] + 1])
    _, which, times = np.unique(windows[inside] + mix(text_of_word[inside].astype(np.uint64)), return_inverse=True, return_counts=True)
    repeated = np.zeros(len(text_of_word), bool)
    for shift in range(REPEAT_WINDOW):
        repeated[inside[times[which] > 1] + shift] = True

    symbols, in_repeat = counted(_SYMBOL[data]), counted(repeated)
    characters = counted(_FIRST_BYTE[data] & NOT_SPACE[data])
    letters = np.maximum(1, counted(_LETTER[data])(begin, end))
    size, n = np.maximum(1, characters(begin, end)), last_word - first_word
    features = np.stack([
        np.ones(len(begin)), 10 * symbols(begin, end) / size, counted(_UPPER[data])(begin, end) / letters,
        in_repeat(first_word, last_word) / n, counted(_DIGIT[data])(begin, end) / size,
        10 * counted(_MARK[data])(begin, end) / size, np.log1p(n) / 5, copied, size / n / 10], axis=1)
    counts = dict(zip(_COUNTS, (
        np.diff(words.first), characters(bounds[:-1], bounds[1:]), symbols(bounds[:-1], bounds[1:]),
        np.bincount(text_of_line[copied], minlength=len(texts)), in_repeat(words.first[:-1], words.first[1:]))))
    return counts, features, n, np.searchsorted(text_of_line, np.arange(len(texts) + 1))


def _judge(texts: pa.Array, model: LineModel) -> pa.Array:
    counts, features, words, lines = measure(texts)
    labels = [model.label(features[lo:hi]) for lo, hi in zip(lines, lines[1:])]
    content = np.array([words[lo:hi][marks].sum() for marks, lo, hi in zip(labels, lines, lines[1:])])
    total = counts["n_words"]
    share = content / np.maximum(1, total)
    failed = (total < LEAST_WORDS) | (counts["n_repeat_words"] > MOST_REPEATED * total)
    columns = [pa.array(counts[name], pa.int64()) for name in _COUNTS]
    columns += [pa.array(failed), pa.array(~failed & (share >= LEAST_CONTENT)), pa.array(share), pa.array(labels, pa.list_(pa.bool_()))]
    return pa.StructArray.from_arrays(columns, [*_COUNTS, "base_failed", "kept", "content_share", "content_lines"])


def train_line_model(docs: DataFrame, labels: DataFrame, runs: int = TRAINING_RUNS) -> LineModel:
    """Fit the line labeller on documents whose ``quality`` (1 good, 0 bad) is known from ``labels``.

    Lines take the label of their document.  A sample of at most ``runs`` runs of up to
    ``RUN_LINES`` lines each is drawn by hash of the document; all other steps cover all rows.
    Without any labels each line counts as content.
    """

    @F.arrow_udf("array<array<double>>")
    def lines_of(texts: pa.Array) -> pa.Array:
        found = []
        for rows in slices(texts):
            _, features, _, lines = measure(texts[rows])
            found += [features[lo:hi].tolist() for lo, hi in zip(lines, lines[1:])]
        return pa.array(found, pa.list_(pa.list_(pa.float64())))

    known = labels.where("quality IS NOT NULL").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(runs)
    sample = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("quality", lines_of("text").alias("lines"))
    starts = F.sequence(F.lit(0), F.greatest(F.size("lines") - 1, F.lit(0)), F.lit(RUN_LINES))
    rows = (sample.select("quality", "lines", F.explode(starts).alias("start"))
            .select("quality", F.slice("lines", F.col("start") + 1, RUN_LINES).alias("run"))
            .where(F.size("run") > 0).orderBy(F.xxhash64("run"), "quality").limit(runs).collect())
    return train([np.array(row.run) for row in rows], [row.quality for row in rows])


def apply_quality_rules(docs: DataFrame, model: LineModel) -> DataFrame:
    """``docs`` with the struct column ``quality_rules``.

    It holds ``n_words``; ``word_chars``, characters in words; ``n_symbols``, characters of
    ``#*$%&|<>``; ``n_dup_lines``, lines with a word that are equal to an earlier one;
    ``n_repeat_words``, words in windows of three words that the text has twice or more;
    ``base_failed``, whether the text is too short or repeats itself too much; ``content_share``,
    the share of words in lines that the labeller takes for content; ``content_lines``, its
    label of each line with a word; and ``kept``, false if ``base_failed`` or if too little is
    content.  Words are runs of anything but ASCII white space.

    A null or blank text has no words and fails.  All rows and columns are returned as they
    came, repeated ones too; only a column named ``quality_rules`` would be replaced.
    """

    @F.arrow_udf(_RESULT)
    def judged(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([_judge(texts[rows], model) for rows in slices(texts)] or [_judge(texts, model)])

    return docs.withColumn("quality_rules", judged("text"))


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = train_line_model(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return apply_quality_rules(docs, model).select("doc_id", "quality_rules.*")
