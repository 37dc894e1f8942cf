"""Removal of runs of lines that occur earlier in the corpus, with DataFrame functions only.

For every line, the shortest runs of lines that end and that start with it and have enough words
are hashed, and each is compared with the first place of its hash in the corpus.  Every line of a
longer repeated run lies in one of these short ones, so the whole run is found, whatever
surrounds it elsewhere, and no pairs of documents are formed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

#: Words of the shortest run that is removed.
RUN_WORDS = 50


def _lines(docs: DataFrame) -> DataFrame:
    """Every line with a word: its number, hash, words, and words of the document up to and before it."""
    lines = docs.select("row_key", "doc_id", F.posexplode(F.split("text", "\n")).alias("line", "content")).select(
        "row_key", "doc_id", "line", F.xxhash64("content").alias("hash"),
        F.regexp_count("content", F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words")).where("words > 0")
    # Rows repeated as a whole count as one document.
    lines = lines.repartition("row_key").groupBy("row_key", "line").agg(
        *(F.first(name).alias(name) for name in ("doc_id", "hash", "words")))
    until = F.sum("words").over(Window.partitionBy("row_key").orderBy("line"))
    return lines.withColumn("until", until).withColumn("since", F.col("until") - F.col("words"))


def shortest_runs(lines: DataFrame, run_words: int = RUN_WORDS) -> DataFrame:
    """The shortest runs of at least ``run_words`` words that end or start with each line, and their hashes."""
    ending = Window.partitionBy("row_key").orderBy("until").rangeBetween(1 - run_words, 0)
    starting = Window.partitionBy("row_key").orderBy("since").rangeBetween(0, run_words - 1)

    def run(window: WindowSpec) -> Column:
        return F.struct(F.xxhash64(F.collect_list("hash").over(window)).alias("run"),
                        F.first("line").over(window).alias("from"), F.last("line").over(window).alias("to"))

    # A run that is also the shortest one to end with its last line is listed as that.
    more = F.last("until").over(starting) - F.col("until") >= run_words
    runs = lines.select("row_key", "doc_id", F.array_compact(F.array(
        F.when(F.col("until") >= run_words, run(ending)), F.when(more, run(starting)))).alias("runs"))
    return runs.select("row_key", "doc_id", F.inline("runs"))


def repeated_runs(runs: DataFrame) -> DataFrame:
    """For each document, the line ranges ``from`` to ``to`` that repeat an earlier run."""
    firsts = runs.groupBy("run").agg(F.min(F.struct("doc_id", "row_key", "from")).alias("first"), F.count("*").alias("n"))
    later = runs.join(firsts.where("n > 1").drop("n"), "run").where("row_key != first.row_key OR from != first.from")
    return later.groupBy("row_key").agg(F.collect_set(F.struct("from", "to")).alias("runs"))


def remove_repeated_lines(docs: DataFrame, run_words: int = RUN_WORDS) -> DataFrame:
    """``docs`` without the runs of lines, of ``run_words`` words or more, that occur earlier.

    Earlier means in a document with a smaller ``doc_id``, or further up in the same one.  The
    first occurrence stays.  The array column ``removed_lines`` tells the numbers of the lines
    taken out of ``text``, counted from 0; blank lines inside a run go with it.

    A null text stays null.  Null ids count as smallest.  Rows with the same ``doc_id`` and
    different texts are ordered by a hash; a row repeated as a whole counts once, and each of its
    rows gets the same result.  Other columns are kept as they are; only one named
    ``removed_lines`` would be replaced.
    """
    columns = [name for name in docs.columns if name != "removed_lines"]
    key = F.xxhash64("doc_id", "text")
    runs = repeated_runs(shortest_runs(_lines(docs.select(key.alias("row_key"), "doc_id", "text")), run_words))
    rows = docs.select(key.alias("row_key"), F.struct(*columns).alias("row")).join(runs, "row_key", "left")
    lines = F.split("row.text", "\n")
    inside = F.array_distinct(F.flatten(F.transform("runs", lambda run: F.sequence(run["from"], run["to"]))))
    rows = rows.withColumn("removed", F.coalesce(F.array_sort(inside), F.array().cast("array<int>")))
    kept = F.array_join(F.filter(lines, lambda line, i: ~F.array_contains("removed", i)), "\n")
    text = F.when(F.size("removed") > 0, kept).otherwise(F.col("row.text"))
    return rows.select(*(text.alias(name) if name == "text" else F.col("row")[name].alias(name) for name in columns),
                       F.col("removed").alias("removed_lines"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the runs of lines seen earlier, and which lines those were."""
    return remove_repeated_lines(spark.read.parquet(f"{folder}/documents.parquet")).select("doc_id", "text", "removed_lines")
