"""Sampling documents so that sources, languages and topics come out in target weights.

Tokens are counted for each combination of source, language and topic.  Iterative proportional
fitting (raking) then scales the combinations until the sums over each of the three match
their targets, and every document is drawn with the probability of its combination.  A table of
few possible combinations is scaled as an array, a larger one by Spark, with the same result.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import null_safe_on, stored

#: Target weight of a value: its share of all tokens to this power, so rarer ones gain.
EXPONENTS = {"source": 0.5, "lang": 0.7, "topic": 0.9}

#: Possible combinations up to which their table is scaled as an array.
ARRAY_CELLS = 1 << 18

#: Rounds of scaling at most, and the relative error of the sums at which it ends.
ROUNDS, TOLERANCE = 200, 1e-6

#: Share of the tokens to keep.
KEEP = 0.5

#: Words that tell what kind of text a document is, in the order in which they decide.
TOPIC_WORDS = {"legal": ["license", "copyright", "warranty"], "contact": ["@", "http"]}

SEED = 7


def topic_of(text: Column) -> Column:
    """The first topic of which a text holds a word, else ``general``."""
    text, topic = F.lower(text), F.lit("general")
    for name, words in reversed(TOPIC_WORDS.items()):
        found = F.lit(False)
        for word in words:
            found = found | F.contains(text, F.lit(word))
        topic = F.when(found, name).otherwise(topic)
    return topic


def rake(tokens: np.ndarray, targets: list[np.ndarray], rounds: int = ROUNDS, tolerance: float = TOLERANCE) -> np.ndarray:
    """Scale ``tokens`` along each axis in turn until its sums have the shares in ``targets``.

    A value without tokens gets none; the others share its weight.  Stops when all sums are
    within ``tolerance``, or after ``rounds`` where no table meets all targets.
    """
    weights = tokens / max(tokens.sum(), 1)
    for _ in range(rounds):
        error = 0.0
        for axis, target in enumerate(targets):
            sums = weights.sum(axis=tuple(i for i in range(weights.ndim) if i != axis))
            target = np.where(sums > 0, target, 0)
            factor = np.divide(target / max(target.sum(), 1e-300), sums, out=np.zeros_like(sums), where=sums > 0)
            error = max(error, np.abs(factor[sums > 0] - 1).max(initial=0))
            weights = weights * factor.reshape([-1 if i == axis else 1 for i in range(weights.ndim)])
        if error < tolerance:
            break
    return weights


def inclusion(tokens: np.ndarray, weights: np.ndarray, keep: float) -> np.ndarray:
    """Probabilities in proportion to weight per token, at most 1, that keep a share of the tokens."""
    ratio = np.divide(weights, tokens, out=np.zeros_like(weights), where=tokens > 0)
    low, high = 0.0, 1 / max(ratio[ratio > 0].min(initial=1), 1e-300)
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if (tokens * np.minimum(1, middle * ratio)).sum() < keep * tokens.sum() else (low, middle)
    return np.minimum(1, high * ratio)


def _array_chances(cells: DataFrame, exponents: dict[str, float], keep: float) -> DataFrame:
    """``cells`` with the probability of each combination, found in an array of all possible ones."""
    rows = cells.collect()  # at most ARRAY_CELLS
    places = [{value: i for i, value in enumerate(dict.fromkeys(row[name] for row in rows))} for name in exponents]
    at = tuple(np.array([place[row[name]] for row in rows], int) for name, place in zip(exponents, places))
    tokens = np.zeros([len(place) for place in places])
    tokens[at] = [row.tokens for row in rows]
    sums = [tokens.sum(axis=tuple(i for i in range(tokens.ndim) if i != axis)) for axis in range(tokens.ndim)]
    chance = inclusion(tokens, rake(tokens, [n**exponent for n, exponent in zip(sums, exponents.values())]), keep)
    schema = cells.drop("tokens").schema.add("probability", "double")
    return F.broadcast(cells.sparkSession.createDataFrame(
        [(*(row[name] for name in exponents), float(p)) for row, p in zip(rows, chance[at])], schema))


def _table_chances(cells: DataFrame, exponents: dict[str, float], keep: float) -> DataFrame:
    """``cells`` with the probability of each combination, found by one grouped sum per column and round."""
    total = cells.agg(F.sum("tokens")).first()[0]
    norms = {name: cells.groupBy(name).agg(F.pow(F.sum("tokens"), F.lit(exponent)).alias("n")).agg(F.sum("n")).first()[0]
             for name, exponent in exponents.items()}
    cells = cells.withColumn("weight", F.col("tokens") / total)
    for _ in range(ROUNDS):
        cells = cells.withColumn("error", F.lit(0.0))
        for name, exponent in exponents.items():
            factors = cells.groupBy(F.col(name).alias("value")).agg(
                (F.pow(F.sum("tokens"), F.lit(exponent)) / norms[name] / F.sum("weight")).alias("factor"))
            cells = stored(cells.join(factors, null_safe_on(cells, factors, [(name, "value")])).select(
                *exponents, "tokens", (F.col("weight") * F.col("factor")).alias("weight"),
                F.greatest("error", F.abs(F.col("factor") - 1)).alias("error")))
        if cells.agg(F.max("error")).first()[0] < TOLERANCE:
            break
    # Combinations that are kept whole leave more to the others, which may then be kept whole too.
    scale, whole = 0.0, -1
    while True:
        full = scale * F.col("weight") >= F.col("tokens")
        n, tokens, rest = cells.agg(F.count_if(full), F.sum(F.when(full, F.col("tokens")).otherwise(0.0)),
                                    F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        if n == whole or not rest:
            break
        scale, whole = (keep * total - tokens) / rest, n
    return cells.select(*exponents, F.least(F.lit(1.0), scale * F.col("weight") / F.col("tokens")).alias("probability"))


def sampling_probabilities(docs: DataFrame, exponents: dict[str, float] = EXPONENTS, keep: float = KEEP) -> DataFrame:
    """``docs``, which has ``n_tokens`` and the columns of ``exponents``, with ``probability``."""
    names = list(exponents)
    cells = stored(docs.groupBy(*names).agg(F.sum("n_tokens").cast("double").alias("tokens")).where("tokens > 0"))
    values = cells.agg(*(F.count_distinct(F.struct(name)) for name in names)).first()
    chances = (_array_chances if math.prod(values) <= ARRAY_CELLS else _table_chances)(cells, exponents, keep)
    chances = chances.select(*(F.col(name).alias(f"cell_{i}") for i, name in enumerate(names)), "probability")
    pairs = [(name, f"cell_{i}") for i, name in enumerate(names)]
    return docs.join(chances, null_safe_on(docs, chances, pairs), "left").drop(*(cell for _, cell in pairs))


def mix(docs: DataFrame, exponents: dict[str, float] = EXPONENTS, keep: float = KEEP, seed: int = SEED) -> DataFrame:
    """``docs`` with the struct column ``mixture``: ``topic``, ``n_tokens``, ``probability`` and ``sampled``.

    Tokens are runs of anything but ASCII white space.  Whether a document is sampled depends on
    its id, its text and ``seed`` alone, so a repeated run draws the same ones and repeated rows
    share their fate.  Null counts as a value of source or language like any other.  A
    document without words has no weight in any target; it is sampled if its combination is, and
    left out where its combination has no words at all.  Only a column named ``mixture`` would
    be replaced.
    """
    columns = [name for name in docs.columns if name != "mixture"]
    number = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) / float(1 << 53)
    rows = docs.select(
        F.struct(*columns).alias("row"), "source", "lang", topic_of(F.coalesce("text", F.lit(""))).alias("topic"), number.alias("number"),
        F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("n_tokens"))
    rows = sampling_probabilities(rows, exponents, keep)
    chance = F.coalesce("probability", F.lit(0.0))
    return rows.select("row.*", F.struct(
        "topic", "n_tokens", chance.alias("probability"), (F.col("number") < chance).alias("sampled")).alias("mixture"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's sampling probability under the target weights, and whether it is drawn."""
    return mix(spark.read.parquet(f"{folder}/documents.parquet")).select("doc_id", "source", "lang", "mixture.*")
