"""Genre tokens, the genre dimension and the movie-genre bridge."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import strip_ws
from .joins import materialize

# Genre text that means 'no genres' (compared ignoring case).
NO_GENRES = "(no genres listed)"


def explode_tags(df: DataFrame, column: str = "genres", sep: str = "|",
                 keep: tuple[str, ...] = ("seq", "movieId")) -> DataFrame:
    """One row per clean token of a separated text column: keep..., pos, name.

    Pieces are stripped of Unicode white space; empty pieces and the 'no genres'
    marker are dropped.  Order and repeats stay; a null text gives no rows.
    """
    pieces = F.split(F.col(column), re.escape(sep), -1)
    cleaned = F.transform(pieces, lambda p: strip_ws(p))
    tokens = F.filter(cleaned, lambda p: (p != F.lit("")) & (F.lower(p) != F.lit(NO_GENRES)))
    return df.select(*keep, F.posexplode(tokens).alias("pos", "name"))


def sequential_ids(df: DataFrame, order: list[Column | str], id_col: str,
                   start: Column | int = 1) -> DataFrame:
    """Number the rows of ``df`` start, start+1, ... in ``order`` without gaps.

    Distributed: rows are range-partitioned and sorted, each partition numbers its
    own rows, and partition offsets come from a per-partition count (one row per
    partition).  No single task sees all rows.
    """
    ordered = materialize(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id())
    )
    counts = ordered.groupBy("_pid").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first")
    )
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_pid", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (
        ordered.join(F.broadcast(offsets), "_pid")
        .withColumn(id_col, (start_col + F.col("_offset") + F.col("_local") - F.col("_first")).cast("bigint"))
        .drop("_pid", "_local", "_first", "_offset")
    )


def first_seen_names(tokens: DataFrame) -> DataFrame:
    """One row per distinct token name with its first position (seq, pos)."""
    return tokens.groupBy("name").agg(F.min(F.struct("seq", "pos")).alias("first"))


def build_dimension(tokens: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Genre dimension (genre_id, name): unseen names get ids after the highest one.

    New names are numbered in order of first appearance (seq, pos) of ``tokens``.
    """
    names = first_seen_names(tokens)
    if existing is None:
        new_names = names
        start = F.lit(1)
    else:
        new_names = names.join(existing.select("name"), "name", "left_anti")
        start = F.lit(existing.agg(F.coalesce(F.max("genre_id"), F.lit(0))).first()[0] + 1)
    numbered = sequential_ids(new_names, [F.col("first")], "genre_id", start).select(
        "genre_id", "name"
    )
    if existing is None:
        return numbered
    return existing.select("genre_id", "name").unionByName(numbered)


def resolve_ids(tokens: DataFrame, dimension: DataFrame) -> DataFrame:
    """Tokens with the genre_id of their exact name."""
    return tokens.join(dimension.select("name", "genre_id"), "name")


def build_bridge(resolved: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Distinct (movie_id, genre_id) pairs, added to ``existing`` pairs once each."""
    pairs = resolved.select(F.col("movieId").alias("movie_id"), "genre_id").distinct()
    if existing is None:
        return pairs
    return existing.select("movie_id", "genre_id").unionByName(pairs).distinct()
