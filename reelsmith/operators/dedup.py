"""Validation, natural keys and first-wins deduplication of the movie feed.

The feed may repeat one title and year under several ids.  The first valid line of
a natural key (stripped title, release year) in file order is the movie; later
lines are duplicates whose ids are remapped to it.

Skew: one natural key may hold a large share of the lines.  The first line per key
is found with a hash aggregate (map-side combined, so a hot key costs one row per
task), and lines are then tagged by joining that one-row-per-key table back, a join
in which Spark can split a hot key's lines over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import release_year, strip_ws
from .joins import null_safe_on

MISSING_ID = "missing_id"
MISSING_TITLE = "missing_title"


def reject_invalid_movies(movies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the movie feed into (valid, rejected); rejected rows carry ``reason``."""
    invalid = F.col("movieId").isNull() | F.col("title").isNull()
    valid = movies.where(~invalid)
    rejected = movies.where(invalid).select(
        "seq", "movieId", "title",
        F.when(F.col("movieId").isNull(), F.lit(MISSING_ID))
        .otherwise(F.lit(MISSING_TITLE)).alias("reason"),
    )
    return valid, rejected


def with_natural_key(movies: DataFrame) -> DataFrame:
    """Add key_title (stripped title) and key_year (year of the title as sent)."""
    return movies.withColumn("key_title", strip_ws("title")).withColumn(
        "key_year", release_year("title")
    )


def key_firsts(keyed: DataFrame) -> DataFrame:
    """One row per natural key: first_seq and canonical_id (id of the first line)."""
    return keyed.groupBy("key_title", "key_year").agg(
        F.min("seq").alias("first_seq"),
        F.min_by("movieId", "seq").alias("canonical_id"),
    )


def tag_first_lines(keyed: DataFrame) -> DataFrame:
    """Each valid keyed line with first_seq and canonical_id of its natural key."""
    firsts = key_firsts(keyed).select(
        F.col("key_title").alias("_kt"), F.col("key_year").alias("_ky"), "first_seq", "canonical_id")
    return keyed.join(firsts, null_safe_on(keyed, firsts, [("key_title", "_kt"), ("key_year", "_ky")])).drop("_kt", "_ky")


def kept_lines(tagged: DataFrame) -> DataFrame:
    """Lines that are the first of their natural key."""
    return tagged.where(F.col("seq") == F.col("first_seq"))


def duplicate_lines(tagged: DataFrame) -> DataFrame:
    """Valid lines that repeat an earlier natural key."""
    return tagged.where(F.col("seq") != F.col("first_seq"))


def duplicate_map(duplicates: DataFrame) -> DataFrame:
    """(movie_id, canonical_id) per duplicate id; the latest duplicate line decides."""
    return duplicates.groupBy(F.col("movieId").alias("movie_id")).agg(
        F.max_by("canonical_id", "seq").alias("canonical_id")
    )


def duplicate_title_groups(keyed: DataFrame) -> DataFrame:
    """Natural keys on two or more valid lines, with first id and all distinct ids."""
    per_id = keyed.groupBy("key_title", "key_year", "movieId").agg(
        F.count(F.lit(1)).alias("n"), F.min("seq").alias("s")
    )
    return (
        per_id.groupBy("key_title", "key_year")
        .agg(
            F.sum("n").alias("row_count"),
            F.min_by("movieId", "s").alias("canonical_id"),
            F.array_sort(F.collect_list("movieId")).alias("movie_ids"),
        )
        .where(F.col("row_count") >= 2)
        .select(
            "key_title", "key_year",
            F.col("row_count").cast("bigint").alias("row_count"),
            "canonical_id", "movie_ids",
        )
    )
