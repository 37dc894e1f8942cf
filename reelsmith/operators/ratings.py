"""Rating feed operators: remap, validate, keep the last line per user and movie.

Skew: one movie can hold a tenth of all ratings.  Lines meet the movies in a single join
with a table of movie ids, after which they are dealt out anew by user and movie, so Spark
may split a hot movie's lines over many tasks.  The last-line-wins upsert is a hash aggregate
on (user_id, movie_id) after that.  Few pairs repeat, so combining lines before the shuffle would
hold nearly every line of a task in memory and save little.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import epoch_to_iso, is_missing_number
from .joins import stored

# Row status after validation, in the order the load tests them.
INVALID_ID = "invalid_id"
ORPHAN = "orphan"
INVALID_RATING = "invalid_rating"
ACCEPTED = "accepted"
STATUSES = (INVALID_ID, ORPHAN, INVALID_RATING, ACCEPTED)


def rating_targets(mapping: DataFrame, movies: DataFrame) -> DataFrame:
    """Where a line goes that names a movie id: the id it counts for, and whether that is published.

    Duplicate ids go to their canonical id, in one step: that id is never looked up again.
    """
    known = movies.select("movie_id").distinct()
    targets = known.join(mapping, "movie_id", "full").select(
        F.col("movie_id").alias("_sent"), F.coalesce("canonical_id", "movie_id").alias("_target"))
    published = known.select(F.col("movie_id").alias("_target"), F.lit(True).alias("_published"))
    return stored(targets.join(published, "_target", "left"))


def tag_ratings(ratings: DataFrame, targets: DataFrame) -> DataFrame:
    """Every feed row with user_id, sent_movie_id, movie_id and a ``status``.

    status is invalid_id (a missing id), orphan (no such published movie after the
    remap), invalid_rating (null or NaN rating) or accepted.  No range check.
    """
    user, movie = F.col("userId"), F.col("movieId")
    return ratings.join(targets, movie == F.col("_sent"), "left").select(
        "seq", user.alias("user_id"), movie.alias("sent_movie_id"),
        F.when(user.isNotNull(), F.coalesce("_target", movie)).otherwise(movie).alias("movie_id"),
        "rating", "timestamp",
        F.when(user.isNull() | movie.isNull(), F.lit(INVALID_ID))
        .when(F.col("_published").isNull(), F.lit(ORPHAN))
        .when(is_missing_number("rating"), F.lit(INVALID_RATING))
        .otherwise(F.lit(ACCEPTED)).alias("status"),
    )


def accepted_lines(tagged: DataFrame) -> DataFrame:
    # The null checks follow from the status, but only as such do they reach the scan.
    return tagged.where(F.col("user_id").isNotNull() & F.col("sent_movie_id").isNotNull() & (F.col("status") == ACCEPTED))


def by_pair(lines: DataFrame, *others: str) -> DataFrame:
    """Lines dealt to tasks by user and movie, so that later steps per pair need no shuffle."""
    return lines.repartition("user_id", "movie_id", *others)


def last_per_pair(accepted: DataFrame) -> DataFrame:
    """Per (user_id, movie_id): rating and rated_at of the highest seq, seq and lines."""
    return (
        by_pair(accepted).groupBy("user_id", "movie_id")
        .agg(
            F.max("seq").alias("seq"),
            F.max_by("rating", "seq").alias("rating"),
            F.max_by("timestamp", "seq").alias("timestamp"),
            F.count(F.lit(1)).alias("lines"),
        )
        .withColumn("rated_at", epoch_to_iso("timestamp"))
    )


def lines_by_outcome(tagged: DataFrame) -> DataFrame:
    """The last accepted line per user and movie, and every rejected line, from one aggregation.

    Returns ``status``, ``user_id``, ``movie_id``, ``seq``, ``rating``, ``timestamp``, ``rated_at`` and
    ``lines``, the number of feed lines behind a row.
    """
    alone = F.when(F.col("status") != ACCEPTED, F.col("seq"))
    return (
        by_pair(tagged.withColumn("alone", alone), "alone").groupBy("status", "user_id", "movie_id", "alone")
        .agg(F.max("seq").alias("seq"), F.max_by("rating", "seq").alias("rating"),
             F.max_by("timestamp", "seq").alias("timestamp"), F.count(F.lit(1)).alias("lines"))
        .select("status", "user_id", "movie_id", "seq", "rating", "timestamp", epoch_to_iso("timestamp").alias("rated_at"), "lines")
    )


def upsert(existing: DataFrame, incoming: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``incoming`` replace rows of ``existing`` with the same keys."""
    incoming = stored(incoming.select(*existing.columns))
    return existing.join(incoming.select(*keys), keys, "left_anti").select(*existing.columns).unionByName(incoming)


def insert_missing(existing: DataFrame, incoming: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``incoming`` whose keys ``existing`` lacks, added once each."""
    new = incoming.select(*keys).distinct().join(existing.select(*keys), keys, "left_anti")
    return existing.select(*keys).unionByName(new)
