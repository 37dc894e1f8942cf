"""Published movies that the metadata lookup shows to be the same film, merged into one.

Titles may differ although the service names the same film.  As with duplicate lines of the
feed, the movie that comes first in it stays, and the ratings of the others move to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import stored
from ..operators.ratings import upsert
from ..sources import snapshots as S
from .full_load import audit_tables, gate
from .reports import rating_summary


def same_films(movies: DataFrame) -> DataFrame:
    """``movie_id`` and ``canonical_id`` of every movie whose film another movie stands for.

    Movies are one film if they have the same ``omdb_imdb_id``; the one with the lowest ``seq`` stays.
    """
    known = movies.where("omdb_imdb_id IS NOT NULL")
    films = known.groupBy("omdb_imdb_id").agg(F.min_by("movie_id", "seq").alias("canonical_id"), F.count(F.lit(1)).alias("n"))
    return known.join(films.where("n > 1"), "omdb_imdb_id").where("movie_id != canonical_id").select("movie_id", "canonical_id")


def moved_ratings(ratings: DataFrame, merged: DataFrame) -> DataFrame:
    """``ratings`` (with ``seq``) after those of merged movies moved; a user's latest line for a film stays.

    Only ratings of films with several movies are grouped anew.
    """
    films = stored(merged.unionByName(merged.select(F.col("canonical_id").alias("movie_id"), "canonical_id").distinct()))
    moved = ratings.join(films, "movie_id").groupBy("user_id", F.col("canonical_id").alias("movie_id")).agg(
        F.max_by(F.struct("rating", "rated_at", "seq"), "seq").alias("last")).select("user_id", "movie_id", "last.*")
    return ratings.join(films, "movie_id", "left_anti").select(*moved.columns).unionByName(moved)


def merge_films(spark: SparkSession, refreshed: str, root: str, inputs: str | None = None) -> DataFrame:
    """Merge the movies of the full refresh in ``refreshed`` and publish the result as a new snapshot.

    Returns every film: ``movie_id``, ``title``, ``merged_ids``, ``rating_count`` and ``avg_rating``.
    """
    folder = S.snapshot_path(root, S.new_run_id())
    movies = S.read_table(spark, refreshed, "movies", line_numbers=True)
    merged = stored(same_films(movies))
    S.write_table(movies.join(merged, "movie_id", "left_anti"), folder, "movies")
    S.write_table(S.read_table(spark, refreshed, "movie_genres").join(merged, "movie_id", "left_anti"), folder, "movie_genres")
    S.write_table(moved_ratings(S.read_table(spark, refreshed, "ratings", line_numbers=True), merged), folder, "ratings")
    for name in ("genres", "users"):
        S.PartedTable.open(spark, refreshed, name).list_in(folder)
    # Whatever led to a merged movie leads to its film now.
    duplicates = S.read_table(spark, refreshed, "duplicate_map").join(
        merged.select(F.col("movie_id").alias("canonical_id"), F.col("canonical_id").alias("film")), "canonical_id", "left")
    duplicates = duplicates.select("movie_id", F.coalesce("film", "canonical_id").alias("canonical_id"))
    S.write_table(upsert(duplicates, merged, ["movie_id"]), folder, "duplicate_map")
    S.write_table(audit_tables(spark, folder), folder, "audit")
    gate(S.read_table(spark, folder, "audit"))
    S.publish(spark, folder, inputs)

    others = merged.groupBy(F.col("canonical_id").alias("movie_id")).agg(F.array_sort(F.collect_list("movie_id")).alias("merged_ids"))
    films = rating_summary(S.read_table(spark, folder, "movies"), S.read_table(spark, folder, "ratings"))
    return films.join(others, "movie_id", "left").select(
        "movie_id", "title", F.coalesce("merged_ids", F.array().cast("array<bigint>")).alias("merged_ids"), "rating_count", "avg_rating")
