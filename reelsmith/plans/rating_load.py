"""Rating load: feed rows to the ratings and users tables.

    ratings feed -> rows without both ids are invalid
                 -> remap duplicate movie ids (one step) -> unknown movie: orphan
                 -> null or NaN rating: invalid -> accepted
                 -> last accepted line per (user, movie) -> ratings
                 -> users of accepted lines -> users
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import ratings as R


class RatingLoad:
    """Lazily built outputs of loading one rating feed against published movies."""

    def __init__(self, ratings_raw: DataFrame, movies: DataFrame, duplicate_map: DataFrame):
        self.raw = ratings_raw
        self.movies = movies
        self.mapping = duplicate_map

    @cached_property
    def targets(self) -> DataFrame:
        return R.rating_targets(self.mapping, self.movies)

    @cached_property
    def tagged(self) -> DataFrame:
        return R.tag_ratings(self.raw, self.targets)

    @cached_property
    def accepted(self) -> DataFrame:
        return R.accepted_lines(self.tagged)

    @cached_property
    def pairs(self) -> DataFrame:
        """Per (user_id, movie_id): the winning line's seq, rating, rated_at and lines."""
        return R.last_per_pair(self.accepted)

    @cached_property
    def ratings(self) -> DataFrame:
        return self.pairs.select("user_id", "movie_id", "rating", "rated_at")

    @cached_property
    def users(self) -> DataFrame:
        return self.accepted.select("user_id").distinct()

    @cached_property
    def invalid(self) -> DataFrame:
        """Rejected rows: seq, user_id, movie_id, reason (missing_id or missing_rating)."""
        return self.tagged.where(F.col("status").isin(R.INVALID_ID, R.INVALID_RATING)).select(
            "seq", "user_id", "movie_id",
            F.when(F.col("status") == R.INVALID_ID, F.lit("missing_id"))
            .otherwise(F.lit("missing_rating")).alias("reason"),
        )

    @cached_property
    def orphans(self) -> DataFrame:
        return self.tagged.where(F.col("status") == R.ORPHAN).select("seq", "user_id", "movie_id")

    def counters(self) -> DataFrame:
        """One-row frame of the rating counters of the load."""
        s = F.col("status")
        return self.tagged.agg(
            F.count(F.lit(1)).alias("ratings_total"),
            F.count_if(s == R.ACCEPTED).alias("ratings_ok"),
            F.count_if(s != R.ACCEPTED).alias("ratings_err"),
            F.count_if(s.isin(R.ACCEPTED, R.INVALID_RATING)).alias("users_ok"),
            F.lit(0).cast("bigint").alias("users_err"),
        )
