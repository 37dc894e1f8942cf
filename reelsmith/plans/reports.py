"""Reports over the published tables.

Rating reports first reduce the fact table to one row per movie (sum and count,
map-side combined), so hot movies never skew a join and the genre bridge never
multiplies the fact rows.  Means are taken at the end as total sum over total
count and rounded half up to three places.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.exact_mean import merged_sums, partial_sums, rounded_means
from ..operators.joins import materialize, stored

UNKNOWN_DIRECTOR = "(Unknown)"


def per_movie(ratings: DataFrame) -> DataFrame:
    """Sums and counts of the published ratings of each movie, for ``merged_sums`` and ``rounded_means``.

    Reports take such sums, stored by an earlier run, in place of the ratings.
    """
    return ratings if "scale" in ratings.columns else partial_sums(ratings, ["movie_id"], "rating")


def _means(sums: DataFrame, key: str) -> DataFrame:
    """``key``, ``avg_rating`` (rounded) and ``rating_count``."""
    return rounded_means(sums, [key]).select(key, F.col("mean").alias("avg_rating"), F.col("n").alias("rating_count"))


def movie_rating_stats(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Every rated movie: movie_id, title, avg_rating, rating_count."""
    return _means(per_movie(ratings), "movie_id").join(movies.select("movie_id", "title"), "movie_id").select(
        "movie_id", "title", "avg_rating", "rating_count"
    )


def rating_summary(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """``movies`` with ``rating_count`` (0 if none) and ``avg_rating``."""
    return movies.join(_means(per_movie(ratings), "movie_id"), "movie_id", "left").withColumn(
        "rating_count", F.coalesce("rating_count", F.lit(0)).cast("bigint"))


def catalogue_overview(movies: DataFrame, ratings: DataFrame, movie_genres: DataFrame, genres: DataFrame) -> DataFrame:
    """Every movie with its genre names in id order, its number of ratings and their rounded mean."""
    named = movie_genres.join(genres, "genre_id").groupBy("movie_id").agg(
        F.array_sort(F.collect_list(F.struct("genre_id", "name"))).alias("linked"))
    return rating_summary(movies, ratings).join(named, "movie_id", "left").select(
        "movie_id", "title", "release_year", "omdb_director",
        F.coalesce(F.col("linked.name"), F.array().cast("array<string>")).alias("genres"),
        "rating_count", "avg_rating")


def enriched_catalogue(movies: DataFrame, ratings: DataFrame, movie_genres: DataFrame, genres: DataFrame) -> DataFrame:
    """The whole record of every movie, with its genre names and rating summary."""
    overview = catalogue_overview(movies, ratings, movie_genres, genres)
    return movies.join(overview.select("movie_id", "genres", "rating_count", "avg_rating"), "movie_id")


def top_movie(movies: DataFrame, ratings: DataFrame, k: int = 1) -> DataFrame:
    """Highest rounded mean, then most ratings, then lowest id."""
    return movie_rating_stats(movies, ratings).orderBy(
        F.col("avg_rating").desc(), F.col("rating_count").desc(), F.col("movie_id").asc()
    ).limit(k)


def top_movies_min_support(movies: DataFrame, ratings: DataFrame, k: int = 10,
                           min_count: int = 10) -> DataFrame:
    """Best-rated movies among those with at least ``min_count`` ratings."""
    return (
        movie_rating_stats(movies, ratings)
        .where(F.col("rating_count") >= min_count)
        .orderBy(F.col("avg_rating").desc(), F.col("rating_count").desc(), F.col("movie_id").asc())
        .limit(k)
    )


def genre_rating_stats(ratings: DataFrame, movie_genres: DataFrame, genres: DataFrame) -> DataFrame:
    """Every genre with a rating: genre, avg_rating, rating_count (once per linked genre)."""
    linked = per_movie(ratings).join(movie_genres, "movie_id").join(
        genres.select("genre_id", "name"), "genre_id"
    )
    return _means(merged_sums(linked, [F.col("name").alias("genre")]), "genre")


def top_genres(ratings: DataFrame, movie_genres: DataFrame, genres: DataFrame,
               k: int = 5, min_count: int = 10) -> DataFrame:
    """The ``k`` genres with the highest rounded mean among those with ``min_count`` ratings."""
    return (
        genre_rating_stats(ratings, movie_genres, genres)
        .where(F.col("rating_count") >= min_count)
        .orderBy(F.col("avg_rating").desc(), F.col("rating_count").desc(), F.col("genre").asc())
        .limit(k)
    )


def director_movie_counts(movies: DataFrame) -> DataFrame:
    """Movies per director value; a missing director is '(Unknown)'."""
    return movies.groupBy(
        F.coalesce("omdb_director", F.lit(UNKNOWN_DIRECTOR)).alias("director")
    ).agg(F.count(F.lit(1)).alias("movie_count"))


def top_director(movies: DataFrame, k: int = 1) -> DataFrame:
    return director_movie_counts(movies).orderBy(
        F.col("movie_count").desc(), F.col("director").asc()
    ).limit(k)


def _rating_by(movies: DataFrame, ratings: DataFrame, column: str) -> DataFrame:
    per = per_movie(ratings).join(
        movies.where(F.col(column).isNotNull()).select("movie_id", column), "movie_id"
    )
    return _means(merged_sums(per, [column]), column)


def rating_by_year(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Mean rating per release year (of the movie), in year order."""
    return _rating_by(movies, ratings, "release_year").orderBy("release_year")


def rating_by_decade(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    return _rating_by(movies, ratings, "decade").orderBy("decade")


def unrated_movies(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Movies without any published rating."""
    rated = ratings.select("movie_id").distinct()
    return movies.join(rated, "movie_id", "left_anti").select("movie_id", "title", "release_year")


def rating_distribution(ratings: DataFrame) -> DataFrame:
    """Published ratings per rating value with their share of all ratings.

    The per-value counts are computed once and the total is their sum, so the
    ratings are not scanned a second time for the denominator.
    """
    counts = materialize(ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("rating_count")))
    total = counts.agg(F.sum("rating_count")).first()[0]
    return counts.select(
        "rating", "rating_count",
        (F.col("rating_count") / F.lit(total if total else None).cast("double")).alias("share"),
    )


def user_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per user: rating_count, plain mean, first and last rated_at (ISO text orders in time)."""
    return ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rating_count"),
        F.avg("rating").alias("avg_rating"),
        F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at"),
    )


def rating_by_rated_year(ratings: DataFrame) -> DataFrame:
    """Mean stored rating per UTC calendar year of rated_at."""
    year = F.substring("rated_at", 1, 4).cast("bigint").alias("rated_year")
    return _means(partial_sums(ratings.where(F.col("rated_at").isNotNull()), [year], "rating"), "rated_year")


def runtime_by_decade(movies: DataFrame) -> DataFrame:
    return (
        movies.where(F.col("decade").isNotNull())
        .groupBy("decade")
        .agg(
            F.count(F.lit(1)).alias("movie_count"),
            F.count("omdb_runtime_minutes").alias("runtime_movies"),
            F.avg("omdb_runtime_minutes").alias("avg_runtime"),
        )
    )


def director_box_office(movies: DataFrame) -> DataFrame:
    return (
        movies.where(F.col("omdb_director").isNotNull())
        .groupBy(F.col("omdb_director").alias("director"))
        .agg(
            F.count(F.lit(1)).alias("movie_count"),
            F.count("omdb_box_office").alias("box_office_movies"),
            F.sum("omdb_box_office").alias("box_office_total"),
        )
    )


def genre_by_decade(movies: DataFrame, movie_genres: DataFrame, genres: DataFrame) -> DataFrame:
    """Distinct movies per (decade, genre); a null decade is a group of its own."""
    return (
        movies.select("movie_id", "decade")
        .join(movie_genres, "movie_id")
        .join(genres.select("genre_id", "name"), "genre_id")
        .groupBy("decade", F.col("name").alias("genre"))
        .agg(F.count(F.lit(1)).alias("movie_count"))
    )


def genre_cooccurrence(movie_genres: DataFrame, genres: DataFrame) -> DataFrame:
    """Movies linked to both genres of each pair, names ordered by code point.

    Movies are first grouped by their genre set, so pairs are generated once per
    distinct set and weighted by the number of movies that share it.
    """
    sets = movie_genres.groupBy("movie_id").agg(F.array_sort(F.collect_set("genre_id")).alias("gs"))
    weighted = sets.groupBy("gs").agg(F.count(F.lit(1)).alias("movies"))
    pairs = weighted.select(
        "movies",
        F.explode(
            F.flatten(
                F.transform(
                    "gs",
                    lambda a, i: F.transform(
                        F.slice("gs", i + 2, F.greatest(F.size("gs") - i - 1, F.lit(0))),
                        lambda b: F.struct(a.alias("x"), b.alias("y")),
                    ),
                )
            )
        ).alias("p"),
    ).groupBy(F.col("p.x").alias("x"), F.col("p.y").alias("y")).agg(
        F.sum("movies").alias("movie_count")
    )
    names = genres.select("genre_id", "name")
    nx = names.select(F.col("genre_id").alias("x"), F.col("name").alias("nx"))
    ny = names.select(F.col("genre_id").alias("y"), F.col("name").alias("ny"))
    named = pairs.join(nx, "x").join(ny, "y")
    # Spark compares strings by UTF-8 bytes, which orders them by code point.
    return named.select(
        F.least("nx", "ny").alias("genre_a"),
        F.greatest("nx", "ny").alias("genre_b"),
        F.col("movie_count").cast("bigint").alias("movie_count"),
    )


def approx_distinct_raters_by_genre(ratings: DataFrame, movie_genres: DataFrame,
                                    genres: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct raters per genre; ``ratings`` may name a user and movie more than once.

    Each task sketches the raters it sees of each genre, so only sketches are shuffled.
    """
    links = stored(movie_genres.join(genres, "genre_id").select("movie_id", F.col("name").alias("genre")))
    return (
        ratings.select("user_id", "movie_id").join(links, "movie_id")
        .groupBy("genre")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).alias("raters"))
    )


def heavy_movies(ratings: DataFrame, share: float = 0.01) -> DataFrame:
    """Movies holding at least ``share`` of all ratings, with their counts.

    The per-movie count is a map-side combined hash aggregate, so the counts are
    exact at the cost of one narrow shuffle; only the threshold needs the total.
    """
    counts = materialize(ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("est_count")))
    total = counts.agg(F.sum("est_count")).first()[0] or 0
    return counts.where(F.col("est_count") >= F.lit(share * total))


def approx_median_rating_by_year(movies: DataFrame, ratings: DataFrame,
                                 accuracy: int = 10000) -> DataFrame:
    """Per release year: exact rating_count and approximate median rating."""
    years = stored(movies.where(F.col("release_year").isNotNull()).select("movie_id", "release_year"))
    return (
        ratings.select("movie_id", "rating").join(years, "movie_id")
        .groupBy("release_year")
        .agg(
            F.count(F.lit(1)).alias("rating_count"),
            F.percentile_approx("rating", 0.5, accuracy).alias("median_rating"),
        )
    )
