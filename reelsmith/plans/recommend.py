"""Movies to recommend to each user.

A rating is predicted as the movie's mean, drawn towards the mean of all ratings where there
are few, plus how far the user usually departs from the means of the movies they rated.  The
order of movies is then the same for every user, so nobody has to be paired with all movies:
a user's best unrated movies follow from the places that their rated ones take in that order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.genres import sequential_ids
from ..operators.joins import materialize, stored

#: Ratings count as no larger than this, so that predictions stay finite numbers.
LARGEST_RATING = 1e100


def recommendations(movies: DataFrame, ratings: DataFrame, k: int = 10, damping: int = 5) -> DataFrame:
    """The ``k`` unrated movies with the highest predicted rating for each user, best first.

    Only movies with a rating are recommended.  ``damping`` is the number of average ratings
    that every movie and user is taken to have besides their own.
    """
    ratings = ratings.withColumn("rating", F.greatest(F.least("rating", F.lit(LARGEST_RATING)), F.lit(-LARGEST_RATING)))
    totals = materialize(ratings.groupBy("movie_id").agg(F.sum("rating").alias("rating_sum"), F.count(F.lit(1)).alias("rating_count")))
    rating_sum, count = totals.agg(F.sum("rating_sum"), F.sum("rating_count")).first()
    mean = rating_sum / count if count else 0.0
    quality = (F.col("rating_sum") + damping * mean) / (F.col("rating_count") + damping)
    ranked = stored(sequential_ids(totals.select("movie_id", quality.alias("quality")),
                                   [F.col("quality").desc(), F.col("movie_id")], "place"))

    rated = ratings.join(ranked, "movie_id").select("user_id", "place", (F.col("rating") - F.col("quality")).alias("departure"))
    nth = F.row_number().over(Window.partitionBy("user_id").orderBy("place"))
    # The n-th unrated movie stands behind all rated ones that have fewer than n unrated ones before them.
    users = rated.withColumn("unrated_before", F.col("place") - nth).groupBy("user_id").agg(
        (F.sum("departure") / (F.count(F.lit(1)) + damping)).alias("departure"),
        F.array(*[n + F.count_if(F.col("unrated_before") < n) for n in range(1, k + 1)]).alias("places"))
    picks = users.select("user_id", "departure", F.posexplode("places").alias("at", "place"))
    named = stored(ranked.join(movies.select("movie_id", "title"), "movie_id"))
    return picks.join(named, "place").select(
        "user_id", (F.col("at") + 1).alias("rank"), "movie_id", "title", (F.col("quality") + F.col("departure")).alias("score"))
