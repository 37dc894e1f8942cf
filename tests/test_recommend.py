"""Recommendations against the same rule worked out for every user and movie."""

import random
from collections import defaultdict

import pytest

from reelsmith.plans.recommend import recommendations


def test_best_unrated_movies_of_every_user(spark):
    choose = random.Random(5)
    movies = [(movie, f"Movie {movie}") for movie in range(25)]
    # User 0 rated all movies but three, user 1 a single one; movies 23 and 24 have no rating.
    rated = {(0, m) for m in range(20)} | {(1, 22), (2, 21), (2, 20)} | {(choose.randrange(3, 12), choose.randrange(23)) for _ in range(90)}
    ratings = [(user, movie, choose.randrange(1, 11) / 2, None) for user, movie in sorted(rated)]
    got = defaultdict(list)
    for row in recommendations(spark.createDataFrame(movies, "movie_id long, title string"),
                               spark.createDataFrame(ratings, "user_id long, movie_id long, rating double, rated_at string")).collect():
        assert row.title == f"Movie {row.movie_id}"
        got[row.user_id].append((row["rank"], row.movie_id, row.score))

    of_movie = defaultdict(list)
    for _, movie, rating, _ in ratings:
        of_movie[movie].append(rating)
    mean = sum(r[2] for r in ratings) / len(ratings)
    quality = {movie: (sum(values) + 5 * mean) / (len(values) + 5) for movie, values in of_movie.items()}
    for user in {user for user, _ in rated}:
        best = sorted((m for m in quality if (user, m) not in rated), key=lambda m: (-round(quality[m], 9), m))[:10]
        own = [rating - quality[movie] for who, movie, rating, _ in ratings if who == user]
        found = sorted(got[user])
        assert [rank for rank, _, _ in found] == list(range(1, len(best) + 1))
        assert [movie for _, movie, _ in found] == best
        assert [score for _, _, score in found] == pytest.approx([quality[m] + sum(own) / (len(own) + 5) for m in best])


def test_no_ratings_give_no_recommendations(spark):
    assert recommendations(spark.createDataFrame([], "movie_id long, title string"), spark.createDataFrame(
        [], "user_id long, movie_id long, rating double, rated_at string")).count() == 0
