"""Report ordering, ties and rounding on tables built here."""

from reelsmith.plans import recommend, reports

MOVIES = "movie_id bigint, title string, release_year bigint, decade string, omdb_director string"
RATINGS = "user_id bigint, movie_id bigint, rating double, rated_at string"


def test_ties_and_half_up_rounding(spark):
    movies = spark.createDataFrame(
        [(1, "A (2000)", 2000, "2000s", "Ann"), (2, "B (2000)", 2000, "2000s", "Bo"),
         (3, "C (1990)", 1990, "1990s", None), (4, "D", None, None, None)], MOVIES)
    # Movie 3: 40 ratings summing to 161.5, an exact mean of 4.0375.
    rows = [(u, 3, 4.0, None) for u in range(37)] + [(37, 3, 4.5, None), (38, 3, 4.5, None), (39, 3, 4.5, None)]
    rows += [(100, 1, 5.0, None), (101, 2, 5.0, None), (102, 4, 1.0, None)]
    ratings = spark.createDataFrame(rows, RATINGS)
    stats = {r.movie_id: r for r in reports.movie_rating_stats(movies, ratings).collect()}
    assert stats[3].avg_rating == 4.038 and stats[3].rating_count == 40
    # Two movies tie on mean and count: the lower id wins.
    assert [tuple(r) for r in reports.top_movie(movies, ratings).collect()] == [(1, "A (2000)", 5.0, 1)]
    # Unknown directors form one group that competes: two movies against one each.
    assert [tuple(r) for r in reports.top_director(movies).collect()] == [("(Unknown)", 2)]
    by_year = [tuple(r) for r in reports.rating_by_year(movies, ratings).collect()]
    assert by_year == [(1990, 4.038, 40), (2000, 5.0, 2)]
    assert reports.unrated_movies(movies, ratings).count() == 0


def test_top_genres_support_and_ties(spark):
    genres = spark.createDataFrame([(1, "Drama"), (2, "Comedy"), (3, "Noir")], "genre_id bigint, name string")
    links = spark.createDataFrame([(1, 1), (1, 2), (2, 3)], "movie_id bigint, genre_id bigint")
    rows = [(u, 1, 3.0, None) for u in range(10)] + [(u, 2, 5.0, None) for u in range(9)]
    ratings = spark.createDataFrame(rows, RATINGS)
    got = [tuple(r) for r in reports.top_genres(ratings, links, genres).collect()]
    # Noir has nine ratings and misses the minimum; Comedy and Drama tie and sort by name.
    assert got == [("Comedy", 3.0, 10), ("Drama", 3.0, 10)]


def test_means_do_not_depend_on_row_order(spark):
    values = [3.8, 1.9, 3.3, 3.6, 4.0, 1.9, 2.7, 1.9]
    movies = spark.createDataFrame([(1, "Heat")], "movie_id long, title string")
    for order in (values, sorted(values), sorted(values, reverse=True)):
        ratings = spark.createDataFrame([(1, v) for v in order], "movie_id long, rating double").coalesce(1)
        assert reports.movie_rating_stats(movies, ratings).first().avg_rating == 2.888


def test_ratings_of_any_size_are_reported(spark):
    movies = spark.createDataFrame([(1, "Heat", 1995), (2, "Ran", 1985), (3, "M", 1931)], "movie_id long, title string, release_year long")
    rows = [(1, 1, 1e21), (2, 1, -1e21), (3, 1, 4.5), (1, 2, float("inf")), (2, 2, 4.0), (1, 3, 1e21), (2, 3, 1.0)]
    ratings = spark.createDataFrame(rows, "user_id long, movie_id long, rating double")
    assert [tuple(r) for r in reports.rating_by_year(movies, ratings).collect()] == [(1931, 5e20, 2), (1985, float("inf"), 2), (1995, 1.5, 3)]
    assert reports.top_movie(movies, ratings).first().movie_id == 2
    scores = [r.score for r in recommend.recommendations(movies, ratings).collect()]
    assert scores and all(abs(score) < float("inf") for score in scores)
