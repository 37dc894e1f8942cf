"""Movies that are one film for the lookup service.  All rows and answers are made up."""

import json

from reelsmith import schemas
from reelsmith.plans.film_merge import merge_films
from reelsmith.plans.full_load import full_refresh
from reelsmith.sources import snapshots as S


def test_ratings_and_ids_follow_the_first_movie(spark, tmp_path):
    films = {"Seven": "tt1", "Se7en": "tt1", "Sieben": "tt1", "Heat": "tt2", "None": "N/A", "Nil": "N/A"}
    titles = ["Se7en", "Heat", "Seven", "Seven", "Sieben", "None", "Nil"]
    movies = spark.createDataFrame([(i, 10 - i, title, "Drama") for i, title in enumerate(titles)], schemas.MOVIES_FEED)
    answers = spark.createDataFrame([(i, title, None, 200, json.dumps({"Response": "True", "imdbID": film}), None, None)
                                     for i, (title, film) in enumerate(films.items())], schemas.LOOKUP_RESPONSES)
    # User 1 rated three of the film's movies; the last line stands, whatever its movie.
    lines = [(1, 10, 5.0), (1, 6, 1.0), (1, 7, 2.0), (2, 8, 4.0), (3, 9, 3.0)]
    ratings = spark.createDataFrame([(i, user, movie, rating, 0) for i, (user, movie, rating) in enumerate(lines)], schemas.RATINGS_FEED)
    root = str(tmp_path)
    got = merge_films(spark, full_refresh(spark, movies, ratings, answers, root).folder, root)
    assert sorted(tuple(r) for r in got.collect()) == [
        (4, "Nil", [], 0, None), (5, "None", [], 0, None), (9, "Heat", [], 1, 3.0), (10, "Se7en", [6, 8], 2, 3.0)]
    folder = S.latest_snapshot(spark, root)
    assert {tuple(r) for r in S.read_table(spark, folder, "duplicate_map").collect()} == {(7, 10), (8, 10), (6, 10)}
    again = merge_films(spark, folder, root)
    assert sorted((r.movie_id, r.rating_count, r.merged_ids) for r in again.collect()) == [(4, 0, []), (5, 0, []), (9, 1, []), (10, 2, [])]
