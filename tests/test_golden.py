"""Hand-derived end-to-end case: every table, counter, issue and report of a small load.

All rows are made up for the test; the saved responses imitate the metadata service.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reelsmith import schemas
from reelsmith.plans import reports
from reelsmith.plans.full_load import full_refresh
from reelsmith.sources import snapshots as S

MOVIES = [
    (0, 1, "Alpha (1995)", "Drama|Comedy"),
    (1, 2, "Beta, The (Le Beta) (2001)", "Drama"),
    (2, 3, " Alpha (1995)", "Horror"),
    (3, 4, "Alpha (1995) ", "Comedy"),
    (4, 5, "Gamma", "(no genres listed)"),
    (5, 6, "Delta (1999)", " Drama ||Drama"),
    (6, 7, "Old Name (1980)", "Western"),
    (7, 7, "New Name (1984)", "Noir"),
    (8, 8, "Unrated (2010)", "Comedy"),
]

RATINGS = [
    (0, 10, 1, 4.0, 1000000000), (1, 10, 3, 2.0, 900000000), (2, 11, 1, 5.0, 1000000060),
    (3, 11, 2, 4.5, None), (4, 11, 2, None, 1000000120), (5, 12, 99, 3.0, 1000000180),
    (6, 13, 5, None, 1000000240), (7, 14, 4, 5.0, 0), (8, 14, 6, 3.0, 99999999999),
    (9, 10, 7, 1.0, 1000000300), (10, 11, 7, 1.5, 1000000360), (11, 14, 7, 1.5, 1000000420),
]

T0 = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)
RESPONSES = [
    (1, "Alpha", 1995, 200, '{"Response":"True","imdbID":"tt1","Director":"Ann Lee","Plot":"A plot.",'
                            '"BoxOffice":"$1,000","Runtime":"81 min"}', None, T0),
    (2, "Beta, The", 2001, 200, '{"Response":"True","Director":"Ann Lee, Bo Kim","BoxOffice":"N/A"}', None, T0),
    (3, "Alpha", None, 200, '{"Response":"False","Error":"not found"}', None, T0),
    (4, "Gamma", None, 500, "", None, T0),
    (5, "Delta", 1999, 200, '{"Response":"True","Director":"Ann Lee"}', None, T0),
    (6, "Old Name", 1980, 200, '{"Response":"True","Director":"Cy Roe"}', None, T0),
    (7, "New Name", 1984, 200, '{"Response":"True","Director":"N/A"}', None, T0),
    (8, "Unrated", 2010, 200, "{bad", None, T0),
]


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    movies = spark.createDataFrame(MOVIES, schemas.MOVIES_FEED)
    ratings = spark.createDataFrame(RATINGS, schemas.RATINGS_FEED)
    responses = spark.createDataFrame(RESPONSES, schemas.LOOKUP_RESPONSES)
    root = str(tmp_path_factory.mktemp("golden"))
    result = full_refresh(spark, movies, ratings, responses, root)
    tables = {n: S.read_table(spark, result.folder, n) for n in S.TABLE_NAMES + ("duplicate_map",)}
    return result, tables, root


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_tables(run):
    _, t, _ = run
    assert rows(t["duplicate_map"], "movie_id", "canonical_id") == [(3, 1)]
    movies = {r.movie_id: r for r in t["movies"].collect()}
    assert sorted(movies) == [1, 2, 4, 5, 6, 7, 8]
    assert movies[4].release_year is None and movies[4].title == "Alpha (1995) "
    assert movies[7].title == "New Name (1984)" and movies[7].omdb_director is None
    assert (movies[1].omdb_imdb_id, movies[1].omdb_box_office, movies[1].omdb_runtime_minutes) == ("tt1", 1000, 81)
    assert movies[2].omdb_director == "Ann Lee, Bo Kim" and movies[2].omdb_box_office is None
    assert rows(t["genres"], "genre_id", "name") == [(1, "Drama"), (2, "Comedy"), (3, "Western"), (4, "Noir")]
    assert rows(t["movie_genres"], "movie_id", "genre_id") == [
        (1, 1), (1, 2), (2, 1), (4, 2), (6, 1), (7, 3), (7, 4), (8, 2)]
    assert rows(t["users"], "user_id") == [(10,), (11,), (14,)]
    assert rows(t["ratings"], "user_id", "movie_id", "rating", "rated_at") == sorted([
        (10, 1, 2.0, "1998-07-09T16:00:00"), (11, 1, 5.0, "2001-09-09T01:47:40"),
        (11, 2, 4.5, None), (14, 4, 5.0, "1970-01-01T00:00:00"), (14, 6, 3.0, None),
        (10, 7, 1.0, "2001-09-09T01:51:40"), (11, 7, 1.5, "2001-09-09T01:52:40"),
        (14, 7, 1.5, "2001-09-09T01:53:40")])


def test_counters_and_issues(run):
    result, _, _ = run
    counters = dict(rows(result.counters, "metric", "value"))
    assert counters == {"movies_total": 9, "movies_ok": 8, "movies_err": 0, "genre_links_ok": 9,
                        "genre_links_err": 0, "ratings_total": 12, "ratings_ok": 9, "ratings_err": 3,
                        "users_ok": 11, "users_err": 0}
    reasons = dict(rows(result.issues.groupBy("reason").count(), "reason", "count"))
    assert reasons == {"duplicate": 1, "http_error": 1, "not_found": 1, "exception": 1,
                       "orphan_rating": 1, "invalid_rating": 2}
    assert all(v == 0 for _, v in rows(result.audit, "rule", "violations"))


def test_reports(run):
    _, t, _ = run
    m, r, mg, g = t["movies"], t["ratings"], t["movie_genres"], t["genres"]
    assert [tuple(x) for x in reports.top_movie(m, r).collect()] == [(4, "Alpha (1995) ", 5.0, 1)]
    assert reports.top_genres(r, mg, g).count() == 0
    assert [tuple(x) for x in reports.top_genres(r, mg, g, min_count=3).collect()] == [
        ("Comedy", 4.0, 3), ("Drama", 3.625, 4), ("Noir", 1.333, 3), ("Western", 1.333, 3)]
    assert [tuple(x) for x in reports.top_director(m).collect()] == [("(Unknown)", 4)]
    assert [tuple(x) for x in reports.rating_by_year(m, r).collect()] == [
        (1984, 1.333, 3), (1995, 3.5, 2), (1999, 3.0, 1), (2001, 4.5, 1)]


def test_snapshot_is_latest_and_rerun_is_identical(spark, run):
    result, tables, root = run
    assert S.latest_snapshot(spark, root) == result.folder
    again = full_refresh(spark, spark.createDataFrame(MOVIES, schemas.MOVIES_FEED),
                         spark.createDataFrame(RATINGS, schemas.RATINGS_FEED),
                         spark.createDataFrame(RESPONSES, schemas.LOOKUP_RESPONSES), root)
    assert S.latest_snapshot(spark, root) == again.folder != result.folder
    for n in S.TABLE_NAMES:
        cols = tables[n].columns
        assert rows(S.read_table(spark, again.folder, n), *cols) == rows(tables[n], *cols)


def test_missing_input_fails_before_writing(spark, run):
    _, _, root = run
    before = S.latest_snapshot(spark, root)
    with pytest.raises(Exception):
        full_refresh(spark, spark.read.schema(schemas.MOVIES_FEED).parquet(root + "/no_such_feed"),
                     spark.createDataFrame(RATINGS, schemas.RATINGS_FEED), None, root)
    assert S.latest_snapshot(spark, root) == before


def test_open_tables_for_sql(spark, run):
    _, _, root = run
    S.open_tables(spark, root)
    got = spark.sql("SELECT count(*) AS n FROM ratings r JOIN movies m USING (movie_id)").first().n
    assert got == 8


def test_delete_cascade(spark, run):
    from reelsmith.plans.full_load import apply_removals

    result, _, root = run
    requests = spark.createDataFrame(
        [(1, 7, None, None, T0), (2, 7, None, None, T0), (3, None, 14, None, T0), (4, None, None, "Drama", T0),
         (5, 12345, None, None, T0), (6, None, None, "comedy", T0)], schemas.REMOVAL_REQUESTS)
    folder, summary = apply_removals(spark, result.folder, requests, root)
    got = {r.table_name: (r.rows_before, r.rows_deleted, r.rows_after) for r in summary.collect()}
    assert got == {"movies": (7, 1, 6), "genres": (4, 1, 3), "movie_genres": (8, 5, 3),
                   "users": (3, 1, 2), "ratings": (8, 5, 3)}
    _, again = apply_removals(spark, folder, requests, root)
    assert all(r.rows_deleted == 0 for r in again.collect())
    ratings = S.read_table(spark, folder, "ratings")
    assert ratings.where(F.col("movie_id") == 7).count() == 0
