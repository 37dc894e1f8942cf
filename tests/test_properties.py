"""Laws of the load and the shape of the physical plans."""

import os

import pytest

from compare import spark_rows
from reelsmith.plans import jobs, reports
from reelsmith.plans.catalogue import MovieLoad
from reelsmith.plans.rating_load import RatingLoad


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "odd")


def test_counter_laws(spark, folder):
    c = dict(spark_rows(jobs.full_refresh_load(spark, folder)))
    assert c["ratings_total"] == c["ratings_ok"] + c["ratings_err"]
    dups = jobs.duplicate_map(spark, folder)
    repeats = jobs.movie_load(spark, folder, enriched=False).duplicates.count()
    assert c["movies_total"] == c["movies_ok"] + c["movies_err"] + repeats
    assert c["genre_links_ok"] == jobs.resolve_genre_ids(spark, folder).count()
    assert dups.count() <= c["movies_total"] - c["movies_ok"] - c["movies_err"]


def test_repartitioned_inputs_give_the_same_tables(spark, folder):
    movies = jobs.movies_raw(spark, folder)
    ratings = jobs.ratings_raw(spark, folder)
    a = MovieLoad(movies, jobs.lookup_responses(spark, folder))
    b = MovieLoad(movies.repartition(7, "title"), jobs.lookup_responses(spark, folder).repartition(5))
    assert sorted(spark_rows(a.movies)) == sorted(spark_rows(b.movies))
    assert sorted(spark_rows(a.genre_table)) == sorted(spark_rows(b.genre_table))
    ra = RatingLoad(ratings, a.movies.select("movie_id"), a.duplicate_map)
    rb = RatingLoad(ratings.repartition(11, "userId"), b.movies.select("movie_id"), b.duplicate_map)
    assert sorted(spark_rows(ra.ratings)) == sorted(spark_rows(rb.ratings))


def test_no_python_in_load_or_report_plans(spark, folder):
    r = jobs.rating_load_of(spark, folder)
    plans = [r.ratings, jobs.movie_catalogue_load(spark, folder), jobs.top_genres(spark, folder)]
    for df in plans:
        text = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_rating_scan_prunes_and_pushes_filters(spark, folder):
    r = jobs.rating_load_of(spark, folder)
    text = r.ratings._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(userId), IsNotNull(movieId)]" in text
    assert "BroadcastHashJoin" in text
    assert text.count("Exchange hashpartitioning") == 1


def test_reports_aggregate_before_joining(spark, folder):
    m = jobs.movie_load(spark, folder, enriched=False)
    r = jobs.rating_load_of(spark, folder, m)
    plan = reports.genre_rating_stats(r.ratings, m.movie_genres, m.genre_table)
    text = plan._jdf.queryExecution().optimizedPlan().toString()
    # The per-movie aggregate sits below the join with the bridge.
    join_at = text.find("Join Inner")
    assert join_at >= 0 and "Aggregate [movie_id" in text[join_at:]


def test_report_scan_reads_only_needed_columns(spark, folder):
    m = jobs.movie_load(spark, folder, enriched=False)
    text = reports.top_director(m.movies)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<seq:bigint,movieId:bigint,title:string>" in text


def test_joins_without_broadcast_give_the_same_tables(spark, folder):
    ratings = jobs.ratings_raw(spark, folder)

    def results():
        m = jobs.movie_load(spark, folder, enriched=False)
        r = RatingLoad(ratings, m.movies, m.duplicate_map)
        return [sorted(spark_rows(df), key=repr) for df in (m.tagged, r.tagged, r.ratings)]

    normal = results()
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert results() == normal
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_rating_feed_is_scanned_once_for_all_its_lines(spark, folder):
    text = jobs.rating_load_of(spark, folder).tagged._jdf.queryExecution().executedPlan().toString()
    assert text.count("ratings_raw.parquet") == 1


def test_snapshot_query_covers_all_genres_with_movies(spark, folder):
    jobs.full_refresh_load(spark, folder)
    found = spark_rows(jobs.scan_tables_sql(spark, folder).select("genre", "movies"))
    links = jobs.movie_load(spark, folder, enriched=False)
    named = links.movie_genres.join(links.genre_table, "genre_id").groupBy("name").count()
    assert sorted(found) == sorted(spark_rows(named))


def test_lines_are_counted_after_a_single_shuffle_by_pair(spark, folder):
    # Counting before the shuffle would hold nearly every line of a task in memory.
    plan = jobs.remap_collisions(spark, folder)._jdf.queryExecution().executedPlan().toString()
    by_pair = [line for line in plan.splitlines() if "Exchange hashpartitioning(user_id" in line]
    assert len(by_pair) == 1 and "Aggregate" not in plan[plan.index(by_pair[0]):].split("Join")[0]
