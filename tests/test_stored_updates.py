"""Later files merged into stored tables; every row is made up for the test."""

from pyspark.sql import Observation

from reelsmith import schemas
from reelsmith.plans import jobs
from reelsmith.plans.delta import incremental_refresh, merge_rating_file
from reelsmith.plans.full_load import full_refresh
from reelsmith.plans.rating_runs import merge_rating_files
from reelsmith.sources import snapshots as S


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*(cols or df.columns)).collect())


def test_later_files_update_the_stored_snapshot(spark, tmp_path):
    root = str(tmp_path)
    movies = [(0, 1, "Alpha (1995)", "Drama"), (1, 2, "Beta (2001)", "Comedy"), (2, 3, "Alpha (1995)", "Drama")]
    ratings = [(0, 10, 1, 4.0, 0), (1, 11, 2, 3.0, 0)]
    first = full_refresh(spark, spark.createDataFrame(movies, schemas.MOVIES_FEED),
                         spark.createDataFrame(ratings, schemas.RATINGS_FEED), None, root)

    new_movies = spark.createDataFrame(
        [(0, 2, "Beta II (2002)", "Noir|Comedy"), (1, 4, "Delta (1999)", "Drama"), (2, None, "No Id", None)], schemas.MOVIES_FEED)
    new_ratings = spark.createDataFrame(
        [(0, 10, 3, 1.5, None), (1, 12, 4, 5.0, 60), (2, 11, 2, 3.0, 0), (3, 13, 99, 2.0, 0), (4, 14, 1, None, 0)],
        schemas.RATINGS_FEED)
    folder, changes = incremental_refresh(spark, first.folder, new_movies, new_ratings, None, root)
    assert rows(changes) == [("genres", 2, 1, 0, 3), ("movie_genres", 2, 2, 0, 4), ("movies", 2, 1, 1, 3),
                             ("ratings", 2, 1, 1, 3), ("users", 2, 1, 0, 3)]
    tables = {name: S.read_table(spark, folder, name) for name in (*S.TABLE_NAMES, "duplicate_map", "issues")}
    assert rows(tables["movies"], "movie_id", "title") == [(1, "Alpha (1995)"), (2, "Beta II (2002)"), (4, "Delta (1999)")]
    assert rows(tables["genres"], "genre_id", "name") == [(1, "Drama"), (2, "Comedy"), (3, "Noir")]
    assert rows(tables["movie_genres"], "movie_id", "genre_id") == [(1, 1), (2, 2), (2, 3), (4, 1)]
    assert rows(tables["users"]) == [(10,), (11,), (12,)]
    assert rows(tables["ratings"], "user_id", "movie_id", "rating") == [(10, 1, 1.5), (11, 2, 3.0), (12, 4, 5.0)]
    assert rows(tables["duplicate_map"]) == [(3, 1)]
    assert rows(tables["issues"], "source", "seq", "reason") == [
        ("movies_delta", 2, "invalid_movie"), ("ratings_delta", 3, "orphan_rating"), ("ratings_delta", 4, "invalid_rating")]

    again, changes = incremental_refresh(spark, folder, new_movies, new_ratings, None, root)
    assert S.latest_snapshot(spark, root) == again
    assert all(r.rows_added == r.rows_changed == 0 for r in changes.collect())


def test_a_merge_counts_the_ratings_it_changes(spark, tmp_path):
    root = str(tmp_path)
    movies = [(0, 1, "Alpha (1995)", "Drama"), (1, 2, "Beta (2001)", "Comedy")]
    ratings = [(0, 10, 1, 4.0, 0), (1, 11, 2, 3.0, 0), (2, 12, 2, 3.0, None)]
    first = full_refresh(spark, spark.createDataFrame(movies, schemas.MOVIES_FEED),
                         spark.createDataFrame(ratings, schemas.RATINGS_FEED), None, root)
    # The same rating, another time, another rating without a time, and a new user.
    later = [(0, 10, 1, 4.0, 0), (1, 11, 2, 3.0, 60), (2, 12, 2, 1.0, None), (3, 13, 1, 5.0, 0)]
    stored = first.folder
    for number, (lines, changed) in enumerate([(later, 2), (later, 0), ([], 0)]):
        folder, counted = f"{root}/merged/{number}", Observation()
        for name in ("movies", "duplicate_map"):
            S.write_table(S.read_table(spark, stored, name), folder, name)
        merge_rating_file(spark, stored, spark.createDataFrame(lines, schemas.RATINGS_FEED), folder, counted=counted)
        assert (counted.get["changed"] or 0) == changed
        assert S.read_table(spark, folder, "ratings").count() == 4
        stored = folder


def test_rating_files_are_merged_one_after_another(spark, tmp_path):
    root = str(tmp_path)
    first = full_refresh(
        spark, spark.createDataFrame([(0, 1, "Alpha (1995)", "Drama"), (1, 2, "Alpha (1995)", None), (2, 3, "Beta", None)], schemas.MOVIES_FEED),
        spark.createDataFrame([(0, 10, 1, 4.0, 0), (1, 11, 3, 3.0, 0)], schemas.RATINGS_FEED), None, root)
    lines = spark.createDataFrame(
        [(0, 10, 10, 2, 2.5, None), (1, 9, 10, 1, 1.0, 60), (2, 9, 12, 3, 5.0, 0), (3, 9, 12, 3, None, 0), (4, 9, 13, 7, 1.0, 0)],
        "seq long, file_no long, userId long, movieId long, rating double, timestamp long")
    once = list(merge_rating_files(spark, first.folder, lines, root))
    thrice = list(merge_rating_files(spark, first.folder, lines, root, runs=3, part_ratings=1))
    assert len(list(merge_rating_files(spark, first.folder, lines.limit(0), root))) == 1
    assert [run.folder == before.folder for run, before in zip(thrice[1:], thrice)] == [False, True, True] * 2
    for folder in (once[-1].folder, thrice[-1].folder):
        tables = {name: S.read_table(spark, folder, name) for name in ("ratings", "users", "issues")}
        assert sorted(rows(tables["ratings"]), key=repr) == [
            (10, 1, 2.5, None), (11, 3, 3.0, "1970-01-01T00:00:00"), (12, 3, 5.0, "1970-01-01T00:00:00")]
        assert rows(tables["users"]) == [(10,), (11,), (12,)]
        assert rows(tables["issues"].where("source LIKE 'rating_file%'"), "source", "seq", "reason") == [
            ("rating_file_9", 3, "invalid_rating"), ("rating_file_9", 4, "orphan_rating")]


def test_sql_reads_the_tables_of_the_given_folder(spark, tmp_path):
    for name, movies in {"small": 1, "large": 3}.items():
        feeds = {"movies_raw": ([(i, i, f"Film {i} (1999)", "Drama") for i in range(1, movies + 1)], schemas.MOVIES_FEED),
                 "ratings_raw": ([(0, 10, 1, 4.0, 0)], schemas.RATINGS_FEED), "lookup_responses": ([], schemas.LOOKUP_RESPONSES)}
        for table, (lines, schema) in feeds.items():
            spark.createDataFrame(lines, schema).write.parquet(f"{tmp_path}/{name}/{table}.parquet")
    counts = [jobs.scan_tables_sql(spark, f"{tmp_path}/{name}").first().movies for name in ("small", "large", "small")]
    assert counts == [1, 3, 1]
    root = S.shared_root(spark)
    assert S.latest_snapshot(spark, root) == S.latest_snapshot(spark, root, f"{tmp_path}/large")
