"""Runs of later rating files rewrite few parts, and their reports equal a recount.  All rows are made up."""

import random

import pytest

from reelsmith import schemas
from reelsmith.plans import reports
from reelsmith.plans.delta import StoredTables, merge_rating_file
from reelsmith.plans.full_load import full_refresh
from reelsmith.plans.rating_runs import merge_rating_files, rating_reports, reports_across_runs, share_catalogue
from reelsmith.sources import snapshots as S

LINES = "seq long, file_no long, userId long, movieId long, rating double, timestamp long"


@pytest.fixture(scope="module")
def first(spark, tmp_path_factory):
    rng = random.Random(2)
    movies = [(i, i, f"Film {i} ({1980 + i % 4})", "Drama" if i % 2 else "Noir") for i in range(1, 9)]
    ratings = [(i, user, movie, rng.choice([1.5, 4.0, 5.0]), 0) for i, (user, movie) in enumerate((u, m) for u in range(200) for m in range(1, 7))]
    ratings += [(5000, 900, 1, float("inf"), 0), (5001, 901, 2, 1e300, 0), (5002, 902, 2, 1e-300, 0)]
    root = str(tmp_path_factory.mktemp("runs"))
    return full_refresh(spark, spark.createDataFrame(movies, schemas.MOVIES_FEED), spark.createDataFrame(ratings, schemas.RATINGS_FEED), None, root)


def later_lines(spark):
    """Two files: one that replaces the infinite and the largest rating, one with a few ordinary changes; and one that changes nothing."""
    return spark.createDataFrame(
        [(0, 1, 900, 1, 2.0, 0), (1, 1, 901, 2, 3.5, 0), (2, 1, 5, 7, 4.5, 0), (0, 2, 6, 7, 1.0, 0), (1, 2, 5, 7, -1e300, 0), (2, 2, 950, 8, 5.0, 0),
         (0, 3, 6, 7, 1.0, 0), (1, 3, 6, 99, 1.0, 0)], LINES)


def test_a_small_file_rewrites_few_parts(spark, first, tmp_path):
    runs = list(merge_rating_files(spark, first.folder, later_lines(spark), str(tmp_path), part_ratings=40))
    tables = [S.PartedTable.open(spark, run.folder, "ratings") for run in runs]
    assert tables[0].count == 30
    for before, after, most in zip(tables, tables[1:], (3, 3, 0)):
        rewritten = [part for part, where in after.folders.items() if before.folders.get(part) != where]
        assert len(rewritten) <= most
    assert tables[-1].rows().count() == first.counters.where("metric = 'ratings_ok'").first().value + 3


def test_reports_of_every_run_equal_a_recount(spark, first, tmp_path):
    root = str(tmp_path)
    got = reports_across_runs(spark, first.folder, later_lines(spark), root, part_ratings=100).collect()
    tables, found = StoredTables(spark, first.folder), {}
    for row in got:
        found.setdefault(row.run, []).append(tuple(row)[1:])
    runs = list(merge_rating_files(spark, first.folder, later_lines(spark), root))
    assert sorted(found) == [0, 1, 2, 3] and found[2] == found[3]
    for number, run in enumerate(runs):
        recount = rating_reports(tables, reports.per_movie(S.read_table(spark, run.folder, "ratings"))).collect()
        assert sorted(found[number]) == sorted(tuple(row) for row in recount)
    assert max(avg for _, _, avg, _ in found[0]) == float("inf") and max(avg for _, _, avg, _ in found[1]) < 10
    opened = S.open_tables(spark, root)
    assert opened["movies"].count() == 8 and opened["ratings"].where("movie_id = 7").count() == 2


def test_a_later_file_rewrites_the_parts_it_touches(spark, first, tmp_path):
    folders = [first.folder, str(tmp_path / "a"), str(tmp_path / "b"), str(tmp_path / "c")]
    files = [later_lines(spark).where(f"file_no = {number}").drop("file_no") for number in (1, 2, 4)]
    for before, after, lines in zip(folders, folders[1:], files):
        share_catalogue(spark, first.folder, after)
        merge_rating_file(spark, before, lines, after, part_ratings=40)
    dealt, small, none = (S.PartedTable.open(spark, folder, "ratings") for folder in folders[1:])
    assert sum(small.folders[part] != where for part, where in dealt.folders.items()) <= 3 and none.folders == small.folders
    assert small.rows().count() == first.counters.where("metric = 'ratings_ok'").first().value + 3
    assert small.rows().where("user_id IN (5, 900) AND movie_id IN (1, 7)").select("user_id", "movie_id", "rating").orderBy("user_id", "movie_id").collect()[1:] == [
        (5, 7, -1e300), (900, 1, 2.0)]


def test_a_rating_file_is_added_without_rewriting_and_compacted_later(spark, first, tmp_path, monkeypatch):
    monkeypatch.setattr(S, "MOST_LATER", 1)
    runs = list(merge_rating_files(spark, first.folder, later_lines(spark), str(tmp_path), part_ratings=40))
    start, added, compacted, same = (S.PartedTable.open(spark, run.folder, "ratings") for run in runs)
    assert added.folders == start.folders and len(added.later) == 1
    assert not compacted.later and same.folders == compacted.folders
    expected = {(900, 1): 2.0, (901, 2): 3.5, (5, 7): -1e300, (6, 7): 1.0, (950, 8): 5.0}
    got = {(r.user_id, r.movie_id): r.rating for r in compacted.rows().collect()}
    assert expected.items() <= got.items() and len(got) == start.rows().count() + 3
