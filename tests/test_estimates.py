"""Estimating jobs checked against exact answers and their stated error bounds."""

import math
import os

import pytest

from compare import duckdb_for
from reelsmith.plans import jobs, reference_sql


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def exact(folder, final):
    return duckdb_for(folder).execute(reference_sql.prelude() + "\n" + final).fetchall()


def test_distinct_raters_within_five_percent(spark, folder):
    want = dict(exact(folder, """SELECT g.name, count(DISTINCT r.user_id) FROM t_ratings r
        JOIN t_movie_genres USING (movie_id) JOIN t_genres g USING (genre_id) GROUP BY g.name"""))
    got = {r.genre: r.raters for r in jobs.approx_distinct_raters_by_genre(spark, folder).collect()}
    assert set(got) == set(want)
    for g, n in want.items():
        assert abs(got[g] - n) <= 0.05 * n, g


def test_heavy_movies(spark, folder):
    counts = dict(exact(folder, "SELECT movie_id, count(*) FROM t_ratings GROUP BY movie_id"))
    total = sum(counts.values())
    got = {r.movie_id: r.est_count for r in jobs.approx_heavy_movies(spark, folder).collect()}
    for m, c in counts.items():
        if c >= 0.01 * total:
            assert m in got
        if c < 0.009 * total:
            assert m not in got
    for m, est in got.items():
        assert abs(est - counts[m]) <= 0.001 * total


def test_median_rating_position(spark, folder):
    groups = {}
    for year, rating in exact(folder, """SELECT release_year, rating FROM t_ratings JOIN t_movies USING (movie_id)
            WHERE release_year IS NOT NULL"""):
        groups.setdefault(year, []).append(rating)
    got = {r.release_year: r for r in jobs.approx_median_rating_by_year(spark, folder).collect()}
    assert set(got) == set(groups)
    for year, values in groups.items():
        values.sort()
        n = len(values)
        assert got[year].rating_count == n
        target = math.ceil(n / 2)
        slack = max(1, math.floor(0.01 * n))
        positions = [i + 1 for i, v in enumerate(values) if v == got[year].median_rating]
        assert positions and min(abs(p - target) for p in positions) <= slack, year
