"""A load that stopped half-way is taken up again by the next one.  All rows are made up."""

import pytest

from reelsmith import schemas
from reelsmith.plans import full_load
from reelsmith.sources import feeds
from reelsmith.sources import snapshots as S


def test_the_next_load_goes_on_with_the_ratings(spark, tmp_path, monkeypatch):
    inputs, root = str(tmp_path / "in"), str(tmp_path / "out")
    spark.createDataFrame([(0, 1, "Alpha (1995)", "Drama"), (1, 2, "Alpha (1995)", None), (2, 3, None, None)], schemas.MOVIES_FEED).write.parquet(f"{inputs}/movies")
    spark.createDataFrame([(0, 10, 2, 4.0, 0), (1, 11, 9, 3.0, 0)], schemas.RATINGS_FEED).write.parquet(f"{inputs}/ratings")
    done, catalogue, ratings = [], full_load.write_catalogue, full_load.write_ratings

    def load():
        return full_load.full_refresh(spark, feeds.read_movies(spark, f"{inputs}/movies"), feeds.read_ratings(spark, f"{inputs}/ratings"),
                                      None, root, inputs=inputs)

    def stops(*args):
        raise RuntimeError("stopped for the test")

    monkeypatch.setattr(full_load, "write_catalogue", lambda *args: done.append("movies") or catalogue(*args))
    monkeypatch.setattr(full_load, "write_ratings", stops)
    with pytest.raises(RuntimeError, match="stopped"):
        load()
    assert S.latest_snapshot(spark, root) is None and done == ["movies"]

    monkeypatch.setattr(full_load, "write_ratings", lambda *args: done.append("ratings") or ratings(*args))
    resumed = load()
    assert done == ["movies", "ratings"] and S.latest_snapshot(spark, root) == resumed.folder
    feeds_now = feeds.read_movies(spark, f"{inputs}/movies"), feeds.read_ratings(spark, f"{inputs}/ratings"), None
    assert full_load.latest_refresh(spark, *feeds_now, root, inputs) == resumed.folder
    # Other files, or none that stopped, mean a load of its own.
    spark.createDataFrame([(3, 4, "Beta (2001)", "Noir")], schemas.MOVIES_FEED).write.mode("append").parquet(f"{inputs}/movies")
    feeds_now = feeds.read_movies(spark, f"{inputs}/movies"), *feeds_now[1:]
    assert full_load.latest_refresh(spark, *feeds_now, root, inputs) is None
    fresh = load()
    assert done == ["movies", "ratings"] * 2
    for run, movies in ((resumed, [1]), (fresh, [1, 4])):
        tables = S.open_tables(spark, root, S.TABLE_NAMES) if run is fresh else {n: S.read_table(spark, run.folder, n) for n in S.TABLE_NAMES}
        assert sorted(r.movie_id for r in tables["movies"].collect()) == movies
        assert [tuple(r)[:3] for r in tables["ratings"].collect()] == [(10, 1, 4.0)]
        counters = {r.metric: r.value for r in run.counters.collect()}
        assert (counters["movies_total"], counters["movies_err"], counters["ratings_ok"], counters["ratings_err"]) == (2 + len(movies), 1, 1, 1)
