"""Streaming ingests: any batch split, stop and restart, and replayed batches."""

import os
import shutil
import time

import pyarrow.parquet as pq
import pytest

from compare import spark_rows
from pyspark.sql import functions as F
from reelsmith.operators import ratings as R
from reelsmith.plans import jobs
from reelsmith.streaming import ingest


def split_feed(src: str, dest: str, parts: int, order) -> list[str]:
    """Write the feed as ``parts`` files; ``order`` gives the arrival order of the parts."""
    table = pq.read_table(src).sort_by("seq")
    n = table.num_rows
    bounds = [n * i // parts for i in range(parts + 1)]
    files = []
    for rank, i in enumerate(order):
        path = os.path.join(dest, f"part-{rank:03d}.parquet")
        pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]), path)
        stamp = time.time() - 1000 + rank
        os.utime(path, (stamp, stamp))
        files.append(path)
    return files


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_rating_stream_any_order_and_restart(spark, small, tmp_path):
    parts = tmp_path / "parts"
    parts.mkdir()
    files = split_feed(os.path.join(small, "ratings_raw.parquet"), str(parts), 5, [3, 0, 4, 1, 2])
    feed = tmp_path / "feed"
    feed.mkdir()
    for f in files[:2]:
        shutil.copy2(f, feed)
    m = jobs.movie_load(spark, small, enriched=False)
    state = str(tmp_path / "state")
    ingest.start_rating_ingest(spark, str(feed), state, m.movies, m.duplicate_map,
                               compact_every=2).awaitTermination()
    for f in files[2:]:
        shutil.copy2(f, feed)
    # Restart from the same checkpoint: only the new files are read.
    ingest.start_rating_ingest(spark, str(feed), state, m.movies, m.duplicate_map,
                               compact_every=2).awaitTermination()
    got = sorted(spark_rows(ingest.current_ratings(spark, state)))
    assert got == sorted(spark_rows(jobs.rating_load(spark, small)))
    assert sorted(spark_rows(ingest.current_users(spark, state))) == sorted(
        spark_rows(jobs.user_dimension(spark, small)))
    # Batches 0-3 are compacted into one folder; batch 4 is read on its own.
    assert len(ingest.finished_batches(spark, state)) == 2


def test_waiting_files_share_batches(spark, small, tmp_path):
    feed = tmp_path / "feed"
    feed.mkdir()
    split_feed(os.path.join(small, "ratings_raw.parquet"), str(feed), 4, range(4))
    m = jobs.movie_load(spark, small, enriched=False)
    counts = []
    for limit in (ingest.BATCH_BYTES, 1):
        state = str(tmp_path / f"state-{limit}")
        ingest.start_rating_ingest(spark, str(feed), state, m.movies, m.duplicate_map, files_per_batch=None, bytes_per_batch=limit).awaitTermination()
        counts.append(len(ingest.finished_batches(spark, state)))
        assert sorted(spark_rows(ingest.current_ratings(spark, state))) == sorted(spark_rows(jobs.rating_load(spark, small)))
    assert counts == [1, 4]


def test_rating_batch_replay_is_idempotent(spark, small, tmp_path):
    m = jobs.movie_load(spark, small, enriched=False)
    feed = jobs.ratings_raw(spark, small)
    state = str(tmp_path / "state")
    targets = R.rating_targets(m.duplicate_map, m.movies)
    for _ in range(2):
        ingest.rating_batch(feed, 0, state, targets)
    assert len(ingest.finished_batches(spark, state)) == 1
    assert sorted(spark_rows(ingest.current_ratings(spark, state))) == sorted(
        spark_rows(jobs.rating_load(spark, small)))


def test_movie_stream_in_batches(spark, small, tmp_path):
    feed = tmp_path / "feed"
    feed.mkdir()
    split_feed(os.path.join(small, "movies_raw.parquet"), str(feed), 4, [0, 1, 2, 3])
    state = str(tmp_path / "state")
    responses = jobs.lookup_responses(spark, small)
    ingest.start_movie_ingest(spark, str(feed), state, responses, compact_every=3).awaitTermination()
    load = jobs.movie_load(spark, small)
    assert sorted(spark_rows(ingest.current_movies(spark, state))) == sorted(spark_rows(load.movies))
    assert sorted(spark_rows(ingest.current_genres(spark, state))) == sorted(spark_rows(load.genre_table))
    assert sorted(spark_rows(ingest.current_movie_genres(spark, state))) == sorted(
        spark_rows(load.movie_genres))
    assert sorted(spark_rows(ingest.current_duplicate_map(spark, state))) == sorted(
        spark_rows(load.duplicate_map))
    requests = spark.read.parquet(*[f + "/requests_log" for f in ingest.finished_batches(spark, state)])
    assert requests.count() == requests.select("lookup_title", "lookup_year").distinct().count()


def test_unfinished_attempt_is_ignored(spark, small, tmp_path):
    m = jobs.movie_load(spark, small, enriched=False)
    feed = jobs.ratings_raw(spark, small)
    state = str(tmp_path / "state")
    ingest.rating_batch(feed, 0, state, R.rating_targets(m.duplicate_map, m.movies))
    # A crashed attempt at batch 1: some rows written, never marked done.
    crashed = ingest._attempt_folder(state, 1)
    ingest._write_log(ingest.current_ratings(spark, state).select(
        "user_id", "movie_id", "rating").withColumn("seq", F.lit(10**12)).withColumn(
        "timestamp", F.lit(None).cast("bigint")), crashed, "ratings_log")
    assert len(ingest.finished_batches(spark, state)) == 1
    assert sorted(spark_rows(ingest.current_ratings(spark, state))) == sorted(
        spark_rows(jobs.rating_load(spark, small)))


def test_streams_read_tables_stored_as_folders(spark, data_root, tmp_path):
    for table in ("movies_raw", "ratings_raw", "lookup_responses"):
        spark.read.parquet(f"{data_root}/sf0.001/{table}.parquet").repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    folder = str(tmp_path)
    for streamed, loaded in ((jobs.rating_stream_ingest, jobs.rating_load), (jobs.movie_stream_ingest, jobs.movie_catalogue_load)):
        expected = loaded(spark, folder)
        got = streamed(spark, folder).select(*expected.columns)
        assert got.count() > 0
        assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()
