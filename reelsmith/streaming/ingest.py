"""Keep the published tables current while the feeds arrive as streams.

Both ingests read a folder of Parquet feed files with Structured Streaming and
handle each micro-batch with ``foreachBatch``.  A batch never rewrites a table:
it writes its own rows into a new folder ``<state>/batches/<id>-<attempt>`` and marks
it done when complete.  A batch replayed after a crash writes a second, identical
attempt beside the first; readers take one done attempt per batch, so nothing is
applied twice and nothing written earlier is removed.  Progress (which files each batch read) is kept in
the query's checkpoint folder, so a restart continues with the next files and no
row is lost.  Tables are read from the logs: for every key the row with the
highest ``seq`` wins, which makes the result independent of batch boundaries and
of arrival order.

Each batch reads only the state of earlier finished batches, so a replay sees
exactly what the first attempt saw.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from .. import schemas
from ..functions.text import decade, epoch_to_iso
from ..operators import dedup, enrichment
from ..operators import genres as G
from ..operators import ratings as R
from ..operators.joins import null_safe_on
from ..sources import snapshots as S

# ---------------------------------------------------------------- log helpers

DONE = "_DONE"


def _attempt_folder(state: str, batch_id: int) -> str:
    """A new folder for one attempt at a batch; a replay writes beside, never over, it."""
    return f"{state}/batches/{batch_id:012d}-{uuid.uuid4().hex[:12]}"


def _write_log(df: DataFrame, folder: str, log: str) -> None:
    df.write.parquet(f"{folder}/{log}")


def _finish(spark: SparkSession, folder: str) -> None:
    """Mark an attempt complete; only complete attempts are ever read."""
    S.touch(spark, f"{folder}/{DONE}")


COMPACTED = "_COMPACTED"


def _folder_id(name: str) -> int:
    return int(name.split("-")[0])


def finished_batches(spark: SparkSession, state: str, before: int | None = None) -> list[str]:
    """Folders to read for the finished batches before ``before``.

    The newest compacted folder stands for every batch up to its id; later batches
    contribute one done attempt each (attempts of one batch are identical).
    """
    names = [n for n in S.subfolders(spark, f"{state}/batches")
             if before is None or _folder_id(n) < before]
    done = [n for n in names if S.exists(spark, f"{state}/batches/{n}/{DONE}")]
    compacted = [n for n in done if S.exists(spark, f"{state}/batches/{n}/{COMPACTED}")]
    base = max(compacted, key=lambda n: (_folder_id(n), n), default=None)
    covered = _folder_id(base) if base else -1
    chosen: dict[int, str] = {}
    for n in done:
        if n in compacted or _folder_id(n) <= covered:
            continue
        chosen[_folder_id(n)] = min(chosen.get(_folder_id(n), n), n)
    folders = ([base] if base else []) + [chosen[k] for k in sorted(chosen)]
    return [f"{state}/batches/{n}" for n in folders]


def _read_log(spark: SparkSession, state: str, log: str, schema: str,
              before: int | None = None, extra: tuple[str, ...] = ()) -> DataFrame:
    """Rows of a log from finished batches (those before ``before``) and ``extra`` folders."""
    paths = [f"{f}/{log}" for f in (*finished_batches(spark, state, before), *extra)]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def _latest_by_seq(df: DataFrame, keys: list[str]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(F.col("seq").desc())
    return df.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


def _stream(spark: SparkSession, folder: str, pattern: str | None, schema, files_per_batch: int | None,
            bytes_per_batch: int | None = None):
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    elif bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.parquet(folder)


# ---------------------------------------------------------------- ratings

RATING_LOG = "user_id bigint, movie_id bigint, seq bigint, rating double, timestamp bigint"
#: Feed files taken in one batch, about; each batch has a fixed cost besides its rows.
BATCH_BYTES = 1 << 29
ISSUE_LOG = "source string, seq bigint, level string, reason string, movie_id bigint, user_id bigint"


def rating_batch(batch: DataFrame, batch_id: int, state: str, targets: DataFrame,
                 compact_every: int = 0) -> None:
    """Validate one batch of rating lines and record its winners, users and issues.

    ``targets`` come from ``rating_targets``, made once when the stream starts.
    """
    spark = batch.sparkSession
    folder = _attempt_folder(state, batch_id)
    status = F.col("status")
    # Winners and issues are written from one pass over the batch; every accepted line leaves a winner with its user.
    lines = R.lines_by_outcome(R.tag_ratings(batch, targets)).select(
        "user_id", "movie_id", "seq", "rating", "timestamp", F.lit("ratings_raw").alias("source"),
        F.when(status == R.ORPHAN, "SKIP").otherwise("ERROR").alias("level"),
        F.when(status == R.ORPHAN, "orphan_rating").otherwise("invalid_rating").alias("reason"),
        F.when(status == R.ACCEPTED, "ratings_log").otherwise("issues_log").alias("table"))
    S.write_tables(lines, folder, ["ratings_log", "issues_log"], {"ratings_log": RATING_LOG, "issues_log": ISSUE_LOG})
    winners = spark.read.schema(RATING_LOG).parquet(f"{folder}/ratings_log")
    _write_log(winners.select("user_id").distinct(), folder, "users_log")
    _finish(spark, folder)
    if _compact_due(batch_id, compact_every):
        compact(spark, state, batch_id, RATING_LOGS)


def start_rating_ingest(spark: SparkSession, source_folder: str, state: str, movies: DataFrame,
                        mapping: DataFrame, pattern: str | None = None, files_per_batch: int | None = 1,
                        available_now: bool = True, compact_every: int = 50,
                        bytes_per_batch: int = BATCH_BYTES) -> StreamingQuery:
    """Start (or resume) the rating stream; ``movies`` and ``mapping`` are fixed inputs.

    A batch takes ``files_per_batch`` files; if that is None, waiting files up to ``bytes_per_batch``.
    Every ``compact_every`` batches the finished batches are compacted (0 turns it off).
    """
    targets = R.rating_targets(mapping, movies)
    writer = (
        _stream(spark, source_folder, pattern, schemas.RATINGS_FEED, files_per_batch, bytes_per_batch)
        .writeStream.foreachBatch(
            lambda df, bid: rating_batch(df, bid, state, targets, compact_every))
        .option("checkpointLocation", f"{state}/_checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_ratings(spark: SparkSession, state: str) -> DataFrame:
    """The ratings table: per (user_id, movie_id) the accepted line with the highest seq."""
    log = _read_log(spark, state, "ratings_log", RATING_LOG)
    # A single folder has every pair once.
    last = R.last_per_pair(log) if len(finished_batches(spark, state)) > 1 else log
    return last.select("user_id", "movie_id", "rating", epoch_to_iso("timestamp").alias("rated_at"))


def current_users(spark: SparkSession, state: str) -> DataFrame:
    return _read_log(spark, state, "users_log", "user_id bigint").distinct()


def stream_issues(spark: SparkSession, state: str) -> DataFrame:
    return _read_log(spark, state, "issues_log", ISSUE_LOG)


# ---------------------------------------------------------------- movies

KEY_LOG = "key_title string, key_year bigint, canonical_id bigint, first_seq bigint"
MOVIE_LOG = ("seq bigint, movie_id bigint, title string, release_year bigint, decade string, "
             "omdb_imdb_id string, omdb_director string, omdb_plot string, "
             "omdb_box_office bigint, omdb_runtime_minutes bigint")
DUP_LOG = "movie_id bigint, canonical_id bigint, seq bigint"
GENRE_LOG = "genre_id bigint, name string"
LINK_LOG = "movie_id bigint, genre_id bigint"
REQUEST_LOG = ("lookup_title string, lookup_year bigint, response_class string, omdb_imdb_id string, "
               "omdb_director string, omdb_plot string, omdb_box_office bigint, omdb_runtime_minutes bigint")


def movie_batch(batch: DataFrame, batch_id: int, state: str, responses: DataFrame | None,
                compact_every: int = 0) -> None:
    """Load one batch of movie lines (in seq order) against the state of earlier batches."""
    spark = batch.sparkSession
    folder = _attempt_folder(state, batch_id)
    valid, rejected = dedup.reject_invalid_movies(batch)
    keyed = dedup.with_natural_key(valid)

    # Lines whose natural key an earlier batch already claimed are duplicates.
    seen = _read_log(spark, state, "keys_log", KEY_LOG, before=batch_id).select(
        F.col("key_title").alias("_kt"), F.col("key_year").alias("_ky"), F.col("canonical_id").alias("_cid"))
    cond = null_safe_on(keyed, seen, [("key_title", "_kt"), ("key_year", "_ky")])
    matched = keyed.join(seen, cond, "left")
    old_dups = matched.where(F.col("_cid").isNotNull()).select(
        F.col("movieId").alias("movie_id"), F.col("_cid").alias("canonical_id"), "seq")
    fresh = matched.where(F.col("_cid").isNull()).drop("_kt", "_ky", "_cid")

    tagged = dedup.tag_first_lines(fresh)
    kept = dedup.kept_lines(tagged)
    new_dups = dedup.duplicate_lines(tagged).select(F.col("movieId").alias("movie_id"), "canonical_id", "seq")
    _write_log(kept.select("key_title", "key_year", "canonical_id", "first_seq"), folder, "keys_log")
    _write_log(old_dups.unionByName(new_dups), folder, "dup_log")

    # One lookup per request over all batches: only requests no earlier batch made.
    kept = enrichment.with_request(
        kept.select("seq", "movieId", "title", "genres", F.col("key_year").alias("release_year")))
    requests = enrichment.lookup_requests(kept)
    done = _read_log(spark, state, "requests_log", REQUEST_LOG, before=batch_id).select(
        F.col("lookup_title").alias("_lt"), F.col("lookup_year").alias("_ly"))
    new_requests = requests.join(
        done, null_safe_on(requests, done, [("lookup_title", "_lt"), ("lookup_year", "_ly")]), "left_anti")
    if responses is not None:
        looked_up = enrichment.enrich(new_requests, enrichment.request_outcomes(responses))
    else:
        looked_up = enrichment.enrich(new_requests, None)
    _write_log(looked_up, folder, "requests_log")
    outcomes = _read_log(spark, state, "requests_log", REQUEST_LOG, before=batch_id, extra=(folder,))
    enriched = enrichment.enrich(kept, outcomes if responses is not None else None)
    _write_log(
        enriched.select(
            "seq", F.col("movieId").alias("movie_id"), "title", "release_year",
            decade("release_year").alias("decade"), *schemas.METADATA_COLUMNS),
        folder, "movie_log")

    # Genre ids never change: unseen names get ids after the highest known one.
    tokens = G.explode_tags(kept)
    known = _read_log(spark, state, "genre_log", GENRE_LOG, before=batch_id)
    start = known.agg(F.coalesce(F.max("genre_id"), F.lit(0))).first()[0] + 1
    unseen = G.first_seen_names(tokens).join(known.select("name"), "name", "left_anti")
    _write_log(G.sequential_ids(unseen, [F.col("first")], "genre_id", start).select("genre_id", "name"),
               folder, "genre_log")
    all_genres = _read_log(spark, state, "genre_log", GENRE_LOG, before=batch_id, extra=(folder,))
    _write_log(G.build_bridge(G.resolve_ids(tokens, all_genres)), folder, "link_log")

    issues = rejected.select(
        F.lit("movies_raw").alias("source"), "seq", F.lit("ERROR").alias("level"),
        F.lit("invalid_movie").alias("reason"), F.col("movieId").alias("movie_id"),
        F.lit(None).cast("bigint").alias("user_id"))
    _write_log(issues, folder, "issues_log")
    _finish(spark, folder)
    if _compact_due(batch_id, compact_every):
        compact(spark, state, batch_id, MOVIE_LOGS)


def start_movie_ingest(spark: SparkSession, source_folder: str, state: str,
                       responses: DataFrame | None, pattern: str | None = None,
                       files_per_batch: int | None = 1, available_now: bool = True,
                       compact_every: int = 50) -> StreamingQuery:
    """Start (or resume) the movie stream; files must arrive in seq order.

    Every ``compact_every`` batches the finished batches are compacted (0 turns it off).
    """
    writer = (
        _stream(spark, source_folder, pattern, schemas.MOVIES_FEED, files_per_batch)
        .writeStream.foreachBatch(lambda df, bid: movie_batch(df, bid, state, responses, compact_every))
        .option("checkpointLocation", f"{state}/_checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_movies(spark: SparkSession, state: str) -> DataFrame:
    log = _read_log(spark, state, "movie_log", MOVIE_LOG)
    return _latest_by_seq(log, ["movie_id"]).select(*schemas.MOVIE_COLUMNS)


def current_genres(spark: SparkSession, state: str) -> DataFrame:
    return _read_log(spark, state, "genre_log", GENRE_LOG)


def current_movie_genres(spark: SparkSession, state: str) -> DataFrame:
    return _read_log(spark, state, "link_log", LINK_LOG).distinct()


def current_duplicate_map(spark: SparkSession, state: str) -> DataFrame:
    log = _read_log(spark, state, "dup_log", DUP_LOG)
    return _latest_by_seq(log, ["movie_id"]).select("movie_id", "canonical_id")


# How each log is reduced when batches are compacted.
_RESOLVE = {
    "ratings_log": (RATING_LOG, ["user_id", "movie_id"]),
    "movie_log": (MOVIE_LOG, ["movie_id"]),
    "dup_log": (DUP_LOG, ["movie_id"]),
    "users_log": ("user_id bigint", None),
    "link_log": (LINK_LOG, None),
    "keys_log": (KEY_LOG, "append"),
    "genre_log": (GENRE_LOG, "append"),
    "requests_log": (REQUEST_LOG, "append"),
    "issues_log": (ISSUE_LOG, "append"),
}


def compact(spark: SparkSession, state: str, upto: int, logs: list[str]) -> str:
    """Merge all finished batches up to ``upto`` into one folder of resolved logs.

    Last-wins logs keep only their winning rows, set-like logs their distinct rows,
    and the rest are appended.  Earlier folders stay in place; readers move on to the
    new folder once it is marked done.
    """
    folder = f"{state}/batches/{upto:012d}-compacted-{uuid.uuid4().hex[:12]}"
    for log in logs:
        schema, keys = _RESOLVE[log]
        rows = _read_log(spark, state, log, schema, before=upto + 1)
        if keys is None:
            rows = rows.distinct()
        elif keys != "append":
            rows = _latest_by_seq(rows, keys)
        _write_log(rows, folder, log)
    S.touch(spark, f"{folder}/{COMPACTED}")
    _finish(spark, folder)
    return folder


RATING_LOGS = ["ratings_log", "users_log", "issues_log"]
MOVIE_LOGS = ["keys_log", "dup_log", "requests_log", "movie_log", "genre_log", "link_log", "issues_log"]


def _compact_due(batch_id: int, every: int) -> bool:
    return every > 0 and (batch_id + 1) % every == 0


__all__ = [
    "start_rating_ingest", "start_movie_ingest", "rating_batch", "movie_batch",
    "current_ratings", "current_users", "stream_issues", "current_movies", "current_genres",
    "current_movie_genres", "current_duplicate_map", "compact", "finished_batches",
]
