"""Full refresh: rebuild and publish all five tables from the feeds.

    inputs read (a missing input fails here, before anything is written)
    -> movie load -> movies, genres, movie_genres, duplicate_map written to a new snapshot
    -> rating load against the written movies -> ratings, users
    -> issues and counters
    -> constraint audit of the written tables -> publish marker only if clean

Every intermediate that later steps reuse is read back from the snapshot, which
cuts the lineage and lets a lost executor recompute from files, not from feeds.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..functions import metadata as M
from ..operators import ratings as R
from ..operators.joins import materialize
from ..operators.tables import check_constraints, delete_cascade
from ..schemas import LOOKUP_RESPONSES
from ..sources import snapshots as S
from ..sources.lookup_service import Lookup
from .catalogue import MovieLoad, backfilled_load
from .rating_load import RatingLoad

class AuditFailed(RuntimeError):
    """Raised when a staged snapshot breaks a key or reference rule; it stays unpublished."""


@dataclass
class LoadRun:
    folder: str
    counters: DataFrame
    audit: DataFrame
    issues: DataFrame


def movie_issues(m: MovieLoad, source: str = "movies_raw") -> DataFrame:
    """Rejected, duplicate and not-enriched movie rows."""
    def tag(df, level, reason):
        return df.select(
            F.lit(source).alias("source"), "seq",
            F.lit(level).alias("level"), F.lit(reason).alias("reason"),
            F.col("movieId").alias("movie_id"), F.lit(None).cast("bigint").alias("user_id"),
        )

    lookups = m.enriched.where(F.col("response_class") != M.OK).select(
        F.lit(source).alias("source"), "seq",
        F.when(F.col("response_class") == M.EXCEPTION, F.lit("ERROR")).otherwise(F.lit("WARN")).alias("level"),
        F.col("response_class").alias("reason"),
        F.col("movieId").alias("movie_id"), F.lit(None).cast("bigint").alias("user_id"),
    )
    parts = [tag(m.rejected, "ERROR", "invalid_movie"), tag(m.duplicates, "SKIP", "duplicate")]
    if m.outcomes is not None:
        parts.append(lookups)
    return reduce(DataFrame.unionByName, parts)


def rating_issues(lines: DataFrame, source: str = "ratings_raw") -> DataFrame:
    """Invalid and orphan rows among rating lines with a ``status``."""
    return lines.where(F.col("status") != R.ACCEPTED).select(
        F.lit(source).alias("source"), "seq",
        F.when(F.col("status") == R.ORPHAN, F.lit("SKIP")).otherwise(F.lit("ERROR")).alias("level"),
        F.when(F.col("status") == R.ORPHAN, F.lit("orphan_rating"))
        .otherwise(F.lit("invalid_rating")).alias("reason"),
        "movie_id", "user_id",
    )


COUNTER_ORDER = ["movies_total", "movies_ok", "movies_err", "genre_links_ok", "genre_links_err",
                 "ratings_total", "ratings_ok", "ratings_err", "users_ok", "users_err"]


def audit_tables(spark: SparkSession, folder: str) -> DataFrame:
    tables = {n: S.read_table(spark, folder, n) for n in S.TABLE_NAMES}
    return check_constraints(tables)


def gate(audit: DataFrame) -> None:
    """Refuse to publish when any rule has a violation."""
    bad = audit.where(F.col("violations") > 0).collect()
    if bad:
        raise AuditFailed("constraint violations: " + ", ".join(
            f"{r.table_name}.{r.rule}={r.violations}" for r in bad))


def load_counters(spark: SparkSession, movies: dict[str, int], ratings: dict[str, int], issues: DataFrame) -> DataFrame:
    """The ten load counters, from the counts taken while the tables were written and the issues of the movies."""
    per_reason = {r.reason: r.n for r in issues.where("source = 'movies_raw'").groupBy("reason").agg(
        F.count(F.lit(1)).alias("n")).collect()}
    movies_total, movies_err = movies["movies_total"], per_reason.get("invalid_movie", 0)
    values = {
        "movies_total": movies_total,
        "movies_ok": movies_total - movies_err - per_reason.get("duplicate", 0),
        "movies_err": movies_err,
        "genre_links_ok": movies["genre_links_ok"],
        "genre_links_err": 0,
        "ratings_total": sum(ratings.values()),
        "ratings_ok": ratings[R.ACCEPTED],
        "ratings_err": sum(ratings.values()) - ratings[R.ACCEPTED],
        "users_ok": ratings[R.ACCEPTED] + ratings[R.INVALID_RATING],
        "users_err": 0,
    }
    return spark.createDataFrame([(k, values[k]) for k in COUNTER_ORDER], "metric string, value bigint")


def compute_once(m: MovieLoad) -> MovieLoad:
    """Materialize the keyed and enriched movie rows, which feed six outputs."""
    m.tagged = materialize(m.tagged)
    m.enriched = materialize(m.enriched)
    return m


#: Tables that a movie load writes.
CATALOGUE = ("movies", "genres", "movie_genres", "duplicate_map")


def write_catalogue(m: MovieLoad, folder: str) -> None:
    """Write movies, genres, their links and the duplicate map of a movie load."""
    compute_once(m)
    S.write_table(m.numbered_movies, folder, "movies")
    S.write_table(m.genre_table, folder, "genres")
    S.write_table(m.movie_genres, folder, "movie_genres")
    S.write_table(m.duplicate_map, folder, "duplicate_map")


def write_ratings(spark: SparkSession, ratings_raw: DataFrame, folder: str) -> dict[str, int]:
    """Load a rating feed against the catalogue written in ``folder``; return its lines per status.

    Ratings and rejected lines are written from one pass over the feed, users from the ratings.
    The lines are counted in the tasks that write, which count once even if a lost executor makes
    earlier ones run again.
    """
    r = RatingLoad(ratings_raw, S.read_table(spark, folder, "movies").select("movie_id"),
                   S.read_table(spark, folder, "duplicate_map"))
    counted = Observation()
    status, table = F.col("status"), F.when(F.col("status") == R.ACCEPTED, "ratings").otherwise("rejected_ratings")
    lines = R.lines_by_outcome(r.tagged).observe(
        counted, *[F.sum(F.when(status == name, F.col("lines"))).alias(name) for name in R.STATUSES])
    S.write_tables(lines.withColumn("table", table).drop("lines", "timestamp"), folder, ["ratings", "rejected_ratings"])
    # Every accepted line leaves a pair in ratings, so its users are the accepted users.
    S.write_table(S.read_table(spark, folder, "ratings").select("user_id").distinct(), folder, "users")
    return {name: counted.get[name] or 0 for name in R.STATUSES}


def full_refresh(spark: SparkSession, movies_raw: DataFrame, ratings_raw: DataFrame, responses: DataFrame | None,
                 root: str, run_id: str | None = None, inputs: str | None = None,
                 lookup: Lookup | None = None, answers_path: str | None = None) -> LoadRun:
    """Rebuild the five tables from the feeds, which lie in ``inputs``, and publish them as a new snapshot.

    If an earlier load of the same files in ``inputs`` stopped before it was published, its finished
    steps are taken over.  For that the feeds must be whole tables.

    With a ``lookup``, the metadata service is asked for everything that ``responses`` has no usable
    answer to.  Its answers are kept under ``answers_path``, where a repeated load finds them.
    """
    folder = S.snapshot_path(root, run_id or S.new_run_id())
    def load_catalogue() -> dict[str, int]:
        if lookup:
            saved = spark.createDataFrame([], LOOKUP_RESPONSES) if responses is None else responses
            m = backfilled_load(movies_raw, saved, lookup, answers_path or f"{root}/lookups")
        else:
            m = MovieLoad(movies_raw, responses)
        write_catalogue(m, folder)
        S.write_table(movie_issues(m), folder, "movie_issues")
        return {"movies_total": m.raw.count(), "genre_links_ok": m.tokens.count()}

    # What a live service answers is no fixed input, but its answers are saved anyway.
    seen = S.files_fingerprint(spark, movies_raw, responses) if inputs and not lookup else None
    movies = S.finished_step(spark, folder, "CATALOGUE", seen, [*CATALOGUE, "movie_issues"], load_catalogue)
    seen = seen and seen + S.files_fingerprint(spark, ratings_raw)
    lines = S.finished_step(spark, folder, "RATINGS", seen, ["ratings", "rejected_ratings", "users"],
                            lambda: write_ratings(spark, ratings_raw, folder))
    rejected = S.read_table(spark, folder, "rejected_ratings")
    S.write_table(S.read_table(spark, folder, "movie_issues").unionByName(rating_issues(rejected)), folder, "issues")
    issues = S.read_table(spark, folder, "issues")
    S.write_table(load_counters(spark, movies, lines, issues), folder, "counters")

    S.write_table(audit_tables(spark, folder), folder, "audit")
    audit = S.read_table(spark, folder, "audit")
    gate(audit)
    S.publish(spark, folder, inputs)
    return LoadRun(folder, S.read_table(spark, folder, "counters"), audit, issues)


def latest_refresh(spark: SparkSession, movies_raw: DataFrame, ratings_raw: DataFrame, responses: DataFrame | None,
                   root: str, inputs: str) -> str | None:
    """The newest published full refresh of exactly these files in ``inputs``, if there is one."""
    seen = S.files_fingerprint(spark, movies_raw, responses) + S.files_fingerprint(spark, ratings_raw)
    for folder in S.published_snapshots(spark, root, inputs):
        record = S.step_record(spark, folder, "RATINGS")
        if record and record["fingerprint"] == seen:
            return folder
    return None


def apply_removals(spark: SparkSession, source_folder: str, requests: DataFrame, root: str,
                   run_id: str | None = None, inputs: str | None = None) -> tuple[str, DataFrame]:
    """Write a new snapshot without the requested rows; return it and per-table counts."""
    before = {n: S.read_table(spark, source_folder, n) for n in S.TABLE_NAMES}
    after = delete_cascade(before, requests)
    folder = S.snapshot_path(root, run_id or S.new_run_id())
    for n in S.TABLE_NAMES:
        S.write_table(after[n], folder, n)
    S.write_table(audit_tables(spark, folder), folder, "audit")
    gate(S.read_table(spark, folder, "audit"))
    rows = []
    for n in S.TABLE_NAMES:
        b = before[n].count()
        a = S.read_table(spark, folder, n).count()
        rows.append((n, b, b - a, a))
    summary = spark.createDataFrame(
        rows, "table_name string, rows_before bigint, rows_deleted bigint, rows_after bigint")
    S.write_table(summary, folder, "removal_summary")
    S.publish(spark, folder, inputs)
    return folder, S.read_table(spark, folder, "removal_summary")
