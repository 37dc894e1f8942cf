"""Ready-to-run jobs: each takes a SparkSession and a folder holding the input tables.

The folder holds one Parquet dataset per input, named ``<table>.parquet``:
movies_raw, ratings_raw, lookup_responses, movies_delta, ratings_delta,
rating_files and removal_requests.  Every job reads the whole inputs and returns a DataFrame; jobs
that publish tables write them under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import text as TX
from ..operators import dedup, enrichment, genres
from ..operators import ratings as R
from ..operators.joins import stored
from ..sources import feeds
from ..sources import snapshots as S
from ..streaming import ingest
from . import film_merge, rating_runs, recommend, reports
from .catalogue import MovieLoad
from . import delta
from .full_load import (
    LoadRun, apply_removals, audit_tables, compute_once, full_refresh, latest_refresh, movie_issues, rating_issues, write_catalogue,
    write_ratings,
)
from .rating_load import RatingLoad


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def movies_raw(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.read_movies(spark, table_path(folder, "movies_raw"))


def ratings_raw(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.read_ratings(spark, table_path(folder, "ratings_raw"))


def lookup_responses(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.read_responses(spark, table_path(folder, "lookup_responses"))


def movie_load(spark: SparkSession, folder: str, enriched: bool = True) -> MovieLoad:
    responses = lookup_responses(spark, folder) if enriched else None
    return MovieLoad(movies_raw(spark, folder), responses)


def rating_load_of(spark: SparkSession, folder: str, movies: MovieLoad | None = None) -> RatingLoad:
    # Published movies do not depend on enrichment, so the rating side reads no lookups.
    movies = movies or movie_load(spark, folder, enriched=False)
    return RatingLoad(ratings_raw(spark, folder), movies.movies.select("movie_id"),
                      movies.duplicate_map)


def _write_rating_load(spark: SparkSession, folder: str, target: str) -> None:
    """Ratings, users and issues of the rating feed, beside the catalogue in ``target``."""
    write_ratings(spark, ratings_raw(spark, folder), target)
    S.write_table(rating_issues(S.read_table(spark, target, "rejected_ratings")), target, "issues")


# ---------------------------------------------------------------- title transforms

def release_year(spark: SparkSession, folder: str) -> DataFrame:
    """Release year read from the end of every raw title."""
    return movies_raw(spark, folder).select(
        "seq", "title", TX.release_year("title").alias("release_year")
    )


def decade_label(spark: SparkSession, folder: str) -> DataFrame:
    """Decade label of every raw row's release year."""
    y = TX.release_year("title")
    return movies_raw(spark, folder).select("seq", y.alias("release_year"), TX.decade(y).alias("decade"))


def natural_key(spark: SparkSession, folder: str) -> DataFrame:
    """Title-and-year key that decides which rows are the same movie."""
    return dedup.with_natural_key(movies_raw(spark, folder).where(F.col("title").isNotNull())).select(
        "seq", "key_title", "key_year"
    )


def lookup_title(spark: SparkSession, folder: str) -> DataFrame:
    """Title sent to the metadata lookup, for every row with a title."""
    return movies_raw(spark, folder).where(F.col("title").isNotNull()).select(
        "seq", TX.lookup_title("title").alias("lookup_title")
    )


def lookup_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct metadata requests of the kept catalogue rows."""
    return movie_load(spark, folder, enriched=False).requests


def explode_genres(spark: SparkSession, folder: str) -> DataFrame:
    """Clean genre tokens of every raw row, in order, repeats kept."""
    return genres.explode_tags(movies_raw(spark, folder))


def reject_invalid_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Movie rows without id or title, with the reason."""
    return dedup.reject_invalid_movies(movies_raw(spark, folder))[1]


def dedup_movies(spark: SparkSession, folder: str) -> DataFrame:
    """First valid row of each natural key."""
    return movie_load(spark, folder, enriched=False).kept.select("seq", "movieId", "title", "genres")


def duplicate_map(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicate movie id to the id of the first row of its natural key."""
    return movie_load(spark, folder, enriched=False).duplicate_map


def duplicate_title_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Natural keys that occur on two or more valid rows."""
    return dedup.duplicate_title_groups(movie_load(spark, folder, enriched=False).keyed)


# ---------------------------------------------------------------- lookup responses

def latest_response(spark: SparkSession, folder: str) -> DataFrame:
    """The counting saved call of each distinct request."""
    return enrichment.latest_response(lookup_responses(spark, folder)).select(
        "response_id", "lookup_title", "lookup_year", "status", "body", "error", "fetched_at"
    )


def classify_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Class of every saved call: ok, not_found, http_error or exception."""
    return enrichment.classify_responses(lookup_responses(spark, folder)).select(
        "response_id", "lookup_title", "lookup_year", "status", "response_class"
    )


def _decoded(spark: SparkSession, folder: str) -> DataFrame:
    return enrichment.decode_metadata(enrichment.classify_responses(lookup_responses(spark, folder)))


def decode_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """The five raw metadata fields of every usable call."""
    return _decoded(spark, folder)


def null_sentinels(spark: SparkSession, folder: str) -> DataFrame:
    """Id, director and plot with placeholders turned into nulls."""
    return enrichment.clean_metadata(_decoded(spark, folder)).select(
        "response_id", "omdb_imdb_id", "omdb_director", "omdb_plot"
    )


def clean_box_office(spark: SparkSession, folder: str) -> DataFrame:
    """Box-office text as whole dollars."""
    return enrichment.clean_metadata(_decoded(spark, folder)).select(
        "response_id", "box_office_text", "omdb_box_office"
    )


def clean_runtime(spark: SparkSession, folder: str) -> DataFrame:
    """Runtime text as minutes."""
    return enrichment.clean_metadata(_decoded(spark, folder)).select(
        "response_id", "runtime_text", "omdb_runtime_minutes"
    )


def enrich_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Every kept movie row with its lookup outcome and cleaned metadata."""
    return movie_load(spark, folder).enriched.select(
        "seq", "movieId", "lookup_title", "lookup_year", "response_class",
        "omdb_imdb_id", "omdb_director", "omdb_plot", "omdb_box_office", "omdb_runtime_minutes",
    )


def enrichment_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Kept movie rows and distinct requests per lookup outcome."""
    e = movie_load(spark, folder).enriched
    per_request = e.groupBy("lookup_title", "lookup_year", "response_class").agg(
        F.count(F.lit(1)).alias("rows")
    )
    return per_request.groupBy("response_class").agg(
        F.sum("rows").cast("bigint").alias("movie_rows"),
        F.count(F.lit(1)).alias("requests"),
    )


# ---------------------------------------------------------------- catalogue tables

def _new_load(spark: SparkSession) -> str:
    """Folder for the tables of a partial load, which readers of published snapshots don't see."""
    return S.snapshot_path(S.shared_root(spark), S.new_run_id())


def movie_catalogue_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the movie feed, enriched from saved responses, into the catalogue tables; return the movies."""
    m, target = movie_load(spark, folder), _new_load(spark)
    write_catalogue(m, target)
    S.write_table(movie_issues(m), target, "issues")
    return S.read_table(spark, target, "movies")


def movies_unenriched(spark: SparkSession, folder: str) -> DataFrame:
    """Published movies table with enrichment switched off."""
    return movie_load(spark, folder, enriched=False).movies


def genre_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Genre table numbered by first appearance."""
    return movie_load(spark, folder, enriched=False).genre_table


def resolve_genre_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every genre token of a kept row with its genre id."""
    return movie_load(spark, folder, enriched=False).resolved_tokens.select(
        "seq", "pos", F.col("movieId").alias("movie_id"), "name", "genre_id"
    )


def movie_genre_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (movie_id, genre_id) links."""
    return movie_load(spark, folder, enriched=False).movie_genres


# ---------------------------------------------------------------- rating load steps

def epoch_to_iso(spark: SparkSession, folder: str) -> DataFrame:
    """ISO UTC text of every rating timestamp."""
    return ratings_raw(spark, folder).select(
        "seq", "timestamp", TX.epoch_to_iso("timestamp").alias("rated_at")
    )


def remap_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings pointed at canonical movie ids."""
    return rating_load_of(spark, folder).tagged.where(F.col("status") != R.INVALID_ID).select(
        "seq", "user_id", "sent_movie_id", "movie_id"
    )


def ratings_known_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Remapped ratings of published movies, whatever their rating value."""
    t = rating_load_of(spark, folder).tagged
    return t.where(F.col("status").isin("accepted", "invalid_rating")).select(
        "seq", "user_id", "movie_id", "rating", "timestamp"
    )


def orphan_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings that point at no published movie."""
    return rating_load_of(spark, folder).orphans


def reject_invalid_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings with a missing id or a missing rating."""
    return rating_load_of(spark, folder).invalid


def upsert_ratings_in_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Last accepted line per user and movie, with its seq and the line count."""
    return rating_load_of(spark, folder).pairs.select(
        "user_id", "movie_id", "seq", "rating", "rated_at", "lines"
    )


def remap_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """User-movie pairs merged from ratings sent for different movie ids."""
    acc = R.by_pair(rating_load_of(spark, folder).accepted)
    per_sent = acc.groupBy("user_id", "movie_id", "sent_movie_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_sent.groupBy("user_id", "movie_id")
        .agg(F.array_sort(F.collect_list("sent_movie_id")).alias("sent_ids"),
             F.sum("n").cast("bigint").alias("lines"))
        .where(F.size("sent_ids") >= 2)
    )


def rating_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the rating feed into the ratings, users and issue tables; return the ratings."""
    target = _new_load(spark)
    write_catalogue(movie_load(spark, folder, enriched=False), target)
    _write_rating_load(spark, folder, target)
    return S.read_table(spark, target, "ratings")


def user_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Users of accepted ratings."""
    return rating_load_of(spark, folder).users


# ---------------------------------------------------------------- reports

def _published(spark: SparkSession, folder: str):
    """Unenriched catalogue and rating load; rating reports need no metadata."""
    m = movie_load(spark, folder, enriched=False)
    return m, rating_load_of(spark, folder, m)


def top_movie(spark: SparkSession, folder: str) -> DataFrame:
    """The highest-rated movie by rounded mean, then by number of ratings."""
    m, r = _published(spark, folder)
    return reports.top_movie(m.movies, r.ratings)


def movie_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Rounded mean rating and rating count of every rated movie."""
    m, r = _published(spark, folder)
    return reports.movie_rating_stats(m.movies, r.ratings)


def top_movies_min_support(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best-rated movies among those with at least ten ratings."""
    m, r = _published(spark, folder)
    return reports.top_movies_min_support(m.movies, r.ratings)


def top_genres(spark: SparkSession, folder: str) -> DataFrame:
    """The five best-rated genres among those with at least ten ratings."""
    m, r = _published(spark, folder)
    return reports.top_genres(r.ratings, m.movie_genres, m.genre_table)


def genre_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Rounded mean rating and rating count of every rated genre."""
    m, r = _published(spark, folder)
    return reports.genre_rating_stats(r.ratings, m.movie_genres, m.genre_table)


def top_director(spark: SparkSession, folder: str) -> DataFrame:
    """The director credited with the most movies, unknown directors as one."""
    return reports.top_director(movie_load(spark, folder).movies)


def director_movie_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Movies per director value, unknown directors as one group."""
    return reports.director_movie_counts(movie_load(spark, folder).movies)


def rating_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Mean rating of movies per release year, in year order."""
    m, r = _published(spark, folder)
    return reports.rating_by_year(m.movies, r.ratings)


def rating_by_decade(spark: SparkSession, folder: str) -> DataFrame:
    """Mean rating of movies per release decade."""
    m, r = _published(spark, folder)
    return reports.rating_by_decade(m.movies, r.ratings)


def unrated_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Movies without a rating, which drop out of the rating reports."""
    m, r = _published(spark, folder)
    return reports.unrated_movies(m.movies, r.accepted)


def rating_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings per rating value with their share of all ratings."""
    return reports.rating_distribution(rating_load_of(spark, folder).ratings)


def user_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's rating count, mean, and first and last rating time."""
    return reports.user_rating_stats(rating_load_of(spark, folder).ratings)


def rating_by_rated_year(spark: SparkSession, folder: str) -> DataFrame:
    """Mean rating per calendar year in which ratings were given."""
    return reports.rating_by_rated_year(rating_load_of(spark, folder).ratings)


def runtime_by_decade(spark: SparkSession, folder: str) -> DataFrame:
    """Mean cleaned runtime of movies per release decade."""
    return reports.runtime_by_decade(movie_load(spark, folder).movies)


def director_box_office(spark: SparkSession, folder: str) -> DataFrame:
    """Total cleaned box office of movies per known director."""
    return reports.director_box_office(movie_load(spark, folder).movies)


def genre_by_decade(spark: SparkSession, folder: str) -> DataFrame:
    """Movies per decade and genre."""
    m = movie_load(spark, folder, enriched=False)
    return reports.genre_by_decade(m.movies, m.movie_genres, m.genre_table)


def genre_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Movies linked to both genres of each pair of genres."""
    m = movie_load(spark, folder, enriched=False)
    return reports.genre_cooccurrence(m.movie_genres, m.genre_table)


def approx_distinct_raters_by_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct raters per genre, from mergeable sketches."""
    m, r = _published(spark, folder)
    return reports.approx_distinct_raters_by_genre(r.accepted, m.movie_genres, m.genre_table)


def approx_heavy_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Movies holding at least one percent of all ratings, with their counts."""
    return reports.heavy_movies(rating_load_of(spark, folder).ratings)


def approx_median_rating_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated median rating per release year, with exact counts."""
    m, r = _published(spark, folder)
    return reports.approx_median_rating_by_year(m.movies, r.ratings)


def movie_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """The ten unrated movies that each user would probably rate highest."""
    m, r = _published(spark, folder)
    return recommend.recommendations(m.movies, stored(r.ratings))


# ---------------------------------------------------------------- publishing jobs

def _full_refresh(spark: SparkSession, folder: str) -> LoadRun:
    return full_refresh(spark, movies_raw(spark, folder), ratings_raw(spark, folder),
                        lookup_responses(spark, folder), S.shared_root(spark), inputs=folder)


def _loaded_tables(spark: SparkSession, folder: str) -> str:
    """Folder with the tables of a load that readers of published snapshots don't see."""
    target = _new_load(spark)
    write_catalogue(movie_load(spark, folder), target)
    write_ratings(spark, ratings_raw(spark, folder), target)
    return target


def full_refresh_load(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild and publish all five tables; return the load counters."""
    return _full_refresh(spark, folder).counters


def load_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Every skipped, warned or rejected row of a full load."""
    m = compute_once(movie_load(spark, folder))
    return movie_issues(m).unionByName(rating_issues(rating_load_of(spark, folder, m).tagged))


def issue_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Issues of a full load counted by source, level and reason."""
    return load_issues(spark, folder).groupBy("source", "level", "reason").agg(
        F.count(F.lit(1)).alias("issue_count"))


def constraint_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Key, uniqueness, required-value and reference checks of the loaded tables."""
    return audit_tables(spark, _loaded_tables(spark, folder))


def scan_tables_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Open the latest snapshot published from ``folder`` as SQL views, after a first load if there is none, and query it."""
    if S.latest_snapshot(spark, S.shared_root(spark), folder) is None:
        _full_refresh(spark, folder)
    S.open_tables(spark, S.shared_root(spark), inputs=folder)
    return spark.sql(
        """
        WITH rated AS (SELECT movie_id, SUM(rating) AS total, COUNT(*) AS n FROM ratings GROUP BY movie_id)
        SELECT g.name AS genre, COUNT(*) AS movies, COUNT(r.n) AS rated_movies,
               COALESCE(SUM(r.n), 0) AS rating_count, ROUND(SUM(r.total) / SUM(r.n), 3) AS avg_rating
        FROM movies m
        JOIN movie_genres mg ON mg.movie_id = m.movie_id
        JOIN genres g ON g.genre_id = mg.genre_id
        LEFT JOIN rated r ON r.movie_id = m.movie_id
        GROUP BY g.name
        """
    )


def delete_cascade(spark: SparkSession, folder: str) -> DataFrame:
    """Publish a load without what the removal requests name; return per-table row counts."""
    loaded = _loaded_tables(spark, folder)
    requests = feeds.read_removals(spark, table_path(folder, "removal_requests"))
    return apply_removals(spark, loaded, requests, S.shared_root(spark), inputs=folder)[1]


def movies_delta(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.read_movies(spark, table_path(folder, "movies_delta"))


def ratings_delta(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.read_ratings(spark, table_path(folder, "ratings_delta"))


def movie_delta_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Load the catalogue, then merge the later movie file into its stored tables; return the movies."""
    stored, target = _new_load(spark), _new_load(spark)
    write_catalogue(movie_load(spark, folder), stored)
    m = delta.merge_movie_file(spark, stored, movies_delta(spark, folder), lookup_responses(spark, folder), target)
    S.write_table(movie_issues(m, "movies_delta"), target, "issues")
    return S.read_table(spark, target, "movies")


def movie_delta_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Movies the later movie file adds or changes, with old and new title."""
    incoming = MovieLoad(movies_delta(spark, folder), lookup_responses(spark, folder))
    return delta.MovieDelta(movie_load(spark, folder), incoming).changes()


def rating_delta_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Load ratings, then merge the later rating file into the stored tables; return the ratings."""
    stored, target = _new_load(spark), _new_load(spark)
    write_catalogue(movie_load(spark, folder, enriched=False), stored)
    write_ratings(spark, ratings_raw(spark, folder), stored)
    delta.merge_movie_file(spark, stored, movies_delta(spark, folder), None, target)
    r = delta.merge_rating_file(spark, stored, ratings_delta(spark, folder), target)
    S.write_table(rating_issues(r.tagged, "ratings_delta"), target, "issues")
    return S.read_table(spark, target, "ratings")


def upsert_ratings_across_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Merge several later rating files into the stored ratings, each file run three times; return the ratings."""
    loaded = _new_load(spark)
    write_catalogue(movie_load(spark, folder, enriched=False), loaded)
    _write_rating_load(spark, folder, loaded)
    lines = feeds.read_rating_files(spark, table_path(folder, "rating_files"))
    *_, last = rating_runs.merge_rating_files(spark, loaded, lines, S.shared_root(spark), runs=3)
    merged = _new_load(spark)
    S.write_table(S.read_table(spark, last.folder, "ratings"), merged, "ratings")
    return S.read_table(spark, merged, "ratings")


def rating_reports_across_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Merge later rating files one after another; return the rating reports published after each."""
    loaded = _new_load(spark)
    write_catalogue(movie_load(spark, folder, enriched=False), loaded)
    _write_rating_load(spark, folder, loaded)
    lines = feeds.read_rating_files(spark, table_path(folder, "rating_files"))
    return rating_runs.reports_across_runs(spark, loaded, lines, S.shared_root(spark))


def _refreshed(spark: SparkSession, folder: str) -> str:
    """The latest full refresh of the folder's present files, or a new one if there is none."""
    found = latest_refresh(spark, movies_raw(spark, folder), ratings_raw(spark, folder), lookup_responses(spark, folder),
                           S.shared_root(spark), folder)
    return found or _full_refresh(spark, folder).folder


def merge_movies_by_external_id(spark: SparkSession, folder: str) -> DataFrame:
    """Merge published movies that are the same film for the lookup service; return every film."""
    return film_merge.merge_films(spark, _refreshed(spark, folder), S.shared_root(spark), inputs=folder)


def incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the later movie and rating files into a stored snapshot; return what changed per table."""
    return delta.incremental_refresh(
        spark, _refreshed(spark, folder), movies_delta(spark, folder), ratings_delta(spark, folder),
        lookup_responses(spark, folder), S.shared_root(spark), inputs=folder)[1]


# ---------------------------------------------------------------- streaming jobs

def _stream_state(spark: SparkSession, name: str) -> str:
    return f"{S.shared_root(spark)}/streams/{name}-{S.new_run_id()}"


def _stream_source(spark: SparkSession, folder: str, table: str) -> tuple[str, str | None]:
    """Folder to stream a table from, and the file name to pick in it where the table is one file."""
    path = f"{folder}/{table}.parquet"
    if not S.exists(spark, path):
        raise FileNotFoundError(path)
    return (path, None) if S.is_folder(spark, path) else (folder, f"{table}.parquet")


def rating_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the rating feed as a stream against the loaded catalogue; return the ratings table."""
    m = movie_load(spark, folder, enriched=False)
    state = _stream_state(spark, "ratings")
    source, pattern = _stream_source(spark, folder, "ratings_raw")
    query = ingest.start_rating_ingest(spark, source, state, m.movies, m.duplicate_map, pattern=pattern, files_per_batch=None)
    query.awaitTermination()
    return ingest.current_ratings(spark, state)


def movie_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the movie feed as a stream, enriched from saved responses; return the movies table."""
    state = _stream_state(spark, "movies")
    source, pattern = _stream_source(spark, folder, "movies_raw")
    # Part files need not come in seq order, so they are taken together.
    query = ingest.start_movie_ingest(spark, source, state, lookup_responses(spark, folder),
                                      pattern=pattern, files_per_batch=None)
    query.awaitTermination()
    return ingest.current_movies(spark, state)
