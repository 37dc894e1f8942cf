"""Later feed files applied to published tables.

A later movie file is loaded on its own (own rejection, natural keys and lookups)
and then merged by movie id: an incoming id replaces the whole record, other ids
stay.  Unseen genre names get ids above the highest existing one, links are added
once, and the later duplicate map replaces entries for the same id.  A later
rating file is loaded against the merged movies and map, and its accepted pairs
replace stored pairs whatever their timestamps.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators import genres as G
from ..operators.enrichment import REQUEST_KEYS
from ..operators.joins import materialize, null_safe_on
from ..operators.joins import stored as stored_table
from ..operators.ratings import insert_missing, upsert
from ..sources import snapshots as S
from .catalogue import MovieLoad
from .full_load import audit_tables, compute_once, gate, movie_issues, rating_issues
from .rating_load import RatingLoad


class StoredTables:
    """Tables of a written snapshot, as the base that later files are merged into."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    movies = property(lambda self: S.read_table(self.spark, self.folder, "movies"))
    genre_table = property(lambda self: S.read_table(self.spark, self.folder, "genres"))
    movie_genres = property(lambda self: S.read_table(self.spark, self.folder, "movie_genres"))
    duplicate_map = property(lambda self: S.read_table(self.spark, self.folder, "duplicate_map"))
    ratings = property(lambda self: S.read_table(self.spark, self.folder, "ratings"))
    users = property(lambda self: S.read_table(self.spark, self.folder, "users"))


class MovieDelta:
    """Published catalogue (``base``) merged with a later movie file (``incoming``)."""

    def __init__(self, base: MovieLoad | StoredTables, incoming: MovieLoad):
        self.base = base
        self.incoming = incoming

    @cached_property
    def movies(self) -> DataFrame:
        return upsert(self.base.movies, self.incoming.movies, ["movie_id"]).select(*schemas.MOVIE_COLUMNS)

    @cached_property
    def genres(self) -> DataFrame:
        return self.incoming.genres(existing=self.base.genre_table)

    @cached_property
    def movie_genres(self) -> DataFrame:
        resolved = G.resolve_ids(self.incoming.tokens, self.genres)
        return G.build_bridge(resolved, existing=self.base.movie_genres)

    @cached_property
    def duplicate_map(self) -> DataFrame:
        return upsert(self.base.duplicate_map, self.incoming.duplicate_map, ["movie_id"])

    def changes(self) -> DataFrame:
        """Ids the later file adds, or whose record differs in any column (null equals null)."""
        old = self.base.movies.select(
            "movie_id", *[F.col(c).alias("old_" + c) for c in schemas.MOVIE_COLUMNS[1:]])
        new = self.movies
        joined = new.join(old, "movie_id", "left")
        same = None
        for c in schemas.MOVIE_COLUMNS[1:]:
            eq = F.col(c).eqNullSafe(F.col("old_" + c))
            same = eq if same is None else (same & eq)
        is_new = F.col("old_title").isNull()
        return joined.where(is_new | ~same).select(
            "movie_id",
            F.when(is_new, F.lit("added")).otherwise(F.lit("changed")).alias("change"),
            F.col("old_title"),
            F.col("title").alias("new_title"),
        )


#: Ratings in a part, about; small enough to rewrite quickly and large enough to read well.
PART_RATINGS = 1 << 20


class RatingDelta:
    """Published ratings merged with the accepted pairs of a later rating file."""

    def __init__(self, base: RatingLoad | StoredTables, incoming: RatingLoad):
        self.base = base
        self.incoming = incoming

    @cached_property
    def ratings(self) -> DataFrame:
        return upsert(self.base.ratings, self.incoming.ratings, ["user_id", "movie_id"])

    @cached_property
    def users(self) -> DataFrame:
        return insert_missing(self.base.users, self.incoming.users, ["user_id"])


def merge_movie_file(spark: SparkSession, stored: str, feed: DataFrame, responses: DataFrame | None,
                     folder: str) -> MovieLoad:
    """Merge a later movie file into the catalogue in ``stored``; write all its tables to ``folder``."""
    incoming = MovieLoad(feed, responses)
    if responses is not None:  # few of the saved answers concern a later file
        asked = stored_table(incoming.requests)
        incoming.responses = responses.join(asked, null_safe_on(responses, asked, [(c, c) for c in REQUEST_KEYS]), "left_semi")
    compute_once(incoming)
    delta = MovieDelta(StoredTables(spark, stored), incoming)
    S.write_table(delta.movies, folder, "movies")
    S.write_table(delta.genres, folder, "genres")
    delta.genres = S.read_table(spark, folder, "genres")
    S.write_table(delta.movie_genres, folder, "movie_genres")
    S.write_table(delta.duplicate_map, folder, "duplicate_map")
    return incoming


def merge_rating_file(spark: SparkSession, stored: str, feed: DataFrame, folder: str,
                      part_ratings: int = PART_RATINGS, counted: Observation | None = None) -> RatingLoad:
    """Merge a later rating file into the ratings in ``stored``; write ratings and users to ``folder``.

    The first file deals the ratings into parts by user; later ones rewrite only the parts they touch.

    The file is checked against the movies and the duplicate map that ``folder`` already holds.
    ``counted`` gets ``changed``, the number of stored ratings that the file replaces with other values.
    """
    catalogue = StoredTables(spark, folder)
    incoming = RatingLoad(feed, catalogue.movies.select("movie_id"), catalogue.duplicate_map)
    incoming.tagged = materialize(incoming.tagged)
    rows, table = materialize(incoming.ratings), S.PartedTable.open(spark, stored, "ratings")
    if table.key and not table.later:
        parts = table.touched_by(rows)
    else:  # stored as a whole so far, or with updates beside the parts
        count = 1 + table.rows().count() // part_ratings
        table, parts = S.PartedTable(spark, "ratings", "user_id", count, table.folders, table.later), None
    dealt = S.PartedTable(spark, "ratings", table.key, table.count, {} if parts is None else table.folders)
    dealt.replaced(table.rows(parts), list(range(table.count)) if parts is None else parts, folder, updates=rows, counted=counted)
    S.write_table(RatingDelta(StoredTables(spark, stored), incoming).users, folder, "users")
    return incoming


def changed_rows(stored: DataFrame, incoming: DataFrame, keys: list[str]) -> int:
    """Stored rows that ``incoming`` replaces with other values (null equals null)."""
    def values(df: DataFrame, name: str) -> DataFrame:
        return df.select(*keys, F.struct(*[c for c in stored.columns if c not in keys]).alias(name))
    return values(stored, "old").join(values(incoming, "new"), keys).where("NOT old <=> new").count()


def incremental_refresh(spark: SparkSession, stored: str, movies: DataFrame, ratings: DataFrame,
                        responses: DataFrame | None, root: str, run_id: str | None = None,
                        inputs: str | None = None) -> tuple[str, DataFrame]:
    """Merge a later movie file and a later rating file into the snapshot ``stored``.

    All tables go to a new snapshot, which is published only after a clean audit.  Returns its
    folder and, per table, the rows before, added, changed and after.
    """
    folder = S.snapshot_path(root, run_id or S.new_run_id())
    m = merge_movie_file(spark, stored, movies, responses, folder)
    counted = Observation()
    r = merge_rating_file(spark, stored, ratings, folder, counted=counted)
    S.write_table(movie_issues(m, "movies_delta").unionByName(rating_issues(r.tagged, "ratings_delta")), folder, "issues")
    S.write_table(audit_tables(spark, folder), folder, "audit")
    gate(S.read_table(spark, folder, "audit"))
    base, rows = StoredTables(spark, stored), []
    # Rows of the other tables are only ever added.
    changed = {"movies": changed_rows(base.movies, m.movies, ["movie_id"]),
               "ratings": counted.get["changed"] or 0}
    for name in S.TABLE_NAMES:
        before, after = (S.read_table(spark, where, name).count() for where in (stored, folder))
        rows.append((name, before, after - before, changed.get(name, 0), after))
    S.write_table(spark.createDataFrame(
        rows, "table_name string, rows_before bigint, rows_added bigint, rows_changed bigint, rows_after bigint"),
        folder, "changes")
    S.publish(spark, folder, inputs)
    return folder, S.read_table(spark, folder, "changes")
