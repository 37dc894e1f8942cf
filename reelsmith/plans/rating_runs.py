"""Later rating files merged one after another into stored ratings, and reports that follow them.

The ratings are stored in parts by user.  A run keeps its new ratings beside them, and readers see
the latest one of each user and movie; after a number of runs the parts are rewritten.  Sums and
counts per movie are stored as well; a run corrects them by the old and the new value of each
changed rating, so that reports need no recount of all ratings.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.exact_mean import merged_sums, partial_sums
from ..operators.joins import stored
from ..operators.ratings import insert_missing, rating_targets
from ..sources import snapshots as S
from . import reports
from .delta import PART_RATINGS, StoredTables
from .full_load import CATALOGUE, rating_issues
from .rating_load import RatingLoad

PAIR = ["user_id", "movie_id"]


@dataclass
class RatingRun:
    """Snapshot after a run.

    ``rows`` are the ratings of its file, ``new`` those that the run stored and ``before`` the table that it updated.
    """

    folder: str
    rows: DataFrame | None = None
    new: DataFrame | None = None
    before: S.PartedTable | None = None

    def changes(self) -> DataFrame | None:
        """The ratings that the run changed: ``old`` (null if new) and ``rating`` per user and movie."""
        if self.new is None:
            return None
        old = self.before.rows(self.before.touched_by(self.new), pairs=self.new).select(*PAIR, F.col("rating").alias("old"))
        return stored(self.new.join(old, PAIR, "left").where("NOT old <=> rating"))


def deal_ratings(spark: SparkSession, folder: str, target: str, part_ratings: int = PART_RATINGS) -> None:
    """Start runs from the snapshot ``folder``: its ratings in parts by user, users and issues, in ``target``."""
    ratings = S.PartedTable.open(spark, folder, "ratings")
    ratings.dealt("user_id", max(1, ratings.rows().count() // part_ratings), target)
    share_catalogue(spark, folder, target)
    for name in ("users", "issues"):
        S.write_table(S.read_table(spark, folder, name), target, name)


def share_catalogue(spark: SparkSession, folder: str, target: str) -> None:
    """Make the movie tables of ``folder`` part of the snapshot ``target`` too, without copying them."""
    for name in CATALOGUE:
        S.PartedTable.open(spark, folder, name).list_in(target)


def merge_rating_run(spark: SparkSession, last: RatingRun, incoming: RatingLoad, source: str, folder: str) -> RatingRun:
    """One run of a later rating file over the ratings, users and issues that the run ``last`` left.

    The merged tables go to ``folder``.  A repeated run finds its ratings and issues stored, writes
    no tables and stays where the last one was.
    """
    current = last.folder
    issues = S.read_table(spark, current, "issues")
    new_issues = rating_issues(incoming.tagged, source).join(issues.select("source", "seq"), ["source", "seq"], "left_anti")
    ratings, rows = S.PartedTable.open(spark, current, "ratings"), stored(incoming.ratings)
    new = rows
    if last.rows is not None:  # they are stored as they were sent
        held = last.rows.select(*PAIR, F.struct("rating", "rated_at").alias("held"))
        new = stored(rows.join(held, PAIR, "left").where("NOT held <=> struct(rating, rated_at)").select(*rows.columns))
    unchanged = new.isEmpty()
    if unchanged and new_issues.isEmpty():
        return RatingRun(current, rows)
    if unchanged:
        ratings.list_in(folder)
    else:
        ratings.updated(new, folder)
    share_catalogue(spark, current, folder)
    S.write_table(insert_missing(S.read_table(spark, current, "users"), new, ["user_id"]), folder, "users")
    S.write_table(issues.unionByName(new_issues.select(*issues.columns)), folder, "issues")
    return RatingRun(folder, rows, None if unchanged else new, ratings)


def merge_rating_files(spark: SparkSession, catalogue: str, lines: DataFrame, root: str, runs: int = 1,
                       part_ratings: int = PART_RATINGS) -> Iterator[RatingRun]:
    """Merge later rating files in the order of their ``file_no``, each ``runs`` times; yield every run.

    ``catalogue`` holds the movies and the duplicate map, and the ratings, users and issues to start from.
    The first run yielded is that start.
    """
    base, run = StoredTables(spark, catalogue), RatingRun(S.snapshot_path(root, S.new_run_id()))
    deal_ratings(spark, catalogue, run.folder, part_ratings)
    yield run
    targets = rating_targets(base.duplicate_map, base.movies)
    for (number,) in lines.select("file_no").distinct().orderBy("file_no").collect():
        for _ in range(runs):
            incoming = RatingLoad(lines.where(F.col("file_no") == number), base.movies, base.duplicate_map)
            incoming.targets = targets
            run = merge_rating_run(spark, run, incoming, f"rating_file_{number}", S.snapshot_path(root, S.new_run_id()))
            yield run


def corrected_sums(sums: DataFrame, changes: DataFrame) -> DataFrame:
    """Sums and counts per movie after some ratings changed; an old value leaves them without a trace."""
    old = partial_sums(changes, ["movie_id"], "old").withColumns({"total": -F.col("total"), "n": -F.col("n")})
    new = partial_sums(changes, ["movie_id"], "rating")
    return merged_sums(sums.unionByName(old).unionByName(new), ["movie_id"]).where("n > 0").select(*sums.columns)


def rating_reports(tables: StoredTables, sums: DataFrame) -> DataFrame:
    """``report``, ``item``, ``avg_rating`` and ``rating_count`` of the best movie, the best genres and all release years."""
    found = [("top_movie", "movie_id", reports.top_movie(tables.movies, sums)),
             ("top_genres", "genre", reports.top_genres(sums, tables.movie_genres, tables.genre_table)),
             ("rating_by_year", "release_year", reports.rating_by_year(tables.movies, sums))]
    parts = [df.select(F.lit(name).alias("report"), F.col(item).cast("string").alias("item"), "avg_rating", "rating_count")
             for name, item, df in found]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def reports_across_runs(spark: SparkSession, catalogue: str, lines: DataFrame, root: str,
                        part_ratings: int = PART_RATINGS) -> DataFrame:
    """Merge later rating files one after another and publish the rating reports after each; return those of all runs.

    A run's sums and reports lie in ``reports/<run>`` of the snapshot that holds its ratings, and
    become readable with them when that is published.
    """
    tables, published = StoredTables(spark, catalogue), []
    sums = reports.per_movie(tables.ratings)
    for number, run in enumerate(merge_rating_files(spark, catalogue, lines, root, part_ratings=part_ratings)):
        folder = f"{run.folder}/reports/{number}"
        changes = run.changes()
        if changes is not None:
            sums = corrected_sums(sums, changes)
        S.write_table(sums, folder, "sums")
        sums = S.read_table(spark, folder, "sums")
        S.write_table(rating_reports(tables, sums).withColumn("run", F.lit(number).cast("long")), folder, "reports")
        S.publish(spark, run.folder)
        published.append(f"{folder}/reports")
    return spark.read.parquet(*published).select("run", "report", "item", "avg_rating", "rating_count")
