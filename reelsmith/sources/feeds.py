"""Readers for the raw feeds and the saved lookup responses.

Feeds are read with fixed schemas: a column the file lacks (an old feed without
``genres`` or ``timestamp``) comes back as nulls instead of failing the job, and
no schema inference pass is spent on large inputs.

Two layouts are supported:

* Parquet feeds that already carry ``seq``, the position of each line in the file.
* Raw CSV files, as the upstream exports them.  ``seq`` is then derived from the
  file order: each split's rows are numbered after the rows of earlier splits, so
  the result is unique and ordered without a global sort of the rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..functions.conform import SECONDS, conform
from ..functions.text import parse_number
from ..operators.joins import stored
from .csv_records import file_order, read_columns


def read_parquet_feed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet feed with a fixed schema; missing columns become nulls."""
    return spark.read.schema(schema).parquet(path)


def read_movies(spark: SparkSession, path: str) -> DataFrame:
    """Movie feed: seq, movieId, title, genres."""
    return read_parquet_feed(spark, path, schemas.MOVIES_FEED)


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Rating feed: seq, userId, movieId, rating, timestamp."""
    return read_parquet_feed(spark, path, schemas.RATINGS_FEED)


def read_rating_files(spark: SparkSession, path: str) -> DataFrame:
    """Lines of several later rating files, each with its file_no; ratings that are no numbers become null."""
    return read_parquet_feed(spark, path, schemas.LATER_RATING_FILES).withColumn("rating", parse_number("rating"))


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """Saved answers of the metadata lookup service."""
    return read_parquet_feed(spark, path, schemas.LOOKUP_RESPONSES)


def read_removals(spark: SparkSession, path: str) -> DataFrame:
    """Requests to delete a movie, a user or a genre."""
    return read_parquet_feed(spark, path, schemas.REMOVAL_REQUESTS)


def _staged_fields(spark: SparkSession, path: str, width: int, staging: str) -> DataFrame:
    """The first ``width`` fields of every CSV line, and one more if there is any, with the line's place."""
    names = [f"c{i}" for i in range(width + 1)]
    text = (
        spark.read.schema(", ".join(f"{name} string" for name in names))
        .option("header", False).option("escape", '"')
        # Only a blank field is null; a value that no text holds keeps quoted empty text apart from it.
        .option("nullValue", "\uffff").csv(path)
    )
    staged_path = f"{staging.rstrip('/')}/{uuid.uuid4().hex}"
    text.select(
        F.array(*names).alias("_fields"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
    ).write.parquet(staged_path)
    return spark.read.parquet(staged_path)


def _csv_with_seq(spark: SparkSession, path: str, columns: list[str], staging: str,
                  multi_line: bool = False) -> DataFrame:
    """Read CSV text as strings by each file's own header and number the lines in file order.

    Files may have their columns in any order; a column that a file lacks becomes null.
    The position of a line is its split's first-line number plus its rank within the
    split.  Rows are staged once under ``staging`` so that the numbering is computed on
    one fixed scan (monotonically_increasing_id is only stable within one scan).
    ``multi_line`` allows quoted fields with line breaks, which takes another pass over the lines.
    """
    if multi_line:
        return read_columns(spark, path, columns, staging)
    # One header gives the width; if other files are wider, all are read again with more columns.
    headers, width = None, max(1, len(spark.read.option("header", True).option("escape", '"').csv(path).columns))
    while headers is None or not headers.where(f"_fields[{width}] IS NOT NULL").isEmpty():
        width = width if headers is None else 4 * width
        staged = _staged_fields(spark, path, width, staging)
        # Splits are few (input bytes / split size), so joining the lines with them moves no lines.
        splits = stored(staged.groupBy("_file", "_block").agg(F.min("_row").alias("_top"), F.count(F.lit(1)).alias("_n")))
        tops = splits.where("_block = 0").select("_file", F.col("_top").alias("_row"))
        headers = stored(staged.where("_block = 0").join(F.broadcast(tops), ["_file", "_row"]).select("_file", "_fields"))

    header = (F.col("_block") == 0).cast("bigint")
    order = Window.orderBy(file_order(F.col("_file")), "_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select(
        "_file", "_block", (F.col("_top") + header).alias("_first_row"),
        F.coalesce(F.sum(F.col("_n") - header).over(order), F.lit(0)).alias("_offset"))
    places = headers.select(
        "_file", *[(F.array_position("_fields", F.lit(c)) - 1).cast("int").alias(f"_at_{c}") for c in columns])
    return (
        staged.join(F.broadcast(stored(splits.join(places, "_file"))), ["_file", "_block"])
        .where("_row >= _first_row")
        .select(
            (F.col("_offset") + F.col("_row") - F.col("_first_row")).alias("seq"),
            *[F.get("_fields", F.col(f"_at_{c}")).alias(c) for c in columns],
        )
    )


def read_movies_csv(spark: SparkSession, path: str, staging: str, multi_line: bool = True) -> DataFrame:
    """Movie CSV (movieId,title,genres) with seq; ids typed, bad ids become null."""
    df = _csv_with_seq(spark, path, ["movieId", "title", "genres"], staging, multi_line)
    return conform(df, [("movieId", "movieId", "bigint"), ("title", "title", "string"),
                        ("genres", "genres", "string")], keep=("seq",))


def read_ratings_csv(spark: SparkSession, path: str, staging: str, multi_line: bool = False) -> DataFrame:
    """Rating CSV (userId,movieId,rating,timestamp) with seq; bad numbers become null."""
    df = _csv_with_seq(spark, path, ["userId", "movieId", "rating", "timestamp"], staging, multi_line)
    return conform(df, [("userId", "userId", "bigint"), ("movieId", "movieId", "bigint"),
                        ("rating", "rating", "double"), ("timestamp", "timestamp", SECONDS)],
                   keep=("seq",))
