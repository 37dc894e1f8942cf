"""Metadata enrichment from saved lookup responses.

Each kept catalogue row needs at most one lookup, identified by (lookup_title,
lookup_year).  Among saved calls of one request the latest counts; only a usable
('ok') call contributes metadata, and a miss leaves the five fields null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import metadata as M
from ..functions.text import lookup_title, lookup_year
from .joins import null_safe_on

REQUEST_KEYS = ["lookup_title", "lookup_year"]


def with_request(df: DataFrame, title: str = "title", year: str = "release_year") -> DataFrame:
    """Add the lookup request (lookup_title, lookup_year) of each row."""
    return df.withColumn("lookup_title", lookup_title(title)).withColumn(
        "lookup_year", lookup_year(year)
    )


def lookup_requests(kept: DataFrame) -> DataFrame:
    """Distinct requests of kept rows that already carry lookup_title and lookup_year."""
    return kept.select(*REQUEST_KEYS).distinct()


def latest_response(responses: DataFrame) -> DataFrame:
    """The saved call that counts per request: latest fetched_at, then highest response_id."""
    w = Window.partitionBy(*REQUEST_KEYS).orderBy(
        F.col("fetched_at").desc(), F.col("response_id").desc()
    )
    return (
        responses.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def classify_responses(responses: DataFrame) -> DataFrame:
    """Saved calls with ``decoded`` (the parsed body) and ``response_class``."""
    decoded = M.decode_body("body")
    return responses.withColumn("decoded", decoded).withColumn(
        "response_class", M.response_class(F.col("status"), F.col("body"), F.col("decoded"))
    )


def decode_metadata(classified: DataFrame) -> DataFrame:
    """The five raw metadata fields of usable calls."""
    d = F.col("decoded")
    return classified.where(F.col("response_class") == M.OK).select(
        "response_id",
        d["imdbID"].alias("imdb_id"),
        d["Director"].alias("director"),
        d["Plot"].alias("plot"),
        d["BoxOffice"].alias("box_office_text"),
        d["Runtime"].alias("runtime_text"),
    )


def clean_metadata(decoded: DataFrame) -> DataFrame:
    """Cleaned metadata columns from the raw fields of decode_metadata."""
    return decoded.select(
        "*",
        M.null_sentinel(F.col("imdb_id")).alias("omdb_imdb_id"),
        M.null_sentinel(F.col("director")).alias("omdb_director"),
        M.null_sentinel(F.col("plot")).alias("omdb_plot"),
        M.box_office_dollars(F.col("box_office_text")).alias("omdb_box_office"),
        M.runtime_minutes(F.col("runtime_text")).alias("omdb_runtime_minutes"),
    )


def request_outcomes(responses: DataFrame) -> DataFrame:
    """One row per saved request: its counting call's class and cleaned metadata.

    One pass: the latest call per request is classified and, when usable, cleaned,
    so the body is parsed once and only for the calls that count.
    """
    latest = classify_responses(latest_response(responses))
    d = F.col("decoded")
    ok = F.col("response_class") == M.OK

    def when_ok(c):
        return F.when(ok, c)

    return latest.select(
        "response_id", *REQUEST_KEYS, "response_class",
        when_ok(M.null_sentinel(d["imdbID"])).alias("omdb_imdb_id"),
        when_ok(M.null_sentinel(d["Director"])).alias("omdb_director"),
        when_ok(M.null_sentinel(d["Plot"])).alias("omdb_plot"),
        when_ok(M.box_office_dollars(d["BoxOffice"])).alias("omdb_box_office"),
        when_ok(M.runtime_minutes(d["Runtime"])).alias("omdb_runtime_minutes"),
    )


def enrich(kept: DataFrame, outcomes: DataFrame | None) -> DataFrame:
    """Kept rows (with request columns) plus response_class and the five fields.

    Every kept row survives; a request with no saved call is 'missing'.  With
    ``outcomes`` None the lookup is switched off and every field is null.
    """
    if outcomes is None:
        return kept.select(
            "*",
            F.lit(None).cast("string").alias("response_class"),
            *[F.lit(None).cast(t).alias(c) for c, t in _METADATA_TYPES],
        )
    o = outcomes.select(
        F.col("lookup_title").alias("_lt"), F.col("lookup_year").alias("_ly"),
        "response_class", *[c for c, _ in _METADATA_TYPES],
    )
    cond = null_safe_on(kept, o, [("lookup_title", "_lt"), ("lookup_year", "_ly")])
    joined = kept.join(o, cond, "left").drop("_lt", "_ly")
    return joined.withColumn(
        "response_class", F.coalesce(F.col("response_class"), F.lit(M.MISSING))
    )


_METADATA_TYPES = [
    ("omdb_imdb_id", "string"),
    ("omdb_director", "string"),
    ("omdb_plot", "string"),
    ("omdb_box_office", "bigint"),
    ("omdb_runtime_minutes", "bigint"),
]
