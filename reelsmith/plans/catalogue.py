"""Movie catalogue load: feed rows to movies, genres, movie_genres and duplicate map.

    movies feed -> reject rows without id or title
                -> natural key (stripped title, year) -> first line per key is kept
                   -> lookup request -> latest saved call -> cleaned metadata
                   -> last kept line per movie id -> movies
                   -> genre tokens -> genre dimension, movie-genre bridge
                -> later lines of a key -> duplicate map

Each attribute is a lazily built DataFrame, so callers pay only for what they use
and Catalyst sees one plan per output.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import metadata as M
from ..functions.text import decade
from ..operators import dedup, enrichment
from ..operators import genres as G
from ..operators.joins import materialize, null_safe_on, stored
from ..sources.lookup_service import Lookup, fetch_metadata


class MovieLoad:
    """Lazily built outputs of loading one movie feed.

    ``responses`` are the saved lookup calls; None switches enrichment off.
    """

    def __init__(self, movies_raw: DataFrame, responses: DataFrame | None):
        self.raw = movies_raw
        self.responses = responses
        self.valid, self.rejected = dedup.reject_invalid_movies(movies_raw)

    @cached_property
    def keyed(self) -> DataFrame:
        """Valid rows with key_title and key_year (the release year)."""
        return dedup.with_natural_key(self.valid)

    @cached_property
    def tagged(self) -> DataFrame:
        return dedup.tag_first_lines(self.keyed)

    @cached_property
    def kept(self) -> DataFrame:
        """First valid line of each natural key, with its lookup request."""
        kept = dedup.kept_lines(self.tagged).select(
            "seq", "movieId", "title", "genres",
            F.col("key_year").alias("release_year"),
        )
        return enrichment.with_request(kept)

    @cached_property
    def duplicates(self) -> DataFrame:
        return dedup.duplicate_lines(self.tagged)

    @cached_property
    def duplicate_map(self) -> DataFrame:
        return dedup.duplicate_map(self.duplicates)

    @cached_property
    def requests(self) -> DataFrame:
        return enrichment.lookup_requests(self.kept)

    @cached_property
    def outcomes(self) -> DataFrame | None:
        if self.responses is None:
            return None
        return enrichment.request_outcomes(self.responses)

    @cached_property
    def enriched(self) -> DataFrame:
        """Every kept row with response_class and the five cleaned metadata fields."""
        return enrichment.enrich(self.kept, self.outcomes)

    @cached_property
    def numbered_movies(self) -> DataFrame:
        """Published movies, per movie id the kept line with the highest seq, with that ``seq``."""
        last = Window.partitionBy("movieId").orderBy(F.col("seq").desc())
        return (
            self.enriched.withColumn("_rank", F.row_number().over(last))
            .where(F.col("_rank") == 1)
            .select(
                F.col("movieId").alias("movie_id"),
                "title",
                "release_year",
                decade("release_year").alias("decade"),
                "omdb_imdb_id", "omdb_director", "omdb_plot",
                "omdb_box_office", "omdb_runtime_minutes", "seq",
            )
        )

    @cached_property
    def movies(self) -> DataFrame:
        """Published movies."""
        return self.numbered_movies.drop("seq")

    @cached_property
    def tokens(self) -> DataFrame:
        """Genre tokens of kept rows: seq, movieId, pos, name."""
        return G.explode_tags(self.kept)

    def genres(self, existing: DataFrame | None = None) -> DataFrame:
        return G.build_dimension(self.tokens, existing)

    @cached_property
    def genre_table(self) -> DataFrame:
        return stored(self.genres())

    @cached_property
    def resolved_tokens(self) -> DataFrame:
        return G.resolve_ids(self.tokens, self.genre_table)

    @cached_property
    def movie_genres(self) -> DataFrame:
        return G.build_bridge(self.resolved_tokens)


def backfilled_load(movies_raw: DataFrame, responses: DataFrame, lookup: Lookup, answers_path: str) -> MovieLoad:
    """Movie load enriched from usable saved responses and, for all other requests, from ``lookup``.

    Fetched answers are kept under ``answers_path``, so a repeated run calls for none of them again.
    """
    load = MovieLoad(movies_raw, responses)
    usable = materialize(enrichment.request_outcomes(responses).where(F.col("response_class") == M.OK))
    requests = load.requests
    have = usable.select(F.col("lookup_title").alias("_t"), F.col("lookup_year").alias("_y"))
    missing = requests.join(have, null_safe_on(requests, have, [("lookup_title", "_t"), ("lookup_year", "_y")]), "left_anti")
    first_id = 1 + (responses.agg(F.max("response_id")).first()[0] or 0)
    fetched = fetch_metadata(missing, lookup, answers_path, first_id=first_id)
    load.outcomes = usable.unionByName(enrichment.request_outcomes(fetched))
    return load
