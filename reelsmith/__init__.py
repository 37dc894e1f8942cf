"""reelsmith: a Spark-native load and report engine for film catalogues and user ratings.

The engine reads raw movie and rating feeds, cleans titles, genres, amounts and
timestamps, merges duplicate catalogue entries and remaps their ratings, enriches
the catalogue from saved metadata lookups, and publishes five normalised tables
(movies, genres, movie_genres, users, ratings) with an integrity audit and a record
of every rejected row.  Reports run on the published tables.

Every step is a function from DataFrames to DataFrames, so Catalyst plans the whole
load; nothing but counts and small metadata is ever brought to the Spark driver.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "schemas"]
