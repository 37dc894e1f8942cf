"""Fixed schemas of the input feeds and the five published tables."""

from pyspark.sql import types as T

MOVIES_FEED = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("movieId", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])

RATINGS_FEED = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("userId", T.LongType()),
    T.StructField("movieId", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("timestamp", T.LongType()),
])

LATER_RATING_FILES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("file_no", T.LongType()),
    T.StructField("userId", T.LongType()),
    T.StructField("movieId", T.LongType()),
    T.StructField("rating", T.StringType()),
    T.StructField("timestamp", T.LongType()),
])

LOOKUP_RESPONSES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("lookup_title", T.StringType()),
    T.StructField("lookup_year", T.LongType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

REMOVAL_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("movieId", T.LongType()),
    T.StructField("userId", T.LongType()),
    T.StructField("genre_name", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])

MOVIES = T.StructType([
    T.StructField("movie_id", T.LongType(), False),
    T.StructField("title", T.StringType(), False),
    T.StructField("release_year", T.LongType()),
    T.StructField("decade", T.StringType()),
    T.StructField("omdb_imdb_id", T.StringType()),
    T.StructField("omdb_director", T.StringType()),
    T.StructField("omdb_plot", T.StringType()),
    T.StructField("omdb_box_office", T.LongType()),
    T.StructField("omdb_runtime_minutes", T.LongType()),
])

GENRES = T.StructType([
    T.StructField("genre_id", T.LongType(), False),
    T.StructField("name", T.StringType(), False),
])

MOVIE_GENRES = T.StructType([
    T.StructField("movie_id", T.LongType(), False),
    T.StructField("genre_id", T.LongType(), False),
])

USERS = T.StructType([T.StructField("user_id", T.LongType(), False)])

RATINGS = T.StructType([
    T.StructField("user_id", T.LongType(), False),
    T.StructField("movie_id", T.LongType(), False),
    T.StructField("rating", T.DoubleType(), False),
    T.StructField("rated_at", T.StringType()),
])

DUPLICATE_MAP = T.StructType([
    T.StructField("movie_id", T.LongType(), False),
    T.StructField("canonical_id", T.LongType(), False),
])

REJECTED_RATINGS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("status", T.StringType(), False),
])

ISSUES = T.StructType([
    T.StructField("source", T.StringType(), False),
    T.StructField("seq", T.LongType()),
    T.StructField("level", T.StringType(), False),
    T.StructField("reason", T.StringType(), False),
    T.StructField("movie_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
])

MOVIE_COLUMNS = [f.name for f in MOVIES.fields]
METADATA_COLUMNS = ["omdb_imdb_id", "omdb_director", "omdb_plot",
                    "omdb_box_office", "omdb_runtime_minutes"]

TABLES = {
    "movies": MOVIES,
    "genres": GENRES,
    "movie_genres": MOVIE_GENRES,
    "users": USERS,
    "ratings": RATINGS,
    "rejected_ratings": REJECTED_RATINGS,
    "duplicate_map": DUPLICATE_MAP,
    "movie_issues": ISSUES,
}
