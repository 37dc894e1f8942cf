"""Reference SQL for the jobs, written for DuckDB over the raw input tables.

Each statement restates what a job returns in plain, row-at-a-time SQL (window
functions, a recursive title cut, JSON functions), independently of the Spark
plans.  Tests run both and compare.  The input tables are expected as views
named after them: movies_raw, ratings_raw, lookup_responses, movies_delta,
ratings_delta, removal_requests, rating_files.
"""

from __future__ import annotations

# RE2 class of the Unicode White_Space characters.
WS = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def _int(x: str) -> str:
    return (f"CASE WHEN regexp_full_match({x}, '{WS}*[+-]?[0-9]+{WS}*') "
            f"THEN TRY_CAST(regexp_extract({x}, '[+-]?[0-9]+') AS BIGINT) END")


def _decade(y: str) -> str:
    h = f"CAST({y} AS HUGEINT)"
    return f"CASE WHEN {y} IS NOT NULL THEN CAST({h} - (({h} % 10) + 10) % 10 AS VARCHAR) || 's' END"


def _iso(ts: str) -> str:
    return (f"CASE WHEN {ts} BETWEEN -9223372036 AND 9223372036 "
            f"THEN strftime(make_timestamp({ts} * 1000000), '%Y-%m-%dT%H:%M:%S') END")


def _sentinel(v: str) -> str:
    return f"CASE WHEN upper({_strip(v)}) IN ('N/A', '') THEN NULL ELSE {v} END"


def rounded_mean_sql(quarter_sum: str, n: str) -> str:
    """Half-up (away from zero) mean to three places from sum(4 * rating) and count."""
    return (f"(sign({quarter_sum}) * floor((1000 * abs({quarter_sum}) + 2 * {n}) / (4.0 * {n})) "
            f"/ 1000)::DOUBLE")


def movie_chain(source: str, p: str) -> str:
    """CTEs of one movie feed load; every CTE name starts with prefix ``p``."""
    ws_title = _strip("title")
    return f"""
{p}mv AS (
  SELECT seq, movieId, title, genres, {ws_title} AS stripped,
    CASE WHEN title IS NOT NULL AND ends_with({ws_title}, ')') AND contains(title, '(')
         THEN trim(string_split(title, '(')[-1], ')') END AS year_text
  FROM {source}
),
{p}mv_y AS (
  SELECT seq, movieId, title, genres, stripped, {_int('year_text')} AS release_year FROM {p}mv
),
{p}mv_ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY stripped, release_year ORDER BY seq) AS key_rank,
    first_value(movieId) OVER (PARTITION BY stripped, release_year ORDER BY seq) AS canonical_id,
    count(*) OVER (PARTITION BY stripped, release_year) AS key_rows
  FROM {p}mv_y WHERE movieId IS NOT NULL AND title IS NOT NULL
),
{p}kept AS (SELECT * FROM {p}mv_ranked WHERE key_rank = 1),
{p}dup_rows AS (SELECT * FROM {p}mv_ranked WHERE key_rank > 1),
{p}dup_map AS (
  SELECT movieId AS movie_id, canonical_id FROM (
    SELECT movieId, canonical_id, row_number() OVER (PARTITION BY movieId ORDER BY seq DESC) AS r
    FROM {p}dup_rows) WHERE r = 1
),
{p}lt_iter(seq, t) AS (
  SELECT seq, stripped FROM {p}mv_y WHERE title IS NOT NULL
  UNION ALL
  SELECT seq, array_to_string(string_split(t, ' (')[1:len(string_split(t, ' (')) - 1], ' (')
  FROM {p}lt_iter WHERE ends_with(t, ')') AND contains(t, ' (')
),
{p}lt AS (SELECT seq, t AS lookup_title FROM {p}lt_iter WHERE NOT (ends_with(t, ')') AND contains(t, ' ('))),
{p}kept_req AS (
  SELECT k.*, l.lookup_title, CASE WHEN k.release_year <> 0 THEN k.release_year END AS lookup_year
  FROM {p}kept k JOIN {p}lt l USING (seq)
),
{p}enriched AS (
  SELECT k.seq, k.movieId, k.title, k.genres, k.release_year, k.lookup_title, k.lookup_year,
    coalesce(l.response_class, 'missing') AS response_class,
    c.omdb_imdb_id, c.omdb_director, c.omdb_plot, c.omdb_box_office, c.omdb_runtime_minutes
  FROM {p}kept_req k
  LEFT JOIN latest l ON l.lookup_title = k.lookup_title AND l.lookup_year IS NOT DISTINCT FROM k.lookup_year
  LEFT JOIN cleaned c ON c.response_id = l.response_id
),
{p}t_movies AS (
  SELECT movieId AS movie_id, title, release_year, {_decade('release_year')} AS decade,
    omdb_imdb_id, omdb_director, omdb_plot, omdb_box_office, omdb_runtime_minutes
  FROM (SELECT *, row_number() OVER (PARTITION BY movieId ORDER BY seq DESC) AS r FROM {p}enriched)
  WHERE r = 1
),
{p}tok_raw AS (
  SELECT seq, movieId, i, {_strip('parts[i]')} AS name FROM (
    SELECT seq, movieId, parts, unnest(generate_series(1, len(parts))) AS i
    FROM (SELECT seq, movieId, string_split(genres, '|') AS parts FROM {p}mv_y WHERE genres IS NOT NULL))
),
{p}tokens_all AS (
  SELECT seq, movieId, CAST(row_number() OVER (PARTITION BY seq ORDER BY i) - 1 AS INTEGER) AS pos, name
  FROM {p}tok_raw WHERE name <> '' AND lower(name) <> '(no genres listed)'
),
{p}tokens AS (SELECT t.* FROM {p}tokens_all t JOIN {p}kept k USING (seq)),
{p}genre_first AS (
  SELECT name, seq AS fs, pos AS fp FROM (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY seq, pos) AS r FROM {p}tokens) WHERE r = 1
),
{p}t_genres AS (
  SELECT CAST(row_number() OVER (ORDER BY fs, fp) AS BIGINT) AS genre_id, name FROM {p}genre_first
),
{p}resolved AS (
  SELECT t.seq, t.pos, t.movieId AS movie_id, t.name, g.genre_id FROM {p}tokens t JOIN {p}t_genres g USING (name)
),
{p}t_movie_genres AS (SELECT DISTINCT movie_id, genre_id FROM {p}resolved)"""


RESPONSES = f"""
resp AS (
  SELECT *, CASE
    WHEN status IS NOT NULL AND status <> 200 THEN 'http_error'
    WHEN status IS NULL OR body IS NULL THEN 'exception'
    WHEN NOT coalesce(json_valid(body), false) THEN 'exception'
    WHEN json_type(body) <> 'OBJECT' THEN 'exception'
    WHEN json_type(body, '$.Response') = 'VARCHAR' AND json_extract_string(body, '$.Response') = 'True' THEN 'ok'
    ELSE 'not_found' END AS response_class
  FROM lookup_responses
),
latest AS (
  SELECT * EXCLUDE (r) FROM (
    SELECT *, row_number() OVER (PARTITION BY lookup_title, lookup_year
                                 ORDER BY fetched_at DESC, response_id DESC) AS r FROM resp) WHERE r = 1
),
decoded AS (
  SELECT response_id, lookup_title, lookup_year,
    json_extract_string(body, '$.imdbID') AS imdb_id,
    json_extract_string(body, '$.Director') AS director,
    json_extract_string(body, '$.Plot') AS plot,
    json_extract_string(body, '$.BoxOffice') AS box_office_text,
    json_extract_string(body, '$.Runtime') AS runtime_text
  FROM resp WHERE response_class = 'ok'
),
cleaned AS (
  SELECT *,
    {_sentinel('imdb_id')} AS omdb_imdb_id,
    {_sentinel('director')} AS omdb_director,
    {_sentinel('plot')} AS omdb_plot,
    CASE WHEN upper({_strip('box_office_text')}) IN ('N/A', '') THEN NULL
         ELSE {_int("replace(replace(" + _strip('box_office_text') + ", '$', ''), ',', '')")} END AS omdb_box_office,
    {_int("CASE WHEN ends_with(" + _strip('lower(runtime_text)') + ", ' min') THEN replace(" + _strip('lower(runtime_text)') + ", ' min', '') ELSE " + _strip('lower(runtime_text)') + " END")} AS omdb_runtime_minutes
  FROM decoded
)"""


def rating_chain(source: str, p: str, movies: str, dup_map: str) -> str:
    """CTEs of one rating feed load against published ``movies`` and ``dup_map``."""
    return f"""
{p}rr AS (SELECT * FROM {source}),
{p}r_tag AS (
  SELECT x.*, CASE WHEN m.movie_id IS NULL THEN 'orphan'
                   WHEN x.rating IS NULL OR isnan(x.rating) THEN 'invalid_rating'
                   ELSE 'accepted' END AS status
  FROM (
    SELECT r.seq, r.userId AS user_id, r.movieId AS sent_movie_id,
           coalesce(d.canonical_id, r.movieId) AS movie_id, r.rating, r."timestamp"
    FROM {p}rr r LEFT JOIN {dup_map} d ON d.movie_id = r.movieId
    WHERE r.userId IS NOT NULL AND r.movieId IS NOT NULL) x
  LEFT JOIN (SELECT movie_id FROM {movies}) m ON m.movie_id = x.movie_id
),
{p}r_acc AS (SELECT * FROM {p}r_tag WHERE status = 'accepted'),
{p}r_pairs AS (
  SELECT user_id, movie_id, seq, rating, "timestamp", lines, {_iso('"timestamp"')} AS rated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY seq DESC) AS r,
              count(*) OVER (PARTITION BY user_id, movie_id) AS lines FROM {p}r_acc) WHERE r = 1
),
{p}t_ratings AS (SELECT user_id, movie_id, rating, rated_at FROM {p}r_pairs),
{p}t_users AS (SELECT DISTINCT user_id FROM {p}r_acc),
{p}issues AS (
  SELECT 'ratings_raw' AS source, seq, 'ERROR' AS level, 'invalid_rating' AS reason,
         movieId AS movie_id, userId AS user_id
  FROM {p}rr WHERE userId IS NULL OR movieId IS NULL
  UNION ALL SELECT 'ratings_raw', seq, 'ERROR', 'invalid_rating', movie_id, user_id FROM {p}r_tag WHERE status = 'invalid_rating'
  UNION ALL SELECT 'ratings_raw', seq, 'SKIP', 'orphan_rating', movie_id, user_id FROM {p}r_tag WHERE status = 'orphan'
)"""


MOVIE_ISSUES = """
movie_issues AS (
  SELECT 'movies_raw' AS source, seq, 'ERROR' AS level, 'invalid_movie' AS reason,
         movieId AS movie_id, NULL::BIGINT AS user_id
  FROM mv_y WHERE movieId IS NULL OR title IS NULL
  UNION ALL SELECT 'movies_raw', seq, 'SKIP', 'duplicate', movieId, NULL FROM dup_rows
  UNION ALL SELECT 'movies_raw', seq, CASE WHEN response_class = 'exception' THEN 'ERROR' ELSE 'WARN' END,
                   response_class, movieId, NULL FROM enriched WHERE response_class <> 'ok'
),
load_issues AS (SELECT * FROM movie_issues UNION ALL SELECT * FROM issues)"""


# The movie that stands for each movie's film: the first in the feed with the same external id.
FILMS = """
films AS (
  SELECT movie_id, CASE WHEN omdb_imdb_id IS NULL THEN movie_id
                        ELSE first_value(movie_id) OVER (PARTITION BY omdb_imdb_id ORDER BY seq) END AS film
  FROM t_movies JOIN (SELECT movieId AS movie_id, max(seq) AS seq FROM kept GROUP BY movieId) USING (movie_id)
)"""


def prelude(with_delta: bool = False) -> str:
    parts = [RESPONSES, movie_chain("movies_raw", ""), rating_chain("ratings_raw", "", "t_movies", "dup_map"),
             MOVIE_ISSUES, FILMS]
    if with_delta:
        parts.append(movie_chain("movies_delta", "d_"))
        parts.append(DELTA_MERGE)
        parts.append(rating_chain("ratings_delta", "dr_", "u_movies", "u_dup_map"))
    return "WITH RECURSIVE " + ",".join(parts)


DELTA_MERGE = """
u_movies AS (
  SELECT * FROM d_t_movies
  UNION ALL SELECT * FROM t_movies WHERE movie_id NOT IN (SELECT movie_id FROM d_t_movies)
),
u_dup_map AS (
  SELECT * FROM d_dup_map
  UNION ALL SELECT * FROM dup_map WHERE movie_id NOT IN (SELECT movie_id FROM d_dup_map)
)"""


def _mean_cols(table: str, group: str) -> str:
    return f"""
SELECT {group}, {rounded_mean_sql('CAST(sum(rating * 4) AS BIGINT)', 'count(*)')} AS avg_rating,
       count(*) AS rating_count
FROM {table}"""


# The SELECT that gives each job's result, run after the shared CTEs.
RESULT_SQL = {
    "release_year": "SELECT seq, title, release_year FROM mv_y",
    "decade_label": f"SELECT seq, release_year, {_decade('release_year')} AS decade FROM mv_y",
    "natural_key": "SELECT seq, stripped AS key_title, release_year AS key_year FROM mv_y WHERE title IS NOT NULL",
    "lookup_title": "SELECT seq, lookup_title FROM lt",
    "lookup_requests": "SELECT DISTINCT lookup_title, lookup_year FROM kept_req",
    "explode_genres": "SELECT seq, movieId, pos, name FROM tokens_all",
    "reject_invalid_movies": """SELECT seq, movieId, title,
        CASE WHEN movieId IS NULL THEN 'missing_id' ELSE 'missing_title' END AS reason
        FROM mv_y WHERE movieId IS NULL OR title IS NULL""",
    "dedup_movies": "SELECT seq, movieId, title, genres FROM kept",
    "duplicate_map": "SELECT movie_id, canonical_id FROM dup_map",
    "duplicate_title_groups": """SELECT stripped AS key_title, release_year AS key_year,
        count(*) AS row_count, arg_min(movieId, seq) AS canonical_id,
        list_sort(list(DISTINCT movieId)) AS movie_ids
        FROM mv_ranked GROUP BY stripped, release_year HAVING count(*) >= 2""",
    "latest_response": "SELECT response_id, lookup_title, lookup_year, status, body, error, fetched_at FROM latest",
    "classify_responses": "SELECT response_id, lookup_title, lookup_year, status, response_class FROM resp",
    "decode_metadata": "SELECT response_id, imdb_id, director, plot, box_office_text, runtime_text FROM decoded",
    "null_sentinels": "SELECT response_id, omdb_imdb_id, omdb_director, omdb_plot FROM cleaned",
    "clean_box_office": "SELECT response_id, box_office_text, omdb_box_office FROM cleaned",
    "clean_runtime": "SELECT response_id, runtime_text, omdb_runtime_minutes FROM cleaned",
    "enrich_movies": """SELECT seq, movieId, lookup_title, lookup_year, response_class, omdb_imdb_id,
        omdb_director, omdb_plot, omdb_box_office, omdb_runtime_minutes FROM enriched""",
    "enrichment_coverage": """SELECT response_class, count(*) AS movie_rows,
        count(DISTINCT (lookup_title, lookup_year)) AS requests FROM enriched GROUP BY response_class""",
    "movie_catalogue_load": "SELECT * FROM t_movies",
    "movies_unenriched": """SELECT movie_id, title, release_year, decade, NULL::VARCHAR AS omdb_imdb_id,
        NULL::VARCHAR AS omdb_director, NULL::VARCHAR AS omdb_plot, NULL::BIGINT AS omdb_box_office,
        NULL::BIGINT AS omdb_runtime_minutes FROM t_movies""",
    "genre_dimension": "SELECT genre_id, name FROM t_genres",
    "resolve_genre_ids": "SELECT seq, pos, movie_id, name, genre_id FROM resolved",
    "movie_genre_bridge": "SELECT movie_id, genre_id FROM t_movie_genres",
    "epoch_to_iso": f'SELECT seq, "timestamp", {_iso(chr(34) + "timestamp" + chr(34))} AS rated_at FROM ratings_raw',
    "remap_ratings": "SELECT seq, user_id, sent_movie_id, movie_id FROM r_tag",
    "ratings_known_movies": """SELECT seq, user_id, movie_id, rating, "timestamp" FROM r_tag
        WHERE status IN ('accepted', 'invalid_rating')""",
    "orphan_ratings": "SELECT seq, user_id, movie_id FROM r_tag WHERE status = 'orphan'",
    "reject_invalid_ratings": """SELECT seq, userId AS user_id, movieId AS movie_id, 'missing_id' AS reason
        FROM rr WHERE userId IS NULL OR movieId IS NULL
        UNION ALL SELECT seq, user_id, movie_id, 'missing_rating' FROM r_tag WHERE status = 'invalid_rating'""",
    "upsert_ratings_in_feed": "SELECT user_id, movie_id, seq, rating, rated_at, lines FROM r_pairs",
    "remap_collisions": """SELECT user_id, movie_id, list_sort(list(DISTINCT sent_movie_id)) AS sent_ids,
        count(*) AS lines FROM r_acc GROUP BY user_id, movie_id HAVING count(DISTINCT sent_movie_id) >= 2""",
    "rating_load": "SELECT * FROM t_ratings",
    "rating_stream_ingest": "SELECT * FROM t_ratings",
    "movie_stream_ingest": "SELECT * FROM t_movies",
    "user_dimension": "SELECT user_id FROM t_users",
    "load_issues": "SELECT source, seq, level, reason, movie_id, user_id FROM load_issues",
    "issue_summary": """SELECT source, level, reason, count(*) AS issue_count FROM load_issues
        GROUP BY source, level, reason""",
    "full_refresh_load": """
        SELECT 'movies_total' AS metric, (SELECT count(*) FROM movies_raw) AS value
        UNION ALL SELECT 'movies_ok', (SELECT count(*) FROM kept)
        UNION ALL SELECT 'movies_err', (SELECT count(*) FROM mv_y WHERE movieId IS NULL OR title IS NULL)
        UNION ALL SELECT 'genre_links_ok', (SELECT count(*) FROM tokens)
        UNION ALL SELECT 'genre_links_err', 0
        UNION ALL SELECT 'ratings_total', (SELECT count(*) FROM ratings_raw)
        UNION ALL SELECT 'ratings_ok', (SELECT count(*) FROM r_acc)
        UNION ALL SELECT 'ratings_err', (SELECT count(*) FROM issues)
        UNION ALL SELECT 'users_ok', (SELECT count(*) FROM r_tag WHERE status <> 'orphan')
        UNION ALL SELECT 'users_err', 0""",
    "top_movie": _mean_cols("t_ratings JOIN t_movies USING (movie_id)", "movie_id, title")
    + " GROUP BY movie_id, title ORDER BY avg_rating DESC, rating_count DESC, movie_id LIMIT 1",
    "merge_movies_by_external_id": f"""SELECT m.movie_id, m.title,
        coalesce((SELECT list(f.movie_id ORDER BY f.movie_id) FROM films f WHERE f.film = m.movie_id AND f.movie_id <> f.film), []) AS merged_ids,
        coalesce(r.n, 0) AS rating_count, r.avg_rating
      FROM t_movies m JOIN films USING (movie_id)
      LEFT JOIN (SELECT film, count(*) AS n, {rounded_mean_sql('CAST(sum(rating * 4) AS BIGINT)', 'count(*)')} AS avg_rating
        FROM (SELECT film, user_id, arg_max(rating, seq) AS rating FROM r_pairs JOIN films USING (movie_id) GROUP BY film, user_id)
        GROUP BY film) r ON r.film = m.movie_id
      WHERE films.film = m.movie_id""",
    "movie_rating_stats": _mean_cols("t_ratings JOIN t_movies USING (movie_id)", "movie_id, title")
    + " GROUP BY movie_id, title",
    "top_movies_min_support": _mean_cols("t_ratings JOIN t_movies USING (movie_id)", "movie_id, title")
    + " GROUP BY movie_id, title HAVING count(*) >= 10"
    " ORDER BY avg_rating DESC, rating_count DESC, movie_id LIMIT 10",
    "top_genres": _mean_cols("t_ratings JOIN t_movie_genres USING (movie_id) JOIN t_genres USING (genre_id)",
                             "name AS genre")
    + " GROUP BY name HAVING count(*) >= 10 ORDER BY avg_rating DESC, rating_count DESC, genre LIMIT 5",
    "genre_rating_stats": _mean_cols(
        "t_ratings JOIN t_movie_genres USING (movie_id) JOIN t_genres USING (genre_id)", "name AS genre")
    + " GROUP BY name",
    "top_director": """SELECT coalesce(omdb_director, '(Unknown)') AS director, count(*) AS movie_count
        FROM t_movies GROUP BY 1 ORDER BY movie_count DESC, director LIMIT 1""",
    "director_movie_counts": """SELECT coalesce(omdb_director, '(Unknown)') AS director, count(*) AS movie_count
        FROM t_movies GROUP BY 1""",
    "rating_by_year": _mean_cols("t_ratings JOIN t_movies USING (movie_id)", "release_year")
    + " WHERE release_year IS NOT NULL GROUP BY release_year ORDER BY release_year",
    "rating_by_decade": _mean_cols("t_ratings JOIN t_movies USING (movie_id)", "decade")
    + " WHERE decade IS NOT NULL GROUP BY decade",
    "unrated_movies": """SELECT movie_id, title, release_year FROM t_movies
        WHERE movie_id NOT IN (SELECT movie_id FROM t_ratings)""",
    "rating_distribution": """SELECT rating, count(*) AS rating_count,
        count(*) / (SELECT count(*) FROM t_ratings)::DOUBLE AS share FROM t_ratings GROUP BY rating""",
    "user_rating_stats": """SELECT user_id, count(*) AS rating_count, avg(rating) AS avg_rating,
        min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at FROM t_ratings GROUP BY user_id""",
    "rating_by_rated_year": _mean_cols("t_ratings", "CAST(substr(rated_at, 1, 4) AS BIGINT) AS rated_year")
    + " WHERE rated_at IS NOT NULL GROUP BY 1",
    "runtime_by_decade": """SELECT decade, count(*) AS movie_count, count(omdb_runtime_minutes) AS runtime_movies,
        avg(omdb_runtime_minutes) AS avg_runtime FROM t_movies WHERE decade IS NOT NULL GROUP BY decade""",
    "director_box_office": """SELECT omdb_director AS director, count(*) AS movie_count,
        count(omdb_box_office) AS box_office_movies, sum(omdb_box_office)::BIGINT AS box_office_total
        FROM t_movies WHERE omdb_director IS NOT NULL GROUP BY omdb_director""",
    "genre_by_decade": """SELECT m.decade, g.name AS genre, count(DISTINCT m.movie_id) AS movie_count
        FROM t_movies m JOIN t_movie_genres USING (movie_id) JOIN t_genres g USING (genre_id)
        GROUP BY m.decade, g.name""",
    "genre_cooccurrence": """SELECT a.name AS genre_a, b.name AS genre_b, count(DISTINCT x.movie_id) AS movie_count
        FROM t_movie_genres x JOIN t_movie_genres y ON x.movie_id = y.movie_id
        JOIN t_genres a ON a.genre_id = x.genre_id JOIN t_genres b ON b.genre_id = y.genre_id
        WHERE a.name < b.name GROUP BY a.name, b.name""",
    "constraint_audit": """
        SELECT 'movies' AS table_name, 'pk' AS rule, (SELECT count(*) FROM (SELECT movie_id, count(*) OVER (PARTITION BY movie_id) c FROM t_movies) WHERE movie_id IS NULL OR c > 1) AS violations
        UNION ALL SELECT 'movies', 'title_not_null', (SELECT count(*) FROM t_movies WHERE title IS NULL)
        UNION ALL SELECT 'genres', 'pk', (SELECT count(*) FROM (SELECT genre_id, count(*) OVER (PARTITION BY genre_id) c FROM t_genres) WHERE genre_id IS NULL OR c > 1)
        UNION ALL SELECT 'genres', 'name_unique', (SELECT count(*) FROM (SELECT name, count(*) OVER (PARTITION BY name) c FROM t_genres) WHERE name IS NULL OR c > 1)
        UNION ALL SELECT 'genres', 'name_not_null', (SELECT count(*) FROM t_genres WHERE name IS NULL)
        UNION ALL SELECT 'movie_genres', 'pk', (SELECT count(*) FROM (SELECT movie_id, genre_id, count(*) OVER (PARTITION BY movie_id, genre_id) c FROM t_movie_genres) WHERE movie_id IS NULL OR genre_id IS NULL OR c > 1)
        UNION ALL SELECT 'movie_genres', 'fk_movie', (SELECT count(*) FROM t_movie_genres WHERE movie_id NOT IN (SELECT movie_id FROM t_movies))
        UNION ALL SELECT 'movie_genres', 'fk_genre', (SELECT count(*) FROM t_movie_genres WHERE genre_id NOT IN (SELECT genre_id FROM t_genres))
        UNION ALL SELECT 'users', 'pk', (SELECT count(*) FROM (SELECT user_id, count(*) OVER (PARTITION BY user_id) c FROM t_users) WHERE user_id IS NULL OR c > 1)
        UNION ALL SELECT 'ratings', 'pk', (SELECT count(*) FROM (SELECT user_id, movie_id, count(*) OVER (PARTITION BY user_id, movie_id) c FROM t_ratings) WHERE user_id IS NULL OR movie_id IS NULL OR c > 1)
        UNION ALL SELECT 'ratings', 'rating_not_null', (SELECT count(*) FROM t_ratings WHERE rating IS NULL OR isnan(rating))
        UNION ALL SELECT 'ratings', 'fk_user', (SELECT count(*) FROM t_ratings WHERE user_id NOT IN (SELECT user_id FROM t_users))
        UNION ALL SELECT 'ratings', 'fk_movie', (SELECT count(*) FROM t_ratings WHERE movie_id NOT IN (SELECT movie_id FROM t_movies))""",
    "delete_cascade": """
        SELECT 'movies' AS table_name, (SELECT count(*) FROM t_movies) AS rows_before,
          (SELECT count(*) FROM t_movies WHERE movie_id IN (SELECT movieId FROM removal_requests WHERE movieId IS NOT NULL)) AS rows_deleted
        UNION ALL SELECT 'genres', (SELECT count(*) FROM t_genres),
          (SELECT count(*) FROM t_genres WHERE name IN (SELECT genre_name FROM removal_requests WHERE genre_name IS NOT NULL))
        UNION ALL SELECT 'movie_genres', (SELECT count(*) FROM t_movie_genres),
          (SELECT count(*) FROM t_movie_genres WHERE movie_id IN (SELECT movieId FROM removal_requests WHERE movieId IS NOT NULL)
             OR genre_id IN (SELECT genre_id FROM t_genres WHERE name IN (SELECT genre_name FROM removal_requests WHERE genre_name IS NOT NULL)))
        UNION ALL SELECT 'users', (SELECT count(*) FROM t_users),
          (SELECT count(*) FROM t_users WHERE user_id IN (SELECT userId FROM removal_requests WHERE userId IS NOT NULL))
        UNION ALL SELECT 'ratings', (SELECT count(*) FROM t_ratings),
          (SELECT count(*) FROM t_ratings WHERE movie_id IN (SELECT movieId FROM removal_requests WHERE movieId IS NOT NULL)
             OR user_id IN (SELECT userId FROM removal_requests WHERE userId IS NOT NULL))""",
}

# Jobs whose reference needs the later movie and rating files as well.
DELTA_RESULT_SQL = {
    "movie_delta_upsert": "SELECT * FROM u_movies",
    "movie_delta_changes": """
        SELECT n.movie_id, CASE WHEN o.movie_id IS NULL THEN 'added' ELSE 'changed' END AS change,
               o.title AS old_title, n.title AS new_title
        FROM u_movies n LEFT JOIN t_movies o USING (movie_id)
        WHERE o.movie_id IS NULL OR (o.title, o.release_year, o.decade, o.omdb_imdb_id, o.omdb_director,
              o.omdb_plot, o.omdb_box_office, o.omdb_runtime_minutes) IS DISTINCT FROM
              (n.title, n.release_year, n.decade, n.omdb_imdb_id, n.omdb_director,
              n.omdb_plot, n.omdb_box_office, n.omdb_runtime_minutes)""",
    "rating_delta_upsert": """
        SELECT * FROM dr_t_ratings
        UNION ALL SELECT * FROM t_ratings r WHERE NOT EXISTS (
          SELECT 1 FROM dr_t_ratings d WHERE d.user_id = r.user_id AND d.movie_id = r.movie_id)""",
}

_NUMBER = rf"{WS}*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?{WS}*"

# All lines of the rating feed and of the later files as one feed, in the order in which they are merged.
ALL_RATING_LINES = f"""(
  SELECT seq::HUGEINT AS seq, userId, movieId, rating, "timestamp" FROM ratings_raw
  UNION ALL SELECT file_no::HUGEINT * 18446744073709551616 + seq, userId, movieId,
    CASE WHEN regexp_full_match(rating, '{_NUMBER}') THEN TRY_CAST({_strip('rating')} AS DOUBLE) END, "timestamp" FROM rating_files)"""

# delete_cascade's row counts after deletion follow from the two columns above.
_DELETE_AFTER = "SELECT table_name, rows_before, rows_deleted, rows_before - rows_deleted AS rows_after FROM ({})"


def reference_sql(name: str) -> str:
    """Complete DuckDB statement for job ``name``."""
    if name in DELTA_RESULT_SQL:
        return prelude(with_delta=True) + "\n" + DELTA_RESULT_SQL[name]
    if name == "upsert_ratings_across_runs":
        return prelude() + "," + rating_chain(ALL_RATING_LINES, "all_", "t_movies", "dup_map") + "\nSELECT * FROM all_t_ratings"
    final = RESULT_SQL[name]
    if name == "delete_cascade":
        final = _DELETE_AFTER.format(final)
    return prelude() + "\n" + final


def names() -> list[str]:
    return sorted({*RESULT_SQL, *DELTA_RESULT_SQL, "upsert_ratings_across_runs"})
