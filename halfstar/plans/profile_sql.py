"""DuckDB reference queries for the `profile` jobs."""

from halfstar.plans.common_sql import ARCHIVE, GENRES, enriched_ratings_cte

_ALL_RATINGS_CTE = enriched_ratings_cte("every_row", "ratings", "true")
_MEAN_RATING = "avg(rating) FILTER (isfinite(rating)) AS mean_rating"

FIRST_SIX_RATINGS = f"""
WITH {_ALL_RATINGS_CTE}, cleaned AS (SELECT * REPLACE (if(isnan(rating), NULL, rating) AS rating) FROM every_row)
SELECT row_number() OVER (ORDER BY user_id, movie_id, ts_epoch NULLS LAST, rating NULLS LAST)::INT AS position,
    user_id, movie_id, rating, ts_epoch, title, genres
FROM cleaned QUALIFY position <= 6
"""

SUMMARY_STATS = f"""
SELECT count(*) AS n_rows, count(*) FILTER (isfinite(rating)) AS n_rated,
    count(*) FILTER (rating = 0) AS n_zero, count(*) FILTER (rating = 3) AS n_three,
    count(*) FILTER (rating = 5) / nullif(n_rated, 0) AS share_five, {_MEAN_RATING},
    count(DISTINCT movie_id) AS n_movies, count(DISTINCT user_id) AS n_users,
    count(DISTINCT (user_id, movie_id)) AS n_pairs, n_pairs / nullif(n_users * n_movies, 0) AS density
FROM ratings
"""

MOVIES_BY_COUNT = f"""
WITH {_ALL_RATINGS_CTE}
SELECT movie_id, title, count(*) AS n, {_MEAN_RATING}, row_number() OVER (ORDER BY n DESC, movie_id) AS position
FROM every_row GROUP BY movie_id, title
"""

RATING_HISTOGRAM = """
SELECT rating,
    CASE WHEN rating IS NULL THEN 'missing' WHEN rating IN (1, 2, 3, 4, 5) THEN 'whole'
        WHEN rating IN (0.5, 1.5, 2.5, 3.5, 4.5) THEN 'half' ELSE 'off_scale' END AS kind,
    count(*) AS n, count(*) / (SELECT count(*) FROM ratings) AS share,
    row_number() OVER (ORDER BY n DESC, rating NULLS LAST) AS position
FROM (SELECT if(isfinite(rating), rating, NULL) AS rating FROM ratings) GROUP BY rating
"""

COUNTS_BY_RELEASE_YEAR = f"""
WITH {_ALL_RATINGS_CTE}
SELECT released, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies, {_MEAN_RATING},
    row_number() OVER (ORDER BY n_ratings DESC, released NULLS LAST) AS position
FROM every_row GROUP BY released
"""

COUNTS_BY_MONTH = f"""
SELECT time_zone, monthname(timezone(time_zone, to_timestamp(ts_epoch))) AS month, count(*) AS n, {_MEAN_RATING},
    row_number() OVER (PARTITION BY time_zone ORDER BY n DESC, month NULLS LAST)::INT AS position
FROM ratings, unnest(['UTC', 'America/New_York']) zones(time_zone) GROUP BY time_zone, month
"""

USER_ACTIVITY = f"""
SELECT user_id, count(*) AS n, count(DISTINCT movie_id) AS n_movies, {_MEAN_RATING},
    min(ts_epoch) AS first_ts, max(ts_epoch) AS last_ts
FROM ratings GROUP BY user_id
"""

MOVIE_ACTIVITY = f"""
SELECT movie_id, count(*) AS n, count(DISTINCT user_id) AS n_users, {_MEAN_RATING},
    min(ts_epoch) AS first_ts, max(ts_epoch) AS last_ts
FROM ratings GROUP BY movie_id
"""

LONG_TAIL_BANDS = """
WITH counts AS (
    SELECT 'movie' AS side, count(*) AS n FROM ratings GROUP BY movie_id
    UNION ALL SELECT 'user', count(*) FROM ratings GROUP BY user_id),
banded AS (
    SELECT *, (1 + 100 * (row_number() OVER (PARTITION BY side ORDER BY n DESC) - 1)
        // count(*) OVER (PARTITION BY side))::INT AS band
    FROM counts)
SELECT side, band, count(*) AS n_ids, sum(n)::BIGINT AS n_ratings, min(n) AS min_count, max(n) AS max_count,
    sum(sum(n)) OVER (PARTITION BY side ORDER BY band) / (SELECT count(*) FROM ratings) AS cumulative_share
FROM banded GROUP BY side, band
"""

CUBE_COUNTS = f"""
WITH {ARCHIVE}
SELECT coalesce(nullif(concat_ws(',', if(grouping(released) = 0, 'released', NULL),
        if(grouping(month) = 0, 'month', NULL), if(grouping(rating) = 0, 'rating', NULL)), ''), 'all') AS dims,
    released, month, rating, count(*) AS n, count(DISTINCT user_id) AS n_users
FROM archive GROUP BY CUBE (released, month, rating) HAVING n > 0
"""

GENRE_PROFILE = f"""
WITH {ARCHIVE}, genres_of AS (SELECT movie_id, unnest({GENRES}) AS genre FROM movies)
SELECT genre, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies, count(DISTINCT user_id) AS n_users,
    avg(rating) AS mean_rating, stddev_samp(rating) AS sd_rating
FROM archive LEFT JOIN genres_of USING (movie_id) GROUP BY genre
"""
