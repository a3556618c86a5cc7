"""DuckDB reference queries for the jobs in `updates`, processing all batches at once."""

from halfstar.plans.common_sql import EFFECT_TERMS, RELEASE_YEAR, effects

_ARCHIVE_AND_FEED = """all_ratings AS (
    SELECT *, true AS fitted FROM (SELECT * FROM ratings UNION ALL BY NAME SELECT DISTINCT * FROM rating_feed)
    WHERE isfinite(rating))"""

CURRENT_RATINGS = f"""
WITH {_ARCHIVE_AND_FEED}
SELECT user_id, movie_id, rating, ts_epoch,
    CASE WHEN event_id IS NULL THEN 'kept'
        WHEN bool_or(event_id IS NULL) OVER (PARTITION BY user_id, movie_id) THEN 'updated'
        ELSE 'inserted' END AS status
FROM all_ratings
QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY ts_epoch DESC NULLS LAST, event_id DESC NULLS LAST, rating DESC) = 1
"""

CURRENT_CATALOG = f"""
WITH originals AS (SELECT *, {RELEASE_YEAR} AS released FROM movies),
latest AS (
    SELECT movie_id, title, genres, {RELEASE_YEAR} AS released
    FROM (SELECT * FROM movies UNION ALL BY NAME SELECT * FROM movie_edits)
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY edited_at DESC NULLS LAST, edit_id DESC) = 1)
SELECT l.*,
    CASE WHEN o.movie_id IS NULL THEN 'inserted'
        WHEN l.title IS DISTINCT FROM o.title OR l.genres IS DISTINCT FROM o.genres THEN 'updated'
        ELSE 'unchanged' END AS status,
    o.movie_id IS NOT NULL AND l.released IS DISTINCT FROM o.released AS year_changed
FROM latest l LEFT JOIN originals o ON l.movie_id = o.movie_id
"""

FULLY_REFITTED_MODEL = f"""
WITH {_ARCHIVE_AND_FEED}, {effects("scored", "all_ratings", EFFECT_TERMS[:2])}
SELECT 'mean' AS term, NULL::BIGINT AS id, count(*) AS n, avg(rating) AS effect FROM scored
UNION ALL SELECT 'movie_id', movie_id, count(*), min(effect1) FROM scored GROUP BY movie_id
UNION ALL SELECT 'user_id', user_id, count(*), min(effect2) FROM scored GROUP BY user_id
"""
