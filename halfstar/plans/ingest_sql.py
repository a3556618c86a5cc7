"""DuckDB reference queries for the `ingest` jobs."""

from halfstar.plans.common_sql import (
    RATED_AT,
    RELEASE_YEAR,
    THREE_WAY_SPLIT,
    enriched_ratings_cte,
)

PARSED_RATING_LINES = r"""
SELECT line,
    if(reject_reason IS NULL, try_cast(f[1] AS BIGINT), NULL) AS user_id,
    if(reject_reason IS NULL, try_cast(f[2] AS BIGINT), NULL) AS movie_id,
    if(reject_reason IS NULL, try_cast(f[3] AS DOUBLE), NULL) AS rating,
    if(reject_reason IS NULL, try_cast(f[4] AS BIGINT), NULL) AS ts_epoch,
    reject_reason
FROM (
    SELECT line, [trim(field, ' ') FOR field IN string_split(line, '::')] AS f,
        CASE WHEN len(f) <> 4 THEN 'field_count'
            WHEN NOT regexp_full_match(f[1], '[0-9]{1,18}') THEN 'user_id'
            WHEN NOT regexp_full_match(f[2], '[0-9]{1,18}') THEN 'movie_id'
            WHEN f[3] NOT IN ('', 'NA') AND NOT regexp_full_match(f[3], '-?[0-9]+(\.[0-9]+)?') THEN 'rating'
            WHEN f[4] NOT IN ('', 'NA') AND NOT regexp_full_match(f[4], '[0-9]{1,10}') THEN 'ts_epoch'
        END AS reject_reason
    FROM rating_lines)
"""

PARSED_CATALOG_LINES = """
SELECT if(regexp_full_match(f[1], ' *[0-9]{1,18} *'), try_cast(f[1] AS BIGINT), NULL) AS movie_id,
    coalesce(f[2], '') AS title, coalesce(array_to_string(f[3:], '::'), '') AS genres
FROM (SELECT string_split(line, '::') AS f FROM movie_lines)
"""

ENRICHED_RATINGS = f"""
WITH {enriched_ratings_cte("enriched", "ratings", "true")}
SELECT user_id, movie_id, if(isnan(rating), NULL, rating) AS rating, ts_epoch, title, genres, released,
    {RATED_AT} AS rated_at, month
FROM enriched
"""

TEXT_ARCHIVE = f"""archive AS MATERIALIZED (
    SELECT user_id, movie_id, rating, ts_epoch, title, {RELEASE_YEAR} AS released, monthname({RATED_AT}) AS month
    FROM ({PARSED_RATING_LINES}) LEFT JOIN ({PARSED_CATALOG_LINES}) USING (movie_id)
    WHERE isfinite(rating))"""

ARCHIVE_SPLITS = f"""
WITH {TEXT_ARCHIVE}, {THREE_WAY_SPLIT}
SELECT split, user_id, movie_id, rating, ts_epoch, title FROM by_copying
"""
