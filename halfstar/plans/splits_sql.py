"""DuckDB reference queries for the jobs in `splits`."""

from halfstar.plans.common_sql import (
    ARCHIVE,
    ARCHIVE_AND_PROBE,
    THREE_WAY_SPLIT,
    VALIDATION_SPLIT,
    stratified_sample_cte,
    is_cold_start,
)

STRATIFIED_TEST_SPLIT = f"""
WITH {ARCHIVE}, {stratified_sample_cte("flagged", "archive", 5, "test:1")}
SELECT user_id, movie_id, rating, ts_epoch, stratum, drawn AS held_out FROM flagged
"""

DEVELOPMENT_AND_VALIDATION = f"""
WITH {ARCHIVE}, {VALIDATION_SPLIT}
SELECT user_id, movie_id, rating, ts_epoch, split, moved FROM two_way
"""

COLD_START_ROWS_MOVED = f"""
WITH {ARCHIVE_AND_PROBE}
SELECT if(fitted OR new_user OR new_movie, 'train', 'holdout') AS split, user_id, movie_id, rating, ts_epoch,
    CASE WHEN new_user AND new_movie THEN 'both' WHEN new_user THEN 'user' WHEN new_movie THEN 'movie'
    END AS cold_reason
FROM (
    SELECT *, user_id NOT IN (SELECT user_id FROM archive) AS new_user,
        movie_id NOT IN (SELECT movie_id FROM archive) AS new_movie
    FROM both_parts)
"""

COLD_START_ROWS_COPIED = f"""
WITH {ARCHIVE_AND_PROBE}, checked AS (SELECT *, {is_cold_start("archive")} AS leaked FROM both_parts)
SELECT 'train' AS split, user_id, movie_id, rating, ts_epoch, leaked FROM checked WHERE fitted OR leaked
UNION ALL
SELECT 'holdout', user_id, movie_id, rating, ts_epoch, leaked FROM checked WHERE NOT fitted
"""

SPLIT_LEAKAGE = f"""
WITH {ARCHIVE}, {THREE_WAY_SPLIT}
SELECT repair, split, count(rating) AS n_rows, count(DISTINCT user_id) AS n_users,
    count(DISTINCT movie_id) AS n_movies, avg(rating) AS mean_rating,
    count(*) FILTER (cold AND repair = 'copy') AS n_leaked
FROM (SELECT * FROM unnest(['copy', 'move']) a(repair), unnest(['train', 'test', 'validation']) b(split))
LEFT JOIN (SELECT 'copy' AS repair, * FROM by_copying UNION ALL SELECT 'move', * FROM by_moving)
    USING (repair, split)
GROUP BY ALL
"""
