"""DuckDB batch queries that compute the expected final output of the `monitoring` streams."""

from halfstar.plans.common_sql import RATED_AT, rmse
from halfstar.streaming.feed_sql import EVENTS, SCORED_EVENTS

DAILY_ERRORS = f"""
WITH {SCORED_EVENTS}
SELECT {RATED_AT}::DATE AS rating_date, count(*) AS n, count(*) FILTER (least(n1, n2) = 0) AS n_cold,
    count(*) FILTER (epoch_us(received_at) > (ts_epoch + 86400) * 1000000) AS n_late,
    avg(rating - pred2) AS mean_error, {rmse("pred2")} AS rmse, rmse > 0.8649 AS above_goal
FROM scored_events GROUP BY rating_date
"""

COLD_START_IDS = f"""
WITH {SCORED_EVENTS},
cold AS (
    SELECT 'user' AS side, user_id AS id, rating, ts_epoch FROM scored_events WHERE n2 = 0
    UNION ALL SELECT 'movie', movie_id, rating, ts_epoch FROM scored_events WHERE n1 = 0)
SELECT side, id, count(*) AS n_events, avg(rating) AS mean_rating, min(ts_epoch) AS first_ts, max(ts_epoch) AS last_ts
FROM cold GROUP BY ALL
"""

WEEKLY_TOP_MOVIES = f"""
WITH {EVENTS},
counts AS (
    SELECT {RATED_AT}::DATE - days_back::INT AS window_start, movie_id, count(*) AS n, avg(rating) AS mean_rating
    FROM feed_events, range(7) offsets(days_back) WHERE ts_epoch > 0 GROUP BY ALL)
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY n DESC, movie_id)::INT AS position,
    movie_id, title, n, mean_rating
FROM counts LEFT JOIN movies USING (movie_id) QUALIFY position <= 10
"""
