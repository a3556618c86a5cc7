"""DuckDB batch queries that compute the expected final output of the `effects` streams."""

from halfstar.streaming.feed_sql import EVENTS, SCORED_EVENTS

FEED_MOVIE_EFFECTS = f"""
WITH {EVENTS}
SELECT movie_id, count(*) AS n, avg(rating) AS mean_rating,
    sum(rating - (SELECT avg(rating) FROM feed_events)) / (count(*) + 3) AS effect
FROM feed_events GROUP BY movie_id
"""

FEED_USER_EFFECTS = f"""
WITH {SCORED_EVENTS},
standing AS (
    SELECT * FROM scored_events
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts_epoch DESC NULLS LAST, event_id DESC) = 1)
SELECT user_id, count(*) AS n_movies, sum(rating - pred1) / (count(*) + 3) AS effect FROM standing GROUP BY user_id
"""
