"""DuckDB batch queries that compute the expected final output of the `serving` streams."""

from halfstar.plans.common_sql import (
    ARCHIVE,
    EFFECT_TERMS,
    enriched_ratings_cte,
    effects,
)
from halfstar.streaming.feed_sql import SCORED_EVENTS

SCORED_REQUESTS = f"""
WITH {ARCHIVE}, {enriched_ratings_cte("requests", "score_requests", "true")},
old_and_new AS (SELECT *, true AS fitted FROM archive UNION ALL BY NAME SELECT *, false AS fitted FROM requests),
{effects("scored", "old_and_new", EFFECT_TERMS)}
SELECT request_id, user_id, movie_id, len([n FOR n IN [n1, n2, n3, n4] IF n = 0])::INT AS n_unseen, pred4 AS pred
FROM scored WHERE NOT fitted
"""

REQUEST_OUTCOMES = f"""
WITH {SCORED_EVENTS}
SELECT request_id, event_id, user_id, movie_id, e.ts_epoch - r.ts_epoch AS wait_seconds, rating, pred2 AS pred
FROM score_requests r JOIN scored_events e USING (user_id, movie_id)
WHERE wait_seconds BETWEEN 0 AND 604800
"""
