"""DuckDB CTEs that deduplicate feed events and score them with the baseline fitted on the historical ratings."""

from halfstar.plans.common_sql import ARCHIVE, EFFECT_TERMS, effects

EVENTS = "feed_events AS (SELECT DISTINCT * FROM rating_feed WHERE isfinite(rating))"

SCORED_EVENTS = f"""{ARCHIVE}, {EVENTS},
old_and_new AS (
    SELECT *, true AS fitted FROM archive UNION ALL BY NAME SELECT *, false AS fitted FROM feed_events),
{effects("scored", "old_and_new", EFFECT_TERMS[:2])},
scored_events AS (SELECT * FROM scored WHERE NOT fitted)"""
