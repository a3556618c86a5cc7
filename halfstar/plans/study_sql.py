"""DuckDB reference queries for the jobs in `study`."""

from halfstar.plans.common_sql import (
    ARCHIVE,
    EFFECT_TERMS,
    LAMBDA_GRID,
    REGULARIZED_METHODS,
    THREE_WAY_SPLIT,
    UNREGULARIZED_METHODS,
    VALIDATION_SPLIT,
    best_lambda_sql,
    stratified_sample_cte,
    effects,
    lambda_search_cte,
    rmse,
)
from halfstar.plans.ingest_sql import TEXT_ARCHIVE


def _leaderboard_cte(splits_table: str) -> str:
    return f"""parts AS (SELECT *, split = 'train' AS fitted FROM {splits_table}), {lambda_search_cte("parts")},
tuned AS (SELECT n_effects, {best_lambda_sql("train_rmse")} AS lam FROM curves GROUP BY ALL),
steps(step, method, n_effects, lam, scored_on) AS (
    SELECT range + 1, {UNREGULARIZED_METHODS}[range + 1], range, 0::DOUBLE, 'test' FROM range(5)
    UNION ALL SELECT 6, 'movie effect reg', 1, 3, 'test'
    UNION ALL SELECT n_effects + 5, {REGULARIZED_METHODS}[n_effects], n_effects, lam, 'test' FROM tuned
    UNION ALL SELECT 10, 'validation', 4, lam, 'validation' FROM tuned WHERE n_effects = 4),
{effects("refitted", "parts, steps", EFFECT_TERMS, "lam", "step")},
leaderboard AS (
    SELECT step::INT AS step, steps.method, steps.lam,
        if(bool_or(list_contains([n1, n2, n3, n4][:steps.n_effects], 0)), NULL,
            {rmse("[pred0, pred1, pred2, pred3, pred4][steps.n_effects + 1]")}) AS rmse
    FROM steps LEFT JOIN (SELECT * FROM refitted WHERE split = scored_on) USING (step) GROUP BY ALL)"""


DEVELOPMENT_COUNTS = f"""
WITH {ARCHIVE}, {VALIDATION_SPLIT}
SELECT CASE 0 WHEN grouping(movie_id) THEN 'movie_id' WHEN grouping(user_id) THEN 'user_id'
        WHEN grouping(rating) THEN 'rating' WHEN grouping(released) THEN 'released'
        WHEN grouping(month) THEN 'month' ELSE 'total' END AS section,
    movie_id, user_id, rating, released, month,
    count(*) AS n, count(*) / (SELECT nullif(count(*), 0) FROM development) AS share
FROM development GROUP BY GROUPING SETS ((), movie_id, user_id, rating, released, month)
"""

LEADERBOARD = f"""
WITH {ARCHIVE}, {THREE_WAY_SPLIT}, {_leaderboard_cte("by_copying")}
SELECT * FROM leaderboard
"""

LEAK_FREE_LEADERBOARD = f"""
WITH {ARCHIVE}, {THREE_WAY_SPLIT}, {_leaderboard_cte("by_moving")}
SELECT * FROM leaderboard
"""

FINAL_SCORE = f"""
WITH {TEXT_ARCHIVE}, {THREE_WAY_SPLIT}, {_leaderboard_cte("by_copying")}
SELECT test.lam, test.rmse AS test_rmse, final.rmse AS validation_rmse, final.rmse <= 0.8649 AS goal_met
FROM leaderboard test, leaderboard final WHERE test.step = 9 AND final.step = 10
"""

_CHOSEN_PREDICTION = "[pred1, pred2, pred3, pred4][n_effects]"

BEST_MODEL_REFITTED = f"""
WITH {ARCHIVE}, {stratified_sample_cte("first_draw", "archive", 10, "validation:1")},
development AS (SELECT * EXCLUDE (stratum, drawn) FROM first_draw WHERE NOT drawn),
{stratified_sample_cte("second_draw", "development", 5, "test:1")},
{effects("tried", f"(SELECT *, NOT drawn AS fitted FROM second_draw), {LAMBDA_GRID}", EFFECT_TERMS, "lam", "lam")},
best AS (
    SELECT n_effects::INT AS n_effects, lam, {rmse(_CHOSEN_PREDICTION, "drawn")} AS test_rmse
    FROM tried, range(1, 5) depths(n_effects)
    GROUP BY ALL ORDER BY round(test_rmse, 12), 1, lam LIMIT 1),
{effects("refitted", "(SELECT *, NOT drawn AS fitted FROM first_draw), best", EFFECT_TERMS, "lam")}
SELECT *, validation_rmse <= 0.8649 AS goal_met
FROM (
    SELECT n_effects, lam, test_rmse, {rmse(_CHOSEN_PREDICTION, "drawn")} AS validation_rmse
    FROM refitted GROUP BY ALL)
"""
