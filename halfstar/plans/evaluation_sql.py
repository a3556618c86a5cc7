"""DuckDB reference queries for the `evaluation` jobs."""

from halfstar.plans.common_sql import (
    ARCHIVE,
    ARCHIVE_AND_PROBE,
    BASELINE,
    FOUR_EFFECTS,
    EFFECT_TERMS,
    RATED_AT,
    UNREGULARIZED_METHODS,
    effects,
    rmse,
)

_KNOWN_PROBE_FILTER = "NOT fitted AND least(n1, n2, n3, n4) > 0"
_STEP_PREDICTION = "[pred0, pred1, pred2, pred3, pred4, pred1][step]"

UNTUNED_MODEL_ERRORS = f"""
WITH {ARCHIVE_AND_PROBE},
{effects("scored", "both_parts, range(1, 7) steps(step)", EFFECT_TERMS, "if(step = 6, 3, 0)", "step")}
SELECT step::INT AS step, coalesce({UNREGULARIZED_METHODS}[step], 'movie effect reg') AS method,
    {rmse(_STEP_PREDICTION, "fitted")} AS train_rmse, count(*) FILTER ({_KNOWN_PROBE_FILTER}) AS n_probe,
    {rmse(_STEP_PREDICTION, _KNOWN_PROBE_FILTER)} AS probe_rmse
FROM scored GROUP BY ALL
"""

ERRORS_BY_POLICY = f"""
WITH {FOUR_EFFECTS},
errors AS (
    SELECT policy, least(n1, n2, n3, n4) = 0 AS unseen, if(unseen AND policy = 'drop', NULL, rating - pred4) AS miss
    FROM scored, unnest(['strict', 'drop', 'zero']) policies(policy) WHERE NOT fitted)
SELECT policy, count(*) AS n_rows, count(*) FILTER (unseen) AS n_unseen,
    if(policy = 'strict' AND n_unseen > 0, NULL, sqrt(avg(miss * miss))) AS rmse,
    if(policy = 'strict' AND n_unseen > 0, NULL, avg(abs(miss))) AS mae
FROM errors GROUP BY policy
"""

ERRORS_BY_SUPPORT = f"""
WITH {ARCHIVE_AND_PROBE}, {effects("scored", "both_parts, unnest([0, 3]) lams(lam)", EFFECT_TERMS[:2], "lam", "lam")},
sided AS (SELECT *, unnest(['movie', 'user']) AS side, unnest([n1, n2]) AS support FROM scored WHERE NOT fitted)
SELECT side, if(support = 0, 0, pow(2, floor(log2(support + 0.5))))::BIGINT AS min_support,
    count(*) FILTER (lam = 3) AS n, {rmse("pred2", "lam = 3")} AS rmse, {rmse("pred2", "lam = 0")} AS rmse_unshrunk
FROM sided GROUP BY ALL
"""

CALIBRATION_BINS = f"""
WITH {FOUR_EFFECTS}
SELECT floor(round(pred4, 9) * 2) / 2 AS bin_start, count(*) AS n, avg(pred4) AS mean_pred,
    avg(rating) AS mean_rating, {rmse("pred4")} AS rmse, {rmse("least(5, greatest(0.5, pred4))")} AS rmse_clipped
FROM scored WHERE NOT fitted GROUP BY ALL
"""

TOP_100_ERRORS = f"""
WITH {BASELINE}
SELECT row_number() OVER (
        ORDER BY round(abs(rating - pred2), 9) DESC, user_id, movie_id, ts_epoch NULLS LAST, rating)::INT AS position,
    user_id, movie_id, rating, ts_epoch, title, pred2 AS pred,
    coalesce(effect1, 0) AS movie_effect, coalesce(effect2, 0) AS user_effect
FROM scored WHERE NOT fitted QUALIFY position <= 100
"""

YEARLY_REFIT_ERRORS = f"""
WITH {ARCHIVE},
dated AS (SELECT *, year({RATED_AT})::INT AS rating_year FROM archive WHERE ts_epoch > 0),
histories AS (
    SELECT *, rating_year < test_year AS fitted
    FROM dated JOIN (SELECT DISTINCT rating_year AS test_year FROM dated) ON rating_year <= test_year),
{effects("scored", "histories", EFFECT_TERMS[:2], "3", "test_year")}
SELECT test_year, count(*) FILTER (fitted) AS n_train, count(*) FILTER (NOT fitted) AS n_test,
    count(*) FILTER (NOT fitted AND least(n1, n2) = 0) AS n_cold,
    {rmse("pred2", "NOT fitted")} AS rmse, {rmse("pred0", "NOT fitted")} AS rmse_mean_only
FROM scored GROUP BY test_year HAVING n_train > 0
"""

WEEKLY_DRIFT = f"""
WITH {BASELINE},
weeks AS (
    SELECT date_trunc('week', {RATED_AT})::DATE AS week_start, count(*) AS n, sum(rating - pred2) AS total
    FROM scored WHERE fitted AND ts_epoch IS NOT NULL GROUP BY ALL)
SELECT week_start, n, total / (n + 3) AS effect, sum(total) OVER nearby / sum(n) OVER nearby AS smoothed
FROM weeks
WINDOW nearby AS (ORDER BY week_start RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 28 DAYS FOLLOWING)
"""

GAINS_PER_EFFECT = f"""
WITH {FOUR_EFFECTS},
errors AS (
    SELECT ['movie_id', 'user_id', 'released', 'month'][step] AS term, user_id,
        pow(rating - [pred0, pred1, pred2, pred3][step], 2) AS before,
        pow(rating - [pred1, pred2, pred3, pred4][step], 2) AS after
    FROM scored, range(1, 5) steps(step) WHERE NOT fitted),
overall AS (
    SELECT term, count(*) AS n, sqrt(avg(before)) AS rmse_before, sqrt(avg(after)) AS rmse,
        avg(before - after) AS saved
    FROM errors GROUP BY term),
users AS (
    SELECT term, sum(before - after - saved) AS surplus
    FROM errors JOIN overall USING (term) GROUP BY term, user_id)
SELECT term, rmse, rmse_before - rmse AS gain, scatter / (n * (rmse_before + rmse)) AS std_error,
    gain > 1.96 * std_error AS is_real
FROM overall JOIN (SELECT term, sqrt(sum(surplus * surplus)) AS scatter FROM users GROUP BY term) USING (term)
"""
