"""DuckDB reference queries for the jobs in `tuning`."""

import itertools

from halfstar.plans.common_sql import (
    ARCHIVE,
    ARCHIVE_AND_PROBE,
    BASELINE,
    EFFECT_TERMS,
    LAMBDA_GRID,
    RATED_AT,
    REGULARIZED_METHODS,
    best_lambda_sql,
    effects,
    lambda_search_cte,
    rmse,
)

LAMBDA_CURVES = f"""
WITH {ARCHIVE_AND_PROBE}, {lambda_search_cte("both_parts")}
SELECT {REGULARIZED_METHODS}[n_effects] AS method, lam, train_rmse, probe_rmse FROM curves
"""

TUNED_MODEL_ERRORS = f"""
WITH {ARCHIVE_AND_PROBE}, {lambda_search_cte("both_parts")},
choices AS (
    SELECT n_effects, 'train' AS chosen_on, {best_lambda_sql("train_rmse")} AS lam FROM curves GROUP BY ALL
    UNION ALL SELECT n_effects, 'probe', {best_lambda_sql("probe_rmse")} FROM curves GROUP BY ALL),
{effects("refitted", "both_parts, choices", EFFECT_TERMS, "lam", "n_effects, chosen_on")},
scored AS (SELECT *, if(lam IS NULL, NULL, [pred1, pred2, pred3, pred4][n_effects]) AS pred FROM refitted)
SELECT {REGULARIZED_METHODS}[n_effects] AS method, chosen_on, lam, {rmse("pred", "fitted")} AS train_rmse,
    {rmse("pred", "NOT fitted AND least(n1, n2, n3, n4) > 0")} AS probe_rmse
FROM scored GROUP BY ALL
"""

CROSS_VALIDATED_LAMBDAS = f"""
WITH {ARCHIVE},
folded AS (
    SELECT user_id, movie_id, rating, held_out,
        ('0x' || md5(user_id || ':' || movie_id)[:8])::BIGINT % 5 <> held_out AS fitted
    FROM archive, range(5) folds(held_out)),
{effects("scored", f"folded, {LAMBDA_GRID}", EFFECT_TERMS[:2], "lam", "held_out, lam")},
by_fold AS (SELECT lam, count(*) AS n, {rmse("pred2")} AS rmse FROM scored WHERE NOT fitted GROUP BY lam, held_out)
SELECT lam, sqrt(sum(n * rmse * rmse) / sum(n)) AS cv_rmse, min(rmse) AS min_fold_rmse, max(rmse) AS max_fold_rmse,
    cv_rmse IS NOT NULL AND row_number() OVER (ORDER BY round(cv_rmse, 12), lam) = 1 AS is_best
FROM by_fold GROUP BY lam
"""

SEPARATE_LAMBDA_ERRORS = f"""
WITH {ARCHIVE_AND_PROBE},
grid AS (
    SELECT user_id, movie_id, rating, fitted, a::INT AS lam_movie, b::INT AS lam_user
    FROM both_parts, range(11) x(a), range(11) y(b)),
{effects("scored", "grid", EFFECT_TERMS[:2], ["lam_movie", "lam_user"], "lam_movie, lam_user")}
SELECT lam_movie, lam_user, {rmse("pred2", "NOT fitted AND least(n1, n2) > 0")} AS probe_rmse,
    probe_rmse IS NOT NULL AND row_number() OVER (ORDER BY round(probe_rmse, 12), lam_movie, lam_user) = 1
        AS is_best
FROM scored GROUP BY lam_movie, lam_user
"""

_TERM_PERMUTATIONS = [list(order) for order in itertools.permutations(EFFECT_TERMS)]
_LEVELS = "MAP {'movie_id': movie_id::VARCHAR, 'user_id': user_id::VARCHAR, 'released': released, 'month': month}"

EFFECT_ORDER_ERRORS = f"""
WITH {ARCHIVE_AND_PROBE},
ordered AS (
    SELECT rating, fitted, array_to_string(terms, ',') AS effect_order,
        [({_LEVELS})[term] FOR term IN terms] AS levels
    FROM both_parts, unnest({_TERM_PERMUTATIONS}) orders(terms)),
{effects("scored", "ordered", [f"levels[{i}]" for i in range(1, 5)], "3", "effect_order")}
SELECT effect_order, {rmse("pred4", "fitted")} AS train_rmse, {rmse("pred4", "NOT fitted")} AS probe_rmse
FROM scored GROUP BY ALL
"""

FEATURE_GAINS = f"""
WITH {BASELINE},
stacked AS (
    SELECT rating, pred2, fitted,
        unnest(['released', 'genres', 'month', 'weekday', 'hour', 'week', 'movie_age', 'user_day']) AS feature,
        unnest([released, genres, month, dayname(moment), hour(moment)::VARCHAR, date_trunc('week', moment)::VARCHAR,
            (year(moment) - released::INT)::VARCHAR, concat(user_id, ' ', moment::DATE)]) AS level
    FROM (SELECT *, {RATED_AT} AS moment FROM scored)),
extended AS (
    SELECT *, coalesce(sum(rating - pred2) FILTER (fitted) OVER w / (count(*) FILTER (fitted) OVER w + 3), 0)
        AS effect
    FROM stacked WINDOW w AS (PARTITION BY feature, level))
SELECT feature, count(DISTINCT [level]) FILTER (fitted) AS n_groups,
    sqrt(avg(effect * effect) FILTER (fitted)) AS effect_rms,
    {rmse("pred2 + effect", "NOT fitted")} AS probe_rmse, {rmse("pred2", "NOT fitted")} AS baseline_rmse
FROM extended GROUP BY ALL
"""

YEAR_RULE_ERRORS = rf"""
WITH {ARCHIVE_AND_PROBE},
readings AS (
    SELECT *, 'first_digits' AS year_rule FROM both_parts
    UNION ALL
    SELECT * REPLACE (nullif(regexp_extract(title, '\(([0-9]{{4}})\) *$', 1), '') AS released), 'suffix'
    FROM both_parts),
{effects("scored", "readings", EFFECT_TERMS, "3", "year_rule")}
SELECT year_rule, count(DISTINCT [released]) FILTER (fitted) AS n_years, {rmse("pred4", "NOT fitted")} AS probe_rmse
FROM scored GROUP BY ALL
"""
