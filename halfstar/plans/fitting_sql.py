"""DuckDB reference queries for the `fitting` jobs."""

from halfstar.plans.common_sql import (
    ARCHIVE,
    ARCHIVE_AND_PROBE,
    EFFECT_TERMS,
    best_lambda_sql,
    effects,
    lambda_search_cte,
)

_MODEL_TABLE = " UNION ALL ".join(
    [
        "SELECT 'mean' AS term, NULL::VARCHAR AS level, count(*) AS n, avg(rating) AS effect FROM archive",
        *(
            f"SELECT '{term}', {term}::VARCHAR, count(*), min(effect{i}) FROM scored WHERE fitted GROUP BY {term}"
            for i, term in enumerate(EFFECT_TERMS, start=1)
        ),
    ]
)

_TUNED_MODEL = f"""{ARCHIVE_AND_PROBE}, {lambda_search_cte("both_parts")},
chosen AS (SELECT {best_lambda_sql("train_rmse")} AS lam FROM curves WHERE n_effects = 4),
{effects("scored", "both_parts, chosen", EFFECT_TERMS, "lam")}"""

UNREGULARIZED_EFFECTS = f"""
WITH {ARCHIVE_AND_PROBE}, {effects("scored", "both_parts", EFFECT_TERMS, "0")}
{_MODEL_TABLE}
"""

_MOVIE_SUMS = f"""{ARCHIVE}, sums AS (
    SELECT movie_id, count(*) AS n, sum(rating - (SELECT avg(rating) FROM archive)) AS total
    FROM archive GROUP BY movie_id)"""

MOVIE_SHRINKAGE = f"""
WITH {_MOVIE_SUMS}
SELECT movie_id, n, sqrt(n) AS sqrt_n, total / n AS raw_effect, total / (n + 3) AS shrunk_effect FROM sums
"""

EXTREME_MOVIES = f"""
WITH {_MOVIE_SUMS}
SELECT lam, side,
    row_number() OVER (PARTITION BY lam, side ORDER BY sign * round(total / (n + lam), 9), movie_id)::INT
        AS position,
    movie_id, title, n, total / (n + lam) AS effect
FROM sums LEFT JOIN movies USING (movie_id), (VALUES (0), (3)) lams(lam),
    (VALUES ('best', -1), ('worst', 1)) sides(side, sign)
QUALIFY position <= 10
"""

TUNED_EFFECTS = f"""
WITH {_TUNED_MODEL}
SELECT * FROM ({_MODEL_TABLE}), chosen
"""

TUNED_PREDICTIONS = f"""
WITH {_TUNED_MODEL}
SELECT user_id, movie_id, rating, ts_epoch, pred0 + effect1 + effect2 + effect3 + effect4 AS pred
FROM scored WHERE NOT fitted
"""
