"""DuckDB reference query for the job in `retraining`."""

from halfstar.plans.common_sql import (
    EFFECT_TERMS,
    best_lambda_sql,
    enriched_ratings_cte,
    effects,
    lambda_search_cte,
    rmse,
)


def _model_metrics_cte(model_name: str, ratings_table: str, catalog_table: str) -> str:
    """Build the CTE `model_name`: metrics of the model tuned on `ratings_table`, with titles from `catalog_table`."""
    return f"""{model_name} AS (
    WITH {enriched_ratings_cte("train", ratings_table, catalog=catalog_table)}, {enriched_ratings_cte("probe", "probe_ratings", catalog=catalog_table)},
    both_parts AS (SELECT *, true AS fitted FROM train UNION ALL SELECT *, false FROM probe),
    {lambda_search_cte("both_parts")},
    chosen AS (SELECT coalesce({best_lambda_sql("train_rmse")}, 0) AS lam FROM curves WHERE n_effects = 4),
    {effects("scored", "both_parts, chosen", EFFECT_TERMS, "lam")}
    SELECT '{model_name}' AS model, count(*) FILTER (fitted) AS n_train, (SELECT lam FROM chosen) AS lam,
        count(*) FILTER (NOT fitted AND least(n1, n2, n3, n4) = 0) AS n_unseen,
        {rmse("pred4", "NOT fitted")} AS probe_rmse
    FROM scored)"""


PROMOTION_DECISION = f"""
WITH combined AS (
    SELECT user_id, movie_id, rating, ts_epoch
    FROM (SELECT * FROM ratings UNION ALL BY NAME SELECT DISTINCT * FROM rating_feed)),
edited AS (
    SELECT movie_id, title, genres FROM (SELECT * FROM movies UNION ALL BY NAME SELECT * FROM movie_edits)
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY edited_at DESC NULLS LAST, edit_id DESC) = 1),
{_model_metrics_cte("deployed", "ratings", "movies")},
{_model_metrics_cte("candidate", "combined", "edited")},
outcome AS (SELECT coalesce(d.probe_rmse - c.probe_rmse > 1e-9, false) AS promoted FROM deployed d, candidate c)
SELECT d.*, NOT promoted AS in_use FROM deployed d, outcome
UNION ALL SELECT c.*, promoted FROM candidate c, outcome
"""
