"""DuckDB reference queries for the `recommend` jobs, using a cross join of users and movies."""

from halfstar.plans.common_sql import BASELINE

_ALL_PREDICTIONS = f"""{BASELINE},
fitted_movies AS (
    SELECT movie_id, count(*) AS n, min(effect1) AS effect, min(pred1) AS level FROM scored WHERE fitted GROUP BY ALL),
fitted_users AS (SELECT user_id, min(effect2) AS user_effect FROM scored WHERE fitted GROUP BY ALL),
predictions AS (SELECT *, level + user_effect AS pred FROM fitted_users, fitted_movies)"""

TOP_UNSEEN_MOVIES = f"""
WITH {_ALL_PREDICTIONS}
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(effect, 9) DESC, movie_id)::INT AS position,
    movie_id, pred
FROM predictions SEMI JOIN movies USING (movie_id) ANTI JOIN ratings USING (user_id, movie_id)
QUALIFY position <= 10
"""

RANKING_METRICS = f"""
WITH {_ALL_PREDICTIONS},
relevant AS (
    SELECT DISTINCT user_id, movie_id, true AS hit
    FROM probe SEMI JOIN archive a USING (user_id) ANTI JOIN archive b USING (user_id, movie_id) WHERE rating >= 4),
judged AS (SELECT user_id, count(*) AS n_relevant FROM relevant GROUP BY ALL),
methods AS (SELECT unnest(['popularity', 'movie_effect']) AS method),
lists AS (
    SELECT method, user_id, movie_id, row_number() OVER (
        PARTITION BY method, user_id ORDER BY if(method = 'popularity', n, round(effect, 9)) DESC, movie_id) AS place
    FROM predictions SEMI JOIN judged USING (user_id) ANTI JOIN archive USING (user_id, movie_id), methods
    QUALIFY place <= 10),
per_user AS (
    SELECT method, user_id, n_relevant, count(hit) AS hits, coalesce(sum(1 / log2(place + 1)) FILTER (hit), 0) AS gain
    FROM (SELECT * FROM judged, methods)
    LEFT JOIN lists USING (method, user_id) LEFT JOIN relevant USING (user_id, movie_id) GROUP BY ALL)
SELECT method, count(user_id) AS n_users, avg(hits / 10) AS precision_at_10, avg(hits / n_relevant) AS recall_at_10,
    avg(gain / list_sum([1 / log2(i + 2) FOR i IN range(least(10, n_relevant))])) AS ndcg_at_10,
    (SELECT count(DISTINCT movie_id) FROM lists WHERE lists.method = methods.method) AS n_movies
FROM methods LEFT JOIN per_user USING (method) GROUP BY method
"""

AUDIENCE_SIZES = f"""
WITH {_ALL_PREDICTIONS}, unrated AS (SELECT * FROM predictions ANTI JOIN archive USING (user_id, movie_id))
SELECT movie_id, count(user_id) AS n_open, count(*) FILTER (pred >= 3.999999999) AS n_would_like,
    avg(pred) AS mean_pred
FROM fitted_movies LEFT JOIN unrated USING (movie_id) GROUP BY ALL
"""
