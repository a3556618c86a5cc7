"""DuckDB reference queries for the `predictors` jobs that do not learn latent factors."""

from halfstar.plans.common_sql import BASELINE, GENRES
from halfstar.plans.matrix_sql import MOVIE_COSINE_SIMILARITIES

GENRE_AFFINITY_PREDICTIONS = f"""
WITH {BASELINE},
genres_of AS (SELECT movie_id, unnest({GENRES}) AS genre FROM movies),
likings AS (
    SELECT user_id, genre, sum(rating - pred2) / (count(*) + 3) AS liking
    FROM scored JOIN genres_of USING (movie_id) WHERE fitted GROUP BY ALL),
adjustments AS (
    SELECT user_id, movie_id, avg(coalesce(liking, 0)) AS adjustment
    FROM (SELECT DISTINCT user_id, movie_id FROM probe)
    JOIN genres_of USING (movie_id) LEFT JOIN likings USING (user_id, genre) GROUP BY ALL)
SELECT user_id, movie_id, rating, ts_epoch, pred2 AS baseline, pred2 + coalesce(adjustment, 0) AS pred
FROM scored LEFT JOIN adjustments USING (user_id, movie_id) WHERE NOT fitted
"""

MOVIE_NEIGHBOUR_PREDICTIONS = f"""
WITH {MOVIE_COSINE_SIMILARITIES},
nearest AS (
    SELECT user_id, movie_id, similarity, cell
    FROM (SELECT DISTINCT user_id, movie_id FROM probe)
    JOIN (SELECT user_id, movie_id AS similar_movie_id, cell FROM cells) USING (user_id)
    JOIN cosines USING (movie_id, similar_movie_id)
    QUALIFY row_number() OVER (
        PARTITION BY user_id, movie_id ORDER BY round(similarity, 9) DESC, similar_movie_id) <= 20),
adjustments AS (
    SELECT user_id, movie_id, count(*)::INT AS n, sum(similarity * cell) / sum(similarity) AS adjustment
    FROM nearest GROUP BY ALL)
SELECT user_id, movie_id, rating, ts_epoch, coalesce(n, 0) AS n_neighbours, pred2 + coalesce(adjustment, 0) AS pred
FROM scored LEFT JOIN adjustments USING (user_id, movie_id) WHERE NOT fitted
"""
