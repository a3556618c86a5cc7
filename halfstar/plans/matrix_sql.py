"""DuckDB reference queries for the `matrix` jobs, using self-joins on the ratings."""

from halfstar.plans.common_sql import ARCHIVE, BASELINE

MATRIX_ROWS = f"""
WITH {ARCHIVE},
numbered AS (
    SELECT user_id, avg(rating) AS cell, dense_rank() OVER (ORDER BY user_id) - 1 AS user_index,
        dense_rank() OVER (ORDER BY movie_id) - 1 AS movie_index
    FROM archive GROUP BY user_id, movie_id)
SELECT user_id, user_index, count(*)::INT AS n_cells, list(movie_index ORDER BY movie_index) AS movie_indexes,
    list(cell ORDER BY movie_index) AS cells
FROM numbered GROUP BY ALL
"""

MOVIE_COSINE_SIMILARITIES = f"""{BASELINE},
cells AS (SELECT user_id, movie_id, avg(rating - pred2) AS cell FROM scored WHERE fitted GROUP BY ALL),
normed AS (SELECT *, sqrt(sum(cell * cell) OVER (PARTITION BY movie_id)) AS norm FROM cells QUALIFY norm > 1e-12),
cosines AS (
    SELECT a.movie_id, b.movie_id AS similar_movie_id, count(*) AS n_common,
        sum(a.cell * b.cell) / min(a.norm * b.norm) AS similarity
    FROM normed a JOIN normed b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY ALL HAVING n_common >= 5 AND round(similarity, 9) > 0)"""

MOST_SIMILAR_MOVIES = f"""
WITH {MOVIE_COSINE_SIMILARITIES}
SELECT movie_id,
    row_number() OVER (PARTITION BY movie_id ORDER BY round(similarity, 9) DESC, similar_movie_id)::INT AS position,
    similar_movie_id, n_common, similarity
FROM cosines QUALIFY position <= 10
"""

OVERLAPPING_USERS = f"""
WITH {ARCHIVE},
members AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS size
    FROM (SELECT DISTINCT user_id, movie_id FROM archive) QUALIFY size >= 10)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS n_common,
    n_common / (min(a.size + b.size) - n_common) AS jaccard
FROM members a JOIN members b ON a.movie_id = b.movie_id AND a.user_id < b.user_id
GROUP BY user_a, user_b HAVING jaccard >= 0.5
"""
