"""DuckDB reference queries for the jobs in `audits`."""

from halfstar.plans.common_sql import RELEASE_YEAR


def _rating_quality_sql(table: str) -> str:
    return f"""
SELECT '{table}' AS source, count(*) AS n_rows,
    count(*) FILTER (rating IS NULL OR isnan(rating)) AS n_missing_rating,
    count(*) FILTER (NOT isnan(rating) AND rating NOT IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)) AS n_off_scale,
    count(*) FILTER (ts_epoch IS NULL OR ts_epoch <= 0) AS n_missing_time,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS n_repeated_rows,
    (SELECT count(*) FROM (SELECT 1 FROM {table} GROUP BY user_id, movie_id HAVING count(*) > 1))
        AS n_repeated_pairs,
    (SELECT count(*) FROM {table} ANTI JOIN movies USING (movie_id)) AS n_uncatalogued
FROM {table}
"""


RATING_QUALITY_ISSUES = (
    _rating_quality_sql("ratings") + "UNION ALL" + _rating_quality_sql("probe_ratings")
)

CATALOG_ISSUES = rf"""
WITH known AS (
    SELECT movie_id, movies.movie_id IS NOT NULL AS listed, {RELEASE_YEAR} AS released,
        nullif(regexp_extract(title, '\(([0-9]{{4}})\) *$', 1), '') AS suffix_year, coalesce(n, 0) AS n_ratings
    FROM movies FULL JOIN (SELECT movie_id, count(*) AS n FROM ratings GROUP BY ALL) USING (movie_id))
SELECT movie_id, issue, released, suffix_year, n_ratings
FROM known, unnest(['not_listed', 'never_rated', 'no_year', 'year_conflict']) issues(issue)
WHERE CASE issue WHEN 'not_listed' THEN NOT listed WHEN 'never_rated' THEN n_ratings = 0
    WHEN 'no_year' THEN listed AND released IS NULL ELSE released <> suffix_year END
"""
