"""Shared SQL fragments for the `*_sql` modules, which define a DuckDB reference query for each job.

The queries are written for clarity rather than scale, and share no logic with the Spark code. They are used
only by the tests, to verify job output. Each fragment is an expression or one or more CTEs for a WITH clause.
"""

from collections.abc import Sequence

EFFECT_TERMS = ("movie_id", "user_id", "released", "month")
RELEASE_YEAR = "nullif(regexp_extract(title, '[0-9]{4}'), '')"
RATED_AT = "make_timestamp(ts_epoch * 1000000)"
GENRES = "list_distinct([trim(g, ' ') FOR g IN string_split(genres, '|') IF trim(g, ' ') <> ''])"
LAMBDA_GRID = "(SELECT (range / 4)::DOUBLE AS lam FROM range(41))"


def enriched_ratings_cte(
    name: str, table: str, condition: str = "isfinite(rating)", catalog: str = "movies"
) -> str:
    """Build CTE `name`, which filters `table` by `condition` and adds catalog columns, release year and month."""
    return f"""{name} AS (
    SELECT t.*, title, genres, {RELEASE_YEAR} AS released, monthname({RATED_AT}) AS month
    FROM {table} t LEFT JOIN {catalog} USING (movie_id) WHERE {condition})"""


def effects(
    name: str,
    source: str,
    terms: Sequence[str],
    lambdas: Sequence[str] | str = "3",
    partition_by: str = "true",
) -> str:
    """Build CTE `name`, which scores `source` with a model fitted on its `fitted` rows, per `partition_by` group.

    Adds `pred0` (the mean) and, for the i-th term, `n{i}`, `effect{i}` (null for unseen keys) and `pred{i}`.
    """
    lambdas = [lambdas] * len(terms) if isinstance(lambdas, str) else lambdas
    ctes = [
        f"{name}0 AS (SELECT *, avg(rating) FILTER (fitted) OVER (PARTITION BY {partition_by}) AS pred0 FROM {source})"
    ]
    for i, (term, lam) in enumerate(zip(terms, lambdas), start=1):
        ctes.append(f"""{name}{i} AS (
    SELECT *, pred{i - 1} + coalesce(effect{i}, 0) AS pred{i} FROM (
        SELECT *, count(*) FILTER (fitted) OVER w AS n{i},
            sum(rating - pred{i - 1}) FILTER (fitted) OVER w
                / (count(*) FILTER (fitted) OVER w + {lam}) AS effect{i}
        FROM {name}{i - 1} WINDOW w AS (PARTITION BY {partition_by}, {term})))""")
    return ",\n".join(
        [*ctes, f"{name} AS MATERIALIZED (SELECT * FROM {name}{len(terms)})"]
    )


def stratified_sample_cte(name: str, source: str, one_in: int, salt: str) -> str:
    """Build CTE `name`, which adds `stratum` and flags 1/`one_in` of each stratum (rounded up) as `drawn`."""
    return f"""{name} AS MATERIALIZED (
    SELECT *, row_number() OVER (
            PARTITION BY stratum
            ORDER BY md5(concat_ws(':', '{salt}', user_id, movie_id, ts_epoch, trunc(2 * rating)::BIGINT)),
                rating, title
        ) <= (count(*) OVER (PARTITION BY stratum) + {one_in - 1}) // {one_in} AS drawn
    FROM (
        SELECT s.*, len(list_distinct([q FOR q IN quartiles IF q > lowest AND q < rating]))::INT AS stratum
        FROM {source} s,
            (SELECT quantile_cont(rating, [0.25, 0.5, 0.75]) AS quartiles, min(rating) AS lowest FROM {source})))"""


def is_cold_start(train_table: str) -> str:
    """Return a predicate that is true when the row's user or movie does not appear in `train_table`."""
    return f"(user_id NOT IN (SELECT user_id FROM {train_table}) OR movie_id NOT IN (SELECT movie_id FROM {train_table}))"


def rmse(prediction: str, condition: str = "true") -> str:
    """Return an aggregate expression for the RMSE of `prediction` over the rows matching `condition`."""
    return f"sqrt(avg(pow(rating - ({prediction}), 2)) FILTER ({condition}))"


ARCHIVE = enriched_ratings_cte("archive", "ratings")
ARCHIVE_AND_PROBE = f"""{ARCHIVE}, {enriched_ratings_cte("probe", "probe_ratings")},
both_parts AS (SELECT *, true AS fitted FROM archive UNION ALL SELECT *, false FROM probe)"""
BASELINE = (
    f"""{ARCHIVE_AND_PROBE}, {effects("scored", "both_parts", EFFECT_TERMS[:2])}"""
)
FOUR_EFFECTS = (
    f"""{ARCHIVE_AND_PROBE}, {effects("scored", "both_parts", EFFECT_TERMS)}"""
)

# The split fragments below require a preceding CTE named `archive`.
VALIDATION_SPLIT = f"""{stratified_sample_cte("first_draw", "archive", 10, "validation:1")},
two_way AS MATERIALIZED (
    SELECT * EXCLUDE (stratum, drawn), if(drawn AND NOT moved, 'validation', 'development') AS split
    FROM (SELECT *, drawn AND {is_cold_start("first_draw WHERE NOT drawn")} AS moved FROM first_draw)),
development AS (SELECT * EXCLUDE (moved, split) FROM two_way WHERE split = 'development'),
validation AS (SELECT * EXCLUDE (moved, split) FROM two_way WHERE split = 'validation')"""

THREE_WAY_SPLIT = f"""{VALIDATION_SPLIT}, {stratified_sample_cte("second_draw", "development", 5, "test:1")},
remainder AS (SELECT * EXCLUDE (stratum, drawn), false AS cold FROM second_draw WHERE NOT drawn),
checked_validation AS (SELECT *, {is_cold_start("remainder")} AS cold FROM validation),
grown AS (SELECT * FROM remainder UNION ALL SELECT * FROM checked_validation WHERE cold),
checked_test AS (SELECT * EXCLUDE (stratum, drawn), {is_cold_start("grown")} AS cold FROM second_draw WHERE drawn),
by_copying AS MATERIALIZED (
    SELECT 'train' AS split, * FROM grown
    UNION ALL SELECT 'train', * FROM checked_test WHERE cold
    UNION ALL SELECT 'test', * FROM checked_test
    UNION ALL SELECT 'validation', * FROM checked_validation),
by_moving AS (SELECT * FROM by_copying WHERE split = 'train' OR NOT cold)"""


def lambda_search_cte(source: str) -> str:
    """Build CTE `curves`, with the training and holdout RMSE for each `n_effects` and `lam`.

    Holdout rows with any key unseen in training are excluded.
    """
    return f"""{effects("searched", f"{source}, {LAMBDA_GRID}", EFFECT_TERMS, ["lam", "lam", "lam", "1"], "lam")},
curves AS (
    SELECT n_effects, lam,
        {rmse("[pred1, pred2, pred3, pred4][n_effects]", "fitted")} AS train_rmse,
        {rmse("[pred1, pred2, pred3, pred4][n_effects]", "NOT fitted AND least(n1, n2, n3, n4) > 0")} AS probe_rmse
    FROM searched, range(2, 5) depths(n_effects) GROUP BY ALL)"""


def best_lambda_sql(error: str) -> str:
    """Return an aggregate expression over `curves` for the `lam` that minimizes `error`, taking the smallest on ties."""
    return f"first(lam ORDER BY round({error}, 12), lam) FILTER ({error} IS NOT NULL)"


UNREGULARIZED_METHODS = """['average rating', 'movie effect', 'movie user effect', 'movie user year effect',
    'movie user year month effect']"""
REGULARIZED_METHODS = "['movie effect reg', 'movie user effect reg', 'movie user year reg', 'movie user year month reg']"
