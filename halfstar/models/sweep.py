"""Fit and evaluate the nested effect models over a whole grid of regularization values at once.

The models with zero to four of the terms movie, user, release year and month are prefixes of one
another. Two passes over the ratings therefore replace a separate fit for every model and lambda:

1. count and sum the ratings of each movie;
2. for every lambda, fit the user effects and sum the residuals and their squares per release year and month.

The year and month effects and all error metrics are derived from the second pass's small aggregate table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.concurrency import map_concurrently, run_concurrently
from halfstar.functions.errors import min_by_error
from halfstar.models.effects import (
    ALL_TERMS,
    CALENDAR_TERMS,
    ID_TERMS,
    EffectModel,
    to_rating_sums,
    effects_from_sums,
    subtract_effect,
    get_global_mean,
    store_group_sums,
)
from halfstar.models.residuals import (
    LamPairs,
    centre_movie_sums,
    prepare_single_fit,
    aggregate_residuals,
)
from halfstar.operators.lookup import Dimension, attach, find_skewed_keys
from halfstar.operators.reshape import explode_variants, union_all
from halfstar.sources.scratch import materialize

LAM_GRID = tuple(i / 4 for i in range(41))
# During the grid search, the month effect is regularized with this fixed lambda instead of the grid value.
SEARCH_MONTH_LAM = 1.0


@dataclass(frozen=True)
class Sweep:
    """The nested models, fitted for every lambda in `grid`. Created by `sweep`."""

    grid: tuple[float, ...]
    parts: DataFrame
    movie_sums: Dimension
    cells: DataFrame

    @cached_property
    def errors(self) -> DataFrame:
        """Error metrics for the models with two to four effects, as a small materialized DataFrame.

        Has one row per `part`, `n_effects`, `lam` and `searching`, which indicates whether the month effect
        used `SEARCH_MONTH_LAM`. `rmse` covers all `n` rows, with an effect of zero for unseen groups, and
        `n_unseen` counts the rows with an unseen group. `known_rmse` covers only rows whose four groups
        were all seen in training, which are the same rows for every model.
        """
        year_effect = "coalesce(released_effect, 0D)"
        year_seen = "knows_ids AND released_effect IS NOT NULL"
        all_seen = f"{year_seen} AND month_effect IS NOT NULL"
        model_metrics = explode_variants(
            {
                "n_effects": n_effects,
                "searching": searching,
                **_error_aggregates(effect_sql, seen_condition),
                "known_rmse": _pooled_rmse(effect_sql, all_seen),
            }
            for searching, month_col in (
                (True, "search_month_effect"),
                (False, "month_effect"),
            )
            for n_effects, effect_sql, seen_condition in (
                (2, "0D", "knows_ids"),
                (3, year_effect, year_seen),
                (4, f"({year_effect} + coalesce({month_col}, 0D))", all_seen),
            )
        )
        return materialize(
            self._calendar_effects.groupBy("part", "lam").agg(model_metrics)
        )

    def simple_errors(self, split: str, lams: Sequence[float]) -> DataFrame:
        """Return one split's `n`, `n_unseen` and `rmse` (see `errors`) for the mean-only and movie-effect models."""
        deviation = F.col("rating") - F.lit(get_global_mean(self.movie_sums))
        per_movie_df = (
            self._rows_of(split)
            .groupBy("part", "movie_id")
            .agg(
                F.count("*").alias("n"),
                F.sum(deviation).alias("total"),
                F.sum(deviation * deviation).alias("squares"),
            )
        )
        effect_sql = "coalesce(movie_total / (movie_n + lam), 0D)"
        model_metrics = explode_variants(
            [
                {"n_effects": 0, **_error_aggregates("0D", "true")},
                {
                    "n_effects": 1,
                    **_error_aggregates(effect_sql, "movie_n IS NOT NULL"),
                },
            ]
        )
        return (
            attach(per_movie_df, centre_movie_sums(self.movie_sums))
            .withColumn("lam", F.explode(F.lit(list(lams))))
            .groupBy("part", "lam")
            .agg(model_metrics)
        )

    def best_lams(self, metric: str = "rmse") -> DataFrame:
        """Return the smallest `lam` that minimizes `metric` in the grid search, per `part` and `n_effects`."""
        best_lam = min_by_error(metric, "lam")["lam"]
        return (
            self.errors.filter("searching")
            .groupBy("part", "n_effects")
            .agg(best_lam.alias("lam"))
        )

    def lams_by_training_error(self) -> dict[int, float]:
        """Return the lambda that minimizes training error for the models with two, three and four effects."""
        best_rows = (
            self.best_lams()
            .filter("part = 'train'")
            .select("n_effects", "lam")
            .collect()
        )
        return dict(best_rows) or dict.fromkeys((2, 3, 4), self.grid[0])

    def model(self, lam: float) -> EffectModel:
        """Build the four-effect model with `lam` for every term. Only the user effects rescan the ratings."""
        spark = self.cells.sparkSession
        mean = get_global_mean(self.movie_sums)
        movie_effects = effects_from_sums(self.movie_sums, mean, lam)
        calendar_df = self._calendar_effects.filter(
            (F.col("part") == "train") & (F.col("lam") == lam)
        )

        def build_effect_table(term: str) -> Dimension:
            if term in CALENDAR_TERMS:
                term_df = calendar_df.groupBy(term).agg(
                    F.sum("n").alias("n"), F.max(f"{term}_effect").alias("effect")
                )
                return Dimension.store(term_df, term)
            residual_sums = subtract_effect(
                to_rating_sums(self._rows_of("train"), ID_TERMS), movie_effects
            )
            return effects_from_sums(store_group_sums(residual_sums, term), mean, lam)

        tables = [
            movie_effects,
            *map_concurrently(spark, build_effect_table, ALL_TERMS[1:]),
        ]
        return EffectModel(
            spark,
            mean,
            self.movie_sums.totals["n"] or 0,
            lam,
            dict(zip(ALL_TERMS, tables)),
        )

    def _rows_of(self, split: str) -> DataFrame:
        return self.parts.filter(F.col("part") == split)

    @cached_property
    def _calendar_effects(self) -> DataFrame:
        """The cells exploded to one row per lambda, with year and month effects (null if unseen in training).

        Partitioning by lambda is safe because the number of cells does not grow with the data.
        """

        def compute_effect(term: str, total_sql: str, lam: Column | float) -> Column:
            window = Window.partitionBy("lam", term)
            is_train = F.col("part") == "train"
            n = F.sum(F.when(is_train, F.col("n"))).over(window)
            return F.sum(F.when(is_train, F.expr(total_sql))).over(window) / (n + lam)

        year_residual_sql = "total - n * released_effect"
        sums = F.arrays_zip(
            F.lit(list(self.grid)).alias("lam"),
            F.col("totals").alias("total"),
            "squares",
        )
        return (
            self.cells.select("part", *CALENDAR_TERMS, "knows_ids", "n", F.inline(sums))
            .repartition("lam")
            .withColumn(
                "released_effect", compute_effect("released", "total", F.col("lam"))
            )
            .withColumns(
                {
                    "month_effect": compute_effect(
                        "month", year_residual_sql, F.col("lam")
                    ),
                    "search_month_effect": compute_effect(
                        "month", year_residual_sql, SEARCH_MONTH_LAM
                    ),
                }
            )
        )


def sweep(
    train: DataFrame, grid: Sequence[float] = LAM_GRID, **holdouts: DataFrame
) -> Sweep:
    """Fit on `train` for every lambda in `grid`, and evaluate on `train` and each named holdout set.

    Every DataFrame must have a finite `rating` and the four term columns.
    """
    grid = tuple(float(lam) for lam in grid)
    splits_df = _union_splits(ALL_TERMS, train=train, **holdouts)
    movie_sums, cell_sums = _compute_residual_sums(
        splits_df, CALENDAR_TERMS, [(lam, lam) for lam in grid]
    )
    return Sweep(grid, splits_df, movie_sums, cell_sums)


def evaluate_lam_pairs(train: DataFrame, probe: DataFrame, lams: LamPairs) -> DataFrame:
    """Return the movie and user model's `probe_rmse` for each (`lam_movie`, `lam_user`) pair in `lams`.

    Only probe rows whose user and movie were both seen in training are evaluated.
    """
    _, sums = _compute_residual_sums(
        _union_splits(ID_TERMS, train=train, probe=probe), (), lams
    )
    seen_df = sums.filter("part = 'probe' AND knows_ids").agg(
        F.max("n").alias("n"), F.first("squares").alias("squares")
    )
    lam_movie, lam_user = (F.lit(list(values)) for values in zip(*lams))
    return seen_df.select(
        "*", F.posexplode(lam_movie).alias("place", "lam_movie")
    ).select(
        "lam_movie",
        lam_user[F.col("place")].alias("lam_user"),
        F.expr("sqrt(squares[place] / n) AS probe_rmse"),
    )


def _union_splits(terms: Sequence[str], **splits: DataFrame) -> DataFrame:
    return union_all(
        df.select(F.lit(name).alias("part"), *terms, "rating")
        for name, df in splits.items()
    )


def _compute_residual_sums(
    splits_df: DataFrame, cell: Sequence[str], lams: LamPairs
) -> tuple[Dimension, DataFrame]:
    """Return the per-movie training sums and the `aggregate_residuals` output per split and cell."""
    df = splits_df.withColumn("is_training", F.col("part") == "train")
    movie_sums, skewed_users = run_concurrently(
        df.sparkSession,
        lambda: store_group_sums(
            to_rating_sums(df.filter("is_training"), ["movie_id"]), "movie_id"
        ),
        lambda: find_skewed_keys(df, "user_id"),
    )
    return movie_sums, aggregate_residuals(
        prepare_single_fit(df, movie_sums), skewed_users, ["part", *cell], lams
    )


def _pooled_rmse(effect_sql: str, condition: str = "true") -> Column:
    """Build an RMSE aggregate over residual sums (`n`, `total`, `squares`), less `effect_sql` per residual."""
    squared_error = f"greatest(squares - 2 * {effect_sql} * total + n * {effect_sql} * {effect_sql}, 0D)"
    return F.expr(
        f"sqrt(sum({squared_error}) FILTER (WHERE {condition}) / sum(n) FILTER (WHERE {condition}))"
    )


def _error_aggregates(effect_sql: str, seen_condition: str) -> dict[str, Column]:
    return {
        "n": F.sum("n"),
        "n_unseen": F.expr(f"sum(if({seen_condition}, 0, n))"),
        "rmse": _pooled_rmse(effect_sql),
    }
