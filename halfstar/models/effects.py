"""Additive effect models: a prediction is the mean rating plus one effect per term.

Terms are fitted sequentially in a single pass, each on the residuals of the previous terms:

    group effect = sum of the group's residuals / (group row count + lam)

`lam` is the regularization strength. It shrinks the effects of small groups towards zero; with 0 an
effect is the plain mean residual. Null values of a term form their own group.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.concurrency import map_concurrently
from halfstar.operators.lookup import Dimension, attach
from halfstar.operators.reshape import create_single_row_table, union_all
from halfstar.sources.releases import Release
from halfstar.sources.scratch import materialize
from halfstar.sources.tables import USER_MOVIE_KEY

ID_TERMS = ("movie_id", "user_id")
CALENDAR_TERMS = ("released", "month")
ALL_TERMS = ID_TERMS + CALENDAR_TERMS
DEFAULT_LAM = 3.0

UnseenPolicy = Literal["zero", "null"]


@dataclass(frozen=True)
class EffectModel:
    """A fitted effect model. `effects` maps each term, in fit order, to its table of `n` and `effect`."""

    spark: SparkSession
    mean: float | None
    n_rows: int
    lam: float
    effects: dict[str, Dimension]

    @property
    def mean_column(self) -> Column:
        """The mean rating as a literal column; null if the training set was empty."""
        return F.lit(self.mean).cast("double")

    def with_effects(
        self,
        df: DataFrame,
        like: DataFrame | None = None,
        extra_dims: Sequence[Dimension] = (),
    ) -> DataFrame:
        """Add `TERM_effect` and `TERM_n` for every term, both null for an unseen group. `like` is passed to `attach`.

        `extra_dims` are joined first. Those whose join key is the first term reuse its shuffle.
        """
        effect_dims = [
            dim.select(
                F.col("effect").alias(f"{term}_effect"), F.col("n").alias(f"{term}_n")
            )
            for term, dim in self.effects.items()
        ]
        return attach(df, *extra_dims, *effect_dims, like=like)

    def prediction(
        self, unseen: UnseenPolicy = "zero", n_effects: int | None = None
    ) -> Column:
        """Return the unclipped prediction for a row from `with_effects`, using the first `n_effects` terms.

        An unseen group either contributes 0 ('zero') or makes the prediction null ('null').
        """
        effect_cols = [F.col(f"{term}_effect") for term in self.effects][:n_effects]
        if unseen == "zero":
            effect_cols = [F.coalesce(effect, F.lit(0.0)) for effect in effect_cols]
        return sum(effect_cols, self.mean_column)

    def n_unseen(self) -> Column:
        """Count the terms of a row from `with_effects` whose group was not seen in training."""
        return sum(
            (F.col(f"{term}_n").isNull().cast("int") for term in self.effects), F.lit(0)
        )

    def predict(
        self, df: DataFrame, output_col: str = "pred", unseen: UnseenPolicy = "zero"
    ) -> DataFrame:
        """Add the prediction to `df` as `output_col`."""
        return self.with_effects(df).select(
            *df.columns, self.prediction(unseen).alias(output_col)
        )

    def with_residual(self, ratings_df: DataFrame) -> DataFrame:
        """Add a `residual` column: the rating minus the prediction."""
        residual = F.col("rating") - self.prediction()
        return self.with_effects(ratings_df).select(
            *ratings_df.columns, residual.alias("residual")
        )

    def residual_cells(self, ratings_df: DataFrame) -> DataFrame:
        """Return the sparse residual matrix, with the mean residual of each rated user-movie pair as `cell`."""
        pairs_df = ratings_df.groupBy(*USER_MOVIE_KEY).agg(
            F.avg("rating").alias("rating")
        )
        return self.with_effects(pairs_df, like=ratings_df).select(
            *USER_MOVIE_KEY, (F.col("rating") - self.prediction()).alias("cell")
        )

    def to_table(
        self, level_col: str = "level", level_type: str = "string"
    ) -> DataFrame:
        """Return the model in long format: `term`, the group key as `level_col`, `n` and `effect`; 'mean' is a term."""
        mean_df = create_single_row_table(
            self.spark,
            mean=None,
            n=F.lit(self.n_rows).cast("bigint"),
            effect=self.mean_column,
        )
        dfs_by_term = {
            "mean": mean_df,
            **{term: dim.frame for term, dim in self.effects.items()},
        }
        return union_all(
            df.select(
                F.lit(term).alias("term"),
                F.col(term).cast(level_type).alias(level_col),
                "n",
                "effect",
            )
            for term, df in dfs_by_term.items()
        )

    def save(self, release: Release, name: str = "model") -> None:
        """Write the model to a release."""
        header_df = create_single_row_table(
            self.spark,
            mean=self.mean_column,
            n_rows=F.lit(self.n_rows).cast("bigint"),
            lam=self.lam,
            terms=F.lit(list(self.effects)).cast("array<string>"),
        )
        effect_tables = {
            f"{name}/{term}": dim.frame for term, dim in self.effects.items()
        }
        release.write_all({f"{name}/header": header_df, **effect_tables})

    @classmethod
    def load(cls, release: Release, name: str = "model") -> EffectModel:
        """Load a model written by `save`."""
        header = release.read(f"{name}/header").first()
        effect_dims = map_concurrently(
            release.spark,
            lambda term: Dimension.measure(release.read(f"{name}/{term}"), term),
            header.terms,
        )
        return cls(
            release.spark,
            header.mean,
            header.n_rows,
            header.lam,
            dict(zip(header.terms, effect_dims)),
        )


def shrunk_mean(value: Column | str, lam: float = DEFAULT_LAM) -> Column:
    """Return an aggregate for the regularized mean, equivalent to adding `lam` rows with value 0."""
    return F.sum(value) / (F.count("*") + lam)


def store_group_sums(tallies: DataFrame, term: str) -> Dimension:
    """Materialize the sums of `n` and `total` grouped by `term`, with the grand totals in `totals`."""
    return Dimension.store(
        _aggregate_by_terms(tallies, [term]), term, n=F.sum("n"), total=F.sum("total")
    )


def get_global_mean(group_sums: Dimension) -> float | None:
    """Return the global mean rating from the output of `store_group_sums`, or None if it is empty."""
    return _mean(group_sums.totals["total"], group_sums.totals["n"])


def _mean(total: float | None, n: int | None) -> float | None:
    if not n:
        return None
    if not math.isfinite(total):
        raise ValueError(
            "A model can only be fitted on finite ratings; leave the others out with `is_rated`"
        )
    return total / n


def shrunk_effect(mean: float | None, lam: float) -> Column:
    """Return the regularized effect of a group whose `n` ratings sum to `total` after subtracting previous effects."""
    return (F.col("total") - F.col("n") * F.lit(mean)) / (F.col("n") + lam)


def effects_from_sums(
    group_sums: Dimension, mean: float | None, lam: float
) -> Dimension:
    """Convert each group's `n` and `total` to `n` and `effect`."""
    return group_sums.select("n", shrunk_effect(mean, lam).alias("effect"))


def to_rating_sums(ratings_df: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Project ratings to the schema used for fitting: the terms, the rating count `n` and the rating sum `total`."""
    # A null rating would be counted but not summed. As NaN it propagates to the mean, which then fails validation.
    return ratings_df.select(
        *terms,
        F.lit(1).cast("bigint").alias("n"),
        F.coalesce("rating", F.lit(math.nan)).alias("total"),
    )


def aggregate_by_user_movie(ratings_df: DataFrame) -> DataFrame:
    """Return the rating count and sum for each user-movie pair."""
    return _aggregate_by_terms(
        to_rating_sums(ratings_df, USER_MOVIE_KEY), USER_MOVIE_KEY
    )


def subtract_effect(tallies: DataFrame, effects: Dimension) -> DataFrame:
    """Subtract a term's fitted effects from the rating sums and drop the term's column."""
    residuals_df = attach(tallies, effects.select("effect")).withColumn(
        "total", F.expr("total - n * effect")
    )
    return residuals_df.drop("effect", *effects.keys)


def _aggregate_by_terms(tallies: DataFrame, terms: Sequence[str]) -> DataFrame:
    return tallies.groupBy(*terms).agg(
        F.sum("n").alias("n"), F.sum("total").alias("total")
    )


def _aggregate_calendar_residuals(
    tallies: DataFrame, effects: dict[str, Dimension]
) -> DataFrame:
    """Return the rating count and sum per release year and month, after subtracting `effects`.

    Effects are additive, so a table too large to broadcast is joined separately, to rows without the other terms.
    """
    large_dims = {
        term: dim
        for term, dim in effects.items()
        if not dim.select("effect").fits_broadcast
    }
    residuals_df = functools.reduce(
        subtract_effect,
        (dim for term, dim in effects.items() if term not in large_dims),
        tallies,
    )
    if movie_dim := large_dims.pop("movie_id", None):
        # A movie has a single release year, so pre-aggregating leaves one row per movie and month.
        residuals_df = subtract_effect(
            materialize(
                _aggregate_by_terms(residuals_df, ["movie_id", *CALENDAR_TERMS])
            ),
            movie_dim,
        )
    adjustment_dfs = (
        subtract_effect(tallies.withColumn("total", F.lit(0.0)), dim).drop("n")
        for dim in large_dims.values()
    )
    return _aggregate_by_terms(
        union_all([residuals_df, *adjustment_dfs]), CALENDAR_TERMS
    )


def fit_effects(
    ratings_df: DataFrame, terms: Sequence[str] = ID_TERMS, lam: float = DEFAULT_LAM
) -> EffectModel:
    """Fit an effect for each column in `terms`, in order. All ratings must be finite.

    The defaults give the *baseline* that the other models build on: movie, then user, with lam 3.
    """
    return fit_effects_from_aggregates(to_rating_sums(ratings_df, terms), terms, lam)


def fit_effects_from_aggregates(
    tallies: DataFrame, terms: Sequence[str] = ID_TERMS, lam: float = DEFAULT_LAM
) -> EffectModel:
    """Fit the same model as `fit_effects` from pre-aggregated rating counts and sums."""
    if lam < 0:
        raise ValueError(f"The shrinkage must not be negative, but is {lam}")
    spark = tallies.sparkSession
    if not terms:
        n_rows, total = _aggregate_by_terms(tallies, []).first()
        return EffectModel(spark, _mean(total, n_rows), n_rows or 0, float(lam), {})

    group_sums = store_group_sums(tallies, terms[0])
    mean = get_global_mean(group_sums)
    n_rows = group_sums.totals["n"] or 0
    effects = {terms[0]: effects_from_sums(group_sums, mean, lam)}
    residuals_df = tallies
    for index, term in enumerate(terms[1:], start=1):
        if set(terms[index:]) == set(CALENDAR_TERMS):
            # Year and month have low cardinality, so one small aggregate serves both terms.
            residuals_df = materialize(_aggregate_calendar_residuals(tallies, effects))
        else:
            residuals_df = subtract_effect(residuals_df, effects[terms[index - 1]])
        effects[term] = effects_from_sums(
            store_group_sums(residuals_df, term), mean, lam
        )
    return EffectModel(spark, mean, n_rows, float(lam), effects)
