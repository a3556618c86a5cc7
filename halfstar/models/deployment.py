"""A four-effect model bundled with the movie release years used to fit it."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from halfstar.concurrency import run_concurrently
from halfstar.models.effects import ALL_TERMS, EffectModel
from halfstar.models.sweep import sweep
from halfstar.operators.enrich import release_years, with_year_and_month
from halfstar.operators.lookup import Dimension
from halfstar.sources.releases import Release


@dataclass(frozen=True)
class Deployment:
    """A self-contained scoring bundle. It never reads the catalog, so later title edits do not affect predictions."""

    model: EffectModel
    years: Dimension

    @classmethod
    def tune(cls, ratings: DataFrame, movies: DataFrame) -> Deployment:
        """Fit on finite `ratings`, choosing the regularization strength (`lam`) with the lowest training error."""
        years = release_years(movies)
        sweep_result = sweep(with_year_and_month(ratings, years))
        return cls(
            sweep_result.model(sweep_result.lams_by_training_error()[len(ALL_TERMS)]),
            years,
        )

    def with_effects(self, df: DataFrame) -> DataFrame:
        """Apply `EffectModel.with_effects` to rows that have only `user_id`, `movie_id` and `ts_epoch`."""
        return self.model.with_effects(with_year_and_month(df, self.years))

    def save(self, release: Release) -> None:
        """Write the `model` and `release_years` tables to a release."""
        run_concurrently(
            release.spark,
            lambda: self.model.save(release),
            lambda: release.write("release_years", self.years.frame),
        )

    @classmethod
    def load(cls, release: Release) -> Deployment:
        """Load a deployment written by `save`."""
        return cls(
            EffectModel.load(release),
            Dimension.measure(release.read("release_years"), "movie_id"),
        )
