"""Joint fit of movie and user effects by alternating least squares."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.models.effects import (
    DEFAULT_LAM,
    EffectModel,
    fit_effects_from_aggregates,
    aggregate_by_user_movie,
)
from halfstar.operators.lookup import Dimension, RepeatedLookup
from halfstar.sources.scratch import drop_materialized, materialize


def fit_jointly(
    ratings_df: DataFrame, lam: float = DEFAULT_LAM, tolerance: float = 0.001
) -> EffectModel:
    """Minimize sum((rating - mean - movie effect - user effect)^2) + lam * sum(movie effect^2).

    Unlike the single-pass fit, this does not confound a movie's effect with the bias of the users who rated it.
    It converges when the user effects are optimal given the movie effects, and every movie effect is within
    `tolerance` of its optimum given the user effects. Each step lowers the objective, so it always terminates.
    """
    rating_sums_df = materialize(aggregate_by_user_movie(ratings_df))
    with RepeatedLookup(rating_sums_df) as lookup:
        model = _run_alternating_least_squares(
            lookup,
            fit_effects_from_aggregates(rating_sums_df, ["movie_id"], lam),
            tolerance,
        )
    drop_materialized(rating_sums_df)
    return model


def _run_alternating_least_squares(
    lookup: RepeatedLookup, initial_model: EffectModel, tolerance: float
) -> EffectModel:
    def solve_effects(term: str, fixed_dim: Dimension, penalty: float) -> DataFrame:
        residual = F.col("total") - F.col("n") * (
            initial_model.mean_column + F.col("effect")
        )
        effect = F.sum(residual) / (F.sum("n") + penalty)
        grouped = lookup.attach_for_sums(fixed_dim.select("effect")).groupBy(term)
        return grouped.agg(F.sum("n").alias("n"), effect.alias("effect"))

    movie_dim = materialized_movie_dim = initial_model.effects["movie_id"]
    while True:
        user_dim = Dimension.store(solve_effects("user_id", movie_dim, 0.0), "user_id")
        previous_df = movie_dim.frame.select(
            "movie_id", F.col("effect").alias("previous")
        )
        updated_movie_dim = Dimension.store(
            solve_effects("movie_id", user_dim, initial_model.lam).join(
                previous_df, "movie_id"
            ),
            "movie_id",
            change=F.max(F.abs(F.col("effect") - F.col("previous"))),
            centre=F.avg("effect"),
        )
        if not (updated_movie_dim.totals["change"] or 0.0) > tolerance:
            return replace(
                initial_model, effects={"movie_id": movie_dim, "user_id": user_dim}
            )
        drop_materialized(materialized_movie_dim.frame, user_dim.frame)
        materialized_movie_dim = updated_movie_dim
        # The unpenalized user effects absorb any constant shift of the movie effects, so the optimal movie
        # effects have zero mean. Centring them on each iteration removes the slowest-converging component.
        movie_dim = updated_movie_dim.select(
            "n", (F.col("effect") - updated_movie_dim.totals["centre"]).alias("effect")
        )
