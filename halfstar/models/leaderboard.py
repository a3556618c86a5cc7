"""Comparison of nine effect models on one split, from the global mean to four tuned effects."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.models.effects import DEFAULT_LAM, EffectModel
from halfstar.models.sweep import LAM_GRID, Sweep, sweep
from halfstar.operators.holdout import Splits
from halfstar.operators.reshape import create_literal_table, union_all

# Model names, keyed by number of effects.
UNREGULARIZED_METHODS = {
    0: "average rating",
    1: "movie effect",
    2: "movie user effect",
    3: "movie user year effect",
    4: "movie user year month effect",
}
REGULARIZED_METHODS = {
    1: "movie effect reg",
    2: "movie user effect reg",
    3: "movie user year reg",
    4: "movie user year month reg",
}


@dataclass(frozen=True)
class ModelComparison:
    """The `leaderboard` (`step`, `method`, `lam`, `rmse`) and the hyperparameter sweep that produced it."""

    leaderboard: DataFrame
    fitted: Sweep
    final_lam: float

    @property
    def curves(self) -> DataFrame:
        """The training error curves used to select lam for the three tuned models."""
        return get_training_curves(self.fitted)

    def fit_final_model(self) -> EffectModel:
        """Return the final (ninth) model with its effect tables."""
        return self.fitted.model(self.final_lam)


def regularized_method_name() -> Column:
    """Return a `method` column with the name of the regularized model that has `n_effects` effects."""
    return F.element_at(
        F.lit(list(REGULARIZED_METHODS.values())), F.col("n_effects")
    ).alias("method")


def get_training_curves(sweep_result: Sweep) -> DataFrame:
    """Return the training RMSE of each tuned `method` at each `lam` in the grid search."""
    search_errors_df = sweep_result.errors.filter("searching AND part = 'train'")
    return search_errors_df.select(
        regularized_method_name(), "lam", F.col("rmse").alias("train_rmse")
    )


def compare_models(
    splits: Splits, lam_grid: Sequence[float] = LAM_GRID
) -> ModelComparison:
    """Fit all nine models on train, score them on test, and score the last one on validation.

    Steps 1 to 5 add unregularized effects one at a time, step 6 regularizes the movie effect with a fixed lam,
    and steps 7 to 9 select lam by training error from `lam_grid`, which starts at 0.

    If a hold-out set contains a group that a model has not seen, that model's `rmse` is null rather than
    computed over fewer rows than for the other models.
    """
    sweep_result = sweep(
        splits.train, lam_grid, test=splits.test, validation=splits.validation
    )
    selected_lams = {1: DEFAULT_LAM, **sweep_result.lams_by_training_error()}
    steps = [
        *(
            (method, "test", n_effects, 0.0)
            for n_effects, method in UNREGULARIZED_METHODS.items()
        ),
        *(
            (method, "test", n_effects, selected_lams[n_effects])
            for n_effects, method in REGULARIZED_METHODS.items()
        ),
        ("validation", "validation", 4, selected_lams[4]),
    ]
    step_records = (
        {
            "step": step,
            "method": method,
            "part": split_name,
            "n_effects": n_effects,
            "lam": lam,
        }
        for step, (method, split_name, n_effects, lam) in enumerate(steps, start=1)
    )
    steps_df = create_literal_table(splits.train.sparkSession, step_records)
    errors_df = union_all(
        [
            sweep_result.simple_errors("test", [0.0, DEFAULT_LAM]),
            sweep_result.errors.filter("NOT searching"),
        ]
    )
    leaderboard_df = steps_df.join(
        errors_df.filter("n_unseen = 0"), ["part", "n_effects", "lam"], "left"
    )
    return ModelComparison(
        leaderboard_df.select("step", "method", "lam", "rmse").orderBy("step"),
        sweep_result,
        selected_lams[4],
    )
