"""Feature screening: evaluate each candidate feature as an additional effect on top of a fitted model."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.errors import root_mean_square
from halfstar.functions.times import epoch_to_local_date, hour_of_day, week_start
from halfstar.models.effects import EffectModel, shrunk_mean
from halfstar.operators.lookup import Dimension, attach
from halfstar.operators.reshape import explode_variants, create_literal_table

_GROUP_KEYS = ("candidate", "label", "number", "owner")


class Feature(NamedTuple):
    """A feature's grouping key: any combination of a string `label`, an integer `number` and an `owner` ID."""

    label: Column | None = None
    number: Column | None = None
    owner: Column | None = None


def standard_features() -> dict[str, Feature]:
    """Return candidate features derived from the catalog's `released` and `genres` and the UTC rating time."""
    date = epoch_to_local_date()
    return {
        "released": Feature(label=F.col("released")),
        "genres": Feature(label=F.col("genres")),
        "month": Feature(number=F.month(date)),
        "weekday": Feature(number=F.weekday(date)),
        "hour": Feature(number=hour_of_day()),
        "week": Feature(number=F.unix_date(week_start())),
        "movie_age": Feature(number=F.year(date) - F.col("released").cast("int")),
        "user_day": Feature(number=F.unix_date(date), owner=F.col("user_id")),
    }


def screen_features(
    model: EffectModel,
    train: DataFrame,
    probe: DataFrame,
    features: Mapping[str, Feature],
) -> DataFrame:
    """Fit each feature independently on the model's residuals in a single pass, and evaluate on `probe`.

    Returns one row per `feature` with `n_groups`, the RMS of its effect over the training rows (`effect_rms`),
    and the holdout error with the feature (`probe_rmse`) and without it (`baseline_rmse`).
    """
    group_keys = explode_variants(
        {
            "candidate": feature_id,
            "label": F.lit(feature.label).cast("string"),
            "number": F.lit(feature.number).cast("bigint"),
            "owner": F.lit(feature.owner).cast("bigint"),
        }
        for feature_id, feature in enumerate(features.values())
    )
    train, probe = (
        model.with_residual(df).select("residual", group_keys) for df in (train, probe)
    )
    effects = Dimension.store(
        train.groupBy(*_GROUP_KEYS).agg(
            F.count("*").alias("n"), shrunk_mean("residual", model.lam).alias("effect")
        ),
        *_GROUP_KEYS,
    )
    effect_sizes = effects.frame.groupBy("candidate").agg(
        F.count("*").alias("n_groups"),
        F.expr("sqrt(sum(n * effect * effect) / sum(n)) AS effect_rms"),
    )
    errors = (
        attach(probe, effects.select("effect"))
        .groupBy("candidate")
        .agg(
            root_mean_square(F.expr("residual - coalesce(effect, 0D)")).alias(
                "probe_rmse"
            ),
            root_mean_square(F.col("residual")).alias("baseline_rmse"),
        )
    )
    names_df = create_literal_table(
        model.spark,
        ({"candidate": i, "feature": name} for i, name in enumerate(features)),
    )
    report = names_df.join(effect_sizes, "candidate", "left").join(
        errors, "candidate", "left"
    )
    return report.fillna({"n_groups": 0}).drop("candidate")
