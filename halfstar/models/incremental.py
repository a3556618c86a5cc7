"""Incremental updates of a persisted movie and user effect model, equivalent to a full refit.

New ratings change the global mean, and therefore every effect. Writing a movie's effect as

    pull - mean * weight,   pull = total / (n + lam),   weight = n / (n + lam)

separates the mean from the parts that depend only on the movie's own ratings. The model stores the sums of
`pull` and `weight` over each user's ratings, so a batch only has to adjust those sums for the movies it contains.

Every release contains a full model snapshot with these sums, plus the event ids and user-movie aggregates of
its own batch. Aggregates from previous batches are scanned for the changed movies, but are never rewritten.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.models.effects import (
    DEFAULT_LAM,
    EffectModel,
    get_global_mean,
    aggregate_by_user_movie,
)
from halfstar.operators.lookup import Dimension, attach
from halfstar.operators.reshape import union_all
from halfstar.sources.releases import (
    Release,
    get_current_release,
    is_published,
    publish,
    list_published_releases,
)
from halfstar.sources.scratch import materialize_observing


def initialize_model(
    ratings_df: DataFrame, model_dir: str, lam: float = DEFAULT_LAM
) -> None:
    """Fit the initial model and publish it to `model_dir`, which must not hold a model yet. Ratings must be finite."""
    spark = ratings_df.sparkSession
    if is_published(spark, model_dir):
        raise FileExistsError(f"{model_dir} already holds a model")
    with publish(spark, model_dir) as release:
        _write_updated_model(
            ratings_df, spark.range(0).toDF("event_id"), [], release, lam
        )


def refresh_model(events_df: DataFrame, model_dir: str) -> None:
    """Update the persisted model with the events it has not processed yet. Ratings must be finite."""
    spark = events_df.sparkSession
    lam = get_current_release(spark, model_dir).read("model/header").first().lam
    prior_releases = list_published_releases(spark, model_dir)
    processed_ids_df = spark.read.schema("event_id BIGINT").parquet(
        *(prior.path("event_ids") for prior in prior_releases)
    )
    deduplicated_df = events_df.select(
        "event_id", "user_id", "movie_id", "rating"
    ).distinct()
    new_events_df, metrics = materialize_observing(
        deduplicated_df.join(processed_ids_df, "event_id", "left_anti"), n=F.count("*")
    )
    if metrics["n"]:
        with publish(spark, model_dir, replaces=False) as release:
            _write_updated_model(
                new_events_df,
                new_events_df.select("event_id"),
                prior_releases,
                release,
                lam,
            )


def _sum_by(key: str, dfs: list[DataFrame]) -> DataFrame:
    union_df = union_all(dfs)
    return union_df.groupBy(key).agg(
        *(F.sum(column).alias(column) for column in union_df.columns if column != key)
    )


def _write_updated_model(
    ratings_df: DataFrame,
    event_ids_df: DataFrame,
    prior_releases: list[Release],
    release: Release,
    lam: float,
) -> None:
    """Merge `ratings_df` into the latest model in `prior_releases` and write the result to `release`."""
    spark = release.spark
    batch_df = release.write_all(
        {"tallies": aggregate_by_user_movie(ratings_df), "event_ids": event_ids_df}
    )["tallies"]

    movie_dfs = [
        batch_df.selectExpr(
            "movie_id",
            "n",
            "total",
            "bigint(NULL) AS old_n",
            "double(NULL) AS old_total",
        )
    ]
    if prior_releases:
        prior_movies_df = prior_releases[-1].read("model/movie_id")
        movie_dfs.append(
            prior_movies_df.selectExpr(
                "movie_id", "n", "total", "n AS old_n", "total AS old_total"
            )
        )
    is_changed = F.col("n") > F.col("old_n")
    movie_dim = Dimension.store(
        _sum_by("movie_id", movie_dfs),
        "movie_id",
        n=F.sum("n"),
        total=F.sum("total"),
        n_changed=F.count_if(is_changed),
    )
    pull, weight = (F.col(name) / (F.col("n") + lam) for name in ("total", "n"))
    old_pull, old_weight = (
        F.col(name) / (F.col("old_n") + lam) for name in ("old_total", "old_n")
    )

    weighted_exprs = ("n * pull AS pull", "n * weight AS weight")
    current_dim = movie_dim.select(pull.alias("pull"), weight.alias("weight"))
    user_dfs = [
        attach(batch_df, current_dim).selectExpr(
            "user_id", "n", "total", *weighted_exprs
        )
    ]
    if prior_releases:
        delta_dim = movie_dim.subset(
            is_changed, n_rows=movie_dim.totals["n_changed"]
        ).select((pull - old_pull).alias("pull"), (weight - old_weight).alias("weight"))
        prior_batches_df = spark.read.schema(batch_df.schema).parquet(
            *(prior.path("tallies") for prior in prior_releases)
        )
        user_dfs.append(
            attach(prior_batches_df, delta_dim, how="inner").selectExpr(
                "user_id", *weighted_exprs
            )
        )
        user_dfs.append(prior_releases[-1].read("model/user_id").drop("effect"))
    user_dim = Dimension.store(_sum_by("user_id", user_dfs), "user_id")

    mean = get_global_mean(movie_dim)
    user_residual = (
        F.col("total") - F.col("pull") - F.lit(mean) * (F.col("n") - F.col("weight"))
    )
    effects = {
        "movie_id": movie_dim.select(
            "n", "total", (pull - F.lit(mean) * weight).alias("effect")
        ),
        "user_id": user_dim.select(
            "n",
            "total",
            "pull",
            "weight",
            (user_residual / (F.col("n") + lam)).alias("effect"),
        ),
    }
    EffectModel(spark, mean, movie_dim.totals["n"] or 0, float(lam), effects).save(
        release
    )
