"""Data profiling with fixed-size sketches, for datasets where exact aggregation would shuffle too much data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.times import epoch_to_local_date
from halfstar.models.effects import fit_effects
from halfstar.plans.inputs import with_effect_terms
from halfstar.sources.tables import read_valid_ratings, read_table

# 2^14 registers give a standard error of 0.8%.
_HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1000
_PERCENTILES = (5, 25, 50, 75, 95)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users and movies per month, per year and overall.

    The ratings are scanned once to build monthly HyperLogLog sketches, which are merged for longer periods.
    """
    date = epoch_to_local_date()
    sketch_columns = {"est_users": "user_id", "est_movies": "movie_id"}
    monthly_sketches = (
        read_table(spark, data_dir, "ratings")
        .groupBy(F.year(date).alias("year"), F.month(date).alias("month"))
        .agg(
            F.count("*").alias("n_rows"),
            *(
                F.hll_sketch_agg(key, _HLL_PRECISION).alias(name)
                for name, key in sketch_columns.items()
            ),
        )
    )
    period_labels = F.array(
        F.format_string("%04d-%02d", "year", "month"),
        F.format_string("%04d", "year"),
        F.lit("all"),
    )
    periods = F.when(F.col("year").isNull(), F.lit(["unknown", "all"])).otherwise(
        period_labels
    )
    return (
        monthly_sketches.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in sketch_columns
            ),
        )
    )


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the baseline model's residuals for each release year."""
    train = read_valid_ratings(spark, data_dir)
    (enriched_train,) = with_effect_terms(spark, data_dir, train)
    quantiles = F.percentile_approx(
        "residual", [percent / 100 for percent in _PERCENTILES], _PERCENTILE_ACCURACY
    )
    return (
        fit_effects(train)
        .with_residual(enriched_train)
        .groupBy("released")
        .agg(F.count("*").alias("n"), quantiles.alias("quantiles"))
        .select(
            "released",
            "n",
            *(
                F.col("quantiles")[i].alias(f"p{p:02d}")
                for i, p in enumerate(_PERCENTILES)
            ),
        )
    )


def approx_most_rated(
    spark: SparkSession, data_dir: str, min_share: float = 0.0015
) -> DataFrame:
    """Find the movies that account for at least `min_share` of all rows, without counting every movie.

    A frequent-items sketch returns at most 1.5 / `min_share` candidates, with no false negatives.
    Only those candidates are then counted, so `est_n` is exact.
    """
    ratings = read_table(spark, data_dir, "ratings").select("movie_id")
    frequent_items = ratings.freqItems(["movie_id"], min_share / 1.5)
    candidates = frequent_items.select(
        F.explode("movie_id_freqItems").alias("movie_id")
    )
    return (
        ratings.join(F.broadcast(candidates), "movie_id", "left_semi")
        .groupBy("movie_id")
        .agg(
            F.count("*").alias("est_n"),
            F.lit(ratings.count()).cast("bigint").alias("n_total"),
        )
        .filter(F.col("est_n") >= min_share * F.col("n_total"))
    )
