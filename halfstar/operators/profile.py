"""Descriptive statistics of a rating table."""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from halfstar.functions.stars import finite_rating
from halfstar.operators.lookup import aggregate_by_key
from halfstar.operators.reshape import explode_variants, union_all
from halfstar.sources.tables import USER_MOVIE_KEY


def mean_rating() -> Column:
    """Return an aggregate expression for the mean of the finite ratings, aliased as `mean_rating`."""
    return F.avg(finite_rating()).alias("mean_rating")


def compute_summary_stats(ratings: DataFrame) -> DataFrame:
    """Return one row with row and distinct counts, 0/3/5-star statistics, the mean rating and the matrix density."""
    aggregates = {
        "n_rows": F.count("*"),
        "n_rated": F.count(finite_rating()),
        "n_zero": F.count_if(F.col("rating") == 0),
        "n_three": F.count_if(F.col("rating") == 3),
        "n_five": F.count_if(F.col("rating") == 5),
        "total": F.sum(finite_rating()),
    }

    def aggregate_per_user(df: DataFrame) -> DataFrame:
        per_pair = df.groupBy(*USER_MOVIE_KEY).agg(
            *(expr.alias(name) for name, expr in aggregates.items())
        )
        sums = (F.sum(name).alias(name) for name in aggregates)
        return per_pair.groupBy("user_id").agg(
            *sums, F.count("*").alias("n_pairs"), F.lit(1).alias("n_users")
        )

    movies = ratings.select("movie_id").distinct().select(F.lit(1).alias("n_movies"))
    partials = union_all(
        [
            aggregate_by_key(ratings, "user_id", aggregate_per_user).drop("user_id"),
            movies,
        ]
    )
    totals = partials.agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in partials.columns)
    )
    return totals.selectExpr(
        "n_rows",
        "n_rated",
        "n_zero",
        "n_three",
        "try_divide(n_five, n_rated) AS share_five",
        "try_divide(total, n_rated) AS mean_rating",
        "n_movies",
        "n_users",
        "n_pairs",
        "try_divide(n_pairs, double(n_users) * n_movies) AS density",
    )


def count_by_columns(ratings: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows (`n`) per value of each of `columns` in a single pass. `section` names the grouping column."""
    grouping_column = F.coalesce(
        *(F.when(F.grouping(name) == 0, name) for name in columns)
    )
    grouped = ratings.groupingSets([[name] for name in columns], *columns)
    return grouped.agg(
        grouping_column.alias("section"), F.count("*").alias("n")
    ).select("section", *columns, "n")


def summary_stats_from_counts(counts: DataFrame) -> DataFrame:
    """Derive one row of summary statistics from the output of `count_by_columns` for rating, movie and user."""

    def count_where(condition: str) -> str:
        return f"coalesce(sum(n) FILTER (WHERE section = 'rating' AND {condition}), 0)"

    return counts.selectExpr(
        f"{count_where('true')} AS n_rows",
        f"{count_where('rating = 0')} AS n_zero",
        f"{count_where('rating = 3')} AS n_three",
        f"try_divide({count_where('rating = 5')}, {count_where('true')}) AS share_five",
        "count_if(section = 'movie_id') AS n_movies",
        "count_if(section = 'user_id') AS n_users",
    )


def compute_cube_counts(ratings: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows (`n`) and distinct users (`n_users`) for every grouping set of `columns`, labeled by `dims`.

    Ratings are pre-aggregated to one row per user and combination of values. The data then stays partitioned
    by user, so the distinct count does not shuffle a copy of the table per grouping set.
    """
    subsets = [
        subset
        for size in range(len(columns) + 1)
        for subset in itertools.combinations(columns, size)
    ]
    variants = explode_variants(
        {
            "subset": subset_id,
            **{name: F.when(F.lit(name in subset), F.col(name)) for name in columns},
        }
        for subset_id, subset in enumerate(subsets)
    )
    dims = F.lit([",".join(subset) or "all" for subset in subsets])[F.col("subset")]

    def aggregate_per_user(df: DataFrame) -> DataFrame:
        cells = (
            df.groupBy("user_id", *columns)
            .agg(F.count("*").alias("n"))
            .select("user_id", "n", variants)
        )
        return cells.groupBy("user_id", "subset", *columns).agg(F.sum("n").alias("n"))

    return (
        aggregate_by_key(ratings, "user_id", aggregate_per_user)
        .groupBy("subset", *columns)
        .agg(F.sum("n").alias("n"), F.count("*").alias("n_users"))
        .select(dims.alias("dims"), *columns, "n", "n_users")
    )


def compute_long_tail_bands(ratings: DataFrame, n_bands: int = 100) -> DataFrame:
    """Split movies and users into equal-sized bands by descending rating count, and total each band's ratings.

    This avoids a global sort of the ids. Ids with the same count occupy a contiguous range of ranks, and N ratings
    allow fewer than sqrt(2N) distinct counts, so the ranges form a small table that is split at the band boundaries.
    """
    count_histogram = union_all(
        ratings.groupBy(f"{side}_id")
        .count()
        .groupBy(F.lit(side).alias("side"), "count")
        .agg(F.count("*").alias("length"))
        for side in ("movie", "user")
    )
    by_side = Window.partitionBy("side")

    def first_rank(band: str) -> str:
        return f"(({band}) * n_side + {n_bands - 1}) DIV {n_bands}"

    spanned_bands = (
        f"sequence(start * {n_bands} DIV n_side, (stop - 1) * {n_bands} DIV n_side)"
    )
    overlap = (
        f"least(stop, {first_rank('band + 1')}) - greatest(start, {first_rank('band')})"
    )
    bands = (
        count_histogram.withColumn("n_side", F.sum("length").over(by_side))
        .withColumn("stop", F.sum("length").over(by_side.orderBy(F.desc("count"))))
        .withColumn("start", F.col("stop") - F.col("length"))
        .withColumn("band", F.explode(F.expr(spanned_bands)))
        .withColumn("n_ids", F.expr(overlap))
        .filter("n_ids > 0")
        .groupBy("side", F.expr("int(band + 1) AS band"))
        .agg(
            F.sum("n_ids").alias("n_ids"),
            F.expr("sum(n_ids * count) AS n_ratings"),
            F.min("count").alias("min_count"),
            F.max("count").alias("max_count"),
        )
    )
    share = F.sum("n_ratings").over(by_side.orderBy("band")) / F.sum("n_ratings").over(
        by_side
    )
    return bands.withColumn("cumulative_share", share)
