"""Per-user top-k selection from a global movie ranking, excluding movies the user has already rated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.operators.lookup import Dimension, attach
from halfstar.operators.ordering import SortOrder, top_k_per_group, with_position


def top_k_unseen(
    users: Dimension, seen: DataFrame, movies: DataFrame, order: SortOrder, k: int
) -> DataFrame:
    """Return each user's top `k` movies by `order`, excluding those the user has in `seen`.

    `users` must provide `n_seen`, an upper bound on each user's number of distinct movies in `seen`.
    The result has `user_id`, `position` and the columns of `movies`.

    This avoids a cross join of users and movies. Each of a user's first `k` unseen ranks is at most `k`
    positions after the start or after a seen rank, and seen ranks beyond `n_seen + k` cannot affect the result.
    The cost is therefore proportional to the number of ratings, however many top movies a user has seen.
    """
    ranking = Dimension.store(with_position(movies, order, "rank"), "movie_id")
    seen_ranks = attach(
        seen.select("user_id", "movie_id"), ranking.select("rank"), users, how="inner"
    )
    start_ranks = (
        seen_ranks.filter(F.col("rank") <= F.col("n_seen") + k)
        .select("user_id", "rank")
        .unionByName(users.frame.select("user_id", F.lit(0).alias("rank")))
    )
    unseen_ranks = (
        start_ranks.withColumn("step", F.explode(F.lit(list(range(k + 1)))))
        .groupBy("user_id", (F.col("rank") + F.col("step")).alias("rank"))
        .agg(F.min("step").alias("step"))
        .filter("step > 0")
    )
    top_ranks = top_k_per_group(unseen_ranks, ["user_id"], ["rank"], k)
    return attach(top_ranks, ranking.keyed_by("rank"), how="inner").select(
        "user_id", "position", *movies.columns
    )
