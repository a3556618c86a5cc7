import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from halfstar.operators.lookup import Dimension
from halfstar.operators.unseen import top_k_unseen

PAIR_SCHEMA = "user_id BIGINT, movie_id BIGINT"


def test_top_k_unseen_returns_remaining_movies_when_top_ranked_are_seen(
    spark, either_route
):
    seen_by_user = {
        1: range(95),
        2: range(100),
        3: range(0, 100, 2),
        4: [99, 99, 500],
        5: [*range(3, 60), 61],
    }
    seen_df = spark.createDataFrame(
        [(user, movie) for user in seen_by_user for movie in seen_by_user[user]],
        PAIR_SCHEMA,
    )
    users = Dimension.store(
        seen_df.groupBy("user_id").agg(F.count("*").alias("n_seen")), "user_id"
    )
    expected = [
        (user, position, movie)
        for user in seen_by_user
        for position, movie in enumerate(
            sorted(set(range(100)) - set(seen_by_user[user]))[:10], start=1
        )
    ]
    assert (
        sorted(
            top_k_unseen(
                users, seen_df, spark.range(100).toDF("movie_id"), ["movie_id"], 10
            ).collect()
        )
        == expected
    )
