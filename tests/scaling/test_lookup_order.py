from halfstar import settings
from halfstar.functions.vectors import elementwise
from halfstar.operators.lookup import Dimension, attach
from tests.support import (
    force_large_table_plans,
    assert_same_rows,
    session_options,
    get_shuffle_write_bytes,
)


def test_broadcast_dimension_columns_are_not_shuffled_for_large_dimension_join(spark):
    n_rows = 20_000
    facts = spark.range(n_rows).selectExpr("id AS user_id", "id % 2000 AS movie_id")
    movies = (
        spark.range(2000)
        .toDF("movie_id")
        .withColumn("vector", elementwise("xxhash64(movie_id, {i})", 8))
    )
    users = facts.selectExpr("user_id", "user_id % 2 AS parity")
    dimensions = Dimension.store(movies, "movie_id"), Dimension.store(users, "user_id")
    with force_large_table_plans(spark, group_rows=250_000), session_options(
        spark, {settings.BROADCAST_BYTES: dimensions[0].n_bytes}
    ):
        bytes_before = get_shuffle_write_bytes(spark)
        actual = attach(facts, *dimensions).toArrow()
        assert get_shuffle_write_bytes(spark) - bytes_before < 30 * n_rows
    assert_same_rows(actual, attach(facts, *dimensions))
