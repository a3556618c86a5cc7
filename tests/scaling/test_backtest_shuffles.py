from pyspark.sql import functions as F

from halfstar.models.folds import backtest
from tests.support import (
    force_large_table_plans,
    assert_same_rows,
    session_options,
    get_shuffle_write_bytes,
)


def test_backtest_does_not_shuffle_ratings_once_per_later_period(spark):
    n_rows = 20_000
    cardinalities = {"user_id": 500, "movie_id": 300, "period": 12, "rating": 5.0}
    ratings = spark.range(n_rows).select(
        *(
            F.pmod(F.xxhash64("id", F.lit(key)), n).alias(key)
            for key, n in cardinalities.items()
        )
    )
    shuffle_options = {
        "spark.sql.shuffle.partitions": 16,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with force_large_table_plans(spark, group_rows=250_000), session_options(
        spark, shuffle_options
    ):
        bytes_before = get_shuffle_write_bytes(spark)
        actual = backtest(ratings, F.col("period").cast("int")).toArrow()
        assert get_shuffle_write_bytes(spark) - bytes_before < 170 * n_rows
    assert actual.num_rows == 11
    assert_same_rows(actual, backtest(ratings, F.col("period").cast("int")))
