from halfstar.models.effects import fit_effects
from tests.support import (
    force_large_table_plans,
    assert_same_rows,
    get_shuffle_write_bytes,
)


def test_skew_detection_does_not_aggregate_user_movie_pairs(spark):
    ratings = spark.range(20_000).selectExpr(
        "id % 199 AS user_id", "id % 211 AS movie_id", "id % 5D AS rating"
    )
    baseline = fit_effects(ratings)
    with force_large_table_plans(spark, group_rows=250_000):
        bytes_before = get_shuffle_write_bytes(spark)
        cells = baseline.residual_cells(ratings)
        assert get_shuffle_write_bytes(spark) - bytes_before < 20_000
    assert_same_rows(cells, baseline.residual_cells(ratings))
