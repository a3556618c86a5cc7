from halfstar.models.effects import ALL_TERMS, fit_effects
from tests.support import (
    force_large_table_plans,
    assert_same_rows,
    get_shuffle_write_bytes,
)


def test_calendar_effects_fit_does_not_shuffle_full_rows_through_both_lookups(spark):
    n_rows = 60_000
    cardinalities = {"user_id": 1000, "movie_id": 200, "month": 12, "rating": "5D"}
    columns = (
        f"pmod(hash(id, '{name}'), {size}) AS {name}"
        for name, size in cardinalities.items()
    )
    ratings = (
        spark.range(n_rows)
        .selectExpr(*columns)
        .selectExpr("*", "nullif(movie_id % 7, 0) AS released")
    )
    with force_large_table_plans(spark, group_rows=250_000):
        bytes_before = get_shuffle_write_bytes(spark)
        actual = fit_effects(ratings, ALL_TERMS)
        assert get_shuffle_write_bytes(spark) - bytes_before < 30 * n_rows
    assert_same_rows(actual.to_table(), fit_effects(ratings, ALL_TERMS).to_table())
