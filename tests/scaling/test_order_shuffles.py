import numpy as np

from halfstar import settings
from halfstar.models.orders import evaluate_effect_orders
from tests.support import (
    force_large_table_plans,
    session_options,
    get_shuffle_write_bytes,
)


def test_fits_all_effect_orders_without_shuffling_ratings_at_every_depth(spark):
    n_rows = 30_000
    cardinalities = {"movie_id": 300, "user_id": 400, "released": 5, "month": 3}
    terms = (
        f"pmod(xxhash64(id, '{term}'), {size}) AS {term}"
        for term, size in cardinalities.items()
    )
    ratings = spark.range(n_rows + 100).selectExpr(
        "id", *terms, "pmod(xxhash64(id), 10) / 2 AS rating"
    )
    ratings = ratings.replace(1, None, ["released", "month"])
    with force_large_table_plans(spark, group_rows=n_rows), session_options(
        spark, {settings.BROADCAST_BYTES: 2000}
    ):
        bytes_before = get_shuffle_write_bytes(spark)
        actual = evaluate_effect_orders(
            ratings.where(f"id < {n_rows}"), ratings.where(f"id >= {n_rows}")
        ).collect()
        assert get_shuffle_write_bytes(spark) - bytes_before < 70 * n_rows

    pdf = ratings.toPandas().fillna(-1)
    is_train = pdf.id < n_rows
    assert len({row.effect_order for row in actual}) == 24
    for order, *errors in actual:
        residual = pdf.rating - pdf.rating[is_train].mean()
        for term in order.split(","):
            groups = residual[is_train].groupby(pdf[term])
            residual -= pdf[term].map(groups.sum() / (groups.size() + 3)).fillna(0)
        expected = [
            np.sqrt((residual[mask] ** 2).mean()) for mask in (is_train, ~is_train)
        ]
        np.testing.assert_allclose(errors, expected, rtol=1e-11)
