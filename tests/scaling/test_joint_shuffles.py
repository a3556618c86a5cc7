from halfstar.models import joint
from halfstar.models.effects import fit_effects_from_aggregates, aggregate_by_user_movie
from halfstar.operators.lookup import RepeatedLookup
from halfstar.sources.scratch import materialize
from tests.support import (
    force_large_table_plans,
    assert_same_rows,
    session_options,
    get_shuffle_write_bytes,
)


def test_als_iteration_does_not_shuffle_partial_sums_per_id_and_partition(spark):
    n_rows = 40_000
    ratings = spark.range(n_rows).selectExpr(
        "id DIV 40 AS user_id", "id % 40 AS movie_id", "abs(hash(id) % 5D) AS rating"
    )
    aggregates = materialize(aggregate_by_user_movie(ratings))
    initial_model = fit_effects_from_aggregates(aggregates, ["movie_id"])
    many_partitions = session_options(spark, {"spark.sql.shuffle.partitions": 24})
    with force_large_table_plans(
        spark, group_rows=250_000
    ), many_partitions, RepeatedLookup(aggregates) as lookup:
        joint._run_alternating_least_squares(lookup, initial_model, 0.001)
        bytes_before = get_shuffle_write_bytes(spark)
        actual = joint._run_alternating_least_squares(lookup, initial_model, 0.001)
        assert get_shuffle_write_bytes(spark) - bytes_before < 4 * n_rows
    assert_same_rows(actual.to_table(), joint.fit_jointly(ratings).to_table())
