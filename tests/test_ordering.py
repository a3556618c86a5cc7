from fractions import Fraction

import numpy as np
import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from halfstar.operators.ordering import (
    exact_quantiles,
    flag_best,
    top_k_per_group,
    with_position,
    with_running_total,
)
from tests.support import get_physical_plan, session_options

NO_COALESCE_OPTIONS = {
    "spark.sql.shuffle.partitions": 7,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_running_totals_continue_across_range_partitions(spark):
    df = spark.range(500).selectExpr("id", "if(id % 2 = 0, 0, id % 11) AS value")
    with session_options(spark, NO_COALESCE_OPTIONS):
        result = with_running_total(df, [F.desc("value"), "id"], F.col("id"), "upto")
        assert "SinglePartition" not in get_physical_plan(result)
        sorted_pdf = result.toPandas().sort_values(
            ["value", "id"], ascending=[False, True]
        )
    assert sorted_pdf.upto.tolist() == sorted_pdf.id.cumsum().tolist()


@pytest.mark.parametrize("n", [0, 1, 3])
def test_positions_with_fewer_rows_than_partitions(spark, n):
    with session_options(spark, NO_COALESCE_OPTIONS):
        assert sorted(with_position(spark.range(n), ["id"]).collect()) == [
            (i, i + 1) for i in range(n)
        ]


def test_top_k_applies_group_limit_before_shuffle(spark):
    top_df = top_k_per_group(
        spark.range(100).withColumn("group", F.col("id") % 2),
        ["group"],
        [F.desc("id")],
        2,
    )
    assert sorted(top_df.collect()) == [(96, 0, 2), (97, 1, 2), (98, 0, 1), (99, 1, 1)]
    assert any(
        "WindowGroupLimit" in line and "Partial" in line
        for line in get_physical_plan(top_df).splitlines()
    )


def test_flag_best_flags_no_rows_when_all_metrics_are_null(spark):
    grid_df = spark.createDataFrame([(1, None), (2, None)], "lam INT, rmse DOUBLE")
    assert [row.is_best for row in flag_best(grid_df, "rmse", "lam").collect()] == [
        False,
        False,
    ]


@given(st.lists(st.integers(-20, 20).map(lambda n: n / 4), min_size=1, max_size=30))
@example([0.5, 1.0, 1.0, 2.0, 3.5, 4.0, 4.5, 5.0])
def test_quantiles_interpolate_linearly(spark, either_route, values):
    df = spark.createDataFrame([(value,) for value in values], "rating DOUBLE")
    quantiles = exact_quantiles(
        df, "rating", [Fraction(quartile, 4) for quartile in range(5)]
    )
    assert quantiles == pytest.approx(np.quantile(values, [0, 0.25, 0.5, 0.75, 1]))
