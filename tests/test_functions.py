import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from halfstar.functions.errors import min_by_error, mae, rmse
from halfstar.functions.stars import clip_to_scale, finite_rating, classify_rating
from halfstar.functions.times import (
    epoch_to_local_date,
    hour_of_day,
    month_name,
    week_start,
)
from halfstar.functions.titles import parse_genres, release_year, suffix_year
from halfstar.functions.vectors import l2_normalize
from tests.support import session_options

FEBRUARY_2000 = 949_363_200


def evaluate(spark, schema, values, expression):
    return [
        row[0]
        for row in spark.createDataFrame([(value,) for value in values], schema)
        .select(expression)
        .collect()
    ]


def test_parses_release_year_from_first_digits_or_suffix(spark):
    titles = [
        "Lamps (1995)",
        "2140: Tram (1968)",
        "31000 Steps (2000)  ",
        "Range (1999-2001)",
        "(1990) ",
        "",
        None,
    ]
    first_digits = ["1995", "2140", "3100", "1999", "1990", None, None]
    assert evaluate(spark, "title STRING", titles, release_year()) == first_digits
    assert evaluate(spark, "title STRING", titles, suffix_year()) == [
        "1995",
        "1968",
        "2000",
        None,
        None,
        None,
        None,
    ]


def test_genres_are_trimmed_distinct_and_case_sensitive(spark):
    raw_genres = [" Drama | drama |Drama|", "| |", "Film Noir|\tWar", None]
    expected = [["Drama", "drama"], [], ["Film Noir", "\tWar"], None]
    assert evaluate(spark, "genres STRING", raw_genres, parse_genres()) == expected


@pytest.mark.parametrize(
    "session_zone", ["UTC", "America/New_York", "Pacific/Kiritimati"]
)
def test_month_name_uses_requested_time_zone_not_session_time_zone(spark, session_zone):
    timestamps = [FEBRUARY_2000 - 1, FEBRUARY_2000, 0, -1, None]
    with session_options(spark, {"spark.sql.session.timeZone": session_zone}):
        utc_months = evaluate(spark, "ts_epoch BIGINT", timestamps, month_name())
        new_york_months = evaluate(
            spark,
            "ts_epoch BIGINT",
            timestamps,
            month_name(time_zone="America/New_York"),
        )
    assert utc_months == ["January", "February", "January", "December", None]
    assert new_york_months == ["January", "January", "December", "December", None]


def test_week_start_and_hour_of_day_handle_pre_epoch_timestamps(spark):
    assert evaluate(spark, "ts_epoch BIGINT", [-1, 4 * 86_400], week_start()) == [
        date(1969, 12, 29),
        date(1970, 1, 5),
    ]
    assert evaluate(spark, "ts_epoch BIGINT", [-1, 3600], hour_of_day()) == [23, 1]


def test_out_of_range_timestamp_returns_null(spark):
    assert evaluate(
        spark, "ts_epoch BIGINT", [2**62, -(2**62)], epoch_to_local_date()
    ) == [None, None]


def test_classifies_ratings_and_nulls_non_finite_values(spark):
    ratings = [3.0, 0.5, 0.0, math.inf, math.nan, None]
    expected_categories = [
        "whole",
        "half",
        "off_scale",
        "off_scale",
        "missing",
        "missing",
    ]
    assert (
        evaluate(spark, "rating DOUBLE", ratings, classify_rating())
        == expected_categories
    )
    assert evaluate(spark, "rating DOUBLE", ratings, finite_rating()) == [
        3.0,
        0.5,
        0.0,
        None,
        None,
        None,
    ]


def test_clip_to_scale_preserves_nulls(spark):
    assert evaluate(
        spark, "pred DOUBLE", [0.1, 3.3, 9.0, None], clip_to_scale(F.col("pred"))
    ) == [0.5, 3.3, 5.0, None]


def test_error_metrics_ignore_null_predictions(spark):
    df = spark.createDataFrame(
        [(4.0, 1.0), (1.0, 5.0), (2.0, None)], "rating DOUBLE, pred DOUBLE"
    )
    assert tuple(
        df.agg(rmse(F.col("pred")), mae(F.col("pred"))).first()
    ) == pytest.approx((math.sqrt(12.5), 3.5))


def test_min_by_error_ignores_nulls_and_breaks_ties_by_smallest_value(spark):
    curve = spark.createDataFrame(
        [(0.0, None), (2.0, 0.7), (1.0, 0.7 + 1e-15), (0.5, 0.8)],
        "lam DOUBLE, rmse DOUBLE",
    )
    assert curve.agg(min_by_error("rmse", "lam")).first()[0].lam == 1.0


def test_l2_normalize_scales_to_unit_length_and_preserves_zero_vector(spark):
    assert evaluate(
        spark, "v ARRAY<DOUBLE>", [[3.0, 4.0], [0.0, 0.0]], l2_normalize("v", 2)
    ) == [[0.6, 0.8], [0.0, 0.0]]
