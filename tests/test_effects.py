"""Tests for the effect models. Most use eight ratings whose expected effects are hand-computed fractions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from halfstar import plans
from halfstar.functions.errors import rmse
from halfstar.models.effects import ALL_TERMS, EffectModel, fit_effects
from halfstar.models.sweep import sweep
from halfstar.operators.enrich import release_years, with_year_and_month
from halfstar.sources.releases import publish
from tests.support import RATING_SCHEMA, assert_same_rows, read_valid_ratings

JANUARY = 947_894_400
FEBRUARY = 950_572_800
MARCH = 953_078_400
FEBRUARY_START = 949_363_200
TITLES = [
    (10, "Harbor Lamps (1995)"),
    (20, "Paper Kites (1995)"),
    (30, "2001: A Long Trip (1968)"),
    (40, "Untitled"),
]
TRAIN = [
    (1, 10, 5.0, JANUARY),
    (1, 20, 3.0, FEBRUARY_START),
    (1, 30, 4.0, FEBRUARY_START - 1),
    (2, 10, 4.0, FEBRUARY),
    (2, 20, 2.0, JANUARY),
    (2, 40, 1.0, FEBRUARY),
    (3, 10, 4.5, JANUARY),
    (3, 30, 4.5, FEBRUARY),
]
TEST = [(1, 40, 2.0, JANUARY), (2, 30, 3.5, FEBRUARY), (3, 20, 3.0, JANUARY)]
EXPECTED_EFFECTS = {
    0: {
        "movie_id": {10: 1, 20: -1, 30: 3 / 4, 40: -5 / 2},
        "user_id": {1: 1 / 4, 2: -1 / 3, 3: 1 / 8},
        "released": {"1995": 1 / 120, "2001": -3 / 16, None: 1 / 3},
        "month": {"January": -91 / 960, "February": 91 / 960},
    },
    3: {
        "movie_id": {10: 1 / 2, 20: -2 / 5, 30: 3 / 10, 40: -5 / 8},
        "user_id": {1: 11 / 60, 2: -119 / 240, 3: 6 / 25},
        "released": {"1995": 137 / 1600, "2001": 143 / 1500, None: -331 / 960},
        "month": {"January": 3287 / 168000, "February": -15083 / 168000},
    },
}
EXPECTED_TEST_RMSES = {
    0: [0.912871, 0.777282, 0.540597, 0.346686, 0.439501],
    3: [0.912871, 0.537161, 0.651670, 0.483183, 0.507230],
}


def create_ratings_with_terms(spark, rows):
    years = release_years(
        spark.createDataFrame(TITLES, "movie_id BIGINT, title STRING")
    )
    return with_year_and_month(spark.createDataFrame(rows, RATING_SCHEMA), years)


@pytest.fixture(scope="module")
def train(spark):
    return create_ratings_with_terms(spark, TRAIN)


@pytest.fixture(scope="module")
def holdout(spark):
    return create_ratings_with_terms(spark, TEST)


@pytest.fixture(scope="module")
def swept(train, holdout):
    return sweep(train, test=holdout)


@pytest.mark.parametrize("lam", [0, 3])
@pytest.mark.parametrize("source", ["fit", "sweep"])
def test_effects_and_rmse_match_hand_computed_values(
    train, holdout, swept, source, lam
):
    model = fit_effects(train, ALL_TERMS, lam) if source == "fit" else swept.model(lam)
    assert (model.mean, model.n_rows) == (3.5, 8)
    for term, expected in EXPECTED_EFFECTS[lam].items():
        assert dict(
            model.effects[term].frame.select(term, "effect").collect()
        ) == pytest.approx(expected)
    errors = (
        model.with_effects(holdout)
        .agg(*(rmse(model.prediction(n_effects=n)) for n in range(5)))
        .first()
    )
    assert list(errors) == pytest.approx(EXPECTED_TEST_RMSES[lam], abs=1e-6)


def test_training_and_holdout_error_select_different_lambdas(swept):
    best_lams = swept.best_lams().where("n_effects = 2").select("part", "lam")
    assert dict(best_lams.collect()) == {"train": 0.25, "test": 0.5}


def test_month_lambda_is_fixed_only_during_search(swept):
    errors = swept.errors.where("part = 'train' AND n_effects = 4 AND lam = 3").select(
        "searching", "rmse"
    )
    assert dict(errors.collect()) == pytest.approx(
        {True: 0.553946, False: 0.555620}, abs=1e-6
    )


def test_unseen_group_yields_zero_effect_or_null_prediction(spark, train):
    model = fit_effects(train, ALL_TERMS)
    df = model.with_effects(create_ratings_with_terms(spark, [(1, 99, 3.0, MARCH)]))
    expected = (
        3.5 + EXPECTED_EFFECTS[3]["user_id"][1] + EXPECTED_EFFECTS[3]["released"][None]
    )
    actual = df.select(
        model.prediction("zero"), model.prediction("null"), model.n_unseen()
    ).first()
    assert tuple(actual) == (pytest.approx(expected), None, 2)


def test_accepts_arbitrary_column_as_term(train):
    df = train.withColumn("odd_user", F.col("user_id") % 2)
    residuals = fit_effects(df, ["month", "odd_user"], lam=0).with_residual(df)
    assert [
        row[1] for row in residuals.groupBy("odd_user").sum("residual").collect()
    ] == pytest.approx([0, 0])


def test_model_save_and_load_round_trip(spark, train, tmp_path):
    model = fit_effects(train, ALL_TERMS, 2)
    with publish(spark, str(tmp_path)) as release:
        model.save(release)
    loaded = EffectModel.load(release)
    assert (loaded.lam, tuple(loaded.effects)) == (2.0, ALL_TERMS)
    assert_same_rows(loaded.to_table(), model.to_table())


def test_fit_rejects_negative_shrinkage(train):
    with pytest.raises(ValueError, match="negative"):
        fit_effects(train, lam=-1)


@pytest.mark.parametrize("missing", [None, float("nan"), float("inf")])
def test_fit_rejects_null_and_non_finite_ratings(spark, missing):
    with pytest.raises(ValueError, match="finite"):
        fit_effects(
            spark.createDataFrame([*TRAIN, (1, 10, missing, JANUARY)], RATING_SCHEMA)
        )


@pytest.mark.parametrize("data", ["small_dir", "awkward_dir"])
def test_jointly_fitted_effects_satisfy_normal_equations(spark, request, data):
    data_dir = request.getfixturevalue(data)
    effects = (
        plans.joint_effects_fit(spark, data_dir)
        .toPandas()
        .set_index(["term", "id"])
        .sort_index()
    )
    ratings = read_valid_ratings(data_dir)
    for term, other_term, penalty in (
        ("movie_id", "user_id", 3),
        ("user_id", "movie_id", 0),
    ):
        groups = (
            ratings.rating
            - ratings.rating.mean()
            - ratings[other_term].map(effects.effect[other_term])
        ).groupby(ratings[term])
        assert effects.n[term].to_dict() == groups.size().to_dict()
        np.testing.assert_allclose(
            effects.effect[term], groups.sum() / (groups.size() + penalty), atol=0.001
        )
