"""Tests for model promotion after retraining, reruns and interrupted runs."""

from datetime import timedelta

import pytest

from halfstar.models.deployment import Deployment
from halfstar.plans import retrain_and_promote_model
from halfstar.sources.releases import Release, get_current_release
from tests.awkward import FEED_START
from tests.support import write_tables

# All ratings share one user and one movie, so each model predicts its global mean: 2 without the feed, 3 with it.
ARCHIVE = [(1, 1, 2.0, 0), (1, 1, 2.0, 0), (1, 1, None, 0)]
FEED = [(7, 1, 1, 5.0, 0, FEED_START)] * 3 + [(8, 1, 1, float("nan"), 0, FEED_START)]


def folder(tmp_path, holdout_ratings, **tables):
    probe_rows = [(1, 1, rating, 0) for rating in holdout_ratings]
    return write_tables(
        tmp_path / "data",
        ratings=ARCHIVE,
        rating_feed=FEED,
        probe_ratings=probe_rows,
        **tables,
    )


def collect_decision_by_model(decision_df):
    return {
        row.model: (row.n_train, row.probe_rmse, row.in_use)
        for row in decision_df.collect()
    }


def load_deployed_model_mean(spark, output_dir):
    return Deployment.load(get_current_release(spark, output_dir)).model.mean


@pytest.mark.parametrize(
    ("withheld", "errors"),
    [([2.0], (0.0, 1.0)), ([2.5], (0.5, 0.5)), ([], (None, None))],
)
def test_candidate_is_not_promoted_unless_rmse_improves(
    spark, tmp_path, side_by_side, withheld, errors
):
    def retrain(withheld, errors):
        case_dir = tmp_path / f"withheld-{sum(withheld)}"
        decision_df = retrain_and_promote_model(
            spark, folder(case_dir, withheld), str(case_dir / "out")
        )
        return collect_decision_by_model(decision_df), load_deployed_model_mean(
            spark, str(case_dir / "out")
        )

    assert side_by_side(retrain) == (
        {"deployed": (2, errors[0], True), "candidate": (3, errors[1], False)},
        2.0,
    )


def test_interrupted_run_keeps_deployed_model_and_reruns_are_idempotent(
    spark, tmp_path, monkeypatch
):
    data_dir = folder(tmp_path, [4.0])
    output_dir = str(tmp_path / "out")
    original_write = Release.write

    def fail_on_decision_write(release, name, df):
        if name == "decision":
            raise InterruptedError
        return original_write(release, name, df)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Release, "write", fail_on_decision_write)
        retrain_and_promote_model(spark, data_dir, output_dir)
    assert load_deployed_model_mean(spark, output_dir) == 2.0

    for _ in range(2):
        decision_df = retrain_and_promote_model(spark, data_dir, output_dir)
        assert collect_decision_by_model(decision_df) == {
            "deployed": (2, 2.0, False),
            "candidate": (3, 1.0, True),
        }
    assert load_deployed_model_mean(spark, output_dir) == 3.0

    next_decision_df = retrain_and_promote_model(spark, data_dir, model_dir=output_dir)
    assert collect_decision_by_model(next_decision_df) == {
        "deployed": (3, 1.0, True),
        "candidate": (3, 1.0, False),
    }


def test_each_model_stores_release_years_from_its_own_catalog_snapshot(spark, tmp_path):
    next_day = FEED_START + timedelta(days=1)
    movies = [(1, "One (1990)", ""), (2, "Two (1991)", ""), (3, "Three (1992)", "")]
    edits = [
        (9, 1, "One (2000)", "", FEED_START),
        (5, 1, "One (2001)", "", next_day),
        (6, 1, "One (2002)", "", next_day),
        (7, 2, None, "", next_day),
        (8, 4, "Four (2003)", "", next_day),
    ]
    output_dir = str(tmp_path / "out")
    retrain_and_promote_model(
        spark, folder(tmp_path, [4.0], movies=movies, movie_edits=edits), output_dir
    )

    def read_release_years(model_name):
        return dict(
            get_current_release(spark, f"{output_dir}/{model_name}")
            .read("release_years")
            .collect()
        )

    assert read_release_years("deployed") == {1: "1990", 2: "1991", 3: "1992"}
    assert read_release_years("candidate") == {1: "2002", 2: None, 3: "1992", 4: "2003"}
