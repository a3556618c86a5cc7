"""Tests that a single-pass sweep over regularization values matches a separate fit for each value."""

import numpy as np
import pyarrow as pa
import pytest

from halfstar import settings
from halfstar.functions.arrays import assign_group_ids, rechunk_batches
from halfstar.functions.errors import rmse
from halfstar.models import residuals
from halfstar.models.effects import fit_effects
from halfstar.models.sweep import evaluate_lam_pairs
from halfstar.plans.inputs import read_train_and_probe
from tests.support import session_options

LAMBDAS = (0.0, 0.25, 7.0)


@pytest.fixture(scope="module")
def separately_fitted(spark, awkward_dir):
    train_df, probe_df = read_train_and_probe(spark, awkward_dir)
    models = {lam: fit_effects(train_df, lam=lam) for lam in LAMBDAS}
    return {
        lam: model.with_effects(probe_df).agg(rmse(model.prediction("null"))).first()[0]
        for lam, model in models.items()
    }


@pytest.mark.parametrize(
    "group_rows",
    [1, 30, 10**6],
    ids=["most users busy", "some users busy", "no user busy"],
)
def test_rmse_is_independent_of_chunk_boundaries(
    spark, awkward_dir, separately_fitted, monkeypatch, group_rows
):
    monkeypatch.setattr(residuals, "_CHUNK_ROWS", 25)
    with session_options(
        spark,
        {
            settings.GROUP_ROWS: group_rows,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
        },
    ):
        rmse_df = evaluate_lam_pairs(
            *read_train_and_probe(spark, awkward_dir), [(lam, lam) for lam in LAMBDAS]
        )
    assert dict(rmse_df.select("lam_movie", "probe_rmse").collect()) == pytest.approx(
        separately_fitted, abs=1e-12
    )


def test_rechunk_preserves_rows_without_splitting_groups():
    table = pa.table({"key": [1, 1, 2, 3, 3, 3, 3, 3, 3, 3, 4, 5, 5]})
    chunks = [
        chunk["key"].to_pylist()
        for chunk in rechunk_batches(table.to_batches(2), 3, sorted_by="key")
    ]
    assert chunks == [[1, 1, 2], [3, 3, 3, 3, 3, 3, 3, 4], [5, 5]]
    assert list(rechunk_batches([], 3)) == []


def test_assign_group_ids_treats_null_as_a_group_key():
    table = pa.table(
        {"year": [None, "1999", None, "1999"], "known": [True, True, True, False]}
    )
    group_ids, first_row_indices = assign_group_ids(table, ["year", "known"])
    np.testing.assert_array_equal(first_row_indices[group_ids], [0, 1, 0, 3])
