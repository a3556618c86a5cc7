import numpy as np
import pandas as pd
import pyarrow as pa

from halfstar.models import residuals
from halfstar.models.sweep import LAM_GRID


def test_residual_sums_do_not_regroup_rows_for_each_lambda(monkeypatch):
    rng = np.random.default_rng(0)
    cardinalities = {
        "fit": 2,
        "user_id": 300,
        "month": 12,
        "movie_n": 4,
        "is_training": 2,
    }
    pdf = pd.DataFrame(
        {name: rng.integers(size, size=2000) for name, size in cardinalities.items()}
    )
    pdf = pdf.assign(
        is_training=pdf.is_training > 0,
        deviation=rng.normal(size=2000),
        movie_total=pdf.movie_n / 3,
    )
    bincount_calls = []
    original_bincount = np.bincount
    monkeypatch.setattr(
        np,
        "bincount",
        lambda *args, **kwargs: bincount_calls.append(1)
        or original_bincount(*args, **kwargs),
    )
    sums = residuals._fit_and_sum(
        pa.table(pdf), ["month"], [(lam, 2 * lam) for lam in LAM_GRID]
    )
    assert len(bincount_calls) < len(LAM_GRID)

    sums = sums.to_pandas().set_index(["month", "knows_ids"]).sort_index()
    user_keys = [pdf.fit, pdf.user_id]
    user_n = pdf.is_training.groupby(user_keys).transform("sum")
    for lam_index, lam in enumerate(LAM_GRID):
        residual = pdf.deviation - (pdf.movie_total / (pdf.movie_n + lam)).fillna(0)
        residual -= (
            (residual * pdf.is_training).groupby(user_keys).transform("sum")
            / (user_n + 2 * lam)
        ).fillna(0)
        for name, values in {"totals": residual, "squares": residual**2}.items():
            expected = values.groupby(
                [pdf.month, (user_n > 0) & (pdf.movie_n > 0)]
            ).sum()
            np.testing.assert_allclose(sums[name].str[lam_index], expected, atol=1e-10)
