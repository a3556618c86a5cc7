"""Residuals of the movie and user model, computed for many regularization values in one pass.

A movie's effect can be derived from its count and sum for any lambda. A user's cannot, as it depends on
the effects of all the user's movies. The ratings are therefore shuffled by user once, and each task fits
and scores its own users for every lambda. Tasks emit only partial aggregates per cell (a combination of
grouping column values), so no table with a value per user and lambda is ever built.

Skewed users, with too many rows for one task, are fitted by an aggregation instead and scored without
repartitioning by user.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar import settings
from halfstar.functions.arrays import (
    assign_group_ids,
    rechunk_batches,
    to_matrix,
    to_vectors,
)
from halfstar.functions.vectors import elementwise
from halfstar.models.effects import get_global_mean
from halfstar.operators.lookup import Dimension, attach
from halfstar.operators.reshape import repartition_for_compute
from halfstar.sources.scratch import materialize

# (movie lambda, user lambda) regularization pairs.
LamPairs = Sequence[tuple[float, float]]

_FIT_USER_KEYS = ("fit", "user_id")
_INPUT_COLUMNS = (*_FIT_USER_KEYS, "is_training", "deviation", "movie_n", "movie_total")
_SUMS_SCHEMA = (
    "knows_ids BOOLEAN, n BIGINT, totals ARRAY<DOUBLE>, squares ARRAY<DOUBLE>"
)
_CHUNK_ROWS = 200_000


def centre_movie_sums(movie_sums: Dimension) -> Dimension:
    """Return each movie's rating count (`movie_n`) and sum of mean-centred ratings (`movie_total`)."""
    total = F.col("total") - F.col("n") * F.lit(get_global_mean(movie_sums))
    return movie_sums.select(F.col("n").alias("movie_n"), total.alias("movie_total"))


def prepare_single_fit(df: DataFrame, movie_sums: Dimension) -> DataFrame:
    """Build the `aggregate_residuals` input from ratings with an `is_training` flag and the training sums."""
    deviation = F.col("rating") - F.lit(get_global_mean(movie_sums))
    return attach(df, centre_movie_sums(movie_sums)).withColumns(
        {"fit": F.lit(0), "deviation": deviation}
    )


def aggregate_residuals(
    df: DataFrame,
    skewed_users: Dimension,
    cell: Sequence[str],
    lams: LamPairs,
    expand_fits: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Aggregate the residuals of `df` by the `cell` columns, which must have low combined cardinality.

    Besides those columns and `user_id`, each row needs a `fit` ID and, for that fit, an `is_training` flag,
    its `deviation` from the mean, and its movie's `movie_n` and `movie_total`. For multiple fits, pass
    `expand_fits` to generate these rows from each rating, so that the expansion can run after the shuffle.

    Returns a materialized DataFrame with one row per cell and `knows_ids`, which is false if the user or
    movie was not seen in training. Each row has the count `n` and the residuals' sums (`totals`) and sums
    of squares (`squares`), as arrays with one element per lambda pair.
    """
    skewed_keys = skewed_users.select()

    def prepare_inputs(df: DataFrame) -> DataFrame:
        return (
            expand_fits(df)
            .select(*dict.fromkeys([*cell, *_INPUT_COLUMNS]))
            .fillna(0, ["movie_n", "movie_total"])
        )

    def fit_and_sum_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in rechunk_batches(batches, _CHUNK_ROWS, sorted_by="user_id"):
            yield _fit_and_sum(chunk, cell, lams)

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rechunk_batches(batches, _CHUNK_ROWS):
            yield _sum_with_given_effects(chunk, cell, lams)

    non_skewed_df = attach(df, skewed_keys, how="anti") if skewed_keys.n_rows else df
    by_user_df = prepare_inputs(
        repartition_for_compute(non_skewed_df, "user_id").sortWithinPartitions(
            "user_id"
        )
    )
    schema = f"{by_user_df.select(*cell).schema.toNullable().toDDL()}, {_SUMS_SCHEMA}"
    sums = by_user_df.mapInArrow(fit_and_sum_batches, schema)
    if skewed_keys.n_rows:
        skewed_df = prepare_inputs(attach(df, skewed_keys, how="inner"))
        sums = sums.unionByName(
            attach(skewed_df, _fit_user_effects(skewed_df, lams)).mapInArrow(
                sum_batches, schema
            )
        )
    cell_sums = sums.groupBy(*cell, "knows_ids").agg(
        F.sum("n").alias("n"),
        elementwise("sum(totals[{i}])", len(lams)).alias("totals"),
        elementwise("sum(squares[{i}])", len(lams)).alias("squares"),
    )
    with settings.with_default_options(
        df.sparkSession, settings.UNLIMITED_ARROW_BATCH_OPTIONS
    ):
        return materialize(cell_sums)


def _fit_user_effects(df: DataFrame, lams: LamPairs) -> Dimension:
    """Compute the training row count `user_n` and the `user_effects` for each lambda pair, per fit and user.

    Movies with equal counts share a shrinkage factor, so their rows are pre-aggregated before applying any lambda.
    """
    sum_specs = (("n", "1"), ("deviation", "deviation"), ("movie_total", "movie_total"))
    by_count_df = df.groupBy(*_FIT_USER_KEYS, "movie_n").agg(
        *(
            F.expr(f"sum(if(is_training, {value}, 0))").alias(name)
            for name, value in sum_specs
        )
    )
    effects_sql = ", ".join(
        f"sum(deviation - movie_total / greatest(movie_n + {lam_movie}D, 1)) / greatest(sum(n) + {lam_user}D, 1)"
        for lam_movie, lam_user in lams
    )
    effects_df = by_count_df.groupBy(*_FIT_USER_KEYS).agg(
        F.sum("n").alias("user_n"),
        F.expr(f"array({effects_sql})").alias("user_effects"),
    )
    return Dimension.store(effects_df, *_FIT_USER_KEYS)


def _iter_movie_residuals(
    table: pa.Table, indices: np.ndarray, lams: LamPairs
) -> Iterator[np.ndarray]:
    """Yield the residuals of the rows at `indices` for each lambda pair, overwriting the same buffer each time."""
    columns = ("deviation", "movie_total", "movie_n")
    deviation, total, n = (
        table[name].to_numpy()[indices].astype(float, copy=False) for name in columns
    )
    # A movie with no training rows has a sum of 0, so its effect is 0.
    n = np.maximum(n, 1)
    residual = np.empty(len(indices))
    for lam_movie, _ in lams:
        np.divide(total, np.add(n, lam_movie, out=residual), out=residual)
        yield np.subtract(deviation, residual, out=residual)


def _fit_and_sum(
    table: pa.Table, cell: Sequence[str], lams: LamPairs
) -> pa.RecordBatch:
    user_idx, first_idx = assign_group_ids(table, _FIT_USER_KEYS)
    train_idx = np.flatnonzero(table["is_training"].to_numpy())
    train_idx = train_idx[np.argsort(user_idx[train_idx], kind="stable")]
    user_n = np.bincount(user_idx[train_idx], minlength=len(first_idx))
    fitted_users = np.flatnonzero(user_n)
    n = user_n[fitted_users]
    effects = np.zeros(len(first_idx))
    offsets = np.cumsum(n) - n

    def iter_user_effects() -> Iterator[np.ndarray]:
        for residual, (_, lam_user) in zip(
            _iter_movie_residuals(table, train_idx, lams), lams
        ):
            effects[fitted_users] = np.add.reduceat(residual, offsets) / (n + lam_user)
            yield effects

    return _sum_per_cell(
        table, cell, lams, user_n[user_idx] > 0, user_idx, iter_user_effects()
    )


def _sum_with_given_effects(
    table: pa.Table, cell: Sequence[str], lams: LamPairs
) -> pa.RecordBatch:
    effects = to_matrix(table["user_effects"].combine_chunks(), len(lams))
    return _sum_per_cell(
        table,
        cell,
        lams,
        table["user_n"].to_numpy() > 0,
        np.arange(len(table)),
        effects.T,
    )


def _sum_per_cell(
    table: pa.Table,
    cell: Sequence[str],
    lams: LamPairs,
    is_known_user: np.ndarray,
    user: np.ndarray,
    user_effects: Iterable[np.ndarray],
) -> pa.RecordBatch:
    """Sum the residuals and their squares per cell.

    `user_effects` yields one array per lambda pair, and `user` holds each row's index into that array.
    Rows are sorted by cell once, so every lambda reduces contiguous slices instead of doing a scatter-add.
    """
    keys = table.select(cell).append_column(
        "knows_ids", [is_known_user & (table["movie_n"].to_numpy() > 0)]
    )
    cell_ids, first_idx = assign_group_ids(keys, keys.column_names)
    order = np.argsort(
        cell_ids.astype(np.min_scalar_type(len(first_idx))), kind="stable"
    )
    n = np.bincount(cell_ids)
    user, offsets = user[order], np.cumsum(n) - n
    totals, squares = [], []
    for residual, effects in zip(
        _iter_movie_residuals(table, order, lams), user_effects
    ):
        residual -= effects[user]
        totals.append(np.add.reduceat(residual, offsets))
        squares.append(np.add.reduceat(np.square(residual, out=residual), offsets))
    return pa.record_batch(
        {
            **{
                name: keys[name].take(first_idx).combine_chunks()
                for name in keys.column_names
            },
            "n": n,
            "totals": to_vectors(np.column_stack(totals)),
            "squares": to_vectors(np.column_stack(squares)),
        }
    )
