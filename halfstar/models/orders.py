"""Evaluation of an effect model for every permutation of its terms.

An effect depends only on the terms fitted before it, so permutations with a common prefix share effects. Inserting
a term just before an effect lowers it by the regularized mean of that term's effects. Each depth therefore needs only
the effects of the previous depth, and the partitioned ratings are reused without another shuffle.

Training errors need no extra pass over the data: an effect e, fitted on n rows, lowers their squared error
by e * e * (n + 2 * lam).
"""

import functools
import itertools
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.concurrency import map_concurrently
from halfstar.functions.errors import root_mean_square
from halfstar.models.effects import ALL_TERMS, DEFAULT_LAM, fit_effects, shrunk_mean
from halfstar.operators.lookup import Dimension, RepeatedLookup, attach
from halfstar.operators.reshape import explode_variants, union_all
from halfstar.sources.scratch import drop_materialized, materialize_observing

Path = tuple[str, ...]


def evaluate_effect_orders(
    train_df: DataFrame,
    probe_df: DataFrame,
    terms: Sequence[str] = ALL_TERMS,
    lam: float = DEFAULT_LAM,
) -> DataFrame:
    """Return `train_rmse` and `probe_rmse` for each `effect_order`. Unseen groups contribute 0."""
    spark = train_df.sparkSession
    mean_model = fit_effects(train_df, terms=())
    deviation = (F.col("rating") - mean_model.mean_column).alias("deviation")
    # Keep the source partition id so that repartitioning can spread identical rows across partitions.
    deviations_df, metrics = materialize_observing(
        train_df.select(*terms, deviation, F.spark_partition_id().alias("_origin")),
        squares=F.expr("sum(deviation * deviation)"),
    )
    with RepeatedLookup(deviations_df.drop("deviation")) as lookup:
        dims_by_depth = [
            map_concurrently(
                spark, functools.partial(_fit_first_effect, deviations_df, lam), terms
            )
        ]
        for depth in range(2, len(terms) + 1):
            fit_next = functools.partial(
                _fit_next_effects,
                lookup,
                dict(zip(terms, dims_by_depth[-1])),
                depth,
                lam,
            )
            dims_by_depth.append(map_concurrently(spark, fit_next, terms))
    drop_materialized(deviations_df)
    sse_reductions = {
        name: reduction
        for dim in itertools.chain(*dims_by_depth)
        for name, reduction in dim.totals.items()
    }

    def build_error_columns(order: Path) -> dict:
        effect_names = [
            _effect_column_name(order[:end]) for end in range(1, len(order) + 1)
        ]
        train_rmse = None
        if mean_model.n_rows:
            train_rmse = math.sqrt(
                max(
                    metrics["squares"]
                    - sum(sse_reductions[name] for name in effect_names),
                    0,
                )
                / mean_model.n_rows
            )
        residual = F.expr(
            " - ".join(
                ["deviation", *(f"coalesce({name}, 0D)" for name in effect_names)]
            )
        )
        return {
            "effect_order": ",".join(order),
            "train_rmse": F.lit(train_rmse).cast("double"),
            "probe_rmse": root_mean_square(residual),
        }

    scored_df = attach(
        probe_df.select(*terms, deviation), *map(_combine_effects, zip(*dims_by_depth))
    )
    return scored_df.select(
        explode_variants(map(build_error_columns, itertools.permutations(terms)))
    )


def _effect_column_name(path: Path) -> str:
    """Return the column name for the effect of the last term in `path`, fitted after the preceding terms."""
    return "effect_of_" + "_then_".join(path)


def _effect_column_names(dim: Dimension) -> list[str]:
    return dim.frame.drop(*dim.keys, "n").columns


def _fit_first_effect(rows: DataFrame, lam: float, term: str) -> Dimension:
    groups_df = rows.groupBy(term).agg(
        F.count("*").alias("n"), shrunk_mean("deviation", lam).alias("effect")
    )
    return _store_effects(groups_df, term, {(term,): F.col("effect")}, lam)


def _fit_next_effects(
    rows: RepeatedLookup,
    earlier: Mapping[str, Dimension],
    depth: int,
    lam: float,
    term: str,
) -> Dimension:
    """Fit `term` on all paths of length `depth`. `earlier` maps each term to its effects at the previous depth."""

    def build_mean_aggs(dim: Dimension) -> list[Column]:
        return [
            shrunk_mean(name, lam).alias(name) for name in _effect_column_names(dim)
        ]

    other_dims = [
        dim.select(*_effect_column_names(dim))
        for other_term, dim in earlier.items()
        if other_term != term
    ]
    small_dims, large_dims = (
        [dim for dim in other_dims if dim.fits_broadcast == broadcastable]
        for broadcastable in (True, False)
    )
    # Broadcast small tables onto the term's partitioning, where each group is reduced to one row before any shuffle.
    term_aggs = (
        F.max(name).alias(name) for name in ("n", *_effect_column_names(earlier[term]))
    )
    small_means_df = (
        attach(rows.attach(earlier[term]), *small_dims)
        .groupBy(term)
        .agg(*term_aggs, *itertools.chain(*map(build_mean_aggs, small_dims)))
    )
    large_means_dfs = (
        rows.attach_for_sums(dim).groupBy(term).agg(*build_mean_aggs(dim))
        for dim in large_dims
    )
    effects = {
        path: F.col(_effect_column_name((*path[:-2], term)))
        - F.col(_effect_column_name(path[:-1]))
        for path in itertools.permutations(earlier, depth)
        if path[-1] == term
    }
    return _store_effects(
        _join_on_key([small_means_df, *large_means_dfs], term), term, effects, lam
    )


def _store_effects(
    groups_df: DataFrame, term: str, effects: Mapping[Path, Column], lam: float
) -> Dimension:
    """Materialize each group's `n` and `effects`, with each effect's reduction in squared error in `totals`."""
    effect_names = [_effect_column_name(path) for path in effects]
    sse_reductions = {
        name: F.sum(F.col(name) * F.col(name) * (F.col("n") + 2 * lam))
        for name in effect_names
    }
    return Dimension.store(
        groups_df.select(term, "n", *effects.values()).toDF(term, "n", *effect_names),
        term,
        **sse_reductions,
    )


def _combine_effects(tables: Sequence[Dimension]) -> Dimension:
    """Combine one term's effects from all depths into a single table."""
    first_dim = tables[0]
    combined_df = _join_on_key([dim.frame.drop("n") for dim in tables], *first_dim.keys)
    return Dimension(
        combined_df,
        first_dim.keys,
        first_dim.n_rows,
        first_dim.variable_bytes,
        first_dim.has_null_key,
    )


def _join_on_key(dfs: Sequence[DataFrame], key: str) -> DataFrame:
    """Perform a null-safe full outer join of DataFrames that each have one row per `key`."""
    if len(dfs) == 1:
        return dfs[0]
    union_df = union_all(dfs)
    return union_df.groupBy(key).agg(
        *(F.max(name).alias(name) for name in union_df.drop(key).columns)
    )
