"""Leading principal components of a sparse matrix that is too wide for an explicit covariance matrix.

Uses the block Lanczos method. The covariance is only ever applied to a few vectors, which takes two
joins with the materialized cells, and the matrix is never centred or densified. The Krylov basis is
a DataFrame with one row per movie; only its small Gram matrix is collected to the driver.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.vectors import elementwise
from halfstar.operators.linear_algebra import gram_matrix, times_matrix
from halfstar.operators.lookup import Dimension, RepeatedLookup
from halfstar.sources.scratch import (
    drop_materialized,
    materialize,
    materialize_observing,
)

_OVERSAMPLING_VECTORS = 7
# Once the basis has this many blocks, the iteration restarts from its leading Ritz vectors.
_BLOCKS_BEFORE_RESTART = 12
# Directions whose squared norm is below this fraction of the largest are treated as rounding error.
_RANK_TOLERANCE = 1e-11
_VARIANCE_TOLERANCE = 1e-24


def compute_principal_components(
    cells_df: DataFrame, n_components: int = 5, tolerance: float = 0.002
) -> DataFrame:
    """Return the `loading` of each `movie_id` on each `component`, with the component's `variance`.

    `cells_df` is a materialized table of `user_id`, `movie_id` and `cell`; missing cells are 0. Users are the
    observations. Iteration stops when no variance increases by more than the relative `tolerance`.
    Fewer components are returned if the rank of the matrix is below `n_components`.
    """
    n_candidates = n_components + _OVERSAMPLING_VECTORS
    random_vectors = elementwise(
        "sum(cell * cell) * xxhash64(movie_id, {i}) / 1e19D", n_candidates
    )
    initial_df = materialize(
        cells_df.groupBy("movie_id").agg(random_vectors.alias("vectors"))
    )
    with RepeatedLookup(cells_df) as lookup:
        return _run_block_krylov(
            lookup, initial_df, n_candidates, n_components, tolerance
        )


def _run_block_krylov(
    lookup: RepeatedLookup,
    vectors_df: DataFrame,
    n_candidates: int,
    n_components: int,
    tolerance: float,
) -> DataFrame:
    """Iterate until convergence. The `vectors` column holds the current basis, then `n_candidates` candidate vectors."""
    block_width, n_basis = n_candidates, 0
    projected_cov = np.zeros((0, 0))
    variances = np.zeros(0)
    ritz_coeffs = np.zeros((0, 0))

    while True:
        gram = gram_matrix(vectors_df, "vectors", n_basis + n_candidates)
        basis_df = vectors_df.withColumn("vectors", F.slice("vectors", 1, n_basis))
        previous_df = vectors_df
        if n_basis:
            projected_cov = np.pad(projected_cov, (0, n_candidates))
            projected_cov[:, -n_candidates:] = gram[:n_basis, n_basis:]
            projected_cov[-n_candidates:, :] = gram[n_basis:, :n_basis]
            previous_variances = variances[:n_components]
            variances, ritz_coeffs = _rayleigh_ritz(
                projected_cov, gram[:n_basis, :n_basis], block_width
            )
            leading_variances = variances[:n_components]
            if len(previous_variances) == len(leading_variances) > 0 and np.allclose(
                previous_variances, leading_variances, tolerance, 0
            ):
                break
        extension = _orthonormal_extension(gram, n_basis)
        if extension.shape[1] == 0:
            break
        if n_basis < _BLOCKS_BEFORE_RESTART * block_width:
            vectors_df = _extend_basis(vectors_df, lookup, n_basis, extension)
            n_basis = n_basis + extension.shape[1]
            n_candidates = extension.shape[1]
        elif len(variances):
            vectors_df = materialize(
                basis_df.select(
                    "movie_id", times_matrix("vectors", ritz_coeffs).alias("vectors")
                )
            )
            n_basis = 0
            n_candidates = len(variances)
            projected_cov = np.zeros((0, 0))
            variances = np.zeros(0)
        else:
            break
        drop_materialized(previous_df)
    return _compute_loadings(
        basis_df, ritz_coeffs[:, :n_components], variances[:n_components]
    )


def _rayleigh_ritz(
    projected_cov: np.ndarray, basis_gram: np.ndarray, max_components: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the largest Ritz values (variances) and the coefficients of their Ritz vectors in the basis."""
    whitening = np.linalg.inv(np.linalg.cholesky(basis_gram)).T
    variances, eigenvectors = np.linalg.eigh(whitening.T @ projected_cov @ whitening)
    top_indices = np.flatnonzero(
        variances > max(_RANK_TOLERANCE * variances[-1], _VARIANCE_TOLERANCE)
    )[::-1][:max_components]
    return variances[top_indices], whitening @ eigenvectors[:, top_indices]


def _orthonormal_extension(gram: np.ndarray, n_basis: int) -> np.ndarray:
    """Return the matrix that maps the basis and candidates to orthonormal vectors orthogonal to the basis."""
    cross_gram = gram[:n_basis, n_basis:]
    candidate_gram = gram[n_basis:, n_basis:]
    projection_coeffs = np.linalg.solve(gram[:n_basis, :n_basis], cross_gram)
    eigenvalues, eigenvectors = np.linalg.eigh(
        candidate_gram - cross_gram.T @ projection_coeffs
    )
    above_tolerance = eigenvalues > _RANK_TOLERANCE * candidate_gram.diagonal().max()
    whitening = eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
    return np.vstack([-projection_coeffs @ whitening, whitening])


def _extend_basis(
    vectors_df: DataFrame, lookup: RepeatedLookup, n_basis: int, extension: np.ndarray
) -> DataFrame:
    """Append a block to the basis, followed by the covariance times that block as the next candidates."""
    block_width = extension.shape[1]
    block_dim = Dimension.store(
        vectors_df.select(
            "movie_id", times_matrix("vectors", extension).alias("block")
        ),
        "movie_id",
    )
    projection = elementwise("sum(cell * block[{i}])", block_width)
    scores_dim = Dimension.store(
        lookup.attach_for_sums(block_dim)
        .groupBy("user_id")
        .agg(projection.alias("scores")),
        "user_id",
        mean=elementwise("avg(scores[{i}])", block_width),
    )
    # Centring the user scores is equivalent to centring every column of the matrix.
    cov_product = elementwise(
        f"sum(cell * (scores[{{i}}] - mean[{{i}}])) / {max(scores_dim.n_rows - 1, 1)}",
        block_width,
    )
    candidates_df = (
        lookup.attach_for_sums(scores_dim)
        .withColumn("mean", F.lit(list(scores_dim.totals["mean"])))
        .groupBy("movie_id")
        .agg(cov_product.alias("candidates"))
    )
    vectors = F.concat(F.slice("vectors", 1, n_basis), "block", "candidates")
    joined_df = vectors_df.join(block_dim.frame, "movie_id").join(
        candidates_df, "movie_id"
    )
    extended_df = materialize(joined_df.select("movie_id", vectors.alias("vectors")))
    drop_materialized(block_dim.frame, scores_dim.frame)
    return extended_df


def _compute_loadings(
    basis_df: DataFrame, ritz_coeffs: np.ndarray, variances: np.ndarray
) -> DataFrame:
    """Return one row per component and movie, signed so that each component's largest-magnitude loading is positive."""
    if len(variances) == 0:
        return basis_df.selectExpr(
            "0 AS component", "movie_id", "0D AS loading", "0D AS variance"
        ).limit(0)
    loadings_df, metrics = materialize_observing(
        basis_df.select(
            "movie_id", times_matrix("vectors", ritz_coeffs).alias("loadings")
        ),
        signs=elementwise(
            "if(max(loadings[{i}]) >= -min(loadings[{i}]), 1D, -1D)", len(variances)
        ),
    )
    component_index = F.col("pos")
    return loadings_df.select("movie_id", F.posexplode("loadings")).select(
        (component_index + 1).alias("component"),
        "movie_id",
        (F.col("col") * F.lit(list(metrics["signs"]))[component_index]).alias(
            "loading"
        ),
        F.lit(variances.tolist())[component_index].alias("variance"),
    )
