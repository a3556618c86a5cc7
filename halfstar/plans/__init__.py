"""Batch jobs. Each takes a SparkSession and a data directory and returns its result as a DataFrame.

Jobs that also write tables accept an `output_dir`, where each run publishes a new release. If it is
omitted, they write to scratch storage.
"""

from halfstar.plans.audits import catalog_audit, rating_quality_audit
from halfstar.plans.evaluation import (
    effect_gain_intervals,
    error_by_support,
    largest_errors,
    prediction_calibration,
    rmse_bootstrap_interval,
    unseen_key_policies,
    untuned_model_errors,
    weekly_rating_drift,
    yearly_backtest,
)
from halfstar.plans.fitting import (
    best_and_worst_movies,
    final_model_fit,
    final_model_predictions,
    joint_effects_fit,
    movie_shrinkage,
    unshrunk_effects,
)
from halfstar.plans.ingest import (
    archive_to_splits,
    enrich_ratings,
    load_movie_catalog,
    load_rating_log,
)
from halfstar.plans.profile import (
    activity_long_tail,
    genre_profile,
    most_rated_movies,
    movie_activity,
    rating_cross_counts,
    rating_histogram,
    rating_summary,
    ratings_by_month,
    ratings_by_release_year,
    ratings_preview,
    user_activity,
)
from halfstar.plans.retraining import retrain_and_promote_model
from halfstar.plans.sketches import (
    approx_distinct_counts,
    approx_error_quantiles,
    approx_most_rated,
)
from halfstar.plans.splits import (
    cold_start_copy,
    cold_start_move,
    split_leakage_audit,
    stratified_split,
    validation_split,
)
from halfstar.plans.study import (
    archive_to_final_score,
    exploration_report,
    leak_free_leaderboard,
    model_leaderboard,
    select_and_refit_best_model,
)
from halfstar.plans.tuning import (
    effect_order_comparison,
    feature_screening,
    lambda_cross_validation,
    lambda_curves,
    separate_lambda_grid,
    tuned_models,
    year_rule_comparison,
)
from halfstar.plans.updates import (
    incremental_model_refresh,
    upsert_catalog,
    upsert_ratings,
)

__all__ = [
    "activity_long_tail",
    "approx_distinct_counts",
    "approx_error_quantiles",
    "approx_most_rated",
    "archive_to_final_score",
    "archive_to_splits",
    "best_and_worst_movies",
    "catalog_audit",
    "cold_start_copy",
    "cold_start_move",
    "effect_gain_intervals",
    "effect_order_comparison",
    "enrich_ratings",
    "error_by_support",
    "exploration_report",
    "feature_screening",
    "final_model_fit",
    "final_model_predictions",
    "genre_profile",
    "incremental_model_refresh",
    "joint_effects_fit",
    "lambda_cross_validation",
    "lambda_curves",
    "largest_errors",
    "leak_free_leaderboard",
    "load_movie_catalog",
    "load_rating_log",
    "model_leaderboard",
    "most_rated_movies",
    "movie_activity",
    "movie_shrinkage",
    "prediction_calibration",
    "rating_cross_counts",
    "rating_histogram",
    "rating_quality_audit",
    "rating_summary",
    "ratings_by_month",
    "ratings_by_release_year",
    "ratings_preview",
    "retrain_and_promote_model",
    "rmse_bootstrap_interval",
    "select_and_refit_best_model",
    "separate_lambda_grid",
    "split_leakage_audit",
    "stratified_split",
    "tuned_models",
    "unseen_key_policies",
    "unshrunk_effects",
    "untuned_model_errors",
    "upsert_catalog",
    "upsert_ratings",
    "user_activity",
    "validation_split",
    "weekly_rating_drift",
    "year_rule_comparison",
    "yearly_backtest",
]
