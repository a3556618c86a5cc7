"""Streaming jobs that serve predictions for score requests and join them with the subsequent ratings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.times import WEEK
from halfstar.models.effects import ALL_TERMS, EffectModel, fit_effects
from halfstar.operators.enrich import release_years, with_year_and_month
from halfstar.operators.lookup import Dimension, attach
from halfstar.operators.reshape import repartition_for_compute, union_all
from halfstar.sources.releases import Release, publish_once
from halfstar.sources.scratch import materialize, new_scratch_path
from halfstar.sources.tables import (
    USER_MOVIE_KEY,
    read_valid_ratings,
    read_table,
    stream_table,
)
from halfstar.streaming.feed import stream_raw_rating_events, load_or_fit_deployed_model
from halfstar.streaming.sinks import AppendOnlyTable, run_streams

_RESPONSE_SCHEMA = (
    "request_id BIGINT, user_id BIGINT, movie_id BIGINT, n_unseen INT, pred DOUBLE"
)
_OUTCOME_SCHEMA = (
    "request_id BIGINT, event_id BIGINT, user_id BIGINT, movie_id BIGINT, wait_seconds BIGINT, rating DOUBLE,"
    " pred DOUBLE"
)
_SALTS_PER_SIDE = 4


def stream_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Score each request exactly once with a saved four-effect model and append to the `answers` table.

    An unseen user, movie, year or month contributes a zero effect, so every request gets a prediction.
    `n_unseen` counts how many of the four were unseen. Release years are saved with the model,
    so later catalog edits do not change predictions. Key skew is measured in each micro-batch.
    """
    output_dir = output_dir or new_scratch_path(spark)

    def deploy_model(release: Release) -> None:
        years_dim = release_years(read_table(spark, data_dir, "movies"))
        fit_effects(
            with_year_and_month(read_valid_ratings(spark, data_dir), years_dim),
            ALL_TERMS,
        ).save(release)
        release.write("release_years", years_dim.frame)

    model_release = publish_once(spark, f"{output_dir}/deployed", deploy_model)
    model = EffectModel.load(model_release)
    years_dim = Dimension.measure(model_release.read("release_years"), "movie_id")

    def score_requests(requests_df: DataFrame) -> DataFrame:
        scored_df = model.with_effects(with_year_and_month(requests_df, years_dim))
        return scored_df.select(
            "request_id",
            *USER_MOVIE_KEY,
            model.n_unseen().alias("n_unseen"),
            model.prediction().alias("pred"),
        )

    responses_table = AppendOnlyTable(spark, output_dir, "answers", _RESPONSE_SCHEMA)
    run_streams(
        spark,
        responses_table.fed_by(
            stream_table(spark, data_dir, "score_requests"), score_requests
        ),
        every=every,
    )
    return responses_table.read()


def stream_request_outcomes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Join each served prediction with the ratings that its user gives the movie within a week.

    Either side may arrive first, arbitrarily late or more than once, so both are retained indefinitely in the
    `arrivals` table. Each micro-batch scans it for its own (user, movie) pairs and appends matches to `outcomes`.
    """
    output_dir = output_dir or new_scratch_path(spark)
    baseline = load_or_fit_deployed_model(
        spark, output_dir, lambda: fit_effects(read_valid_ratings(spark, data_dir))
    )
    requests_df = stream_table(spark, data_dir, "score_requests").dropna()
    events_df = (
        stream_raw_rating_events(spark, data_dir)
        .filter("ts_epoch IS NOT NULL")
        .drop("received_at")
    )
    outcomes_table = AppendOnlyTable(spark, output_dir, "outcomes", _OUTCOME_SCHEMA)
    combined_df = union_all([requests_df, events_df])
    id_cols = ("request_id", "event_id")
    run_streams(
        spark,
        outcomes_table.fed_by_matches(
            combined_df, id_cols, _find_new_matches, baseline.predict
        ),
        every=every,
    )
    return outcomes_table.read()


def _find_new_matches(new: DataFrame, earlier: DataFrame) -> DataFrame:
    """Return matches whose request or event is in `new`. Only keys with both requests and events are salted."""
    batch_keys = Dimension.store(
        new.select(*USER_MOVIE_KEY).distinct(), *USER_MOVIE_KEY
    )
    history_df = attach(earlier, batch_keys, how="inner")
    candidates_df = union_all(
        [
            new.withColumn("is_new", F.lit(True)),
            history_df.withColumn("is_new", F.lit(False)),
        ]
    )
    key_flags_df = candidates_df.groupBy(*USER_MOVIE_KEY).agg(
        F.expr("count(request_id) BETWEEN 1 AND count(*) - 1 AS has_both")
    )
    candidates_df = materialize(
        attach(
            candidates_df,
            Dimension.store(key_flags_df.filter("has_both"), *USER_MOVIE_KEY).select(),
            how="inner",
        )
    )
    requests_df = candidates_df.filter("request_id IS NOT NULL").drop(
        "event_id", "rating"
    )
    events_df = candidates_df.filter("request_id IS NULL").drop("request_id")
    new_request_matches_df = _join_requests_to_events(
        requests_df.filter("is_new"), events_df
    )
    return new_request_matches_df.union(
        _join_requests_to_events(
            requests_df.filter("NOT is_new"), events_df.filter("is_new")
        )
    )


def _join_requests_to_events(requests_df: DataFrame, events_df: DataFrame) -> DataFrame:
    """Join each request to the rating events for the same user and movie within the following week.

    The join key includes a week bucket, so rows of a frequently requested and rated pair are compared only within
    the same or next week. It also includes a salt from each side, so skew on either side is always split up.
    """

    def with_salts(df: DataFrame, own_side: str, other_side: str) -> DataFrame:
        salted_df = df.withColumn(
            f"{own_side}_salt", F.pmod(F.hash(f"{own_side}_id"), F.lit(_SALTS_PER_SIDE))
        )
        return salted_df.withColumn(
            f"{other_side}_salt", F.explode(F.lit(list(range(_SALTS_PER_SIDE))))
        )

    week = F.floor(F.col("ts_epoch") / WEEK)
    keyed_requests_df = requests_df.withColumn(
        "week", F.explode(F.array(week, week + 1))
    ).withColumnRenamed("ts_epoch", "asked")
    join_keys = [*USER_MOVIE_KEY, "week", "request_salt", "event_salt"]
    wait_seconds = F.try_subtract("ts_epoch", "asked")
    keyed_requests_df = with_salts(keyed_requests_df, "request", "event")
    keyed_events_df = with_salts(events_df.withColumn("week", week), "event", "request")
    matches_df = (
        repartition_for_compute(keyed_requests_df, *join_keys)
        .join(repartition_for_compute(keyed_events_df, *join_keys), join_keys)
        .filter(wait_seconds.between(0, WEEK))
    )
    return matches_df.select(
        "request_id",
        "event_id",
        *USER_MOVIE_KEY,
        wait_seconds.alias("wait_seconds"),
        "rating",
    )
