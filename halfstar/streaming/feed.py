"""Shared inputs of the streaming jobs: the rating feed and the deployed model."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from halfstar.functions.stars import is_finite_rating
from halfstar.models.effects import EffectModel
from halfstar.sources.releases import publish_once
from halfstar.sources.tables import stream_table


def stream_raw_rating_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream feed events with a finite rating, including duplicate deliveries."""
    return stream_table(spark, data_dir, "rating_feed").filter(is_finite_rating())


def stream_deduplicated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream feed events with a finite rating, deduplicated by `event_id`."""
    return deduplicate_stream(stream_raw_rating_events(spark, data_dir), "event_id")


def deduplicate_stream(stream_df: DataFrame, key_col: str) -> DataFrame:
    """Keep the first row to arrive for each non-null value of `key_col`.

    No watermark is set, because rows and duplicates can arrive arbitrarily late. The state store retains every key.
    """

    def deduplicate_arrow_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Deduplicate map-side. Unlike a batch query, a stream would shuffle every copy of a hot key to one task."""
        for batch in batches:
            _, first_indices = np.unique(batch[key_col].to_numpy(), return_index=True)
            yield batch.take(first_indices)

    return stream_df.mapInArrow(
        deduplicate_arrow_batches, stream_df.schema
    ).dropDuplicates([key_col])


def load_or_fit_deployed_model(
    spark: SparkSession, output_dir: str, fit_fn: Callable[[], EffectModel]
) -> EffectModel:
    """Load the model from `output_dir/deployed`, fitting it with `fit_fn` and saving it on the first run.

    A restarted stream therefore uses the same model even if the historical ratings have grown since.
    """
    return EffectModel.load(
        publish_once(
            spark, f"{output_dir}/deployed", lambda release: fit_fn().save(release)
        )
    )
