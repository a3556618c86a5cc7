"""Track the latest rating per (user, movie) pair in Spark's state store and emit its changes as a stream.

Spark makes one Python call per state group, so pairs are hashed into buckets and each call processes
a whole bucket.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from halfstar.sources.tables import USER_MOVIE_KEY

_KEY_COLUMNS = ["has_user", "has_movie", *USER_MOVIE_KEY]
_VERSION_COLUMNS = ["has_time", "time", "event_id", "rating"]
_RECORD_DTYPE = np.dtype(
    list(
        zip(
            [*_KEY_COLUMNS, *_VERSION_COLUMNS],
            ["?", "?", "<i8", "<i8", "?", "<i8", "<i8", "<f8"],
        )
    )
)
_DELTA_SCHEMA = "has_user BOOLEAN, has_movie BOOLEAN, user_id BIGINT, movie_id BIGINT, n BIGINT, stars DOUBLE"
# The bucket is the state key, so this value must not change when resuming from a checkpoint.
_N_BUCKETS = 4096


def compute_latest_rating_deltas(events_df: DataFrame) -> DataFrame:
    """Emit `n` (1 for a new pair, else 0) and `stars` (the rating delta) when a batch updates a pair's latest rating.

    The latest rating has the highest `ts_epoch` (nulls lowest), then the highest `event_id`. Duplicates are ignored.
    """
    encoded_df = events_df.selectExpr(
        *(f"{entity}_id IS NOT NULL AS has_{entity}" for entity in ("user", "movie")),
        *(f"zeroifnull({key}) AS {key}" for key in USER_MOVIE_KEY),
        "ts_epoch IS NOT NULL AS has_time",
        "zeroifnull(ts_epoch) AS time",
        "event_id",
        "rating",
    )
    bucket = F.pmod(F.xxhash64(*USER_MOVIE_KEY), F.lit(_N_BUCKETS))
    grouped = (
        encoded_df.mapInPandas(_deduplicate_within_partition, encoded_df.schema)
        .withColumn("bucket", bucket)
        .groupBy("bucket")
    )
    deltas_df = grouped.applyInPandasWithState(
        _update_state_and_emit_deltas,
        _DELTA_SCHEMA,
        "records BINARY",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    id_exprs = (
        f"if(has_{entity}, {entity}_id, NULL) AS {entity}_id"
        for entity in ("user", "movie")
    )
    return deltas_df.selectExpr(*id_exprs, "n", "stars")


def _deduplicate_within_partition(
    batches: Iterable[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    """Keep each pair's latest event per Arrow batch, so the shuffle does not overload one task with a hot key."""
    for events_pdf in batches:
        yield events_pdf.sort_values(_VERSION_COLUMNS).drop_duplicates(
            _KEY_COLUMNS, keep="last"
        )


def _update_state_and_emit_deltas(
    _bucket: tuple, batches: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    state_records = np.frombuffer(state.get[0] if state.exists else b"", _RECORD_DTYPE)
    incoming_records = (
        np.rec.fromarrays(
            [events_pdf[name].to_numpy() for name in _RECORD_DTYPE.names], _RECORD_DTYPE
        )
        for events_pdf in batches
    )
    # The sort is stable, so a record already in state sorts after its incoming duplicates and is retained.
    records = np.concatenate([*incoming_records, state_records])
    order = np.lexsort([records[name] for name in reversed(_RECORD_DTYPE.names)])
    records, is_from_state = records[order], order >= len(records) - len(state_records)

    is_latest = np.append(records[_KEY_COLUMNS][:-1] != records[_KEY_COLUMNS][1:], True)
    latest = records[is_latest]
    is_changed = ~is_from_state[is_latest]
    if is_changed.any():
        state.update((latest.tobytes(),))
        count_deltas = np.ones(len(latest), np.int64)
        rating_deltas = latest["rating"].copy()
        existing_indices = (np.cumsum(is_latest) - is_latest)[is_from_state]
        count_deltas[existing_indices] = 0
        rating_deltas[existing_indices] -= records["rating"][is_from_state]
        yield pd.DataFrame(
            {key: latest[key][is_changed] for key in _KEY_COLUMNS}
            | {"n": count_deltas[is_changed], "stars": rating_deltas[is_changed]}
        )
