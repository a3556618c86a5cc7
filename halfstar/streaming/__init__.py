"""Structured Streaming jobs over files arriving in the data directory.

Each job stores its tables and checkpoints in `output_dir` and resumes from them on restart.
By default a job processes all available input and returns its table; if `every` is set to a trigger interval,
it keeps running. Results do not depend on arrival order or micro-batch boundaries.
"""

from halfstar.streaming.effects import stream_movie_effects, stream_user_effects
from halfstar.streaming.loading import stream_rating_log_ingest
from halfstar.streaming.monitoring import (
    stream_cold_start_watch,
    stream_daily_error,
    stream_trending_movies,
)
from halfstar.streaming.serving import stream_predictions, stream_request_outcomes

__all__ = [
    "stream_cold_start_watch",
    "stream_daily_error",
    "stream_movie_effects",
    "stream_predictions",
    "stream_rating_log_ingest",
    "stream_request_outcomes",
    "stream_trending_movies",
    "stream_user_effects",
]
