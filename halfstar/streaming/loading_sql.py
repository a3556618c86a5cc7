"""DuckDB batch query that computes the expected final output of the `loading` stream."""

from halfstar.plans.common_sql import RATED_AT
from halfstar.plans.ingest_sql import PARSED_RATING_LINES

ACCEPTED_RATINGS = f"""
SELECT user_id, movie_id, rating, ts_epoch, year({RATED_AT})::INT AS rating_year
FROM ({PARSED_RATING_LINES}) WHERE reject_reason IS NULL
"""
