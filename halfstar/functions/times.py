"""Extract date and time fields from epoch seconds, independently of the session time zone and locale."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = 3600
DAY = 24 * HOUR
WEEK = 7 * DAY
MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)

# Timestamps are stored as 64-bit microseconds, so larger values could overflow.
_MAX_EPOCH_SECONDS = 2**63 // 10**6 - DAY


def _valid_epoch_seconds(seconds: str) -> Column:
    return F.when(
        F.col(seconds).between(-_MAX_EPOCH_SECONDS, _MAX_EPOCH_SECONDS), F.col(seconds)
    )


def epoch_to_timestamp(seconds: str = "ts_epoch") -> Column:
    """Convert seconds since 1970-01-01 00:00 UTC to a timestamp."""
    return F.timestamp_seconds(_valid_epoch_seconds(seconds))


def epoch_to_local_date(seconds: str = "ts_epoch", time_zone: str = "UTC") -> Column:
    """Convert epoch seconds to the local date in `time_zone`."""
    if time_zone == "UTC":
        local_seconds = _valid_epoch_seconds(seconds)
    else:
        local_seconds = F.unix_seconds(
            F.from_utc_timestamp(epoch_to_timestamp(seconds), time_zone)
        )
    return F.date_from_unix_date(F.floor(local_seconds / DAY).cast("int"))


def month_name(seconds: str = "ts_epoch", time_zone: str = "UTC") -> Column:
    """Return the full English month name."""
    # Avoid `element_at`: on a constant array it returns the last element for a null index.
    return F.get(
        F.lit(list(MONTH_NAMES)), F.month(epoch_to_local_date(seconds, time_zone)) - 1
    )


def week_start(seconds: str = "ts_epoch") -> Column:
    """Return the date of the Monday that starts the UTC week."""
    date = epoch_to_local_date(seconds)
    return F.date_sub(date, F.weekday(date))


def hour_of_day(seconds: str = "ts_epoch") -> Column:
    """Return the UTC hour, from 0 to 23."""
    return F.floor(F.pmod(seconds, F.lit(DAY)) / HOUR)
