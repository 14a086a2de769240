"""Event time as epoch milliseconds, and its conversions to UTC.

All conversions use epoch arithmetic, so results do not depend on the session time zone.
"""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
WEEK_MS = 7 * DAY_MS

# An event time outside [0, 10^13) is invalid: it is negative, or in micro- or nanoseconds.
# The range also bounds every table with one row per period: 115,741 days or 2.8 million hours.
MAX_EVENT_TIME_MS = 10**13
UNDATED = "undated"

# Calendar periods as (width_ms, origin_ms). Weeks are aligned to Monday, 1970-01-05.
GRAINS = {"hour": (HOUR_MS, 0), "day": (DAY_MS, 0), "week": (WEEK_MS, 4 * DAY_MS)}

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def is_valid_event_time(ms: Column) -> Column:
    """Return whether an event time is in the valid range, or null for null input."""
    return (ms >= 0) & (ms < MAX_EVENT_TIME_MS)


def valid_event_time_or_null(ms: Column) -> Column:
    """Return the event time if it is valid, otherwise null."""
    return F.when(is_valid_event_time(ms), ms)


def floor_ms(ms: Column, width_ms: int, origin_ms: int = 0) -> Column:
    """Round a timestamp down to the start of its tumbling window."""
    return ms - F.pmod(ms - origin_ms if origin_ms else ms, F.lit(width_ms))


def whole(ms: Column, unit: int) -> Column:
    """Return the number of whole units in a non-negative duration, using exact integer division."""
    return F.call_function("div", ms, F.lit(unit))


def explode_periods(ms: Column) -> Column:
    """Explode a timestamp into (grain, start_ms) rows for its hour, day and week."""
    period_starts = (
        F.struct(
            F.lit(grain).alias("grain"), floor_ms(ms, width, origin).alias("start_ms")
        )
        for grain, (width, origin) in GRAINS.items()
    )
    return F.inline(F.array(*period_starts))


def to_utc(ms: Column | int) -> Column:
    """Convert epoch milliseconds to a TIMESTAMP_NTZ in UTC."""
    return F.expr(_EPOCH) + F.expr("INTERVAL '0.001' SECOND") * ms


def to_ms(utc: Column) -> Column:
    """Convert a TIMESTAMP_NTZ in UTC to epoch milliseconds, rounding down."""
    micros = F.call_function(
        "div", utc - F.expr(_EPOCH), F.expr("INTERVAL '0.000001' SECOND")
    )
    return whole(micros - F.pmod(micros, F.lit(1000)), 1000)


def utc_now() -> Column:
    """Return the query or micro-batch timestamp in UTC. A retried micro-batch keeps its timestamp."""
    return to_utc(F.unix_millis(F.current_timestamp()))


def utc_date(ms: Column) -> Column:
    """Return the UTC date of a valid event time."""
    return F.date_from_unix_date(whole(ms, DAY_MS).cast("int"))


def day_name(ms: Column) -> Column:
    """Return the day partition value for an event time: yyyy-MM-dd, or 'undated'."""
    return F.when(is_valid_event_time(ms), utc_date(ms).cast("string")).otherwise(
        UNDATED
    )


def format_iso_timestamp(utc: Column) -> Column:
    """Format a TIMESTAMP_NTZ in UTC as ISO 8601. `date_format` would apply the session time zone."""
    return F.concat(F.translate(utc.cast("string"), " ", "T"), F.lit("Z"))


def ms_from_digits(text: Column) -> Column:
    """Parse a post's timestamp string as epoch milliseconds; null unless it is 1 to 13 ASCII digits."""
    return F.when(text.rlike(r"\A[0-9]{1,13}\z"), text.try_cast("long"))


def day_partition_name(ms: int) -> str:
    """Return the day partition value for a time bound, clamped to the valid event time range."""
    days = min(max(ms, 0), MAX_EVENT_TIME_MS - 1) // DAY_MS
    return (date(1970, 1, 1) + timedelta(days=days)).isoformat()


def epoch_ms(iso_timestamp: str) -> int:
    """Convert an ISO date or timestamp to epoch milliseconds, assuming UTC if it has no time zone."""
    parsed = datetime.fromisoformat(iso_timestamp)
    since_epoch = parsed.replace(tzinfo=parsed.tzinfo or UTC) - datetime(
        1970, 1, 1, tzinfo=UTC
    )
    return since_epoch // timedelta(milliseconds=1)
