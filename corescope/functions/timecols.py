"""Time helpers that do not depend on the session time zone.

Telemetry is stored in UTC. Spark's ``to_date``/``date_trunc``/``window`` follow
``spark.sql.session.timeZone``; these helpers compute UTC days and
epoch-aligned buckets from epoch microseconds instead, so results are the
same whatever the session is set to.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def floor_micros(ts: Column, seconds: float) -> Column:
    """Epoch microseconds of the start of the epoch-aligned bucket holding ``ts``."""
    width = int(round(seconds * MICROS_PER_SECOND))
    micros = F.unix_micros(ts)
    return micros - F.pmod(micros, F.lit(width))


def floor_time(ts: Column, seconds: float) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` width holding ``ts``."""
    return F.timestamp_micros(floor_micros(ts, seconds))


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Timestamp truncated to the UTC hour."""
    return floor_time(ts, 3600)


def seconds_between(later: Column, earlier: Column) -> Column:
    """Difference of two timestamps in (fractional) seconds."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / float(MICROS_PER_SECOND)


def epoch_seconds_to_ts(seconds: Column) -> Column:
    """Epoch seconds (integer or fractional) to a timestamp, rounded to the microsecond."""
    micros = F.round(seconds.cast("double") * MICROS_PER_SECOND).try_cast("bigint")
    return F.timestamp_micros(micros)


# RFC 3339 date-time: full date, 'T' (or space by agreement), time, optional
# fraction and a mandatory zone designator.
RFC3339_PATTERN = r"^\d{4}-\d{2}-\d{2}[Tt ]\d{2}:\d{2}:\d{2}(\.\d+)?([Zz]|[+-]\d{2}:\d{2})$"


def parse_rfc3339(text: Column) -> Column:
    """RFC 3339 text to a timestamp truncated to microseconds; NULL when not RFC 3339."""
    return F.when(text.rlike(RFC3339_PATTERN), text.try_cast("timestamp"))
