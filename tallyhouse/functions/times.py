"""Date and timestamp expressions that are independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    call_function,
    coalesce,
    concat,
    date_add,
    date_from_unix_date,
    expr,
    floor,
    isnull,
    lit,
    lpad,
    make_date,
    pmod,
    regexp_replace,
    split,
    timestamp_micros,
    translate,
    trunc,
    unix_date,
    unix_micros,
    unix_millis,
    unix_seconds,
    weekofyear,
    when,
    zeroifnull,
)

from tallyhouse.functions.columns import let_bind

MICROS_PER_MINUTE = 60_000_000
MINUTES_PER_DAY = 24 * 60
MAX_TIMESTAMP = datetime(9999, 12, 31, tzinfo=UTC)

_COMMON_TIMESTAMP_PATTERN = (
    r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)\z"
)
# Any ISO-8601 timestamp: a calendar, week or ordinal date, a time of any precision, and an offset.
_ISO_TIMESTAMP_PATTERN = (
    r"^(\d{4})-?(?:(\d\d)-?(\d\d)|W(\d\d)-?([1-7])|(\d{3}))"
    r"T(\d\d)(?::?([0-5]\d)(?::?([0-5]\d))?)?(?:[.,](\d{1,12})\d*)?"
    r"(?:Z|([+-])([01]\d)(?::?([0-5]\d))?)\z"
)
_TIMESTAMP_GROUP_COUNT = 13


def to_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def timestamp_literal(dt: datetime) -> Column:
    """Return a timestamp literal. Naive datetimes are assumed to be in UTC."""
    return lit(to_utc(dt))


def parse_timestamp(text: Column) -> Column:
    """Parse `text` as an ISO-8601 timestamp, returning null if it is invalid."""
    group_refs = " ".join(f"${i + 1}" for i in range(_TIMESTAMP_GROUP_COUNT))
    parts = split(regexp_replace(text, _ISO_TIMESTAMP_PATTERN, group_refs), " ")
    return coalesce(
        when(text.rlike(_COMMON_TIMESTAMP_PATTERN), text.try_cast("timestamp")),
        when(
            text.rlike(_ISO_TIMESTAMP_PATTERN), let_bind(parts, _timestamp_from_parts)
        ),
    )


def _timestamp_from_parts(parts: Column) -> Column:
    """Build a timestamp from `_ISO_TIMESTAMP_PATTERN` groups; null for an invalid date or time."""
    (
        year,
        month,
        day,
        week,
        weekday,
        ordinal,
        hour,
        minute,
        second,
        _,
        _,
        tz_hour,
        tz_minute,
    ) = (parts[i].try_cast("int") for i in range(_TIMESTAMP_GROUP_COUNT))
    year_start = make_date(year, lit(1), lit(1))
    # ISO week 1 is the week that contains 4 January.
    week_date = date_add(trunc(date_add(year_start, 3), "week"), 7 * week + weekday - 8)
    ordinal_date = date_add(year_start, ordinal - 1)
    calendar_date = date_add(add_months(year_start, month - 1), day - 1)
    date = (
        when(F.month(calendar_date) == month, calendar_date)
        .when(weekofyear(week_date) == week, week_date)
        .when(F.year(ordinal_date) == year, ordinal_date)
    )
    unit_seconds = (
        when(second.isNotNull(), 1).when(minute.isNotNull(), 60).otherwise(3600)
    )
    fraction = concat(lit("0."), parts[9], lit("0")).cast("decimal(13,13)")
    seconds = (
        3600 * hour
        + 60 * zeroifnull(minute)
        + zeroifnull(second)
        + fraction * unit_seconds
    )
    offset = 3600 * zeroifnull(tz_hour) + 60 * zeroifnull(tz_minute)
    time_micros = floor(
        (seconds - when(parts[10] == "-", -offset).otherwise(offset)) * 1_000_000
    )
    midnight_micros = unix_date(date) * lit(MINUTES_PER_DAY * MICROS_PER_MINUTE)
    timestamp = timestamp_micros(midnight_micros + time_micros.cast("bigint"))
    return when(seconds <= 60 * MINUTES_PER_DAY, timestamp)


def time_bucket(ts: Column | str, minutes: int) -> Column:
    """Return the index of the `minutes`-wide bucket containing `ts`, counted from the Unix epoch."""
    micros = unix_micros(ts)
    width = lit(minutes * MICROS_PER_MINUTE)
    return call_function("div", micros - pmod(micros, width), width)


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of `ts`."""
    return date_from_unix_date(time_bucket(ts, MINUTES_PER_DAY).cast("int"))


def latest_first_sort_keys(ts: str) -> list[Column]:
    """Return ascending sort keys that put the latest timestamp first and nulls last."""
    return [isnull(ts), -unix_micros(ts)]


def format_timestamp(ts: Column) -> Column:
    """Format `ts` as ISO-8601 in UTC, truncated to milliseconds, which are omitted when zero."""
    epoch_interval = unix_seconds(ts) * expr("INTERVAL 1 SECOND")
    datetime_str = (expr("TIMESTAMP_NTZ '1970-01-01'") + epoch_interval).cast("string")
    millis = pmod(unix_millis(ts), lit(1000))
    fraction = when(millis > 0, lpad(millis.cast("string"), 4, ".00")).otherwise("")
    return concat(translate(datetime_str, " ", "T"), fraction, lit("Z"))
