"""Date predicates and timestamp conversions. The reference time is always passed in and always UTC."""

from collections.abc import Collection
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date partition columns and their zero-padded formats.
DAY_PARTITION_FORMATS = {"year": "yyyy", "month": "MM", "day": "dd"}
HOUR_PARTITION_FORMATS = DAY_PARTITION_FORMATS | {"hour": "HH"}

_ISO_TIME_PATTERN = (
    r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?\z"
)
# Unix timestamps for the first second of year 1 and the last second of year 9999.
_UNIX_TIME_RANGE = (-62_135_596_800, 253_402_300_799)


def as_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be UTC."""
    return (
        timestamp.replace(tzinfo=UTC)
        if timestamp.tzinfo is None
        else timestamp.astimezone(UTC)
    )


def start_of_day(day: date) -> datetime:
    """Return midnight UTC at the start of ``day``."""
    return datetime.combine(day, time(), UTC)


def previous_day(timestamp: datetime) -> date:
    """Return the last complete UTC day before ``timestamp``."""
    return as_utc(timestamp).date() - timedelta(days=1)


def timestamp_literal(timestamp: datetime) -> Column:
    """Create a timestamp literal that is independent of the system time zone."""
    return F.lit(as_utc(timestamp))


def between_days(col_name: str, first_day: date, last_day: date) -> Column:
    """Check whether a date column is within an inclusive range.

    Uses SQL date literals because PySpark cannot convert dates before year 1000, which
    point-of-sale terminals send when their clock is zeroed.
    """
    return F.expr(
        f"`{col_name}` >= DATE'{first_day.isoformat()}' AND `{col_name}` <= DATE'{last_day.isoformat()}'"
    )


def on_days(col_name: str, days: Collection[date | None] | None) -> Column:
    """Check whether a date column is in ``days``. A ``None`` entry matches nulls; ``days=None`` matches all rows.

    Also adds a min/max range predicate. Unlike an IN list, it is pushed down to Parquet even when
    the date is derived from a timestamp.
    """
    if not days:
        return F.lit(days is None)
    if None in days:
        return F.col(col_name).isNull() | on_days(col_name, set(days) - {None})
    date_literals = ", ".join(f"DATE'{day.isoformat()}'" for day in sorted(days))
    return between_days(col_name, min(days), max(days)) & F.expr(
        f"`{col_name}` IN ({date_literals})"
    )


def date_range(first_day: date, last_day: date) -> list[date]:
    """Return all dates in an inclusive range."""
    return [
        first_day + timedelta(days=offset)
        for offset in range((last_day - first_day).days + 1)
    ]


def month_start(day: date, months_back: int = 0) -> date:
    """Return the first day of the month that is ``months_back`` months before ``day``."""
    year, month = divmod(12 * day.year + day.month - 1 - months_back, 12)
    return date(year, month + 1, 1)


def in_trailing_days(col_name: str, as_of: date, days: int) -> Column:
    """Check whether a date is at most ``days`` days before ``as_of``. There is no upper bound."""
    return F.col(col_name) >= as_of - timedelta(days=days)


def in_trailing_months(col_name: str, as_of: date, months: int) -> Column:
    """Check whether a date is in or after the month that is ``months`` months before ``as_of``."""
    return F.col(col_name) >= month_start(as_of, months)


def is_weekend(day: Column | str) -> Column:
    """Check whether a date or timestamp falls on a Saturday or Sunday."""
    return F.weekday(day) >= 5


def bucket_start(value: Column, width: int) -> Column:
    """Round ``value`` down to a multiple of ``width``."""
    return value - F.pmod(value, F.lit(width))


def date_partition_columns(
    timestamp: Column | str, partition_formats: dict[str, str]
) -> dict[str, Column]:
    """Derive partition columns (year, month, etc.) from a date or timestamp."""
    return {
        col_name: F.date_format(timestamp, pattern)
        for col_name, pattern in partition_formats.items()
    }


def build_partition_path(root: str, partition_cols: dict[str, Column]) -> Column:
    """Build a path such as ``root/year=2026/month=04``. Return null if any partition value is null."""
    return F.concat(
        F.lit(root),
        *(
            F.concat(F.lit(f"/{col_name}="), value)
            for col_name, value in partition_cols.items()
        ),
    )


def day_partition_path(day: date) -> str:
    """Return the partition path for ``day``, relative to the dataset root."""
    return f"year={day.year:04d}/month={day.month:02d}/day={day.day:02d}"


def format_batch_name(timestamp: Column) -> Column:
    """Format an import timestamp as a batch name: ``batch_YYYYMMDD_HHMMSS``."""
    return F.date_format(timestamp, "'batch_'yyyyMMdd_HHmmss")


def to_iso_time(timestamp: Column | str) -> Column:
    """Format a timestamp as an ISO 8601 string with microseconds and a UTC offset."""
    return F.date_format(timestamp, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx")


def from_iso_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, returning null if invalid. Assume UTC if there is no offset."""
    with_seconds = F.regexp_replace(text, r"\A(.{16})(?!:)", "$1:00")
    return F.when(text.rlike(_ISO_TIME_PATTERN), with_seconds.try_cast("timestamp"))


def from_unix_time(text: Column) -> Column:
    """Parse Unix epoch seconds as a timestamp, returning null if invalid or outside years 1 to 9999."""
    seconds = text.try_cast("decimal(18,6)")
    return F.when(seconds.between(*_UNIX_TIME_RANGE), F.timestamp_seconds(seconds))
