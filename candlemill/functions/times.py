"""UTC date and time helpers: bar frequencies, time buckets and date ranges."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Supported bar frequencies, from finest to coarsest.
FREQUENCIES = (
    "Minutely",
    "15Minutely",
    "Hourly",
    "Daily",
    "Weekly",
    "Monthly",
    "Yearly",
)
HOLDOUT_DAYS = 120

MICROS_PER_MINUTE = 60_000_000
MINUTES_PER_DAY = 1440

_CLOCK_MINUTES = {
    "Minutely": 1,
    "15Minutely": 15,
    "Hourly": 60,
    "Daily": MINUTES_PER_DAY,
}
_CALENDAR_UNITS = {"Weekly": "week", "Monthly": "month", "Yearly": "year"}
_LARGEST_EPOCH_MILLIS = (2**63 - 1) // 1000


def check_frequency(frequency: str) -> str:
    """Return ``frequency`` if it exactly matches a supported name, else raise ``ValueError``."""
    if frequency not in FREQUENCIES:
        raise ValueError(
            f"unknown frequency {frequency!r}; use one of {', '.join(FREQUENCIES)}"
        )
    return frequency


def nests_in(finer: str, coarser: str) -> bool:
    """Check if each ``finer`` bucket lies in one ``coarser`` bucket. Weeks can span months."""
    check_frequency(finer)
    check_frequency(coarser)
    if finer == "Weekly":
        return coarser == "Weekly"
    return FREQUENCIES.index(finer) <= FREQUENCIES.index(coarser)


def period_number(timestamp: Column | str, minutes: int) -> Column:
    """Return the number of whole ``minutes``-long periods from the epoch to ``timestamp``."""
    micros = F.unix_micros(timestamp)
    period_micros = F.lit(minutes * MICROS_PER_MINUTE)
    return F.call_function("div", micros - F.pmod(micros, period_micros), period_micros)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_number(timestamp, MINUTES_PER_DAY).cast("int"))


def utc_midnight(day: Column | date) -> Column:
    """Return the timestamp at the start of ``day`` in UTC."""
    return F.timestamp_seconds(
        F.unix_date(F.lit(day)).cast("bigint") * (MINUTES_PER_DAY * 60)
    )


def time_bucket(timestamp: Column | str, frequency: str) -> Column:
    """Truncate ``timestamp`` to the start of its UTC bucket. Weeks start on Monday."""
    if check_frequency(frequency) in _CALENDAR_UNITS:
        return utc_midnight(F.trunc(utc_date(timestamp), _CALENDAR_UNITS[frequency]))
    minutes = _CLOCK_MINUTES[frequency]
    return F.timestamp_seconds(period_number(timestamp, minutes) * (minutes * 60))


def epoch_ms_to_time(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp. Return null if out of range."""
    in_range = millis.between(-_LARGEST_EPOCH_MILLIS, _LARGEST_EPOCH_MILLIS)
    return F.timestamp_millis(F.when(in_range, millis))


def parse_date(text: Column) -> Column:
    """Parse a YYYY-MM-DD date. Return null for other formats and invalid dates."""
    return F.when(text.rlike(r"\A\d{4}-\d\d-\d\d\z"), text.try_cast("date"))


def parse_utc_time(text: Column) -> Column:
    """Parse YYYY-MM-DD HH:MM:SS or YYYY-MM-DD as a UTC timestamp. Return null if invalid."""
    day = parse_date(text)
    has_time = text.rlike(r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z")
    return F.when(has_time, F.concat(text, F.lit("Z")).try_cast("timestamp")).otherwise(
        utc_midnight(day)
    )


def format_utc_time(timestamp: Column | str) -> Column:
    """Format a timestamp as YYYY-MM-DD HH:MM:SS in UTC, with fractional seconds if non-zero."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch).cast(
        "string"
    )


def holdout_bounds(
    as_of: Column | date, days: int = HOLDOUT_DAYS
) -> tuple[Column, Column]:
    """Return the start and end dates of the holdout period ending on the run date ``as_of``."""
    return F.date_sub(F.lit(as_of), days), F.lit(as_of)
