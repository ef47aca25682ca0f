"""Calendar features. Forecast dates are local to their city and never shifted by a time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"


def parse_iso_date(text: Column) -> Column:
    """Parse `text` as a YYYY-MM-DD date, returning null for any other input."""
    return F.when(text.rlike(rf"\A{ISO_DATE_PATTERN}\z"), text.try_cast("date"))


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal. `lit` would shift the value by the system time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'")


def day_of_week(day: Column | str) -> Column:
    """Return the full English weekday name."""
    return F.date_format(day, "EEEE")


def is_weekend(day: Column | str) -> Column:
    """Return true for Saturday and Sunday."""
    return F.weekday(day) >= 5


def days_ahead(day: Column | str, as_of: Column | str) -> Column:
    """Return the number of days from `as_of` to `day`, negative for earlier dates."""
    return F.datediff(day, as_of)


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before `day`."""
    return F.date_sub(day, F.weekday(day))


def period_start(col_name: str, minutes: int) -> Column:
    """Truncate a local timestamp to the start of its hour-aligned window of `minutes`.

    `date_trunc` would convert through the session time zone and shift timestamps that fall in a
    daylight saving time gap.
    """
    if 60 % minutes:
        raise ValueError(f"periods of {minutes} minutes do not fill an hour")
    elapsed = f"0, 0, extract(MINUTE FROM {col_name}) % {minutes}, extract(SECOND FROM {col_name})"
    return F.expr(f"{col_name} - make_dt_interval({elapsed})")
