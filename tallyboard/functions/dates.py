"""Date expressions: UTC days, months and their display labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# Days before a request's date whose month a board falls back to when empty.
FALLBACK_DAYS = 20


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def month_start(d) -> Column:
    """First day of the date's month."""
    return F.trunc(_col(d), "month")


def days_in_month(d) -> Column:
    return F.dayofmonth(F.last_day(_col(d)))


def month_label(d) -> Column:
    """English month name and four-digit year, e.g. ``February 2000``."""
    return F.date_format(_col(d), "MMMM yyyy")


def month_key(d) -> Column:
    """``yyyy-MM``."""
    return F.date_format(_col(d), "yyyy-MM")


def parse_board_date(dt) -> Column:
    """The date named by a request's ``dt``: exactly ``yyyy-MM`` or ``yyyy-MM-dd``.

    Anything else, including spaces or an impossible day, gives NULL.
    """
    t = _col(dt)
    return (F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}$"), F.try_to_date(t, "yyyy-MM"))
            .when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(t, "yyyy-MM-dd")))


def requested_month(dt, today) -> Column:
    """Month a request asks for; today's month when ``dt`` names no date."""
    return month_start(F.coalesce(parse_board_date(dt), _col(today)))


def fallback_month(today) -> Column:
    """Month of the day ``FALLBACK_DAYS`` before today."""
    return month_start(F.date_sub(_col(today), FALLBACK_DAYS))


def same_month(a, b) -> Column:
    """Both dates fall in the same year and month."""
    return month_start(a) == month_start(b)
