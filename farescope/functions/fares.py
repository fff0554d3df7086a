"""Column expressions that turn the text columns of fare sheets into features.

Every function takes and returns :class:`pyspark.sql.Column` objects, so the
work stays inside Spark's generated code; nothing here runs Python per row.
All parsing is written to tolerate bad input under ANSI mode: a value that
does not convert becomes NULL (or the documented default), never an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-first dates with a one- or two-digit day and month and a four-digit year.
JOURNEY_DATE_SHAPE = r"^\d{1,2}/\d{1,2}/\d{4}$"
JOURNEY_DATE_FORMAT = "d/M/yyyy"

# English three-letter month abbreviations, in calendar order (arrival texts).
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
                       "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# Arrival texts: 'HH:MM', optionally followed by ' dd Mon' for a later day.
ARRIVAL_SHAPE = r"^(\d{2}):(\d{2})(?: (\d{1,2}) ([A-Z][a-z]{2}))?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def journey_date(text: Column | str) -> Column:
    """Parse a day/month/year journey date; anything else becomes NULL.

    Outer spaces are trimmed. One- or two-digit day and month and a four-digit
    year are accepted; impossible days such as 31/02 give NULL.
    """
    t = F.trim(_col(text))
    return F.when(t.rlike(JOURNEY_DATE_SHAPE), F.try_to_date(t, JOURNEY_DATE_FORMAT))


def journey_month(date: Column | str) -> Column:
    """Month of the journey, 1 to 12 (NULL for a NULL date)."""
    return F.month(_col(date))


def journey_year(date: Column | str) -> Column:
    """Calendar year of the journey (NULL for a NULL date)."""
    return F.year(_col(date))


def journey_weekday(date: Column | str) -> Column:
    """Day of week, Sunday = 1 to Saturday = 7 (NULL for a NULL date)."""
    return F.dayofweek(_col(date))


def weekend_flag(weekday: Column | str) -> Column:
    """1 for Saturday or Sunday, else 0 (a NULL weekday gives 0)."""
    return F.when(_col(weekday).isin(1, 7), F.lit(1)).otherwise(F.lit(0))


def departure_hour(text: Column | str) -> Column:
    """The first two characters of the departure time as an integer, else 0.

    No range check is made: '99:00' gives 99, while '9:30', 'noon' and NULL
    give 0, which inflates hour 0 on the peak-hours chart.
    """
    return F.coalesce(F.substring(_col(text), 1, 2).try_cast("int"), F.lit(0))


def duration_minute_part(text: Column | str) -> Column:
    """The digit run just before the first 'm' that follows a digit, else 0.

    Only the minute part of a duration is read: '2h 50m' gives 50 and '19h'
    gives 0. Matching is case-sensitive.
    """
    return F.coalesce(
        F.regexp_extract(_col(text), r"(\d+)m", 1).try_cast("int"), F.lit(0))


def duration_total_minutes(text: Column | str) -> Column:
    """Whole duration in minutes, 60 * hours + minutes, missing parts 0.

    Hours are the digit run just before the first 'h' that follows a digit,
    minutes likewise before 'm'; matching is case-sensitive. A total beyond
    the integer range counts as 0, like other unreadable text.
    """
    c = _col(text)
    hours = F.coalesce(F.regexp_extract(c, r"(\d+)h", 1).try_cast("int"), F.lit(0))
    minutes = F.coalesce(F.regexp_extract(c, r"(\d+)m", 1).try_cast("int"), F.lit(0))
    return F.coalesce((hours.cast("bigint") * 60 + minutes).try_cast("int"), F.lit(0))


def stop_count(text: Column | str) -> Column:
    """Number of stops read from the stop text.

    Exactly 'non-stop' is 0; otherwise the first of the digits 1, 2, 3, 4 the
    text contains, tried in that order; otherwise 0 (NULL included). So
    '21 stops' counts as 1 and '5 stops' as 0.
    """
    c = _col(text)
    return (F.when(c == "non-stop", 0)
            .when(c.contains("1"), 1)
            .when(c.contains("2"), 2)
            .when(c.contains("3"), 3)
            .when(c.contains("4"), 4)
            .otherwise(0))


def is_blank(text: Column | str) -> Column:
    """True when the text is NULL or only white space."""
    c = _col(text)
    return c.isNull() | c.rlike(r"^\s*$")


def price_missing(price: Column | str) -> Column:
    """True when a price is NULL or NaN."""
    c = _col(price)
    return c.isNull() | F.isnan(c)


def hash_bucket(key: Column | str, salt: str, buckets: int) -> Column:
    """Deterministic bucket of a key: the first eight hex digits of
    MD5('<salt>:<key>') read as an unsigned integer, modulo ``buckets``.

    The value depends only on the key, never on row order or partitioning.
    """
    digest = F.md5(F.concat(F.lit(f"{salt}:"), _col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % buckets


def route_codes(route: Column | str) -> Column:
    """Airport codes of a route text split at each arrow, pieces trimmed."""
    return F.transform(F.split(_col(route), "→"), lambda piece: F.trim(piece))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def arrival_date(arrival_text: Column | str, journey: Column | str) -> Column:
    """Arrival date from an arrival text and the journey date.

    'HH:MM' arrives on the journey date. 'HH:MM dd Mon' arrives on the first
    date on or after the journey date with that day and month. Other texts,
    or a NULL journey date, give NULL.
    """
    text = _col(arrival_text)
    jd = _col(journey)
    shaped = text.rlike(ARRIVAL_SHAPE)
    day = F.regexp_extract(text, ARRIVAL_SHAPE, 3)
    mon_name = F.regexp_extract(text, ARRIVAL_SHAPE, 4)
    month_no = F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), mon_name)

    def candidate(years_ahead: int) -> Column:
        text_date = F.concat_ws(
            "-", (F.year(jd) + years_ahead).cast("string"),
            month_no.cast("string"), day)
        d = F.try_to_date(text_date, "y-M-d")
        return F.when(d >= jd, d)

    # A 29 February can be up to eight years ahead (e.g. 2096 -> 2104).
    later = F.coalesce(*[candidate(k) for k in range(0, 9)])
    return (F.when(jd.isNull() | ~shaped, F.lit(None).cast("date"))
            .when(day == "", jd)
            .when(month_no > 0, later))
