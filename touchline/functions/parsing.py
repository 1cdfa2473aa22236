"""Column functions that turn feed text into typed values.

Every function here is a pure ``Column -> Column`` expression built from
``pyspark.sql.functions``, so it stays inside whole-stage code generation and
never depends on the session time zone: kickoffs are naive wall-clock
timestamps (``TIMESTAMP_NTZ``) and are never shifted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Kickoff text of the results feed: ``yyyy-MM-dd HH:mm:ss``.
KICKOFF_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
# Timestamps of the fixtures feed: ``yyyy-MM-ddTHH:mm:ssZ`` in UTC.
UTC_STAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"
DMY_DATE_PATTERN = r"^\d{2}/\d{2}/\d{4}$"
WHOLE_NUMBER_PATTERN = r"^[0-9]+$"
DECIMAL_PATTERN = r"^[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_kickoff(text: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text to ``TIMESTAMP_NTZ``; null when absent or malformed."""
    t = _col(text)
    return F.when(t.rlike(KICKOFF_PATTERN), t.try_cast("timestamp_ntz"))


def parse_utc_stamp(text: Column | str) -> Column:
    """``yyyy-MM-ddTHH:mm:ssZ`` to its UTC wall clock as ``TIMESTAMP_NTZ``; null if malformed."""
    t = _col(text)
    return F.when(
        t.rlike(UTC_STAMP_PATTERN),
        F.regexp_replace(t, "Z$", "").try_cast("timestamp_ntz"),
    )


def parse_iso_date(text: Column | str) -> Column:
    """``yyyy-MM-dd`` to ``DATE``; null for other text or impossible days."""
    t = _col(text)
    return F.when(t.rlike(ISO_DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))


def parse_match_date(text: Column | str) -> Column:
    """Statistics dates, written ``yyyy-MM-dd`` or ``dd/MM/yyyy``; null otherwise."""
    t = _col(text)
    return (
        F.when(t.rlike(ISO_DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))
        .when(t.rlike(DMY_DATE_PATTERN), F.try_to_date(t, "dd/MM/yyyy"))
    )


def date_part(ts: Column | str) -> Column:
    """Calendar date of a naive timestamp."""
    return _col(ts).cast("date")


def time_part(ts: Column | str) -> Column:
    """``HH:mm:ss`` of a naive timestamp, cut from its text form.

    ``date_format`` is avoided on purpose: it goes through the session time
    zone and can move wall-clock times that fall into a daylight-saving gap.
    """
    return F.substring(_col(ts).cast("string"), 12, 8)


def season_label(start_year: Column | str) -> Column:
    """2024 becomes ``2024-2025``."""
    y = _col(start_year)
    return F.concat(y.cast("string"), F.lit("-"), (y + 1).cast("string"))


def season_label_from_dates(start: Column | str, end: Column | str) -> Column:
    """First four characters of a season's start and end date, joined by a hyphen."""
    return F.concat(F.substring(_col(start), 1, 4), F.lit("-"), F.substring(_col(end), 1, 4))


def season_start_year(label: Column | str) -> Column:
    """Inverse of :func:`season_label`: the leading year of ``YYYY-YYYY``."""
    return F.substring(_col(label), 1, 4).try_cast("int")


def previous_season_label(label: Column | str) -> Column:
    """Label of the season that starts one year earlier."""
    return season_label(season_start_year(label) - 1)


def text_to_int(text: Column | str) -> Column:
    """Numeric text to ``INT``; null for null or non-numeric text."""
    return _col(text).try_cast("int")


def text_to_double(text: Column | str) -> Column:
    """Decimal text to ``DOUBLE``; null for null or non-numeric text, ``NaN`` included."""
    return nan_to_null(_col(text).try_cast("double"))


def nan_to_null(c: Column | str) -> Column:
    """NaN would poison ``max`` and ``avg`` in Spark; missing values are SQL NULL here."""
    x = _col(c)
    return F.when(~F.isnan(x), x)


def is_blank(c: Column | str) -> Column:
    """True for null or whitespace-only text."""
    x = _col(c)
    return x.isNull() | (F.trim(x) == "")
