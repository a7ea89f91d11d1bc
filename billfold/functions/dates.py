"""Date text as it appears in alerts and forms, and its conversion to instants.

The session time zone is pinned to UTC by every job, so timestamps below are
UTC instants and UTC calendar days.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An English full month name, a one- or two-digit day, a comma, and a year.
_LONG_DATE_SHAPE = r"^[A-Za-z]+ [0-9]{1,2}, [0-9]{4}$"
_ISO_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def long_date(ts: Column) -> Column:
    """The UTC calendar day of ``ts`` written like ``March 08, 2024``."""
    return F.date_format(ts, "MMMM dd, yyyy")


def parse_long_date(text: Column) -> Column:
    """``March 5, 2024`` / ``March 05, 2024`` at UTC midnight; null otherwise.

    Impossible days (``February 30, 2024``) give null.
    """
    return F.when(
        text.rlike(_LONG_DATE_SHAPE), F.try_to_timestamp(text, F.lit("MMMM d, yyyy"))
    )


def parse_transaction_date(text: Column) -> Column:
    """A transaction date given as ``yyyy-MM-dd`` or as a long English date."""
    iso = F.when(text.rlike(_ISO_DATE_SHAPE), F.try_to_timestamp(text, F.lit("yyyy-MM-dd")))
    return F.coalesce(iso, parse_long_date(text))


def parse_update_time(text: Column) -> Column:
    """Update times written ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    shape = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
    return F.when(text.rlike(shape), F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")))


def rfc3339_instant(text: Column) -> Column:
    """An RFC 3339 instant such as ``2024-02-27T01:15:54.123Z`` or with an offset."""
    return F.coalesce(
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX")),
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]X")),
    )
