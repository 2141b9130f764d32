"""Calendar arithmetic on dates and on timestamps without a time zone.

Spark's ``date_trunc`` and ``timestamp_diff`` convert such timestamps through the session time zone,
which shifts those that fall into a daylight-saving gap. These functions avoid that conversion.
"""

from collections.abc import Sequence

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from starwright.functions.text import full_match

# Supported date formats, each with its regex and the replacement that rewrites a match as an ISO date.
DATE_FORMATS = {
    "yyyy-MM-dd": (r"([0-9]{4})-([0-9]{2})-([0-9]{2})", "$1-$2-$3"),
    "dd/MM/yyyy": (r"([0-9]{2})/([0-9]{2})/([0-9]{4})", "$3-$2-$1"),
    "yyyyMMdd": (r"([0-9]{4})([0-9]{2})([0-9]{2})", "$1-$2-$3"),
}


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the month."""
    return F.trunc(F.to_date(timestamp), "month")


def date_key(timestamp: Column | str) -> Column:
    """Return the date as a yyyyMMdd integer."""
    return (
        F.year(timestamp) * 10000 + F.month(timestamp) * 100 + F.dayofmonth(timestamp)
    )


def time_key(timestamp: Column | str) -> Column:
    """Return the time of day as an HHmm integer."""
    return F.hour(timestamp) * 100 + F.minute(timestamp)


def interval_since_epoch(timestamp: Column) -> Column:
    """Return the interval since the Unix epoch, which unlike a timestamp can be negated to reverse a sort order."""
    return timestamp - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def epoch_micros(timestamp: Column) -> Column:
    """Return the number of microseconds since the Unix epoch."""
    return F.call_function(
        "div", interval_since_epoch(timestamp), F.expr("INTERVAL 1 MICROSECOND")
    )


def previous_instant(value: Column) -> Column:
    """Subtract one microsecond, the smallest representable step, from a timestamp or interval."""
    return value - F.expr("INTERVAL 1 MICROSECOND")


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, truncated toward zero."""
    return (end - start).cast("bigint")


def elapsed_minutes(start: Column, end: Column) -> Column:
    """Return the minutes from ``start`` to ``end``, truncated toward zero."""
    return (end - start).cast("interval minute").cast("bigint")


def months_spanned(start: Column, end: Column) -> Column:
    """Return an array with the first day of each month that overlaps ``start`` to ``end``, inclusive."""
    month_diff = (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)
    return F.transform(
        F.sequence(F.lit(0), month_diff), lambda n: F.add_months(month_start(start), n)
    )


def count_weekday(start: Column, end: Column, weekday: int) -> Column:
    """Count the occurrences of a weekday (0 for Monday) from ``start`` to ``end``, inclusive."""
    first_occurrence = F.pmod(weekday - F.weekday(start), F.lit(7))
    return F.floor((F.datediff(end, start) - first_occurrence) / 7) + 1


def parse_date(
    text: Column, formats: Sequence[str] = tuple(DATE_FORMATS), min_year: int = 1900
) -> Column:
    """Parse a date that exactly matches one of ``formats``; return null if invalid or before ``min_year``."""
    iso_candidates = [
        F.when(full_match(text, pattern), F.regexp_replace(text, pattern, replacement))
        for pattern, replacement in (DATE_FORMATS[name] for name in formats)
    ]
    date = F.coalesce(*iso_candidates).try_cast("date")
    return F.when(F.year(date) >= min_year, date)


def iana_zone_names(spark: SparkSession) -> list[str]:
    """Return the IANA ``Area/Location`` time zone names that the session's JVM supports."""
    zone_ids = spark.sql(
        "SELECT reflect('java.time.ZoneId', 'getAvailableZoneIds')"
    ).first()[0]
    # Java still lists the SystemV zones, which the IANA database has dropped.
    return [
        name
        for name in zone_ids.strip("[]").split(", ")
        if "/" in name and not name.startswith("SystemV/")
    ]
