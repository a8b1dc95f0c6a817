"""Parsing of landed text into typed values.

All rules are Column expressions so that they run inside whole-stage codegen
and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of ids and numbers: space, tab, newline,
# carriage return, vertical tab and form feed.
WHITE_SPACE = " \t\n\r\x0b\f"
# A reading time: date and time separated by 'T' or a space, optionally
# followed by a fraction of a second and/or a zone offset (which is dropped,
# never applied).
READING_TIME_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})?$"
)
# A plain decimal number with '.' as the separator (no exponent, no comma).
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"
JSON_NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
# The strict first-19-characters shape of a feed time.
FEED_ISO_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$"
# A feed epoch in milliseconds: only digits, more than ten of them.
FEED_EPOCH_MS_PATTERN = r"^\d{11,}$"
# Largest epoch millisecond value that still maps to a year below 10000.
MAX_EPOCH_MS = 253402300799999
# The gauge feed reports wall time at UTC+05:30.
FEED_ZONE_OFFSET_SECONDS = 5 * 3600 + 30 * 60


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space, tabs included (``trim`` keeps tabs)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(c, F.lit(WHITE_SPACE))


def parse_decimal(col: Column | str) -> Column:
    """Text to DOUBLE when the trimmed text is a decimal number, else NULL.

    Blank, ``n/a``, ``NaN`` and decimal commas are not numbers; ``0`` and
    sentinels such as ``-9999`` are kept as the numbers they are.
    """
    t = strip_ws(col)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def parse_json_number(col: Column | str) -> Column:
    """As :func:`parse_decimal`, also reading the exponents that JSON writes for small and large numbers."""
    t = strip_ws(col)
    return F.when(t.rlike(JSON_NUMBER_PATTERN), t.try_cast("double"))


def parse_reading_time(col: Column | str) -> Column:
    """Text to TIMESTAMP_NTZ by the gauge history rule.

    The first 19 characters must be a real calendar time written
    ``yyyy-MM-ddTHH:mm:ss`` or ``yyyy-MM-dd HH:mm:ss``; any fraction or zone
    offset after them is cut off, not applied.
    """
    t = strip_ws(col)
    return F.when(
        t.rlike(READING_TIME_PATTERN), F.substring(t, 1, 19).try_cast("timestamp_ntz")
    )


def parse_feed_time(col: Column | str) -> Column:
    """Raw feed ``dataTime`` text to a local wall-clock TIMESTAMP_NTZ.

    Branches, in order: text containing 'T' and longer than 15 characters is
    read from its first 19 characters (zone offsets are cut off); text of
    more than ten digits is epoch milliseconds shown at UTC+05:30, truncated
    to the second; anything else is NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    head = F.substring(c, 1, 19)
    iso = F.when(head.rlike(FEED_ISO_PATTERN), head.try_cast("timestamp_ntz"))
    millis = c.try_cast("bigint")
    epoch = F.when(
        c.rlike(FEED_EPOCH_MS_PATTERN) & (millis <= F.lit(MAX_EPOCH_MS)),
        F.timestamp_add(
            "SECOND",
            F.floor(millis / 1000) + F.lit(FEED_ZONE_OFFSET_SECONDS),
            F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
        ),
    )
    return (
        F.when(c.contains("T") & (F.length(c) > 15), iso)
        .when(c.rlike(FEED_EPOCH_MS_PATTERN), epoch)
        .otherwise(F.lit(None).cast("timestamp_ntz"))
    )


def parse_iso_date(col: Column | str) -> Column:
    """``yyyy-MM-dd`` text to DATE when it is a real date, else NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}$"), c.try_cast("date"))


def parse_form_date(col: Column | str) -> Column:
    """Form date text, ``yyyy-MM-dd`` or ``yyyy/MM/dd``, to DATE; NULL if not a real date."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(
        c.rlike(r"^\d{4}[-/]\d{2}[-/]\d{2}$")
        & (F.substring(c, 5, 1) == F.substring(c, 8, 1)),
        F.translate(c, "/", "-").try_cast("date"),
    )


def parse_payload_time(date: Column | str, time: Column | str) -> Column:
    """Telemetry ``date`` (yyyy-MM-dd) and ``time`` (H:mm:ss or HH:mm:ss) to TIMESTAMP_NTZ."""
    d = F.col(date) if isinstance(date, str) else date
    t = F.col(time) if isinstance(time, str) else time
    padded = F.when(F.length(t) == 7, F.concat(F.lit("0"), t)).otherwise(t)
    ok = d.rlike(r"^\d{4}-\d{2}-\d{2}$") & t.rlike(r"^\d{1,2}:\d{2}:\d{2}$")
    return F.when(ok, F.concat_ws(" ", d, padded).try_cast("timestamp_ntz"))
