"""Event-time parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trailwatch.functions.text import strip_unicode

# yyyy-MM-dd, 'T' or one space, HH:mm:ss, optional 1-6 fraction digits, optional 'Z'.
_ISO_WALL_CLOCK = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
                   r"(\.[0-9]{1,6})?Z?$")


def parse_wall_clock(c: Column, formats: tuple[str, ...] = ()) -> Column:
    """Parse ISO-like event text into a TIMESTAMP_NTZ that keeps the written wall clock.

    A trailing 'Z' causes no zone shift and the session time zone plays no part.
    Anything else (impossible dates, hour 25, day-first forms, epoch numbers,
    words, empty text) gives null, unless it matches one of ``formats``."""
    text = strip_unicode(c)
    # In text that matched, 'T' can only be the separator and 'Z' only the suffix.
    normal = F.translate(text, "TZ", " ")
    iso = F.when(text.rlike(_ISO_WALL_CLOCK), normal.try_cast("timestamp_ntz"))
    # The CSV reader parses a pattern without a time zone and gives null for other text.
    return F.coalesce(iso, *[F.from_csv(text, "t timestamp_ntz", {"timestampNTZFormat": f, "sep": "\x01"})["t"] for f in formats])


def wall_clock_text(ts: Column) -> Column:
    """yyyy-MM-dd HH:mm:ss, with '.' and six digits only when microseconds are non-zero;
    'NaT' for a missing time."""
    base = F.date_format(ts, "yyyy-MM-dd HH:mm:ss")
    micros = F.date_format(ts, "SSSSSS")
    text = F.when(micros == "000000", base).otherwise(F.concat(base, F.lit("."), micros))
    return F.coalesce(text, F.lit("NaT"))
