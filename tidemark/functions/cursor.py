"""Cursor values as typed columns and as watermark text.

A watermark is stored as text. It is written losslessly (``CAST(cursor AS STRING)``: whole
seconds, plus the fraction when it is nonzero, without trailing zeros; integers in decimal) and
read back as the cursor's own type, so comparisons are between typed values, never strings.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Cursor type names accepted in a table spec, mapped to the Spark type they are read as.
CURSOR_TYPES = {
    "timestamp_ntz": T.TimestampNTZType(),
    "timestamp": T.TimestampType(),
    "date": T.DateType(),
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "integer": T.IntegerType(),
    "long": T.LongType(),
}

WHOLE_SECONDS = "yyyy-MM-dd HH:mm:ss"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def watermark_text(c: Column | str) -> Column:
    """Lossless text of a cursor value: the form stored as a watermark."""
    return _c(c).cast("string")


def display_text(c: Column | str, dtype: T.DataType | None = None) -> Column:
    """Whole-second text of a time cursor (``yyyy-MM-dd HH:mm:ss``); other types as plain text."""
    if dtype is None or isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return F.date_format(_c(c), WHOLE_SECONDS)
    return _c(c).cast("string")


def parse_cursor_text(text: Column | str, dtype: T.DataType) -> Column:
    """Read watermark text as the cursor's type; unparsable text gives NULL (never an error)."""
    return _c(text).try_cast(dtype)


def spark_type_of(type_name: str | None) -> T.DataType | None:
    if type_name is None:
        return None
    return CURSOR_TYPES.get(type_name.strip().lower())


def ntz_as_utc_instant(c: Column | str) -> Column:
    """A ``TIMESTAMP_NTZ`` wall-clock value as the ``TIMESTAMP`` instant of the same wall clock in
    UTC, computed with integer arithmetic so the session time zone never enters."""
    col = _c(c)
    day = F.unix_date(col.cast("date")).cast("long")
    micros = ((F.hour(col) * 3600 + F.minute(col) * 60 + F.second(col)).cast("long") * 1_000_000
              + F.date_format(col, "SSSSSS").cast("long"))
    return F.timestamp_micros(day * F.lit(86_400_000_000) + micros)


def typed_literal(value, dtype: T.DataType) -> Column:
    """A literal of ``dtype`` from a Python value, exact whatever the session and process time
    zones: wall-clock values travel as text, so nothing is shifted on the way in."""
    if value is None:
        return F.lit(None).cast(dtype)
    if isinstance(dtype, T.TimestampNTZType) and isinstance(value, _dt.datetime):
        return F.lit(value.replace(tzinfo=None).isoformat(sep=" ")).cast(dtype)
    if isinstance(dtype, T.DateType) and isinstance(value, _dt.date):
        return F.lit(value.isoformat()).cast(dtype)
    return F.lit(value).cast(dtype)


def unix_day(instant: Column | str) -> Column:
    """The UTC calendar date of a ``TIMESTAMP`` instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(instant)) / F.lit(86_400_000_000)).cast("int"))


def micros_between(later: Column | str, earlier: Column | str) -> Column:
    """Microseconds from ``earlier`` to ``later`` for wall-clock (``TIMESTAMP_NTZ``) values, with
    no time-zone or daylight-saving shift."""
    return F.unix_micros(ntz_as_utc_instant(later)) - F.unix_micros(ntz_as_utc_instant(earlier))
