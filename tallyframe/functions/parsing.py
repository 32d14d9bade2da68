"""Column expressions that turn raw text fields into typed values.

Every parser returns null for a value it rejects, so one bad field never
drops a row by itself: each analysis filters on the columns it uses.
All of them are built-in expressions and stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal or exponent notation, optional sign: "3", "-1.5", ".5", "1e1".
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# An optional minus sign and digits.
INTEGER_PATTERN = r"^-?[0-9]+$"
# Month/day/year with 1-2 digit month and day and a 2 or 4 digit year.
MDY_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}|[0-9]{2})$"
# yyyy-MM-dd HH:mm:ss.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
# Hours, minutes and seconds of 1 or 2 digits each.
HMS_PATTERN = r"^([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c) -> Column:
    """Double from text with surrounding blanks trimmed; null unless the text
    is a finite number in plain decimal or exponent notation (so "NaN",
    "inf", "two", "1,234.50" and "" are null)."""
    t = F.trim(_col(c))
    v = F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))
    return F.when(F.abs(v) < F.lit(float("inf")), v)


def parse_int(c) -> Column:
    """32-bit integer from trimmed text made of an optional minus sign and
    digits ("07" is 7); null for anything else or out of range."""
    t = F.trim(_col(c))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def is_digits(c) -> Column:
    """True when the trimmed text is all digits (a data row id, not a header)."""
    return F.coalesce(F.trim(_col(c)).rlike(r"^[0-9]+$"), F.lit(False))


def parse_mdy_date(c) -> Column:
    """Date from M/d/yyyy or M/d/yy text (yy means 20yy), blanks trimmed;
    null unless it names a real calendar day."""
    t = F.trim(_col(c))
    m = F.regexp_extract(t, MDY_PATTERN, 1)
    d = F.regexp_extract(t, MDY_PATTERN, 2)
    y = F.regexp_extract(t, MDY_PATTERN, 3)
    year = F.when(F.length(y) == 2, F.lit(2000) + y.try_cast("int")).otherwise(y.try_cast("int"))
    text = F.concat_ws("-", F.lpad(year.cast("string"), 4, "0"), m, d)
    return F.when(t.rlike(MDY_PATTERN), F.try_to_date(text, "y-M-d"))


def parse_timestamp(c) -> Column:
    """Wall-clock timestamp (no zone) from yyyy-MM-dd HH:mm:ss text, blanks
    trimmed; null unless it names a real day and time."""
    t = F.trim(_col(c))
    return F.when(t.rlike(TIMESTAMP_PATTERN), t.try_cast("timestamp_ntz"))


def hms_parts(c, max_hour: int = 23):
    """(hour, minute, second) integer columns of h:m:s text with 1-2 digit
    parts, blanks trimmed; all null when the text is not such a time or
    the hour is above ``max_hour`` or minute/second above 59."""
    t = F.trim(_col(c))
    h = F.regexp_extract(t, HMS_PATTERN, 1).try_cast("int")
    m = F.regexp_extract(t, HMS_PATTERN, 2).try_cast("int")
    s = F.regexp_extract(t, HMS_PATTERN, 3).try_cast("int")
    ok = t.rlike(HMS_PATTERN) & (h <= max_hour) & (m <= 59) & (s <= 59)
    return F.when(ok, h), F.when(ok, m), F.when(ok, s)


def epoch_seconds_ntz(c) -> Column:
    """Seconds since 1970-01-01 00:00 of a wall-clock timestamp read as
    UTC, without the session time zone (so no daylight-saving gap or
    overlap can move it)."""
    c = _col(c)
    return (F.unix_date(F.to_date(c)).cast("long") * 86400 + F.hour(c) * 3600
            + F.minute(c) * 60 + F.second(c))


def ntz_from_epoch_seconds(seconds) -> Column:
    """The wall-clock timestamp (no zone) that is ``seconds`` after
    1970-01-01 00:00."""
    return F.timestamp_add("SECOND", seconds, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def hour_of_time(c, max_hour: int = 23) -> Column:
    return hms_parts(c, max_hour)[0]


def seconds_of_time(c, max_hour: int = 47) -> Column:
    h, m, s = hms_parts(c, max_hour)
    return h * 3600 + m * 60 + s
