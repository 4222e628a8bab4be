"""Strict, never-raising parsers for values that land as text.

Each parser returns a Column that is NULL for text that does not match the
accepted form, so a malformed value becomes a validation failure instead of an
exception, whatever the session's ANSI setting. A regular expression decides
the form and ``try_cast`` does the conversion, which also rejects impossible
calendar dates such as 2024-02-30 and integers outside 32 bits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted forms.
INT_TEXT = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
SPECIAL_FLOAT_TEXT = r"^(?i)[+-]?(nan|infinity)\z"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
LOCAL_TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}Z?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int(text) -> Column:
    """Optional sign and ASCII digits, surrounding spaces ignored, 32-bit range."""
    t = F.trim(_col(text))
    return F.when(t.rlike(INT_TEXT), t.try_cast("int"))


def parse_double(text) -> Column:
    """Decimal or exponent notation, or NaN / Infinity in any letter case."""
    t = F.trim(_col(text))
    return F.when(t.rlike(DECIMAL_TEXT) | t.rlike(SPECIAL_FLOAT_TEXT), t.try_cast("double"))


def parse_date(text) -> Column:
    """A real calendar date written exactly YYYY-MM-DD."""
    t = _col(text)
    return F.when(t.rlike(DATE_TEXT), t.try_cast("date"))


def parse_local_timestamp(text) -> Column:
    """Wall-clock time 'YYYY-MM-DDTHH:MM:SS', a space allowed for 'T', an
    optional trailing 'Z'; the time is kept as written (no zone shift)."""
    t = _col(text)
    return F.when(t.rlike(LOCAL_TIMESTAMP_TEXT), t.substr(1, 19).try_cast("timestamp_ntz"))


PARSERS = {
    "int": parse_int,
    "double": parse_double,
    "date": parse_date,
    "timestamp_ntz": parse_local_timestamp,
}
