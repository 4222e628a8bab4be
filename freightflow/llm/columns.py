"""Column expressions on texts that stay inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The ASCII white space characters: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \t\n\x0b\f\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def filled(text: str) -> Column:
    """The text column with null as the empty text."""
    return F.coalesce(F.col(text).cast("string"), F.lit(""))


def strip(text: Column) -> Column:
    """Without ASCII white space at both ends."""
    return F.btrim(text, F.lit(SPACES))


def fold_case(text: Column) -> Column:
    """A to Z in lower case, all other characters as they are."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, _UPPER, _UPPER.lower())
    )


def words(text: Column) -> Column:
    """Array of the maximal runs of characters other than ASCII white space."""
    return F.filter(F.split(strip(text), "[\\x20\\x09-\\x0D]+"), lambda w: w != "")


def word_count(text: Column) -> Column:
    """Number of such runs."""
    body = strip(text)
    return F.when(body == "", F.lit(0)).otherwise(F.size(F.split(body, "[\\x20\\x09-\\x0D]+"))).cast("long")


def let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]
