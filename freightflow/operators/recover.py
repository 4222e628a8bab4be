"""Repair rejected shipments whose only fault is notation or an identical repeat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightflow.operators.validate import TYPED_COLUMNS, annotate_shipments, valid_shipments
from freightflow.sources.tables import LOAD_STAMP, SHIPMENT_COLUMNS

#: A number whose commas stand only before groups of three digits.
GROUPED_NUMBER = r"^ *[+-]?[0-9]{1,3}(,[0-9]{3})+([.][0-9]*)? *\z"
SLASHED_DATE = r"^([0-9]{4})/([0-9]{2})/([0-9]{2})\z"


def repaired(name: str) -> Column:
    """A landed column with its notation repaired; other text stays as it is."""
    text = F.col(name)
    if name == "status":
        return F.replace(F.lower(F.trim(text)), F.lit(" "), F.lit("_"))
    if name == "cost":
        return F.when(text.rlike(GROUPED_NUMBER), F.replace(text, F.lit(","), F.lit(""))).otherwise(text)
    if TYPED_COLUMNS.get(name) == "date":
        return F.regexp_replace(text, SLASHED_DATE, "$1-$2-$3")
    return text


def recover_quarantined(landed: DataFrame) -> DataFrame:
    """The rejected rows of one batch that pass all rules once repaired, typed, with
    the reason they were rejected for.

    Rows that agree in all but their load stamp become one, with the earliest stamp.
    Ids that still have several rows stay rejected, as nothing tells which one holds.
    """
    single = (
        annotate_shipments(landed)
        .groupBy(*SHIPMENT_COLUMNS)
        .agg(F.min(LOAD_STAMP).alias(LOAD_STAMP), F.first("reason").alias("original_reason"))
    )
    mended = single.withColumns({c: repaired(c) for c in SHIPMENT_COLUMNS})
    return valid_shipments(annotate_shipments(mended).where("original_reason != ''"), keep=["original_reason"])
