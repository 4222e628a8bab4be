"""Validation of landed shipment records.

A landed row keeps its raw text. ``annotate_shipments`` adds typed copies of
quantity, cost and the four dates and a ``reason``: the messages of every rule
the row fails, joined with '; ' in rule order, or '' for a valid row. Valid
rows are staged with typed values; rejected rows are quarantined with their raw
text, so nothing is lost and every input row lands in exactly one output.

Repeated ids are found with a skew-safe grouped count joined back to the rows
(never a list collected to the driver), and every copy of a repeated id is
rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightflow.functions.parse import PARSERS
from freightflow.functions.skew import with_key_count
from freightflow.sources.tables import LOAD_STAMP, SHIPMENT_COLUMNS

# Statuses a shipment record may carry, and the message naming them.
VALID_STATUSES = ("delayed", "delivered", "in_transit")
STATUS_MESSAGE = "status not in ['delayed', 'delivered', 'in_transit']"

# Columns that get a typed copy, with the type they are parsed to.
TYPED_COLUMNS = {
    "quantity": "int",
    "cost": "double",
    "shipment_date": "date",
    "order_date": "date",
    "promised_delivery_date": "date",
    "actual_delivery_date": "date",
}

# Typed shipment schema, in column order.
SHIPMENT_SCHEMA = (
    ("shipment_id", "string"),
    ("part_name", "string"),
    ("carrier_name", "string"),
    ("quantity", "int"),
    ("cost", "double"),
    ("shipment_date", "date"),
    ("status", "string"),
    ("warehouse_id", "string"),
    ("order_date", "date"),
    ("promised_delivery_date", "date"),
    ("actual_delivery_date", "date"),
)

_ID_ROWS = "_ff_id_rows"


def typed(name: str) -> str:
    return f"typed_{name}"


def coerce_shipment_types(df: DataFrame) -> DataFrame:
    """Every row and column unchanged, plus ``typed_<col>`` for quantity, cost
    and the four dates; text that does not parse gives NULL, nothing raises."""
    return df.withColumns({typed(c): PARSERS[t](F.col(c)) for c, t in TYPED_COLUMNS.items()})


def shipment_rules(duplicate: Column) -> list[tuple[Column, str]]:
    """The ten rules, in order, as (fails-when, message). ``duplicate`` is the
    predicate 'this id occurs in more than one row of the batch'."""
    sid = F.col("shipment_id")
    qty = F.col(typed("quantity"))
    cost = F.col(typed("cost"))
    status = F.col("status")
    rules = [
        (sid.isNull() | (F.trim(sid) == ""), "shipment_id is null"),
        (duplicate, "shipment_id is duplicate"),
        (qty.isNull(), "quantity cannot be coerced to int"),
        (qty <= 0, "quantity is not a positive integer"),
        (cost.isNull(), "cost cannot be coerced to float"),
        (cost < 0, "cost is negative"),
        (status.isNotNull() & ~status.isin(*VALID_STATUSES), STATUS_MESSAGE),
    ]
    for c in ("shipment_date", "order_date", "promised_delivery_date"):
        rules.append((F.col(typed(c)).isNull(), f"{c} cannot be parsed as a date"))
    return rules


def annotate_reasons(df: DataFrame, rules) -> DataFrame:
    """``reason``: messages of the failed rules joined with '; ', '' if none.
    A rule whose predicate is NULL does not fire (three-valued logic)."""
    return df.withColumn(
        "reason", F.concat_ws("; ", *[F.when(pred, F.lit(msg)) for pred, msg in rules])
    )


def annotate_shipments(df: DataFrame, batch_keys=()) -> DataFrame:
    """Landed rows plus typed copies and ``reason``.

    ``batch_keys`` names columns that split the input into independent batches
    (for example the load day); repeated ids are counted within a batch only.
    """
    counted = with_key_count(
        coerce_shipment_types(df), [*batch_keys, "shipment_id"], _ID_ROWS, repeated_only=True
    )
    annotated = annotate_reasons(counted, shipment_rules(F.col(_ID_ROWS).isNotNull()))
    return annotated.drop(_ID_ROWS)


def validate_shipments(df: DataFrame, batch_keys=()) -> DataFrame:
    """Every landed row and column, plus the joined ``reason``."""
    return annotate_shipments(df, batch_keys).select(*df.columns, "reason")


def valid_shipments(annotated: DataFrame, keep=()) -> DataFrame:
    """Rows with an empty reason; typed values replace the raw text. Columns named in
    ``keep`` are passed on."""
    cols = [
        F.col(typed(c)).alias(c) if c in TYPED_COLUMNS else F.col(c) for c in SHIPMENT_COLUMNS
    ]
    extra = [c for c in annotated.columns if c == LOAD_STAMP or c == "load_date"]
    return annotated.where(F.col("reason") == "").select(*cols, *extra, *keep)


def quarantined_shipments(annotated: DataFrame) -> DataFrame:
    """Rows with a non-empty reason, with their raw text, loaded_at and reason."""
    extra = [c for c in annotated.columns if c == "load_date"]
    return annotated.where(F.col("reason") != "").select(
        *SHIPMENT_COLUMNS, LOAD_STAMP, "reason", *extra
    )


def duplicate_shipment_ids(df: DataFrame) -> DataFrame:
    """Non-NULL ids carried by two or more rows, with the number of rows.
    Partial aggregation combines copies map-side, so a hot id costs nothing."""
    return (
        df.where(F.col("shipment_id").isNotNull())
        .groupBy("shipment_id")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
    )


def gate_counts(annotated: DataFrame, threshold: float = 0.10, group_by=()) -> DataFrame:
    """Total, valid and rejected rows, the reject share and whether it stays
    within ``threshold`` (exactly the threshold passes; no rows fails)."""
    valid = F.col("reason") == ""
    agg = annotated.groupBy(*group_by).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(valid).alias("valid_rows"),
        F.count_if(~valid).alias("rejected_rows"),
    )
    ratio = F.try_divide(F.col("rejected_rows").cast("double"), F.col("total_rows").cast("double"))
    return agg.withColumn("reject_ratio", ratio).withColumn(
        "passed", F.coalesce(F.col("reject_ratio") <= F.lit(threshold), F.lit(False))
    )


def conform_by_name(df: DataFrame, schema) -> DataFrame:
    """Map ``df`` onto ``schema`` ((name, type) pairs) by column name, ignoring
    case. Text sources are parsed with the strict parsers, other sources are
    cast with ``try_cast``; a target without a source is all NULL and source
    columns without a target are dropped. The first matching source wins."""
    by_lower = {}
    for c in df.columns:
        by_lower.setdefault(c.lower(), c)
    src_types = dict(df.dtypes)
    out = []
    for name, dtype in schema:
        src = by_lower.get(name.lower())
        if src is None:
            out.append(F.lit(None).cast(dtype).alias(name))
        elif src_types[src] == dtype:
            out.append(F.col(src).alias(name))
        elif src_types[src] == "string" and dtype in PARSERS:
            out.append(PARSERS[dtype](F.col(src)).alias(name))
        else:
            out.append(F.col(src).try_cast(dtype).alias(name))
    return df.select(*out)




def reject_reasons(annotated: DataFrame, group_by=("load_date",)) -> DataFrame:
    """Rejected rows per group and rule message: each rejected row counts
    once for every rule it fails. An aggregate over the exploded messages,
    combined map-side."""
    rejected = annotated.where(F.col("reason") != "")
    return (
        rejected.select(*group_by, F.explode(F.split("reason", "; ")).alias("rule_message"))
        .groupBy(*group_by, "rule_message")
        .agg(F.count(F.lit(1)).alias("rejected_rows"))
        .orderBy(*group_by, F.desc("rejected_rows"), "rule_message")
    )
