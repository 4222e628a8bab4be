"""Validation rules on small hand-built rows, including malformed ones."""

import pytest
from pyspark.sql import functions as F

from conftest import good_row, make_shipments
from freightflow.functions.skew import with_key_count
from freightflow.operators import validate
from freightflow.plans.ingest import QuarantineGateFailed, ingest_batch, ingest_by_load_day


def reasons(spark, rows):
    df = validate.validate_shipments(make_shipments(spark, rows))
    return sorted(((r.shipment_id, r.reason) for r in df.collect()), key=lambda t: (t[0] is not None, t))


def test_every_copy_of_a_repeated_id_is_rejected(spark):
    out = reasons(spark, [good_row(shipment_id="A"), good_row(shipment_id="A"), good_row(shipment_id="B")])
    assert out == [("A", "shipment_id is duplicate"), ("A", "shipment_id is duplicate"), ("B", "")]


def test_null_ids_are_never_duplicates_but_blank_ids_are(spark):
    out = reasons(spark, [good_row(shipment_id=None), good_row(shipment_id=None),
                          good_row(shipment_id=" "), good_row(shipment_id=" ")])
    assert out[:2] == [(None, "shipment_id is null")] * 2
    assert out[2:] == [(" ", "shipment_id is null; shipment_id is duplicate")] * 2


def test_rule_messages_join_in_rule_order(spark):
    out = reasons(spark, [good_row(quantity="0", cost="-1")])
    assert out == [("S1", "quantity is not a positive integer; cost is negative")]


@pytest.mark.parametrize(
    "over, message",
    [
        ({"quantity": "abc"}, "quantity cannot be coerced to int"),
        ({"quantity": "12.5"}, "quantity cannot be coerced to int"),
        ({"quantity": "1e3"}, "quantity cannot be coerced to int"),
        ({"quantity": "五"}, "quantity cannot be coerced to int"),
        ({"quantity": "99999999999"}, "quantity cannot be coerced to int"),
        ({"cost": "1,204.50"}, "cost cannot be coerced to float"),
        ({"cost": "USD 88"}, "cost cannot be coerced to float"),
        ({"cost": ""}, "cost cannot be coerced to float"),
        ({"order_date": "2024-02-30"}, "order_date cannot be parsed as a date"),
        ({"shipment_date": "2024/03/01"}, "shipment_date cannot be parsed as a date"),
        ({"promised_delivery_date": "tomorrow"}, "promised_delivery_date cannot be parsed as a date"),
        ({"status": "Delivered"}, "status not in ['delayed', 'delivered', 'in_transit']"),
        ({"status": ""}, "status not in ['delayed', 'delivered', 'in_transit']"),
    ],
)
def test_malformed_values_are_rejected_without_error(spark, over, message):
    assert reasons(spark, [good_row(**over)]) == [("S1", message)]


@pytest.mark.parametrize(
    "over",
    [{"cost": "0"}, {"cost": "NaN"}, {"cost": "Infinity"}, {"status": None},
     {"actual_delivery_date": "31-12-2024"}, {"quantity": " 7"}, {"quantity": "+7"}],
)
def test_values_that_stay_valid(spark, over):
    assert reasons(spark, [good_row(**over)]) == [("S1", "")]


def test_typed_copies_keep_raw_text(spark):
    df = validate.coerce_shipment_types(
        make_shipments(spark, [good_row(quantity=" 7", cost="NaN", actual_delivery_date="2024/03/01")])
    )
    r = df.first()
    assert (r.quantity, r.typed_quantity) == (" 7", 7)
    assert r.typed_cost != r.typed_cost  # NaN
    assert r.typed_actual_delivery_date is None


def test_split_loses_nothing(spark):
    rows = [good_row(shipment_id=f"S{i}") for i in range(20)] + [
        good_row(shipment_id="X", quantity="abc"), good_row(shipment_id="S3")
    ]
    annotated = validate.annotate_shipments(make_shipments(spark, rows))
    valid = validate.valid_shipments(annotated).count()
    rejected = validate.quarantined_shipments(annotated).count()
    assert valid + rejected == len(rows)
    assert rejected == 3


def test_key_count_handles_a_hot_key_and_null_keys(spark):
    # A third of the rows share one id; every row must still get its exact count.
    ids = ["hot"] * 300 + [f"k{i % 200}" for i in range(600)] + [None] * 50
    df = spark.createDataFrame([(i,) for i in ids], "shipment_id string").repartition(7)
    got = with_key_count(df, ["shipment_id"], "n", max_hot_keys=20)
    rows = got.groupBy("shipment_id", "n").count().collect()
    counts = {r.shipment_id: (r.n, r["count"]) for r in rows}
    assert counts["hot"] == (300, 300)
    assert counts["k7"] == (3, 3)
    assert counts[None] == (None, 50)
    assert got.count() == len(ids)


def _gate_rows(spark, rejected, total):
    rows = [good_row(shipment_id=f"S{i}") for i in range(total - rejected)]
    rows += [good_row(shipment_id=f"R{i}", quantity="bad") for i in range(rejected)]
    return make_shipments(spark, rows)


def test_gate_passes_at_exactly_the_threshold(spark, tmp_path):
    gate = ingest_batch(_gate_rows(spark, 10, 100), str(tmp_path / "s"), str(tmp_path / "q"), "2024-01-03")
    assert gate.first().passed


def test_gate_fails_above_the_threshold_after_writing(spark, tmp_path):
    with pytest.raises(QuarantineGateFailed):
        ingest_batch(_gate_rows(spark, 11, 100), str(tmp_path / "s"), str(tmp_path / "q"), "2024-01-03")
    assert spark.read.parquet(str(tmp_path / "s")).count() == 89
    assert spark.read.parquet(str(tmp_path / "q" / "run_date=2024-01-03")).count() == 11


def test_daily_ingest_counts_repeats_within_a_day_and_reruns_replace(spark, tmp_path):
    import datetime as dt

    d1, d2 = dt.datetime(2024, 1, 3, 5), dt.datetime(2024, 1, 4, 5)
    rows = [good_row(shipment_id="A", loaded_at=d1), good_row(shipment_id="A", loaded_at=d2),
            good_row(shipment_id="B", loaded_at=d2), good_row(shipment_id="B", loaded_at=d2)]
    landed = make_shipments(spark, rows)
    paths = [str(tmp_path / p) for p in ("staged", "quarantine", "gate")]
    first = [tuple(r) for r in ingest_by_load_day(landed, *paths).collect()]
    again = [tuple(r) for r in ingest_by_load_day(landed, *paths).collect()]
    assert first == again
    assert [(str(r[0]), r[1], r[2], r[3]) for r in first] == [
        ("2024-01-03", 1, 1, 0), ("2024-01-04", 3, 1, 2)
    ]
    staged = spark.read.parquet(paths[0])
    assert staged.count() == 2
    assert spark.read.parquet(paths[1]).where(F.col("reason") != "").count() == 2
