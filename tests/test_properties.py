"""Properties that must hold for any input and any partitioning."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from conftest import good_row, make_shipments
from freightflow.functions.skew import with_key_count
from freightflow.operators import metrics, star, validate
from freightflow.plans.models import valid_from_landed

ids = st.one_of(st.none(), st.sampled_from(["", " ", "a", "b", "c", "hot", "n/a"]))
SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(keys=st.lists(ids, min_size=0, max_size=60), parts=st.integers(1, 9), hot=st.integers(1, 4),
       repeated_only=st.booleans())
def test_key_count_equals_a_plain_count(spark, keys, parts, hot, repeated_only):
    df = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "k string, i int").repartition(parts)
    out = with_key_count(df, ["k"], "n", max_hot_keys=hot, repeated_only=repeated_only)
    got = {r.i: r.n for r in out.collect()}
    plain = Counter(k for k in keys if k is not None)

    def expected(k):
        if k is None or (repeated_only and plain[k] < 2):
            return None
        return plain[k]

    assert got == {i: expected(k) for i, k in enumerate(keys)}


quantities = st.sampled_from(["1", "0", "-3", " 7", "abc", "12.5", None])
costs = st.sampled_from(["1.00", "0", "-1", "NaN", "Infinity", "1,2", None])
statuses = st.sampled_from(["delivered", "delayed", "in_transit", "Delivered", "", None])
dates = st.sampled_from(["2024-01-01", "2024-02-30", "2024/01/01", None])


@SETTINGS
@given(rows=st.lists(st.tuples(ids, quantities, costs, statuses, dates), min_size=1, max_size=40),
       parts=st.integers(1, 6))
def test_split_accounts_for_every_row_and_ignores_partitioning(spark, rows, parts):
    landed = make_shipments(spark, [
        good_row(shipment_id=i, quantity=q, cost=c, status=s, order_date=d) for i, q, c, s, d in rows
    ]).repartition(parts)
    annotated = validate.annotate_shipments(landed)
    valid = validate.valid_shipments(annotated).count()
    rejected = validate.quarantined_shipments(annotated).count()
    assert valid + rejected == len(rows)
    one = Counter(tuple(r) for r in validate.validate_shipments(landed.coalesce(1)).collect())
    many = Counter(tuple(r) for r in validate.validate_shipments(landed).collect())
    assert one == many


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["X", "Y", None]), statuses,
                               st.sampled_from(["2024-01-02", "2024-01-05", None])),
                     min_size=1, max_size=40),
       parts=st.integers(1, 6))
def test_scorecard_does_not_depend_on_partitioning(spark, rows, parts):
    landed = make_shipments(spark, [
        good_row(shipment_id=f"S{n}", carrier_name=c, status=s, actual_delivery_date=a)
        for n, (c, s, a) in enumerate(rows)
    ])

    def card(df):
        stg = star.stg_shipments(valid_from_landed(df))
        out = metrics.carrier_scorecard(star.fact_shipments(stg), star.dim_carrier(stg))
        return [tuple(r) for r in out.collect()]

    assert card(landed.coalesce(1)) == card(landed.repartition(parts))
