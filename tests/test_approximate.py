"""Approximate queries stay within their stated error against exact answers."""

import bisect

from compare import duckdb_views
from freightflow.plans import queries
from freightflow.plans.queries_sql import SHIPMENT_CHAIN


def test_daily_distinct_ids_within_five_percent(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    exact = dict(duckdb_views(root).execute(
        "SELECT CAST(loaded_at AS DATE), count(DISTINCT shipment_id) FROM shipments_raw GROUP BY 1"
    ).fetchall())
    rows = queries.approx_daily_distinct_shipments(spark, root).collect()
    assert {r.load_date for r in rows} == set(exact)
    for r in rows:
        assert abs(r.approx_distinct_ids - exact[r.load_date]) <= 0.05 * exact[r.load_date], r


def test_lead_time_percentiles_within_rank_error(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    con = duckdb_views(root)
    by_carrier = {}
    sql = f"""WITH {SHIPMENT_CHAIN}
SELECT c.carrier_name, f.lead_time_days FROM fact f JOIN dim_carrier c USING (carrier_key)
WHERE f.lead_time_days IS NOT NULL"""
    for name, lead in con.execute(sql).fetchall():
        by_carrier.setdefault(name, []).append(lead)
    rows = queries.approx_lead_time_percentiles(spark, root).collect()
    assert {r.carrier_name for r in rows} == set(by_carrier)
    for r in rows:
        values = sorted(by_carrier[r.carrier_name])
        n = len(values)
        assert r.shipments == n
        for q, got in ((0.5, r.p50_lead_time_days), (0.9, r.p90_lead_time_days)):
            assert got in values
            lo = bisect.bisect_left(values, got)
            hi = bisect.bisect_right(values, got)
            target = q * n
            # some position of the returned value lies within 1% of n of the target rank
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (r.carrier_name, q, got)
