"""Expected results as SQL (DuckDB dialect): what the published queries return.

Each statement runs over the landed tables registered as views under their
table names. They restate the rules independently of the Spark code: ids are
counted with a window, keys are looked up by joining dimensions, rounding is
done with integer division. Tests compare each query with its statement.
"""

from __future__ import annotations


def _half_up(num: str, den: str, mult: int = 100, scale: int = 1) -> str:
    """SQL for mult * num / den rounded half away from zero (integer math)."""
    f = 10**scale
    return (
        f"(CASE WHEN ({den}) > 0 THEN sign({num}) * "
        f"((abs({num}) * {2 * mult * f} + ({den})) // (2 * ({den}))) / {f}.0 END)"
    )


_DATE = "'^[0-9]{4}-[0-9]{2}-[0-9]{2}$'"


def _date(col: str) -> str:
    return f"CASE WHEN regexp_matches({col}, {_DATE}) THEN TRY_CAST({col} AS DATE) END"


# The validation chain: typed copies, reasons, valid rows, staged rows.
_CHAIN = f"""
typed AS (
  SELECT *,
    CASE WHEN regexp_matches(trim(quantity), '^[+-]?[0-9]+$')
         THEN TRY_CAST(trim(quantity) AS INTEGER) END AS typed_quantity,
    CASE WHEN regexp_matches(trim(cost), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')
           OR regexp_matches(lower(trim(cost)), '^[+-]?(nan|infinity)$')
         THEN TRY_CAST(trim(cost) AS DOUBLE) END AS typed_cost,
    {_date("shipment_date")} AS typed_shipment_date,
    {_date("order_date")} AS typed_order_date,
    {_date("promised_delivery_date")} AS typed_promised_delivery_date,
    {_date("actual_delivery_date")} AS typed_actual_delivery_date
  FROM shipments_raw
),
annotated AS (
  SELECT *, concat_ws('; ',
    CASE WHEN shipment_id IS NULL OR trim(shipment_id) = '' THEN 'shipment_id is null' END,
    CASE WHEN shipment_id IS NOT NULL AND count(*) OVER (PARTITION BY {{scope}}) > 1
         THEN 'shipment_id is duplicate' END,
    CASE WHEN typed_quantity IS NULL THEN 'quantity cannot be coerced to int' END,
    CASE WHEN typed_quantity <= 0 THEN 'quantity is not a positive integer' END,
    CASE WHEN typed_cost IS NULL THEN 'cost cannot be coerced to float' END,
    CASE WHEN typed_cost < 0 THEN 'cost is negative' END,
    CASE WHEN status IS NOT NULL AND status NOT IN ('delayed', 'delivered', 'in_transit')
         THEN 'status not in [''delayed'', ''delivered'', ''in_transit'']' END,
    CASE WHEN typed_shipment_date IS NULL THEN 'shipment_date cannot be parsed as a date' END,
    CASE WHEN typed_order_date IS NULL THEN 'order_date cannot be parsed as a date' END,
    CASE WHEN typed_promised_delivery_date IS NULL
         THEN 'promised_delivery_date cannot be parsed as a date' END
  ) AS reason
  FROM typed
),
valid AS (
  SELECT shipment_id, part_name, carrier_name, typed_quantity AS quantity, typed_cost AS cost,
         typed_shipment_date AS shipment_date, status, warehouse_id, typed_order_date AS order_date,
         typed_promised_delivery_date AS promised_delivery_date,
         typed_actual_delivery_date AS actual_delivery_date, loaded_at
  FROM annotated WHERE reason = ''
),
stg AS (
  SELECT shipment_id, part_name, carrier_name, quantity, cost, shipment_date, status, warehouse_id,
         order_date, promised_delivery_date, actual_delivery_date,
         CASE WHEN status = 'delivered' THEN actual_delivery_date <= promised_delivery_date END
           AS is_on_time,
         CAST(date_diff('day', order_date, actual_delivery_date) AS INTEGER) AS lead_time_days
  FROM valid
),
stg_inv AS (
  SELECT {_date("snapshot_date")} AS snapshot_date, part_name, warehouse_id,
         warehouse_inventory, inventory_cost_per_unit
  FROM inventory_snapshots
),
stg_events AS (
  SELECT shipment_id, event_status,
         CASE WHEN regexp_matches(event_ts,
                '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z?$')
              THEN TRY_CAST(replace(regexp_replace(event_ts, 'Z$', ''), 'T', ' ') AS TIMESTAMP)
         END AS event_ts,
         event_sequence
  FROM shipment_events
),
dim_carrier AS (SELECT DISTINCT md5(carrier_name) AS carrier_key, carrier_name FROM stg),
dim_warehouse AS (SELECT DISTINCT md5(warehouse_id) AS warehouse_key, warehouse_id FROM stg),
dim_part AS (
  SELECT md5(part_name) AS part_key, part_name
  FROM (SELECT part_name FROM stg UNION SELECT part_name FROM stg_inv)
),
fact AS (
  SELECT s.shipment_id, c.carrier_key, w.warehouse_key, p.part_key,
         s.order_date AS order_date_key, s.shipment_date AS shipment_date_key,
         s.promised_delivery_date AS promised_delivery_date_key,
         s.actual_delivery_date AS actual_delivery_date_key,
         s.status, s.quantity, s.cost, s.lead_time_days, s.is_on_time
  FROM stg s
  LEFT JOIN dim_carrier c ON s.carrier_name = c.carrier_name
  LEFT JOIN dim_warehouse w ON s.warehouse_id = w.warehouse_id
  LEFT JOIN dim_part p ON s.part_name = p.part_name
),
fact_inv AS (
  SELECT i.snapshot_date, p.part_key, w.warehouse_key, i.warehouse_inventory,
         i.inventory_cost_per_unit
  FROM stg_inv i
  LEFT JOIN dim_part p ON i.part_name = p.part_name
  LEFT JOIN dim_warehouse w ON i.warehouse_id = w.warehouse_id
)
"""


def _chain(scope: str = "shipment_id") -> str:
    """The chain with repeated ids counted within ``scope`` (a window key)."""
    return _CHAIN.replace("{scope}", scope)


SHIPMENT_CHAIN = _chain()


def _with(body: str) -> str:
    return f"WITH {SHIPMENT_CHAIN}\n{body}"


_OTIF = _half_up("count_if(status = 'delivered' AND is_on_time)", "count_if(status = 'delivered')")
_DELAY = _half_up("count_if(status = 'delayed')", "count(*)")
_LEAD = _half_up("sum(lead_time_days)", "count(lead_time_days)", mult=1)
_AVG_COST = """CASE
    WHEN bool_or(isnan(cost)) OR (bool_or(cost = 'inf'::DOUBLE) AND bool_or(cost = '-inf'::DOUBLE))
      THEN 'nan'::DOUBLE
    WHEN bool_or(cost = 'inf'::DOUBLE) THEN 'inf'::DOUBLE
    WHEN bool_or(cost = '-inf'::DOUBLE) THEN '-inf'::DOUBLE
    ELSE CAST(round(sum(CASE WHEN isfinite(cost) THEN CAST(cost AS DECIMAL(38, 10)) END)
               / count(CASE WHEN isfinite(cost) THEN 1 END), 2) AS DOUBLE)
  END"""
_STOCKOUT = f"""(SELECT {_half_up("count_if(warehouse_inventory = 0)", "count(*)")}
   FROM fact_inv WHERE snapshot_date = (SELECT max(snapshot_date) FROM fact_inv))"""

VALIDATE_SHIPMENTS_SQL = _with(
    """SELECT shipment_id, part_name, carrier_name, quantity, cost, shipment_date, status,
       warehouse_id, order_date, promised_delivery_date, actual_delivery_date, loaded_at, reason
FROM annotated"""
)
COERCE_SHIPMENT_TYPES_SQL = _with(
    """SELECT shipment_id, part_name, carrier_name, quantity, cost, shipment_date, status,
       warehouse_id, order_date, promised_delivery_date, actual_delivery_date, loaded_at,
       typed_quantity, typed_cost, typed_shipment_date, typed_order_date,
       typed_promised_delivery_date, typed_actual_delivery_date
FROM typed"""
)
VALID_SHIPMENTS_SQL = _with("SELECT * FROM valid")
QUARANTINED_SHIPMENTS_SQL = _with(
    """SELECT shipment_id, part_name, carrier_name, quantity, cost, shipment_date, status,
       warehouse_id, order_date, promised_delivery_date, actual_delivery_date, loaded_at, reason
FROM annotated WHERE reason <> ''"""
)
DUPLICATE_SHIPMENT_IDS_SQL = """SELECT shipment_id, count(*) AS row_count FROM shipments_raw
WHERE shipment_id IS NOT NULL GROUP BY shipment_id HAVING count(*) > 1"""
QUARANTINE_GATE_SQL = _with(
    """SELECT count(*) AS total_rows, count_if(reason = '') AS valid_rows,
       count_if(reason <> '') AS rejected_rows,
       CASE WHEN count(*) > 0 THEN count_if(reason <> '') / count(*) END AS reject_ratio,
       coalesce(count_if(reason <> '') / nullif(count(*), 0) <= 0.10, false) AS passed
FROM annotated"""
)
STG_SHIPMENTS_SQL = _with("SELECT * FROM stg")
STG_INVENTORY_SNAPSHOTS_SQL = _with("SELECT * FROM stg_inv")
STG_STATUS_HISTORY_SQL = _with("SELECT * FROM stg_events")
DIM_CARRIER_SQL = _with("SELECT * FROM dim_carrier")
DIM_WAREHOUSE_SQL = _with("SELECT * FROM dim_warehouse")
DIM_PART_SQL = _with("SELECT * FROM dim_part")
FACT_SHIPMENTS_SQL = _with("SELECT * FROM fact")
FACT_INVENTORY_SNAPSHOT_SQL = _with("SELECT * FROM fact_inv")
FACT_SHIPMENT_STATUS_HISTORY_SQL = _with("SELECT * FROM stg_events")
OTIF_PCT_SQL = _with(f"SELECT {_OTIF} AS otif_pct FROM fact")
AVG_LEAD_TIME_DAYS_SQL = _with(f"SELECT {_LEAD} AS avg_lead_time_days FROM fact")
DELAY_RATE_PCT_SQL = _with(f"SELECT {_DELAY} AS delay_rate_pct FROM fact")
STOCKOUT_RATE_PCT_SQL = _with(f"SELECT {_STOCKOUT} AS stockout_rate_pct")
HEADLINE_METRICS_SQL = _with(
    f"""SELECT {_OTIF} AS otif_pct, {_LEAD} AS avg_lead_time_days, {_DELAY} AS delay_rate_pct,
       {_STOCKOUT} AS stockout_rate_pct
FROM fact"""
)
CARRIER_PERFORMANCE_SQL = _with(
    f"""SELECT c.carrier_name, {_OTIF} AS otif_pct, {_AVG_COST} AS avg_cost
FROM fact f JOIN dim_carrier c ON f.carrier_key = c.carrier_key
GROUP BY c.carrier_name"""
)
DELAY_RATE_BY_CARRIER_SQL = _with(
    f"""SELECT c.carrier_name, {_DELAY} AS delay_rate_pct
FROM fact f JOIN dim_carrier c ON f.carrier_key = c.carrier_key
GROUP BY c.carrier_name"""
)
CARRIER_SCORECARD_SQL = _with(
    f"""SELECT c.carrier_name, {_OTIF} AS otif_pct, {_AVG_COST} AS avg_cost,
       {_DELAY} AS delay_rate_pct
FROM fact f JOIN dim_carrier c ON f.carrier_key = c.carrier_key
GROUP BY c.carrier_name"""
)
_MILESTONES = """milestones AS (
  SELECT shipment_id, ['created', 'picked', 'packed', 'shipped', 'out_for_delivery',
                       'delivered'][i + 1] AS event_status,
         CAST(order_date AS TIMESTAMP) + to_seconds(CAST(span * i // (n - 1) AS BIGINT)) AS event_ts,
         CAST(i AS INTEGER) AS event_sequence
  FROM (
    SELECT shipment_id, order_date, n,
           date_diff('day', order_date,
             CASE WHEN e IS NULL OR e <= order_date THEN order_date + 1 ELSE e END) * 86400 AS span
    FROM (
      SELECT shipment_id, order_date,
             CASE WHEN status = 'delivered' THEN 6 WHEN status = 'delayed' THEN 4 ELSE 5 END AS n,
             CASE WHEN status = 'delivered'
                  THEN coalesce(actual_delivery_date, promised_delivery_date)
                  ELSE promised_delivery_date END AS e
      FROM valid))
  CROSS JOIN range(0, 6) r(i)
  WHERE i < n
)"""
EXPAND_MILESTONES_SQL = _with(", " + _MILESTONES + "\nSELECT * FROM milestones")


def _transitions(source: str) -> str:
    return f"""ordered AS (
  SELECT event_status, event_ts,
         lead(event_ts) OVER w AS next_ts, lead(event_status) OVER w AS next_status,
         lead(1) OVER w AS has_next
  FROM {source}
  WINDOW w AS (PARTITION BY shipment_id
               ORDER BY event_sequence NULLS FIRST, event_ts NULLS FIRST, event_status NULLS FIRST)
)
SELECT event_status || ' -> ' || next_status AS transition,
       {_half_up("sum(CASE WHEN event_ts IS NOT NULL THEN date_diff('hour', event_ts, next_ts) END)",
                 "count(CASE WHEN event_ts IS NOT NULL THEN 1 END)", mult=1)} AS avg_hours
FROM ordered WHERE has_next IS NOT NULL AND next_ts IS NOT NULL
GROUP BY 1"""


STATUS_TRANSITION_AVG_HOURS_SQL = _with(", " + _transitions("stg_events"))
MILESTONE_TRANSITION_HOURS_SQL = _with(", " + _MILESTONES + ",\n" + _transitions("milestones"))

_DEMAND = """demand AS (
  SELECT f.order_date_key AS order_date, p.part_name, CAST(sum(f.quantity) AS BIGINT) AS total_quantity
  FROM fact f JOIN dim_part p ON f.part_key = p.part_key
  GROUP BY 1, 2
),
featured AS (
  SELECT *, CAST(isodow(order_date) - 1 AS INTEGER) AS day_of_week,
         CAST(day(order_date) AS INTEGER) AS day_of_month,
         lag(total_quantity, 1) OVER w AS lag_1,
         lag(total_quantity, 7) OVER w AS lag_7,
         CASE WHEN count(total_quantity) OVER p7 = 7 THEN avg(total_quantity) OVER p7 END
           AS rolling_mean_7
  FROM demand
  WINDOW w AS (PARTITION BY part_name ORDER BY order_date),
         p7 AS (PARTITION BY part_name ORDER BY order_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)"""
DAILY_DEMAND_SQL = _with(", " + _DEMAND + "\nSELECT order_date, part_name, total_quantity FROM demand")
CALENDAR_FEATURES_SQL = _with(
    ", " + _DEMAND + "\nSELECT order_date, part_name, total_quantity, day_of_week, day_of_month FROM featured"
)
LAG_FEATURES_SQL = _with(", " + _DEMAND + "\nSELECT * FROM featured")
ENCODE_PARTS_SQL = _with(
    ", " + _DEMAND + """
SELECT order_date, part_name,
       CAST(dense_rank() OVER (ORDER BY part_name COLLATE "C") - 1 AS INTEGER) AS part_index
FROM demand"""
)
TIME_SPLIT_SQL = _with(
    ", " + _DEMAND + """,
complete AS (SELECT * FROM featured WHERE lag_1 IS NOT NULL AND lag_7 IS NOT NULL
             AND rolling_mean_7 IS NOT NULL)
SELECT order_date, part_name, total_quantity,
       CASE WHEN order_date <= (SELECT max(order_date) - 7 FROM complete) THEN 'train' ELSE 'test' END
         AS split
FROM complete"""
)

_PAIRS = """pairs AS (
  SELECT *,
         lag(row_count) OVER w AS prev_row_count, lag(null_rates) OVER w AS prev_null_rates,
         lag(distinct_statuses) OVER w AS prev_statuses, lag(columns) OVER w AS prev_columns,
         lag(1) OVER w IS NOT NULL AS has_prev
  FROM quality_history
  WINDOW w AS (PARTITION BY feed ORDER BY run_ts, run_id)
)"""
ROW_COUNT_DRIFT_SQL = f"""WITH {_PAIRS}
SELECT feed, run_id, prev_row_count AS previous_row_count, row_count AS current_row_count
FROM pairs
WHERE has_prev AND prev_row_count > 0
  AND abs((row_count::DOUBLE - prev_row_count) / prev_row_count * 100) > 20"""
NULL_RATE_DRIFT_SQL = f"""WITH {_PAIRS},
entries AS (SELECT feed, run_id, unnest(map_entries(null_rates)) AS e, prev_null_rates
            FROM pairs WHERE has_prev)
SELECT feed, run_id, e.key AS column_name,
       coalesce(prev_null_rates[e.key], 0.0) AS previous_rate, e.value AS current_rate
FROM entries
WHERE e.value - coalesce(prev_null_rates[e.key], 0.0) > 0.02"""
NEW_CATEGORY_VALUES_SQL = f"""WITH {_PAIRS}
SELECT DISTINCT feed, run_id, s AS value
FROM (SELECT feed, run_id, unnest(distinct_statuses) AS s, prev_statuses FROM pairs WHERE has_prev)
WHERE NOT list_contains(prev_statuses, s)"""
SCHEMA_DRIFT_SQL = f"""WITH {_PAIRS}
SELECT DISTINCT feed, run_id, 'removed' AS change, c AS column_name
FROM (SELECT feed, run_id, unnest(prev_columns) AS c, columns FROM pairs WHERE has_prev)
WHERE NOT list_contains(columns, c)
UNION ALL
SELECT DISTINCT feed, run_id, 'added', c
FROM (SELECT feed, run_id, unnest(columns) AS c, prev_columns FROM pairs WHERE has_prev)
WHERE NOT list_contains(prev_columns, c)"""
MISSING_EXPECTED_COLUMNS_SQL = """SELECT feed, run_id, c AS column_name
FROM quality_history,
     (SELECT unnest(['shipment_id', 'part_name', 'carrier_name', 'quantity', 'cost',
                     'shipment_date', 'status', 'warehouse_id', 'order_date',
                     'promised_delivery_date', 'actual_delivery_date']) AS c)
WHERE NOT list_contains(columns, c)"""
PREVIOUS_PROFILE_SQL = """SELECT run_id, feed, run_ts, row_count, null_rates, distinct_statuses, columns
FROM (SELECT *, row_number() OVER (PARTITION BY feed ORDER BY run_ts DESC, run_id DESC) AS rn
      FROM quality_history)
WHERE rn = 1"""
LATEST_REPORTS_SQL = """SELECT report_type, run_ts, content
FROM (SELECT *, row_number() OVER (PARTITION BY report_type
        ORDER BY run_ts DESC, content COLLATE "C" ASC NULLS LAST) AS rn FROM report_log)
WHERE rn = 1"""
REPORT_HISTORY_SQL = """SELECT CAST(row_number() OVER (ORDER BY run_ts DESC, content COLLATE "C" ASC NULLS LAST)
         AS INTEGER) AS history_rank, run_ts, report_type, content
FROM report_log WHERE report_type = 'quality_review'
ORDER BY run_ts DESC, content COLLATE "C" ASC NULLS LAST LIMIT 10"""

_SAMPLE = "(('0x' || substr(md5('42:' || shipment_id), 1, 8))::UBIGINT / 4294967296.0)"
DROP_ROWS_SQL = f"SELECT * FROM shipments_raw WHERE shipment_id IS NULL OR {_SAMPLE} >= 0.8"
NULL_OUT_SQL = f"""SELECT * REPLACE (CASE WHEN shipment_id IS NOT NULL AND {_SAMPLE} < 0.15
                              THEN NULL ELSE carrier_name END AS carrier_name)
FROM shipments_raw"""
RELABEL_ROWS_SQL = """SELECT * REPLACE (CASE WHEN shipment_id IN (
    SELECT DISTINCT shipment_id FROM shipments_raw WHERE shipment_id IS NOT NULL
    ORDER BY shipment_id COLLATE "C" LIMIT 100) THEN 'returned' ELSE status END AS status)
FROM shipments_raw"""
DROP_COLUMN_SQL = "SELECT * EXCLUDE (carrier_name) FROM shipments_raw"
ADD_COLUMN_SQL = "SELECT *, CAST(NULL AS VARCHAR) AS tracking_pin FROM shipments_raw"
PROFILE_BATCH_SQL = """SELECT count(*) AS row_count,
       MAP {'part_name': coalesce(count_if(part_name IS NULL) / nullif(count(*), 0), 0.0),
            'carrier_name': coalesce(count_if(carrier_name IS NULL) / nullif(count(*), 0), 0.0),
            'warehouse_id': coalesce(count_if(warehouse_id IS NULL) / nullif(count(*), 0), 0.0)}
         AS null_rates,
       coalesce(list_sort(list(DISTINCT status) FILTER (WHERE status IS NOT NULL)), [])
         AS distinct_statuses,
       ['actual_delivery_date', 'carrier_name', 'cost', 'order_date', 'part_name',
        'promised_delivery_date', 'quantity', 'shipment_date', 'shipment_id', 'status',
        'warehouse_id'] AS columns
FROM shipments_raw"""
APPEND_REPORTS_SQL = """SELECT (SELECT max(run_ts) FROM report_log) AS run_ts, report_type, content
FROM report_log
WHERE CAST(run_ts AS DATE) = (SELECT CAST(max(run_ts) AS DATE) FROM report_log)"""
REJECT_REASONS_BY_DAY_SQL = "WITH " + _chain("CAST(loaded_at AS DATE), shipment_id") + """
SELECT load_date, rule_message, count(*) AS rejected_rows
FROM (SELECT CAST(loaded_at AS DATE) AS load_date,
             unnest(string_split(reason, '; ')) AS rule_message
      FROM annotated WHERE reason <> '')
GROUP BY ALL"""
SNAPSHOT_COVERAGE_BY_DAY_SQL = f"""WITH stg_inv AS (
  SELECT {_date("snapshot_date")} AS snapshot_date, part_name, warehouse_id FROM inventory_snapshots
),
dated AS (SELECT * FROM stg_inv WHERE snapshot_date IS NOT NULL AND warehouse_id IS NOT NULL),
names AS (SELECT DISTINCT part_name FROM part_catalog WHERE part_name IS NOT NULL),
days AS (
  SELECT w.warehouse_id, CAST(d AS DATE) AS snapshot_date
  FROM (SELECT DISTINCT warehouse_id FROM dated) w,
       range((SELECT min(snapshot_date) FROM dated), (SELECT max(snapshot_date) FROM dated)
             + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
),
present AS (
  SELECT snapshot_date, warehouse_id, count(DISTINCT part_name) AS parts_present
  FROM dated WHERE part_name IN (SELECT part_name FROM names) GROUP BY ALL
)
SELECT d.snapshot_date, d.warehouse_id, (SELECT count(*) FROM names) AS parts_expected,
       coalesce(p.parts_present, 0) AS parts_present,
       (SELECT count(*) FROM names) - coalesce(p.parts_present, 0) AS parts_missing
FROM days d LEFT JOIN present p USING (snapshot_date, warehouse_id)"""
INVENTORY_SNAPSHOT_GRID_SQL = """SELECT CAST(d AS DATE) AS snapshot_date, p.part_name, w.warehouse_id
FROM (SELECT DISTINCT part_name FROM part_catalog) p
CROSS JOIN (SELECT DISTINCT warehouse_id FROM inventory_snapshots WHERE warehouse_id IS NOT NULL) w
CROSS JOIN range(DATE '2025-12-31' - INTERVAL 729 DAY, DATE '2025-12-31' + INTERVAL 1 DAY,
                 INTERVAL 1 DAY) t(d)"""


# ---------------------------------------------------------------- jobs and checks

_DIM_DATE = """dim_date AS (
  SELECT CAST(d AS DATE) AS date_key
  FROM range(DATE '2023-01-01', DATE '2023-01-01' + INTERVAL 1826 DAY, INTERVAL 1 DAY) t(d)
)"""
_CHAIN_WITH_DATES = SHIPMENT_CHAIN + ",\n" + _DIM_DATE

# Model name -> the chain's name for it.
_MODEL_CTE = {
    "stg_shipments": "stg",
    "stg_inventory_snapshots": "stg_inv",
    "stg_status_history": "stg_events",
    "dim_carrier": "dim_carrier",
    "dim_warehouse": "dim_warehouse",
    "dim_part": "dim_part",
    "dim_date": "dim_date",
    "fact_shipments": "fact",
    "fact_inventory_snapshot": "fact_inv",
    "fact_shipment_status_history": "stg_events",
}

# The declared checks, as stated by the star schema.
_NOT_NULL = [
    ("stg_shipments", "shipment_id"), ("stg_shipments", "quantity"), ("stg_shipments", "cost"),
    ("stg_inventory_snapshots", "part_name"), ("stg_inventory_snapshots", "warehouse_id"),
    ("stg_inventory_snapshots", "warehouse_inventory"), ("stg_status_history", "shipment_id"),
    ("stg_status_history", "event_status"), ("dim_carrier", "carrier_key"),
    ("dim_warehouse", "warehouse_key"), ("dim_part", "part_key"), ("dim_date", "date_key"),
    ("fact_shipments", "shipment_id"), ("fact_shipments", "carrier_key"),
    ("fact_shipments", "warehouse_key"), ("fact_shipments", "part_key"),
    ("fact_inventory_snapshot", "part_key"), ("fact_inventory_snapshot", "warehouse_key"),
    ("fact_inventory_snapshot", "warehouse_inventory"),
    ("fact_shipment_status_history", "shipment_id"),
    ("fact_shipment_status_history", "event_status"),
]
_UNIQUE = [
    ("stg_shipments", "shipment_id"), ("dim_carrier", "carrier_key"),
    ("dim_warehouse", "warehouse_key"), ("dim_part", "part_key"), ("dim_date", "date_key"),
    ("fact_shipments", "shipment_id"),
]
_ACCEPTED = [
    ("stg_shipments", "status", ("delivered", "in_transit", "delayed")),
    ("stg_status_history", "event_status",
     ("created", "picked", "packed", "shipped", "out_for_delivery", "delivered")),
]
_RELATIONSHIPS = [
    ("fact_shipments", "carrier_key", "dim_carrier", "carrier_key"),
    ("fact_shipments", "warehouse_key", "dim_warehouse", "warehouse_key"),
    ("fact_shipments", "part_key", "dim_part", "part_key"),
    ("fact_inventory_snapshot", "part_key", "dim_part", "part_key"),
    ("fact_inventory_snapshot", "warehouse_key", "dim_warehouse", "warehouse_key"),
    ("fact_shipment_status_history", "shipment_id", "fact_shipments", "shipment_id"),
]


def _not_null_rows() -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{m}' AS model, '{c}' AS column_name, count_if({c} IS NULL) AS null_rows "
        f"FROM {_MODEL_CTE[m]}"
        for m, c in _NOT_NULL
    )


def _unique_rows() -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{m}' AS model, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, "
        f"count(*) AS occurrences FROM {_MODEL_CTE[m]} WHERE {c} IS NOT NULL "
        f"GROUP BY {c} HAVING count(*) > 1"
        for m, c in _UNIQUE
    )


def _accepted_rows() -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{m}' AS model, '{c}' AS column_name, {c} AS value, count(*) AS occurrences "
        f"FROM {_MODEL_CTE[m]} WHERE {c} IS NOT NULL AND {c} NOT IN "
        f"({', '.join(repr(v) for v in allowed)}) GROUP BY {c}"
        for m, c, allowed in _ACCEPTED
    )


def _relationship_rows() -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{m}' AS model, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, "
        f"count(*) AS occurrences FROM {_MODEL_CTE[m]} WHERE {c} IS NOT NULL AND {c} NOT IN "
        f"(SELECT {f} FROM {_MODEL_CTE[p]} WHERE {f} IS NOT NULL) GROUP BY {c}"
        for m, c, p, f in _RELATIONSHIPS
    )


def _declared() -> str:
    rows = (
        [(m, "not_null", c) for m, c in _NOT_NULL]
        + [(m, "unique", c) for m, c in _UNIQUE]
        + [(m, "accepted_values", c) for m, c, _ in _ACCEPTED]
        + [(m, "relationships", c) for m, c, _, _ in _RELATIONSHIPS]
    )
    values = ", ".join(f"('{m}', '{t}', '{c}')" for m, t, c in rows)
    return f"declared(model, test_name, column_name) AS (VALUES {values})"


CHECK_NOT_NULL_SQL = f"WITH {_CHAIN_WITH_DATES}\n{_not_null_rows()}"
CHECK_UNIQUE_SQL = f"WITH {_CHAIN_WITH_DATES}\n{_unique_rows()}"
CHECK_ACCEPTED_VALUES_SQL = f"WITH {_CHAIN_WITH_DATES}\n{_accepted_rows()}"
CHECK_RELATIONSHIPS_SQL = f"WITH {_CHAIN_WITH_DATES}\n{_relationship_rows()}"
CHECK_SUITE_SQL = f"""WITH {_CHAIN_WITH_DATES},
{_declared()},
nn AS ({_not_null_rows()}),
un AS ({_unique_rows()}),
av AS ({_accepted_rows()}),
rel AS ({_relationship_rows()}),
found AS (
  SELECT model, 'not_null' AS test_name, column_name, null_rows AS failures FROM nn
  UNION ALL SELECT model, 'unique', column_name, count(*) FROM un GROUP BY ALL
  UNION ALL SELECT model, 'accepted_values', column_name, count(*) FROM av GROUP BY ALL
  UNION ALL SELECT model, 'relationships', column_name, sum(occurrences) FROM rel GROUP BY ALL
)
SELECT d.model, d.test_name, d.column_name, CAST(coalesce(f.failures, 0) AS BIGINT) AS failures,
       coalesce(f.failures, 0) = 0 AS passed
FROM declared d LEFT JOIN found f USING (model, test_name, column_name)"""

DAILY_SHIPMENT_INGEST_SQL = "WITH " + _chain("CAST(loaded_at AS DATE), shipment_id") + """
SELECT CAST(loaded_at AS DATE) AS load_date, count(*) AS total_rows,
       count_if(reason = '') AS valid_rows, count_if(reason <> '') AS rejected_rows,
       count_if(reason <> '') / count(*) AS reject_ratio,
       count_if(reason <> '') / count(*) <= 0.10 AS passed
FROM annotated GROUP BY 1"""
LOAD_RAW_TABLES_SQL = _with(
    """SELECT 'shipments' AS table_name, count(*) AS row_count FROM valid
UNION ALL SELECT 'shipment_status_history', count(*) FROM shipment_events
UNION ALL SELECT 'inventory_snapshots', count(*) FROM inventory_snapshots"""
)
BUILD_STAR_SCHEMA_SQL = f"""WITH {_CHAIN_WITH_DATES}
""" + "\nUNION ALL\n".join(
    f"SELECT '{m}' AS model, count(*) AS row_count FROM {cte}" for m, cte in _MODEL_CTE.items()
)
STREAMING_HOURLY_SCAN_COUNTS_SQL = _with(
    """SELECT date_trunc('hour', event_ts) AS hour_start, event_status, count(*) AS scans
FROM stg_events WHERE event_ts IS NOT NULL GROUP BY 1, 2"""
)
STREAMING_LATEST_SHIPMENT_STATUS_SQL = """SELECT shipment_id, event_status, event_ts, event_sequence,
       received_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY shipment_id
           ORDER BY event_sequence DESC, event_ts DESC NULLS LAST, received_at ASC,
                    event_status COLLATE "C" ASC) AS rn
  FROM (
    SELECT shipment_id, event_status,
           CASE WHEN regexp_matches(event_ts,
                  '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}Z?$')
                THEN TRY_CAST(replace(regexp_replace(event_ts, 'Z$', ''), 'T', ' ') AS TIMESTAMP)
           END AS event_ts,
           event_sequence, received_at
    FROM shipment_events))
WHERE rn = 1"""


# Query name -> statement.
CARRIER_WEEKLY_TREND_SQL = _with(
    f"""
SELECT carrier_name, date_trunc('week', shipment_date)::DATE AS week_start, count(*) AS shipments,
  {_half_up("count(*) FILTER (status = 'delivered' AND is_on_time)", "count(*) FILTER (status = 'delivered')")} AS otif_pct,
  {_half_up("count(*) FILTER (status = 'delayed')", "count(*)")} AS delay_rate_pct,
  {_half_up("sum(lead_time_days)", "count(lead_time_days)", mult=1)} AS avg_lead_time_days
FROM stg WHERE carrier_name IS NOT NULL GROUP BY ALL"""
)

SCAN_ARRIVAL_DELAY_SQL = _with(
    """
SELECT date_trunc('hour', event_ts) AS hour_start, event_status, count(*) AS scans,
  quantile_disc(delay, 0.5) AS p50_delay_s, quantile_disc(delay, 0.95) AS p95_delay_s,
  quantile_disc(delay, 0.99) AS p99_delay_s, max(delay) AS max_delay_s,
  min(carrier_name) FILTER (delay = longest) AS slowest_carrier
FROM (
  SELECT *, max(delay) OVER (PARTITION BY date_trunc('hour', event_ts), event_status) AS longest
  FROM (
    SELECT e.event_ts, e.event_status, e.shipment_id,
      date_diff('microsecond', e.event_ts, e.received_at::TIMESTAMP) / 1e6 AS delay
    FROM (SELECT * REPLACE (
            CASE WHEN regexp_matches(event_ts, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}Z?$')
                 THEN TRY_CAST(replace(rtrim(event_ts, 'Z'), 'T', ' ') AS TIMESTAMP) END AS event_ts)
          FROM shipment_events) e
    WHERE e.event_ts IS NOT NULL)
) LEFT JOIN valid USING (shipment_id)
GROUP BY ALL"""
)

# Current shipments: the latest day's valid version of every id.
_CURRENT = _chain("CAST(loaded_at AS DATE), shipment_id") + """,
versions AS (SELECT *, CAST(loaded_at AS DATE) AS load_date FROM valid),
current_shipments AS (
  SELECT * EXCLUDE (loaded_at, load_date),
         min(load_date) OVER id AS first_load_date, max(load_date) OVER id AS last_load_date
  FROM versions WINDOW id AS (PARTITION BY shipment_id)
  QUALIFY load_date = max(load_date) OVER id
),
latest_scans AS (""" + STREAMING_LATEST_SHIPMENT_STATUS_SQL + """)
"""
INCREMENTAL_SHIPMENT_MERGE_SQL = "WITH " + _CURRENT + "SELECT * FROM current_shipments"
OVERDUE_SHIPMENTS_SQL = "WITH " + _CURRENT + """
SELECT shipment_id, carrier_name, warehouse_id, status, promised_delivery_date,
       date_diff('day', promised_delivery_date, as_of) AS days_overdue, event_status, event_ts
FROM current_shipments LEFT JOIN latest_scans USING (shipment_id),
     (SELECT CAST(max(loaded_at) AS DATE) AS as_of FROM shipments_raw)
WHERE status IS DISTINCT FROM 'delivered' AND promised_delivery_date < as_of"""
STREAMING_DELIVERY_CONFLICTS_SQL = "WITH " + _CURRENT + """
SELECT shipment_id, carrier_name, status, event_status, actual_delivery_date, event_ts,
       CASE WHEN event_status <> 'delivered' THEN 'not scanned'
            WHEN status IS DISTINCT FROM 'delivered' THEN 'not recorded'
            ELSE 'dates differ' END AS conflict
FROM current_shipments JOIN latest_scans USING (shipment_id)
WHERE (coalesce(status, '') = 'delivered') <> (event_status = 'delivered')
   OR (status = 'delivered' AND actual_delivery_date IS DISTINCT FROM CAST(event_ts AS DATE))"""

STREAMING_SILENT_SHIPMENTS_SQL = f"""WITH {SHIPMENT_CHAIN},
times AS (
  SELECT shipment_id, received_at, lead(received_at) OVER (PARTITION BY shipment_id ORDER BY received_at) AS resumed_at
  FROM (SELECT DISTINCT shipment_id, CAST(received_at AS TIMESTAMP) AS received_at FROM shipment_events)
),
silent AS (
  SELECT * FROM times
  WHERE coalesce(resumed_at, (SELECT max(received_at) FROM times)) > received_at + INTERVAL 120 HOUR
),
scans AS (
  SELECT shipment_id, event_status, event_sequence, received_at,
         CASE WHEN regexp_matches(event_ts, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}Z?$')
              THEN TRY_CAST(replace(rtrim(event_ts, 'Z'), 'T', ' ') AS TIMESTAMP) END AS event_ts
  FROM shipment_events
)
SELECT shipment_id, silent.received_at AS silent_since, event_status AS last_status, resumed_at
FROM silent JOIN scans USING (shipment_id)
WHERE scans.received_at <= silent.received_at
QUALIFY row_number() OVER (
    PARTITION BY shipment_id, silent.received_at
    ORDER BY event_sequence DESC, event_ts DESC NULLS LAST, scans.received_at, event_status COLLATE "C") = 1
  AND event_status <> 'delivered'"""

# Distinct shipments by exact count, per group over all load days.
DISTINCT_SHIPMENTS_SQL = """
SELECT 'total' AS group_type, NULL AS group_value, count(*) AS row_count, count(DISTINCT shipment_id) AS ids
FROM period
UNION ALL SELECT 'carrier', carrier_name, count(*), count(DISTINCT shipment_id)
FROM period WHERE carrier_name IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'warehouse', warehouse_id, count(*), count(DISTINCT shipment_id)
FROM period WHERE warehouse_id IS NOT NULL GROUP BY ALL"""

_STOCK = """,
known AS (
  SELECT DISTINCT part_name, warehouse_id, snapshot_date, warehouse_inventory AS stock, inventory_cost_per_unit AS unit
  FROM stg_inv WHERE snapshot_date IS NOT NULL AND warehouse_inventory IS NOT NULL
)
"""
STOCKOUT_IMPACT_SQL = "WITH " + SHIPMENT_CHAIN + _STOCK + """,
numbered AS (
  SELECT *, count_if(stock <> 0) OVER place AS run, lead(snapshot_date) OVER place AS next_day
  FROM known WINDOW place AS (PARTITION BY part_name, warehouse_id ORDER BY snapshot_date)
),
runs AS (
  SELECT part_name, warehouse_id, min(snapshot_date) AS first_day, max(snapshot_date) AS last_day,
         CASE WHEN count_if(next_day IS NULL) = 0 THEN max(next_day) END AS restocked_on
  FROM numbered WHERE stock = 0 GROUP BY part_name, warehouse_id, run
)
SELECT r.*, count(shipment_id) AS orders, coalesce(sum(quantity), 0) AS ordered_quantity
FROM runs r LEFT JOIN stg s ON s.part_name = r.part_name AND s.warehouse_id = r.warehouse_id
  AND s.order_date BETWEEN first_day AND last_day
GROUP BY ALL"""
STOCK_AT_ORDER_SQL = "WITH " + SHIPMENT_CHAIN + _STOCK + """
SELECT shipment_id, s.part_name, s.warehouse_id, order_date, quantity, k.snapshot_date, k.stock, k.stock >= quantity
FROM stg s ASOF LEFT JOIN known k
  ON s.part_name = k.part_name AND s.warehouse_id = k.warehouse_id AND s.order_date >= k.snapshot_date"""
MONTHLY_STOCK_TURNOVER_SQL = "WITH " + SHIPMENT_CHAIN + _STOCK + """,
parts AS (SELECT part_name, arg_min(part_family, part_id) AS part_family, arg_min(unit_cost, part_id) AS unit_cost FROM part_catalog GROUP BY 1),
held AS (
  SELECT part_name, warehouse_id, date_trunc('month', snapshot_date)::DATE AS month_start, any_value(part_family) AS part_family,
         avg(stock) AS units, avg(stock * coalesce(unit, unit_cost)) AS value
  FROM known LEFT JOIN parts USING (part_name) GROUP BY 1, 2, 3
),
shipped AS (
  SELECT part_name, warehouse_id, date_trunc('month', shipment_date)::DATE AS month_start, sum(quantity) AS shipped
  FROM stg GROUP BY 1, 2, 3
)
SELECT month_start, part_family, sum(units), sum(value), coalesce(sum(shipped), 0),
       CASE WHEN sum(units) > 0 THEN coalesce(sum(shipped), 0) / sum(units) END
FROM held LEFT JOIN shipped USING (part_name, warehouse_id, month_start) GROUP BY 1, 2"""

_LANDED_COLUMNS = """shipment_id, part_name, carrier_name, quantity, cost, shipment_date, status, warehouse_id,
    order_date, promised_delivery_date, actual_delivery_date"""
_REPAIRED = f"""(
  SELECT * REPLACE (
      replace(lower(trim(status)), ' ', '_') AS status,
      CASE WHEN regexp_matches(trim(cost), '^[+-]?[0-9]{{1,3}}(,[0-9]{{3}})+([.][0-9]*)?$') THEN replace(cost, ',', '') ELSE cost END AS cost,
      {", ".join(f"regexp_replace({c}, '^([0-9]{{4}})/([0-9]{{2}})/([0-9]{{2}})$', '\\1-\\2-\\3') AS {c}" for c in ("shipment_date", "order_date", "promised_delivery_date", "actual_delivery_date"))})
  FROM (SELECT {_LANDED_COLUMNS}, min(loaded_at) AS loaded_at, any_value(reason) AS original_reason FROM before GROUP BY ALL)
)"""
RECOVER_QUARANTINED_SHIPMENTS_SQL = (
    f"WITH before AS (WITH {SHIPMENT_CHAIN} SELECT * FROM annotated), "
    + SHIPMENT_CHAIN.replace("FROM shipments_raw", f"FROM {_REPAIRED}")
    + """SELECT valid.*, original_reason FROM valid
JOIN (SELECT shipment_id, original_reason FROM annotated WHERE reason = '' AND original_reason <> '') USING (shipment_id)"""
)

EXPECTED_SQL = {
    "incremental_shipment_merge": INCREMENTAL_SHIPMENT_MERGE_SQL,
    "overdue_shipments": OVERDUE_SHIPMENTS_SQL,
    "streaming_delivery_conflicts": STREAMING_DELIVERY_CONFLICTS_SQL,
    "streaming_silent_shipments": STREAMING_SILENT_SHIPMENTS_SQL,
    "stockout_impact": STOCKOUT_IMPACT_SQL,
    "stock_at_order": STOCK_AT_ORDER_SQL,
    "monthly_stock_turnover": MONTHLY_STOCK_TURNOVER_SQL,
    "recover_quarantined_shipments": RECOVER_QUARANTINED_SHIPMENTS_SQL,
    "validate_shipments": VALIDATE_SHIPMENTS_SQL,
    "coerce_shipment_types": COERCE_SHIPMENT_TYPES_SQL,
    "valid_shipments": VALID_SHIPMENTS_SQL,
    "quarantined_shipments": QUARANTINED_SHIPMENTS_SQL,
    "duplicate_shipment_ids": DUPLICATE_SHIPMENT_IDS_SQL,
    "quarantine_gate": QUARANTINE_GATE_SQL,
    "stg_shipments": STG_SHIPMENTS_SQL,
    "stg_inventory_snapshots": STG_INVENTORY_SNAPSHOTS_SQL,
    "stg_status_history": STG_STATUS_HISTORY_SQL,
    "dim_carrier": DIM_CARRIER_SQL,
    "dim_warehouse": DIM_WAREHOUSE_SQL,
    "dim_part": DIM_PART_SQL,
    "fact_shipments": FACT_SHIPMENTS_SQL,
    "fact_inventory_snapshot": FACT_INVENTORY_SNAPSHOT_SQL,
    "fact_shipment_status_history": FACT_SHIPMENT_STATUS_HISTORY_SQL,
    "otif_pct": OTIF_PCT_SQL,
    "avg_lead_time_days": AVG_LEAD_TIME_DAYS_SQL,
    "delay_rate_pct": DELAY_RATE_PCT_SQL,
    "stockout_rate_pct": STOCKOUT_RATE_PCT_SQL,
    "headline_metrics": HEADLINE_METRICS_SQL,
    "carrier_performance": CARRIER_PERFORMANCE_SQL,
    "delay_rate_by_carrier": DELAY_RATE_BY_CARRIER_SQL,
    "carrier_scorecard": CARRIER_SCORECARD_SQL,
    "carrier_weekly_trend": CARRIER_WEEKLY_TREND_SQL,
    "scan_arrival_delay": SCAN_ARRIVAL_DELAY_SQL,
    "expand_milestones": EXPAND_MILESTONES_SQL,
    "status_transition_avg_hours": STATUS_TRANSITION_AVG_HOURS_SQL,
    "milestone_transition_hours": MILESTONE_TRANSITION_HOURS_SQL,
    "daily_demand": DAILY_DEMAND_SQL,
    "calendar_features": CALENDAR_FEATURES_SQL,
    "lag_features": LAG_FEATURES_SQL,
    "encode_parts": ENCODE_PARTS_SQL,
    "time_split": TIME_SPLIT_SQL,
    "row_count_drift": ROW_COUNT_DRIFT_SQL,
    "null_rate_drift": NULL_RATE_DRIFT_SQL,
    "new_category_values": NEW_CATEGORY_VALUES_SQL,
    "schema_drift": SCHEMA_DRIFT_SQL,
    "missing_expected_columns": MISSING_EXPECTED_COLUMNS_SQL,
    "previous_profile": PREVIOUS_PROFILE_SQL,
    "latest_reports": LATEST_REPORTS_SQL,
    "report_history": REPORT_HISTORY_SQL,
    "drop_rows": DROP_ROWS_SQL,
    "null_out": NULL_OUT_SQL,
    "relabel_rows": RELABEL_ROWS_SQL,
    "drop_column": DROP_COLUMN_SQL,
    "add_column": ADD_COLUMN_SQL,
    "profile_batch": PROFILE_BATCH_SQL,
    "append_reports": APPEND_REPORTS_SQL,
    "inventory_snapshot_grid": INVENTORY_SNAPSHOT_GRID_SQL,
    "reject_reasons_by_day": REJECT_REASONS_BY_DAY_SQL,
    "snapshot_coverage_by_day": SNAPSHOT_COVERAGE_BY_DAY_SQL,
    "check_not_null": CHECK_NOT_NULL_SQL,
    "check_unique": CHECK_UNIQUE_SQL,
    "check_accepted_values": CHECK_ACCEPTED_VALUES_SQL,
    "check_relationships": CHECK_RELATIONSHIPS_SQL,
    "check_suite": CHECK_SUITE_SQL,
    "daily_shipment_ingest": DAILY_SHIPMENT_INGEST_SQL,
    "streaming_shipment_ingest": DAILY_SHIPMENT_INGEST_SQL,
    "build_status_history": EXPAND_MILESTONES_SQL,
    "daily_metrics": HEADLINE_METRICS_SQL,
    "load_raw_tables": LOAD_RAW_TABLES_SQL,
    "build_star_schema": BUILD_STAR_SCHEMA_SQL,
    "streaming_hourly_scan_counts": STREAMING_HOURLY_SCAN_COUNTS_SQL,
    "streaming_latest_shipment_status": STREAMING_LATEST_SHIPMENT_STATUS_SQL,
}
