import datetime as dt
import os
import tempfile

import pytest

from freightflow.session import local_session
from freightflow.sources.tables import SHIPMENT_COLUMNS


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def spark():
    folder = tempfile.mkdtemp(prefix="run-")
    session = local_session(app="freightflow-tests", shuffle_partitions=8, checkpoint_dir=folder)
    yield session
    session.stop()


def make_shipments(spark, rows):
    """Landed shipment rows from dicts; omitted columns are NULL."""
    cols = list(SHIPMENT_COLUMNS) + ["loaded_at"]
    schema = ", ".join(f"{c} string" for c in SHIPMENT_COLUMNS) + ", loaded_at timestamp_ntz"
    data = []
    for r in rows:
        r = dict(r)
        r.setdefault("loaded_at", dt.datetime(2024, 1, 3, 6, 0))
        data.append(tuple(r.get(c) for c in cols))
    return spark.createDataFrame(data, schema)


def good_row(**over):
    row = dict(
        shipment_id="S1", part_name="Part A", carrier_name="Carrier A", quantity="5",
        cost="10.00", shipment_date="2024-01-02", status="delivered", warehouse_id="DC-0001",
        order_date="2024-01-01", promised_delivery_date="2024-01-04",
        actual_delivery_date="2024-01-03",
    )
    row.update(over)
    return row
