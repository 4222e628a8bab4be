"""Every query with an expected-result statement returns exactly the statement's
rows, on the regular tables and on the copy full of NULLs and repeats."""

import os

import pytest

from freightflow.plans import queries
from freightflow.plans.ingest import QuarantineGateFailed
from freightflow.plans.queries_sql import EXPECTED_SQL

from compare import diff, duckdb_views

# The dense grid has millions of rows at sf0.01; it is compared on sf0.001.
LARGE_OUTPUT = {"inventory_snapshot_grid"}


def _folders(data_dir):
    odd = os.path.join(data_dir, "odd")
    out = [f"{data_dir}/sf0.01"]
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.fixture(scope="module")
def views(data_dir):
    cache = {}

    def get(folder):
        if folder not in cache:
            cache[folder] = duckdb_views(folder)
        return cache[folder]

    return get


@pytest.mark.parametrize("name", sorted(EXPECTED_SQL))
@pytest.mark.parametrize("which", ["regular", "odd"])
def test_query_matches_expected_sql(spark, data_dir, views, name, which):
    folders = _folders(data_dir)
    if which == "odd" and len(folders) < 2:
        pytest.skip("no odd copy of the tables")
    folder = folders[0] if which == "regular" else folders[1]
    if name in LARGE_OUTPUT:
        folder = f"{data_dir}/sf0.001"
    if name == "quarantine_gate":
        passed = views(folder).execute(EXPECTED_SQL[name]).fetchone()[-1]
        if not passed:
            with pytest.raises(QuarantineGateFailed):
                queries.quarantine_gate(spark, folder)
            return
    only_spark, only_sql = diff(getattr(queries, name)(spark, folder), views(folder), EXPECTED_SQL[name])
    assert not only_spark and not only_sql, (only_spark, only_sql)
