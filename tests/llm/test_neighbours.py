"""Neighbours in the order of ids, on small rows made up for the tests."""

from collections import Counter

from pyspark.sql import functions as F

from freightflow.llm import queries
from freightflow.llm.neighbours import with_next


def test_documents_without_an_id_get_a_fingerprint(spark, tmp_path):
    rows = [(None, "one two three"), (None, None), (1, "four five"), (2, "six seven")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = queries.document_fingerprints(spark, str(tmp_path)).collect()
    assert sorted(r.n_chars for r in got if r.doc_id is None) == [0, 13] and len(got) == 4
    for r in got:
        assert r.fingerprint and all((x is None) == (r.doc_id is None) for x in (r.edited_sha256, r.edited_fingerprint, r.near_edited, r.near_next))


def test_outlying_ids_leave_the_rows_spread(spark):
    ids = [-(1 << 62), *range(5000), *range(1 << 40, (1 << 40) + 3000), 1 << 61]
    rows = with_next(spark.createDataFrame([(i,) for i in ids], "doc_id long"), columns=("doc_id",))
    found = rows.select("doc_id", "next.doc_id", F.spark_partition_id()).collect()
    assert {a: b for a, b, _ in found} == dict(zip(ids, ids[1:] + ids[:1])) and len(found) == len(ids)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        tasks = Counter(part for _, _, part in rows.select("doc_id", "next", F.spark_partition_id()).collect())
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert max(tasks.values()) < len(ids) / 2
