from pyspark.sql import functions as F

from freightflow.functions.skew import with_key_count


def test_rows_of_a_hot_key_are_spread(spark):
    """Without help from adaptive execution and broadcasts, as on large tables."""
    kept = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        key = F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 3 == 1, F.col("id").cast("string"))
        counted = with_key_count(spark.range(3000).select(key.alias("k")), ["k"], "n", max_hot_keys=5)
        placed = counted.select("k", "n", F.spark_partition_id().alias("task"))
        rows = placed.groupBy("k", "n").agg(F.collect_set("task").alias("tasks"), F.count(F.lit(1)).alias("rows")).collect()
    finally:
        for name, value in kept.items():
            spark.conf.set(name, value)
    found = {r.k: r for r in rows}
    assert len(found["hot"].tasks) > 4 and len(found[None].tasks) > 4
    assert found["hot"].n == 1000 and found[None].n is None
    assert all(r.n == r.rows == 1 for r in rows if r.k not in ("hot", None))
