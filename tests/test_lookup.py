"""Joins to stored tables: one very frequent key must not fill one task."""

from pyspark.sql import functions as F

from quarry.operators import lookup
from quarry.operators.decisions import leave_one_out_shares

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20000",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "40000",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def test_rows_of_a_frequent_key_are_split(spark, monkeypatch):
    rows = spark.range(0, 60_000, 1, 8).select(
        "id", F.when(F.col("id") % 2 == 0, "hot").otherwise(F.concat(F.lit("k"), F.col("id") % 500)).alias("manager_id"),
        F.when(F.col("id") % 3 == 0, "high").otherwise("low").alias("interest_level"))
    before = {k: spark.conf.get(k, None) for k in SETTINGS}
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    try:
        for k, v in SETTINGS.items():
            spark.conf.set(k, v)
        shares = leave_one_out_shares(rows, "manager_id", {"high": 0, "medium": 0, "low": 0})
        part = shares.select("manager_id", "high", F.spark_partition_id().alias("task"))
        got = part.groupBy("task").agg(F.count_if(F.col("manager_id") == "hot").alias("hot"), F.sum("high").alias("high")).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v) if v is not None else spark.conf.unset(k)
    assert sum(r.hot for r in got) == 30_000
    assert max(r.hot for r in got) < 12_000


def test_small_tables_are_broadcast_and_large_ones_are_not(spark):
    table = spark.range(100).select("id", F.repeat(F.lit("x"), 1000).alias("text"))
    plan = lambda df: spark.range(10).join(df, "id")._jdf.queryExecution().optimizedPlan().toString()
    assert "strategy=broadcast" in plan(lookup.checked_broadcast(table))
    assert "strategy=broadcast" not in plan(lookup.checked_broadcast(table, 50_000))
