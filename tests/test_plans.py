"""Physical plan properties that matter at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import latest_per_key, small_lookup
from ledgerline.plans import sales

# Every window specification must start with a partition column; a window
# without one moves every row into a single task.
WINDOW_SPEC = re.compile(r"windowspecdefinition\(")
PARTITIONED_SPEC = re.compile(r"windowspecdefinition\([A-Za-z_]\w*#\d+L?, ")


def has_unpartitioned_window(plan: str) -> bool:
    return len(WINDOW_SPEC.findall(plan)) != len(PARTITIONED_SPEC.findall(plan))


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_unpartitioned_window_pattern_detects_global_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = spark.range(3).withColumn("m", F.max("id").over(Window.partitionBy()))
    assert has_unpartitioned_window(optimized(df))


def test_monthly_scan_reads_only_needed_columns(spark, sf001):
    physical = executed(sales.monthly_sales(spark, sf001))
    scans = [line for line in physical.split("\n") if "ReadSchema" in line and "sales_person_id" in line]
    assert scans, physical
    assert all("comment" not in s and "purchase_order_number" not in s for s in scans)


def _join_kinds(spark, lookup):
    facts = spark.range(1000).withColumn("k", F.col("id") % 10)
    plan = facts.join(lookup, "k")._jdf.queryExecution().executedPlan().toString()
    return "BroadcastHashJoin" in plan, "SortMergeJoin" in plan


def test_small_lookup_broadcasts_only_within_its_bound(spark):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        keys = spark.range(10).withColumnRenamed("id", "k")
        assert _join_kinds(spark, small_lookup(keys, max_rows=10)) == (True, False)
        assert _join_kinds(spark, small_lookup(keys, max_rows=9)) == (False, True)
        big = spark.range(50)
        assert _join_kinds(spark, small_lookup(keys, max_rows=10, bound=big)) == (False, True)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_latest_row_per_key_is_cut_before_the_shuffle(spark):
    # One key holds most rows; each map task must keep only its local winner.
    rows = spark.range(10_000).select(
        F.when(F.col("id") % 10 == 0, F.col("id")).otherwise(F.lit(-1)).alias("k"),
        F.col("id").alias("v"),
    )
    plan = latest_per_key(rows, ["k"], [F.col("v").desc()])._jdf.queryExecution().executedPlan().toString()
    partial = plan.index("WindowGroupLimit", plan.index("Exchange hashpartitioning"))
    assert "Partial" in plan[partial : plan.index("\n", partial)]
