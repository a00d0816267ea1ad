"""Streaming jobs: equal to the batch reports, across restarts and late rows."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from ledgerline.plans import sales
from ledgerline.streaming.refresh import refresh_monthly_sales
from tests.compare import spark_rows


def small(spark):
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def _split(df, parts: int):
    tagged = df.withColumn("_part", F.spark_partition_id() % parts)
    return [tagged.where(F.col("_part") == i).drop("_part") for i in range(parts)]


def _same(a, b):
    assert sorted(spark_rows(a), key=repr) == sorted(spark_rows(b), key=repr)


def test_refresh_rewrites_only_touched_months(spark, tmp_path):
    src = small(spark)
    header = spark.read.parquet(f"{src}/salesorderheader.parquet")
    territories = spark.read.parquet(f"{src}/salesterritory.parquet")
    feed, table = str(tmp_path / "feed"), str(tmp_path / "table")
    early = header.where(F.col("order_date") < dt.datetime(2022, 1, 1))
    late = header.where(~(F.col("order_date") < dt.datetime(2022, 1, 1)) | F.col("order_date").isNull())
    early.write.parquet(f"{feed}/b=0")
    refresh_monthly_sales(spark, feed, territories, table)
    before = {r.order_month: r for r in refresh_monthly_sales(spark, feed, territories, table).collect()
              if r.order_month is not None and r.order_month < dt.date(2022, 1, 1)}
    late.write.parquet(f"{feed}/b=1")
    result = refresh_monthly_sales(spark, feed, territories, table)
    _same(result, sales.monthly_sales(spark, src))
    after = {r.order_month: r for r in result.collect()
             if r.order_month is not None and r.order_month < dt.date(2022, 1, 1)}
    touched = {r.order_month for r in late.select(F.last_day(F.to_date("order_date")).alias("order_month")).collect()}
    assert all(before[m] == after[m] for m in before if m not in touched)
