"""Write jobs: typed ingestion with rejects, reruns and resumed runs."""

from __future__ import annotations

import os

from ledgerline.plans import batch
from ledgerline.sources import ingest
from ledgerline.sources.store import _versions, publish, read_latest
from tests.compare import spark_rows


def test_newest_version_is_read_whatever_the_keys(spark, tmp_path):
    table = str(tmp_path / "table")
    publish(spark.range(1), table, key="run-1")
    publish(spark.range(2), table)
    assert read_latest(spark, table).count() == 2
    publish(spark.range(3), table, key="run-1")  # a resumed run writes nothing
    assert read_latest(spark, table).count() == 2


def test_resumed_batch_reuses_committed_reports(spark, sf001, tmp_path):
    out = str(tmp_path)
    first = sorted(spark_rows(batch.sales_reports_batch(spark, sf001, out, run_key="run-1")))
    again = sorted(spark_rows(batch.sales_reports_batch(spark, sf001, out, run_key="run-1")))
    assert first == again
    for name in batch.SALES_REPORTS:
        assert len(_versions(spark, f"{out}/reports/{name}")) == 1


def test_merge_job_is_repeatable(spark, sf001, tmp_path):
    out = str(tmp_path)
    first = batch.merge_order_revisions_job(spark, sf001, out).count()
    second = batch.merge_order_revisions_job(spark, sf001, out).count()
    assert first == second


def test_ingest_writes_both_outcomes_without_sorting(spark, tmp_path, monkeypatch):
    settings = []

    def seen(rows, *args, **names):
        settings.append(rows.sparkSession.conf.get(ingest.OPEN_FILES))
        return publish(rows, *args, **names)

    monkeypatch.setattr(ingest, "publish", seen)
    before = spark.conf.get(ingest.OPEN_FILES)
    ingest.ingest_sales_tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), str(tmp_path))
    assert set(settings) == {"2"} and spark.conf.get(ingest.OPEN_FILES) == before
