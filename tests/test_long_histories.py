"""Loads of a landing history with many batches: what a step costs must not grow with the history."""

import datetime as dt

import pytest

from loadgate.plans import ingestion
from loadgate.session import new_run_dir
from loadgate.sources.batch_table import BatchTable

BATCHES = 20


@pytest.fixture(scope="module")
def history(spark):
    """Batches of two rows, one of which was in the batch before."""
    folder = new_run_dir(spark, "history")
    days = [dt.datetime(2026, 1, 1) + dt.timedelta(days=b // 4, hours=b % 4) for b in range(BATCHES)]
    rows = [(line, day, f"batch/{b}", day.date()) for b, day in enumerate(days) for line in (b, b + 1)]
    spark.createDataFrame(rows, "InvoiceLineID bigint, IngestTimeStamp timestamp_ntz, batch_id string, part_date date").coalesce(
        1).write.parquet(f"{folder}/orderline_landing.parquet")
    return folder


def appended_plans(monkeypatch):
    plans, append = [], BatchTable.append

    def recorded(table, df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return append(table, df, *args)

    monkeypatch.setattr(BatchTable, "append", recorded)
    return plans


def test_appends_do_not_grow_with_the_number_of_batches(spark, history, monkeypatch):
    plans = appended_plans(monkeypatch)
    got = ingestion.append_bronze(spark, history).groupBy("batch_id").count().collect()
    assert {r["batch_id"]: r["count"] for r in got} == {f"batch/{b}": 2 for b in range(BATCHES)}
    assert len(plans) <= 2 * ingestion.MOST_APPENDS


def test_each_landing_write_reads_its_own_batch_only(spark, history, monkeypatch):
    plans, write = [], ingestion.overwrite_landing

    def recorded(df, *args, **options):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        write(df, *args, **options)

    monkeypatch.setattr(ingestion, "overwrite_landing", recorded)
    got = ingestion.write_landing(spark, history).collect()
    assert sorted((r.InvoiceLineID, r.batch_id) for r in got) == [(b, f"batch/{BATCHES - 1}") for b in (BATCHES - 1, BATCHES)]
    assert len(plans) == BATCHES and not any("PartitionFilters: []" in plan for plan in plans)


def test_backfill_steps_send_no_fingerprints_through_the_driver(spark, history, monkeypatch):
    plans = appended_plans(monkeypatch)
    got = ingestion.bronze_backfill_by_date(spark, history).collect()
    assert sorted((r.InvoiceLineID, r.batch_id) for r in got) == [(n, f"batch/{max(0, n - 1)}") for n in range(BATCHES + 1)]
    assert len(plans) == BATCHES // 4 and not any("Join [row_sha2" in plan for plan in plans)
