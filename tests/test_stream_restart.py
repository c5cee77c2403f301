"""Restarting a stream from its checkpoint neither loses nor repeats rows."""

import datetime as dt

import pytest

from loadgate.plans.tables import table
from loadgate.session import new_run_dir
from loadgate.sources.batch_table import BatchTable
from loadgate.streaming.orderlines import orderlines_stream_bronze


def multiset(df):
    return sorted(map(repr, (tuple(r) for r in df.collect())))


def test_grouped_batches_are_appended_once(spark):
    path = f"{new_run_dir(spark, 'grouped')}/table"
    stored = BatchTable(spark, path, partition_by=("batch_id",))
    stored.append_grouped("a-1", spark.range(3))
    spark.range(5).write.parquet(f"{path}/batch_id=a-2")  # left by a run that stopped before its commit
    assert stored.read().count() == 3
    stored.append_grouped("a-2", spark.range(10, 12))
    stored.append_grouped("a-2", spark.range(20, 29))
    stored.append_grouped("a-3", spark.range(0))
    assert multiset(stored.read()) == ["(0, 'a-1')", "(1, 'a-1')", "(10, 'a-2')", "(11, 'a-2')", "(2, 'a-1')"]
    assert {r.batch_id: r.rows for r in stored.commits().collect()} == {"a-1": 3, "a-2": 2, "a-3": 0}
    with pytest.raises(ValueError):
        stored.append_grouped("a/4", spark.range(1))
