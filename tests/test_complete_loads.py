"""Loads that must keep every row and report what they did. All rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loadgate.functions.parse import json_parseable, strftime_matches
from loadgate.operators.merge import RepeatedKeyError, insert_missing, update_matched, upsert
from loadgate.operators.quality import SuiteRun
from loadgate.operators.rules import Rule
from loadgate.plans.ingestion import backfill_by_date
from loadgate.plans.tables import table
from loadgate.session import new_run_dir
from loadgate.sources.batch_table import BatchTable
from loadgate.streaming.orderlines import append_new_lines


def test_backfill_keeps_a_batch_that_spans_midnight(spark):
    t = dt.datetime(2026, 1, 1, 23, 59)
    rows = [(1, "a", t, "b1", dt.date(2026, 1, 1)), (2, "b", t, "b1", dt.date(2026, 1, 2)),
            (3, "c", t, "b1", dt.date(2026, 1, 2))]
    landing = spark.createDataFrame(
        rows, "id bigint, name string, IngestTimeStamp timestamp_ntz, batch_id string, part_date date")
    path = f"{new_run_dir(spark, 'test')}/bronze"
    backfill_by_date(spark, landing, BatchTable(spark, path, batch_column="part_date"), max_dates=1)
    bronze = BatchTable(spark, path, batch_column="part_date")
    backfill_by_date(spark, landing, bronze)
    assert sorted(r.id for r in bronze.read().collect()) == [1, 2, 3]


def test_repeated_micro_batch_is_counted_as_rejected(spark):
    lines = spark.range(50).select(
        F.col("id").alias("InvoiceLineID"), F.lit("b1").alias("batch_id"), F.lit(dt.date(2026, 1, 1)).alias("part_date"))
    path = f"{new_run_dir(spark, 'test')}/bronze"
    assert append_new_lines(lines, path) == (50, 50)
    assert append_new_lines(lines, path) == (50, 0)


def test_merges_refuse_repeated_source_keys(spark):
    target = spark.createDataFrame([(1, "a")], "k int, v string")
    source = spark.createDataFrame([(1, "b"), (1, "c"), (None, "d"), (None, "e")], "k int, v string")
    for merge in (insert_missing, upsert, lambda t, s, k: update_matched(t, s, k, ["v"])):
        with pytest.raises(RepeatedKeyError):
            merge(target, source, "k")


def test_values_are_judged_in_their_own_type(spark):
    numbers = spark.createDataFrame([(1.0,), (2.0,), (3.5,)], "x double")
    rule = Rule(1, "x", "check_values_to_be_in_set", "Validity", value_set=("1", "2"))
    assert SuiteRun(numbers, [rule]).rule_rows().first().unexpected_count == 1
    texts = spark.createDataFrame([("v2 13/45/2024",), ("9" * 5000,)], "t string")
    got = texts.select(strftime_matches(F.col("t"), "v2 %m/%d/%Y"), json_parseable(F.col("t"))).collect()
    assert not got[0][0] and got[1][1]
