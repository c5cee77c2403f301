"""Spells above a limit, dictionary drafts and erasure on small made-up tables."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadgate.operators.dictionary import draft_entries
from loadgate.operators.quality import SuiteRun
from loadgate.operators.rules import NOT_NULL, UNIQUE, Rule
from loadgate.operators.spells import spells_above
from loadgate.plans.accounts import erase_accounts, folder_store, versions_store
from loadgate.plans.tables import table
from loadgate.session import new_run_dir
from loadgate.sources.batch_table import BatchTable
from loadgate.sources.erasure import Store

START = dt.datetime(2026, 3, 1, 22)


def plain_spells(rows, limit):
    highest = {}
    for key, at, value in rows:
        if None not in (key, at, value):
            highest[key, at] = max(value, highest.get((key, at), value))
    spells, before = [], None
    for (key, at), value in sorted(highest.items()):
        if value > limit and before == key:
            spells[-1] = (key, spells[-1][1], at, spells[-1][3] + 1, max(spells[-1][4], value))
        elif value > limit:
            spells.append((key, at, at, 1, value))
        before = key if value > limit else None
    return spells


def test_spells_equal_a_plain_walk(spark):
    rng = np.random.default_rng(8)
    rows = [(key, START + dt.timedelta(minutes=int(m)), float(v)) for key in "abc"
            for m, v in zip(rng.integers(0, 9000, 150), rng.choice([1.0, 5.0, 5.1, 7.0, 9.0], 150, p=[0.1, 0.1, 0.3, 0.3, 0.2]))]
    rows += [("warm", START + dt.timedelta(hours=7 * h), 6.0) for h in range(20)]  # one run over many days
    rows += [("gap", START, 6.0), ("gap", START + dt.timedelta(days=3), 4.0), ("gap", START + dt.timedelta(days=9), 6.0)]
    rows += [("a", None, 9.0), (None, START, 9.0), ("gap", START + dt.timedelta(days=1), None)]
    readings = spark.createDataFrame(rows, "key string, at timestamp_ntz, value double")
    assert sorted(map(tuple, spells_above(readings, "key", "at", "value", 5).collect())) == plain_spells(rows, 5)
    assert spells_above(readings.where("false"), "key", "at", "value", 5).count() == 0


def test_dictionary_draft(spark):
    nan = float("nan")
    rows = [("i", 1, 1.0, 0.5, nan, ("x", None), [1], b"a", START), ("j", 2, 2.0, 1.0, nan, None, [2], b"b", START),
            ("i", 1, 1.0, 0.5, nan, ("x", None), [1], b"a", START), ("k", 3, nan, 3.0, nan, ("y", True), None, None, START)]
    docs = spark.createDataFrame(rows, "_id string, id long, whole double, part double, none double, "
                                       "nested struct<name: string, flag: boolean>, list array<int>, raw binary, at timestamp_ntz")
    assert [tuple(r)[1:] for r in draft_entries(docs, "T").orderBy("ColumnOrdinal").collect()] == [
        ("id", "bigint", 1, "NO", "X"), ("whole", "bigint", 2, "YES", "NULL"), ("part", "decimal", 3, "NO", "X"),
        ("none", "decimal", 4, "YES", "NULL"), ("nested.name", "nvarchar", 5, "YES", "NULL"), ("nested.flag", "bit", 6, "YES", "NULL"),
        ("raw", "varbinary", 7, "YES", "NULL"), ("at", "datetime2", 8, "NO", "NULL")]
    changed = docs.union(docs.where("id = 3").withColumn("part", F.lit(4.5)))
    keys = draft_entries(changed, "T").where("ColumnPK = 'X'").select("ColumnName").collect()
    assert [k[0] for k in keys] == ["part"]
    assert {(r.ColumnNullable, r.ColumnPK) for r in draft_entries(docs.where("false"), "T").collect()} == {("YES", "NULL")}


def test_ablation_of_several_uniqueness_rules(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 2), (None, 3), ("c", None), (None, None)], "x string, y int")
    rules = [Rule(1, "x", UNIQUE, "U"), Rule(2, "y", UNIQUE, "U"), Rule(3, "x", NOT_NULL, "C"), Rule(4, "gone", NOT_NULL, "C")]
    got = [tuple(r) for r in SuiteRun(df, rules[:3]).ablation().select("rule_id", "failed", "failed_only").collect()]
    assert got == [(1, 2, 1), (2, 2, 1), (3, 2, 2)]
    assert [tuple(r)[3:] for r in SuiteRun(df, rules).ablation().collect()] == [(2, 0), (2, 0), (2, 0), (6, 1)]
    assert [tuple(r)[3:] for r in SuiteRun(df.where("false"), rules[:1]).ablation().collect()] == [(0, 0)]


@pytest.fixture
def stores(spark):
    work = new_run_dir(spark, "test_erasure")
    rows = [(1, "a b", 1.0), (1, "c+d", 2.0), (2, "c+d", 3.0), (None, "c+d", 4.0), (3, "e%f", 5.0), (1, "only one", 6.0)]
    df = spark.createDataFrame(rows, "AccountID long, batch_id string, v double").withColumn("part_date", F.lit("2026-01-01").cast("date"))
    df.write.partitionBy("batch_id").parquet(f"{work}/landing")
    bronze = BatchTable(spark, f"{work}/bronze")
    bronze.append(df.where("batch_id <> 'e%f'"))
    bronze.compact()
    bronze.append(df.where("batch_id = 'e%f'").withColumn("AccountID", F.lit(1).cast("long")))
    for version in (1, 2):
        df.write.parquet(f"{work}/cleansed/version={version}")
    return work, [folder_store(spark, "landing", f"{work}/landing", ("batch_id",)),
                  Store("bronze", bronze.read, lambda requested: bronze.erase(requested, "AccountID")),
                  versions_store(spark, "cleansed", f"{work}/cleansed", 2)]


def test_erasure_leaves_no_file_with_an_erased_row(spark, stores):
    work, tables = stores
    kept = {s.name: sorted(map(str, s.read().where("AccountID IS NULL OR AccountID <> 1").collect())) for s in tables}
    requested = tables[0].read().select("AccountID").where("AccountID = 1")
    got = [tuple(r) for r in erase_accounts(spark, tables, requested).collect()]
    assert got == [("landing", 6, 3, 3, 1), ("bronze", 6, 4, 2, 1), ("cleansed", 6, 3, 3, 1)]
    assert kept == {s.name: sorted(map(str, s.read().collect())) for s in tables}
    files = [os.path.join(d, f) for d, _, names in os.walk(work.removeprefix("file:")) for f in names
             if f.endswith(".parquet") and "_batches" not in d]
    assert len(files) > 8
    for file in files:
        assert spark.read.parquet(file).where("AccountID = 1").count() == 0
    again = erase_accounts(spark, tables, spark.createDataFrame([(1,), (None,)], "AccountID long")).collect()
    assert [r.rows_erased for r in again] == [0, 0, 0]
