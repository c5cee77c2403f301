"""Batch-committed bronze: retries, schema refusal and hidden partial batches."""

import datetime as dt

import pytest

from loadgate.operators.dedup import first_occurrences, add_fingerprint, load_counts
from loadgate.plans.ingestion import backfill_by_date, load_bronze, new_rows
from loadgate.session import new_run_dir
from loadgate.sources.batch_table import BatchTable, SchemaMismatchError

DDL = "id bigint, name string, IngestTimeStamp timestamp_ntz, batch_id string, part_date date"


def landing(spark):
    t1, t2 = dt.datetime(2026, 1, 1, 1), dt.datetime(2026, 1, 2, 1)
    d1, d2 = dt.date(2026, 1, 1), dt.date(2026, 1, 2)
    rows = [(1, "a", t1, "b1", d1), (1, "a", t1, "b1", d1), (2, None, t1, "b1", d1), (3, "", t1, "b1", d1),
            (1, "a", t2, "b2", d2), (2, "x", t2, "b2", d2), (3, None, t2, "b2", d2)]
    return spark.createDataFrame(rows, DDL)


def test_landing_to_bronze_retry_adds_nothing(spark):
    bronze = BatchTable(spark, f"{new_run_dir(spark, 'test')}/bronze")
    rejected = load_bronze(landing(spark), bronze)
    assert rejected == 1
    assert bronze.read().count() == 6
    assert load_bronze(landing(spark), bronze) == 0
    assert bronze.read().count() == 6


def test_partial_batch_is_hidden_then_replaced(spark):
    bronze = BatchTable(spark, f"{new_run_dir(spark, 'test')}/bronze")
    df = landing(spark)
    load_bronze(df.where("batch_id = 'b1'"), bronze)
    partial = add_fingerprint(df.where("batch_id = 'b2'"))
    partial.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        *bronze.partition_by).parquet(bronze.path)
    assert bronze.read().where("batch_id = 'b2'").count() == 0
    load_bronze(df, bronze)
    assert bronze.read().where("batch_id = 'b2'").count() == 3


def test_append_with_other_schema_is_refused(spark):
    bronze = BatchTable(spark, f"{new_run_dir(spark, 'test')}/bronze")
    bronze.append(landing(spark))
    other = landing(spark).withColumnRenamed("name", "label")
    with pytest.raises(SchemaMismatchError):
        bronze.append(other)
    assert bronze.read().count() == 7


def test_new_rows_only_keeps_first_batch(spark):
    bronze = BatchTable(spark, f"{new_run_dir(spark, 'test')}/bronze")
    df = landing(spark)
    bronze.append(new_rows(df, bronze))
    got = {(r.id, r.name): r.batch_id for r in bronze.read().collect()}
    assert got == {(1, "a"): "b1", (2, None): "b1", (3, ""): "b1", (2, "x"): "b2", (3, None): "b2"}
    bronze.append(new_rows(df, bronze))
    assert bronze.read().count() == 5
    assert first_occurrences(add_fingerprint(df)).count() == 5


def test_load_counts(spark):
    got = {r.batch_id: (r.rows_ingested, r.rows_kept, r.rows_rejected) for r in load_counts(landing(spark)).collect()}
    assert got == {"b1": (4, 3, 1), "b2": (3, 3, 0)}


def test_backfill_equals_new_rows_and_resumes(spark):
    df = landing(spark)
    once = BatchTable(spark, f"{new_run_dir(spark, 'test')}/bronze")
    once.append(new_rows(df, once))
    replay = BatchTable(spark, f"{new_run_dir(spark, 'test')}/bronze", batch_column="part_date")
    assert backfill_by_date(spark, df, replay, max_dates=1) == [dt.date(2026, 1, 1)]
    # the first run stopped after one date; a new run resumes with the next one
    resumed = BatchTable(spark, replay.path, batch_column="part_date")
    assert backfill_by_date(spark, df, resumed) == [dt.date(2026, 1, 2)]
    assert sorted(map(repr, resumed.read().collect())) == sorted(map(repr, once.read().collect()))


def test_empty_first_append_keeps_the_schema(spark):
    bronze = BatchTable(spark, f"{new_run_dir(spark, 'test')}/bronze")
    assert bronze.append(landing(spark).where("id < 0")) == {}
    empty = bronze.read()
    assert empty.count() == 0 and empty.columns == landing(spark).columns
    bronze.append(landing(spark))
    assert bronze.read().count() == 7


def contents(table):
    return sorted(map(repr, table.read().collect()))


def data_files(table):
    return len([f for f in table.read().inputFiles() if "/_batches/" not in f])


def test_compaction_joins_files_and_keeps_rows_and_batches(spark):
    bronze = BatchTable(spark, f"{new_run_dir(spark, 'test')}/bronze")
    df = landing(spark)
    before = spark.conf.get("spark.sql.files.maxRecordsPerFile")
    spark.conf.set("spark.sql.files.maxRecordsPerFile", "1")
    load_bronze(df.where("batch_id = 'b1'"), bronze)
    spark.conf.set("spark.sql.files.maxRecordsPerFile", before)
    rows = contents(bronze)
    assert data_files(bronze) == len(rows) == 3
    bronze.compact()
    assert data_files(bronze) == 1 and contents(bronze) == rows
    assert load_bronze(df.where("batch_id = 'b1'"), bronze) == 0 and contents(bronze) == rows
    load_bronze(df, bronze)
    rows = contents(bronze)
    assert len(rows) == 6
    bronze.compact()
    assert contents(BatchTable(spark, bronze.path)) == rows


def test_interrupted_compaction_changes_nothing(spark, monkeypatch):
    bronze = BatchTable(spark, f"{new_run_dir(spark, 'test')}/bronze")
    load_bronze(landing(spark), bronze)
    rows = contents(bronze)

    def stop(*_):
        raise RuntimeError("stopped before the new folder counts")

    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(bronze, "_record", stop)
        bronze.compact()
    assert contents(bronze) == rows
    bronze.compact()
    assert contents(bronze) == rows


def test_schema_change_reads_old_rows_in_the_new_schema(spark):
    bronze = BatchTable(spark, f"{new_run_dir(spark, 'test')}/bronze")
    df = landing(spark)
    old = df.selectExpr("cast(id as int) id", "IngestTimeStamp", "batch_id", "part_date")
    bronze.append(old.where("batch_id = 'b1'"))
    bronze.change_schema(df.schema)
    with pytest.raises(SchemaMismatchError):
        bronze.append(old.where("batch_id = 'b2'"))
    bronze.append(df)
    assert bronze.read().dtypes == df.dtypes
    got = sorted((r.id, r.batch_id, r.name or "") for r in bronze.read().collect())
    assert got == [(1, "b1", ""), (1, "b1", ""), (1, "b2", "a"), (2, "b1", ""), (2, "b2", "x"), (3, "b1", ""), (3, "b2", "")]
    with pytest.raises(SchemaMismatchError):
        bronze.change_schema(old.schema)
    bronze.compact()
    assert bronze.read().dtypes == df.dtypes and bronze.read().count() == 7
