"""End-to-end jobs: the daily load, upserts and shaping reports."""

import datetime as dt

from loadgate.operators.merge import upsert
from loadgate.plans.ingestion import daily_load_job
from loadgate.plans.merges import cleansed_upsert
from loadgate.plans.shaping import (
    ACCOUNTS_CONFORMED_SQL,
    ACCOUNTS_TYPED_SQL,
    account_latest_version,
    cast_loss_report,
    dict_type_conformance,
)
from loadgate.plans.tables import table
from tests.compare import duck


def test_daily_load_job_row(spark, sf001):
    row = daily_load_job(spark, sf001).collect()
    assert len(row) == 1
    job = row[0]
    landed = table(spark, sf001, "account_docs").count()
    distinct = duck(sf001, f"SELECT count(*) FROM (SELECT DISTINCT * FROM ({ACCOUNTS_TYPED_SQL}))")[0][0]
    assert job.JobName == "daily_etl_jobmongodb_Accounts" and job.JobID == "job-0001"
    assert (job.RowsIngested, job.RowsRejected, job.RowsUpserted) == (landed, landed - distinct, 0)
    assert job.JobStatus == "Job Completed" and job.ErrorMessage == "NA"
    assert job.JobStartTime == dt.datetime(2026, 7, 1, 6) and job.JobEndTime >= job.JobStartTime


def test_cleansed_upsert_is_idempotent(spark, sf001):
    merged = cleansed_upsert(spark, sf001)
    source = account_latest_version(spark, sf001).select(*merged.columns)
    again = upsert(merged, source, "AccountID")
    assert sorted(map(repr, merged.collect())) == sorted(map(repr, again.collect()))
    assert merged.select("AccountID").distinct().count() == merged.count()


def test_cast_loss_counts(spark, sf001):
    got = {r.column_name: r.lost_values for r in cast_loss_report(spark, sf001).collect()}
    present = duck(sf001, "SELECT * FROM (" + ACCOUNTS_CONFORMED_SQL + ")")
    typed = duck(sf001, "SELECT * FROM (" + ACCOUNTS_TYPED_SQL + ")")
    names = list(got)
    for i, name in enumerate(names):
        def usable(v):
            return v is not None and not (isinstance(v, float) and v != v)
        want = sum(usable(r[i]) for r in present) - sum(r[i] is not None for r in typed)
        assert got[name] == want, name


def test_type_conformance(spark, sf001):
    rows = {r.column_name: r for r in dict_type_conformance(spark, sf001).collect()}
    assert rows["AccountID"].matches and rows["AccountID"].stored_type == "bigint"
    assert rows["CategoryID"].declared_type == "int" and rows["CategoryID"].stored_type == "bigint"
    assert rows["FaxNumber"].stored_type is None and not rows["FaxNumber"].matches
    assert rows["delivery.postal_code"].stored_type == "string"


def test_column_profile(spark, sf001):
    from loadgate.plans.quality import column_profile

    rows = {r.column_name: r for r in column_profile(spark, sf001).collect()}
    assert len(rows) == 10
    want = duck(sf001, "SELECT count(*), count(*) FILTER (WHERE Quantity IS NULL), min(Quantity), max(Quantity), "
                       "count(DISTINCT PackageType), count(*) FILTER (WHERE CAST(UnitPrice AS VARCHAR) = 'nan') "
                       "FROM orderline_landing")[0]
    q = rows["Quantity"]
    assert (q.rows, q.nulls, q.min_value, q.max_value) == (want[0], want[1], str(want[2]), str(want[3]))
    assert abs(rows["PackageType"].approx_distinct - want[4]) <= max(1, 0.05 * want[4])
    assert rows["UnitPrice"].nans == want[5]
