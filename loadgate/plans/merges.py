"""Merge the latest account versions into the cleansed account table."""

from __future__ import annotations

import uuid

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from loadgate.operators.merge import (
    compare_tables,
    extend_history,
    insert_missing,
    merge_metrics as upsert_metrics,
    missing_references,
    start_history,
    update_matched,
    upsert,
)
from loadgate.plans.shaping import (
    DEFAULT_JOB_ID,
    DEFAULT_RUN_TIME,
    LATEST_ACCOUNTS_SQL,
    dated_account_versions,
    latest_accounts,
)
from loadgate.plans.tables import table
from loadgate.session import new_run_dir
from loadgate.sources.audit_log import AuditLog
from loadgate.sources.metrics import observed

KEY = "AccountID"
UPSERT_TASK = "loadCleansedData"


def _sides(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    target = table(spark, data_dir, "account_master")
    source = latest_accounts(table(spark, data_dir, "account_docs")).select(*target.columns)
    return target, source


def merge_insert_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleansed accounts plus accounts that are new in the documents."""
    return insert_missing(*_sides(spark, data_dir), KEY)


def merge_update_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleansed accounts with name, credit limit and edit time taken from
    the latest document version where one exists."""
    return update_matched(*_sides(spark, data_dir), KEY, ["AccountName", "CreditLimit", "LastEditedWhen"])


def merge_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows an upsert of the latest versions inserts and updates."""
    return upsert_metrics(*_sides(spark, data_dir), KEY)


def write_version(df: DataFrame, table_path: str, version: int) -> str:
    """Write ``df`` as version ``version`` of a table kept as one folder per
    version, so readers of the previous version are never disturbed."""
    path = f"{table_path.rstrip('/')}/version={version}"
    df.write.mode("errorifexists").parquet(path)
    return path


def upsert_cleansed(spark: SparkSession, target: DataFrame, source: DataFrame, table_path: str, version: int,
                    job_audit=None) -> DataFrame:
    """Upsert ``source`` into ``target`` by account id, write the result as a
    new version and log ``loadCleansedData`` with the upserted row count (one
    per source key, observed during the write)."""
    def body() -> int:
        seen = Observation(f"upserted_{uuid.uuid4().hex}")
        merged = upsert(target, source.observe(seen, F.count(F.lit(1)).alias("rows")), KEY)
        write_version(merged, table_path, version)
        return int(observed(seen, "rows", 0))

    if job_audit is not None:
        job_audit.run_task(UPSERT_TASK, body)
    else:
        body()
    return spark.read.parquet(f"{table_path.rstrip('/')}/version={version}")


def cleansed_upsert(spark: SparkSession, data_dir: str, job_id: str = DEFAULT_JOB_ID,
                    run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Upsert the latest account versions into the cleansed account table."""
    work = new_run_dir(spark, "cleansed_upsert")
    job = AuditLog(spark, f"{work}/audit_events").job(job_id, "mongodb", "Accounts", run_time)
    target, source = _sides(spark, data_dir)
    return upsert_cleansed(spark, target, source, f"{work}/account_master", 1, job)


def cleansed_history(spark: SparkSession, data_dir: str, job_id: str = DEFAULT_JOB_ID,
                     run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Every version of every account with the times it was valid, written next
    to the current account table."""
    work = new_run_dir(spark, "cleansed_history")
    job = AuditLog(spark, f"{work}/audit_events").job(job_id, "mongodb", "Accounts", run_time)
    target, source = _sides(spark, data_dir)
    versions = dated_account_versions(table(spark, data_dir, "account_docs")).select(*target.columns)
    written = write_version(extend_history(start_history(target), versions, KEY, "LastEditedWhen"),
                            f"{work}/account_history", 1)
    upsert_cleansed(spark, target, source, f"{work}/account_master", 1, job)
    return spark.read.parquet(written)


def account_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's newest source version against the cleansed table: what is
    missing on either side and which columns differ."""
    target, source = _sides(spark, data_dir)
    return compare_tables(source, target, KEY)


def orphan_bill_to_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that others are billed to but that the upserted table lacks."""
    return missing_references(upsert(*_sides(spark, data_dir), KEY), "BillToAccountID", KEY, "accounts")


# -- reference SQL ------------------------------------------------------------

def _with_latest(body: str) -> str:
    return f"WITH src AS ({LATEST_ACCOUNTS_SQL})\n{body}"


MERGE_INSERT_MISSING_SQL = _with_latest("""
SELECT * FROM account_master
UNION ALL
SELECT s.* FROM src s WHERE s.AccountID NOT IN (SELECT AccountID FROM account_master)
""")

MERGE_UPDATE_MATCHED_SQL = _with_latest("""
SELECT t.AccountID,
       CASE WHEN s.AccountID IS NOT NULL THEN s.AccountName ELSE t.AccountName END AS AccountName,
       t.BillToAccountID, t.CategoryID, t.BuyingGroupID,
       CASE WHEN s.AccountID IS NOT NULL THEN s.CreditLimit ELSE t.CreditLimit END AS CreditLimit,
       t.AccountOpenedDate, t.IsOnCreditHold, t.PaymentDays, t.DeliveryCityID, t.PostalCode,
       CASE WHEN s.AccountID IS NOT NULL THEN s.LastEditedWhen ELSE t.LastEditedWhen END AS LastEditedWhen
FROM account_master t LEFT JOIN src s ON s.AccountID = t.AccountID
""")

MERGE_METRICS_SQL = _with_latest("""
SELECT CAST(count(*) FILTER (WHERE t.AccountID IS NULL) AS BIGINT) AS rows_inserted,
       CAST(count(*) FILTER (WHERE t.AccountID IS NOT NULL) AS BIGINT) AS rows_updated,
       CAST((SELECT count(*) FROM account_master) + count(*) FILTER (WHERE t.AccountID IS NULL) AS BIGINT)
         AS rows_total
FROM src s LEFT JOIN account_master t ON s.AccountID = t.AccountID
""")

CLEANSED_UPSERT_SQL = _with_latest("""
SELECT * FROM src
UNION ALL
SELECT * FROM account_master WHERE AccountID NOT IN (SELECT AccountID FROM src)
""")

ACCOUNT_RECONCILIATION_SQL = _with_latest("""
SELECT coalesce(s.AccountID, t.AccountID) AS AccountID,
       CASE WHEN t.AccountID IS NULL THEN 'source only' WHEN s.AccountID IS NULL THEN 'cleansed only'
            WHEN len(d) = 0 THEN 'same' ELSE 'differs' END AS status,
       CASE WHEN t.AccountID IS NOT NULL AND s.AccountID IS NOT NULL THEN d END AS differing_columns
FROM (SELECT s, t, list_filter([
        CASE WHEN s.AccountName IS DISTINCT FROM t.AccountName THEN 'AccountName' END,
        CASE WHEN s.BillToAccountID IS DISTINCT FROM t.BillToAccountID THEN 'BillToAccountID' END,
        CASE WHEN s.CategoryID IS DISTINCT FROM t.CategoryID THEN 'CategoryID' END,
        CASE WHEN s.BuyingGroupID IS DISTINCT FROM t.BuyingGroupID THEN 'BuyingGroupID' END,
        CASE WHEN s.CreditLimit IS DISTINCT FROM t.CreditLimit THEN 'CreditLimit' END,
        CASE WHEN s.AccountOpenedDate IS DISTINCT FROM t.AccountOpenedDate THEN 'AccountOpenedDate' END,
        CASE WHEN s.IsOnCreditHold IS DISTINCT FROM t.IsOnCreditHold THEN 'IsOnCreditHold' END,
        CASE WHEN s.PaymentDays IS DISTINCT FROM t.PaymentDays THEN 'PaymentDays' END,
        CASE WHEN s.DeliveryCityID IS DISTINCT FROM t.DeliveryCityID THEN 'DeliveryCityID' END,
        CASE WHEN s.PostalCode IS DISTINCT FROM t.PostalCode THEN 'PostalCode' END,
        CASE WHEN s.LastEditedWhen IS DISTINCT FROM t.LastEditedWhen THEN 'LastEditedWhen' END
      ], lambda x: x IS NOT NULL) AS d
      FROM src s FULL JOIN account_master t ON s.AccountID = t.AccountID) AS sides
""")

ORPHAN_BILL_TO_ACCOUNTS_SQL = f"""
WITH cleansed AS ({CLEANSED_UPSERT_SQL})
SELECT BillToAccountID, count(*) AS accounts FROM cleansed
WHERE BillToAccountID NOT IN (SELECT AccountID FROM cleansed) GROUP BY BillToAccountID
"""
