"""The daily run for accounts from the source to the cleansed table, and the erasure of accounts on request."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadgate.operators.merge import latest_per_key
from loadgate.operators.rules import UNIQUE, Rule, load_suite
from loadgate.operators.shape import utc_wall_clock
from loadgate.plans.ingestion import SOURCE_SYSTEM, run_daily_load
from loadgate.plans.merges import KEY, upsert_cleansed
from loadgate.plans.quality import run_gate
from loadgate.plans.shaping import ACCOUNTS, ACCOUNTS_TYPED_SQL, DEFAULT_JOB_ID, DEFAULT_RUN_TIME
from loadgate.plans.tables import table
from loadgate.session import new_run_dir
from loadgate.sources.audit_log import AuditLog, JobAudit
from loadgate.sources.batch_table import BatchTable
from loadgate.sources.erasure import Store, erase_from_folder, erase_keys

VALIDATE_TASK = "validateData"


class LoadFailed(RuntimeError):
    """A task of the run failed; the job log has the message."""


def newest_account_rows(typed: DataFrame, target: DataFrame) -> DataFrame:
    """The newest row of each account, shaped like ``target``; times are UTC.

    Rows are ordered by edit time and then by their values, so neither the order
    of loading nor a repeated load matters.
    """
    derived = {
        "PostalCode": F.col("delivery_postal_code"),
        "LastEditedWhen": utc_wall_clock(F.col("LastEditedWhen")),
    }
    shaped = typed.select(*[derived.get(f.name, F.col(f.name)).cast(f.dataType).alias(f.name) for f in target.schema])
    return latest_per_key(shaped, KEY, F.struct("LastEditedWhen", *shaped.columns))


def run_accounts_load(spark: SparkSession, docs: DataFrame, dictionary: DataFrame, type_map: DataFrame, rules: list[Rule],
                      cleansed: DataFrame, work_dir: str, job: JobAudit) -> DataFrame:
    """Land the documents, move them to bronze, quarantine the rows that a rule
    rejects and upsert the newest good row of each account. Returns the cleansed
    table; each step is a task of ``job``, and a failed one stops the run."""
    def validate_and_load(bronze: BatchTable) -> None:
        gates = []

        def validate() -> int:
            gates.append(run_gate(bronze.read(), rules, f"{work_dir}/quarantine/{ACCOUNTS}"))
            return spark.read.parquet(gates[0].quarantine_path).count()

        job.run_task(VALIDATE_TASK, validate)
        upsert_cleansed(spark, cleansed, newest_account_rows(gates[0].good_rows, cleansed), f"{work_dir}/account_master", 1, job)

    closed = run_daily_load(spark, docs, dictionary, type_map, ACCOUNTS, work_dir, job, validate_and_load).first()
    if closed["JobStatus"] != "Job Completed":
        raise LoadFailed(f"{closed['JobName']}: {closed['ErrorMessage']}")
    return spark.read.schema(cleansed.schema).parquet(f"{work_dir}/account_master/version=1")


def accounts_source_to_cleansed(spark: SparkSession, data_dir: str, job_id: str = DEFAULT_JOB_ID,
                                run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """One full daily run for accounts; returns the cleansed table afterwards.

    Several versions of an account are normal in bronze, so only rules that judge a row alone reject it.
    """
    work = new_run_dir(spark, "accounts_load")
    job = AuditLog(spark, f"{work}/audit_events").job(job_id, SOURCE_SYSTEM, ACCOUNTS, run_time)
    rules = [r for r in load_suite(table(spark, data_dir, "rule_suites"), ACCOUNTS) if r.is_row_rule and r.rule_name != UNIQUE]
    source = [table(spark, data_dir, name) for name in ("account_docs", "dictionary_entries", "type_map")]
    return run_accounts_load(spark, *source, rules, table(spark, data_dir, "account_master"), work, job)


def folder_store(spark: SparkSession, name: str, path: str, partition_by: tuple[str, ...] = ()) -> Store:
    """A Parquet folder as a store to erase accounts from."""
    return Store(name, lambda: spark.read.parquet(path), lambda requested: erase_from_folder(spark, path, requested, KEY, partition_by))


def versions_store(spark: SparkSession, name: str, path: str, versions: int) -> Store:
    """A table kept as one folder per version, from 1; all versions are erased from, the newest is counted."""
    def erase(requested: DataFrame) -> None:
        for version in range(1, versions + 1):
            erase_from_folder(spark, f"{path}/version={version}", requested, KEY)

    return Store(name, lambda: spark.read.parquet(f"{path}/version={versions}"), erase)


def erase_accounts(spark: SparkSession, stores: list[Store], requested: DataFrame) -> DataFrame:
    """Erase accounts from every store; accounts that were billed to them stay."""
    return erase_keys(spark, stores, requested, KEY, "accounts_erased")


# -- reference SQL ------------------------------------------------------------

ACCOUNTS_LOAD_SQL = rf"""
WITH typed AS ({ACCOUNTS_TYPED_SQL}),
good AS (
  SELECT AccountID, AccountName, BillToAccountID, CategoryID, BuyingGroupID, CreditLimit, AccountOpenedDate,
         CAST(IsOnCreditHold AS BOOLEAN) AS IsOnCreditHold, PaymentDays, DeliveryCityID, delivery_postal_code AS PostalCode, LastEditedWhen
  FROM typed
  WHERE AccountID IS NOT NULL AND length(AccountName) BETWEEN 1 AND 100 AND coalesce(CreditLimit >= 0, true)
    AND coalesce(DiscountPercent <= 100, true) AND coalesce(PaymentDays > 0, true)
    AND coalesce(regexp_matches(Phone, '^\(\d{{3}}\) \d{{3}}-\d{{4}}$'), true) AND NOT coalesce(regexp_matches(WebsiteURL, '\s'), false)
    AND coalesce(length(delivery_postal_code) = 5, true) AND coalesce(json_valid(delivery_location), true)),
newest AS (
  SELECT *, row_number() OVER (PARTITION BY AccountID ORDER BY LastEditedWhen DESC NULLS LAST, AccountName DESC NULLS LAST,
    BillToAccountID DESC NULLS LAST, CategoryID DESC NULLS LAST, BuyingGroupID DESC NULLS LAST, CreditLimit DESC NULLS LAST,
    AccountOpenedDate DESC NULLS LAST, IsOnCreditHold DESC NULLS LAST, PaymentDays DESC NULLS LAST, DeliveryCityID DESC NULLS LAST,
    PostalCode DESC NULLS LAST) AS nth
  FROM good)
SELECT * EXCLUDE (nth) FROM newest WHERE nth = 1
UNION ALL
SELECT * FROM account_master WHERE AccountID NOT IN (SELECT AccountID FROM good)
"""
