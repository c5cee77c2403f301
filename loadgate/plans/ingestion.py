"""Ingestion jobs: source to landing, landing to bronze, and the daily load.

Each job logs its tasks in the audit event table: a start, then a completion
with the row count its task name records, or a failure with the original
message, after which the error is re-raised so that later tasks do not run.
"""

from __future__ import annotations

import uuid

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadgate.operators.dedup import (
    FINGERPRINT,
    add_fingerprint,
    dedup_rows as dedup,
    first_occurrences,
    load_counts as batch_load_counts,
    rows_lacking,
)
from loadgate.operators.dictionary import declared_columns
from loadgate.operators.shape import DeclaredColumn, apply_types, conform_columns, quoted, stamp_lineage
from loadgate.plans.shaping import DEFAULT_JOB_ID, DEFAULT_RUN_TIME
from loadgate.plans.tables import table
from loadgate.session import new_run_dir
from loadgate.sources.audit_log import AuditLog, JobAudit
from loadgate.sources.batch_table import BatchTable
from loadgate.sources.metrics import observed
from loadgate.sources.missing import is_missing
from loadgate.sources.readers import read_partitioned
from loadgate.sources.writers import store_by_value, write_landing as overwrite_landing

INGEST_TASK = "ingestSrcData"
DEDUP_TASK = "cleanRawData_removeDuplicate"
SOURCE_SYSTEM = "mongodb"


# -- source to landing --------------------------------------------------------
def shape_documents(docs: DataFrame, dictionary: DataFrame, type_map: DataFrame, table_name: str,
                    job_id: str, run_time: dt.datetime) -> DataFrame:
    """Documents with the declared columns and types of a table, stamped with lineage."""
    declared = declared_columns(dictionary, type_map, table_name)
    return stamp_lineage(apply_types(conform_columns(docs, declared), declared), job_id, run_time)


def land_documents(docs: DataFrame, dictionary: DataFrame, type_map: DataFrame, table_name: str,
                   job_id: str, run_time: dt.datetime, landing_path: str) -> int:
    """Shape ``docs`` to the declared table, type them, stamp lineage and
    replace the landing folder; return the rows landed (observed during the
    write, not counted in a second pass). A declared type the type map lacks
    is refused before anything is written."""
    shaped = shape_documents(docs, dictionary, type_map, table_name, job_id, run_time)
    landed = Observation(f"landed_{uuid.uuid4().hex}")
    overwrite_landing(shaped.observe(landed, F.count(F.lit(1)).alias("rows")), landing_path)
    return int(observed(landed, "rows", 0))


def run_source_to_landing(spark: SparkSession, docs: DataFrame, dictionary: DataFrame, type_map: DataFrame,
                          table_name: str, landing_path: str, job: JobAudit) -> int:
    """The ingest task of a job: land the documents, logged as ``ingestSrcData``."""
    return job.run_task(INGEST_TASK, lambda: land_documents(
        docs, dictionary, type_map, table_name, job.job_id, job.run_time, landing_path))


def read_landing(spark: SparkSession, landing_path: str, schema: StructType | None = None) -> DataFrame:
    """The landing folder's rows; with a schema, a folder without rows reads as an empty table."""
    return read_partitioned(spark, landing_path, schema)


def source_to_landing(spark: SparkSession, data_dir: str, job_id: str = DEFAULT_JOB_ID,
                      run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Land the account documents as the declared Accounts table and return
    the landing folder's contents."""
    run_dir = new_run_dir(spark, "source_to_landing")
    job = AuditLog(spark, f"{run_dir}/audit_events").job(job_id, SOURCE_SYSTEM, "Accounts", run_time)
    source = [table(spark, data_dir, name) for name in ("account_docs", "dictionary_entries", "type_map")]
    run_source_to_landing(spark, *source, "Accounts", f"{run_dir}/landing", job)
    return read_landing(spark, f"{run_dir}/landing", shape_documents(*source, "Accounts", job_id, run_time).schema)


# -- landing to bronze --------------------------------------------------------
def load_bronze(landing: DataFrame, bronze: BatchTable, columns: Sequence[str] | None = None) -> int:
    """Fingerprint business columns, keep one row per (batch, fingerprint) and
    append the batches bronze has not committed. Returns rows rejected as
    repeats (rows read minus rows kept, over the batches appended).

    Committed batches are removed before any work, so a retry costs only the
    batches still missing; the dedup is an aggregate combined map-side.
    """
    pending = bronze.without_committed(landing)
    rows_in = pending.count()
    kept = dedup(add_fingerprint(pending, columns), [bronze.batch_column, FINGERPRINT], columns)
    written = bronze.append(kept)
    return rows_in - sum(written.values())


def landing_to_bronze(spark: SparkSession, data_dir: str, job_id: str = DEFAULT_JOB_ID,
                      run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Move all invoice-line landing batches into an empty bronze history and
    return bronze."""
    run_dir = new_run_dir(spark, "landing_to_bronze")
    bronze = BatchTable(spark, f"{run_dir}/bronze")
    job = AuditLog(spark, f"{run_dir}/audit_events").job(job_id, SOURCE_SYSTEM, "InvoiceLines", run_time)
    landing = table(spark, data_dir, "orderline_landing")
    job.run_task(DEDUP_TASK, lambda: load_bronze(landing, bronze))
    return bronze.read()


def row_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing rows with the fingerprint of their business columns."""
    return add_fingerprint(table(spark, data_dir, "orderline_landing"))


def dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One landing row per distinct business row across all batches."""
    return dedup(add_fingerprint(table(spark, data_dir, "orderline_landing")))


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows ingested, kept and rejected per landing batch."""
    return batch_load_counts(table(spark, data_dir, "orderline_landing"))


def control_totals(landing: DataFrame, declared: Sequence[DeclaredColumn], batch: str = "batch_id") -> DataFrame:
    """Rows, quantity and money per load batch. With money declared as a decimal
    the sums are exact, so they do not depend on the order of rows."""
    typed = apply_types(landing.select(*[quoted(d.flat_name) for d in declared], batch), declared)
    return typed.groupBy(batch).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum("Quantity").alias("quantity"),
        F.sum("UnitPrice").alias("unit_price"),
        F.sum("LineProfit").alias("line_profit"),
        F.count_if(F.col("UnitPrice").isNull()).alias("unpriced_rows"),
    )


def batch_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Control totals of every invoice-line batch, to the cent."""
    declared = declared_columns(table(spark, data_dir, "dictionary_entries"), table(spark, data_dir, "type_map"),
                                "InvoiceLines", {"decimal": "decimal(18,2)"})
    return control_totals(table(spark, data_dir, "orderline_landing"), declared)


def batches_in_order(landing: DataFrame, batch: str = "batch_id", ts: str = "IngestTimeStamp") -> list[str]:
    """Batch ids by earliest ingest time (one row per load batch)."""
    rows = landing.groupBy(batch).agg(F.min(ts).alias("t")).orderBy("t", batch).collect()
    return [r[0] for r in rows]


#: Most appends that a landing history is taken in. Each reads landing once, so their number must not grow with it.
MOST_APPENDS = 8


def append_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the landing batches in arrival order, then retry every batch;
    committed batches add nothing. Returns bronze.

    An append takes whole batches, one or, of a long history, several that follow each other."""
    landing = table(spark, data_dir, "orderline_landing")
    bronze = BatchTable(spark, f"{new_run_dir(spark, 'append_bronze')}/bronze")
    order = batches_in_order(landing)
    size = max(1, -(-len(order) // MOST_APPENDS))
    for _ in range(2):
        for i in range(0, len(order), size):
            bronze.append(landing.where(F.col("batch_id").isin(order[i:i + size])))
    return bronze.read()


def write_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every batch to the landing folder in arrival order, each write
    replacing the whole table; return what is left (the last batch)."""
    landing = table(spark, data_dir, "orderline_landing")
    run_dir = new_run_dir(spark, "write_landing")
    path, rows_of = f"{run_dir}/landing", store_by_value(landing, "batch_id", f"{run_dir}/batches")
    for b in batches_in_order(landing):
        overwrite_landing(rows_of(b), path, rebalance=False)
    return read_landing(spark, path)


def new_rows(landing: DataFrame, bronze: BatchTable) -> DataFrame:
    """Business rows of ``landing`` that bronze has never stored, each from
    the first batch holding it."""
    first = first_occurrences(add_fingerprint(landing))
    return first if bronze.schema() is None else rows_lacking(first, bronze.read())


def bronze_new_rows_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append only business rows never seen in an earlier batch, so re-sent
    unchanged lines are stored once. Returns bronze."""
    bronze = BatchTable(spark, f"{new_run_dir(spark, 'bronze_new_rows')}/bronze")
    landing = table(spark, data_dir, "orderline_landing")
    bronze.append(new_rows(landing, bronze))
    return bronze.read()


PROGRESS = "_progress"
PROGRESS_SCHEMA = "step string, part_date date"


def _progress(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(PROGRESS_SCHEMA).parquet(path)
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return spark.createDataFrame([], PROGRESS_SCHEMA)


def backfill_by_date(spark: SparkSession, landing: DataFrame, bronze: BatchTable,
                     max_dates: int | None = None) -> list:
    """Replay the landing history one load date at a time, oldest first; each
    step appends the rows bronze lacks and then records its date, so a restart
    resumes after the last completed date. ``bronze`` must commit by load date
    (``batch_column="part_date"``), as one load batch can span several dates. ``max_dates`` bounds the steps of
    one run. Returns the dates processed.

    Each run starts with one aggregate that finds every fingerprint's first
    load date, leaving out fingerprints bronze already holds, and stores the
    landing rows of those dates by date. A step then reads only its own date's
    folder, instead of anti-joining all of bronze, so its cost follows the size
    of one date rather than of the whole history. Dates are joined to rows by
    merge, as a broadcast would pass the fingerprints through the driver.
    Fingerprints stored by earlier steps have earlier first dates, so the
    stored rows stay right for the dates still to come.
    """
    if bronze.batch_column != "part_date":
        raise ValueError("a backfill by date needs a table that commits by part_date")
    progress_path = f"{bronze.path}/{PROGRESS}"
    done = _progress(spark, progress_path).agg(F.max("part_date")).collect()[0][0]
    fingerprinted = add_fingerprint(landing)
    seen = fingerprinted.groupBy(FINGERPRINT).agg(F.min("part_date").alias("first_date"))
    if bronze.schema() is not None:
        seen = rows_lacking(seen, bronze.read())
    first = fingerprinted.join(seen.hint("merge"), FINGERPRINT).where(F.col("part_date") == F.col("first_date"))
    rows_of = store_by_value(first.select(*[quoted(c) for c in fingerprinted.columns]), "part_date",
                             f"{new_run_dir(spark, 'backfill')}/first_seen")
    dates = [r[0] for r in landing.select("part_date").distinct().orderBy("part_date").collect()]
    processed = []
    for d in dates:
        if done is not None and d <= done:
            continue
        if max_dates is not None and len(processed) >= max_dates:
            break
        bronze.append(first_occurrences(rows_of(d)))
        spark.createDataFrame([("date", d)], PROGRESS_SCHEMA).write.mode("append").parquet(progress_path)
        processed.append(d)
    return processed


def bronze_backfill_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild bronze date by date from the landing history. Returns bronze."""
    bronze = BatchTable(spark, f"{new_run_dir(spark, 'bronze_backfill')}/bronze", batch_column="part_date")
    backfill_by_date(spark, table(spark, data_dir, "orderline_landing"), bronze)
    return bronze.read()


# -- the daily job -------------------------------------------------------------
def run_daily_load(spark: SparkSession, docs: DataFrame, dictionary: DataFrame, type_map: DataFrame,
                   table_name: str, work_dir: str, job: JobAudit,
                   then: Callable[[BatchTable], None] | None = None) -> DataFrame:
    """Register the job, land the documents, move them to bronze, run further
    tasks of the job on bronze if ``then`` has any, and return the job's log
    row, closed from its tasks. A failed task stops the job."""
    job.start_job()
    landing_path, bronze = f"{work_dir}/landing", BatchTable(spark, f"{work_dir}/bronze")

    def to_bronze() -> int:
        schema = shape_documents(docs, dictionary, type_map, table_name, job.job_id, job.run_time).schema
        declared = [c for c in schema.names if c not in ("IngestTimeStamp", "batch_id", "part_date")]
        return load_bronze(read_landing(spark, landing_path, schema), bronze, declared)

    try:
        run_source_to_landing(spark, docs, dictionary, type_map, table_name, landing_path, job)
        job.run_task(DEDUP_TASK, to_bronze)
        if then is not None:
            then(bronze)
    except Exception:
        if job.job_row().first()["JobStatus"] != "Job Failed":
            raise  # not in the task log, so the job's row would hide it
    return job.job_row()


def daily_load_job(spark: SparkSession, data_dir: str, job_id: str = DEFAULT_JOB_ID,
                   run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """One daily load of the account collection; returns the job's log row."""
    work = new_run_dir(spark, "daily_load")
    job = AuditLog(spark, f"{work}/audit_events").job(job_id, SOURCE_SYSTEM, "Accounts", run_time)
    return run_daily_load(spark, table(spark, data_dir, "account_docs"), table(spark, data_dir, "dictionary_entries"),
                          table(spark, data_dir, "type_map"), "Accounts", work, job)



# -- reference SQL ------------------------------------------------------------

BATCH_LOAD_COUNTS_SQL = """
WITH per_row AS (
  SELECT batch_id, count(*) AS copies
  FROM orderline_landing
  GROUP BY batch_id, InvoiceLineID, InvoiceID, StockItemID, Description, PackageType, Quantity, UnitPrice,
           TaxRate, LineProfit, LastEditedWhen)
SELECT batch_id, CAST(sum(copies) AS BIGINT) AS rows_ingested, CAST(count(*) AS BIGINT) AS rows_kept,
       CAST(sum(copies) - count(*) AS BIGINT) AS rows_rejected
FROM per_row GROUP BY batch_id
"""

BATCH_CONTROL_TOTALS_SQL = """
SELECT batch_id, count(*) AS row_count, CAST(sum(Quantity) AS BIGINT) AS quantity, sum(price) AS unit_price,
       sum(profit) AS line_profit, count(*) FILTER (WHERE price IS NULL) AS unpriced_rows
FROM (SELECT *, TRY_CAST(CAST(UnitPrice AS VARCHAR) AS DECIMAL(18, 2)) AS price,
             TRY_CAST(CAST(LineProfit AS VARCHAR) AS DECIMAL(18, 2)) AS profit FROM orderline_landing) AS priced
GROUP BY batch_id
"""
