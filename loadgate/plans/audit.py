"""Job and task logs folded from the audit event table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadgate.operators import audit as fold
from loadgate.plans.tables import table


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "audit_events")


def audit_job_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every job registered once, from its first start event."""
    return fold.job_starts(_events(spark, data_dir))


def audit_task_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every task registered once, from its first start event."""
    return fold.task_log(_events(spark, data_dir), apply_pass=False, apply_fail=False)


def audit_task_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """The task log with completions applied."""
    return fold.task_log(_events(spark, data_dir), apply_pass=True, apply_fail=False)


def audit_task_fail(spark: SparkSession, data_dir: str) -> DataFrame:
    """The task log with failures applied."""
    return fold.task_log(_events(spark, data_dir), apply_pass=False, apply_fail=True)


def audit_log_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The task log's current state over all runs."""
    return fold.task_log(_events(spark, data_dir))


def scan_task_log(spark: SparkSession, data_dir: str, preview_rows: int = 10) -> tuple[DataFrame, DataFrame, int]:
    """The task log, a preview of its first rows in start-time order and its
    row count, as an operator console shows them."""
    log = audit_log_scan(spark, data_dir)
    return log, fold.preview(log, "TaskStartTime", preview_rows), log.count()


def audit_job_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every registered job closed from its tasks."""
    events = _events(spark, data_dir)
    return fold.close_jobs(fold.job_starts(events), fold.task_log(events))


def audit_task_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed task runs per task: count, rows handled, mean and longest duration."""
    return fold.task_durations(audit_log_scan(spark, data_dir))


def audit_failed_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed tasks with their job, time and the first line of the error."""
    return fold.failed_tasks(audit_log_scan(spark, data_dir))


# -- reference SQL ------------------------------------------------------------
# The logs written as plain SQL over audit_events: de-duplicate events, find
# each task's first start, keep updates not below it and take the latest.

def task_log_sql(apply_pass: bool = True, apply_fail: bool = True) -> str:
    kinds = [k for k, on in (("pass", apply_pass), ("fail", apply_fail)) if on] or ["none"]
    kind_list = ", ".join(f"'{k}'" for k in kinds)
    return f"""
WITH ev AS (SELECT DISTINCT * FROM audit_events),
starts AS (
  SELECT TaskID, min(seq) AS start_seq,
         arg_min({{'j': JobID, 'n': TaskName, 's': SourceSystemName, 't': SourceTableName, 'at': event_time}}, seq) AS s
  FROM ev WHERE kind = 'start' AND item_type = 'TASK' AND TaskID IS NOT NULL GROUP BY TaskID),
upd AS (
  SELECT e.* FROM ev e JOIN starts s ON e.TaskID = s.TaskID
  WHERE e.kind IN ({kind_list}) AND e.seq >= s.start_seq),
last_upd AS (SELECT TaskID, arg_max({{'k': kind, 'at': event_time}}, seq) AS u FROM upd GROUP BY TaskID),
last_fail AS (SELECT TaskID, arg_max({{'e': error_message}}, seq) AS f FROM upd WHERE kind = 'fail' GROUP BY TaskID),
ing AS (SELECT TaskID, arg_max({{'v': row_count}}, seq) AS c FROM upd
        WHERE kind = 'pass' AND TaskName = 'ingestSrcData' GROUP BY TaskID),
rej AS (SELECT TaskID, arg_max({{'v': row_count}}, seq) AS c FROM upd
        WHERE kind = 'pass' AND TaskName LIKE '%cleanRawData%' GROUP BY TaskID),
ups AS (SELECT TaskID, arg_max({{'v': row_count}}, seq) AS c FROM upd
        WHERE kind = 'pass' AND TaskName = 'loadCleansedData' GROUP BY TaskID)
SELECT s.s.j AS JobID, 'etl_' || s.s.n || '_' || s.s.s || '_' || s.s.t AS TaskName, s.TaskID,
       s.s."at" AS TaskStartTime, coalesce(lu.u."at", s.s."at") AS TaskEndTime,
       CAST(CASE WHEN ing.TaskID IS NULL THEN 0 ELSE ing.c.v END AS BIGINT) AS RowsIngested,
       CAST(CASE WHEN rej.TaskID IS NULL THEN 0 ELSE rej.c.v END AS BIGINT) AS RowsRejected,
       CAST(CASE WHEN ups.TaskID IS NULL THEN 0 ELSE ups.c.v END AS BIGINT) AS RowsUpserted,
       CASE lu.u.k WHEN 'pass' THEN 'Task Completed' WHEN 'fail' THEN 'Task Failed' ELSE 'Task Started' END
         AS TaskStatus,
       CASE WHEN lf.TaskID IS NULL THEN 'NA' ELSE lf.f.e END AS ErrorMessage
FROM starts s
LEFT JOIN last_upd lu ON lu.TaskID = s.TaskID
LEFT JOIN last_fail lf ON lf.TaskID = s.TaskID
LEFT JOIN ing ON ing.TaskID = s.TaskID
LEFT JOIN rej ON rej.TaskID = s.TaskID
LEFT JOIN ups ON ups.TaskID = s.TaskID
"""


TASK_START_SQL = task_log_sql(False, False)
TASK_PASS_SQL = task_log_sql(True, False)
TASK_FAIL_SQL = task_log_sql(False, True)
TASK_LOG_SQL = task_log_sql(True, True)

JOB_START_SQL = """
WITH s AS (
  SELECT JobID, arg_min({'s': SourceSystemName, 't': SourceTableName, 'at': event_time}, seq) AS f
  FROM audit_events WHERE kind = 'start' AND item_type = 'JOB' GROUP BY JobID)
SELECT JobID, 'daily_etl_job' || f.s || '_' || f.t AS JobName, f.s AS SourceSystemName,
       f.t AS SourceTableName, CAST(0 AS BIGINT) AS RowsIngested, CAST(0 AS BIGINT) AS RowsRejected,
       CAST(0 AS BIGINT) AS RowsUpserted, f."at" AS JobStartTime, f."at" AS JobEndTime,
       'Job Started' AS JobStatus, 'NA' AS ErrorMessage
FROM s
"""

JOB_CLOSE_SQL = f"""
WITH jobs AS ({JOB_START_SQL}), tasks AS ({TASK_LOG_SQL}),
t AS (
  SELECT JobID, sum(RowsIngested) AS i, sum(RowsRejected) AS r, sum(RowsUpserted) AS u,
         max(TaskEndTime) AS e, count(*) AS n,
         count(*) FILTER (WHERE TaskStatus = 'Task Failed') AS nf,
         count(*) FILTER (WHERE TaskStatus = 'Task Completed') AS nc,
         arg_max(ErrorMessage, (TaskEndTime, TaskID)) FILTER (WHERE TaskStatus = 'Task Failed') AS err
  FROM tasks GROUP BY JobID)
SELECT j.JobID, j.JobName, j.SourceSystemName, j.SourceTableName,
       CAST(coalesce(t.i, 0) AS BIGINT) AS RowsIngested, CAST(coalesce(t.r, 0) AS BIGINT) AS RowsRejected,
       CAST(coalesce(t.u, 0) AS BIGINT) AS RowsUpserted, j.JobStartTime,
       coalesce(t.e, j.JobStartTime) AS JobEndTime,
       CASE WHEN t.nf > 0 THEN 'Job Failed' WHEN t.n > 0 AND t.nc = t.n THEN 'Job Completed'
            ELSE 'Job Started' END AS JobStatus,
       CASE WHEN t.nf > 0 THEN t.err ELSE 'NA' END AS ErrorMessage
FROM jobs j LEFT JOIN t ON t.JobID = j.JobID
"""

TASK_DURATIONS_SQL = f"""
SELECT TaskName, CAST(count(*) AS BIGINT) AS tasks,
       CAST(sum(RowsIngested + RowsRejected + RowsUpserted) AS BIGINT) AS rows_handled,
       avg(epoch_us(TaskEndTime) - epoch_us(TaskStartTime)) / 1e6 AS avg_seconds,
       max(epoch_us(TaskEndTime) - epoch_us(TaskStartTime)) / 1e6 AS max_seconds
FROM ({TASK_LOG_SQL}) AS tasks WHERE TaskStatus = 'Task Completed' GROUP BY TaskName
"""

FAILED_TASKS_SQL = f"""
SELECT TaskID, JobID, TaskName, TaskEndTime,
       regexp_extract(ErrorMessage, '^([^\\r\\n]*)', 1) AS error_first_line
FROM ({TASK_LOG_SQL}) AS tasks WHERE TaskStatus = 'Task Failed'
"""
