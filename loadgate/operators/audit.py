"""Fold the append-only audit event log into job and task logs.

Each audit call appends one event (start, pass or fail) with a ``seq`` that
rises within a job. The logs are views over the events: one grouped aggregate
per key gives the same table as inserting starts and then merging every update
in seq order. ``min_by``/``max_by`` are insensitive to repeated events, so the
events need no separate de-duplication shuffle, and the aggregate is combined
map-side, so a key with many events never gathers them in one task.

An update applies only when its seq is not below the first start. Since the
latest update is the one that decides each column, it is enough to compare the
latest update's seq with the start's.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EVENT_SCHEMA = (
    "event_id bigint, seq bigint, kind string, item_type string, JobID string, TaskID string, "
    "TaskName string, SourceSystemName string, SourceTableName string, row_count bigint, "
    "error_message string, event_time timestamp_ntz"
)
JOB_LOG_SCHEMA = (
    "JobID string, JobName string, SourceSystemName string, SourceTableName string, "
    "RowsIngested bigint, RowsRejected bigint, RowsUpserted bigint, JobStartTime timestamp_ntz, "
    "JobEndTime timestamp_ntz, JobStatus string, ErrorMessage string"
)
TASK_LOG_SCHEMA = (
    "JobID string, TaskName string, TaskID string, TaskStartTime timestamp_ntz, "
    "TaskEndTime timestamp_ntz, RowsIngested bigint, RowsRejected bigint, RowsUpserted bigint, "
    "TaskStatus string, ErrorMessage string"
)

JOB_STARTED, JOB_COMPLETED, JOB_FAILED = "Job Started", "Job Completed", "Job Failed"
TASK_STARTED, TASK_COMPLETED, TASK_FAILED = "Task Started", "Task Completed", "Task Failed"
NO_ERROR = "NA"
COUNTERS = ("RowsIngested", "RowsRejected", "RowsUpserted")

# Task names that select the counter a pass sets: an exact name, a name part,
# and an exact name. Other names complete the task without a counter.
INGEST_TASK = "ingestSrcData"
CLEAN_TASK_PART = "cleanRawData"
UPSERT_TASK = "loadCleansedData"


def counter_selected(counter: str, task_name: Column) -> Column:
    """True when a pass of a task called ``task_name`` sets ``counter``."""
    if counter == "RowsIngested":
        return task_name == INGEST_TASK
    if counter == "RowsRejected":
        return task_name.contains(CLEAN_TASK_PART)
    return task_name == UPSERT_TASK


def job_name(system: Column, table: Column) -> Column:
    """``daily_etl_job<system>_<table>``: no separator after ``job``."""
    return F.concat(F.lit("daily_etl_job"), system, F.lit("_"), table)


def task_log_name(task: Column, system: Column, table: Column) -> Column:
    return F.concat(F.lit("etl_"), task, F.lit("_"), system, F.lit("_"), table)


def job_starts(events: DataFrame) -> DataFrame:
    """The job log as registered: one row per job from its first start."""
    is_start = (F.col("kind") == "start") & (F.col("item_type") == "JOB")
    first = F.min_by(
        F.struct("SourceSystemName", "SourceTableName", "event_time"), F.when(is_start, F.col("seq"))
    )
    g = events.groupBy("JobID").agg(first.alias("s")).where(F.col("s").isNotNull())
    return g.select(
        "JobID",
        job_name(F.col("s.SourceSystemName"), F.col("s.SourceTableName")).alias("JobName"),
        F.col("s.SourceSystemName").alias("SourceSystemName"),
        F.col("s.SourceTableName").alias("SourceTableName"),
        *[F.lit(0).cast("bigint").alias(c) for c in COUNTERS],
        F.col("s.event_time").alias("JobStartTime"),
        F.col("s.event_time").alias("JobEndTime"),
        F.lit(JOB_STARTED).alias("JobStatus"),
        F.lit(NO_ERROR).alias("ErrorMessage"),
    )


def task_log(events: DataFrame, apply_pass: bool = True, apply_fail: bool = True) -> DataFrame:
    """The task log: starts registered once, then passes and/or fails applied
    in seq order, each changing only its own columns.

    A pass sets ``Task Completed``, the end time and the counter its task name
    selects; a fail sets ``Task Failed``, the end time and the error message. A
    pass after a fail completes the task but keeps the message.
    """
    seq, kind = F.col("seq"), F.col("kind")
    is_start = (kind == "start") & (F.col("item_type") == "TASK")
    is_pass, is_fail = kind == "pass", kind == "fail"
    aggs = [
        F.min(F.when(is_start, seq)).alias("start_seq"),
        F.min_by(
            F.struct("JobID", "TaskName", "SourceSystemName", "SourceTableName", "event_time"),
            F.when(is_start, seq),
        ).alias("s"),
    ]
    if apply_pass:
        aggs.append(F.max_by(F.struct(seq.alias("seq"), "event_time"), F.when(is_pass, seq)).alias("p"))
        for c in COUNTERS:
            picked = is_pass & counter_selected(c, F.col("TaskName"))
            aggs.append(F.max_by(F.struct(seq.alias("seq"), "row_count"), F.when(picked, seq)).alias(f"c_{c}"))
    if apply_fail:
        aggs.append(F.max_by(F.struct(seq.alias("seq"), "event_time", "error_message"), F.when(is_fail, seq)).alias("f"))
    g = events.where(F.col("TaskID").isNotNull()).groupBy("TaskID").agg(*aggs).where(F.col("s").isNotNull())

    def applied(name: str) -> Column:
        return F.coalesce(F.col(f"{name}.seq") >= F.col("start_seq"), F.lit(False))

    p_on = applied("p") if apply_pass else F.lit(False)
    f_on = applied("f") if apply_fail else F.lit(False)
    p_seq = F.when(p_on, F.col("p.seq")) if apply_pass else F.lit(None).cast("bigint")
    f_seq = F.when(f_on, F.col("f.seq")) if apply_fail else F.lit(None).cast("bigint")
    pass_last = p_on & (f_seq.isNull() | (p_seq > f_seq))
    fail_last = f_on & ~pass_last
    status = (
        F.when(pass_last, F.lit(TASK_COMPLETED)).when(fail_last, F.lit(TASK_FAILED)).otherwise(F.lit(TASK_STARTED))
    )
    end = F.col("s.event_time")
    if apply_pass:
        end = F.when(pass_last, F.col("p.event_time")).otherwise(end)
    if apply_fail:
        end = F.when(fail_last, F.col("f.event_time")).otherwise(end)
    counters = []
    for c in COUNTERS:
        if apply_pass:
            v = F.when(applied(f"c_{c}"), F.col(f"c_{c}.row_count")).otherwise(F.lit(0))
        else:
            v = F.lit(0)
        counters.append(v.cast("bigint").alias(c))
    error = F.when(f_on, F.col("f.error_message")).otherwise(F.lit(NO_ERROR)) if apply_fail else F.lit(NO_ERROR)
    return g.select(
        F.col("s.JobID").alias("JobID"),
        task_log_name(F.col("s.TaskName"), F.col("s.SourceSystemName"), F.col("s.SourceTableName")).alias("TaskName"),
        "TaskID",
        F.col("s.event_time").alias("TaskStartTime"),
        end.alias("TaskEndTime"),
        *counters,
        status.alias("TaskStatus"),
        error.alias("ErrorMessage"),
    )


def close_jobs(jobs: DataFrame, tasks: DataFrame) -> DataFrame:
    """Close every registered job from its tasks: summed counters, latest end
    time and final status (failed if any task failed, completed if all
    completed, else still started)."""
    failed = F.col("TaskStatus") == TASK_FAILED
    t = tasks.groupBy("JobID").agg(
        *[F.sum(c).alias(f"t_{c}") for c in COUNTERS],
        F.max("TaskEndTime").alias("t_end"),
        F.count(F.lit(1)).alias("t_n"),
        F.count_if(failed).alias("t_failed"),
        F.count_if(F.col("TaskStatus") == TASK_COMPLETED).alias("t_done"),
        F.max_by("ErrorMessage", F.when(failed, F.struct("TaskEndTime", "TaskID"))).alias("t_error"),
    )
    j = jobs.join(t, "JobID", "left")
    has_tasks = F.coalesce(F.col("t_n"), F.lit(0)) > 0
    status = (
        F.when(F.col("t_failed") > 0, F.lit(JOB_FAILED))
        .when(has_tasks & (F.col("t_done") == F.col("t_n")), F.lit(JOB_COMPLETED))
        .otherwise(F.lit(JOB_STARTED))
    )
    return j.select(
        "JobID", "JobName", "SourceSystemName", "SourceTableName",
        *[F.coalesce(F.col(f"t_{c}"), F.lit(0)).cast("bigint").alias(c) for c in COUNTERS],
        "JobStartTime",
        F.coalesce(F.col("t_end"), F.col("JobStartTime")).alias("JobEndTime"),
        status.alias("JobStatus"),
        F.when(F.col("t_failed") > 0, F.col("t_error")).otherwise(F.lit(NO_ERROR)).alias("ErrorMessage"),
    )


def task_durations(tasks: DataFrame) -> DataFrame:
    """Completed task runs per task name: count, rows handled and mean and
    longest duration in seconds (microsecond precision)."""
    done = tasks.where(F.col("TaskStatus") == TASK_COMPLETED)
    secs = F.timestamp_diff("MICROSECOND", F.col("TaskStartTime"), F.col("TaskEndTime")) / F.lit(1_000_000.0)
    handled = F.col("RowsIngested") + F.col("RowsRejected") + F.col("RowsUpserted")
    return done.groupBy("TaskName").agg(
        F.count(F.lit(1)).alias("tasks"),
        F.sum(handled).cast("bigint").alias("rows_handled"),
        F.avg(secs).alias("avg_seconds"),
        F.max(secs).alias("max_seconds"),
    )


def source_freshness(jobs: DataFrame, now: dt.datetime) -> DataFrame:
    """Per source table the end of its last completed job, the jobs since that
    did not complete, and the seconds from there to ``now``.

    System names are compared in lower case. A table without a completed job
    keeps its row, with all its jobs counted and no times.
    """
    named = jobs.withColumns({"source_system": F.lower("SourceSystemName"), "source_table": F.col("SourceTableName")})
    by, done = ["source_system", "source_table"], F.col("JobStatus") == JOB_COMPLETED
    loaded = named.groupBy(*by).agg(F.max(F.when(done, F.col("JobEndTime"))).alias("last_loaded"))
    failed = named.where(~done).join(loaded, by).where(
        F.col("last_loaded").isNull() | (F.col("JobStartTime") > F.col("last_loaded"))).groupBy(*by).count()
    stale = F.timestamp_diff("MICROSECOND", F.col("last_loaded"), F.lit(now).cast("timestamp_ntz")) / F.lit(1_000_000.0)
    return loaded.join(failed, by, "left").select(
        *by, "last_loaded", F.coalesce("count", F.lit(0)).cast("bigint").alias("unsuccessful_since"), stale.alias("stale_seconds"))


def failed_tasks(tasks: DataFrame) -> DataFrame:
    """Failed tasks with their job, end time and the error's first line."""
    return tasks.where(F.col("TaskStatus") == TASK_FAILED).select(
        "TaskID", "JobID", "TaskName", "TaskEndTime",
        F.regexp_extract(F.col("ErrorMessage"), r"^([^\r\n]*)", 1).alias("error_first_line"),
    )


def preview(log: DataFrame, order_by: str = "TaskStartTime", n: int = 10) -> DataFrame:
    """The first ``n`` rows of a log in time order (a top-k, not a full sort)."""
    return log.orderBy(F.col(order_by).asc_nulls_last(), F.col(log.columns[0])).limit(n)
