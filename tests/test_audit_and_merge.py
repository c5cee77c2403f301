"""The audit fold against a brute-force replay of keyed merges, and merges."""

import datetime as dt
import random

import pytest

from loadgate.operators import audit as fold
from loadgate.operators.merge import insert_missing, merge_metrics, update_matched, upsert
from loadgate.plans.audit import scan_task_log


def replay(events):
    """Insert starts, then merge each update by TaskID in seq order."""
    log, first_start = {}, {}
    for e in sorted(set(events), key=lambda e: (e[4], e[1])):
        event_id, seq, kind, item, job, task, name, system, table, rows, error, at = e
        if task is None:
            continue
        if kind == "start" and item == "TASK":
            if task not in log:
                first_start[task] = seq
                log[task] = dict(JobID=job, TaskName=f"etl_{name}_{system}_{table}", TaskStartTime=at,
                                 TaskEndTime=at, RowsIngested=0, RowsRejected=0, RowsUpserted=0,
                                 TaskStatus="Task Started", ErrorMessage="NA")
            continue
        if task not in log or seq < first_start[task]:
            continue
        row = log[task]
        row["TaskEndTime"] = at
        if kind == "pass":
            row["TaskStatus"] = "Task Completed"
            if name == "ingestSrcData":
                row["RowsIngested"] = rows
            elif "cleanRawData" in name:
                row["RowsRejected"] = rows
            elif name == "loadCleansedData":
                row["RowsUpserted"] = rows
        else:
            row["TaskStatus"] = "Task Failed"
            row["ErrorMessage"] = error
    return log


def random_events(seed):
    rnd = random.Random(seed)
    names = ["ingestSrcData", "cleanRawData_removeDuplicate", "validateData", "loadCleansedData"]
    events, eid = [], 0
    for j in range(6):
        job, seq = f"job{j}", 0
        for t in range(4):
            task, name = f"{job}-t{t}", rnd.choice(names)
            for _ in range(rnd.randint(1, 5)):
                seq += 1
                eid += 1
                kind = rnd.choice(["start", "start", "pass", "fail"])
                at = dt.datetime(2026, 1, 1) + dt.timedelta(minutes=seq)
                # a made-up stack trace with a second line
                ev = (eid, seq, kind, "TASK", job, task, name, "mongodb", "T", rnd.randint(0, 9) if kind == "pass"
                      else None, "boom\nat line 2" if kind == "fail" else None, at)
                events.append(ev)
                if rnd.random() < 0.2:
                    events.append(ev)  # the same event appended twice
    return events


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_task_fold_equals_replayed_merges(spark, seed):
    events = random_events(seed)
    df = spark.createDataFrame(events, fold.EVENT_SCHEMA)
    got = {r.TaskID: r.asDict() for r in fold.task_log(df).collect()}
    want = replay(events)
    assert set(got) == set(want)
    for task, row in want.items():
        for k, v in row.items():
            assert got[task][k] == v, (task, k)


def test_job_close_and_failed_tasks(spark):
    t0 = dt.datetime(2026, 1, 1)
    events = [
        (1, 1, "start", "JOB", "j1", None, None, "mongodb", "A", None, None, t0),
        (2, 2, "start", "TASK", "j1", "a", "ingestSrcData", "mongodb", "A", None, None, t0),
        (3, 3, "pass", "TASK", "j1", "a", "ingestSrcData", "mongodb", "A", 10, None, t0 + dt.timedelta(seconds=5)),
        (4, 4, "start", "TASK", "j1", "b", "cleanRawData_removeDuplicate", "mongodb", "A", None, None, t0),
        (5, 5, "fail", "TASK", "j1", "b", "cleanRawData_removeDuplicate", "mongodb", "A", None, "bad\nmore",
         t0 + dt.timedelta(seconds=9)),
        (6, 1, "start", "JOB", "j2", None, None, "MongoDB", "B", None, None, t0),
    ]
    df = spark.createDataFrame(events, fold.EVENT_SCHEMA)
    jobs = {r.JobID: r for r in fold.close_jobs(fold.job_starts(df), fold.task_log(df)).collect()}
    assert jobs["j1"].JobStatus == "Job Failed" and jobs["j1"].ErrorMessage == "bad\nmore"
    assert jobs["j1"].RowsIngested == 10 and jobs["j1"].JobEndTime == t0 + dt.timedelta(seconds=9)
    assert jobs["j2"].JobName == "daily_etl_jobMongoDB_B" and jobs["j2"].JobStatus == "Job Started"
    failed = fold.failed_tasks(fold.task_log(df)).collect()
    assert [r.error_first_line for r in failed] == ["bad"]
    durations = {r.TaskName: r for r in fold.task_durations(fold.task_log(df)).collect()}
    assert durations["etl_ingestSrcData_mongodb_A"].max_seconds == 5.0


def test_merges(spark):
    target = spark.createDataFrame([(2, "b", 1.0), (4, "d", 2.0), (6, "f", 3.0)], "k int, name string, v double")
    source = spark.createDataFrame([(3, "C", None), (6, "F", None)], "k int, name string, v double")
    assert sorted(r.k for r in insert_missing(target, source, "k").collect()) == [2, 3, 4, 6]
    upd = {r.k: r for r in update_matched(target, source, "k", ["v"]).collect()}
    assert upd[6].v is None and upd[6].name == "f" and set(upd) == {2, 4, 6}
    ups = {r.k: r for r in upsert(target, source, "k").collect()}
    assert ups[6].name == "F" and ups[3].name == "C" and ups[2].name == "b"
    again = {r.k: r for r in upsert(upsert(target, source, "k"), source, "k").collect()}
    assert again == ups
    m = merge_metrics(target, source, "k").collect()[0]
    assert (m.rows_inserted, m.rows_updated, m.rows_total) == (1, 1, 4)


def test_task_log_preview_and_count(spark, data_root):
    log, preview, count = scan_task_log(spark, f"{data_root}/sf0.001", preview_rows=5)
    rows = log.collect()
    assert count == len(rows) > 5
    starts = sorted(r.TaskStartTime for r in rows if r.TaskStartTime is not None)
    assert [r.TaskStartTime for r in preview.collect()] == starts[:5]
