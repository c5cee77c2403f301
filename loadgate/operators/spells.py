"""Unbroken runs of a measured value above a limit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _run_number(before: Column, order: Window) -> Column:
    """Numbers runs from 1; ``before`` tells whether a row continues the run of the row before it."""
    return F.sum(F.when(F.coalesce(before, F.lit(False)), 0).otherwise(1)).over(order)


def spells_above(df: DataFrame, key: str, at: str, value: str, limit: float) -> DataFrame:
    """One row per longest run of values above ``limit``, in order of time ``at``.

    Returns ``key``, ``started``, ``ended``, ``n`` and ``highest``. Of several
    values of a key at one time only the highest counts. Rows with a NULL in any
    of the three columns are left out and do not end a run.

    Runs are found within each day first, so a key with very many values is
    spread over as many tasks as it has days. Only a day's first and last run
    can continue in another day; those few are then put together per key.
    """
    values = df.where(F.col(key).isNotNull() & F.col(at).isNotNull() & F.col(value).isNotNull()).groupBy(key, at).agg(
        F.max(value).alias("v")).select(key, at, "v", F.to_date(at).alias("day"))
    day, in_day = [key, "day"], Window.partitionBy(key, "day").orderBy(at)
    same_side = (F.lag("v").over(in_day) > limit) == (F.col("v") > limit)
    runs = values.withColumn("run", _run_number(same_side, in_day)).groupBy(*day, "run").agg(
        F.min(at).alias("started"), F.max(at).alias("ended"), F.count(F.lit(1)).alias("n"),
        F.max("v").alias("highest")).withColumn("last_run", F.max("run").over(Window.partitionBy(*day)))
    columns = [key, "started", "ended", "n", "highest"]
    edge = F.col("run").isin(1) | (F.col("run") == F.col("last_run"))
    above = F.col("highest") > limit

    in_time = Window.partitionBy(key).orderBy("started")
    goes_on = ((F.lag("highest").over(in_time) > limit) == above) & (F.to_date(F.lag("started").over(in_time)) != F.to_date("started"))
    joined = runs.where(edge).select(*columns).withColumn("spell", _run_number(goes_on, in_time)).where(above).groupBy(key, "spell").agg(
        F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("n").alias("n"), F.max("highest").alias("highest"))
    return runs.where(above & ~edge).select(*columns).unionByName(joined.select(*columns))
