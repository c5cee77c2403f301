"""Stream invoice-line landing rows into bronze as they arrive."""

from __future__ import annotations


import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadgate.operators.dedup import FINGERPRINT, add_fingerprint, dedup_rows, rows_lacking
from loadgate.plans.shaping import DEFAULT_RUN_TIME
from loadgate.session import new_run_dir
from loadgate.sources.audit_log import AuditLog
from loadgate.sources.missing import is_missing
from loadgate.streaming.common import run_until_caught_up, table_stream

DEDUP_TASK = "cleanRawData_removeDuplicate"


def append_new_lines(batch: DataFrame, bronze_path: str) -> tuple[int, int]:
    """Append the rows of one micro-batch that bronze lacks, comparing batch id
    and business columns by fingerprint; return (rows read, rows appended).

    Bronze is partitioned by load date and batch, and only the partitions of
    the batch ids present in this micro-batch (a handful) are read back. A
    replayed micro-batch finds its earlier rows already in bronze, so nothing
    is stored twice.
    """
    spark = batch.sparkSession
    fp = dedup_rows(add_fingerprint(batch), ["batch_id", FINGERPRINT])
    batch_ids = [r[0] for r in batch.select("batch_id").distinct().collect()]
    try:
        stored = (spark.read.schema(fp.schema).parquet(bronze_path)
                  .where(F.col("batch_id").isin(batch_ids)).select("batch_id", FINGERPRINT))
        fp = rows_lacking(fp, stored, ["batch_id", FINGERPRINT])
    except AnalysisException as error:
        if not is_missing(error):
            raise
        pass  # bronze does not exist yet
    rows_in, rows_out = batch.count(), fp.count()
    (
        fp.hint("rebalance", "part_date", "batch_id")
        .write.mode("append").partitionBy("part_date", "batch_id").parquet(bronze_path)
    )
    return rows_in, rows_out


def orderlines_stream_bronze(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Stream landing rows into bronze, removing repeats per batch, and log a
    dedup task per micro-batch with its rejected rows. Returns bronze."""
    work = work or new_run_dir(spark, "orderlines_stream")
    bronze_path = f"{work}/bronze"
    log = AuditLog(spark, f"{work}/audit_events")

    def load(batch: DataFrame, epoch: int) -> None:
        job = log.job(f"orderlines-stream-{epoch:010d}", "mongodb", "InvoiceLines", DEFAULT_RUN_TIME,
                      clock=lambda: dt.datetime.now(dt.timezone.utc))
        def body() -> int:
            rows_in, rows_out = append_new_lines(batch, bronze_path)
            return rows_in - rows_out

        job.run_task(DEDUP_TASK, body)

    run_until_caught_up(
        table_stream(spark, data_dir, "orderline_landing").writeStream.foreachBatch(load)
        .option("checkpointLocation", f"{work}/checkpoint"),
        spark=spark,
    )
    landing_cols = spark.read.parquet(f"{data_dir.rstrip('/')}/orderline_landing.parquet").columns
    return spark.read.schema(spark.read.parquet(f"{data_dir.rstrip('/')}/orderline_landing.parquet").schema
                             .add(FINGERPRINT, "string")).parquet(bronze_path).select(*landing_cols, FINGERPRINT)
