"""Reports that other teams read: sales, freshness of sources, chiller excursions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadgate.operators.audit import source_freshness as freshness
from loadgate.operators.dictionary import declared_columns
from loadgate.operators.shape import apply_types
from loadgate.operators.spells import spells_above
from loadgate.plans.audit import JOB_CLOSE_SQL, audit_job_close
from loadgate.plans.quality import CLEANSED_INVOICE_LINES_SQL, INVOICE_LINES, cleansed_invoice_lines
from loadgate.plans.tables import table
from loadgate.session import new_run_dir
from loadgate.streaming.readings import readings_stream_current

#: Chilled goods spoil above this temperature (degrees C).
TOO_WARM = 5
#: What a working sensor can measure.
MEASURABLE = (-30, 30)


def item_sales(lines: DataFrame) -> DataFrame:
    """Lines, quantity, sales before tax and profit per stock item. Money is decimal, so the order of rows cannot
    change a total. A line that lacks a value is left out of the sums that need it."""
    return lines.groupBy("StockItemID").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("Quantity").alias("quantity"),
        F.sum(F.col("Quantity") * F.col("UnitPrice")).cast("decimal(38,2)").alias("net_sales"),
        F.sum("LineProfit").cast("decimal(38,2)").alias("profit"),
    )


def stock_item_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the sales of every stock item from the current invoice lines."""
    declared = declared_columns(table(spark, data_dir, "dictionary_entries"), table(spark, data_dir, "type_map"),
                                INVOICE_LINES, {"decimal": "decimal(18,2)"})
    report = item_sales(apply_types(cleansed_invoice_lines(spark, data_dir), declared))
    path = f"{new_run_dir(spark, 'stock_item_sales')}/report"
    report.write.parquet(path)
    return spark.read.schema(report.schema).parquet(path)


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each source table was last loaded, and the loads that have not succeeded since."""
    newest = table(spark, data_dir, "audit_events").agg(F.max("event_time")).first()[0]
    return freshness(audit_job_close(spark, data_dir), newest)


def chiller_excursions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spell in which a vehicle's chiller was too warm, from the current readings."""
    readings = readings_stream_current(spark, data_dir).where(F.col("Temperature").between(*MEASURABLE)).select(
        F.nullif(F.upper(F.trim("VehicleRegistration")), F.lit("")).alias("vehicle"), "RecordedWhen", "Temperature")
    spells = spells_above(readings, "vehicle", "RecordedWhen", "Temperature", TOO_WARM)
    return spells.withColumnsRenamed({"n": "readings", "highest": "max_temp"})


# -- reference SQL ------------------------------------------------------------

STOCK_ITEM_SALES_SQL = f"""
SELECT StockItemID, count(*) AS lines, CAST(sum(Quantity) AS BIGINT) AS quantity,
       CAST(sum(Quantity * price) AS DECIMAL(38, 2)) AS net_sales, CAST(sum(profit) AS DECIMAL(38, 2)) AS profit
FROM (SELECT *, TRY_CAST(CAST(UnitPrice AS VARCHAR) AS DECIMAL(18, 2)) AS price,
             TRY_CAST(CAST(LineProfit AS VARCHAR) AS DECIMAL(18, 2)) AS profit
      FROM ({CLEANSED_INVOICE_LINES_SQL}) AS lines) AS priced
GROUP BY StockItemID
"""

SOURCE_FRESHNESS_SQL = f"""
WITH jobs AS (SELECT lower(SourceSystemName) AS source_system, SourceTableName AS source_table, JobStatus, JobStartTime, JobEndTime
              FROM ({JOB_CLOSE_SQL}) AS closed),
loaded AS (SELECT source_system, source_table, max(JobEndTime) FILTER (WHERE JobStatus = 'Job Completed') AS last_loaded
           FROM jobs GROUP BY ALL)
SELECT l.source_system, l.source_table, l.last_loaded,
       count(*) FILTER (WHERE j.JobStatus <> 'Job Completed' AND (l.last_loaded IS NULL OR j.JobStartTime > l.last_loaded)) AS unsuccessful_since,
       date_diff('microsecond', l.last_loaded, (SELECT max(event_time) FROM audit_events)) / 1e6 AS stale_seconds
FROM loaded l JOIN jobs j USING (source_system, source_table) GROUP BY ALL
"""

CHILLER_EXCURSIONS_SQL = r"""
WITH parsed AS (
  SELECT ReadingID, ArrivedAt, _id.oid AS oid, VehicleRegistration,
    CASE WHEN CAST(SensorNumber AS VARCHAR) <> 'nan' THEN SensorNumber END AS sensor,
    CASE WHEN CAST(Temperature AS VARCHAR) <> 'nan' THEN Temperature END AS temp,
    regexp_extract(RecordedWhen, '^(\d{4})-(\d{1,2})-(\d{1,2})[T ](\d{1,2}):(\d{1,2}):(\d{1,2})(\.\d{1,6})?$',
      ['y', 'm', 'd', 'h', 'mi', 's', 'f']) AS p
  FROM reading_docs WHERE ReadingID IS NOT NULL),
timed AS (
  SELECT *,
    CASE WHEN p.y <> '' AND TRY_CAST(p.h AS INT) <= 23 AND TRY_CAST(p.mi AS INT) <= 59 AND TRY_CAST(p.s AS INT) <= 59
         THEN try(make_timestamp(TRY_CAST(p.y AS BIGINT), TRY_CAST(p.m AS BIGINT), TRY_CAST(p.d AS BIGINT),
                                 TRY_CAST(p.h AS BIGINT), TRY_CAST(p.mi AS BIGINT), TRY_CAST(p.s || p.f AS DOUBLE))) END AS event_at
  FROM parsed),
newest AS (
  SELECT nullif(upper(trim(VehicleRegistration, ' ')), '') AS vehicle, event_at, temp,
         row_number() OVER (PARTITION BY ReadingID ORDER BY ArrivedAt DESC NULLS LAST, oid DESC NULLS LAST,
           VehicleRegistration DESC NULLS LAST, sensor DESC NULLS LAST, event_at DESC NULLS LAST, temp DESC NULLS LAST) AS nth
  FROM timed),
warmest AS (SELECT vehicle, event_at, max(temp) AS temp FROM newest
            WHERE nth = 1 AND temp BETWEEN -30 AND 30 AND vehicle IS NOT NULL AND event_at IS NOT NULL GROUP BY ALL),
runs AS (
  SELECT *, row_number() OVER (PARTITION BY vehicle ORDER BY event_at)
            - row_number() OVER (PARTITION BY vehicle, temp > 5 ORDER BY event_at) AS run
  FROM warmest)
SELECT vehicle, min(event_at) AS started, max(event_at) AS ended, count(*) AS readings, max(temp) AS max_temp
FROM runs WHERE temp > 5 GROUP BY vehicle, run
"""
