"""Approximate statistics for very large tables, computed with mergeable
sketches: each task summarises its rows and only the sketches are shuffled,
so a hot vehicle or a huge table never concentrates raw rows in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadgate.plans.tables import table

# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct(df: DataFrame, column: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct non-null values of ``column`` and the exact row count."""
    return df.agg(
        F.lit(column).alias("column"),
        F.approx_count_distinct(F.col(column), rsd).cast("double").alias("approx_distinct"),
        F.count(F.lit(1)).alias("exact_rows"),
    )


def approx_unique_value_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct reading ids."""
    return approx_distinct(table(spark, data_dir, "reading_docs"), "ReadingID")


def vehicle_key():
    """Registration trimmed and upper-cased; NULL or empty means unknown."""
    v = F.upper(F.trim(F.col("VehicleRegistration")))
    return F.when(v != "", v)


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median and 95th percentile temperature per vehicle."""
    readings = table(spark, data_dir, "reading_docs")
    valid = readings.select(vehicle_key().alias("vehicle"), "Temperature").where(
        F.col("vehicle").isNotNull() & F.col("Temperature").isNotNull() & ~F.isnan("Temperature"))
    q = F.percentile_approx("Temperature", [0.5, 0.95], QUANTILE_ACCURACY)
    return valid.groupBy("vehicle").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "vehicle", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))
