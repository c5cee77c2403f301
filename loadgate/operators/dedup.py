"""Fingerprint landing rows and remove repeats.

Deduplication is an aggregate keyed by the fingerprint, so Spark combines
repeats inside each map task before the shuffle; a repeated row costs one
shuffled record per task, not one per copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadgate.functions.fingerprint import row_sha2
from loadgate.operators.shape import business_columns, quoted

FINGERPRINT = "row_sha2"
BATCH = "batch_id"


def add_fingerprint(df: DataFrame, columns: Sequence[str] | None = None, name: str = FINGERPRINT) -> DataFrame:
    """Append ``row_sha2`` over ``columns`` (default: all but lineage columns)."""
    cols = list(columns) if columns is not None else business_columns(df)
    return df.withColumn(name, row_sha2(df, cols))


def dedup_rows(df: DataFrame, keys: Sequence[str] = (FINGERPRINT,),
               columns: Sequence[str] | None = None) -> DataFrame:
    """Keep one row per distinct ``keys`` (which include the fingerprint);
    the other columns come from the copy with the earliest first one of them.
    Idempotent.

    ``columns`` are the fingerprinted columns (default: all but lineage). They
    are determined by the fingerprint, so they join the grouping keys; only
    the remaining columns are aggregated, with ``min_by``.
    When those are fixed-width (times, dates) Spark uses a hash aggregate
    rather than the sort-based one ``dropDuplicates`` needs for text columns.
    """
    keys = list(keys)
    fingerprinted = list(columns) if columns is not None else business_columns(df)
    determined = [c for c in fingerprinted if c not in keys and c != FINGERPRINT]
    rest = [c for c in df.columns if c not in keys and c not in determined]
    if not rest:
        return df.dropDuplicates(keys)
    # all columns follow the same comparisons, so they come from the same copy
    kept = [F.min_by(F.col(quoted(c)), F.col(quoted(rest[0]))).alias(c) for c in rest]
    return df.groupBy(*keys, *determined).agg(*kept).select(*[F.col(quoted(c)) for c in df.columns])


def rows_lacking(df: DataFrame, known: DataFrame, keys: Sequence[str] = (FINGERPRINT,)) -> DataFrame:
    """Rows of ``df`` whose ``keys`` no row of ``known`` has; NULL keys stay.

    For a ``df`` that is an aggregate by ``keys``. Spark moves an anti-join below
    such an aggregate and then shuffles every copy of a repeated row; an outer
    join stays above it, where copies are already combined.
    """
    keys = list(keys)
    marked = known.select(*keys, F.lit(True).alias("__lg_known"))
    return df.join(marked, keys, "left").where(F.col("__lg_known").isNull()).select(*[F.col(quoted(c)) for c in df.columns])


def load_counts(df: DataFrame, columns: Sequence[str] | None = None, batch: str = BATCH) -> DataFrame:
    """Per batch: rows ingested, distinct business rows kept and rows rejected."""
    fp = add_fingerprint(df, columns)
    per_row = fp.groupBy(batch, FINGERPRINT).agg(F.count(F.lit(1)).alias("copies"))
    return per_row.groupBy(batch).agg(
        F.sum("copies").cast("bigint").alias("rows_ingested"),
        F.count(F.lit(1)).alias("rows_kept"),
    ).select(batch, "rows_ingested", "rows_kept", (F.col("rows_ingested") - F.col("rows_kept")).alias("rows_rejected"))


def batch_order(df: DataFrame, batch: str = BATCH, ts: str = "IngestTimeStamp") -> DataFrame:
    """Each batch with its earliest ingest time, which orders batches."""
    return df.groupBy(batch).agg(F.min(ts).alias("__lg_batch_ts"))


def first_occurrences(df: DataFrame, batch: str = BATCH, ts: str = "IngestTimeStamp") -> DataFrame:
    """One row per fingerprint, taken from the first batch that holds it.

    Batches are ordered by their earliest ingest time (then batch id); inside
    that batch the copy with the earliest ingest time is kept. ``df`` must
    carry ``row_sha2``. The choice is a ``min_by`` aggregate, which is
    combined map-side, so a fingerprint repeated across many batches never
    gathers all its copies in one task.
    """
    order = batch_order(df, batch, ts)
    ranked = df.join(order, batch, "inner")
    cols = [c for c in df.columns if c != FINGERPRINT]
    row = F.struct(*[F.col(quoted(c)) for c in cols])
    key = F.struct(F.col("__lg_batch_ts"), F.col(batch), F.col(ts))
    return ranked.groupBy(FINGERPRINT).agg(F.min_by(row, key).alias("__lg_row")).select(
        *[F.col("__lg_row")[c].alias(c) for c in cols], FINGERPRINT
    )

