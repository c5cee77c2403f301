"""Erase rows from Parquet folders on request, so that no file still holds them."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadgate.operators.shape import quoted
from loadgate.session import new_run_dir

_ERASE, _FOLDER = "__lg_erase", "__lg_folder"


def _marked(rows: DataFrame, requested: DataFrame, key: str) -> DataFrame:
    """The rows with whether their key is requested, in a column that is never NULL."""
    keys = requested.select(key).distinct().withColumn(_ERASE, F.lit(True))
    return rows.join(keys, key, "left").fillna(False, [_ERASE])


def erase_from_folder(spark: SparkSession, path: str, requested: DataFrame, key: str, partition_by: Sequence[str] = (),
                      schema: StructType | None = None) -> None:
    """Rewrite those partitions of the Parquet folder ``path`` that hold a key of ``requested``, without its rows.

    The rows that stay are first stored in a folder of this run and then replace
    each partition as a whole; other partitions are not touched. A partition of
    which nothing stays is replaced by an empty file.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    rows = reader.parquet(path)
    folder = F.regexp_replace("_metadata.file_path", "/[^/]*$", "")
    marked = _marked(rows.select("*", folder.alias(_FOLDER)), requested, key)
    held = marked.groupBy(_FOLDER).agg(F.count_if(_ERASE).alias("erased"), F.count_if(~F.col(_ERASE)).alias("kept")).where("erased > 0").collect()
    columns = [F.col(quoted(c)) for c in rows.columns]
    touched = [r[_FOLDER] for r in held if r["kept"]]
    if touched:
        copy = f"{new_run_dir(spark, 'erasure')}/kept"
        names = spark.createDataFrame([(f,) for f in touched], f"{_FOLDER} string")
        marked.where(~F.col(_ERASE)).join(F.broadcast(names), _FOLDER, "left_semi").select(*columns).write.parquet(copy)
        kept = spark.read.schema(rows.schema).parquet(copy)
        (kept.hint("rebalance", *partition_by) if partition_by else kept).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)
    empty = spark.createDataFrame([], StructType([f for f in rows.schema if f.name not in partition_by]))
    for row in held:
        if not row["kept"]:
            target = spark.range(1).select(F.url_decode(F.replace(F.lit(row[_FOLDER]), F.lit("+"), F.lit("%2B")))).first()[0]
            empty.coalesce(1).write.mode("overwrite").parquet(target)


class Store(NamedTuple):
    """A named table that rows can be erased from: how to read it, and how to erase the rows of requested keys."""

    name: str
    read: Callable[[], DataFrame]
    erase: Callable[[DataFrame], None]


def erase_keys(spark: SparkSession, stores: Sequence[Store], requested: DataFrame, key: str, keys_erased: str) -> DataFrame:
    """Erase all rows of the requested keys from every store; one row per store tells what was removed.

    Rows without a key stay. Each store is counted before and after, so a store
    that still holds a requested row is an error rather than a wrong report.
    """
    path = f"{new_run_dir(spark, 'erasure')}/requested"  # the request may have been read from a store that changes
    requested.select(key).where(F.col(key).isNotNull()).distinct().write.parquet(path)
    requested = spark.read.schema(requested.select(key).schema).parquet(path)
    report = []
    for store in stores:
        before, erased, keys = _marked(store.read(), requested, key).agg(
            F.count(F.lit(1)), F.count_if(_ERASE), F.count_distinct(F.when(F.col(_ERASE), F.col(key)))).first()
        store.erase(requested)
        left, remaining = _marked(store.read(), requested, key).agg(F.count(F.lit(1)), F.count_if(_ERASE)).first()
        if remaining or left != before - erased:
            raise RuntimeError(f"{store.name} has {left} rows after erasing {erased} of {before}, {remaining} of them requested")
        report.append((store.name, before, erased, left, keys))
    return spark.createDataFrame(report, f"store string, rows_before bigint, rows_erased bigint, rows_left bigint, {keys_erased} bigint")
