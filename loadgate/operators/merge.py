"""Keyed merges of whole DataFrames, for tables of any size.

Each merge is one join on the key plus a union; nothing is merged row by row.
A NULL key never matches. A source that holds a key twice is refused (see
``latest_per_key`` for a way to choose a row); columns bind by name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadgate.operators.shape import quoted

_MATCHED = "__lg_matched"


class RepeatedKeyError(ValueError):
    """The source of a merge holds more than one row for a key."""


def refuse_repeated_keys(source: DataFrame, key: str) -> None:
    """Raise before anything is merged if a key of ``source`` occurs twice."""
    repeated = source.where(F.col(key).isNotNull()).groupBy(key).count().where("count > 1").select(key).head(1)
    if repeated:
        raise RepeatedKeyError(f"the source holds {key} = {repeated[0][0]!r} more than once")


def insert_missing(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Every target row unchanged plus each source row whose key is new.

    Applying it again with the same source adds nothing.
    """
    refuse_repeated_keys(source, key)
    new = source.join(target.select(key), key, "left_anti")
    return target.unionByName(new.select(*target.columns))


def update_matched(target: DataFrame, source: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Overwrite ``columns`` of target rows whose key is in the source, NULLs
    included; other columns and unmatched rows stay; unmatched source rows
    add nothing. A marker column, not ``coalesce``, tells a match apart so a
    source NULL can overwrite a value."""
    refuse_repeated_keys(source, key)
    src = source.select(
        key, *[F.col(quoted(c)).alias(f"__lg_src_{c}") for c in columns], F.lit(True).alias(_MATCHED)
    )
    joined = target.join(src, key, "left")
    out = []
    for c in target.columns:
        if c in columns:
            out.append(F.when(F.col(_MATCHED), F.col(f"__lg_src_{c}")).otherwise(F.col(quoted(c))).alias(c))
        else:
            out.append(F.col(quoted(c)))
    return joined.select(*out)


def upsert(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Replace matching rows with the source row, insert new keys and keep the
    rest: one row per key found in either side. Idempotent."""
    refuse_repeated_keys(source, key)
    kept = target.join(source.select(key), key, "left_anti")
    return source.select(*target.columns).unionByName(kept)


def merge_metrics(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Rows an upsert inserts and updates, and the merged table's row count,
    from one full outer join of the two key columns."""
    t = target.select(key, F.lit(True).alias("__lg_t"))
    s = source.select(key, F.lit(True).alias("__lg_s"))
    j = t.join(s, key, "full")
    in_t, in_s = F.col("__lg_t").isNotNull(), F.col("__lg_s").isNotNull()
    return j.agg(
        F.count_if(in_s & ~in_t).alias("rows_inserted"),
        F.count_if(in_s & in_t).alias("rows_updated"),
        F.count(F.lit(1)).alias("rows_total"),
    )


def compare_tables(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """One row per key of either table: ``status`` ('source only', 'cleansed
    only', 'same' or 'differs') and the names of the ``target`` columns that
    differ, NULL for a key that one table lacks. NULL equals NULL. Each key
    occurs once per table; NULL keys are left out."""
    columns = [c for c in target.columns if c != key]

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.where(F.col(key).isNotNull()).select(key, F.struct(*[F.col(quoted(c)) for c in columns]).alias(name))

    s, t = F.col("__lg_s"), F.col("__lg_t")
    differing = F.array_compact(F.array(*[F.when(~s[c].eqNullSafe(t[c]), F.lit(c)) for c in columns]))
    both = side(source, "__lg_s").join(side(target, "__lg_t"), key, "full").select(
        key, t.isNull().alias("__lg_new"), s.isNull().alias("__lg_gone"), differing.alias("__lg_differing"))
    return both.select(
        key,
        F.when(F.col("__lg_new"), "source only").when(F.col("__lg_gone"), "cleansed only")
        .when(F.size("__lg_differing") == 0, "same").otherwise("differs").alias("status"),
        F.when(~F.col("__lg_new") & ~F.col("__lg_gone"), F.col("__lg_differing")).alias("differing_columns"),
    )


def missing_references(df: DataFrame, reference: str, key: str, count: str) -> DataFrame:
    """Values of ``reference`` that no row has as its ``key``, with the number
    of rows that refer to them. Both columns are read in one pass and folded by
    value before the shuffle, so a value that many rows share costs one record
    per task; NULLs are left out."""
    uses = F.array(F.struct(F.col(reference).alias("value"), F.lit(1).alias("refers")),
                   F.struct(F.col(key).alias("value"), F.lit(0).alias("refers")))
    return (
        df.select(F.explode(uses).alias("use")).select("use.*")
        .where(F.col("value").isNotNull())
        .groupBy(F.col("value").alias(reference))
        .agg(F.sum("refers").alias(count), F.min("refers").alias("__lg_least"))
        .where(F.col("__lg_least") == 1)
        .drop("__lg_least")
    )


def latest_per_key(df: DataFrame, key: str, order: Column) -> DataFrame:
    """One row per non-NULL key: the row with the greatest ``order``.

    ``max_by`` is combined map-side, so a key with many versions never gathers
    them in one task.
    """
    row = F.struct(*[F.col(quoted(c)) for c in df.columns])
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max_by(row, order).alias("__lg_row"))
        .select(*[F.col("__lg_row")[c].alias(c) for c in df.columns])
    )


def start_history(table: DataFrame) -> DataFrame:
    """A table's rows as the first versions of their keys, valid since ever."""
    return table.select("*", F.lit(1).alias("version"), F.lit(None).cast("timestamp_ntz").alias("valid_from"),
                        F.lit(None).cast("timestamp_ntz").alias("valid_to"))


def extend_history(history: DataFrame, versions: DataFrame, key: str, edited: str) -> DataFrame:
    """Put ``versions``, one row per key and edit time, into their places in time.

    A late version takes its place by edit time; one that the history has
    already replaces its earlier copy, so adding the same versions again changes
    nothing. A key's versions are numbered from 1, its starting row first.
    """
    new = versions.withColumn("valid_from", F.col(edited))
    at = [key, "valid_from"]
    kept = history.drop("version", "valid_to").join(new.select(*at), at, "left_anti").select(*new.columns)
    in_time = Window.partitionBy(key).orderBy(F.col("valid_from").asc_nulls_first())
    return kept.unionByName(new).select(
        *versions.columns, F.row_number().over(in_time).alias("version"), "valid_from",
        F.lead("valid_from").over(in_time).alias("valid_to"))
