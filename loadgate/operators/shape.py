"""Shape exported documents into declared tables.

All operators here are single projections: they add no shuffle and keep the
row count, so they compose freely with ``DataFrame.transform``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from loadgate.functions.parse import date_from_text, timestamp_from_text

SOURCE_ID = "_id"
LINEAGE_COLUMNS = ("IngestTimeStamp", "batch_id", "part_date")


@dataclass(frozen=True)
class DeclaredColumn:
    """One dictionary column of a table, with the Spark type it maps to."""

    name: str
    ordinal: int
    source_type: str
    spark_type: str

    @property
    def flat_name(self) -> str:
        """Column name in a shaped table: dots become underscores."""
        return self.name.replace(".", "_")

    @property
    def sql_type(self) -> str:
        return sql_type_name(self.spark_type)


def sql_type_name(spark_type: str) -> str:
    """Type-map names as SQL type names (``long`` is written ``bigint``)."""
    return {"long": "bigint"}.get(spark_type, spark_type)


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def resolve_column(df: DataFrame, name: str) -> tuple[Column, DataType] | None:
    """Find ``name`` in ``df``: an exact top-level column, else a dotted path
    into nested structs, else its flattened form with ``_`` for ``.``.

    Matching is exact and case-sensitive. Returns None when nothing matches.
    """
    fields = {f.name: f for f in df.schema.fields}
    if name in fields:
        return F.col(quoted(name)), fields[name].dataType
    parts = name.split(".")
    if len(parts) > 1 and parts[0] in fields:
        c, dtype = F.col(quoted(parts[0])), fields[parts[0]].dataType
        for part in parts[1:]:
            if not (isinstance(dtype, StructType) and part in dtype.names):
                break
            c, dtype = c.getField(part), dtype[part].dataType
        else:
            return c, dtype
    flat = name.replace(".", "_")
    if flat in fields:
        return F.col(quoted(flat)), fields[flat].dataType
    return None


def drop_source_id(df: DataFrame, id_column: str = SOURCE_ID) -> DataFrame:
    """Remove the store-assigned document id; a no-op when it is absent."""
    return df.drop(id_column) if id_column in df.columns else df


def _leaves(dtype: StructType, path: list[str]):
    for field in dtype.fields:
        here = path + [field.name]
        if isinstance(field.dataType, StructType):
            yield from _leaves(field.dataType, here)
        else:
            yield here


def flatten_documents(df: DataFrame, sep: str = "_") -> DataFrame:
    """Nested struct fields become top-level columns named by their path joined
    with ``sep``, depth first in field order. Arrays and other values stay
    whole, so the row count never changes; a NULL struct gives NULL leaves."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, StructType):
            for path in _leaves(field.dataType, [field.name]):
                c = F.col(quoted(path[0]))
                for part in path[1:]:
                    c = c.getField(part)
                cols.append(c.alias(sep.join(path)))
        else:
            cols.append(F.col(quoted(field.name)))
    return df.select(*cols)


def conform_columns(df: DataFrame, declared: Sequence[DeclaredColumn]) -> DataFrame:
    """Keep exactly the declared columns, in order, named with ``_`` for ``.``.

    A column found in the documents keeps its stored type and values; a
    declared column absent from them is all NULL of its mapped type; any other
    field is dropped. ``_id`` is removed first.
    """
    docs = drop_source_id(df)
    cols = []
    for d in declared:
        found = resolve_column(docs, d.name)
        if found is None:
            cols.append(F.lit(None).cast(d.sql_type).alias(d.flat_name))
        else:
            cols.append(found[0].alias(d.flat_name))
    return docs.select(*cols)


_INTEGRAL = (ByteType, ShortType, IntegerType, LongType)


def utc_instant(ntz: Column) -> Column:
    """A wall-clock timestamp read as UTC, independent of the session zone."""
    return F.make_timestamp(
        F.year(ntz), F.month(ntz), F.dayofmonth(ntz), F.hour(ntz), F.minute(ntz),
        F.date_part(F.lit("SECOND"), ntz), F.lit("UTC"),
    )


def utc_wall_clock(instant: Column) -> Column:
    """An instant as the wall-clock time in UTC, independent of the session zone."""
    return F.convert_timezone(None, F.lit("UTC"), instant.cast("timestamp_ntz"))


def convert_value(c: Column, source: DataType, spark_type: str) -> Column:
    """Convert one column to a type-map type without ever failing the query.

    NaN becomes NULL; a double with a fraction or out of range becomes NULL in
    integer columns; booleans become 1/0; text becomes a date when it starts
    with a real ``yyyy-m-d`` date and a timestamp when it is
    ``yyyy-m-d[T| ]h:m:s[.ffffff]`` read as UTC; a double becomes the decimal it
    prints as, rounded half away from zero; anything unconvertible is NULL.
    """
    target = sql_type_name(spark_type)
    null = F.lit(None).cast(target)
    if target in ("int", "bigint", "smallint", "tinyint"):
        if isinstance(source, (DoubleType, FloatType)):
            return F.when(F.isnan(c) | (c != F.rint(c)), null).otherwise(c.try_cast(target))
        if isinstance(source, DecimalType):
            return F.when(c != F.round(c, 0), null).otherwise(c.try_cast(target))
        if isinstance(source, (BooleanType, StringType) + _INTEGRAL):
            return c.try_cast(target)
        return null
    if target in ("double", "float"):
        if isinstance(source, (DoubleType, FloatType)):
            return F.when(F.isnan(c), null).otherwise(c.cast(target))
        if isinstance(source, (BooleanType, DecimalType) + _INTEGRAL):
            return c.cast(target)
        if isinstance(source, StringType):
            as_num = c.try_cast(target)
            return F.when(F.isnan(as_num), null).otherwise(as_num)
        return null
    if target == "string":
        if isinstance(source, StringType):
            return c
        if isinstance(source, (DoubleType, FloatType)):
            return F.when(F.isnan(c), null).otherwise(c.cast("string"))
        return c.cast("string")
    if target == "binary":
        if isinstance(source, BinaryType):
            return c
        if isinstance(source, StringType):
            return c.cast("binary")
        return null
    if target == "date":
        if isinstance(source, StringType):
            return date_from_text(c)
        if isinstance(source, DateType):
            return c
        if isinstance(source, TimestampNTZType):
            return F.to_date(c)
        if isinstance(source, TimestampType):
            return F.to_date(utc_wall_clock(c))
        return null
    if target == "timestamp":
        if isinstance(source, StringType):
            return timestamp_from_text(c)
        if isinstance(source, TimestampType):
            return c
        if isinstance(source, TimestampNTZType):
            return utc_instant(c)
        if isinstance(source, DateType):
            return utc_instant(c.cast("timestamp_ntz"))
        return null
    if target == "boolean":
        if isinstance(source, BooleanType):
            return c
        if isinstance(source, (DecimalType, DoubleType, FloatType) + _INTEGRAL):
            return F.when(~F.isnan(c.cast("double")), c != 0)
        if isinstance(source, StringType):
            return c.try_cast("boolean")
        return null
    if target.startswith("decimal"):
        if isinstance(source, (DoubleType, FloatType)):
            return F.when(~F.isnan(c), c.try_cast(target))
        if isinstance(source, (BooleanType, DecimalType, StringType) + _INTEGRAL):
            return c.try_cast(target)
        return null
    raise ValueError(f"no conversion to type {spark_type!r}")


def apply_types(df: DataFrame, declared: Sequence[DeclaredColumn]) -> DataFrame:
    """Give every shaped column its declared type (see :func:`convert_value`).

    ``df`` is the output of :func:`conform_columns`; extra columns (lineage)
    pass through unchanged after the declared ones.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    names = {d.flat_name for d in declared}
    cols = [
        convert_value(F.col(quoted(d.flat_name)), types[d.flat_name], d.spark_type).alias(d.flat_name)
        for d in declared
    ]
    cols += [F.col(quoted(n)) for n in df.columns if n not in names]
    return df.select(*cols)


def stamp_lineage(df: DataFrame, job_id: str, run_time: dt.datetime) -> DataFrame:
    """Append ``IngestTimeStamp`` (the run time), ``batch_id`` (the job id) and
    ``part_date`` (the UTC date of the run time).

    The run time is a literal fixed by the caller, so every row of a run carries
    the same instant however long the run takes.
    """
    when = run_time if run_time.tzinfo else run_time.replace(tzinfo=dt.timezone.utc)
    return df.select(
        "*",
        F.lit(when).cast("timestamp").alias("IngestTimeStamp"),
        F.lit(job_id).alias("batch_id"),
        F.lit(when.astimezone(dt.timezone.utc).date()).alias("part_date"),
    )


def business_columns(df: DataFrame, lineage: Sequence[str] = LINEAGE_COLUMNS) -> list[str]:
    """All columns except lineage ones, in table order."""
    return [c for c in df.columns if c not in set(lineage)]
