"""Row fingerprints: SHA-256 over an unambiguous encoding of chosen columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StringType,
    StructType,
    TimestampType,
)

# A NULL field is written as this marker; a present field starts with a digit.
NULL_FIELD = "-"


def _field_text(c: Column, dtype: DataType) -> Column:
    """Deterministic, injective text for one value of ``dtype``."""
    if isinstance(dtype, StringType):
        return c
    if isinstance(dtype, (DoubleType, FloatType)):
        # -0.0 equals 0.0 and every NaN equals every other NaN.
        return F.when(c == 0, F.lit("0.0")).otherwise(c.cast("double").cast("string"))
    if isinstance(dtype, TimestampType):
        # an instant, independent of the session time zone
        return F.unix_micros(c).cast("string")
    if isinstance(dtype, BinaryType):
        return F.hex(c)
    if isinstance(dtype, (ArrayType, MapType, StructType)):
        return F.to_json(c, {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
                             "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"})
    return c.cast("string")


def encode_field(c: Column, dtype: DataType) -> Column:
    """``<length>:<text>`` for a value and ``-`` for NULL.

    The length prefix makes the joined encoding unambiguous: a separator inside
    a value cannot shift a field boundary, and NULL differs from every value,
    the empty string (``0:``) included.
    """
    text = _field_text(c, dtype)
    return F.when(c.isNull(), F.lit(NULL_FIELD)).otherwise(
        F.concat(F.length(text).cast("string"), F.lit(":"), text)
    )


def row_sha2(df: DataFrame, columns: Sequence[str]) -> Column:
    """64 lower-case hex digits of SHA-256 over ``columns`` in the given order.

    Two rows get the same value exactly when those columns are equal, with NULL
    equal to NULL and NaN equal to NaN. The value depends on the row only.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    parts = [encode_field(F.col(f"`{name}`"), types[name]) for name in columns]
    return F.sha2(F.concat_ws("|", *parts), 256)


def plain_row_sha2(columns: Sequence[str]) -> Column:
    """The simple formula ``sha2(concat_ws('||', cols), 256)``.

    Kept as a named mode for compatibility with tables fingerprinted that way;
    it is ambiguous (``('a', NULL)`` equals ``(NULL, 'a')``), so new tables use
    :func:`row_sha2`.
    """
    return F.sha2(F.concat_ws("||", *[F.col(f"`{c}`").cast("string") for c in columns]), 256)
