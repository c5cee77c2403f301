"""Text forms of values, as reports and fingerprints print them."""

from __future__ import annotations

import math
from decimal import Decimal

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    MapType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def double_to_text(x: float | None) -> str | None:
    """Shortest decimal that reads back to ``x``, with at least one digit after
    the point, in ``d.dddE<n>`` form when |x| >= 1e7 or |x| < 1e-3."""
    if x is None:
        return None
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0:
        return "-0.0" if math.copysign(1.0, x) < 0 else "0.0"
    a = abs(x)
    sign = "-" if x < 0 else ""
    if 1e-3 <= a < 1e7:
        r = repr(a)
        return sign + (r if "." in r else r + ".0")
    digits, exp = Decimal(repr(a)).normalize().as_tuple()[1:]
    ds = "".join(map(str, digits))
    e = exp + len(ds) - 1
    mant = ds[0] + "." + (ds[1:] or "0")
    return f"{sign}{mant}E{e}"


@F.pandas_udf(StringType())
def _double_text(values: pd.Series) -> pd.Series:
    # NULL rows arrive as NaN too; value_text masks them out again.
    return values.astype("float64").map(double_to_text)


def value_text(c: Column, dtype: DataType) -> Column:
    """Text form of a value: strings unchanged, integers in plain decimal,
    doubles as :func:`double_to_text`, dates and times in ISO form."""
    if isinstance(dtype, StringType):
        return c
    if isinstance(dtype, (DoubleType, FloatType)):
        return F.when(c.isNotNull(), _double_text(c.cast("double")))
    if isinstance(dtype, (BooleanType, DecimalType, DateType, TimestampNTZType)):
        return c.cast("string")
    if isinstance(dtype, TimestampType):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    if isinstance(dtype, BinaryType):
        return F.hex(c)
    if isinstance(dtype, (ArrayType, MapType, StructType)):
        return F.to_json(c)
    return c.cast("string")
