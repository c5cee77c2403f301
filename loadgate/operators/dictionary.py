"""Queries over the data dictionary and the source-to-Spark type map.

The dictionary and the type map are configuration tables of fixed size (one
row per declared column and one per source type name). Only one table's
finished column list is ever collected to the driver, because shaping needs
it to build a projection.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType, MapType, StructField, StructType

from loadgate.functions.fingerprint import encode_field, row_sha2
from loadgate.operators.shape import DeclaredColumn, drop_source_id, flatten_documents, quoted, sql_type_name


class UnknownTableError(LookupError):
    """The dictionary has no column for the requested table."""


class UnmappedTypeError(LookupError):
    """A declared column has a source type that the type map lacks."""


def ordinal() -> Column:
    """``ColumnOrdinal`` is stored as text; sort it as a whole number."""
    return F.col("ColumnOrdinal").try_cast("int")


def table_columns(dictionary: DataFrame, table: str) -> DataFrame:
    """One table's declared columns in numeric ordinal order.

    The table name must match exactly. An unknown table raises
    :class:`UnknownTableError` rather than giving an empty list.
    """
    cols = (
        dictionary.where(F.col("TableName") == F.lit(table))
        .select(ordinal().alias("ordinal"), F.col("ColumnName").alias("column_name"))
        .orderBy("ordinal")
    )
    if cols.isEmpty():
        raise UnknownTableError(f"table {table!r} is not in the data dictionary")
    return cols


def type_join(dictionary: DataFrame, type_map: DataFrame) -> DataFrame:
    """Dictionary rows whose source type is in the type map, with its Spark type.

    The type map has one row per source type name, a fixed handful, so it is
    broadcast and the dictionary is never shuffled.
    """
    tm = type_map.select(F.col("source_type").alias("ColumnDataType"), "spark_type")
    return dictionary.join(F.broadcast(tm), "ColumnDataType", "inner").select(
        "TableName", "ColumnName", ordinal().alias("ordinal"), "ColumnDataType", "spark_type"
    )


def unmapped_types(dictionary: DataFrame, type_map: DataFrame) -> DataFrame:
    """Dictionary rows whose source type has no entry in the type map."""
    tm = type_map.select(F.col("source_type").alias("ColumnDataType"))
    return dictionary.join(F.broadcast(tm), "ColumnDataType", "left_anti").select(
        "TableName", "ColumnName", "ColumnDataType"
    )


def _ddl_name(name: Column) -> Column:
    return F.when(name.rlike(r"^[A-Za-z0-9_]+\z"), name).otherwise(
        F.concat(F.lit("`"), F.replace(name, F.lit("`"), F.lit("``")), F.lit("`"))
    )


def schema_ddl(dictionary: DataFrame, type_map: DataFrame) -> DataFrame:
    """Each table's schema as ``name type`` pairs joined by commas in ordinal
    order. Tables with a type the map lacks get a NULL ``ddl`` and the sorted,
    comma-joined list of those types in ``unmapped``."""
    tm = type_map.select(F.col("source_type").alias("ColumnDataType"), "spark_type")
    typed = dictionary.join(F.broadcast(tm), "ColumnDataType", "left")
    pair = F.concat(_ddl_name(F.col("ColumnName")), F.lit(" "), F.col("spark_type"))
    grouped = typed.groupBy("TableName").agg(
        F.sort_array(F.collect_list(F.struct(ordinal().alias("o"), pair.alias("p")))).alias("pairs"),
        F.sort_array(F.collect_set(F.when(F.col("spark_type").isNull(), F.col("ColumnDataType")))).alias("missing"),
    )
    return grouped.select(
        "TableName",
        F.when(F.size("missing") == 0, F.array_join(F.transform("pairs", lambda x: x["p"]), ",")).alias("ddl"),
        F.when(F.size("missing") > 0, F.array_join("missing", ",")).alias("unmapped"),
    )


def declared_columns(dictionary: DataFrame, type_map: DataFrame, table: str,
                     overrides: Mapping[str, str] | None = None) -> list[DeclaredColumn]:
    """Collect one table's declared columns with their mapped Spark types.

    ``overrides`` maps source types to other Spark types than the type map
    does, such as ``{"decimal": "decimal(18,2)"}`` for exact money.

    Raises :class:`UnknownTableError` for a table the dictionary lacks and
    :class:`UnmappedTypeError` when a column's source type is not mapped, so
    that no declared column silently disappears.
    """
    tm = type_map.select(F.col("source_type").alias("ColumnDataType"), "spark_type")
    rows = (
        dictionary.where(F.col("TableName") == F.lit(table))
        .join(F.broadcast(tm), "ColumnDataType", "left")
        .select("ColumnName", ordinal().alias("ordinal"), "ColumnDataType", "spark_type")
        .dropDuplicates(["ColumnName"])
        .collect()
    )
    if not rows:
        raise UnknownTableError(f"table {table!r} is not in the data dictionary")
    types = dict(overrides or {})
    missing = sorted({r["ColumnDataType"] for r in rows if r["spark_type"] is None} - types.keys())
    if missing:
        raise UnmappedTypeError(f"table {table!r} declares types the type map lacks: {', '.join(missing)}")
    cols = [DeclaredColumn(r["ColumnName"], r["ordinal"], r["ColumnDataType"],
                           types.get(r["ColumnDataType"], r["spark_type"])) for r in rows]
    return sorted(cols, key=lambda d: (d.ordinal, d.name))


def declared_columns_table(spark, declared: list[DeclaredColumn]) -> DataFrame:
    """The collected column list as a small DataFrame (name, ordinal, types)."""
    return spark.createDataFrame(
        [(d.name, d.flat_name, d.ordinal, d.source_type, sql_type_name(d.spark_type)) for d in declared],
        "column_name string, flat_name string, ordinal int, source_type string, declared_type string",
    )


#: The source type name that a drafted column gets for the type it is stored as.
DRAFT_TYPES = {"string": "nvarchar", "boolean": "bit", "tinyint": "tinyint", "smallint": "int", "int": "int", "bigint": "bigint",
               "binary": "varbinary", "date": "date", "timestamp": "datetime2", "timestamp_ntz": "datetime2", "float": "real"}


def draft_entries(docs: DataFrame, table: str) -> DataFrame:
    """Dictionary rows for a collection that is not declared yet, judged by its documents.

    One row per field without the document id, nested fields by dotted path,
    arrays and maps left out. NULL and NaN are no values. A double that only
    holds whole numbers is a ``bigint``. A key has a value in every document and
    none twice; identical documents count once. An empty collection gives
    nullable columns and no key.

    One pass counts values and estimates distinct ones. Only columns that may be
    keys by that estimate are then compared value by value.
    """
    flat = flatten_documents(drop_source_id(docs), sep=".")
    fields = [f for f in flat.schema.fields if not isinstance(f.dataType, (ArrayType, MapType))]
    document = row_sha2(flat, flat.columns)

    def value(field: StructField) -> Column:
        c = F.col(quoted(field.name))
        return F.when(~F.isnan(c), c) if isinstance(field.dataType, (DoubleType, FloatType)) else c

    def fraction(field: StructField) -> Column:
        v = value(field)
        if not isinstance(field.dataType, DoubleType):
            return F.lit(False)
        return v.isNotNull() & ((v != F.rint(v)) | v.try_cast("bigint").isNull())

    n, documents, *found = flat.agg(F.count(F.lit(1)), F.approx_count_distinct(document), *[
        F.struct(F.count(value(f)), F.count_if(fraction(f)), F.approx_count_distinct(value(f))) for f in fields]).first()
    filled = {f.name for f, (values, _, _) in zip(fields, found) if n and values == n}
    # estimates err by a few hundredths, so half as many values as documents are no key
    maybe = [f for f, (_, _, distinct) in zip(fields, found) if f.name in filled and 2 * distinct > documents]
    repeated = set()
    if maybe:
        values = F.explode(F.array(*[F.struct(F.lit(f.name).alias("name"), F.sha2(encode_field(value(f), f.dataType), 256).alias("value"))
                                     for f in maybe])).alias("v")
        once = flat.select(document.alias("document"), values).select("document", "v.*").distinct()
        repeated = {r[0] for r in once.groupBy("name", "value").count().where("count > 1").select("name").distinct().collect()}
    keys = {f.name for f in maybe} - repeated

    def source_type(field: StructField, values: int, fractions: int) -> str:
        if isinstance(field.dataType, DoubleType):
            return "bigint" if values and not fractions else "decimal"
        return DRAFT_TYPES.get(field.dataType.simpleString(), "decimal")

    return docs.sparkSession.createDataFrame(
        [(table, f.name, source_type(f, values, fractions), i, "NO" if f.name in filled else "YES", "X" if f.name in keys else "NULL")
         for i, (f, (values, fractions, _)) in enumerate(zip(fields, found), 1)],
        "TableName string, ColumnName string, ColumnDataType string, ColumnOrdinal int, ColumnNullable string, ColumnPK string")


def table_schema(dictionary: DataFrame, type_map: DataFrame, table: str) -> StructType:
    """One table's declared schema as a ``StructType``, parsed from its DDL.

    Raises :class:`UnknownTableError` for a table the dictionary lacks and
    :class:`UnmappedTypeError` when a column's type is not mapped.
    """
    row = schema_ddl(dictionary.where(F.col("TableName") == F.lit(table)), type_map).collect()
    if not row:
        raise UnknownTableError(f"table {table!r} is not in the data dictionary")
    if row[0]["ddl"] is None:
        raise UnmappedTypeError(f"table {table!r} declares types the type map lacks: {row[0]['unmapped']}")
    return StructType.fromDDL(row[0]["ddl"])
