"""Jobs that read exported documents and shape them to the data dictionary."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from loadgate.functions.parse import date_from_text, timestamp_ntz_from_text
from loadgate.operators.dictionary import (
    declared_columns,
    declared_columns_table,
    draft_entries,
    schema_ddl,
    table_columns,
    type_join,
    unmapped_types,
)
from loadgate.operators.merge import latest_per_key
from loadgate.operators.shape import (
    apply_types as apply_declared_types,
    conform_columns as conform_to_dictionary,
    convert_value,
    drop_source_id as drop_id,
    flatten_documents as flatten,
    quoted,
    stamp_lineage as stamp,
)
from loadgate.plans.tables import table
from loadgate.sources.readers import scan_documents as read_collection

ACCOUNTS = "Accounts"
DEFAULT_JOB_ID = "job-0001"
DEFAULT_RUN_TIME = dt.datetime(2026, 7, 1, 6, 0, 0, tzinfo=dt.timezone.utc)


def declared(spark: SparkSession, data_dir: str, table_name: str = ACCOUNTS):
    return declared_columns(table(spark, data_dir, "dictionary_entries"), table(spark, data_dir, "type_map"),
                            table_name)


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole account document collection as stored."""
    return read_collection(spark, f"{data_dir.rstrip('/')}/account_docs.parquet")


def flatten_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading documents with nested objects flattened to ``a_b_c`` columns."""
    return flatten(table(spark, data_dir, "reading_docs"))


def drop_source_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading documents without the store-assigned ``_id``."""
    return drop_id(table(spark, data_dir, "reading_docs"))


def conform_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account documents shaped to the dictionary's Accounts columns, untyped."""
    return conform_to_dictionary(table(spark, data_dir, "account_docs"), declared(spark, data_dir))


def apply_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shaped account documents converted to their declared types."""
    cols = declared(spark, data_dir)
    return apply_declared_types(conform_to_dictionary(table(spark, data_dir, "account_docs"), cols), cols)


def stamp_lineage(spark: SparkSession, data_dir: str, job_id: str = DEFAULT_JOB_ID,
                  run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """The cleansed accounts stamped with one run's lineage."""
    return stamp(table(spark, data_dir, "account_master"), job_id, run_time)


def cast_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per declared account column, values present in the documents that the
    declared type cannot hold. One aggregate over the shaped documents."""
    cols = declared(spark, data_dir)
    shaped = conform_to_dictionary(table(spark, data_dir, "account_docs"), cols)
    types = {f.name: f.dataType for f in shaped.schema.fields}
    aggs = []
    for d in cols:
        raw = F.col(quoted(d.flat_name))
        present = raw.isNotNull()
        if isinstance(types[d.flat_name], (DoubleType, FloatType)):
            present = present & ~F.isnan(raw)
        lost = present & convert_value(raw, types[d.flat_name], d.spark_type).isNull()
        aggs.append(F.count_if(lost).alias(d.flat_name))
    counts = shaped.agg(*aggs)
    entries = [
        F.struct(F.lit(d.name).alias("column_name"), F.lit(d.ordinal).cast("int").alias("ordinal"),
                 F.lit(d.sql_type).alias("declared_type"), F.col(quoted(d.flat_name)).alias("lost_values"))
        for d in cols
    ]
    return counts.select(F.inline(F.array(*entries)))


def dict_type_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored type of each declared account column against its declared type."""
    docs = table(spark, data_dir, "account_docs")
    flat = flatten(drop_id(docs), sep=".")
    stored = spark.createDataFrame(
        [(f.name, "timestamp" if f.dataType.simpleString() == "timestamp_ntz" else f.dataType.simpleString())
         for f in flat.schema.fields],
        "column_name string, stored_type string",
    )
    decl = declared_columns_table(spark, declared(spark, data_dir)).select("column_name", "declared_type")
    out = decl.join(stored, "column_name", "left")
    return out.select(
        "column_name", "declared_type", "stored_type",
        F.coalesce(F.col("stored_type") == F.col("declared_type"), F.lit(False)).alias("matches"),
    )


def account_versions(docs: DataFrame) -> DataFrame:
    """Account documents shaped like the cleansed table, with their document id in ``__lg_oid``."""
    edit = timestamp_ntz_from_text(F.col("LastEditedWhen"))
    return docs.select(
        "AccountID", "AccountName", "BillToAccountID",
        F.col("CategoryID").try_cast("int").alias("CategoryID"),
        convert_value(F.col("BuyingGroupID"), docs.schema["BuyingGroupID"].dataType, "int").alias("BuyingGroupID"),
        convert_value(F.col("CreditLimit"), docs.schema["CreditLimit"].dataType, "double").alias("CreditLimit"),
        date_from_text(F.col("AccountOpenedDate")).alias("AccountOpenedDate"),
        "IsOnCreditHold",
        F.col("PaymentDays").try_cast("int").alias("PaymentDays"),
        "DeliveryCityID",
        F.col("delivery.postal_code").alias("PostalCode"),
        edit.alias("LastEditedWhen"),
        F.col("_id.oid").alias("__lg_oid"),
    )


def latest_accounts(docs: DataFrame) -> DataFrame:
    """The newest version of each account, shaped like the cleansed table.

    Versions are ordered by their edit time (unreadable times rank lowest),
    then by document id, then by their values; the choice is one
    map-side-combined ``max_by``.
    """
    shaped = account_versions(docs)
    order = F.struct("LastEditedWhen", "__lg_oid", *shaped.columns[:-2])
    return latest_per_key(shaped.withColumn("__lg_order", order), "AccountID", F.col("__lg_order")).drop(
        "__lg_oid", "__lg_order")


def dated_account_versions(docs: DataFrame) -> DataFrame:
    """One row per account and readable edit time, shaped like the cleansed
    table; of several the one with the greatest document id, then values."""
    shaped = account_versions(docs).where("AccountID IS NOT NULL AND LastEditedWhen IS NOT NULL")
    at = ["AccountID", "LastEditedWhen"]
    rest = [c for c in shaped.columns if c not in at and c != "__lg_oid"]
    chosen = shaped.groupBy(*at).agg(F.max(F.struct("__lg_oid", *rest)).alias("__lg_row"))
    return chosen.select(*at, "__lg_row.*").select(*shaped.columns[:-1])


def account_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest version of each account in the document collection."""
    return latest_accounts(table(spark, data_dir, "account_docs"))


def dict_columns(spark: SparkSession, data_dir: str, table_name: str = ACCOUNTS) -> DataFrame:
    """One table's declared columns in numeric ordinal order."""
    return table_columns(table(spark, data_dir, "dictionary_entries"), table_name)


def dict_type_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary rows with the Spark type of their source type."""
    return type_join(table(spark, data_dir, "dictionary_entries"), table(spark, data_dir, "type_map"))


def dict_unmapped_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary rows whose source type the type map lacks."""
    return unmapped_types(table(spark, data_dir, "dictionary_entries"), table(spark, data_dir, "type_map"))


def dict_schema_ddl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dictionary table's schema as a DDL string."""
    return schema_ddl(table(spark, data_dir, "dictionary_entries"), table(spark, data_dir, "type_map"))


def dict_draft_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draft dictionary rows for the account and reading collections."""
    return draft_entries(table(spark, data_dir, "account_docs"), ACCOUNTS).unionByName(
        draft_entries(table(spark, data_dir, "reading_docs"), "ChillerReadings"))


# -- reference SQL ------------------------------------------------------------

ACCOUNT_COLUMNS_SQL = """
SELECT CAST(ColumnOrdinal AS INTEGER) AS ordinal, ColumnName AS column_name
FROM dictionary_entries WHERE TableName = 'Accounts'
"""

DICTIONARY_TYPES_SQL = """
SELECT d.TableName, d.ColumnName, CAST(d.ColumnOrdinal AS INTEGER) AS ordinal, d.ColumnDataType, m.spark_type
FROM dictionary_entries d JOIN type_map m ON d.ColumnDataType = m.source_type
"""

UNMAPPED_TYPES_SQL = """
SELECT d.TableName, d.ColumnName, d.ColumnDataType
FROM dictionary_entries d WHERE d.ColumnDataType NOT IN (SELECT source_type FROM type_map)
"""

SCHEMA_DDL_SQL = """
WITH typed AS (
  SELECT d.TableName, CAST(d.ColumnOrdinal AS INTEGER) AS o, d.ColumnDataType, m.spark_type,
         CASE WHEN regexp_full_match(d.ColumnName, '[A-Za-z0-9_]+') THEN d.ColumnName
              ELSE '`' || replace(d.ColumnName, '`', '``') || '`' END
         || ' ' || m.spark_type AS pair
  FROM dictionary_entries d LEFT JOIN type_map m ON d.ColumnDataType = m.source_type)
SELECT TableName,
       CASE WHEN count(*) FILTER (WHERE spark_type IS NULL) = 0 THEN string_agg(pair, ',' ORDER BY o) END AS ddl,
       CASE WHEN count(*) FILTER (WHERE spark_type IS NULL) > 0 THEN
         string_agg(DISTINCT ColumnDataType, ',' ORDER BY ColumnDataType) FILTER (WHERE spark_type IS NULL) END
         AS unmapped
FROM typed GROUP BY TableName
"""

READINGS_WITHOUT_ID_SQL = "SELECT * EXCLUDE (_id) FROM reading_docs"

READINGS_FLATTENED_SQL = """
SELECT _id.oid AS _id_oid, ReadingID, VehicleRegistration, SensorNumber, RecordedWhen, ArrivedAt, Temperature,
       SensorPayload, IsCompressed, CompressedPayload, meta.source AS meta_source,
       meta.device.fw AS meta_device_fw, meta.device.battery AS meta_device_battery, tags
FROM reading_docs
"""

ACCOUNT_DOCUMENTS_SQL = "SELECT * FROM account_docs"

# NaN is tested on the text form: DuckDB folds isnan() from Parquet min/max
# statistics, which leave NaN out.
_TYPED_DOCUMENTS = r"""
WITH parsed AS (
  SELECT *,
    regexp_extract(LastEditedWhen,
      '^(\d{4})-(\d{1,2})-(\d{1,2})[T ](\d{1,2}):(\d{1,2}):(\d{1,2})(\.\d+)?$',
      ['y', 'm', 'd', 'h', 'mi', 's', 'f']) AS e,
    regexp_extract(AccountOpenedDate, '^(\d{4})-(\d{1,2})-(\d{1,2})([T ]|$)', ['y', 'm', 'd']) AS o
  FROM account_docs WHERE AccountID IS NOT NULL),
typed AS (
  SELECT *,
    CASE WHEN e.y <> '' AND CAST(e.h AS INT) <= 23 AND CAST(e.mi AS INT) <= 59 AND CAST(e.s AS INT) <= 59
         THEN try(make_timestamp(CAST(e.y AS BIGINT), CAST(e.m AS BIGINT), CAST(e.d AS BIGINT),
                                 CAST(e.h AS BIGINT), CAST(e.mi AS BIGINT),
                                 CAST(e.s || CASE WHEN e.f = '' THEN '' ELSE substr(e.f, 1, 7) END AS DOUBLE)))
    END AS edit,
    CASE WHEN o.y <> '' THEN try(make_date(CAST(o.y AS INT), CAST(o.m AS INT), CAST(o.d AS INT))) END AS opened
  FROM parsed)"""

_ACCOUNT_VALUES = """{
      'AccountName': AccountName, 'BillToAccountID': BillToAccountID,
      'CategoryID': CAST(CategoryID AS INT),
      'BuyingGroupID': CASE WHEN CAST(BuyingGroupID AS VARCHAR) = 'nan' OR BuyingGroupID <> round(BuyingGroupID)
                            OR abs(BuyingGroupID) > 2147483647 THEN NULL ELSE TRY_CAST(BuyingGroupID AS INT) END,
      'CreditLimit': CASE WHEN CAST(CreditLimit AS VARCHAR) = 'nan' THEN NULL ELSE CreditLimit END,
      'AccountOpenedDate': opened, 'IsOnCreditHold': IsOnCreditHold,
      'PaymentDays': CAST(PaymentDays AS INT), 'DeliveryCityID': DeliveryCityID,
      'PostalCode': delivery.postal_code, 'LastEditedWhen': edit}"""

LATEST_ACCOUNTS_SQL = _TYPED_DOCUMENTS + """,
latest AS (
  SELECT AccountID, arg_max(""" + _ACCOUNT_VALUES + """,
    (edit IS NOT NULL, coalesce(edit, TIMESTAMP '0001-01-01'), _id.oid)) AS v
  FROM typed GROUP BY AccountID)
SELECT AccountID, v.AccountName, v.BillToAccountID, v.CategoryID, v.BuyingGroupID, v.CreditLimit,
       v.AccountOpenedDate, v.IsOnCreditHold, v.PaymentDays, v.DeliveryCityID, v.PostalCode, v.LastEditedWhen
FROM latest
"""

ACCOUNT_HISTORY_SQL = _TYPED_DOCUMENTS + """,
chosen AS (
  SELECT AccountID, edit, arg_max(""" + _ACCOUNT_VALUES + """, _id.oid) AS v
  FROM typed WHERE edit IS NOT NULL GROUP BY AccountID, edit),
versions AS (
  SELECT *, NULL::TIMESTAMP AS valid_from FROM account_master
  UNION ALL
  SELECT AccountID, v.AccountName, v.BillToAccountID, v.CategoryID, v.BuyingGroupID, v.CreditLimit,
         v.AccountOpenedDate, v.IsOnCreditHold, v.PaymentDays, v.DeliveryCityID, v.PostalCode, v.LastEditedWhen, edit
  FROM chosen)
SELECT * EXCLUDE (valid_from), CAST(row_number() OVER w AS INTEGER) AS version, valid_from,
       lead(valid_from) OVER w AS valid_to
FROM versions WINDOW w AS (PARTITION BY AccountID ORDER BY valid_from ASC NULLS FIRST)
"""

# The Accounts dictionary columns in ordinal order, read from the documents.
ACCOUNTS_CONFORMED_SQL = """
SELECT AccountID, AccountName, BillToAccountID, CategoryID, BuyingGroupID, PrimaryContactID, AlternateContactID,
       DeliveryMethodID, DeliveryCityID, CreditLimit, AccountOpenedDate, DiscountPercent, IsStatementSent,
       IsOnCreditHold, PaymentDays, Phone, CAST(NULL AS VARCHAR) AS FaxNumber, WebsiteURL,
       delivery.line1 AS delivery_line1, delivery.line2 AS delivery_line2,
       delivery.postal_code AS delivery_postal_code, delivery.location AS delivery_location,
       LastEditedBy, LastEditedWhen, ValidFrom, ValidTo
FROM account_docs
"""

# The same columns converted to their declared types (NaN is tested on the
# text form, see above).
ACCOUNTS_TYPED_SQL = r"""
WITH c AS (""" + ACCOUNTS_CONFORMED_SQL + r"""),
p AS (
  SELECT *,
    regexp_extract(LastEditedWhen,
      '^(\d{4})-(\d{1,2})-(\d{1,2})[T ](\d{1,2}):(\d{1,2}):(\d{1,2})(\.\d{1,6})?$',
      ['y', 'm', 'd', 'h', 'mi', 's', 'f']) AS e,
    regexp_extract(AccountOpenedDate, '^(\d{4})-(\d{1,2})-(\d{1,2})([T ]|$)', ['y', 'm', 'd']) AS o
  FROM c)
SELECT AccountID, AccountName, BillToAccountID, TRY_CAST(CategoryID AS INT) AS CategoryID,
  CASE WHEN CAST(BuyingGroupID AS VARCHAR) = 'nan' OR BuyingGroupID <> round(BuyingGroupID) THEN NULL
       ELSE TRY_CAST(BuyingGroupID AS INT) END AS BuyingGroupID,
  PrimaryContactID,
  CASE WHEN CAST(AlternateContactID AS VARCHAR) = 'nan' OR AlternateContactID <> round(AlternateContactID)
       THEN NULL ELSE TRY_CAST(AlternateContactID AS BIGINT) END AS AlternateContactID,
  TRY_CAST(DeliveryMethodID AS INT) AS DeliveryMethodID, DeliveryCityID,
  CASE WHEN CAST(CreditLimit AS VARCHAR) = 'nan' THEN NULL ELSE CreditLimit END AS CreditLimit,
  CASE WHEN o.y <> '' THEN try(make_date(CAST(o.y AS INT), CAST(o.m AS INT), CAST(o.d AS INT))) END
    AS AccountOpenedDate,
  CASE WHEN CAST(DiscountPercent AS VARCHAR) = 'nan' THEN NULL ELSE DiscountPercent END AS DiscountPercent,
  CAST(IsStatementSent AS INT) AS IsStatementSent, CAST(IsOnCreditHold AS INT) AS IsOnCreditHold,
  TRY_CAST(PaymentDays AS INT) AS PaymentDays, Phone, FaxNumber, WebsiteURL,
  delivery_line1, delivery_line2, delivery_postal_code, delivery_location,
  TRY_CAST(LastEditedBy AS INT) AS LastEditedBy,
  CASE WHEN e.y <> '' AND CAST(e.h AS INT) <= 23 AND CAST(e.mi AS INT) <= 59 AND CAST(e.s AS INT) <= 59
       THEN try(make_timestamp(CAST(e.y AS BIGINT), CAST(e.m AS BIGINT), CAST(e.d AS BIGINT),
                               CAST(e.h AS BIGINT), CAST(e.mi AS BIGINT), CAST(e.s || e.f AS DOUBLE)))
  END AS LastEditedWhen,
  CAST(NULL AS TIMESTAMP) AS ValidFrom, CAST(NULL AS TIMESTAMP) AS ValidTo
FROM p
"""

ACCOUNTS_LANDED_SQL = f"""
SELECT *, TIMESTAMP '2026-07-01 06:00:00' AS IngestTimeStamp, 'job-0001' AS batch_id,
       DATE '2026-07-01' AS part_date
FROM ({ACCOUNTS_TYPED_SQL}) AS typed
"""

STAMPED_ACCOUNTS_SQL = """
SELECT *, TIMESTAMP '2026-07-01 06:00:00' AS IngestTimeStamp, 'job-0001' AS batch_id,
       DATE '2026-07-01' AS part_date
FROM account_master
"""
