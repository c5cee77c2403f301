"""Single-rule checks on the wholesaler's tables.

Each job judges one column with one rule and returns the rule's report row.
They are the building blocks a suite combines; run alone they answer one
question, such as "are all vehicle registrations present?".
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadgate.operators.quality import SuiteRun
from loadgate.operators.rules import Rule
from loadgate.plans.tables import table

ROW_RULE_COLUMNS = [
    "column", "dimension", "status", "expectation_type",
    "unexpected_count", "element_count", "unexpected_percent", "percent",
]


def run_check(df: DataFrame, rule: Rule) -> DataFrame:
    """The one-row report of ``rule`` on ``df``."""
    return SuiteRun(df, [rule]).rule_rows()


def _row_check(spark: SparkSession, data_dir: str, name: str, column: str, rule_name: str,
               dimension: str = "Validity", **params) -> DataFrame:
    rule = Rule(1, column, rule_name, dimension, **params)
    return run_check(table(spark, data_dir, name), rule).select(*ROW_RULE_COLUMNS)


def check_values_to_not_be_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vehicle registration of a reading is present."""
    return _row_check(spark, data_dir, "reading_docs", "VehicleRegistration",
                      "check_values_to_not_be_null", "Completeness")


def check_values_to_be_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading ids occur once; every copy of a repeated id offends."""
    return _row_check(spark, data_dir, "reading_docs", "ReadingID", "check_values_to_be_unique", "Uniqueness")


def check_values_to_be_in_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Package types belong to the allowed list (exact, case-sensitive)."""
    return _row_check(spark, data_dir, "orderline_landing", "PackageType", "check_values_to_be_in_set",
                      value_set=("Each", "Carton", "Bag", "Packet", "Pallet"))


def check_value_lengths_to_equal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery postal codes have exactly five characters."""
    return _row_check(spark, data_dir, "account_docs", "delivery.postal_code", "check_value_lengths_to_equal",
                      value=5)


def check_value_lengths_to_be_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice-line descriptions are 3 to 200 characters long."""
    return _row_check(spark, data_dir, "orderline_landing", "Description", "check_value_lengths_to_be_between",
                      min_value=3, max_value=200)


def check_values_to_be_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chiller temperatures lie between -30 and 30 degrees; NaN offends."""
    return _row_check(spark, data_dir, "reading_docs", "Temperature", "check_values_to_be_between",
                      min_value=-30, max_value=30)


def check_values_to_be_greater_than(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice-line quantities are strictly positive."""
    return _row_check(spark, data_dir, "orderline_landing", "Quantity", "check_values_to_be_greater_than",
                      min_value=0)


def check_values_to_be_greater_than_or_equal_to(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account credit limits are not negative; NaN passes."""
    return _row_check(spark, data_dir, "account_docs", "CreditLimit",
                      "check_values_to_be_greater_than_or_equal_to", min_value=0)


def check_values_to_be_less_than(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice-line tax rates are below 50 percent; NaN offends."""
    return _row_check(spark, data_dir, "orderline_landing", "TaxRate", "check_values_to_be_less_than",
                      max_value=50)


def check_values_to_be_less_than_or_equal_to(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account discount percentages do not exceed 100; NaN offends."""
    return _row_check(spark, data_dir, "account_docs", "DiscountPercent",
                      "check_values_to_be_less_than_or_equal_to", max_value=100)


def check_values_to_be_dateutil_parseable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account opening dates read as a date in a common written form."""
    return _row_check(spark, data_dir, "account_docs", "AccountOpenedDate",
                      "check_values_to_be_dateutil_parseable")


def check_values_to_be_json_parseable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor payload texts are valid JSON."""
    return _row_check(spark, data_dir, "reading_docs", "SensorPayload", "check_values_to_be_json_parseable")


def check_values_to_match_regex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle registrations have the form AA-9999-AA."""
    return _row_check(spark, data_dir, "reading_docs", "VehicleRegistration", "check_values_to_match_regex",
                      regex=r"^[A-Z]{2}-\d{4}-[A-Z]{2}$")


def check_values_to_not_match_regex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account website addresses contain no white space."""
    return _row_check(spark, data_dir, "account_docs", "WebsiteURL", "check_values_to_not_match_regex",
                      regex=r"\s")


def check_values_to_match_strftime_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading times are written exactly as year-month-dayThour:minute:second.fraction."""
    return _row_check(spark, data_dir, "reading_docs", "RecordedWhen", "check_values_to_match_strftime_format",
                      format="%Y-%m-%dT%H:%M:%S.%f")


def check_values_to_be_of_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored sensor number has the declared type (a table-level verdict)."""
    rule = Rule(1, "SensorNumber", "check_values_to_be_of_type", "Consistency", type="IntegerType")
    return run_check(table(spark, data_dir, "reading_docs"), rule).select(
        "column", "dimension", "status", "expectation_type",
        F.lit(rule.type).alias("expected_type"), "observed_value", "element_count",
    )


def check_unique_value_count_to_be_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of distinct package types lies in 1..5 (a table-level verdict)."""
    rule = Rule(1, "PackageType", "check_unique_value_count_to_be_between", "Consistency",
                min_value=1, max_value=5)
    return run_check(table(spark, data_dir, "orderline_landing"), rule).select(
        "column", "dimension", "status", "expectation_type",
        F.col("observed_value").cast("bigint").alias("observed_value"), "element_count",
    )


# -- reference SQL ------------------------------------------------------------
# The same checks written as plain SQL over the tables (registered as views
# under their names); tests compare the Spark jobs with them.

def rule_check_sql(table_name: str, column_sql: str, column: str, dimension: str, expectation: str,
                   offends_sql: str, nulls_offend: bool = False) -> str:
    """SQL for one row rule's report row; ``offends_sql`` judges ``v``."""
    denom = "n" if nulls_offend else "nn"
    offends = "v IS NULL" if nulls_offend else f"v IS NOT NULL AND ({offends_sql})"
    return f"""
SELECT '{column}' AS "column", '{dimension}' AS dimension,
       CASE WHEN u = 0 THEN 'PASSED' ELSE 'FAILED' END AS status,
       '{expectation}' AS expectation_type,
       u AS unexpected_count, n AS element_count,
       CASE WHEN {denom} = 0 THEN 0.0 ELSE 100.0::DOUBLE * u / {denom} END AS unexpected_percent,
       100.0::DOUBLE - CASE WHEN {denom} = 0 THEN 0.0 ELSE 100.0::DOUBLE * u / {denom} END AS percent
FROM (
  SELECT CAST(count(*) AS BIGINT) AS n, CAST(count(v) AS BIGINT) AS nn,
         CAST(count(*) FILTER (WHERE {offends}) AS BIGINT) AS u
  FROM (SELECT {column_sql} AS v FROM {table_name}) AS t
) AS c
"""


REGISTRATION_PRESENT_SQL = rule_check_sql(
    "reading_docs", "VehicleRegistration", "VehicleRegistration", "Completeness",
    "expect_column_values_to_not_be_null", "", nulls_offend=True)

READING_ID_UNIQUE_SQL = """
WITH r AS (SELECT ReadingID AS v FROM reading_docs),
     rep AS (SELECT v FROM r WHERE v IS NOT NULL GROUP BY v HAVING count(*) > 1),
     c AS (SELECT CAST(count(*) AS BIGINT) AS n, CAST(count(r.v) AS BIGINT) AS nn,
                  CAST(count(rep.v) AS BIGINT) AS u
           FROM r LEFT JOIN rep ON r.v = rep.v)
SELECT 'ReadingID' AS "column", 'Uniqueness' AS dimension,
       CASE WHEN u = 0 THEN 'PASSED' ELSE 'FAILED' END AS status,
       'expect_column_values_to_be_unique' AS expectation_type,
       u AS unexpected_count, n AS element_count,
       CASE WHEN nn = 0 THEN 0.0 ELSE 100.0::DOUBLE * u / nn END AS unexpected_percent,
       100.0::DOUBLE - CASE WHEN nn = 0 THEN 0.0 ELSE 100.0::DOUBLE * u / nn END AS percent
FROM c
"""

PACKAGE_TYPE_ALLOWED_SQL = rule_check_sql(
    "orderline_landing", "PackageType", "PackageType", "Validity", "expect_column_values_to_be_in_set",
    "v NOT IN ('Each', 'Carton', 'Bag', 'Packet', 'Pallet')")

POSTAL_CODE_LENGTH_SQL = rule_check_sql(
    "account_docs", "delivery.postal_code", "delivery.postal_code", "Validity",
    "expect_column_value_lengths_to_equal", "length(v) <> 5")

DESCRIPTION_LENGTH_SQL = rule_check_sql(
    "orderline_landing", "Description", "Description", "Validity", "expect_column_value_lengths_to_be_between",
    "NOT (length(v) BETWEEN 3 AND 200)")

TEMPERATURE_RANGE_SQL = rule_check_sql(
    "reading_docs", "Temperature", "Temperature", "Validity", "expect_column_values_to_be_between",
    "isnan(v) OR NOT (v >= -30 AND v <= 30)")

QUANTITY_POSITIVE_SQL = rule_check_sql(
    "orderline_landing", "Quantity", "Quantity", "Validity", "expect_column_values_to_be_between", "NOT (v > 0)")

CREDIT_LIMIT_NOT_NEGATIVE_SQL = rule_check_sql(
    "account_docs", "CreditLimit", "CreditLimit", "Validity", "expect_column_values_to_be_between", "NOT (isnan(v) OR v >= 0)")

TAX_RATE_BELOW_50_SQL = rule_check_sql(
    "orderline_landing", "TaxRate", "TaxRate", "Validity", "expect_column_values_to_be_between", "isnan(v) OR NOT (v < 50)")

DISCOUNT_AT_MOST_100_SQL = rule_check_sql(
    "account_docs", "DiscountPercent", "DiscountPercent", "Validity", "expect_column_values_to_be_between",
    "isnan(v) OR NOT (v <= 100)")

REGISTRATION_FORMAT_SQL = rule_check_sql(
    "reading_docs", "VehicleRegistration", "VehicleRegistration", "Validity",
    "expect_column_values_to_match_regex", "NOT regexp_matches(v, '^[A-Z]{2}-[0-9]{4}-[A-Z]{2}$')")

WEBSITE_NO_SPACE_SQL = rule_check_sql(
    "account_docs", "WebsiteURL", "WebsiteURL", "Validity", "expect_column_values_to_not_match_regex",
    "regexp_matches(v, '[ \\t\\n\\r\\f\\v]')")

PACKAGE_TYPE_COUNT_SQL = """
SELECT 'PackageType' AS "column", 'Consistency' AS dimension,
       CASE WHEN d BETWEEN 1 AND 5 THEN 'PASSED' ELSE 'FAILED' END AS status,
       'expect_column_unique_value_count_to_be_between' AS expectation_type,
       d AS observed_value, n AS element_count
FROM (SELECT CAST(count(DISTINCT PackageType) AS BIGINT) AS d, CAST(count(*) AS BIGINT) AS n
      FROM orderline_landing) AS c
"""
