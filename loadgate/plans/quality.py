"""The quality gate: validate a table with its product's rule suite, report
every rule, quarantine offending rows and hand back the good ones."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadgate.operators.dedup import batch_order
from loadgate.operators.dictionary import declared_columns
from loadgate.operators.quality import SuiteRun, column_profile as profile_columns, failed_rules
from loadgate.operators.rules import NOT_NULL, UNIQUE, Rule, UnknownRuleError, load_suite
from loadgate.operators.shape import conform_columns, drop_source_id, flatten_documents
from loadgate.plans.ingestion import SOURCE_SYSTEM, landing_to_bronze, source_to_landing
from loadgate.plans.merges import UPSERT_TASK
from loadgate.plans.shaping import ACCOUNTS_TYPED_SQL, DEFAULT_JOB_ID, DEFAULT_RUN_TIME
from loadgate.plans.tables import table
from loadgate.session import new_run_dir
from loadgate.sources.audit_log import AuditLog
from loadgate.sources.readers import read_partitioned
from loadgate.sources.writers import write_quarantine as append_quarantine

INVOICE_LINES = "InvoiceLines"
MAX_CONCURRENT_GATES = 4


@dataclass
class GateResult:
    """What one gate run leaves: the report (materialised), the good rows
    (lazy) and where the quarantine entries were appended."""

    report: DataFrame
    good_rows: DataFrame
    quarantine_path: str


def run_gate(df: DataFrame, rules: Sequence[Rule], quarantine_path: str,
             good_columns: Sequence[str] | None = None, report_path: str | None = None) -> GateResult:
    """Evaluate ``rules`` on ``df``, append the quarantine entries (one write
    for all rules, partitioned by load date), write the report (a few rows
    per rule, by default next to the quarantine folder) and return the good
    rows.

    The flags are not cached: the report reads only the rule columns (the
    scan is pruned to them) and the quarantine write keeps only bad rows, so
    two pruned passes cost less than holding the whole input in executor
    memory and disk, and nothing is lost if an executor goes away.
    """
    run = SuiteRun(df, rules)
    report_path = report_path or f"{quarantine_path.rstrip('/')}_report"
    report = run.report()
    # the two writes are independent jobs; submitted together they share the slots
    with ThreadPoolExecutor(max_workers=2) as pool:
        writes = [
            pool.submit(append_quarantine, run.tag_errors(), quarantine_path),
            pool.submit(lambda: report.coalesce(1).write.mode("overwrite").parquet(report_path)),
        ]
        for w in writes:
            w.result()
    stored = df.sparkSession.read.schema(report.schema).parquet(report_path)
    return GateResult(stored, run.good_rows(good_columns), quarantine_path)


def _invoice_run(spark: SparkSession, data_dir: str, by: Sequence[str] = ()) -> SuiteRun:
    rules = load_suite(table(spark, data_dir, "rule_suites"), INVOICE_LINES)
    return SuiteRun(table(spark, data_dir, "orderline_landing"), rules, by)


def _invoice_columns(spark: SparkSession, data_dir: str) -> list[str]:
    declared = declared_columns(table(spark, data_dir, "dictionary_entries"),
                                table(spark, data_dir, "type_map"), INVOICE_LINES)
    return [d.flat_name for d in declared]


def dq_run_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each InvoiceLines rule's counts and verdict, from one pass over the lines."""
    return _invoice_run(spark, data_dir).verdicts().orderBy("rule_id")


def dq_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The InvoiceLines quality report: one row per rule."""
    return _invoice_run(spark, data_dir).report().orderBy("rule_id")


def dq_unexpected_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every offending value of every InvoiceLines row rule, with its row count."""
    run = _invoice_run(spark, data_dir)
    return run.unexpected_value_counts().select(
        "rule_id", F.element_at(run.column_names(), F.col("rule_id")).alias("column"), "value", "offending_rows"
    )


def dq_failed_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The FAILED rows of the InvoiceLines report."""
    return failed_rules(_invoice_run(spark, data_dir).report()).orderBy("rule_id")


def dq_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice lines that break at least one row rule."""
    return _invoice_run(spark, data_dir).bad_rows()


def dq_tag_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine entries: one per invoice line and failed row rule."""
    return _invoice_run(spark, data_dir).tag_errors()


def dq_good_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice lines that pass every row rule, as dictionary columns."""
    return _invoice_run(spark, data_dir).good_rows(_invoice_columns(spark, data_dir))


def dq_split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Input rows, quarantine entries, bad rows and good rows of one gate run."""
    return _invoice_run(spark, data_dir).split_counts()


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine entries per load date and quality dimension."""
    entries = _invoice_run(spark, data_dir).tag_errors()
    return entries.groupBy("part_date", "error_desc").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_distinct("InvoiceLineID").alias("invoice_lines"),
    )


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined invoice lines under corrected rules: crates are a package
    type and one character is enough for a description. Tells for each entry
    whether its line would pass now."""
    run = _invoice_run(spark, data_dir)

    def corrected(rule: Rule) -> Rule:
        if rule.column == "PackageType" and rule.value_set is not None:
            return replace(rule, value_set=(*rule.value_set, "Crate"))
        if rule.column == "Description" and rule.rule_name == "check_value_lengths_to_be_between":
            return replace(rule, min_value=1)
        return rule

    return run.replay([corrected(r) for r in run.rules])


#: Rules on the typed Accounts table, with bounds and lists in the columns' own types.
ACCOUNT_RULES = (
    Rule(1, "AccountOpenedDate", "check_values_to_be_between", "Validity", min_value="2016-01-01", max_value="2025-12-31"),
    Rule(2, "LastEditedWhen", "check_values_to_be_less_than", "Validity", max_value="2026-06-01 00:00:00"),
    Rule(3, "PaymentDays", "check_values_to_be_in_set", "Validity", value_set=(7, 14, 30, 60)),
    Rule(4, "DiscountPercent", "check_values_to_be_in_set", "Validity", value_set=(0, 2.5, 5, 7.5)),
)


def typed_accounts_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate the landed Accounts table after typing and return each rule's counts."""
    path = f"{new_run_dir(spark, 'typed_accounts_gate')}/quarantine/Accounts"
    report = run_gate(source_to_landing(spark, data_dir), ACCOUNT_RULES, path).report
    return report.select("rule_id", "column", "rule_name", "dimension", "status", "unexpected_count", "element_count",
                         "unexpected_percent").orderBy("rule_id")


def newest_good_lines(bronze: DataFrame, run: SuiteRun, columns: Sequence[str], key: str = "InvoiceLineID",
                      edited: str = "LastEditedWhen") -> DataFrame:
    """The newest version of each line among the rows that pass ``run``.

    Versions are ordered by edit time, then by when their batch first arrived,
    then by their values, so neither the order of loading nor a repeated load
    matters. The choice is an aggregate, combined before the shuffle.
    """
    good = run.good_rows().join(batch_order(bronze), "batch_id")
    newest = good.groupBy(key).agg(F.max(F.struct(
        F.col(edited).alias("__lg_edited"), "__lg_batch_ts", F.struct(*columns).alias("line"))).alias("newest"))
    return newest.select("newest.line.*")


def cleansed_invoice_lines(spark: SparkSession, data_dir: str, job_id: str = DEFAULT_JOB_ID,
                           run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Build the current invoice-line table from bronze: quarantine the rows that
    a rule rejects and keep the newest good version of each line. Repeated line
    ids are versions here, so uniqueness is not judged."""
    work = new_run_dir(spark, "cleansed_invoice_lines")
    bronze = landing_to_bronze(spark, data_dir)
    rules = [r for r in load_suite(table(spark, data_dir, "rule_suites"), INVOICE_LINES) if r.is_row_rule and r.rule_name != UNIQUE]
    run = SuiteRun(bronze, rules)
    append_quarantine(run.tag_errors(), f"{work}/quarantine/{INVOICE_LINES}")
    lines = newest_good_lines(bronze, run, _invoice_columns(spark, data_dir))

    def load() -> int:
        lines.write.parquet(f"{work}/invoice_lines")
        return spark.read.schema(lines.schema).parquet(f"{work}/invoice_lines").count()

    AuditLog(spark, f"{work}/audit_events").job(job_id, SOURCE_SYSTEM, INVOICE_LINES, run_time).run_task(UPSERT_TASK, load)
    return spark.read.schema(lines.schema).parquet(f"{work}/invoice_lines")


#: What a document of a text corpus should be like.
DOCUMENT_RULES = (
    Rule(1, "text", NOT_NULL, "Completeness"),
    Rule(2, "text", UNIQUE, "Uniqueness"),
    Rule(3, "text", "check_value_lengths_to_be_between", "Validity", min_value=200, max_value=10_000),
    Rule(4, "text", "check_values_to_not_match_regex", "Validity", regex="@"),
    Rule(5, "lang", NOT_NULL, "Completeness"),
)


def corpus_rule_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many documents each rule fails, and how many only it rejects."""
    return SuiteRun(table(spark, data_dir, "documents"), DOCUMENT_RULES).ablation()


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every declared InvoiceLines column of the landing rows (NULLs,
    NaNs, approximate distinct values, smallest and largest value), the facts
    a data team looks at when choosing rules and their bounds."""
    return profile_columns(table(spark, data_dir, "orderline_landing"), _invoice_columns(spark, data_dir))


def dq_report_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rule per load batch; uniqueness and distinct counts look only
    inside the batch."""
    return _invoice_run(spark, data_dir, by=["batch_id"]).rule_rows().select(
        "batch_id", "rule_id", "column", "status", "unexpected_count", "element_count", "unexpected_percent"
    )


def write_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append one InvoiceLines gate run's quarantine entries to an empty error
    folder and read the folder back."""
    path = f"{new_run_dir(spark, 'quarantine')}/InvoiceLines"
    entries = _invoice_run(spark, data_dir).tag_errors()
    append_quarantine(entries, path)
    return read_partitioned(spark, path, entries.schema).select(*entries.columns)


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate the invoice-line landing rows: quarantine offenders, keep good
    rows, and return the report."""
    rules = load_suite(table(spark, data_dir, "rule_suites"), INVOICE_LINES)
    path = f"{new_run_dir(spark, 'quality_gate')}/quarantine/{INVOICE_LINES}"
    result = run_gate(table(spark, data_dir, "orderline_landing"), rules, path, _invoice_columns(spark, data_dir))
    return result.report.orderBy("rule_id")


def product_inputs(spark: SparkSession, data_dir: str) -> dict[str, Callable[[], DataFrame]]:
    """The rows each data product is judged on."""
    dictionary, type_map = table(spark, data_dir, "dictionary_entries"), table(spark, data_dir, "type_map")
    return {
        "Accounts": lambda: conform_columns(
            table(spark, data_dir, "account_docs"), declared_columns(dictionary, type_map, "Accounts")),
        "ChillerReadings": lambda: flatten_documents(drop_source_id(table(spark, data_dir, "reading_docs"))),
        INVOICE_LINES: lambda: table(spark, data_dir, "orderline_landing"),
    }


def gate_all_products(spark: SparkSession, rule_suites: DataFrame,
                      inputs: dict[str, Callable[[], DataFrame]], out_dir: str) -> tuple[DataFrame, dict[str, str]]:
    """Run the gate for every product with a suite and data, one quarantine
    folder each. A suite naming an unknown rule fails only its own product;
    the failures are returned with the combined report."""
    products = [r[0] for r in rule_suites.select("data_product_name").orderBy("data_product_name").collect()]
    runnable, failures = {}, {}
    for product in products:
        if product not in inputs:
            continue
        try:
            runnable[product] = load_suite(rule_suites, product)
        except UnknownRuleError as exc:
            failures[product] = str(exc)

    def gate(product: str) -> DataFrame:
        result = run_gate(inputs[product](), runnable[product], f"{out_dir}/quarantine/{product}")
        return result.report.select(F.lit(product).alias("data_product_name"), "*")

    # Products are independent; their Spark jobs are submitted concurrently
    # so the cluster's slots are shared instead of idling between products.
    with ThreadPoolExecutor(max_workers=max(1, min(len(runnable), MAX_CONCURRENT_GATES))) as pool:
        reports = list(pool.map(gate, runnable))
    if not reports:
        raise LookupError("no data product has both a rule suite and data")
    combined = reports[0]
    for more in reports[1:]:
        combined = combined.unionByName(more)
    return combined, failures


def quality_gate_all_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """One combined report over every data product that has rules and data."""
    report, failures = gate_all_products(spark, table(spark, data_dir, "rule_suites"),
                                  product_inputs(spark, data_dir), new_run_dir(spark, "gate_all"))
    for product, reason in failures.items():
        logging.getLogger(__name__).warning("no quality report for %s: %s", product, reason)
    return report.orderBy("data_product_name", "rule_id")


def derived_rules(dictionary: DataFrame, table_name: str) -> list[Rule]:
    """Not-null rules for columns declared not nullable and unique rules for
    key columns, in ordinal order (the dictionary is small configuration)."""
    rows = (
        dictionary.where(F.col("TableName") == table_name)
        .select("ColumnName", F.col("ColumnOrdinal").try_cast("int").alias("o"), "ColumnNullable", "ColumnPK")
        .dropDuplicates(["ColumnName"]).orderBy("o", "ColumnName").collect()
    )
    rules: list[Rule] = []
    for r in rows:
        if r["ColumnNullable"] == "NO":
            rules.append(Rule(len(rules) + 1, r["ColumnName"], NOT_NULL, "Completeness"))
        if r["ColumnPK"] == "X":
            rules.append(Rule(len(rules) + 1, r["ColumnName"], UNIQUE, "Uniqueness"))
    return rules


def dict_derived_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the rules the dictionary implies for ChillerReadings on the readings."""
    rules = derived_rules(table(spark, data_dir, "dictionary_entries"), "ChillerReadings")
    readings = flatten_documents(table(spark, data_dir, "reading_docs"))
    return SuiteRun(readings, rules).rule_rows().select(
        "column", "rule_name", "unexpected_count", "element_count", "status")


# -- reference SQL ------------------------------------------------------------
# The InvoiceLines suite written out rule by rule: offence flags per row, then
# the split of rows and quarantine entries.

INVOICE_LINE_FLAGS_SQL = """
WITH rep AS (
  SELECT InvoiceLineID FROM orderline_landing WHERE InvoiceLineID IS NOT NULL
  GROUP BY InvoiceLineID HAVING count(*) > 1)
SELECT l.*,
  l.InvoiceLineID IS NULL AS f1,
  coalesce(l.InvoiceLineID IN (SELECT InvoiceLineID FROM rep), false) AS f2,
  l.Description IS NULL AS f3,
  coalesce(NOT (length(l.Description) BETWEEN 3 AND 200), false) AS f4,
  coalesce(l.PackageType NOT IN ('Each', 'Carton', 'Bag', 'Packet', 'Pallet'), false) AS f5,
  coalesce(NOT (l.Quantity > 0), false) AS f7,
  coalesce(isnan(l.UnitPrice) OR NOT (l.UnitPrice >= 0 AND l.UnitPrice <= 10000), false) AS f8,
  coalesce(isnan(l.TaxRate) OR NOT (l.TaxRate < 50), false) AS f9
FROM orderline_landing l
"""

DOCUMENT_RULE_ABLATION_SQL = """
WITH f AS (
  SELECT text IS NULL AS f1, text IS NOT NULL AND count(*) OVER (PARTITION BY text) > 1 AS f2,
         coalesce(length(text) NOT BETWEEN 200 AND 10000, false) AS f3, coalesce(contains(text, '@'), false) AS f4, lang IS NULL AS f5
  FROM documents),
n AS (SELECT *, f1::INT + f2::INT + f3::INT + f4::INT + f5::INT AS fails FROM f)
SELECT 1 AS rule_id, 'text' AS "column", 'check_values_to_not_be_null' AS rule_name,
       count(*) FILTER (WHERE f1) AS failed, count(*) FILTER (WHERE f1 AND fails = 1) AS failed_only FROM n
UNION ALL SELECT 2, 'text', 'check_values_to_be_unique', count(*) FILTER (WHERE f2), count(*) FILTER (WHERE f2 AND fails = 1) FROM n
UNION ALL SELECT 3, 'text', 'check_value_lengths_to_be_between', count(*) FILTER (WHERE f3), count(*) FILTER (WHERE f3 AND fails = 1) FROM n
UNION ALL SELECT 4, 'text', 'check_values_to_not_match_regex', count(*) FILTER (WHERE f4), count(*) FILTER (WHERE f4 AND fails = 1) FROM n
UNION ALL SELECT 5, 'lang', 'check_values_to_not_be_null', count(*) FILTER (WHERE f5), count(*) FILTER (WHERE f5 AND fails = 1) FROM n
"""

INVOICE_SPLIT_COUNTS_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS input_rows,
       CAST(sum(f1::INT + f2::INT + f3::INT + f4::INT + f5::INT + f7::INT + f8::INT + f9::INT) AS BIGINT)
         AS quarantine_entries,
       CAST(count(*) FILTER (WHERE f1 OR f2 OR f3 OR f4 OR f5 OR f7 OR f8 OR f9) AS BIGINT) AS bad_rows,
       CAST(count(*) FILTER (WHERE NOT (f1 OR f2 OR f3 OR f4 OR f5 OR f7 OR f8 OR f9)) AS BIGINT) AS good_rows
FROM ({INVOICE_LINE_FLAGS_SQL}) AS flagged
"""

INVOICE_BAD_ROWS_SQL = f"""
SELECT * EXCLUDE (f1, f2, f3, f4, f5, f7, f8, f9)
FROM ({INVOICE_LINE_FLAGS_SQL}) AS flagged WHERE f1 OR f2 OR f3 OR f4 OR f5 OR f7 OR f8 OR f9
"""

INVOICE_GOOD_ROWS_SQL = f"""
SELECT InvoiceLineID, InvoiceID, StockItemID, Description, PackageType, Quantity, UnitPrice, TaxRate,
       LineProfit, LastEditedWhen
FROM ({INVOICE_LINE_FLAGS_SQL}) AS flagged WHERE NOT (f1 OR f2 OR f3 OR f4 OR f5 OR f7 OR f8 OR f9)
"""

QUARANTINE_SUMMARY_SQL = f"""
WITH entries AS (
  SELECT part_date, InvoiceLineID, unnest(list_filter([
      CASE WHEN f1 THEN 'Completeness' END, CASE WHEN f2 THEN 'Uniqueness' END,
      CASE WHEN f3 THEN 'Completeness' END, CASE WHEN f4 THEN 'Validity' END,
      CASE WHEN f5 THEN 'Validity' END, CASE WHEN f7 THEN 'Validity' END,
      CASE WHEN f8 THEN 'Validity' END, CASE WHEN f9 THEN 'Validity' END], lambda x: x IS NOT NULL)) AS error_desc
  FROM ({INVOICE_LINE_FLAGS_SQL}) AS flagged)
SELECT part_date, error_desc, CAST(count(*) AS BIGINT) AS entries,
       CAST(count(DISTINCT InvoiceLineID) AS BIGINT) AS invoice_lines
FROM entries GROUP BY part_date, error_desc
"""

# One row per (rule, offending value) of the InvoiceLines suite; numbers as text.
INVOICE_UNEXPECTED_VALUES_SQL = f"""
WITH f AS ({INVOICE_LINE_FLAGS_SQL}),
v AS (
  SELECT 1 AS rule_id, 'InvoiceLineID' AS "column", NULL::VARCHAR AS value FROM f WHERE f1
  UNION ALL SELECT 2, 'InvoiceLineID', CAST(InvoiceLineID AS VARCHAR) FROM f WHERE f2
  UNION ALL SELECT 3, 'Description', NULL FROM f WHERE f3
  UNION ALL SELECT 4, 'Description', Description FROM f WHERE f4
  UNION ALL SELECT 5, 'PackageType', PackageType FROM f WHERE f5
  UNION ALL SELECT 7, 'Quantity', CAST(Quantity AS VARCHAR) FROM f WHERE f7
  UNION ALL SELECT 8, 'UnitPrice', CASE WHEN CAST(UnitPrice AS VARCHAR) = 'nan' THEN 'NaN'
                                       ELSE CAST(UnitPrice AS VARCHAR) END FROM f WHERE f8
  UNION ALL SELECT 9, 'TaxRate', CASE WHEN CAST(TaxRate AS VARCHAR) = 'nan' THEN 'NaN'
                                     ELSE CAST(TaxRate AS VARCHAR) END FROM f WHERE f9)
SELECT CAST(rule_id AS INT) AS rule_id, "column", value, CAST(count(*) AS BIGINT) AS offending_rows
FROM v GROUP BY rule_id, "column", value
"""

INVOICE_REPORT_SQL = f"""
WITH f AS ({INVOICE_LINE_FLAGS_SQL}),
rules(rule_id, "column", rule_name, dimension, expectation_type) AS (VALUES
  (1, 'InvoiceLineID', 'check_values_to_not_be_null', 'Completeness', 'expect_column_values_to_not_be_null'),
  (2, 'InvoiceLineID', 'check_values_to_be_unique', 'Uniqueness', 'expect_column_values_to_be_unique'),
  (3, 'Description', 'check_values_to_not_be_null', 'Completeness', 'expect_column_values_to_not_be_null'),
  (4, 'Description', 'check_value_lengths_to_be_between', 'Validity',
      'expect_column_value_lengths_to_be_between'),
  (5, 'PackageType', 'check_values_to_be_in_set', 'Validity', 'expect_column_values_to_be_in_set'),
  (6, 'PackageType', 'check_unique_value_count_to_be_between', 'Consistency',
      'expect_column_unique_value_count_to_be_between'),
  (7, 'Quantity', 'check_values_to_be_greater_than', 'Validity', 'expect_column_values_to_be_between'),
  (8, 'UnitPrice', 'check_values_to_be_between', 'Validity', 'expect_column_values_to_be_between'),
  (9, 'TaxRate', 'check_values_to_be_less_than', 'Validity', 'expect_column_values_to_be_between')),
c AS (
  SELECT count(*) AS n,
    [count(*) FILTER (WHERE f1), count(*) FILTER (WHERE f2), count(*) FILTER (WHERE f3),
     count(*) FILTER (WHERE f4), count(*) FILTER (WHERE f5), 0, count(*) FILTER (WHERE f7),
     count(*) FILTER (WHERE f8), count(*) FILTER (WHERE f9)] AS u,
    [count(*), count(InvoiceLineID), count(*), count(Description), count(PackageType), 0, count(Quantity),
     count(UnitPrice), count(TaxRate)] AS d,
    count(DISTINCT PackageType) AS distinct_types
  FROM f),
vals AS (
  SELECT rule_id, list(value ORDER BY value ASC NULLS FIRST) AS unexpected_values FROM (
    SELECT rule_id, value, row_number() OVER (PARTITION BY rule_id ORDER BY value ASC NULLS FIRST) AS rn
    FROM ({INVOICE_UNEXPECTED_VALUES_SQL}) AS x) AS y
  WHERE rn <= 20 GROUP BY rule_id),
per_rule AS (SELECT unnest(range(1, 10)) AS rule_id, n, u, d, distinct_types FROM c)
SELECT CAST(r.rule_id AS INT) AS rule_id, r."column", r.rule_name, r.dimension,
  CASE WHEN r.rule_id = 6 THEN CASE WHEN p.distinct_types BETWEEN 1 AND 5 THEN 'PASSED' ELSE 'FAILED' END
       WHEN p.u[r.rule_id] = 0 THEN 'PASSED' ELSE 'FAILED' END AS status,
  r.expectation_type,
  CASE WHEN r.rule_id = 6 THEN NULL ELSE CAST(p.u[r.rule_id] AS BIGINT) END AS unexpected_count,
  CAST(p.n AS BIGINT) AS element_count,
  CASE WHEN r.rule_id = 6 THEN NULL WHEN p.d[r.rule_id] = 0 THEN 0.0
       ELSE 100.0::DOUBLE * p.u[r.rule_id] / p.d[r.rule_id] END AS unexpected_percent,
  CASE WHEN r.rule_id = 6 THEN NULL WHEN p.d[r.rule_id] = 0 THEN 100.0
       ELSE 100.0::DOUBLE - 100.0::DOUBLE * p.u[r.rule_id] / p.d[r.rule_id] END AS percent,
  CASE WHEN r.rule_id = 6 THEN NULL ELSE coalesce(v.unexpected_values, []::VARCHAR[]) END AS unexpected_values,
  CASE WHEN r.rule_id = 6 THEN CAST(p.distinct_types AS VARCHAR) END AS observed_value
FROM per_rule p JOIN rules r ON r.rule_id = p.rule_id LEFT JOIN vals v ON v.rule_id = r.rule_id
"""

INVOICE_RUN_SUITE_SQL = f"""
SELECT rule_id, "column", rule_name, dimension, unexpected_count, element_count, status = 'PASSED' AS success
FROM ({INVOICE_REPORT_SQL}) AS report
"""

INVOICE_FAILED_RULES_SQL = f"""
SELECT rule_id, "column", unexpected_values, dimension FROM ({INVOICE_REPORT_SQL}) AS report
WHERE status = 'FAILED'
"""

INVOICE_TAG_ERRORS_SQL = f"""
SELECT * EXCLUDE (f1, f2, f3, f4, f5, f7, f8, f9, tags), unnest(tags) AS error_desc FROM (
  SELECT *, list_filter([
      CASE WHEN f1 THEN 'Completeness' END, CASE WHEN f2 THEN 'Uniqueness' END,
      CASE WHEN f3 THEN 'Completeness' END, CASE WHEN f4 THEN 'Validity' END,
      CASE WHEN f5 THEN 'Validity' END, CASE WHEN f7 THEN 'Validity' END,
      CASE WHEN f8 THEN 'Validity' END, CASE WHEN f9 THEN 'Validity' END], lambda x: x IS NOT NULL) AS tags
  FROM ({INVOICE_LINE_FLAGS_SQL}) AS flagged) AS t
WHERE len(tags) > 0
"""

QUARANTINE_REPLAY_SQL = f"""
SELECT * EXCLUDE (f1, f2, f3, f4, f5, f7, f8, f9, tags), unnest(tags) AS error_desc,
       NOT (f1 OR f2 OR f3 OR f7 OR f8 OR f9 OR coalesce(NOT (length(Description) BETWEEN 1 AND 200), false)
            OR (f5 AND PackageType <> 'Crate')) AS now_passes
FROM (
  SELECT *, list_filter([
      CASE WHEN f1 THEN 'Completeness' END, CASE WHEN f2 THEN 'Uniqueness' END,
      CASE WHEN f3 THEN 'Completeness' END, CASE WHEN f4 THEN 'Validity' END,
      CASE WHEN f5 THEN 'Validity' END, CASE WHEN f7 THEN 'Validity' END,
      CASE WHEN f8 THEN 'Validity' END, CASE WHEN f9 THEN 'Validity' END], lambda x: x IS NOT NULL) AS tags
  FROM ({INVOICE_LINE_FLAGS_SQL}) AS flagged) AS t
WHERE len(tags) > 0
"""

TYPED_ACCOUNTS_GATE_SQL = f"""
WITH a AS (SELECT * FROM ({ACCOUNTS_TYPED_SQL}) AS typed),
rules(rule_id, "column", rule_name, u, d) AS (
  SELECT 1, 'AccountOpenedDate', 'check_values_to_be_between', count(*) FILTER (
    WHERE AccountOpenedDate NOT BETWEEN DATE '2016-01-01' AND DATE '2025-12-31'), count(AccountOpenedDate) FROM a
  UNION ALL SELECT 2, 'LastEditedWhen', 'check_values_to_be_less_than', count(*) FILTER (
    WHERE LastEditedWhen >= TIMESTAMP '2026-06-01 00:00:00'), count(LastEditedWhen) FROM a
  UNION ALL SELECT 3, 'PaymentDays', 'check_values_to_be_in_set', count(*) FILTER (
    WHERE PaymentDays NOT IN (7, 14, 30, 60)), count(PaymentDays) FROM a
  UNION ALL SELECT 4, 'DiscountPercent', 'check_values_to_be_in_set', count(*) FILTER (
    WHERE DiscountPercent NOT IN (0, 2.5, 5, 7.5)), count(DiscountPercent) FROM a)
SELECT rule_id, "column", rule_name, 'Validity' AS dimension, CASE WHEN u = 0 THEN 'PASSED' ELSE 'FAILED' END AS status,
       u AS unexpected_count, (SELECT count(*) FROM a) AS element_count,
       CASE WHEN d = 0 THEN 0.0 ELSE 100.0::DOUBLE * u / d END AS unexpected_percent
FROM rules
"""

CLEANSED_INVOICE_LINES_SQL = f"""
WITH arrived AS (SELECT batch_id, min(IngestTimeStamp) AS t FROM orderline_landing GROUP BY batch_id)
SELECT InvoiceLineID, InvoiceID, StockItemID, Description, PackageType, Quantity, UnitPrice, TaxRate, LineProfit,
       LastEditedWhen
FROM (
  SELECT *, row_number() OVER (PARTITION BY InvoiceLineID ORDER BY LastEditedWhen DESC NULLS LAST, t DESC,
    InvoiceID DESC NULLS LAST, StockItemID DESC NULLS LAST, Description DESC NULLS LAST, PackageType DESC NULLS LAST,
    Quantity DESC NULLS LAST, UnitPrice DESC NULLS LAST, TaxRate DESC NULLS LAST, LineProfit DESC NULLS LAST) AS nth
  FROM ({INVOICE_LINE_FLAGS_SQL}) AS flagged JOIN arrived USING (batch_id)
  WHERE NOT (f1 OR f3 OR f4 OR f5 OR f7 OR f8 OR f9)) AS good
WHERE nth = 1
"""

INVOICE_BATCH_REPORT_SQL = """
WITH rep AS (
  SELECT batch_id, InvoiceLineID FROM orderline_landing WHERE InvoiceLineID IS NOT NULL
  GROUP BY batch_id, InvoiceLineID HAVING count(*) > 1),
f AS (
  SELECT l.*,
    l.InvoiceLineID IS NULL AS f1,
    r.InvoiceLineID IS NOT NULL AS f2,
    l.Description IS NULL AS f3,
    coalesce(NOT (length(l.Description) BETWEEN 3 AND 200), false) AS f4,
    coalesce(l.PackageType NOT IN ('Each', 'Carton', 'Bag', 'Packet', 'Pallet'), false) AS f5,
    coalesce(NOT (l.Quantity > 0), false) AS f7,
    coalesce(CAST(l.UnitPrice AS VARCHAR) = 'nan' OR NOT (l.UnitPrice >= 0 AND l.UnitPrice <= 10000), false) AS f8,
    coalesce(CAST(l.TaxRate AS VARCHAR) = 'nan' OR NOT (l.TaxRate < 50), false) AS f9
  FROM orderline_landing l LEFT JOIN rep r ON r.batch_id = l.batch_id AND r.InvoiceLineID = l.InvoiceLineID),
c AS (
  SELECT batch_id, count(*) AS n,
    [count(*) FILTER (WHERE f1), count(*) FILTER (WHERE f2), count(*) FILTER (WHERE f3),
     count(*) FILTER (WHERE f4), count(*) FILTER (WHERE f5), 0, count(*) FILTER (WHERE f7),
     count(*) FILTER (WHERE f8), count(*) FILTER (WHERE f9)] AS u,
    [count(*), count(InvoiceLineID), count(*), count(Description), count(PackageType), 0, count(Quantity),
     count(UnitPrice), count(TaxRate)] AS d,
    count(DISTINCT PackageType) AS distinct_types
  FROM f GROUP BY batch_id),
rules(rule_id, "column") AS (VALUES (1, 'InvoiceLineID'), (2, 'InvoiceLineID'), (3, 'Description'),
  (4, 'Description'), (5, 'PackageType'), (6, 'PackageType'), (7, 'Quantity'), (8, 'UnitPrice'), (9, 'TaxRate'))
SELECT p.batch_id, CAST(r.rule_id AS INT) AS rule_id, r."column",
  CASE WHEN r.rule_id = 6 THEN CASE WHEN p.distinct_types BETWEEN 1 AND 5 THEN 'PASSED' ELSE 'FAILED' END
       WHEN p.u[r.rule_id] = 0 THEN 'PASSED' ELSE 'FAILED' END AS status,
  CASE WHEN r.rule_id = 6 THEN NULL ELSE CAST(p.u[r.rule_id] AS BIGINT) END AS unexpected_count,
  CAST(p.n AS BIGINT) AS element_count,
  CASE WHEN r.rule_id = 6 THEN NULL WHEN p.d[r.rule_id] = 0 THEN 0.0
       ELSE 100.0::DOUBLE * p.u[r.rule_id] / p.d[r.rule_id] END AS unexpected_percent
FROM (SELECT unnest(range(1, 10)) AS rule_id, * FROM c) AS p JOIN rules r ON r.rule_id = p.rule_id
"""

DERIVED_RULES_SQL = """
WITH r("column", rule_name, u) AS (
  SELECT 'ReadingID', 'check_values_to_not_be_null', count(*) FILTER (WHERE ReadingID IS NULL) FROM reading_docs
  UNION ALL
  SELECT 'ReadingID', 'check_values_to_be_unique', coalesce(sum(k), 0) FROM (
    SELECT count(*) AS k FROM reading_docs WHERE ReadingID IS NOT NULL GROUP BY ReadingID HAVING count(*) > 1)
  UNION ALL SELECT 'VehicleRegistration', 'check_values_to_not_be_null',
    count(*) FILTER (WHERE VehicleRegistration IS NULL) FROM reading_docs
  UNION ALL SELECT 'SensorNumber', 'check_values_to_not_be_null',
    count(*) FILTER (WHERE SensorNumber IS NULL) FROM reading_docs
  UNION ALL SELECT 'RecordedWhen', 'check_values_to_not_be_null',
    count(*) FILTER (WHERE RecordedWhen IS NULL) FROM reading_docs
  UNION ALL SELECT 'Temperature', 'check_values_to_not_be_null',
    count(*) FILTER (WHERE Temperature IS NULL) FROM reading_docs
  UNION ALL SELECT 'IsCompressed', 'check_values_to_not_be_null',
    count(*) FILTER (WHERE IsCompressed IS NULL) FROM reading_docs)
SELECT "column", rule_name, CAST(u AS BIGINT) AS unexpected_count,
       CAST((SELECT count(*) FROM reading_docs) AS BIGINT) AS element_count,
       CASE WHEN u = 0 THEN 'PASSED' ELSE 'FAILED' END AS status
FROM r
"""
