"""Physical-plan properties the jobs rely on at scale."""

import contextlib
import io

from loadgate.operators.dedup import add_fingerprint, dedup_rows, first_occurrences, rows_lacking
from loadgate.operators.merge import missing_references
from loadgate.operators.quality import SuiteRun
from loadgate.operators.rules import Rule
from loadgate.plans.tables import table
from pyspark.sql import functions as F


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def _rules(n_extra: int):
    rules = [Rule(1, "Quantity", "check_values_to_be_greater_than", "Validity", min_value=0)]
    extra = [
        Rule(2, "TaxRate", "check_values_to_be_less_than", "Validity", max_value=50),
        Rule(3, "PackageType", "check_values_to_be_in_set", "Validity", value_set=("Each", "Bag")),
        Rule(4, "Description", "check_value_lengths_to_be_between", "Validity", min_value=3, max_value=200),
    ]
    return rules + extra[:n_extra]


def test_more_row_rules_add_no_scan_and_no_python(spark, sf001):
    lines = table(spark, sf001, "orderline_landing")
    one = plan(SuiteRun(lines, _rules(0)).rule_rows()).split("\n\n")[0]
    four = plan(SuiteRun(lines, _rules(3)).rule_rows()).split("\n\n")[0]
    assert one.count("Scan parquet") == four.count("Scan parquet") == 1
    assert four.count("Exchange") == one.count("Exchange")
    assert "EvalPython" not in four


def test_rule_scan_reads_only_rule_columns(spark, sf001):
    text = plan(SuiteRun(table(spark, sf001, "orderline_landing"), _rules(1)).rule_rows())
    schema_line = next(line for line in text.splitlines() if "ReadSchema" in line)
    assert "Quantity" in schema_line and "TaxRate" in schema_line and "Description" not in schema_line


def test_report_reads_rule_columns_twice_and_else_only_unique_keys(spark, sf001):
    rules = _rules(3) + [Rule(9, "InvoiceLineID", "check_values_to_be_unique", "Uniqueness")]
    text = plan(SuiteRun(table(spark, sf001, "orderline_landing"), rules).report())
    schemas = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert len([s for s in schemas if s != "ReadSchema: struct<InvoiceLineID:bigint>"]) == 2


def test_offending_values_are_found_by_judging_each_row_once(spark, sf001):
    rules = [Rule(1, "SensorPayload", "check_values_to_be_json_parseable", "Validity"),
             Rule(2, "Temperature", "check_values_to_be_between", "Validity", min_value=-30, max_value=30)]
    tree = plan(SuiteRun(table(spark, sf001, "reading_docs"), rules).unexpected_value_counts()).split("\n\n")[0]
    before_shuffle = tree[tree.index("Exchange"):]
    assert before_shuffle.count("ArrowEvalPython") == 1 and "Filter" not in before_shuffle


def test_sample_limit_runs_before_the_shuffle(spark, sf001):
    rules = [Rule(1, "PackageType", "check_values_to_be_in_set", "Validity", value_set=("Each",))]
    text = plan(SuiteRun(table(spark, sf001, "orderline_landing"), rules).sample_values())
    assert text.count("WindowGroupLimit") >= 2


def test_dedup_combines_before_shuffle(spark, sf001):
    text = plan(dedup_rows(add_fingerprint(table(spark, sf001, "orderline_landing")), ["batch_id", "row_sha2"]))
    tree = text.split("\n\n")[0]
    lines = [line.strip(" :+-") for line in tree.splitlines()]
    first_exchange = next(i for i, line in enumerate(lines) if line.startswith("Exchange"))
    assert any(line.startswith("HashAggregate") for line in lines[first_exchange + 1:])
    assert "SortAggregate" not in text


def test_copies_are_combined_before_they_meet_known_rows(spark, sf001):
    lines = add_fingerprint(table(spark, sf001, "orderline_landing"))
    known = lines.where("Quantity > 50").select("row_sha2", "batch_id")
    for distinct, keys in ((dedup_rows(lines, ["batch_id", "row_sha2"]), ["batch_id", "row_sha2"]),
                           (first_occurrences(lines), ["row_sha2"])):
        fresh = rows_lacking(distinct, known, keys)
        tree = [line.strip(" :+-") for line in plan(fresh).split("\n\n")[0].splitlines()]
        join = next(i for i, line in enumerate(tree) if "Join" in line)
        assert not any("Aggregate" in line for line in tree[:join])
        assert fresh.columns == distinct.columns
        assert fresh.count() == distinct.join(known, keys, "left_anti").count() > 0


def test_missing_references_read_the_table_once(spark):
    # 5 is referred to by most rows and missing; 1 is its own reference; NULLs refer to nothing
    rows = [(1, 1), (2, 1), (3, None), (None, 4), (None, None)] + [(i, 5) for i in range(10, 40)]
    missing = missing_references(spark.createDataFrame(rows, "id bigint, owner bigint"), "owner", "id", "n")
    tree = plan(missing).split("\n\n")[0]
    assert "Join" not in tree and tree.count("Exchange") == 1
    assert sorted(map(tuple, missing.collect())) == [(4, 1), (5, 30)]


def test_hot_key_holding_a_third_of_rows(spark):
    from loadgate.operators.audit import EVENT_SCHEMA, task_log

    n = 3000
    rows = [(i if i % 3 else 7, f"v{i % 3}") for i in range(n)]  # key 7 holds a third of the rows (and row 7)
    df = spark.createDataFrame(rows, "k bigint, v string")
    unique = SuiteRun(df, [Rule(1, "k", "check_values_to_be_unique", "U")]).rule_rows().collect()[0]
    assert unique.unexpected_count == n // 3 + 1
    kept = dedup_rows(add_fingerprint(df.withColumn("batch_id", F.lit("b"))), ["batch_id", "row_sha2"])
    assert kept.count() == df.distinct().count()
    import datetime as dt
    t0 = dt.datetime(2026, 1, 1)
    events = [(i, i, "start" if i == 1 else "pass", "TASK", "J", "hot", "ingestSrcData", "s", "t", i, None,
               t0 + dt.timedelta(seconds=i)) for i in range(1, 1001)]
    log = task_log(spark.createDataFrame(events, EVENT_SCHEMA).repartition(8)).collect()
    assert len(log) == 1 and log[0].RowsIngested == 1000 and log[0].TaskStatus == "Task Completed"
