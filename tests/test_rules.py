"""Rule semantics on small invented tables."""


from loadgate.operators.quality import SuiteRun
from loadgate.operators.rules import Rule, UnknownRuleError, rules_from_config

# Five rules on two columns; the columns and the allowed sizes are made up for the test.
CRATES_SUITE = [
    {"column_name": "CrateSize", "dq_rule(s)": [
        {"rule_name": "check_values_to_not_be_null", "rule_dimension": "Completeness", "add_info": {}},
        {"rule_name": "check_values_to_be_unique", "rule_dimension": "Uniqueness", "add_info": {}},
        {"rule_name": "check_values_to_be_in_set", "rule_dimension": "Validity",
         "add_info": {"value_set": ["small", "medium", "tall", "large", "flat"]}}]},
    {"column_name": "CrateNo", "dq_rule(s)": [
        {"rule_name": "check_values_to_not_be_null", "rule_dimension": "Completeness", "add_info": {}},
        {"rule_name": "check_values_to_be_unique", "rule_dimension": "Uniqueness", "add_info": {}}]},
    {"column_name": "Depot", "dq_rule(s)": None},
]

CRATES = [(1, "small"), (2, "medium"), (3, "odd"), (4, "odd"), (5, None), (6, "tall"), (6, "large"),
          (None, "flat")]


def crates(spark):
    return spark.createDataFrame(CRATES, "CrateNo int, CrateSize string")


def test_crates_suite_counts(spark):
    rules = rules_from_config(CRATES_SUITE)
    assert [r.rule_id for r in rules] == [1, 2, 3, 4, 5]
    run = SuiteRun(crates(spark), rules)
    report = {r["rule_id"]: r for r in run.report().collect()}
    assert [report[i]["unexpected_count"] for i in range(1, 6)] == [1, 2, 2, 1, 2]
    assert round(report[1]["unexpected_percent"], 2) == 12.5
    assert round(report[2]["unexpected_percent"], 2) == 28.57
    assert report[3]["unexpected_values"] == ["odd"]
    assert report[4]["unexpected_values"] == [None]
    assert report[5]["unexpected_values"] == ["6"]
    split = run.split_counts().collect()[0]
    assert (split.input_rows, split.bad_rows, split.good_rows, split.quarantine_entries) == (8, 6, 2, 8)
    tags = sorted((r.CrateNo or 0, r.error_desc) for r in run.tag_errors().collect())
    assert tags == sorted([(3, "Uniqueness"), (3, "Validity"), (4, "Uniqueness"), (4, "Validity"),
                           (5, "Completeness"), (6, "Uniqueness"), (6, "Uniqueness"), (0, "Completeness")])


def test_good_and_bad_rows_partition_input(spark):
    run = SuiteRun(crates(spark), rules_from_config(CRATES_SUITE))
    assert run.bad_rows().count() + run.good_rows().count() == len(CRATES)
    assert sorted(r.CrateNo for r in run.good_rows().collect()) == [1, 2]


def test_unknown_rule_is_an_error():
    bad = [{"column_name": "x", "dq_rules": [{"rule_name": "check_values_to_be_increasing",
                                               "rule_dimension": "Validity", "add_info": {}}]}]
    try:
        rules_from_config(bad)
    except UnknownRuleError:
        return
    raise AssertionError("unknown rule accepted")


def _one(spark, rows, ddl, rule):
    return SuiteRun(spark.createDataFrame(rows, ddl), [rule]).rule_rows().collect()[0]


def test_nan_and_bounds(spark):
    rows = [(1.0,), (float("nan"),), (None,), (-5.0,), (40.0,)]
    between = _one(spark, rows, "v double", Rule(1, "v", "check_values_to_be_between", "V", min_value=-30,
                                                  max_value=30))
    assert between.unexpected_count == 2 and between.element_count == 5
    assert abs(between.unexpected_percent - 50.0) < 1e-9  # 2 of 4 non-null values
    gte = _one(spark, rows, "v double", Rule(1, "v", "check_values_to_be_greater_than_or_equal_to", "V",
                                              min_value=0))
    assert gte.unexpected_count == 1  # NaN passes a lower bound
    lt = _one(spark, rows, "v double", Rule(1, "v", "check_values_to_be_less_than", "V", max_value=30))
    assert lt.unexpected_count == 2  # NaN and 40 offend


def test_text_rules_on_strings(spark):
    rows = [("AB-1234-CD",), ("ab-1234-cd",), ("AB-1234-CD ",), ("",), (None,)]
    r = _one(spark, rows, "v string", Rule(1, "v", "check_values_to_match_regex", "V",
                                            regex=r"^[A-Z]{2}-\d{4}-[A-Z]{2}$"))
    assert r.unexpected_count == 3 and r.element_count == 5
    length = _one(spark, [("héllo",), ("abcd",), ("😀😀😀😀😀",)], "v string",
                  Rule(1, "v", "check_value_lengths_to_equal", "V", value=5))
    assert length.unexpected_count == 1


def test_json_and_dates(spark):
    # payloads made up for the test, one per acceptance case
    texts = ['{"a":1}', "null", "1", "", "{'a':1}", '{"a":1} x', "NaN", '{"a":1,"a":2}', "[1,]", " [1] "]
    r = _one(spark, [(t,) for t in texts], "v string", Rule(1, "v", "check_values_to_be_json_parseable", "V"))
    assert r.unexpected_count == 4
    dates = ["2024-01-05", "2024-1-5", "2024-02-30", "2024-01-05 x", "", "Jan 5 2024", "05/01/2024",
             "20240105", " 2024-01-05T10:20 ", "2024-01-05T24:00:00"]
    d = _one(spark, [(t,) for t in dates], "v string", Rule(1, "v", "check_values_to_be_dateutil_parseable", "V"))
    assert d.unexpected_count == 5
    times = ["2026-01-01T00:29:21.450225", "2026-1-1T0:29:21.4", "2026-01-01 00:29:21.450225",
             "2026-01-01T00:29:21", "2026-02-30T00:00:00.1", "2026-01-01T00:29:60.1", "2026-01-01T00:29:21.1234567"]
    f = _one(spark, [(t,) for t in times], "v string",
             Rule(1, "v", "check_values_to_match_strftime_format", "V", format="%Y-%m-%dT%H:%M:%S.%f"))
    assert f.unexpected_count == 5


def test_table_rules(spark):
    df = spark.createDataFrame([("a",), ("A",), ("a ",), (None,)], "v string")
    count = SuiteRun(df, [Rule(1, "v", "check_unique_value_count_to_be_between", "C", min_value=1,
                               max_value=2)]).rule_rows().collect()[0]
    assert count.observed_value == "3" and count.status == "FAILED" and count.unexpected_count is None
    typed = SuiteRun(df, [Rule(1, "v", "check_values_to_be_of_type", "C", type="StringType")]).rule_rows()
    assert typed.collect()[0].status == "PASSED"


def test_scoped_by_batch(spark):
    df = spark.createDataFrame([("b1", 1), ("b1", 1), ("b2", 1)], "batch_id string, k int")
    rows = SuiteRun(df, [Rule(1, "k", "check_values_to_be_unique", "U")], by=["batch_id"]).rule_rows()
    got = {r.batch_id: r.unexpected_count for r in rows.collect()}
    assert got == {"b1": 2, "b2": 0}


def test_unexpected_values_text_form(spark):
    df = spark.createDataFrame([(1e7,), (0.0001,), (float("nan"),), (2.82879384806159e17,), (None,)], "v double")
    run = SuiteRun(df, [Rule(1, "v", "check_values_to_be_between", "V", min_value=0, max_value=1)])
    values = {r.value for r in run.unexpected_value_counts().collect()}
    assert values == {"1.0E7", "NaN", "2.82879384806159E17"}


def test_suite_file_and_declared_schema(spark, sf001):
    import json

    from loadgate.operators.dictionary import UnmappedTypeError, table_schema
    from loadgate.operators.rules import load_suite_file
    from loadgate.plans.tables import table
    from loadgate.session import new_run_dir

    path = f"{new_run_dir(spark, 'suite')}/crates.json"
    text = json.dumps({"data_product_name": "Crates", "columns": CRATES_SUITE}, indent=4)
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(path)
    product, rules = load_suite_file(spark, path)
    assert product == "Crates" and [r.rule_name for r in rules] == [
        "check_values_to_not_be_null", "check_values_to_be_unique", "check_values_to_be_in_set",
        "check_values_to_not_be_null", "check_values_to_be_unique"]
    assert rules[2].value_set == ("small", "medium", "tall", "large", "flat")
    schema = table_schema(table(spark, sf001, "dictionary_entries"), table(spark, sf001, "type_map"), "Accounts")
    assert len(schema.fields) == 26 and schema["delivery.postal_code"].dataType.simpleString() == "string"
    assert schema["AccountID"].dataType.simpleString() == "bigint"
    try:
        table_schema(table(spark, sf001, "dictionary_entries"), table(spark, sf001, "type_map"), "People")
    except UnmappedTypeError:
        return
    raise AssertionError("unmapped type accepted")


def test_empty_table_and_all_null_column(spark):
    rules = rules_from_config(CRATES_SUITE)
    empty = SuiteRun(crates(spark).limit(0), rules)
    report = empty.report().collect()
    assert len(report) == 5
    assert all(r.status == "PASSED" and r.unexpected_count == 0 and r.element_count == 0 for r in report)
    assert all(r.unexpected_percent == 0.0 and r.percent == 100.0 and r.unexpected_values == [] for r in report)
    split = empty.split_counts().collect()[0]
    assert (split.input_rows, split.quarantine_entries, split.bad_rows, split.good_rows) == (0, 0, 0, 0)

    nulls = spark.createDataFrame([(1, None), (2, None)], "CrateNo int, CrateSize string")
    run = SuiteRun(nulls, rules)
    got = {r.rule_id: r for r in run.report().collect()}
    assert got[1].unexpected_count == 2 and got[1].unexpected_percent == 100.0
    assert got[2].unexpected_count == 0 and got[3].unexpected_count == 0  # NULL offends only not-null
    assert got[3].unexpected_percent == 0.0  # no non-null values to judge
    assert run.tag_errors().count() == 2 and run.good_rows().count() == 0
