"""Rules in a column's own type, dates with names, exact money, and table history. All rows are made up for the tests."""

import datetime as dt
from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from loadgate.functions.parse import date_parseable, strftime_matches
from loadgate.operators.merge import extend_history, start_history
from loadgate.operators.quality import SuiteRun
from loadgate.operators.rules import Rule
from loadgate.operators.shape import convert_value

BETWEEN, BELOW, IN_SET = "check_values_to_be_between", "check_values_to_be_less_than", "check_values_to_be_in_set"


def offenders(df, rule_name, **parameters):
    return SuiteRun(df, [Rule(1, "v", rule_name, "Validity", **parameters)]).rule_rows().collect()[0].unexpected_count


@pytest.mark.parametrize("kind", ["date", "timestamp", "timestamp_ntz"])
def test_ranges_of_dates_and_times(spark, kind):
    rows = spark.sql(f"SELECT CAST(v AS {kind}) AS v FROM VALUES ('2020-01-01'), ('2020-01-02'), ('2020-01-03'), (NULL) AS t(v)")
    assert offenders(rows, BETWEEN, min_value="2020-01-01", max_value="2020-01-02") == 1
    assert offenders(rows, BELOW, max_value="2020-01-02 00:00:00") == 2
    assert offenders(rows, BELOW, max_value=dt.date(2020, 1, 2)) == 2


@pytest.mark.parametrize("kind", ["int", "bigint", "double", "float", "decimal(10,2)"])
def test_numbers_in_lists_equal_in_value(spark, kind):
    rows = spark.sql(f"SELECT CAST(v AS {kind}) AS v FROM VALUES (5), (7), (-3), (NULL) AS t(v)")
    assert offenders(rows, IN_SET, value_set=("5.0", 7, "other")) == 1
    assert offenders(rows, IN_SET, value_set=(2.5,)) == 3


def test_formats_with_names_and_offsets(spark):
    def accepted(fmt, *texts):
        df = spark.createDataFrame([(t,) for t in texts], "t string")
        return [r[0] for r in df.where(strftime_matches(F.col("t"), fmt)).collect()]

    assert accepted("%d %b %Y", "5 Mar 2026", "05 mar 2026", "30 Feb 2026", "05 March 2026") == ["5 Mar 2026", "05 mar 2026"]
    assert accepted("%B %d, %Y %I:%M %p", "May 05, 2026 12:07 PM", "May 05, 2026 13:07 PM") == ["May 05, 2026 12:07 PM"]
    assert accepted("%H:%M%z", "14:07+0530", "14:07Z", "14:07", "14:07+2530") == ["14:07+0530", "14:07Z"]


def test_dates_with_names_are_an_option(spark):
    good = ["5 Mar 2026", "December 31, 2026 02:07 PM", "2026-03-05T14:07:09+0000", "Mar 5 2026", "2026-03-05"]
    bad = ["30 Feb 2026", "Mar 5", "Marc 5 2026", "March 5, 2026 14:07 PM", "Z", ""]
    df = spark.createDataFrame([(t,) for t in good + bad], "t string")
    assert [r[0] for r in df.where(date_parseable(F.col("t"), month_names=True)).collect()] == good
    assert [r[0] for r in df.where(date_parseable(F.col("t"))).collect()] == ["2026-03-05"]


def test_odd_texts_are_no_dates_with_names(spark):
    texts = [None, "", " 5 MAR 2026 ", "2026-Mar-5", "5 Mar 2026\n", "5 Mar 2026 0:07 am", "5 Mar 2026T11:07:09.25pm", "05/03/2026 02:07 PM",
             "Mar 5, 2026 14:07:09 +0530", "Mar 5, 2026 14:07+0530", "20260305 14:07:60Z", "31 Jun 2026"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(date_parseable(F.col("t"), month_names=True)).collect()]
    assert got == [None, False, True, False, False, False, True, True, True, True, False, False]


def test_date_rule_with_names_compiles(spark):
    # without a fallback, generated code that is too long for the JVM is an error
    spark.conf.set("spark.sql.codegen.fallback", "false")
    try:
        texts = spark.createDataFrame([(f"{day} Mar 2026",) for day in range(50)], "t string")
        assert texts.agg(F.count_if(date_parseable(F.col("t"), month_names=True))).first()[0] == 31
    finally:
        spark.conf.unset("spark.sql.codegen.fallback")


def test_doubles_become_the_decimals_they_print_as(spark):
    df = spark.createDataFrame([(1.005,), (-2.675,), (1e300,), (float("inf"),), (float("nan"),), (None,)], "x double")
    got = [r[0] for r in df.select(convert_value(F.col("x"), DoubleType(), "decimal(18,2)")).collect()]
    assert got == [Decimal("1.01"), Decimal("-2.68"), None, None, None, None]


def test_history_takes_late_versions_and_repeats(spark):
    day = lambda n: dt.datetime(2026, 1, n)
    ddl = "id long, name string, edited timestamp_ntz"
    history = start_history(spark.createDataFrame([(1, "a", day(9)), (2, "x", None)], ddl))
    first = spark.createDataFrame([(1, "c", day(5)), (3, "n", day(1))], ddl)
    late = spark.createDataFrame([(1, "b", day(2))], ddl)
    want = [(1, "a", 1, None, day(2)), (1, "b", 2, day(2), day(5)), (1, "c", 3, day(5), None), (2, "x", 1, None, None),
            (3, "n", 1, day(1), None)]
    for versions in (first, late, first, late):
        history = extend_history(history, versions, "id", "edited")
    assert [tuple(r) for r in history.select("id", "name", "version", "valid_from", "valid_to").orderBy("id", "version").collect()] == want


def test_replay_judges_the_corrected_suite(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (2, "b"), (3, "c")], "v long, w string")
    unique = Rule(1, "v", "check_values_to_be_unique", "Uniqueness")
    rules = [unique, Rule(2, "w", IN_SET, "Validity", value_set=("a",))]
    corrected = [unique, Rule(2, "w", IN_SET, "Validity", value_set=("a", "b"))]
    got = sorted(tuple(r) for r in SuiteRun(df, rules).replay(corrected).collect())
    assert got == [(1, "a", "Uniqueness", False), (1, "b", "Uniqueness", False), (1, "b", "Validity", False),
                   (2, "b", "Validity", True), (3, "c", "Validity", False)]
