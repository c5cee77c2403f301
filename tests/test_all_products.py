"""The multi-product gate against a plain-Python evaluation of every rule."""

import datetime as dt
import json
import math
import re

import pandas as pd
import pyarrow.parquet as pq
import pytest

from loadgate.plans.quality import quality_gate_all_products


def _date_ok(text: str) -> bool:
    t = text.strip(" ")
    forms = [(r"(\d{4})-(\d{1,2})-(\d{1,2})", "ymd"), (r"(\d{4})(\d{2})(\d{2})", "ymd"),
             (r"(\d{1,2})/(\d{1,2})/(\d{4})", "dmy")]
    tail = r"(?:[T ](\d{1,2}):(\d{1,2})(?::(\d{1,2})(?:\.\d+)?)?)?"
    for body, order in forms:
        m = re.fullmatch(body + tail, t)
        if not m:
            continue
        a, b, c = (int(x) for x in m.groups()[:3])
        y, mo, d = (a, b, c) if order == "ymd" else (c, b, a)
        h, mi, s = (int(x) if x else 0 for x in m.groups()[3:])
        try:
            dt.date(y, mo, d)
        except ValueError:
            continue
        if h <= 23 and mi <= 59 and s <= 59:
            return True
    return False


def _strftime_ok(text: str) -> bool:
    m = re.fullmatch(r"(\d{4})-(\d{1,2})-(\d{1,2})T(\d{1,2}):(\d{1,2}):(\d{1,2})\.(\d{1,6})", text)
    if not m:
        return False
    y, mo, d, h, mi, s = (int(x) for x in m.groups()[:6])
    try:
        dt.date(y, mo, d)
    except ValueError:
        return False
    return h <= 23 and mi <= 59 and s <= 59


def _json_ok(text: str) -> bool:
    try:
        json.loads(text)
        return True
    except ValueError:
        return False


def _num(v):
    return math.inf if isinstance(v, float) and math.isnan(v) else v


def offends(rule, v, counts):
    name, info = rule["rule_name"], rule["add_info"]
    if name == "check_values_to_not_be_null":
        return v is None
    if v is None:
        return False
    text = v if isinstance(v, str) else str(v)
    lo, hi = info["min_value"], info["max_value"]
    if name == "check_values_to_be_unique":
        return counts[v] > 1
    if name == "check_values_to_be_in_set":
        return text not in info["value_set"]
    if name == "check_value_lengths_to_equal":
        return len(text) != info["value"]
    if name == "check_value_lengths_to_be_between":
        return not ((lo is None or len(text) >= lo) and (hi is None or len(text) <= hi))
    if name == "check_values_to_be_between":
        return not (lo <= _num(v) <= hi)
    if name == "check_values_to_be_greater_than":
        return not (_num(v) > lo)
    if name == "check_values_to_be_greater_than_or_equal_to":
        return not (_num(v) >= lo)
    if name == "check_values_to_be_less_than":
        return not (_num(v) < hi)
    if name == "check_values_to_be_less_than_or_equal_to":
        return not (_num(v) <= hi)
    if name == "check_values_to_be_dateutil_parseable":
        return not _date_ok(text)
    if name == "check_values_to_be_json_parseable":
        return not _json_ok(text)
    if name == "check_values_to_match_regex":
        return re.search(info["regex"], text) is None
    if name == "check_values_to_not_match_regex":
        return re.search(info["regex"], text) is not None
    if name == "check_values_to_match_strftime_format":
        return not _strftime_ok(text)
    raise AssertionError(name)


def column_values(records: list[dict], name: str):
    """Values of a column, or of a dotted nested field; NULL stays None and
    NaN stays NaN."""
    if "." not in name or name in records[0]:
        return [r.get(name) for r in records]
    head, field = name.split(".")
    return [None if r[head] is None else r[head].get(field) for r in records]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def combined(spark, data_dir):
    return {(r.data_product_name, r.rule_id): r for r in quality_gate_all_products(spark, data_dir).collect()}


@pytest.mark.parametrize("product,table", [("Accounts", "account_docs"), ("ChillerReadings", "reading_docs"),
                                           ("InvoiceLines", "orderline_landing")])
def test_row_rules_match_plain_python(spark, data_dir, combined, product, table):
    suite = pd.read_parquet(f"{data_dir}/rule_suites.parquet")
    columns = suite[suite.data_product_name == product].iloc[0]["columns"]
    records = pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    rule_id = 0
    for col in columns:
        for rule in (col["dq_rules"] if col["dq_rules"] is not None else []):
            rule_id += 1
            got = combined[(product, rule_id)]
            values = column_values(records, col["column_name"])
            assert got.element_count == len(values)
            if rule["rule_name"] == "check_values_to_be_of_type":
                assert got.observed_value is not None and got.unexpected_count is None
                continue
            if rule["rule_name"] == "check_unique_value_count_to_be_between":
                assert int(got.observed_value) == len({v for v in values if v is not None})
                continue
            counts = pd.Series([v for v in values if v is not None]).value_counts().to_dict()
            want = sum(offends(rule, v, counts) for v in values)
            assert got.unexpected_count == want, (product, rule_id, rule["rule_name"])
