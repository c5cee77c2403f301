"""Declarative quality rules and the rule-suite configuration.

A suite lists, per column, rules with a name, a quality dimension (a free
label copied to reports) and parameters (``add_info``). Row rules judge each
value and can quarantine rows; table rules (distinct-value count, column type)
give one verdict and reject nothing.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from decimal import Decimal, InvalidOperation

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    FractionalType,
    DecimalType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from loadgate.functions.parse import date_parseable, json_parseable, strftime_matches
from loadgate.functions.text import value_text
from loadgate.operators.shape import utc_instant

# Rule names accepted in suite configuration, each with the suffix of the
# expectation type it reports (after 'expect_column_').
RULE_EXPECTATIONS = {
    "check_values_to_not_be_null": "values_to_not_be_null",
    "check_values_to_be_unique": "values_to_be_unique",
    "check_values_to_be_in_set": "values_to_be_in_set",
    "check_value_lengths_to_equal": "value_lengths_to_equal",
    "check_value_lengths_to_be_between": "value_lengths_to_be_between",
    "check_values_to_be_between": "values_to_be_between",
    "check_values_to_be_greater_than": "values_to_be_between",
    "check_values_to_be_greater_than_or_equal_to": "values_to_be_between",
    "check_values_to_be_less_than": "values_to_be_between",
    "check_values_to_be_less_than_or_equal_to": "values_to_be_between",
    "check_values_to_be_dateutil_parseable": "values_to_be_dateutil_parseable",
    "check_values_to_be_json_parseable": "values_to_be_json_parseable",
    "check_values_to_be_of_type": "values_to_be_of_type",
    "check_values_to_match_regex": "values_to_match_regex",
    "check_values_to_not_match_regex": "values_to_not_match_regex",
    "check_values_to_match_strftime_format": "values_to_match_strftime_format",
    "check_unique_value_count_to_be_between": "unique_value_count_to_be_between",
}

NOT_NULL = "check_values_to_not_be_null"
UNIQUE = "check_values_to_be_unique"
DISTINCT_COUNT = "check_unique_value_count_to_be_between"
OF_TYPE = "check_values_to_be_of_type"
TABLE_RULES = frozenset({DISTINCT_COUNT, OF_TYPE})


class UnknownRuleError(ValueError):
    """A suite names a rule that does not exist."""


@dataclass(frozen=True)
class Rule:
    """One configured rule on one column."""

    rule_id: int
    column: str
    rule_name: str
    dimension: str
    value_set: tuple[str, ...] | None = None
    value: int | None = None
    min_value: float | str | None = None  # text for dates and times, such as "2026-06-01 00:00:00"
    max_value: float | str | None = None
    regex: str | None = None
    format: str | None = None
    type: str | None = None
    month_names: bool = False  # the date rule also accepts English month names, 12-hour clocks and zone offsets

    def __post_init__(self):
        if self.rule_name not in RULE_EXPECTATIONS:
            raise UnknownRuleError(f"unknown rule {self.rule_name!r} on column {self.column!r}")

    @property
    def expectation_type(self) -> str:
        return "expect_column_" + RULE_EXPECTATIONS[self.rule_name]

    @property
    def is_table_rule(self) -> bool:
        return self.rule_name in TABLE_RULES

    @property
    def is_row_rule(self) -> bool:
        return not self.is_table_rule


def _get(obj, key):
    if obj is None:
        return None
    if isinstance(obj, Mapping):
        return obj.get(key)
    try:
        return obj[key]
    except (KeyError, ValueError, IndexError):
        return None


def rules_from_config(columns: Iterable) -> list[Rule]:
    """Number a suite's rules 1, 2, ... in config order: columns in order, then
    their rules. A column whose rule list is null adds none. Accepts both the
    ``dq_rules`` and the ``dq_rule(s)`` spelling of the list key."""
    rules: list[Rule] = []
    for column in columns or []:
        entries = _get(column, "dq_rules")
        if entries is None:
            entries = _get(column, "dq_rule(s)")
        for entry in entries or []:
            info = _get(entry, "add_info") or {}
            value_set = _get(info, "value_set")
            rules.append(Rule(
                rule_id=len(rules) + 1,
                column=_get(column, "column_name"),
                rule_name=_get(entry, "rule_name"),
                dimension=_get(entry, "rule_dimension"),
                value_set=None if value_set is None else tuple(value_set),
                value=_get(info, "value"),
                min_value=_get(info, "min_value"),
                max_value=_get(info, "max_value"),
                regex=_get(info, "regex"),
                format=_get(info, "format"),
                type=_get(info, "type"),
                month_names=bool(_get(info, "month_names")),
            ))
    return rules


def suite_columns(rule_suites: DataFrame, product: str) -> list:
    """Collect one product's suite configuration (a few dozen rules at most)."""
    rows = rule_suites.where(F.col("data_product_name") == F.lit(product)).select("columns").collect()
    if not rows:
        raise LookupError(f"no rule suite for data product {product!r}")
    return rows[0]["columns"]


def load_suite_file(spark, path: str) -> tuple[str, list[Rule]]:
    """Read a rule-suite file (one JSON object, possibly pretty-printed, with
    ``data_product_name`` and ``columns``) and return the product and its
    numbered rules. Suite files are small configuration."""
    row = spark.read.option("multiLine", True).json(path).collect()
    if len(row) != 1:
        raise ValueError(f"{path} must hold exactly one rule suite")
    suite = row[0].asDict(recursive=True)
    return suite["data_product_name"], rules_from_config(suite.get("columns"))


def load_suite(rule_suites: DataFrame, product: str) -> list[Rule]:
    """One product's rules, numbered; raises :class:`UnknownRuleError` early."""
    return rules_from_config(suite_columns(rule_suites, product))


def _text(c: Column, dtype: DataType) -> Column:
    return c if isinstance(dtype, StringType) else value_text(c, dtype)


def _in_range(rule: Rule, c: Column, dtype: DataType, **strict: bool) -> Column:
    """A range rule judged in the column's own type. Bounds on times without a
    zone are UTC; a date compares as its midnight; text is read as a number."""
    bounds = [rule.min_value, rule.max_value]
    if isinstance(dtype, (DateType, TimestampNTZType, TimestampType)):
        c = c.cast("timestamp_ntz") if isinstance(dtype, DateType) else c
        bounds = [None if b is None else F.lit(str(b)).cast("timestamp_ntz") for b in bounds]
        if isinstance(dtype, TimestampType):
            bounds = [None if b is None else utc_instant(b) for b in bounds]
    elif not isinstance(dtype, NumericType):
        c = c.try_cast("double")
    return _range_fails(c, *bounds, **strict)


def _members(value_set: Iterable, dtype: DataType) -> list[Column]:
    """The members of a value list that a numeric column can hold, however they
    are written: 5 and 5.0 are one number."""
    members = []
    for value in value_set:
        try:
            number = Decimal(str(value))
        except InvalidOperation:
            continue
        if isinstance(dtype, FractionalType) and not isinstance(dtype, DecimalType):
            members.append(F.lit(float(number)).cast(dtype))
        elif number.is_finite() and (isinstance(dtype, DecimalType) or number == number.to_integral_value()):
            members.append(F.lit(str(number)).try_cast("decimal(38,18)"))
    return members


def _range_fails(v: Column, lo, hi, strict_lo=False, strict_hi=False) -> Column:
    """True outside the bounds, and for a value that could not be read."""
    ok = F.lit(True)
    if lo is not None:
        ok = ok & ((v > F.lit(lo)) if strict_lo else (v >= F.lit(lo)))
    if hi is not None:
        ok = ok & ((v < F.lit(hi)) if strict_hi else (v <= F.lit(hi)))
    return v.isNull() | ~ok


def row_offence(rule: Rule, c: Column, dtype: DataType) -> Column:
    """Boolean that is true when a value offends ``rule``; never NULL.

    NULL offends only the not-null rule. NaN is not NULL and compares above
    every number. A rule that judges text runs on the value's text form when
    the column is not a string. Uniqueness needs a count per value and is
    evaluated by :mod:`loadgate.operators.quality` instead.
    """
    name = rule.rule_name
    if name == NOT_NULL:
        return c.isNull()
    if name == "check_values_to_be_in_set":
        if isinstance(dtype, NumericType):
            fails = ~F.coalesce(c.isin(_members(rule.value_set or (), dtype)), F.lit(False))
        else:
            fails = ~_text(c, dtype).isin([F.lit(str(v)) for v in rule.value_set or ()])
    elif name == "check_value_lengths_to_equal":
        fails = F.length(_text(c, dtype)) != F.lit(rule.value)
    elif name == "check_value_lengths_to_be_between":
        fails = _range_fails(F.length(_text(c, dtype)), rule.min_value, rule.max_value)
    elif name == "check_values_to_be_between":
        fails = _in_range(rule, c, dtype)
    elif name == "check_values_to_be_greater_than":
        fails = _in_range(replace(rule, max_value=None), c, dtype, strict_lo=True)
    elif name == "check_values_to_be_greater_than_or_equal_to":
        fails = _in_range(replace(rule, max_value=None), c, dtype)
    elif name == "check_values_to_be_less_than":
        fails = _in_range(replace(rule, min_value=None), c, dtype, strict_hi=True)
    elif name == "check_values_to_be_less_than_or_equal_to":
        fails = _in_range(replace(rule, min_value=None), c, dtype)
    elif name == "check_values_to_be_dateutil_parseable":
        fails = ~date_parseable(_text(c, dtype), rule.month_names)
    elif name == "check_values_to_be_json_parseable":
        fails = ~json_parseable(_text(c, dtype))
    elif name == "check_values_to_match_regex":
        fails = ~_text(c, dtype).rlike(rule.regex)
    elif name == "check_values_to_not_match_regex":
        fails = _text(c, dtype).rlike(rule.regex)
    elif name == "check_values_to_match_strftime_format":
        fails = ~strftime_matches(_text(c, dtype), rule.format)
    else:
        raise ValueError(f"{name} is not a per-value rule")
    return F.coalesce(c.isNotNull() & fails, F.lit(False))


def type_name(dtype: DataType) -> str:
    """Spark type class name, such as ``LongType`` or ``TimestampNTZType``."""
    return type(dtype).__name__
