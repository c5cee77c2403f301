"""Column expressions that read dates, times and JSON out of text.

Everything here except :func:`json_parseable` compiles to JVM expressions, so it
stays inside whole-stage code generation. Numbers captured by a regular
expression are converted with ``try_cast`` so that malformed text yields NULL
instead of failing the query under ANSI mode.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

# y-m-d with one- or two-digit month and day, as the start of the text.
_DATE_PREFIX = r"^\d{4}-\d{1,2}-\d{1,2}(?:[T ]|\z)"
# y-m-d, 'T' or space, h:m:s and an optional fraction, as the whole text.
# Patterns end in \z: Java's $ would also accept a trailing line break.
_TIMESTAMP_TEXT = r"^\d{4}-\d{1,2}-\d{1,2}[T ]\d{1,2}:\d{1,2}:\d{1,2}(?:\.\d+)?\z"
_TIMESTAMP_TEXT_6 = r"^\d{4}-\d{1,2}-\d{1,2}[T ]\d{1,2}:\d{1,2}:\d{1,2}(?:\.\d{1,6})?\z"

# How the text is read: a regular expression checks the shape once, then the
# runs of digits are split out once and picked by position. This keeps each
# parser to two passes over the text, however many fields it has.


def _digit_runs(c: Column) -> Column:
    return F.split(c, r"[^0-9]+")


def _field(runs: Column, position: int) -> Column:
    return F.try_element_at(runs, F.lit(position)).try_cast("int")


def _once(value: Column, use) -> Column:
    """Pass ``value`` to ``use``, which may name it often without repeating its work or its generated code."""
    return F.transform(F.array(value), use)[0]


def _valid_ymd(y: Column, m: Column, d: Column) -> Column:
    """True when (y, m, d) names a real calendar date."""
    return F.try_make_timestamp_ntz(y, m, d, F.lit(0), F.lit(0), F.lit(0)).isNotNull()


def date_from_text(c: Column) -> Column:
    """The date that ``c`` starts with, when it is a real ``yyyy-m-d`` date
    followed by nothing, ``T`` or a space; otherwise NULL."""
    runs = _digit_runs(c)
    ts = F.try_make_timestamp_ntz(_field(runs, 1), _field(runs, 2), _field(runs, 3), F.lit(0), F.lit(0), F.lit(0))
    return F.when(c.rlike(_DATE_PREFIX), F.to_date(ts))


def _clock(c: Column, max_fraction_digits: int | None):
    """Shape check, fields and seconds (decimal(8,6)) of a timestamp text.

    make_timestamp rolls 60 seconds into the next minute, which a reading must
    not do, so hours, minutes and seconds are range-checked here. Fractions
    beyond microseconds are truncated unless ``max_fraction_digits`` limits
    their length.
    """
    pattern = _TIMESTAMP_TEXT_6 if max_fraction_digits == 6 else _TIMESTAMP_TEXT
    runs = _digit_runs(c)
    y, mo, d, h, mi, sec = (_field(runs, i) for i in range(1, 7))
    frac = F.coalesce(F.try_element_at(runs, F.lit(7)), F.lit(""))
    seconds = F.concat(F.try_element_at(runs, F.lit(6)), F.lit("."), F.rpad(frac, 6, "0")).try_cast("decimal(8,6)")
    ok = c.rlike(pattern) & (h <= 23) & (mi <= 59) & (sec <= 59)
    return ok, y, mo, d, h, mi, seconds


def timestamp_from_text(c: Column, max_fraction_digits: int | None = 6) -> Column:
    """Read ``yyyy-m-d[T| ]h:m:s[.fraction]`` as a UTC instant (TimestampType).

    Anything else, impossible dates and out-of-range times included, is NULL.
    """
    ok, y, mo, d, h, mi, seconds = _clock(c, max_fraction_digits)
    return F.when(ok, F.try_make_timestamp(y, mo, d, h, mi, seconds, F.lit("UTC")))


def timestamp_ntz_from_text(c: Column, max_fraction_digits: int | None = None) -> Column:
    """Read ``yyyy-m-d[T| ]h:m:s[.fraction]`` as a wall-clock TimestampNTZType."""
    ok, y, mo, d, h, mi, seconds = _clock(c, max_fraction_digits)
    return F.when(ok, F.try_make_timestamp_ntz(y, mo, d, h, mi, seconds))


# Written forms accepted by the date-parseable rule: y-m-d, yyyymmdd and d/m/y,
# each optionally followed by 'T' or a space and h:m or h:m:s[.fraction]. Each
# form is first rewritten to y-m-d with the same tail, then checked once.
_TIME_TAIL = r"((?:[T ]\d{1,2}:\d{1,2}(?::\d{1,2}(?:\.\d+)?)?)?)\z"
_DATE_REWRITES = (
    (r"^(\d{4})(\d{2})(\d{2})" + _TIME_TAIL, "$1-$2-$3$4"),
    (r"^(\d{1,2})/(\d{1,2})/(\d{4})" + _TIME_TAIL, "$3-$2-$1$4"),
)
_NORMAL_DATE = r"^\d{4}-\d{1,2}-\d{1,2}" + _TIME_TAIL


MONTHS = ("January", "February", "March", "April", "May", "June", "July", "August", "September", "October",
          "November", "December")
_SHORT_MONTHS = "|".join(m[:3] for m in MONTHS)
_MONTH = "(" + "|".join(f"{m[:3]}(?:{m[3:]})?" for m in MONTHS if m != "May") + "|May)"


def _month_number(name: Column) -> Column:
    """1 to 12 for an English month name or its first three letters, in either case."""
    initials = F.lit("".join(m[:3] for m in MONTHS).lower())
    return F.floor((F.position(F.lower(F.substring(name, 1, 3)), initials) + 2) / 3).cast("int")


# Written forms with names: the month after or before the day, then the year and any time.
_NAMED_DATES = (
    (r"(?i)^(\d{1,2}) " + _MONTH + r",? (\d{4})(.*)\z", 3, 2, 1),
    (r"(?i)^" + _MONTH + r" (\d{1,2}),? (\d{4})(.*)\z", 3, 1, 2),
)
_OFFSET_AFTER_TIME = r"(:\d{1,2}(?:\.\d+)?) ?(?:Z|UTC|[+-](?:[01]\d|2[0-3]):?[0-5]\d)\z"
_TWELVE_HOUR_TIME = r"(?i)([T ])(0?[1-9]|1[0-2])(:\d{1,2}(?::\d{1,2}(?:\.\d+)?)?) ?[AP]M\z"


def _without_names(t: Column) -> Column:
    """Rewrite month names, 12-hour clocks and zone offsets to plain digits, for checking only."""
    t = F.regexp_replace(t, _OFFSET_AFTER_TIME, "$1")
    t = F.regexp_replace(t, _TWELVE_HOUR_TIME, "$1$2$3")

    def plain(t: Column) -> Column:
        text = t
        for pattern, year, month, day in _NAMED_DATES:
            part = lambda i, p=pattern: F.regexp_extract(t, p, i)
            text = F.when(t.rlike(pattern), F.concat(
                part(year), F.lit("-"), _month_number(part(month)).cast("string"), F.lit("-"), part(day), part(4))).otherwise(text)
        return text

    return _once(t, plain)


def _real_date(t: Column, runs: Column) -> Column:
    """Whether ``t``, with its runs of digits, is a y-m-d date that exists, with any time."""
    y, m, d, h, mi, sec = (_field(runs, i) for i in range(1, 7))
    time_ok = (
        F.coalesce(h, F.lit(0)).between(0, 23)
        & F.coalesce(mi, F.lit(0)).between(0, 59)
        & F.coalesce(sec, F.lit(0)).between(0, 59)
    )
    return t.rlike(_NORMAL_DATE) & _valid_ymd(y, m, d) & time_ok


def date_parseable(c: Column, month_names: bool = False) -> Column:
    """True when the trimmed text is a real date (and time) in a common written
    form; NULL stays NULL. Empty text is not a date. With ``month_names``, forms
    such as ``5 Mar 2026``, ``March 5, 2026 02:07 PM`` and times with a zone
    offset count too."""
    t = F.trim(c)
    if month_names:
        t = _without_names(t)
    for pattern, replacement in _DATE_REWRITES:
        t = F.regexp_replace(t, pattern, replacement)
    if month_names:
        ok = _once(t, lambda text: _once(_digit_runs(text), lambda runs: _real_date(text, runs)))
    else:
        ok = _real_date(t, _digit_runs(t))
    return F.when(c.isNotNull(), F.coalesce(ok, F.lit(False)))


# strftime directives understood by strftime_matches, with the text each accepts. Names are English, in either case.
_TEXT_ROLES = ("month_name", "weekday", "half_day", "offset")
_STRFTIME_DIRECTIVES = {
    "Y": (r"(\d{4})", "year"),
    "m": (r"(\d{1,2})", "month"),
    "d": (r"(\d{1,2})", "day"),
    "H": (r"(\d{1,2})", "hour"),
    "M": (r"(\d{1,2})", "minute"),
    "S": (r"(\d{1,2})", "second"),
    "f": (r"(\d{1,6})", "fraction"),
    "y": (r"(\d{2})", "year2"),
    "j": (r"(\d{1,3})", "yearday"),
    "I": (r"(\d{1,2})", "hour12"),
    "b": (f"((?i:{_SHORT_MONTHS}))", "month_name"),
    "B": (f"((?i:{'|'.join(MONTHS)}))", "month_name"),
    "a": ("((?i:Mon|Tue|Wed|Thu|Fri|Sat|Sun))", "weekday"),
    "A": ("((?i:Monday|Tuesday|Wednesday|Thursday|Friday|Saturday|Sunday))", "weekday"),
    "p": ("((?i:AM|PM))", "half_day"),
    "z": (r"(Z|[+-](?:[01]\d|2[0-3]):?[0-5]\d(?::?[0-5]\d(?:\.\d{1,6})?)?)", "offset"),
}


def strftime_regex(fmt: str) -> tuple[str, list[str]]:
    """Translate a strftime format into a whole-text regex and its group roles."""
    out, roles, i = ["^"], [], 0
    while i < len(fmt):
        ch = fmt[i]
        if ch == "%" and i + 1 < len(fmt):
            code = fmt[i + 1]
            i += 2
            if code == "%":
                out.append("%")
                continue
            if code not in _STRFTIME_DIRECTIVES:
                raise ValueError(f"unsupported strftime directive %{code} in {fmt!r}")
            rx, role = _STRFTIME_DIRECTIVES[code]
            out.append(rx)
            roles.append(role)
        else:
            out.append(re.escape(ch))
            i += 1
    out.append(r"\z")
    return "".join(out), roles


def _separated(fmt: str) -> bool:
    """True when a non-digit literal stands between every two directives and
    before the first, so the digit runs of a matching text are its fields."""
    pieces = re.split(r"%[A-Za-z]", fmt)
    return all(p and not any(ch.isdigit() for ch in p) for p in pieces[1:-1]) and not (
        any(ch.isdigit() for ch in pieces[0]))


def strftime_matches(c: Column, fmt: str) -> Column:
    """True when the whole text matches ``fmt`` and names a real date and time."""
    pattern, roles = strftime_regex(fmt)
    if _separated(fmt) and not set(roles) & set(_TEXT_ROLES):
        runs = _digit_runs(F.regexp_replace(c, r"^[^0-9]+", ""))
        g = {role: _field(runs, i + 1) for i, role in enumerate(roles)}
    else:
        g = {role: F.regexp_extract(c, pattern, i + 1).try_cast("int") for i, role in enumerate(roles)}
    if "month_name" in g:
        g["month"] = _month_number(F.regexp_extract(c, pattern, roles.index("month_name") + 1))
    year = g.get("year")
    if year is None and "year2" in g:
        year = F.when(g["year2"] < 69, g["year2"] + 2000).otherwise(g["year2"] + 1900)
    ok = c.rlike(pattern)
    if "yearday" in g:
        ok = ok & g["yearday"].between(1, 366)
    if "hour12" in g:
        ok = ok & g["hour12"].between(1, 12)
    ok = ok & _valid_ymd(
        year if year is not None else F.lit(1900),
        g.get("month", F.lit(1)),
        g.get("day", F.lit(1)),
    )
    for role, top in (("hour", 23), ("minute", 59), ("second", 59)):
        if role in g:
            ok = ok & (g[role] <= top)
    return F.when(c.isNotNull(), F.coalesce(ok, F.lit(False)))


def _is_json(text: str) -> bool:
    try:
        json.loads(text, parse_int=str)  # long integers stay text
    except (ValueError, RecursionError):
        return False
    return True


@F.pandas_udf(BooleanType())
def _json_ok(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: None if t is None else _is_json(t)).astype("boolean")


def json_parseable(c: Column) -> Column:
    """True when the text is exactly one JSON value (RFC 8259) with optional
    surrounding white space; duplicate keys and NaN/Infinity are accepted.

    Spark's own JSON parsers either accept trailing text or reject duplicate
    keys, so this check runs Python's ``json`` decoder in an Arrow-batched
    pandas UDF; only non-null values are sent to Python.
    """
    return F.when(c.isNotNull(), _json_ok(c))
