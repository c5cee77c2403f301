"""Evaluate a rule suite on a table and derive reports and quarantine.

Every rule that judges values one at a time becomes one boolean column of a
single projection, so adding such rules adds neither a scan nor a shuffle.
Uniqueness needs a count per value: the values seen more than once are counted
map-side first. The report takes a uniqueness rule's offenders straight from
those counts; only the row splits (bad rows, quarantine entries, good rows)
join them back to the rows. The
report is one aggregate over the flags; offending values are exploded, counted
per (rule, value) and the first 20 per rule kept with a group limit that runs
before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, StringType

from loadgate.functions.text import value_text
from loadgate.operators.rules import (
    DISTINCT_COUNT,
    NOT_NULL,
    UNIQUE,
    Rule,
    row_offence,
    type_name,
)
from loadgate.operators.shape import quoted, resolve_column

PASSED = "PASSED"
FAILED = "FAILED"
SAMPLE_VALUES = 20

REPORT_COLUMNS = [
    "rule_id", "column", "rule_name", "dimension", "status", "expectation_type",
    "unexpected_count", "element_count", "unexpected_percent", "percent",
    "unexpected_values", "observed_value",
]


def _flag(rule_id: int) -> str:
    return f"__lg_flag_{rule_id}"


class SuiteRun:
    """One evaluation of ``rules`` over ``df``.

    ``by`` scopes the evaluation: with ``by=["batch_id"]`` uniqueness and the
    distinct-value count look only inside each batch and reports get one row
    per (batch, rule). Results are lazy DataFrames. For a bounded input that
    feeds several sinks (a streaming micro-batch), :meth:`persist` keeps the
    flags for the duration of the run; large tables are better read twice.
    """

    def __init__(self, df: DataFrame, rules: Sequence[Rule], by: Sequence[str] = ()):
        self.df = df
        self.rules = list(rules)
        self.by = list(by)
        self.columns = list(df.columns)
        self._resolved = {r.rule_id: resolve_column(df, r.column) for r in self.rules}
        self._flagged: DataFrame | None = None
        self._repeated: dict[int, DataFrame] = {}
        self._persisted = False

    # -- columns -------------------------------------------------------------
    def column_of(self, rule: Rule) -> tuple[Column, DataType]:
        found = self._resolved[rule.rule_id]
        if found is None:
            # a configured column absent from the data is all NULL
            return F.lit(None).cast("string"), StringType()
        return found

    @property
    def row_rules(self) -> list[Rule]:
        return [r for r in self.rules if r.is_row_rule]

    # -- flags ---------------------------------------------------------------
    def repeated(self, rule: Rule) -> DataFrame:
        """Values of a uniqueness rule's column seen more than once in their
        scope, with their row counts (``__lg_n``). Counted map-side first, so
        a value held by a third of all rows costs one record per task."""
        if rule.rule_id not in self._repeated:
            c, _ = self.column_of(rule)
            key = f"__lg_key_{rule.rule_id}"
            self._repeated[rule.rule_id] = (
                self.df.select(*[F.col(quoted(b)) for b in self.by], c.alias(key))
                .where(F.col(key).isNotNull())
                .groupBy(*self.by, key)
                .agg(F.count(F.lit(1)).alias("__lg_n"))
                .where(F.col("__lg_n") > 1)
            )
        return self._repeated[rule.rule_id]

    def _value_flags(self) -> DataFrame:
        """The input with a flag per rule that judges each value alone (every
        row rule except uniqueness): one projection, no shuffle."""
        flags = []
        for r in self.row_rules:
            if r.rule_name != UNIQUE:
                c, dtype = self.column_of(r)
                flags.append(row_offence(r, c, dtype).alias(_flag(r.rule_id)))
        return self.df.select(*[F.col(quoted(c)) for c in self.columns], *flags)

    @property
    def flagged(self) -> DataFrame:
        """The input with one never-NULL boolean column per row rule."""
        if self._flagged is None:
            self._flagged = self._build_flags()
        return self._flagged

    def _build_flags(self) -> DataFrame:
        """Per-row flags including uniqueness, for splitting rows. Repeated values
        are joined back; adaptive execution picks the join and splits skewed
        partitions."""
        base = self.df
        dup_cols = {}
        for r in self.rules:
            if r.rule_name != UNIQUE:
                continue
            c, _ = self.column_of(r)
            key, dup = f"__lg_key_{r.rule_id}", f"__lg_dup_{r.rule_id}"
            base = base.withColumn(key, c)
            repeated = self.repeated(r).select(*self.by, key, F.lit(True).alias(dup))
            base = base.join(repeated, on=[*self.by, key], how="left")
            dup_cols[r.rule_id] = dup
        flags = []
        for r in self.row_rules:
            if r.rule_name == UNIQUE:
                f = F.coalesce(F.col(dup_cols[r.rule_id]), F.lit(False))
            else:
                c, dtype = self.column_of(r)
                f = row_offence(r, c, dtype)
            flags.append(f.alias(_flag(r.rule_id)))
        return base.select(*[F.col(quoted(c)) for c in self.columns], *flags)

    def any_failed(self) -> Column:
        flags = [F.col(_flag(r.rule_id)) for r in self.row_rules]
        return reduce(lambda a, b: a | b, flags) if flags else F.lit(False)

    def failed_count(self) -> Column:
        flags = [F.col(_flag(r.rule_id)).cast("int") for r in self.row_rules]
        return reduce(lambda a, b: a + b, flags) if flags else F.lit(0)

    def persist(self, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> SuiteRun:
        """Keep the flags for several sinks; lost blocks are recomputed."""
        self.flagged.persist(level)
        self._persisted = True
        return self

    def unpersist(self) -> None:
        if self._persisted:
            self.flagged.unpersist()
            self._persisted = False

    # -- verdicts ------------------------------------------------------------
    def rule_rows(self) -> DataFrame:
        """One row per (scope, rule) with counts, percents and status.

        Rules judged value by value are counted in one aggregate over one
        projection. A uniqueness rule's offenders are the rows of its
        repeated values, so its count is summed from :meth:`repeated` and
        needs no join back to the rows.
        """
        f = self._value_flags()
        aggs = [F.count(F.lit(1)).alias("__lg_rows")]
        for r in self.rules:
            c, _ = self.column_of(r)
            if r.is_row_rule:
                if r.rule_name != UNIQUE:
                    aggs.append(F.count_if(F.col(_flag(r.rule_id))).alias(f"__lg_u{r.rule_id}"))
                aggs.append(F.count(c).alias(f"__lg_nn{r.rule_id}"))
            elif r.rule_name == DISTINCT_COUNT:
                aggs.append(F.count_distinct(c).alias(f"__lg_d{r.rule_id}"))
        counts = f.groupBy(*self.by).agg(*aggs)
        uniques = [r for r in self.rules if r.rule_name == UNIQUE]
        if uniques:
            # per-scope sums of repeated values, combined with the other counts
            # by a union and a re-aggregate over a handful of rows (no join)
            parts = [counts] + [
                self.repeated(r).groupBy(*self.by).agg(F.sum("__lg_n").cast("bigint").alias(f"__lg_u{r.rule_id}"))
                for r in uniques
            ]
            merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
            value_cols = [c for c in merged.columns if c not in self.by]
            unique_cols = {f"__lg_u{r.rule_id}" for r in uniques}
            counts = merged.groupBy(*self.by).agg(*[
                (F.coalesce(F.max(c), F.lit(0)).cast("bigint") if c in unique_cols else F.max(c)).alias(c)
                for c in value_cols
            ])
        entries = []
        for r in self.rules:
            unexpected, judged, observed = F.lit(None), F.lit(None), F.lit(None)
            if r.is_row_rule:
                unexpected = F.col(f"__lg_u{r.rule_id}")
                judged = F.col("__lg_rows" if r.rule_name == NOT_NULL else f"__lg_nn{r.rule_id}")
                ok = unexpected == 0
            elif r.rule_name == DISTINCT_COUNT:
                observed, ok = F.col(f"__lg_d{r.rule_id}"), F.lit(True)
                if r.min_value is not None:
                    ok = ok & (observed >= F.lit(r.min_value))
                if r.max_value is not None:
                    ok = ok & (observed <= F.lit(r.max_value))
            else:  # column type
                found = self._resolved[r.rule_id]
                name = type_name(found[1]) if found is not None else None
                observed, ok = F.lit(name), F.lit(name == r.type)
            entries.append(F.struct(
                F.lit(r.rule_id).alias("rule_id"),
                F.lit(r.column).alias("column"),
                F.lit(r.rule_name).alias("rule_name"),
                F.lit(r.dimension).cast("string").alias("dimension"),
                F.lit(r.expectation_type).alias("expectation_type"),
                F.lit(r.is_row_rule).alias("__lg_row_rule"),
                ok.alias("__lg_ok"),
                unexpected.cast("bigint").alias("unexpected_count"),
                judged.cast("bigint").alias("__lg_judged"),
                observed.cast("string").alias("observed_value"),
            ))
        if not entries:
            return counts.select(*self.by).limit(0)
        share = F.when(F.col("__lg_judged") == 0, F.lit(0.0)).otherwise(F.lit(100.0) * F.col("unexpected_count") / F.col("__lg_judged"))
        return counts.select(*self.by, F.col("__lg_rows").alias("element_count"), F.inline(F.array(*entries))).select(
            *self.by, "rule_id", "column", "rule_name", "dimension",
            F.when(F.col("__lg_ok"), F.lit(PASSED)).otherwise(F.lit(FAILED)).alias("status"),
            "expectation_type", "unexpected_count", "element_count",
            share.alias("unexpected_percent"), (F.lit(100.0) - share).alias("percent"),
            "observed_value", "__lg_row_rule",
        )

    def report(self, sample: int = SAMPLE_VALUES) -> DataFrame:
        """The quality report: one row per (scope, rule), with up to ``sample``
        distinct offending values, NULL first, then ascending by code point."""
        keys = [*self.by, "rule_id"]
        values = self.sample_values(sample)
        out = self.rule_rows().join(values, on=keys, how="left")
        unexpected_values = F.when(
            F.col("__lg_row_rule"), F.coalesce(F.col("unexpected_values"), F.array().cast("array<string>"))
        )
        cols = [F.col(c) for c in self.by] + [
            unexpected_values.alias(c) if c == "unexpected_values" else F.col(quoted(c)) for c in REPORT_COLUMNS
        ]
        return out.select(*cols)

    # -- offending values ----------------------------------------------------
    def unexpected_value_counts(self) -> DataFrame:
        """Every offending value of every row rule, as text, with the number of
        rows carrying it. NULL stands for a NULL offender. Uniqueness
        offenders come straight from :meth:`repeated`."""
        entries, parts = [], []
        for r in self.row_rules:
            c, dtype = self.column_of(r)
            is_double = isinstance(dtype, (DoubleType, FloatType))
            if r.rule_name == UNIQUE:
                key = F.col(f"__lg_key_{r.rule_id}")
                parts.append(self.repeated(r).select(
                    *self.by, F.lit(r.rule_id).cast("int").alias("rule_id"),
                    (F.lit(None).cast("string") if is_double else value_text(key, dtype)).alias("t"),
                    (key.cast("double") if is_double else F.lit(None).cast("double")).alias("d"),
                    F.col("__lg_n").alias("offending_rows")))
                continue
            text = F.lit(None).cast("string") if is_double else value_text(c, dtype)
            num = c.cast("double") if is_double else F.lit(None).cast("double")
            entries.append(F.when(F.col(_flag(r.rule_id)), F.struct(
                F.lit(r.rule_id).cast("int").alias("rule_id"), text.alias("t"), num.alias("d"))))
        if entries:
            # A filter on the flags would judge every row twice and take the optimizer seconds; a row without offences explodes to nothing.
            exploded = self._value_flags().select(*self.by, F.explode(F.array_compact(F.array(*entries))).alias("o"))
            parts.insert(0, exploded.groupBy(*self.by, "o.rule_id", "o.t", "o.d").agg(
                F.count(F.lit(1)).alias("offending_rows")))
        if not parts:
            return self.df.select(
                *self.by, F.lit(None).cast("int").alias("rule_id"), F.lit(None).cast("string").alias("value"),
                F.lit(None).cast("bigint").alias("offending_rows")).limit(0)
        grouped = reduce(lambda a, b: a.unionByName(b), parts)
        # doubles are formatted once per distinct value, after the shuffle
        value = F.when(F.col("t").isNotNull(), F.col("t")).otherwise(value_text(F.col("d"), DoubleType()))
        return grouped.select(*self.by, "rule_id", value.alias("value"), "offending_rows")

    def sample_values(self, limit: int = SAMPLE_VALUES) -> DataFrame:
        keys = [*self.by, "rule_id"]
        w = Window.partitionBy(*keys).orderBy(F.col("value").asc_nulls_first())
        top = (
            self.unexpected_value_counts()
            .withColumn("__lg_rn", F.row_number().over(w))
            .where(F.col("__lg_rn") <= limit)
        )
        return top.groupBy(*keys).agg(
            F.transform(
                F.sort_array(F.collect_list(F.struct(F.col("__lg_rn"), F.col("value")))),
                lambda x: x["value"],
            ).alias("unexpected_values")
        )

    def column_names(self) -> Column:
        """Map from rule id to its configured column name."""
        pairs = []
        for r in self.rules:
            pairs += [F.lit(r.rule_id), F.lit(r.column)]
        return F.create_map(*pairs) if pairs else F.create_map().cast("map<int,string>")

    # -- row splits ----------------------------------------------------------
    def bad_rows(self) -> DataFrame:
        """Input rows failing at least one row rule, once per occurrence."""
        return self.flagged.where(self.any_failed()).select(*[F.col(quoted(c)) for c in self.columns])

    def good_rows(self, columns: Sequence[str] | None = None) -> DataFrame:
        """Input rows failing no row rule, projected to ``columns``."""
        keep = list(columns) if columns is not None else self.columns
        return self.flagged.where(~self.any_failed()).select(*[F.col(quoted(c)) for c in keep])

    def tag_errors(self, label: str = "error_desc") -> DataFrame:
        """One quarantine entry per input row and failed row rule, tagged with
        the rule's dimension; table rules give none."""
        tags = [F.when(F.col(_flag(r.rule_id)), F.lit(r.dimension)) for r in self.row_rules]
        if not tags:
            return self.df.select("*", F.lit(None).cast("string").alias(label)).limit(0)
        return self.flagged.where(self.any_failed()).select(
            *[F.col(quoted(c)) for c in self.columns],
            F.explode(F.array_compact(F.array(*tags))).alias(label),
        )

    def replay(self, corrected: Sequence[Rule], label: str = "error_desc", verdict: str = "now_passes") -> DataFrame:
        """The quarantine entries of this suite, each with whether its row passes
        every row rule of a ``corrected`` suite. Both suites are judged on the
        same rows in one pass; a rule that did not change is judged once."""
        known = {replace(r, rule_id=0): r.rule_id for r in self.rules}
        extra, flags = [], []
        for r in corrected:
            if replace(r, rule_id=0) not in known:
                rule_id = max([*known.values(), 0]) + 1
                known[replace(r, rule_id=0)] = rule_id
                extra.append(replace(r, rule_id=rule_id))
            if r.is_row_rule:
                flags.append(F.col(_flag(known[replace(r, rule_id=0)])))
        both = SuiteRun(self.df, [*self.rules, *extra], self.by).flagged
        tags = [F.when(F.col(_flag(r.rule_id)), F.lit(r.dimension)) for r in self.row_rules]
        passes = ~reduce(lambda a, b: a | b, flags, F.lit(False))
        return both.where(self.any_failed()).select(
            *[F.col(quoted(c)) for c in self.columns], F.explode(F.array_compact(F.array(*tags))).alias(label),
            passes.alias(verdict))

    def ablation(self) -> DataFrame:
        """What each row rule contributes: the rows that fail it (``failed``) and
        those that fail no other rule (``failed_only``), over the whole input.

        Only verdicts are shuffled, counted per repeated value; texts are told
        apart by their SHA-256.
        """
        verdicts, keys = [], {}
        for r in self.row_rules:
            c, dtype = self.column_of(r)
            if r.rule_name == UNIQUE:
                keys[r.rule_id] = f"__lg_key_{r.rule_id}"
                verdicts.append((F.sha2(c.cast("binary"), 256) if isinstance(dtype, StringType) else c).alias(keys[r.rule_id]))
            else:
                verdicts.append(row_offence(r, c, dtype).alias(_flag(r.rule_id)))
        rows = self.df.select(*verdicts)
        rows = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("__lg_n"))
        for rule_id, key in keys.items():
            repeated = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.sum("__lg_n").alias("n")).where("n > 1").select(
                key, F.lit(True).alias(_flag(rule_id)))
            rows = rows.join(repeated, key, "left").fillna(False, [_flag(rule_id)])
        alone = self.failed_count() == 1
        counted = rows.agg(*[
            F.struct(*[F.coalesce(F.sum(F.when(which, F.col("__lg_n"))), F.lit(0)).alias(name) for name, which in (
                ("failed", F.col(_flag(r.rule_id))), ("failed_only", F.col(_flag(r.rule_id)) & alone))]).alias(_flag(r.rule_id))
            for r in self.row_rules])
        return counted.select(F.inline(F.array(*[
            F.struct(F.lit(r.rule_id).alias("rule_id"), F.lit(r.column).alias("column"), F.lit(r.rule_name).alias("rule_name"),
                     F.col(f"{_flag(r.rule_id)}.failed"), F.col(f"{_flag(r.rule_id)}.failed_only"))
            for r in self.row_rules])))

    def split_counts(self) -> DataFrame:
        """Input rows, quarantine entries (violations), bad rows and good rows."""
        anyf = self.any_failed()
        return self.flagged.agg(
            F.count(F.lit(1)).alias("input_rows"),
            F.coalesce(F.sum(self.failed_count()), F.lit(0)).cast("bigint").alias("quarantine_entries"),
            F.count_if(anyf).alias("bad_rows"),
            F.count_if(~anyf).alias("good_rows"),
        )

    def verdicts(self) -> DataFrame:
        """Each rule's counts and whether it passed, without offending values."""
        return self.rule_rows().select(
            *self.by, "rule_id", "column", "rule_name", "dimension", "unexpected_count",
            "element_count", (F.col("status") == PASSED).alias("success"),
        )


def failed_rules(report: DataFrame) -> DataFrame:
    """FAILED report rows: rule id, column, offending values and dimension."""
    return report.where(F.col("status") == FAILED).select("rule_id", "column", "unexpected_values", "dimension")


def column_profile(df: DataFrame, columns: Sequence[str], rsd: float = 0.05) -> DataFrame:
    """One row per column: rows, NULLs, NaNs, an approximate distinct count
    (HyperLogLog++, relative standard deviation ``rsd``) and the smallest and
    largest value as text. One aggregate over the table; the sketches are
    merged across tasks, so no value is gathered in one place. A profile
    needs only a rough distinct count, and a 5% sketch is 16 times smaller
    than a 1% one, which matters with one sketch per column."""
    aggs, entries = [F.count(F.lit(1)).alias("__lg_rows")], []
    types = {f.name: f.dataType for f in df.schema.fields}
    for i, name in enumerate(columns):
        c, dtype = F.col(quoted(name)), types[name]
        is_float = isinstance(dtype, (DoubleType, FloatType))
        plain = F.when(~F.isnan(c), c) if is_float else c
        aggs += [
            F.count_if(c.isNull()).alias(f"__lg_null{i}"),
            (F.count_if(F.isnan(c)) if is_float else F.lit(0).cast("bigint")).alias(f"__lg_nan{i}"),
            F.approx_count_distinct(c, rsd).alias(f"__lg_distinct{i}"),
            F.min(plain).alias(f"__lg_min{i}"),
            F.max(plain).alias(f"__lg_max{i}"),
        ]
        entries.append(F.struct(
            F.lit(name).alias("column_name"),
            F.lit(dtype.simpleString()).alias("stored_type"),
            F.col("__lg_rows").alias("rows"),
            F.col(f"__lg_null{i}").alias("nulls"),
            F.col(f"__lg_nan{i}").cast("bigint").alias("nans"),
            F.col(f"__lg_distinct{i}").alias("approx_distinct"),
            value_text(F.col(f"__lg_min{i}"), dtype).alias("min_value"),
            value_text(F.col(f"__lg_max{i}"), dtype).alias("max_value"),
        ))
    return df.agg(*aggs).select(F.inline(F.array(*entries)))
