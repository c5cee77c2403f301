"""Quality rules with a ledger: every rule is evaluated once, policies read its bits.

The ledger holds, per document, the measurements and one integer whose bit i is
set when rule i fails. A policy is a set of rules; applying it, changing it or
asking what each of its rules contributes only reads the integers.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadgate.llm.common import SPACE, WORD_CHARACTER, bound, whole_text
from loadgate.plans.tables import table


@dataclass(frozen=True)
class Rule:
    """A named condition on the struct of measurements that a bad document meets."""

    name: str
    fails: Callable[[Column], Column]


#: Bit i of the ledger belongs to rule i: append new rules, never reorder them.
RULES = (
    Rule("too_few_words", lambda m: m["n_words"] < 50),
    Rule("repeated_phrases", lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"]),
    Rule("many_symbols", lambda m: 10 * m["n_symbols"] > m["n_words"]),
    Rule("repeated_lines", lambda m: 2 * m["n_dup_lines"] > m["n_lines"]),
    Rule("word_length", lambda m: (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 15 * m["n_words"])),
    Rule("mostly_capitals", lambda m: 10 * m["n_capitals"] > 4 * m["word_chars"]),
)

#: The rules of each policy version. Published versions stay as they are.
POLICIES = {
    "base": ("too_few_words", "repeated_phrases"),
    "v1": tuple(r.name for r in RULES),
}


def policy_mask(policy: str, rules: tuple[Rule, ...] = RULES) -> int:
    """The bits of the rules that a policy applies."""
    return sum(1 << i for i, r in enumerate(rules) if r.name in POLICIES[policy])


def _repeated_words(words: Column) -> Column:
    """Number of words inside three-word windows that occur at least twice in the text.

    Windows are compared by 64-bit hash: sorted by hash, a repeated window is
    equal to a neighbour.
    """
    windows = F.slice(
        F.transform(words, lambda w, i: F.struct(
            F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i"))),
        1, F.greatest(F.size(words) - 2, F.lit(0)))

    def covered(s: Column) -> Column:
        repeated = F.filter(s, lambda e, j: (F.get(s, j - 1)["h"] == e["h"]) | (F.get(s, j + 1)["h"] == e["h"]))
        return F.size(F.array_distinct(F.flatten(
            F.transform(repeated, lambda e: F.array(e["i"], e["i"] + 1, e["i"] + 2)))))

    return bound(F.sort_array(windows), covered)


def measurements(text: Column) -> Column:
    """Struct of counts over one whole text; words are runs of characters other than white space."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_CHARACTER))
    words = F.array_remove(F.split(text, SPACE + "+"), "")
    of_lines = bound(lines, lambda x: F.struct(
        F.size(x).cast("long").alias("n"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("dup")))
    of_words = bound(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n"), F.length(F.concat_ws("", w)).cast("long").alias("chars"),
        _repeated_words(w).cast("long").alias("repeat")))
    counted = F.struct(
        of_words.alias("w"), of_lines.alias("l"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("symbols"),
        (F.length(text) - F.length(F.regexp_replace(text, r"\p{Lu}+", ""))).cast("long").alias("capitals"))
    return bound(counted, lambda c: F.struct(
        c["w"]["n"].alias("n_words"), c["w"]["chars"].alias("word_chars"), c["symbols"].alias("n_symbols"),
        c["l"]["dup"].alias("n_dup_lines"), c["w"]["repeat"].alias("n_repeat_words"), c["l"]["n"].alias("n_lines"),
        c["capitals"].alias("n_capitals")))


def failed_bits(measured: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """The integer whose bit i is set when rule i fails on a struct of measurements."""
    bits = F.lit(0).cast("long")
    for i, rule in enumerate(rules):
        bits = bits.bitwiseOR(F.when(rule.fails(measured), F.lit(1 << i).cast("long")).otherwise(F.lit(0).cast("long")))
    return bits


def ledger(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_column: str = "doc_id",
           text_column: str = "text") -> DataFrame:
    """One row per input row: id, measurements and ``failed_rules``, the bits of the failed rules.

    A null text counts as empty: all counts are zero and it fails ``too_few_words``.
    Repeated rows and null ids get a row each; an empty table gives an empty
    ledger. Other input columns are left out, so their names cannot clash.
    """
    entry = bound(measurements(whole_text(text_column)), lambda m: F.struct(
        m.alias("m"), failed_bits(m, rules).alias("failed_rules")))
    return docs.select(F.col(id_column), entry.alias("entry")).select(id_column, "entry.m.*", "entry.failed_rules")


def passes(policy: str, failed_rules: str = "failed_rules") -> Column:
    """Whether a ledger row passes every rule of the policy."""
    return F.col(failed_rules).bitwiseAND(F.lit(policy_mask(policy)).cast("long")) == 0


def ablation(entries: DataFrame, policy: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """What each rule of a policy contributes: documents it fails, and documents that only it rejects.

    The ledger is first counted by its bits under the policy, at most one row
    per combination of rules, so the work after that does not grow with the data.
    An empty ledger gives zero counts for every rule.
    """
    patterns = entries.groupBy(F.col("failed_rules").bitwiseAND(F.lit(policy_mask(policy)).cast("long")).alias("bits")).count()
    named = [(i, r.name) for i, r in enumerate(rules) if r.name in POLICIES[policy]]
    sums = [F.struct(
        F.lit(name).alias("rule"),
        F.coalesce(F.sum(F.when(F.col("bits").bitwiseAND(F.lit(1 << i).cast("long")) != 0, F.col("count"))), F.lit(0)).alias("failed"),
        F.coalesce(F.sum(F.when(F.col("bits") == 1 << i, F.col("count"))), F.lit(0)).alias("rejected_alone"))
        for i, name in named]
    return patterns.agg(F.array(*sums).alias("r")).select(F.inline("r"))


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger of all documents with the verdicts of the base rules and of the current policy."""
    entries = ledger(table(spark, data_dir, "documents"))
    return entries.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("base")).alias("base_failed"), passes("v1").alias("kept"), "n_lines", "n_capitals", "failed_rules")


def drop_rejected(docs: DataFrame, policy: str = "v1") -> DataFrame:
    """The documents that pass the policy, with their columns unchanged."""
    bits = bound(measurements(whole_text()), lambda m: failed_bits(m))
    return docs.filter(bits.bitwiseAND(F.lit(policy_mask(policy)).cast("long")) == 0)
