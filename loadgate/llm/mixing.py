"""Mixing a corpus to target shares by iterative proportional fitting.

Tokens are counted per combination of dimension values, the table of counts is
raked until its margins match the targets, and each document is sampled with
the probability that its combination was given.
"""

from __future__ import annotations

import math
import sys

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadgate.llm.common import SPACE, join_groups, row_identity, stored, whole_text
from loadgate.plans.tables import table

#: Size of the table of all combinations up to which it is raked in memory; larger ones are raked by Spark.
MOST_CELLS = 100_000

#: Share of all tokens that a mix keeps.
KEPT_TOKENS = 0.6

#: What a document is about, by the first pattern found in it; others are "general".
TOPICS = {
    "licensing": r"[Ll]icen[cs]ed under|[Cc]opyright|[Aa]ll rights reserved",
    "code": r"[=:] ?[\"']",
    "contact": r"@[\w-]+\.\w|\+\d",
    "figures": r"\d{4}",
}


def topic(text: Column) -> Column:
    """The topic of a text by :data:`TOPICS`."""
    found = F.when(F.lit(False), "")
    for name, pattern in TOPICS.items():
        found = found.when(text.rlike(pattern), name)
    return found.otherwise("general")


def tempered_shares(tokens: dict[str, float], power: float) -> dict[str, float]:
    """Target shares in proportion to a power of the token counts: below 1, small values gain."""
    raised = {k: v ** power for k, v in tokens.items() if v > 0}
    total = sum(raised.values())
    return {k: v / total for k, v in raised.items()}


def whole_or_level(margin: np.ndarray, share: np.ndarray, total: float) -> np.ndarray:
    """Tokens per value: in all ``total``, in proportion to ``share``, where values that have fewer are kept whole."""
    whole = np.zeros(len(margin), dtype=bool)
    while True:
        rest = share[~whole].sum()
        level = (total - margin[whole].sum()) / rest if rest else 0.0
        more = ~whole & (level * share > margin)
        if not more.any():
            return np.where(whole, margin, level * share)
        whole |= more


def rake(cells: np.ndarray, targets: list[np.ndarray], rounds: int = 500, tolerance: float = 1e-9,
         kept: float | None = None) -> np.ndarray:
    """Factors per cell that bring the margins of ``cells`` to the target shares.

    ``cells`` has one axis per dimension. Targets of values without tokens are
    spread over the rest. With ``kept``, the factors are at most 1 and keep that
    share of all tokens: what is too rare for its target is kept whole, and the
    others make up for it. If the targets contradict each other through empty
    cells, the last round's factors stand.
    """
    def margin(values: np.ndarray, axis: int) -> np.ndarray:
        return values.sum(axis=tuple(a for a in range(cells.ndim) if a != axis))

    margins = [margin(cells, axis) for axis in range(cells.ndim)]
    shares = [np.where(m > 0, target, 0) for m, target in zip(margins, targets)]
    shares = [share / share.sum() if share.sum() else m / max(m.sum(), 1) for m, share in zip(margins, shares)]
    if kept is None:
        most, goals = np.inf, [cells.sum() * share for share in shares]
    else:
        total = min(kept * cells.sum(), *[m[share > 0].sum() for m, share in zip(margins, shares)])
        most, goals = 1.0, [whole_or_level(m, share, total) for m, share in zip(margins, shares)]
    factors = np.where(cells > 0, 1.0, 0.0)
    for _ in range(rounds):
        worst = 0.0
        for axis, goal in enumerate(goals):
            fitted = cells * factors
            now, free = margin(fitted, axis), margin(np.where(factors < most, fitted, 0), axis)
            grows = (goal > now) & (free > 0)  # only cells below the limit can grow
            step = np.divide(np.where(grows, goal - now + free, goal), np.where(grows, free, now),
                             out=np.ones_like(now), where=now > 0)
            worst = max(worst, float(np.abs(step[now > 0] - 1).max(initial=0)))
            factors = np.minimum(most, factors * step.reshape([-1 if a == axis else 1 for a in range(cells.ndim)]))
        if worst < tolerance:
            break
    return factors


def _spark_goals(margins: DataFrame, kept: float) -> DataFrame:
    """Columns ``goal`` and ``kept_goal`` for each value of a dimension with its ``tokens`` and ``share``."""
    tokens, shares, feasible = margins.agg(F.sum("tokens"), F.sum("share"), F.sum(F.expr("if(share > 0, tokens, 0)"))).first()
    if not shares:
        margins, shares, feasible = margins.withColumn("share", F.col("tokens").cast("double")), float(tokens), tokens
    total, level, whole = min(kept * tokens, feasible), 0.0, -1
    while True:
        short = F.lit(level) * F.col("share") > F.col("tokens")
        count, taken, rest = margins.agg(F.count_if(short), F.sum(F.when(short, F.col("tokens")).otherwise(0)),
                                         F.sum(F.when(short, 0.0).otherwise(F.col("share")))).first()
        if count == whole:
            break
        whole, level = count, (total - taken) / rest if rest else sys.float_info.max
    return margins.select(margins.columns[0], (F.col("share") * (tokens / shares)).alias("goal"),
                          F.least(F.col("tokens").cast("double"), F.col("share") * level).alias("kept_goal"))


def rake_table(counts: DataFrame, shares: dict[str, Column], kept: float, broadcast: set[str],
               rounds: int = 100, tolerance: float = 1e-4) -> DataFrame:
    """What :func:`rake` does, for any number of combinations: ``counts`` with ``weight`` and ``probability``.

    ``shares`` has each dimension's column and the target share of a value with
    ``tokens``; those in ``broadcast`` have few values. Each round is written,
    so that the next does not repeat it.
    """
    goals = {key: stored(_spark_goals(stored(counts.groupBy(key).agg(F.sum("tokens").alias("tokens")).withColumn(
        "share", share.cast("double")), "mixing-margins"), kept), "mixing-goals") for key, share in shares.items()}
    cells = counts.select("*", F.lit(1.0).alias("weight"), F.lit(1.0).alias("probability"))
    for _ in range(rounds):
        cells = cells.withColumn("worst", F.lit(0.0))
        for key, goal in goals.items():
            fitted = F.col("tokens") * F.col("probability")
            steps = cells.groupBy(key).agg(
                F.sum(F.col("tokens") * F.col("weight")).alias("all"), F.sum(fitted).alias("now"),
                F.sum(F.when(F.col("probability") < 1, fitted).otherwise(0.0)).alias("free")).join(goal, key).select(
                key, F.when(F.col("all") > 0, F.col("goal") / F.col("all")).otherwise(1.0).alias("step"),
                F.when((F.col("kept_goal") > F.col("now")) & (F.col("free") > 0),
                       (F.col("kept_goal") - F.col("now") + F.col("free")) / F.col("free"))
                .when(F.col("now") > 0, F.col("kept_goal") / F.col("now")).otherwise(1.0).alias("kept_step"))
            cells = cells.join(F.broadcast(steps) if key in broadcast else steps, key).select(
                *counts.columns, (F.col("weight") * F.col("step")).alias("weight"),
                F.least(F.lit(1.0), F.col("probability") * F.col("kept_step")).alias("probability"),
                F.greatest("worst", F.abs(F.col("step") - 1), F.abs(F.col("kept_step") - 1)).alias("worst"))
        cells = stored(cells, "mixing-round")
        if (cells.agg(F.max("worst")).first()[0] or 0.0) < tolerance:
            break
    return cells.drop("worst")


def mixing_weights(docs: DataFrame, dimensions: dict[str, Column], aim: float | dict[str, dict[str, float]] = 0.9,
                   kept: float = KEPT_TOKENS, most_cells: int = MOST_CELLS) -> DataFrame:
    """Each input row with its tokens, its weight and whether it is sampled.

    ``aim`` tempers the present shares of each dimension into targets (a power
    below 1 lets small values gain), or gives target shares per dimension and
    value; values without a given target are then raked as one value. Nulls are
    the value "". If the table of all combinations has more than ``most_cells``
    cells, Spark rakes it and none of it reaches the driver.

    Returns all columns of ``docs`` in ``doc``, the dimension values,
    ``tokens`` (words), ``weight`` (raked over present tokens),
    ``probability`` (raked so that the share ``kept`` of all tokens remains, and
    combinations too rare for their targets are kept whole) and ``sampled``.
    The draw is a hash of id and text: reruns agree, and repeated rows share it.
    Texts without words count as one token. An empty table gives no rows.
    """
    tokens = F.greatest(F.size(F.array_remove(F.split(whole_text(), SPACE + "+"), "")), F.lit(1)).cast("long")
    values = [F.coalesce(c.cast("string"), F.lit("")).alias(name) for name, c in dimensions.items()]
    given = {f"__i{i}": aim[name] if isinstance(aim, dict) else None for i, name in enumerate(dimensions)}
    keys = list(given)

    def label(name: str, own: dict[str, float] | None) -> Column:
        """The value after "=", or "" for all values without a given target."""
        value = F.concat(F.lit("="), F.col(name))
        return value if own is None else F.when(F.col(name).isin(list(own)), value).otherwise("")

    labels = [label(name, own).alias(key) for name, (key, own) in zip(dimensions, given.items())]
    counts = docs.select(*values, tokens.alias("tokens")).select(*labels, "tokens").groupBy(*keys).agg(
        F.sum("tokens").alias("tokens"), F.count("*").alias("__rows"))
    counts = stored(counts, "token-counts")
    given = {key: own if own is None else {"": max(0.0, 1 - sum(own.values())), **{f"={v}": s for v, s in own.items()}}
             for key, own in given.items()}

    draw = F.pmod(F.xxhash64(F.lit("mixing"), *row_identity()), F.lit(1 << 40)) / float(1 << 40)
    rows = docs.select(F.struct(*docs.columns).alias("doc"), *values, tokens.alias("tokens"), draw.alias("__draw")).select("*", *labels)
    sizes = counts.agg(*[F.count_distinct(key).alias(key) for key in keys]).first().asDict()
    if math.prod(sizes.values()) <= most_cells:
        weighted = rows.join(F.broadcast(_raked_in_memory(counts, given, aim, kept)), keys)
    else:
        shares = {key: F.pow("tokens", F.lit(aim)) if own is None else F.coalesce(F.try_element_at(
            F.create_map(*[F.lit(x) for item in own.items() for x in item]), F.col(key)), F.lit(0.0)) for key, own in given.items()}
        few = {key for key, size in sizes.items() if size <= MOST_CELLS}
        weights = rake_table(counts, shares, kept, few).select(F.struct(*keys).alias("__cell"), "__rows", "weight", "probability")
        weighted = join_groups(rows.withColumn("__cell", F.struct(*keys)), weights, "__cell", "__rows")
    return weighted.select("doc", *dimensions, "tokens", "weight", "probability",
                           (F.col("__draw") < F.col("probability")).alias("sampled"))


def _raked_in_memory(counts: DataFrame, given: dict[str, dict[str, float] | None], aim, kept: float) -> DataFrame:
    """The combinations in ``counts`` with ``weight`` and ``probability``."""
    found = counts.select(*given, "tokens").collect()
    own = [sorted({row[axis] for row in found}) for axis in range(len(given))]
    places = [{value: i for i, value in enumerate(values)} for values in own]
    at = [tuple(place[value] for place, value in zip(places, row)) for row in found]
    cells = np.zeros([len(values) for values in own])
    for place, row in zip(at, found):
        cells[place] = row["tokens"]
    targets = []
    for axis, (values, shares) in enumerate(zip(own, given.values())):
        if shares is None:
            margin = cells.sum(axis=tuple(a for a in range(cells.ndim) if a != axis))
            shares = tempered_shares(dict(zip(values, margin)), aim)
        targets.append(np.array([shares[value] for value in values]))
    weights, probabilities = rake(cells, targets), rake(cells, targets, kept=kept)
    return counts.sparkSession.createDataFrame(
        [(*row[:-1], float(weights[place]), float(probabilities[place])) for place, row in zip(at, found)],
        ", ".join(f"{key} string" for key in given) + ", weight double, probability double")


def _dimensions() -> dict[str, Column]:
    return {"source": F.col("source"), "lang": F.col("lang"), "topic": topic(whole_text())}


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with their weights in a mix that evens out sources, languages and topics."""
    weighted = mixing_weights(table(spark, data_dir, "documents"), _dimensions())
    return weighted.select("doc.doc_id", "source", "lang", "topic", "tokens", "weight", "probability", "sampled")


def sample_mix(docs: DataFrame) -> DataFrame:
    """The documents sampled into that mix, columns unchanged."""
    return mixing_weights(docs, _dimensions()).filter("sampled").select("doc.*")
