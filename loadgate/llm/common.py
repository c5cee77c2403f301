"""Shared steps of the corpus operators: stored intermediates, row identity and positions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadgate.session import new_run_dir

#: White space that separates words: the space and the control characters tab to carriage return.
SPACE = r"[\x20\x09-\x0D]"
WORD_CHARACTER = r"[^\x20\x09-\x0D]"

_ID, _KEY = "__row_id_text", "__row_text_key"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table below the shared work folder and read it back, so that later steps do not repeat its work.

    Unlike a cached table it survives the loss of executors.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bound(value: Column, use) -> Column:
    """Evaluate ``value`` once per row and pass it to ``use``.

    An expression named twice may be computed twice, or once per array element
    inside a lambda; a lambda's own argument is computed once.
    """
    return F.transform(F.array(value), use)[0]


def running_sums(values: Column, block: int = 128) -> Column:
    """The sums of the first 1, 2, ... elements of an array of ints.

    Each append copies the array so far. So sums are built within blocks, which
    are then shifted by the sums of the blocks before, and a text with a million
    lines takes no longer per line than a short one.
    """
    def sums(array: Column) -> Column:
        return F.aggregate(array, F.array().cast("array<int>"), lambda done, n: F.concat(
            done, F.array(F.coalesce(F.get(done, F.size(done) - 1), F.lit(0)) + n)))

    def shifted(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda b: F.coalesce(F.get(b, F.size(b) - 1), F.lit(0)))
        return bound(sums(totals), lambda before: F.flatten(F.transform(blocks, lambda b, i: bound(
            F.coalesce(F.get(before, i - 1), F.lit(0)), lambda shift: F.transform(b, lambda n: n + shift)))))

    def in_blocks(array: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(array), F.lit(1)), F.lit(block))
        return F.transform(starts, lambda start: sums(F.slice(array, start, F.lit(block))))

    return bound(values, lambda array: bound(in_blocks(array), shifted))


def whole_text(column: str = "text") -> Column:
    """The text, with null as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def row_identity(id_column: str = "doc_id", text_column: str = "text") -> list[Column]:
    """Two non-null columns that tell documents apart even where ids repeat or are null."""
    return [F.coalesce(F.col(id_column).cast("string"), F.lit("")).alias(_ID),
            F.xxhash64(whole_text(text_column)).alias(_KEY)]


def keep_documents(docs: DataFrame, chosen: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents named by ``chosen`` (columns of :func:`row_identity`), one row each.

    Rows that repeat both id and text are one document. Columns and their order stay.
    """
    identity = row_identity(id_column, text_column)
    marked = docs.select("*", *identity)
    return marked.join(chosen.select(_ID, _KEY), [_ID, _KEY], "left_semi").dropDuplicates([_ID, _KEY]).select(
        *[marked[c] for c in docs.columns])


def chosen_rows(df: DataFrame) -> DataFrame:
    """Only the identity columns."""
    return df.select(_ID, _KEY)


def first_row(id_column: str = "doc_id") -> Column:
    """Aggregate: the row with the smallest id of a group, null ids last, as a struct (no_id, id, id_text, text_key)."""
    return F.min(F.struct(F.col(id_column).isNull().alias("no_id"), F.col(id_column).alias("id"),
                          F.col(_ID).alias(_ID), F.col(_KEY).alias(_KEY)))


def is_row(first: str) -> Column:
    """Whether a row is the one that :func:`first_row` chose into column ``first``."""
    return (F.col(f"{first}.{_ID}") == F.col(_ID)) & (F.col(f"{first}.{_KEY}") == F.col(_KEY))


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, share: int = 1000) -> DataFrame:
    """Join each row with its group. ``groups`` has each ``key`` once, never null, and in ``size`` the group's rows.

    A group of more than one in ``share`` rows would fill one task of a shuffled
    join. There are fewer than ``share`` such groups, so they are broadcast and
    their rows stay where they are. Both tables are read twice and should be
    stored. Column ``size`` is kept.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    large = F.col(size) * share > total
    hot = F.broadcast(groups.filter(large))
    others = rows.join(F.broadcast(groups.filter(large).select(key)), key, "left_anti")
    return rows.join(hot, key).unionByName(others.join(groups.filter(~large), key))


def numbered(df: DataFrame, key: str, order: list[str], name: str, parts: int = 256) -> DataFrame:
    """Add gapless positions from 0 within each ``key``, without sorting a whole key in one task.

    Rows are dealt by hash into ``parts`` parts per key, numbered within each,
    and shifted by the sizes of the parts before. ``key`` must have few distinct
    values: keys times parts is the size of the table that is broadcast. ``df``
    is read twice, so it should be a stored table.
    """
    part, within = "__part", "__within"
    dealt = df.withColumn(part, F.pmod(F.xxhash64(*order), F.lit(parts)))
    before = Window.partitionBy(key).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    shifts = dealt.groupBy(key, part).count().select(
        key, part, F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__shift"))
    rows = dealt.withColumn(within, F.row_number().over(Window.partitionBy(key, part).orderBy(*order)) - 1)
    return rows.join(F.broadcast(shifts), [key, part]).withColumn(name, F.col(within) + F.col("__shift")).drop(
        part, within, "__shift")
