"""How far the vocabularies of a language's sources diverge, and by which terms.

Each source has a probability for every term of its language, smoothed so that
a term it lacks gets the same small one. Most terms are missing from most
sources. So the matrix of sources and terms is cut into blocks, each seen as a
quadtree: a quadrant without any count is skipped as a whole, for two sources at
once, and its terms are priced by one multiplication. Only leaves that hold a
count of either source are compared one by one.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadgate.llm.common import stored, whole_text
from loadgate.plans.tables import table

#: Terms count for a language when at least so many of its documents have them.
LEAST_DOCUMENTS = 10
#: Terms reported per source.
TOP_TERMS = 10

#: About how many sources and terms a block of the matrix has.
BLOCK_SOURCES, BLOCK_TERMS = 32, 1024
#: Distinct terms that a task gathers before it passes on their counts.
HELD_TERMS = 300_000

#: Letters stay, A-Z as a-z, and so does all beyond ASCII; the rest separates terms.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def terms(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text in order."""
    return text.translate(_LETTERS).split()


def term_counts(docs: DataFrame) -> DataFrame:
    """Per ``lang``, ``source`` and ``term``: occurrences ``n`` and documents ``n_docs``.

    Null values are read as empty. Every source also has a row with the empty
    term and no counts, so that sources without terms are seen.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple, tuple[Counter, Counter]] = defaultdict(lambda: (Counter({b"": 0}), Counter()))

        def counted() -> Iterator[pa.RecordBatch]:
            for (lang, source), (n, n_docs) in found.items():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(n), pa.string()), pa.array([source] * len(n), pa.string()), pa.array(n.keys(), pa.binary()),
                     pa.array(n.values(), pa.int64()), pa.array([n_docs[t] for t in n], pa.int64())], names=["lang", "source", "term", "n", "n_docs"])
            found.clear()

        for batch in batches:
            for lang, source, text in zip(*(c.to_pylist() for c in batch.columns)):
                n, n_docs = found[lang, source]
                own = Counter(terms(text))
                n.update(own)
                n_docs.update(own.keys())
            if sum(len(n) for n, _ in found.values()) > HELD_TERMS:
                yield from counted()
        yield from counted()

    texts = docs.select(whole_text("lang"), whole_text("source"), whole_text().cast("binary"))
    found = texts.mapInArrow(count, "lang string, source string, term binary, n long, n_docs long")
    return found.groupBy("lang", "source", F.col("term").cast("string").alias("term")).agg(
        F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))


def _probability(count: str, total: str) -> Column:
    """The smoothed share of a count in billionths, from 1; exact for counts of any size."""
    return F.expr(f"1 + (1000000000BD * ({count} + 2)) div ({total} + 2 * n_terms)")


def _divergence(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div ({p} + {q})")


def quadtree(leaves: np.ndarray) -> list[np.ndarray]:
    """The levels of a matrix's quadtree from the leaves to the root; a node is true if any leaf below it is.

    Both dimensions are powers of two. The shorter one is not divided further once it is 1.
    """
    levels = [leaves]
    while levels[-1].size > 1:
        rows, columns = levels[-1].shape
        high, wide = min(rows, 2), min(columns, 2)
        levels.append(levels[-1].reshape(rows // high, high, columns // wide, wide).any(axis=(1, 3)))
    return levels


def nonzero_leaves(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All (row of a, row of b, column) where either matrix is true, found by descending both quadtrees together.

    A node pairs a quadrant of each matrix over the same columns. It is left as soon as both are empty.
    """
    rows, columns = (1 << int(n - 1).bit_length() for n in (max(len(a), len(b)), a.shape[1]))
    trees = [quadtree(np.pad(m, ((0, rows - len(m)), (0, columns - m.shape[1])))) for m in (a, b)]
    i = j = t = np.zeros(1, np.int32)
    above = (1, 1)
    for quadrants_a, quadrants_b in zip(*(tree[::-1] for tree in trees)):
        high, wide = (now // before for now, before in zip(quadrants_a.shape, above))
        above = quadrants_a.shape
        down_i, down_j, down_t = (x.ravel().astype(np.int32) for x in np.indices((high, high, wide)))
        i, j, t = ((x[:, None] * n + down).ravel() for x, n, down in ((i, high, down_i), (j, high, down_j), (t, wide, down_t)))
        held = quadrants_a[i, t] | quadrants_b[j, t]
        i, j, t = i[held], j[held], t[held]
    real = (i < len(a)) & (j < len(b))
    return i[real], j[real], t[real]


def _block_divergence(cells: pd.DataFrame) -> pd.DataFrame:
    """For each pair of a block's sources with a count: the number of terms that either has, and their divergence.

    ``cells`` has a row per source and term (``p``) and one per source without a
    term (the probability of missing terms), and ``side``: 0 or 1 for the tile.
    """
    missing = cells[cells.term.isna()]
    counts = cells[cells.term.notna()]
    used = counts.term.value_counts().index  # common terms first, which gathers the empty quadrants
    sides = []
    for side in (0, 1):
        own = missing[missing.side.isin([side, 2])]
        p = np.repeat(own.p.to_numpy(np.int64)[:, None], len(used), axis=1)
        held = np.zeros(p.shape, bool)
        mine = counts[counts.side.isin([side, 2])]
        at = pd.Index(own.source).get_indexer(mine.source), used.get_indexer(mine.term)
        p[at], held[at] = mine.p.to_numpy(np.int64), True
        sides.append((own.source.to_numpy(), p, held))
    (a, p, in_a), (b, q, in_b) = sides
    i, j, t = nonzero_leaves(in_a, in_b) if len(used) else (np.zeros(0, np.int32),) * 3
    once = a[i] < b[j] if (missing.side == 2).any() else slice(None)
    i, j, t = i[once], j[once], t[once]
    difference, total = p[i, t] - q[j, t], p[i, t] + q[j, t]
    pair = i.astype(np.int64) * len(b) + j
    found, pair = np.unique(pair, return_inverse=True)
    value = np.zeros(len(found), np.int64)
    np.add.at(value, pair, difference * difference // total)
    return pd.DataFrame({"source": a[found // max(len(b), 1)], "item": b[found % max(len(b), 1)],
                         "n_held": np.bincount(pair, minlength=len(found)), "value": value})


def divergences(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Each source's divergence from every other source of its language, and the terms that set it apart.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` (from
    1 by value descending, then item). In part ``pair`` the item is another
    source and the value the sum over all terms that at least
    ``least_documents`` documents of the language have. In part ``term`` it is a
    term that is more frequent in the source than in its language; ranks end at
    ``top_terms``. The divergence of two probabilities in billionths is
    ``floor((p - q)**2 / (p + q))``. Null languages, sources and texts are read
    as empty. A language without such terms has pairs of value 0, a language
    with one source no pairs. Repeated rows count as often as they occur. An
    empty table gives no rows.
    """
    counts = stored(term_counts(docs), "term-counts")
    kept = counts.groupBy("lang", "term").agg(F.sum("n").alias("n_lang"), F.sum("n_docs").alias("n_docs")).filter(
        F.col("n_docs") >= least_documents).select("lang", "term", "n_lang")
    cells = stored(counts.select("lang", "source", "term", "n").join(kept, ["lang", "term"]), "kept-terms")

    per_lang = kept.groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("n_lang").alias("lang_total"))
    per_source = cells.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = counts.filter("term = ''").select("lang", "source").join(per_source, ["lang", "source"], "left").join(per_lang, "lang", "left")
    sources = sources.fillna(0, ["total", "n_terms", "lang_total"])
    tiles = F.ceil(F.count("*").over(Window.partitionBy("lang")) / BLOCK_SOURCES).cast("int")
    missing = F.when(F.col("n_terms") > 0, _probability("0", "total")).otherwise(1)
    sources = stored(sources.select("*", missing.alias("missing"), tiles.alias("tiles"),
                                    F.ceil(F.col("n_terms") / BLOCK_TERMS).cast("int").alias("blocks"))
                     .withColumn("tile", F.pmod(F.xxhash64("source"), "tiles").cast("int")), "sources")

    valued = cells.join(sources, ["lang", "source"]).withColumn("p", _probability("n", "total"))
    apart = valued.withColumn("q", _probability("n_lang", "lang_total")).filter("p > q").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _divergence("p", "q").alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    apart = apart.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top_terms)

    # Each block of terms meets every pair of tiles of sources: 2 marks the sources of a tile that is paired with itself.
    other = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    block = F.pmod(F.xxhash64("term"), "blocks").cast("int")
    held = valued.select("lang", "source", "term", "p", "tile", block.alias("block"), other.alias("other"))
    lacking = sources.filter("blocks > 0").select("lang", "source", F.lit(None).cast("string").alias("term"), F.col("missing").alias("p"), "tile",
                                                  "blocks", other.alias("other")).select(
        "lang", "source", "term", "p", "tile", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "other")
    side = F.when(F.col("tile") == F.col("other"), 2).otherwise((F.col("tile") > F.col("other")).cast("int"))
    dealt = held.unionByName(lacking).select("lang", "block", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"),
                                             "source", "term", "p", side.alias("side"))

    def block_pairs(key: tuple, cells: pd.DataFrame) -> pd.DataFrame:
        return _block_divergence(cells).assign(lang=key[0])[["lang", "source", "item", "n_held", "value"]]

    found = dealt.groupBy("lang", "block", "low", "high").applyInPandas(block_pairs, "lang string, source string, item string, n_held long, value long")
    found = found.groupBy("lang", "source", "item").agg(F.sum("n_held").alias("n_held"), F.sum("value").alias("held_value"))
    both_ways = found.select("lang", "n_held", "held_value", F.explode(F.array(
        F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item")))).alias("pair")).select(
        "lang", "pair.*", "n_held", "held_value")

    others = sources.select("lang", F.col("source").alias("item"), F.col("missing").alias("item_missing"), F.col("tile").alias("other"))
    pairs = sources.select("lang", "source", "missing", "n_terms", other.alias("other")).join(others, ["lang", "other"]).filter("source != item")
    empty = (F.col("n_terms") - F.coalesce("n_held", F.lit(0))) * _divergence("missing", "item_missing")
    pairs = pairs.join(both_ways, ["lang", "source", "item"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", (F.coalesce("held_value", F.lit(0)) + empty).alias("value"))
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(apart)


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The divergence of all sources of the documents within each language, with the terms that set them apart."""
    return divergences(table(spark, data_dir, "documents"))
