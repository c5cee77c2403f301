"""Near-duplicate documents by SimHash fingerprints at a maximum bit distance.

Fingerprints are 64 bits, seen as eight positional bytes. Two fingerprints that
differ in at most two bits share at least six of the eight. An inverted index
over positional bytes proposes pairs, their shared bytes are tallied, pairs
below the guaranteed minimum are dropped and the rest verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from loadgate.llm.common import chosen_rows, first_row, join_groups, keep_documents, row_identity, stored, whole_text
from loadgate.llm.components import components, first_of_groups
from loadgate.plans.tables import table

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42

#: Postings of more fingerprints than this are linked without forming their pairs.
CROWDED = 16


def fingerprint(text: str, width: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included; 0 for a text without words.

    A bit is set when more than half of the shingles' hashes have it.
    """
    words = text.encode().lower().split()  # on bytes, both touch ASCII only
    if not words:
        return 0
    if len(words) <= width:
        shingles = [b" ".join(words)]
    else:
        shingles = list(map(b" ".join, zip(*(words[i:] for i in range(width)))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, len(shingles))
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        block = hashes[i:i + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


@F.pandas_udf(LongType())
def _fingerprints(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in texts:
        yield pd.Series(np.array([fingerprint(t) for t in batch], np.uint64).view(np.int64))


def _posting_masks(max_bits: int) -> list[int]:
    """Bit masks of the positional bytes that make up one posting key each.

    The eight bytes form ``max_bits + 2`` groups. Each differing bit spoils one
    group at most, so two groups are always intact: each pair of groups is a key.
    """
    groups = np.array_split(np.arange(8), max_bits + 2)
    masks = [sum(0xFF << (8 * int(b)) for b in g) for g in groups]
    return [a | b for a, b in combinations(masks, 2)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _shared_bytes(difference: Column) -> Column:
    """How many of the eight positional bytes are equal, given the exclusive or of two fingerprints."""
    return sum((F.when(difference.bitwiseAND(F.lit(_signed(0xFF << (8 * i)))) == 0, 1).otherwise(0) for i in range(8)),
               start=F.lit(0))


def links(fingerprints: DataFrame, max_bits: int = MAX_BITS, crowded: int = CROWDED) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values at most ``max_bits`` (0 to 2) bits apart.

    A posting shared by up to ``crowded`` fingerprints is turned into pairs. The
    fingerprints of larger postings are linked through the values at one bit's
    distance: two fingerprints are within two bits exactly when they have such a
    value in common, and at most 65 fingerprints share one. For those, each is
    linked to the smallest that shares the value, which connects the same
    fingerprints with fewer links.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("max_bits must be 0, 1 or 2")
    masks = _posting_masks(max_bits)
    keys = F.array(*[F.struct(F.lit(i).alias("positions"), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("value"))
                     for i, m in enumerate(masks)])
    postings = fingerprints.select("fingerprint", F.explode(keys).alias("key")).select("fingerprint", "key.*")
    sizes = postings.groupBy("positions", "value").agg(F.count("*").alias("n")).filter("n > 1")
    shared = stored(postings.join(sizes, ["positions", "value"]), "simhash-postings")

    few = shared.filter(F.col("n") <= crowded)
    difference = F.col("a").bitwiseXOR(F.col("b"))
    pairs = (few.withColumnRenamed("fingerprint", "a")
             .join(few.select("positions", "value", F.col("fingerprint").alias("b")), ["positions", "value"])
             .filter((F.col("a") < F.col("b")) & (_shared_bytes(difference) >= 8 - max_bits)
                     & (F.bit_count(difference) <= max_bits)).select("a", "b"))

    many = shared.filter(F.col("n") > crowded).select("fingerprint").distinct()
    nearby = F.array(F.col("fingerprint"), *[F.col("fingerprint").bitwiseXOR(F.lit(_signed(1 << i))) for i in range(64)])
    meeting = (many.select("fingerprint", F.explode(nearby).alias("value")).groupBy("value")
               .agg(F.sort_array(F.collect_list("fingerprint")).alias("close")).filter(F.size("close") > 1))
    stars = meeting.select(F.col("close")[0].alias("a"), F.explode(F.slice("close", 2, 65)).alias("b"))
    if max_bits < 2:
        stars = meeting.select(F.explode("close").alias("a"), "close").select("a", F.explode("close").alias("b"))
        stars = stars.filter((F.col("a") < F.col("b")) & (F.bit_count(difference) <= max_bits))
    return pairs.union(stars).distinct()


def near_duplicate_groups(docs: DataFrame, max_bits: int = MAX_BITS, id_column: str = "doc_id",
                          text_column: str = "text") -> DataFrame:
    """Every input row with its fingerprint and its group of near-duplicates.

    Returns ``doc_id``, the identity of the row (``common.row_identity``),
    ``fingerprint`` (long) and ``first``, the group's row with the smallest id
    (null ids last). Groups are connected: a chain of links makes one group.
    Null and empty texts have fingerprint 0 and are linked like any other.
    Repeated rows fall into one group. An empty table gives no rows.
    """
    rows = stored(docs.select(F.col(id_column).alias("doc_id"), *row_identity(id_column, text_column),
                              _fingerprints(whole_text(text_column)).alias("fingerprint")), "fingerprints")
    nodes = stored(rows.groupBy("fingerprint").agg(first_row().alias("first"), F.count("*").alias("n_rows")), "distinct-fingerprints")
    groups = first_of_groups(nodes, "fingerprint", components(links(nodes.select("fingerprint"), max_bits)))
    return join_groups(rows, groups, "fingerprint", "n_rows").drop("n_rows")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and the smallest id among its near-duplicates."""
    groups = near_duplicate_groups(table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         F.col("first.id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group of near-duplicates, columns unchanged."""
    firsts = near_duplicate_groups(docs).select("first.*").distinct()
    return keep_documents(docs, chosen_rows(firsts))
