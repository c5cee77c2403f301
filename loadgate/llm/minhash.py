"""Near-duplicate documents by the overlap of their word shingles, found with MinHash and odd sketches.

Bands of MinHash samples put similar sets of shingles into common buckets. A
second, finer sample is folded into an odd sketch: a bitmap that keeps the parity
of how many samples fell on each bit. The exclusive or of two sketches is the
sketch of the samples in which the sets differ, so its population count tells
high similarities apart. A sketch of the whole set does so without sampling
error, but fills up for long texts; each set has both. Candidates that pass them
are compared on their full sets.

A bucket's sets are first compared with its most central one. Only sets of
different groups are then compared with each other, so a bucket of a million
copies of one text does not become pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from loadgate.llm.common import chosen_rows, first_row, join_groups, keep_documents, row_identity, stored, whole_text
from loadgate.llm.components import components, first_of_groups
from loadgate.plans.tables import table

SHINGLE_WORDS = 2
#: Links need an intersection of at least this share of the union, in hundredths.
SIMILAR = 80

#: Two sets at that share have a band in common but for 3 in a million.
BANDS, BAND_ROWS = 32, 5
#: Bins of the finer sample, one sample each, and bits of an odd sketch.
BINS, SKETCH_BITS = 2048, 1024
#: A sketch rejects a candidate whose differing bits exceed what sets at the threshold have by so many deviations.
DEVIATIONS = 4

#: Sets of fewer shingles than this are linked only with equal ones.
LEAST_SHINGLES = 4
#: Sets of a bucket that are compared by one task at a time, with as many others.
BLOCK = 256

_FACTORS = np.random.default_rng(20240229).integers(0, 1 << 32, BANDS * BAND_ROWS, np.uint32) | np.uint32(1)


def shingle_hashes(text: str, width: int = SHINGLE_WORDS) -> np.ndarray:
    """The set of a text's word shingles as sorted 64-bit hashes; A-Z count as a-z.

    A text of fewer words than ``width`` is one shingle, a text without words has none.
    """
    words = text.encode().lower().split()  # on bytes, both touch ASCII only
    if not words:
        return np.zeros(0, np.uint64)
    shingles = {b" ".join(words)} if len(words) < width else set(map(b" ".join, zip(*(words[i:] for i in range(width)))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles), np.uint64, len(shingles))
    hashes.sort()
    return hashes


def band_keys(hashes: np.ndarray) -> np.ndarray:
    """One key per band: equal where two sets agree in all MinHash samples of the band."""
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    samples = np.full(len(_FACTORS), 0xFFFFFFFF, np.uint32)
    for i in range(0, len(short), 2048):
        np.minimum(samples, np.multiply.outer(_FACTORS, short[i:i + 2048]).min(axis=1), out=samples)
    return np.fromiter(map(xxhash.xxh64_intdigest, map(np.ndarray.tobytes, samples.reshape(BANDS, BAND_ROWS)), range(BANDS)),
                       np.uint64, BANDS).view(np.int64)


def odd_sketch(hashes: np.ndarray) -> np.ndarray:
    """The parity bitmap of some hashes, as longs."""
    bits = (hashes // np.uint64(BINS) & np.uint64(SKETCH_BITS - 1)).astype(np.int64)
    return np.packbits((np.bincount(bits, minlength=SKETCH_BITS) & 1).astype(np.uint8)).view(np.int64)


def finer_sample(hashes: np.ndarray) -> np.ndarray:
    """The smallest hash of each bin. ``hashes`` is sorted."""
    return hashes[np.unique(hashes & np.uint64(BINS - 1), return_index=True)[1]]


def most_differing_bits(size: int, similar: float = SIMILAR / 100) -> int:
    """How many bits the sketches of two sets' finer samples may differ in, for sets of ``size`` at the least similarity.

    In a bin where the smallest hashes differ, each set folds in one sample, or
    one of them none if it has no other hash there.
    """
    if not size:
        return 0
    union = 2 * size / (1 + similar)
    filled = -BINS * np.expm1(-union / BINS)
    alone = union / BINS / np.expm1(union / BINS)  # share of the filled bins that hold one hash
    differing = filled * (1 - similar) * (2 - alone)
    left = np.exp(-2 * differing / SKETCH_BITS)
    expected = SKETCH_BITS / 2 * (1 - left)
    variance = left ** 2 * (4 * filled * similar * (1 - similar) * (1 - filled / union)
                            + filled * (1 - similar) * alone * (1 - alone)) + max(0, SKETCH_BITS / 4 * (1 - left ** 2) - differing * left ** 2)
    return int(expected + DEVIATIONS * variance ** 0.5) + 1


def set_key(hashes: np.ndarray) -> bytes:
    """128 bits that identify a set."""
    return xxhash.xxh3_128_digest(hashes.tobytes())


def _signatures(docs: DataFrame, text_column: str) -> DataFrame:
    """The row identity with ``set_key``, ``n_shingles``, ``bands``, ``sketch``, ``sample_sketch`` and ``most_bits``."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                sets = [shingle_hashes(t) for t in part.column(part.num_columns - 1).to_pylist()]
                signed = [[set_key(s) for s in sets], [len(s) for s in sets],
                          [band_keys(s) if len(s) >= LEAST_SHINGLES else [] for s in sets],
                          [odd_sketch(s) for s in sets], [odd_sketch(finer_sample(s)) for s in sets],
                          [most_differing_bits(len(s)) for s in sets]]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *map(pa.array, signed, types)], names=names)

    types = [pa.binary(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int32()]
    rows = docs.select(F.col("doc_id").cast("long"), *row_identity(text_column=text_column), whole_text(text_column).alias("text"))
    names = [*rows.columns[:-1], "set_key", "n_shingles", "bands", "sketch", "sample_sketch", "most_bits"]
    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema[:-1])
    return rows.mapInArrow(sign, f"{kept}, set_key binary, n_shingles long, bands array<long>, sketch array<long>, "
                                 "sample_sketch array<long>, most_bits int")


def _near(a: str, b: str) -> Column:
    """Whether two sets, given as structs, may be similar by their sizes and sketches.

    The sketches of whole sets never differ in more bits than the sets do in shingles.
    """
    def differing(sketch: str) -> Column:
        return sum((F.bit_count(F.col(f"{a}.{sketch}")[i].bitwiseXOR(F.col(f"{b}.{sketch}")[i])) for i in range(SKETCH_BITS // 64)),
                   start=F.lit(0))

    a_size, b_size = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    return ((F.least(a_size, b_size) * 100 >= F.greatest(a_size, b_size) * SIMILAR)
            & (differing("sketch") * (100 + SIMILAR) <= (a_size + b_size) * (100 - SIMILAR))
            & (differing("sample_sketch") <= F.greatest(f"{a}.most_bits", f"{b}.most_bits")))


@F.pandas_udf(BooleanType())
def _similar(a: pd.Series, b: pd.Series) -> pd.Series:
    def linked(x: bytes, y: bytes) -> bool:
        x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
        both = len(np.intersect1d(x, y, assume_unique=True))
        return 100 * both >= SIMILAR * (len(x) + len(y) - both)

    return pd.Series(map(linked, a, b), dtype=bool)


def _with_set(rows: DataFrame, pairs: DataFrame, sets: DataFrame, side: str) -> DataFrame:
    """Add the full set of column ``side`` as ``<side>_set``.

    A set with very many partners is copied, and its rows are dealt over the
    copies. Only such sets are broadcast, by key; there are 1000 at most.
    """
    part, copies = f"{side}_part", f"{side}_copies"
    share = max(1000, pairs.count() // 1000)
    large = F.broadcast(pairs.groupBy(side).count().filter(F.col("count") > share).select(
        side, F.ceil(F.col("count") / share).cast("int").alias(copies)))
    count = F.coalesce(copies, F.lit(1))
    copied = sets.select(F.col("set_key").alias(side), F.col("hashes").alias(f"{side}_set")).join(large, side, "left").select(
        side, f"{side}_set", F.explode(F.sequence(F.lit(0), count - 1)).alias(part))
    dealt = rows.join(large, side, "left").withColumn(part, F.pmod(F.hash("a", "b"), count).cast("int")).drop(copies)
    return dealt.join(copied, [side, part]).drop(part)


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full sets are similar."""
    both = _with_set(_with_set(pairs, pairs, sets, "a"), pairs, sets, "b")
    return stored(both.filter(_similar("a_set", "b_set")).select("a", "b"), "similar-sets")


def _full_sets(docs: DataFrame, firsts: DataFrame, text_column: str) -> DataFrame:
    """``set_key`` and all shingle hashes of the documents that ``firsts`` names."""
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                sets = [shingle_hashes(t) for t in batch.column(0).slice(at, 1024).to_pylist()]
                yield pa.RecordBatch.from_arrays([pa.array([set_key(s) for s in sets], pa.binary()),
                                                  pa.array([s.tobytes() for s in sets], pa.binary())], names=["set_key", "hashes"])

    texts = keep_documents(docs.select("doc_id", text_column), firsts, text_column=text_column)
    return stored(texts.select(whole_text(text_column)).mapInArrow(collect, "set_key binary, hashes binary"), "shingle-sets")


def _roots(docs: DataFrame, nodes: DataFrame, text_column: str) -> DataFrame:
    """The components of all similar sets (``node``, ``root``), for sets that have a link."""
    postings = nodes.select("set_key", F.explode("bands").alias("bucket"))
    sizes = stored(postings.groupBy("bucket").agg(F.count("*").alias("n_sets")).filter("n_sets > 1"), "bucket-sizes")
    shared = stored(join_groups(postings, sizes, "bucket", "n_sets"), "buckets")

    # A set whose samples are common in all its bands is central: its copies surround it.
    central = shared.groupBy("set_key").agg(F.sum(F.log("n_sets")).alias("central"))
    digest = F.struct("central", "set_key", "n_shingles", "most_bits", "sketch", "sample_sketch").alias("own")
    digests = stored(nodes.join(central, "set_key").select("set_key", digest, "bands", "first"), "bucketed-sets")
    sets = _full_sets(docs, digests.select("first.*"), text_column)
    members = stored(shared.join(digests.select("set_key", "own"), "set_key"), "bucket-members")
    hubs = stored(members.groupBy("bucket").agg(F.max("own").alias("hub"), F.count("*").alias("n_sets")), "bucket-hubs")
    stars = join_groups(members.drop("n_sets"), hubs, "bucket", "n_sets").filter(
        (F.col("set_key") != F.col("hub.set_key")) & _near("own", "hub"))
    links = _verified(stored(stars.select(F.col("set_key").alias("a"), F.col("hub.set_key").alias("b")).distinct(), "hub-pairs"), sets)

    # What the hubs have not joined is compared set by set, each pair in the first bucket that it shares.
    roots = components(links)
    root = F.coalesce("root", "set_key").alias("root")
    hub_roots = hubs.select("bucket", "n_sets", F.col("hub.set_key").alias("set_key")).join(
        roots.withColumnRenamed("node", "set_key"), "set_key", "left").select("bucket", "n_sets", F.col("set_key").alias("hub"), root.alias("hub_root"))
    placed = shared.select("set_key", "bucket").join(roots.withColumnRenamed("node", "set_key"), "set_key", "left").select(
        "set_key", "bucket", root)
    others = stored(join_groups(stored(placed, "placed-members"), stored(hub_roots, "hub-roots"), "bucket", "n_sets").filter(
        "set_key != hub").select("bucket", "set_key", "root", (F.col("root") != F.col("hub_root")).alias("stray")), "other-members")
    open_buckets = stored(others.groupBy("bucket").agg(F.count_if("stray").alias("strays"), F.count("*").alias("n_others")).filter(
        "strays > 0 and n_others > 1"), "open-buckets")
    left = join_groups(others, open_buckets, "bucket", "n_others").join(digests.select("set_key", "own", "bands"), "set_key")
    left = stored(left, "open-members")

    def blocks(count: str) -> Column:
        return F.ceil(F.col(count) / BLOCK).cast("int")

    def block(count: str) -> Column:
        return F.pmod(F.hash("set_key"), blocks(count))

    def every(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), blocks(count) - 1))

    def one_side(name: str, rows: DataFrame, own: Column, other: Column, names: tuple[str, str]) -> DataFrame:
        return rows.select("bucket", own.alias(names[0]), other.alias(names[1]), F.col("own").alias(name),
                           F.struct("root", "stray", "bands").alias(f"{name}_at"))

    strays = one_side("x", left.filter("stray"), block("strays"), every("n_others"), ("stray_block", "other_block"))
    all_others = one_side("y", left, block("n_others"), every("strays"), ("other_block", "stray_block"))
    earlier = F.array_position("x_at.bands", F.col("bucket")).cast("int") - 1
    met = F.arrays_overlap(F.slice("x_at.bands", F.lit(1), earlier), F.slice("y_at.bands", F.lit(1), earlier))
    pairs = strays.join(all_others, ["bucket", "stray_block", "other_block"]).filter(
        (F.col("x_at.root") != F.col("y_at.root")) & (~F.col("y_at.stray") | (F.col("x.set_key") < F.col("y.set_key")))
        & _near("x", "y") & ~met)
    more = _verified(stored(pairs.select(F.col("x.set_key").alias("a"), F.col("y.set_key").alias("b")), "stray-pairs"), sets)
    return roots if more.isEmpty() else components(links.union(more))


def near_duplicate_groups(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Every input row with its group of near-duplicates.

    Returns ``doc_id``, the identity of the row (``common.row_identity``),
    ``n_shingles`` and ``first``, the group's row with the smallest id (null ids
    last). Texts are linked when their shingle sets have at least
    :data:`SIMILAR` hundredths of their union in common, and a chain of links
    makes one group. Null texts and texts without words have no shingles and
    stay alone, each row being its own ``first``. Repeated rows fall into one
    group if they have words. An empty table gives no rows.
    """
    rows = stored(_signatures(docs, text_column), "shingle-signatures")
    worded = rows.filter("n_shingles > 0")
    signature = ["n_shingles", "most_bits", "bands", "sketch", "sample_sketch"]
    nodes = stored(worded.groupBy("set_key").agg(first_row().alias("first"), F.count("*").alias("n_rows"),
                                                 *[F.first(c).alias(c) for c in signature]), "distinct-sets")
    columns = ["doc_id", *chosen_rows(rows).columns, "n_shingles"]
    firsts = first_of_groups(nodes.select("set_key", "first", "n_rows"), "set_key", _roots(docs, nodes, text_column))
    grouped = join_groups(worded.select(*columns, "set_key"), firsts, "set_key", "n_rows").select(*columns, "first")
    alone = F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"), *chosen_rows(rows).columns)
    return grouped.unionByName(rows.filter("n_shingles = 0").select(*columns, alone.alias("first")))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its number of shingles and the smallest id among its near-duplicates."""
    groups = near_duplicate_groups(table(spark, data_dir, "documents"))
    return groups.select("doc_id", "n_shingles", F.col("first.id").alias("component_id"),
                         F.col("doc_id").eqNullSafe(F.col("first.id")).alias("kept"))
