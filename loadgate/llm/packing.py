"""Packing documents into training sequences of a fixed number of tokens.

Only documents longer than a sequence are cut. Which lengths share a sequence is
decided on the histogram of lengths, which has at most as many entries as a
sequence has tokens: large lengths are rounded up within groups of equal
cardinality, the few rounded sizes are packed by a linear programme over all
their configurations, real documents take the places, and the rest goes by best
fit into the remaining room. The plan then names, for each length, which
documents by rank go where, so documents are placed without leaving Spark.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadgate.llm.common import stored, whole_text
from loadgate.llm.encoders import vocabulary, word_encoder
from loadgate.plans.tables import table

SEQUENCE_TOKENS = 2048
SEPARATOR = 0

#: Lengths above a share of a sequence are packed by configuration; the share that needs fewest sequences is taken.
LARGE_SHARES = (0.25, 0.4, 0.5)
#: Number of groups of equal cardinality that large lengths are rounded up in.
GROUPS = 24


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Each document's token ids and a closing separator, cut into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (tokens of the document
    before it), ``length`` and ``ids`` (little-endian unsigned 32-bit integers).
    A null or empty text is the separator alone. Repeated rows are packed as
    often as they occur.
    """
    end = np.array([SEPARATOR], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                columns = ([], [], [], [], [])
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    ids = encoder.encode(text) + end
                    for piece, first in enumerate(range(0, len(ids), 4 * capacity)):
                        cut = ids[first:first + 4 * capacity]
                        for column, value in zip(columns, (doc_id, piece, first // 4, len(cut) // 4, cut)):
                            column.append(value)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    names = ["doc_id", "piece", "start", "length", "ids"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
    return docs.select(F.col(id_column).cast("long"), whole_text(text_column)).mapInArrow(
        encode, "doc_id long, piece int, start long, length long, ids binary")


def configurations(sizes: np.ndarray, counts: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Configurations of few sizes that hold ``counts`` items in nearly as few bins as possible.

    Solves the linear programme over all configurations by the simplex method
    and rounds the numbers of bins down; what that leaves is at most one bin's
    items per size.
    """
    k = len(sizes)
    if not k:
        return []
    most = int(capacity // sizes.min())
    picks = [c for n in range(1, most + 1) for c in combinations_with_replacement(range(k), n) if sizes[list(c)].sum() <= capacity]
    table_ = np.zeros((len(picks), k))
    for row, pick in enumerate(picks):
        for j in pick:
            table_[row, j] += 1
    basis = np.diag((capacity // sizes).astype(float))
    for _ in range(50 * k):
        values = table_ @ np.linalg.solve(basis.T, np.ones(k))
        best = int(values.argmax())
        if values[best] <= 1 + 1e-9:
            break
        bins, change = np.linalg.solve(basis, counts.astype(float)), np.linalg.solve(basis, table_[best])
        ratios = np.where(change > 1e-9, bins / np.where(change > 1e-9, change, 1), np.inf)
        basis[:, int(ratios.argmin())] = table_[best]
    bins = np.floor(np.linalg.solve(basis, counts.astype(float)) + 1e-6).astype(int)
    return [(basis[:, j].astype(int), int(n)) for j, n in enumerate(bins) if n > 0]


def plan_packing(histogram: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[tuple]:
    """The plan with the fewest sequences among those for :data:`LARGE_SHARES`."""
    plans = [plan_for_share(histogram, capacity, share) for share in LARGE_SHARES]
    return min(plans, key=lambda plan: max((row[4] + row[2] for row in plan), default=0))


def plan_for_share(histogram: dict[int, int], capacity: int, large_share: float, groups: int = GROUPS) -> list[tuple]:
    """Where the documents of each length go, as rows (length, rank, bins, per_bin, sequence, place).

    A row says: documents of ``length`` from ``rank`` on fill ``bins`` sequences
    from number ``sequence`` on, ``per_bin`` side by side in each, from token
    ``place`` on. The plan's size depends on the lengths that occur, not on how
    many documents have them.
    """
    plan: list[tuple] = []
    used: Counter[int] = Counter()  # documents of each length that have a place
    room: list[tuple[int, int, int]] = []  # (tokens free, first sequence, number of sequences), by tokens free
    sequences = 0

    def place(length: int, bins: int, per_bin: int, sequence: int, at: int) -> None:
        plan.append((length, used[length], bins, per_bin, sequence, at))
        used[length] += bins * per_bin

    if histogram.get(capacity):
        place(capacity, histogram[capacity], 1, 0, 0)
        sequences = histogram[capacity]

    large = sorted((n for n in histogram if large_share * capacity < n < capacity), reverse=True)
    ends = np.cumsum([histogram[n] for n in large])
    group_of = [min(groups - 1, int((end - 1) * groups // ends[-1])) for end in ends]
    members = [[n for n, g in zip(large, group_of) if g == group] for group in sorted(set(group_of))]
    sizes = np.array([m[0] for m in members])
    counts = np.array([sum(histogram[n] for n in m) for m in members])
    for configuration, bins in configurations(sizes, counts, capacity):
        slots = [m for m, n in zip(members, configuration) for _ in range(n)]
        done = 0
        while done < bins:  # sequences whose places hold the same lengths are planned together
            taken: Counter[int] = Counter()
            lengths = []
            for lengths_of_group in slots:
                lengths.append(next((n for n in lengths_of_group if histogram[n] - used[n] > taken[n]), 0))
                taken[lengths[-1]] += 1
            same = min([bins - done, *((histogram[n] - used[n]) // c for n, c in taken.items() if n)])
            at = 0
            for n in filter(None, lengths):
                place(n, same, 1, sequences, at)
                at += n
            insort(room, (capacity - at, sequences, same))
            sequences += same
            done += same

    for length in sorted((n for n in histogram if n < capacity), reverse=True):
        while left := histogram[length] - used[length]:
            i = bisect_left(room, (length,))
            if i == len(room):
                room.append((capacity, sequences, -(-left // (capacity // length))))
                sequences += room[-1][2]
            free, sequence, bins = room.pop(i)
            per_bin = min(left, free // length)
            filled = min(bins, left // per_bin)
            place(length, filled, per_bin, sequence, capacity - free)
            if filled < bins:
                insort(room, (free, sequence + filled, bins - filled))
            if free - per_bin * length:
                insort(room, (free - per_bin * length, sequence, filled))
    return plan


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give each piece a ``sequence_id`` and its ``offset`` there; other columns stay.

    ``pieces`` has a column ``length`` of 1 to ``capacity`` tokens. Pieces fill
    their sequence from 0 without gaps. The histogram of lengths and the plan
    are all that the driver sees. An empty table gives no rows.
    """
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]

    def count_lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            lengths = batch.column(at).to_numpy()
            earlier = pd.Series(lengths).groupby(lengths).cumcount().to_numpy() + seen[lengths]
            seen += np.bincount(lengths, minlength=capacity + 1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(len(lengths), task, np.int32)), pa.array(earlier)],
                names=[*columns, "__task", "__nth"])

    at = columns.index("length")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.select(*columns).schema)
    dealt = stored(pieces.select(*columns).mapInArrow(count_lengths, f"{fields}, __task int, __nth long"), "token-pieces")

    sizes = dealt.groupBy("length", "__task").count()
    histogram = {int(r[0]): r[1] for r in sizes.groupBy("length").agg(F.sum("count")).collect()}
    earlier = Window.partitionBy("length").orderBy("__task").rowsBetween(Window.unboundedPreceding, -1)
    first = sizes.select("length", "__task", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("__first"))

    plan = plan_packing(histogram, capacity)
    starts = np.array(sorted((length << 44 | rank, i) for i, (length, rank, *_) in enumerate(plan)), np.int64).reshape(-1, 2)
    rows = np.array(plan, np.int64).reshape(-1, 6)[starts[:, 1]]

    @F.pandas_udf("sequence_id long, offset long")
    def placed(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        row = rows[np.searchsorted(starts[:, 0], (length.to_numpy() << 44) | rank.to_numpy(), "right") - 1]
        sequence, nth = np.divmod(rank.to_numpy() - row[:, 1], row[:, 3])
        return pd.DataFrame({"sequence_id": row[:, 4] + sequence, "offset": row[:, 5] + nth * length.to_numpy()})

    return dealt.join(first, ["length", "__task"]).select(
        *columns, placed("length", F.col("__nth") + F.col("__first")).alias("__at")).select(*columns, "__at.*")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, each piece with a checksum of its ids."""
    pieces = token_pieces(table(spark, data_dir, "documents"), vocabulary("word_bpe_49k.json"))
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def pack_tokens(docs: DataFrame) -> DataFrame:
    """The documents' token ids, packed into sequences of 2048 tokens."""
    return pack(token_pieces(docs, vocabulary("word_bpe_49k.json")))
