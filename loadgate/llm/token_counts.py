"""Token counts of the sections of documents.

Each document is encoded once as a whole. The character span of every token is
then matched with the spans of the document's sections, so the sections' counts
add up to the document's. A token that crosses a boundary goes to one section by
a stated rule.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadgate.llm.common import bound, running_sums, whole_text
from loadgate.llm.encoders import byte_encoding, vocabulary
from loadgate.plans.tables import table

#: Which section gets a token that crosses a boundary: the one with its first character, its last, or most of them.
RULES = ("first", "last", "most")


def token_spans(text: str, path: str) -> tuple[np.ndarray, np.ndarray]:
    """First character and end (exclusive) of each token; a token that holds part of a character spans all of it."""
    encoding, sizes = byte_encoding(path)
    lengths = sizes[encoding.encode_to_numpy(text, disallowed_special=())]
    ends = np.cumsum(lengths)
    starts = ends - lengths
    if text.isascii():
        return starts, ends
    data = np.frombuffer(text.encode(), np.uint8)
    character = np.cumsum((data & 0xC0) != 0x80) - 1  # of each byte
    return character[starts], character[ends - 1] + 1


def attribute(starts: np.ndarray, ends: np.ndarray, first: np.ndarray, last: np.ndarray, rule: str) -> np.ndarray:
    """The section of each token, -1 for none, given sections [first, last) that are in order and apart."""
    if not len(first):
        return np.full(len(starts), -1)

    def holding(position: np.ndarray) -> np.ndarray:
        section = np.searchsorted(first, position, "right") - 1
        return np.where((section >= 0) & (position < last[section]), section, -1)

    begin, end = holding(starts), holding(ends - 1)
    if rule == "first":
        return begin
    if rule == "last":
        return end
    for i in np.flatnonzero((begin != end) | (begin < 0)):
        overlap = np.minimum(last, ends[i]) - np.maximum(first, starts[i])
        begin[i] = int(overlap.argmax()) if overlap.max() > 0 else -1
    return begin


def section_tokens(docs: DataFrame, tokenizer: str, rule: str = "most", id_column: str = "doc_id",
                   text_column: str = "text", sections_column: str = "sections") -> DataFrame:
    """One row per section: ``doc_id``, ``section`` (its place in the array), ``start``, ``end`` and ``n_tokens``.

    ``sections_column`` is an array of structs (start, end) in characters, end
    exclusive, that are in order and do not overlap. Tokens outside all sections
    are counted in a row with section -1 and null positions, if there are any.
    ``rule`` is one of :data:`RULES`; with "most", the earlier section wins a
    tie. A null text has no tokens, null sections are none. Repeated rows get
    their rows each.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids, sections, firsts, lasts, counts = [], [], [], [], []
                for doc_id, text, spans in zip(*(c.to_pylist() for c in part.columns)):
                    first = [s["start"] for s in spans]
                    last = [s["end"] for s in spans]
                    owner = attribute(*token_spans(text, tokenizer), np.array(first, np.int64), np.array(last, np.int64), rule)
                    tokens = np.bincount(owner + 1, minlength=len(spans) + 1).tolist()
                    outside = int(tokens[0] > 0)
                    ids += [doc_id] * (len(spans) + outside)
                    sections += [-1] * outside + list(range(len(spans)))
                    firsts += [None] * outside + first
                    lasts += [None] * outside + last
                    counts += tokens[1 - outside:]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array(sections, pa.int32()), pa.array(firsts, pa.int64()),
                     pa.array(lasts, pa.int64()), pa.array(counts, pa.int64())],
                    names=["doc_id", "section", "start", "end", "n_tokens"])

    spans = F.coalesce(F.col(sections_column), F.array()).cast("array<struct<start:bigint,end:bigint>>")
    return docs.select(F.col(id_column).cast("long"), whole_text(text_column), spans).mapInArrow(
        count, "doc_id long, section int, start long, end long, n_tokens long")


def line_sections(text: Column) -> Column:
    """The lines of a text as sections, each with its line break; an empty text is one empty line."""
    lines = F.split(text, "\n")
    lengths = bound(lines, lambda x: F.transform(x, lambda line, i: F.length(line) + (i < F.size(x) - 1).cast("int")))
    return bound(running_sums(lengths), lambda e: F.transform(e, lambda end, i: F.struct(
        F.coalesce(F.get(e, i - 1), F.lit(0)).alias("start"), end.alias("end"))))


def document_line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every line of every document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", line_sections(whole_text()).alias("sections"))
    return section_tokens(docs, vocabulary("byte_bpe_50k.tiktoken"))
