"""Conversations as training windows of a limited number of tokens.

A window holds whole turns: the conversation's system turn, some turns of
history that earlier windows had as well, and new turns. Only the texts of new
assistant turns carry loss, so each is a target exactly once.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadgate.llm.encoders import byte_encoding, vocabulary

WINDOW_TOKENS = 1024
HISTORY_TURNS = 2

#: Marks of the template: a turn is TURN role, line break, text, END.
TURN, END = "<turn>", "\n</turn>\n"

WINDOW_SCHEMA = ("conv_id long, window long, text string, loss array<struct<start:int,end:int>>, "
                 "repeated_turns int, new_turns int, n_tokens long")
_WINDOW_TYPE = pa.schema([
    ("conv_id", pa.int64()), ("window", pa.int64()), ("text", pa.string()),
    ("loss", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
    ("repeated_turns", pa.int32()), ("new_turns", pa.int32()), ("n_tokens", pa.int64())])


class Turn(NamedTuple):
    role: str
    text: str
    tokens: int


def escape(text: str) -> str:
    """The text with a backslash before each backslash and before each mark of the template."""
    return re.sub(r"\\|<(?=/?turn>)", r"\\\g<0>", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], text)


def head(role: str) -> str:
    """What stands before a turn's text. Line breaks in a role become a backslash and the letter n."""
    return TURN + escape(role).replace("\n", "\\n") + "\n"


def read_window(text: str) -> Iterator[tuple[str, str]]:
    """The turns of a formatted window: role and text as they were."""
    at = 0
    while at < len(text):
        line = text.index("\n", at)
        end = text.index(END, line)
        yield unescape(text[at + len(TURN):line]), unescape(text[line + 1:end])
        at = end + len(END)


def windows(turns: Iterable[Turn], budget: int, history: int) -> Iterator[tuple[list[Turn], int]]:
    """Windows of one conversation: their turns, and how many at the start are repeated.

    The running sum of tokens decides where a window ends: before the first turn
    that would exceed the budget. The next window starts with the system turn and
    the last ``history`` turns, as many of them as leave room for its first new
    turn. A turn that exceeds the budget alone gets a window without history.
    Only the current window is held in memory.
    """
    system: list[Turn] = []
    window: list[Turn] = []
    repeated = total = 0
    for i, turn in enumerate(turns):
        if i == 0 and turn.role == "system":
            system = [turn]
        if len(window) > repeated and total + turn.tokens > budget:
            yield window, repeated
            past = window[len(system):][-history:] if history else []
            left = budget - turn.tokens - sum(t.tokens for t in system)
            sums = np.cumsum([t.tokens for t in reversed(past)])
            fitting = int(np.searchsorted(sums, left, "right")) if left >= 0 else 0
            window = [*(system if left >= 0 else []), *past[len(past) - fitting:]]
            repeated, total = len(window), sum(t.tokens for t in window)
        window.append(turn)
        total += turn.tokens
    if len(window) > repeated:
        yield window, repeated


def format_window(turns: list[Turn], repeated: int) -> tuple[str, list[dict]]:
    """The text of a window and the spans, in characters, of its targets."""
    parts, loss, at = [], [], 0
    for i, turn in enumerate(turns):
        opening, body = head(turn.role), escape(turn.text)
        if i >= repeated and turn.role == "assistant":
            loss.append({"start": at + len(opening), "end": at + len(opening) + len(body)})
        parts += [opening, body, END]
        at += len(opening) + len(body) + len(END)
    return "".join(parts), loss


def _conversations(batches: Iterator[pa.RecordBatch], tokenizer: str) -> Iterator[tuple[int | None, Iterator[Turn]]]:
    """Conversations in a sorted stream of turns, read one turn at a time."""
    encoding, _ = byte_encoding(tokenizer)

    def rows():
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                yield from zip(*(c.to_pylist() for c in batch.slice(at, 1024).columns))

    for conv_id, group in groupby(rows(), key=lambda row: row[0]):
        yield conv_id, (Turn(role, text, len(encoding.encode_ordinary(head(role) + escape(text) + END))) for _, role, text in group)


def chat_windows(turns: DataFrame, tokenizer: str, budget: int = WINDOW_TOKENS, history: int = HISTORY_TURNS) -> DataFrame:
    """Format conversations (``conv_id``, ``turn``, ``role``, ``text``) as windows; see :func:`windows`.

    Returns per window its conversation and number, the formatted ``text``, the
    spans ``loss`` of its targets, how many turns at its start are repeated and
    how many are new, and its tokens. A conversation's windows lie in order in
    one partition. Rows are taken in the order of turn, role and text, null turns
    first; a null role or text is empty, and null ids form one conversation.
    Repeated rows are turns of their own. A conversation is read as a stream, so
    its length does not matter for memory.
    """
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready, size = [], 0
        for conv_id, conversation in _conversations(batches, tokenizer):
            for number, (window, repeated) in enumerate(windows(conversation, budget, history)):
                text, loss = format_window(window, repeated)
                ready.append({"conv_id": conv_id, "window": number, "text": text, "loss": loss, "repeated_turns": repeated,
                              "new_turns": len(window) - repeated, "n_tokens": sum(t.tokens for t in window)})
                size += len(text)
                if size > 1 << 22:
                    yield pa.RecordBatch.from_pylist(ready, _WINDOW_TYPE)
                    ready, size = [], 0
        yield pa.RecordBatch.from_pylist(ready, _WINDOW_TYPE)

    filled = turns.select(F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                          F.coalesce("text", F.lit("")).alias("text"))
    ordered = filled.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(build, WINDOW_SCHEMA)


def read_back(formatted: DataFrame) -> DataFrame:
    """What the windows of each conversation say, read from their texts and loss spans.

    Takes the result of :func:`chat_windows` as it is, with a conversation's
    windows in order in one partition. Returns ``conv_id``, ``n_turns`` and
    ``turns_sha256`` (role and text of each turn, each followed by a line break),
    ``loss_chars`` and ``loss_sha256`` (all targets, one after the other),
    ``formatted_chars`` and ``n_windows``.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for conv_id, group in groupby(rows, key=lambda row: row["conv_id"]):
            turns, loss, counts = hashlib.sha256(), hashlib.sha256(), np.zeros(4, np.int64)
            for row in group:
                for i, (role, text) in enumerate(read_window(row["text"])):
                    if i >= row["repeated_turns"]:
                        turns.update(f"{role}\n{text}\n".encode())
                        counts[0] += 1
                for span in row["loss"]:
                    target = unescape(row["text"][span["start"]:span["end"]])
                    loss.update(target.encode())
                    counts[1] += len(target)
                counts += (0, 0, len(row["text"]), 1)
            n_turns, loss_chars, formatted_chars, n_windows = counts.tolist()
            yield pa.RecordBatch.from_pylist([{
                "conv_id": conv_id, "n_turns": n_turns, "turns_sha256": turns.hexdigest(), "loss_chars": loss_chars,
                "loss_sha256": loss.hexdigest(), "formatted_chars": formatted_chars, "n_windows": n_windows}], schema)

    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()),
                        ("n_windows", pa.int64())])
    return formatted.mapInArrow(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                        "loss_sha256 string, formatted_chars long, n_windows long")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and report per conversation what can be read back."""
    return read_back(chat_windows(turns, vocabulary("byte_bpe_50k.tiktoken")))
