"""Chat conversations as training windows of limited length with a loss mask.

A turn is written as ``<|turn|>role<|text|>text<|end|>``.  Inside roles and texts every
``<|`` gets a backslash in between, and one more if it has some already, so the control
strings can't occur there and the change can be undone.

Prefix sums of the turns' tokens say where windows end: each takes whole turns up to the
budget.  A window after the first repeats the system turn and as much recent history as the
limit allows.  The loss mask covers assistant texts where they are new, so each is learnt
once.  A turn above the budget gets a window of its own and is not cut.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.token_counts import count_tokens

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
WINDOWS = ("conv_id long, window int, formatted string, repeated int, n_tokens long, "
           "loss array<struct<start:int,end:int>>")


def unescape(text: str) -> str:
    """Take back the backslash that escaping put after ``<``."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escaped(column: str) -> Column:
    """A text or role column with its control strings escaped; null is empty."""
    return F.regexp_replace(F.coalesce(column, F.lit("")), r"<(\\*)\|", r"<\\$1|")


class Windows:
    """Builds the windows of one conversation from its turns, holding no more than one."""

    def __init__(self, conv_id: int | None, budget: int, history: int):
        self.conv_id, self.budget, self.history = conv_id, budget, history
        self.system: tuple[str, int] | None = None
        self.recent: list[str] = []
        self.sums = [0]  # tokens before each recent turn, and after the last
        self.number, self.new, self.used = 0, 0, 0
        self.parts: list[str] = []
        self.repeated, self.length, self.loss = 0, 0, []

    def add(self, role: str, text: str, tokens: int) -> dict | None:
        """Take a turn; return the window that had to be closed for it."""
        done = None
        if self.new and self.used + tokens > self.budget:
            done = self.close()
            self.begin(tokens)
        head = f"{TURN}{role}{TEXT}"
        if role == "assistant":
            start = self.length + len(head)
            self.loss.append({"start": start, "end": start + len(text)})
        turn = f"{head}{text}{END}"
        self.put(turn, tokens)
        self.new += 1
        if self.system is None and self.number == 0 and self.new == 1 and role == "system":
            self.system = (turn, tokens)
        else:
            self.recent.append(turn)
            self.sums.append(self.sums[-1] + tokens)
            keep = bisect_left(self.sums, self.sums[-1] - self.history)
            del self.recent[:keep], self.sums[:keep]
        return done

    def put(self, turn: str, tokens: int) -> None:
        self.parts.append(turn)
        self.length += len(turn)
        self.used += tokens

    def begin(self, tokens: int) -> None:
        """Start a window for a turn of ``tokens``: the system turn, then history that fits."""
        self.parts, self.length, self.used, self.new, self.loss = [], 0, 0, 0, []
        if self.system:
            self.put(*self.system)
        room = min(self.history, self.budget - self.used - tokens)
        first = bisect_left(self.sums, self.sums[-1] - max(0, room))
        for i in range(first, len(self.recent)):
            self.put(self.recent[i], self.sums[i + 1] - self.sums[i])
        self.repeated = len(self.parts)

    def close(self) -> dict:
        self.number += 1
        return {"conv_id": self.conv_id, "window": self.number - 1,
                "formatted": "".join(self.parts), "repeated": self.repeated,
                "n_tokens": self.used, "loss": self.loss}


def in_batches(rows: Iterator[dict], schema: pa.Schema, size: int = 8 << 20
               ) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of about ``size`` characters of text."""
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += 100 + len(row.get("formatted", ""))
        if chars >= size:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, chars = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def format_windows(turns: DataFrame, path: str, budget: int = 1024, history: int = 256) -> DataFrame:
    """Windows of every conversation, in order within each partition.

    ``turns`` has conv_id, turn, role and text; null texts and roles are empty.  Turns are
    ordered by turn, equal ones by role and text.  Rows without a conv_id form one
    conversation.  ``n_tokens`` counts the tokens of ``formatted`` by the tokenizer at
    ``path``, turn by turn; ``repeated`` is the number of turns at the start that an earlier
    window has too; ``loss`` has the character ranges to learn.

    Escaping and counting happen before the shuffle.  What is left for the task that gets a
    very long conversation is to add numbers and join strings, one window at a time.
    """
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    schema = pa.schema([("conv_id", pa.int64()), ("window", pa.int32()), ("formatted", pa.string()),
                        ("repeated", pa.int32()), ("n_tokens", pa.int64()), ("loss", kind)])

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        now = None
        for batch in batches:
            for conv, role, text, tokens in zip(*(batch.column(c).to_pylist() for c in
                                                  ("conv_id", "role", "text", "n_tokens"))):
                if now is None or now.conv_id != conv:
                    if now:
                        yield now.close()
                    now = Windows(conv, budget, history)
                if done := now.add(role, text, tokens):
                    yield done
        if now:
            yield now.close()

    plain = turns.select(F.col("conv_id").cast("long"), "turn", escaped("role").alias("role"),
                         escaped("text").alias("text"))
    whole = F.concat(F.lit(TURN), "role", F.lit(TEXT), "text", F.lit(END))
    counted = count_tokens(plain.withColumn("whole", whole), path, "whole").drop("whole")
    ordered = counted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(lambda batches: in_batches(windows(batches), schema), WINDOWS)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn in a window."""
    return [tuple(map(unescape, turn.removeprefix(TURN).split(TEXT, 1)))
            for turn in formatted.split(END)[:-1]]


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Read windows back: per conversation, digests of all turns and of all text to learn.

    Takes windows as :func:`format_windows` returns them, a conversation's in order and in
    one partition.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()),
                        ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                        ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()),
                        ("n_windows", pa.int64())])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        row = turns = loss = None
        for window in (w for batch in batches for w in batch.to_pylist()):
            if window["window"] == 0:
                if row:
                    yield row | {"turns_sha256": turns.hexdigest(), "loss_sha256": loss.hexdigest()}
                row = {"conv_id": window["conv_id"], "n_turns": 0, "loss_chars": 0,
                       "formatted_chars": 0, "n_windows": 0}
                turns, loss = hashlib.sha256(), hashlib.sha256()
            formatted = window["formatted"]
            for role, text in read_turns(formatted)[window["repeated"]:]:
                turns.update(f"{role}\n{text}\n".encode())
                row["n_turns"] += 1
            for span in window["loss"]:
                learnt = unescape(formatted[span["start"]:span["end"]])
                loss.update(learnt.encode())
                row["loss_chars"] += len(learnt)
            row["formatted_chars"] += len(formatted)
            row["n_windows"] += 1
        if row:
            yield row | {"turns_sha256": turns.hexdigest(), "loss_sha256": loss.hexdigest()}

    return windows.mapInArrow(
        lambda batches: in_batches(digests(batches), schema),
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
        "formatted_chars long, n_windows long")
