"""Chat formatting in windows of a token budget.

The running token sums of a conversation's turns cut it into spans of whole
turns.  Each window holds the opening system turn, the last turns before its
span that fit the history budget, and its span, within one budget; only assistant turns of the span
are trained on, so repeated ones count once.

A turn is written as ``<|turn|>role<|text|>text<|end|>``.  Control strings inside
roles and texts get a backslash after their first character, one more than they
have, so that reading a window back gives the turns unchanged.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rental_analytics.llm.common import map_blocks, words

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"

#: Control strings that a turn takes, each one token.
MARKS = 3

#: Other templates' control strings, which must not reach a model as text either.
FOREIGN = ["<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|im_start|>", "<|im_end|>", "<|endoftext|>"]

_CONTROL = "|".join(re.escape(c[1:]) for c in [TURN, TEXT, END, *FOREIGN])
_PLAIN = re.compile(rf"([<\[])(\\*)(?={_CONTROL})")
_ESCAPED = re.compile(rf"([<\[])\\(\\*)(?={_CONTROL})")
_TURNS = re.compile(f"{re.escape(TURN)}(.*?){re.escape(TEXT)}(.*?){re.escape(END)}", re.DOTALL)


def escape(text: str) -> str:
    return _PLAIN.sub(r"\1\2\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def write_window(turns: list[dict]) -> tuple[str, list[int]]:
    """The window's text, and start and end (code points) of each part to learn."""
    parts, at, learn = [], 0, []
    for turn in turns:
        head, text = TURN + escape(turn["role"]) + TEXT, escape(turn["text"])
        if turn["new"] and turn["role"] == "assistant":
            learn += [at + len(head), at + len(head) + len(text)]
        parts.append(head + text + END)
        at += len(parts[-1])
    return "".join(parts), learn


def read_window(window: str) -> list[tuple[str, str]]:
    """The roles and texts of a window's turns."""
    return [(unescape(role), unescape(text)) for role, text in _TURNS.findall(window)]


def spans(tokens: list[int], system: bool, budget: int, history: int) -> Iterator[tuple[int, int, int]]:
    """The windows of a conversation with these ``tokens`` a turn: the first turn
    repeated, the first new one, and the end.

    The running sums tell how far history and span reach.  The system turn, which
    every window repeats, counts in each; history gives way to the next new turn.
    """
    ends = [0, *accumulate(tokens)]
    new = 0
    while new < len(tokens):
        room = budget - (tokens[0] if system and new else 0)
        first = bisect_left(ends, max(ends[new] - history, ends[new + 1] - room), min(new, int(system)), new)
        end = max(new + 1, bisect_right(ends, ends[first] + room) - 1)
        yield first, new, end
        new = end


def windows(conversations: DataFrame, budget: int = 1024, history: int = 256) -> DataFrame:
    """``conv_id``, ``window`` (ascending), ``n_repeated`` (leading turns that
    earlier windows had), ``formatted`` and ``learn`` (starts and ends in turn).

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; NULL roles
    and texts are empty.  Turns with equal numbers are ordered by role and text,
    repeated rows are turns of their own, NULL conv_ids are one conversation,
    and other columns are not read.  A turn counts its words and three marks.
    No window exceeds the budget, unless a single new turn and the system turn
    do so by themselves: turns stay whole.
    """
    turns = conversations.select(
        F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    turns = turns.withColumn("tokens", F.size(words(F.col("text"))) + MARKS).withColumn(
        "place", F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    )
    opening = (F.col("place") == 1) & (F.col("role") == "system")
    counts = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("place", "tokens")))["tokens"].alias("tokens"), F.max(F.when(opening, F.col("text"))).alias("system")
    )

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for conv_id, tokens, system in zip(*[c.to_pylist() for c in batch.columns], strict=True):
            for window, (first, new, end) in enumerate(spans(tokens, system is not None, budget, history)):
                rows += [(conv_id, window, place + 1, place >= new, system if place == first else None) for place in range(first, end)]
        kinds = (pa.int64(), pa.int64(), pa.int32(), pa.bool_(), pa.string())
        columns = zip(*rows, strict=True) if rows else [[]] * len(kinds)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["conv", "window", "at", "new", "system"])

    placed = map_blocks(counts, cut, "conv long, window long, at int, new boolean, system string")
    grouped = (
        turns.join(placed, F.col("conv_id").eqNullSafe(F.col("conv")) & (F.col("place") == F.col("at")))
        .groupBy("conv_id", "window")
        .agg(F.max("system").alias("system"), F.sort_array(F.collect_list(F.struct("place", "new", "role", "text"))).alias("turns"))
    )

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        repeated, texts, learn = [], [], []
        for system, turns in zip(batch.column("system").to_pylist(), batch.column("turns").to_pylist(), strict=True):
            if system is not None and turns[0]["place"] > 1:
                turns = [{"role": "system", "text": system, "new": False}, *turns]
            window, spans = write_window(turns)
            repeated.append(sum(not t["new"] for t in turns))
            texts.append(window)
            learn.append(spans)
        return pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), batch.column("window"), pa.array(repeated, pa.int32()), pa.array(texts, pa.string()), pa.array(learn, pa.list_(pa.int32()))],
            names=["conv_id", "window", "n_repeated", "formatted", "learn"],
        )

    return map_blocks(grouped, run, "conv_id long, window long, n_repeated int, formatted string, learn array<int>")


def summary(formatted: DataFrame) -> DataFrame:
    """Per conversation, read back from its windows: turns, digests of all turns
    and of the text to learn, and the length of the formatted text."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        n, said, learnt, chars = [], [], [], []
        for repeated, window, learn in zip(*[batch.column(c).to_pylist() for c in ("n_repeated", "formatted", "learn")], strict=True):
            turns = read_window(window)[repeated:]
            n.append(len(turns))
            said.append("".join(f"{role}\n{text}\n" for role, text in turns))
            learnt.append("".join(unescape(window[a:b]) for a, b in zip(learn[::2], learn[1::2], strict=True)))
            chars.append(len(window))
        return pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), batch.column("window"), pa.array(n, pa.int64()), pa.array(said, pa.string()), pa.array(learnt, pa.string()), pa.array(chars, pa.int64())],
            names=["conv_id", "window", "n", "said", "learnt", "chars"],
        )

    parts = map_blocks(formatted, run, "conv_id long, window long, n long, said string, learnt string, chars long")
    text = lambda c: F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("window", c))), lambda x: x[c]), "")
    joined = parts.groupBy("conv_id").agg(
        F.sum("n").alias("n_turns"), text("said").alias("said"), text("learnt").alias("learnt"), F.sum("chars").alias("formatted_chars")
    )
    return joined.select(
        "conv_id", "n_turns", F.sha2("said", 256).alias("turns_sha256"), F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"), "formatted_chars",
    )
