"""Chat transcripts as training text with a loss mask.

A template states which role may follow which, how a turn is marked, and whose text is
learned.  A state machine walks through the turns of each conversation and emits text
segments, each with a flag that says whether it counts in the loss.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.session import materialize


@dataclass(frozen=True)
class ChatTemplate:
    """``follows`` names the roles allowed after each role, and after None at the start."""

    turn_start: str = "<|im_start|>"
    text_start: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    learned: frozenset[str] = frozenset({"assistant"})
    follows: dict[str | None, tuple[str, ...]] = field(
        default_factory=lambda: {None: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
    )

    def __post_init__(self) -> None:
        if any(len(mark) < 2 or "\\" in mark[:2] for mark in self.marks):
            raise ValueError("a mark needs two characters at least, and no backslash in its first two")
        if any(b.startswith(a[1:]) or a[1:].startswith(b) for a in self.marks for b in self.marks):
            raise ValueError("the last character of a text and the mark after it could be read as another mark")

    @property
    def marks(self) -> tuple[str, str, str]:
        return self.turn_start, self.text_start, self.turn_end

    def _openings(self, inside: str) -> re.Pattern[str]:
        """The first two characters of each mark, with backslashes and then ``inside`` between them."""
        pairs = sorted({(re.escape(mark[0]), re.escape(mark[1])) for mark in self.marks})
        return re.compile("|".join(f"(?<={first})(?=\\\\*{second}){inside}" for first, second in pairs))

    def escaped(self, text: str) -> str:
        """``text`` in which no mark begins: between the first two characters of one stands one more backslash."""
        return self._openings("").sub(r"\\", text)

    def unescaped(self, text: str) -> str:
        """The text that ``escaped`` was given."""
        return self._openings(r"\\").sub("", text)


SEGMENTS = "conv_id long, place long, in_order boolean, segments array<struct<text: string, loss: boolean>>"


def _conversations(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[int | None, Iterator[tuple]]]:
    """Rows sorted by conversation, one after the other, so that no conversation is held whole."""
    rows = (row for batch in batches for row in batch.astype({"conv_id": "Int64"}).itertuples(index=False))
    return groupby(rows, key=lambda row: None if pd.isna(row.conv_id) else int(row.conv_id))


def format_conversations(turns: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """One row of ``segments`` for each row of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    The segments of a conversation, by ``place``, are its formatted text.  ``in_order`` is false
    from the first turn on that the template does not allow, an unknown role included; such turns
    are formatted all the same.  Null roles and texts are empty.  Rows that share a turn number
    follow one another by role and text, repeated rows too.
    """
    t = template or ChatTemplate()

    def formatted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out = []
        for conv_id, rows in _conversations(batches):
            state, in_order = None, True
            for place, row in enumerate(rows):
                in_order = in_order and row.role in t.follows.get(state, ())
                state = row.role
                segments = [(t.turn_start + t.escaped(row.role) + t.text_start, False), (t.escaped(row.text), row.role in t.learned), (t.turn_end, False)]
                out.append((conv_id, place, in_order, [{"text": text, "loss": loss} for text, loss in segments]))
                if len(out) == 2_000:
                    yield pd.DataFrame(out, columns=["conv_id", "place", "in_order", "segments"])
                    out = []
        yield pd.DataFrame(out, columns=["conv_id", "place", "in_order", "segments"])

    text = lambda name: F.coalesce(name, F.lit("")).alias(name)
    rows = turns.select("conv_id", "turn", text("role"), text("text"))
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInPandas(formatted, SEGMENTS)


def conversation_digests(formatted: DataFrame, template: ChatTemplate | None = None) -> DataFrame:
    """What can be read back from formatted conversations: their turns and their learned text, as digests."""
    t = template or ChatTemplate()
    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "in_order"]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out = []
        for conv_id, rows in _conversations(batches):
            turns, loss, n_turns, loss_chars, chars, in_order = hashlib.sha256(), hashlib.sha256(), 0, 0, 0, True
            for row in rows:
                whole = "".join(s["text"] for s in row.segments)
                for turn in whole.split(t.turn_start)[1:]:
                    role, text = turn.removesuffix(t.turn_end).split(t.text_start)
                    turns.update(f"{t.unescaped(role)}\n{t.unescaped(text)}\n".encode())
                    n_turns += 1
                learned = t.unescaped("".join(s["text"] for s in row.segments if s["loss"]))
                loss.update(learned.encode())
                loss_chars, chars, in_order = loss_chars + len(learned), chars + len(whole), in_order and row.in_order
            out.append((conv_id, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars, in_order))
            if len(out) == 2_000:
                yield pd.DataFrame(out, columns=columns)
                out = []
        yield pd.DataFrame(out, columns=columns)

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, in_order boolean"
    return formatted.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInPandas(read, schema)


def formatted_digests(turns: DataFrame) -> DataFrame:
    """Format all ``turns``, store the result, and describe what is read back from it."""
    return conversation_digests(materialize(format_conversations(turns)))
