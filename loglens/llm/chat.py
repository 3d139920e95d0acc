"""Conversations as training text.

A template states the marks around a turn, whose text is trained on, and which
role may follow which. A finite-state machine walks the turns and emits text
segments, each with a loss flag. Marks inside a text are escaped so that they
can't end the turn, and reading the formatted text back gives the turns unchanged.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """Marks start with ``<|``. ``next_roles`` has the roles allowed after each; after ``None``, the first."""

    turn_start: str = "<|im_start|>"
    turn_end: str = "<|im_end|>\n"
    trained: frozenset = frozenset({"assistant"})
    next_roles: dict = field(default_factory=lambda: {
        None: {"system", "user"}, "system": {"user"}, "user": {"assistant"}, "assistant": {"user"}})

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """The turn as (text, is trained on)."""
        header = role.replace("\\", "\\\\").replace("\n", "\\n")
        return [(f"{self.turn_start}{header}\n", False), (escape(text), role in self.trained), (self.turn_end, False)]

    def turns(self, formatted: str) -> tuple[list[tuple[str, str]], str]:
        """The whole turns at the start of formatted text, and what follows them."""
        turn = re.compile(f"{re.escape(self.turn_start)}([^\n]*)\n(.*?){re.escape(self.turn_end)}", re.DOTALL)
        found, at = [], 0
        while match := turn.match(formatted, at):
            role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], match[1])
            found.append((role, unescape(match[2])))
            at = match.end()
        return found, formatted[at:]


def escape(text: str) -> str:
    """``<|`` gets a backslash inside, and one more if it has some already."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def format_conversations(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """(conv_id, segment, text, loss, in_order) for every turn of ``turns`` (conv_id, turn, role, text).

    ``in_order`` is false from the first turn whose role may not stand there;
    such conversations are formatted all the same. Null roles and texts count as
    empty, and rows with the same turn number go by role, then text. A
    conversation lies in one partition in order, and is streamed, never held.
    """
    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conversation, state, in_order, segment = object(), None, True, 0
        for batch in batches:
            rows = []
            for conv, missing, role, text in zip(batch["conv_id"], batch["no_id"], batch["role"], batch["text"]):
                conv = None if missing else int(conv)
                if conv != conversation:
                    conversation, state, in_order, segment = conv, None, True, 0
                in_order = in_order and role in template.next_roles.get(state, ())
                state = role
                for part, loss in template.segments(role, text):
                    rows.append((conv, segment, part, loss, in_order))
                    segment += 1
            out = pd.DataFrame(rows, columns=["conv_id", "segment", "text", "loss", "in_order"])
            yield out.astype({"conv_id": "Int64"})

    filled = turns.select("conv_id", F.col("conv_id").isNull().alias("no_id"), "turn",
                          F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    placed = filled.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return placed.drop("turn").mapInPandas(
        walk, "conv_id long, segment long, text string, loss boolean, in_order boolean")


def read_back(segments: DataFrame, template: Template = Template()) -> DataFrame:
    """A row per conversation with what a reader of the formatted text finds.

    ``segments`` as ``format_conversations`` leaves them. Digests are SHA-256:
    of role and text of every turn, each ended by a line feed, and of all text
    that is trained on.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "in_order"]

    class Reading:
        def __init__(self, conv):
            self.conv, self.rest, self.n_turns, self.loss_chars, self.chars, self.in_order = conv, "", 0, 0, 0, True
            self.turns, self.loss = hashlib.sha256(), hashlib.sha256()

        def add(self, text, loss, in_order):
            self.chars += len(text)
            self.in_order = in_order
            if loss:
                plain = unescape(text)
                self.loss_chars += len(plain)
                self.loss.update(plain.encode())
            self.rest += text
            if text.endswith(template.turn_end):
                found, self.rest = template.turns(self.rest)
                for role, said in found:
                    self.turns.update(f"{role}\n{said}\n".encode())
                self.n_turns += len(found)

        def row(self):
            return (self.conv, self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(),
                    self.chars, self.in_order)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reading = None
        for batch in batches:
            done = []
            for conv, missing, *segment in zip(batch["conv_id"], batch["conv_id"].isna(), batch["text"], batch["loss"],
                                               batch["in_order"]):
                conv = None if missing else int(conv)
                if reading is None or conv != reading.conv:
                    done += [reading.row()] if reading else []
                    reading = Reading(conv)
                reading.add(*segment)
            yield pd.DataFrame(done, columns=names).astype({"conv_id": "Int64"})
        if reading:
            yield pd.DataFrame([reading.row()], columns=names).astype({"conv_id": "Int64"})

    return segments.mapInPandas(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                      "loss_sha256 string, formatted_chars long, in_order boolean")
