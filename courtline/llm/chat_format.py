"""Conversations as training text, from which every turn can be read back.

Control strings mark the turns.  A text may hold the same strings, so each
turn is parsed again as soon as it is written: if the parser does not give back
the very role and text, everything in them that could be taken for a control
string is escaped, which the parser undoes.  Only texts that conflict change.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

PART_CHARS = 1 << 24    # a longer conversation continues in the next row


class GrammarError(ValueError):
    """A text does not follow the grammar of formatted conversations."""


@dataclass(frozen=True)
class Template:
    """Opening and closing control strings of the turns of each role.

    No control string may occur within another one or begin like the rest of
    another; the openings must differ.  ``others`` serves all other roles and
    has the role's name between its opening and ``named``.
    """
    turns: tuple[tuple[str, str, str], ...]
    others: tuple[str, str, str]

    def controls(self) -> list[str]:
        marks = [mark.strip() for _, *pair in self.turns for mark in pair] + [mark.strip() for mark in self.others]
        return sorted({mark for mark in marks if mark}, key=len, reverse=True)


INSTRUCT = Template(
    turns=(("system", "<<SYS>> ", " <</SYS>>"), ("user", "[INST] ", " [/INST]"), ("assistant", " ", " </s>")),
    others=("[ROLE] ", " [/ROLE] ", " </s>"))


class ChatGrammar:
    """Writes turns by a template, and parses them again."""

    def __init__(self, template: Template = INSTRUCT):
        self.by_role = {role: (opening, closing) for role, opening, closing in template.turns}
        self.openings = sorted(template.turns, key=lambda turn: -len(turn[1]))
        self.others = template.others
        controls = template.controls()
        self.control = re.compile("|".join(map(re.escape, controls)))
        firsts, rests = "".join({c[0] for c in controls}), "|".join(sorted({re.escape(c[1:]) for c in controls}))
        # A control string with any number of backslashes after its first character.
        self.to_escape = re.compile(rf"([{re.escape(firsts)}])(\\*)(?={rests})")
        self.escaped = re.compile(rf"([{re.escape(firsts)}])\\(\\*)(?={rests})")

    def escape(self, text: str) -> str:
        return self.to_escape.sub(r"\1\\\2", text)

    def unescape(self, text: str) -> str:
        return self.escaped.sub(r"\1\2", text)

    def _write(self, role: str, text: str) -> tuple[str, int]:
        """A turn as written, and where its text begins in it."""
        if role in self.by_role:
            opening, closing = self.by_role[role]
        else:
            before, named, closing = self.others
            opening = f"{before}{role}{named}"
        return f"{opening}{text}{closing}", len(opening)

    def write(self, role: str, text: str) -> tuple[str, int, int]:
        """A turn that parses to exactly this role and text, with the place and length of the written text."""
        name, body = role, text
        for _ in range(2):
            written, start = self._write(name, body)
            if self._reads_as(written, role, text):
                return written, start, len(body)
            name, body = role if role in self.by_role else self.escape(role), self.escape(text)
        raise GrammarError(f"a turn of role {role!r} cannot be told from the template's control strings")

    def _reads_as(self, written: str, role: str, text: str) -> bool:
        try:
            return list(self.parse(written)) == [(role, text)]
        except GrammarError:
            return False

    def _until(self, written: str, at: int, mark: str) -> tuple[str, int]:
        """The text up to the next control string, which must be that of ``mark``."""
        found = self.control.search(written, at)
        if found is None or found[0] != mark.strip():
            raise GrammarError(f"expected {mark.strip()!r} after character {at}")
        begin = found.start() - (len(mark) - len(mark.lstrip()))
        end = begin + len(mark)
        if begin < at or written[begin:end] != mark:
            raise GrammarError(f"expected {mark!r} at character {begin}")
        return self.unescape(written[at:begin]), end

    def parse(self, written: str) -> Iterator[tuple[str, str]]:
        """The turns of a formatted text; the next characters always decide what follows."""
        at = 0
        while at < len(written):
            if written.startswith(self.others[0], at):
                role, at = self._until(written, at + len(self.others[0]), self.others[1])
                text, at = self._until(written, at, self.others[2])
            else:
                for role, opening, closing in self.openings:
                    if written.startswith(opening, at):
                        text, at = self._until(written, at + len(opening), closing)
                        break
                else:
                    raise GrammarError(f"no turn begins at character {at}")
            yield role, text


def written_turn(role: Column, text: Column, template: Template = INSTRUCT) -> Column:
    """Column with a turn's ``written`` form, and the ``start`` and ``length`` of the text in it."""
    @F.arrow_udf("struct<written: string, start: bigint, length: bigint>")
    def write(roles: pa.Array, texts: pa.Array) -> pa.Array:
        grammar = ChatGrammar(template)
        turns = [grammar.write(*turn) for turn in zip(roles.to_pylist(), texts.to_pylist())]
        columns = zip(*turns) if turns else ([], [], [])
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64()))],
                                          ["written", "start", "length"])

    return write(F.coalesce(role, F.lit("")), F.coalesce(text, F.lit("")))


def format_conversations(turns: DataFrame, template: Template = INSTRUCT, learn_from: str = "assistant",
                         part_chars: int = PART_CHARS) -> DataFrame:
    """Write each conversation (rows conv_id, turn, role, text) as one text with its loss mask.

    Returns conv_id, ``part``, ``text`` and ``loss``: start and length, in
    characters, of every text of the role to learn from.  A conversation is one
    row with part 0; one of more than ``part_chars`` characters goes on in
    further rows, cut between turns, so no task ever holds more than that of it.
    The rows of a conversation follow each other in one partition.

    Turns are ordered by number; repeated ones all stay, ordered by their written form.  A null
    role or text counts as empty.  Rows with a null conv_id are one conversation.
    """
    mark = StructType([StructField("start", LongType()), StructField("length", LongType())])
    schema = StructType([StructField("conv_id", turns.schema["conv_id"].dataType), StructField("part", LongType()),
                         StructField("text", StringType()), StructField("loss", ArrayType(mark))])
    columns = to_arrow_schema(schema)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, part, pieces, chars, loss = None, 0, [], 0, []

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{"conv_id": current, "part": part, "text": "".join(pieces), "loss": loss}],
                                              schema=columns)

        for batch in batches:
            for turn in batch.to_pylist():
                if pieces and (turn["conv_id"] != current or chars >= part_chars):
                    yield row()
                    part = part + 1 if turn["conv_id"] == current else 0
                    pieces, chars, loss = [], 0, []
                current = turn["conv_id"]
                pieces.append(turn["written"])
                if turn["learnt"]:
                    loss.append({"start": chars + turn["start"], "length": turn["length"]})
                chars += len(turn["written"])
        if pieces:
            yield row()

    # Turns are written where they lie; only then does a conversation come together.
    written = turns.select("conv_id", "turn", F.coalesce(F.col("role") == learn_from, F.lit(False)).alias("learnt"),
                           written_turn(F.col("role"), F.col("text"), template).alias("as"))
    ordered = written.select("conv_id", "turn", "learnt", "as.*").repartition("conv_id").sortWithinPartitions(
        "conv_id", "turn", "written")
    return ordered.mapInArrow(join, schema)


def conversation_digests(formatted: DataFrame, template: Template = INSTRUCT) -> DataFrame:
    """Per conversation, what its formatted text says: turns and learnt texts with their digests, and its length.

    Reads the rows of ``format_conversations`` as they come, one part at a time.
    """
    schema = StructType([formatted.schema["conv_id"], StructField("n_turns", LongType()),
                         StructField("turns_sha256", StringType()), StructField("loss_chars", LongType()),
                         StructField("loss_sha256", StringType()), StructField("formatted_chars", LongType())])
    columns = to_arrow_schema(schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grammar = ChatGrammar(template)
        rows, state = [], None

        def ended() -> dict:
            conv_id, n_turns, turns, loss_chars, loss, chars = state
            return {"conv_id": conv_id, "n_turns": n_turns, "turns_sha256": turns.hexdigest(), "loss_chars": loss_chars,
                    "loss_sha256": loss.hexdigest(), "formatted_chars": chars}

        for batch in batches:
            for row in batch.to_pylist():
                if row["part"] == 0:
                    rows += [ended()] if state else []
                    state = [row["conv_id"], 0, sha256(), 0, sha256(), 0]
                for role, text in grammar.parse(row["text"]):
                    state[1] += 1
                    state[2].update(f"{role}\n{text}\n".encode())
                for span in row["loss"]:
                    text = grammar.unescape(row["text"][span["start"]:span["start"] + span["length"]])
                    state[3] += len(text)
                    state[4].update(text.encode())
                state[5] += len(row["text"])
            yield pa.RecordBatch.from_pylist(rows, schema=columns)
            rows = []
        if state:
            yield pa.RecordBatch.from_pylist([ended()], schema=columns)

    return formatted.mapInArrow(read, schema)
