"""Chat turns as training text with a loss mask, proven to read back unchanged.

A turn is written as ``### Assistant: text</turn>`` and a newline.  A role that is not one
lower-case word is written as ``=`` and its percent-encoded form.  Each turn is rendered, read
again by a parser that splits at every header and end marker, and compared with its source.
Where the two differ, the text holds such a marker itself, or something that looks like an escaped one;
its markers then get a backslash inside (``<\\/turn>``, ``###\\ User: ``), one more than they had, and the
turn is read again.  Most texts thus stay as they are, and none can open or close a turn.

The loss mask covers the text of assistant turns.  Rendering works turn by turn, so one endless
conversation spreads over all tasks; the formatted conversation is its turns one after another.

Turns are ordered by number, those without one first, and ties by what is written.  A null text or
role counts as empty, a null conversation id is an id of its own, repeated rows are repeated
turns, and an empty table gives an empty one.  Other columns are ignored.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_NAME = r"(?:[A-Z][a-z]{0,31}|=[^\s:]*)"
HEADER = re.compile(rf"### ({_NAME}): ")
END = "</turn>"
_MARKER = re.compile(rf"### {_NAME}: |{END}")
#: The start of a marker with any number of backslashes inside.
_ESCAPABLE = re.compile(rf"<\\*(?=/turn>)|###\\*(?= {_NAME}: )")


def escape(text: str) -> str:
    """Every marker in ``text`` with one more backslash inside."""
    return _ESCAPABLE.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    """The inverse of :func:`escape`."""
    return _ESCAPABLE.sub(lambda m: m[0][:-1] if m[0][-1] == "\\" else m[0], text)


def header(role: str) -> str:
    plain = re.fullmatch("[a-z]{1,32}", role)
    return f"### {role.capitalize() if plain else '=' + quote(role, safe='')}: "


def parse(formatted: str) -> list[tuple[str, str]]:
    """The ``(role, text)`` turns of a formatted conversation; an error if it is not one."""
    turns, at = [], 0
    while at < len(formatted):
        head = HEADER.match(formatted, at)
        end = head and _MARKER.search(formatted, head.end())
        if not end or end[0] != END or not formatted.startswith("\n", end.end()):
            raise ValueError(f"no turn at character {at}")
        name = head[1]
        role = unquote(name[1:]) if name[0] == "=" else name.lower()
        turns.append((role, unescape(formatted[head.end():end.start()])))
        at = end.end() + 1
    return turns


def _reads_back(formatted: str, turn: tuple[str, str]) -> bool:
    try:
        return parse(formatted) == [turn]
    except ValueError:
        return False


def render(role: str, text: str) -> tuple[str, int, int]:
    """A formatted turn and the start and end of its text in it."""
    start, body = header(role), text
    while not _reads_back(formatted := f"{start}{body}{END}\n", (role, text)):
        if body != text:
            raise ValueError("a turn does not read back")
        body = escape(text)
    return formatted, len(start), len(start) + len(body)


def format_turns(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text", learn: str = "assistant") -> DataFrame:
    """``conv_id, turn, formatted, loss_start, loss_end`` for every row.

    The mask is given in characters of ``formatted`` and is empty for roles other than ``learn``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [render(r, t) for r, t in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            ends = [end if r == learn else start for (_, start, end), r in zip(made, batch.column(2).to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([m[0] for m in made], pa.string()),
                 pa.array([m[1] for m in made], pa.int64()), pa.array(ends, pa.int64())],
                ["conv_id", "turn", "formatted", "loss_start", "loss_end"])

    empty = F.lit("")
    rows = turns.select(F.col(conversation).cast("long").alias("conv_id"), F.col(turn).cast("long").alias("turn"),
                        F.coalesce(role, empty).alias("role"), F.coalesce(text, empty).alias("text"))
    return rows.mapInArrow(run, "conv_id long, turn long, formatted string, loss_start long, loss_end long")


class _Reader:
    """What one formatted conversation says, read turn by turn."""

    def __init__(self, conversation: int | None):
        self.conversation, self.turns, self.learnt, self.size = conversation, 0, 0, 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, start: int, end: int) -> None:
        for role, text in parse(formatted):
            self.turns += 1
            self.all.update(f"{role}\n{text}\n".encode())
        learnt = unescape(formatted[start:end])
        self.learnt += len(learnt)
        self.loss.update(learnt.encode())
        self.size += len(formatted)

    def row(self) -> tuple:
        return self.conversation, self.turns, self.all.hexdigest(), self.learnt, self.loss.hexdigest(), self.size


_READ = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                   ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    reader = None
    for batch in batches:
        done = []
        for conversation, *turn in zip(*(batch.column(i).to_pylist() for i in (0, 2, 3, 4))):
            if reader is None or reader.conversation != conversation:
                if reader:
                    done.append(reader.row())
                reader = _Reader(conversation)
            reader.add(*turn)
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), _READ)], schema=_READ)
    if reader:
        yield pa.RecordBatch.from_arrays([pa.array([c], f.type) for c, f in zip(reader.row(), _READ)], schema=_READ)


def read_conversations(formatted: DataFrame) -> DataFrame:
    """What trainers will see of each formatted conversation, to compare with its source.

    Per conversation: its turns and the text under the mask with their checksums, unescaped, and
    the characters of both.  A conversation streams through one task, as its checksum needs
    all turns in order; the task holds one batch of turns at a time.
    """
    rows = formatted.select("conv_id", "turn", "formatted", "loss_start", "loss_end").repartition("conv_id") \
        .sortWithinPartitions("conv_id", "turn", "formatted")
    return rows.mapInArrow(_read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                                  "formatted_chars long")
