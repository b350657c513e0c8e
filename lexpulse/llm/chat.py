"""Conversations from records of many layouts, as one text each with a mask of what to learn.

Prompts and answers, instructions, and lists of messages name the same things differently.
The nested field paths of a record are hashed, and this fingerprint selects a declarative
mapping to turns. Everything runs in SQL expressions.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TURNS = "array<struct<role: string, text: string>>"


@dataclass(frozen=True)
class Layout:
    """Where a record keeps its turns.

    ``each`` names an array of messages; without it, the record itself is the message.
    A message has its ``role`` and its ``text`` under the given fields. ``fixed`` is for
    records without roles: each role with the fields that make up its text.
    """

    role: str = ""
    text: str = ""
    each: str = ""
    fixed: tuple[tuple[str, tuple[str, ...]], ...] = ()

    @property
    def paths(self) -> tuple[str, ...]:
        """The nested field paths that a record of this layout has."""
        own = [field for _, fields in self.fixed for field in fields] or [self.role, self.text]
        return tuple(sorted(f"{self.each}[].{field}" if self.each else field for field in own))


LAYOUTS = (
    Layout(role="role", text="text"),
    Layout(role="role", text="content"),
    Layout(each="messages", role="role", text="content"),
    Layout(each="conversations", role="from", text="value"),
    Layout(fixed=(("user", ("prompt",)), ("assistant", ("response",)))),
    Layout(fixed=(("user", ("prompt",)), ("assistant", ("completion",)))),
    Layout(fixed=(("user", ("question",)), ("assistant", ("answer",)))),
    Layout(fixed=(("user", ("instruction",)), ("assistant", ("output",)))),
    Layout(fixed=(("user", ("instruction", "input")), ("assistant", ("output",)))),
)
#: Other names of the two roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


@dataclass(frozen=True)
class Template:
    """Marks turns as ``start role, line end, text, end, line end``.

    Where a text holds one of the two marks, a backslash is put after the mark's first character; a
    text that already has backslashes there gets one more. So marks never occur in a text,
    and taking one backslash away restores it.
    """

    start: str = "<|turn|>"
    end: str = "<|end|>"

    def __post_init__(self) -> None:
        first, rest = self.start[:1], self.start[1:] + self.end[1:]
        if not first or self.end[:1] != first or first in rest or "\\" in self.start + self.end or min(len(self.start), len(self.end)) < 2:
            raise ValueError("both marks must begin with one character that they do not repeat, and have no backslash")

    @property
    def _rest(self) -> str:
        return "|".join(re.escape(mark[1:]) for mark in (self.start, self.end))

    def escaped(self, text: Column) -> Column:
        first = re.escape(self.start[0])
        return F.regexp_replace(text, F.lit(rf"({first})(\\*)({self._rest})"), F.lit(r"$1\\$2$3"))

    def restored(self, text: Column) -> Column:
        first = re.escape(self.start[0])
        return F.regexp_replace(text, F.lit(rf"({first})\\(\\*)({self._rest})"), F.lit("$1$2$3"))

    def pieces(self, turn: Column, learnt: str) -> Column:
        """A turn as three pieces, of which only the text of the role ``learnt`` is to be learnt."""
        piece = lambda text, learn: F.struct(text.alias("text"), learn.alias("learn"))
        role = F.url_encode(turn["role"])
        return F.array(
            piece(F.concat(F.lit(self.start), role, F.lit("\n")), F.lit(False)),
            piece(self.escaped(turn["text"]), turn["role"] == learnt),
            piece(F.lit(f"{self.end}\n"), F.lit(False)),
        )

    def turns(self, formatted: Column) -> Column:
        """The turns of a formatted text, read back from it."""
        parts = F.split(formatted, re.escape(f"{self.end}\n"))
        head = len(self.start) + 1

        def turn(part: Column) -> Column:
            role = F.substring_index(part, "\n", 1)
            text = part.substr(F.length(role) + 2, F.length(part))
            return F.struct(F.url_decode(role.substr(F.lit(head), F.length(role))).alias("role"), self.restored(text).alias("text"))

        return F.transform(F.slice(parts, 1, F.size(parts) - 1), turn)


def _at(record: Column, field: str, kind: str = "variant") -> Column:
    return F.try_variant_get(record, f"$.{field}", kind)


def _present(record: Column, path: str) -> Column:
    each, _, field = path.rpartition("[].")
    if not each:
        return _at(record, field).isNotNull()
    return F.exists(_at(record, each, "array<variant>"), lambda message: _at(message, field).isNotNull())


def fingerprint(record: Column, layouts: Sequence[Layout] = LAYOUTS) -> Column:
    """A hash of the nested field paths of ``record`` that occur in any layout; others do not matter."""
    known = sorted({path for layout in layouts for path in layout.paths})
    return F.xxhash64(F.concat_ws(",", *(F.when(_present(record, path), path) for path in known)))


def _text(record: Column, field: str) -> Column:
    return F.coalesce(_at(record, field, "string"), F.lit(""))


def _turns_of(record: Column, layout: Layout) -> Column:
    turn = lambda role, text: F.struct(role.alias("role"), text.alias("text"))

    def message(x: Column) -> Column:
        role = _text(x, layout.role)
        names = F.create_map(*(F.lit(name) for pair in ROLES.items() for name in pair))
        return turn(F.coalesce(names[role], role), _text(x, layout.text))

    if layout.each:
        return F.transform(_at(record, layout.each, "array<variant>"), message)
    if not layout.fixed:
        return F.array(message(record))
    joined = lambda fields: F.array_join(F.filter(F.array(*(_text(record, f) for f in fields)), lambda x: x != ""), "\n\n")
    return F.array(*(turn(F.lit(role), joined(fields)) for role, fields in layout.fixed))


def turns_of(record: Column, layouts: Sequence[Layout] = LAYOUTS) -> Column:
    """The turns of a VARIANT record, by the mapping that its fingerprint selects; null if there is none."""
    own, found = fingerprint(record, layouts), F.lit(None)
    for layout in reversed(layouts):
        found = F.when(own == F.xxhash64(F.lit(",".join(layout.paths))), _turns_of(record, layout)).otherwise(found)
    return found.cast(_TURNS)


def format_chats(
    records: DataFrame,
    id_col: str,
    record_col: str,
    order_col: str | None = None,
    layouts: Sequence[Layout] = LAYOUTS,
    template: Template = Template(),
    learnt: str = "assistant",
) -> DataFrame:
    """One row per conversation: ``id_col``, its ``pieces`` in order, and ``n_unknown``.

    ``record_col`` holds VARIANT records of any of the ``layouts``. Records of one id are one
    conversation, in the order of ``order_col``, then of their turns; null comes first. Each record
    without an id is a conversation of its own.

    ``pieces`` have ``text`` and ``learn``; joined, the texts are the formatted conversation, and those
    with ``learn`` make up the loss mask: the texts of the role ``learnt``, and nothing else. A missing or
    null role or text counts as empty. ``n_unknown`` counts records of no known layout, which add no turn.
    Repeated records count each. An empty table gives an empty result. Other columns are ignored.
    """
    order = F.col(order_col) if order_col else F.lit(None).cast("long")
    rows = records.select(F.col(id_col).alias("id"), order.alias("order"), turns_of(F.col(record_col), layouts).alias("turns"))
    one = F.struct("order", "turns")
    grouped = rows.where("id is not null").groupBy("id").agg(F.array_sort(F.collect_list(one)).alias("records"))
    alone = rows.where("id is null").select("id", F.array(one).alias("records"))
    turns = F.flatten(F.filter("records.turns", lambda x: x.isNotNull()))
    return grouped.unionByName(alone).select(
        F.col("id").alias(id_col),
        F.flatten(F.transform(turns, lambda turn: template.pieces(turn, learnt))).alias("pieces"),
        F.size(F.filter("records.turns", lambda x: x.isNull())).cast("long").alias("n_unknown"),
    )


def chat_digests(chats: DataFrame, id_col: str, template: Template = Template()) -> DataFrame:
    """Per row of ``format_chats``, read back from it: its turns, what is learnt, and the length of the whole.

    ``turns_sha256`` is a digest of each turn's role, a line end, its text and a line end; ``loss_sha256`` of
    all text to learn, in its original form.
    """
    formatted = F.array_join("pieces.text", "")
    learnt = F.filter("pieces", lambda piece: piece["learn"])
    loss = F.array_join(F.transform(learnt, lambda piece: template.restored(piece["text"])), "")
    read = chats.select(id_col, template.turns(formatted).alias("turns"), loss.alias("loss"), F.length(formatted).alias("size"))
    lines = F.array_join(F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))), "")
    return read.select(
        id_col,
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.col("size").cast("long").alias("formatted_chars"),
    )
