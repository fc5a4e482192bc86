"""Chat formatting: records of different layouts as training text with a loss mask.

The nested field paths of a record are hashed, and the fingerprint selects a
declarative mapping from its fields to turns (``turn``, ``role``, ``text``).
Turns are then written in one template that marks where each begins and ends.
Strings in a text that could pass for such marks get a backslash, which reading
takes away again.

Conversations are ordered by ranges of conversation and turn, so a very long
one is shared by several tasks.  It is stored in parts of bounded size.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.llm.words import slices


@dataclass(frozen=True)
class Layout:
    """Where the turns of a record are.

    Either ``turns`` names the fields that make up each role's text, or
    ``role`` and ``text`` are fields of each element of the array ``each`` (of
    the record itself, which then is one turn and has its number in ``turn``).
    """

    turns: tuple[tuple[str, tuple[str, ...]], ...] = ()
    each: str = ""
    role: str = ""
    text: str = ""

    @property
    def paths(self) -> frozenset[str]:
        if self.turns:
            return frozenset(field for _, fields in self.turns for field in fields)
        own = (self.role, self.text) if self.each else ("turn", self.role, self.text)
        return frozenset(f"{self.each}.{field}".lstrip(".") for field in own)


def _pair(asked: tuple[str, ...], answer: str) -> Layout:
    return Layout((("user", asked), ("assistant", (answer,))))


LAYOUTS = (
    Layout(role="role", text="text"),
    Layout(each="messages", role="role", text="content"),
    Layout(each="conversations", role="from", text="value"),
    _pair(("instruction", "input"), "output"),
    _pair(("instruction",), "output"),
    _pair(("instruction",), "response"),
    _pair(("prompt",), "response"),
    _pair(("prompt",), "completion"),
    _pair(("question",), "answer"),
)

#: Other names of the roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}
UNKNOWN = "unknown"

TURNS = "conv_id bigint, turn bigint, role string, text string"
PARTS = "conv_id bigint, part bigint, whole boolean, text string, loss array<struct<start:int,end:int>>"

#: First characters of the marks of common chat templates, with what follows them.
MARK = re.compile(r"<\\*(?=\||/?s>)|\|\\*(?=>)|\[\\*(?=/?INST\])")
TURN = re.compile(r"<\|(.*?)\|>\n(.*?)<\|end\|>\n", re.DOTALL)
#: A part ends with the turn that brings it to this many characters.
PART_CHARS = 1 << 20


def escape(text: str) -> str:
    return MARK.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    return MARK.sub(lambda m: m[0][:-1], text)


def fingerprint(paths: Iterable[str]) -> str:
    return hashlib.md5("\n".join(sorted(paths)).encode("utf-8", "replace")).hexdigest()


class Mappings:
    """The layout for each fingerprint.  New ones are resolved once: to the layout with the most fields of those they hold."""

    def __init__(self, layouts: tuple[Layout, ...] = LAYOUTS):
        self.layouts = layouts
        self.known: dict[str, Layout | None] = {fingerprint(x.paths): x for x in layouts}

    def find(self, paths: frozenset[str]) -> Layout | None:
        code = fingerprint(paths)
        if code not in self.known:
            self.known[code] = max((x for x in self.layouts if x.paths <= paths), key=lambda x: len(x.paths), default=None)
        return self.known[code]


def schema_paths(kind: T.DataType, before: str = "") -> Iterator[str]:
    """The nested field paths of a type; arrays add no step."""
    while isinstance(kind, T.ArrayType):
        kind = kind.elementType
    if isinstance(kind, T.StructType):
        for field in kind:
            yield from schema_paths(field.dataType, f"{before}.{field.name}".lstrip("."))
    else:
        yield before


def record_paths(value: object, before: str = "") -> Iterator[str]:
    """The nested field paths of a parsed JSON value."""
    if isinstance(value, dict):
        for key, inner in value.items():
            yield from record_paths(inner, f"{before}.{key}".lstrip("."))
    elif isinstance(value, list) and value:
        for inner in value:
            yield from record_paths(inner, before)
    else:
        yield before


def turns_of_table(records: DataFrame, key: str = "conv_id", layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """The turns of a table whose columns follow one of the layouts: ``conv_id``, ``turn``, ``role``, ``text``.

    Other columns are ignored.  A table of no known layout is an error.  A null
    text is an empty one; a null array has no turns.
    """
    layout = Mappings(layouts).find(frozenset(schema_paths(records.schema)))
    if layout is None:
        raise ValueError(f"No layout fits the columns {', '.join(records.columns)}.")
    own = F.col(key).cast("long").alias("conv_id")
    if layout.turns:
        made = [F.struct(F.lit(role).alias("role"), F.concat_ws("\n", *fields).alias("text")) for role, fields in layout.turns]
        rows = records.select(own, F.posexplode(F.array(*made)).alias("turn", "t")).select("conv_id", "turn", "t.role", "t.text")
    elif layout.each:
        rows = records.select(own, F.posexplode(layout.each).alias("turn", "t"))
        rows = rows.select("conv_id", "turn", F.col("t")[layout.role].alias("role"), F.col("t")[layout.text].alias("text"))
    else:
        rows = records.select(own, "turn", F.col(layout.role).alias("role"), F.col(layout.text).alias("text"))
    role = F.coalesce("role", F.lit(""))
    names = F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])
    return rows.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce(names[role], role).alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def turns_of_json(lines: DataFrame, key: str = "conv_id", column: str = "record", layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """The turns of JSON records, each of which may have a layout of its own; columns as for tables.

    A line that is no JSON object of a known layout becomes one turn of role
    ``unknown`` that holds the line, so nothing is lost.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mappings = Mappings(layouts)
        for batch in batches:
            for part in slices(batch, column):
                rows = [(conv, *turn) for conv, line in zip(part["conv_id"].to_pylist(), part[column].to_pylist()) for turn in record_turns(line or "", mappings)]
                kinds = (pa.int64(), pa.int64(), pa.string(), pa.string())
                yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names=["conv_id", "turn", "role", "text"])

    return lines.select(F.col(key).cast("long").alias("conv_id"), column).mapInArrow(run, TURNS)


def record_turns(line: str, mappings: Mappings) -> list[tuple[int, str, str]]:
    """Number, role and text of each turn of a JSON record."""

    def text(value: object) -> str:
        return "" if value is None else value if isinstance(value, str) else json.dumps(value, ensure_ascii=False)

    try:
        record = json.loads(line)
        layout = mappings.find(frozenset(record_paths(record))) if isinstance(record, dict) else None
    except (ValueError, RecursionError):
        layout = None
    if layout is None:
        return [(0, UNKNOWN, line)]
    if layout.turns:
        made = [(role, "\n".join(text(record[f]) for f in fields if record[f] is not None)) for role, fields in layout.turns]
        return [(i, *turn) for i, turn in enumerate(made)]
    found = record[layout.each] if layout.each else [record]
    found = [x if isinstance(x, dict) else {layout.text: x} for x in (found if isinstance(found, list) else [found])]
    roles = [text(x.get(layout.role)) for x in found]
    first = record["turn"] if not layout.each and isinstance(record["turn"], int) else 0
    return [(first + i, ROLES.get(role, role), text(x.get(layout.text))) for i, (role, x) in enumerate(zip(roles, found))]


def format_chats(turns: DataFrame, learnt: str = "assistant") -> DataFrame:
    """Write each conversation in the template: ``conv_id``, ``part``, ``whole``, ``text`` and ``loss``.

    ``loss`` holds the code-point offsets of the texts of role ``learnt``.
    Most conversations are ``whole``, that is, one row.  The parts of others
    continue each other in the order of ``part``.  Turns with equal numbers are
    ordered by role, and repeated rows are repeated turns.  Turns without a
    conversation belong together.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, now, first, cut = TaskContext.get().partitionId() << 32, None, True, False
        pieces, size, loss, done, ready = [], 0, [], [], 0
        for batch in batches:
            for part in slices(batch):
                for conv, role, text in zip(part["conv_id"].to_pylist(), part["role"].to_pylist(), part["text"].to_pylist()):
                    if pieces and (conv != now or size >= PART_CHARS):
                        more = conv == now
                        done.append((now, number, not (first or cut or more), "".join(pieces), loss))
                        number, ready, first, cut = number + 1, ready + size, first and more, more
                        pieces, size, loss = [], 0, []
                        if ready >= PART_CHARS:
                            yield rows(done)
                            done, ready = [], 0
                    now, head, text = conv, f"<|{escape(role or '')}|>\n", escape(text or "")
                    if role == learnt:
                        loss.append({"start": size + len(head), "end": size + len(head) + len(text)})
                    pieces.append(f"{head}{text}<|end|>\n")
                    size += len(pieces[-1])
        if pieces:
            # The next task may go on with the last conversation, as this one may have with its first.
            done.append((now, number, False, "".join(pieces), loss))
        yield rows(done)

    def rows(done: list[tuple]) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int64(), pa.bool_(), pa.string(), pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))
        return pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], kind) for i, kind in enumerate(kinds)], names=["conv_id", "part", "whole", "text", "loss"])

    order = ["conv_id", "turn", "role", F.xxhash64("text")]
    return turns.select("conv_id", "turn", "role", "text").repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(run, PARTS)


def read_turns(text: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a formatted text."""
    return [(unescape(role), unescape(own)) for role, own in TURN.findall(text)]


def digests(parts: DataFrame) -> DataFrame:
    """Checksums of formatted conversations, from their turns as read back and from the text under the loss mask.

    Columns: ``conv_id``, ``n_turns``, ``turns_sha256`` (role and text of each
    turn, a line feed after each), ``loss_chars``, ``loss_sha256`` and
    ``formatted_chars``.  A checksum needs its text in order, so the parts of a
    long conversation pass one task, one at a time.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, open_one, done = None, None, []
        for batch in batches:
            for part in slices(batch):
                for conv, text, loss in zip(part["conv_id"].to_pylist(), part["text"].to_pylist(), part["loss"].to_pylist()):
                    if open_one is None or conv != now:
                        if open_one:
                            done.append(closed(now, open_one))
                        now, open_one = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                    turns = read_turns(text)
                    learnt = "".join(unescape(text[s["start"] : s["end"]]) for s in loss)
                    open_one[0] += len(turns)
                    open_one[1].update("".join(f"{role}\n{own}\n" for role, own in turns).encode())
                    open_one[2] += len(learnt)
                    open_one[3].update(learnt.encode())
                    open_one[4] += len(text)
                yield rows(done)
                done = []
        yield rows([closed(now, open_one)] if open_one else [])

    def closed(conv: int | None, sums: list) -> tuple:
        return conv, *(s if isinstance(s, int) else s.hexdigest() for s in sums)

    def rows(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], kind) for i, kind in enumerate(kinds)], names=names)

    schema = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    apart = parts.where("not whole").repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return parts.where("whole").mapInArrow(run, schema).unionByName(apart.mapInArrow(run, schema))
