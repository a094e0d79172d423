"""Repair of conversations whose roles do not take turns, by the cheapest edits.

A repaired conversation is empty, or an optional system message followed by
pairs of user and assistant messages.  The cheapest edits are found message by
message: for every role that may have spoken last, only the best way to get
there survives.  The ways form a tree.  As soon as all survivors share an ancestor, the
edits up to it are certain, and they are handed on and forgotten.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

BLANKS = " \t\n\v\f\r"
START, SYSTEM, USER, ASSISTANT = "", "s", "u", "a"
#: Who may speak after whom, by the initials of their roles.
FOLLOWERS = {START: "su", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
ROLES = {USER: "user", ASSISTANT: "assistant"}
COMPLETE = (START, ASSISTANT)


class Costs(NamedTuple):
    rerole: int = 1
    delete: int = 2
    insert: int = 5
    keep_truncated: int = 5


class Message(NamedTuple):
    turn: int | None
    role: str
    text: str
    repeated: bool = False

    @property
    def fault(self) -> str | None:
        """The first fault of a message: blank, duplicate (role and text as before) or truncated (no end mark)."""
        spoken = self.text.rstrip(BLANKS)
        if not spoken:
            return "blank"
        if self.repeated:
            return "duplicate"
        return None if spoken[-1] in ".!?" else "truncated"


class Edit(NamedTuple):
    """K(eep), R(erole), D(elete) or I(nsert); ``role`` is the new role, and ``message`` is missing for inserted ones."""

    kind: str
    role: str | None
    message: Message | None


class _Step:
    """A node of the tree of edits; ``next`` holds the steps that survivors took from here."""

    __slots__ = ("edits", "next", "parent")

    def __init__(self, parent: _Step | None, edits: tuple[Edit, ...]):
        self.parent, self.edits, self.next = parent, edits, set()


@lru_cache(maxsize=4096)
def _choices(last: str, initial: str, fault: str | None, costs: Costs) -> list[tuple[str, int, str, tuple]]:
    """(letters, cost, last speaker, new roles) of each way to treat a message.

    Roles alternate, so a message fits as it is, after one inserted message, or not at all.
    """
    found = [("D", costs.delete, last, (None,))]
    if fault in ("blank", "duplicate"):
        return found
    extra = costs.keep_truncated if fault else 0
    inserted = FOLLOWERS[last][-1]
    for before, cost, speaker, roles in (("", extra, last, ()), ("I", extra + costs.insert, inserted, (ROLES[inserted],))):
        if initial and initial in FOLLOWERS[speaker]:
            found.append((before + "K", cost, initial, (*roles, None)))
        follower = FOLLOWERS[speaker][-1]
        found.append((before + "R", cost + costs.rerole, follower, (*roles, ROLES[follower])))
    return found


def cheapest_edits(messages: Iterable[Message], costs: Costs = Costs()) -> Iterator[Edit]:
    """The cheapest edits that repair a conversation, in order; of equally cheap ones the first by their letters.

    Survivors stay sorted by the letters of their whole unsettled edits.  Each
    treats a message by letters of which none begins another, so where two ways cost
    the same, the order of their parents, then these letters, compares all of both.
    """
    root = _Step(None, ())
    # Whatever follows, it costs at most this much more after one speaker than after another.
    reach = costs.delete + 2 * costs.insert
    survivors = [(0, START, root)]
    for message in messages:
        fault, best = message.fault, {}
        for rank, (spent, last, _) in enumerate(survivors):
            for letters, cost, speaker, roles in _choices(last, message.role[:1], fault, costs):
                way = (spent + cost, rank, letters, roles)
                if speaker not in best or way < best[speaker]:
                    best[speaker] = way
        most = min(best.values())[0] + reach
        best = {speaker: way for speaker, way in best.items() if way[0] <= most}
        following = []
        for speaker, (spent, rank, letters, roles) in sorted(best.items(), key=lambda item: item[1][1:3]):
            parent = survivors[rank][2]
            step = _Step(parent, tuple(Edit(kind, role, None if kind == "I" else message)
                                       for kind, role in zip(letters, roles, strict=True)))
            parent.next.add(step)
            following.append((spent, speaker, step))
        for _, _, step in survivors:
            while not step.next and step.parent:
                step.parent.next.discard(step)
                step = step.parent
        survivors = following
        while len(root.next) == 1:
            root = root.next.pop()
            root.parent = None
            yield from root.edits
    endings = []
    for rank, (spent, last, step) in enumerate(survivors):
        added = []
        while last not in COMPLETE:
            last = FOLLOWERS[last][-1]
            added.append(Edit("I", ROLES[last], None))
        endings.append((spent + costs.insert * len(added), rank, step, added))
    _, _, step, added = min(endings, key=lambda ending: ending[:2])
    path = []
    while step is not root:
        path.append(step.edits)
        step = step.parent
    for edits in reversed(path):
        yield from edits
    yield from added


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[Edit]]]:
    """Each conversation with its edits, read message by message from sorted batches."""
    rows = (row for batch in batches for at in range(0, batch.num_rows, 500)
            for row in zip(*(column.to_pylist() for column in batch.slice(at, 500).columns), strict=True))
    for conversation, own in groupby(rows, key=lambda row: row[0]):
        yield conversation, cheapest_edits(Message(*row[1:]) for row in own)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def _repaired(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    rows = []
    for conversation, edits in _conversations(batches):
        for position, (kind, role, message) in enumerate(edits):
            turn, old_role, text, _ = message or (None, None, "", False)
            rows.append((conversation, position, turn, role or old_role, text, message and message.fault, kind))
            if len(rows) == 500:
                yield _batch(rows, schema)
                rows = []
    yield _batch(rows, schema)


def _audited(batches: Iterator[pa.RecordBatch], schema: pa.Schema, costs: Costs = Costs()) -> Iterator[pa.RecordBatch]:
    price = {"K": 0, "R": costs.rerole, "D": costs.delete, "I": costs.insert}
    rows = []
    for conversation, edits in _conversations(batches):
        faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        illegal = cost = turns = 0
        first = last = speaker = None
        letters, digest, joint = bytearray(), hashlib.sha256(), ""
        for kind, role, message in edits:
            letters += kind.encode()
            cost += price[kind]
            if message:
                fault, initial = message.fault, message.role[:1]
                if fault:
                    faults[fault] += 1
                    cost += costs.keep_truncated * (fault == "truncated" and kind != "D")
                illegal += speaker is not None and speaker + initial not in ("su", "ua", "au")
                speaker = initial
                if message.turn is not None and message.turn != last:
                    first, last, turns = message.turn if first is None else first, message.turn, turns + 1
            if kind != "D":
                digest.update(f"{joint}{role or message.role}:{message.text if message else ''}".encode())
                joint = "\n"
        gaps = last - first + 1 - turns if turns else 0
        rows.append((conversation, gaps, *faults.values(), illegal, cost, letters.decode(), digest.hexdigest()))
        if len(rows) == 500:
            yield _batch(rows, schema)
            rows = []
    yield _batch(rows, schema)


def _in_order(rows: DataFrame, conversation_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """The messages of each conversation side by side, in order of their turns, with a mark on repeated ones."""
    same = W.partitionBy("conversation", "role", "text").orderBy("turn")
    return (rows.select(F.col(conversation_col).alias("conversation"), F.col(turn_col).cast("long").alias("turn"),
                        F.coalesce(F.col(role_col), F.lit("")).alias("role"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
            .repartition("conversation").withColumn("repeated", F.row_number().over(same) > 1)
            .sortWithinPartitions("conversation", "turn", "role", "text", "repeated"))


def _mapped(ordered: DataFrame, function, columns: str) -> DataFrame:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    schema = StructType([ordered.schema["conversation"], *StructType.fromDDL(columns)])
    arrow = to_arrow_schema(schema)
    return ordered.mapInArrow(lambda batches: function(batches, arrow), schema)


def repair_conversations(rows: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """(conversation, position, turn, role, text, fault, edit), a row per message and per inserted message.

    Without the rows whose edit is D, each conversation is repaired; position is
    their order, and role the new role.  Messages are taken by turn, those without one first, ties by
    role and text.  A null role or text counts as empty.  Rows without a conversation form one.
    Blank and repeated messages are always deleted.  Inserted messages are empty.

    A conversation passes through one task as a stream, which holds only messages whose
    edits are not yet certain.
    """
    return _mapped(_in_order(rows, conversation_col, turn_col, role_col, text_col), _repaired,
                   "position long, turn long, role string, text string, fault string, edit string")


def audit_conversations(rows: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn",
                        role_col: str = "role", text_col: str = "text") -> DataFrame:
    """What ``repair_conversations`` finds and does, as one row per conversation.

    (conversation, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256):
    missing turns between the first and last; messages by their first fault; neighbours whose
    roles may not follow each other; the cost and the letters of the edits; and the
    digest of the repaired messages, each as role:text, joined by line feeds.
    """
    return _mapped(_in_order(rows, conversation_col, turn_col, role_col, text_col), _audited,
                   "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
                   "repaired_sha256 string")
