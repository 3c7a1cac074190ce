"""Repair the turn structure of conversations with the cheapest edits.

A repaired conversation is empty, or has an optional system turn and then pairs
of a user and an assistant turn.  Each turn is kept, given the role that is due,
or deleted, and turns without text can be inserted.

The cheapest edits are found by a Viterbi search that reads a conversation turn
by turn.  Its survivors are the best edits that end in each kind of turn.  They
hang in a tree of backpointers; a branch goes when nothing refers to it any
more, and what all survivors share is final and leaves the tree.  So memory
holds only the turns whose repair still depends on what follows.  Survivors of
equal cost are told apart by all their edits: each carries its rank among them,
which stays true when edits are added.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import batched, chain, groupby, repeat
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)  # the first fault of a turn
CHANGE_COST, DELETE_COST = 3, 4  # an insertion, a new role or a truncated turn that stays; a deletion

# Kinds of turns that the repaired conversation can end in so far.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
DUE = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
FITTING = {NOTHING: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
LEGAL_NEIGHBOURS = {"su", "ua", "au"}

# What a survivor of the first kind pays at most to do all that one of the second kind can.
CATCH_UP = {
    (NOTHING, USER): 3, (NOTHING, ASSISTANT): 6, (SYSTEM, USER): 3, (SYSTEM, ASSISTANT): 6, (USER, ASSISTANT): 3,
    (ASSISTANT, USER): 3, (ASSISTANT, SYSTEM): 0, (ASSISTANT, NOTHING): 4, (USER, SYSTEM): 3, (USER, NOTHING): 7,
}

WHITE_SPACE = " \t\n\x0b\x0c\r"
Survivor = tuple[int, int, int, str]  # last kind, cost above the cheapest, rank of the edits, edits since that rank


def _with_inserts(survivors: tuple[Survivor, ...]) -> Iterator[tuple[int, int, int, str, int, str]]:
    """Every survivor, followed by none, one or two inserted turns."""
    for source, (kind, cost, rank, tail) in enumerate(survivors):
        for n in range(3):
            yield kind, cost + n * CHANGE_COST, rank, tail, source, INSERT * n
            kind = DUE[kind]


@lru_cache(100_000)
def advance(survivors: tuple[Survivor, ...], initial: str, fault: int) -> tuple[tuple[Survivor, ...], tuple[tuple[int, str], ...], int]:
    """The survivors after one more turn, the (source, edits) each comes from, and the rise of the lowest cost."""
    best: dict[int, tuple] = {}

    def offer(kind: int, cost: int, rank: int, tail: str, source: int, edits: str) -> None:
        best[kind] = min(best.get(kind, (cost + 1,)), (cost, rank, tail + edits, source, edits))

    for kind, cost, rank, tail, source, inserts in _with_inserts(survivors):
        if not inserts:  # before a deletion they would only make a later text
            offer(kind, cost + DELETE_COST, rank, tail, source, DELETE)
        if fault in (BLANK, DUPLICATE):
            continue
        cost += CHANGE_COST * (fault == TRUNCATED)
        if initial in FITTING[kind]:
            offer(FITTING[kind][initial], cost, rank, tail, source, inserts + KEEP)
        offer(DUE[kind], cost + CHANGE_COST, rank, tail, source, inserts + REROLE)

    hopeless = {b for (a, b), extra in CATCH_UP.items() if a in best and b in best and best[a][0] + extra < best[b][0]}
    least = min(found[0] for found in best.values())
    ranked = sorted((rank, edits, cost - least, kind, move) for kind, (cost, rank, edits, *move) in best.items() if kind not in hopeless)
    after, rank, start = [], -1, None
    for old, edits, cost, kind, _ in ranked:
        if start is None or old != start[0] or not edits.startswith(start[1]):
            rank, start = rank + 1, (old, edits)
        after.append((kind, cost, rank, edits.removeprefix(start[1])))
    return tuple(after), tuple(tuple(move) for *_, move in ranked), least


class Node:
    """Edits up to and including those of one turn."""

    __slots__ = ("parent", "children", "edits", "turn")

    def __init__(self, parent: Node | None, edits: str = "", turn: tuple[str, str] = ("", "")):
        self.parent, self.children, self.edits, self.turn = parent, [], edits, turn
        if parent:
            parent.children.append(self)


class Repair:
    """The search over one conversation.  ``add`` and ``finish`` return the (edit, role, text) that became final."""

    def __init__(self) -> None:
        self.cost, self.written = 0, NOTHING
        self.survivors: tuple[Survivor, ...] = ((NOTHING, 0, 0, ""),)
        self.root = Node(None)
        self.leaves = [self.root]

    def add(self, role: str, text: str, fault: int) -> list[tuple[str, str, str]]:
        initial = role[:1] if role[:1] in ("s", "u", "a") else ""
        self.survivors, moves, rise = advance(self.survivors, initial, fault)
        self.cost += rise
        return self._follow([Node(self.leaves[source], edits, (role, text)) for source, edits in moves])

    def finish(self) -> list[tuple[str, str, str]]:
        ends = [end for end in _with_inserts(self.survivors) if end[0] in (NOTHING, ASSISTANT)]
        _, cost, _, _, source, inserts = min(ends, key=lambda end: (end[1], end[2], end[3] + end[5]))
        self.cost += cost
        return self._follow([Node(self.leaves[source], inserts)])

    def _follow(self, leaves: list[Node]) -> list[tuple[str, str, str]]:
        """Go on with ``leaves``: drop branches that none of them needs, and take out what all share."""
        for node in self.leaves:
            while not node.children and node.parent:
                node.parent.children.remove(node)
                node = node.parent
        self.leaves, final = leaves, []
        while len(self.root.children) == 1:
            self.root = self.root.children[0]
            self.root.parent = None
            final += map(self._edited, self.root.edits, repeat(self.root.turn))
        return final

    def _edited(self, edit: str, turn: tuple[str, str]) -> tuple[str, str, str]:
        role, text = turn
        if edit == DELETE:
            return edit, role, text
        if edit == KEEP:
            self.written = FITTING[self.written][role[0]]
            return edit, role, text
        self.written = DUE[self.written]
        return edit, ROLES[self.written], "" if edit == INSERT else text


def ordered_turns(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role, text and fault of every turn, each conversation in one partition and in order."""
    rows = turns.select("conv_id", F.col("turn").cast("long"), *[F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")])
    # Conversations are together from here on, so the window below moves no rows.
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    rows = rows.repartition("conv_id").withColumn("copy", copy).sortWithinPartitions("conv_id", "turn", "role", "text", "copy")
    trimmed = F.rtrim("text", F.lit(WHITE_SPACE))
    ended = F.right(trimmed, F.lit(1)).isin(".", "!", "?")
    fault = F.when(trimmed == "", BLANK).when(F.col("copy") > 1, DUPLICATE).when(ended, SOUND).otherwise(TRUNCATED)
    return rows.select("conv_id", "turn", "role", "text", fault.alias("fault"))


def _by_conversation(turns: DataFrame, result: str, repaired: Callable[[object, Iterator[tuple]], Iterator[tuple]]) -> DataFrame:
    """conv_id and ``result`` columns: what ``repaired(conv_id, rows)`` makes of each conversation, read as it comes."""
    columns = StructType([turns.schema["conv_id"], *StructType.fromDDL(result)])
    schema = to_arrow_schema(columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        results = chain.from_iterable(repaired(conv_id, rows) for conv_id, rows in groupby(turns, key=itemgetter(0)))
        for some in batched(results, 1_000):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), schema)], schema=schema)

    return ordered_turns(turns).mapInArrow(run, columns)


def audit_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): its faults, its repair and a digest of the result.

    - gaps: turn numbers missing between the first and the last; turns without number don't count
    - blank, duplicate, truncated: turns by their first fault: no text; role and
      text of an earlier turn; no ``.``, ``!`` or ``?`` at the end
    - illegal: neighbours whose roles may not follow each other
    - cost, audit: the cheapest repair, one letter for each edit (Keep, Rerole,
      Delete, Insert); of equal ones the first in ASCII order
    - repaired_sha256: SHA-256 of the repaired turns as lines ``role:text``

    A NULL role or text counts as one space.  Turns go by number, those without
    one first, and equal numbers by role and text.  Turns without conv_id make
    up one conversation.  Other columns are ignored; an empty table gives no rows.
    """

    def audited(conv_id: object, rows: Iterator[tuple]) -> Iterator[tuple]:
        repair, digest, audit, lines = Repair(), hashlib.sha256(), [], 0
        faults, illegal, before = [0] * 4, 0, None
        first = last = None
        numbers = 0

        def note(final: list[tuple[str, str, str]]) -> None:
            nonlocal lines
            for edit, role, text in final:
                audit.append(edit)
                if edit != DELETE:
                    digest.update(f"{chr(10) * (lines > 0)}{role}:{text}".encode())
                    lines += 1

        for _, number, role, text, fault in rows:
            note(repair.add(role, text, fault))
            faults[fault] += 1
            illegal += before is not None and before + role[:1] not in LEGAL_NEIGHBOURS
            before = role[:1]
            if number is not None and number != last:
                first, last, numbers = number if first is None else first, number, numbers + 1
        note(repair.finish())
        gaps = min(last - first + 1 - numbers, 2**63 - 1) if numbers else 0
        yield conv_id, gaps, *faults[1:], illegal, repair.cost, "".join(audit), digest.hexdigest()

    result = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
    return _by_conversation(turns, result, audited)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, turn (from 0), role, text and the edit that made each turn.

    Deleted turns are left out.  Faults, order and odd rows are as in ``audit_conversations``.
    """

    def repaired(conv_id: object, rows: Iterator[tuple]) -> Iterator[tuple]:
        repair = Repair()
        final = chain(chain.from_iterable(repair.add(role, text, fault) for _, _, role, text, fault in rows), _last(repair))
        for turn, (edit, role, text) in enumerate(e for e in final if e[0] != DELETE):
            yield conv_id, turn, role, text, edit

    return _by_conversation(turns, "turn long, role string, text string, edit string", repaired)


def _last(repair: Repair) -> Iterator[tuple[str, str, str]]:
    """The remaining edits, asked for only when the turns before have been read."""
    yield from repair.finish()
