"""Repair of conversations whose turns are missing, empty, doubled, cut off or in the wrong role.

A sound conversation is an optional system turn, then pairs of a user and an assistant
turn.  An LR automaton of this grammar reads the turns.  Where a turn doesn't fit, the
parser tries every edit: delete it, give it another role, or insert an empty turn before
it.  All parses go on side by side; those whose stacks have the same top may go on
in the same ways, so only the cheapest one stays (of equally cheap ones the one whose
list of edits is least).  There are never more parses than states.

Turns stream through a task in order, so it never holds a conversation's texts together:
each parse carries the hash of what it has kept so far.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabulon.llm.tables import record_batch

#: What each edit costs; a cut-off turn that isn't deleted costs ``CUT_OFF`` more.
REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
INSERTED = {"u": "user", "a": "assistant"}

# conversation: nothing, pairs, or system pairs.  pairs: pair, or pairs pair.  pair: user assistant.
# States: 0 start, 1 system, 2 user, 3 pairs, 4 system pairs, 5 user assistant, 6 first pair, 7 next pair.
SHIFTS = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 5, (3, "u"): 2, (4, "u"): 2}
REDUCTIONS = {5: ("pair", 2), 6: ("pairs", 1), 7: ("pairs", 2)}
GOTO = {(0, "pair"): 6, (1, "pair"): 6, (3, "pair"): 7, (4, "pair"): 7, (0, "pairs"): 3, (1, "pairs"): 4}
ENDS = {0, 3, 4}


@cache
def shifted(stack: tuple[int, ...], role: str) -> tuple[int, ...] | None:
    """The stack after a turn whose role has this initial, or None if it doesn't fit here."""
    state = SHIFTS.get((stack[-1], role))
    if state is None:
        return None
    stack += (state,)
    while stack[-1] in REDUCTIONS:
        symbol, size = REDUCTIONS[stack[-1]]
        stack = stack[:-size]
        stack += (GOTO[stack[-1], symbol],)
    return stack


class Parse(NamedTuple):
    """One way to read the turns so far.  ``order`` ranks the parses by their edits; these are a linked list."""

    cost: int
    order: int
    stack: tuple[int, ...]
    edits: tuple | None
    text: hashlib._Hash | None


def written(text: hashlib._Hash | None, role: str, words: str) -> hashlib._Hash:
    """The hash of the conversation so far with one more turn."""
    line = f"{role}:{words}".encode()
    if text is None:
        return hashlib.sha256(line)
    text = text.copy()
    text.update(b"\n" + line)
    return text


class Repair:
    """The cheapest repair of one conversation, turn by turn."""

    def __init__(self) -> None:
        self.parses = [Parse(0, 0, (0,), None, None)]

    def options(self, parse: Parse) -> Iterator[tuple[int, str, tuple[int, ...], str | None]]:
        """The parse as it is and with an empty turn inserted.

        A second insertion never pays: it leads back to where the same turns fit, or
        completes a lone system turn, which is cheaper to delete.
        """
        yield parse.cost, "", parse.stack, None
        for role in INSERTED:
            if stack := shifted(parse.stack, role):
                yield parse.cost + INSERT, "I", stack, role

    def add(self, role: str, words: str, unusable: bool, cut_off: bool) -> None:
        """Read the next turn; an unusable one has to go."""
        best: dict[int, tuple] = {}
        extra = CUT_OFF * cut_off
        for parse in self.parses:
            for cost, before, stack, inserted in self.options(parse):
                ways = [(DELETE, "D", stack, None)]
                if not unusable:
                    ways.append((extra, "K", shifted(stack, role[:1]), role))
                    ways += [(extra + REROLE, "R", shifted(stack, to), name) for to, name in INSERTED.items()]
                for more, edit, after, name in ways:
                    if after:
                        key = cost + more, parse.order, before + edit
                        if after[-1] not in best or key < best[after[-1]][0]:
                            best[after[-1]] = key, after, parse, inserted, name
        order = {edits: i for i, edits in enumerate(sorted({key[1:] for key, *_ in best.values()}))}
        self.parses = []
        for key, stack, parse, inserted, name in best.values():
            text = parse.text
            if inserted:
                text = written(text, INSERTED[inserted], "")
            if name is not None:
                text = written(text, name, words)
            self.parses.append(Parse(key[0], order[key[1:]], stack, (parse.edits, key[2]), text))

    def result(self) -> tuple[int, str, str]:
        """Cost, initials of all edits, and SHA-256 of the repaired conversation."""
        ends = [
            (cost, parse.order, before, parse, role)
            for parse in self.parses
            for cost, before, stack, role in self.options(parse)
            if stack[-1] in ENDS
        ]
        cost, _, last, parse, role = min(ends, key=lambda end: end[:3])
        text = written(parse.text, INSERTED[role], "") if role else parse.text
        audit, edits = [last], parse.edits
        while edits:
            edits, edit = edits
            audit.append(edit)
        return cost, "".join(reversed(audit)), (text or hashlib.sha256()).hexdigest()


class Summary:
    """Faults and repair of one conversation, turn by turn."""

    def __init__(self) -> None:
        self.first = self.last = None
        self.turns = self.blank = self.duplicate = self.truncated = self.illegal = 0
        self.role: str | None = None
        self.repair = Repair()

    def add(self, turn: int | None, role: str, words: str, seen: bool) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last = turn
            self.turns += 1
        self.illegal += self.role is not None and self.role + role[:1] not in ("su", "ua", "au")
        self.role = role[:1]
        end = words.encode().rstrip()[-1:]
        cut_off = bool(end) and not seen and end not in b".!?"
        self.blank += not end
        self.duplicate += bool(end) and seen
        self.truncated += cut_off
        self.repair.add(role, words, not end or seen, cut_off)

    def row(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.turns
        return gaps, self.blank, self.duplicate, self.truncated, self.illegal, *self.repair.result()


COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of each conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Turns count in order of ``turn``, nulls first, then ``role`` and ``text``.  The first
    fault of a turn counts: ``blank`` (no visible character), ``duplicate`` (its role and
    text came before) or ``truncated`` (its last visible character is not one of ``.!?``).
    ``gaps`` are turn numbers missing between the first and the last, ``illegal`` the
    neighbours whose roles can't follow each other.  Blank and duplicate turns have to go.
    ``cost`` is that of the cheapest edits, ``audit`` their initials (Keep, Rerole, Delete,
    Insert) and ``repaired_sha256`` the hash of the lines ``role:text`` that result.

    A null role or text counts as empty, and any role is judged by its first letter.
    Rows without ``conv_id`` are left out, other columns aren't read, and an empty table
    gives no rows.  A conversation is read in one task, as its hash requires, but only a
    few dozen bytes a turn of it are held.
    """
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))
    )
    # Dealt out once: the window below and the repair both find a conversation's turns together.
    rows = rows.repartition("conv_id")
    earlier = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    ordered = rows.withColumn("seen", F.row_number().over(earlier) > 1)
    ordered = ordered.sortWithinPartitions("conv_id", "turn", "role", "text", "seen")
    kinds = {"conv_id": pa.int64()} | dict.fromkeys(COUNTS, pa.int64()) | {"audit": pa.string(), "repaired_sha256": pa.string()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = summary = None
        for batch in batches:
            done = []
            for conv, turn, role, text, seen in zip(*(column.to_pylist() for column in batch.columns)):
                if conv != at:
                    if summary:
                        done.append((at, *summary.row()))
                    at, summary = conv, Summary()
                summary.add(turn, role, text, seen)
            yield record_batch(done, **kinds)
        if summary:
            yield record_batch([(at, *summary.row())], **kinds)

    counts = ", ".join(f"{name} long" for name in COUNTS)
    return ordered.mapInArrow(run, f"conv_id long, {counts}, audit string, repaired_sha256 string")
