"""Repairs the structure of conversations with a generalised LR parser.

A sound conversation is an optional system message and then pairs of a user's message and
an answer, or nothing at all. The parser reads a conversation's messages once, in order.
It may keep a message, give it another role, delete it, or insert an empty message, each at
a cost, and follows all choices at once in a graph-structured stack: choices that lead to
the same top of the stack are merged, and the cheapest stays. So a message costs the same
few steps, however long the conversation is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
ROLES = {"u": "user", "a": "assistant"}

# The parser's table for
#     conversation: nothing | pairs      pairs: pair | s pair | pairs pair      pair: u a
# An answer completes a pair, which reduces with whatever lies below it to `pairs`; tops
# with different stacks below therefore act alike, and one node stands for all of them.
START, SYSTEM, ASKED, PAIRS = range(4)
SHIFT = {(START, "s"): SYSTEM, (START, "u"): ASKED, (SYSTEM, "u"): ASKED, (PAIRS, "u"): ASKED, (ASKED, "a"): PAIRS}
ACCEPTED = (START, PAIRS)


@dataclass(frozen=True)
class Move:
    """From one top to another: roles inserted first, then what becomes of the next message."""

    top: int
    to: int
    inserted: str
    #: K(eep), R(erole), D(elete), or nothing at the end of the conversation.
    edit: str
    role: str
    cost: int

    @property
    def letters(self) -> str:
        return "I" * len(self.inserted) + self.edit


def _moves() -> tuple[list[Move], list[Move]]:
    """All moves over a message, and all that end a conversation.

    After two insertions every top has been reached, so more never pay. An insertion next to
    a deletion may as well come after it, which is first in the order of equal costs.
    """
    over, ending = [], []
    for top in range(4):
        over.append(Move(top, top, "", "D", "", DELETE))
        reached = [("", top)]
        for inserted, at in reached:
            cost = INSERT * len(inserted)
            for role in "sua":
                to = SHIFT.get((at, role))
                if to is not None:
                    over.append(Move(top, to, inserted, "K", role, cost))
                    if role != "s":
                        over.append(Move(top, to, inserted, "R", role, cost + REROLE))
                        if len(inserted) < 2:
                            reached.append((inserted + role, to))
            if at in ACCEPTED:
                ending.append(Move(top, at, inserted, "", "", cost))
    return over, ending


OVER, ENDING = _moves()
#: Moves that fit a message, by its role's initial ("" for all others) and whether it has to go.
FITTING = {(role, gone): [(i, m) for i, m in enumerate(OVER) if m.edit == "D" or not gone and (m.edit == "R" or m.role == role)]
           for role in ("s", "u", "a", "") for gone in (False, True)}


@dataclass
class Parse:
    """One conversation as far as it has been read."""

    #: By top: (cost, place among the tops in the order of their edits' letters, hash of the repaired text).
    tops: dict = field(default_factory=lambda: {START: (0, 0, hashlib.sha256())})
    #: The number of the move that led to each top, four bytes a message.
    trail: bytearray = field(default_factory=bytearray)
    faults: dict = field(default_factory=lambda: dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0))
    last_role: str | None = None
    first_turn: int | None = None
    last_turn: int | None = None
    turns: int = 0

    def _written(self, move: Move, lines: list[str]):
        """The hash after the move's lines; only the start of a conversation has nothing before them."""
        known = self.tops[move.top][2]
        if not lines:
            return known
        known = known.copy()
        known.update((("" if move.top == START else "\n") + "\n".join(lines)).encode("utf-8", "surrogatepass"))
        return known

    def _step(self, moves: list[tuple[int, Move]], extra: int = 0) -> dict[int, tuple]:
        """The best move to each top that can be reached: (cost, place, letters, number, move)."""
        best: dict[int, tuple] = {}
        for number, move in moves:
            if move.top in self.tops:
                cost, place, _ = self.tops[move.top]
                found = cost + move.cost + (extra if move.edit in ("K", "R") else 0), place, move.letters, number, move
                if move.to not in best or found[:3] < best[move.to][:3]:
                    best[move.to] = found
        return best

    def read(self, turn: int | None, role: str, text: str, seen: bool, fault: str) -> None:
        if turn is not None:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.turns += turn != self.last_turn
            self.last_turn = turn
        if self.last_role is not None and self.last_role + role[:1] not in ("su", "ua", "au"):
            self.faults["illegal"] += 1
        self.last_role = role[:1]
        if fault:
            self.faults[fault] += 1
        gone = fault in ("blank", "duplicate")
        best = self._step(FITTING[role[:1] if role[:1] in ("s", "u", "a") else "", gone], TRUNCATED if fault == "truncated" else 0)
        places = {top: i for i, top in enumerate(sorted(best, key=lambda t: best[t][1:3]))}
        moved, trail = {}, bytearray(4)
        for top, (cost, _, _, number, move) in best.items():
            lines = [ROLES[r] + ":" for r in move.inserted]
            if move.edit != "D":
                lines.append(f"{role if move.edit == 'K' else ROLES[move.role]}:{text}")
            moved[top] = cost, places[top], self._written(move, lines)
            trail[top] = number
        self.tops = moved
        self.trail += trail

    def finish(self) -> dict:
        ends = self._step(list(enumerate(ENDING)))
        cost, _, letters, _, move = min(ends.values(), key=lambda e: e[:3])
        digest = self._written(move, [ROLES[r] + ":" for r in move.inserted]).hexdigest()
        audit, top = [letters], move.top
        for at in range(len(self.trail) - 4, -1, -4):
            back = OVER[self.trail[at + top]]
            audit.append(back.letters)
            top = back.top
        gaps = 0 if self.last_turn is None else self.last_turn - self.first_turn + 1 - self.turns
        return {"gaps": gaps, **self.faults, "cost": cost, "audit": "".join(reversed(audit)), "repaired_sha256": digest}


COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
RESULT = (*COUNTS, "audit", "repaired_sha256")


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation; its messages come one after the other, over any number of batches."""
    parse, key, kind = None, None, None
    for batch in batches:
        done, kind = [], batch.schema.field("conversation").type
        for conversation, *message in zip(*(batch.column(n).to_pylist() for n in ("conversation", "turn", "role", "text", "seen", "fault"))):
            if parse is None or conversation != key:
                if parse is not None:
                    done.append((key, parse.finish()))
                parse, key = Parse(), conversation
            parse.read(*message)
        yield _rows(done, kind)
    if parse is not None:
        yield _rows([(key, parse.finish())], kind)


def _rows(done: list, kind: pa.DataType) -> pa.RecordBatch:
    types = [pa.int64()] * len(COUNTS) + [pa.string()] * 2
    return pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], kind)] + [pa.array([r[n] for _, r in done], t) for n, t in zip(RESULT, types)],
                                      ["conversation", *RESULT])


def first_fault(text: Column, seen: Column) -> Column:
    """'blank', 'duplicate', 'truncated' (no closing mark at the end) or nothing."""
    return (F.when(~text.rlike(r"[^\x20\x09-\x0D]"), "blank").when(seen, "duplicate")
            .when(~text.rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated").otherwise(""))


def repair(messages: DataFrame, ids: DataFrame | None = None, id_column: str = "conv_id", turn_column: str = "turn",
           role_column: str = "role", text_column: str = "text") -> DataFrame:
    """One row per conversation: its faults, and its cheapest repair.

    A message's first fault counts: blank, duplicate (role and text occurred earlier in the
    conversation) or truncated. `gaps` is the number of turns missing between the first and
    the last, `illegal` the number of neighbours whose roles can't follow each other. Blank
    and duplicate messages have to be deleted. Truncated ones may stay at a cost.

    audit: a letter for each edit in order: K(eep), R(erole), D(elete), I(nsert). Of equally
        cheap repairs, the one whose letters come first in the alphabet is taken.
    repaired_sha256: hash of the repaired messages as `role:text`, joined by line breaks.

    Messages are read by turn, then role and text; null turns come first. Null roles and
    texts count as empty. `ids` may list conversations that get a row even if they have no
    message. A null id is a conversation like any other. An empty table gives an empty
    result; other columns are ignored. A long conversation streams through one task, as its
    hash must, which holds four bytes a message and never the texts.
    """
    text, role = F.coalesce(text_column, F.lit("")), F.coalesce(role_column, F.lit(""))
    rows = messages.select(F.col(id_column).alias("conversation"), F.col(turn_column).cast("bigint").alias("turn"), role.alias("role"), text.alias("text"))
    # Dealt out once: the window's finer groups lie within the conversations.
    same = Window.partitionBy("conversation", "role", "text").orderBy(F.asc_nulls_first("turn"))
    marked = rows.repartition("conversation").withColumn("seen", F.row_number().over(same) > 1)
    ordered = (marked.withColumn("fault", first_fault(F.col("text"), F.col("seen")))
               .sortWithinPartitions("conversation", F.asc_nulls_first("turn"), "role", "text", "seen"))
    schema = StructType([StructField("conversation", rows.schema["conversation"].dataType), *(StructField(n, LongType()) for n in COUNTS),
                         StructField("audit", StringType()), StructField("repaired_sha256", StringType())])
    found = ordered.mapInArrow(_repair, schema)
    if ids is not None:
        nothing = Parse().finish()
        wanted = ids.select(F.col(id_column).alias("wanted")).distinct()
        found = (wanted.join(found, F.col("wanted").eqNullSafe(F.col("conversation")), "left")
                 .select(F.col("wanted").alias("conversation"), *[F.coalesce(n, F.lit(nothing[n])).alias(n) for n in RESULT]))
    return found.select(F.col("conversation").alias(id_column), *[F.col(n).cast("bigint") if n in COUNTS else F.col(n) for n in RESULT])
