"""Repair of conversation structure by the cheapest edits.

A well-formed conversation has an optional system turn, then user and assistant
turns in alternation, each ending with the assistant. ``repair`` finds the
cheapest edits that lead there with a Viterbi search over four states. Its
surviving paths form a tree whose edges hold runs of edits. A branch is dropped
as soon as no survivor uses it, and once all survivors share a first edge, its
edits are final and leave memory. Of equally cheap repairs the one whose edit
letters come first in ASCII order is chosen, by comparing all that is still open.
"""

from __future__ import annotations

import hashlib
import re
from collections import deque
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.llm.common import bound_batches

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
#: Added to the cost of keeping a turn that breaks off.
TRUNCATED_COST = 5

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
_VISIBLE = re.compile(r"[^\x20\x09-\x0D]")
_BLANKS = " \t\n\v\f\r"

# Where a repair stands: nothing kept yet, or the kind of the last turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_ROLES = {_USER: "user", _ASSISTANT: "assistant"}
_KINDS = {"s": _SYSTEM, "u": _USER, "a": _ASSISTANT}

EDIT_SCHEMA = "conv_id long, turn long, old_role string, fault string, edit string, cost int, role string, text string"


def _answer(state: int) -> int:
    """The kind of turn that a user or assistant turn after ``state`` must be."""
    return _ASSISTANT if state == _USER else _USER


def _steps(kind: int | None, fault: str | None) -> list[list[tuple[int, bytes, int]]]:
    """The cheapest ways past one turn: for each state after it, the states
    before it with their edits and cost. Up to two turns are inserted first."""
    best: dict[tuple[int, int], tuple[int, bytes]] = {}
    for before in range(4):
        state, edits, cost = before, "", 0
        for _ in range(3):
            ways = [(state, DELETE)]
            if fault not in (BLANK, DUPLICATE):
                ways.append((_answer(state), KEEP if kind == _answer(state) else REROLE))
                if kind == _SYSTEM and state == _START:
                    ways.append((_SYSTEM, KEEP))
            for after, edit in ways:
                extra = TRUNCATED_COST if fault == TRUNCATED and edit != DELETE else 0
                found = cost + COSTS[edit] + extra, (edits + edit).encode()
                best[before, after] = min(best.get((before, after), found), found)
            state, edits, cost = _answer(state), edits + INSERT, cost + COSTS[INSERT]
    return [[(before, *best[before, after][::-1]) for before in range(4) if (before, after) in best]
            for after in range(4)]


_STEPS = {(kind, fault): _steps(kind, fault) for kind in (None, _SYSTEM, _USER, _ASSISTANT)
          for fault in (None, BLANK, DUPLICATE, TRUNCATED)}
#: What it costs at most to go on from one state (row) as one could from another (column).
_CATCH_UP = [[0, 0, 5, 0], [10, 0, 5, 10], [7, 5, 0, 5], [2, 0, 5, 0]]
#: The ways to end a conversation: empty, or after an assistant turn.
_ENDS = [[(_START, b"", 0), (_SYSTEM, b"II", 2 * COSTS[INSERT]), (_USER, b"I", COSTS[INSERT]), (_ASSISTANT, b"", 0)]]


class _Branch:
    """An edge of the tree of surviving paths; ``children`` are its references."""

    __slots__ = ("parent", "edits", "children")

    def __init__(self, parent: _Branch | None, edits: bytes = b""):
        self.parent, self.edits, self.children = parent, bytearray(edits), []


class Repairer:
    """Finds the edits of one conversation, turn by turn."""

    def __init__(self):
        self.root = _Branch(None)
        leaf = _Branch(self.root)
        self.root.children.append(leaf)
        self.survivors: dict[int, tuple[int, _Branch]] = {_START: (0, leaf)}

    def feed(self, role: str, fault: str | None) -> bytes:
        """Take the next turn; returns the edits that became final."""
        return self._advance(_STEPS[_KINDS.get(role[:1]), fault])

    def finish(self) -> bytes:
        """End the conversation; returns the remaining edits."""
        return self._advance(_ENDS)

    def _advance(self, steps: list[list[tuple[int, bytes, int]]]) -> bytes:
        chosen = {}
        for after, ways in enumerate(steps):
            best = None
            for before, edits, cost in ways:
                if before in self.survivors:
                    total, leaf = self.survivors[before]
                    way = total + cost, leaf, edits
                    if best is None or way[0] < best[0] or way[0] == best[0] and _comes_first(way[1:], best[1:]):
                        best = way
            if best:
                chosen[after] = best
        # A path dies when another one can do whatever it could for less.
        chosen = {after: way for after, way in chosen.items()
                  if all(other[0] + _CATCH_UP[state][after] >= way[0] for state, other in chosen.items())}
        uses: dict[int, list[int]] = {}
        for after, (_, leaf, _) in chosen.items():
            uses.setdefault(id(leaf), []).append(after)
        following = {}
        for _, leaf in self.survivors.values():
            heirs = uses.get(id(leaf), [])
            if len(heirs) == 1:
                cost, _, edits = chosen[heirs[0]]
                leaf.edits += edits
                following[heirs[0]] = cost, leaf
            for after in heirs if len(heirs) > 1 else ():
                cost, _, edits = chosen[after]
                leaf.children.append(_Branch(leaf, edits))
                following[after] = cost, leaf.children[-1]
            if not heirs:
                _drop(leaf)
        self.survivors = following
        return self._settled()

    def _settled(self) -> bytes:
        done = b""
        while len(self.root.children) == 1:
            only = self.root.children[0]
            done += only.edits
            only.edits = bytearray()
            if not only.children:
                break
            only.parent, self.root = None, only
        return done


def _drop(leaf: _Branch) -> None:
    """Remove a branch without survivors and join a fork that has one arm left."""
    fork = leaf.parent
    fork.children.remove(leaf)
    if fork.parent is not None and len(fork.children) == 1:
        arm = fork.children[0]
        fork.edits += arm.edits
        arm.edits, arm.parent = fork.edits, fork.parent
        fork.parent.children[fork.parent.children.index(fork)] = arm


def _comes_first(one: tuple[_Branch, bytes], other: tuple[_Branch, bytes]) -> bool:
    """Whether the open edits of ``one`` come before those of ``other`` in ASCII order."""
    paths = []
    for leaf, edits in (one, other):
        path = [edits]
        while leaf is not None:
            path.append(leaf.edits)
            leaf = leaf.parent
        paths.append(path[::-1])
    a, b = paths
    shared = 0
    while a[shared] is b[shared] and shared + 1 < min(len(a), len(b)):
        shared += 1
    if a[shared][:1] != b[shared][:1] and a[shared] and b[shared]:
        return a[shared][:1] < b[shared][:1]
    return b"".join(a[shared:]) < b"".join(b[shared:])


def _repaired(turns: Iterator[tuple[int | None, str, str]]) -> Iterator[tuple]:
    """The edits of one conversation's turns (number, role, text), in order."""
    repairer, waiting, seen, state = Repairer(), deque(), set(), _START

    def applied(edits: bytes) -> Iterator[tuple]:
        nonlocal state
        for edit in edits.decode():
            cost = COSTS[edit]
            if edit == INSERT:
                state = _answer(state)
                yield None, None, None, edit, cost, _ROLES[state], ""
                continue
            turn, role, text, fault = waiting.popleft()
            if edit == DELETE:
                yield turn, role, fault, edit, cost, None, None
                continue
            state = _KINDS[role[:1]] if edit == KEEP else _answer(state)
            yield (turn, role, fault, edit, cost + TRUNCATED_COST * (fault == TRUNCATED),
                   role if edit == KEEP else _ROLES[state], text)

    for turn, role, text in turns:
        digest = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
        if not _VISIBLE.search(text):
            fault = BLANK
        elif digest in seen:
            fault = DUPLICATE
        else:
            fault = None if text.rstrip(_BLANKS)[-1] in ".!?" else TRUNCATED
        seen.add(digest)
        waiting.append((turn, role, text, fault))
        yield from applied(repairer.feed(role, fault))
    yield from applied(repairer.finish())


def _per_conversation(batches: Iterator[pa.RecordBatch], work: Callable[[Iterator[tuple]], Iterator[tuple]]):
    """Apply ``work`` to the rows of each conversation; the rows arrive conversation by conversation."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    following = next(rows, None)

    def own(number: int) -> Iterator[tuple]:
        nonlocal following
        while following is not None and following[0] == number:
            row, following = following, next(rows, None)
            yield row[1:]

    while following is not None:
        number = following[0]
        for row in work(own(number)):
            yield number, *row


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 500) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield _batch(held, schema)
            held = []
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


_EDITS = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("old_role", pa.string()), ("fault", pa.string()),
                    ("edit", pa.string()), ("cost", pa.int32()), ("role", pa.string()), ("text", pa.string())])


def repair(turns: DataFrame) -> DataFrame:
    """Every edit that repairs the conversations of ``turns`` (``conv_id``,
    ``turn``, ``role``, ``text``).

    One row per turn and per inserted turn, conversation by conversation and in
    order: ``turn`` and ``old_role`` as they were (null for inserted turns),
    ``fault`` (blank, duplicate of an earlier turn, truncated or null), ``edit``
    (K keep, R give another role, D delete, I insert), its ``cost``, and ``role``
    and ``text`` of the repaired turn, null where it is deleted. Blank and
    duplicate turns always go.

    Turns are taken by number, null first, then by role and text. A null role or
    text counts as one space, and turns without a ``conv_id`` make one conversation;
    other columns are ignored. An empty table gives no rows. A conversation passes
    through one task as a stream. Turns wait in memory until their edits are final,
    mostly for a few turns; where two repairs stay open to the end, as with a single
    role throughout, all of them wait.
    """
    bound_batches(turns.sparkSession)
    known = turns.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"),
        F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    ordered = known.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("turn").asc_nulls_first(), "role", "text")
    return ordered.mapInArrow(lambda b: _batches(_per_conversation(b, _repaired), _EDITS), EDIT_SCHEMA)


REPORT_SCHEMA = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
                 "audit string, repaired_sha256 string")
_REPORT = pa.schema([("conv_id", pa.int64()), *[(n, pa.int64()) for n in (
    "gaps", "blank", "duplicate", "truncated", "illegal", "cost")], ("audit", pa.string()),
    ("repaired_sha256", pa.string())])


def _reported(edits: Iterator[tuple]) -> Iterator[tuple]:
    faults = {None: 0, BLANK: 0, DUPLICATE: 0, TRUNCATED: 0}
    first = last = before = None
    distinct = illegal = total = 0
    audit, digest, separator = bytearray(), hashlib.sha256(), ""
    for turn, old_role, fault, edit, cost, role, text in edits:
        faults[fault] += 1
        total += cost
        audit += edit.encode()
        if turn is not None and turn != last:
            first, last, distinct = turn if first is None else first, turn, distinct + 1
        if old_role is not None:
            illegal += before is not None and before + old_role[:1] not in ("su", "ua", "au")
            before = old_role[:1]
        if role is not None:
            digest.update(f"{separator}{role}:{text}".encode())
            separator = "\n"
    gaps = 0 if first is None else last - first + 1 - distinct
    yield gaps, faults[BLANK], faults[DUPLICATE], faults[TRUNCATED], illegal, total, audit.decode(), digest.hexdigest()


def report(edits: DataFrame) -> DataFrame:
    """One row per conversation of ``repair``'s result, read as it comes, without a shuffle.

    ``gaps`` counts the missing turn numbers, ``blank``, ``duplicate`` and
    ``truncated`` the faults, ``illegal`` the neighbouring roles that may not
    follow each other; ``cost`` and ``audit`` tell the edits, and
    ``repaired_sha256`` is the digest of the repaired ``role:text`` lines.
    """
    return edits.mapInArrow(lambda b: _batches(_per_conversation(b, _reported), _REPORT), REPORT_SCHEMA)
