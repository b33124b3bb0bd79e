"""Repair of conversations whose turns are blank, repeated, cut short or out of order.

A repaired conversation is empty, or has an optional system turn and then pairs of a user and an
assistant turn. Each turn is kept, given another role or deleted, and turns may be inserted, at the
least total cost. What a turn allows depends only on its role and fault, so equal neighbours form a
run, and a run of any length is passed through stored powers (2, 4, 8, ... turns) of one small table:
the cheapest edits from each state of the conversation to each other one. The states chosen on the
way are remembered and unrolled at the end into one letter for every edit.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
CUT_SHORT_COST = 1
# States: nothing yet, after the system turn, after a user turn, after an assistant turn. A
# conversation may end in the first and the last.
NEXT_STATE = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
STATES, START, COMPLETE = range(4), 0, (0, 3)
ROLES = {"s": "system", "u": "user", "a": "assistant"}
MUST_GO = ("blank", "duplicate")
# Longer runs take the largest power several times, which bounds the stored letters.
LARGEST_POWER = 12
WHITE_SPACE = " \t\n\v\f\r"
ROWS_AT_ONCE = 1 << 12


def then(first: dict, second: dict) -> dict:
    """Cheapest way through two tables in a row; of equal costs the least letters in ASCII order."""
    out: dict = {}
    for (start, middle), (cost, letters) in first.items():
        for end in STATES:
            if (middle, end) in second:
                more, rest = second[middle, end]
                way = (cost + more, letters + rest)
                out[start, end] = min(out.get((start, end), way), way)
    return out


def _insertions() -> dict:
    once = {(state, state): (0, "") for state in STATES}
    once |= {(state, end): (COSTS[INSERT], INSERT)
             for (state, role), end in NEXT_STATE.items() if role != "s"}
    return then(once, once)


INSERTIONS = _insertions()


@lru_cache(maxsize=None)
def run_table(symbol: tuple[str, str | None], power: int) -> dict:
    """Cheapest edits of ``2 ** power`` turns of one role and fault, insertions before each."""
    if power:
        half = run_table(symbol, power - 1)
        return then(half, half)
    initial, fault = symbol
    edits = {(state, state): (COSTS[DELETE], DELETE) for state in STATES}
    if fault not in MUST_GO:
        extra = CUT_SHORT_COST if fault else 0
        for (state, role), end in NEXT_STATE.items():
            if role == initial:
                edits[state, end] = (COSTS[KEEP] + extra, KEEP)
            elif role != "s":
                edits[state, end] = (COSTS[REROLE] + extra, REROLE)
    return then(INSERTIONS, edits)


def cheapest_edits(runs: list[tuple[tuple[str, str | None], int]]) -> tuple[int, str]:
    """Cost and letters of the cheapest repair of the runs ``(symbol, length)``.

    The letters so far are not carried along. Two ways that lead to different states differ in an
    edit of some turn, which ranks them for good, or only in insertions after the last turn, which
    are kept until a turn follows.
    """
    ways = {START: (0, 0, "")}  # state: cost, rank of the letters, insertions at their end
    tables, chosen = [], bytearray()

    def advance(table):
        options = {}
        for (start, end), (cost, letters) in table.items():
            if start in ways:
                before, rank, tail = ways[start]
                way = (before + cost, rank, tail + letters, start)
                options[end] = min(options.get(end, way), way)
        stems = {end: (way[1], way[2].rstrip(INSERT)) for end, way in options.items()}
        ranks = {stem: rank for rank, stem in enumerate(sorted(set(stems.values())))}
        tables.append(table)
        chosen.extend(options[end][3] if end in options else 0 for end in STATES)
        return {end: (way[0], ranks[stems[end]], way[2][len(stems[end][1]):])
                for end, way in options.items()}

    for symbol, length in runs:
        for _ in range(length >> LARGEST_POWER):
            ways = advance(run_table(symbol, LARGEST_POWER))
        for power in range(LARGEST_POWER):
            if length >> power & 1:
                ways = advance(run_table(symbol, power))
    ways = advance(INSERTIONS)
    state = min((end for end in COMPLETE if end in ways), key=ways.get)
    cost, letters = ways[state][0], []
    for step in range(len(tables) - 1, -1, -1):
        start = chosen[len(STATES) * step + state]
        letters.append(tables[step][start, state][1])
        state = start
    return cost, "".join(reversed(letters))


def repaired_roles(letters: str) -> Iterator[tuple[str, str | None]]:
    """Every edit with the initial of the role that the turn then has; None for a deleted one.

    The number of turns left tells their roles: an odd one starts with the system turn.
    """
    odd = (len(letters) - letters.count(DELETE)) % 2
    place = 0
    for letter in letters:
        if letter == DELETE:
            yield letter, None
            continue
        yield letter, "s" if odd and not place else "ua"[(place - odd) % 2]
        place += 1


def prepared_turns(turns: DataFrame) -> DataFrame:
    """Turns without NULL roles and texts, and what orders turns of one number."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("role", "text"))
    return turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"),
                        F.substring(text, 1, 64).alias("opening"), F.md5(text).alias("digest"),
                        text.alias("text"))


def turn_faults(turns: DataFrame) -> DataFrame:
    """The first fault of every prepared turn instead of its text."""
    trimmed = F.rtrim("text", F.lit(WHITE_SPACE))
    seen = Window.partitionBy("conv_id", "role", "digest").orderBy(F.col("turn").asc_nulls_first())
    return (turns.withColumns({"blank": trimmed == "",
                               "ended": F.substring(trimmed, -1, 1).isin(".", "!", "?")}).drop("text")
            .withColumn("fault", F.when(F.col("blank"), "blank")
                        .when(F.row_number().over(seen) > 1, "duplicate")
                        .when(~F.col("ended"), "truncated")).drop("blank", "ended"))


def repair_stream(turns: DataFrame) -> DataFrame:
    """Each conversation's faults in order, and after them its turns with their texts.

    So a task knows all edits of a conversation before it reads the first text, and holds no texts.
    One task reads a whole conversation, since its edits depend on each other in order.
    """
    prepared = prepared_turns(turns)
    nothing = F.lit(None).cast("string")
    both = (turn_faults(prepared).withColumns({"part": F.lit(0), "text": nothing})
            .unionByName(prepared.withColumns({"part": F.lit(1), "fault": nothing})))
    return (both.repartition("conv_id")
            .sortWithinPartitions("conv_id", "part", F.col("turn").asc_nulls_first(), "role",
                                  "opening", "digest")
            .select("conv_id", "part", "turn", "role", "fault", "text"))


class Repair:
    """One conversation: faults counted from its marks, then its edits applied turn by turn."""

    def __init__(self):
        self.runs: list = []
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal = self.distinct = self.cost = 0
        self.first = self.last = self.initial = self.letters = None

    def mark(self, turn: int | None, role: str, fault: str | None) -> None:
        initial = role[:1]
        if fault:
            self.faults[fault] += 1
        if self.initial is not None and self.initial + initial not in ("su", "ua", "au"):
            self.illegal += 1
        self.initial = initial
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.distinct = turn, self.distinct + 1
        symbol = ("", "blank") if fault in MUST_GO else (initial if initial in ROLES else "", fault)
        if self.runs and self.runs[-1][0] == symbol:
            self.runs[-1][1] += 1
        else:
            self.runs.append([symbol, 1])

    def plan(self) -> None:
        self.cost, self.letters = cheapest_edits(self.runs)
        self.edits = repaired_roles(self.letters)

    def inserted(self) -> Iterator[tuple[str, str, str]]:
        """Insertions up to the next edit of a turn, which is kept in ``self.edit``."""
        for self.edit in self.edits:
            if self.edit[0] != INSERT:
                return
            yield INSERT, ROLES[self.edit[1]], ""

    def turn(self, role: str, text: str) -> Iterator[tuple[str, str, str]]:
        yield from self.inserted()
        letter, initial = self.edit
        yield letter, ROLES[initial] if letter == REROLE else role, text

    @property
    def gaps(self) -> int:
        return 0 if self.first is None else self.last - self.first + 1 - self.distinct


def repairs(batches) -> Iterator[tuple[object, Repair, Iterator]]:
    """Every conversation of a sorted stream with its plan and its edited turns, to be read in turn."""
    rows = (row for batch in batches for at in range(0, len(batch), ROWS_AT_ONCE)
            for row in zip(*(c.to_pylist() for c in batch.slice(at, ROWS_AT_ONCE).columns)))
    repair = None
    for (conv_id, part), group in groupby(rows, key=lambda row: row[:2]):
        if part == 0:
            repair = Repair()
            for _, _, turn, role, fault, _ in group:
                repair.mark(turn, role, fault)
            repair.plan()
        else:
            def edited(repair=repair, group=group):
                for _, _, _, role, _, text in group:
                    yield from repair.turn(role, text)
                yield from repair.inserted()
            yield conv_id, repair, edited()


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``position``, ``role``, ``text`` and the ``edit``.

    Turns are taken by ``turn`` (NULL first), then role and text. A NULL role or text counts as one
    space. A turn is blank without a character other than ASCII white space, a duplicate if its role
    and text stood earlier in the conversation, truncated if it does not end in ``.``, ``!`` or
    ``?``. Blank and duplicate turns go. Turns with a NULL ``conv_id`` are one conversation. One
    without turns left gives no rows. Other columns are not read.
    """
    def rows(batches):
        for conv_id, _, edited in repairs(batches):
            left = (row for row in edited if row[0] != DELETE)
            for position, (edit, role, text) in enumerate(left):
                yield {"conv_id": conv_id, "position": position, "role": role, "text": text, "edit": edit}

    return _in_batches(repair_stream(turns), rows,
                       "conv_id long, position long, role string, text string, edit string")


def repair_report(turns: DataFrame) -> DataFrame:
    """One row for each conversation: its faults, the cost and letters of its repair, and a digest.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles cannot follow each
    other. ``audit`` has a letter for each edit: K keep, R other role, D delete, I insert.
    ``repaired_sha256`` is taken over the lines ``role:text`` of ``repaired_turns``, which says how
    turns are read.
    """
    def rows(batches):
        for conv_id, repair, edited in repairs(batches):
            digest, between = hashlib.sha256(), ""
            for edit, role, text in edited:
                if edit != DELETE:
                    digest.update(f"{between}{role}:{text}".encode())
                    between = "\n"
            yield {"conv_id": conv_id, "gaps": repair.gaps, **repair.faults,
                   "illegal": repair.illegal, "cost": repair.cost, "audit": repair.letters,
                   "repaired_sha256": digest.hexdigest()}

    return _in_batches(repair_stream(turns), rows,
                       "conv_id long, gaps long, blank long, duplicate long, truncated long, "
                       "illegal long, cost long, audit string, repaired_sha256 string")


def _in_batches(stream: DataFrame, rows, schema: str) -> DataFrame:
    kinds = pa.schema([(name, {"long": pa.int64(), "string": pa.string()}[kind])
                       for name, kind in map(str.split, schema.split(", "))])

    def work(batches):
        for some in batched(rows(batches), ROWS_AT_ONCE):
            yield pa.RecordBatch.from_pylist(some, kinds)

    return stream.mapInArrow(work, schema)
