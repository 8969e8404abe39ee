"""Repair conversations whose turns are lost, repeated, cut off or given to the wrong side.

A good conversation has at most one system turn, first, and then turns of the
user and the assistant in pairs. The cheapest edits that lead there are found
from the end backwards: the costs of finishing from each point of the pattern
make one of a few vectors, up to a constant. What a whole block of turns does to such a
vector is looked up in a table made ahead; turns inside a block are only looked
at when the edits are written down.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEEP, CHANGE_ROLE, DELETE, INSERT, CUT_OFF = 0, 1, 2, 5, 5
#: Turns looked up at once.
BLOCK = 4
#: Turns worked on together in a task; a longer conversation is worked on alone.
CELLS = 1 << 21

#: Where a repaired conversation can stand: nothing yet, after the system turn, after a user turn, after a pair.
_NOTHING, _SYSTEM, _USER, _PAIR = range(4)
_NEXT = {_NOTHING: _USER, _SYSTEM: _USER, _USER: _PAIR, _PAIR: _USER}
_KEPT = {(_NOTHING, "s"): _SYSTEM, (_NOTHING, "u"): _USER, (_SYSTEM, "u"): _USER, (_USER, "a"): _PAIR, (_PAIR, "u"): _USER}
_FINISH = (0, 2 * INSERT, INSERT, 0)

#: A turn as one number: 4 times its fault, plus the place of its role's initial in "sua" (3 for others).
_SOUND, _TRUNCATED, _BLANK, _REPEATED = range(4)
_NO_TURN = 16
_WHITE = " \t\n\x0b\x0c\r"


class _Tables(NamedTuple):
    costs: np.ndarray  # vector -> cost to finish from each place, the least being 0
    step: np.ndarray  # turn, vector after it -> vector before it
    block: np.ndarray  # the same for a block of turns
    block_cost: np.ndarray  # what the block adds to the least cost
    edit: np.ndarray  # turn, vector after it, place before it -> number of the edit
    place: np.ndarray  # the same -> place after it
    edits: list[str]


def _before(turn: int, after: tuple[int, ...]) -> tuple[list[int], list[tuple[str, int]]]:
    """Cost to finish from each place ahead of a turn, and the first of the cheapest edits in the order of their initials."""
    if turn == _NO_TURN:
        return list(after), [("", place) for place in range(4)]
    fault, initial = turn // 4, "sua "[turn % 4]
    options: list[dict[str, tuple[int, int]]] = []
    for place in range(4):
        found = {"-": (DELETE + after[place], place)}
        if fault in (_SOUND, _TRUNCATED):
            extra = CUT_OFF if fault == _TRUNCATED else 0
            if (place, initial) in _KEPT:
                to = _KEPT[place, initial]
                found["="] = (KEEP + extra + after[to], to)
            to = _NEXT[place]
            found["U" if to == _USER else "A"] = (CHANGE_ROLE + extra + after[to], to)
        options.append(found)
    costs = [min(cost for cost, _ in found.values()) for found in options]
    for _ in range(3):
        costs = [min(costs[place], INSERT + costs[_NEXT[place]]) for place in range(4)]
    edits = []
    for place in range(4):
        written, at = "", place
        while written[-1:] not in ("-", "=", "U", "A"):
            # Initials in their order: delete, insert, keep, change role.
            if options[at]["-"][0] == costs[at]:
                written, at = written + "-", at
            elif INSERT + costs[_NEXT[at]] == costs[at]:
                written, at = written + ("u" if _NEXT[at] == _USER else "a"), _NEXT[at]
            else:
                edit = next(edit for edit in "=UA" if edit in options[at] and options[at][edit][0] == costs[at])
                written, at = written + edit, options[at][edit][1]
        edits.append((written, at))
    return costs, edits


@lru_cache(maxsize=1)
def _tables() -> _Tables:
    """Tables of every turn, and of every block of turns, for every vector that can occur."""
    vectors, steps, gains, written = [_FINISH], [], [], []
    for after in vectors:
        made = [_before(turn, after) for turn in range(_NO_TURN + 1)]
        gains.append([min(costs) for costs, _ in made])
        rows = [tuple(cost - min(costs) for cost in costs) for costs, _ in made]
        vectors += [row for row in dict.fromkeys(rows) if row not in vectors]
        steps.append([vectors.index(row) for row in rows])
        written.append([edits for _, edits in made])
    step, gain = np.array(steps, np.uint8).T, np.array(gains, np.int32).T
    block, cost = step, gain
    for _ in range(BLOCK - 1):
        # A turn ahead of the blocks so far.
        cost = (cost[None] + gain[:, block]).reshape(-1, len(vectors))
        block = step[:, block].reshape(-1, len(vectors))
    edits = sorted({edit for row in written for turn in row for edit, _ in turn})
    numbers = [[[edits.index(edit) for edit, _ in turn] for turn in row] for row in written]
    places = [[[place for _, place in turn] for turn in row] for row in written]
    return _Tables(np.array(vectors), step, block, cost, np.array(numbers, np.uint8).swapaxes(0, 1),
                   np.array(places, np.uint8).swapaxes(0, 1), edits)


def cheapest_edits(conversations: list[bytes]) -> tuple[list[int], list[list[str]]]:
    """Least cost of each conversation, and for each of its turns what becomes of it.

    A turn is deleted (-), kept (=) or given to the user (U) or assistant (A), after
    turns inserted for the user (u) or assistant (a). Inserts at the end follow the last turn. Of
    equally cheap edits those come first whose initials (D, I, K, R) do.
    """
    tables = _tables()
    lengths = np.array([len(turns) for turns in conversations], np.int64)
    width = -(-max(lengths.max(initial=0), 1) // BLOCK) * BLOCK
    turns = np.full((len(conversations), width), _NO_TURN, np.uint8)
    turns[np.arange(width) < lengths[:, None]] = np.frombuffer(b"".join(conversations), np.uint8)
    codes = np.zeros((len(conversations), width // BLOCK), np.int32)
    for at in range(BLOCK):
        codes = codes * (_NO_TURN + 1) + turns[:, at::BLOCK]
    vector, cost = np.zeros(len(conversations), np.uint8), np.zeros(len(conversations), np.int64)
    after = np.empty(codes.shape, np.uint8)
    for at in reversed(range(codes.shape[1])):
        after[:, at] = vector
        cost += tables.block_cost[codes[:, at], vector]
        vector = tables.block[codes[:, at], vector]
    cost += tables.costs[vector, _NOTHING]

    place, edits = np.zeros(len(conversations), np.uint8), np.empty(turns.shape, np.uint8)
    for at in range(codes.shape[1]):
        inside = [after[:, at]]
        for turn in range(BLOCK - 1, 0, -1):
            inside.append(tables.step[turns[:, at * BLOCK + turn], inside[-1]])
        for turn, vector in enumerate(reversed(inside), at * BLOCK):
            edits[:, turn] = tables.edit[turns[:, turn], vector, place]
            place = tables.place[turns[:, turn], vector, place]
    written = [[tables.edits[edit] for edit in row[:length].tolist()] for row, length in zip(edits, lengths)]
    for row, at in zip(written, place.tolist()):
        if row:
            row[-1] += {_SYSTEM: "ua", _USER: "a"}.get(at, "")
    return cost.tolist(), written


class Repaired(NamedTuple):
    """``report``: a row for each conversation; ``turns``: the turns of the repaired ones in order."""

    report: DataFrame
    turns: DataFrame


def _in_order(turns: DataFrame) -> DataFrame:
    """Turns dealt and sorted by conversation and turn, numbered by ``place``, with their fault.

    One conversation may lie in many partitions. A turn whose role and text stood in
    an earlier one is found by the first turn number of both; copies with the same
    number are neighbours here.
    """
    text = turns.withColumn("told", F.md5(F.concat("role", F.lit("\0"), "text")))
    numbered = F.struct(F.col("turn").isNotNull().alias("has"), "turn")
    first = (text.groupBy("conversation", "told").agg(F.min(numbered).alias("first"), F.count("*").alias("n"))
             .where("n > 1").select("conversation", "told", "first"))
    found = text.join(first, ["conversation", "told"], "left")
    body = F.expr(f"trim(TRAILING '{_WHITE}' FROM text)")
    fault = (F.when(body == "", _BLANK).when(numbered > F.col("first"), _REPEATED)
             .when(F.substring(body, -1, 1).isin(".", "!", "?"), _SOUND).otherwise(_TRUNCATED))
    initial = F.coalesce(F.array_position(F.array(*map(F.lit, "sua")), F.substring("role", 1, 1)), F.lit(0))
    order = ["conversation", "turn", "role"]
    return (found.withColumn("kind", (fault * 4 + F.when(initial > 0, initial - 1).otherwise(3)).cast("int"))
            .repartitionByRange(*order, F.substring("text", 1, 64)).sortWithinPartitions(*order, "text")
            .select("conversation", "turn", "role", "text", "told", "kind", F.monotonically_increasing_id().alias("place"))
            .checkpoint(eager=True))


def _changes(column: pa.Array) -> np.ndarray:
    """Marks values that differ from the one before; the first is marked."""
    marks = np.ones(len(column), bool)
    marks[1:] = pc.fill_null(pc.not_equal(column.slice(1), column.slice(0, len(column) - 1)), True).to_numpy(zero_copy_only=False)
    return marks


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The turns of each conversation in a batch as bytes; neighbours that are equal become repeats."""
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        conversation, turn, told, kind, place = batch.columns
        new = _changes(conversation)
        unnumbered = pc.is_null(turn).to_numpy(zero_copy_only=False)
        same_turn = ~_changes(turn) | unnumbered & np.append(False, unnumbered[:-1])
        same = ~new & ~_changes(told) & same_turn
        same[0] = last == (conversation[0], turn[0].as_py(), told[0])
        last = (conversation[-1], turn[-1].as_py(), told[-1])
        kinds = kind.to_numpy().astype(np.uint8)
        kinds[same & (kinds // 4 != _BLANK)] = _REPEATED * 4 + kinds[same & (kinds // 4 != _BLANK)] % 4
        begins = np.flatnonzero(new)
        raw = kinds.tobytes()
        yield pa.RecordBatch.from_arrays(
            [conversation.take(pa.array(begins)), place.take(pa.array(begins)),
             pa.array([raw[a:b] for a, b in zip(begins.tolist(), [*begins[1:].tolist(), len(raw)])], pa.binary())],
            names=["conversation", "place", "kinds"])


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cost and edits of whole conversations, each given as its pieces in order."""
    script = pa.struct([("place", pa.int64()), ("edits", pa.list_(pa.string()))])
    for batch in batches:
        pieces = batch.column(1).to_pylist()
        whole = [b"".join(piece["kinds"] for piece in row) for row in pieces]
        order = sorted(range(len(whole)), key=lambda row: len(whole[row]))
        while order:
            # Conversations of like length share a table; the longest one bounds its size.
            some = order[-max(1, CELLS // (len(whole[order[-1]]) + BLOCK)):]
            del order[-len(some):]
            costs, edits = cheapest_edits([whole[row] for row in some])
            scripts = []
            for row, edit in zip(some, edits):
                ends = np.cumsum([len(piece["kinds"]) for piece in pieces[row]]).tolist()
                scripts.append([{"place": piece["place"], "edits": edit[end - len(piece["kinds"]):end]}
                                for piece, end in zip(pieces[row], ends)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(some)), pa.array([whole[row] for row in some], pa.binary()),
                 pa.array(costs, pa.int64()), pa.array(scripts, pa.list_(script))],
                names=["conversation", "kinds", "cost", "scripts"])


def _count_kinds(kinds: Column, fault: int) -> Column:
    """How many turns have a fault, from a string with one letter (a to p) for each turn."""
    return F.length(F.regexp_replace(kinds, f"[^{chr(97 + 4 * fault)}-{chr(100 + 4 * fault)}]", "")).cast("long")


def repair(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
           text_col: str = "text") -> Repaired:
    """Make every conversation ``(system)? (user assistant)+``, or empty, by the cheapest edits.

    Deleting a turn costs 2, giving it to the other side 1, inserting an empty
    one 5, and a turn that stays though it is cut off (no . ! or ? at its end)
    5 more. Blank turns, and turns whose role and text stood earlier in the
    conversation, must go.

    Turns are taken by their number, those without one first, equal numbers by
    role and text. Null roles and texts count as one space; turns without a
    conversation's id are left out.

    A role without any letter fits nowhere in the pattern.

    The report has the id, gaps (numbers missing between the first and the last),
    blank, duplicate and truncated (turns by their first fault), illegal
    (neighbours that cannot follow each other), cost and audit (D, I, K or R for each
    edit in order). The repaired turns have the id, place (ascending), role and
    text. A conversation's edits are made in one task, from one byte for each turn;
    its texts are never gathered.
    """
    named = turns.select(F.col(id_col).alias("conversation"), F.col(turn_col).cast("long").alias("turn"),
                         *[F.coalesce(F.col(column), F.lit(" ")).alias(name) for column, name in ((role_col, "role"), (text_col, "text"))]) \
        .where("conversation IS NOT NULL")
    id_type = named.schema["conversation"].dataType.simpleString()
    ordered = _in_order(named)
    pieces = (ordered.select("conversation", "turn", "told", "kind", "place")
              .mapInArrow(_pieces, f"conversation {id_type}, place bigint, kinds binary")
              .groupBy("conversation").agg(F.array_sort(F.collect_list(F.struct("place", "kinds"))).alias("pieces")))
    edited = pieces.mapInArrow(_edited, f"conversation {id_type}, kinds binary, cost bigint, "
                                        "scripts array<struct<place: bigint, edits: array<string>>>").checkpoint(eager=True)

    edits = (edited.select(F.explode("scripts").alias("script"))
             .select(F.col("script.place").alias("first"), F.posexplode("script.edits").alias("at", "edit"))
             .select((F.col("first") + F.col("at")).alias("place"), "edit"))
    char = F.col("char")
    repaired = (ordered.join(edits, "place")
                .select("conversation", "place", "role", "text", F.posexplode(F.split("edit", "")).alias("at", "char"))
                .where(~char.isin("-", ""))
                .select(F.col("conversation").alias(id_col), F.struct("place", "at").alias("place"),
                        F.when(char == "=", F.col("role")).when(F.lower(char) == "u", "user").otherwise("assistant").alias(role_col),
                        F.when(char.isin("u", "a"), "").otherwise(F.col("text")).alias(text_col)))

    letters = F.translate(F.decode(F.col("kinds"), "ISO-8859-1"), "".join(map(chr, range(16))), "abcdefghijklmnop")
    numbers = named.groupBy("conversation").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"))
    initials = F.translate("kinds", "abcdefghijklmnop", "sua-" * 4)
    follows = F.regexp_count(initials, F.lit("(?=su|ua|au)"))
    written = F.array_join(F.flatten("scripts.edits"), "")
    report = (edited.withColumn("kinds", letters).join(numbers, "conversation")
              .select(F.col("conversation").alias(id_col), "gaps", _count_kinds(F.col("kinds"), _BLANK).alias("blank"),
                      _count_kinds(F.col("kinds"), _REPEATED).alias("duplicate"),
                      _count_kinds(F.col("kinds"), _TRUNCATED).alias("truncated"),
                      (F.length("kinds") - 1 - follows).cast("long").alias("illegal"), "cost",
                      F.translate(written, "-ua=UA", "DIIKRR").alias("audit")))
    return Repaired(report, repaired)


def text_digests(turns: DataFrame, id_col: str = "conv_id", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines in the order of ``place``.

    Texts stream past in order; none are gathered.
    """
    id_type = turns.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            ids, done = batch.column(0), []
            begins = np.flatnonzero(_changes(ids)).tolist() if batch.num_rows else []
            lines = batch.column(1).to_pylist()
            for start, end in zip(begins, [*begins[1:], len(lines)]):
                text = "\n".join(lines[start:end]).encode()
                if digest and ids[start] == current:
                    digest.update(b"\n" + text)
                    continue
                if digest:
                    done.append((current, digest.hexdigest()))
                current, digest = ids[start], hashlib.sha256(text)
            yield _digest_rows(done, ids.type)
        if digest:
            yield _digest_rows([(current, digest.hexdigest())], current.type)

    lines = turns.select(F.col(id_col).alias("id"), "place", F.concat(role_col, F.lit(":"), text_col).alias("line"))
    return (lines.repartition("id").sortWithinPartitions("id", "place").select("id", "line")
            .mapInArrow(run, f"id {id_type}, repaired_sha256 string").withColumnRenamed("id", id_col))


def _digest_rows(rows: list[tuple[pa.Scalar, str]], kind: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([row[0].as_py() for row in rows], kind),
                                       pa.array([row[1] for row in rows], pa.string())], names=["id", "repaired_sha256"])
