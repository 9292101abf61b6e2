"""Repairing the structure of conversations with the fewest changes.

A sound conversation is empty, or an optional system turn followed by pairs of a user's and an
assistant's turn. Rows are kept, given another role or deleted, and turns without text are put in.
The cheapest repair is found by divide and conquer: costs from the start and costs from the end,
one for each of the four places in the pattern, meet in the middle of the conversation, and both
halves are solved in the same way. So a conversation needs memory for one code a row, not for its
texts or for a table of costs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream.workspace import checkpoint_table

INSERT, DELETE, REROLE, TRUNCATED = 3, 4, 3, 3
BLANKS = " \t\n\x0b\f\r"
WRITTEN_AT_ONCE = 1000

# Places in the pattern: at the start, after the system turn, after a user's turn, after an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
PLACES = range(4)
NEXT_MADE = (USER, USER, ASSISTANT, USER)  # where a turn that is put in or given a new role leads
ROLES = {USER: "user", ASSISTANT: "assistant"}
ENDING = {START: (0, ""), SYSTEM: (2 * INSERT, "II"), USER: (INSERT, "I"), ASSISTANT: (0, "")}

# A row's code: its role's initial, plus marks for a truncated text and for one that has to go.
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
CUT_OFF, MUST_GO = 4, 8


def _steps(code: int) -> list[tuple[int, int, int, str]]:
    """Ways past a row with this code: (from, to, cost, edits), the cheapest and then least edits for each two places."""
    best: dict[tuple[int, int], tuple[int, str]] = {}
    for start in PLACES:
        place, inserted = start, 0
        while inserted < 3:
            spent, edits = inserted * INSERT, "I" * inserted
            ways = [(place, spent + DELETE, edits + "D")]
            if code < MUST_GO:
                extra = TRUNCATED if code & CUT_OFF else 0
                ways.append((NEXT_MADE[place], spent + REROLE + extra, edits + "R"))
                role = code & 3
                if role == NEXT_MADE[place] or (role == SYSTEM and place == START):
                    ways.append((role, spent + extra, edits + "K"))
            for to, cost, text in ways:
                best[start, to] = min(best.get((start, to), (cost, text)), (cost, text))
            place, inserted = NEXT_MADE[place], inserted + 1
    return [(a, b, cost, edits) for (a, b), (cost, edits) in best.items()]


STEPS = [_steps(code) for code in range(MUST_GO + 1)]
FAR = 1 << 60


def forward(codes: bytes, start: int) -> list[tuple[int, int]]:
    """Per place, the least cost from ``start`` past all rows, and the rank of the least edits at that cost.

    No row's edits are the beginning of another's, so edits of the same rows compare by the first row
    that differs, and ranks are all that has to be carried along.
    """
    state = [(0, 0) if p == start else (FAR, 0) for p in PLACES]
    for code in codes:
        best = [(FAR, 0, "")] * 4
        for a, b, cost, edits in STEPS[code]:
            own = (state[a][0] + cost, state[a][1], edits)
            if own < best[b]:
                best[b] = own
        order = sorted(range(4), key=lambda p: best[p][1:])
        state = [(best[p][0], order.index(p)) for p in PLACES]
    return state


def backward(codes: bytes, end: int) -> list[int]:
    """Per place, the least cost from it past all rows to ``end``."""
    state = [0 if p == end else FAR for p in PLACES]
    for code in reversed(codes):
        best = [FAR] * 4
        for a, b, cost, _ in STEPS[code]:
            best[a] = min(best[a], cost + state[b])
        state = best
    return state


def _between(codes: bytes, start: int, end: int, edits: list[str]) -> None:
    if len(codes) == 1:
        edits.append(next(e for a, b, _, e in STEPS[codes[0]] if (a, b) == (start, end)))
    elif codes:
        half = len(codes) // 2
        there, back = forward(codes[:half], start), backward(codes[half:], end)
        crossing = min(PLACES, key=lambda p: (there[p][0] + back[p], there[p][1]))
        _between(codes[:half], start, crossing, edits)
        _between(codes[half:], crossing, end, edits)


def cheapest_edits(codes: bytes) -> tuple[int, str]:
    """The least cost, and the edits (I, D, K, R in order) that reach it; of several, the first in ASCII order."""
    ends = forward(codes, START)
    last = min(PLACES, key=lambda p: (ends[p][0] + ENDING[p][0], ends[p][1]))
    edits: list[str] = []
    _between(codes, START, last, edits)
    return ends[last][0] + ENDING[last][0], "".join(edits) + ENDING[last][1]


def _in_order(rows: DataFrame) -> DataFrame:
    """Conversations one after the other, each whole in one partition and in the order of its turns."""
    order = [c for c in ("conv_id", "part", "turn", "role", "text") if c in rows.columns]
    return rows.repartition("conv_id").sortWithinPartitions(*order)


def _plain(rows: DataFrame) -> DataFrame:
    return rows.select("conv_id", "turn", *(F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")))


def _lines(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)


def _written(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), schema, strict=True)], schema=schema)

    for row in rows:
        held.append(row)
        if len(held) == WRITTEN_AT_ONCE:
            yield batch()
            held.clear()
    if held:
        yield batch()


def _audit(turns: Iterable[tuple]) -> tuple:
    seen: set[bytes] = set()
    faults, illegal, before = {"blank": 0, "duplicate": 0, "truncated": 0}, 0, None
    codes, known, least, most, last = bytearray(), 0, None, None, None
    for _, turn, role, text in turns:
        if turn is not None and turn != last:
            known, least, most, last = known + 1, turn if least is None else least, turn, turn
        shown, digest = text.rstrip(BLANKS), xxhash.xxh3_128_digest(f"{len(role)}:{role}{text}")
        fault = "blank" if not shown else "duplicate" if digest in seen else "truncated" if shown[-1] not in ".!?" else None
        seen.add(digest)
        if fault:
            faults[fault] += 1
        codes.append(MUST_GO if fault in ("blank", "duplicate") else INITIALS.get(role[:1], START) + (CUT_OFF if fault else 0))
        illegal += before is not None and before + role[:1] not in ("su", "ua", "au")
        before = role[:1]
    cost, audit = cheapest_edits(bytes(codes))
    return most - least + 1 - known if known else 0, *faults.values(), illegal, cost, audit


def audits(rows: DataFrame) -> DataFrame:
    """One row per conversation: what is wrong with it, and the cheapest way to mend it.

    ``rows`` has conv_id, turn (a whole number), role and text; other columns are ignored. Rows follow each
    other by turn, NULLs first, then by role and text. A NULL role or text counts as one space, and a NULL conv_id
    is a conversation. Columns: gaps (turn numbers missing between the first and the last), the rows
    whose first fault is to be blank, a duplicate of an earlier role and text, or truncated (not
    ending in one of ``.!?``), illegal (neighbours whose roles may not follow each other), cost, and
    audit: the edits in order, D for a deleted row, I for a turn put in, K for a kept row, R for a new role.
    A blank row or duplicate has to go. A task holds a code and a digest for each row of one conversation.
    """
    ordered = _in_order(_plain(rows))
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is not None:
            schema = pa.schema([first.schema.field(0), *((c, pa.int64()) for c in counts), ("audit", pa.string())])
            lines = _lines(b for part in ([first], batches) for b in part)
            yield from _written(((conv, *_audit(turns)) for conv, turns in groupby(lines, lambda r: r[0])), schema)

    kind = ordered.schema["conv_id"].dataType.simpleString()
    return ordered.mapInArrow(run, f"conv_id {kind}, {', '.join(f'{c} long' for c in counts)}, audit string")


def _mended(lines: Iterable[tuple]) -> Iterator[tuple]:
    """Apply the edits, which come before a conversation's rows, to the rows as they pass."""
    for conv, turns in groupby(lines, lambda r: r[0]):
        edits, place, number = next(turns)[5], START, 0
        for edit in edits:
            role, text = ROLES[NEXT_MADE[place]], ""
            if edit != "I":
                _, _, _, own, text, _ = next(turns)
                if edit == "D":
                    continue
                role = own if edit == "K" else role
            place = SYSTEM if edit == "K" and role[:1] == "s" else NEXT_MADE[place]
            yield conv, number, role, text, edit
            number += 1


def repaired(rows: DataFrame, found: DataFrame) -> DataFrame:
    """The mended conversations: conv_id, turn (from 0), role, text, and edit (I, K or R).

    ``found`` holds the ``audits`` of the same rows. Every conversation's turns come in order and in one
    partition, and texts pass through one by one, so a conversation may be longer than a task's memory.
    """
    own = _plain(rows).select("conv_id", F.lit(1).alias("part"), "turn", "role", "text", F.lit(None).cast("string").alias("audit"))
    edits = found.select("conv_id", F.lit(0).alias("part"), *(F.lit(None).cast(own.schema[c].dataType).alias(c) for c in ("turn", "role", "text")), "audit")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is not None:
            schema = pa.schema([first.schema.field(0), ("turn", pa.int64()), *((c, pa.string()) for c in ("role", "text", "edit"))])
            yield from _written(_mended(_lines(b for part in ([first], batches) for b in part)), schema)

    kind = own.schema["conv_id"].dataType.simpleString()
    return _in_order(edits.unionByName(own)).mapInArrow(run, f"conv_id {kind}, turn long, role string, text string, edit string")


def digests(mended: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256): a digest of each mended conversation's ``role:text`` lines, joined by line breaks.

    Reads the rows as ``repaired`` returns them; a conversation without rows has no digest here.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def hashed(lines: Iterable[tuple]) -> Iterator[tuple]:
            for conv, turns in groupby(lines, lambda r: r[0]):
                digest, between = hashlib.sha256(), ""
                for _, role, text in turns:
                    digest.update(f"{between}{role}:{text}".encode())
                    between = "\n"
                yield conv, digest.hexdigest()

        first = next(batches, None)
        if first is not None:
            schema = pa.schema([first.schema.field(0), ("repaired_sha256", pa.string())])
            yield from _written(hashed(_lines(b for part in ([first], batches) for b in part)), schema)

    kind = mended.schema["conv_id"].dataType.simpleString()
    return mended.select("conv_id", "role", "text").mapInArrow(run, f"conv_id {kind}, repaired_sha256 string")


def audits_and_digests(rows: DataFrame) -> DataFrame:
    """Each conversation's audit with the digest of its mended form (that of an empty text where no row is left)."""
    found = checkpoint_table(audits(rows), rows.sparkSession, "conversation-audits")
    texts = digests(repaired(rows, found)).withColumnRenamed("conv_id", "_conv")
    joined = found.join(texts, F.col("conv_id").eqNullSafe(F.col("_conv")), "left").drop("_conv")
    return joined.withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)))
