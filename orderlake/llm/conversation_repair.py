"""Repair of the turn structure of conversations.

A conversation needs an order of roles that a chat model can learn from: an optional
system turn, then user and assistant in turn. Each conversation gets the cheapest
edits that lead there (see turn_search). Turns are streamed in order, so a worker
holds one character and one digest for each turn of the conversation that it reads,
never the texts.

Input rows have conv_id, turn (a whole number), role and text. A null role or text
counts as one space. Turns follow each other by turn, null first; rows that share a
turn are ordered by role and text. Rows with a null conv_id are one conversation.
Other columns are left out, and an empty table gives an empty one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderlake.llm.turn_search import MUST_GO, ROLE, START, cheapest_edits, state_after

# The white space that doesn't count as text: tab to carriage return, and the space.
SPACE = "\t\n\x0b\x0c\r "
LEGAL_PAIRS = {"su", "ua", "au"}
BATCH_ROWS = 10_000
BATCH_BYTES = 8 << 20


def _turns(conversations: DataFrame) -> DataFrame:
    text = {x: F.coalesce(F.col(x), F.lit(" ")).alias(x) for x in ("role", "text")}
    return conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), text["role"], text["text"])


def _in_order(rows: DataFrame, *first: str) -> DataFrame:
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *first, F.asc_nulls_first("turn"), "role", "text")


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return chain.from_iterable(zip(*(x.to_pylist() for x in batch.columns)) for batch in batches)


def _batches(rows: Iterator[tuple], schema: pa.Schema, text: int | None = None) -> Iterator[pa.RecordBatch]:
    """The rows as batches, bounded in rows and in the length of one text column."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[text]) if text is not None else 0
        if len(held) == BATCH_ROWS or size > BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(x, y.type) for x, y in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(x, y.type) for x, y in zip(zip(*held), schema)], schema=schema)


def _conversations(rows: Iterator[tuple]) -> Iterator[tuple]:
    """One report for each run of rows (conv_id, turn, initial, ending, digest) with one conv_id."""

    def report() -> tuple:
        known = [x for x in (low, high) if x is not None]
        gaps = high - low + 1 - n_turns if known else 0
        illegal = sum(a + b not in LEGAL_PAIRS for a, b in zip(initials, initials[1:]))
        return (current, gaps, *faults.values(), illegal, *cheapest_edits("".join(codes)))

    current, started = None, False
    for conv_id, turn, initial, ending, digest in rows:
        if not started or conv_id != current:
            if started:
                yield report()
            current, started = conv_id, True
            low = high = None
            n_turns, seen, initials, codes = 0, set(), [], []
            faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        if turn is not None and turn != high:
            low, high, n_turns = turn if low is None else low, turn, n_turns + 1
        fault = "blank" if not ending else "duplicate" if digest in seen else None if ending in ".!?" else "truncated"
        seen.add(digest)
        initials.append(initial)
        code = initial if initial in ("s", "u", "a") else "x"
        if fault:
            faults[fault] += 1
            code = code.upper() if fault == "truncated" else MUST_GO
        codes.append(code)
    if started:
        yield report()


def audit_conversations(conversations: DataFrame) -> DataFrame:
    """What is wrong with each conversation, and the cheapest edits that repair it.

    gaps counts missing turn numbers. Each turn's first fault counts: blank, duplicate
    (role and text occurred before) or truncated (no full stop, exclamation or question
    mark at the end). illegal counts neighbours whose roles may not follow each other.
    audit names the edits by their initials (Delete, Insert, Keep, Rerole), at cost.
    """
    turns = _turns(conversations)
    ending = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1)).alias("ending")
    digest = F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text").cast("binary")).alias("digest")
    slim = _in_order(turns).select("conv_id", "turn", F.left("role", F.lit(1)).alias("initial"), ending, digest)
    counts = ", ".join(f"{x} long" for x in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"))
    schema = StructType([turns.schema["conv_id"], *StructType.fromDDL(f"{counts}, audit string")])
    arrow = to_arrow_schema(schema)
    return slim.mapInArrow(lambda batches: _batches(_conversations(_rows(batches)), arrow), schema)


def _repaired(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Turns (conv_id, position, role, text) after the edits; each conversation's audit row comes first."""
    for conv_id, audit, _, role, text in rows:
        if audit is not None:
            edits, state, position, left = iter(audit), START, 0, len(audit.rstrip("I"))
            continue
        for edit in edits:
            left -= 1
            if edit != "D":
                state, position = state_after(state, edit, role[:1]), position + 1
                yield conv_id, position, role if edit == "K" else ROLE[state], "" if edit == "I" else text
            # Turns inserted at the end follow the last turn.
            if edit != "I" and left:
                break


def repair_conversations(conversations: DataFrame, audits: DataFrame) -> DataFrame:
    """The conversations' turns after their edits: conv_id, position (from 1), role and text.

    audits comes from audit_conversations on the same rows. The turns of a conversation
    lie next to each other, in order, in one partition. One that loses all its turns
    is gone.
    """
    turns = _turns(conversations).withColumn("audit", F.lit(None).cast("string"))
    first = audits.select("conv_id", "audit").withColumns({x: F.lit(None).cast(t) for x, t in (("turn", "long"), ("role", "string"), ("text", "string"))})
    both = _in_order(turns.unionByName(first).withColumn("of_turn", F.col("audit").isNull()), "of_turn")
    schema = StructType([turns.schema["conv_id"], *StructType.fromDDL("position long, role string, text string")])
    arrow = to_arrow_schema(schema)
    rows = both.select("conv_id", "audit", "turn", "role", "text")
    return rows.mapInArrow(lambda batches: _batches(_repaired(_rows(batches)), arrow, text=3), schema)


def _digests(rows: Iterator[tuple]) -> Iterator[tuple]:
    current, made = None, None
    for conv_id, position, role, text in rows:
        if position == 1:
            if made:
                yield current, made.hexdigest()
            current, made = conv_id, hashlib.sha256()
        else:
            made.update(b"\n")
        made.update(f"{role}:{text}".encode())
    if made:
        yield current, made.hexdigest()


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """The SHA-256 of each repaired conversation, its turns written as role:text on lines of their own."""
    schema = StructType([repaired.schema["conv_id"], *StructType.fromDDL("repaired_sha256 string")])
    arrow = to_arrow_schema(schema)
    return repaired.mapInArrow(lambda batches: _batches(_digests(_rows(batches)), arrow), schema)
