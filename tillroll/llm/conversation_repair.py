"""Cheapest repair of conversations, so that each alternates between user and assistant.

A repaired conversation may begin with a system turn; then user and assistant follow each other,
ending with the assistant, or it is empty. Turns can be kept, given another role, deleted, or
inserted without text. Blank and repeated turns have to go; turns that end in mid-sentence cost more
to keep. Of equally cheap repairs the one whose letters (D, I, K, R) come first in ASCII is taken.

The search runs over four states of that pattern. Costs from a turn to the end are worked out
backwards, then the edits are read off forwards, along tight steps only. Costs are not kept for all
turns: block b of a conversation begins at turn 64 * b * b, and only the costs at the beginnings of
blocks are stored. A walk through a block works its own costs out anew. Both the number of blocks and
their length grow with the square root of the conversation.

Blocks are rows of their own, with one letter per turn, so tasks share a long conversation:

1. Each block gives the costs from each state before it to each state behind it.
2. Running backwards over these small tables gives the costs at the beginning of each block.
3. Each block is walked from every state that it can be entered in.
4. Running forwards over the blocks picks the walk that goes on where the last one ended.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.ranks import ranked
from tillroll.llm.tables import stored

BLOCK_TURNS = 64
DELETE, INSERT, RENAME, CUT_SHORT = 2, 5, 1, 5
NEVER = 1 << 60
#: States: nothing yet, after system, after user, after assistant. Which initial leads from each to which.
NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
#: The state and the role that an inserted or renamed turn leads to.
FILL = ((2, "u"), (2, "u"), (3, "a"), (2, "u"))
END = (0, 2 * INSERT, INSERT, 0)
#: One letter per turn: initial of its role (system, user, assistant, other) times state (sound, cut short, to be deleted).
SYMBOLS = "ABCDEFGHIJKL"
#: Edits: delete, keep, rename to user or assistant (u, a), insert user or assistant (U, A).
EDITS, LETTERS = "uaUA", "RRII"
_WORD = r"[^\x20\x09-\x0D]"


def _steps(symbol: int) -> list[list[tuple[str, int, int]]]:
    """For each state, what can be done with a turn: (edit, cost, next state), in order of letters."""
    initial, fault = "sua-"[symbol // 3], symbol % 3
    found = []
    for state in range(4):
        steps = [("D", DELETE, state)]
        if fault < 2:
            more = CUT_SHORT * fault
            if initial in NEXT[state]:
                steps.append(("K", more, NEXT[state][initial]))
            steps.append((FILL[state][1], RENAME + more, FILL[state][0]))
        found.append(steps)
    return found


STEPS = {letter: _steps(i) for i, letter in enumerate(SYMBOLS)}


def _before(symbol: str, after: tuple[int, ...]) -> tuple[int, ...]:
    """Least cost to the end from each state before a turn, given that behind it."""
    costs = [min(cost + after[state] for _, cost, state in steps) for steps in STEPS[symbol]]
    for _ in range(2):
        costs = [min(cost, INSERT + costs[FILL[state][0]]) for state, cost in enumerate(costs)]
    return tuple(costs)


def crossing_costs(symbols: str) -> list[int]:
    """Least cost from each state before a block to each state behind it, as 16 numbers."""
    columns = []
    for end in range(4):
        costs = tuple(0 if state == end else NEVER for state in range(4))
        for symbol in reversed(symbols):
            costs = _before(symbol, costs)
        columns.append(costs)
    return [columns[end][start] for start in range(4) for end in range(4)]


def walk(symbols: str, after: tuple[int, ...], state: int, last: bool) -> tuple[list[str], int]:
    """The edits of each turn of a block and the state behind it, on the cheapest way that comes first in ASCII.

    Inserted turns stand before the edit of the turn they precede; behind the last turn of a
    conversation they follow it.
    """
    costs = [after]
    for symbol in reversed(symbols):
        costs.append(_before(symbol, costs[-1]))
    costs.reverse()
    found = []
    for i, symbol in enumerate(symbols):
        edits = ""
        while True:
            here, behind = costs[i], costs[i + 1]
            tight = [(edit, to) for edit, cost, to in STEPS[symbol][state] if cost + behind[to] == here[state]]
            to, fill = FILL[state]
            if INSERT + here[to] == here[state] and (not tight or tight[0][0] != "D"):
                edits, state = edits + fill.upper(), to
                continue
            edit, state = tight[0]
            edits += edit
            break
        found.append(edits)
    while last and END[state]:
        state, fill = FILL[state]
        found[-1] += fill.upper()
    return found, state


def repair(symbols: str) -> list[str]:
    """The edits of each turn of a whole conversation."""
    return walk(symbols, END, 0, True)[0] if symbols else []


def _crossings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        costs = [crossing_costs(symbols) for symbols in batch.column(2).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(costs, pa.list_(pa.int64()))], ["conv_id", "block", "costs"])


def _checkpoints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Costs behind each block but the last, from rows in descending order of blocks."""
    here, after = None, END
    for batch in batches:
        found = []
        for conv_id, costs in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), strict=True):
            if conv_id != here:
                here, after = conv_id, END
            after = tuple(min(costs[4 * start + end] + after[end] for end in range(4)) for start in range(4))
            found.append(after)
        blocks = pa.array([b - 1 for b in batch.column(1).to_pylist()], pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column(0), blocks, pa.array(found, pa.list_(pa.int64()))], ["conv_id", "block", "after"])


def _walks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edits and end of each block for every state that it can be entered in."""
    for batch in batches:
        edits, ends = [], []
        for block, symbols, after in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3)), strict=True):
            found = [walk(symbols, tuple(after or END), state, after is None) for state in range(4 if block else 1)]
            edits.append([x[0] for x in found])
            ends.append([x[1] for x in found])
        columns = [batch.column(0), batch.column(1), pa.array(edits, pa.list_(pa.list_(pa.string()))), pa.array(ends, pa.list_(pa.int32()))]
        yield pa.RecordBatch.from_arrays(columns, ["conv_id", "block", "edits", "ends"])


def _joined_walks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The walk of each block that begins where the last one ended, from rows in order of blocks."""
    state = 0
    for batch in batches:
        chosen = []
        for block, edits, ends in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3)), strict=True):
            state = state if block else 0
            chosen.append(edits[state])
            state = ends[state]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(chosen, pa.list_(pa.string()))], ["conv_id", "block", "edits"])


def _in_order(blocks: DataFrame, *order: str | Column) -> DataFrame:
    return blocks.repartition("conv_id").sortWithinPartitions("conv_id", *order)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """What is wrong with each turn, and the edits that repair its conversation at the least cost.

    `turns` has conv_id, turn, role and text; other columns are ignored. Turns are read in order of
    `turn`, nulls first, then of role and a digest of the text. Null roles and texts count as one space.

    One row per turn: conv_id, place (0 for the first), turn, role, text, fault and edits. fault is
    blank (no visible character), duplicate (role and text occurred earlier in the conversation),
    truncated (the last visible character is none of `.!?`) or null. edits has one letter for the
    turn, D (delete), K (keep), u or a (keep as user or assistant), and U or A where an
    empty turn of the user or assistant is inserted before or, at the end, behind it.
    """
    space = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name)
    rows = turns.select("conv_id", "turn", space("role"), space("text"), F.monotonically_increasing_id().alias("entry"))
    rows = stored(rows.withColumn("text_digest", F.unhex(F.sha2("text", 256))), "turns")

    place = F.struct("turn", "entry").alias("place")
    first = rows.groupBy("conv_id", "role", "text_digest").agg(F.min(place)["entry"].alias("entry")).select("entry", F.lit(True).alias("first"))
    visible = F.regexp_extract("text", rf"(?s).*({_WORD})", 1)
    fault = (
        F.when(visible == "", "blank")
        .when(F.col("first").isNull(), "duplicate")
        .when(~visible.isin(".", "!", "?"), "truncated")
    )
    rows_with_fault = rows.join(first, "entry", "left").withColumn("fault", fault)
    initial = F.expr("CASE substring(role, 1, 1) WHEN 's' THEN 0 WHEN 'u' THEN 1 WHEN 'a' THEN 2 ELSE 3 END")
    state = F.expr("CASE WHEN fault IS NULL THEN 0 WHEN fault = 'truncated' THEN 1 ELSE 2 END")
    symbol = F.lit(SYMBOLS).substr(initial * 3 + state + 1, F.lit(1)).alias("symbol")
    order = ["turn", "role", "text_digest", "entry"]
    placed = ranked(rows_with_fault.select("conv_id", "turn", "role", "text", "text_digest", "entry", "fault", symbol), "conv_id", order)
    block = F.floor(F.sqrt(F.floor(F.col("place") / BLOCK_TURNS))).alias("block")
    placed = stored(placed.select("conv_id", block, "place", "turn", "role", "text", "fault", "symbol"), "placed")

    symbols = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("place", "symbol"))), lambda x: x["symbol"]), "")
    blocks = stored(placed.groupBy("conv_id", "block").agg(symbols.alias("symbols")), "blocks")
    key = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, block long"
    crossings = blocks.filter("block > 0").mapInArrow(_crossings, f"{key}, costs array<long>")
    after = _in_order(crossings, F.desc("block")).mapInArrow(_checkpoints, f"{key}, after array<long>")
    after = after.select(F.col("conv_id").alias("of"), F.col("block").alias("before_block"), "after")
    same = F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("block") == F.col("before_block"))
    walks = blocks.join(after, same, "left").select("conv_id", "block", "symbols", "after")
    walks = walks.mapInArrow(_walks, f"{key}, edits array<array<string>>, ends array<int>")
    edits = _in_order(walks, "block").mapInArrow(_joined_walks, f"{key}, edits array<string>")

    edits = edits.select(F.col("conv_id").alias("of"), F.col("block").alias("of_block"), F.col("edits").alias("all_edits"))
    same = F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("block") == F.col("of_block"))
    own = F.element_at("all_edits", (F.col("place") - F.col("block") * F.col("block") * BLOCK_TURNS + 1).cast("int"))
    return placed.join(edits, same).select("conv_id", "place", "turn", "role", "text", "fault", own.alias("edits"))


def repaired_turns(repaired: DataFrame) -> DataFrame:
    """The turns that are left after the edits: conv_id, place, step (within the place), role, text."""
    rows = repaired.select("conv_id", "place", "role", "text", F.posexplode(F.split("edits", "")).alias("step", "edit")).filter("edit NOT IN ('D', '')")
    role = F.when(F.col("edit") == "K", F.col("role")).when(F.lower("edit") == "u", "user").otherwise("assistant")
    text = F.when(F.col("edit").isin("U", "A"), "").otherwise(F.col("text"))
    return rows.select("conv_id", "place", "step", role.alias("role"), text.alias("text"))


def _lines() -> Column:
    """The turns that a turn's edits leave, each as `role:text` behind a line break."""

    def line(edit: Column) -> Column:
        role = F.when(edit == "K", F.col("role")).when(F.lower(edit) == "u", "user").otherwise("assistant")
        text = F.when(edit.isin("U", "A"), "").otherwise(F.col("text"))
        return F.when(edit.isin("D", ""), "").otherwise(F.concat(F.lit("\n"), role, F.lit(":"), text))

    return F.array_join(F.transform(F.split("edits", ""), line), "")


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Audit, digest and number of illegal neighbours of each conversation, from pieces in order.

    Only the digest's state and the letters of one conversation are held, not its text.
    """
    names = ["conv_id", "audit", "repaired_sha256", "illegal"]
    begun, here = False, None
    audit, state, empty, illegal, last = [], sha256(), True, 0, ""

    def result() -> pa.RecordBatch:
        return [here, "".join(audit), state.hexdigest(), illegal]

    for batch in batches:
        done = []
        for conv_id, letters, text, initials in zip(*(batch.column(i).to_pylist() for i in (0, 2, 3, 4)), strict=True):
            if not begun or conv_id != here:
                if begun:
                    done.append(result())
                begun, here = True, conv_id
                audit, state, empty, illegal, last = [], sha256(), True, 0, ""
            audit.append(letters)
            state.update((text[1:] if empty else text).encode())
            empty = empty and not text
            chain = last + initials
            illegal += sum(chain[i : i + 2] not in ("su", "ua", "au") for i in range(len(chain) - 1))
            last = initials[-1]
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done, strict=True), (batch.schema.field(0).type, pa.string(), pa.string(), pa.int64()), strict=True)], names)
        kind = batch.schema.field(0).type
    if begun:
        yield pa.RecordBatch.from_arrays([pa.array([c], t) for c, t in zip(result(), (kind, pa.string(), pa.string(), pa.int64()), strict=True)], names)


def repair_reports(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cost and letters of its repair, and a digest of what is left.

    Columns: conv_id, gaps (turn numbers missing between the least and the greatest), blank,
    duplicate, truncated (turns with that fault), illegal (neighbours that aren't system and user or user and
    assistant), cost, audit (the edits' letters D, I, K, R) and repaired_sha256 (of the remaining turns
    as `role:text` lines).

    Pieces of a conversation are joined first, so a long one passes its last task in few rows; its
    digest has to read them in order.
    """
    rows = stored(repair_conversations(turns), "repaired")
    count = lambda test: F.sum(F.when(test, 1).otherwise(0)).cast("long")
    inserted = F.length("edits") - 1
    own = F.translate("edits", "UA", "")
    cost = INSERT * inserted + F.when(own == "D", DELETE).otherwise(
        F.when(own == "K", 0).otherwise(RENAME) + F.when(F.col("fault") == "truncated", CUT_SHORT).otherwise(0)
    )
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long")
    counts = rows.groupBy("conv_id").agg(
        gaps.alias("gaps"), *(count(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")), F.sum(cost).cast("long").alias("cost")
    )
    block = F.floor(F.sqrt(F.floor(F.col("place") / BLOCK_TURNS))).alias("block")
    initial = F.when(F.substring("role", 1, 1).isin("s", "u", "a"), F.substring("role", 1, 1)).otherwise("-")
    parts = F.struct("place", F.translate("edits", EDITS, LETTERS).alias("letters"), _lines().alias("lines"), initial.alias("initial"))
    pieces = rows.groupBy("conv_id", block).agg(F.array_sort(F.collect_list(parts)).alias("parts"))
    joined = [F.array_join(f"parts.{name}", "").alias(name) for name in ("letters", "lines", "initial")]
    conv_id = turns.schema["conv_id"].dataType.simpleString()
    found = _in_order(pieces.select("conv_id", "block", *joined), "block").mapInArrow(
        _summaries, f"conv_id {conv_id}, audit string, repaired_sha256 string, illegal long"
    )
    found = found.withColumnRenamed("conv_id", "of")
    return counts.join(found, F.col("conv_id").eqNullSafe(F.col("of"))).select(*REPORT)


REPORT = ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")


def empty_reports(conversations: DataFrame) -> DataFrame:
    """The report of conversations without any turn, given as conv_id."""
    zeros = [F.lit(0).cast("long").alias(name) for name in REPORT[1:7]]
    return conversations.select("conv_id", *zeros, F.lit("").alias("audit"), F.lit(sha256().hexdigest()).alias("repaired_sha256"))
