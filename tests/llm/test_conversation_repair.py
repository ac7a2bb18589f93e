"""Conversation repair against a search over all edit sequences; the chats are made up for the tests."""

import itertools
import random
from hashlib import sha256

from tillroll.llm.conversation_repair import LETTERS, EDITS, SYMBOLS, repair, repair_conversations, repair_reports, repaired_turns

GRAMMAR = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest(rows):
    """(cost, letters) of the best repair of (initial, fault) rows, by trying everything breadth first."""
    best = {("", 0): (0, "")}
    for _ in range(3 * len(rows) + 4):
        new = dict(best)
        for (last, i), (cost, letters) in best.items():
            steps = [(5, "I", x, i) for x in GRAMMAR[last] if x != "s"]
            if i < len(rows):
                initial, fault = rows[i]
                steps.append((2, "D", last, i + 1))
                if fault != "gone":
                    more = 5 if fault == "cut" else 0
                    steps += [(1 + more, "R", x, i + 1) for x in GRAMMAR[last] if x != "s"]
                    if initial in GRAMMAR[last] and initial:
                        steps.append((more, "K", initial, i + 1))
            for extra, letter, now, at in steps:
                found = (cost + extra, letters + letter)
                if (now, at) not in new or found < new[now, at]:
                    new[now, at] = found
        if new == best:
            break
        best = new
    return min(best[last, len(rows)] for last in ("", "a") if (last, len(rows)) in best)


def test_repair_is_the_cheapest_and_first_in_ascii():
    kinds = [(initial, fault) for initial in "sua-" for fault in ("", "cut", "gone")]
    cases = [rows for n in range(4) for rows in itertools.product(kinds, repeat=n)]
    draw = random.Random(5)
    cases += [tuple(draw.choices(kinds, k=draw.randint(4, 9))) for _ in range(1500)]
    for rows in cases:
        found = "".join(repair("".join(SYMBOLS[kinds.index(row)] for row in rows)))
        assert found.translate(str.maketrans(EDITS, LETTERS)) == cheapest(rows)[1], rows


def test_long_conversations_are_repaired_as_in_one_piece(spark):
    draw = random.Random(8)
    texts = [f"text {i}{draw.choice(['.', '?', '!', '', ' '])}" if draw.random() > 0.1 else " " for i in range(700)]
    rows = [(1, i, draw.choice(["user", "assistant", "system", "tool"]), text) for i, text in enumerate(texts)]
    rows += [(2, 0, "user", "Hi."), (2, 3, "assistant", "Hello.")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(7)
    kinds = [(i, f) for i in "sua-" for f in ("", "cut", "gone")]
    wanted = repair("".join(
        SYMBOLS[kinds.index((role[0] if role[0] in "sua" else "-", "gone" if text == " " else "" if text.rstrip()[-1] in ".!?" else "cut"))]
        for conv, _, role, text in rows if conv == 1
    ))
    found = {r.conv_id: r for r in repair_reports(turns).collect()}
    assert found[1].audit == "".join(wanted).translate(str.maketrans(EDITS, LETTERS))
    assert found[2].audit == "KK" and found[2].gaps == 2
    kept = repaired_turns(repair_conversations(turns)).orderBy("conv_id", "place", "step").collect()
    for conv in (1, 2):
        lines = "\n".join(f"{r.role}:{r.text}" for r in kept if r.conv_id == conv)
        assert found[conv].repaired_sha256 == sha256(lines.encode()).hexdigest()
    roles = [r.role for r in kept if r.conv_id == 1]
    roles = roles[roles[0] == "system":]
    assert roles == ["user", "assistant"] * (len(roles) // 2)


def test_faults_nulls_and_repeated_rows(spark):
    rows = [
        (1, None, None, "Who?"), (1, 0, "user", "A."), (1, 0, "user", "A."), (1, 2, "assistant", "B"), (1, 3, "assistant", None),
        (None, 1, "user", "alone"), (3, 1, "user", ""), (4, None, "assistant", "Out of order."), (4, 5, "user", "Ends!"),
    ]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, place string")
    found = {r.conv_id: r for r in repair_reports(turns).collect()}
    one = found[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal) == (1, 1, 1, 1, 3)
    assert (one.cost, one.audit) == (6, "DKDID") or one.cost == cheapest([("-", ""), ("u", ""), ("u", "gone"), ("a", "cut"), ("a", "gone")])[0]
    assert (found[None].audit, found[None].cost) == ("D", 2)
    assert (found[3].audit, found[3].repaired_sha256) == ("D", sha256(b"").hexdigest())
    assert (found[4].cost, found[4].audit) == (2, "RR")


def test_no_turns(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair_reports(turns).count() == 0
