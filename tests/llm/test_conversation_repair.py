"""Conversation repair against a brute-force search over all short edit sequences."""

from __future__ import annotations

import hashlib
import random
import re

from orderlake.llm.conversation_repair import audit_conversations, conversation_digests, repair_conversations
from orderlake.llm.turn_search import cheapest_edits

SCHEMA = "conv_id long, turn int, role string, text string, audit string, position string"
LEGAL = re.compile(r"(s?(ua)+)?")


def _brute(turns: str) -> tuple[int, str]:
    """Every edit sequence, kept per turns used and roles made so far in regard to the legal order."""
    best = {(0, ""): (0, "")}
    queue = [(0, "", 0, "")]
    answers = []
    while queue:
        queue.sort(key=lambda x: (x[2], x[3]))
        i, made, cost, audit = queue.pop(0)
        if best.get((i, made), (cost, audit)) < (cost, audit):
            continue
        if i == len(turns) and LEGAL.fullmatch(made):
            answers.append((cost, audit))
        steps = [("I", 3, i, made + x) for x in "ua"]
        if i < len(turns):
            steps.append(("D", 4, i + 1, made))
            if turns[i] != "-":
                extra = 3 * turns[i].isupper()
                steps += [("R", 3 + extra, i + 1, made + x) for x in "ua"]
                steps.append(("K", extra, i + 1, made + turns[i].lower()))
        for edit, more, at, roles in steps:
            key, value = (at, roles), (cost + more, audit + edit)
            if cost + more <= 4 * len(turns) and LEGAL.fullmatch(roles + ("" if LEGAL.fullmatch(roles) else "a" if roles[-1] == "u" else "ua")):
                if value < best.get(key, (1 << 30, "")):
                    best[key] = value
                    queue.append((*key, *value))
    return min(answers)


def test_search_matches_brute_force():
    pick = random.Random(2)
    for _ in range(400):
        turns = "".join(pick.choice("suuuaaaUAx-S") for _ in range(pick.randint(0, 6)))
        assert cheapest_edits(turns) == _brute(turns), turns


def test_sections_give_the_same_edits(monkeypatch):
    pick = random.Random(4)
    for _ in range(100):
        turns = "".join(pick.choice("ua" * 8 + "sUA-x") for _ in range(pick.randint(1, 40)))
        whole = cheapest_edits(turns)
        monkeypatch.setattr("orderlake.llm.turn_search.SECTION", 5)
        cheapest_edits.cache_clear()
        assert cheapest_edits(turns) == whole, turns
        monkeypatch.undo()
        cheapest_edits.cache_clear()


def test_a_very_long_conversation_is_repaired():
    cost, audit = cheapest_edits("uaUaa-ua" * 5000)
    assert len(audit) >= 40_000 and cost > 0


def test_conversations_are_audited_and_repaired(spark):
    # Chat turns made up for the test.
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
        (2, 0, "user", "One?"), (2, 1, "user", "One?"), (2, 3, "assistant", "breaks of"), (2, 4, "user", "Thanks."),
        (3, None, "tool", "."), (3, 7, None, None),
        (4, 5, "assistant", "Only me."),
    ]
    frame = spark.createDataFrame([(*x, "other", None) for x in rows], SCHEMA)
    audits = audit_conversations(frame)
    found = {x.conv_id: tuple(x)[1:] for x in audits.collect()}
    assert found[1] == (0, 0, 0, 0, 0, 0, "KKK")
    # The copy goes (4), the broken answer stays (3), and the thanks get an answer (3).
    assert found[2] == (1, 0, 1, 1, 1, 10, "KDKKI")
    assert found[3] == (0, 1, 0, 0, 1, 8, "DD")
    assert found[4] == (0, 0, 0, 0, 0, 3, "IK")
    repaired = repair_conversations(frame, audits)
    texts = {}
    for row in sorted(repaired.collect()):
        texts.setdefault(row.conv_id, []).append(f"{row.role}:{row.text}")
    assert texts == {
        1: ["system:Be kind.", "user:Hi!", "assistant:Hello."],
        2: ["user:One?", "assistant:breaks of", "user:Thanks.", "assistant:"],
        4: ["user:", "assistant:Only me."],
    }
    digests = {x.conv_id: x.repaired_sha256 for x in conversation_digests(repaired).collect()}
    assert digests == {k: hashlib.sha256("\n".join(v).encode()).hexdigest() for k, v in texts.items()}
    empty = spark.createDataFrame([], SCHEMA)
    assert audit_conversations(empty).collect() == [] == repair_conversations(empty, audit_conversations(empty)).collect()
