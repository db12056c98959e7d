"""Conversation repair against a plain search over all edits, and odd rows."""

import heapq
import random

import pytest

from tessera.llm.conversation_repair import repair_summary, repair_turns
from tessera.llm.turn_alignment import align

TURNS = "conv_id long, turn int, role string, text string, Kind int"


def search(rows):
    """Try edits in order of cost, then of their initials, until the roles alternate."""
    heap = [(0, "", 0, 0)]  # states: start, after system, user, assistant
    while heap:
        cost, audit, i, state = heapq.heappop(heap)
        if i == len(rows) and state in (0, 3):
            return cost, audit
        needed, after = ("a", 3) if state == 2 else ("u", 2)
        if i < len(rows):
            heapq.heappush(heap, (cost + 2, audit + "D", i + 1, state))
            row = rows[i]
            if row != "x":
                cut = 5 * (row.isupper() or row == "_")
                same = row.lower() == needed
                heapq.heappush(heap, (cost + cut + (not same), audit + "RK"[same], i + 1, after))
                if row in "sS" and not state:
                    heapq.heappush(heap, (cost + cut, audit + "K", i + 1, 1))
        if audit.count("I") < 3:
            heapq.heappush(heap, (cost + 5, audit + "I", i, after))


def test_alignment_matches_a_search():
    rng = random.Random(6)
    for _ in range(1500):
        rows = "".join(rng.choices("suaSUA-_x", weights=[3, 6, 6, 1, 1, 1, 1, 1, 2], k=rng.randrange(9)))
        assert align(rows) == search(rows), rows


def test_long_conversations_are_aligned_in_parts():
    rng = random.Random(7)
    rows = "".join(x if rng.random() > 0.05 else rng.choice("uaxA") for x in "ua" * 400)
    cost, audit = align(rows)
    roles, i, paid = [], 0, 0
    for edit in audit:
        if edit == "I":
            roles.append("ua"[len(roles) % 2])
            paid += 5
            continue
        if edit == "D":
            paid += 2
        else:
            paid += 5 * rows[i].isupper() + (edit == "R")
            roles.append(rows[i].lower() if edit == "K" else "ua"[len(roles) % 2])
        i += 1
    assert "".join(roles) == "ua" * (len(roles) // 2) and i == len(rows) and paid == cost


@pytest.fixture(scope="module")
def turns(spark):
    """Made-up chats with every kind of fault."""
    return spark.createDataFrame([
        (1, 0, "system", "Be kind.", 0), (1, 1, "user", "Hi!", 0), (1, 2, "user", "Hi!", 0), (1, 5, "assistant", "Hello.", 0),
        (2, None, "user", "Why?", 0), (2, 3, "assistant", None, 0),
        (3, 1, None, "Who am I?", 0), (3, 2, "assistant", "You", 0),
        (None, 1, "user", "lost.", 0), (4, 1, "assistant", "\n", 0),
    ], TURNS)


def test_repaired_turns(turns):
    rows = {}
    for r in sorted(repair_turns(turns).collect(), key=lambda r: (str(r.conv_id), r.place)):
        rows.setdefault(r.conv_id, []).append((r.edit, r.role, r.text))
    assert rows == {
        1: [("K", "system", "Be kind."),
            ("K", "user", "Hi!"), ("D", "user", "Hi!"), ("K", "assistant", "Hello.")],
        2: [("D", "user", "Why?"), ("D", "assistant", " ")],
        3: [("D", " ", "Who am I?"), ("D", "assistant", "You")],
        None: [("D", "user", "lost.")],
        4: [("D", "assistant", "\n")],
    }


def test_summary_counts_first_faults_and_keeps_absent_conversations(spark, turns):
    ids = spark.createDataFrame([(1,), (1,), (9,)], "conv_id long")
    rows = {r.conv_id: tuple(r)[1:8] for r in repair_summary(turns, ids).collect()}
    assert rows[1] == (2, 0, 1, 0, 1, 2, "KKDK")
    assert rows[2] == (0, 1, 0, 0, 0, 4, "DD")
    assert rows[3] == (0, 0, 0, 1, 1, 4, "DD")
    assert rows[9] == (0, 0, 0, 0, 0, 0, "")
    assert repair_summary(turns.where("false")).count() == 0 == repair_turns(turns.where("false")).count()
