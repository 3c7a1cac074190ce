"""Conversation repair against a search through all edits, on made-up turns."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from taglab.llm import repair

SCHEMA = "conv_id long, turn long, role string, text string, cost string"  # cost clashes with a result column
REPAIRED, BEGUN = re.compile(r"(s?(ua)+)?\Z"), re.compile(r"s?(ua)*u?\Z")


def cheapest(turns: list[tuple[str, int]]) -> tuple[int, str, str]:
    """Cost, edits and role initials of the best repair of (initial, fault) turns, found by trying all."""
    found = []

    def go(at: int, roles: str, cost: int, audit: str, inserted: int) -> None:
        if not BEGUN.match(roles) or found and cost > min(found)[0]:
            return
        if at == len(turns) and REPAIRED.match(roles):
            found.append((cost, audit, roles))
        if inserted < 2:
            for role in "ua":
                go(at, roles + role, cost + 3, audit + "I", inserted + 1)
        if at == len(turns):
            return
        role, fault = turns[at]
        go(at + 1, roles, cost + 4, audit + "D", 0)
        if fault in (repair.SOUND, repair.TRUNCATED):
            cost += 3 * (fault == repair.TRUNCATED)
            go(at + 1, roles + role, cost, audit + "K", 0)
            for new in "ua":
                go(at + 1, roles + new, cost + 3, audit + "R", 0)

    go(0, "", 0, "", 0)
    return min(found)


def test_repairs_equal_a_search_through_all_edits():
    rng = random.Random(1)
    for _ in range(800):
        turns = [(rng.choice("suuaat"), rng.choice([0, 0, 0, 1, 2, 3])) for _ in range(rng.randint(0, 6))]
        search = repair.Repair()
        final = [edit for role, fault in turns for edit in search.add(role, "text", fault)] + search.finish()
        roles = "".join(role[0] for edit, role, _ in final if edit != repair.DELETE)
        assert (search.cost, "".join(edit for edit, _, _ in final), roles) == cheapest(turns)


def test_settled_turns_leave_memory():
    search = repair.Repair()
    done = sum(len(search.add(("user", "assistant")[i % 2], "Fine.", repair.SOUND)) for i in range(5_000))
    assert done > 4_990


def fault_of(text: str, seen: bool) -> int:
    text = text.strip(" \t\n\v\f\r")
    return repair.BLANK if not text else repair.DUPLICATE if seen else repair.SOUND if text[-1] in ".!?" else repair.TRUNCATED


@pytest.fixture(scope="module")
def turns() -> list[tuple]:
    """Invented conversations with NULLs, repeated rows and numbers, blank and very long texts, and one long conversation."""
    rng = random.Random(8)
    rows = []
    for conv in range(60):
        for turn in range(rng.randint(1, 6) if conv else 400):
            text = rng.choice([f"Say {turn}.", f"Say {turn}", "Well!", "", " \n", None, "é\x85", "x" * 50_000 + "?"])
            rows.append((conv, rng.choice([turn, turn, turn, turn + 1, None]), rng.choice(["user", "assistant", "system", "tool", "", None]), text, "?"))
    return [*rows, *rows[450:460], (None, 1, "user", "No id.", "?"), (None, None, None, None, None), (99, -(2**62), "user", "a.", ""), (99, 2**62, "assistant", "b.", "")]


def test_audits_equal_plain_python(spark, turns):
    table = spark.createDataFrame(turns, SCHEMA).repartition(5)
    got = {r["conv_id"]: r.asDict() for r in repair.audit_conversations(table).collect()}
    repaired = {}
    for r in repair.repair_conversations(table).orderBy("conv_id", "turn").collect():
        repaired.setdefault(r["conv_id"], []).append(f"{r['role']}:{r['text']}")
    assert set(got) == {r[0] for r in turns}
    for conv, found in got.items():
        rows = [(turn, " " if role is None else role, " " if text is None else text) for c, turn, role, text, _ in turns if c == conv]
        rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode()))
        seen, faults = set(), []
        for _, role, text in rows:
            faults.append(fault_of(text, (role, text) in seen))
            seen.add((role, text))
        numbers = {r[0] for r in rows} - {None}
        assert [found["blank"], found["duplicate"], found["truncated"]] == [faults.count(f) for f in (1, 2, 3)]
        assert found["gaps"] == (min(max(numbers) - min(numbers) + 1 - len(numbers), 2**63 - 1) if numbers else 0)
        assert found["illegal"] == sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
        if len(rows) < 7:
            assert (found["cost"], found["audit"]) == cheapest([(r[1][:1] or "-", f) for r, f in zip(rows, faults)])[:2]
        assert found["repaired_sha256"] == hashlib.sha256("\n".join(repaired.get(conv, [])).encode()).hexdigest()


def test_no_turns_give_no_conversations(spark):
    assert repair.audit_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert repair.repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
