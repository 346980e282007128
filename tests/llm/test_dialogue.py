"""Repair of conversations, against every possible repair of small ones. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

from salesmart.llm import dialogue

SCHEMA = "conv_id long, turn long, role string, text string, place string"


def _every_repair(rows, inserts=3):
    """All edits of ``(role, text, mark)`` rows that give a sound conversation: cost, audit and the lines."""
    found = []

    def go(i, roles, cost, audit, lines, left):
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            found.append((cost, audit, lines))
        if left:
            for role in ("user", "assistant"):
                go(i, roles + role[0], cost + 2, audit + "I", lines + [f"{role}:"], left - 1)
        if i < len(rows):
            role, text, mark = rows[i]
            go(i + 1, roles, cost + 3, audit + "D", lines, left)
            if mark != "x":
                more = int(mark == "~")
                go(i + 1, roles + role[:1], cost + more, audit + "K", lines + [f"{role}:{text}"], left)
                for new in ("user", "assistant"):
                    go(i + 1, roles + new[0], cost + 2 + more, audit + "R", lines + [f"{new}:{text}"], left)

    go(0, "", 0, "", [], inserts)
    return min(found)


def _mark(rows, i):
    role, text = rows[i]
    if not text.strip(" \t\n\x0b\x0c\r"):
        return "x"
    if (role, text) in rows[:i]:
        return "x"
    return "." if text.rstrip(" \t\n\x0b\x0c\r")[-1] in ".!?" else "~"


def test_cheapest_repairs(spark):
    pick = random.Random(5)
    roles = ["user", "assistant", "system", "tool", None]
    texts = ["Hello.", "Fine!\n", "and then", "", "\t ", "Why?", None, "é"]
    talks = {c: [(pick.choice(roles[:3] if c % 3 else roles), pick.choice(texts)) for _ in range(pick.randint(1, 4))] for c in range(60)}
    rows = [(c, t, *row, "other") for c, talk in talks.items() for t, row in enumerate(talk)]
    report, turns = dialogue.repair(spark.createDataFrame(rows, SCHEMA).repartition(7))
    hashes = {r.conv_id: r.sha256 for r in dialogue.digests(turns).collect()}
    found = {r.conv_id: r for r in report.collect()}
    assert len(found) == len(talks)
    for c, talk in talks.items():
        talk = [(" " if role is None else role, " " if text is None else text) for role, text in talk]
        marks = [_mark(talk, i) for i in range(len(talk))]
        cost, audit, lines = _every_repair([(*row, m) for row, m in zip(talk, marks)])
        assert (found[c].cost, found[c].audit) == (cost, audit), talk
        assert hashes.get(str(c), hashlib.sha256().hexdigest()) == hashlib.sha256("\n".join(lines).encode()).hexdigest()
        assert found[c].truncated == marks.count("~") and found[c].blank + found[c].duplicate == marks.count("x")
        assert found[c].illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(talk, talk[1:]))


def test_long_conversations_are_solved_in_blocks(spark, monkeypatch):
    pick = random.Random(2)
    rows = [(1, t, pick.choice(["user", "assistant"]), f"Turn {t // 2 * pick.randint(0, 1)}{pick.choice('.,')}", "") for t in range(400)]
    table = spark.createDataFrame(rows, SCHEMA)
    whole = dialogue.repair(table)[0].collect()
    monkeypatch.setattr(dialogue, "BLOCK_ROWS", 7)
    report, turns = dialogue.repair(table)
    assert report.collect() == whole and whole[0].audit.count("K") > 100
    roles = "".join(r.role[0] for r in turns.orderBy("place", "step").collect())
    assert re.fullmatch("(ua)+", roles)


def test_gaps_ties_and_missing_values(spark):
    rows = [(1, 3, "user", "A."), (1, 7, "assistant", "B."), (1, 7, "assistant", "B."), (1, None, "system", "S."),
            (None, None, "user", "A."), (None, None, "assistant", "B."), (2, 1, "user", " ")]
    report, turns = dialogue.repair(spark.createDataFrame(rows, SCHEMA.rsplit(",", 1)[0]))
    found = {r.conv_id: tuple(r)[1:] for r in report.collect()}
    assert found == {1: (3, 0, 1, 0, 1, 3, "KKKD"), None: (0, 0, 0, 0, 0, 4, "IKKI"), 2: (0, 1, 0, 0, 0, 3, "D")}
    hashes = {r.conv_id: r.sha256 for r in dialogue.digests(turns).collect()}
    assert set(hashes) == {"1", None}
    assert hashes["1"] == hashlib.sha256(b"system:S.\nuser:A.\nassistant:B.").hexdigest()


def test_empty_table(spark):
    report, turns = dialogue.repair(spark.createDataFrame([], SCHEMA))
    assert report.count() == turns.count() == dialogue.digests(turns).count() == 0
