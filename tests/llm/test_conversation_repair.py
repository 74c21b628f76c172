"""Conversation repair against trying all edits; the messages are made up for the test."""

import hashlib
import random
import re

from lotwash.llm import conversation_repair

SOUND = re.compile(r"(s?(ua)+)?")
SCHEMA = "conv_id bigint, turn bigint, role string, text string, audit string, seen int"


def _cheapest(messages):
    """(cost, letters, text) of the best of all repairs with at most three insertions."""
    best = []

    def go(at, inserted, cost, letters, roles, lines):
        if best and cost > best[0][0]:
            return
        if at == len(messages) and SOUND.fullmatch(roles):
            best[:] = [min([*best, (cost, letters, "\n".join(lines))])]
        if inserted < 3:
            for role in ("user", "assistant"):
                go(at, inserted + 1, cost + 5, letters + "I", roles + role[0], [*lines, role + ":"])
        if at < len(messages):
            role, text, fault = messages[at]
            go(at + 1, inserted, cost + 2, letters + "D", roles, lines)
            if fault not in ("blank", "duplicate"):
                cost += 5 * (fault == "truncated")
                go(at + 1, inserted, cost, letters + "K", roles + (role[:1] or "?"), [*lines, f"{role}:{text}"])
                for new in ("user", "assistant"):
                    go(at + 1, inserted, cost + 1, letters + "R", roles + new[0], [*lines, f"{new}:{text}"])

    go(0, 0, 0, "", "", [])
    return best[0]


def _faults(messages):
    seen, out = set(), []
    for role, text in messages:
        shown = text.strip(" \t\n\v\f\r")
        out.append((role, text, "blank" if not shown else "duplicate" if (role, text) in seen else "truncated" if shown[-1] not in ".!?" else ""))
        seen.add((role, text))
    return out


def test_cheapest_repairs(spark):
    rng = random.Random(6)
    talks = {i: [(rng.choice(["system", "user", "user", "assistant", "assistant", "tool", ""]), rng.choice(["a.", "b!", "c? \n", "d", " ", "e."]))
                 for _ in range(rng.randint(1, 5))] for i in range(300)}
    rows = [(i, turn, role, text, "clash", 1) for i, talk in talks.items() for turn, (role, text) in enumerate(talk)]
    rng.shuffle(rows)
    got = {r["conv_id"]: r for r in conversation_repair.repair(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == len(talks)
    for i, talk in talks.items():
        marked = _faults(talk)
        cost, letters, text = _cheapest(marked)
        assert (got[i]["cost"], got[i]["audit"]) == (cost, letters), talk
        assert got[i]["repaired_sha256"] == hashlib.sha256(text.encode()).hexdigest()
        for fault in ("blank", "duplicate", "truncated"):
            assert got[i][fault] == sum(f == fault for _, _, f in marked)
        assert got[i]["illegal"] == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(talk, talk[1:]))


def test_odd_rows(spark):
    rows = [(1, 3, "user", "hi.", "", 0), (1, 7, "assistant", "yes.", "", 0), (1, 7, "assistant", "yes.", "", 0), (1, None, "system", "be kind.", "", 0),
            (2, None, None, None, "", 0), (None, 1, "user", "who?", "", 0), (None, 2, "assistant", "me.", "", 0)]
    messages = spark.createDataFrame(rows, SCHEMA)
    ids = spark.createDataFrame([(1,), (1,), (2,), (9,), (None,)], "conv_id bigint")
    got = {r["conv_id"]: tuple(r)[1:-1] for r in conversation_repair.repair(messages, ids).collect()}
    assert got == {1: (3, 0, 1, 0, 1, 2, "KKKD"), 2: (0, 1, 0, 0, 0, 2, "D"), 9: (0, 0, 0, 0, 0, 0, ""), None: (0, 0, 0, 0, 0, 0, "KK")}
    nothing = conversation_repair.repair(messages.limit(0), ids).collect()
    assert len(nothing) == 4 and {r["repaired_sha256"] for r in nothing} == {hashlib.sha256(b"").hexdigest()}
    assert conversation_repair.repair(messages.limit(0)).count() == 0


def test_a_long_conversation_takes_steps_in_proportion(spark):
    rows = [(1, i, "user", "x" * (i % 7) + f" {i}.", "", 0) for i in range(60_000)]
    got = conversation_repair.repair(spark.createDataFrame(rows, SCHEMA)).first()
    assert got["cost"] == 30_000 and got["audit"] == "KR" * 30_000 and got["illegal"] == 59_999
