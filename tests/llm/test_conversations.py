"""Repair of conversations, against a search from the last turn back to the first."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from reelhouse.llm.conversations import plan_repairs, repaired_digests, repaired_turns

COLUMNS = ("chat", "turn", "role", "text")
DDL = "chat long, turn long, role string, text string"
BLANKS = " \t\n\v\f\r"
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}  # roles that may follow


def expected(turns: list[tuple]) -> dict:
    """Faults and the cheapest repair of one conversation whose turns stand in order."""
    out = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
    seen, symbols = set(), []
    for n, (_, role, text) in enumerate(turns):
        role, text = role or "", text or ""
        end = text.rstrip(BLANKS)[-1:]
        fault = ("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None)
        seen.add((role, text))
        if fault:
            out[fault] += 1
        symbols.append((role[:1], fault))
        out["illegal"] += n > 0 and symbols[n - 1][0] + role[:1] not in ("su", "ua", "au")
    best = {last: (0, "") if last in ("", "a") else (99, "") for last in NEXT}

    def with_inserts(best: dict) -> dict:
        for _ in range(3):
            best = {last: min([best[last], *[(best[r][0] + 3, "I" + best[r][1]) for r in NEXT[last] if r != "s"]]) for last in NEXT}
        return best

    best = with_inserts(best)
    for role, fault in reversed(symbols):
        now = {}
        for last in NEXT:
            ways = [(best[last][0] + 4, "D" + best[last][1])]
            if fault not in ("blank", "duplicate"):
                extra = 3 if fault else 0
                ways += [(best[r][0] + extra + 3 * (edit == "R"), edit + best[r][1])
                         for r in NEXT[last] for edit in "KR" if (r == role if edit == "K" else r != "s")]
            now[last] = min(ways)
        best = with_inserts(now)
    cost, audit = best[""]
    lines, left, last = [], iter(turns), ""
    for edit in audit:
        _, role, text = (None, None, "") if edit == "I" else next(left)
        if edit == "D":
            continue
        role = role if edit == "K" else "assistant" if last == "u" else "user"
        last = role[0]
        lines.append(f"{role}:{text}")
    numbers = {t for t, _, _ in turns if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return out | {"gaps": gaps, "cost": cost, "audit": audit, "lines": lines}


def _invented(rng: random.Random, size: int) -> list[tuple]:
    """Made-up turns, with faults of every kind; equal numbers hold equal turns."""
    turns, number = [], 0
    for _ in range(size):
        number += rng.choice((1, 1, 1, 2))
        role = rng.choice(("user", "assistant", "user", "assistant", "system", "tool", None))
        turn = (number, role, rng.choice(("Hi.", "Why?", "Because!", "so", "", None, " \n", "Ok. ", f"{rng.random()}.", "\U0001F600.")))
        turns += [turn] * rng.choice((1, 1, 1, 1, 2, 3))
    return turns


def _check(spark, chats: dict) -> None:
    rows = [(chat, *turn) for chat, turns in chats.items() for turn in turns]
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame(rows, DDL).repartition(5).withColumn("edits", F.lit("own"))
    plans = plan_repairs(df, *COLUMNS)
    got = {r.chat: r for r in repaired_digests(df, plans, *COLUMNS).collect()}
    assert len(got) == len(chats)
    lines: dict = {}
    for r in repaired_turns(df, plans, *COLUMNS).orderBy("chat", "place").collect():
        assert r.place == len(lines.setdefault(r.chat, []))
        lines[r.chat].append(f"{r.role}:{r.text}")
    for chat, turns in chats.items():
        want = expected(turns)
        for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"):
            assert got[chat][name] == want[name], (chat, name, turns[:9])
        assert lines.get(chat, []) == want["lines"]
        assert got[chat].repaired_sha256 == hashlib.sha256("\n".join(want["lines"]).encode()).hexdigest()


def test_small_conversations(spark):
    rng = random.Random(5)
    chats = {n: _invented(rng, rng.randint(1, 7)) for n in range(400)}
    chats[None] = [(None, "user", "Hi."), (1, "assistant", "Hello.")]
    _check(spark, chats)


def test_one_conversation_over_many_tasks(spark):
    rng = random.Random(6)
    _check(spark, {1: _invented(rng, 4), 2: _invented(rng, 4000), 3: _invented(rng, 3)})


def test_no_conversations(spark):
    df = spark.createDataFrame([], DDL)
    assert repaired_digests(df, plan_repairs(df, *COLUMNS), *COLUMNS).count() == 0


@pytest.mark.parametrize("roles, audit", [("", ""), ("ua", "KK"), ("sua", "KKK"), ("a", "IK"), ("u", "KI"), ("uu", "KR"), ("s", "D")])
def test_plain_cases(spark, roles, audit):
    names = {"u": "user", "a": "assistant", "s": "system"}
    rows = [(1, n, names[r], f"Turn {n}.") for n, r in enumerate(roles)]
    df = spark.createDataFrame(rows, DDL)
    assert "".join(r.audit for r in plan_repairs(df, *COLUMNS).collect()) == audit
