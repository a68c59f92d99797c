"""Conversation repair against a plain search over all edits. All turns are made up for the tests."""

import hashlib
import heapq
import random

from ledgerlens.llm import turn_repair as T

AFTER = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}


def _search(turns):
    """Cheapest (cost, audit, lines) by trying edits in order of cost and then of letters."""
    seen, queue = set(), [(0, "", "", 0, ())]
    while queue:
        cost, audit, state, at, lines = heapq.heappop(queue)
        if at == len(turns) and state in ("", "a"):
            return cost, audit, "\n".join(lines)
        if (state, at) in seen:
            continue
        seen.add((state, at))
        other = {"": "user", "s": "user", "u": "assistant", "a": "user"}[state]
        heapq.heappush(queue, (cost + 3, audit + "I", other[0], at, (*lines, f"{other}:")))
        if at < len(turns):
            role, text, fault = turns[at]
            heapq.heappush(queue, (cost + 4, audit + "D", state, at + 1, lines))
            if fault not in ("blank", "duplicate"):
                more = 3 if fault else 0
                heapq.heappush(queue, (cost + 3 + more, audit + "R", other[0], at + 1, (*lines, f"{other}:{text}")))
                if role[:1] in AFTER[state]:
                    heapq.heappush(queue, (cost + more, audit + "K", role[0], at + 1, (*lines, f"{role}:{text}")))


def _expected(rows):
    rows = sorted(((t is not None, t or 0, r or "", x or "") for t, r, x in rows))
    numbers = [t for known, t, *_ in rows if known]
    found, turns, seen = {"gaps": max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0}, [], set()
    for *_, role, text in rows:
        kept = text.rstrip(" \t\n\v\f\r")
        fault = ("blank" if not kept else "duplicate" if (role, text) in seen else
                 "truncated" if kept[-1] not in ".!?" else None)
        seen.add((role, text))
        turns.append((role, text, fault))
    for name in ("blank", "duplicate", "truncated"):
        found[name] = sum(fault == name for *_, fault in turns)
    found["illegal"] = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, audit, lines = _search(turns)
    return {**found, "cost": cost, "audit": audit, "repaired_sha256": hashlib.sha256(lines.encode()).hexdigest()}


def test_repairs_are_the_cheapest(spark):
    rng = random.Random(5)
    roles, texts = ["user", "assistant", "system", "tool", "", None], ["Yes.", "No!", "Broken off", " \n", None, "Ünd? ", "A b."]
    talks = {i: [(rng.choice([None, *range(9)]), *rng.choices(roles, (9, 9, 3, 1, 1, 1)), rng.choice(texts))
                 for _ in range(rng.randint(1, 9))] for i in range(300)}
    talks[None] = [(0, "user", "Hi."), (0, "user", "Hi."), (1, "assistant", "Ho.")]
    talks[1000] = [(i, ["user", "assistant"][i % 2], f"Turn {i}.") for i in range(600) if i % 97]
    talks[1001] = [(0, "user", "x" * 3_000_000 + ".")]
    turns = spark.createDataFrame([(c, *t, "extra") for c, rows in talks.items() for t in rows],
                                  "conv_id long, turn long, role string, text string, symbols string")
    asked = turns.select("conv_id", "text").unionByName(spark.createDataFrame([(-5, "")], "conv_id long, text string"))
    found = {r.conv_id: r.asDict() for r in T.repair_report(turns, asked).collect()}
    empty = {"gaps": 0, "blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0, "cost": 0, "audit": "",
             "repaired_sha256": hashlib.sha256(b"").hexdigest()}
    assert found == {i: {"conv_id": i, **e} for i, e in [(-5, empty), *((i, _expected(t)) for i, t in talks.items())]}


def test_rules_do_not_change_the_repair():
    rules = [("ua", chr(T.FIRST_RULE)), (2 * chr(T.FIRST_RULE), chr(T.FIRST_RULE + 1)), ("xU", chr(T.FIRST_RULE + 2))]
    matrices = T.rule_matrices(rules)
    rng = random.Random(6)
    for _ in range(500):
        plain = short = "".join(rng.choices("suaoSUAOx", (1, 9, 9, 1, 1, 3, 3, 1, 3), k=rng.randint(0, 12)))
        for pair, symbol in rules:
            short = short.replace(pair, symbol)
        assert T.cheapest(short, matrices) == T.cheapest(plain, matrices)


def test_empty_table(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert T.repair_report(none, none).count() == 0
