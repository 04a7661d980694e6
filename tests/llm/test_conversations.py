"""Conversation repair against trying every sequence of edits, on conversations made up for the test."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from dayfold.llm import conversations

LEGAL = re.compile("(s?(ua)+)?")


def every_repair(letters: str, inserts: int) -> tuple[int, str]:
    """Cost and edits of the best repair that inserts at most ``inserts`` messages in each place."""
    best = (10**9, "")
    places = [["", *("".join(x) for n in range(1, inserts + 1) for x in itertools.product("ua", repeat=n))]] * (len(letters) + 1)
    choices = []
    for x in letters:
        more = 5 if x.isupper() else 0
        kept = [("K", x.lower(), more), ("R", "u", 1 + more), ("R", "a", 1 + more)]
        choices.append([("D", "", 2), *(kept if x not in "bd" else [])])
    for edits in itertools.product(*choices):
        for added in itertools.product(*places):
            roles, audit, cost = added[0], "I" * len(added[0]), 5 * sum(map(len, added))
            for (edit, role, price), more in zip(edits, added[1:], strict=True):
                roles, audit, cost = roles + role + more, audit + edit + "I" * len(more), cost + price
            if (cost, audit) < best and LEGAL.fullmatch(roles):
                best = (cost, audit)
    return best


def test_cheapest_edits_are_the_best_of_all():
    rng = random.Random(5)
    plain, ruled = conversations.Repairs(()), conversations.Repairs(("ua", "uu", "ĀĀ", "bs", "Ua"))
    for letters in ["", *conversations.LETTERS, *("".join(rng.choices(conversations.LETTERS, k=rng.randrange(2, 5))) for _ in range(120))]:
        want = every_repair(letters, 2 if len(letters) < 3 else 1)
        assert plain.cheapest(letters) == want == ruled.cheapest(letters), letters


def test_rules_change_no_result_of_long_conversations():
    rng = random.Random(6)
    long = "".join(rng.choices("uuaauaUAsbdo", k=5000))
    rules = ("ua", "au", "ĀĀ", "uu", "ĂĂ", "Ąu")
    assert conversations.Repairs(()).cheapest(long) == conversations.Repairs(rules).cheapest(long)


#: Conversations made up for the test: (turn, role, text), and what the repair finds.
CASES = {
    1: ([(0, "user", "Hi."), (1, "assistant", "Hello!")], (0, 0, 0, 0, 0, 0, "KK"), "user:Hi.\nassistant:Hello!"),
    2: ([(3, "assistant", "b."), (0, "user", "a."), (3, "assistant", "b.")], (2, 0, 1, 0, 1, 2, "KKD"), "user:a.\nassistant:b."),
    3: ([(0, "user", " \n")], (0, 1, 0, 0, 0, 2, "D"), ""),
    4: ([(None, None, None), (5, "user", "broken off")], (0, 1, 0, 1, 1, 4, "DD"), ""),
    5: ([(0, "system", "s."), (1, "user", "u?"), (2, "user", "v!\t")], (0, 0, 0, 0, 1, 1, "KKR"), "system:s.\nuser:u?\nassistant:v!\t"),
    6: ([(0, "system", "s."), (1, "user", "1."), (2, "assistant", "2."), (3, "user", "3."), (4, "system", "x."), (5, "assistant", "5.")],
        (0, 0, 0, 0, 2, 2, "KKKKDK"), "system:s.\nuser:1.\nassistant:2.\nuser:3.\nassistant:5."),
    None: ([(0, "assistant", "a ")], (0, 0, 0, 1, 0, 2, "D"), ""),
}


@pytest.fixture(scope="module")
def messages(spark):
    rows = [(conv, *message, "extra") for conv, (all_messages, *_) in CASES.items() for message in all_messages]
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, letters string").repartition(5)


def test_faults_edits_and_texts(messages):
    plans = conversations.plan_repairs(messages)
    got = {r.conv_id: tuple(r)[1:] for r in plans.collect()}
    assert got == {conv: (*found[:4], found[4], *found[5:]) for conv, (_, found, _) in CASES.items()}
    repaired = conversations.repaired_messages(messages, plans)
    texts: dict = {}
    for r in sorted(repaired.collect(), key=lambda r: r.position):
        texts.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    want = {conv: text for conv, (*_, text) in CASES.items() if text}
    assert {conv: "\n".join(lines) for conv, lines in texts.items()} == want
    digests = {r.conv_id: r.repaired_sha256 for r in conversations.conversation_digests(repaired).collect()}
    assert digests == {conv: hashlib.sha256(text.encode()).hexdigest() for conv, text in want.items()}


def test_inserted_messages_take_the_role_that_is_due(spark):
    rows = [(1, 0, "assistant", "x."), (1, 1, "user", "y."), (2, 0, "system", "z.")]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    plans = spark.createDataFrame([(1, "IKKI"), (2, "KII")], "conv_id long, audit string")
    got = sorted((r.conv_id, r.position, r.role, r.text) for r in conversations.repaired_messages(messages, plans).collect())
    assert got == [(1, 0, "user", ""), (1, 1, "assistant", "x."), (1, 2, "user", "y."), (1, 3, "assistant", ""),
                   (2, 0, "system", "z."), (2, 1, "user", ""), (2, 2, "assistant", "")]


def test_no_messages(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    plans = conversations.plan_repairs(none)
    assert plans.count() == conversations.repaired_messages(none, plans).count() == 0
