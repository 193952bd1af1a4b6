"""Chat formatting as an exact round trip, the conversation tree against a brute-force one.

All conversations are made up for the tests.
"""

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from riskframe.llm.chat_format import CONTROL_STRINGS, escape, format_chats, gather_turns, learnt_text, read_turns, training_text, unescape
from riskframe.llm.conversation_trie import SpillingQueue, conversation_trie

TURNS = "conv_id long, turn long, role string, text string"
LAYOUTS = """id long, layout string, messages array<struct<role:string,content:string>>, conversations array<struct<from:string,value:string>>,
    system string, prompt string, response string, instruction string, input string, output string"""


def read_back(formatted):
    text = training_text(F.col("segments"))
    rows = formatted.select("*", text.alias("text"), read_turns(text).alias("turns"), learnt_text(F.col("segments")).alias("learnt")).collect()
    return [(r, [tuple(t) for t in r["turns"]]) for r in rows]


def test_every_layout_becomes_the_same_turns(frame):
    same = [("user", "a"), ("assistant", "b")]
    cases = {
        1: ({"messages": same}, same),
        2: ({"conversations": [("human", "a"), ("gpt", "b"), ("tool", None)]}, [*same, ("tool", "")]),
        3: ({"prompt": "a", "response": "b"}, same),
        4: ({"system": "s", "prompt": "a"}, [("system", "s"), ("user", "a")]),
        5: ({"instruction": "a", "input": "c", "output": "b"}, [("user", "a\n\nc"), ("assistant", "b")]),
        6: ({"messages": []}, []),
        7: ({"messages": [(None, None), None]}, [("", ""), ("", "")]),
        8: ({"prompt": "a", "output": "b"}, None),  # two layouts mixed in one record
        9: ({}, None),
    }
    names = ["messages", "conversations", "system", "prompt", "response", "instruction", "input", "output"]
    table = frame([(i, "kept out", *(record.get(n) for n in names)) for i, (record, _) in cases.items()], LAYOUTS)
    found = {r["id"]: (r["layout"], turns) for r, turns in read_back(format_chats(table, ["id"]))}
    for i, (_, turns) in cases.items():
        assert found[i] == (found[i][0], turns or []) and (found[i][0] is None) == (turns is None)
    assert read_back(format_chats(table.limit(0), ["id"])) == []


def test_control_strings_come_back_and_only_answers_are_learnt(frame):
    rng = random.Random(5)
    parts = [*CONTROL_STRINGS, *(c[0] + "\\" + c[1:] for c in CONTROL_STRINGS), "\\", "<", "[", "\n", "a", "é", " ", None]
    said = {i: [(rng.choice(["user", "assistant", "</s>", None, "a\nb"]), "".join(x or "" for x in rng.choices(parts, k=rng.randint(0, 9))))
                for _ in range(rng.randint(1, 7))] for i in range(80)}
    said[80] = [("assistant", "long " * 50_000)] * 2
    table = frame([(i, k, role, text) for i, turns in said.items() for k, (role, text) in enumerate(turns)], TURNS)
    rows = read_back(format_chats(gather_turns(table)))
    assert len(rows) == len(said)
    for r, turns in rows:
        expected = [(role or "", text) for role, text in said[r["conv_id"]]]
        assert turns == expected
        assert r["learnt"] == "".join(text for role, text in expected if role == "assistant")
        assert sum(r["text"].count(c) for c in CONTROL_STRINGS) == 3 * len(turns)


def test_escaping_is_reversible_for_odd_texts(frame):
    rng = random.Random(6)
    texts = ["".join(rng.choices("<>/s[]INST\\|", k=12)) for _ in range(3000)]
    rows = frame([(t,) for t in texts], "t string").select("t", unescape(escape(F.col("t"))).alias("back")).collect()
    assert all(r["t"] == r["back"] for r in rows)


def brute_force_trie(said):
    members, children = defaultdict(list), defaultdict(set)
    for conv in sorted(said):
        for depth in range(len(said[conv]) + 1):
            node = tuple(said[conv][:depth])
            members[node].append(conv)
            if depth:
                children[node[:-1]].add(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
    return sorted((of[0], len(node), members[node[:-1]][0] if node else -1, len(of), len(children[node]), leaves[node], saved[node],
                   sha256(",".join(str(c) for c in of if len(said[c]) == len(node)).encode()).hexdigest()) for node, of in members.items())


@pytest.mark.parametrize("shard_members,queue_length", [(2, 1), (3, 500), (1000, 2)])
def test_trie_equals_brute_force(frame, shard_members, queue_length):
    rng = random.Random(shard_members)
    said = {i: [(rng.choice("ua"), rng.choice(["x", "yé"])) for _ in range(rng.randint(0, 7))] for i in range(60)}
    said |= {i: said[7] for i in range(60, 90)}  # copies
    said[90] = [("u", "x")] * 300
    turns = frame([(i, k, *t) for i, ts in said.items() for k, t in enumerate(ts)], TURNS)
    everyone = frame([(i,) for i in [*said, 5, None]], "conv_id long")
    found = conversation_trie(turns, everyone, shard_members, queue_length).collect()
    assert sorted(tuple(-1 if x is None else x for x in r) for r in found) == brute_force_trie(said)


def test_trie_of_odd_rows(frame):
    rows = [(1, None, None, None), (1, 2, "u", "b"), (2, 0, "", ""), (None, 1, "u", "x"), (2, 2, "u", "b"), (2, 2, "u", "b")]
    found = conversation_trie(frame(rows, TURNS)).collect()
    said = {1: [("", ""), ("u", "b")], 2: [("", ""), ("u", "b"), ("u", "b")]}
    assert sorted(tuple(-1 if x is None else x for x in r) for r in found) == brute_force_trie(said)
    assert conversation_trie(frame(rows, TURNS).limit(0)).collect() == []
    only = conversation_trie(frame(rows, TURNS).limit(0), frame([(4,), (3,)], "conv_id long")).collect()
    assert [tuple(r)[:7] for r in only] == [(3, 0, None, 2, 0, 1, 0)]


def test_spilling_queue_keeps_the_order():
    queue, rng = SpillingQueue(3), random.Random(1)
    waiting = [((rng.randint(0, 9),), i) for i in range(50)]
    for message in waiting:
        queue.push(message)
    assert queue.files
    for place in range(10):
        assert sorted(queue.take((place,))) == [i for p, i in waiting if p == (place,)]
    assert not queue.files and not queue.waiting
