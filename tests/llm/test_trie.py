"""The conversation trie against brute force, over small made-up conversations."""

import hashlib
import random

from cohortkit.llm import trie
from cohortkit.llm.trie import number_turns, trie_report


def brute_force(chats: dict[int, list[tuple[str, str]]]):
    """Every node's report from all members of every prefix."""
    members: dict[tuple, list[int]] = {}
    for c, turns in chats.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    out = set()
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        parents = {n[:-1] for n in members if n}
        ends = ",".join(map(str, sorted(c for c in convs if len(chats[c]) == len(node))))
        out.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs),
                 sum(len(n) == len(node) + 1 for n in below), sum(n not in parents for n in below), saved,
                 hashlib.sha256(ends.encode()).hexdigest()))
    return out


def test_trie_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(trie, "STRETCH", 1)  # even short conversations then span several stretches
    rng = random.Random(5)
    chats = {rng.randrange(-50, 10_000): [(rng.choice("ab"), rng.choice(["", "é🙂", "x"])) for _ in range(rng.randrange(7))] for _ in range(150)}
    chats |= {20_000 + i: chats[min(chats)] + [("a", "same")] * 9 for i in range(40)} | {30_000: [], 30_001: [("a", "b,1")]}
    rows = [(c, i if i else None, r or None, t or None, "x") for c, turns in chats.items() for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    df = spark.createDataFrame([*rows, (None, 1, "a", "b", "x")], "conv_id long, turn long, role string, text string, depth string")
    found = trie_report(number_turns(df), spark.createDataFrame([(c,) for c in chats], "conv_id long")).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == brute_force(chats)


def test_repeated_turns_and_no_turns(spark):
    df = spark.createDataFrame([(1, 0, "a", "x"), (1, 0, "a", "x"), (2, None, None, None)], "conv_id long, turn long, role string, text string")
    chats = {1: [("a", "x"), ("a", "x")], 2: [("", "")]}
    assert {tuple(r) for r in trie_report(number_turns(df)).collect()} == brute_force(chats)
    assert trie_report(number_turns(df.limit(0))).count() == 0
