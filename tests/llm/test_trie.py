import hashlib
import random
from collections import defaultdict

from halfstar.llm.trie import STEP, TURNS, gather_turns, prefix_trie, splitters


def digest(ids):
    return hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()


def brute_force(conversations):
    """Every distinct beginning with its members, counted one by one."""
    members = defaultdict(list)
    turns = [(c, [(role or "", text or "") for role, text in own or []]) for c, own in conversations if c is not None]
    for c, own in turns:
        for depth in range(len(own) + 1):
            members[tuple(own[:depth])].append(c)
    found = []
    for node, ids in members.items():
        below = [n for n in members if n[: len(node)] == node]
        leaves = sum(not any(o[:-1] == n for o in members if o) for n in below)
        saved = sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n)
        ends = digest([c for c, own in turns if tuple(own) == node])
        children = sum(len(n) == len(node) + 1 for n in below)
        parent = min(members[node[:-1]]) if node else None
        found.append((min(ids), len(node), parent, len(ids), children, leaves, saved, ends))
    return sorted(found, key=str)


def check(spark, conversations):
    rows = [(*row, f"extra {n}", n) for n, row in enumerate(conversations)]
    table = spark.createDataFrame(rows, f"conversation long, turns {TURNS}, path string, members long")
    found = prefix_trie(table)
    assert found.columns == ["conversation", "depth", "parent", "conversations", "children", "leaves", "saved_bytes", "ends_sha256"]
    assert sorted(map(tuple, found.collect()), key=str) == brute_force(conversations)


def test_matches_brute_force(spark):
    """Conversations are made up: few different turns, so that they share beginnings, with one that a third repeat."""
    rng = random.Random(4)
    said = [("user", "hello"), ("user", "été"), ("assistant", "hello"), (None, "x"), ("user", None), ("", "")]
    common = [("user", "hello")] * 3
    conversations = [(5000 - 7 * n, common if n % 3 == 0 else [rng.choice(said) for _ in range(rng.randint(0, 5))]) for n in range(90)]
    conversations += [(-3, []), (-4, None), (-5, common + [("user", "hello")] * 40), (None, common), (5000, common), (9_000_000, common)]
    check(spark, conversations)


def test_small_tables(spark):
    check(spark, [])
    check(spark, [(8, [])])
    check(spark, [(8, [("user", "a")])])


def test_splitters_are_short_and_in_order():
    """Each splitter ends at the first step that tells it from the path before."""
    a, b, c = (bytes([n]) * STEP for n in (1, 2, 3))
    paths = [a, a + b + a, a + b + c + c, a + c + c + c, b + c + c]
    assert splitters(paths, 5) == [a + b, a + b + c, a + c, b]
    assert splitters([a + b] * 9, 5) == splitters([b""], 5) == splitters([], 5) == []


def test_turns_are_gathered_in_order(spark):
    """Turns made up for the test, with equal and missing turn numbers."""
    rows = [(1, 2, "user", "c"), (1, None, "user", "a"), (1, 1, None, None), (2, 0, "user", "z"), (1, 1, "user", "b")]
    found = gather_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    turns = {r["conversation"]: [tuple(t) for t in r["turns"]] for r in found}
    assert turns == {1: [("user", "a"), ("", ""), ("user", "b"), ("user", "c")], 2: [("user", "z")]}
