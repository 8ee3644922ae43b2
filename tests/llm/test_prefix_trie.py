import hashlib
import random

import pytest

from cohortline.llm import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string"


def brute_force(turns, ids=()):
    """The trie built turn by turn from whole sequences."""
    sequences = {i: [] for i in ids}
    for conv_id, turn, role, text in sorted(turns, key=lambda r: (r[1] is not None, r[1] or 0)):
        if conv_id is not None:
            sequences.setdefault(conv_id, []).append((role or "", text or ""))
    members = {}
    for conv_id, own in sequences.items():
        for depth in range(len(own) + 1):
            members.setdefault(tuple(own[:depth]), []).append(conv_id)
    for path, own in members.items():
        below = [p for p in members if p[:len(path)] == path]
        leaf = lambda p: not any(q[:-1] == p for q in members if q)
        ends = ",".join(str(c) for c in sorted(own) if len(sequences[c]) == len(path))
        yield (min(own), len(path), min(members[path[:-1]]) if path else None, len(own),
               sum(1 for q in members if q and q[:-1] == path), sum(map(leaf, below)),
               sum((len(members[p]) - 1) * len(p[-1][1].split()) for p in below if p),
               hashlib.sha256(ends.encode()).hexdigest())


def conversations(n, seed=0):
    """Made-up chats: many copies, shared beginnings of several depths, and one very common first turn."""
    rng, turns = random.Random(seed), []
    for i in range(n):
        length = rng.choice([1, 1, 2, 3, 5, 8])
        turns += [(i * 3, t, rng.choice(["user", "assistant"]) if t % 3 == 2 else "user",
                   "hello there" if t == 0 and i % 3 else f"turn {rng.randrange(2)}") for t in range(length)]
    return turns


@pytest.mark.parametrize("shard", [4096, 7])
def test_equals_brute_force(spark, shard, monkeypatch):
    monkeypatch.setattr(prefix_trie, "SHARD_CONVERSATIONS", shard)
    turns = conversations(90) + [(1000, None, None, None), (1000, 0, "user", ""), (1001, 4, "", ""), (None, 1, "user", "lost"),
                                 (1002, 1, "a", "b c"), (1003, 1, "ab", " c"), (7, 2, "user", "same"), (7, 2, "user", "same")]
    rows = spark.createDataFrame(turns, SCHEMA).repartition(5)
    ids = spark.createDataFrame([(0,), (2000,), (4,)], "conv_id long")
    got = map(tuple, prefix_trie.prefix_trie(rows, ids).collect())
    place = lambda r: r[:2]
    assert sorted(got, key=place) == sorted(brute_force(turns, [0, 2000, 4]), key=place)


def test_copies_of_one_long_conversation(spark):
    turns = [(c, t, "user", f"part {t}") for c in (5, 3, 9) for t in range(300)] + [(9, 300, "user", "more")]
    got = prefix_trie.prefix_trie(spark.createDataFrame(turns, SCHEMA)).collect()
    assert len(got) == 302 and {r.conv_id for r in got} == {3, 9}
    root = next(r for r in got if r.depth == 0)
    assert (root.n_convs, root.n_leaves, root.saved_tokens) == (3, 1, 2 * 2 * 300)


def test_empty_table(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []
