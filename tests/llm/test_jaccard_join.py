import random
import re

import numpy as np
import pytest

from cohortline.llm import jaccard_join
from cohortline.llm.jaccard_join import Similarity
from tests.llm import corpus


def plain_sets(text, words):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()


def plain_groups(rows, how):
    """Every pair of texts compared."""
    sets = [(r[0], plain_sets(r[1], how.words)) for r in rows]
    root = {i: i for i, _ in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for k, (i, a) in enumerate(sets):
        for j, b in sets[:k]:
            if a and b and 100 * len(a & b) >= how.percent * len(a | b):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return {(i, len(s), find(i)) for i, s in sets}


def variants(seed, base, n, edits):
    """Copies of a text with some words replaced, each copy with other ones."""
    rng = random.Random(seed)
    for _ in range(n):
        words = base.split(" ")
        for _ in range(rng.randint(0, edits)):
            words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
        yield " ".join(words)


@pytest.mark.parametrize("how", [Similarity(), Similarity(4, 85), Similarity(2, 60)])
def test_groups_match_comparing_every_pair(spark, how, monkeypatch):
    monkeypatch.setattr(jaccard_join, "FREQUENT_TEXTS", 8)
    monkeypatch.setattr(jaccard_join, "BLOCK", 7)
    passage = corpus.prose(77, 60)
    data = corpus.rows()
    data += [(2000 + i, t, "en", "x", 0) for i, t in enumerate(variants(1, corpus.prose(500, 150), 60, 7))]
    data += [(3000 + i, t, "en", "x", 0) for i, t in enumerate(variants(2, corpus.prose(501, 12), 40, 1))]
    data += [(4000 + i, corpus.prose(600 + i, 20 + i) + "\n" + passage, "en", "x", 0) for i in range(40)]
    data += [(5000 + i, t, "en", "x", 0) for i, t in enumerate(variants(3, passage, 30, 4))]
    random.Random(5).shuffle(data)
    got = {tuple(r) for r in jaccard_join.group(corpus.frame(spark, data), how).collect()}
    assert got == plain_groups(data, how)


def test_linked_sets_share_a_signature():
    rng = np.random.default_rng(3)
    universe = np.unique(rng.integers(0, 2**63, 4000, dtype=np.uint64))
    frequent = universe[::2]
    for size in (1, 2, 3, 5, 8, 13, 30, 80, 200, 700):
        for _ in range(30):
            a = set(rng.choice(frequent if rng.random() < 0.7 else universe, size, replace=False).tolist())
            b, other = set(a), iter(rng.permutation(frequent).tolist())
            while True:
                changed = (b - {next(iter(b))}) | ({next(other)} if rng.random() < 0.5 else set())
                if not changed or 100 * len(a & changed) < 80 * len(a | changed):
                    break
                b = changed
            sets = jaccard_join.Sets(np.array(sorted(a) + sorted(b), np.uint64), np.array([0, len(a), len(a) + len(b)]))
            found, owner = jaccard_join.signatures(sets, frequent, 80)
            assert set(found[owner == 0].tolist()) & set(found[owner == 1].tolist()), (len(a), len(b))


def test_few_links_for_a_large_group_of_near_copies(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "FREQUENT_TEXTS", 8)
    monkeypatch.setattr(jaccard_join, "BLOCK", 1000)
    written, connect = [], jaccard_join._connect

    def counted(*args):
        links = connect(*args)
        written.append(links.count())
        return links

    monkeypatch.setattr(jaccard_join, "_connect", counted)
    data = [(i, t, "en", "x", 0) for i, t in enumerate(variants(9, corpus.prose(500, 150), 300, 7))]
    got = {tuple(r) for r in jaccard_join.group(corpus.frame(spark, data)).collect()}
    assert got == plain_groups(data, Similarity())
    assert written[0] < 20 * len(data)


def test_repeated_and_missing_ids_are_rows_of_their_own(spark):
    one, other = corpus.prose(1, 40), corpus.prose(2, 40)
    data = [(1, one, "en", "a", 0), (1, other, "en", "b", 0), (2, one, "en", "c", 0), (None, other, "en", "d", 0),
            (None, "unlike all others", "en", "e", 0), (None, one, "en", "f", 0)]
    kept = jaccard_join.drop_near_duplicates(corpus.frame(spark, data)).collect()
    assert sorted(r.source for r in kept) == ["a", "b", "e"]


def test_one_of_each_group_stays(spark):
    docs = corpus.frame(spark).selectExpr("*", "5 AS loser", "6 AS set_id")
    kept = jaccard_join.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert len(ids) == len(corpus.rows()) - 3
    assert jaccard_join.drop_near_duplicates(corpus.frame(spark, [])).collect() == []
