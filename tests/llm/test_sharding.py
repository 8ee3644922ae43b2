import zlib
from collections import defaultdict

import numpy as np

from cohortline.llm import sharding
from cohortline.session import fresh_dir
from cohortline.sources.store import VersionedTable
from tests.llm import corpus


def test_places_are_whole_and_sizes_right(spark):
    data = corpus.rows(400) + [(None, "no id", None, None, None), (None, None, None, None, None)]
    maps = VersionedTable(spark, fresh_dir(spark, "maps"))
    got = sharding.assign(corpus.frame(spark, data), 5, maps).collect()
    key = lambda r: (r[0] is None, r)
    assert sorted([(r.doc_id, r.size, r.text_crc32) for r in got], key=key) == sorted(
        [(i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t, *_ in data], key=key)
    places, sizes = defaultdict(list), defaultdict(int)
    for r in got:
        places[r.shard].append(r.slot)
        sizes[r.shard] += r.size
    assert sorted(places) == [0, 1, 2, 3, 4]
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    assert max(sizes.values()) <= 1.02 * min(sizes.values())


def test_new_versions_move_few_records(spark):
    docs = corpus.frame(spark, corpus.rows(600))
    maps = VersionedTable(spark, fresh_dir(spark, "maps"))
    first = {r.doc_id: r.shard for r in sharding.assign(docs, 6, maps).collect()}
    again = {r.doc_id: r.shard for r in sharding.assign(docs, 6, maps).collect()}
    grown = {r.doc_id: r.shard for r in sharding.assign(docs, 7, maps).collect()}
    assert again == first
    assert maps.latest()[0] == 3
    moved = [i for i in first if grown[i] != first[i]]
    assert 0 < len(moved) < 0.3 * len(first)
    assert sum(grown[i] == 6 for i in moved) > 0.7 * len(moved)


def test_one_hot_slot_and_no_records(spark):
    sizes = np.ones(100)
    sizes[3] = 1000
    assert np.bincount(sharding.balance(sizes, 4), minlength=4).min() == 1
    maps = VersionedTable(spark, fresh_dir(spark, "maps"))
    assert sharding.assign(corpus.frame(spark, []), 3, maps).collect() == []
