import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from cohortline.llm import packing
from cohortline.llm.tokens import Encoder, default_tokenizer, read_tokenizer
from tests.llm import corpus


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def expected_pieces(library, rows, capacity):
    out = []
    for doc_id, text, *_ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids + [0]
        first = len(ids) % capacity or capacity
        edges = [0, *range(first, len(ids) + 1, capacity)]
        out += [(doc_id, k, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes()))
                for k, (a, b) in enumerate(zip(edges, edges[1:]))]
    return sorted(out)


def check_places(rows, capacity):
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


@pytest.mark.parametrize("capacity", [2048, 100, 7])
def test_pieces_and_places(spark, library, capacity, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_ROWS", 5)
    got = packing.pack(corpus.frame(spark), default_tokenizer(), capacity).collect()
    assert sorted((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got) == \
        expected_pieces(library, corpus.rows(), capacity)
    n = check_places(got, capacity)
    assert n <= 1.1 * sum(r.length for r in got) / capacity + 1


def test_sequences_hold_the_ids(spark, library):
    docs = corpus.frame(spark)
    packed = packing.sequences(packing.pack(docs, default_tokenizer(), 300, with_ids=True)).collect()
    ids = [i for _, t, *_ in corpus.rows() for i in [*library.encode(t or "", add_special_tokens=False).ids, 0]]
    assert sorted(i for r in packed for i in r.ids) == sorted(ids)
    assert max(len(r.ids) for r in packed) <= 300


def test_empty_table(spark):
    assert packing.pack(corpus.frame(spark, []), default_tokenizer()).collect() == []


def test_plan_places_every_rank_once_and_nearly_fills():
    rng = np.random.default_rng(2)
    for capacity, n, top in ((10, 40, 10), (100, 500, 60), (50, 3, 50), (64, 5000, 3), (2048, 20000, 2048), (30, 200, 30)):
        counts = np.bincount(rng.integers(1, top + 1, n), minlength=capacity + 1)
        used = defaultdict(int)
        for fillings in ([*packing.reduce_counts(left := counts.copy(), capacity), *packing.best_fit(left, capacity)],):
            for f in fillings:
                assert f.count > 0 and sum(a * b for a, b in f.parts) <= capacity
                for length, each in f.parts:
                    used[length] += each * f.count
            total = sum(f.count for f in fillings)
        assert [used[i] for i in range(capacity + 1)] == counts.tolist()
        least = -(-int((np.arange(capacity + 1) * counts).sum()) // capacity)
        assert total <= max(least + 1, 1.02 * max(least, counts[capacity // 2 + 1:].sum()))


def test_reduction_is_never_worse_than_the_best_packing():
    def best(lengths, capacity):
        if not lengths:
            return 0
        first, rest, least = lengths[0], lengths[1:], 99
        for mask in range(1 << len(rest)):
            chosen = [x for i, x in enumerate(rest) if mask >> i & 1]
            if first + sum(chosen) <= capacity:
                least = min(least, 1 + best([x for i, x in enumerate(rest) if not mask >> i & 1], capacity))
        return least

    rng = np.random.default_rng(4)
    for _ in range(60):
        lengths = rng.integers(1, 13, 6)
        left = np.bincount(lengths, minlength=13)
        fixed = sum(f.count for f in packing.reduce_counts(left, 12))
        rest = np.repeat(np.arange(13), left).tolist()
        assert fixed + best(rest, 12) == best(lengths.tolist(), 12), lengths


def test_encoder_matches_the_library(library):
    encoder = Encoder(read_tokenizer(default_tokenizer()))
    texts = [t or "" for _, t, *_ in corpus.rows()] + ["a \n b", "a\n \nb ", "a  b   c", "  x", "x   y", "  ", " a", "a ",
                                                       "a\t b", "it's 's x's", "a \x1c b", "a \x85 b", "\n\n a\n\n  b"]
    assert encoder.encode_all(texts) == encoder.encode(texts)
    assert [len(x) // 4 for x in encoder.encode_all(texts)] == \
        [len(library.encode(t, add_special_tokens=False).ids) for t in texts]
