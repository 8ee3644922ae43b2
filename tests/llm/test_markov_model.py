import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortline.llm import markov_model as hmm
from cohortline.llm import vocabulary
from cohortline.llm.texts import find_words
from cohortline.sources.scratch import Scratch
from tests.llm import corpus


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + ["<end>"]


@pytest.mark.parametrize("frequent", [1 << 18, 30])
def test_base_scores_match_a_plain_count(spark, frequent, monkeypatch):
    monkeypatch.setattr(vocabulary.most_frequent, "__defaults__", (frequent,))
    data = corpus.rows() + [(None, "no id here", None, None, None)]
    got = hmm.train_and_score(corpus.frame(spark, data), hmm.Settings(passes=2)).collect()
    out = lambda i: i is None or zlib.crc32(str(i).encode()) % 10 == 0
    c = Counter(w for i, t, *_ in data if not out(i) for w in tokens(t))
    n, v = sum(c.values()), len(c)
    want = Counter()
    for i, t, *_ in data:
        words = tokens(t)
        base = sum(math.log10((c[w] + 0.1) / (n + 0.1 * (v + 1))) for w in words)
        want[i, out(i), len(words), sum(c[w] > 0 for w in words), n, round(base, 5)] += 1
    assert Counter((r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 5))
                   for r in got) == want
    assert all(r.score < 0 for r in got)


def random_model(rng, k, n):
    share = rng.dirichlet(np.ones(n))
    emit = rng.dirichlet(np.ones(n), k).T
    return share, emit, hmm.Model(rng.dirichlet(np.ones(k)), rng.dirichlet(np.ones(k), k), emit / share[:, None])


def test_likelihood_and_expected_counts_match_plain_recursions():
    rng = np.random.default_rng(8)
    share, emit, model = random_model(rng, 3, 6)
    lengths = [1, 2, 700, 5, 1, 90]
    first = np.concatenate([[0], np.cumsum(lengths)])
    symbol = rng.integers(0, 6, first[-1])
    texts = hmm.Stretches(model, symbol, first)
    relative = texts.forward()[1] + np.log10(share[symbol])
    starts, moves, emissions = np.zeros(3), np.zeros((3, 3)), np.zeros((6, 3))
    for a, b in zip(first, first[1:]):
        x = symbol[a:b]
        alpha, total = [model.start * emit[x[0]]], 0.0
        for s in x[1:]:
            total += math.log10(alpha[-1].sum())
            alpha.append((alpha[-1] / alpha[-1].sum()) @ model.move * emit[s])
        assert relative[a:b].sum() == pytest.approx(total + math.log10(alpha[-1].sum()))
        beta = [np.ones(3)]
        for s in x[:0:-1]:
            step = model.move @ (emit[s] * beta[0])
            beta.insert(0, step / step.sum())
        for t, s in enumerate(x):
            state = alpha[t] * beta[t] / (alpha[t] @ beta[t])
            emissions[s] += state
            if t == 0:
                starts += state
            else:
                pair = alpha[t - 1][:, None] * model.move * (emit[s] * beta[t])
                moves += pair / pair.sum()
    start, move, share = texts.expected()
    by_symbol = np.stack([np.bincount(symbol, s, 6) for s in share.T], 1)
    for got, want in zip((start, move, by_symbol), (starts, moves, emissions), strict=True):
        np.testing.assert_allclose(got, want, rtol=1e-9)


@pytest.mark.parametrize("frequent", [0, 30])
def test_every_word_has_emissions_that_add_up(spark, frequent, monkeypatch):
    """The scores of whole texts match a plain forward recursion over a table of each word's emissions by state."""
    monkeypatch.setattr(vocabulary.most_frequent, "__defaults__", (frequent,))
    data = [row for row in corpus.rows() if row[0] is not None]
    docs, scratch = corpus.frame(spark, data).select("doc_id", "text"), Scratch(spark)
    counts = scratch.keep(vocabulary.count_words(docs))
    v = hmm.read_vocabulary(counts, len(data))
    shared = spark.sparkContext.broadcast(v)
    texts = scratch.keep(hmm.as_symbols(docs, shared).withColumn("row", F.monotonically_increasing_id()))
    model, words = hmm.train(texts, v, hmm.Settings(states=3, passes=2), scratch)
    table = {r.part: np.array([r.state0, r.state1, r.state2]) for r in words.collect()}
    n = {r.part: r.n for r in counts.collect()}
    assert len(table) + len(v.words) == len(n)
    assert all(sum(found) == pytest.approx(n[w]) for w, found in table.items())

    emit = model.emit * v.symbol_share[:, None]
    of_class = np.zeros((hmm.CLASSES, 3))
    for w, found in table.items():
        of_class[w & 255] += found
    of_word = {int(w): emit[i] for i, w in enumerate(v.words.view(np.int64))}

    def in_class(c, found, times):
        smooth = 0.25 * v.class_weight[c]
        return emit[len(v.words) + c] * (found + smooth * (times + 0.1) / v.class_weight[c]) / (of_class[c] + smooth)

    for w, found in table.items():
        of_word[w] = in_class(w & 255, found, n[w])
    unseen = [in_class(c, 0, 0) for c in range(hmm.CLASSES)]
    np.testing.assert_allclose(sum(of_word.values()) + sum(unseen) + emit[-1], 1)

    got = Counter((r.doc_id, round(r.score, 2)) for r in hmm.score(texts, words, shared, model).collect())
    want = Counter()
    for i, text, *_ in data:
        raw = (text or "").encode()
        hashes = find_words(np.frombuffer(raw, np.uint8), np.array([0, len(raw)]), fold_case=True).hashes.view(np.int64)
        total, state = 0.0, None
        for e in [*(of_word[int(h)] for h in hashes), emit[-1]]:
            state = (model.start if state is None else state @ model.move) * e
            total += math.log10(state.sum())
            state = state / state.sum()
        want[i, round(total, 2)] += 1
    assert sum((got - want).values()) <= len(data) // 50  # single-precision shares may round the other way


def test_tasks_send_their_counts_in_blocks(spark, monkeypatch):
    """One row for many items, which add up to the occurrences of each symbol and each word in a class."""
    monkeypatch.setattr(vocabulary.most_frequent, "__defaults__", (300,))
    docs, scratch = corpus.frame(spark).select("doc_id", "text"), Scratch(spark)
    v = hmm.read_vocabulary(scratch.keep(vocabulary.count_words(docs)), docs.count())
    texts = scratch.keep(hmm.as_symbols(docs, spark.sparkContext.broadcast(v)).repartition(3))
    model = hmm.first_model(v, hmm.Settings())
    symbols, words = Counter(), Counter()
    for r in texts.collect():
        symbols.update(np.frombuffer(r.symbols, np.int32).tolist())
        words.update(r.rest)
    sent = hmm.counts_of_tasks(texts, v, model).collect()
    assert len(sent) <= 3 * (len(model.emit) + 5 + hmm.BLOCK) / hmm.BLOCK
    got = {r.item: r for r in hmm.expected_counts(texts, v, model, with_rest=True).collect() if r.is_word or r.item < len(model.emit)}
    assert len(v.words) > 100 and len(got) == len(symbols) + len(words)
    for item, r in got.items():
        assert r.state0 + r.state1 + r.state2 + r.state3 == pytest.approx((words if r.is_word else symbols)[item], rel=1e-5)


def test_training_beats_the_unigram_model_on_held_out_texts(spark):
    """Two made-up languages that share no word: latent states should tell them apart."""
    data = [(i, corpus.prose(i % 97, 150).lower() if i % 2 else corpus.prose(i % 89, 150).lower().replace("a", "q")
             .replace("o", "x").replace("e", "z").replace("i", "j").replace("u", "y"), "", "", 0) for i in range(400)]
    got = hmm.train_and_score(corpus.frame(spark, data), hmm.Settings(states=2)).where("held_out").collect()
    gain = [(r.score - r.base_score) / r.n_tokens for r in got]
    assert np.mean(gain) > 0.15


def test_empty_tables(spark):
    assert hmm.train_and_score(corpus.frame(spark, [])).collect() == []
    only_held_out = [(i, "some words", "", "", 0) for i in range(100) if zlib.crc32(str(i).encode()) % 10 == 0]
    rows = hmm.train_and_score(corpus.frame(spark, only_held_out)).collect()
    assert len(rows) == len(only_held_out) and {r.train_tokens for r in rows} == {0}
