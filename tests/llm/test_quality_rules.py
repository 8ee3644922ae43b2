import random
import re
from collections import Counter

import numpy as np
import pytest

from cohortline.llm import kneser_ney, quality_rules
from tests.llm import corpus


def by_hand(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = list(zip(words, words[1:], words[2:]))
    seen = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    lines = Counter(x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x))
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), sum(lines.values()) - len(lines),
            len(covered), len(words) < 50 or 100 * len(covered) > 50 * len(words))


def test_statistics_match_a_plain_count(spark):
    docs = corpus.frame(spark)
    got = quality_rules.judge(docs, quality_rules.fit(docs)).collect()
    assert len(got) == len(corpus.rows())
    for row in got:
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words,
                row.base_failed) == by_hand(row.text), row.doc_id
        assert row.kept in (True, False) and not (row.base_failed and row.kept)


def test_bands_reject_junk_and_keep_prose(spark):
    junk = [(5000 + i, corpus.prose(900 + i, 200).replace(" ", " | "), "en", "x", 0) for i in range(12)]
    good = [(i, corpus.prose(i, 200), "en", "x", 0) for i in range(300)]
    got = {r.doc_id for r in quality_rules.drop_rejected(corpus.frame(spark, good + junk)).collect()}
    assert not any(i >= 5000 for i in got)
    assert len(got) >= 290


@pytest.mark.parametrize("marks", [[" | "], ["### ", "*** ", "&&& ", "%%% ", "$$$ "]])
def test_common_junk_does_not_pass_for_prose(spark, marks):
    """A quarter of the texts are made-up junk with marks after each word."""
    rng = random.Random(3)
    junk = [(5000 + i, re.sub(" ", lambda _: rng.choice(marks), corpus.prose(900 + i, 200)), "de", "x", 0) for i in range(100)]
    good = [(i, corpus.prose(i, 200), "de", "x", 0) for i in range(300)]
    got = {r.doc_id for r in quality_rules.drop_rejected(corpus.frame(spark, good + junk)).collect()}
    assert not any(i >= 5000 for i in got)
    assert len(got) >= 290


@pytest.mark.parametrize("n", [1, 5, 30, 99, 100])
def test_a_language_with_few_documents_has_its_own_band(spark, n):
    cyrillic = str.maketrans("klmrntsvdpaeiou", "клмрнтсвдпаеиоу")
    rows = [(i, corpus.prose(i, 200), "en", "x", 0) for i in range(300)]
    rows += [(5000 + i, corpus.prose(i, 200).lower().translate(cyrillic), "ru", "x", 0) for i in range(n)]
    got = {r.doc_id for r in quality_rules.drop_rejected(corpus.frame(spark, rows)).collect()}
    assert {5000 + i for i in range(n)} <= got


def test_endings_that_only_five_symbols_tell_apart(spark):
    """Made-up words: the last letter follows from the first, so junk has only wrong pairs of well-known parts."""
    def text(seed, words):
        rng = random.Random(seed)
        return " ".join(rng.choice(words) + rng.choice("pqrstuvw") * rng.randint(1, 3) for _ in range(200))

    good = [(i, text(i, ["kabcx", "mabcz"]), "en", "x", 0) for i in range(300)]
    junk = [(5000 + i, text(900 + i, ["kabcz", "mabcx"]), "en", "x", 0) for i in range(5)]
    got = {r.doc_id for r in quality_rules.drop_rejected(corpus.frame(spark, good + junk)).collect()}
    assert not any(i >= 5000 for i in got)
    assert len(got) >= 290


def test_long_runs_are_scored_as_one_whole_model(spark):
    """Over several blocks, each context's next symbols have probabilities that sum to one."""
    docs = corpus.frame(spark).repartition(5)
    blocks = kneser_ney.runs_of_blocks(docs, quality_rules.SYMBOL).cache()
    assert blocks.select("block").distinct().count() > 1
    counts = kneser_ney.count_runs(blocks).cache()
    plain = Counter()
    for text in (r.text for r in docs.collect() if r.text):
        data = np.frombuffer(text.encode(), np.uint8)
        keys = kneser_ney.runs(data, np.array([0, len(data)]))
        plain.update(int(k) for i, k in enumerate(keys) if not quality_rules.SYMBOL[data[max(0, i - 5):i + 1]].any())
    assert {r.run: r.n for r in counts.collect()} == plain

    model = kneser_ney.learn(counts)
    contexts = [next(iter(plain)) >> 6, max(plain, key=plain.get) >> 6, 12345]
    asked = [(c, int(b), kneser_ney._pack_runs(np.array([c << 6 | k for k in range(64)], np.uint64)))
             for c in contexts for b in [(c >> 12 & 4095) % kneser_ney.BUCKETS]]
    scored = kneser_ney.score_runs(spark.createDataFrame(asked, "block long, bucket int, runs binary"), model).collect()
    assert len(scored) == len(contexts)
    for row in scored:
        assert (10.0 ** kneser_ney._unpack(row.log_p, np.float32)).sum() == pytest.approx(1, abs=1e-4)


def test_empty_table_and_clashing_columns(spark):
    empty = corpus.frame(spark, [])
    assert quality_rules.drop_rejected(empty).collect() == []
    docs = corpus.frame(spark).selectExpr("*", "1 AS kept", "2 AS n_words", "'z' AS run", "'y' AS row")
    kept = quality_rules.drop_rejected(docs)
    assert kept.columns == docs.columns
    assert {(r.kept, r.n_words) for r in kept.collect()} == {(1, 2)}


def test_model_probabilities_sum_to_one():
    rng = np.random.default_rng(1)
    keys, counts = np.unique(rng.zipf(1.3, 5000) % 2**24, return_counts=True)
    levels = kneser_ney.build(keys, counts)
    for context in (0, 1, int(keys[50]) >> 6, 77777):
        every = (np.uint32(context) << np.uint32(6)) | np.arange(64, dtype=np.uint32)
        assert (10 ** kneser_ney.log_probability(levels, every)).sum() == pytest.approx(1)


def test_runs_of_a_block_add_up_when_merged_early(spark):
    rng = random.Random(5)
    texts = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOP", k=500_000)) for _ in range(8)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1)
    counts = kneser_ney.count_runs(kneser_ney.runs_of_blocks(docs, quality_rules.SYMBOL)).toPandas().sort_values("run")
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    run, n = np.unique(kneser_ney.runs(data, np.arange(9) * 500_000), return_counts=True)
    assert len(run) > kneser_ney.MERGE_RUNS
    assert (counts["run"].to_numpy() == run.astype(np.int64)).all() and (counts["n"].to_numpy() == n).all()
