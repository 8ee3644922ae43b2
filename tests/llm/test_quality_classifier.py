import numpy as np

from cohortline.llm import quality_classifier as qc
from tests.llm import corpus


def labelled(n):
    """Made-up prose, every third text turned into a made-up table."""
    data = [(i, corpus.prose(i, 60 + i % 200), "en", "x", 0) for i in range(n)]
    data = [r if r[0] % 3 else (r[0], r[1].replace(" ", " | "), *r[2:]) for r in data]
    return data, [(i, int(i % 3 > 0), 0) for i in range(n)]


def test_held_out_texts_are_told_apart(spark):
    data, marks = labelled(400)
    docs = corpus.frame(spark, data)
    labels = spark.createDataFrame(marks + [(1, None, 0), (99999, 1, 0)], "doc_id long, quality int, toxic int")
    network = qc.fit(docs, labels.where("doc_id < 300"))
    scores = {r.doc_id: r.score for r in qc.score(docs, network).collect()}
    right = [(scores[i] >= qc.THRESHOLD) == bool(i % 3) for i in range(300, 400)]
    assert sum(right) >= 95


def test_every_row_gets_a_score_and_clashing_columns_stay_apart(spark):
    docs = corpus.frame(spark).selectExpr("*", "'a' AS score", "'b' AS label", "'c' AS labelled", "'d' AS chunks")
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.score for r in qc.score(docs, qc.fit(docs, none)).collect()} == {0.5}
    kept = qc.drop_low_quality(docs, docs, none)
    assert kept.columns == docs.columns and kept.count() == len(corpus.rows())
    assert qc.drop_low_quality(corpus.frame(spark, []), corpus.frame(spark, []), none).collect() == []


def test_chunks_cover_the_whole_text():
    for size in (0, 1, 511, 512, 513, 896, 897, 5000):
        n = int(qc.chunk_counts(np.array([size]))[0])
        chunks = qc.cut(np.arange(1, size + 1).astype(np.uint8) | 1, np.arange(n) * qc.STEP, np.full(n, size))
        covered = np.zeros(size + 4000, bool)
        for i, chunk in enumerate(chunks):
            covered[i * qc.STEP:i * qc.STEP + qc.CHUNK] |= chunk > 0
        assert covered.sum() == size


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    network = qc.Network(qc.Settings(filters=3, hidden=4))
    network.weights = [w.astype(np.float64) for w in network.weights]
    network.weights[3] += rng.normal(size=4)
    chunks, n, y = rng.integers(0, 256, (5, qc.CHUNK)).astype(np.uint8), np.array([2, 3]), np.array([1.0, 0.0])

    def loss():
        p = network.scores(chunks, n)
        return -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))

    for w, g in zip(network.weights, network.gradients(chunks, n, y), strict=True):
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        w[at] += 1e-3
        up = loss()
        w[at] -= 2e-3
        down = loss()
        w[at] += 1e-3
        assert abs((up - down) / 2e-3 - g[at]) < 0.05 * abs(g[at]) + 1e-4
