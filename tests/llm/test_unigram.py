import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from cohortline.llm import unigram
from tests.llm import corpus


@pytest.fixture(scope="module")
def definition():
    return unigram.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_ids_match_the_library_with_the_same_pieces(definition):
    """The library is given the same pieces and scores as a unigram model."""
    proto = sentencepiece_model_pb2.ModelProto()
    proto.ParseFromString(definition)
    proto.trainer_spec.model_type = 1
    library = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
    own = unigram.Model(definition)
    texts = [corpus.prose(i, 80) for i in range(40)] + ["The quick brown fox jumps over it.", "être où, naïve?", "a", "été"]
    for text in texts:
        assert np.frombuffer(own.encode(text), "<i4").tolist() == library.encode(text), text


def test_every_text_comes_back(spark, definition):
    docs = corpus.frame(spark)
    encoded = unigram.encode(docs, definition)
    assert [r.doc_id for r in encoded.where("NOT restored").collect()] == []
    want = sorted((r[0], r[1] or "") for r in corpus.rows())
    assert sorted(map(tuple, unigram.decode(encoded, definition).collect())) == want
    assert unigram.encode(corpus.frame(spark, []), definition).collect() == []


def test_trie_finds_exactly_its_pieces():
    pieces = {bytes(p): i for i, p in enumerate([b"a", b"ab", b"abc", b"b", b"\x00", b"\xff\xfe", b"zz"])}
    base, check, value = unigram.build_trie(pieces)

    def look_up(word):
        state = 0
        for c in word:
            to = base[state] + c + 1
            if check[to] != state:
                return -1
            state = to
        return value[state]

    for word in [*pieces, b"z", b"abcd", b"\xff", b"c", b"ba"]:
        assert look_up(word) == pieces.get(word, -1)


def plain_counts(model, words):
    total = np.zeros(len(model.scores))
    for word, n in words.items():
        np.add.at(total, np.frombuffer(model.best(word), "<i4"), n)
    return total


def test_words_cut_side_by_side_give_the_same_counts(definition):
    model = unigram.Model(definition)
    texts = [corpus.prose(i, 60) for i in range(30)] + ["naïve été 漢字 \U0001f600\U0001f601x \u0e01", "a  b   c", "x" * 500]
    words = Counter(w for t in texts for w in unigram.WORD.findall(unigram.MARK + t.replace(" ", unigram.MARK)))
    got = model.count_pieces([w.encode() for w in words], np.array(list(words.values())))
    np.testing.assert_array_equal(got, plain_counts(model, words))
    assert model.count_pieces([], np.array([], int)).sum() == 0


def test_estimated_scores_are_log_probabilities_that_fit_the_corpus(spark, definition):
    docs = corpus.frame(spark)
    scores = unigram.estimate_scores(docs, definition)
    assert np.exp(scores).sum() == pytest.approx(1)
    words = Counter(w for r in corpus.rows() if r[1]
                    for w in unigram.WORD.findall(unigram.MARK + r[1].replace(" ", unigram.MARK)))
    # Two passes by the plain recursion, word by word.
    model, want = unigram.Model(definition), [-np.log(i + 1) for i in range(len(scores))]
    for _ in range(2):
        model.set_scores(want)
        counts = plain_counts(model, words) + unigram.PRIOR
        want = np.log(counts / counts.sum()).tolist()
    np.testing.assert_allclose(scores, want)
    size = lambda s: unigram.encode(docs, definition, s).selectExpr("sum(size(ids))").first()[0]
    assert size(scores) < size(None)
    assert unigram.encode(docs, definition, scores).where("NOT restored").count() == 0
    assert len(unigram.estimate_scores(corpus.frame(spark, []), definition)) == len(scores)
