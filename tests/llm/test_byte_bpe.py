import tiktoken

from cohortline.llm import byte_bpe
from cohortline.llm.tokens import WORDS
from tests.llm import corpus
from tests.llm.test_token_counts import BLANKS

RANKS = byte_bpe.read_ranks(byte_bpe.default_ranks())


def by_id(rows):
    return sorted(rows, key=lambda r: (r[0] is None, r))


def test_ids_match_the_library_and_decode_to_the_text(spark, monkeypatch):
    library = tiktoken.Encoding("plain", pat_str=WORDS, mergeable_ranks=RANKS, special_tokens={})
    data = corpus.rows() + [(9000 + i, t, None, None, None) for i, t in enumerate(BLANKS)]
    data += [(None, "no id", "", "", 0), (5, "again under one id", "", "", 0), (7000, "ab" * 30_000, "", "", 0)]
    for block_bytes, step, words in ((16_000_000, 2_000_000, 1_000_000), (700, 50, 3)):  # one block, many
        monkeypatch.setattr(byte_bpe, "STEP_IDS", step)
        monkeypatch.setattr(byte_bpe, "BLOCK_BYTES", block_bytes)
        monkeypatch.setattr(byte_bpe, "MAX_WORDS", words)
        docs = corpus.frame(spark, data)
        got = byte_bpe.decode(byte_bpe.encode(docs, RANKS), RANKS).collect()
        assert by_id((r.doc_id, r.ids, bytes(r.decoded)) for r in got) == by_id(
            (i, library.encode_ordinary(t or ""), (t or "").encode()) for i, t, *_ in data)


def test_repeated_blocks(spark):
    docs = corpus.frame(spark, [(1, "the same words", "", "", 0)] * 3).repartition(3)
    assert [r.ids for r in byte_bpe.encode(docs, RANKS).collect()] == [[1169, 976, 2456]] * 3


def test_null_and_unknown_ids(spark):
    rows = spark.createDataFrame([([1169], 1), (None, 2), ([], 3)], "ids array<int>, decoded int").drop("decoded")
    assert [r.decoded for r in byte_bpe.decode(rows, RANKS).collect()] == [b"the", None, b""]
    try:
        byte_bpe.decode(spark.createDataFrame([([60_000],)], "ids array<int>"), RANKS).collect()
    except Exception:
        return
    raise AssertionError("an id of no token was decoded")


def test_empty_table(spark):
    assert byte_bpe.decode(byte_bpe.encode(corpus.frame(spark, []), RANKS), RANKS).collect() == []
