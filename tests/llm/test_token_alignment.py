import hashlib
import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from cohortline.llm import token_alignment, vocabulary
from cohortline.llm.tokens import default_tokenizer, read_tokenizer
from tests.llm import corpus

MODEL = open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb").read()


def brute_force(data):
    """The same by comparing the ends of tokens one by one."""
    one = Tokenizer.from_file(default_tokenizer())
    one.encode_special_tokens = True
    other = sentencepiece.SentencePieceProcessor(model_proto=MODEL)
    letters = {c: b for b, c in token_alignment._byte_letters().items()}
    piece = lambda i: bytes([int(other.id_to_piece(i)[3:5], 16)]) if other.is_byte(i) \
        else other.id_to_piece(i).replace("▁", " ").encode()
    rows, documents = [], Counter()
    for doc_id, text, *_ in data:
        a = one.encode(" " + (text or ""), add_special_tokens=False).ids
        b = other.encode(text or "")
        of_a, of_b = [bytes(letters[c] for c in one.id_to_token(i)) for i in a], [piece(i) for i in b]
        groups, links = [], Counter()
        if text and b"".join(of_a) == b"".join(of_b) == (" " + text).encode():
            i = j = end_a = end_b = 0
            while i < len(a):
                left, right = [a[i]], [b[j]]
                end_a, end_b, i, j = end_a + len(of_a[i]), end_b + len(of_b[j]), i + 1, j + 1
                while end_a != end_b:
                    if end_a < end_b:
                        left.append(a[i])
                        end_a, i = end_a + len(of_a[i]), i + 1
                    else:
                        right.append(b[j])
                        end_b, j = end_b + len(of_b[j]), j + 1
                groups.append((left, right))
                links.update((x, y) for x in left for y in right)
        rows.append((doc_id, groups, links))
        documents.update(set(links))
    best = defaultdict(int)
    for (x, _), n in documents.items():
        best[x] = max(best[x], n)
    for doc_id, groups, links in rows:
        listed = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        yield (doc_id, sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), links.total(),
               sum(n for p, n in links.items() if documents[p] == best[p[0]]),
               sum(n * documents[p] for p, n in links.items()),
               hashlib.sha256(listed.encode()).hexdigest() if groups else "")


@pytest.mark.parametrize("frequent", [1 << 18, 100])
def test_equals_brute_force(spark, frequent, monkeypatch):
    monkeypatch.setattr(vocabulary.most_frequent, "__defaults__", (frequent,))
    monkeypatch.setattr(token_alignment, "STEP_BYTES", 3000)
    monkeypatch.setattr(token_alignment, "STEP_LINKS", 50)
    data = corpus.rows() + [(None, "no id", "", "", 0), (5, "again under one id", "", "", 0), (8000, "▁ mark", "", "", 0),
                            (8001, "-" * 400 + "=" * 333 + "­", "", "", 0), (8002, "ＡＢＣ full width", "", "", 0)]
    got = token_alignment.link_tokens(corpus.frame(spark, data), read_tokenizer(default_tokenizer()), MODEL).collect()
    key = lambda r: (r[0] is None, r)
    assert sorted(map(tuple, got), key=key) == sorted(brute_force(data), key=key)


def test_empty_table(spark):
    docs = corpus.frame(spark, [])
    assert token_alignment.link_tokens(docs, read_tokenizer(default_tokenizer()), MODEL).collect() == []
