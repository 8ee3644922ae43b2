import os

import pytest
from tokenizers import Tokenizer

from cohortline.llm import token_counts, vocabulary
from cohortline.llm.tokens import default_tokenizer
from tests.llm import corpus

BLANKS = ["a \n b", "a\n \nb ", "a  b   c", "  x", "x   y", "  ", " a", "a ", "a\t b", "it's 's x's", "a \x1c b",
          "a \x85 b", "\n\n a\n\n  b", "a  <|endoftext|>b", "a <|endoftext|> b", "a  b", "a 　 b", "a “b” « c »"]


@pytest.mark.parametrize("frequent", [1 << 18, 20, 0])
def test_counts_match_the_library(spark, frequent, monkeypatch):
    monkeypatch.setattr(vocabulary.most_frequent, "__defaults__", (frequent,))
    monkeypatch.setattr(token_counts, "MAX_DISTINCT", 50)
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    data = corpus.rows() + [(9000 + i, t, None, None, None) for i, t in enumerate(BLANKS)] + [(None, "no id", "", "", 0)]
    got = token_counts.count_tokens(corpus.frame(spark, data), default_tokenizer()).collect()
    key = lambda r: (r[0] is None, r)
    assert sorted(map(tuple, got), key=key) == sorted(
        ((i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids))
         for i, t, *_ in data), key=key)


def test_empty_table(spark):
    assert token_counts.count_tokens(corpus.frame(spark, []), default_tokenizer()).collect() == []
