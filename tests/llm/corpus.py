"""A small corpus of invented sentences with odd rows, built for the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = "ka lo mi ren tu sol ve dra pi on est ul".split()


def sentence(rng: random.Random, n_words: int) -> str:
    words = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)]
    return " ".join(words).capitalize() + "."


def prose(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return "\n".join(sentence(rng, min(12, n_words - i)) for i in range(0, n_words, 12))


#: Made-up texts at the edges of what the operators must take.
ODD_TEXTS = [
    None, "", " ", "\n\t \r\n", "word", "Two words", "x" * 5000, "é" * 300, "a b c", "\u0000nul\u0000 byte",
    " leading and trailing ", "double  spaces   inside", "<|endoftext|> a <|endoftext|>b", "same same same same same " * 40,
    "line one\nline one\n\nline one\nother", "日本語のテキスト、改行\nと記号", "emoji 👩‍👩‍👧 family", "A b A b A b a B",
    "## | $5 & <tag> 100% |", "tab\tand\x0bvertical\x0cfeed\x85next",
]


def rows(n: int = 60) -> list[tuple]:
    """Prose of 20 to 300 words, then the odd texts, then exact copies of three rows under new ids."""
    out = [(i, prose(i, 20 + 7 * (i % 41)), "en" if i % 3 else "fr", f"s{i % 4}", None) for i in range(n)]
    out += [(n + i, text, None if i % 2 else "en", None, None) for i, text in enumerate(ODD_TEXTS)]
    return out + [(1000 + i, out[i][1], "en", "copy", 7) for i in (0, 1, 1, 2)][:3]


def frame(spark, data: list[tuple] | None = None):
    return spark.createDataFrame(rows() if data is None else data, SCHEMA)
