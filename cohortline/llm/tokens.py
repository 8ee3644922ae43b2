"""Token ids of whole texts, with the ids of recurring words remembered.

A byte-level BPE tokenizer with the usual split pattern never joins what stands before a space with what follows
it. So a text can be cut before every space that a non-blank character follows, and each distinct part encoded once.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: Where parts begin, if a text has several blanks in a row.
PART = re.compile(r" (?=\S)")
RUN = re.compile(r" \s")
#: How byte-level BPE tokenizers split texts before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longer parts go to the tokenizer's own library.
LONG_PART = 500


def read_tokenizer(path: str) -> str:
    """The definition of a byte-level BPE tokenizer, as text that can be sent to tasks."""
    with open(path, encoding="utf-8") as file:
        text = file.read()
    spec = json.loads(text)
    split = spec.get("pre_tokenizer") or {}
    if (split.get("type"), split.get("use_regex", True), split.get("add_prefix_space")) != ("ByteLevel", True, False) \
            or spec.get("normalizer") or any(" " in t["content"] for t in spec.get("added_tokens", [])):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return text


def _merger(spec: dict) -> tiktoken.Encoding | None:
    """The same tokenizer for single words, much faster for short strings; None unless its ids follow its merges."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    vocabulary, special = spec["model"]["vocab"], {t["content"] for t in spec.get("added_tokens", [])}
    merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in spec["model"]["merges"]]
    if merged != sorted(merged) or (merged and merged[0] < 256):
        return None
    ranks = {bytes(byte[c] for c in token): i for token, i in vocabulary.items() if token not in special}
    return tiktoken.Encoding("words", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})


def default_tokenizer() -> str:
    """The path of the default tokenizer, in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class Encoder(dict):
    """Encodes texts as little-endian unsigned 32-bit ids. Special strings in a text get their own ids.

    As a dictionary it maps each part met so far, without the space before it, to its ids.
    """

    MAX_BYTES = 160_000_000  # of remembered parts, by estimate

    def __init__(self, definition: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark has a worker for each core
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        spec = json.loads(definition)
        self.special = [t["content"] for t in spec.get("added_tokens", [])]
        self.merger = _merger(spec)
        self.marks = {mark: self.encode_part(mark) for mark in ".,"}
        self.size = 0

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """The ids as the library gives them for each whole text."""
        return [np.array(e.ids, "<u4").tobytes()
                for e in self.tokenizer.encode_batch_fast(list(texts), add_special_tokens=False)]

    def encode_part(self, part: str) -> bytes:
        """The same for a short string, faster."""
        if self.merger is None or len(part) > LONG_PART or any(s in part for s in self.special):
            return self.encode([part])[0]
        return array("I", self.merger.encode_ordinary(part)).tobytes()

    def __missing__(self, part: str) -> bytes:
        if part[-1:] in self.marks and part[:-1].isalpha():  # letters and marks are never joined
            ids = self[part[:-1]] + self.marks[part[-1]]
        else:
            ids = self.encode_part(" " + part)
        self[part] = ids
        self.size += 150 + len(part) + len(ids)
        return ids

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """The same as :meth:`encode`, looking up the parts of each text."""
        out = []
        for text in texts:
            if any(s in text for s in self.special):
                out += self.encode([text])
                continue
            first, *parts = PART.split(text) if RUN.search(text) else text.split(" ")
            out.append(self.encode_part(first) + b"".join(map(self.__getitem__, parts)))
            if self.size > self.MAX_BYTES:
                self.forget()
        return out

    def forget(self) -> None:
        """Free the memory of all remembered parts."""
        self.clear()
        self.size = 0


@lru_cache(maxsize=1)
def encoder(definition: str) -> Encoder:
    """This process's encoder, kept from task to task."""
    return Encoder(definition)
