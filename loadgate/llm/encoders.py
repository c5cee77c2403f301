"""Tokenizers as used inside Spark tasks. Vocabulary files are read where the task runs."""

from __future__ import annotations

import base64
import os
import struct
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: How a text is split before byte pairs are merged within each piece.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_SINGLE_MARKS = frozenset(",.;:!?")


def vocabulary(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    """Token ids of a tokenizer that drops white space, through a cache of words.

    As no token spans white space, a text's ids are those of its words in turn,
    and each word is encoded once. Words of plain Latin letters, with or without
    one closing punctuation mark, skip the tokenizer's text clean-up, which does
    not change them once in lower case. The cache is two tables of at most ``size``
    words: when the newer is full, it replaces the older, which drops the words
    that have not been seen since.
    """

    def __init__(self, path: str, size: int = 200_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.size = size
        self.words: dict[str, bytes] = {"": b""}
        self.older: dict[str, bytes] = {}
        self.letters: dict[str, str] = {}  # as the model's vocabulary spells them

    def _letter(self, c: str) -> str:
        if c not in self.letters:
            self.letters[c] = self.tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0]
        return self.letters[c]

    def _word(self, word: str) -> bytes:
        lower = word.lower()
        mark = lower[-1] if lower[-1] in _SINGLE_MARKS else ""
        stem = lower[:-1] if mark else lower
        if stem.isalpha() and max(stem) < "ɐ":
            if mark or stem != word:
                return self[stem] + (self[mark] if mark else b"")
            ids = [t.id for t in self.tokenizer.model.tokenize(
                stem if stem.isascii() else "".join(map(self._letter, stem)))]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def __getitem__(self, word: str) -> bytes:
        ids = self.words.get(word)
        if ids is None:
            ids = self.older.get(word)
            if ids is None:
                ids = self._word(word)
            if len(self.words) >= self.size:
                self.older, self.words = self.words, {"": b""}
            self.words[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The text's token ids as little-endian unsigned 32-bit integers."""
        words = text.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")
        known = self.words
        return b"".join([known[w] if w in known else self[w] for w in words])


@lru_cache(maxsize=4)
def word_encoder(path: str) -> WordEncoder:
    """One encoder per worker process and file."""
    return WordEncoder(path)


@lru_cache(maxsize=4)
def byte_encoding(path: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """A byte-pair encoding from a rank file, and the length in bytes of each token."""
    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    sizes = np.zeros(max(ranks.values()) + 1, np.int64)
    for token, rank in ranks.items():
        sizes[rank] = len(token)
    return tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}), sizes
