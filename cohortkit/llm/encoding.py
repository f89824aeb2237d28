"""Byte-level BPE encoding of whole texts from a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import functools
import json

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# How byte-level vocabularies cut a text before merging: contractions, words, numbers and other
# signs with one leading space, then white space. Possessive repeats spare the matcher its steps back.
PIECES = (r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s")


class ByteEncoder:
    """Encodes texts to the ids that ``Tokenizer.encode(text, add_special_tokens=False)`` gives.

    ``tiktoken`` does the work from the same vocabulary, at four times the speed; only texts that
    hold an added token's string go through ``tokenizers`` itself.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        shown = _byte_characters()
        ranks = {bytes(shown[c] for c in token): i for token, i in spec["model"]["vocab"].items()}
        self._fast = tiktoken.Encoding("vocabulary", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
        self._exact = Tokenizer.from_file(path)
        self._added = [t["content"] for t in spec["added_tokens"]]

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers."""
        if any(t in text for t in self._added):
            ids = self._exact.encode(text, add_special_tokens=False).ids
        else:
            ids = self._fast.encode_ordinary(text)
        return np.array(ids, dtype="<u4").tobytes()


def _byte_characters() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies: printable Latin-1 bytes
    stand for themselves, the others are numbered from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> ByteEncoder:
    """One encoder for each vocabulary file and Python process."""
    return ByteEncoder(path)
