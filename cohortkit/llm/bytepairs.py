"""Byte-level BPE encoding and decoding of whole texts from a file of ranks."""

from __future__ import annotations

import base64
import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How the vocabulary cuts a text before merging: contractions, words, numbers and other signs with one
# leading space, then white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONGEST_KEPT = 64
MOST_KEPT = 1 << 19


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids left when the pair with the lowest rank, the leftmost of equals, is merged until none has one.

    A segment tree over the byte positions holds each live token's rank together with its right neighbour, and
    in every inner node the smaller of its two children; the root names the next merge. A merge changes three
    leaves at most, each with one walk to the root, so a piece of n bytes takes n log n steps however long.
    """
    n = len(piece)
    width = 1 << max(0, n - 1).bit_length()
    # Rank and position in one number: the least is the lowest rank, then the leftmost position.
    none = len(ranks) * width + width
    ends = list(range(1, n + 1))
    starts = list(range(-1, n))  # starts[i]: where the token begins that ends at byte i
    rank = ranks.get
    tree = [none] * (2 * width)
    for at in range(n - 1):
        found = rank(piece[at:at + 2])
        if found is not None:
            tree[width + at] = found * width + at
    for node in range(width - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right
    while tree[1] < none:
        at = tree[1] % width
        gone = ends[at]
        end = ends[at] = ends[gone]
        starts[end] = at
        changed = [(gone, none)]
        # The merged token and the one before it have new right neighbours.
        for left in (at, starts[at]) if at else (at,):
            middle = ends[left]
            found = rank(piece[left:ends[middle]]) if middle < n else None
            changed.append((left, none if found is None else found * width + left))
        for leaf, least in changed:
            node = width + leaf
            tree[node] = least
            while node > 1:
                other = tree[node ^ 1]
                if other < least:
                    least = other
                node >>= 1
                if tree[node] == least:
                    break
                tree[node] = least
    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at:ends[at]]])
        at = ends[at]
    return ids


class BytePairs(dict):
    """Encodes and decodes by the ranks in the file at ``path``: lines of a base64 token and its rank.

    As a dictionary it keeps the ids of short pieces met before. When it is full it starts anew, and takes over
    what it held before piece by piece as they are met again.
    """

    def __init__(self, path: str, pattern: str = PATTERN):
        super().__init__()
        with open(path, "rb") as file:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.pieces = regex.compile(pattern).findall
        self.older: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece)
        if ids is None:
            raw = piece.encode()
            whole = self.ranks.get(raw)
            ids = np.array(merge_pairs(raw, self.ranks) if whole is None else [whole], np.int32).tobytes()
        if len(piece) <= LONGEST_KEPT:
            if len(self) >= MOST_KEPT:
                self.older = dict(self)
                self.clear()
            self[piece] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.__getitem__, self.pieces(text))), np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


@functools.lru_cache(maxsize=2)
def byte_pairs(path: str) -> BytePairs:
    """One encoder for each file of ranks and Python process."""
    return BytePairs(path)


def _mapped(df: DataFrame, column: str, name: str, kind: str, convert) -> DataFrame:
    """``df`` with ``convert`` of an Arrow array of ``column`` as the new last column ``name``."""
    rest = [F.col(f"`{c}`") for c in df.columns if c != name]
    fields = [f for f in df.schema.fields if f.name != name]
    out = ", ".join([f"c{i} {f.dataType.simpleString()}" for i, f in enumerate(fields)] + [f"made {kind}"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = batch.slice(at, 1000)
                columns = [*rows.columns[:-1], convert(rows.columns[-1])]
                yield pa.RecordBatch.from_arrays(columns, [*(f"c{i}" for i in range(len(fields))), "made"])

    given = df.select(*[c.alias(f"c{i}") for i, c in enumerate(rest)], F.col(f"`{column}`").alias("given"))
    return given.mapInArrow(run, out).toDF(*[f.name for f in fields], name)


def encode_texts(docs: DataFrame, ranks: str, text_col: str = "text", name: str = "ids") -> DataFrame:
    """``docs`` with the token ids of each whole text as the array ``name``, which replaces a column of that name.

    ``ranks`` is the path of a file of ranks that every executor can read. The split pattern's matches are
    encoded one by one, without special tokens: their strings are ordinary text. Null and empty texts have no
    ids; all rows and other columns stay as they are, and an empty table stays empty.
    """

    def encode(texts: pa.Array) -> pa.Array:
        encoder = byte_pairs(ranks)
        ids = [encoder.encode(t or "") for t in texts.to_pylist()]
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        return pa.ListArray.from_arrays(ends, np.concatenate(ids))

    return _mapped(docs, text_col, name, "array<int>", encode)


def decode_ids(docs: DataFrame, ranks: str, ids_col: str = "ids", name: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that the token ids in ``ids_col`` stand for as the column ``name``, which replaces
    a column of that name. Null arrays give no bytes; an id that isn't in the file ``ranks`` is an error."""

    def decode(arrays: pa.Array) -> pa.Array:
        decoder = byte_pairs(ranks)
        return pa.array([decoder.decode(a.values.to_numpy()) if a.is_valid else b"" for a in arrays], pa.binary())

    return _mapped(docs, ids_col, name, "binary", decode)
