"""Byte-level BPE: texts to token ids and back, by a published vocabulary.

A text is split into pieces by a pattern, and each piece is merged on its own.
A segment tree over the piece's bytes holds, for every byte that still begins a
token, the rank of the pair made by that token and the next.  Its root names
the lowest rank and, among equals, the leftmost place.  A merge changes the
pairs of its neighbours only, each with a logarithmic update, so a long piece
takes n log n steps.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame

#: How texts are split for the .tiktoken rank files this reads.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: More than any pair's rank and place, and the children of a node of the tree.
NONE, FAN = 1 << 62, 16
#: Half of the pieces whose ids a worker remembers, and the longest of them in characters.
REMEMBERED, REMEMBERED_LENGTH = 400_000, 40
#: Documents a task hands over at a time.
ROWS = 500


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a rank file: lines of a token in base 64 and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge(piece: bytes, ranks: dict[bytes, int]) -> tuple[int, ...]:
    """The token ids of one piece."""
    whole = ranks.get(piece)
    if whole is not None:
        return (whole,)
    n = len(piece)
    rank_of = ranks.get
    end = list(range(1, n + 1))  # where the token that begins here ends
    before = list(range(-1, n))  # where the token before it begins
    pairs = [NONE if (rank := rank_of(piece[i:i + 2])) is None else rank << 32 | i for i in range(n - 1)] + [NONE]
    levels = [pairs]
    while len(levels[-1]) > FAN:
        levels.append([min(levels[-1][i:i + FAN]) for i in range(0, len(levels[-1]), FAN)])
    root, inner = levels[-1], len(levels) > 1
    while (best := min(root)) < NONE:
        i = best & 0xFFFFFFFF
        gone = end[i]
        stop = end[i] = end[gone]
        # The pairs that end, begin and precede the new token.
        pairs[gone] = pairs[i] = NONE
        if stop < n:
            before[stop] = i
            rank = rank_of(piece[i:end[stop]])
            if rank is not None:
                pairs[i] = rank << 32 | i
        left = before[i]
        if left >= 0:
            rank = rank_of(piece[left:stop])
            pairs[left] = NONE if rank is None else rank << 32 | left
        if inner:
            for at in (gone, i, left) if left >= 0 else (gone, i):
                for below, above in zip(levels, levels[1:]):
                    at //= FAN
                    least = min(below[at * FAN:at * FAN + FAN])
                    if above[at] == least:
                        break
                    above[at] = least
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i:end[i]]])
        i = end[i]
    return tuple(ids)


class Vocabulary:
    """Ranks, split pattern and the pieces merged so far; tasks of one worker share it."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks, self.pattern = ranks, pattern
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.known: dict[str, tuple[int, ...]] = {}
        self.older: dict[str, tuple[int, ...]] = {}

    def encode(self, text: str | None) -> list[int]:
        ids: list[int] = []
        known = self.known
        for piece in regex.findall(self.pattern, text) if text else ():
            found = known.get(piece)
            if found is None:
                found = self.older.get(piece) or merge(piece.encode(), self.ranks)
                if len(piece) <= REMEMBERED_LENGTH:
                    if len(known) >= REMEMBERED:  # pieces not seen again since the last time are forgotten
                        self.older, self.known = known, {}
                        known = self.known
                    known[piece] = found
            ids += found
        return ids

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def encode(docs: DataFrame, ranks: dict[bytes, int], pattern: str = PATTERN, decoded: bool = False) -> DataFrame:
    """(doc_id, token_ids) for every row of docs (doc_id, text), without special tokens.

    Null and empty texts have no tokens.  Rows stay as they are, repeated ones
    too; other columns are ignored.  With `decoded`, the same task also turns
    the ids back into bytes, as `data`.
    """
    sent = docs.sparkSession.sparkContext.broadcast(Vocabulary(ranks, pattern))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary = sent.value
        for frame in frames:
            for at in range(0, len(frame), ROWS):
                part = frame.iloc[at:at + ROWS]
                found = pd.DataFrame({"doc_id": part["doc_id"], "token_ids": [np.array(vocabulary.encode(x), dtype=np.int32) for x in part["text"]]})
                yield found.assign(data=[vocabulary.decode(x.tolist()) for x in found["token_ids"]]) if decoded else found

    return docs.select("doc_id", "text").mapInPandas(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, token_ids array<int>" + ", data binary" * decoded)


def decode(tokens: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """The rows of tokens (doc_id, token_ids) with the bytes their ids stand for, as `data`.

    Null ids stand for no bytes.
    """
    sent = tokens.sparkSession.sparkContext.broadcast(Vocabulary(ranks))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        decode = sent.value.decode
        for frame in frames:
            yield frame.assign(data=[b"" if ids is None else decode(ids.tolist()) for ids in frame["token_ids"]])

    kept = tokens.select("doc_id", "token_ids")
    return kept.mapInPandas(run, f"doc_id {tokens.schema['doc_id'].dataType.simpleString()}, token_ids array<int>, data binary")
