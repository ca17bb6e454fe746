"""Byte-level BPE encoding and decoding with a segment tree per piece.

A piece of text starts as single bytes. The leaves of a segment tree over the
byte positions hold the merge rank of the pair that begins there, and every
inner node the least rank below it, the leftmost on a tie; the root is the
next merge. A merge changes the pairs at two positions and removes one, which
is three point updates of logarithmic cost, so a piece of n bytes takes
O(n log n) however long it is.

Most pieces are short and most come again. The trees of all short pieces that
a worker has not met before are rows of one array, merged side by side; what
they gave is remembered within a bounded memory. A long piece has a tree of
its own.

``token_ids`` and ``decoded_bytes`` are column expressions. Nulls give the
empty sequence; an id outside the vocabulary fails the decoding.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from barwise.llm.units import SPLIT_PATTERN, words

NOTHING = 1 << 62
# Bytes of the longest piece that is merged side by side with others, and of all pieces merged at once.
SHORT_PIECE = 128
BYTES_AT_ONCE = 1 << 17
# Characters of text that are split at once, and of the words and pieces remembered.
TEXT_AT_ONCE = 1 << 22
REMEMBERED = 1 << 23


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to rank, from lines of a base64 token and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one piece, merging the leftmost pair of least rank until none is left."""
    whole = ranks.get(piece)
    if whole is not None:
        return [whole]
    n = len(piece)
    leaves = 1 << max(1, (n - 1).bit_length())
    rank_of = ranks.get
    level = [NOTHING] * leaves
    for i in range(n - 1):
        rank = rank_of(piece[i : i + 2])
        if rank is not None:
            level[i] = rank * leaves + i
    levels = [level]
    while len(level) > 1:
        level = list(map(min, level[::2], level[1::2]))
        levels.append(level)
    # Node k has the children 2k and 2k + 1; the root is node 1.
    tree = [NOTHING, *chain.from_iterable(reversed(levels))]
    # The token at i spans piece[i:after[i]]; before[i] is where its left neighbour begins.
    after = list(range(1, n + 2))
    before = list(range(-1, n))
    while tree[1] != NOTHING:
        i = tree[1] % leaves
        gone = after[i]
        end = after[gone]
        after[i] = end
        left = before[i]
        rank = None
        if end < n:
            before[end] = i
            rank = rank_of(piece[i : after[end]])
        changed = [(gone, NOTHING), (i, NOTHING if rank is None else rank * leaves + i)]
        if left >= 0:
            rank = rank_of(piece[left:end])
            changed.append((left, NOTHING if rank is None else rank * leaves + left))
        for position, key in changed:
            node = leaves + position
            tree[node] = key
            while node > 1:
                beside = tree[node ^ 1]
                if beside < key:
                    key = beside
                node >>= 1
                if tree[node] == key:
                    break
                tree[node] = key
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i : after[i]]])
        i = after[i]
    return ids


class PairRanks:
    """Rank of the token that two neighbouring tokens make, for arrays of tokens."""

    def __init__(self, ranks: dict[bytes, int]):
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)])
        # The token past the end of a piece; it makes a pair with none.
        self.no_token = max(ranks.values()) + 1
        made = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    made[left * (self.no_token + 1) + right] = rank
        pairs = sorted(made)
        self.pairs = np.array([*pairs, NOTHING])
        self.ranks = np.array([*map(made.__getitem__, pairs), -1])

    def keys(self, left: np.ndarray, right: np.ndarray, position: np.ndarray, leaves: int) -> np.ndarray:
        """What the leaf at ``position`` holds for a pair: its rank, then the position; NOTHING if it makes no token."""
        pair = left * (self.no_token + 1) + right
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.ranks[at] * leaves + position, NOTHING)


def merge_side_by_side(pieces: list[bytes], leaves: int, pair_ranks: PairRanks) -> Iterator[bytes]:
    """Packed ids of each piece of at most ``leaves`` bytes, a power of two; row r of every array belongs to piece r."""
    count = len(pieces)
    lengths = np.fromiter(map(len, pieces), np.int64, count)
    places = np.arange(leaves)
    inside = places < lengths[:, None]
    # One more place on either side stands for what lies outside: position p is column p + 1.
    width = leaves + 2
    token = np.full((count, width), pair_ranks.no_token)
    token[:, 1:-1][inside] = pair_ranks.of_byte[np.frombuffer(b"".join(pieces), np.uint8)]
    tree = np.full((count, 2 * leaves), NOTHING)
    tree[:, leaves:] = pair_ranks.keys(token[:, 1:-1], token[:, 2:], places, leaves)
    for first in (1 << k for k in reversed(range(leaves.bit_length() - 1))):
        np.minimum(tree[:, 2 * first : 4 * first : 2], tree[:, 2 * first + 1 : 4 * first : 2], out=tree[:, first : 2 * first])
    after = np.tile(np.minimum(np.arange(1, width + 1), width - 1), (count, 1))
    before = np.tile(np.maximum(np.arange(-1, width - 1), 0), (count, 1))
    alive = np.zeros((count, width), bool)
    alive[:, 1:-1] = inside

    tokens, nodes, afters, befores, lives = (a.reshape(-1) for a in (token, tree, after, before, alive))
    row = np.arange(count)
    while True:
        least = nodes[row * (2 * leaves) + 1]
        going = least != NOTHING
        row, least = row[going], least[going]
        if not len(row):
            break
        start, root = row * width, row * (2 * leaves)
        position = least % leaves
        here = start + position + 1
        gone = afters[here]
        end = afters[start + gone]
        left = befores[here]
        merged = least // leaves
        tokens[here] = merged
        lives[start + gone] = False
        afters[here] = end
        befores[start + end] = position + 1
        nodes[root + leaves + gone - 1] = NOTHING
        nodes[root + leaves + position] = pair_ranks.keys(merged, tokens[start + end], position, leaves)
        # Without a left neighbour the update falls on the removed leaf and changes nothing.
        has_left = left > 0
        beside = np.where(has_left, left, gone) - 1
        nodes[root + leaves + beside] = np.where(
            has_left, pair_ranks.keys(tokens[start + left], merged, beside, leaves), NOTHING)
        changed = np.stack([gone - 1, position, beside]) + leaves
        for _ in range(leaves.bit_length() - 1):
            changed >>= 1
            children = root + 2 * changed
            nodes[root + changed] = np.minimum(nodes[children], nodes[children + 1])
    ids = token[alive].astype("<u4").tobytes()
    ends = np.cumsum(alive.sum(axis=1) * 4).tolist()
    return map(lambda a, b: ids[a:b], [0, *ends], ends)


def merge_pieces(pieces: Iterable[str], ranks: dict[bytes, int], pair_ranks: PairRanks) -> Iterator[tuple[str, bytes]]:
    """Each piece with its packed ids, in any order."""
    by_leaves: dict[int, list[str]] = {}
    for piece in pieces:
        raw = piece.encode()
        if raw in ranks or len(raw) > SHORT_PIECE:
            yield piece, array("I", merge_piece(raw, ranks)).tobytes()
        else:
            by_leaves.setdefault(1 << (len(raw) - 1).bit_length(), []).append(piece)
    for leaves, waiting in by_leaves.items():
        at_once = BYTES_AT_ONCE // leaves
        for i in range(0, len(waiting), at_once):
            some = waiting[i : i + at_once]
            yield from zip(some, merge_side_by_side([piece.encode() for piece in some], leaves, pair_ranks))


@lru_cache(maxsize=2)
def texts_encoder(path: str, pattern: str = SPLIT_PATTERN) -> Callable[[Iterable[str]], Iterator[bytes]]:
    """Encoder of whole texts to packed little-endian uint32 ids; kept by each Python worker."""
    ranks, pieces_of = read_ranks(path), regex.compile(pattern).findall
    pair_ranks = PairRanks(ranks)
    # Ids of words and of pieces; a piece that stands alone is split into itself.
    known: dict[str, bytes] = {}
    remembered = 0

    def encode_some(texts: list[str]) -> Iterator[bytes]:
        nonlocal remembered
        split = [words(text) for text in texts]
        new = {word: pieces_of(word) for word in set().union(*split).difference(known)}
        new_pieces = set().union(*new.values()).difference(known)
        known.update(merge_pieces(new_pieces, ranks, pair_ranks))
        ids_of = known.__getitem__
        known.update({word: b"".join(map(ids_of, pieces)) for word, pieces in new.items()})
        yield from [b"".join(map(ids_of, text)) for text in split]
        remembered += sum(map(len, new)) + sum(map(len, new_pieces.difference(new)))
        if remembered > REMEMBERED:
            known.clear()
            remembered = 0

    def encode(texts: Iterable[str]) -> Iterator[bytes]:
        waiting, size = [], 0
        for text in texts:
            waiting.append(text)
            size += len(text)
            if size >= TEXT_AT_ONCE:
                yield from encode_some(waiting)
                waiting, size = [], 0
        yield from encode_some(waiting)

    return encode


@lru_cache(maxsize=2)
def _vocabulary(path: str) -> dict[int, bytes]:
    return {rank: token for token, rank in read_ranks(path).items()}


def token_ids(text: str | Column, ranks_path: str) -> Column:
    """Ids of each text as packed little-endian uint32 numbers (binary)."""

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        return pa.array(texts_encoder(ranks_path)(t.as_py() or "" for t in texts), pa.binary())

    return encode(text)


def decoded_bytes(ids: str | Column, ranks_path: str) -> Column:
    """The bytes that packed ids stand for (binary)."""

    @F.arrow_udf("binary")
    def decode(packed: pa.Array) -> pa.Array:
        token = _vocabulary(ranks_path).__getitem__
        return pa.array([b"".join(map(token, array("I", p or b""))) for p in packed.to_pylist()], pa.binary())

    return decode(ids)
