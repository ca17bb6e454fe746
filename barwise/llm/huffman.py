"""Canonical Huffman codes of bounded length, packed and unpacked with array operations."""

from __future__ import annotations

import numpy as np

# Ids between two checkpoints. Each stretch can be decoded by itself.
STRETCH = 128


def code_lengths(counts: np.ndarray, longest: int) -> np.ndarray:
    """Optimal code length per symbol, none over ``longest``; zero for symbols that never occur.

    Package-merge: each level merges the symbol weights with the paired
    weights of the level before. The cheapest 2n - 2 entries of the last
    level, traced back, tell how often each symbol takes part, which is its
    length.
    """
    lengths = np.zeros(len(counts), np.uint8)
    used = np.flatnonzero(counts)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << longest:
        raise ValueError(f"{len(used)} symbols need codes of more than {longest} bits")
    used = used[np.argsort(counts[used], kind="stable")]
    weights = counts[used].astype(np.int64)
    merged, from_symbol = weights, [np.ones(len(used), bool)]
    for _ in range(longest - 1):
        pairs = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([weights, pairs])
        order = np.argsort(both, kind="stable")
        merged = both[order]
        from_symbol.append(order < len(weights))
    taken, by_weight = 2 * len(used) - 2, np.zeros(len(used), np.uint8)
    for is_symbol in reversed(from_symbol):
        symbols = int(is_symbol[:taken].sum())
        by_weight[:symbols] += 1
        taken = 2 * (taken - symbols)
    lengths[used] = by_weight
    return lengths


class Codebook:
    """The canonical code of given lengths: codes ascend by length, then by symbol."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths
        self.bits = max(1, int(lengths.max(initial=1)))
        symbols = np.flatnonzero(lengths)
        symbols = symbols[np.argsort(lengths[symbols], kind="stable")]
        spans = np.int64(1) << (self.bits - lengths[symbols].astype(np.int64))
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[symbols] = (np.cumsum(spans) - spans) >> (self.bits - lengths[symbols].astype(np.int64))
        # One lookup by the next bits gives the symbol and its length.
        self.symbol_at = np.zeros(1 << self.bits, np.uint32)
        self.symbol_at[: spans.sum()] = np.repeat(symbols, spans)
        self.length_at = lengths[self.symbol_at].astype(np.int64) if len(symbols) else np.ones(1 << self.bits, np.int64)

    def pack(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bit stream of ``ids`` in 32-bit big-endian words, and the bit length of each stretch."""
        if not len(ids):
            return b"", np.zeros(0, np.uint16)
        length = self.lengths[ids].astype(np.uint64)
        ends = np.cumsum(length, dtype=np.uint64)
        starts = ends - length
        shifted = self.codes[ids] << (np.uint64(64) - (starts & np.uint64(31)) - length)
        word = starts >> np.uint64(5)
        # No code is as long as a word, so a code starts in every word up to the last start.
        first = np.flatnonzero(np.diff(word, prepend=np.uint64(1 << 63)))
        words = np.zeros(len(first) + 1, np.uint64)
        words[:-1] = np.add.reduceat(shifted >> np.uint64(32), first)
        words[1:] += np.add.reduceat(shifted & np.uint64(0xFFFFFFFF), first)
        checkpoints = np.append(starts[::STRETCH], ends[-1])
        return words.astype(">u4").tobytes(), np.diff(checkpoints).astype(np.uint16)

    def unpack(self, packed: bytes, stretches: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` ids of a bit stream; all stretches advance together, one id at a time."""
        if not n:
            return np.zeros(0, np.uint32)
        beyond = np.zeros(STRETCH * self.bits // 32 + 2, np.uint64)  # read, but not kept, by a short last stretch
        words = np.concatenate([np.frombuffer(packed, ">u4").astype(np.uint64), beyond])
        at = np.cumsum(stretches, dtype=np.int64) - stretches
        ids = np.empty((STRETCH, len(at)), np.uint32)
        mask = (1 << self.bits) - 1
        for row in ids:
            word = at >> 5
            window = words[word] << np.uint64(32) | words[word + 1]
            index = (window >> (64 - self.bits - (at & 31)).astype(np.uint64)).astype(np.int64) & mask
            row[:] = self.symbol_at[index]
            at += self.length_at[index]
        return ids.T.ravel()[:n]
