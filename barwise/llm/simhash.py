"""SimHash near-duplicates found with pivot distance tables.

A fingerprint sums up a text's word shingles in 64 bits; near copies differ in
few of them. To find the pairs within a distance, each fingerprint gets a row
of Hamming distances to many fixed reference fingerprints (pivots). By the
triangle inequality two fingerprints within ``max_bits`` have no coordinate
that differs by more than ``max_bits``, so pairs with a larger difference are
discarded by the table alone, and only survivors are compared bit by bit.

So that this runs in parallel and not over all pairs, fingerprints first meet
in groups: cut into ``max_bits + 2`` blocks of bits, two fingerprints within
``max_bits`` agree in at least two whole blocks, so it is enough to compare
those that share two blocks. No pair within the distance is lost.

Equal fingerprints count as one from the start, and large groups are cut up.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.llm.graph import connected_components, in_slices, join_sets
from barwise.llm.runtime import stored

HASH_SEED = 42
PIVOTS = 24
LARGEST_GROUP = 20_000
_SHINGLES_AT_ONCE = 1 << 18


def fingerprint(text: str, shingle_words: int) -> int:
    """SimHash of a text's word shingles; words are split at ASCII white space and A-Z lower-cased."""
    words = text.encode().lower().split()
    if not words:
        return 0
    digest = xxhash.xxh64_intdigest
    if len(words) <= shingle_words:
        return digest(b" ".join(words), HASH_SEED)
    shingles = zip(*(words[i:] for i in range(shingle_words)))
    hashes = np.array([digest(b" ".join(s), HASH_SEED) for s in shingles], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _SHINGLES_AT_ONCE):
        part = hashes[at : at + _SHINGLES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(text: str | Column, shingle_words: int) -> Column:
    """Fingerprint of each text (null: as empty, which is zero) as a signed 64-bit number."""

    @F.arrow_udf("long")
    def compute(texts: pa.Array) -> pa.Array:
        found = np.array([fingerprint(t or "", shingle_words) for t in texts.to_pylist()], np.uint64)
        return pa.array(found.view(np.int64))

    return compute(text)


def _block_pairs(column: str, blocks: int) -> Column:
    """For each two blocks of bits, a hash of the blocks' place and content."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    content = [F.shiftrightunsigned(column, a).bitwiseAND(F.lit((1 << (b - a)) - 1)) for a, b in zip(edges, edges[1:])]
    pairs = enumerate(combinations(range(blocks), 2))
    return F.array(*(F.xxhash64(F.lit(place), content[i], content[j]) for place, (i, j) in pairs))


def pivots(n: int = PIVOTS) -> np.ndarray:
    return np.random.default_rng(64).integers(0, 1 << 64, n, np.uint64)


def link_group_members(groups: np.ndarray, prints: np.ndarray, max_bits: int, references: np.ndarray) -> np.ndarray:
    """For each row, the row that stands for its linked set within its group.

    Rows are sorted by group and by distance to the first pivot, then compared
    with the next row, the one after it and so on. A row leaves as soon as the
    first coordinates lie too far apart, since all later ones lie farther.
    """
    table = np.bitwise_count(prints[:, None] ^ references[None, :]).astype(np.int8)
    order = np.lexsort((table[:, 0], groups))
    groups, prints, table = groups[order], prints[order], table[order]
    parent, left, lag = np.arange(len(order)), np.arange(len(order)), 0
    while len(left):
        lag += 1
        left = left[left + lag < len(order)]
        right = left + lag
        left = left[(groups[left] == groups[right]) & (table[right, 0] - table[left, 0] <= max_bits)]
        a = left[parent[left] != parent[left + lag]]
        for pivot in range(1, table.shape[1]):
            a = a[np.abs(table[a, pivot] - table[a + lag, pivot]) <= max_bits]
        a = a[np.bitwise_count(prints[a] ^ prints[a + lag]) <= max_bits]
        join_sets(parent, a, a + lag)
    stands_for = np.empty_like(parent)
    stands_for[order] = order[parent]
    return stands_for


def linked_sets(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (``a``, ``b``) that join all ``node``s whose ``fingerprint``s (distinct) lie within ``max_bits``."""
    references = pivots()

    def link(groups: np.ndarray, nodes: np.ndarray, found: np.ndarray) -> pa.RecordBatch:
        other = link_group_members(groups, found.view(np.uint64), max_bits, references)
        linked = np.flatnonzero(other != np.arange(len(other)))
        return pa.RecordBatch.from_arrays([pa.array(nodes[linked]), pa.array(nodes[other[linked]])], ["a", "b"])

    def link_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by group; a group that may go on in the next batch waits for it."""
        waiting = [np.zeros(0, np.int64)] * 3
        for batch in batches:
            columns = [np.concatenate([w, c.to_numpy()]) for w, c in zip(waiting, batch.columns)]
            whole = np.searchsorted(columns[0], columns[0][-1]) if len(columns[0]) else 0
            yield link(*(c[:whole] for c in columns))
            waiting = [c[whole:] for c in columns]
        yield link(*waiting)

    keyed = prints.select("node", "fingerprint", F.explode(_block_pairs("fingerprint", max_bits + 2)).alias("blocks"))
    met = in_slices(keyed, ["blocks"], "node", LARGEST_GROUP)
    grouped = met.select(F.xxhash64("blocks", "low", "high").alias("group"), "node", "fingerprint")
    return grouped.repartition("group").sortWithinPartitions("group").mapInArrow(link_sorted, "a long, b long")


def near_duplicates(documents: DataFrame, shingle_words: int, max_bits: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` (signed 64-bit) and ``component_id`` of every document.

    Documents whose fingerprints differ in at most ``max_bits`` bits are
    linked; the component is the least id reachable over links, the document's
    own if it has none. Empty and null texts have fingerprint zero and link
    like any other. Repeated rows each stay; a row without an id takes the
    component of its fingerprint.
    """
    marked = documents.select(F.col(doc_id).alias("doc_id"), fingerprints(text, shingle_words).alias("fingerprint"))
    marked = stored(marked, "fingerprints")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    components = connected_components(linked_sets(distinct.filter("node is not null"), max_bits), "a", "b")
    component = F.coalesce("component", "node").alias("component_id")
    named = stored(distinct.join(components, "node", "left").select("fingerprint", component), "fingerprint-components")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
