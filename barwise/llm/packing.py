"""Pack documents into sequences of a fixed length with a grouping genetic algorithm.

Documents longer than a sequence are cut; full pieces are sequences of their
own, and all others are packed. Pieces are dealt at random into problems of a
few thousand, each solved on several islands. An island holds a few packings.
A crossover puts some well-filled sequences of one packing whole into another,
takes out the sequences that now hold a piece twice, and places the pieces
that lost their place by best fit. Between epochs each island sends its best
packing to the next one. A problem that needs no more sequences than its
tokens fill at least is solved and rests.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.llm.runtime import stored

PIECES_PER_PROBLEM = 4096
ISLANDS = 3
EPOCHS = 3
GENERATIONS = 8
POPULATION = 4


def fewest_sequences(lengths: np.ndarray, capacity: int) -> int:
    """No packing has fewer: the tokens have to fit, and no two pieces over half a sequence share one."""
    return max(-(-int(lengths.sum()) // capacity), int((2 * lengths > capacity).sum()), min(len(lengths), 1))


def best_fit(lengths: np.ndarray, capacity: int, order: np.ndarray, packing: np.ndarray) -> np.ndarray:
    """``packing`` (sequence of each piece, -1: none) with the pieces of ``order`` placed where the least room remains."""
    packing = packing.copy()
    placed = packing >= 0
    room = capacity - np.bincount(packing[placed], lengths[placed]).astype(int)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    for sequence in np.unique(packing[placed]).tolist():
        by_room[room[sequence]].append(sequence)
    # Bit r is set while some sequence has exactly r places left.
    rooms = sum(1 << r for r, sequences in enumerate(by_room) if sequences)
    following = len(room)
    for piece, length in zip(order.tolist(), lengths[order].tolist()):
        fitting = rooms >> length
        if fitting:
            left = (fitting & -fitting).bit_length() - 1
            sequence = by_room[left + length].pop()
            if not by_room[left + length]:
                rooms ^= 1 << (left + length)
        else:
            left, sequence = capacity - length, following
            following += 1
        by_room[left].append(sequence)
        rooms |= 1 << left
        packing[piece] = sequence
    return np.unique(packing, return_inverse=True)[1]


def fitness(lengths: np.ndarray, packing: np.ndarray) -> tuple[int, float]:
    """Smaller is better: few sequences, then room gathered in few of them."""
    filled = np.bincount(packing, lengths)
    return len(filled), -float((filled**2).sum())


def crossover(lengths: np.ndarray, capacity: int, into: np.ndarray, donor: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    filled = np.bincount(donor, lengths)
    share = max(1, len(filled) // 10)
    best = np.argsort(-filled + rng.uniform(0, capacity / 20, len(filled)))[: 3 * share]
    given = np.isin(donor, rng.choice(best, min(share, len(best)), replace=False))
    emptiest = np.argmin(np.bincount(into, lengths))
    broken = np.isin(into, np.append(into[given], emptiest))
    child = np.where(given, donor + into.max() + 1, np.where(broken, -1, into))
    displaced = np.flatnonzero(child < 0)
    return best_fit(lengths, capacity, displaced[np.argsort(-lengths[displaced], kind="stable")], child)


def evolve(lengths: np.ndarray, capacity: int, packings: list[np.ndarray], generations: int, rng: np.random.Generator) -> list[np.ndarray]:
    """The best packings after some generations, best first; without packings to start from, new ones."""
    if not packings:
        unplaced = np.full(len(lengths), -1)
        for noise in range(POPULATION):
            order = np.argsort(-lengths * (1 + rng.uniform(0, 0.1 * noise, len(lengths))), kind="stable")
            packings.append(best_fit(lengths, capacity, order, unplaced))
            if fitness(lengths, packings[-1])[0] == fewest_sequences(lengths, capacity):
                return packings[-1:]
    packings = sorted(packings, key=lambda p: fitness(lengths, p))[:POPULATION]
    for _ in range(generations if len(packings) > 1 else 0):
        if fitness(lengths, packings[0])[0] == fewest_sequences(lengths, capacity):
            return packings[:1]
        a, b = rng.choice(len(packings), 2, replace=False)
        child = crossover(lengths, capacity, packings[a], packings[b], rng)
        # Packings that are as good are mostly the same; keeping one keeps the island varied.
        if fitness(lengths, child) not in {fitness(lengths, p) for p in packings}:
            packings = sorted([*packings, child], key=lambda p: fitness(lengths, p))[:POPULATION]
    return packings


def _epoch(lengths: str, packings: str, seed: Column, capacity: int) -> Column:
    @F.arrow_udf("array<array<int>>")
    def run(lengths: pa.Array, packings: pa.Array, seeds: pa.Array) -> pa.Array:
        evolved = []
        for sizes, known, seed in zip(lengths.to_pylist(), packings.to_pylist(), seeds.to_pylist()):
            start = [np.array(p, np.int64) for p in known]
            found = evolve(np.array(sizes, np.int64), capacity, start, GENERATIONS, np.random.default_rng(seed))
            evolved.append([p.tolist() for p in found])
        return pa.array(evolved, pa.list_(pa.list_(pa.int32())))

    return run(lengths, packings, seed)


def cut(ids: str, capacity: int) -> Column:
    """Pieces of packed uint32 ids: number, start, length and the ids themselves. Only the first may be short."""
    n = (F.octet_length(ids) / 4).cast("int")
    short = F.pmod(n, F.lit(capacity))
    first = F.when((short > 0) | (n == 0), short).otherwise(capacity)

    def piece(i: Column) -> Column:
        start = F.when(i == 0, 0).otherwise(first + (i - 1) * capacity)
        length = F.when(i == 0, first).otherwise(capacity)
        return F.struct(i.alias("piece"), start.cast("long").alias("start"), length.cast("long").alias("length"),
                        F.substring(ids, start * 4 + 1, length * 4).alias("ids"))

    return F.transform(F.sequence(F.lit(0), F.greatest(F.ceil(n / capacity).cast("int") - 1, F.lit(0))), piece)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` of each, by their ``length`` (at most ``capacity``).

    A piece of no length takes no room and shares some sequence. Other columns
    stay, but for those named like the two new ones.
    """
    numbered = stored(pieces.drop("sequence_id", "offset").withColumn("__number", F.monotonically_increasing_id()), "pieces")
    full = numbered.filter(F.col("length") == capacity)
    full = full.select("*", F.col("__number").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    short = numbered.filter(F.col("length") < capacity)
    problems = -(-short.count() // PIECES_PER_PROBLEM) or 1

    problem = F.pmod(F.xxhash64("__number"), F.lit(problems)).alias("problem")
    dealt = short.groupBy(problem).agg(F.sort_array(F.collect_list(F.struct("__number", "length"))).alias("pieces"))
    state = dealt.select(
        "problem", F.col("pieces.__number").alias("numbers"), F.col("pieces.length").alias("lengths"),
        F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"),
        F.array().cast("array<array<int>>").alias("packings"),
    )
    total = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)
    sequences = F.array_max(F.col("packings")[0]) + 1
    for epoch in range(EPOCHS):
        seed = F.col("problem") * F.lit(ISLANDS * EPOCHS) + F.col("island") * F.lit(EPOCHS) + F.lit(epoch)
        state = stored(state.withColumn("packings", _epoch("lengths", "packings", seed, capacity)), "islands")
        unsolved = state.filter(sequences > F.greatest(F.ceil(total / capacity), F.lit(1)))
        if epoch == EPOCHS - 1 or unsolved.isEmpty():
            break
        arriving = state.select("problem", F.pmod(F.col("island") + 1, F.lit(ISLANDS)).alias("island"), F.col("packings")[0].alias("guest"))
        state = state.join(arriving, ["problem", "island"]).withColumn("packings", F.array_append("packings", F.col("guest"))).drop("guest")

    best = state.groupBy("problem").agg(F.min_by(F.struct("numbers", "lengths", F.col("packings")[0].alias("packing")), F.struct(sequences, "island")).alias("b"))

    @F.arrow_udf("array<long>")
    def offsets(lengths: pa.Array, packings: pa.Array) -> pa.Array:
        found = []
        for sizes, packing in zip(lengths.to_pylist(), packings.to_pylist()):
            used = [0] * (max(packing) + 1)
            found.append([])
            for length, sequence in zip(sizes, packing):
                found[-1].append(used[sequence])
                used[sequence] += length
        return pa.array(found, pa.list_(pa.int64()))

    placed = best.select("problem", F.explode(F.arrays_zip(
        F.col("b.numbers").alias("number"), F.col("b.packing").alias("sequence"), offsets("b.lengths", "b.packing").alias("offset"))).alias("p"))
    # Full pieces have numbers from zero as their sequences, packed ones negative numbers.
    sequence_id = -1 - (F.col("problem").cast("long") * F.lit(1 << 20) + F.col("p.sequence"))
    placed = placed.select(F.col("p.number").alias("__number"), sequence_id.alias("sequence_id"), F.col("p.offset").alias("offset"))
    return full.unionByName(short.join(placed, "__number")).drop("__number")
