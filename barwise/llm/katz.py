"""Score texts with a Katz backoff language model.

The probability of a token after the tokens before it (its history ``h``) is
its discounted share where training has seen them together, and else a backoff
weight times its probability after a history that is one token shorter:

    P(w | h) = d(c(h w)) c(h w) / C(h)    if c(h w) > 0
    P(w | h) = a(h) P(w | h')             else

The discounts ``d`` are Good-Turing estimates, for each length, from how many
sequences occur once, twice and so on; ``a(h)`` makes the probabilities after
``h`` sum to one. Where nothing is discounted after ``h``, C(h) is its count
plus one, which leaves the backoff a share. Without a history, words have their
add-half frequency, with room left for one unseen word. Every text ends with an
end token, and start tokens stand before its first word.

Every word and every sequence seen in training has a count of its own, however
many there are. They go by 62-bit hashes, and neither a task nor the driver
holds them all: each partition answers for a range of hashes. Documents are
stored as blocks of tokens. A block first hands in its own training counts and
gets back the counts over all blocks. One of the blocks that have seen a
sequence then reports it to the partition of its history, which adds up what
follows there and answers those that need it for C(h) or a(h). Only distinct
sequences travel, sorted and packed, so frequent words don't burden a partition.
Keys are counted in ``WAVES`` ranges, one after the other, and tables that serve
no later step are removed, so that little lies on disk at any time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
import zstandard as zstd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.llm.runtime import arrow_batches, few_large_rows, scratch_folder, stored

LONGEST = 3
DISCOUNTED = 5
TOKENS_PER_BLOCK = 1 << 20
TOKENS_PER_PARTITION = 1_500_000
WAVES = 2
# No word is empty or a space.
_END, _START = (np.uint64(xxhash.xxh64_intdigest(w)) for w in (b"", b" "))
# The last two bits of a key tell the length of its sequence less one, or that it holds start tokens only.
_KIND, _ONLY_START = np.uint64(3), np.uint64(3)
_COUNTS = DISCOUNTED + 3


def packed(numbers: np.ndarray) -> bytes:
    """Numbers as compressed byte planes; ascending ones are best given as differences."""
    planes = numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T
    return zstd.compress(len(numbers).to_bytes(8, "little") + planes.tobytes(), 1)


def unpacked(data: bytes) -> np.ndarray:
    plain = zstd.decompress(data)
    return np.frombuffer(plain, np.uint8, offset=8).reshape(8, -1).T.copy().view("<u8").ravel()


def distinct_keys(keys: np.ndarray) -> np.ndarray:
    """The distinct keys, ascending. With counts ``np.unique`` sorts; without, it hashes, which takes far longer for so many."""
    return np.unique(keys, return_counts=True)[0]


def followed(sequence: np.ndarray, token: np.ndarray) -> np.ndarray:
    """Hashes of sequences with one more token at their end."""
    mixed = (sequence ^ (sequence >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
    mixed = ((mixed ^ (mixed >> np.uint64(32))) + token) * np.uint64(0xC2B2AE3D27D4EB4F)
    return mixed ^ (mixed >> np.uint64(31))


class Sequences:
    """The tokens of some documents and, by length, the keys of the sequences that end with each token.

    ``starts`` has the first token of each document, and ``only_start`` the keys
    of the sequences before it, which hold start tokens only.
    """

    def __init__(self, row: dict):
        self.sizes, self.training = np.array(row["sizes"]), np.array(row["training"])
        words = np.frombuffer(row["words"], "<u8")[unpacked(row["tokens"]).astype(np.int64)]
        self.starts = np.cumsum(self.sizes) - self.sizes
        sequences, only_start = [words], [np.full(1, _START)]
        for _ in range(1, LONGEST):
            history = np.roll(sequences[-1], 1)
            history[self.starts] = only_start[-1]
            sequences.append(followed(history, words))
            only_start.append(followed(only_start[-1], _START))
        self.keys = [s & ~_KIND | np.uint64(n) for n, s in enumerate(sequences)]
        self.only_start = np.concatenate(only_start) | _ONLY_START

    def counted(self, chosen: Callable[[np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct keys among the ``chosen``, how often each comes in training, and which come in texts outside training."""
        learned = np.repeat(self.training, self.sizes)
        among = [chosen(k) for k in self.keys]
        together = np.concatenate([k[a] for k, a in zip(self.keys, among)])
        learned = np.concatenate([learned[a] for a in among])
        starts = self.only_start[chosen(self.only_start)]
        inside, times = np.unique(together[learned], return_counts=True)
        other = distinct_keys(together[~learned])
        distinct = distinct_keys(np.concatenate([inside, other, starts]))
        counts, outside = np.zeros(len(distinct), np.int64), np.zeros(len(distinct), bool)
        counts[np.searchsorted(distinct, inside)] = times
        outside[np.searchsorted(distinct, other)] = True
        at = np.searchsorted(distinct, starts)
        counts[at], outside[at] = self.training.sum(), not self.training.all()
        return distinct, counts, outside


class Block:
    """The distinct ``keys`` of some documents' sequences, and where the key of each sequence is among them.

    ``place[n]`` has, for each token, the place of the n + 1 tokens up to it,
    and ``before[n]`` that of the n + 1 tokens before it.
    """

    def __init__(self, row: dict):
        sequences = Sequences(row)
        self.starts = sequences.starts
        keys = np.concatenate([*sequences.keys, sequences.only_start])
        del sequences
        # As np.unique does, but with half the memory: the arrays of a block are most of what a worker holds.
        order = np.argsort(keys)
        keys = keys[order]
        first = np.concatenate([[True], keys[1:] != keys[:-1]])
        place = np.empty(len(keys), np.int32)
        place[order] = np.cumsum(first, dtype=np.int32) - 1
        self.keys = keys[first]
        self.place, starts = place[:-LONGEST].reshape(LONGEST, -1), place[-LONGEST:]
        self.before = np.roll(self.place, 1, axis=1)
        self.before[:, self.starts] = starts[:, None]


def _blocks(batches: Iterator[pa.RecordBatch], most_tokens: int) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("training", pa.list_(pa.bool_())), ("sizes", pa.list_(pa.int64())),
                        ("n_tokens", pa.int64()), ("n_training", pa.int64()), ("tokens", pa.binary()), ("words", pa.binary())])
    number = TaskContext.get().partitionId() << 32

    def rows() -> Iterator[tuple]:
        nonlocal number
        ids, training, sizes, parts, words, total = [], [], [], [], {}, 0

        def block() -> tuple:
            hashes = np.array([xxhash.xxh64_intdigest(w) for w in words], "<u8")
            return number, ids, training, sizes, total, sum(n for n, t in zip(sizes, training) if t), packed(np.concatenate(parts)), hashes.tobytes()

        for batch in batches:
            for doc_id, text, learned in zip(*(c.to_pylist() for c in batch.columns)):
                tokens = np.array([words.setdefault(w, len(words)) for w in (*(text or "").encode().lower().split(), b"")], "<u4")
                ids.append(doc_id)
                training.append(bool(learned))
                sizes.append(len(tokens))
                parts.append(tokens)
                total += len(tokens)
                if total >= most_tokens:
                    yield block()
                    number += 1
                    ids, training, sizes, parts, words, total = [], [], [], [], {}, 0
        if ids:
            yield block()

    yield from arrow_batches(rows(), schema, most_rows=1)


def good_turing(sequences_seen: np.ndarray) -> np.ndarray:
    """Discount of counts 0 to ``DISCOUNTED`` + 1 from how many sequences occur so often; 1 where the estimate has no sense."""
    discounts = np.ones(DISCOUNTED + 2)
    n, k = sequences_seen.astype(float), DISCOUNTED
    if n[1] > 0:
        beyond = (k + 1) * n[k + 1] / n[1]
        for r in range(1, k + 1):
            if n[r] > 0 and beyond < 1:
                d = ((r + 1) * n[r + 1] / (r * n[r]) - beyond) / (1 - beyond)
                discounts[r] = d if 0 < d < 1 else 1.0
    return discounts


def backoff(counts: np.ndarray, mass: np.ndarray, lower: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """C(h) and a(h) from each history's count, the discounted counts that follow it and the lower-order share of what follows."""
    total = np.where(counts - mass > 1e-9 * np.maximum(counts, 1), counts, counts + 1).astype(float)
    return total, np.where(mass == 0, 1.0, (1 - mass / total) / (1 - lower))


class Model:
    """What all tasks know: sizes and discounts, but no word."""

    def __init__(self, tokens: int, sequences_seen: np.ndarray):
        self.tokens = tokens
        self.types = int(sequences_seen[0].sum())
        self.discounts = [good_turing(n) for n in sequences_seen]
        # The least count that any length leaves as it is.
        self.undiscounted = min(int(np.flatnonzero(d[1:] == 1)[0]) + 1 for d in self.discounts[1:])

    def alone(self, counts: np.ndarray) -> np.ndarray:
        return (counts + 0.5) / (self.tokens + 0.5 * (self.types + 1))

    def discount(self, n: int, counts: np.ndarray) -> np.ndarray:
        return self.discounts[n][np.minimum(counts, DISCOUNTED + 1)]

    def asked(self, block: Block, counts: np.ndarray) -> np.ndarray:
        """Histories of the block for which C(h) or a(h) takes more than their count."""
        asked = np.zeros(len(counts), bool)
        unseen, needed = np.ones(block.place.shape[1], bool), np.zeros(block.place.shape[1], bool)
        for n in range(LONGEST - 1, 0, -1):
            c, history = counts[block.place[n]], block.before[n - 1]
            needed |= unseen & ((c == 0) | (self.discount(n, c) == 1))
            asked[history[needed & (counts[history] > 0)]] = True
            unseen &= c == 0
        return asked

    def following(self, block: Block, counts: np.ndarray, own: np.ndarray, outside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Discounted counts that follow each history, and their lower-order share times C(h'), by sequences that are the block's ``own``.

        Histories that no block can ask for are left out.
        """
        mass, lower = np.zeros(len(counts)), np.zeros(len(counts))
        at = np.zeros(len(counts), np.int64)
        for n in range(1, LONGEST):
            at[block.place[n]] = np.arange(block.place.shape[1])
            sequence = np.flatnonzero(own & (block.keys & _KIND == n))
            history = block.before[n - 1][at[sequence]]
            able = outside[history] | (counts[history] >= self.undiscounted)
            sequence, history = sequence[able], history[able]
            c, shorter = counts[sequence], counts[block.place[n - 1][at[sequence]]]
            mass += np.bincount(history, c * self.discount(n, c), len(counts))
            lower += np.bincount(history, self.alone(shorter) if n == 1 else shorter * self.discount(n - 1, shorter), len(counts))
        return mass, lower

    def probabilities(self, block: Block, counts: np.ndarray, mass: np.ndarray, lower: np.ndarray) -> np.ndarray:
        likely, total = self.alone(counts[block.place[0]]), 1.0
        for n in range(1, LONGEST):
            c, history = counts[block.place[n]], block.before[n - 1]
            total, back = backoff(counts[history], mass[history], lower[history] / total)
            likely = np.where(c > 0, c * self.discount(n, c) / total, back * likely)
        return likely


def _joined(answers: list[dict], name: str) -> np.ndarray:
    """Partitions answer for ascending ranges of keys."""
    return np.concatenate([unpacked(a[name]) for a in sorted(answers, key=lambda a: a["part"])] or [np.zeros(0, "<u8")])


def _counted(row: dict) -> tuple[Block, np.ndarray, np.ndarray, np.ndarray]:
    """A block with the counts of its keys, which of them it reports, and which come in texts outside training."""
    found = _joined(row["counted"], "counts")
    return Block(row), (found >> np.uint64(2)).astype(np.int64), found & np.uint64(2) > 0, found & np.uint64(1) > 0


def _by_row(apply: Callable[[dict], Iterator[tuple]], schema: pa.Schema) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For ``mapInArrow`` over large rows: ``apply`` gets one at a time."""
    return lambda batches: arrow_batches((out for b in batches for i in range(b.num_rows) for out in apply(b.slice(i, 1).to_pylist()[0])), schema)


def score_documents(documents: DataFrame, training: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probability of every text under a model of the rows where ``training`` is true.

    Returns ``doc_id``, ``n_tokens`` (end included), ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (add-half word frequencies) and
    ``score``. A null text is an empty one; repeated rows count and are scored
    each. Without any training text all unseen words are equally likely.
    """
    texts = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"), F.coalesce(F.col(training), F.lit(False)).alias("training"))
    spark = documents.sparkSession
    with few_large_rows(spark), scratch_folder(spark, "counted-blocks") as blocks:
        with scratch_folder(spark, "token-counts") as folder:
            counted, model, partitions = _counted_blocks(texts, folder, blocks)
        return stored(_scores(counted, model, partitions, blocks), "language-model-scores")


def _part(keys: np.ndarray, partitions: int) -> np.ndarray:
    """Which partition answers for each key; ascending keys have ascending partitions."""
    return (keys >> np.uint64(32)) * np.uint64(partitions) >> np.uint64(32)


def _by_partition(keys: np.ndarray, partitions: int) -> Iterator[tuple[int, slice]]:
    part = _part(keys, partitions)
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
    return ((int(part[a]), slice(a, b)) for a, b in zip(cuts, cuts[1:]) if a < b)


def _together(answers: DataFrame, name: str, *columns: str) -> DataFrame:
    return answers.groupBy("block").agg(F.collect_list(F.struct("part", *columns)).alias(name))


def _counted_blocks(texts: DataFrame, folder: str, result: str) -> tuple[DataFrame, Model, int]:
    """Blocks of tokens with the counts of their sequences, what all tasks know, and the number of partitions that answer.

    The blocks are stored in the folder ``result``, and what only this step needs in ``folder``.
    """
    most_tokens = TOKENS_PER_BLOCK
    blocks = stored(texts.mapInArrow(
        lambda batches: _blocks(batches, most_tokens),
        "block long, doc_ids array<long>, training array<boolean>, sizes array<long>, n_tokens long, n_training long, tokens binary, words binary"), "blocks", folder)
    n_tokens, n_training = (n or 0 for n in blocks.agg(F.sum("n_tokens"), F.sum("n_training")).first())
    partitions = n_tokens // TOKENS_PER_PARTITION + 1

    def ask_counts(wave: int) -> Callable[[dict], Iterator[tuple]]:
        def ask(row: dict) -> Iterator[tuple]:
            keys, counts, outside = Sequences(row).counted(lambda keys: _part(keys, partitions) * np.uint64(WAVES) // np.uint64(partitions) == wave)
            for part, of in _by_partition(keys, partitions):
                yield part, row["block"], packed(np.diff(keys[of], prepend=np.uint64(0))), packed(2 * counts[of] + outside[of])

        return ask

    def add_counts(asked: pa.Table) -> pa.Table:
        """A row for each asking block, and one without a block: how many sequences of each length occur how often."""
        keys = [np.cumsum(unpacked(k), dtype=np.uint64) for k in asked.column("keys").to_pylist()]
        given = np.concatenate([unpacked(c) for c in asked.column("counts").to_pylist()]).astype(np.int64)
        distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.bincount(place, given >> 1, len(distinct)).astype(np.int64)
        outside = np.zeros(len(distinct), np.int64)
        outside[place[given & 1 > 0]] = 1
        reports = np.full(len(distinct), -1)
        able = np.flatnonzero(given > 1)
        reports[place[able]] = able
        answer = 4 * total[place] + 2 * (reports[place] == np.arange(len(place))) + outside[place]
        ends = np.cumsum([len(k) for k in keys])
        seen = total > 0
        often = np.bincount((distinct[seen] & _KIND).astype(np.int64) * _COUNTS + np.minimum(total[seen], _COUNTS - 1), minlength=4 * _COUNTS)
        return pa.table({
            "part": pa.array([asked.column("part")[0].as_py()] * (len(keys) + 1), pa.int64()),
            "block": pa.array([*asked.column("block").to_pylist(), None], pa.int64()),
            "counts": pa.array([*(packed(answer[e - len(k) : e]) for k, e in zip(keys, ends)), None], pa.binary()),
            "often": pa.array([None] * len(keys) + [often.tolist()], pa.list_(pa.int64())),
        })

    asks = pa.schema([("part", pa.int64()), ("block", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary())])
    waves = []
    for wave in range(WAVES):
        asked = blocks.mapInArrow(_by_row(ask_counts(wave), asks), "part long, block long, keys binary, counts binary")
        answered = asked.groupBy("part").applyInArrow(add_counts, "part long, block long, counts binary, often array<long>")
        waves.append(stored(answered, f"counts-{wave}", folder))
    answers = reduce(DataFrame.unionByName, waves)

    often = np.zeros(4 * _COUNTS, np.int64)
    for at, n in answers.filter("block is null").select(F.posexplode("often")).groupBy("pos").agg(F.sum("col")).collect():
        often[at] = n
    model = Model(n_training, often.reshape(4, _COUNTS)[:LONGEST])
    counted = blocks.join(_together(answers.filter("block is not null"), "counted", "counts"), "block")
    return stored(counted, "blocks", result), model, partitions


def _scores(counted: DataFrame, model: Model, partitions: int, folder: str) -> DataFrame:
    """The scores of all texts in blocks with counts; partitions add up what follows each history."""

    def ask_following(row: dict) -> Iterator[tuple]:
        block, counts, own, outside = _counted(row)
        mass, lower = model.following(block, counts, own, outside)
        asked = model.asked(block, counts)
        sent = np.flatnonzero(asked | (mass > 0))
        keys, mass, lower, asked = block.keys[sent], mass[sent].view("<u8"), lower[sent].view("<u8"), asked[sent]
        for part, of in _by_partition(keys, partitions):
            yield part, row["block"], packed(np.diff(keys[of], prepend=np.uint64(0))), packed(asked[of]), packed(mass[of]), packed(lower[of])

    def add_following(asked: pa.Table) -> pa.Table:
        keys = [np.cumsum(unpacked(k), dtype=np.uint64) for k in asked.column("keys").to_pylist()]
        distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
        ends = np.cumsum([len(k) for k in keys])
        wanted = [place[e - len(k) : e][unpacked(a) > 0] for k, e, a in zip(keys, ends, asked.column("asked").to_pylist())]
        sums = {}
        for name in ("mass", "lower"):
            given = np.concatenate([unpacked(v).view("<f8") for v in asked.column(name).to_pylist()])
            total = np.bincount(place, given, len(distinct))
            sums[name] = pa.array([packed(total[w].view("<u8")) for w in wanted], pa.binary())
        return pa.table({"part": asked.column("part"), "block": asked.column("block"), **sums})

    asks = pa.schema([("part", pa.int64()), ("block", pa.int64()), *((name, pa.binary()) for name in ("keys", "asked", "mass", "lower"))])
    asked = counted.mapInArrow(_by_row(ask_following, asks), "part long, block long, keys binary, asked binary, mass binary, lower binary")
    sums = stored(asked.groupBy("part").applyInArrow(add_following, "part long, block long, mass binary, lower binary"), "history-sums", folder)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                block, counts, _, _ = _counted(row)
                asked = model.asked(block, counts)
                mass, lower = np.zeros(len(counts)), np.zeros(len(counts))
                if asked.any():
                    # Partitions answer in the order of keys, and only for what was asked.
                    mass[asked], lower[asked] = (_joined(row["sums"], name).view("<f8") for name in ("mass", "lower"))
                alone = counts[block.place[0]]
                each = ((alone > 0).astype(np.int64), np.log10(model.alone(alone)), np.log10(model.probabilities(block, counts, mass, lower)))
                known, base, likely = (np.add.reduceat(v, block.starts) for v in each)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(row["sizes"], pa.int64()), pa.array(known),
                     pa.array(np.full(len(known), model.tokens)), pa.array(base), pa.array(likely)],
                    ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return counted.join(_together(sums, "sums", "mass", "lower"), "block", "left").mapInArrow(
        score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
