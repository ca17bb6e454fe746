"""Find word sequences that belong together: phrases whose words come together more often than apart.

Phrases are mined as Toivonen proposed. A sample of the text proposes phrases
that may be frequent. One pass over all text then counts these and their border,
which is every phrase that was not proposed although its parts (all but its last
word, all but its first) were. All single words belong to the border. Where a
phrase of the border turns out to be frequent, the sample has missed it: it joins
the proposed ones, and a further pass counts the border that it opens. Once no
phrase does, no frequent phrase can have been left out.

Texts are split once and stored as blocks of word numbers. These passes count
phrases by hashes that get longer with the number of words, and tasks know the
proposed ones as a bitmap of fixed size. A phrase that shares a hash or a place
with another one is merely counted too. The last pass counts what reached the
threshold by its words, which settles the exact numbers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.llm.katz import followed, packed, unpacked
from barwise.llm.runtime import arrow_batches, few_large_rows, shuffles_freed, stored

SAMPLE_SHARE = 0.1
# Words that are drawn into the sample together.
STRETCH = 1 << 10
# The sample proposes what reaches this part of the count that it would need there on average.
CAUTION = 1.0
WORDS_PER_BLOCK = 1 << 20
BYTES_PER_SLICE = 1 << 24
# The upper bits of a key are its place in the bitmap.
BITMAP_BITS = 27
_PLACE = np.uint64(64 - BITMAP_BITS)

# Characters that end a piece of text; no phrase reaches over them. Tabs are spaces.
_PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
_END = b"\xff"
_MARKED = bytes.maketrans(_PIECE_ENDS + b"\t", _END * len(_PIECE_ENDS) + b" ")


def words_and_ends(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text in slices of bounded size, with ``_END`` (no valid UTF-8) wherever a piece ends."""
    marked = text.lower().translate(_MARKED).replace(_END, b" " + _END + b" ")
    start = 0
    while start < len(marked):
        end = marked.find(b" ", start + BYTES_PER_SLICE)
        end = len(marked) if end < 0 else end
        yield marked[start:end].split()
        start = end


class _Numbers(dict):
    """Numbers of one group's words, given out in the order in which all groups of a block first use them."""

    def __init__(self, group: int, names: list[bytes], groups: list[int]):
        super().__init__({_END: 0})
        self.group, self.names, self.groups = group, names, groups

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self.names)
        self.names.append(word)
        self.groups.append(self.group)
        return number


_BLOCK = pa.schema([("size", pa.int64()), ("words", pa.binary()), ("names", pa.binary()), ("of_group", pa.binary()), ("groups", pa.list_(pa.string()))])


def _blocks(batches: Iterator[pa.RecordBatch], most_words: int) -> Iterator[pa.RecordBatch]:
    """(group, text) rows as blocks of at least ``most_words`` words, but for the last.

    ``words`` has a number for each word, 0 between pieces of text. Equal words
    of different groups have different numbers.
    """

    def rows() -> Iterator[tuple]:
        names, of_group, numbers, parts, size = [b""], [0], {}, [], 0

        def block() -> tuple:
            return size, packed(np.concatenate(parts)), b" ".join(names), packed(np.array(of_group)), list(numbers)

        for batch in batches:
            for group, text in zip(*(column.to_pylist() for column in batch.columns)):
                if group not in numbers:
                    numbers[group] = _Numbers(len(numbers), names, of_group)
                number = numbers[group].__getitem__
                for words in words_and_ends(text):
                    parts.append(np.fromiter(map(number, words), np.uint32, len(words)))
                    size += len(words)
                parts.append(np.zeros(1, np.uint32))
                if size >= most_words:
                    yield block()
                    names, of_group, numbers, parts, size = [b""], [0], {}, [], 0
        if numbers:
            yield block()

    yield from arrow_batches(rows(), _BLOCK, most_rows=1)


class Block:
    def __init__(self, row: dict):
        self.words, self.of_group = unpacked(row["words"]).astype(np.uint32), unpacked(row["of_group"]).astype(np.uint32)
        self.names, self.groups = row["names"].split(b" "), row["groups"]
        seeds = [xxhash.xxh64_intdigest(group) for group in self.groups]
        self.keys = np.array([xxhash.xxh64_intdigest(word, seeds[group]) for word, group in zip(self.names, self.of_group.tolist())], np.uint64)


def in_bitmap(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys >> _PLACE
    return bitmap[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1) > 0


def candidates(words: np.ndarray, keys: np.ndarray, longest: int, proposed: np.ndarray | None = None,
               earlier: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Where phrases of one word, two words and so on begin whose parts are ``proposed`` (None: all), and their keys.

    Phrases whose parts were among the ``earlier`` proposed ones already are left out.
    """
    begins = np.flatnonzero(words)
    of_word = keys[words]
    found = of_word[begins]
    new = np.full(len(begins), earlier is None)
    for length in range(1, longest + 1):
        yield begins[new], found[new]
        if length == longest:
            return
        member = np.ones(len(begins), bool) if proposed is None else in_bitmap(proposed, found)
        # A phrase that is not of the earlier ones may still share a place with one. Its own parts tell.
        known = member if earlier is None else in_bitmap(earlier, found) & ~new
        # Both parts of a longer phrase are here, one word apart.
        pair = np.flatnonzero(member[:-1] & member[1:] & (np.diff(begins) == 1))
        new = np.ones(len(pair), bool) if earlier is None else ~(known[pair] & known[pair + 1])
        begins = begins[pair]
        found = followed(found[pair], of_word[begins + length])


def _key_counts(longest: int, bits: int, share: float = 1.0, proposed: Broadcast | None = None, earlier: Broadcast | None = None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """How often the upper ``bits`` of candidates' keys come in each block, or in a sample of its stretches."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row)
                words = block.words
                if share < 1:
                    drawn = np.random.default_rng(len(words)).random(len(words) // STRETCH + 1) < share
                    words = np.where(np.repeat(drawn, STRETCH)[: len(words)], words, 0)
                for _, found in candidates(words, block.keys, longest, proposed and proposed.value, earlier and earlier.value):
                    found = found >> np.uint64(64 - bits)
                    found.sort()
                    first = np.flatnonzero(np.append(True, found[1:] != found[:-1])[: len(found)])
                    counts = np.diff(first, append=len(found))
                    yield from pa.table({"key": found[first].view(np.int64), "count": counts}).to_batches(1 << 16)

    return count


def _exact_counts(longest: int, frequent: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Phrases whose keys are ``frequent`` with their counts in each block; each group's words together as the empty phrase."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row)
                words, of_group = block.words, block.of_group
                names, groups = pa.array(block.names, pa.binary()).cast(pa.string()), pa.array(block.groups, pa.string())
                totals = np.bincount(of_group[words[words > 0]], minlength=len(groups))
                yield pa.record_batch([groups, pa.array([""] * len(groups)), pa.array(totals)], ["group", "phrase", "count"])
                for length, (begins, found) in enumerate(candidates(words, block.keys, longest, frequent.value), 1):
                    kept = in_bitmap(frequent.value, found)
                    begins, found = begins[kept], found[kept]
                    order = np.argsort(found)
                    begins, found = begins[order], found[order]
                    # Different phrases of one key are told apart by their words.
                    differs = found[1:] != found[:-1]
                    for i in range(length):
                        word = words[begins + i]
                        differs |= word[1:] != word[:-1]
                    first = np.flatnonzero(np.append(True, differs)[: len(found)])
                    at = begins[first]
                    texts = pc.binary_join_element_wise(*(names.take(pa.array(words[at + i])) for i in range(length)), " ")
                    rows = {"group": groups.take(pa.array(of_group[words[at]])), "phrase": texts, "count": np.diff(first, append=len(found))}
                    yield from pa.table(rows).to_batches(1 << 16)

    return count


def _bitmap(keys: DataFrame, bits: int) -> np.ndarray:
    """The bitmap with the places of all ``key`` set. What reaches the driver has a fixed size, however many keys there are."""
    place = F.shiftright("key", bits - BITMAP_BITS).alias("place")
    set_bit = F.expr("shiftleft(1L, cast(place & 63 as int))")
    with shuffles_freed(keys.sparkSession):
        found = keys.select(place).groupBy(F.shiftright("place", 6).alias("word")).agg(F.bit_or(set_bit).alias("bits")).toArrow()
    bitmap = np.zeros(1 << BITMAP_BITS - 6, np.uint64)
    bitmap[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return bitmap


def frequent_phrases(texts: DataFrame, least: int, longest: int) -> DataFrame:
    """``group``, ``phrase`` and ``count`` of all phrases of up to ``longest`` words that come at least ``least`` times.

    ``texts`` has a ``group`` and a binary ``text``, neither null. The empty phrase has the number of a group's words.
    """
    share, broadcast, most_words = SAMPLE_SHARE, texts.sparkSession.sparkContext.broadcast, WORDS_PER_BLOCK
    blocks = stored(texts.mapInArrow(lambda batches: _blocks(batches, most_words), "size long, words binary, names binary, of_group binary, groups array<string>"), "word-blocks")
    # Some dozens of values for each word, so that few phrases share one.
    bits = min(63, max(32, (blocks.agg(F.sum("size")).first()[0] or 0).bit_length() + 5))

    def frequent_keys(counts: Callable, at_least: int) -> np.ndarray:
        found = blocks.mapInArrow(counts, "key long, count long").groupBy("key").agg(F.sum("count").alias("n"))
        return _bitmap(found.filter(F.col("n") >= at_least), bits)

    with few_large_rows(texts.sparkSession):
        proposed = broadcast(frequent_keys(_key_counts(longest - 1, bits, share), max(1, int(CAUTION * share * least))))
        earlier, frequent = None, np.zeros_like(proposed.value)
        while True:
            found = frequent_keys(_key_counts(longest, bits, 1.0, proposed, earlier), least)
            frequent |= found
            if not (found & ~proposed.value).any():
                break
            earlier, proposed = proposed, broadcast(proposed.value | found)
        counted = blocks.mapInArrow(_exact_counts(longest, broadcast(frequent)), "group string, phrase string, count long")
        counted = counted.groupBy("group", "phrase").agg(F.sum("count").alias("count"))
        return stored(counted.filter((F.col("count") >= least) | (F.col("phrase") == "")), "frequent-phrases")


def _first_rows(rows: DataFrame, group: str, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows of each group with their ``rank``. Parts of a group drop what can't be among them first."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    while parts > 1:
        part = F.pmod(F.xxhash64(*rows.columns), F.lit(parts))
        rank = F.row_number().over(Window.partitionBy(group, part).orderBy(*order))
        rows = rows.withColumn("rank", rank).filter(F.col("rank") <= n).drop("rank")
        parts //= 64
    rank = F.row_number().over(Window.partitionBy(group).orderBy(*order))
    return rows.withColumn("rank", rank).filter(F.col("rank") <= n)


def collocations(documents: DataFrame, group: str = "lang", text: str = "text", least: int = 30, longest: int = 4,
                 share_of_longer: int = 80, most: int = 2000) -> DataFrame:
    """The best phrases of two to ``longest`` words in each group of documents.

    A-Z are lower-cased. A phrase with ``a`` occurrences, at least ``least``, is
    cut in two where that gives the lowest score 2,000,000 a / (l + r), rounded
    down; its parts occur ``l`` and ``r`` times. Phrases that stand in a longer
    one at least ``share_of_longer`` percent of the time give way to it. Returns
    ``group``'s column, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words
    of the group) and ``score`` for the first ``most`` phrases of each group; of
    equal scores the more frequent phrase comes first, then the lesser in byte
    order. A null text is an empty one, and a null group is ``und``. Repeated
    rows count each time. An empty table gives no rows.
    """
    texts = documents.select(F.coalesce(F.col(group).cast("string"), F.lit("und")).alias("group"),
                             F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    found = frequent_phrases(texts, least, longest)
    phrases = found.filter(F.col("phrase") != "")
    size = F.size(F.split("phrase", " "))
    candidates = phrases.withColumn("words", size).filter("words > 1").withColumnRenamed("count", "a")

    inside = F.expr("""flatten(transform(sequence(2, words - 1), n -> transform(sequence(0, words - n),
        i -> array_join(slice(split(phrase, ' '), i + 1, n), ' '))))""")
    longer = candidates.filter("words > 2").select("group", F.explode(inside).alias("phrase"), "a")
    longer = longer.groupBy("group", "phrase").agg(F.max("a").alias("longer"))
    # Decimals, as products can pass 64 bits.
    whole = "cast({} as decimal(20, 0))".format
    own = candidates.join(longer, ["group", "phrase"], "left").filter(
        f"longer is null or 100 * {whole('longer')} < {int(share_of_longer)} * {whole('a')}")

    cuts = own.select("group", "phrase", "a", F.explode(F.expr("sequence(1, words - 1)")).alias("cut"), "words").select(
        "group", "phrase", "a", "cut", F.expr("substring_index(phrase, ' ', cut)").alias("head"),
        F.expr("substring_index(phrase, ' ', cut - words)").alias("tail"))
    cuts = cuts.join(phrases.select("group", F.col("phrase").alias("head"), F.col("count").alias("l")), ["group", "head"])
    cuts = cuts.join(phrases.select("group", F.col("phrase").alias("tail"), F.col("count").alias("r")), ["group", "tail"])
    score = F.expr(f"2000000 * {whole('a')} div ({whole('l')} + {whole('r')})").alias("score")
    scored = cuts.groupBy("group", "phrase", "a").agg(F.min(F.struct(score, "cut", "l", "r")).alias("c"))
    scored = scored.select("group", "phrase", "a", "c.l", "c.r", "c.score")
    best = _first_rows(scored, "group", [F.desc("score"), F.desc("a"), F.asc("phrase")], most)
    totals = found.filter(F.col("phrase") == "").select("group", F.col("count").alias("n"))
    return best.join(totals, "group").select(F.col("group").alias(group), "rank", "phrase", "a", "l", "r", "n", "score")
