import random
import re
from collections import Counter

import numpy as np
import pytest

from barwise.llm import phrases
from barwise.llm.runtime import ready

SCHEMA = "lang string, text string, rank string"


def plain_collocations(rows, least, most, longest=4):
    """The definition, phrase by phrase."""
    counts, totals = {}, Counter()
    for lang, text, _ in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for n in range(1, longest + 1):
                counts.setdefault(lang, Counter()).update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    result = []
    for lang, of_lang in counts.items():
        candidates = {p: a for p, a in of_lang.items() if len(p) > 1 and a >= least}
        scored = []
        for phrase, a in candidates.items():
            n = len(phrase)
            if any(len(q) > n and 100 * b >= 80 * a and phrase in [q[i : i + n] for i in range(len(q) - n + 1)] for q, b in candidates.items()):
                continue
            cuts = [(2000000 * a // (of_lang[phrase[:k]] + of_lang[phrase[k:]]), k) for k in range(1, n)]
            score, k = min(cuts)
            scored.append((-score, -a, " ".join(phrase).encode(), of_lang[phrase[:k]], of_lang[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:most], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(result)


def _rows():
    rng = random.Random(5)
    words = ["a", "B", "c", "dé", "e\xa0f", "Éa", "\x1f", "zz", "\U0001f600", "￮"]
    rows = []
    for i in range(150):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ". ", "\n", ",", " ", " "]) for _ in range(rng.randrange(60)))
        rows.append((rng.choice(["en", "de", None, "und"]), text + " the very same passage again" * (i % 3), None))
    return [*rows, *rows[:20], ("en", None, "x"), ("en", "", "x"), (None, "A b " * 400, "x"), ("fr", "alone", "x")]


@pytest.mark.parametrize("share", [0.0, 0.1, 1.0])
def test_equals_the_definition_whatever_the_sample_proposes(spark, monkeypatch, share):
    monkeypatch.setattr(phrases, "SAMPLE_SHARE", share)
    monkeypatch.setattr(phrases, "WORDS_PER_BLOCK", 500)
    monkeypatch.setattr(phrases, "BYTES_PER_SLICE", 64)
    monkeypatch.setattr(phrases, "STRETCH", 16)
    # A sample that proposes nothing leaves all to the border.
    monkeypatch.setattr(phrases, "CAUTION", 1.0 if share else 10**9)
    rows = _rows()
    found = phrases.collocations(ready(spark).createDataFrame(rows, SCHEMA).repartition(3), least=12, most=15)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    got = sorted(map(tuple, found.collect()))
    assert got == plain_collocations(rows, 12, 15) and len(got) > 30


def test_only_parts_that_are_proposed_open_a_border():
    # a b c. a b
    words, keys = np.array([1, 2, 3, 0, 1, 2, 0]), np.arange(1, 5, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    nothing, all_words = np.zeros((2, 1 << phrases.BITMAP_BITS - 6), np.uint64)
    place = keys >> phrases._PLACE
    np.bitwise_or.at(all_words, place >> np.uint64(6), np.uint64(1) << (place & np.uint64(63)))

    def begins(*args):
        return [found.tolist() for found, _ in phrases.candidates(words, keys, 3, *args)]

    assert begins() == [[0, 1, 2, 4, 5], [0, 1, 4], [0]]
    assert begins(nothing) == [[0, 1, 2, 4, 5], [], []]
    assert begins(all_words) == [[0, 1, 2, 4, 5], [0, 1, 4], []]
    assert begins(all_words, nothing) == [[], [0, 1, 4], []]


def test_a_phrase_that_shares_a_place_with_a_proposed_one_still_opens_its_border():
    # a b c, where "a" was not proposed earlier, but something else in the place of "a b" was.
    words, keys = np.array([1, 2, 3, 0]), np.arange(1, 5, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    (_, one), (_, two), _ = phrases.candidates(words, keys, 3)

    def bitmap(*found):
        bits, place = np.zeros(1 << phrases.BITMAP_BITS - 6, np.uint64), np.array(found) >> phrases._PLACE
        np.bitwise_or.at(bits, place >> np.uint64(6), np.uint64(1) << (place & np.uint64(63)))
        return bits

    earlier, proposed = bitmap(*one[1:], *two), bitmap(*one, *two)
    assert [begins.tolist() for begins, _ in phrases.candidates(words, keys, 3, proposed, earlier)] == [[], [0], [0]]


def test_empty_table(spark):
    assert phrases.collocations(ready(spark).createDataFrame([], SCHEMA)).count() == 0
