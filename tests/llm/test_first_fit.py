from array import array
from collections import defaultdict

import numpy as np
import pytest

from barwise.llm import first_fit
from barwise.llm.runtime import ready


def plain_first_fit(lengths, capacity):
    rooms, places = [], []
    for length in lengths:
        place = next((i for i, room in enumerate(rooms) if room >= length), len(rooms))
        rooms[place:place + 1] = [(rooms[place] if place < len(rooms) else capacity) - length]
        places.append(place)
    return places


def test_the_tree_finds_the_first_sequence_with_room():
    for seed in range(20):
        rng = np.random.default_rng(seed)
        lengths = rng.integers(0, 65, rng.integers(1, 90)).tolist()
        rooms = first_fit.Rooms(len(lengths), 64)
        assert [rooms.place(length) for length in lengths] == plain_first_fit(lengths, 64)


def test_few_documents_are_cut():
    lengths = np.random.default_rng(1).integers(1, 400, 3000)
    first = first_fit.first_fit_decreasing(lengths, 1024)
    packed = first_fit.without_padding(first, 1024)
    assert sum(map(len, packed)) - len(lengths) <= sum(sum(p[2] for p in s) < 1024 for s in first) + 10


@pytest.mark.parametrize("at_once", [1 << 26, 3000])
def test_every_id_has_one_place_and_nothing_is_padded(spark, monkeypatch, at_once):
    monkeypatch.setattr(first_fit, "BYTES_AT_ONCE", at_once)
    monkeypatch.setattr(first_fit, "DOCUMENTS_PER_GROUP", 100)
    lengths = [0, 1, 64, 65, 128, 1000, 63, 0, *np.random.default_rng(3).integers(0, 90, 400).tolist()]
    docs = [(i, array("I", range(i, i + n)).tobytes(), 7) for i, n in enumerate(lengths)] + [(5, array("I", range(5, 1005)).tobytes(), 7), (None, None, 7)]
    df = ready(spark).createDataFrame(docs, "doc_id long, ids binary, start int").repartition(2)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in first_fit.pack_documents(df, 64).collect():
        pieces[r.doc_id].append((r.start, r.length, r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
        assert list(array("I", r.ids)) == [r.doc_id + r.start + i for i in range(r.length)] if r.length else r.ids == b""
    assert set(pieces) == {None, *range(len(lengths))}
    for i, n in enumerate([*lengths, 0]):
        found = sorted(pieces[i if i < len(lengths) else None])
        covered = [p for start, length, _ in found for p in range(start, start + length)]
        assert sorted(covered) == sorted([*range(n)] * (2 if i == 5 else 1)) and {t for *_, t in found} == {n}
        assert n or found == [(0, 0, 0)]
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64 and end & (end - 1) == 0


def test_empty_table(spark):
    assert first_fit.pack_documents(ready(spark).createDataFrame([], "doc_id long, ids binary"), 64).count() == 0
