import random

import numpy as np
import pytest
import xxhash

from barwise.llm import graph, simhash
from barwise.llm.runtime import ready


def brute_components(ids, prints, linked):
    least = dict(zip(ids, ids))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(ids):
            for j, b in enumerate(ids):
                if least[b] < least[a] and linked(prints[i], prints[j]):
                    least[a], changed = least[b], True
    return least


def test_fingerprint_follows_its_definition():
    words = "the quick brown fox jumps over the lazy dog the quick brown fox".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(len(words) - 3)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint("The QUICK  brown\nfox jumps over the lazy dog\tthe quick brown fox ", 4) == expected
    assert simhash.fingerprint(" \n", 4) == 0
    assert simhash.fingerprint("One two", 4) == xxhash.xxh64_intdigest("one two", 42)


@pytest.mark.parametrize("most_rows", [7, 20_000])
def test_links_equal_brute_force(spark, monkeypatch, most_rows):
    monkeypatch.setattr(simhash, "LARGEST_GROUP", most_rows)
    rng = random.Random(3)
    prints = {rng.getrandbits(64) for _ in range(60)}
    for seed in list(prints)[:12]:
        for _ in range(15):
            seed ^= sum(1 << b for b in rng.sample(range(64), rng.randint(0, 6)))
            prints.add(seed)
    ids, prints = list(range(len(prints))), sorted(prints)
    rng.shuffle(prints)
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    df = ready(spark).createDataFrame(list(zip(ids, signed)), "node long, fingerprint long")
    found = {r.node: r.component for r in graph.connected_components(simhash.linked_sets(df, 4), "a", "b").collect()}
    expected = brute_components(ids, prints, lambda a, b: (a ^ b).bit_count() <= 4)
    assert {i: found.get(i, i) for i in ids} == expected


def test_chains_and_stars_reach_their_least_node(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(500 + i, 400) for i in range(50)]
    df = ready(spark).createDataFrame(chain + star + [(7, 7), (None, 3), (1, None)], "a long, b long")
    found = {r.node: r.component for r in graph.connected_components(df, "a", "b").collect()}
    assert found == {i: 100 for i in range(101, 161)} | {500 + i: 400 for i in range(50)}


def test_odd_documents(spark):
    long_text = " ".join(f"w{i}" for i in range(5000))
    docs = [(5, long_text, "x"), (3, long_text + " more", None), (9, None, "x"), (8, "", "x"), (8, "", "x"),
            (None, "", "x"), (1, "some other words that stand alone", "x")]
    df = ready(spark).createDataFrame(docs, "doc_id long, text string, fingerprint string")
    rows = simhash.near_duplicates(df, 4, 4).collect()
    assert sorted((r.doc_id or -1, r.component_id) for r in rows) == [(-1, 8), (1, 1), (3, 3), (5, 3), (8, 8), (8, 8), (9, 8)]
    assert simhash.near_duplicates(df.limit(0), 4, 4).count() == 0
