from array import array

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barwise.llm import token_files
from barwise.llm.huffman import Codebook, code_lengths
from barwise.llm.runtime import ready, scratch_path


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(0, 10**6), min_size=1, max_size=60))
def test_lengths_fill_the_code_space_and_keep_the_bound(counts):
    counts = np.array(counts)
    lengths = code_lengths(counts, 7)
    used = lengths[counts > 0].astype(float)
    assert (lengths[counts == 0] == 0).all() and used.max(initial=1) <= 7
    if len(used) > 1:
        assert (0.5**used).sum() == 1.0


def test_lengths_are_optimal_when_the_bound_does_not_bind():
    # Hand-built Huffman tree of these weights: total cost 224.
    counts = np.array([45, 13, 12, 16, 9, 5])
    assert (code_lengths(counts, 16) * counts).sum() == 224


@pytest.mark.parametrize("n", [0, 1, 2, 127, 128, 129, 5000])
@pytest.mark.parametrize("symbols", [1, 2, 40000])
def test_bit_stream_round_trip(n, symbols):
    rng = np.random.default_rng(n)
    ids = np.minimum(rng.geometric(0.001, n) - 1, symbols - 1)
    book = Codebook(code_lengths(np.bincount(ids, minlength=symbols) + 1, 20))
    bits, stretches = book.pack(ids)
    assert (book.unpack(bits, stretches, n) == ids).all()


def test_files_give_back_every_document_in_order(spark):
    rng = np.random.default_rng(1)
    docs = [(i, array("I", rng.integers(0, 300, i % 50).tolist()).tobytes(), "extra") for i in range(400)]
    docs += [(None, b"", "x"), (None, array("I", [50256]).tobytes(), None), (7, None, "x"), (7, docs[7][1], "x")]
    df = ready(spark).createDataFrame(docs, "doc_id long, ids binary, file string")
    path = scratch_path(spark, "token-test")
    token_files.write_token_files(df, path, ids_per_file=2000)
    rows = token_files.read_token_files(spark, path).orderBy("file", "start_in_file", "doc_id").collect()
    assert sorted((r.doc_id or -1, bytes(r.ids)) for r in rows) == sorted((d[0] or -1, d[1] or b"") for d in docs)
    assert len({r.file for r in rows}) > 3
    named = [r.doc_id for r in rows if r.doc_id is not None]
    assert named == sorted(named)
    for before, after in zip(rows, rows[1:]):
        if before.file == after.file:
            assert after.start_in_file == before.start_in_file + len(before.ids) // 4


def test_empty_table(spark):
    path = scratch_path(spark, "token-test")
    token_files.write_token_files(ready(spark).createDataFrame([], "doc_id long, ids binary"), path)
    assert token_files.read_token_files(spark, path).count() == 0
