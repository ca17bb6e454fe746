import os
from array import array

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barwise.llm import byte_bpe
from barwise.llm.runtime import ready, tokenizer_file

ODD_TEXTS = [
    None, "", " ", "  \n ", "a  b", "a \n b", "a\n  b\t\t c", "x\x85 \xa0  y", "a\x1cb \x1c!", "don't I'LL we've",
    "naïve 漢字かな交じり文 🙂🙂", "1234567 89", "<|endoftext|>", "ab" * 3000, "!?" * 700, "  wide",
]


@pytest.fixture(scope="module")
def ranks_path():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return tokenizer_file("byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def library(ranks_path):
    return tiktoken.Encoding(
        "test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(ranks_path), special_tokens={}
    )


def test_odd_texts_encode_like_the_library_and_decode_to_themselves(spark, ranks_path, library):
    df = ready(spark).createDataFrame(list(enumerate(ODD_TEXTS)), "id int, text string")
    df = df.withColumn("ids", byte_bpe.token_ids("text", ranks_path))
    rows = df.withColumn("back", byte_bpe.decoded_bytes("ids", ranks_path)).collect()
    assert len(rows) == len(ODD_TEXTS)
    for row in rows:
        assert list(array("I", row.ids)) == library.encode_ordinary(row.text or ""), row.text
        assert bytes(row.back).decode() == (row.text or "")


def test_empty_table(spark, ranks_path):
    df = ready(spark).createDataFrame([], "text string").select(byte_bpe.token_ids("text", ranks_path).alias("ids"))
    assert df.filter(F.col("ids").isNotNull()).count() == 0


@settings(max_examples=150, deadline=None)
@given(st.text(alphabet=st.sampled_from("abeinrst  \n\t'!.09é漢\xa0\x1c"), max_size=60))
def test_any_text_encodes_like_the_library(ranks_path, library, text):
    [ids] = byte_bpe.texts_encoder(ranks_path)([text])
    assert list(array("I", ids)) == library.encode_ordinary(text)


def test_memory_that_fills_up_changes_no_ids(ranks_path, library, monkeypatch):
    monkeypatch.setattr(byte_bpe, "REMEMBERED", 20)
    monkeypatch.setattr(byte_bpe, "TEXT_AT_ONCE", 10)
    monkeypatch.setattr(byte_bpe, "BYTES_AT_ONCE", 128)
    byte_bpe.texts_encoder.cache_clear()
    texts = [t or "" for t in ODD_TEXTS] * 2 + ["xqzvk " * 40, "q" * 127, "zq" * 64, "zq" * 65]
    found = [list(array("I", ids)) for ids in byte_bpe.texts_encoder(ranks_path)(texts)]
    assert found == [library.encode_ordinary(t) for t in texts]
