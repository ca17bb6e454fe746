"""Words of a text and the ids that tokenizer files give it.

Byte-level BPE splits a text into pieces before it merges bytes, and a piece
never continues from a visible character into white space. A text can hence
be cut before each run of white space, and every part (a word with the white
space before it) encoded by itself. Most words come again, so an encoder that
remembers their ids has only new ones to work on.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# Unicode white space as the split patterns of byte-level tokenizers see it.
WHITE_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_WORD = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+")

# Split pattern published with the files of ranks.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def words(text: str) -> list[str]:
    """``text`` cut before each run of white space; the ids of the parts, joined, are those of the text."""
    return _WORD.findall(text)


def _file_ranks(path: str) -> dict[bytes, int] | None:
    """Token bytes to id of a byte-level BPE file, or None if its merges don't go in the order of the ids."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    vocabulary, merges = content["model"]["vocab"], content["model"]["merges"]
    plain = content["normalizer"] is None and content["pre_tokenizer"] == {
        "type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}
    if not plain or any(vocabulary["".join(pair)] != 256 + i for i, pair in enumerate(merges)):
        return None
    # Such files write visible Latin-1 bytes as themselves and the others as characters from 256 on.
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    special = {token["content"] for token in content["added_tokens"]}
    return {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items() if token not in special}


@lru_cache(maxsize=2)
def file_encoder(path: str) -> Callable[[str], bytes]:
    """Text encoder of a ``tokenizer.json`` file; strings of special tokens are ordinary text.

    A byte-level file whose merges go in the order of its ids means the same
    to both tokenizer libraries, and the one that reads ranks is several times
    faster. Other files go to the library they are made for.
    """
    ranks = _file_ranks(path)
    if ranks:
        encode = tiktoken.Encoding(path, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        return lambda text: array("I", encode(text)).tobytes()
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return lambda text: array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


def file_token_ids(text: str | Column, path: str, last_id: int | None = None) -> Column:
    """Packed little-endian uint32 ids of each text (null: empty) by a tokenizer file, with ``last_id`` appended."""
    last = b"" if last_id is None else array("I", [last_id]).tobytes()

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        encode_text = file_encoder(path)
        return pa.array([encode_text(t or "") + last for t in texts.to_pylist()], pa.binary())

    return encode(text)
