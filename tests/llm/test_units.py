from array import array

import pytest
from tokenizers import Tokenizer

from barwise.llm import units
from barwise.llm.runtime import ready, tokenizer_file
from tests.llm.test_byte_bpe import ODD_TEXTS, ranks_path


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_the_file_s_own_library(spark, ranks_path, name):
    path = tokenizer_file(name)
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    texts = [*ODD_TEXTS, " " * 300_000 + "x", "漢字" * 50_000]
    df = ready(spark).createDataFrame([(t,) for t in texts], "text string")
    rows = df.select("text", units.file_token_ids("text", path, last_id=2).alias("ids")).collect()
    for row in rows:
        assert list(array("I", row.ids)) == library.encode(row.text or "", add_special_tokens=False).ids + [2]
