import glob

import zstandard as zstd

from barwise.llm import warc
from barwise.llm.runtime import ready, scratch_path

PAGES = [
    (1, "http://a/1", "<p>same</p>", "x"), (4, "http://a/4", "<p>same</p>", "x"), (2, None, "<p>same</p>", None),
    (5, "http://a/ 5\r\nX: y", "", "x"), (6, "http://a/6", None, "x"), (-7, "http://ä/7", "long é " * 40_000, "x"),
    (8, "http://a/8", "<p>twice</p>\r\n\r\nP*M\x18", "x"), (8, "http://a/8", "<p>twice</p>\r\n\r\nP*M\x18", "x"),
    (None, "http://a/n", "<p>nameless</p>", "x"),
]


def test_archives_give_back_every_page(spark):
    df = ready(spark).createDataFrame(PAGES, "page_id long, url string, html string, digest string")
    path = scratch_path(spark, "warc-test")
    warc.write_archives(df, path)
    rows = warc.read_archives(spark, path).collect()
    assert len(rows) == len(PAGES)
    by_id = {r.page_id: r for r in rows}
    assert {r.page_id for r in rows if r.record_type == "revisit"} == {1, 2, 5}
    assert (by_id[1].refers_to, by_id[2].refers_to, by_id[5].refers_to) == (4, 4, 6)
    for page_id, url, html, _ in PAGES:
        payload = (html or "").encode()
        row = by_id[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), warc.payload_digest(payload))
        assert row.payload is None if row.record_type == "revisit" else bytes(row.payload) == payload
    assert by_id[5].url == "http://a/%205%0D%0AX:%20y" and by_id[2].url is None


def test_files_are_ordinary_zstandard(spark):
    df = ready(spark).createDataFrame([(i, f"http://a/{i}", f"<p>{i}</p>" * 50) for i in range(300)], "page_id long, url string, html string")
    path = scratch_path(spark, "warc-test")
    warc.write_archives(df, path)
    content = open(glob.glob(f"{path.removeprefix('file:')}/part-*")[0], "rb").read()
    size = int.from_bytes(content[4:8], "little")
    known = zstd.ZstdDecompressor(dict_data=zstd.ZstdCompressionDict(content[8 : 8 + size]))
    text = known.stream_reader(content[8 + size :], read_across_frames=True).read()
    assert text.count(b"WARC/1.1\r\n") == 300


def test_small_contents_are_not_revisited_on_request(spark):
    df = ready(spark).createDataFrame(PAGES, "page_id long, url string, html string, digest string")
    path = scratch_path(spark, "warc-test")
    warc.write_archives(df, path, revisit_from=1)
    assert {r.page_id for r in warc.read_archives(spark, path).filter("record_type = 'revisit'").collect()} == {1, 2}


def test_empty_table(spark):
    path = scratch_path(spark, "warc-test")
    warc.write_archives(ready(spark).createDataFrame([], "page_id long, url string, html string"), path)
    assert warc.read_archives(spark, path).count() == 0
