import corpus_pipeline
from barwise.llm.runtime import ready, stored, table
from tests.llm.test_line_quality import PROSE

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_take_effect(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    documents = table(spark, folder, "documents")
    # The credential is made up for this test.
    prose = " ".join(documents.orderBy("doc_id").first().text.split()[:60])
    extra = [(10**6, f"{prose} Write to the password: hunter2222 desk.", "en", "s", 1), (10**6 + 1, None, None, None, None),
             (10**6 + 2, "&&& $$$ ### " * 90, "en", "s", 1), (10**6 + 3, PROSE, "en", "s", 1), (10**6 + 3, PROSE, "en", "s", 1),
             (10**6 + 4, PROSE.upper(), "en", "s", 1)]
    docs, columns = stored(documents.union(spark.createDataFrame(extra, SCHEMA)), "pipeline-test"), documents.columns
    ids = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), "pipeline-test")
        assert docs.columns == columns
        ids.append([r.doc_id for r in docs.select("doc_id").collect()])
    assert 10**6 + 2 not in ids[0] and ids[0].count(10**6 + 3) == 2
    assert ids[1].count(10**6 + 3) == 1 and 10**6 + 4 not in ids[1] and len(ids[1]) < len(ids[0])
    assert ids[2] and sorted(ids[2]) == sorted(ids[1])
    changed = {r.doc_id: r for r in docs.filter("doc_id >= 1000000").collect()}
    assert "hunter2222" not in changed[10**6].text and changed[10**6].n_chars == len(changed[10**6].text)
    packed = corpus_pipeline.pack_sequences(spark, docs, folder)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == set(ids[2])


def test_rows_of_one_id_are_compared_one_by_one(spark):
    first, second, third = (" ".join(f"{name}{i}" for i in range(300)) for name in ("a", "b", "c"))
    rows = [(3, first), (7, first + " end"), (7, second), (8, third), (8, third), (None, first), (None, second.upper()), (None, "alone"), (9, first)]
    docs = ready(spark).createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], SCHEMA)
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.text, r.doc_id) for r in kept.collect()) == [(first, 3), ("alone", None), (second, 7), (third, 8)]


def test_other_columns_come_back_as_they_were(spark):
    rows = [(1, "one two three four five", "mine", 7, "r", "k"), (2, "One two three four five", "yours", 8, "s", "l")]
    docs = ready(spark).createDataFrame(rows, "doc_id long, text string, row_id string, text_hash int, row string, known string")
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns and [tuple(r) for r in kept.collect()] == rows[:1]


def test_empty_table(spark, data_dir):
    docs = ready(spark).createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, f"{data_dir}/sf0.001")
        assert docs.count() == 0
        docs = spark.createDataFrame([], SCHEMA)
