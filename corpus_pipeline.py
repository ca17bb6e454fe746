"""From raw documents to packed training sequences.

``run`` applies the stages in order. Each is written as Parquet and read back,
so a lost executor repeats only the stage it worked on:

1. quality: documents that the line model rejects go;
2. near_duplicates: one document of each group of near copies stays;
3. secrets: credentials in texts are replaced by their kind;
4. packing: texts become token ids, packed into sequences of 2048.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm import line_quality, packing, secrets, simhash, units
from barwise.llm.runtime import ready, stored, table, tokenizer_file

LEAST_QUALITY = 0.3
SEQUENCE_TOKENS = 2048


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of sufficient quality, as learned from the labelled ones. A null text is judged as an empty one."""
    ready(spark)
    field = line_quality.train(docs, table(spark, sf_dir, "labels"))
    return docs.filter(line_quality.quality("text", field) >= LEAST_QUALITY)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each near-duplicate group: that with the smallest id.

    Rows are compared one by one, also where an id repeats or is missing. A row
    without an id stays only if no row of its group has one; among rows of the
    same id, a hash of the text decides.
    """
    ready(spark)
    # Written once, so that a row keeps its number. All else that is needed stands in one column beside the documents' own.
    known = F.struct(F.monotonically_increasing_id().alias("row"), F.xxhash64("text").alias("text_hash"))
    rows = stored(docs.select(F.struct(*docs.columns).alias("document"), known.alias("known")), "numbered")
    texts = rows.select(F.col("known.row").alias("row"), F.col("document.text").alias("text"))
    found = simhash.near_duplicates(texts, shingle_words=4, max_bits=4, doc_id="row").select(F.col("doc_id").alias("row"), "component_id")
    numbers = rows.select("known.row", "known.text_hash", F.col("document.doc_id").alias("doc_id"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash", "row")).alias("first")
    kept = numbers.join(found, "row").groupBy("component_id").agg(first).select("first.row")
    return rows.join(kept, F.col("known.row") == F.col("row"), "left_semi").select("document.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the credentials in their texts; the number of characters follows the text."""
    ready(spark)
    clean = docs.withColumn("text", secrets.without_secrets("text"))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, id 0 after each, in pieces with their place in a sequence.

    A null or empty text is the id 0 alone.
    """
    ready(spark)
    ids = units.file_token_ids("text", tokenizer_file("byte_bpe_50k.json"), last_id=0)
    pieces = docs.select("doc_id", ids.alias("ids")).select("doc_id", F.explode(packing.cut("ids", SEQUENCE_TOKENS)).alias("p"))
    return packing.pack(pieces.select("doc_id", "p.*"), SEQUENCE_TOKENS)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the ``documents`` of a folder; an empty table goes through them and gives no sequences."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
