"""The operators applied to the landed tables: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwise.llm import byte_bpe, embedding_dedup, first_fit, katz, line_quality, nearest, packing, phrases, secrets, simhash, token_files, units, warc
from barwise.llm.runtime import scratch_path, stored, table, tokenizer_file


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document and decode its ids again; digests of the ids and of the decoded bytes."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = table(spark, data_dir, "documents").select("doc_id", byte_bpe.token_ids("text", ranks).alias("ids"))
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decoded_bytes("ids", ranks), 256).alias("decoded_sha256"),
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' ids to token files and list what the files hold, in the order of the files."""
    ids = units.file_token_ids("text", tokenizer_file("byte_bpe_50k.json"), last_id=2)
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(table(spark, data_dir, "documents").select("doc_id", ids.alias("ids")), path)
    n_tokens = (F.octet_length("ids") / 4).cast("long").alias("n_tokens")
    found = token_files.read_token_files(spark, path)
    found = stored(found.select("doc_id", "file", "start_in_file", n_tokens, F.crc32("ids").alias("ids_crc32")), "listing")
    # One row per file, each of which holds millions of ids.
    sizes = found.groupBy("file").agg(F.sum("n_tokens").alias("ids_in_file"))
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("file", F.coalesce(F.sum("ids_in_file").over(earlier), F.lit(0)).alias("before"))
    located = found.join(F.broadcast(before), "file")
    return located.select("doc_id", (F.col("before") + F.col("start_in_file")).alias("start"), "n_tokens", "ids_crc32")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document: four-word shingles, at most four bits apart."""
    found = simhash.near_duplicates(table(spark, data_dir, "documents"), shingle_words=4, max_bits=4)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page and list the records that the archives hold."""
    path = scratch_path(spark, "archives")
    warc.write_archives(table(spark, data_dir, "pages"), path)
    return warc.read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def _span_list(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts of the base kinds, a digest of their spans, and all spans."""
    found = table(spark, data_dir, "documents").select("doc_id", secrets.secret_spans("text").alias("found"))
    base = ("assign", "access", "hex")

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    of_base = _span_list(F.filter("found", lambda s: s["kind"].isin(*base)))
    return found.select("doc_id", *map(count, base), F.sha2(of_base, 256).alias("base_sha256"), _span_list(F.col("found")).alias("spans"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate links and components of all embeddings, within their labels, at a cosine of 0.98."""
    return embedding_dedup.near_duplicate_vectors(table(spark, data_dir, "embeddings"), least_cosine=0.98)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = table(spark, data_dir, "embeddings")
    return nearest.nearest_neighbours(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens: the place of every piece."""
    ids = units.file_token_ids("text", tokenizer_file("byte_bpe_50k.json"), last_id=0)
    documents = table(spark, data_dir, "documents").select("doc_id", ids.alias("ids"))
    pieces = documents.select("doc_id", F.explode(packing.cut("ids", 2048)).alias("p"))
    pieces = pieces.select("doc_id", "p.piece", "p.start", "p.length", F.crc32("p.ids").alias("ids_crc32"))
    return packing.pack(pieces, capacity=2048)


def documents_without_padding(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of 2048 tokens or a smaller power of two: the place of every piece."""
    ids = units.file_token_ids("text", tokenizer_file("byte_bpe_50k.json"), last_id=1)
    pieces = first_fit.pack_documents(table(spark, data_dir, "documents").select("doc_id", ids.alias("ids")), capacity=2048)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def collocated_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return phrases.collocations(table(spark, data_dir, "documents"))


def _fold(column: str = "doc_id") -> Column:
    return F.crc32(F.col(column).cast("string")) % 5


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labelled ones."""
    documents = table(spark, data_dir, "documents")
    field = line_quality.train(documents, table(spark, data_dir, "labels").filter(_fold() != 0))
    score = documents.select("doc_id", (_fold() == 0).alias("held_out"), line_quality.quality("text", field).alias("score"))
    return score.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document under a model learned from four fifths of them."""
    fold = _fold()
    documents = table(spark, data_dir, "documents").select("doc_id", "text", (fold != 1).alias("training"))
    scores = katz.score_documents(documents, training="training")
    return scores.select("doc_id", (fold == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
