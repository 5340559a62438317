"""Ready jobs over a folder of corpus tables; each takes the session and the folder and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.llm import bpe, language, mixing, quality, records, resampling, sharding, shingle_join, suffix_dedup, topk, vector_dedup
from cellar.sources.tables import table_path

#: Vocabulary file within the folder that TOKENIZER_DIR names.
VOCABULARY = "word_bpe_49k.json"
#: Appended to each document in the record files.
END_ID = 2


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def load_vocabulary(spark: SparkSession):
    """The vocabulary of the jobs, shipped to the workers."""
    return bpe.load_tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    tokenizer = load_vocabulary(spark)
    docs = _table(spark, folder, "documents").select("doc_id", bpe.round_trip(F.col("text"), tokenizer).alias("t"))
    return docs.select("doc_id", "t.ids", "t.decoded").select(
        "doc_id", (F.length("ids") / 4).cast("bigint").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def token_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token records and report each one as read back from the files."""
    index = records.write_records(_table(spark, folder, "documents"), load_vocabulary(spark), END_ID)
    return records.read_records(records.with_starts(index)).select(
        "doc_id", "start", (F.length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def top_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every 50th embedding, the five others with the highest integer inner product."""
    vectors = _table(spark, folder, "embeddings").filter(topk.is_usable(F.col("embedding"))).select(
        F.col("vec_id").alias("id"), "label",
        F.transform("embedding", lambda x: F.floor(256 * x.cast("double")).cast("bigint")).alias("weights"))
    found = topk.top_k(vectors, vectors.filter("id % 50 = 0"), k=5, near=["label"])
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings of one label whose cosine is at least 0.98."""
    vectors = _table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), "label", F.col("embedding").alias("vector"))
    return vector_dedup.near_duplicate_vectors(vectors).withColumnRenamed("id", "vec_id")


#: Weights among siblings; what is not named weighs 1.
MIX_WEIGHTS = {"long": 2.0, "short": 1.0, "long/en": 4.0, "short/en": 4.0, "long/de": 2.0, "long/fr": 2.0}


def mix_levels() -> list:
    """Domain (by length of text), language and source of a document."""
    return [F.when(F.length("text") >= 5000, "long").otherwise("short"), F.col("lang"), F.col("source")]


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Choose documents and their number of epochs so that domains, languages and sources meet their weights."""
    chosen = mixing.mix(_table(spark, folder, "documents"), mix_levels(), MIX_WEIGHTS)
    return chosen.select("doc_id", "lang", "source", "copies")


def _held_out():
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, from a model that never saw a fifth of them."""
    docs = _table(spark, folder, "documents")
    model = language.fit_on(docs.select("doc_id", "text", "lang"), ~_held_out())
    return language.identify(docs.select("doc_id", _held_out().alias("held_out"), "text"), model).drop("text")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones and from confident guesses about the others."""
    return quality.score_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of five-word shingles are at least 80 % alike."""
    return shingle_join.similar_texts(_table(spark, folder, "documents"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur elsewhere."""
    return suffix_dedup.remove_repeats(_table(spark, folder, "documents")).drop("kept_text")


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents by likeness to the benchmark's texts in single words, and draw a tenth of those with 20 words or more."""
    return resampling.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), longest=1, seed=2024)


#: Folders that the documents are dealt to.
SHARDS = 24


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents into shards by their ids and report each one as read back: its size with an 8-byte length, and its place."""
    text = F.coalesce("document.text", F.lit("")).cast("binary")
    return sharding.write_shards(_table(spark, folder, "documents"), SHARDS).select(
        "document.doc_id", (F.octet_length(text) + 8).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"),
        "shard", "slot", "grown_shard")
