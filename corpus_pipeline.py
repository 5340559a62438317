"""Prepare a corpus for training: from raw documents to token ids, one written table per stage.

Each stage takes the session, the documents its predecessor kept and the folder of corpus tables.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.llm import bpe, jobs, language, mixing, shingle_join, suffix_dedup
from cellar.session import run_folder
from cellar.sources.tables import table_path

#: Share of the remaining words that the mixture takes; no document is taken twice.
MIX_SHARE = 0.9

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _own_name(docs: DataFrame, name: str) -> str:
    """A column name that ``docs`` doesn't have."""
    while name.lower() in map(str.lower, docs.columns):
        name = f"_{name}"
    return name


def by_unique_id(stage: Stage) -> Stage:
    """Let a stage that tells documents apart by ``doc_id`` take tables in which ids are repeated or missing.

    Every row is a document of its own then.  The stage sees numbers in the order of the ids, nulls last, and its result has the ids again.
    """
    @wraps(stage)
    def numbered(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        if docs.groupBy("doc_id").count().filter("count > 1 OR doc_id IS NULL").isEmpty():
            return stage(spark, docs, sf_dir)
        path = f"{run_folder(spark, 'numbered')}/documents"
        # Random numbers spread the copies of one row over tasks.
        rows = docs.orderBy(F.asc_nulls_last("doc_id"), F.xxhash64("text"), F.rand(0))
        given = _own_name(docs, "given_id")
        rows.withColumn(given, F.col("doc_id")).withColumn("doc_id", F.monotonically_increasing_id()).write.parquet(path)
        return stage(spark, spark.read.parquet(path), sf_dir).withColumn("doc_id", F.col(given)).select(docs.columns)
    return numbered


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language can be told, and fill in missing languages.

    If no document has a usable label, there is nothing to learn from: those with letters stay, and their languages stay missing.
    """
    model = language.fit_on(docs.select("doc_id", "text", "lang"), F.lit(True))
    if model is None:
        return docs.filter(language.has_letters(F.col("text")))
    found = docs.withColumn(_own_name(docs, "found"), language.predicted_language(docs, model))
    told = found[found.columns[-1]]["lang"]
    return found.filter(told != language.UNKNOWN).withColumn("lang", F.coalesce("lang", told)).select(docs.columns)


@by_unique_id
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of similar ones.

    This leaves one row of a document that the table repeats.  Different texts with the same id are different documents, and both stay.
    So do documents without an id, unless they are similar to another one.
    """
    kept = shingle_join.similar_texts(docs).filter("doc_id = component_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")


@by_unique_id
def drop_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut strings of 200 bytes or more that occur elsewhere out of the texts."""
    name = _own_name(docs, "found")
    kept = F.col(name)["kept_text"]
    return suffix_dedup.with_repeats_removed(docs, name).withColumns({"text": kept, "n_chars": F.length(kept).cast("bigint")}).select(docs.columns)


@by_unique_id
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Choose documents so that domains, languages and sources come close to their weights."""
    return mixing.mix(docs, jobs.mix_levels(), jobs.MIX_WEIGHTS, budget_share=MIX_SHARE, max_epochs=1, name=_own_name(docs, "copies")).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts, and digest what the ids decode to."""
    tokenizer = jobs.load_vocabulary(spark)
    tokens = docs.select("doc_id", "lang", "source", bpe.round_trip(F.col("text"), tokenizer).alias("t"))
    return tokens.select("doc_id", "lang", "source", "t.ids", F.sha2(F.col("t.decoded").cast("binary"), 256).alias("decoded_sha256"),
                         (F.length("t.ids") / 4).cast("bigint").alias("n_tokens"))


STAGES = [
    ("language identification", identify_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("repeated-string removal", drop_repeated_strings),
    ("source mixing", mix_sources),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's result."""
    root, docs = run_folder(spark, "corpus"), spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
