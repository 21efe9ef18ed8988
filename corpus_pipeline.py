"""From raw documents to token ids: filter, deduplicate, decontaminate, encode.

Each stage takes (spark, docs, folder), where docs is what the stage before it kept and
folder holds the corpus tables, and returns the documents it keeps with all their
columns. The last stage returns token ids instead. Null and empty texts have no letter
and leave with the language stage. Rows that share an id leave together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthline.llm import byte_bpe, decontamination, language_id, near_duplicates, toxicity
from monthline.llm.tables import written
from monthline.sources.tables import read_table

TOXIC_FROM = 0.7


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose id is not among the rejected ones."""
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are unlikely to be toxic, by a model of the labelled ones."""
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic")
    model = toxicity.fit(docs.select("doc_id", "text").join(labels, "doc_id"))
    return _without(docs, toxicity.find_passages(docs, model).where(F.col("toxicity") >= TOXIC_FROM))


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the corpus names."""
    return _without(docs, language_id.identify(docs, language_id.fit(docs)).where("NOT accepted"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id."""
    return _without(docs, near_duplicates.near_duplicates(docs).where("NOT kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that repeat no benchmark item."""
    return _without(docs, decontamination.leaked_items(docs, read_table(spark, folder, "benchmark")))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's token ids, and the digest of the bytes they decode to."""
    coded = byte_bpe.encode_and_decode(docs, byte_bpe.multilingual_ranks())
    return coded.select("doc_id", F.expr("CAST(length(ids) DIV 4 AS BIGINT)").alias("n_tokens"), "ids",
                        F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_languages),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("token_ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written and read back."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), f"pipeline_{name}")
    return docs
