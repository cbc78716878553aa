"""From raw documents to token ids: the training-data pipeline.

Each stage takes the documents that its predecessor kept.  Between stages they
are written as Parquet and read again, so a lost executor costs at most the
stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import bpe, language, mixing, quality, queries, simhash
from tidemark.session import scratch_path

#: Shares of all tokens after the quality stage.
TARGETS = {"standard": 0.97, "toxic": 0.03}


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that can be told; those without a letter go."""
    languages, prototypes = language.learn_prototypes(docs.where(~queries.held_out()))
    found = language.language_column(F.col("text"), languages, prototypes)
    return docs.where(found["lang"] != language.UNDETERMINED)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose quality score reaches the threshold."""
    model = queries.quality_model(spark, docs, queries.read(spark, sf_dir, "labels"))
    return docs.where(quality.quality_column(F.col("text"), model) >= queries.GOOD_QUALITY)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.drop_near_duplicates(spark, docs, width=4, radius=4)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that domains reach their target shares."""
    labels = queries.read(spark, sf_dir, "labels")
    return mixing.mix_documents(spark, docs, queries.domains(labels), TARGETS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document left."""
    encoded = bpe.encode_documents(docs, queries.tokenizer_file("word_bpe_49k.json"))
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("near duplicates", drop_near_duplicates),
    ("mixture", mix_domains),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"stage-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
