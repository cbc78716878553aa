"""The text jobs over a folder of Parquet tables.

Tables: ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic), ``conversations`` (conv_id, turn, role, text) and
``embeddings`` (vec_id, embedding).  Tokenizer files are looked up in the
folder that the environment variable TOKENIZER_DIR names, unless given.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import bpe, chat, clusters, language, licenses, mixing, neighbours, packing, quality, simhash, token_counts
from tidemark.session import scratch_path

TOKEN_LIMIT = 4096
GOOD_QUALITY = 0.3
DOMAIN_TARGETS = {"standard": 0.95, "low quality": 0.02, "toxic": 0.03}


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """A fixed fifth of all documents, by their id, that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def domains(labels: DataFrame) -> DataFrame:
    """The domain of each labelled document: toxic, low quality or standard."""
    return labels.select("doc_id", F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "low quality")
                         .when(F.col("quality") == 1, "standard").alias("domain"))


def chat_examples(spark: SparkSession, root: str) -> DataFrame:
    """Rendered training texts of all conversations that no longer one contains."""
    return chat.render_conversations(read(spark, root, "conversations"))


def document_token_counts(spark: SparkSession, root: str, tokenizer_dir: str | None = None, cache_path: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4096 tokens.

    Give ``cache_path`` to keep the counts for the next run; the default is a new cache.
    """
    counts = token_counts.count_tokens(
        spark, read(spark, root, "documents"), tokenizer_file("piece_bpe_32k.model", tokenizer_dir),
        cache_path or scratch_path(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def token_digests(encoded: DataFrame) -> DataFrame:
    """Length of the ids and digests of ids and decoded text, to compare encodings between runs."""
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def encoded_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded and decoded again, as digests."""
    return token_digests(bpe.encode_documents(read(spark, root, "documents"), tokenizer_file("word_bpe_49k.json", tokenizer_dir)))


def document_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Domain probabilities, rate and copies per document for the target shares of tokens."""
    docs, labels = read(spark, root, "documents"), read(spark, root, "labels")
    rates = mixing.mixing_rates(spark, docs, domains(labels), DOMAIN_TARGETS)
    named = {f"p{k}": f"p_{name.replace(' ', '_')}" for k, name in enumerate(DOMAIN_TARGETS)}
    return (docs.select("doc_id", mixing.row_key().alias("row")).join(rates.drop("n_rows").withColumnsRenamed(named), "row", "left")
            .withColumns({"n_tokens": F.coalesce("n_tokens", F.lit(0)), "rate": F.coalesce("rate", F.lit(1.0)), "copies": F.coalesce("copies", F.lit(1))})
            .drop("row"))


def quality_model(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> quality.QualityModel | None:
    return quality.fit_quality(spark, docs.where(~held_out()), labels.where(~held_out()))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document and whether it reaches the threshold for good text."""
    docs = read(spark, root, "documents")
    model = quality_model(spark, docs, read(spark, root, "labels"))
    return (docs.select("doc_id", held_out().alias("held_out"), quality.quality_column(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD_QUALITY).cast("int")))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(spark, read(spark, root, "documents"), width=4, radius=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document."""
    docs = read(spark, root, "documents")
    languages, prototypes = language.learn_prototypes(docs.where(~held_out()))
    found = docs.select("doc_id", held_out().alias("held_out"), language.language_column(F.col("text"), languages, prototypes).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licences named in the documents."""
    return licenses.scan_licenses(read(spark, root, "documents"))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = read(spark, root, "embeddings")
    return neighbours.nearest_neighbours(spark, vectors, vectors.where("vec_id % 100 = 0"), k=10)


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Cluster and squared distance of every vector, with a digest of its centroid."""
    found = clusters.cluster_vectors(spark, read(spark, root, "embeddings"), clusters=40, rounds=5, seed=2)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))


def packed_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every document's tokens lie in training windows of up to 4096 tokens, with a checksum of each piece."""
    pieces = packing.pack_documents(read(spark, root, "documents"), tokenizer_file("word_bpe_49k.json", tokenizer_dir), end_id=2)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "window", "step_id")
