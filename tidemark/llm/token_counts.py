"""Token counts behind a cache keyed by content digest and tokenizer version.

The digests of all texts are joined with the cache; only the distinct misses
are encoded, and their counts are appended.  A later run over the same or a
grown corpus encodes what is new.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens long"
SPACE_MARK = "▁"  # how the model writes a space; in a text it means the same
MOST_WORDS = 500_000


class PieceCounter:
    """Counts the tokens of whole texts, encoding each distinct word once.

    The model's pieces hold a space mark at their front only (or are runs of
    marks), so no piece reaches over a word's start, and a text has as many
    tokens as its words with the spaces before them.  A model with other pieces
    is given the whole text.
    """

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = (self.model.id_to_piece(k) for k in range(self.model.get_piece_size()))
        self.by_word = not any(SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in pieces) and self._keeps_text()
        self.counts: dict[str, int] = {}

    def _keeps_text(self) -> bool:
        """Whether the model adds one space in front and changes nothing else."""
        probe = " a  B ﬁ "
        return self.model.decode(self.model.encode(probe)) == probe and (
            self.model.encode("a a", out_type=str) == self.model.encode("a", out_type=str) * 2)

    def _words(self, text: str) -> list[str]:
        words = text.split(" ")
        if "" in words:  # keep repeated spaces with the word that follows
            words = [w[1:] for w in re.findall(" +[^ ]*", " " + text)]
        return words

    def count(self, texts: list[str]) -> list[int]:
        if not self.by_word:
            return [len(ids) for ids in self.model.encode(texts, num_threads=1)]
        split = [self._words(t) if t else [] for t in texts]
        if len(self.counts) > MOST_WORDS:
            self.counts = {}
        new = list(set().union(*split) - self.counts.keys())
        self.counts.update(zip(new, map(len, self.model.encode(new, num_threads=1))))
        self.counts[""] = 1  # a space that ends a text
        return [sum(map(self.counts.__getitem__, words)) for words in split]


def _normalised(text):
    return F.translate(F.coalesce(text, F.lit("")), SPACE_MARK, " ")


def _count_column(content, model: bytes):
    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = PieceCounter(model)
        for column in batches:
            counts: list[int] = []
            for k in range(0, len(column), 500):
                counts += counter.count(column.slice(k, 500).to_pylist())
            yield pa.array(counts, pa.int64())

    return count(content)


def read_cache(spark: SparkSession, path: str) -> DataFrame:
    """The stored counts; an absent cache is empty."""
    try:
        return spark.read.schema(CACHE_SCHEMA).parquet(path)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in (error.getCondition() or ""):
            raise
        return spark.createDataFrame([], CACHE_SCHEMA)


def count_tokens(spark: SparkSession, docs: DataFrame, model_path: str, cache_path: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` of every row of ``docs``.

    Counts are those of the sentencepiece model without begin, end or other
    added tokens.  A NULL text counts as empty (0 tokens); repeated rows and a
    NULL ``doc_id`` are kept.  ``cache_path`` is a Parquet folder that all
    executors reach; one run may append to it at a time.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    version = hashlib.sha256(model).hexdigest()
    content = _normalised(F.col("text"))
    digest = F.unhex(F.sha2(content, 256))

    known = read_cache(spark, cache_path).where(F.col("tokenizer") == version)
    misses = (docs.select(digest.alias("digest"), content.alias("content"))
              .join(known.select("digest"), "digest", "left_anti")
              .groupBy("digest").agg(F.first("content").alias("content")))
    (misses.select(F.lit(version).alias("tokenizer"), "digest", _count_column(F.col("content"), model).alias("n_tokens"))
     .write.mode("append").parquet(cache_path))

    counts = read_cache(spark, cache_path).where(F.col("tokenizer") == version).select("digest", "n_tokens")
    keyed = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), digest.alias("digest"))
    return keyed.join(counts, "digest").select("doc_id", "n_bytes", "n_tokens")
