"""Training examples from logged conversations.

Chat services often log a growing conversation again after every turn.  Such a
snapshot is a prefix of a longer conversation, turn by turn.  A rolling hash
identifies every prefix; anti-joins drop conversations that equal a prefix of a
longer one, and the rest are rendered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "<|", "|>"


def _turns(conversations: DataFrame) -> DataFrame:
    """Turns with their conversation's ``key`` and their ``place`` in it, from 1.

    Exactly repeated turns count once.  A turn without a conversation id is a
    conversation of its own.
    """
    clean = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    key = F.coalesce(F.concat(F.lit("id "), F.col("conv_id").cast("string")), F.sha2(F.to_json(F.struct("turn", "role", "text")), 256))
    within = Window.partitionBy("key").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    return clean.distinct().withColumn("key", key).withColumn("place", F.row_number().over(within))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``key``, ``n_turns`` and ``n_copies`` of the conversations that no longer one starts with.

    A prefix is identified by its length and the exclusive-or of its turns'
    hashes, each of which covers the turn's place, role and text (128 bits).
    Of identical conversations the one with the smallest ``conv_id`` stays.
    """
    within = Window.partitionBy("key").orderBy("place")
    hashed = turns.select(
        "key", "conv_id", "place",
        F.xxhash64("place", "role", "text").alias("h1"), F.xxhash64(F.lit("second"), "text", "role", "place").alias("h2"))
    prefixes = hashed.select(
        "key", "conv_id", F.col("place").alias("n_turns"),
        F.expr("bit_xor(h1)").over(within).alias("p1"), F.expr("bit_xor(h2)").over(within).alias("p2"),
        F.lead("place").over(within).isNull().alias("whole"))
    whole = (prefixes.where("whole").groupBy("n_turns", "p1", "p2")
             .agg(F.min(F.struct(F.col("conv_id").isNull().alias("no_id"), "conv_id", "key")).alias("first"), F.count("*").alias("n_copies")))
    snapshots = prefixes.where("not whole").select("n_turns", "p1", "p2").distinct()
    return (whole.join(snapshots, ["n_turns", "p1", "p2"], "left_anti")
            .select(F.col("first.key").alias("key"), "n_turns", "n_copies"))


def render_conversations(conversations: DataFrame) -> DataFrame:
    """One training text per maximal conversation.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``.  Turns are ordered by
    ``turn`` (NULL last, ties by role and text) and written as
    ``<|role|>``, a line break, the text and ``<|end|>``.  A ``<|`` inside a text
    or role becomes ``< |``, so that no content can pass for a marker.  NULL
    texts are empty and NULL roles ``unknown``.  Returns ``conv_id``,
    ``n_turns``, ``n_copies`` (identical conversations, itself included) and
    ``text``.
    """
    turns = _turns(conversations)
    safe = [F.regexp_replace(c, r"<\|", "< |") for c in ("role", "text")]
    line = F.concat(F.lit(OPEN), safe[0], F.lit(CLOSE + "\n"), safe[1], F.lit(f"{OPEN}end{CLOSE}\n"))
    return (turns.join(maximal_conversations(turns), "key")
            .groupBy("key").agg(
                F.first("conv_id").alias("conv_id"), F.first("n_turns").alias("n_turns"), F.first("n_copies").alias("n_copies"),
                F.array_sort(F.collect_list(F.struct("place", line.alias("line")))).alias("lines"))
            .select("conv_id", "n_turns", "n_copies", F.array_join("lines.line", "").alias("text")))
