"""Mix documents so that domains reach target shares of all tokens.

Documents belong to domains softly: a naive Bayes classifier, counted on a
labelled table, gives each document a probability per domain.  A nonnegative
rate per document (how often it is used) is then fitted by projected gradient
descent on least squares, so that the expected tokens per domain match the
targets.  All passes over documents are DataFrame aggregates; only one number
per domain and step comes back.
"""

from __future__ import annotations

import warnings
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import scratch_path

CERTAIN = 5.0  # standard deviations by which a word must differ in a domain to count
TELLING = 2.0  # factor by which it must be more or less frequent there
TOKEN_BYTES = 4  # UTF-8 bytes of an average token
COMMON = 0.02  # share of a domain's texts that must have it, or would by chance


def _words(text) -> Column:
    """Words and punctuation runs of a text, in lower case."""
    parts = F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+|(?<=[\p{L}\p{N}])(?=\p{Punct})|(?<=\p{Punct})(?=[\p{L}\p{N}])")
    return F.filter(parts, lambda w: w != "")


def _each(words) -> Column:
    """One row for each different word."""
    return F.explode(F.array_distinct(words))


def domain_weights(docs: DataFrame, labelled: DataFrame, domains: list[str], sample_rows: int = 20_000) -> tuple[DataFrame, list[float]]:
    """Log-odds that a word speaks for each domain, and those of a text with no such word.

    ``labelled`` has ``doc_id`` and ``domain``.  At most ``sample_rows`` labelled
    documents are counted, those of the smallest id hash, and each distinct text
    once.  A word weighs something only where the number of texts with it is
    far from what chance gives and it isn't rare in the domain; else thousands
    of rare words, those of one copied text or those of the domain's main language would
    outvote the few that matter.
    """
    chosen = (labelled.where(F.col("domain").isin(domains) & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.min("domain").alias("domain"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    sample = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # bounded by sample_rows
              .groupBy(F.xxhash64("text").alias("row")).agg(F.min("domain").alias("domain"), F.first(_words(F.col("text"))).alias("words")))
    texts = {r["domain"]: r["n"] for r in sample.groupBy("domain").agg(F.count("*").alias("n")).collect()}
    sizes = [texts.get(d, 0) for d in domains]
    priors = [log((n + 1) / (sum(sizes) + len(sizes))) for n in sizes]
    counts = (sample.select("domain", _each(F.col("words")).alias("word")).groupBy(F.xxhash64("word").alias("word"))
              .agg(*[F.count(F.when(F.col("domain") == d, 1)).alias(f"c{k}") for k, d in enumerate(domains)]))
    seen = sum((F.col(f"c{k}") for k in range(len(domains))), F.lit(0))
    present, absent = [], []
    for k, n in enumerate(sizes):
        count, expected = F.col(f"c{k}"), seen * F.lit(n / max(1, sum(sizes)))
        odds = F.log((count + 0.5) / (expected + 0.5))
        telling = ((F.abs(count - expected) >= CERTAIN * F.sqrt(F.greatest(expected, F.lit(1.0))))
                   & (F.greatest(count, expected) >= COMMON * n) & (F.abs(odds) >= log(TELLING)))
        missing = F.when(telling & (odds > 0), F.log((n + 1 - count) / (n + 1 - expected))).otherwise(0.0)
        absent.append(missing.alias(f"a{k}"))
        present.append((F.when(telling, odds).otherwise(0.0) - missing).alias(f"w{k}"))
    path = scratch_path(docs.sparkSession, "domain-words")
    (counts.select("word", *present, *absent).where(" or ".join(f"w{k} <> 0" for k in range(len(domains))))
     .write.parquet(path))
    weights = docs.sparkSession.read.parquet(path)
    without = weights.agg(*[F.coalesce(F.sum(f"a{k}"), F.lit(0.0)) for k in range(len(domains))]).first()
    return weights.drop(*[f"a{k}" for k in range(len(domains))]), [p + a for p, a in zip(priors, without)]


def domain_posteriors(docs: DataFrame, weights: DataFrame, priors: list[float]) -> DataFrame:
    """``row`` (a hash of id and text), ``n_tokens``, ``n_rows`` and ``p0``, ``p1``, ... per distinct document.

    Tokens are estimated from the text's length, so scripts without spaces count
    too.  ``n_rows`` is how often the document is repeated.
    The weights are few, whatever the size of the corpus: a domain has at most
    ``1 / COMMON`` times as many common words as its average text has words.
    That bounds their broadcast.
    """
    n = len(priors)
    split = (docs.where("text is not null").select(row_key().alias("row"), F.ceil(F.octet_length("text") / TOKEN_BYTES).alias("size"),
                                                      _words(F.col("text")).alias("words"))
             .where(F.size("words") > 0))
    # Only weighted words are aggregated; an empty one, of weight 0, keeps documents without any.
    none = docs.sparkSession.range(1).select(F.xxhash64(F.lit("")).alias("word"), *[F.lit(0.0).alias(f"w{k}") for k in range(n)])
    found = (split.select("row", "size", _each(F.concat("words", F.array(F.lit("")))).alias("word"))
             .select("row", "size", F.xxhash64("word").alias("word")).join(F.broadcast(weights.unionByName(none)), "word"))
    rows = F.count_if(F.col("word") == F.xxhash64(F.lit("")))  # each row has one empty word
    sums = found.groupBy("row").agg(F.max("size").cast("long").alias("n_tokens"), rows.alias("n_rows"),
                                    *[(F.coalesce(F.sum(f"w{k}"), F.lit(0.0)) / rows).alias(f"z{k}") for k in range(n)])
    scores = [F.col(f"z{k}") + F.lit(priors[k]) for k in range(n)]
    top = F.greatest(*scores) if n > 1 else scores[0]
    odds = [F.exp(s - top) for s in scores]
    return sums.select("row", "n_tokens", "n_rows", *[(o / sum(odds[1:], odds[0])).alias(f"p{k}") for k, o in enumerate(odds)])


def row_key() -> Column:
    """Identifies a document by id and text; exactly repeated rows share it."""
    return F.xxhash64("doc_id", "text")


def fit_rates(posteriors: DataFrame, shares: list[float], most: float | None = None, steps: int = 40,
              tolerance: float = 1e-3) -> tuple[Column, list[float]]:
    """Each document's rate, an expression over the columns of ``posteriors``, and what each domain misses.

    Rates are at least 0, and at most ``most`` if given.  A miss is the share of
    the total by which a domain has more (or, if negative, less) than its target.

    The domain with the largest target is used once in full, which sets the
    total; the others are thinned out or repeated to suit.  Rates start at 1.
    Each step moves them against the gradient of the squared misses, every
    domain scaled by its tokens, and projects them back into their range; with
    that scaling a step of 1 always converges.  It stops when all misses are below
    ``tolerance`` of the total, or no longer change by a hundredth of that.
    """
    n = len(shares)
    mass = [F.col("n_tokens") * F.col(f"p{k}") for k in range(n)]

    def domain_tokens(rate: Column) -> list[float]:
        return [x or 0.0 for x in posteriors.agg(*[F.sum(m * rate) for m in mass]).first()]

    available = domain_tokens(F.lit(1.0))
    main = max(range(n), key=lambda k: shares[k])
    budget = available[main] * sum(shares) / shares[main]
    if not budget:
        return F.lit(1.0), [0.0] * n

    def missed(reached: list[float]) -> list[float]:
        return [r - budget * s / sum(shares) for r, s in zip(reached, shares)]

    rate, misses, before = F.lit(1.0), missed(available), None
    for _ in range(steps):
        moves = [m - b for m, b in zip(misses, before)] if before else misses
        if max(map(abs, misses)) <= tolerance * budget or max(map(abs, moves)) <= tolerance * budget / 100:
            break
        slope = sum((F.col(f"p{k}") * F.lit(misses[k] / available[k]) for k in range(n) if available[k]), F.lit(0.0))
        rate = F.greatest(F.lit(0.0), rate - slope)
        if most is not None:
            rate = F.least(F.lit(most), rate)
        before, misses = misses, missed(domain_tokens(rate))
    return rate, [m / budget for m in misses]


def mixing_rates(spark: SparkSession, docs: DataFrame, labelled: DataFrame, targets: dict[str, float],
                 sample_rows: int = 20_000) -> DataFrame:
    """``row``, ``n_tokens``, ``n_rows``, ``p0``.. (domain probabilities in the order of ``targets``), ``rate`` and ``copies``.

    ``copies`` rounds the rate up or down at random, by a hash of the document,
    so that its expected value is the rate.  Documents without a word have no
    row here: they weigh nothing.  A warning names the domains that miss their
    target by more than half a percent of all tokens.
    """
    weights, priors = domain_weights(docs, labelled, list(targets), sample_rows)
    path = scratch_path(spark, "domain-posteriors")
    domain_posteriors(docs, weights, priors).write.parquet(path)
    posteriors = spark.read.parquet(path)
    every_row = posteriors.withColumn("n_tokens", F.col("n_tokens") * F.col("n_rows"))
    rate, misses = fit_rates(every_row, list(targets.values()))
    if far := {d: round(m, 4) for d, m in zip(targets, misses) if abs(m) > 0.005}:
        warnings.warn(f"domains miss their target by these shares of all tokens: {far}", stacklevel=2)
    rated = posteriors.withColumn("rate", rate)
    chance = F.pmod(F.xxhash64(F.lit("copies"), "row"), F.lit(1 << 30)) / float(1 << 30)
    return rated.withColumn("copies", F.floor(F.col("rate") + chance).cast("int"))


def mix_documents(spark: SparkSession, docs: DataFrame, labelled: DataFrame, targets: dict[str, float],
                  sample_rows: int = 20_000) -> DataFrame:
    """``docs`` with every row repeated as often as its rate asks for (all columns kept).

    Rows without a word stay once.
    """
    rates = mixing_rates(spark, docs, labelled, targets, sample_rows).select(F.col("row").alias("__row"), F.col("copies").alias("__copies"))
    times = F.coalesce("__copies", F.lit(1))
    return (docs.withColumn("__row", row_key()).join(rates, "__row", "left")
            .where(times > 0).withColumn("__copy", F.explode(F.sequence(F.lit(1), times)))
            .drop("__row", "__copies", "__copy"))
