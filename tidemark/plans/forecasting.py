"""Sampled forecasts and model embeddings of station contexts.

Each station holds out its last 24 readings; the 32 readings before them are
the forecasting context.  A sampling forecaster draws 100 paths per station
and the job reports the 0.1, 0.5 and 0.9 quantiles per step next to the
held-out values.  Context embeddings come from a model trained on the
stations' own training rows, applied to mean-scaled contexts; the scale is
kept with each embedding so it can be undone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import forecast, training, transitions
from ..session import checkpoint_root, written
from . import encoding, loads, market

CONTEXT = 32
HORIZON = 24
N_SAMPLES = 100
CLOSE_HORIZON = 12
N_PATHS = 20
SEED = 42


def _tail(spark: SparkSession, root: str) -> DataFrame:
    r = loads.readings(spark, root)
    back = F.row_number().over(Window.partitionBy("station").orderBy(F.col("recorded_at").desc()))
    return r.withColumn("_back", back)


def sample_forecast(spark: SparkSession, root: str, n_samples: int = N_SAMPLES, seed: int = SEED,
                    predictor_factory=forecast.residual_bootstrap) -> DataFrame:
    """Quantiles of sampled oil-temperature paths over each station's held-out tail."""
    t = _tail(spark, root)
    ctx = (t.filter((F.col("_back") > HORIZON) & (F.col("_back") <= HORIZON + CONTEXT))
           .groupBy("station").agg(F.array_sort(F.collect_list(F.struct("recorded_at", "ot"))).alias("_c"))
           .select("station", F.transform("_c", lambda s: s["ot"]).alias("context")))
    paths = forecast.sample_paths(ctx, "station", "context", HORIZON, n_samples, seed, predictor_factory)
    q = forecast.path_quantiles(paths, ["station"])
    actual = (t.filter(F.col("_back") <= HORIZON)
              .select("station", "recorded_at", F.col("ot").alias("actual"),
                      (F.lit(HORIZON) - F.col("_back")).cast("int").alias("step")))
    return (q.join(actual, ["station", "step"], "left")
            .select("station", "step", "recorded_at", "actual", "q10", "q50", "q90"))


def _backtest(rows: DataFrame, key: str, order: str, value: str, horizon: int, **sampling) -> DataFrame:
    """Each series' last ``horizon`` rows beside paths sampled from the rows before them."""
    back = F.row_number().over(Window.partitionBy(key).orderBy(F.col(order).desc()))
    placed = rows.withColumn("back", back)
    samples = transitions.sample_transitions(placed.where(F.col("back") > horizon), key, order, value, horizon, **sampling)
    held = placed.where(F.col("back") <= horizon).select(key, order, F.col(value).alias("actual"), (horizon + 1 - F.col("back")).alias("step"))
    return transitions.with_spread(held.join(samples, [key, "step"])).select(key, order, "step", "actual", "samples", "low", "median", "high")


def backtest_sampled_closes(spark: SparkSession, root: str, paths: int = N_PATHS, seed: int = SEED, temperature: float = 1.0,
                            top_k: int = 50, top_p: float = 1.0) -> DataFrame:
    """Sampled paths of every watchlist ticker's last 12 hourly closes, and their 0.1, 0.5 and 0.9 quantiles.

    The next close is drawn from those that followed a similar one in the
    ticker's history; see ``operators/transitions.py``.  Tickers with 12 closes
    or fewer have no history and are left out.
    """
    checkpoint_root(spark)
    watch = market._instruments(spark, root).filter("on_watchlist").select("ticker")
    bars = market.session_bars(spark, root).join(watch, "ticker", "left_semi")
    closes = (market.resample.resample_ohlcv(bars, "ticker", "ts").where("close is not null").select("ticker", "bucket_start", "close")
              .checkpoint())  # history and held-out rows come from one pass over the minute bars
    return _backtest(closes, "ticker", "bucket_start", "close", CLOSE_HORIZON, paths=paths, seed=seed, temperature=temperature, top_k=top_k, top_p=top_p)


def sample_station_paths(spark: SparkSession, root: str, paths: int = N_PATHS, seed: int = SEED, temperature: float = 1.0,
                         top_k: int = 50, top_p: float = 1.0) -> DataFrame:
    """Sampled paths of every station's last 24 oil temperatures, and their 0.1, 0.5 and 0.9 quantiles."""
    readings = loads.readings(spark, root).select("station", "recorded_at", "ot")
    return _backtest(readings, "station", "recorded_at", "ot", HORIZON, paths=paths, seed=seed, temperature=temperature, top_k=top_k, top_p=top_p)


def embed_with_model(spark: SparkSession, root: str, size: dict = encoding.COMPACT, seed: int = SEED,
                     context: int = CONTEXT) -> DataFrame:
    """One embedding per consecutive ``context``-reading block of every station.

    Each block is divided by its mean absolute value (1 when that is 0 or
    missing), embedded by an encoder trained on blocks of training rows that are
    scaled in the same way, and max-pooled over time; ``scale`` is the divisor.
    """
    s = loads.split_readings(spark, root)
    blocks = (s.withColumn("block", (F.col("pos") / context).cast("int"))
              .groupBy("station", "block")
              .agg(F.array_sort(F.collect_list(F.struct("pos", F.array(*[F.col(c) for c in loads.CHANNELS])
                                                        .alias("v"), "recorded_at"))).alias("_r"),
                   F.bool_and(F.col("split") == "train").alias("known")))
    absmean = F.aggregate(F.transform("_r", lambda r: F.aggregate(
        F.transform(r["v"], lambda v: F.coalesce(F.abs(v), F.lit(0.0))), F.lit(0.0), lambda a, b: a + b)),
        F.lit(0.0), lambda a, b: a + b) / (F.size("_r") * len(loads.CHANNELS))
    blocks = blocks.withColumn("scale", F.when(absmean > 0, absmean).otherwise(F.lit(1.0)))
    blocks = written(blocks, "context-blocks")  # else the scale would be worked out again for every value it divides
    blocks = blocks.select(F.concat_ws("|", "station", F.col("block").cast("string")).alias("key"),
                           "station", "block", "scale", "known",
                           F.element_at("_r", -1)["recorded_at"].alias("context_end"),
                           F.transform("_r", lambda r: F.transform(r["v"], lambda v: v / F.col("scale")))
                           .alias("x"))
    model = training.fit(blocks.where("known"), "key", "x", encoding._cfg(len(loads.CHANNELS), size), seed=seed)
    emb = training.encode_series(blocks.select("key", "x"), "key", "x", model, full_series=True)
    return (emb.join(blocks.select("key", "station", "block", "context_end", "scale"), "key")
            .select("station", "block", "context_end", "scale", "embedding"))
