"""Forecasts of every load channel from the encoded history of its station.

The encoder sees the scaled calendar covariates and all scaled channels together
and learns from training readings only.  A ridge regression on each reading's
causal embedding forecasts the next values of all channels; its penalty is
chosen on the validation readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import calendar as cal
from ..operators import encoder, horizons, scaling, training
from ..session import scratch_path
from . import encoding, loads

INPUTS = (*loads.COVARIATES, *loads.CHANNELS)
HORIZONS = (24, 48, 168, 336, 720)


def encoded_steps(spark: SparkSession, root: str, size: dict = encoding.COMPACT, seed: int = encoding.SEED,
                  padding: int = encoding.PADDING) -> DataFrame:
    """Every station reading with its causal embedding, raw channel ``values`` and their training statistics.

    Without any training value the encoder keeps its initial weights.
    """
    readings = loads.split_readings(spark, root)
    readings = readings.withColumns({c: v.cast("double") for c, v in cal.covariates("recorded_at").items()})
    stats = scaling.fit_stats(readings, ["station"], INPUTS, F.col("split") == "train", ddof=0)
    values = F.array(*loads.CHANNELS)
    kept = readings.select("station", "recorded_at", "pos", "split", values.alias("values"), *INPUTS)
    path = scratch_path(spark, "station-inputs")
    (scaling.apply_stats(kept, stats, ["station"], INPUTS)
     .select("station", "pos", "split", F.col("recorded_at").alias("at"), "values", F.array(*INPUTS).alias("x")).write.parquet(path))
    steps = spark.read.parquet(path)
    series = (steps.groupBy("station").agg(F.array_sort(F.collect_list(F.struct("pos", "x"))).alias("rows"), F.count_if(F.col("split") == "train").alias("n_train"))
              .select("station", F.transform("rows", lambda r: r["x"]).alias("x"), "n_train"))
    config = encoding._cfg(len(INPUTS), size)
    try:
        model = training.fit(encoding.training_steps(series), "station", "x", config, seed=seed)
    except training.NoTrainingData:
        model = training.TrainedEncoder(config, encoder.init_params(config, seed))
    by_channel = lambda part: F.array(*(F.col(f"{c}__{part}") for c in loads.CHANNELS))
    return (training.encode_causal(series, "station", "x", model, padding).join(steps.drop("x"), ["station", "pos"])
            .join(stats.select("station", by_channel("mean").alias("means"), by_channel("std").alias("deviations")), "station", "left"))


def _chunks(spark: SparkSession, root: str, ahead: int, size: dict, seed: int, padding: int) -> DataFrame:
    path = scratch_path(spark, "station-chunks")
    nothing = F.array_repeat(F.lit(None).cast("double"), len(loads.CHANNELS))
    steps = encoded_steps(spark, root, size, seed, padding).withColumns({c: F.coalesce(c, nothing) for c in ("means", "deviations")})
    horizons.step_chunks(steps, "station", ahead).write.parquet(path)
    return spark.read.parquet(path)


def _errors(spark: SparkSession, chunks: DataFrame, fits: list[horizons.Fit]) -> DataFrame:
    """Test errors per horizon and channel, scaled and in the channel's unit (NULL without known test values)."""
    rows = []
    for e in horizons.error_sums(chunks.where("split = 'test'"), len(loads.CHANNELS), fits).itertuples():
        fit = fits[e.fit]
        sums = (e.squared, e.absolute, e.squared_raw, e.absolute_raw)
        rows.append((fit.horizon, loads.CHANNELS[e.channel], fit.alpha, *(s / e.cells if e.cells else None for s in sums)))
    return spark.createDataFrame(rows, "horizon int, channel string, alpha double, mse double, mae double, mse_raw double, mae_raw double")


def evaluate_forecasting(spark: SparkSession, root: str, size: dict = encoding.COMPACT, seed: int = encoding.SEED,
                         horizons_: tuple[int, ...] = HORIZONS, padding: int = encoding.PADDING) -> DataFrame:
    """Test errors of forecasts of every channel, 24 to 720 readings ahead.

    One ridge model per horizon; the first ``padding`` readings of a station,
    whose embeddings lack part of their history, are left out of the fit.
    """
    chunks = _chunks(spark, root, max(horizons_), size, seed, padding)
    fits = horizons.fit_horizons(chunks, size["output_dims"], len(loads.CHANNELS), horizons_, padding)
    return _errors(spark, chunks, fits)


def forecast_station_channels(spark: SparkSession, root: str, out: str | None = None, horizon: int = loads.HORIZON,
                              size: dict = encoding.COMPACT, seed: int = encoding.SEED, padding: int = encoding.PADDING) -> DataFrame:
    """The next 24 values of every channel after each test reading, forecast and true, in the channel's own unit.

    ``out`` (default: a new folder under the checkpoint directory) gets the
    ``predictions`` with their true values, scaled and raw, and the ``metrics``:
    mean squared and absolute error per channel, scaled and raw.  A channel without
    a training value in its station has a NULL forecast.
    """
    out = out or scratch_path(spark, "station-forecasts")
    chunks = _chunks(spark, root, horizon, size, seed, padding)
    fits = horizons.fit_horizons(chunks, size["output_dims"], len(loads.CHANNELS), [horizon], padding)
    made = horizons.predictions(chunks.where("split = 'test'"), "station", loads.CHANNELS, fits[0]).withColumnRenamed("at", "recorded_at")
    made.write.parquet(f"{out}/predictions")
    _errors(spark, chunks, fits).write.parquet(f"{out}/metrics")
    return spark.read.parquet(f"{out}/predictions").select("station", "recorded_at", "channel", "actual", "predicted")
