"""Forecasting jobs over multivariate transformer load readings.

Each station is one multivariate series (six load channels and the oil
temperature ``ot``, the usual target).  The jobs split each station 60/20/20
by position, scale channels from the training rows, attach scaled calendar
covariates, build horizon targets and context windows, and fit linear,
ridge and persistence baselines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import calendar as cal
from ..operators import regression, scaling
from ..operators.panel import unpivot
from ..operators.windows import future_values, past_window, row_position, series_window
from ..session import written
from ..sources.tables import read_table

CHANNELS = ("load_a", "load_b", "load_c", "load_d", "load_e", "load_f", "ot")
LOADS = CHANNELS[:-1]
HORIZON = 24
CONTEXT = 200
SECTION = 3000
HOLDOUT, SHOWN = 24, 96
EPS = 2.220446049250313e-16   # float64 machine epsilon, the MAPE denominator floor
COVARIATES = ("minute", "hour", "weekday", "day", "day_of_year", "month", "week")

# ---------------------------------------------------------------- building blocks


def readings(spark: SparkSession, root: str) -> DataFrame:
    """One row per (station, recorded_at): exact copies once, else the larger ``ot`` wins."""
    raw = read_table(spark, root, "transformer_loads")
    best = F.max_by(F.struct(*CHANNELS), F.struct("ot", *LOADS))
    return (raw.groupBy("station", "recorded_at").agg(best.alias("r"))
            .select("station", "recorded_at", *[F.col(f"r.{c}").alias(c) for c in CHANNELS]))


def with_split(df: DataFrame) -> DataFrame:
    """``pos`` in time order per station and the 60/20/20 ``split`` by position."""
    w = series_window("station", "recorded_at")
    n = F.count(F.lit(1)).over(Window.partitionBy("station"))
    staged = df.withColumn("pos", row_position(w)).withColumn("_n", n)
    split = (F.when(F.col("pos") < F.floor(F.col("_n") * 0.6), "train")
             .when(F.col("pos") < F.floor(F.col("_n") * 0.8), "valid").otherwise("test"))
    return staged.withColumn("split", split).drop("_n")


def split_readings(spark: SparkSession, root: str) -> DataFrame:
    return with_split(readings(spark, root))


def channel_stats(split_df: DataFrame) -> DataFrame:
    return scaling.fit_stats(split_df, ["station"], CHANNELS, F.col("split") == "train", ddof=0)


def scaled_readings(spark: SparkSession, root: str) -> DataFrame:
    s = split_readings(spark, root)
    return scaling.apply_stats(s, channel_stats(s), ["station"], CHANNELS)


READINGS_SQL = """
WITH r AS (
  SELECT * FROM transformer_loads
  QUALIFY row_number() OVER (PARTITION BY station, recorded_at ORDER BY ot DESC NULLS LAST,
      load_a DESC NULLS LAST, load_b DESC NULLS LAST, load_c DESC NULLS LAST, load_d DESC NULLS LAST,
      load_e DESC NULLS LAST, load_f DESC NULLS LAST) = 1
), p AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY station ORDER BY recorded_at) - 1 AS INT) AS pos,
         count(*) OVER (PARTITION BY station) AS n FROM r
)
SELECT *, CASE WHEN pos < floor(n * 0.6) THEN 'train' WHEN pos < floor(n * 0.8) THEN 'valid'
               ELSE 'test' END AS split
FROM p
"""

# ---------------------------------------------------------------- reshaping and splitting

UNPIVOT_PANEL_SQL = f"""
WITH r AS (SELECT station, recorded_at, {", ".join(CHANNELS)} FROM ({READINGS_SQL}))
SELECT station, recorded_at, variable, value
FROM r UNPIVOT INCLUDE NULLS (value FOR variable IN ({", ".join(CHANNELS)}))
"""


def unpivot_panel(spark: SparkSession, root: str) -> DataFrame:
    """One row per station, time and variable."""
    return unpivot(readings(spark, root), ["station", "recorded_at"], CHANNELS, "variable", "value")


SPLIT_BY_POSITION_SQL = f"SELECT station, recorded_at, pos, split FROM ({READINGS_SQL})"


def split_by_position(spark: SparkSession, root: str) -> DataFrame:
    """Each station's readings split 60/20/20 by position in time order."""
    return split_readings(spark, root).select("station", "recorded_at", "pos", "split")


def _scaled_sql(cols, source: str) -> str:
    stats = ", ".join(f"avg({c}) FILTER (WHERE split = 'train') AS m_{c}, "
                      f"stddev_pop({c}) FILTER (WHERE split = 'train') AS s_{c}" for c in cols)
    scaled = ", ".join(f"({c} - m_{c}) / (CASE WHEN s_{c} = 0 THEN 1 ELSE s_{c} END) AS {c}" for c in cols)
    return f"""
WITH r AS ({source}),
st AS (SELECT station, {stats} FROM r GROUP BY station)
SELECT r.station, r.recorded_at, r.split, r.pos, {scaled} FROM r JOIN st USING (station)
"""


SCALED_SQL = _scaled_sql(CHANNELS, READINGS_SQL)
ZSCORE_CHANNELS_SQL = f"SELECT station, recorded_at, split, {', '.join(CHANNELS)} FROM ({SCALED_SQL})"


def zscore_channels(spark: SparkSession, root: str) -> DataFrame:
    """Every channel scaled per station with train mean and population deviation."""
    return scaled_readings(spark, root).select("station", "recorded_at", "split", *CHANNELS)


def channel_scaling_stats(spark: SparkSession, root: str) -> DataFrame:
    """The fitted statistics of ``zscore_channels`` in long form, for storage."""
    return scaling.long_stats(channel_stats(split_readings(spark, root)), ["station"], CHANNELS)


_COV_SQL = ("SELECT *, CAST(minute(recorded_at) AS DOUBLE) AS minute, CAST(hour(recorded_at) AS DOUBLE) AS hour, "
            "CAST(isodow(recorded_at) - 1 AS DOUBLE) AS weekday, CAST(day(recorded_at) AS DOUBLE) AS day, "
            "CAST(dayofyear(recorded_at) AS DOUBLE) AS day_of_year, CAST(month(recorded_at) AS DOUBLE) AS month, "
            f"CAST(weekofyear(recorded_at) AS DOUBLE) AS week FROM ({READINGS_SQL})")

ATTACH_COVARIATES_SQL = (f"SELECT station, recorded_at, {', '.join(COVARIATES)} FROM ("
                         f"{_scaled_sql(COVARIATES, _COV_SQL)})")


def attach_covariates(spark: SparkSession, root: str) -> DataFrame:
    """Calendar covariates of every reading, scaled per station from its train rows."""
    s = split_readings(spark, root)
    cov = cal.covariates("recorded_at")
    s = s.select("station", "recorded_at", "split", *[cov[c].cast("double").alias(c) for c in COVARIATES])
    stats = scaling.fit_stats(s, ["station"], COVARIATES, F.col("split") == "train", ddof=0)
    return scaling.apply_stats(s, stats, ["station"], COVARIATES).select("station", "recorded_at", *COVARIATES)


def training_set_sql(longest: int = SECTION) -> str:
    """SQL of ``prepare_load_training_set``."""
    return f"""
WITH z AS (SELECT * FROM ({SCALED_SQL}) WHERE split = 'train'),
c AS ({ATTACH_COVARIATES_SQL}),
t AS (SELECT max(n) AS T, greatest(1, max(n) // {longest}) AS S FROM (SELECT count(*) AS n FROM z GROUP BY station)),
cuts AS (SELECT k AS section, k * (T // S) + least(k, T % S) AS first, T // S + CAST(k < T % S AS INT) AS size,
                T // S + CAST(T % S > 0 AS INT) AS L FROM t, unnest(range(S)) u(k)),
p AS (SELECT z.*, section, L, count(*) OVER (PARTITION BY station, section) AS m,
             row_number() OVER (PARTITION BY station, section ORDER BY recorded_at) - 1 AS nth
      FROM z JOIN cuts ON pos >= first AND pos < first + size)
SELECT p.station, p.recorded_at, section, (L - m) // 2 + nth AS pos,
       [{", ".join([f"c.{x}" for x in COVARIATES] + [f"p.{x}" for x in CHANNELS])}] AS features
FROM p JOIN c ON c.station = p.station AND c.recorded_at = p.recorded_at
"""


def prepare_load_training_set(spark: SparkSession, root: str, longest: int = SECTION) -> DataFrame:
    """Training rows as encoder input: 14 scaled features, and each row's section and place in it.

    Features are the calendar covariates and the channels, scaled per station.
    The stations form one set whose time axis, as long as the longest station, is
    cut into near-equal sections of about ``longest`` steps; a station that fills
    only part of a section stands in its middle.
    """
    rows, covariates = split_readings(spark, root), cal.covariates("recorded_at")
    rows = rows.withColumns({c: covariates[c].cast("double") for c in COVARIATES})
    columns = [*COVARIATES, *CHANNELS]
    stats = scaling.fit_stats(rows, ["station"], columns, F.col("split") == "train", ddof=0)
    train = scaling.apply_stats(rows, stats, ["station"], columns).where("split = 'train'")
    sizes = train.groupBy("station").agg(F.count(F.lit(1)).alias("n"))
    axis = (sizes.agg(F.max("n").alias("T")).withColumn("S", F.greatest(F.lit(1), F.floor(F.col("T") / longest)))
            .select(F.expr("T div S").alias("step"), F.expr("T % S").alias("longer")))  # the first sections are one longer
    placed = (train.join(sizes, "station").crossJoin(F.broadcast(axis))
              .withColumn("section", F.expr("if(pos < longer * (step + 1), pos div (step + 1), (pos - longer) div step)"))
              .withColumn("first", F.expr("section * step + least(section, longer)"))
              .withColumn("m", F.expr("least(step + if(section < longer, 1, 0), n - first)")))
    middle = F.expr("(step + if(longer > 0, 1, 0) - m) div 2 + pos - first")
    return placed.select("station", "recorded_at", F.col("section").cast("int"), middle.cast("int").alias("pos"),
                         F.array(*columns).alias("features"))


HORIZON_LABELS_SQL = f"""
WITH r AS ({READINGS_SQL}),
h AS (SELECT station, recorded_at, split,
             [{", ".join(f"lead(ot, {i}) OVER w" for i in range(1, HORIZON + 1))}] AS target,
             count(*) OVER (PARTITION BY station, split) - row_number() OVER w AS later
      FROM r WINDOW w AS (PARTITION BY station, split ORDER BY recorded_at))
SELECT station, recorded_at, split, target FROM h WHERE later >= {HORIZON}
"""


def horizon_targets(df: DataFrame, value: str = "ot", horizon: int = HORIZON) -> DataFrame:
    """Rows with the next ``horizon`` values of the same station and split as ``target``."""
    w = series_window(["station", "split"], "recorded_at")
    later = F.count(F.lit(1)).over(Window.partitionBy("station", "split")) - F.row_number().over(w)
    return (df.withColumn("target", future_values(value, w, horizon))
            .withColumn("_later", later).filter(F.col("_later") >= horizon).drop("_later"))


def horizon_labels(spark: SparkSession, root: str) -> DataFrame:
    """Each reading with the next 24 oil temperatures of its split as target."""
    return horizon_targets(split_readings(spark, root)).select("station", "recorded_at", "split", "target")


CONTEXT_WINDOWS_SQL = f"""
WITH r AS ({READINGS_SQL})
SELECT station, recorded_at,
       [{", ".join(f"lag(ot, {i}) OVER w" for i in range(CONTEXT, 0, -1))}, ot] AS window
FROM r WINDOW w AS (PARTITION BY station ORDER BY recorded_at)
"""


def context_windows(spark: SparkSession, root: str, length: int = CONTEXT) -> DataFrame:
    """Causal window of the previous ``length`` oil temperatures and the current one."""
    r = readings(spark, root)
    w = series_window("station", "recorded_at")
    return r.select("station", "recorded_at", past_window("ot", w, length).alias("window"))


HOLDOUT_TAIL_SQL = f"""
WITH r AS ({READINGS_SQL})
SELECT station, recorded_at, CASE WHEN n - pos <= {HOLDOUT} THEN 'holdout' ELSE 'context' END AS role,
       n - pos <= {SHOWN} AS shown
FROM r
"""


def holdout_tail(spark: SparkSession, root: str) -> DataFrame:
    """Each station's last 24 readings held out; the last 96 marked for display."""
    r = readings(spark, root)
    back = F.row_number().over(Window.partitionBy("station").orderBy(F.col("recorded_at").desc()))
    return r.select("station", "recorded_at",
                    F.when(back <= HOLDOUT, "holdout").otherwise("context").alias("role"),
                    (back <= SHOWN).alias("shown"))


# ---------------------------------------------------------------- baselines

def linear_regression(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares fit of ``ot`` on the six loads with intercept over all training rows."""
    train = split_readings(spark, root).filter(F.col("split") == "train").dropna(subset=list(CHANNELS))
    coefs = regression.least_squares(train, LOADS, "ot")
    rows = [("intercept", coefs["intercept"])] + [(x, coefs[x]) for x in LOADS]
    return spark.createDataFrame(rows, "term string, coef double")


def ridge_search(spark: SparkSession, root: str) -> DataFrame:
    """Ridge penalty for 24-step scaled oil temperature chosen by validation RMSE + MAE."""
    s = scaled_readings(spark, root)
    rows = horizon_targets(s, "ot", HORIZON)
    rows = rows.filter(F.forall("target", lambda v: v.isNotNull())).dropna(subset=list(CHANNELS))
    rows = written(rows.select("split", F.array(*CHANNELS).alias("x"), "target"), "ridge-rows")
    path = regression.ridge_path_arrays(rows.where("split = 'train'"), rows.where("split = 'valid'"), "x", "target", HORIZON)
    scores = [p[1] for p in path]
    valid_scores = [x for x in scores if x is not None]
    best = min(valid_scores) if valid_scores else None
    chosen_idx = scores.index(best) if best is not None else -1
    out = [(a, sc, i == chosen_idx) for i, (a, sc, _, _) in enumerate(path)]
    return spark.createDataFrame(out, "alpha double, score double, chosen boolean")


PERSISTENCE_METRICS_SQL = f"""
WITH r AS ({READINGS_SQL}),
p AS (SELECT split, ot AS y, lag(ot) OVER (PARTITION BY station ORDER BY recorded_at) AS p FROM r),
e AS (SELECT y, p FROM p WHERE split = 'test' AND y IS NOT NULL AND p IS NOT NULL)
SELECT avg((y - p) * (y - p)) AS mse, avg(abs(y - p)) AS mae, sqrt(avg((y - p) * (y - p))) AS rmse,
       avg(abs(y - p) / greatest(abs(y), {EPS})) AS mape, count(*) AS n
FROM e
"""


def persistence_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Errors of a last-value forecast of ``ot`` over all stations' test rows."""
    s = split_readings(spark, root)
    w = series_window("station", "recorded_at")
    pairs = (s.select("split", F.col("ot").alias("y"), F.lag("ot", 1).over(w).alias("p"))
             .filter((F.col("split") == "test") & F.col("y").isNotNull() & F.col("p").isNotNull()))
    return regression_metrics(pairs, "y", "p")


def regression_metrics(pairs: DataFrame, y: str, p: str) -> DataFrame:
    """MSE, MAE, RMSE, MAPE (as a fraction, denominator floored at epsilon) and count."""
    err = F.col(y) - F.col(p)
    m = pairs.agg(F.avg(err * err).alias("mse"), F.avg(F.abs(err)).alias("mae"),
                  F.avg(F.abs(err) / F.greatest(F.abs(F.col(y)), F.lit(EPS))).alias("mape"),
                  F.count(F.lit(1)).alias("n"))
    return m.select("mse", "mae", F.sqrt("mse").alias("rmse"), "mape", "n")
