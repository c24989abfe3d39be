"""Fitted models: channel calibration, the humidity regression and a PM2.5 forecast.

Least-squares fits use Spark's built-in moment aggregates (``covar_pop``,
``var_pop``), which merge per-partition partial states, so a fit over all
readings is one aggregation, with no rows gathered anywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerosift.functions.aqi import pm25_aqi
from aerosift.functions.timeparts import WINDOW_SECONDS, window_index


def channel_b_calibration(valid: DataFrame, min_readings: int = 10) -> DataFrame:
    """Per sensor, ordinary least squares of channel B on channel A: ``b = intercept + slope·a``."""
    x, y = F.col("pm2_5_a"), F.col("pm2_5_b")
    fit = valid.groupBy("sensor_index").agg(
        F.count(F.lit(1)).cast("bigint").alias("readings"),
        F.avg(x).alias("mx"), F.avg(y).alias("my"),
        F.var_pop(x).alias("vx"), F.var_pop(y).alias("vy"), F.covar_pop(x, y).alias("cxy"),
    ).where((F.col("readings") >= min_readings) & (F.col("vx") > 0))
    slope = F.col("cxy") / F.col("vx")
    return fit.select(
        "sensor_index", "readings",
        slope.cast("double").alias("slope"),
        (F.col("my") - slope * F.col("mx")).cast("double").alias("intercept"),
        F.when(F.col("vy") > 0, F.col("cxy") * F.col("cxy") / (F.col("vx") * F.col("vy")))
        .cast("double").alias("r2"),
    )


def humidity_aqi_regression(mart: DataFrame, tolerance: float = 1e-12) -> DataFrame:
    """OLS ``aqi = b0 + b1·humidity_avg + b2·temperature_avg`` over all mart rows.

    Solved from centred second moments (Cramer's rule on the 2×2 system); the
    coefficients are null when the design is singular.
    """
    h, t, y = (F.col("humidity_avg").cast("double"), F.col("temperature_avg").cast("double"),
               F.col("aqi").cast("double"))
    m = mart.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.avg(h).alias("mh"), F.avg(t).alias("mt"), F.avg(y).alias("my"),
        F.var_pop(h).alias("hh"), F.var_pop(t).alias("tt"), F.var_pop(y).alias("yy"),
        F.covar_pop(h, t).alias("ht"), F.covar_pop(h, y).alias("hy"), F.covar_pop(t, y).alias("ty"),
    )
    det = F.col("hh") * F.col("tt") - F.col("ht") * F.col("ht")
    ok = (F.col("rows") >= 3) & (det > F.lit(tolerance) * F.col("hh") * F.col("tt")) & (det > 0)
    b1 = F.when(ok, (F.col("hy") * F.col("tt") - F.col("ty") * F.col("ht")) / det)
    b2 = F.when(ok, (F.col("ty") * F.col("hh") - F.col("hy") * F.col("ht")) / det)
    b0 = F.col("my") - b1 * F.col("mh") - b2 * F.col("mt")
    r2 = F.when(ok & (F.col("yy") > 0), (b1 * F.col("hy") + b2 * F.col("ty")) / F.col("yy"))
    return m.select(b0.cast("double").alias("b0"), b1.cast("double").alias("b1"),
                    b2.cast("double").alias("b2"), "rows", r2.cast("double").alias("r2"))


FORECAST_FEATURES = ("lag0", "lag1", "lag2", "humidity_avg", "temperature_avg")


def forecast_features(mart: DataFrame) -> DataFrame:
    """Per sensor window: the window's mean PM2.5 and the two before it, and weather.

    Lags use the sensor's previous windows only when they are the directly
    preceding 30-minute windows; the target is the next window's mean when it
    directly follows.
    """
    w = Window.partitionBy("sensor_index").orderBy("k")
    rows = mart.select("sensor_index", "window_start", "pm2_5_avg", "humidity_avg", "temperature_avg",
                       window_index("window_start").alias("k"))

    def lag_if_adjacent(n: int):
        return F.when(F.lag("k", n).over(w) == F.col("k") - n, F.lag("pm2_5_avg", n).over(w))

    def lead_if_adjacent():
        return F.when(F.lead("k", 1).over(w) == F.col("k") + 1, F.lead("pm2_5_avg", 1).over(w))

    return rows.select(
        "sensor_index", "window_start", "k", F.col("pm2_5_avg").alias("lag0"),
        F.coalesce(lag_if_adjacent(1), F.col("pm2_5_avg")).alias("lag1"),
        F.coalesce(lag_if_adjacent(2), lag_if_adjacent(1), F.col("pm2_5_avg")).alias("lag2"),
        "humidity_avg", "temperature_avg", lead_if_adjacent().alias("target"),
        F.row_number().over(w.orderBy(F.col("k").desc())).alias("recency"),
    )


def fit_forecast_model(features: DataFrame):
    """Fit a linear model of the next window's PM2.5 with Spark ML (distributed L-BFGS/normal eq.)."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    train = VectorAssembler(inputCols=list(FORECAST_FEATURES), outputCol="features").transform(
        features.where(F.col("target").isNotNull()))
    return LinearRegression(featuresCol="features", labelCol="target", regParam=0.0,
                            solver="normal").fit(train)


def pm25_next_window_forecast(mart: DataFrame, holdout_start=None) -> DataFrame:
    """Each sensor's forecast mean PM2.5 (and AQI) for the window after its latest one.

    A linear model on the last three window means and weather is fitted over
    every sensor's history (windows before ``holdout_start`` when given, so the
    caller can score held-out windows) and applied to each sensor's newest window.
    """
    from pyspark.ml.feature import VectorAssembler

    feats = forecast_features(mart)
    train = feats if holdout_start is None else feats.where(
        F.col("window_start") < F.lit(holdout_start).cast("timestamp"))
    model = fit_forecast_model(train)
    latest = VectorAssembler(inputCols=list(FORECAST_FEATURES), outputCol="features").transform(
        feats.where(F.col("recency") == 1))
    pred = model.transform(latest)
    forecast = F.greatest(F.col("prediction"), F.lit(0.0))
    return pred.select(
        "sensor_index", F.col("window_start").alias("last_window_start"),
        (F.col("window_start") + F.expr(f"INTERVAL {WINDOW_SECONDS} SECONDS")).alias("forecast_window_start"),
        F.col("lag0").alias("last_pm2_5_avg"),
        forecast.cast("double").alias("forecast_pm2_5"),
        pm25_aqi(forecast).alias("forecast_aqi"),
    )


def score_forecast(mart: DataFrame, holdout_days: int = 3) -> DataFrame:
    """Held-out accuracy of the window forecast: model versus persistence, mean absolute error.

    The model is fitted on windows before the last ``holdout_days`` of the
    mart and scored on the windows after, against persistence (next window
    equals this one), the baseline any forecast must beat.
    """
    from pyspark.ml.feature import VectorAssembler

    feats = forecast_features(mart)
    cut = mart.select(F.max("window_start") - F.expr(f"INTERVAL {int(holdout_days)} DAYS")).first()[0]
    model = fit_forecast_model(feats.where(F.col("window_start") < F.lit(cut)))
    test = VectorAssembler(inputCols=list(FORECAST_FEATURES), outputCol="features").transform(
        feats.where((F.col("window_start") >= F.lit(cut)) & F.col("target").isNotNull()))
    return model.transform(test).agg(
        F.count(F.lit(1)).cast("bigint").alias("windows"),
        F.avg(F.abs(F.greatest(F.col("prediction"), F.lit(0.0)) - F.col("target"))).alias("model_mae"),
        F.avg(F.abs(F.col("lag0") - F.col("target"))).alias("persistence_mae"),
    )
