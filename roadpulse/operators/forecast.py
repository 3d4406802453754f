"""Next-window congestion forecast from recent history windows.

A first-order model learned with grouped counts: for each segment's window,
the features are its status, the status of the window one slide earlier and
the hour of day; the target is the status of the window one slide later.
The most frequent next status per feature combination (ties by name) is the
forecast, backed off to (status, hour), then to status alone, when a
combination was seen too rarely.  Training is a few grouped counts, so it scales
with the history; no rows are sampled.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.config import SLIDE_SECONDS

NO_STATUS = "none"

# A combination of features seen less often says nothing.
LEAST_CASES = 30


def _shift(last: DataFrame, seconds: int, name: str) -> DataFrame:
    return last.select("segment_id", (F.col("window_start") + F.make_interval(secs=F.lit(seconds)))
                       .alias("window_start"), F.coalesce("status", F.lit(NO_STATUS)).alias(name))


def features(last: DataFrame, slide_seconds: int = SLIDE_SECONDS) -> DataFrame:
    """Per window: current status, previous status, hour, and the next
    window's status (null when there is no next window)."""
    cur = last.select("segment_id", "window_start",
                      F.coalesce("status", F.lit(NO_STATUS)).alias("status"),
                      F.hour("window_start").alias("hour"))
    prev = _shift(last, slide_seconds, "prev_status")
    nxt = _shift(last, -slide_seconds, "next_status")
    return (cur.join(prev, ["segment_id", "window_start"], "left")
               .join(nxt, ["segment_id", "window_start"], "left")
               .withColumn("prev_status", F.coalesce("prev_status", F.lit(NO_STATUS))))


def _best(counts: DataFrame, keys: list[str], name: str, least: int = 1) -> DataFrame:
    ranked = counts.groupBy(*keys, "next_status").agg(F.count(F.lit(1)).alias("_n"))
    return (ranked.groupBy(*keys)
                  .agg(F.max_by("next_status", F.struct("_n", F.col("next_status"))).alias(name),
                       (F.max("_n") / F.sum("_n")).alias(name + "_p"), F.sum("_n").alias("_cases"))
                  .filter(F.col("_cases") >= least).drop("_cases"))


def train(feats: DataFrame) -> dict:
    """Frequency tables of the next status at three levels of detail."""
    known = feats.filter(F.col("next_status").isNotNull())
    return {
        "full": _best(known, ["status", "prev_status", "hour"], "f1", LEAST_CASES),
        "hour": _best(known, ["status", "hour"], "f2", LEAST_CASES),
        "status": _best(known, ["status"], "f3"),
    }


def predict(model: dict, feats: DataFrame) -> DataFrame:
    """Forecast and its training frequency for each feature row."""
    out = (feats.join(F.broadcast(model["full"]), ["status", "prev_status", "hour"], "left")
                .join(F.broadcast(model["hour"]), ["status", "hour"], "left")
                .join(F.broadcast(model["status"]), ["status"], "left"))
    return out.withColumn("predicted_status", F.coalesce("f1", "f2", "f3")) \
              .withColumn("probability", F.coalesce("f1_p", "f2_p", "f3_p"))


def status_forecast(last: DataFrame, slide_seconds: int = SLIDE_SECONDS) -> DataFrame:
    """Per segment, the forecast status of the window after its latest one."""
    feats = features(last, slide_seconds)
    model = train(feats)
    newest = Window.partitionBy("segment_id").orderBy(F.desc("window_start"))
    latest = feats.withColumn("_r", F.row_number().over(newest)).filter("_r = 1")
    pred = predict(model, latest)
    return pred.select("segment_id",
                       (F.col("window_start") + F.make_interval(secs=F.lit(slide_seconds)))
                       .alias("window_start"),
                       "status", "predicted_status", F.col("probability").cast("double"))


def backtest(last: DataFrame, learn_before: datetime, slide_seconds: int = SLIDE_SECONDS) -> DataFrame:
    """How often the forecast is right on windows from ``learn_before`` on.

    The model learns from earlier windows only.  Per status that came: windows
    with a known predecessor one slide earlier, those whose status had not
    changed, and those forecast correctly.  Where nothing was learned, the
    forecast is that nothing changes.
    """
    cut = F.lit(learn_before.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")
    model = train(features(last.filter(F.col("window_start") < cut), slide_seconds))
    came = last.filter((F.col("window_start") >= cut) & F.col("status").isNotNull())
    came = _shift(came, -slide_seconds, "actual_status")
    cases = predict(model, features(last, slide_seconds).join(came, ["segment_id", "window_start"]))
    right = F.coalesce("predicted_status", "status") == F.col("actual_status")
    return cases.groupBy("actual_status").agg(
        F.count(F.lit(1)).alias("windows"), F.count_if(F.col("status") == F.col("actual_status")).alias("unchanged"),
        F.count_if(right).alias("correct"))
