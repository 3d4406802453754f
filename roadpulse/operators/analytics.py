"""Congestion analytics over the last revisions of the window history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadpulse.config import SLIDE_SECONDS, STATUS_CLEAR, STATUS_CONGESTED, STATUS_SLOW

# Congestion that starts on a neighbour within this time counts as spread.
SPREAD_SECONDS = 300

# Sums of squares per window below this, in (km/h)², are rounding of equal speeds.
ROUNDING = 1e-18


def segment_hourly_profile(last: DataFrame) -> DataFrame:
    """Per segment and hour of day: windows, mean speed and pings."""
    rows = last.filter(~F.isnan("avg_speed"))
    return (rows.groupBy("segment_id", F.hour("window_start").alias("hour"))
                .agg(F.count(F.lit(1)).alias("windows"),
                     F.avg(F.col("avg_speed").cast("double")).alias("mean_speed"),
                     F.sum("vehicle_count").cast("bigint").alias("pings")))


def congestion_share_daily(last: DataFrame) -> DataFrame:
    """Per segment and UTC day: windows by status and the congested share."""
    st = F.col("status")
    out = (last.groupBy("segment_id", F.to_date("window_start").alias("day"))
               .agg(F.count(F.lit(1)).alias("windows"),
                    F.count(F.when(st == STATUS_CLEAR, 1)).alias("clear"),
                    F.count(F.when(st == STATUS_SLOW, 1)).alias("slow"),
                    F.count(F.when(st == STATUS_CONGESTED, 1)).alias("congested"),
                    F.count(F.when(st.isNull(), 1)).alias("unlabelled")))
    return out.withColumn("congested_share", (F.col("congested") / F.col("windows")).cast("double"))


def top_congested_segments(last: DataFrame, k: int = 10) -> DataFrame:
    """Per day, the ``k`` segments with the most congested windows (ties by
    segment id); Spark keeps only the top rows per day before the sort."""
    counts = (last.filter(F.col("status") == STATUS_CONGESTED)
                  .groupBy(F.to_date("window_start").alias("day"), "segment_id")
                  .agg(F.count(F.lit(1)).alias("congested_windows")))
    w = Window.partitionBy("day").orderBy(F.desc("congested_windows"), F.asc("segment_id"))
    return (counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
                  .select("day", F.col("rank").cast("int"), "segment_id", "congested_windows"))


def congestion_episodes(last: DataFrame, slide_seconds: int = SLIDE_SECONDS) -> DataFrame:
    """Maximal runs of congested windows of a segment, each starting exactly
    one slide after the previous one (gaps and islands)."""
    cong = last.filter(F.col("status") == STATUS_CONGESTED)
    w = Window.partitionBy("segment_id").orderBy("window_start")
    since = F.unix_micros("window_start") - F.unix_micros(F.lag("window_start").over(w))
    begins = F.coalesce(since != slide_seconds * 1_000_000, F.lit(True)).cast("int")
    return (cong.withColumn("_begins", begins).withColumn("_run", F.sum("_begins").over(w))
                .groupBy("segment_id", "_run")
                .agg(F.min("window_start").alias("episode_start"),
                     F.max_by("window_end", "window_start").alias("episode_end"),
                     F.count(F.lit(1)).alias("windows"),
                     F.min("avg_speed").alias("min_speed"),
                     F.avg(F.col("avg_speed").cast("double")).alias("mean_speed"))
                .drop("_run"))


def status_transitions(last: DataFrame, slide_seconds: int = SLIDE_SECONDS) -> DataFrame:
    """Status changes between windows of a segment one slide apart."""
    a = last.select("segment_id", F.col("window_start").alias("_t"), F.col("status").alias("from_status"))
    b = last.select("segment_id",
                    (F.col("window_start") - F.make_interval(secs=F.lit(slide_seconds))).alias("_t"),
                    F.col("status").alias("to_status"))
    steps = a.join(b, ["segment_id", "_t"]).filter(~F.col("from_status").eqNullSafe(F.col("to_status")))
    return steps.groupBy("segment_id", "from_status", "to_status").agg(
        F.count(F.lit(1)).alias("transitions"))


def speed_anomalies(last: DataFrame, min_windows: int = 20, z_limit: float = 3.0) -> DataFrame:
    """Windows whose mean speed lies more than ``z_limit`` population standard
    deviations from their segment's mean at that hour of day."""
    rows = last.filter(~F.isnan("avg_speed")).withColumn("_h", F.hour("window_start")) \
               .withColumn("_x", F.col("avg_speed").cast("double"))
    stats = (rows.groupBy("segment_id", "_h")
                 .agg(F.count(F.lit(1)).alias("_n"), F.avg("_x").alias("group_mean"),
                      F.stddev_pop("_x").alias("group_std"))
                 .filter((F.col("_n") >= min_windows) & (F.col("group_std") > 0)))
    z = (F.col("_x") - F.col("group_mean")) / F.col("group_std")
    return (rows.join(stats, ["segment_id", "_h"])
                .filter(F.abs(F.col("_x") - F.col("group_mean")) > F.lit(z_limit) * F.col("group_std"))
                .select("segment_id", "window_start", "avg_speed", "group_mean", "group_std", z.alias("z")))


def congestion_spread(episodes: DataFrame, neighbors: DataFrame, within_seconds: int = SPREAD_SECONDS) -> DataFrame:
    """Per ordered pair of neighbouring segments, how often congestion on the
    first is followed by congestion that starts on the second.

    Only later starts within ``within_seconds`` count, the first of them for
    the delay.  Starts are matched by time buckets of that length: the follower
    lies in the same bucket or the next.
    """
    starts = episodes.select("segment_id", "episode_start")
    span = within_seconds * 1_000_000
    bucket = F.floor(F.unix_micros("episode_start") / F.lit(span))
    pairs = neighbors.select(F.explode(F.array(
        F.struct(F.col("segment_a").alias("from_segment"), F.col("segment_b").alias("to_segment")),
        F.struct(F.col("segment_b").alias("from_segment"), F.col("segment_a").alias("to_segment")))).alias("_p")).select("_p.*")
    leading = (starts.join(pairs, F.col("segment_id") == F.col("from_segment"))
                     .select("from_segment", "to_segment", F.col("episode_start").alias("_led"),
                             F.explode(F.array(bucket, bucket + 1)).alias("_bucket")))
    following = starts.select(F.col("segment_id").alias("to_segment"), bucket.alias("_bucket"), "episode_start")
    delay = F.unix_micros("episode_start") - F.unix_micros("_led")
    followed = (leading.join(following, ["to_segment", "_bucket"]).withColumn("_delay", delay)
                       .filter((F.col("_delay") > 0) & (F.col("_delay") <= span))
                       .groupBy("from_segment", "to_segment", "_led").agg(F.min("_delay").alias("_delay"))
                       .groupBy("from_segment", "to_segment")
                       .agg(F.count(F.lit(1)).alias("followed"), (F.avg("_delay") / F.lit(1e6)).alias("mean_delay_s")))
    counts = starts.groupBy(F.col("segment_id").alias("from_segment")).agg(F.count(F.lit(1)).alias("episodes"))
    return (pairs.join(counts, "from_segment").join(followed, ["from_segment", "to_segment"], "left")
                 .withColumn("followed", F.coalesce("followed", F.lit(0)))
                 .select("from_segment", "to_segment", "episodes", "followed",
                         (F.col("followed") / F.col("episodes")).alias("share"), "mean_delay_s"))


def speed_shifts(last: DataFrame, min_windows: int = 20, min_explained: float = 0.01) -> DataFrame:
    """Per segment, the moment at which its usual speed changed most for good.

    Speeds are taken relative to the segment's mean at that hour of day.  Every
    split into an earlier and a later part of at least ``min_windows`` is tried;
    the one that leaves the least squares around the two means wins, the earliest
    of equal ones.  Running sums give them all in one pass over the windows.
    """
    speed = F.col("avg_speed").cast("double")
    rows = last.filter(speed.isNotNull() & ~F.isnan(speed) & (F.abs(speed) < float("inf"))).select(
        "segment_id", "window_start", speed.alias("_x"), F.hour("window_start").alias("_h"))
    means = rows.groupBy("segment_id", "_h").agg(F.avg("_x").alias("_mean"))
    rows = rows.join(means, ["segment_id", "_h"]).withColumn("_d", F.col("_x") - F.col("_mean"))
    segment = Window.partitionBy("segment_id")
    earlier = segment.orderBy("window_start").rowsBetween(Window.unboundedPreceding, -1)
    n, total = F.col("_n"), F.col("_sum")
    before, sum_before = F.col("_before"), F.col("_sum_before")
    after, sum_after = n - before, total - sum_before
    # What the split takes off the squares around the overall mean.
    gain = sum_before * sum_before / before + sum_after * sum_after / after - total * total / n
    squares = F.col("_squares") - total * total / n
    splits = (rows.select("segment_id", "window_start", F.count(F.lit(1)).over(segment).alias("_n"),
                          F.sum("_d").over(segment).alias("_sum"), F.sum(F.col("_d") * F.col("_d")).over(segment).alias("_squares"),
                          F.count(F.lit(1)).over(earlier).alias("_before"), F.sum("_d").over(earlier).alias("_sum_before"))
                  .filter((before >= min_windows) & (after >= min_windows) & (squares > n * F.lit(ROUNDING)))
                  .select("segment_id", F.struct((gain / squares).alias("explained"), (-F.unix_micros("window_start")).alias("_t"),
                                                 F.col("window_start").alias("changed_at"), before.alias("windows_before"),
                                                 after.alias("windows_after"),
                                                 (sum_after / after - sum_before / before).alias("shift_kmh")).alias("_s")))
    return (splits.groupBy("segment_id").agg(F.max("_s").alias("_s")).filter(F.col("_s.explained") >= min_explained)
                  .select("segment_id", "_s.changed_at", "_s.windows_before", "_s.windows_after", "_s.shift_kmh", "_s.explained"))
