"""Cleaning of readings for analysis: sender retries, clocks that run wrong, true hourly means, silent sensors.

Every step that needs a sensor's readings in order uses the scan of ``rillet.operators.scan``,
so a sensor with a large share of all readings is split over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.functions.readings import exact_sum
from rillet.functions.timecols import MICROS
from rillet.operators.scan import Chunking, running
from rillet.sources.topic import arrival_order

#: Holds sums and differences of any 64-bit numbers.
WIDE = "decimal(20,0)"
HOUR = 3600


def without_retries(readings: DataFrame, within_seconds: float = 2.0) -> DataFrame:
    """Readings without those that a sender repeated.

    A reading is a retry if the same id, ts and temp arrived at most ``within_seconds`` before,
    be that a retry or not.
    """
    marked = running(readings, ["id", "ts", "temp"], arrival_order(), "log_time", {"__before": ("prev", "log_time")})
    waited = F.unix_micros("log_time") - F.unix_micros("__before")
    return marked.where(F.col("__before").isNull() | (waited > int(within_seconds * MICROS))).drop("__before")


def clock_lags(readings: DataFrame, tolerance: int = 1) -> DataFrame:
    """Per sensor (id, lag): the median of arrival time less event time in whole seconds, 0 within ``tolerance``.

    Of two middle values the lower one counts.  The exact median is found on the counts of
    each delay, which are far fewer than the readings.
    """
    delay = F.unix_seconds("log_time").cast(WIDE) - F.col("ts").cast(WIDE)
    counts = readings.groupBy("id", delay.cast(WIDE).alias("delay")).agg(F.count(F.lit(1)).alias("n"))
    # A delay beyond 64 bits has no place in time, but sorts behind all others of its chunk.
    held = F.coalesce(F.col("delay").try_cast("bigint"), F.when(F.col("delay") > 0, 2**63 - 1).otherwise(-2**63))
    upto = running(counts.withColumn("held", held), ["id"], [F.col("held"), F.col("delay")], "held", {"upto": ("sum", "n")})
    totals = counts.groupBy("id").agg(F.sum("n").alias("total"))
    median = upto.join(totals, "id").where(F.col("upto") * 2 >= F.col("total")).groupBy("id").agg(F.min("delay").alias("lag"))
    return median.select("id", F.when(F.abs("lag") <= tolerance, 0).otherwise(F.col("lag")).cast(WIDE).alias("lag"))


def with_true_event_time(readings: DataFrame) -> DataFrame:
    """Add ``event_ts``, the event time on a right clock, and ``clock_lag``, by which the sensor's clock is behind.

    Either is null if it doesn't fit 64 bits.
    """
    lags = clock_lags(readings)
    return readings.join(lags, "id").withColumn("event_ts", (F.col("ts").cast(WIDE) + F.col("lag")).try_cast("bigint")) \
        .withColumn("clock_lag", F.col("lag").try_cast("bigint")).drop("lag")


def hour_of(seconds: Column) -> Column:
    """The start of the hour that a time in whole seconds lies in, without a detour over floating point."""
    return F.try_subtract(seconds, F.pmod(seconds, F.lit(HOUR)))


def hourly_means(readings: DataFrame, at_most: int = HOUR) -> DataFrame:
    """Per sensor and hour (id, hour_start, covered_s, temp_mean): the mean temperature weighted by time.

    A temperature holds until the sensor's next event time, but for ``at_most`` seconds, which may be
    no more than an hour.  Of readings with the same event time, the last to arrive counts.
    """
    if not 0 < at_most <= HOUR:
        raise ValueError("a temperature can hold for an hour at most")
    latest = readings.groupBy("id", "ts").agg(F.max_by("temp", F.struct(*arrival_order())).alias("temp"))
    held = running(latest, ["id"], [F.col("ts")], "ts", {"since": ("prev", "ts"), "was": ("prev", "temp")}).where("since is not null")
    lasted = F.least(F.coalesce(F.try_subtract("ts", "since"), F.lit(at_most)), F.lit(at_most).cast("bigint"))
    here = F.least("lasted", HOUR - F.pmod("since", F.lit(HOUR)))
    parts = F.array(F.struct(hour_of(F.col("since")).alias("hour_start"), F.col("here").alias("s")),
                    F.struct(F.try_add(hour_of(F.col("since")), F.lit(HOUR)).alias("hour_start"), (F.col("lasted") - F.col("here")).alias("s")))
    pieces = held.withColumn("lasted", lasted).withColumn("here", here).select("id", "was", F.inline(parts)).where("s > 0")
    return pieces.groupBy("id", "hour_start").agg(
        F.sum("s").alias("covered_s"), exact_sum(F.col("was") * F.col("s")).alias("total")).select(
        "id", "hour_start", "covered_s", (F.col("total") / F.col("covered_s")).alias("temp_mean"))


def silent_sensors(readings: DataFrame, known: DataFrame, now_micros: int | None,
                   chunking: Chunking | None = None) -> DataFrame:
    """Sensors that have been silent for longer than ever between two readings, and ``known`` ones (id) without any.

    Returns (id, last_seen, silence_s, longest_pause_s), with nulls for a sensor without readings.
    One with a single reading has no pause to compare with and isn't listed.
    """
    paused = F.unix_micros("log_time") - F.unix_micros("before")
    seen = running(readings, ["id"], arrival_order(), "log_time", {"before": ("prev", "log_time")}, chunking=chunking).groupBy("id").agg(
        F.max("log_time").alias("last_seen"), F.max(paused).alias("pause"))
    silence = F.lit(now_micros).cast("bigint") - F.unix_micros("last_seen")
    both = seen.join(known.select("id").distinct(), "id", "full")
    return both.where(F.col("last_seen").isNull() | (silence > F.col("pause"))).select(
        "id", "last_seen", (silence / MICROS).alias("silence_s"), (F.col("pause") / MICROS).alias("longest_pause_s"))
