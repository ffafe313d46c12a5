"""The no-drop temperature alert on a stream, with a timer per sensor.

Per sensor the state holds the last temperature and at most one deadline.  A
micro-batch's readings of a sensor are applied in arrival order (the rule of
``rillet.operators.detectors``); a deadline that passes before the sensor's next
reading fires from the timer: the state's timeout is set to the deadline on the
stored broker time ``log_time``, and Spark calls the function again once the
watermark on ``log_time`` passes it.  Either way the alert is ``(id, armed_at,
deadline)``, so the stream emits the same alerts as the batch job; deadlines
still pending when the input ends stay pending, as on a live stream.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

ALERT_SCHEMA = "id string, armed_at timestamp, deadline timestamp"
STATE_SCHEMA = "last double, deadline_us long, armed_us long"
ARRIVAL = ["log_time", "kafka_partition", "kafka_offset"]


def stream_no_drop_alerts(readings: DataFrame, interval_seconds: float = 10.0,
                          timer_delay: str = "1 hour") -> DataFrame:
    """Processing-time no-drop alerts on a stream of readings (append mode).

    Timers run on a watermark on ``log_time``, ``timer_delay`` behind the newest message.  A
    topic partition that lags further behind than this raises no alerts for what it missed.
    """
    interval = int(round(interval_seconds * 1_000_000))
    order = list(ARRIVAL)

    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        # Self-contained (no helpers of this package) so executors need only pandas.
        def ts(us):
            return pd.Timestamp(int(us), unit="us")

        (sensor,) = key
        last, deadline, armed = state.get if state.exists else (None, None, None)
        alerts = []
        if state.hasTimedOut:
            if deadline is not None:
                alerts.append((sensor, ts(armed), ts(deadline)))
            state.update((last, None, None))
            yield pd.DataFrame(alerts, columns=["id", "armed_at", "deadline"])
            return
        frame = pd.concat(list(batches), ignore_index=True).sort_values(order, kind="stable")
        times = frame["__t"].to_numpy()
        temps = frame["temp"].to_numpy()
        for t, temp in zip(times, temps):
            t = int(t)
            if deadline is not None and t > deadline:
                alerts.append((sensor, ts(armed), ts(deadline)))
                deadline, armed = None, None
            if last is None or (temp > last and deadline is None):
                deadline, armed = t + interval, t
            elif temp < last:
                deadline, armed = None, None
            last = float(temp)
        state.update((last, deadline, armed))
        if deadline is not None:
            state.setTimeoutTimestamp(deadline // 1000)
        yield pd.DataFrame(alerts, columns=["id", "armed_at", "deadline"])

    timed = readings.withWatermark("log_time", timer_delay) if timer_delay else readings
    staged = (timed
              .select("id", "temp", *ARRIVAL, F.unix_micros("log_time").alias("__t")))
    return staged.groupBy("id").applyInPandasWithState(
        step, ALERT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout)
