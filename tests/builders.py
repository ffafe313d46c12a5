"""Small landed topics built inside tests.

All messages here are made up for the tests: sensor lines ``id,ts,temp`` and text lines.
"""

from __future__ import annotations

import datetime as dt

from rillet.sources.topic import LANDED_SCHEMA

BASE = dt.datetime(2026, 3, 2, 0, 0, 0)


def landed(spark, values, partition=0, step_ms=1000, times=None):
    """One message per value, in arrival order, on one partition."""
    rows = []
    for i, value in enumerate(values):
        at = times[i] if times is not None else BASE + dt.timedelta(milliseconds=i * step_ms)
        rows.append((partition, i, at, value))
    return spark.createDataFrame(rows, LANDED_SCHEMA)


def sensor_lines(rows):
    """Lines ``id,ts,temp`` from tuples."""
    return [f"{i},{ts},{temp}" for i, ts, temp in rows]


# Six sample sensor readings (id, ts in epoch seconds, temp), used by several tests.
SIX = [("sensor_1", 1547718199, 35.8), ("sensor_6", 1547718201, 15.4),
       ("sensor_7", 1547718202, 6.7), ("sensor_10", 1547718205, 38.1),
       ("sensor_1", 1547718200, 36.5), ("sensor_1", 1547718201, 34.2)]
