"""Approximate jobs against brute-force answers computed with DuckDB over the same tables."""

import math

import pytest

from rillet.plans import reference_sql as sql
from rillet.plans import sensors, words
from tests.compare import duckdb_answer


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_sensors_per_minute(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = {r.window_start.replace(tzinfo=None): (r.readings, r.sensors_est)
           for r in sensors.approx_distinct_sensors_per_minute(spark, data_dir).collect()}
    exact = duckdb_answer(sql.SENSOR_READINGS + """
        SELECT make_timestamp(floor(ts / 60.0)::BIGINT * 60000000) AS ws, count(*) AS n,
               count(DISTINCT id) AS d FROM readings GROUP BY 1""", data_dir)
    assert len(got) == len(exact)
    errors = []
    for ws, n, d in exact.itertuples(index=False):
        readings, est = got[ws.to_pydatetime()]
        assert readings == n
        if d <= 100:
            assert est == d
        errors.append(abs(est - d) / d)
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_distinct_words_per_minute(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    got = {r.window_start.replace(tzinfo=None): (r.exact_tokens, r.distinct_est)
           for r in words.approx_distinct_words_per_minute(spark, data_dir).collect()}
    exact = duckdb_answer(sql.WORD_TOKENS + """
        SELECT make_timestamp(floor(epoch_us(log_time) / 60000000.0)::BIGINT * 60000000) AS ws,
               count(*) AS n, count(DISTINCT word) AS d FROM tokens GROUP BY 1""", data_dir)
    errors = []
    for ws, n, d in exact.itertuples(index=False):
        tokens, est = got[ws.to_pydatetime()]
        assert tokens == n
        errors.append(abs(est - d) / d)
    assert max(errors) <= 0.15 and sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_delay_quantiles_rank_error(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    delays = duckdb_answer(sql.SENSOR_READINGS + """
        SELECT kafka_partition, (epoch_us(log_time) - ts * 1000000) / 1e6 AS d FROM readings""", data_dir)
    for r in sensors.arrival_delay_quantiles(spark, data_dir).collect():
        values = sorted(delays[delays.kafka_partition == r.kafka_partition].d)
        n = len(values)
        assert r.readings == n and math.isclose(r.max_delay, values[-1], abs_tol=1e-9)
        for q, got in ((0.5, r.p50), (0.99, r.p99), (0.999, r.p999)):
            lo = sum(v < got - 1e-9 for v in values)
            hi = sum(v <= got + 1e-9 for v in values)
            target = q * n
            assert lo - 0.001 * n - 1 <= target <= hi + 0.001 * n + 1


def test_heavy_hitters_bounds(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    counts = duckdb_answer(sql.WORD_TOKENS + " SELECT word, count(*) AS c FROM tokens GROUP BY word", data_dir)
    total = counts.c.sum()
    got = {r.word: r.count_est for r in words.heavy_hitter_words(spark, data_dir).collect()}
    true = dict(zip(counts.word, counts.c))
    for word, c in true.items():
        if c >= 0.001 * total:
            assert word in got
    for word, est in got.items():
        assert true[word] >= 0.9 * 0.001 * total
        assert true[word] <= est <= true[word] + 0.0001 * total


def test_sensor_delay_profile(spark, data_root):
    data_dir = f"{data_root}/odd"
    exact = duckdb_answer(sql._with_wm(2) + """
        SELECT id, count(*) AS n, max((epoch_us(log_time) - ts * 1000000) / 1e6) AS mx,
               count(*) FILTER (WHERE ts <= wm_s) AS late,
               list((epoch_us(log_time) - ts * 1000000) / 1e6 ORDER BY 1) AS ds
        FROM rwm GROUP BY id""", data_dir)
    got = {r.id: r for r in sensors.sensor_delay_profile(spark, data_dir).collect()}
    assert set(got) == set(exact.id)
    for sensor, n, mx, late, ds in exact.itertuples(index=False):
        r = got[sensor]
        assert (r.readings, r.late) == (n, late) and math.isclose(r.max_delay, mx, abs_tol=1e-9)
        values = sorted(ds)
        lo = sum(v < r.p50 - 1e-9 for v in values)
        hi = sum(v <= r.p50 + 1e-9 for v in values)
        assert lo - 0.001 * n - 1 <= 0.5 * n <= hi + 0.001 * n + 1
