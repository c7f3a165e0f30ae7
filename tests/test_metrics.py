import math
from datetime import datetime, timedelta

import numpy as np

from waypost.functions.metric_keys import metric_key
from waypost.operators import metrics

LOG = "ts timestamp_ntz, method string, path string, status int, duration_ms bigint"
S = datetime(2018, 5, 1)


def test_metric_keys(spark):
    rows = [
        (200, "GET", "/routes/5"), (200, "GET", "/routes"), (200, "GET", "//routes"), (200, "PUT", "/paths/1/x"),
        (201, "POST", "/paths"), (404, "GET", "/x"), (500, "GET", "/"), (200, "GET", "/"), (200, "GET", "/current-routes/"),
        (200, "get", "/Routes/1"), (199, "GET", "/a"),
    ]
    df = spark.createDataFrame(rows, "status int, method string, path string")
    got = [r[0] for r in df.select(metric_key(df.status, df.method, df.path)).collect()]
    assert got == [
        "200.GET.route", "200.GET.routes", "200.GET.routes", "200.PUT.path", "201.POST.paths", "NON2XX.ALL",
        "NON2XX.ALL", None, "200.GET.current-routes", "200.get.Routes", "NON2XX.ALL",
    ]


def test_latency_stats_match_numpy(spark):
    rng = np.random.default_rng(7)
    durations = [int(x) for x in rng.integers(0, 500, 400)]
    rows = [(S + timedelta(seconds=i), "GET", "/routes", 200, d) for i, d in enumerate(durations)]
    rows.append(rows[0])  # an exact repeat counts once
    out = metrics.request_latency_stats(spark.createDataFrame(rows, LOG)).collect()[0]
    arr = np.array(durations, dtype=float)
    assert out["count"] == 400 and out["min"] == arr.min() and out["max"] == arr.max()
    assert math.isclose(out["mean"], arr.mean()) and math.isclose(out["stddev"], arr.std())
    for name, q in zip(metrics.PERCENTILE_NAMES, metrics.PERCENTILES):
        assert math.isclose(out[name], float(np.percentile(arr, q * 100)), rel_tol=1e-9)


def test_approx_percentiles_rank_error(spark):
    rng = np.random.default_rng(3)
    durations = sorted(int(x) for x in rng.lognormal(3, 1, 3000))
    rows = [(S + timedelta(seconds=i), "GET", "/paths", 200, d) for i, d in enumerate(durations)]
    out = metrics.approx_latency_percentiles(spark.createDataFrame(rows, LOG)).collect()[0]
    n = len(durations)
    prev = out["min"]
    for name, q in zip(metrics.PERCENTILE_NAMES, metrics.PERCENTILES):
        v = out[name]
        ranks = [i for i, d in enumerate(durations) if d == v]
        assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1
        assert prev <= v <= out["max"]
        prev = v


def test_rates_follow_formula(spark):
    start, now = S, S + timedelta(minutes=10)
    times = [start + timedelta(seconds=s) for s in (0, 1, 7, 100, 599.5)]
    rows = [(t, "GET", "/routes", 200, 1) for t in times] + [(now, "GET", "/routes", 200, 1), (start - timedelta(seconds=1), "GET", "/routes", 200, 1)]
    out = metrics.request_rates(spark.createDataFrame(rows, LOG), start, now).collect()[0]
    n_ticks = 120
    ticks = [int((t - start).total_seconds() // 5) + 1 for t in times]
    assert out["count"] == 5 and math.isclose(out["mean_rate"], 5 / 600)
    for m, col in ((1, "m1_rate"), (5, "m5_rate"), (15, "m15_rate")):
        a = 1 - math.exp(-5 / (60 * m))
        r = [0.0] * (n_ticks + 1)
        for t in ticks:
            r[t] += 1 / 5
        want = (1 - a) ** (n_ticks - 1) * r[1] + sum(a * (1 - a) ** (n_ticks - i) * r[i] for i in range(2, n_ticks + 1))
        assert math.isclose(out[col], want, rel_tol=1e-9, abs_tol=1e-15)


def test_recent_latency_equals_plain_weights(spark):
    rng = np.random.default_rng(9)
    times = [S + timedelta(microseconds=int(x)) for x in rng.integers(-3_600_000_000, 6 * 3_600_000_000, 300)]
    times = [t for t in times if not S + timedelta(hours=2) <= t < S + timedelta(hours=3)] + [S, S + timedelta(hours=1)]
    rows = [(t, "GET", f"/{rng.choice(['routes', 'paths'])}", 200, int(rng.integers(1, 40))) for t in times]
    end = S + timedelta(minutes=5 * 60 + 10)
    found = metrics.recent_latency(spark.createDataFrame(rows + rows[:20], LOG), S, end).collect()
    seen = {(r.report_at, r.metric_key) for r in found}
    expected = 0
    for i in range(1, 6):
        at = S + timedelta(hours=i)
        for key in ("routes", "paths"):
            own = [(t, d) for t, _, p, _, d in rows if p == f"/{key}" and t < at]
            recent = [t for t, _ in own if t >= at - timedelta(hours=1)]
            if not recent:
                assert (at, f"200.GET.{key}") not in seen
                continue
            expected += 1
            weights = [(d, math.exp(-0.015 * (max(recent) - t).total_seconds())) for t, d in own]
            total = sum(w for _, w in weights)
            row = next(r for r in found if (r.report_at, r.metric_key) == (at, f"200.GET.{key}"))
            assert row.requests == len(recent) and row.last_at == max(recent)
            assert math.isclose(row["mean"], sum(d * w for d, w in weights) / total, rel_tol=1e-9)
            for name, q in zip(metrics.PERCENTILE_NAMES, metrics.PERCENTILES):
                assert row[name] == max(d for d, _ in weights if sum(w for e, w in weights if e < d) <= (q + 1e-9) * total)
    assert expected == len(found)
