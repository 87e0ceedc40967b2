"""Forecast and anomaly models on series built by the test, with known answers."""

from __future__ import annotations

import datetime as dt

from tillroll.operators.forecast import forecast_category_revenue, hourly_revenue_anomalies

WEEKLY = {1: 50.0, 2: -20.0, 3: 0.0, 4: 10.0, 5: 30.0, 6: -40.0, 7: -30.0}


def test_forecast_recovers_trend_and_weekly_pattern(spark):
    first = dt.date(2025, 3, 3)  # a Monday
    rows = []
    for i in range(28):
        day = first + dt.timedelta(days=i)
        value = 1000 + 5 * i + WEEKLY[day.isoweekday()]
        rows.append((day, "Tea", int(value)))
    # A category that never sells on Sundays: the missing days count as zero.
    for i in range(28):
        day = first + dt.timedelta(days=i)
        if day.isoweekday() != 7:
            rows.append((day, "Cake", 100))
    totals = spark.createDataFrame(rows, "sale_date date, category string, total_amount long")
    last = first + dt.timedelta(days=27)
    out = {(r.category, r.forecast_date): r for r in
           forecast_category_revenue(totals, first, last, 7).collect()}
    assert len(out) == 14
    for k in range(1, 8):
        day = last + dt.timedelta(days=k)
        expected = 1000 + 5 * (27 + k) + WEEKLY[day.isoweekday()]
        assert abs(out[("Tea", day)].forecast_amount - expected) < 1e-6
        cake = out[("Cake", day)].forecast_amount
        assert (cake < 1e-6) if day.isoweekday() == 7 else abs(cake - 100) < 1e-6


def test_anomaly_flags_only_the_injected_spike(spark):
    first = dt.date(2025, 3, 3)
    rows = []
    for i in range(28):
        day = first + dt.timedelta(days=i)
        for hour in range(8, 20):
            wobble = (i * 7 + hour * 3) % 11 - 5  # small deterministic noise
            rows.append((day, hour, 1000 + 10 * hour + wobble))
    spike_day = first + dt.timedelta(days=16)
    rows = [(d, h, 5000) if (d, h) == (spike_day, 12) else (d, h, v) for d, h, v in rows]
    hourly = spark.createDataFrame(rows, "sale_date date, hour int, total_amount long")
    flagged = [(r.sale_date, r.hour) for r in hourly_revenue_anomalies(hourly).where("is_anomaly").collect()]
    assert flagged == [(spike_day, 12)]
