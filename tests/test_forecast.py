"""Forecast demand: against plain weekday means, and blind to what comes later."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from tests.conftest import data_dir
from verdelake.operators.forecast import forecast_zone_demand
from verdelake.plans import catalog


def test_against_weekday_means(spark):
    root = data_dir("sf0.01")
    view = catalog.wide_view(spark, root).select("zone", "requested_at")
    seen = Counter((r.zone, r.requested_at.date()) for r in view.collect())
    first, last = min(d for _, d in seen), max(d for _, d in seen)
    cutoff = last - dt.timedelta(days=28)
    rows = catalog.forecast_zone_demand(spark, root).collect()
    assert len(rows) == 28 * len({z for z, d in seen if d <= cutoff})

    past = [first + dt.timedelta(days=i) for i in range((cutoff - first).days + 1)]
    ours = plain = 0.0
    for r in rows:
        assert r.requests == seen[r.zone, r.date] and r.forecast >= 0
        same = [d for d in past if d.weekday() == r.date.weekday()]
        ours += (r.forecast - r.requests) ** 2
        plain += (sum(seen[r.zone, d] for d in same) / len(same) - r.requests) ** 2
    assert ours <= 1.1 * plain

    early = forecast_zone_demand(view, cutoff)
    blind = forecast_zone_demand(view.where(f"requested_at < date'{cutoff}' + interval 1 day"), cutoff)
    assert sorted((r.zone, r.date, r.forecast) for r in early.collect()) == sorted((r.zone, r.date, r.forecast) for r in blind.collect())
    assert {r.requests for r in blind.collect()} == {None}


def test_short_and_empty_history(spark):
    visits = [("Lazio", dt.datetime(2026, 1, 5, 9)), ("Lazio", dt.datetime(2026, 1, 5, 10)), ("Veneto", dt.datetime(2026, 1, 7, 9))]
    view = spark.createDataFrame(visits, "zone string, requested_at timestamp_ntz")
    found = {(r.zone, r.date): (r.forecast, r.requests) for r in forecast_zone_demand(view, dt.date(2026, 1, 6)).collect()}
    assert len(found) == 28
    assert found["Lazio", dt.date(2026, 1, 7)] == (0.0, 0)
    assert found["Lazio", dt.date(2026, 1, 12)] == (2.0, None)
    assert forecast_zone_demand(view).collect() == []
    assert forecast_zone_demand(view.limit(0)).collect() == []
