"""Stored KPIs of every slice, and requests that contradict the business's rules."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

import pytest

from tests.conftest import data_dir
from tests.fixtures import CUSTOMERS, REQUESTS, SUPPLIERS, write_extracts
from verdelake.plans import catalog
from verdelake.plans.cube import kpi_cube, stored_kpis


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    target = str(tmp_path_factory.mktemp("cube"))
    return target, {tuple(r[:3]): tuple(r[3:]) for r in catalog.kpi_cube(spark, data_dir("sf0.001"), target).collect()}


def test_cube_equals_slices(spark, stored):
    root, (target, cube) = data_dir("sf0.001"), stored
    grid = {tuple(r[:3]): tuple(r[3:]) for r in catalog.kpi_grid(spark, root).collect()}
    assert {k: v for k, v in cube.items() if not {"Tutte", "Tutti"} & set(k)} == grid
    zone, period, activity = max(grid, key=lambda k: grid[k][0])
    for choice in ({}, {"zone": zone}, {"period": period}, {"zone": zone, "activity": activity}, {"zone": "nowhere"}):
        expected = tuple(catalog.sliced_kpis(spark, root, **choice).first())
        assert tuple(stored_kpis(spark, target, **choice).first()) == expected
    counts = Counter()
    for (z, p, a), figures in cube.items():
        if p != "Tutti":
            counts[z, a] += figures[0]
    assert counts == {(z, a): figures[0] for (z, p, a), figures in cube.items() if p == "Tutti"}


def test_sums_are_not_moved_once_repeated(spark):
    """Each customer's sums count for eight choices; what is shuffled after that are the totals of each choice."""
    view = spark.createDataFrame([("Lazio", "2026-01", "potatura", "CL0001", "completata", Decimal("1.00"), 5)], "zone string, period string, activity string, customer_id string, status string, amount decimal(18,2), duration_min int")
    plan = kpi_cube(view)._jdf.queryExecution().executedPlan().toString()
    assert plan[: plan.index("Generate")].count("Exchange") == 1


def test_incoherent_requests(spark, tmp_path):
    """Made-up visits: each changes one thing of a completed visit of 30 to 75 minutes in Lazio."""
    good = ("CL0001", "FR0001", "OP0001", "2026-01-10 08:15", "100.50", "60", "completata")
    changes = [
        {}, {0: "CL0003"}, {1: "FR0003"}, {5: "29"}, {5: "30"}, {5: "75"}, {5: "76"}, {5: None},
        {5: "75", 6: "in ritardo"}, {5: "76", 6: "in ritardo"},
        {4: "0", 5: None, 6: "annullata"}, {4: "5", 5: "0", 6: "annullata", 0: "CL0003"}, {4: None, 5: None, 6: "annullata"},
    ]
    rows = [(f"RQ{i:04d}", *[c.get(j, v) for j, v in enumerate(good)]) for i, c in enumerate(changes)]
    root = write_extracts(spark, str(tmp_path), requests=rows)
    assert sorted(map(tuple, catalog.incoherent_requests(spark, root).collect())) == [
        ("RQ0001", "customer_zone", "Valle d'Aosta"),
        ("RQ0002", "supplier_zone", "Valle d'Aosta"),
        ("RQ0003", "duration", "29"),
        ("RQ0006", "duration", "76"),
        ("RQ0008", "duration", "75"),
        ("RQ0011", "cancelled_amount", "5.00"),
        ("RQ0011", "customer_zone", "Valle d'Aosta"),
        ("RQ0011", "duration", "0"),
    ]


def test_load_without_a_valid_request(spark, tmp_path):
    """All statuses of these made-up requests are unknown."""
    root = write_extracts(spark, str(tmp_path), requests=[(*r[:7], "sospesa") for r in REQUESTS])
    report = {r.table_name: r.rows_written for r in catalog.build_warehouse(spark, root).collect()}
    assert report == {"customers": len(CUSTOMERS), "suppliers": len(SUPPLIERS), "operators": 3, "dates": 0, "requests": 0, "quarantine": 0}
    assert catalog.write_requests_by_period(spark, root).count() == 0
    assert tuple(catalog.kpi_cube(spark, root).collect()) == ()
    assert catalog.sliced_kpis(spark, root).first() == (0, Decimal("0.00"), 0.0, 0.0)
