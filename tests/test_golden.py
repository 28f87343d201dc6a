"""The hand-written extracts of tests/fixtures.py through every stage, with known answers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tests.fixtures import write_extracts
from verdelake.plans import catalog


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    return write_extracts(spark, str(tmp_path_factory.mktemp("golden")))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_counts_through_cleaning(spark, root):
    assert catalog.count_invalid_status(spark, root).first().invalid_rows == 2
    assert catalog.filter_valid_status(spark, root).count() == 6
    assert catalog.clean_requests(spark, root).count() == 5


def test_date_dimension(spark, root):
    got = sorted((r.date_key, r.weekday_name, r.weekend) for r in catalog.build_date_dimension(spark, root).collect())
    assert got == [(20260110, "Sabato", 1), (20260202, "Lunedì", 0), (20260203, "Martedì", 0)]


@pytest.mark.parametrize(
    "kwargs, expected",
    [
        ({}, (5, Decimal("450.50"), 91.67, 66.67)),
        ({"zone": "Lazio"}, (3, Decimal("300.75"), 75.0, 50.0)),
        ({"period": "2026-02"}, (4, Decimal("350.00"), 107.5, 33.33)),
        ({"zone": "Veneto"}, (1, Decimal("50.00"), None, 0.0)),
        ({"zone": "Molise"}, (0, Decimal("0.00"), 0.0, 0.0)),
    ],
)
def test_sliced_kpis(spark, root, kwargs, expected):
    assert rows(catalog.sliced_kpis(spark, root, **kwargs)) == [expected]


def test_global_kpis_use_sql_rules(spark, root):
    assert rows(catalog.global_kpis(spark, root)) == [(5, Decimal("450.50"), 91.67, 66.67)]


def test_breakdowns(spark, root):
    assert dict(rows(catalog.monthly_trend(spark, root))) == {"2026-01": 1, "2026-02": 4}
    assert dict(rows(catalog.daily_trend(spark, root, period="2026-02"))) == {
        dt.date(2026, 2, 2): 2,
        dt.date(2026, 2, 3): 2,
    }
    assert dict(rows(catalog.request_trend(spark, root, period="2026-02"))) == {"2026-02-02": 2, "2026-02-03": 2}
    assert dict(rows(catalog.requests_by_zone(spark, root))) == {"Lazio": 3, "Valle d'Aosta": 1, "Veneto": 1}
    by_activity = {r.activity: (r.request_count, r.share_pct) for r in catalog.requests_by_activity(spark, root).collect()}
    assert by_activity == {"Giardinieri a domicilio": (1, 20.0), "Plant coaching": (4, 80.0)}
    assert dict(rows(catalog.requests_by_hour(spark, root))) == {8: 2, 17: 2, 21: 1}
    assert rows(catalog.status_counts(spark, root)) == [(3, 1, 1)]


def test_top_suppliers_break_ties_by_name(spark, root):
    assert rows(catalog.top_suppliers(spark, root)) == [
        (1, "Agrochimica Beta S.p.A.", Decimal("200.25")),
        (2, "Vivaio Alfa S.r.l.", Decimal("200.25")),
        (3, "Idroverde Gamma & Figli", Decimal("50.00")),
    ]


def test_reconcile_balances_on_clean_load(spark, root):
    assert all(r.equal for r in catalog.reconcile_kpis(spark, root).collect())


def test_dashboard_panels_add_up(spark, root):
    report = catalog.dashboard_report(spark, root, period="2026-02")
    by_panel = {}
    for r in report.collect():
        by_panel.setdefault(r.panel, {})[r.label] = r.value
    total = by_panel["kpi"]["request_count"]
    assert total == 4
    for panel in ["trend", "zone", "activity", "hour", "status"]:
        assert sum(by_panel[panel].values()) == total
    assert by_panel["global"]["request_count"] == 5
    assert set(by_panel["status"]) == {"completata", "annullata", "in ritardo"}


def test_namesakes_and_coverage(spark, root):
    got = [(r.supplier_name, r.supplier_ids, r.id_count) for r in catalog.supplier_namesakes(spark, root).collect()]
    assert got == [("Vivaio Alfa S.r.l.", ["FR0001", "FR0003"], 2)]
    assert sorted(rows(catalog.uncovered_zones(spark, root))) == [("Molise", "operator"), ("Molise", "supplier"), ("Veneto", "supplier")]


def test_warehouse_report(spark, root):
    report = dict(rows(catalog.build_warehouse(spark, root)))
    assert report == {"customers": 4, "suppliers": 4, "operators": 3, "dates": 3, "requests": 5, "quarantine": 0}
