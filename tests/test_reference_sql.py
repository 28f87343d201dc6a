"""Each query against its DuckDB reference SQL, on the odd tables and at sf0.01."""

from __future__ import annotations

import decimal

import duckdb
import pytest

from tests.conftest import data_dir
from verdelake.plans import catalog
from verdelake.plans.reference_sql import QUERIES

TABLES = ["service_requests", "customer_records", "supplier_records", "operator_records", "service_zones", "activity_settings"]


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, list):
        return tuple(v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def tables(request):
    root = data_dir(request.param)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return root, con


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference(spark, tables, name):
    root, con = tables
    expected = _rows(con.sql(QUERIES[name]).fetchall())
    got = _rows(getattr(catalog, name)(spark, root).collect())
    assert got == expected


def test_approx_customers_within_bounds(spark, tables):
    from verdelake.plans.reference_sql import APPROX_ACTIVE_CUSTOMERS_EXACT_SQL

    root, con = tables
    exact = {(z, p): (e, n) for z, p, e, n in con.sql(APPROX_ACTIVE_CUSTOMERS_EXACT_SQL).fetchall()}
    got = catalog.approx_active_customers(spark, root).collect()
    assert {(r.zone, r.period) for r in got} == set(exact)
    for r in got:
        e, n = exact[(r.zone, r.period)]
        assert abs(r.approx_customers - e) <= 0.05 * e
        assert 1 <= r.approx_customers <= n and r.request_count == n
    total = catalog.approx_active_customers_total(spark, root).first().approx_customers
    distinct = con.sql(QUERIES["active_customers"]).fetchall()[0][0]
    assert abs(total - distinct) <= 0.02 * distinct


SLICES = [
    {"zone": "Valdorso"},
    {"period": "2026-03"},
    {"zone": "Piana Lunga", "period": "2026-05", "activity": "Tutoraggio piante"},
    {"zone": "Nessuna"},
]


@pytest.mark.parametrize("slice_", SLICES)
def test_sliced_queries_match_reference(spark, slice_):
    from verdelake.plans.reference_sql import LOADED_TABLES, _kpis

    root = data_dir("sf0.01")
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    where = " AND ".join(f"{k} = '{v}'" for k, v in slice_.items())
    source = f"(SELECT * FROM wide WHERE {where})"
    expected = _rows(con.sql(LOADED_TABLES + _kpis(source)).fetchall())
    assert _rows(catalog.sliced_kpis(spark, root, **slice_).collect()) == expected
    trend = _rows(con.sql(LOADED_TABLES + f"SELECT zone, count(*) FROM {source} GROUP BY 1").fetchall())
    assert _rows(catalog.requests_by_zone(spark, root, **slice_).collect()) == trend
