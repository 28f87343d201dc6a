"""Small changes to the hand-written extracts, each exercising one rule of the load.

The added request rows are made up for the tests.
"""

from __future__ import annotations

import os
from decimal import Decimal

import pytest

from tests.fixtures import REQUESTS, write_extracts
from verdelake.operators import cleaning, quality
from verdelake.plans import catalog
from verdelake.plans.warehouse import LoadRejected, build_warehouse, latest_run, read_published


def _root(spark, tmp_path, requests):
    return write_extracts(spark, str(tmp_path), requests=requests)


def test_same_id_other_amount_is_a_duplicate_key(spark, tmp_path):
    reqs = REQUESTS + [("RQ0001", "CL0001", "FR0001", "OP0001", "2026-01-10 08:15", "101.00", "60", "completata")]
    root = _root(spark, tmp_path, reqs)
    dup = [(r.table_name, r.key_value, r.rows) for r in catalog.check_primary_key(spark, root).collect()]
    assert dup == [("requests", "RQ0001", 2)]
    q = {(r.table_name, r.reason): r.rows for r in catalog.quarantine_report(spark, root).collect()}
    assert q == {("requests", "duplicate_key"): 2}
    with pytest.raises(LoadRejected):
        build_warehouse(spark, root, str(tmp_path / "wh"), strict=True)


def test_unknown_operator_is_an_orphan(spark, tmp_path):
    reqs = REQUESTS + [("RQ0007", "CL0001", "FR0001", "OP9999", "2026-02-05 10:00", "10", "30", "completata")]
    root = _root(spark, tmp_path, reqs)
    fk = [(r.request_id, r.ref, r.ref_value) for r in catalog.check_foreign_keys(spark, root).collect()]
    assert fk == [("RQ0007", "operator", "OP9999")]
    q = {(r.table_name, r.reason): r.rows for r in catalog.quarantine_report(spark, root).collect()}
    assert q == {("requests", "orphan_operator"): 1}
    v = {(r.table_name, r.rule): r.violations for r in catalog.validate_load(spark, root).collect()}
    assert v == {("requests", "orphan_operator"): 1, ("requests", "invalid_status"): 2}


def test_thousands_separator_is_a_parse_violation(spark, tmp_path):
    reqs = list(REQUESTS)
    reqs[4] = reqs[4][:5] + ("1.234,56",) + reqs[4][6:]
    reqs[6] = reqs[6][:5] + ("1.234,56",) + reqs[6][6:]
    root = _root(spark, tmp_path, reqs)
    got = [(r.request_id, r.field, r.value) for r in catalog.parse_violations(spark, root).collect()]
    # RQ0006 has an invalid status, so its amount is never checked.
    assert got == [("RQ0004", "amount", "1.234,56")]
    q = {(r.table_name, r.reason): r.rows for r in catalog.quarantine_report(spark, root).collect()}
    assert q == {("requests", "unparseable"): 1}


def test_amount_ties_round_to_even(spark):
    df = spark.createDataFrame(
        [("a", "0.125"), ("b", "0.135"), ("c", "-0.125"), ("d", "1,005"), ("e", "0.1250001"), ("f", "n.d."), ("g", None), ("h", " 12.5 ")],
        "request_id string, amount string",
    )
    got = {r.request_id: (r.amount, r.valid) for r in cleaning.parse_amount(df).collect()}
    assert got == {
        "a": (Decimal("0.12"), True),
        "b": (Decimal("0.14"), True),
        "c": (Decimal("-0.12"), True),
        "d": (Decimal("1.00"), True),
        "e": (Decimal("0.13"), True),
        "f": (None, False),
        "g": (None, True),
        "h": (Decimal("12.50"), True),
    }


def test_defaults_only_for_absent_columns(spark):
    df = spark.createDataFrame([("RQ1", None)], "request_id string, amount decimal(18,2)")
    out = quality.apply_defaults(df).collect()[0]
    assert out.amount is None and out.duration_min == 0


def test_header_only_extracts(spark, tmp_path):
    root = _root(spark, tmp_path, [])
    assert [tuple(r) for r in catalog.global_kpis(spark, root).collect()] == [(0, None, None, None)]
    assert [tuple(r) for r in catalog.sliced_kpis(spark, root).collect()] == [(0, Decimal("0.00"), 0.0, 0.0)]


def test_failed_strict_load_keeps_published_tables(spark, tmp_path):
    good = write_extracts(spark, str(tmp_path / "good"))
    wh = str(tmp_path / "wh")
    _, run = build_warehouse(spark, good, wh)
    reqs = REQUESTS + [("RQ0007", "CL0001", "FR0001", "OP9999", "2026-02-05 10:00", "10", "30", "completata")]
    bad = write_extracts(spark, str(tmp_path / "bad"), requests=reqs)
    with pytest.raises(LoadRejected):
        build_warehouse(spark, bad, wh, strict=True)
    assert latest_run(spark, wh) == run
    assert read_published(spark, wh).requests.count() == 5
    # A rerun on the same input writes the same tables.
    _, run2 = build_warehouse(spark, good, wh)
    assert run2 != run and os.path.isdir(run2)
    a = read_published(spark, wh).requests
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, spark.read.parquet(os.path.join(run, "requests")).collect()))
