"""Keyed sampling and assignment operators against brute-force Python versions."""

from __future__ import annotations

import hashlib
from collections import Counter

import pytest

from tests.conftest import data_dir
from pyspark.sql import functions as F

from verdelake.functions.keyed import keyed_uniform
from verdelake.operators import sampling
from verdelake.plans import catalog
from verdelake.sources.extracts import read_activity_settings, read_service_zones
from verdelake.plans.warehouse import loaded

SEED = 7


def u(tag: str, key: str) -> float:
    return int(hashlib.md5(f"{SEED}:{tag}:{key}".encode()).hexdigest()[:8], 16) / 2**32


@pytest.fixture(scope="module")
def load(spark):
    return loaded(spark, data_dir("sf0.001"))


def test_keyed_uniform_matches_md5_and_ignores_partitioning(spark):
    df = spark.createDataFrame([(f"RQ{i:04d}",) for i in range(200)] + [("città ü",)], "k string")
    one = {r.k: r.u for r in df.coalesce(1).select("k", keyed_uniform(SEED, "t", "k").alias("u")).collect()}
    many = {r.k: r.u for r in df.repartition(7).select("k", keyed_uniform(SEED, "t", "k").alias("u")).collect()}
    assert one == many
    assert all(one[k] == u("t", k) for k in one)


def test_sample_is_monotone_in_fraction(load):
    small = {r.request_id for r in sampling.sample_rows(load.requests, SEED, "s", 0.2).collect()}
    large = {r.request_id for r in sampling.sample_rows(load.requests, SEED, "s", 0.5).collect()}
    assert small <= large
    assert sampling.sample_rows(load.requests, SEED, "s", 0.0).count() == 0
    assert sampling.sample_rows(load.requests, SEED, "s", 1.0).count() == load.requests.count()


def test_assign_random_customer(load):
    customers = sorted(r.customer_id for r in load.customers.collect())
    got = {r.request_id: r.customer_id for r in sampling.assign_random_customer(load.requests, load.customers, SEED, "c").collect()}
    reqs = [r.request_id for r in load.requests.collect()]
    assert set(got) == set(reqs)
    for rid in reqs:
        assert got[rid] == customers[int(u("c", rid) * len(customers))]


def test_assign_operator_in_zone(load):
    zone_of = {r.customer_id: r.zone for r in load.customers.collect()}
    by_zone = {}
    for r in load.operators.collect():
        by_zone.setdefault(r.zone, []).append(r.operator_id)
    by_zone = {z: sorted(v) for z, v in by_zone.items()}
    got = {r.request_id: (r.zone, r.operator_id) for r in sampling.assign_operator_in_zone(load.requests, load.customers, load.operators, SEED, "o").collect()}
    for r in load.requests.collect():
        z = zone_of[r.customer_id]
        ops = by_zone.get(z)
        want = ops[int(u("o", r.request_id) * len(ops))] if ops else None
        assert got[r.request_id] == (z, want)


def test_assign_weighted_supplier(spark, load):
    settings = read_activity_settings(spark, data_dir("sf0.001"))
    pref = {r.activity: set(r.preferred_categories) for r in settings.collect()}
    ops = {r.operator_id: (r.zone, r.activity) for r in load.operators.collect()}
    sups = {}
    for r in load.suppliers.collect():
        sups.setdefault(r.zone, []).append((r.supplier_id, r.supply_category))
    got = {r.request_id: r.supplier_id for r in sampling.assign_weighted_supplier(load.requests, load.operators, load.suppliers, settings, SEED, "s").collect()}
    for r in load.requests.collect():
        zone, activity = ops[r.operator_id]
        cands = sorted(sups.get(zone, []))
        if not cands:
            assert got[r.request_id] is None
            continue
        weights = [5 if cat in pref.get(activity, set()) else 1 for _, cat in cands]
        total, cum, want = sum(weights), 0, None
        x = u("s", r.request_id)
        for (sid, _), w in zip(cands, weights):
            cum += w
            if cum / total > x:
                want = sid
                break
        assert got[r.request_id] == want


def test_draw_outcome_ranges(spark, load):
    settings = {r.activity: (r.min_minutes, r.max_minutes) for r in read_activity_settings(spark, data_dir("sf0.001")).collect()}
    act = {r.operator_id: r.activity for r in load.operators.collect()}
    op_of = {r.request_id: r.operator_id for r in load.requests.collect()}
    out = sampling.draw_outcome(load.requests, load.operators, read_activity_settings(spark, data_dir("sf0.001")), SEED).collect()
    assert len(out) == sum(1 for rid in op_of if act[op_of[rid]] in settings)
    for r in out:
        lo, hi = settings[act[op_of[r.request_id]]]
        if r.status == "completata":
            assert lo <= r.duration_min <= hi and 20 <= r.amount <= 500
        elif r.status == "in ritardo":
            assert hi + 1 <= r.duration_min <= 2 * hi
        else:
            assert r.duration_min is None and r.amount == 0


def test_draw_status_thresholds(load):
    for r in sampling.draw_status(load.requests, SEED, "st").collect():
        x = u("st", r.request_id)
        assert r.status == ("completata" if x < 0.75 else "annullata" if x < 0.9 else "in ritardo")


def test_inject_dirt_cleans_back(spark, load):
    from verdelake.operators.cleaning import clean_requests

    # Some visits get seconds, made up for the test.
    seconds = F.when(F.crc32(F.col("request_id").cast("binary")) % 3 == 0, 7).otherwise(0)
    requests = load.requests.withColumn("requested_at", F.col("requested_at") + F.make_dt_interval(secs=seconds))
    dirty = sampling.inject_dirt(requests, SEED, k_status=12, k_amount=8, k_copy=4)
    assert dirty.count() == requests.count() + 4
    assert dirty.where("status <> lower(status)").count() == 12
    assert dirty.where("length(requested_at) = 19 and requested_at not like '%:00'").count() > 0
    assert dirty.where("length(requested_at) = 19 and requested_at like '%:00'").count() == 0
    cleaned = clean_requests(dirty).selectExpr(
        "request_id", "customer_id", "supplier_id", "operator_id", "cast(requested_at as timestamp_ntz)", "amount", "duration_min", "status"
    )
    original = requests.selectExpr(
        "request_id", "customer_id", "supplier_id", "operator_id", "requested_at",
        "amount", "duration_min", "status",
    )
    assert Counter(map(tuple, cleaned.collect())) == Counter(map(tuple, original.collect()))


def test_zone_coverage_moves_only_spares(spark, load):
    # Two made-up zones with no operator yet.
    zones = spark.createDataFrame([("Zona Nuova A", "nord"), ("Zona Nuova B", "sud")], "zone string, area string").unionByName(
        read_service_zones(spark, data_dir("sf0.001"))
    )
    before = {r.operator_id: (r.zone, r.activity) for r in load.operators.collect()}
    after = {r.operator_id: (r.zone, r.activity) for r in sampling.ensure_zone_coverage(load.operators, zones).collect()}
    assert set(before) == set(after)
    moved = [k for k in before if before[k][0] != after[k][0]]
    assert len(moved) == 2
    assert {after[k][0] for k in moved} == {"Zona Nuova A", "Zona Nuova B"}
    assert all(before[k][1] == after[k][1] for k in before)
    assert {z for z, _ in before.values()} <= {z for z, _ in after.values()}


def test_visit_times_follow_weights(load):
    out = sampling.draw_visit_times(load.requests, SEED).collect()
    assert len(out) == load.requests.count()
    for r in out:
        t = r.requested_at
        assert 7 <= t.hour <= 21 and t.weekday() != 6 or t.date().isoformat() == "2026-09-30"
        assert "2026-01-01" <= t.date().isoformat() <= "2026-09-30"


def test_registered_sampling_queries_run(spark):
    root = data_dir("sf0.001")
    for name in ["keyed_uniform", "sample_requests", "draw_status"]:
        assert getattr(catalog, name)(spark, root).count() > 0
