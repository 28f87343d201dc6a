"""Revisions of requests, and operators booked twice, against plain loops."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from tests.conftest import data_dir
from tests.fixtures import REQUEST_SCHEMA
from verdelake.operators.revisions import request_revisions
from verdelake.plans import catalog
from verdelake.schema import REQUESTS_SCHEMA

BASE = ("RQ0001", "CL0001", "FR0001", "OP0001", "2026-01-10 08:15", "100.50", "60", "completata")


def landed(*rows: tuple) -> list[tuple]:
    """Made-up rows of a request: changed fields by place, and the arrival."""
    out = []
    for changes, day in rows:
        row = [changes.get(i, v) for i, v in enumerate(BASE)]
        out.append((*row, dt.datetime(2026, 2, day, 9), "made_up.csv"))
    return out


def found(spark, rows):
    table = request_revisions(spark.createDataFrame(rows, REQUEST_SCHEMA).repartition(3))
    return sorted((r.request_id, r.version, r.field, r.old_value, r.new_value, r.received_at.day) for r in table.collect())


def test_versions_of_a_request(spark):
    rows = landed(
        ({}, 1),
        ({5: "100,5", 7: " COMPLETATA"}, 2),  # another spelling
        ({5: "99"}, 3),
        ({5: "99", 6: None}, 3),  # at the same time: nulls come first, so this is the older version
        ({}, 4),  # the first version again
        ({5: None, 7: "annullata"}, 5),
        ({5: "n.d."}, 6),  # no version
        ({0: None, 5: "7"}, 7),
        ({0: " RQ0002 "}, 1),
        ({0: "RQ0002"}, 2),
    )
    assert found(spark, rows) == [
        ("RQ0001", 2, "amount", "100.50", "99.00", 3),
        ("RQ0001", 2, "duration_min", "60", None, 3),
        ("RQ0001", 3, "duration_min", None, "60", 3),
        ("RQ0001", 4, "amount", "99.00", None, 5),
        ("RQ0001", 4, "status", "completata", "annullata", 5),
    ]


def test_many_versions_over_many_days(spark):
    amounts = random.Random(1).sample(range(1000), 200)
    rows = landed(*[({5: str(a)}, 1 + i // 10) for i, a in enumerate(amounts)])
    rows = [(*r[:8], r[8] + dt.timedelta(minutes=i), r[9]) for i, r in enumerate(rows)]
    expected = [("RQ0001", i + 2, "amount", f"{a}.00", f"{b}.00", 1 + (i + 1) // 10) for i, (a, b) in enumerate(zip(amounts, amounts[1:], strict=False))]
    assert found(spark, rows) == expected


def busy(rows: list[tuple]) -> list[tuple]:
    visits, out = defaultdict(list), []
    for request, _, _, operator, start, _, minutes, status, _ in rows:
        if status != "annullata":
            visits[operator].append((start, request, minutes or 0))
    for operator, found in visits.items():
        found.sort()
        for i, (start, request, _) in enumerate(found):
            ends = [(s + dt.timedelta(minutes=m), r) for s, r, m in found[:i] if m > 0]
            until = max((e for e, _ in ends), default=start)
            if until > start:
                out.append((request, operator, start, until, min(r for e, r in ends if e == until)))
    return sorted(out)


def test_double_bookings_of_loaded_requests(spark):
    root = data_dir("sf0.001")
    rows = [tuple(r)[:9] for r in catalog.loaded(spark, root).requests.select(*REQUESTS_SCHEMA.names).collect()]
    assert sorted(map(tuple, catalog.operator_double_bookings(spark, root).collect())) == busy(rows)


def test_requests_that_land_once_leave_first(spark):
    """Almost all do; only the others are grouped into versions and compared."""
    plan = request_revisions(spark.createDataFrame(landed(({}, 1)), REQUEST_SCHEMA))._jdf.queryExecution().optimizedPlan().toString()
    versions = [part for part in plan.split("Aggregate [")[1:] if "min(received_at" in part.splitlines()[0]]
    assert versions and all("LeftSemi" in part for part in versions)
