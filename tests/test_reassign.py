"""Double-booked visits given to colleagues: nobody is booked twice, and nobody free is passed over."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from tests.conftest import data_dir
from tests.test_revisions import busy
from verdelake.plans import catalog
from verdelake.schema import OPERATORS_SCHEMA, REQUESTS_SCHEMA


def check(rows: list[tuple], operators: list[tuple], found: list) -> None:
    """`rows` are requests, `found` the reassigned ones."""
    moved = {r.request_id: r.new_operator_id for r in found}
    assert {(r.request_id, r.operator_id) for r in found} == {r[:2] for r in busy(rows)} and len(moved) == len(found)
    team = {name: tuple(of) for name, *of in operators}
    plan, left = defaultdict(list), []
    for r in rows:
        name = moved.get(r[0], r[3])
        if name is None:
            left.append(r)
        else:
            assert team[name] == team[r[3]]
            plan[name].append((*r[:3], name, *r[4:]))
    assert not busy([r for visits in plan.values() for r in visits])
    for r in left:
        for name in (n for n in team if team[n] == team[r[3]]):
            assert busy([*plan[name], (*r[:3], name, *r[4:])])


def test_loaded_requests(spark):
    root = data_dir("sf0.001")
    load = catalog.loaded(spark, root)
    rows = [tuple(r) for r in load.requests.select(*REQUESTS_SCHEMA.names).collect()]
    operators = [tuple(r) for r in load.operators.select(*OPERATORS_SCHEMA.names).collect()]
    check(rows, operators, catalog.reassign_double_bookings(spark, root).collect())
