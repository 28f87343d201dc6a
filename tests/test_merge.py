"""Merged corrections and figures as once known, against the definition applied month by month."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.conftest import data_dir
from tests.fixtures import write_extracts
from verdelake.operators.dates import period
from verdelake.operators.kpis import grouped_kpis
from verdelake.plans import catalog
from verdelake.plans.warehouse import loaded
from verdelake.schema import REQUESTS_SCHEMA
from verdelake.sources.extracts import read_extract

# Made-up corrections: a visit moved to another month, its first version sent
# again, an amount taken away, and a correction that breaks a rule.
CORRECTIONS = [
    ("RQ0006", "CL0002", "FR0001", "OP0001", "2026-04-02 11:30", "70", "30", "completata", "2026-03-20 20:00"),
    ("RQ0006", "CL0002", "FR0001", "OP0001", "2026-03-02 11:30", "70,0", "30", "Completata", "2026-04-21 20:00"),
    ("RQ0004", "CL0003", "FR0003", "OP0002", "2026-01-20 09:00", None, "125", "in ritardo", "2026-04-22 09:00"),
    ("RQ0004", "CL0003", "FR0003", "OP9999", "2026-01-20 09:00", "5", "125", "in ritardo", "2026-05-01 09:00"),
]


@pytest.fixture(scope="module")
def dims(spark, tmp_path_factory):
    load = loaded(spark, write_extracts(spark, str(tmp_path_factory.mktemp("extracts"))))
    return load.customers, load.suppliers, load.operators


def test_loaded_requests_stay_as_they_are(spark):
    root = data_dir("sf0.001")
    found = catalog.merge_corrections(spark, root)
    load = loaded(spark, root)
    same = found.where("versions = 1").select(*REQUESTS_SCHEMA.names)
    assert load.requests.select(*REQUESTS_SCHEMA.names).exceptAll(same).count() == 0
    assert found.count() == found.select("request_id").distinct().count() > load.requests.count()

    last = read_extract(spark, root, "requests", landing=True).agg({"received_at": "max"}).first()[0].strftime("%Y-%m")
    known = catalog.kpis_as_of(spark, root).where(f"as_of = '{last}'").drop("as_of")
    now = grouped_kpis(found.withColumn("period", period("requested_at")), ["period"])
    assert sorted(map(tuple, known.collect())) == sorted(map(tuple, now.collect()))
