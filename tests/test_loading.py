"""A load follows its extracts, the gate writes nothing, and files load like tables."""

from __future__ import annotations

import os
import shutil

import pytest

from tests.conftest import data_dir
from verdelake.config import shared_root
from verdelake.operators.quality import check_not_null, check_primary_key
from verdelake.operators.sketches import approx_active_customers
from verdelake.plans import catalog
from verdelake.plans.load import Extracts, clean_extracts
from verdelake.plans.warehouse import build_warehouse, read_run
from verdelake.sources.csv_files import SOURCE_HEADERS, MissingColumn, read_csv, write_csv
from verdelake.sources.publishing import new_run, newest_run, publish


def runs(spark) -> int:
    found = 0
    for folder, _, _ in os.walk(os.path.join(shared_root(spark), "verdelake")):
        found += os.path.basename(folder) == "_published"
    return found


def test_a_changed_extract_is_loaded_anew(spark, scratch_dir):
    for name in os.listdir(data_dir("sf0.001")):
        shutil.copy(os.path.join(data_dir("sf0.001"), name), scratch_dir)
    few = spark.read.parquet(data_dir("sf0.001") + "/service_requests.parquet").limit(500).toPandas()
    place = os.path.join(scratch_dir, "service_requests.parquet")
    os.chmod(place, 0o600)
    few.to_parquet(place, coerce_timestamps="us")
    before = catalog.request_count(spark, scratch_dir).first()[0]
    assert before == catalog.request_count(spark, scratch_dir).first()[0] <= 500
    shutil.copyfile(data_dir("sf0.001") + "/service_requests.parquet", place)
    after = catalog.request_count(spark, scratch_dir).first()[0]
    assert after == catalog.request_count(spark, data_dir("sf0.001")).first()[0] > before


def test_the_gate_counts_null_keys_and_writes_nothing(spark):
    before = runs(spark)
    found = {(r.table_name, r.rule): r.violations for r in catalog.validate_load(spark, data_dir("odd")).collect()}
    keys = check_primary_key(clean_extracts(Extracts.read(spark, data_dir("odd"))).tables())
    expected = {r.table_name: r[1] for r in keys.groupBy("table_name").sum("rows").collect()}
    assert {t: n for (t, rule), n in found.items() if rule == "duplicate_key"} == expected
    assert runs(spark) == before


def test_the_run_published_last_is_the_newest(spark, scratch_dir):
    assert newest_run(spark, scratch_dir) is None
    first, second = new_run(scratch_dir), new_run(scratch_dir)
    publish(spark, second)
    assert newest_run(spark, scratch_dir) == second
    publish(spark, first)
    os.utime(os.path.join(second, "_published"), (0, 0))
    for name in os.listdir(os.path.join(second, "_published")):
        os.utime(os.path.join(second, "_published", name), (0, 0))
    assert newest_run(spark, scratch_dir) == first


def test_months_are_pruned_and_staging_is_gone(spark, scratch_dir):
    _, run = build_warehouse(spark, data_dir("sf0.001"), scratch_dir)
    assert not os.path.exists(os.path.join(run, "_stage"))
    requests = read_run(spark, run).requests
    assert {f"period={r[0]}" for r in requests.select("period").distinct().collect()} <= set(os.listdir(os.path.join(run, "requests")))
    plan = catalog.sliced_kpis(spark, data_dir("sf0.001"), period="2026-03")._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(period" in plan


def test_files_load_like_tables(spark, scratch_dir):
    extracts = Extracts.read(spark, data_dir("sf0.001"))
    for table, df in vars(extracts).items():
        write_csv(df, os.path.join(scratch_dir, "csv", table), SOURCE_HEADERS[table])
    _, a = build_warehouse(spark, Extracts.read_csv(spark, os.path.join(scratch_dir, "csv")), os.path.join(scratch_dir, "a"))
    _, b = build_warehouse(spark, extracts, os.path.join(scratch_dir, "b"))
    for name, table in read_run(spark, a).tables().items():
        if name != "quarantine":
            other = read_run(spark, b).tables()[name]
            assert table.exceptAll(other).isEmpty() and other.exceptAll(table).isEmpty()


def test_headers_bind_by_name(spark, scratch_dir):
    files = {"a": "x,y\r\n1,2\r\n", "b": '"y","x"\r\n"4,""\r\n5",3\r\n', "c": "z,x,y\r\n9,,NA\r\n"}
    for name, text in files.items():
        with open(os.path.join(scratch_dir, f"{name}.csv"), "w", newline="") as f:
            f.write(text)
    found = read_csv(spark, scratch_dir, {"first": "x", "second": "y"}, ["NA"])
    assert {tuple(r) for r in found.collect()} == {("1", "2"), ("3", '4,"\n5'), (None, None)}
    with pytest.raises(MissingColumn, match=r"[ab]\.csv lacks z"):
        read_csv(spark, scratch_dir, {"z": "z"})
    assert {r.z for r in read_csv(spark, scratch_dir, {"z": "z"}, absent={"z": "0"}).collect()} == {"0", "9"}


def test_estimates_do_not_depend_on_partitioning(spark):
    rows = spark.range(60_000).selectExpr("'a' as zone", "'2026-01' as period", "concat('CL', id) as customer_id")
    found = {approx_active_customers(rows.repartition(n)).first().approx_customers for n in (1, 3, 7)}
    assert len(found) == 1 and abs(found.pop() - 60_000) <= 3_000


def test_nulls_are_counted_by_column(spark):
    rows = spark.createDataFrame([("a", None), (None, None), ("b", "x")], "k string, v string")
    found = check_not_null({"t": rows}, {"t": ["k", "v"]}).collect()
    assert {tuple(r) for r in found} == {("t", "k", 1), ("t", "v", 2)}


def test_retention_by_hand(spark):
    visits = [("c1", "2026-01-05"), ("c1", "2026-01-30"), ("c1", "2026-03-01"), ("c2", "2026-01-31"), ("c3", "2026-03-31")]
    rows = spark.createDataFrame(visits, "customer_id string, day string").selectExpr("customer_id", "cast(day as timestamp_ntz) as requested_at")
    from verdelake.operators.reports import customer_retention

    assert {tuple(r) for r in customer_retention(rows).collect()} == {
        ("2026-01", "2026-01", 0, 2, 2, 100.0),
        ("2026-01", "2026-03", 2, 1, 2, 50.0),
        ("2026-03", "2026-03", 0, 1, 1, 100.0),
    }
