"""Physical plans: no Python in the KPI path, no cartesian product, pruning and pushdown."""

from __future__ import annotations

import re

from tests.conftest import data_dir
from tests.fixtures import write_extracts
from verdelake.operators import kpis, reports, views
from verdelake.plans import catalog
from verdelake.plans.load import Extracts, clean_extracts, plan_load_from
from verdelake.plans.warehouse import loaded
from verdelake.sources.partitioned import read_requests_by_period


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_kpi_plans_stay_in_the_jvm(spark):
    load = loaded(spark, data_dir("sf0.001"))
    view = views.enrich_requests(load.requests, load.suppliers, load.operators)
    for df in [kpis.sliced_kpis(view), kpis.grouped_kpis(view, ["zone", "period", "activity"]), reports.top_suppliers(view)]:
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_zone_filter_reaches_the_operator_scan(spark):
    load = loaded(spark, data_dir("sf0.001"))
    view = views.enrich_requests(load.requests, load.suppliers, load.operators)
    plan = _plan(views.slice_requests(view, zone="Valdorso"))
    assert "PushedFilters: [IsNotNull(zone), EqualTo(zone,Valdorso)" in plan


def test_month_folders_are_pruned(spark, scratch_dir):
    import os

    root = data_dir("sf0.001")
    report = catalog.write_requests_by_period(spark, root, os.path.join(scratch_dir, "by_period"))
    written = {r.period: r.rows_written for r in report.collect()}
    assert sum(written.values()) == loaded(spark, root).requests.count()
    table = read_requests_by_period(spark, os.path.join(scratch_dir, "by_period"))
    month = table.where("period = '2026-03'")
    assert "PartitionFilters: [isnotnull(period" in _plan(month)
    assert month.count() == written["2026-03"]


def test_checks_read_the_requests_once(spark):
    """The gate of a load also counts the statuses of the raw rows, before anything is dropped."""
    root = data_dir("sf0.001")
    for check, scans in ((catalog.check_foreign_keys, 1), (catalog.validate_load, 2)):
        plan = check(spark, root)._jdf.queryExecution().optimizedPlan().collectLeaves().mkString("\n")
        assert sum("operator_id" in leaf and "amount" in leaf and "requested_at" in leaf for leaf in plan.splitlines()) == scans


def test_only_the_supplier_ranking_joins_suppliers(spark):
    """Suppliers may be too many to broadcast; each join with them then moves all requests."""
    plan = catalog.dashboard_report(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan()
    assert sum("supplier_name" in leaf for leaf in plan.collectLeaves().mkString("\n").splitlines()) == 1


def test_requests_are_dealt_out_before_copies_are_grouped(spark):
    """Almost all rows differ, so no task keeps a hash table of all rows that it reads."""
    root = data_dir("sf0.001")
    for query in (catalog.clean_requests, catalog.drop_duplicate_rows):
        plan = _plan(query(spark, root))
        assert "HashAggregate" in plan[: plan.index("Exchange")] and "HashAggregate" not in plan[plan.index("Exchange") :]


def test_checks_and_parsers_deal_rows_out_first(spark):
    """They begin with the cleaned requests, and so need no hash table of all rows that a task reads either."""
    for query in (catalog.check_not_null, catalog.apply_defaults, catalog.parse_timestamp):
        below = re.findall(r"Exchange hashpartitioning\(request_id.*\n(.*)", _plan(query(spark, data_dir("sf0.001"))))
        assert below and not any("HashAggregate" in line for line in below)


def test_few_bad_ids_do_not_shuffle_the_requests(spark, tmp_path):
    """Rows are marked against stored sets of ids, whose small size is known before any row moves."""
    made_up = [
        (f"RQ{i % 5990:05d}", f"CL{i % 5 + 1:04d}", "FR0001", "OP0001", f"2026-01-{i % 28 + 1:02d} 08:15", f"{i}.50", "60", "completata")
        for i in range(6000)
    ]
    root = write_extracts(spark, str(tmp_path / "extracts"), requests=made_up)
    plans = {}

    def stage(df, name):
        plans[name] = _plan(df)
        df.coalesce(1).write.parquet(str(tmp_path / name))
        return spark.read.parquet(str(tmp_path / name))

    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "3k")
    try:
        load = plan_load_from(clean_extracts(Extracts.read(spark, root)), stage)
        assert "SortMergeJoin" not in plans["classified_requests"]
        reasons = {r.reason: r["count"] for r in load.quarantine.groupBy("reason").count().collect()}
        assert reasons == {"duplicate_key": 20, "orphan_customer": 1196}
        assert load.requests.count() == 4784
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
