"""One function per published query, each taking (spark, root).

`root` is the folder holding the raw extracts (service_requests,
customer_records, supplier_records, operator_records, service_zones,
activity_settings) as Parquet tables. Every function returns a lazy DataFrame
whose work grows with those tables. Optional keyword arguments select a slice
or set the parameters of the sampling jobs.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdelake.operators import cleaning, dates, kpis, quality, reports, views
from verdelake.plans.load import DIMENSIONS, Cleaned, Extracts, clean_extracts, violation_counts
from verdelake.plans.warehouse import build_warehouse as write_warehouse
from verdelake.plans.warehouse import loaded
from verdelake.schema import REQUEST_FIELDS, SUPPLIER_FIELDS
from verdelake.sources.extracts import read_extract


def _raw_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_extract(spark, root, "requests")


def wide_view(spark: SparkSession, root: str) -> DataFrame:
    load = loaded(spark, root)
    return views.enrich_requests(load.requests, load.suppliers, load.operators)


def _slice(spark, root, zone=None, period=None, activity=None) -> DataFrame:
    """A slice for figures that name no supplier."""
    load = loaded(spark, root)
    return views.slice_requests(views.locate_requests(load.requests, load.operators), zone, period, activity)


def _wide_slice(spark, root, zone=None, period=None, activity=None) -> DataFrame:
    return views.slice_requests(wide_view(spark, root), zone, period, activity)


# Cleaning of the raw extracts


def trim_strings(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.trim_strings(read_extract(spark, root, "suppliers").select(*SUPPLIER_FIELDS))


def normalize_status(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.normalize_status(_raw_requests(spark, root))


def count_invalid_status(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.count_invalid_status(_raw_requests(spark, root))


def filter_valid_status(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.filter_valid_status(_raw_requests(spark, root))


def parse_amount(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.parse_amount(_raw_requests(spark, root))


def drop_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.drop_duplicate_rows(_raw_requests(spark, root))


def drop_empty_rows(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.drop_empty_rows(_raw_requests(spark, root))


def clean_requests(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_requests(_raw_requests(spark, root))


def clean_customers(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_dimension(read_extract(spark, root, "customers"))


def clean_suppliers(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_dimension(read_extract(spark, root, "suppliers"))


def clean_operators(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_dimension(read_extract(spark, root, "operators"))


# Checks


def _cleaned(spark: SparkSession, root: str) -> Cleaned:
    return clean_extracts(Extracts.read(spark, root))


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_not_null(_cleaned(spark, root).tables())


def check_primary_key(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_primary_key(_cleaned(spark, root).tables())


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    c = _cleaned(spark, root)
    return quality.check_foreign_keys(c.requests, {t: getattr(c, t) for t in DIMENSIONS})


def apply_defaults(spark: SparkSession, root: str) -> DataFrame:
    return quality.apply_defaults(clean_requests(spark, root))


def parse_violations(spark: SparkSession, root: str) -> DataFrame:
    """Valid-status raw rows whose present amount, duration or time does not parse, one row per field."""
    from verdelake.functions.parse import parse_visit_time

    rows = cleaning.prepare_requests(_raw_requests(spark, root).select(*REQUEST_FIELDS))
    bad_amount, bad_duration = cleaning.bad_amount(), cleaning.bad_duration()
    bad_time = F.col("requested_at").isNotNull() & parse_visit_time("requested_at").isNull()
    checks = F.array(
        F.when(bad_amount, F.struct(F.lit("amount").alias("field"), F.col("amount_text").alias("value"))),
        F.when(
            bad_duration, F.struct(F.lit("duration_min").alias("field"), F.col("duration_text").alias("value"))
        ),
        F.when(bad_time, F.struct(F.lit("requested_at").alias("field"), F.col("requested_at").alias("value"))),
    )
    failing = rows.where(bad_amount | bad_duration | bad_time)
    return failing.select("request_id", F.explode(F.filter(checks, lambda x: x.isNotNull())).alias("v")).select(
        "request_id", "v.field", "v.value"
    )


def validate_load(spark: SparkSession, root: str) -> DataFrame:
    """Rule violations of a load of `root`, one row per (table_name, rule) with violations.

    These counts are the gate of `verdelake.plans.warehouse.build_warehouse(strict=True)`,
    which raises LoadRejected and publishes nothing when any count is above zero,
    leaving the previously published star schema in place.
    """
    return violation_counts(_cleaned(spark, root))


def quarantine_report(spark: SparkSession, root: str) -> DataFrame:
    q = loaded(spark, root).quarantine
    return q.groupBy("table_name", "reason").agg(F.count(F.lit(1)).alias("rows"))


def requests_before_signup(spark: SparkSession, root: str) -> DataFrame:
    load = loaded(spark, root)
    r = load.requests.select("request_id", "customer_id", F.to_date("requested_at").alias("request_date"))
    joined = r.join(load.customers.select("customer_id", "signup_date"), "customer_id")
    return joined.where(F.col("request_date") < F.col("signup_date")).select(
        "request_id",
        "customer_id",
        "request_date",
        "signup_date",
        F.datediff("signup_date", "request_date").cast("int").alias("days_before"),
    )


def supplier_namesakes(spark: SparkSession, root: str) -> DataFrame:
    s = loaded(spark, root).suppliers
    return (
        s.groupBy("supplier_name")
        .agg(F.array_sort(F.collect_set("supplier_id")).alias("supplier_ids"))
        .select("supplier_name", "supplier_ids", F.size("supplier_ids").cast("bigint").alias("id_count"))
        .where(F.col("id_count") > 1)
    )


def uncovered_zones(spark: SparkSession, root: str) -> DataFrame:
    from verdelake.sources.extracts import read_service_zones

    load = loaded(spark, root)
    zones = read_service_zones(spark, root).select("zone")
    parts = []
    for name, dim in (("supplier", load.suppliers), ("operator", load.operators)):
        covered = dim.select("zone").distinct()
        parts.append(zones.join(covered, "zone", "left_anti").select("zone", F.lit(name).alias("missing")))
    return parts[0].unionByName(parts[1])


# Dates and the wide view


def parse_timestamp(spark: SparkSession, root: str) -> DataFrame:
    return dates.parse_timestamp(clean_requests(spark, root))


def add_date_key(spark: SparkSession, root: str) -> DataFrame:
    return loaded(spark, root).requests.select("request_id", "requested_at", "date_key")


def add_period(spark: SparkSession, root: str) -> DataFrame:
    return dates.add_period(loaded(spark, root).requests).select("request_id", "period")


def build_date_dimension(spark: SparkSession, root: str) -> DataFrame:
    return loaded(spark, root).dates


def enrich_requests(spark: SparkSession, root: str) -> DataFrame:
    return wide_view(spark, root)


def slice_requests(spark, root, zone=None, period=None, activity=None) -> DataFrame:
    return _wide_slice(spark, root, zone, period, activity)


def exclude_cancelled(spark: SparkSession, root: str) -> DataFrame:
    return views.exclude_cancelled(wide_view(spark, root))


def filter_options(spark: SparkSession, root: str) -> DataFrame:
    return views.filter_options(wide_view(spark, root))


# KPIs


def request_count(spark, root, zone=None, period=None, activity=None) -> DataFrame:
    return kpis.request_count(_slice(spark, root, zone, period, activity))


def total_revenue(spark, root, zone=None, period=None, activity=None) -> DataFrame:
    return kpis.total_revenue(_slice(spark, root, zone, period, activity))


def avg_duration(spark, root, zone=None, period=None, activity=None) -> DataFrame:
    return kpis.avg_duration(_slice(spark, root, zone, period, activity))


def active_customers(spark, root, zone=None, period=None, activity=None) -> DataFrame:
    return kpis.active_customers(_slice(spark, root, zone, period, activity))


def repeat_customers(spark, root, zone=None, period=None, activity=None) -> DataFrame:
    return kpis.repeat_customers(_slice(spark, root, zone, period, activity))


def returning_pct(spark, root, zone=None, period=None, activity=None) -> DataFrame:
    return kpis.returning_pct(_slice(spark, root, zone, period, activity))


def sliced_kpis(spark, root, zone=None, period=None, activity=None) -> DataFrame:
    return kpis.sliced_kpis(_slice(spark, root, zone, period, activity))


def global_kpis(spark: SparkSession, root: str) -> DataFrame:
    return kpis.global_kpis(loaded(spark, root).requests)


def kpis_by_zone(spark, root, period=None, activity=None) -> DataFrame:
    return kpis.grouped_kpis(_slice(spark, root, None, period, activity), ["zone"])


def kpis_by_month(spark, root, zone=None, activity=None) -> DataFrame:
    return kpis.grouped_kpis(_slice(spark, root, zone, None, activity), ["period"])


def kpi_grid(spark: SparkSession, root: str) -> DataFrame:
    return kpis.grouped_kpis(_slice(spark, root), ["zone", "period", "activity"])


def kpi_cube(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Store the KPIs of every choice of the dashboard's filters in `target` (default: a fresh folder), and read them."""
    from verdelake.config import fresh_folder
    from verdelake.plans.cube import read_cube, store_cube

    target = target or fresh_folder(spark, "kpi_cube")
    store_cube(_slice(spark, root), target)
    return read_cube(spark, target)


def kpis_as_of(spark: SparkSession, root: str) -> DataFrame:
    """The KPIs of each month as they were known at the end of every month in which requests landed."""
    from verdelake.operators.hindsight import kpis_as_of as known_kpis

    load = loaded(spark, root)
    return known_kpis(read_extract(spark, root, "requests", landing=True), load.customers, load.suppliers, load.operators)


def forecast_zone_demand(spark: SparkSession, root: str, cutoff: date | None = None) -> DataFrame:
    """Expected requests of each zone on each of the 28 days after `cutoff`, beside those that came."""
    from verdelake.operators.forecast import forecast_zone_demand as forecast

    return forecast(_slice(spark, root), cutoff)


def reconcile_kpis(spark: SparkSession, root: str) -> DataFrame:
    load = loaded(spark, root)
    return kpis.reconcile_kpis(load.requests, views.enrich_requests(load.requests, load.suppliers, load.operators))


# Breakdowns


def monthly_trend(spark, root, zone=None, period=None, activity=None) -> DataFrame:
    return reports.monthly_trend(_slice(spark, root, zone, period, activity))


def daily_trend(spark, root, zone=None, period=None, activity=None) -> DataFrame:
    return reports.daily_trend(_slice(spark, root, zone, period, activity))


def request_trend(spark, root, zone=None, period=None, activity=None) -> DataFrame:
    return reports.request_trend(_slice(spark, root, zone, period, activity), period)


def requests_by_zone(spark, root, zone=None, period=None, activity=None) -> DataFrame:
    return reports.requests_by_zone(_slice(spark, root, zone, period, activity))


def requests_by_activity(spark, root, zone=None, period=None, activity=None) -> DataFrame:
    return reports.requests_by_activity(_slice(spark, root, zone, period, activity))


def requests_by_hour(spark, root, zone=None, period=None, activity=None) -> DataFrame:
    return reports.requests_by_hour(_slice(spark, root, zone, period, activity))


def status_counts(spark, root, zone=None, period=None, activity=None) -> DataFrame:
    return reports.status_counts(_slice(spark, root, zone, period, activity))


def revenue_by_supplier(spark, root, zone=None, period=None, activity=None) -> DataFrame:
    return reports.revenue_by_supplier(_wide_slice(spark, root, zone, period, activity))


def top_suppliers(spark, root, zone=None, period=None, activity=None) -> DataFrame:
    return reports.top_suppliers(_wide_slice(spark, root, zone, period, activity))


def top_suppliers_by_zone(spark, root, period=None, activity=None) -> DataFrame:
    return reports.top_suppliers_by_zone(_wide_slice(spark, root, None, period, activity))


def monthly_trend_by_activity(spark, root, zone=None) -> DataFrame:
    return reports.monthly_trend_by_activity(_slice(spark, root, zone, None, None))


def requests_by_weekday(spark, root, zone=None, period=None, activity=None) -> DataFrame:
    load = loaded(spark, root)
    reqs = load.requests
    if zone is not None or period is not None or activity is not None:
        view = views.enrich_requests(load.requests, load.suppliers, load.operators)
        reqs = views.slice_requests(view, zone, period, activity).select(*reqs.columns)
    return reports.requests_by_weekday(reqs, load.dates)


def dashboard_report(spark, root, zone=None, period=None, activity=None) -> DataFrame:
    """Every figure of the dashboard for one slice, in long form."""
    return dashboard(spark, root, zone, period, activity)[1]


def dashboard(spark, root, zone=None, period=None, activity=None) -> tuple[DataFrame, DataFrame]:
    """What a dashboard page shows: the values its three filters offer, and its figures for one slice.

    The filters always offer every value of the unsliced view.
    """
    load = loaded(spark, root)
    view = views.enrich_requests(load.requests, load.suppliers, load.operators)
    return reports.dashboard(load.requests, views.locate_requests(load.requests, load.operators), view, zone, period, activity)


def kpis_by_activity(spark, root, zone=None, period=None) -> DataFrame:
    """The four KPIs of each service category, each inside its own requests."""
    return kpis.grouped_kpis(_slice(spark, root, zone, period, None), ["activity"])


def supplier_revenue_share(spark: SparkSession, root: str) -> DataFrame:
    """Each supplier name's share of live revenue per operator zone and month."""
    return reports.supplier_revenue_share(wide_view(spark, root))


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many customers of each first month come back in each later month."""
    return reports.customer_retention(loaded(spark, root).requests)


def request_revisions(spark: SparkSession, root: str) -> DataFrame:
    """What later extracts changed in requests already sent, field by field."""
    from verdelake.operators.revisions import request_revisions as revisions

    return revisions(read_extract(spark, root, "requests", landing=True))


def operator_double_bookings(spark: SparkSession, root: str) -> DataFrame:
    """Visits that start while their operator is still busy with an earlier one."""
    from verdelake.operators.bookings import double_bookings

    return double_bookings(loaded(spark, root).requests)


def reassign_double_bookings(spark: SparkSession, root: str) -> DataFrame:
    """Double-booked visits, each with a free colleague of the same zone and activity who takes it, or null."""
    from verdelake.operators.reassign import reassign_double_bookings as reassign

    load = loaded(spark, root)
    return reassign(load.requests, load.operators)


def incoherent_requests(spark: SparkSession, root: str) -> DataFrame:
    """Loaded requests whose zones, duration or amount contradict the business's rules."""
    from verdelake.operators.coherence import incoherent_requests as incoherent
    from verdelake.sources.extracts import read_activity_settings

    load = loaded(spark, root)
    return incoherent(load.requests, load.customers, load.suppliers, load.operators, read_activity_settings(spark, root))


def describe_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Register the loaded tables for SQL under their names, and profile their columns."""
    tables = loaded(spark, root).tables()
    tables["requests"] = tables["requests"].drop("period")
    del tables["quarantine"]
    for name, table in tables.items():
        table.createOrReplaceTempView(name)
    return quality.profile_columns(tables)


# The load


def build_warehouse(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Run the whole load into `warehouse` (default: a fresh folder in the shared folder) and report rows written."""
    from verdelake.config import fresh_folder

    report, _ = write_warehouse(spark, root, warehouse or fresh_folder(spark, "warehouse"))
    return report


def append_daily_extracts(spark: SparkSession, root: str, target: str | None = None, days_per_batch: int = 92) -> DataFrame:
    """Append the requests of each landing day to the table in `target` (default: a fresh folder), and report the days.

    A first load catches up on months at a time; the table doesn't depend on it.
    """
    from verdelake.config import fresh_folder
    from verdelake.plans.append import append_days, landing_report

    target = target or fresh_folder(spark, "appended_requests")
    load = loaded(spark, root)
    landed = read_extract(spark, root, "requests", landing=True)
    append_days(spark, landed, load.customers, load.suppliers, load.operators, target, days_per_batch)
    return landing_report(spark, target)


def merge_corrections(spark: SparkSession, root: str, target: str | None = None, days_per_batch: int = 92) -> DataFrame:
    """Merge the requests of each landing day into the table in `target` (default: a fresh folder), and read it.

    Each request stands in its newest valid version. A first load catches up on
    months at a time; the table doesn't depend on it.
    """
    from verdelake.config import fresh_folder
    from verdelake.plans.merge import merge_days, merged_requests

    target = target or fresh_folder(spark, "merged_requests")
    load = loaded(spark, root)
    landed = read_extract(spark, root, "requests", landing=True)
    merge_days(spark, landed, load.customers, load.suppliers, load.operators, target, days_per_batch)
    return merged_requests(spark, target)


# Sampling over the loaded tables

DEFAULT_SEED = 42


def keyed_uniform(spark: SparkSession, root: str, seed: int = DEFAULT_SEED, tag: str = "sample") -> DataFrame:
    from verdelake.functions.keyed import keyed_uniform as u

    return loaded(spark, root).requests.select("request_id", u(seed, tag, "request_id").alias("u"))


def sample_requests(
    spark: SparkSession, root: str, seed: int = DEFAULT_SEED, tag: str = "sample", fraction: float = 0.1
) -> DataFrame:
    from verdelake.operators.sampling import sample_rows

    return sample_rows(loaded(spark, root).requests.drop("period"), seed, tag, fraction)


def draw_status(spark: SparkSession, root: str, seed: int = DEFAULT_SEED, tag: str = "status") -> DataFrame:
    from verdelake.operators.sampling import draw_status as draw

    return draw(loaded(spark, root).requests, seed, tag)


def draw_outcome(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    from verdelake.operators.sampling import draw_outcome as draw
    from verdelake.sources.extracts import read_activity_settings

    load = loaded(spark, root)
    return draw(load.requests, load.operators, read_activity_settings(spark, root), seed)


def assign_random_customer(spark: SparkSession, root: str, seed: int = DEFAULT_SEED, tag: str = "customer") -> DataFrame:
    from verdelake.operators.sampling import assign_random_customer as assign

    load = loaded(spark, root)
    return assign(load.requests, load.customers, seed, tag)


def assign_operator_in_zone(spark: SparkSession, root: str, seed: int = DEFAULT_SEED, tag: str = "operator") -> DataFrame:
    from verdelake.operators.sampling import assign_operator_in_zone as assign

    load = loaded(spark, root)
    return assign(load.requests, load.customers, load.operators, seed, tag)


def assign_weighted_supplier(spark: SparkSession, root: str, seed: int = DEFAULT_SEED, tag: str = "supplier") -> DataFrame:
    from verdelake.operators.sampling import assign_weighted_supplier as assign
    from verdelake.sources.extracts import read_activity_settings

    load = loaded(spark, root)
    return assign(load.requests, load.operators, load.suppliers, read_activity_settings(spark, root), seed, tag)


def inject_dirt(
    spark: SparkSession, root: str, seed: int = DEFAULT_SEED, k_status: int = 12, k_amount: int = 8, k_copy: int = 4
) -> DataFrame:
    from verdelake.operators.sampling import inject_dirt as dirty

    return dirty(loaded(spark, root).requests, seed, k_status, k_amount, k_copy)


def ensure_zone_coverage(spark: SparkSession, root: str) -> DataFrame:
    from verdelake.operators.sampling import ensure_zone_coverage as cover
    from verdelake.sources.extracts import read_service_zones

    return cover(loaded(spark, root).operators, read_service_zones(spark, root))


def draw_visit_times(spark: SparkSession, root: str, seed: int = DEFAULT_SEED) -> DataFrame:
    from verdelake.operators.sampling import draw_visit_times as draw

    return draw(loaded(spark, root).requests, seed)


# Approximate distinct customers


def approx_active_customers(spark: SparkSession, root: str) -> DataFrame:
    from verdelake.operators.sketches import approx_active_customers as approx

    return approx(wide_view(spark, root))


def approx_active_customers_total(spark: SparkSession, root: str) -> DataFrame:
    from verdelake.operators.sketches import approx_distinct_total

    return approx_distinct_total(loaded(spark, root).requests)


# Partitioned copy of the requests


def write_requests_by_period(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write loaded requests partitioned by month to `target` (default: a fresh shared folder)."""
    from verdelake.config import fresh_folder
    from verdelake.sources.partitioned import write_requests_by_period as write

    report, _ = write(spark, loaded(spark, root).requests, target or fresh_folder(spark, "requests_by_period"))
    return report


# CSV extracts


def export_requests_csv(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the raw request extract as CSV under `target` and return the files read back as text."""
    from verdelake.config import fresh_folder
    from verdelake.sources.csv_files import export_requests_csv as export
    from verdelake.sources.csv_files import read_csv

    path = target or fresh_folder(spark, "requests_csv")
    export(_raw_requests(spark, root), path)
    return read_csv(spark, path, REQUEST_FIELDS, [])


def read_requests_csv(spark: SparkSession, root: str, source: str | None = None) -> DataFrame:
    """Read request CSV extracts from `source` (default: a fresh CSV export of the raw extract)."""
    from verdelake.config import fresh_folder
    from verdelake.sources.csv_files import export_requests_csv as export
    from verdelake.sources.csv_files import read_requests_csv as read

    if source is None:
        source = fresh_folder(spark, "requests_csv")
        export(_raw_requests(spark, root), source)
    return read(spark, source)


# Streaming


def _stream_load(spark: SparkSession, root: str, source: str, folder: str, max_files_per_trigger: int | None) -> str:
    from verdelake.streaming.load import run_folder, start_load_stream

    load = loaded(spark, root)
    paths = run_folder(folder)
    q = start_load_stream(
        spark, source, paths["log"], paths["checkpoint"], load.customers, load.suppliers, load.operators, max_files_per_trigger
    )
    q.awaitTermination()
    return paths["log"]


def stream_load_requests(
    spark: SparkSession, root: str, source: str, folder: str | None = None, max_files_per_trigger: int | None = 1
) -> DataFrame:
    """Stream the landed request files in folder `source` through the incremental load.

    The dimensions are the loaded dimensions of the extracts in `root`.
    Returns the loaded requests of the load log kept in `folder`.
    """
    from verdelake.config import fresh_folder
    from verdelake.streaming.load import loaded_requests

    folder = folder or fresh_folder(spark, "stream")
    return loaded_requests(spark, _stream_load(spark, root, source, folder, max_files_per_trigger))


def stream_daily_kpis(
    spark: SparkSession, root: str, source: str, folder: str | None = None, max_files_per_trigger: int | None = 1
) -> DataFrame:
    """Stream the load of `source`, then per-day KPIs over it; return the current per-day figures."""
    from verdelake.config import fresh_folder
    from verdelake.streaming import aggregates

    folder = folder or fresh_folder(spark, "stream")
    log = _stream_load(spark, root, source, folder, max_files_per_trigger)
    f = aggregates.folders(folder)
    load = loaded(spark, root)
    aggregates.start_daily_kpis(
        spark, log, f["daily_groups"], f["daily_checkpoint"], load.suppliers, load.operators
    ).awaitTermination()
    return aggregates.daily_kpis(spark, f["daily_groups"])


def stream_hourly_requests(
    spark: SparkSession, root: str, source: str, folder: str | None = None, max_files_per_trigger: int | None = 1
) -> DataFrame:
    """Stream the load of `source`, then hourly visit counts over it; return the current counts."""
    from verdelake.config import fresh_folder
    from verdelake.streaming import aggregates

    folder = folder or fresh_folder(spark, "stream")
    log = _stream_load(spark, root, source, folder, max_files_per_trigger)
    f = aggregates.folders(folder)
    aggregates.start_hourly_counts(spark, log, f["hourly_counts"], f["hourly_checkpoint"]).awaitTermination()
    return aggregates.hourly_counts(spark, f["hourly_counts"])


def stream_quarantine_report(
    spark: SparkSession, root: str, source: str, folder: str | None = None, max_files_per_trigger: int | None = 1
) -> DataFrame:
    """Stream the load of `source`, counting quarantined rows by reason; return them beside the batch load's counts."""
    from verdelake.config import fresh_folder
    from verdelake.streaming import aggregates

    folder = folder or fresh_folder(spark, "stream")
    log = _stream_load(spark, root, source, folder, max_files_per_trigger)
    f = aggregates.folders(folder)
    aggregates.start_quarantine_counts(spark, log, f["quarantine_counts"], f["quarantine_checkpoint"]).awaitTermination()
    return aggregates.quarantine_report(spark, f["quarantine_counts"], loaded(spark, root).quarantine)
