"""Dashboard breakdowns: trends, counts by zone, activity, hour and status, top suppliers.

Every breakdown is a single grouped aggregation over a slice, so results are
sparse: a month, day or hour without requests has no row. Only the status
counts fill zeros.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verdelake.operators.kpis import KPI_COLUMNS, global_kpis, sliced_kpis
from verdelake.functions.rounding import round_ratio_half_up
from verdelake.operators.views import exclude_cancelled, slice_requests
from verdelake.schema import CANCELLED, COMPLETED, LATE, MONEY


def _counts(view: DataFrame, key, name: str) -> DataFrame:
    return view.groupBy(key.alias(name) if not isinstance(key, str) else F.col(key)).agg(
        F.count(F.lit(1)).alias("request_count")
    )


def monthly_trend(view_slice: DataFrame) -> DataFrame:
    return _counts(view_slice, "period", "period")


def daily_trend(view_slice: DataFrame) -> DataFrame:
    return _counts(view_slice, F.to_date("requested_at"), "date")


def request_trend(view_slice: DataFrame, period: str | None = None) -> DataFrame:
    """Per month when no month is chosen, else per day of the chosen month; bucket is text."""
    if period is None:
        bucket = F.col("period")
    else:
        bucket = F.to_date("requested_at").cast("string")
    return view_slice.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("request_count"))


def requests_by_zone(view_slice: DataFrame) -> DataFrame:
    return _counts(view_slice, "zone", "zone")


def requests_by_activity(view_slice: DataFrame) -> DataFrame:
    """Requests per activity and each one's share of the slice, in percent, unrounded.

    The share window runs over the already aggregated rows (one per activity).
    """
    counts = _counts(view_slice, "activity", "activity")
    total = F.sum("request_count").over(Window.partitionBy())
    return counts.select(
        "activity", "request_count", (F.lit(100.0) * F.col("request_count") / total).alias("share_pct")
    )


def requests_by_hour(view_slice: DataFrame) -> DataFrame:
    return view_slice.groupBy(F.hour("requested_at").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("request_count")
    )


def status_counts(view_slice: DataFrame) -> DataFrame:
    """One row: completed, cancelled and late counts; an absent status gives 0."""
    s = F.col("status")
    return view_slice.agg(
        F.count_if(s == F.lit(COMPLETED)).alias("completed"),
        F.count_if(s == F.lit(CANCELLED)).alias("cancelled"),
        F.count_if(s == F.lit(LATE)).alias("late"),
    )


def revenue_by_supplier(view_slice: DataFrame, key: str = "supplier_name") -> DataFrame:
    """Live revenue per supplier name (namesakes merge); an all-null sum is 0.00."""
    return (
        exclude_cancelled(view_slice)
        .groupBy(key)
        .agg(F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("revenue"))
    )


def top_suppliers(view_slice: DataFrame, k: int = 5, key: str = "supplier_name") -> DataFrame:
    """The k names with the largest live revenue, ties broken by name; rank 1..k.

    Spark plans orderBy + limit as a per-partition top-k followed by a merge of
    at most k rows per task.
    """
    ranked = revenue_by_supplier(view_slice, key).orderBy(F.desc("revenue"), F.asc(key)).limit(k)
    w = Window.orderBy(F.desc("revenue"), F.asc(key))
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), key, "revenue")


def top_suppliers_by_zone(view_slice: DataFrame, k: int = 5, key: str = "supplier_name") -> DataFrame:
    """Top k supplier names by live revenue within each operator zone.

    Revenue is first aggregated per (zone, name), so the ranking window sees one
    row per supplier name and zone, never the requests themselves.
    """
    per = (
        exclude_cancelled(view_slice)
        .groupBy("zone", key)
        .agg(F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("revenue"))
    )
    w = Window.partitionBy("zone").orderBy(F.desc("revenue"), F.asc(key))
    return (
        per.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("zone", "rank", key, "revenue")
    )


def monthly_trend_by_activity(view_slice: DataFrame) -> DataFrame:
    return view_slice.groupBy("period", "activity").agg(F.count(F.lit(1)).alias("request_count"))


def requests_by_weekday(requests: DataFrame, dates: DataFrame) -> DataFrame:
    """Requests and live revenue per weekday, from the date dimension joined on date_key."""
    live = F.col("status") != F.lit(CANCELLED)
    per_day = requests.groupBy("date_key").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.when(live, F.col("amount"))).alias("rev")
    )
    joined = per_day.join(dates.select("date_key", "weekday_name", "weekend"), "date_key")
    return joined.groupBy("weekday_name", "weekend").agg(
        F.sum("n").cast("bigint").alias("request_count"),
        F.coalesce(F.sum("rev"), F.lit(0)).cast(MONEY).alias("live_revenue"),
    )


def _panel(df: DataFrame, panel: str | None, label, value) -> DataFrame:
    if panel is None:
        return df.select(
            F.col("panel"), F.col("label").cast("string"), F.col("n").cast("decimal(20,2)").alias("value")
        )
    return df.select(
        F.lit(panel).alias("panel"),
        (F.col(label) if isinstance(label, str) else label).cast("string").alias("label"),
        (F.col(value) if isinstance(value, str) else value).cast("decimal(20,2)").alias("value"),
    )


def _kpi_panel(kpis: DataFrame, panel: str) -> DataFrame:
    wide = kpis.select(*[F.col(c).cast("decimal(20,2)").alias(c) for c in KPI_COLUMNS])
    return _panel(wide.unpivot([], KPI_COLUMNS, "label", "value"), panel, "label", "value")


def dashboard(
    requests: DataFrame,
    located: DataFrame,
    view: DataFrame,
    zone: str | None = None,
    period: str | None = None,
    activity: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """The dashboard: its filter options, listed from the unsliced view, and its report for one slice.

    Options never depend on the chosen slice, so the lists do not cascade.
    """
    from verdelake.operators.views import filter_options

    return filter_options(view), dashboard_report(requests, located, view, zone, period, activity)


def dashboard_report(
    requests: DataFrame,
    located: DataFrame,
    view: DataFrame,
    zone: str | None = None,
    period: str | None = None,
    activity: str | None = None,
) -> DataFrame:
    """Every figure of the dashboard for one slice, in long form (panel, label, value).

    Panels: global (the bare request table, ignoring the slice), kpi, trend,
    top_suppliers, zone, activity, hour and status. The five count panels come
    from one aggregation over grouping sets (one scan of the slice, partial
    aggregation before the shuffle); the KPIs and the supplier ranking each
    need their own grouping (per customer, per supplier name). Only the ranking
    reads the wide `view`; the others need no supplier and take the requests with
    their operators (`located`).
    """
    s = slice_requests(located, zone, period, activity)
    bucket = F.col("period") if period is None else F.to_date("requested_at").cast("string")
    dims = s.select(
        bucket.alias("trend"),
        F.col("zone"),
        F.col("activity"),
        F.hour("requested_at").cast("string").alias("hour"),
        F.col("status"),
    )
    panels_cols = ["trend", "zone", "activity", "hour", "status"]
    counts = dims.groupingSets([[c] for c in panels_cols], *panels_cols).agg(
        F.count(F.lit(1)).alias("n"), F.grouping_id().alias("gid")
    )
    # grouping_id has one bit per column, the first column being the highest
    # bit; a set of one column leaves only that column's bit at zero.
    width = len(panels_cols)
    which = None
    for i, c in enumerate(panels_cols):
        gid = (1 << width) - 1 - (1 << (width - 1 - i))
        cond = F.col("gid") == F.lit(gid)
        which = F.when(cond, F.lit(c)) if which is None else which.when(cond, F.lit(c))
    label = F.coalesce(*[F.col(c) for c in panels_cols])
    long = counts.select(which.alias("panel"), label.alias("label"), F.col("n"))
    spread_counts = long.where(F.col("panel") != "status")
    statuses = s.sparkSession.createDataFrame([(COMPLETED,), (CANCELLED,), (LATE,)], "label string")
    status = statuses.join(long.where(F.col("panel") == "status").select("label", "n"), "label", "left").select(
        F.lit("status").alias("panel"), "label", F.coalesce("n", F.lit(0)).alias("n")
    )
    panels = [
        _kpi_panel(global_kpis(requests), "global"),
        _kpi_panel(sliced_kpis(s), "kpi"),
        _panel(spread_counts.unionByName(status), None, None, None),
        _panel(top_suppliers(slice_requests(view, zone, period, activity)), "top_suppliers", "supplier_name", "revenue"),
    ]
    return reduce(DataFrame.unionByName, panels)


def supplier_revenue_share(view: DataFrame) -> DataFrame:
    """Live revenue of each supplier name per zone and month, and its percentage of all there."""
    group = ["zone", "period"]
    per = exclude_cancelled(view).groupBy(*group, "supplier_name")
    per = per.agg(F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("revenue"))
    total = F.sum("revenue").over(Window.partitionBy(*group)).cast("double")
    share = F.when(total != 0, 100 * F.col("revenue").cast("double") / total)
    return per.select(*group, "supplier_name", "revenue", share.alias("share_pct"))


def customer_retention(requests: DataFrame) -> DataFrame:
    """Customers of each first month with a request in each month since, and their share of the cohort.

    Requests are reduced to (customer, month) before anything else, at most one
    row per customer and month.
    """
    months = requests.select("customer_id", F.date_trunc("month", "requested_at").cast("date").alias("month")).distinct()
    first = months.groupBy("customer_id").agg(F.min("month").alias("first"))
    cells = months.join(first, "customer_id").groupBy("first", "month").agg(F.count(F.lit(1)).alias("customers"))
    sizes = cells.where("first = month").select("first", F.col("customers").alias("cohort_size"))
    return cells.join(sizes, "first").select(
        F.date_format("first", "yyyy-MM").alias("cohort"),
        F.date_format("month", "yyyy-MM").alias("period"),
        F.months_between("month", "first").cast("int").alias("months_after"),
        "customers",
        "cohort_size",
        round_ratio_half_up(F.col("customers"), F.col("cohort_size"), 100).alias("retention_pct"),
    )
