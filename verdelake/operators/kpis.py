"""The four headline KPIs: request count, revenue, mean service time, returning rate.

All four come from one scan as a two-level aggregation. The first level groups
by the slice keys and customer_id and keeps per-customer partial sums; Spark
runs it with a map-side partial aggregation, so a customer holding a large
share of the requests is collapsed inside each task before the shuffle. The
second level groups by the slice keys only and derives the four figures. The
returning rate is never additive, so every group computes its own.

Rounding is exact: money is decimal, and the two ratios are rounded to two
places, halves away from zero, with integer arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdelake.functions.rounding import round_ratio_half_up
from verdelake.schema import CANCELLED, MONEY

KPI_COLUMNS = ["request_count", "total_revenue", "avg_duration", "returning_pct"]


def _live() -> Column:
    return F.col("status") != F.lit(CANCELLED)


def kpi_partials(view: DataFrame, keys: list[str]) -> DataFrame:
    """Per (keys, customer_id): request count, live rows, live revenue and duration sums."""
    live = _live()
    return view.groupBy(*keys, "customer_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(live).alias("live_n"),
        F.sum(F.when(live, F.col("amount"))).alias("revenue"),
        F.sum(F.when(live, F.col("duration_min").cast("bigint"))).alias("dur_sum"),
        F.count(F.when(live, F.col("duration_min"))).alias("dur_n"),
    )


def kpi_totals(partials: DataFrame, keys: list[str]) -> DataFrame:
    """Per keys: the additive totals and the customer counts behind the four KPIs."""
    return partials.groupBy(*keys).agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("request_count"),
        F.coalesce(F.sum("live_n"), F.lit(0)).cast("bigint").alias("live_n"),
        F.sum("revenue").alias("revenue"),
        F.sum("dur_sum").alias("dur_sum"),
        F.coalesce(F.sum("dur_n"), F.lit(0)).cast("bigint").alias("dur_n"),
        F.count_if(F.col("n") > 1).alias("repeat_customers"),
        F.count(F.lit(1)).alias("active_customers"),
    )


def dashboard_figures(totals: DataFrame, keys: list[str]) -> DataFrame:
    """The four KPIs with the dashboard's empty-input rules.

    An empty group gives 0, 0.00, 0.0, 0.0; only cancelled rows give revenue
    0.00 and mean duration 0.0; live rows that all lack a duration give a null
    mean duration.
    """
    live_n = F.col("live_n")
    avg = F.when(live_n == 0, F.lit(0.0)).otherwise(round_ratio_half_up(F.col("dur_sum"), F.col("dur_n")))
    ret = F.coalesce(round_ratio_half_up(F.col("repeat_customers"), F.col("active_customers"), 100), F.lit(0.0))
    return totals.select(
        *keys,
        F.col("request_count"),
        F.coalesce(F.col("revenue"), F.lit(0)).cast(MONEY).alias("total_revenue"),
        avg.alias("avg_duration"),
        ret.alias("returning_pct"),
    )


def sql_figures(totals: DataFrame) -> DataFrame:
    """The four KPIs with SQL aggregate rules: nulls where there is nothing to aggregate."""
    return totals.select(
        F.col("request_count"),
        F.col("revenue").cast(MONEY).alias("total_revenue"),
        round_ratio_half_up(F.col("dur_sum"), F.col("dur_n")).alias("avg_duration"),
        round_ratio_half_up(F.col("repeat_customers"), F.col("active_customers"), 100).alias("returning_pct"),
    )


def grouped_kpis(view: DataFrame, keys: list[str]) -> DataFrame:
    """The four KPIs for every observed combination of `keys`, each inside its own group."""
    return dashboard_figures(kpi_totals(kpi_partials(view, keys), keys), keys)


def sliced_kpis(view_slice: DataFrame) -> DataFrame:
    """One row: the four KPIs of a slice, zeros when the slice is empty."""
    return dashboard_figures(kpi_totals(kpi_partials(view_slice, []), []), [])


def global_kpis(requests: DataFrame) -> DataFrame:
    """One row: the four KPIs of the bare request table, with SQL null rules (0, NULL, NULL, NULL when empty)."""
    return sql_figures(kpi_totals(kpi_partials(requests, []), []))


def request_count(view_slice: DataFrame) -> DataFrame:
    return view_slice.agg(F.count(F.lit(1)).alias("request_count"))


def total_revenue(view_slice: DataFrame) -> DataFrame:
    return view_slice.agg(
        F.coalesce(F.sum(F.when(_live(), F.col("amount"))), F.lit(0)).cast(MONEY).alias("total_revenue")
    )


def avg_duration(view_slice: DataFrame) -> DataFrame:
    return sliced_kpis(view_slice).select("avg_duration")


def active_customers(view_slice: DataFrame) -> DataFrame:
    """Exact distinct customers; the distinct is a partial aggregation, so a hot customer costs one row per task."""
    return view_slice.agg(F.count_distinct("customer_id").alias("active_customers"))


def repeat_customers(view_slice: DataFrame) -> DataFrame:
    return (
        view_slice.groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("request_count"))
        .where(F.col("request_count") > 1)
    )


def returning_pct(view_slice: DataFrame) -> DataFrame:
    return sliced_kpis(view_slice).select("returning_pct")


def reconcile_kpis(requests: DataFrame, view: DataFrame) -> DataFrame:
    """The four KPIs of the bare fact beside those of the wide view, one row per metric.

    Both sides use the dashboard's empty-input rules. `equal` is a null-safe
    comparison, so requests lost or multiplied by the join show up as a false.
    """

    def long(df: DataFrame, name: str) -> DataFrame:
        return df.select(*[F.col(c).cast("decimal(20,2)").alias(c) for c in KPI_COLUMNS]).unpivot(
            [], KPI_COLUMNS, "metric", name
        )

    fact = long(sliced_kpis(requests), "fact_value")
    wide = long(sliced_kpis(view), "view_value")
    joined = fact.join(wide, "metric")
    return joined.select(
        "metric", "fact_value", "view_value", F.col("fact_value").eqNullSafe(F.col("view_value")).alias("equal")
    )
