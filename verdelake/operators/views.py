"""The wide view of requests and its slices.

The wide view joins each loaded request to its supplier and operator. Zone
always means the operator's zone. Both joins are equi-joins on dimension keys
that are unique in the loaded tables; Spark broadcasts a dimension when its
measured size is under the broadcast threshold and otherwise shuffles both
sides, splitting a hot key's partition with adaptive skew handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdelake.operators.dates import period
from verdelake.schema import CANCELLED

WIDE_COLUMNS = [
    "request_id",
    "customer_id",
    "supplier_id",
    "operator_id",
    "requested_at",
    "amount",
    "duration_min",
    "status",
    "date_key",
    "supplier_name",
    "supply_category",
    "activity",
    "zone",
    "period",
]


def locate_requests(requests: DataFrame, operators: DataFrame) -> DataFrame:
    """Requests inner-joined to their operator (activity, zone), plus period.

    Every loaded request has a supplier, so figures that name none need only this.
    """
    joined = requests.join(operators.select("operator_id", "activity", "zone"), "operator_id")
    if "period" not in requests.columns:  # loaded requests have it as their folder
        joined = joined.withColumn("period", period("requested_at"))
    return joined


def enrich_requests(requests: DataFrame, suppliers: DataFrame, operators: DataFrame) -> DataFrame:
    """Requests inner-joined to supplier (name, category) and operator (activity, zone), plus period."""
    s = suppliers.select("supplier_id", "supplier_name", "supply_category")
    return locate_requests(requests.join(s, "supplier_id"), operators).select(*WIDE_COLUMNS)


def slice_requests(
    view: DataFrame, zone: str | None = None, period: str | None = None, activity: str | None = None
) -> DataFrame:
    """Rows of the view matching every given value exactly; None means all.

    The predicates stay declarative, so Catalyst pushes the zone and activity
    tests into the operator scan and the period test next to the request scan.
    """
    out = view
    for column, value in (("zone", zone), ("period", period), ("activity", activity)):
        if value is not None:
            out = out.where(F.col(column) == F.lit(value))
    bounds = _month_bounds(period)
    if bounds is not None:
        # The same month as a range on the visit time: a typed requests table
        # can skip row groups with it, while the equality above keeps the
        # exact semantics.
        start, end = bounds
        ts = F.col("requested_at")
        out = out.where((ts >= F.lit(start).cast("timestamp_ntz")) & (ts < F.lit(end).cast("timestamp_ntz")))
    return out


def _month_bounds(value: str | None) -> tuple[str, str] | None:
    if value is None or len(value) != 7 or value[4] != "-" or not (value[:4] + value[5:]).isdigit():
        return None
    year, month = int(value[:4]), int(value[5:])
    if not 1 <= month <= 12:
        return None
    nxt = (year + 1, 1) if month == 12 else (year, month + 1)
    return f"{year:04d}-{month:02d}-01 00:00:00", f"{nxt[0]:04d}-{nxt[1]:02d}-01 00:00:00"


def exclude_cancelled(view: DataFrame) -> DataFrame:
    """Completed and late requests: every row whose status is not cancelled."""
    return view.where(F.col("status") != F.lit(CANCELLED))


def filter_options(view: DataFrame) -> DataFrame:
    """Sorted distinct non-null zones, periods and activities of the unsliced view.

    The three columns are first reduced to their distinct values (partial
    aggregation), so the ranking window sees at most a few hundred rows.
    """
    from pyspark.sql import Window

    values = (
        view.select("zone", "period", "activity")
        .distinct()
        .unpivot([], ["zone", "period", "activity"], "filter", "value")
        .where(F.col("value").isNotNull())
        .distinct()
    )
    w = Window.partitionBy("filter").orderBy("value")
    return values.select("filter", "value", F.row_number().over(w).cast("int").alias("position"))
