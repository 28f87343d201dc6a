"""Loaded requests that break the business's own logic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdelake.schema import CANCELLED, COMPLETED, LATE


def incoherent_requests(requests: DataFrame, customers: DataFrame, suppliers: DataFrame, operators: DataFrame, settings: DataFrame) -> DataFrame:
    """One row per loaded request and rule that it breaks, with `found`, the offending value as text.

    Customer and supplier are from the operator's zone (`customer_zone`,
    `supplier_zone`). A completed visit lasts as long as its activity allows, a
    late one longer, a cancelled one has no `duration`. Cancelled visits cost
    nothing (`cancelled_amount`). Nulls break no rule, and visits of an activity
    without settings have no limits.
    """
    rows = (
        requests.join(operators.select("operator_id", "zone", "activity"), "operator_id")
        .join(customers.select("customer_id", F.col("zone").alias("customer_zone")), "customer_id")
        .join(suppliers.select("supplier_id", F.col("zone").alias("supplier_zone")), "supplier_id")
        .join(settings.select("activity", "min_minutes", "max_minutes"), "activity", "left")
    )
    minutes, status, amount = F.col("duration_min"), F.col("status"), F.col("amount")
    too_long = minutes > F.col("max_minutes")
    wrong = (
        F.when(status == COMPLETED, too_long | (minutes < F.col("min_minutes")))
        .when(status == LATE, ~too_long)
        .when(status == CANCELLED, minutes.isNotNull())
    )
    rules = {
        "customer_zone": (F.col("customer_zone") != F.col("zone"), F.col("customer_zone")),
        "supplier_zone": (F.col("supplier_zone") != F.col("zone"), F.col("supplier_zone")),
        "duration": (wrong, minutes.cast("string")),
        "cancelled_amount": ((status == CANCELLED) & (amount != 0), amount.cast("string")),
    }
    broken = F.array(*[F.when(c, F.struct(F.lit(rule).alias("rule"), found.alias("found"))) for rule, (c, found) in rules.items()])
    return rows.select("request_id", F.explode(F.array_compact(broken)).alias("broken")).select("request_id", "broken.*")
