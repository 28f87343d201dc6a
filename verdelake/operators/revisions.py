"""What later extracts changed in requests already sent."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from verdelake.functions.text import trim_ws
from verdelake.operators.cleaning import bad_amount, bad_duration, prepare_requests
from verdelake.operators.landing import order_text
from verdelake.operators.quality import keys_in_many_rows
from verdelake.schema import REQUEST_FIELDS


def request_revisions(landed: DataFrame) -> DataFrame:
    """One row per field in which a version of a request differs from the version before.

    `landed` holds raw requests with `received_at`. Cleaned rows that are equal
    in all eight fields are one version, from its first arrival on; so a resend
    with another spelling changes nothing, and neither does an old version sent
    again. Versions follow each other by arrival, equal times by their fields as
    text, nulls first. Rows without an id, and rows whose amount or duration does
    not parse, are no versions.

    Versions are compared within a day of arrival, and each day's first with the
    last of the day before, so an id with very many versions is spread over its
    days. Most ids land once; their rows leave first, before versions are told apart.
    """
    again = keys_in_many_rows(landed.select(trim_ws("request_id").alias("request_id")), "request_id").select("request_id")
    rows = prepare_requests(landed.select(*REQUEST_FIELDS, "received_at"))
    rows = rows.where(F.col("request_id").isNotNull() & ~bad_amount() & ~bad_duration()).select(*REQUEST_FIELDS, "received_at")
    rows = rows.join(again, "request_id", "left_semi")
    versions = rows.groupBy(*REQUEST_FIELDS).agg(F.min("received_at").alias("received_at"))
    text = [F.col(c).cast("string") for c in REQUEST_FIELDS]
    versions = versions.select(
        "request_id",
        F.to_date("received_at").alias("day"),
        F.struct("received_at", order_text(text).alias("order"), *[t.alias(c) for t, c in zip(text, REQUEST_FIELDS, strict=True)]).alias("new"),
    )

    per_id = Window.partitionBy("request_id")
    earlier = per_id.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = versions.groupBy("request_id", "day").agg(F.count("new").alias("n"), F.max("new").alias("last"))
    days = days.select(
        "request_id",
        "day",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
        F.lag("last").over(per_id.orderBy("day")).alias("last"),
        F.sum("n").over(per_id).alias("versions"),
    ).where("versions > 1")

    within = Window.partitionBy("request_id", "day").orderBy("new")
    compared = versions.join(days, ["request_id", "day"]).select(
        "request_id",
        (F.col("before") + F.row_number().over(within)).cast("int").alias("version"),
        F.coalesce(F.lag("new").over(within), "last").alias("old"),
        "new",
    )
    fields = [c for c in REQUEST_FIELDS if c != "request_id"]
    changes = F.array(*[F.struct(F.lit(c).alias("field"), F.col(f"old.{c}").alias("old"), F.col(f"new.{c}").alias("new")) for c in fields])
    changes = F.filter(changes, lambda x: ~x["old"].eqNullSafe(x["new"]))
    return compared.where("version > 1").select("request_id", "version", F.explode(changes).alias("change"), "new.received_at").select(
        "request_id", "version", "change.field", F.col("change.old").alias("old_value"), F.col("change.new").alias("new_value"), "received_at"
    )
