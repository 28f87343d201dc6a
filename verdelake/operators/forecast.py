"""Expected demand, to plan operators."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HORIZON = 28
#: Weeks after which a day counts half as much.
HALF_LIFE = 26


def forecast_zone_demand(view: DataFrame, cutoff: date | None = None, half_life: float = HALF_LIFE) -> DataFrame:
    """Expected requests of each zone on each of the `HORIZON` days after `cutoff`, beside those that came.

    `view` has `zone` and `requested_at`. The forecast is the zone's mean for that
    weekday, in which recent weeks weigh more; days without requests count as 0.
    It learns from visit days up to `cutoff` only, by default `HORIZON` days
    before the last one, and gives rows for zones with a request by then.
    `requests` is null after the last visit day.

    Requests are counted by zone and day within each task, so a busy zone costs no
    more than its days.
    """
    day = F.to_date("requested_at")
    first, last = view.agg(F.min(day), F.max(day)).first()
    if last is None:
        return view.select("zone", day.alias("date"), F.lit(0.0).alias("forecast"), F.lit(0).cast("long").alias("requests")).limit(0)
    cutoff = cutoff or last - timedelta(days=HORIZON)
    days = view.groupBy("zone", day.alias("date")).agg(F.count(F.lit(1)).alias("requests"))

    weight = F.pow(F.lit(0.5), F.floor(F.datediff(F.lit(cutoff), "date") / 7) / half_life)
    past = days.where(F.col("date") <= F.lit(cutoff))
    learned = past.groupBy("zone", F.weekday("date").alias("weekday")).agg(F.sum(weight * F.col("requests")).alias("seen"))
    calendar = view.sparkSession.range(max(0, (cutoff - first).days + 1)).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("date"))
    calendar = calendar.groupBy(F.weekday("date").alias("weekday")).agg(F.sum(weight).alias("days"))

    ahead = F.sequence(F.lit(cutoff + timedelta(days=1)), F.lit(cutoff + timedelta(days=HORIZON)))
    rows = past.select("zone").distinct().select("zone", F.explode(ahead).alias("date")).withColumn("weekday", F.weekday("date"))
    rows = rows.join(learned, ["zone", "weekday"], "left").join(calendar, "weekday", "left").join(days, ["zone", "date"], "left")
    return rows.select(
        "zone",
        "date",
        F.coalesce(F.col("seen") / F.col("days"), F.lit(0.0)).alias("forecast"),
        F.when(F.col("date") <= F.lit(last), F.coalesce("requests", F.lit(0))).alias("requests"),
    )
