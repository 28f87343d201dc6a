"""Time derivation: visit timestamps, day keys, month buckets and the date dimension.

All visit times are timestamp_ntz (local time, no zone), so no session time
zone can shift a 02:30 visit on the spring-forward day. Only zone-free
functions are used: to_date, year, month, dayofmonth, hour, weekday and a cast
to text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdelake.functions.parse import parse_visit_time
from verdelake.functions.text import trim_ws
from verdelake.schema import WEEKDAY_NAMES


def date_key(ts: Column | str) -> Column:
    """Integer yyyyMMdd of a timestamp or date."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def period(ts: Column | str) -> Column:
    """yyyy-MM month bucket of a timestamp or date, as text."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.substring(F.to_date(c).cast("string"), 1, 7)


def weekday_name(d: Column | str) -> Column:
    """Italian weekday name, Monday first, from a fixed list."""
    c = F.col(d) if isinstance(d, str) else d
    return F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), F.weekday(c) + 1)


def parse_timestamp(cleaned: DataFrame, column: str = "requested_at") -> DataFrame:
    """Per cleaned request: request_id, the trimmed text and the parsed local time."""
    text = trim_ws(F.col(column))
    return cleaned.select("request_id", text.alias("requested_text"), parse_visit_time(text).alias("requested_at"))


def add_date_key(requests: DataFrame, column: str = "requested_at") -> DataFrame:
    return requests.withColumn("date_key", date_key(column))


def add_period(requests: DataFrame, column: str = "requested_at") -> DataFrame:
    return requests.withColumn("period", period(column))


def build_date_dimension(requests: DataFrame, column: str = "requested_at") -> DataFrame:
    """One row per calendar day holding at least one request.

    The distinct days are found with a partial aggregation, so the shuffle
    carries at most one row per day and task.
    """
    days = requests.select(F.to_date(column).alias("date")).distinct()
    return days.select(
        date_key("date").alias("date_key"),
        "date",
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"),
        weekday_name("date").alias("weekday_name"),
        (F.weekday("date") >= 5).cast("int").alias("weekend"),
    )
