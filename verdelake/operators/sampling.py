"""Reproducible sampling and synthetic assignment over existing tables.

Every random choice comes from the keyed uniform u(tag, key) of
`verdelake.functions.keyed`: the same seed, tag and row key give the same draw
on any cluster and with any partitioning. Choices of "the i-th row of a sorted
list" are equi-joins on a dense index computed by `verdelake.operators.ranking`,
and weighted choices are equi-joins on a unit slot of a cumulative weight
table, so no row is ever joined to every candidate of its group.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdelake.functions.keyed import keyed_index, keyed_uniform
from verdelake.operators.ranking import dense_index, prefix_sums
from verdelake.schema import CANCELLED, COMPLETED, LATE, MONEY, REQUEST_FIELDS

# Status weights: completed 75, cancelled 15, late 10 (cumulative 0.75, 0.90).
STATUS_WEIGHTS = [(COMPLETED, 75), (CANCELLED, 15), (LATE, 10)]
# Visit weekday weights, Monday to Sunday.
WEEKDAY_WEIGHTS = [3, 3, 3, 3, 3, 1, 0]
# Visit hour weights, hours 0 to 23.
HOUR_WEIGHTS = [0, 0, 0, 0, 0, 0, 0, 4, 5, 4, 3, 3, 3, 3, 3, 4, 5, 5, 4, 3, 2, 2, 0, 0]
# Amounts of live requests: uniform 20.00 to 500.00 in cents.
AMOUNT_MIN_CENTS = 2000
AMOUNT_SPAN_CENTS = 48001


def add_keyed_uniform(df: DataFrame, seed: int, tag: str, key: str = "request_id", name: str = "u") -> DataFrame:
    return df.withColumn(name, keyed_uniform(seed, tag, key))


def sample_rows(df: DataFrame, seed: int, tag: str, fraction: float, key: str = "request_id") -> DataFrame:
    """Rows whose keyed uniform is below `fraction`: 0 keeps none, 1 keeps all, larger keeps a superset."""
    return df.where(keyed_uniform(seed, tag, key) < F.lit(float(fraction)))


def weighted_choice(seed: int, tag: str, key: Column | str, choices: list[tuple[object, int]]) -> Column:
    """The first choice whose cumulative weight exceeds u * total, in exact integer arithmetic."""
    total = sum(w for _, w in choices)
    p = keyed_index(seed, tag, key, F.lit(total))
    expr = None
    cum = 0
    for value, w in choices:
        if w <= 0:
            continue
        cum += w
        cond = p < F.lit(cum)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr


def draw_status(requests: DataFrame, seed: int, tag: str = "status", key: str = "request_id") -> DataFrame:
    """request_id and a status drawn as completata if u < 0.75, annullata if u < 0.90, else in ritardo."""
    u = keyed_uniform(seed, tag, key)
    status = F.when(u < 0.75, F.lit(COMPLETED)).when(u < 0.90, F.lit(CANCELLED)).otherwise(F.lit(LATE))
    return requests.select(key, status.alias("status"))


def draw_outcome(requests: DataFrame, operators: DataFrame, settings: DataFrame, seed: int) -> DataFrame:
    """Status, minutes and amount per request from its operator's activity settings.

    Completed visits take lo + floor(v * (hi - lo + 1)) minutes, late ones
    hi + 1 + floor(v * hi), cancelled ones none; live amounts are
    20.00 + floor(u * 48001) / 100 and cancelled ones 0.00. Requests whose
    operator's activity has no settings are left out (inner joins).
    """
    u = keyed_uniform(seed, "status", "request_id")
    status = F.when(u < 0.75, F.lit(COMPLETED)).when(u < 0.90, F.lit(CANCELLED)).otherwise(F.lit(LATE))
    joined = (
        requests.select("request_id", "operator_id")
        .join(operators.select("operator_id", "activity"), "operator_id")
        .join(settings.select("activity", "min_minutes", "max_minutes"), "activity")
        .withColumn("status", status)
    )
    lo, hi = F.col("min_minutes").cast("bigint"), F.col("max_minutes").cast("bigint")
    minutes = (
        F.when(F.col("status") == COMPLETED, lo + keyed_index(seed, "duration", "request_id", hi - lo + 1))
        .when(F.col("status") == LATE, hi + 1 + keyed_index(seed, "duration", "request_id", hi))
    )
    cents = F.lit(AMOUNT_MIN_CENTS) + keyed_index(seed, "amount", "request_id", F.lit(AMOUNT_SPAN_CENTS))
    amount = F.when(F.col("status") == CANCELLED, F.lit(0).cast(MONEY)).otherwise(
        (cents.cast("decimal(20,0)") / F.lit(100)).cast(MONEY)
    )
    return joined.select("request_id", "status", minutes.cast("int").alias("duration_min"), amount.alias("amount"))


def assign_random_customer(requests: DataFrame, customers: DataFrame, seed: int, tag: str = "customer") -> DataFrame:
    """Each request gets the customer numbered floor(u * n) in customer_id order, with replacement."""
    indexed = dense_index(customers.select("customer_id"), [], ["customer_id"])
    n = indexed.select(F.max("group_size")).scalar()
    picks = requests.select("request_id", keyed_index(seed, tag, "request_id", n).alias("idx"))
    return picks.join(indexed.select("idx", "customer_id"), "idx").select("request_id", "customer_id")


def assign_operator_in_zone(
    requests: DataFrame, customers: DataFrame, operators: DataFrame, seed: int, tag: str = "operator"
) -> DataFrame:
    """Each request gets a uniform operator of its customer's zone (null when the zone has none)."""
    indexed = dense_index(operators.select("zone", "operator_id"), ["zone"], ["operator_id"])
    sizes = indexed.groupBy("zone").agg(F.max("group_size").alias("n_zone"))
    with_zone = requests.select("request_id", "customer_id").join(
        customers.select("customer_id", "zone"), "customer_id"
    )
    picks = with_zone.join(sizes, "zone", "left").select(
        "request_id", "zone", keyed_index(seed, tag, "request_id", F.col("n_zone")).alias("idx")
    )
    return picks.join(indexed.select("zone", "idx", "operator_id"), ["zone", "idx"], "left").select(
        "request_id", "zone", "operator_id"
    )


def assign_weighted_supplier(
    requests: DataFrame,
    operators: DataFrame,
    suppliers: DataFrame,
    settings: DataFrame,
    seed: int,
    tag: str = "supplier",
    preferred_weight: int = 5,
    other_weight: int = 1,
) -> DataFrame:
    """Each request gets a supplier of its operator's zone, suited categories weighing more.

    Candidates are the zone's suppliers in supplier_id order, weighing
    `preferred_weight` when the supply category is among the preferred
    categories of the operator's activity and `other_weight` otherwise. The
    choice is the first candidate whose cumulative weight, divided by the
    total, exceeds u. In integers: with p = floor(u * total), the candidate
    whose [cum_lo, cum_lo + weight) holds p. Each candidate is expanded into
    its weight's unit slots (at most `preferred_weight` rows per candidate and
    activity), so the pick is an equi-join on (zone, activity, slot).
    """
    pairs = operators.select("zone", "activity").distinct()
    cands = (
        pairs.join(suppliers.select("zone", "supplier_id", "supply_category"), "zone")
        .join(settings.select("activity", "preferred_categories"), "activity", "left")
    )
    suited = F.coalesce(F.array_contains(F.col("preferred_categories"), F.col("supply_category")), F.lit(False))
    weight = F.when(suited, F.lit(preferred_weight)).otherwise(F.lit(other_weight))
    cum = prefix_sums(cands.select("zone", "activity", "supplier_id", weight.alias("w")), ["zone", "activity"], ["supplier_id"], F.col("w"))
    totals = cum.groupBy("zone", "activity").agg(F.max("total").alias("total"))
    slots = cum.select(
        "zone",
        "activity",
        "supplier_id",
        F.explode(F.sequence(F.col("cum_lo"), F.col("cum_lo") + F.col("weight") - 1)).alias("slot"),
    )
    req = requests.select("request_id", "operator_id").join(operators.select("operator_id", "zone", "activity"), "operator_id")
    picks = req.join(totals, ["zone", "activity"], "left").select(
        "request_id", "zone", "activity", keyed_index(seed, tag, "request_id", F.col("total")).alias("slot")
    )
    return picks.join(slots, ["zone", "activity", "slot"], "left").select("request_id", "supplier_id")


def smallest_k(df: DataFrame, k: int, order: list[Column], key: str) -> DataFrame:
    """The k rows first in `order` (ties broken by `key`), as the set of their keys.

    Each task keeps its own first k keys, and only those are merged.
    """
    return df.orderBy(*order, F.col(key)).select(key).limit(max(k, 0))


def _amount_text(amount: Column) -> Column:
    return F.when(amount == 0, F.lit("0")).otherwise(amount.cast("string"))


def inject_dirt(
    requests: DataFrame, seed: int, k_status: int = 12, k_amount: int = 8, k_copy: int = 4
) -> DataFrame:
    """A dirty text copy of loaded requests: upper-cased statuses, decimal commas and repeated rows.

    Each sample holds the k requests with the smallest u(tag, request_id),
    ties by request_id. Times are written yyyy-MM-dd HH:mm, with seconds where
    there are any, and amounts with two decimals (0 when zero). Cleaning the result gives back the input.
    """
    from verdelake.operators.quality import flag_keys

    def sample(tag: str, k: int) -> DataFrame:
        return smallest_k(requests, k, [keyed_uniform(seed, tag, "request_id")], "request_id")

    flagged = flag_keys(requests, sample("dirt_status", k_status), "request_id", "__up")
    flagged = flag_keys(flagged, sample("dirt_amount", k_amount), "request_id", "__comma")
    flagged = flag_keys(flagged, sample("dirt_copy", k_copy), "request_id", "__copy")
    amount = _amount_text(F.col("amount"))
    text = flagged.select(
        F.col("request_id").cast("string"),
        F.col("customer_id").cast("string"),
        F.col("supplier_id").cast("string"),
        F.col("operator_id").cast("string"),
        F.regexp_replace(F.col("requested_at").cast("string"), "^(.{16}):00$", "$1").alias("requested_at"),
        F.when(F.col("__comma"), F.translate(amount, ".", ",")).otherwise(amount).alias("amount"),
        F.col("duration_min").cast("string").alias("duration_min"),
        F.when(F.col("__up"), F.upper("status")).otherwise(F.col("status")).alias("status"),
        F.explode(F.sequence(F.lit(1), F.when(F.col("__copy"), 2).otherwise(1))),
    )
    return text.select(*REQUEST_FIELDS)


def ensure_zone_coverage(operators: DataFrame, zones: DataFrame) -> DataFrame:
    """Move spare operators into listed zones that have none, never emptying a zone.

    The first operator of each zone (by operator_id) stays; the others are
    spares, taken in order of their position inside their zone, so moves are
    spread over the zones. The i-th spare moves into the i-th missing zone, so
    exactly min(missing zones, spares) operators move, each to a different zone.
    """
    ranked = dense_index(operators.select("operator_id", "zone", "activity"), ["zone"], ["operator_id"], "pos")
    missing = zones.select("zone").distinct().join(operators.select("zone").distinct(), "zone", "left_anti")
    missing_idx = dense_index(missing, [], ["zone"], "slot").select(F.col("zone").alias("new_zone"), "slot")
    spares = ranked.where(F.col("pos") >= 1)
    spare_idx = dense_index(spares.select("operator_id", "pos", "zone"), [], ["pos", "zone", "operator_id"], "slot")
    moves = spare_idx.join(missing_idx, "slot").select("operator_id", "new_zone")
    out = ranked.join(moves, "operator_id", "left")
    return out.select("operator_id", F.coalesce("new_zone", "zone").alias("zone"), "activity")


def draw_visit_times(
    requests: DataFrame,
    seed: int,
    start: dt.date = dt.date(2026, 1, 1),
    end: dt.date = dt.date(2026, 9, 30),
    key: str = "request_id",
) -> DataFrame:
    """A visit time per row: weekday and hour by weight, minute uniform, date rolled and clamped.

    A uniform day in [start, end) is rolled forward to the drawn weekday and
    clamped to `end`, so the last day collects the overflow.
    """
    days = (end - start).days
    weekday = weighted_choice(seed, "weekday", key, list(enumerate(WEEKDAY_WEIGHTS)))
    hour = weighted_choice(seed, "hour", key, list(enumerate(HOUR_WEIGHTS)))
    minute = keyed_index(seed, "minute", key, F.lit(60))
    base = F.date_add(F.lit(start), keyed_index(seed, "day", key, F.lit(days)).cast("int"))
    rolled = F.date_add(base, F.pmod(weekday - F.weekday(base), F.lit(7)).cast("int"))
    day = F.least(rolled, F.lit(end))
    ts = F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), hour, minute.cast("int"), F.lit(0))
    return requests.select(key, ts.alias("requested_at"))
