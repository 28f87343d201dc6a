"""The warehouse load as one lazy plan: clean, classify, quarantine, type.

`plan_load` builds every output of the load as a DataFrame without running
anything: the loaded dimensions and requests with their Spark types, the date
dimension, and the quarantine with one reason per rejected row. The batch
writer (`verdelake.plans.warehouse`) materialises it; the query jobs read it
directly or from a published warehouse.

Reasons are tested in a fixed order: null_required, unparseable,
duplicate_key, then orphan_customer, orphan_supplier and orphan_operator.
A duplicate key sends every row holding it to quarantine. Orphans are checked
against the loaded dimension keys, after the dimensions' own quarantine.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verdelake.functions.parse import parse_day, parse_visit_time
from verdelake.operators.cleaning import (
    clean_dimension,
    cleaned_from_groups,
    count_invalid_status,
    excluded,
    excluded_from_groups,
    group_copies,
    prepare_requests,
)
from verdelake.operators.dates import build_date_dimension, date_key
from verdelake.operators.quality import any_null, flag_keys, keys_in_many_rows, missing_references
from verdelake.schema import (
    CUSTOMER_FIELDS,
    DUPLICATE_KEY,
    KEYS,
    NULL_REQUIRED,
    OPERATOR_FIELDS,
    ORPHAN_CUSTOMER,
    ORPHAN_OPERATOR,
    ORPHAN_SUPPLIER,
    REQUEST_FIELDS,
    REQUIRED,
    SUPPLIER_FIELDS,
    UNPARSEABLE,
)
from verdelake.sources.csv_files import read_csv_extract
from verdelake.sources.extracts import read_extract

DIMENSIONS = ["customers", "suppliers", "operators"]
FIELDS = {"customers": CUSTOMER_FIELDS, "suppliers": SUPPLIER_FIELDS, "operators": OPERATOR_FIELDS}


@dataclass
class Extracts:
    """The four raw extracts, all text."""

    requests: DataFrame
    customers: DataFrame
    suppliers: DataFrame
    operators: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> "Extracts":
        return cls(**{t: read_extract(spark, root, t) for t in ["requests", *DIMENSIONS]})

    @classmethod
    def read_csv(cls, spark: SparkSession, folder: str) -> "Extracts":
        """From CSV files with the source's own headers, in a subfolder for each table."""
        return cls(**{t: read_csv_extract(spark, os.path.join(folder, t), t) for t in ["requests", *DIMENSIONS]})


@dataclass
class Cleaned:
    """Cleaned extracts.

    `request_groups` is the single pass over the raw requests (see
    `group_copies`); the cleaned requests and the rows excluded for an
    unparseable amount or duration are both filters of it.
    """

    request_groups: DataFrame
    customers: DataFrame
    suppliers: DataFrame
    operators: DataFrame
    raw_requests: DataFrame

    @property
    def requests(self) -> DataFrame:
        return cleaned_from_groups(self.request_groups)

    @property
    def excluded_requests(self) -> DataFrame:
        return excluded_from_groups(self.request_groups)

    def tables(self) -> dict[str, DataFrame]:
        return {
            "requests": self.requests,
            "customers": self.customers,
            "suppliers": self.suppliers,
            "operators": self.operators,
        }

    def staged(self, stage) -> "Cleaned":
        """The same cleaned extracts with every table passed through `stage(df, name)`."""
        return Cleaned(
            request_groups=stage(self.request_groups, "request_groups"),
            customers=stage(self.customers, "cleaned_customers"),
            suppliers=stage(self.suppliers, "cleaned_suppliers"),
            operators=stage(self.operators, "cleaned_operators"),
            raw_requests=self.raw_requests,
        )


@dataclass
class Load:
    """Every output of one load, as lazy DataFrames."""

    customers: DataFrame
    suppliers: DataFrame
    operators: DataFrame
    requests: DataFrame
    dates: DataFrame
    quarantine: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "customers": self.customers,
            "suppliers": self.suppliers,
            "operators": self.operators,
            "dates": self.dates,
            "requests": self.requests,
            "quarantine": self.quarantine,
        }


def clean_extracts(extracts: Extracts, by_month: bool = False) -> Cleaned:
    """The cleaned extracts; with `by_month` the requests lie in order of visit month across their partitions."""
    return Cleaned(
        request_groups=group_copies(prepare_requests(extracts.requests.select(*REQUEST_FIELDS)), by_month),
        customers=clean_dimension(extracts.customers),
        suppliers=clean_dimension(extracts.suppliers),
        operators=clean_dimension(extracts.operators),
        raw_requests=extracts.requests,
    )


def _record(columns: list[str]) -> Column:
    return F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "false"})


def _first_reason(rules: list[tuple[str, Column]]) -> Column:
    expr = None
    for reason, cond in rules:
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def classify_dimension(df: DataFrame, table: str) -> DataFrame:
    """Add `reason`: the first rule the cleaned dimension row breaks, or null."""
    key = KEYS[table]
    flagged = flag_keys(df, keys_in_many_rows(df, key).select(key), key, "__dup")
    rules = [(NULL_REQUIRED, any_null(REQUIRED[table]))]
    if table == "customers":
        rules.append((UNPARSEABLE, parse_day("signup_date").isNull()))
    rules.append((DUPLICATE_KEY, F.col("__dup")))
    return flagged.withColumn("reason", _first_reason(rules)).drop("__dup")


def typed_dimension(classified: DataFrame, table: str) -> DataFrame:
    loaded = classified.where(F.col("reason").isNull())
    if table == "customers":
        return loaded.select("customer_id", "zone", parse_day("signup_date").alias("signup_date"))
    return loaded.select(*FIELDS[table])


def _no_stage(df: DataFrame, name: str) -> DataFrame:
    return df


def classify_requests(cleaned: DataFrame, dims: dict[str, DataFrame], stage=_no_stage) -> DataFrame:
    """Add `reason` to cleaned requests; orphans are tested against the loaded dimensions.

    Duplicate ids and missing references are found on distinct ids (partial
    aggregations), and the usually small sets of offending ids are joined back
    to the rows, so the whole classification is one pass over the rows. A
    reference missing from the loaded dimension is missing whichever row holds
    it, so the missing sets are taken from all cleaned rows; the first-reason
    order then decides what a row is quarantined for.

    With a `stage` that writes them, the sizes of these sets are known before
    the rows are joined, so small sets are broadcast and no row is shuffled.
    """
    repeated = stage(keys_in_many_rows(cleaned, "request_id").select("request_id"), "repeated_requests")
    flagged = flag_keys(cleaned, repeated, "request_id", "__dup")
    refs = [
        ("customer_id", "customers", "__oc"),
        ("supplier_id", "suppliers", "__os"),
        ("operator_id", "operators", "__oo"),
    ]
    for col, table, flag in refs:
        flagged = flag_keys(flagged, stage(missing_references(cleaned, col, dims[table], col), f"missing_{table}"), col, flag)
    reason = _first_reason(
        [
            (NULL_REQUIRED, any_null(REQUIRED["requests"])),
            (UNPARSEABLE, parse_visit_time("requested_at").isNull()),
            (DUPLICATE_KEY, F.col("__dup")),
            (ORPHAN_CUSTOMER, F.col("__oc")),
            (ORPHAN_SUPPLIER, F.col("__os")),
            (ORPHAN_OPERATOR, F.col("__oo")),
        ]
    )
    return flagged.withColumn("reason", reason).drop("__dup", "__oc", "__os", "__oo")


def typed_requests(classified: DataFrame) -> DataFrame:
    loaded = classified.where(F.col("reason").isNull())
    ts = parse_visit_time("requested_at")
    return loaded.select(
        "request_id",
        "customer_id",
        "supplier_id",
        "operator_id",
        ts.alias("requested_at"),
        "amount",
        "duration_min",
        "status",
        date_key(ts).alias("date_key"),
    )


def _quarantine_rows(classified: DataFrame, table: str, columns: list[str]) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select(
        F.lit(table).alias("table_name"),
        "reason",
        F.col(KEYS[table]).alias("key_value"),
        _record(columns).alias("record"),
    )


def excluded_quarantine(excluded: DataFrame) -> DataFrame:
    """Request rows excluded by cleaning for an unparseable amount or duration."""
    reason = F.when(any_null(REQUIRED["requests"]), F.lit(NULL_REQUIRED)).otherwise(F.lit(UNPARSEABLE))
    text = excluded.withColumn("amount", F.col("amount_text")).withColumn("duration_min", F.col("duration_text"))
    return text.select(
        F.lit("requests").alias("table_name"),
        reason.alias("reason"),
        F.col("request_id").alias("key_value"),
        _record(REQUEST_FIELDS).alias("record"),
    )


def plan_load_from(cleaned: Cleaned, stage=_no_stage) -> Load:
    """All outputs of the load. `stage(df, name)` may materialise an intermediate result.

    The batch writer passes a stage that writes a result once and reads it
    back. Staged are the cleaned extracts (each read again by the key
    checks), the loaded dimensions (read by the reference checks of the
    requests, and final tables themselves), the ids that break a rule and the
    classified requests (read by both the loaded table and the quarantine).
    """
    cleaned = cleaned.staged(stage)
    classified = {t: classify_dimension(getattr(cleaned, t), t) for t in DIMENSIONS}
    dims = {t: stage(typed_dimension(classified[t], t), t) for t in DIMENSIONS}
    req_classified = stage(classify_requests(cleaned.requests, dims, stage), "classified_requests")
    requests = typed_requests(req_classified)
    quarantine = reduce(
        DataFrame.unionByName,
        [_quarantine_rows(classified[t], t, FIELDS[t]) for t in DIMENSIONS]
        + [_quarantine_rows(req_classified, "requests", REQUEST_FIELDS), excluded_quarantine(cleaned.excluded_requests)],
    )
    return Load(
        customers=dims["customers"],
        suppliers=dims["suppliers"],
        operators=dims["operators"],
        requests=requests,
        dates=build_date_dimension(requests),
        quarantine=quarantine,
    )


def plan_load(spark: SparkSession, root: str) -> Load:
    """The whole load of the extracts in folder `root`, as lazy DataFrames."""
    return plan_load_from(clean_extracts(Extracts.read(spark, root)))


ORPHANS = {"customers": ORPHAN_CUSTOMER, "suppliers": ORPHAN_SUPPLIER, "operators": ORPHAN_OPERATOR}


def _request_violations(groups: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Violations of each rule by the requests, from one pass over their `groups` of copies.

    Every row lists the rules that it breaks by itself, and the ids to be checked.
    Counted by rule and id, a busy customer is one row per task; only then are ids
    compared with those of the dimensions.
    """

    def fact(rule: str, value: Column) -> Column:
        return F.struct(F.lit(rule).alias("rule"), value.alias("value"))

    nothing = F.lit(None).cast("string")
    bad_time = F.col("requested_at").isNotNull() & parse_visit_time("requested_at").isNull()
    facts = [
        F.when(any_null(REQUIRED["requests"]), fact(NULL_REQUIRED, nothing)),
        F.when(excluded() | bad_time, fact(UNPARSEABLE, nothing)),
        F.when(~excluded(), fact(DUPLICATE_KEY, F.col("request_id"))),
        *[F.when(~excluded(), fact(rule, F.col(KEYS[t]))) for t, rule in ORPHANS.items()],
    ]
    rows = F.when(excluded(), F.col("copies")).otherwise(1).alias("rows")
    seen = groups.select(rows, F.explode(F.array_compact(F.array(*facts))).alias("fact")).groupBy("fact.rule", "fact.value").agg(F.sum("rows").alias("rows"))

    keys = [dims[t].select(F.lit(rule).alias("rule"), F.col(KEYS[t]).alias("value")) for t, rule in ORPHANS.items()]
    broken = seen.join(reduce(DataFrame.unionByName, keys), ["rule", "value"], "left_anti")
    broken = broken.where((F.col("rule") != DUPLICATE_KEY) | (F.col("rows") > 1))
    return broken.groupBy("rule").agg(F.sum("rows").alias("violations")).select(F.lit("requests").alias("table_name"), "rule", "violations")


def violation_counts(cleaned: Cleaned) -> DataFrame:
    """Rule violations of a load, counted on the cleaned extracts before any quarantine.

    One row per (table_name, rule) with at least one violation. A row breaking
    two rules counts under both; every row of a duplicated key counts; orphans
    are request rows whose reference is null or matches no cleaned key.
    """
    parts = []

    def counted(df: DataFrame, table: str, rules: list[tuple[str, Column]]) -> DataFrame:
        agg = df.agg(*[F.count_if(cond).alias(rule) for rule, cond in rules])
        return agg.unpivot([], [r for r, _ in rules], "rule", "violations").select(
            F.lit(table).alias("table_name"), "rule", "violations"
        )

    for t in DIMENSIONS:
        df = getattr(cleaned, t)
        key = KEYS[t]
        flagged = flag_keys(df, keys_in_many_rows(df, key).select(key), key, "__dup")
        rules = [(NULL_REQUIRED, any_null(REQUIRED[t]))]
        if t == "customers":
            rules.append((UNPARSEABLE, F.col("signup_date").isNotNull() & parse_day("signup_date").isNull()))
        rules.append((DUPLICATE_KEY, F.col("__dup")))
        parts.append(counted(flagged, t, rules))

    parts.append(_request_violations(cleaned.request_groups, {t: getattr(cleaned, t) for t in DIMENSIONS}))
    parts.append(
        count_invalid_status(cleaned.raw_requests).select(
            F.lit("requests").alias("table_name"), F.lit("invalid_status").alias("rule"), F.col("invalid_rows").alias("violations")
        )
    )
    all_counts = reduce(DataFrame.unionByName, parts)
    return (
        all_counts.groupBy("table_name", "rule")
        .agg(F.sum("violations").cast("bigint").alias("violations"))
        .where(F.col("violations") > 0)
    )
