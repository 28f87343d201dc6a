"""Cleaning of raw extracts: trimming, status normalisation, parsing and de-duplication.

Order matters: values are normalised and parsed before whole-row duplicates
are removed, so a row sent again with an upper-cased status or a decimal comma
collapses into its original.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verdelake.functions.parse import parse_amount as parse_amount_expr
from verdelake.functions.parse import parse_whole_number
from verdelake.functions.text import trim_ws
from verdelake.schema import REQUEST_FIELDS, VALID_STATUSES


def trim_strings(df: DataFrame) -> DataFrame:
    """Strip outer Unicode white space from every string column; other columns pass."""
    return df.select(
        *[
            (trim_ws(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name))
            for f in df.schema.fields
        ]
    )


def normalized_status(c: Column | str = "status") -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(trim_ws(col))


def is_valid_status(c: Column | str = "status") -> Column:
    """True for a normalised status among the valid three; null is never valid."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.isin(*VALID_STATUSES), F.lit(False))


def normalize_status(df: DataFrame, column: str = "status") -> DataFrame:
    """Trim and lower-case the status, if the column exists; other columns untouched."""
    if column not in df.columns:
        return df
    return df.withColumn(column, normalized_status(column))


def count_invalid_status(df: DataFrame, column: str = "status") -> DataFrame:
    """One row, invalid_rows: raw rows whose normalised status is not valid, nulls included."""
    return df.agg(F.count_if(~is_valid_status(normalized_status(column))).alias("invalid_rows"))


def filter_valid_status(df: DataFrame, column: str = "status") -> DataFrame:
    """Rows with a valid status, returned with the normalised status and other fields as they were."""
    return normalize_status(df, column).where(is_valid_status(column))


def parse_amount(df: DataFrame, key: str = "request_id", column: str = "amount") -> DataFrame:
    """Per raw row: key, raw amount text, parsed money, and whether the text parsed.

    Null text is valid and stays null; present text that is not a plain decimal
    number after turning commas into points is invalid.
    """
    text = trim_ws(F.col(column))
    value = parse_amount_expr(text)
    return df.select(
        F.col(key),
        F.col(column).alias("amount_text"),
        value.alias("amount"),
        (text.isNull() | value.isNotNull()).alias("valid"),
    )


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Remove rows equal in every column; nulls compare equal."""
    return df.repartition(*df.columns).dropDuplicates()


def drop_empty_rows(df: DataFrame) -> DataFrame:
    """Remove rows that are null in every column; empty text is not null."""
    return df.na.drop(how="all")


def prepare_requests(raw: DataFrame) -> DataFrame:
    """Row-level request cleaning shared by the batch and the streaming loads.

    Keeps rows with a valid status and returns the eight fields trimmed, the
    status lower-cased, amount and duration parsed, plus the trimmed amount and
    duration texts (amount_text, duration_text) so that a present but
    unparseable value can be told from a missing one (see `bad_amount`).
    Columns other than the eight fields, such as landing metadata, are carried
    through. Only projections follow the cheap status filter, so each parser
    runs once per row inside one generated stage.
    """
    extra = [c for c in raw.columns if c not in REQUEST_FIELDS]
    trimmed = raw.select(
        *[trim_ws(F.col(c)).alias(c) for c in REQUEST_FIELDS if c != "status"],
        normalized_status("status").alias("status"),
        *extra,
    ).where(is_valid_status("status"))
    return trimmed.select(
        "request_id",
        "customer_id",
        "supplier_id",
        "operator_id",
        "requested_at",
        parse_amount_expr(F.col("amount")).alias("amount"),
        parse_whole_number(F.col("duration_min")).alias("duration_min"),
        "status",
        F.col("amount").alias("amount_text"),
        F.col("duration_min").alias("duration_text"),
        *extra,
    )


def bad_amount() -> Column:
    """A present amount text that did not parse."""
    return F.col("amount_text").isNotNull() & F.col("amount").isNull()


def bad_duration() -> Column:
    """A present duration text that is not a whole number."""
    return F.col("duration_text").isNotNull() & F.col("duration_min").isNull()


def excluded() -> Column:
    return F.col("bad_amount") | F.col("bad_duration")


def group_copies(prepared: DataFrame, by_month: bool = False) -> DataFrame:
    """Prepared requests reduced to distinct cleaned rows, with how many raw rows each stands for.

    Rows whose amount and duration parse are grouped on the eight cleaned
    fields (parsed values compared, requested_at still as text), which is the
    de-duplication of the cleaning. Rows with an unparseable amount or
    duration also keep their texts in the key, so their `copies` can restore
    every raw repeat.

    Few rows have copies, so the rows are dealt out before they are grouped: a
    hash table of all rows that a task reads would collapse next to nothing and
    not fit its memory. Copies of one row take up a single entry, however many
    they are. With `by_month` the result lies in order of visit month and id
    across its partitions.
    """
    a, d = bad_amount(), bad_duration()
    bad = a | d
    rows = prepared.select(
        *REQUEST_FIELDS,
        a.alias("bad_amount"),
        d.alias("bad_duration"),
        F.when(bad, F.col("amount_text")).alias("amount_text"),
        F.when(bad, F.col("duration_text")).alias("duration_text"),
    )
    keys = rows.columns
    if by_month:
        rows = rows.withColumn("month", F.substring("requested_at", 1, 7)).repartitionByRange("month", "request_id")
        keys = ["month", *keys]
    else:
        rows = rows.repartition(*REQUEST_FIELDS)
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies")).drop("month")


def cleaned_from_groups(groups: DataFrame) -> DataFrame:
    """The cleaned requests: distinct rows whose amount and duration parsed, empty rows dropped."""
    return drop_empty_rows(groups.where(~excluded()).select(*REQUEST_FIELDS))


def excluded_from_groups(groups: DataFrame) -> DataFrame:
    """Every raw request row (repeats included) excluded for an unparseable amount or duration."""
    rows = groups.where(excluded())
    return rows.select("*", F.explode(F.array_repeat(F.lit(True), F.col("copies").cast("int"))).alias("_")).drop(
        "_", "copies"
    )


def clean_requests(raw: DataFrame) -> DataFrame:
    """Cleaned requests: trim, normalise and filter status, parse, then de-duplicate.

    Landing columns are dropped first. Rows whose present amount or duration
    does not parse are excluded (parse_violations reports them). Duplicates are
    whole rows equal on the eight cleaned fields, with requested_at still text.
    """
    return cleaned_from_groups(group_copies(prepare_requests(raw.select(*REQUEST_FIELDS))))


def clean_dimension(raw: DataFrame) -> DataFrame:
    """Cleaned dimension extract: trim every field, drop repeated rows, then empty rows."""
    return drop_empty_rows(trim_strings(raw).dropDuplicates())
