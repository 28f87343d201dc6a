"""Data-quality checks of the cleaned extracts: nulls, keys and references.

Parquet tables carry no constraints, so the constraints of the star schema are
checked by jobs that return the offending rows or their counts. Key checks first
reduce the big side to its distinct keys (a map-side partial aggregation
collapses hot keys before any shuffle), and only then bring the usually small set
of offending keys back to the rows, where Spark broadcasts it when its measured
size allows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdelake.schema import KEYS, REQUIRED


def any_null(columns: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])


def check_not_null(tables: dict[str, DataFrame], required: dict[str, list[str]] | None = None) -> DataFrame:
    """One row per (table_name, column_name) of a required column with its null count, zeros included."""
    required = required or REQUIRED
    parts = []
    for table, df in tables.items():
        cols = required[table]
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        parts.append(
            counts.unpivot([], cols, "column_name", "null_rows").select(
                F.lit(table).alias("table_name"), "column_name", "null_rows"
            )
        )
    return reduce(DataFrame.unionByName, parts)


def keys_in_many_rows(df: DataFrame, key: str) -> DataFrame:
    """Key values (null included) held by more than one row, with their row counts."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)


def check_primary_key(tables: dict[str, DataFrame], keys: dict[str, str] | None = None) -> DataFrame:
    """One row per (table_name, key_value) whose key occurs in more than one row."""
    keys = keys or KEYS
    parts = [
        keys_in_many_rows(df, keys[t]).select(
            F.lit(t).alias("table_name"), F.col(keys[t]).alias("key_value"), F.col("rows")
        )
        for t, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def flag_keys(df: DataFrame, keys: DataFrame, column: str, flag: str) -> DataFrame:
    """Add boolean `flag`: true where df[column] is one of the (unique) values in `keys`.

    A left join on a set of distinct keys never multiplies rows; a null matches
    only a null among the keys.
    """
    k = keys.select(F.col(keys.columns[0]).alias("__key")).distinct().withColumn(flag, F.lit(True))
    joined = df.join(k, df[column].eqNullSafe(k["__key"]), "left").drop("__key")
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def missing_references(df: DataFrame, column: str, dim: DataFrame, dim_key: str) -> DataFrame:
    """Distinct non-null values of df[column] that match no dim[dim_key]."""
    used = df.select(F.col(column).alias("__ref")).where(F.col("__ref").isNotNull()).distinct()
    keys = dim.select(F.col(dim_key).alias("__dim")).where(F.col("__dim").isNotNull()).distinct()
    return used.join(keys, used["__ref"] == keys["__dim"], "left_anti").select(F.col("__ref").alias(column))


REFERENCES = [
    ("customer", "customer_id", "customers"),
    ("supplier", "supplier_id", "suppliers"),
    ("operator", "operator_id", "operators"),
]


def check_foreign_keys(requests: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """One row per (request row, missing reference): request_id, ref and ref_value.

    A null reference counts as missing; repeated request rows each give a row.
    The three references of a row are checked by one join, so the requests are
    read once.
    """
    used = F.array(*[F.struct(F.lit(ref).alias("ref"), F.col(column).alias("ref_value")) for ref, column, _ in REFERENCES])
    known = [dims[t].select(F.lit(ref).alias("ref"), F.col(KEYS[t]).alias("ref_value")) for ref, _, t in REFERENCES]
    rows = requests.select("request_id", F.explode(used).alias("used")).select("request_id", "used.*")
    missing = rows.join(reduce(DataFrame.unionByName, known), ["ref", "ref_value"], "left_anti")
    return missing.select("request_id", "ref", "ref_value")


def apply_defaults(df: DataFrame, defaults: dict[str, object] | None = None) -> DataFrame:
    """Add each defaulted column with its default only when the column is absent.

    A present column is never changed, so its nulls stay null.
    """
    defaults = defaults if defaults is not None else {"amount": 0, "duration_min": 0}
    out = df
    for column, value in defaults.items():
        if column not in out.columns:
            lit = F.lit(value)
            if column == "amount":
                lit = lit.cast("decimal(18,2)")
            elif isinstance(value, int):
                lit = lit.cast("int")
            out = out.withColumn(column, lit)
    return out


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table_name, column_name): type, rows, nulls, distinct values, least and greatest value as text.

    Values are first counted per (column, value) with partial sums, so a value
    with very many rows is one row per task.
    """
    parts = []
    for name, df in tables.items():
        for field in df.schema.fields:
            value = F.col(field.name)
            per = df.groupBy(value.alias("value")).agg(F.count(F.lit(1)).alias("n"))
            parts.append(
                per.agg(
                    F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"),
                    F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_rows"),
                    F.count("value").alias("distinct_values"),
                    F.min("value").cast("string").alias("min_value"),
                    F.max("value").cast("string").alias("max_value"),
                ).select(
                    F.lit(name).alias("table_name"),
                    F.lit(field.name).alias("column_name"),
                    F.lit(field.dataType.simpleString()).alias("data_type"),
                    "*",
                )
            )
    return reduce(DataFrame.unionByName, parts)
