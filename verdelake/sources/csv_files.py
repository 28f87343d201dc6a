"""Extracts as CSV files in the source dialect.

Dialect: UTF-8, a header line, comma separator, CRLF line ends, a field quoted
only when it holds a comma, a quote or a line break, quotes inside doubled,
null written as an empty field, values never trimmed.

Spark's CSV writer takes a one-character line separator, so lines are
composed with Spark string functions and written by the text writer with
`lineSep="\\r\\n"`. Every partition becomes a file, or several when it has many rows: a file
with line breaks in its fields is read by a single task. The first line of each
carries the header before it, so nothing is shuffled. Each export is a new run folder,
published by a marker written last, so a new export replaces the old one for
readers without deleting anything.

Reading binds columns by header name. The first line of each file is its
header, files are grouped by header, and each group is read by Spark's CSV
reader (multi-line quoted fields allowed). Order, quoting and further columns
don't matter; a file that lacks a required column is an error.
"""

from __future__ import annotations

import csv
import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verdelake.schema import CUSTOMER_FIELDS, OPERATOR_FIELDS, REQUEST_FIELDS, SUPPLIER_FIELDS
from verdelake.sources.publishing import new_run, newest_run, publish

# Field texts read as null, besides the empty field: the usual spreadsheet and
# dataframe spellings of a missing value.
NULL_TOKENS = [
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

# Headers of the four extracts in the source's own files, in the order of their fields.
SOURCE_HEADERS = {
    "requests": dict(zip(REQUEST_FIELDS, [
        "id_richiesta", "id_cliente", "id_fornitore", "id_operatore", "data_e_ora", "importo", "tempo_erogazione", "stato",
    ], strict=True)),
    "customers": dict(zip(CUSTOMER_FIELDS, ["id_cliente", "zona", "data_iscrizione"], strict=True)),
    "suppliers": dict(zip(SUPPLIER_FIELDS, ["id_fornitore", "nome", "categoria_fornitura", "zona"], strict=True)),
    "operators": dict(zip(OPERATOR_FIELDS, ["id_operatore", "zona", "tipo_attivita"], strict=True)),
}
#: A partition with more rows goes into several files.
ROWS_PER_FILE = 500_000
# Value of a column that a file may leave out.
ABSENT = {"amount": "0", "duration_min": "0"}


def csv_field(c: Column) -> Column:
    """One CSV field: empty for null, quoted (quotes doubled) when it holds a comma, quote or line break."""
    needs_quotes = c.rlike('[,"\\r\\n]')
    quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(c.isNull(), F.lit("")).when(needs_quotes, quoted).otherwise(c)


def csv_line(columns: list[str]) -> Column:
    return F.concat_ws(",", *[csv_field(F.col(c).cast("string")) for c in columns])


def _named(headers: dict[str, str] | list[str]) -> dict[str, str]:
    """Header by column; a list names columns that are their own headers."""
    return headers if isinstance(headers, dict) else {c: c for c in headers}


def write_csv(df: DataFrame, path: str, headers: dict[str, str] | list[str], files: int | None = None) -> str:
    """Write the columns of `df` named in `headers` under those headers into a new run folder of `path`, and publish it.

    Earlier exports stay on disk but are replaced for readers: `read_csv` of
    `path` reads the newest published run. Returns the run folder.
    """
    headers = _named(headers)
    run = new_run(path)
    header = ",".join(headers.values())
    if files:
        df = df.repartition(files)
    # The lower 33 bits number the rows of a partition.
    first = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) % ROWS_PER_FILE == 0
    lines = df.select(csv_line(list(headers)).alias("line"), first.alias("first"))
    value = F.when(F.col("first"), F.concat(F.lit(header + "\r\n"), "line")).otherwise(F.col("line"))
    writer = lines.select(value.alias("value")).write.option("lineSep", "\r\n").option("maxRecordsPerFile", ROWS_PER_FILE)
    writer.mode("errorifexists").text(os.path.join(run, "files"))
    publish(df.sparkSession, run)
    return run


def published_files(spark: SparkSession, path: str) -> str:
    """The file folder of the newest published export under `path`, or `path` itself for plain CSV folders."""
    run = newest_run(spark, path)
    return os.path.join(run, "files") if run else path


def export_requests_csv(requests: DataFrame, path: str) -> str:
    """The eight request fields in fixed order; other columns are not written. Returns the run folder."""
    return write_csv(requests, path, {c: c for c in REQUEST_FIELDS})


class MissingColumn(ValueError):
    """A CSV file lacks a column that has no default."""


def _header_layouts(spark: SparkSession, path: str) -> list[tuple[list[str], list[str]]]:
    """(header names, files) for each distinct header line of the CSV files under `path`."""
    lines = spark.read.option("recursiveFileLookup", "true").text(path)
    start = lines.where("_metadata.file_block_start = 0")
    place = F.monotonically_increasing_id()
    firsts = start.select("value", F.input_file_name().alias("file"), place.alias("place")).groupBy("file").agg(F.min_by("value", "place").alias("header"))
    layouts = firsts.groupBy("header").agg(F.collect_set("file").alias("files")).collect()
    return [(next(csv.reader([r.header])), sorted(r.files)) for r in layouts if r.header]


def read_csv(
    spark: SparkSession,
    path: str,
    headers: dict[str, str] | list[str],
    null_tokens: list[str] | None = None,
    absent: dict[str, str] | None = None,
) -> DataFrame:
    """All-text columns, each bound to the header that `headers` gives it; empty fields and `null_tokens` become null.

    Nothing is trimmed or parsed; a line break inside a quoted field is read as
    a line feed. A line of empty fields gives a row of nulls. A
    column in `absent` may be missing from a file and then has that value on
    every row; any other missing column raises MissingColumn.
    """
    headers = _named(headers)
    tokens, absent, parts = ["", *(null_tokens or [])], absent or {}, []
    for names, files in _header_layouts(spark, published_files(spark, path)):
        missing = [h for c, h in headers.items() if h not in names and c not in absent]
        if missing:
            raise MissingColumn(f"{files[0]} lacks {', '.join(missing)}")
        df = (
            spark.read.option("header", "true")
            .option("multiLine", "true")
            .option("escape", '"')
            .option("inferSchema", "false")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .option("encoding", "UTF-8")
            .csv(files)
            .toDF(*[str(i) for i in range(len(names))])
        )
        values = [F.col(str(names.index(h))) if h in names else F.lit(absent[c]) for c, h in headers.items()]
        parts.append(df.select(*[F.when(~v.isin(*tokens), v).alias(c) for c, v in zip(headers, values, strict=True)]))
    if not parts:
        return spark.createDataFrame([], ", ".join(f"`{c}` string" for c in headers))
    return reduce(DataFrame.unionByName, parts)


def read_requests_csv(spark: SparkSession, path: str, null_tokens: list[str] | None = None) -> DataFrame:
    return read_csv(spark, path, {c: c for c in REQUEST_FIELDS}, NULL_TOKENS if null_tokens is None else null_tokens)


def read_csv_extract(spark: SparkSession, path: str, table: str) -> DataFrame:
    """The raw extract of star-schema table `table` from files with the source's own headers."""
    return read_csv(spark, path, SOURCE_HEADERS[table], NULL_TOKENS, ABSENT)
