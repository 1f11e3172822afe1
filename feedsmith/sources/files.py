"""File readers and writers over Spark's built-in data sources.

Every reader is lazy and keeps Spark's pushdown: a Parquet read followed by
a filter and a projection scans only the needed columns and row groups.
Readers that take a schema never run an inference pass over the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def scan_parquet(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Read Parquet files or folders."""
    return spark.read.parquet(*([path] if isinstance(path, str) else path))


def scan_csv_schema(
    spark: SparkSession, path: str, schema: T.StructType | str, sep: str = ";", mode: str = "PERMISSIVE"
) -> DataFrame:
    """Read delimited text with a header line and declared column types.

    Columns bind by position; a cell that does not convert becomes null in
    the default permissive mode.
    """
    return spark.read.csv(path, schema=schema, sep=sep, header=True, mode=mode)


def scan_csv_header(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Read delimited text with header names; every column stays text."""
    return spark.read.csv(path, sep=sep, header=True)


def scan_csv_infer(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Read delimited text and infer column types (one extra pass over the data)."""
    return spark.read.csv(path, sep=sep, header=True, inferSchema=True)


# Strict JSON: double-quoted names only, no NaN or Infinity tokens.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def scan_json_infer(spark: SparkSession, path: str, mode: str = "PERMISSIVE", **options: str) -> DataFrame:
    """Read JSON lines and infer the nested schema (one extra pass over the data).

    A line that does not parse becomes a ``_corrupt_record`` in the default
    permissive mode; pass ``**STRICT_JSON`` to refuse non-standard JSON.
    """
    return spark.read.options(**options).json(path, multiLine=False, mode=mode)


def schema_rows(spark: SparkSession, schema: T.StructType, name_col: str = "campo", type_col: str = "tipo") -> DataFrame:
    """A schema as rows ``(path, type)``: nested fields joined with ``.``,
    structs listed as ``struct`` before their fields."""
    rows: list[tuple[str, str]] = []

    def walk(struct: T.StructType, prefix: str) -> None:
        for f in struct.fields:
            path = f"{prefix}{f.name}"
            if isinstance(f.dataType, T.StructType):
                rows.append((path, "struct"))
                walk(f.dataType, f"{path}.")
            else:
                rows.append((path, f.dataType.simpleString()))

    walk(schema, "")
    return spark.createDataFrame(rows, f"{name_col} STRING, {type_col} STRING")


def scan_json_schema(spark: SparkSession, path: str, schema: T.StructType | str, mode: str = "PERMISSIVE") -> DataFrame:
    """Read JSON lines with a declared nested schema."""
    return spark.read.schema(schema).json(path, multiLine=False, mode=mode)


def inline_lookup(spark: SparkSession, rows: Sequence[tuple], schema: T.StructType | str) -> DataFrame:
    """A small literal table, e.g. a lookup to join or append to a large table."""
    return spark.createDataFrame(list(rows), schema)


def sink_csv_report(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    sep: str = "|",
    encoding: str = "ISO-8859-1",
) -> None:
    """Write a delimited text report with a header row.

    Defaults: ``|`` separator, ISO-8859-1 text (a character outside Latin-1
    becomes ``?``), outer spaces trimmed, values holding the separator or a
    quote quoted with backslash escapes, and an existing folder is an error
    unless ``mode`` says otherwise.
    """
    df.write.mode(mode).csv(path, header=True, sep=sep, encoding=encoding)


def read_csv_report(
    spark: SparkSession, path: str, schema: T.StructType | str, sep: str = "|", encoding: str = "ISO-8859-1"
) -> DataFrame:
    """Read a report written by ``sink_csv_report`` back with its column types.

    Values may hold line breaks, so a report file is read as a whole.
    """
    return spark.read.csv(path, schema=schema, header=True, sep=sep, encoding=encoding, multiLine=True)


def sink_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write Parquet."""
    df.write.mode(mode).parquet(path)
