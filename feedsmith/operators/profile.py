"""Aggregates, duplicate audits and labelled metric tables.

A profile is computed as one aggregate over its input (a single scan with a
map-side partial aggregate) and then turned into ``(label, text)`` rows with
``unpivot``, so adding a metric never adds a scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_rows(df: DataFrame) -> DataFrame:
    """One row, one column ``filas``: the row count, computed on the executors."""
    return df.agg(F.count(F.lit(1)).alias("filas"))


def agg_grouped(df: DataFrame, keys: Sequence[str], aggs: Sequence[Column]) -> DataFrame:
    """Grouped aggregate (the null key is one group)."""
    return df.groupBy(*keys).agg(*aggs)


def null_count(column: str) -> Column:
    """Count of nulls in a column; 0 on empty input."""
    return F.count_if(F.col(column).isNull())


def agg_null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Null count per column in one pass; one row, columns named after the input."""
    return df.agg(*[null_count(c).alias(c) for c in columns])


def agg_min_max(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Smallest and largest non-null value per column in one pass."""
    aggs = []
    for c in columns:
        aggs += [F.min(c).alias(f"{c}_min"), F.max(c).alias(f"{c}_max")]
    return df.agg(*aggs)


def duplicate_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Value combinations seen in more than one row, with their ``count``."""
    return df.groupBy(*columns).count().filter(F.col("count") > 1)


def duplicate_keys(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Keys seen in more than one row, whatever their other columns."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).count().filter(F.col("count") > 1)


def duplicate_total(df: DataFrame, key: str | Sequence[str], name: str = "total") -> DataFrame:
    """Total rows whose key occurs more than once (three copies add 3); 0 if none.

    The null key counts as one value.
    """
    dup = duplicate_keys(df, key)
    return dup.agg(F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias(name))


def metrics_to_rows(
    row: DataFrame,
    labels: Sequence[tuple[str, Column]],
    label_col: str = "Metrica",
    value_col: str = "Valor",
) -> DataFrame:
    """Turn one aggregate row into labelled text rows, in the given order.

    Every value is cast to text *before* unpivoting, so counts print as
    integers and doubles keep Spark's own text form.
    """
    cols = [expr.cast("string").alias(f"m{i}") for i, (_, expr) in enumerate(labels)]
    wide = row.select(*cols)
    stack_args = ", ".join(f"'{lab.replace(chr(39), chr(92) + chr(39))}', m{i}" for i, (lab, _) in enumerate(labels))
    return wide.selectExpr(f"stack({len(labels)}, {stack_args}) as (`{label_col}`, `{value_col}`)")
