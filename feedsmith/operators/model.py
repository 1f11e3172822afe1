"""Shaping operators: flatten nested records, split entities, conform, append."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def project_columns(df: DataFrame, columns: Sequence[str] | dict[str, str]) -> DataFrame:
    """Select and reorder columns; a mapping renames ``{source: target}``."""
    if isinstance(columns, dict):
        return df.select(*[F.col(src).alias(dst) for src, dst in columns.items()])
    return df.select(*columns)


def flatten_structs(df: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Lift struct leaves (``"S.f"``) to top-level columns named after the leaf.

    A null struct yields null in each of its leaves. Only the listed leaves are
    read, so a Parquet scan prunes every other nested field.
    """
    return df.select(*[F.col(p).alias(p.rsplit(".", 1)[-1]) for p in paths])


def derive_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Append (or replace) one computed column."""
    return df.withColumn(name, expr)


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Conform a table to a record type by column name.

    Names match case-insensitively; the result has the record's columns, in
    its order and with its types (values that do not fit become null). Extra
    columns are dropped. A missing record column is an error rather than a
    column of nulls.
    """
    by_lower = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in by_lower]
    if missing:
        raise ValueError(f"input lacks record column(s): {', '.join(missing)}")
    return df.select(
        *[
            F.col(by_lower[f.name.lower()]).try_cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def union_all(first: DataFrame, *others: DataFrame) -> DataFrame:
    """Append tables by column position, keeping duplicates."""
    out = first
    for other in others:
        out = out.union(other)
    return out


def preview_rows(df: DataFrame, n: int, order: Sequence[Column | str] | None = None) -> DataFrame:
    """The first ``n`` rows; with an ordering, a deterministic top-n (each
    partition keeps its own top n before a single small merge)."""
    if order:
        return df.orderBy(*order).limit(n)
    return df.limit(n)


def join_using(left: DataFrame, right: DataFrame, key: str | Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on shared column names; each key column appears once."""
    return left.join(right, on=key if isinstance(key, str) else list(key), how=how)
