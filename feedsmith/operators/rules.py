"""Row rules: required values, ranges, thresholds, deduplication, rejects."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _all(conditions: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a & b, conditions)


def not_null(columns: Sequence[str]) -> Column:
    return _all([F.col(c).isNotNull() for c in columns])


def between(column: str, lo, hi) -> Column:
    """Inclusive range test; null (and NaN for doubles) fails."""
    return F.col(column).between(lo, hi)


def filter_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows where every listed column is present."""
    return df.filter(not_null(columns))


def filter_between(df: DataFrame, column: str, lo, hi) -> DataFrame:
    """Keep rows with ``lo <= column <= hi``; nulls are dropped."""
    return df.filter(between(column, lo, hi))


def filter_threshold(df: DataFrame, column: str, value: float, as_number: bool = True) -> DataFrame:
    """Keep rows strictly above ``value``. Text is read as a number first
    (see ``functions.parse_number``), so bad text is dropped, never an error."""
    from feedsmith.functions import parse_number

    c = parse_number(column) if as_number else F.col(column)
    return df.filter(c > F.lit(value))


def dedup_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Remove exact duplicates (null equals null) as a map-side-combined aggregate."""
    return df.dropDuplicates(list(columns)) if columns else df.dropDuplicates()


def first_row_struct(columns: Sequence[str], keys: Sequence[str], order: Sequence[str] | None = None) -> Column:
    """An ordered struct whose ``min`` is the first row of a key: fields
    ``(is null, value)`` per ``order`` column (ascending, nulls last, text by
    code point), then every non-key column as ``v_<name>``."""
    others = [c for c in columns if c not in keys]
    order = list(order) if order is not None else others
    fields: list[Column] = []
    for i, c in enumerate(order):
        fields.append(F.col(c).isNull().alias(f"n{i}"))
        fields.append(F.col(c).alias(f"o{i}"))
    fields += [F.col(c).alias(f"v_{c}") for c in others]
    return F.struct(*fields)


def unpack_first_row(best: DataFrame, struct_col: str, columns: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """The table columns back out of a ``first_row_struct`` column."""
    return best.select(*[F.col(c) if c in keys else F.col(f"{struct_col}.v_{c}").alias(c) for c in columns])


def dedup_by_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] | None = None
) -> DataFrame:
    """Keep one row per key with a fixed survivor.

    The survivor is the first row when rows of a key are ordered by ``order``
    (default: the non-key columns in table order), each ascending with nulls
    last; text compares by code point. The null key is one group.

    Written as ``min`` over an ordered struct, so it is an aggregate: every
    map task first cuts each key to a single candidate (a partial ``min``),
    and a key that holds a large share of the rows never sends more than one
    row per task through the shuffle.
    """
    keys = list(keys)
    first = first_row_struct(df.columns, keys, order)
    best = df.groupBy(*keys).agg(F.min(first).alias("_best"))
    return unpack_first_row(best, "_best", df.columns, keys)


def first_failure(checks: Sequence[tuple[Column, str]]) -> Column:
    """The label of the first failing check, or null when all pass.

    Each check is ``(passes, label)``; a null ``passes`` counts as failing.
    """
    expr = None
    for passes, label in reversed(checks):
        fail = F.coalesce(~passes, F.lit(True))
        expr = F.when(fail, F.lit(label)) if expr is None else F.when(fail, F.lit(label)).otherwise(expr)
    return expr
