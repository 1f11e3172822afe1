"""Row scores: native weighted sums and caller-supplied row functions."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from feedsmith.functions import round_half_even


def weighted_sum(columns: Sequence[str], weights: Sequence[float], scale: int | None = 1) -> Column:
    """``(w1*c1 + w2*c2 + ...) / sum(w)``, added left to right and divided once,
    then rounded half-even to ``scale`` decimals. Null if any input is null."""
    total = None
    for c, w in zip(columns, weights):
        term = F.lit(w) * F.col(c)
        total = term if total is None else total + term
    score = total / F.lit(float(sum(weights)))
    return round_half_even(score, scale) if scale is not None else score


def scalar_udf(
    df: DataFrame,
    name: str,
    fn: Callable[..., float],
    columns: Sequence[str],
    return_type: str = "double",
) -> DataFrame:
    """Apply a caller's function of several columns to every row.

    The function sees plain Python values; rows with a null argument get null
    without calling it, and NaN is a value like any other. Values travel to
    Python in Arrow batches rather than one row at a time.
    """

    def apply(*columns: pa.Array) -> pa.Array:
        rows = zip(*[c.to_pylist() for c in columns], strict=True)
        return pa.array([None if None in row else fn(*row) for row in rows], kind)

    kind = to_arrow_type(DataType.fromDDL(return_type))
    return df.withColumn(name, F.arrow_udf(apply, return_type)(*[F.col(c) for c in columns]))
