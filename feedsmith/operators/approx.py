"""Approximate distinct counts and quantiles with stated error bounds.

Both are mergeable sketches (HyperLogLog and Greenwald-Khanna digests)
computed as aggregates with map-side partial results, so a key holding a
large share of the rows is summarised in every map task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Distinct counts use a DataSketches HLL sketch with 2^14 buckets: relative
# standard error about 0.8%, so the 5% error budget is about six standard errors.
DISTINCT_LG_K = 14
# Quantile digest accuracy: rank error at most rows / accuracy (0.01% of rows).
QUANTILE_ACCURACY = 10_000


def _sketch_input(df: DataFrame, column: str):
    """The value a sketch hashes. Integers go in as they are. Text is
    prefixed so an empty string still counts (the sketch skips empty text);
    doubles go in as their text with -0.0 folded into 0.0, so equal numbers
    hash alike."""
    kind = dict(df.dtypes)[column]
    c = F.col(column)
    if kind in ("bigint", "int", "smallint", "tinyint"):
        return c.cast("bigint")
    if kind in ("double", "float"):
        c = F.when(c == 0, F.lit(0.0)).otherwise(c)
    return F.concat(F.lit("v"), c.cast("string"))


def approx_distinct(df: DataFrame, columns: Sequence[str], lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """(columna, distintos): estimated distinct non-null values per column, one pass.

    Each column gets a mergeable HLL sketch built map-side; a column with
    no value estimates 0.
    """
    row = df.agg(
        *[
            F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(_sketch_input(df, c), lg_k)), F.lit(0)).alias(f"d{i}")
            for i, c in enumerate(columns)
        ]
    )
    entries = [F.struct(F.lit(c).alias("columna"), F.col(f"d{i}").cast("double").alias("distintos")) for i, c in enumerate(columns)]
    return row.select(F.explode(F.array(*entries)).alias("r")).select("r.*")


def approx_quantiles(
    df: DataFrame,
    key: str,
    value: str,
    quantiles: Sequence[float],
    names: Sequence[str],
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Per key: exact row count ``filas`` and estimated quantiles of ``value``."""
    q = F.percentile_approx(value, list(quantiles), accuracy)
    out = df.groupBy(key).agg(F.count(F.lit(1)).alias("filas"), q.alias("_q"))
    return out.select(key, "filas", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
