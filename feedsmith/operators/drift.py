"""How far the values of a column move from one month to the next."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Width of the value ranges that are summed up on their own.
RANGE = 1000


def monthly_drift(df: DataFrame, month: Column, columns: Sequence[str]) -> DataFrame:
    """The distance between each month's values and those of the month before.

    Returns ``mes, columna, valores, nulos, distancia`` for months whose
    previous calendar month has rows too. ``distancia`` is the largest
    difference between both months' shares of values up to any number (the
    two-sample Kolmogorov-Smirnov distance), null if either has no value; null
    and NaN are no values and ``nulos`` is their share.

    Rows are counted per distinct value before anything else, and the running
    counts are taken range by range, so no task holds all values of a month.
    """
    values = F.array(*[F.struct(F.lit(c).alias("columna"), F.nanvl(F.col(c).cast("double"), F.lit(None)).alias("valor")) for c in columns])
    counts = df.select(month.alias("mes"), F.explode(values).alias("v")).groupBy("mes", "v.columna", "v.valor").agg(F.count(F.lit(1)).alias("n"))
    present = F.coalesce(F.sum(F.when(F.col("valor").isNotNull(), F.col("n"))), F.lit(0))
    months = counts.groupBy("mes", "columna").agg(F.sum("n").alias("filas"), present.alias("valores"))
    before = months.select(F.add_months("mes", 1).alias("mes"), "columna", F.col("valores").alias("valores_antes"))
    pairs = months.join(before, ["mes", "columna"])

    # Every count belongs to its own month and, as the month before, to the next.
    sides = F.array(
        F.struct(F.col("mes"), F.col("n").alias("ahora"), F.lit(0).cast("bigint").alias("antes")),
        F.struct(F.add_months("mes", 1).alias("mes"), F.lit(0).cast("bigint").alias("ahora"), F.col("n").alias("antes")),
    )
    both = (
        counts.filter("valor is not null")
        .select("columna", "valor", F.floor(F.col("valor") / RANGE).alias("tramo"), F.explode(sides).alias("s"))
        .groupBy("s.mes", "columna", "tramo", "valor")
        .agg(F.sum("s.ahora").alias("ahora"), F.sum("s.antes").alias("antes"))
    )
    earlier = Window.partitionBy("mes", "columna").orderBy("tramo").rowsBetween(Window.unboundedPreceding, -1)
    starts = both.groupBy("mes", "columna", "tramo").agg(F.sum("ahora").alias("a"), F.sum("antes").alias("b")).select(
        "mes", "columna", "tramo", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_start") for c in "ab"]
    )
    upto = Window.partitionBy("mes", "columna", "tramo").orderBy("valor").rowsBetween(Window.unboundedPreceding, 0)
    running = both.select("mes", "columna", "tramo", F.sum("ahora").over(upto).alias("a"), F.sum("antes").over(upto).alias("b"))
    shares = running.join(starts, ["mes", "columna", "tramo"]).join(pairs, ["mes", "columna"])
    share = lambda c, total: F.try_divide(F.col(c) + F.col(f"{c}_start"), F.col(total))
    farthest = shares.groupBy("mes", "columna").agg(F.max(F.abs(share("a", "valores") - share("b", "valores_antes"))).alias("distancia"))
    return pairs.join(farthest, ["mes", "columna"], "left").select(
        "mes", "columna", "valores", ((F.col("filas") - F.col("valores")) / F.col("filas")).alias("nulos"), "distancia"
    )
