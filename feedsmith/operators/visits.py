"""Joining the events of one key into visits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _join_up(parts: DataFrame, keys: Sequence[Column], gap: Column) -> DataFrame:
    """Join parts of visits that follow each other by less than ``gap``, within ``keys``."""
    order = Window.partitionBy(*keys).orderBy("inicio")
    starts = F.coalesce(F.col("inicio") >= F.lag("fin").over(order) + gap, F.lit(False))
    numbered = parts.withColumn("_starts", starts.cast("int")).withColumn("_visit", F.sum("_starts").over(order))
    return numbered.groupBy("_key", *keys[1:], "_visit").agg(
        F.min("inicio").alias("inicio"), F.max("fin").alias("fin"), F.sum("eventos").alias("eventos")
    ).select("_key", "inicio", "fin", "eventos")


def join_visits(events: DataFrame, key: str, at: str, minutes: int = 30) -> DataFrame:
    """Visits as ``key, inicio, fin, eventos``: an event ``minutes`` or more after the
    one before it, of the same key, begins a new visit.

    Events without a key or time are left out; every other row is an event.
    Each day is joined up on its own first, so that a key with very many events
    is spread over many tasks and only its visits, at most a few dozen a day,
    meet in one.
    """
    gap = F.make_dt_interval(mins=F.lit(minutes))
    points = events.filter(F.col(key).isNotNull() & F.col(at).isNotNull()).select(
        F.col(key).alias("_key"), F.col(at).alias("inicio"), F.col(at).alias("fin"), F.lit(1).cast("bigint").alias("eventos")
    )
    by_day = _join_up(points.withColumn("_day", F.to_date("inicio")), [F.col("_key"), F.col("_day")], gap)
    return _join_up(by_day, [F.col("_key")], gap).withColumnRenamed("_key", key)
