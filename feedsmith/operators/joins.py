"""Joins of a large fact table to its dimensions.

Spark sends all rows of one key to one task of a shuffle join. Adaptive
execution measures the shuffled partitions and splits those of a hot key over
several tasks, however large the table is, so these are plain joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keys that a filter may list; more are joined.
LISTED_KEYS = 1_000


def join_dimension(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str | None = None) -> DataFrame:
    """Inner join on one key: the fact's columns, then the dimension's without its key."""
    return fact.join(dim.withColumnRenamed(dim_key or fact_key, fact_key), fact_key)


def keep_listed(fact: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``fact`` whose ``key`` is among ``keys`` (one column of it).

    A short list becomes a filter, which drops rows in the scan, before any
    shuffle; a list of more than ``LISTED_KEYS`` is joined.
    """
    listed = keys.filter(F.col(key).isNotNull()).distinct()
    first = [r[0] for r in listed.limit(LISTED_KEYS + 1).collect()]
    return fact.filter(F.col(key).isin(first)) if len(first) <= LISTED_KEYS else fact.join(listed, key, "left_semi")
