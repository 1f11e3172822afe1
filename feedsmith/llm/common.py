"""Helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedsmith.session import new_folder

# A word is a run of characters other than space, tab, line feed, vertical
# tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"

# Spark reads up to thousands of rows of a row group at once, and a row may hold
# many values. Sizes are therefore checked from the first row on.
SMALL_ROW_GROUPS = {"parquet.block.size": 16_000_000, "parquet.page.size.row.check.min": 1}
# For rows of megabytes, whose size on disk tells little of that in memory. They are
# most of what lies on disk, so they are packed tighter than by default.
FEW_ROWS = {"parquet.block.row.count.limit": 4, "compression": "zstd"}


def stage(df: DataFrame, name: str, long_rows: bool = False) -> DataFrame:
    """Write ``df`` to a fresh folder in the shared work folder and read it back.

    Later steps then start from files that survive lost executors, and an
    expensive step runs once however many steps follow. ``long_rows`` tells that
    a row may take megabytes, of which readers then hold a few at a time.
    """
    folder = new_folder(df.sparkSession, name)
    df.write.options(**SMALL_ROW_GROUPS, **(FEW_ROWS if long_rows else {})).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def line_positions(
    df: DataFrame, group: Sequence[str], bucket: Column, order: Sequence[str], size: Column, out: str
) -> DataFrame:
    """Lay the rows of each group on a line, one after another, and add where each starts.

    A window over a whole group would put a hot group into one task. Here each
    group is cut into buckets: bucket totals give every bucket its start, and
    rows are summed only within their bucket. ``group`` columns must not be null.
    """
    rows = df.withColumn("_bucket", bucket).withColumn("_size", size.cast("long"))
    keys = [*group, "_bucket"]
    before = Window.partitionBy(*group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy(*keys)
        .agg(F.sum("_size").alias("_total"))
        .select(*keys, F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_start"))
    )
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.join(starts, keys)
        .withColumn(out, F.col("_start") + F.coalesce(F.sum("_size").over(within), F.lit(0)))
        .drop("_bucket", "_size", "_start")
    )


def bound_batches(spark: SparkSession) -> None:
    """Hand texts to Python a few megabytes at a time, however long they are."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(8_000_000))
