"""Table layout and staging: partition sizing, reuse, Parquet stages, checkpoints.

None of these change the rows of a table; they change how it is laid out
and how much of its lineage later steps recompute.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager
from collections.abc import Iterator

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsmith.session import committed_attempt, new_attempt, work_dir

LEVELS = {
    "memory": StorageLevel.MEMORY_ONLY,
    "memory_and_disk": StorageLevel.MEMORY_AND_DISK,
    "disk": StorageLevel.DISK_ONLY,
}


def _at_least_one(n: int) -> int:
    if n < 1:
        raise ValueError("a table needs at least one partition")
    return n


def rebalance_table(df: DataFrame, n: int, by_hash: bool = False) -> DataFrame:
    """Deal rows out evenly over exactly ``n`` partitions, whatever their keys.

    To deal rows out one by one, Spark first sorts each input partition as a
    whole. With ``by_hash`` nothing is sorted: a hash of the row and its input
    partition decides where it goes, and partitions are about equal. Only equal
    rows of the same input partition stay together.
    """
    if not by_hash:
        return df.repartition(_at_least_one(n))
    # Worked out before the shuffle, which can then leave out columns that no later step reads.
    place = F.pmod(F.xxhash64(F.spark_partition_id(), *df.columns), F.lit(_at_least_one(n))).cast("int")
    return df.withColumn("_place", place).repartitionById(n, "_place").drop("_place")


def compact_table(df: DataFrame, n: int) -> DataFrame:
    """Merge partitions down to ``n`` without a shuffle, e.g. before a write."""
    return df.coalesce(_at_least_one(n))


def resize_by_rows(df: DataFrame, rows_per_partition: int = 10_000, rows: int | None = None) -> DataFrame:
    """Deal the table out evenly, about ``rows_per_partition`` rows to a partition.

    Without a known number of ``rows`` the table is staged first: it is then
    worked out once, and file footers tell how many rows it has.
    """
    if rows_per_partition <= 0:
        raise ValueError("rows_per_partition must be positive")
    if rows is None:
        df = stage_parquet(df, "por_filas")
        rows = df.count()
    # Spark can't hash maps and variants.
    by_hash = not any("map<" in kind or "variant" in kind for _, kind in df.dtypes)
    return rebalance_table(df, max(1, -(-rows // rows_per_partition)), by_hash)


def keep(df: DataFrame, level: str = "memory_and_disk") -> DataFrame:
    """Persist a table read by several steps at a named storage level."""
    return df.persist(LEVELS[level])


def release(df: DataFrame) -> DataFrame:
    """Drop a kept table (blocking). Releasing a table never kept is a no-op."""
    if df.storageLevel != StorageLevel.NONE:
        df.unpersist(blocking=True)
    return df


@contextmanager
def kept(df: DataFrame, level: str = "memory_and_disk") -> Iterator[DataFrame]:
    """Keep ``df`` while the block runs, release it after its last reader."""
    table = keep(df, level)
    try:
        yield table
    finally:
        release(table)


def stage_parquet(df: DataFrame, stage: str, root: str | None = None) -> DataFrame:
    """Write ``df`` to a new subfolder of the named stage and continue from the files.

    Every call writes a fresh subfolder, so staging a table that was itself
    read from the same stage never destroys the files it reads. The input is
    released from memory once written. The re-read table starts a new
    lineage, and later filters still push down into its Parquet scan.
    """
    spark = df.sparkSession
    base = root or f"{work_dir(spark)}/stages"
    folder = f"{base}/{stage}/{uuid.uuid4().hex[:12]}"
    df.write.parquet(folder)
    release(df)
    return spark.read.parquet(folder)


def store_for_lookups(df: DataFrame, folder: str, period: str, key: str, files: int = 64) -> DataFrame:
    """Store ``df`` so that lookups by ``period``, by ``key`` or by both skip most files.

    Rows are cut into slices of about equal size by ``period``, about as many
    as the square root of ``files``, and each slice into files by ``key``. A
    file thus spans a small range of both columns, and the smallest and
    largest values in its footer rule it out for most lookups. A key with more rows than
    a file holds is divided further by ``period`` and then by a hash of the row, so files
    stay about equal however frequent one key is. ``period`` is a number, date or
    timestamp. Rows without a period lie in the first slice. Returns the stored table.
    """
    slices = round(_at_least_one(files) ** 0.5)
    edges = df.agg(F.percentile_approx(period, [i / slices for i in range(1, slices)], 10_000)).first()[0] if slices > 1 else None
    place = F.lit(0)
    if edges:
        place = F.size(F.filter(F.array(*map(F.lit, edges)), lambda edge: edge < F.col(period)))
    dealt = df.withColumn("_slice", place).repartitionByRange(files, "_slice", key, period, F.xxhash64(*df.columns))
    dealt.sortWithinPartitions("_slice", key, period).drop("_slice").write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def stage_once(spark: SparkSession, df: DataFrame, folder: str) -> DataFrame:
    """Stage ``df`` under ``folder`` unless a committed copy is already there.

    Used by restartable jobs: a stage that finished in an earlier run is read
    back, not recomputed. Otherwise the table is written to a new attempt
    subfolder; an attempt cut short by a stop stays where it is, unread.
    """
    done = committed_attempt(spark, folder)
    if done is None:
        done = new_attempt(folder)
        df.write.parquet(done)
    return spark.read.parquet(done)


def checkpoint_table(df: DataFrame, eager: bool = True) -> DataFrame:
    """Save the table in the session's checkpoint directory and cut its lineage.

    Uses Spark's reliable checkpoint (files in ``spark.checkpoint.dir``), which
    survives the loss of the executors that computed it.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(work_dir(spark))
    return df.checkpoint(eager=eager)
