"""The card feed as a table kept by arrival day.

Each load writes its days to a folder of its own, ``carga=<id>/dia=<day>``, and
counts once Spark has marked it complete. A day's rows are those of the newest
complete load that holds the day. Loading a day again therefore replaces that
day alone, and what a stopped load left behind is never read.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsmith.plans import banking as bk
from feedsmith.session import is_complete, path_exists

COLUMNS = "RECIBIDO TIMESTAMP, " + ", ".join(f"{n} {t}" for n, t in zip(bk.FLAT_COLUMNS, bk.FLAT_TYPES, strict=True)) + ", dia DATE"
DAY = 86_400_000_000  # microseconds


def load_days(feed: DataFrame, table: str) -> None:
    """Load whole arrival days into ``table``, replacing what it held of them.

    Rows are dealt by day and large days are split, so a day is one file or a
    few. Loads are ordered by the clock of the machine that starts them.
    """
    _load(feed.select("RECIBIDO", *[F.col(p) for p in bk.FLAT_PATHS], bk.arrival_day().alias("dia")), table)


def _load(rows: DataFrame, table: str) -> None:
    # The letter keeps the name text when Spark infers partition value types.
    load = f"c{time.time_ns():020d}{uuid.uuid4().hex[:8]}"
    rows.hint("rebalance", F.col("dia")).write.partitionBy("dia").parquet(f"{table}/carga={load}")


def read_days(spark: SparkSession, table: str) -> DataFrame:
    """The table as loaded so far: every row of each day's newest complete load."""
    newest: dict[str, str] = {}
    if path_exists(spark, table):
        files = spark.read.format("binaryFile").load(table)
        if "dia" in files.columns:
            held = files.select("carga", F.col("dia").cast("string").alias("dia")).distinct().collect()
            complete = {c for c in {r.carga for r in held} if is_complete(spark, f"{table}/carga={c}")}
            for r in held:
                if r.carga in complete:
                    newest[r.dia] = max(r.carga, newest.get(r.dia, ""))
    if not newest:
        return spark.createDataFrame([], COLUMNS)
    days = [f"{table}/carga={load}/dia={day}" for day, load in newest.items()]
    return spark.read.option("basePath", table).parquet(*days).drop("carga")


def expire_personal_data(spark: SparkSession, table: str, expired: str, days: int = 365) -> DataFrame:
    """Write ``table`` to the new table ``expired`` without the personal data of inactive cardholders.

    A cardholder is inactive once all rows with the id were received more than
    ``days`` days before the table's latest row. All of the cardholder's rows then lose id, name,
    age and salary, and so do rows without an id that are as old; purchases
    stay as they are. Expiring the result again changes nothing.

    ``table`` itself is left as it is and still holds the personal data. Its owner
    deletes it once readers have moved to ``expired``.
    """
    rows = read_days(spark, table)
    # Rows lie in the folder of their arrival day, so the latest row is in the latest folder.
    last_day = max((file.rsplit("/", 2)[1].removeprefix("dia=") for file in rows.inputFiles()), default=None)
    newest = rows.filter(F.col("dia") == F.lit(last_day).cast("date")).agg(F.max(F.unix_micros("RECIBIDO"))).first()[0] or 0
    limit = newest - days * DAY
    limit_day = F.date_from_unix_date(F.lit(limit // DAY))
    recent = F.unix_micros("RECIBIDO") >= F.lit(limit)
    seen = rows.filter((F.col("dia") >= limit_day) & recent & F.col("ID_PERSONA").isNotNull())
    active = seen.select(F.col("ID_PERSONA").alias("_activo")).distinct()
    stays = F.col("_activo").isNotNull() | (F.col("ID_PERSONA").isNull() & recent)
    personal = {c: F.when(stays, F.col(c)) for c in bk.PERSON_COLUMNS}
    # Rows of later days are recent and stay as they are; only the others need a look at the active cardholders.
    older = rows.filter(F.col("dia") <= limit_day).join(active, F.col("ID_PERSONA") == F.col("_activo"), "left")
    _load(rows.filter(F.col("dia") > limit_day).unionByName(older.withColumns(personal).drop("_activo")), expired)
    return read_days(spark, expired)
