"""Streaming jobs over the card feed as it lands.

Sources are folders that receive Parquet files as arrivals happen (one file
or a few per arrival batch). Every job keeps its progress in a checkpoint
folder, so a stopped job restarts where it left off: Spark replays an
unfinished micro-batch with the same id and input, and each sink below
either is Spark's exactly-once file sink or writes per batch id into a new
``attempt=<id>`` subfolder. A replay never deletes the output of an earlier
attempt; readers take one attempt per batch. Results are read back from
the sinks.

State lives in Spark's RocksDB state store. Tables maintained by merging (cardholders, merchants) are
change logs of per-id survivors appended per batch; the current table is
the first row per id over the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from feedsmith.operators import profile, rules
from feedsmith.operators.layout import stage_parquet
from feedsmith.plans import banking as bk
from feedsmith.session import is_complete, new_attempt, path_exists

LINES_SCHEMA = "line_no BIGINT, line STRING, file_name STRING"


def read_feed_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Stream the nested feed records from Parquet files landing in ``landing``."""
    return spark.readStream.schema(bk.FEED_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing)


def read_lines_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Stream landed line tables ``(file_name, line_no, line)``, one landed file
    per ``file_name=...`` folder."""
    return spark.readStream.schema(LINES_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing)


ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def run_stream(writer: DataStreamWriter, until_done: bool, stateful: bool = False) -> StreamingQuery:
    """Start a stream; with ``until_done`` process all that has landed and wait for it.

    Each part of a state is saved after every batch, however little changed, so a
    ``stateful`` stream gets no more parts than the cluster has cores. They are kept
    in RocksDB, on disk, as they may outgrow memory. A checkpoint keeps the number
    and the store that it started with.
    """
    if until_done:
        writer = writer.trigger(availableNow=True)
    spark = SparkSession.active()
    parts = min(int(spark.conf.get("spark.sql.shuffle.partitions")), max(2, spark.sparkContext.defaultParallelism))
    settings = {"spark.sql.shuffle.partitions": str(parts), "spark.sql.streaming.stateStore.providerClass": ROCKSDB} if stateful else {}
    before = {name: spark.conf.get(name) for name in settings}
    # A stream takes the settings of the moment it starts.
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        query = writer.start()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    if until_done:
        query.awaitTermination()
    return query


def _committed(spark: SparkSession, folder: str, key: str, latest_only: bool = False, schema: str | None = None) -> DataFrame:
    """Rows of one finished attempt per ``key=N`` folder, or only of the newest
    such folder that has one. What a stopped write left behind is not read.
    With a ``schema``, a table without any rows is empty and not an error."""
    reader = spark.read.schema(f"{schema}, {key} INT, attempt STRING") if schema else spark.read
    attempts = reader.parquet(folder).select(key, "attempt").distinct().collect()
    chosen: dict[int, str] = {}
    for number, attempt in sorted(attempts, key=lambda r: (-r[0], r[1])):
        path = f"{folder}/{key}={number}/attempt={attempt}"
        if number not in chosen and is_complete(spark, path):
            chosen[number] = path
            if latest_only:
                break
    if schema and not chosen:
        return spark.createDataFrame([], schema)
    return spark.read.option("basePath", folder).parquet(*chosen.values()).drop(key, "attempt")


def latest_version(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of the newest finished ``version=N`` of a versioned table."""
    return _committed(spark, folder, "version", latest_only=True)


def _version_path(folder: str, version: int) -> str:
    return new_attempt(f"{folder}/version={version}")


# ------------------------------------------------------------ clean stream

def stream_clean_transactions(
    feed: DataFrame, out: str, checkpoint: str, until_done: bool = True
) -> StreamingQuery:
    """Append clean transactions as records arrive.

    Valid rows (both ids, MONTO 0 to 100000) pass a streaming deduplication
    over the four columns whose state spans all arrivals, so a re-sent or
    late copy of a transaction adds nothing however late it comes. The file
    sink and the checkpoint give exactly-once output across restarts.
    """
    flat = bk.flatten_feed(feed)
    clean = bk.valid_transactions(bk.model_transactions(flat)).dropDuplicates(bk.TX_COLUMNS)
    writer = (
        clean.select(*bk.TX_COLUMNS)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", out)
    )
    return run_stream(writer, until_done, stateful=True)


# ---------------------------------------------------------- profile stream

def stream_profile_transactions(
    feed: DataFrame, out: str, checkpoint: str, until_done: bool = True
) -> StreamingQuery:
    """Keep the seven-metric transaction profile current.

    The running aggregate (one row of counts and extremes) lives in the
    state store; after each batch the labelled text rows are written as a
    new version folder. Every arrival counts, repeats included.
    """
    tx = bk.model_transactions(bk.flatten_feed(feed))
    aggs, values = bk.transaction_metrics()
    running = tx.agg(*aggs)

    def publish(batch: DataFrame, batch_id: int) -> None:
        rows = profile.metrics_to_rows(batch, list(zip(bk.TX_PROFILE_LABELS, values)))
        rows.write.parquet(_version_path(out, batch_id))

    writer = (
        running.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
    )
    return run_stream(writer, until_done, stateful=True)


# ------------------------------------------------- merchant daily totals

def stream_merchant_daily_totals(
    feed: DataFrame, out: str, checkpoint: str, until_done: bool = True
) -> StreamingQuery:
    """Per (merchant, purchase-date text) counts and totals of clean transactions.

    No record is ever too late: the deduplication and the totals keep their
    state for all days, so a late record updates its past day and a re-sent
    copy changes nothing. Each batch appends only the totals it changed
    (update mode) to a change log; ``current_daily_totals`` reads the
    newest total per key.
    """
    flat = bk.flatten_feed(feed)
    clean = bk.valid_transactions(bk.model_transactions(flat)).dropDuplicates(bk.TX_COLUMNS)
    totals = clean.groupBy("ID_EMPRESA", "FECHA").agg(
        F.count(F.lit(1)).alias("transacciones"), F.sum("MONTO").alias("monto_total")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(new_attempt(f"{out}/cambios/batch={batch_id}"))

    writer = totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(publish)
    return run_stream(writer, until_done, stateful=True)


def _newest_totals(log: DataFrame) -> DataFrame:
    newest = log.groupBy("ID_EMPRESA", "FECHA").agg(
        F.max(F.struct("batch", "transacciones", "monto_total")).alias("t")
    )
    return newest.select("ID_EMPRESA", "FECHA", "t.transacciones", "t.monto_total", F.col("t.batch").alias("batch"))


def current_daily_totals(spark: SparkSession, out: str) -> DataFrame:
    """The newest total per (merchant, date) from ``stream_merchant_daily_totals``."""
    return _newest_totals(_log_since_snapshot(spark, out)).drop("batch")


def compact_daily_totals(spark: SparkSession, out: str, upto_batch: int) -> str:
    """Write a snapshot of the daily-totals log up to ``upto_batch`` (newest
    total per key, keeping the batch it came from); nothing is removed."""
    log = _log_since_snapshot(spark, out).filter(F.col("batch") <= upto_batch)
    path = new_attempt(f"{out}/instantanea/upto={upto_batch}")
    _newest_totals(log).write.parquet(path)
    return path


def _dated(feed: DataFrame) -> DataFrame:
    """Flat feed rows with a readable purchase date, and whether it lies more
    than a day after the row's arrival, which no real purchase does."""
    flat = feed.select("RECIBIDO", *[F.col(p) for p in bk.FLAT_PATHS]).withColumn("event_time", F.to_timestamp(bk.purchase_date()))
    ahead = F.coalesce(F.col("event_time") > F.col("RECIBIDO") + F.expr("INTERVAL 1 DAY"), F.lit(True))
    return flat.filter("event_time is not null").withColumn("adelantada", ahead)


def stream_future_dated(feed: DataFrame, out: str, checkpoint: str, until_done: bool = True) -> StreamingQuery:
    """Set aside the purchases that ``windowed_merchant_totals`` leaves out as dated after their arrival."""
    rejects = _dated(feed).filter("adelantada").drop("event_time", "adelantada")
    return run_stream(rejects.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", out), until_done)


def windowed_merchant_totals(
    feed: DataFrame,
    out: str,
    checkpoint: str,
    lateness: str = "3 days",
    until_done: bool = True,
) -> StreamingQuery:
    """Per-merchant daily totals that close after a lateness allowance.

    Event time is the purchase date. The watermark trails the latest
    purchase date seen by ``lateness``; a day's totals are emitted once,
    when the watermark passes the end of the day, and records for a day
    already closed are dropped. A purchase dated after its arrival would close
    all days before it, so such rows stay out (``stream_future_dated`` keeps
    them). Copies of a transaction within the allowance
    count once. State stays bounded by the allowance, unlike the
    never-closing totals of ``stream_merchant_daily_totals``.
    """
    tx = bk.valid_transactions(_dated(feed).filter("not adelantada")).select(*bk.TX_COLUMNS, "event_time")
    deduped = tx.withWatermark("event_time", lateness).dropDuplicatesWithinWatermark(bk.TX_COLUMNS)
    daily = deduped.groupBy(F.window("event_time", "1 day"), "ID_EMPRESA").agg(
        F.count(F.lit(1)).alias("transacciones"), F.sum("MONTO").alias("monto_total")
    )
    result = daily.select(
        "ID_EMPRESA", F.to_date(F.col("window.start")).alias("dia"), "transacciones", "monto_total"
    )
    writer = (
        result.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", out)
    )
    return run_stream(writer, until_done, stateful=True)


# ------------------------------------------------------ merged dimensions

def upsert_batch(batch_flat: DataFrame, state: str, version: int, entity: str) -> None:
    """Merge one arrival batch into the cardholder or merchant table kept
    under ``state``; ``current_table`` reads it.

    The batch's own first row per id is appended to the change log
    (``cambios``, one attempt folder per batch); taking the first is
    associative, so the first over the log is the survivor over every row
    seen. The write costs in proportion to the batch, re-applying a batch
    changes nothing, and a cardholder whose new survivor is invalid leaves
    the clean table.
    """
    cols, key, order = _entity(entity)
    first = rules.first_row_struct(cols, [key], order)
    batch_best = batch_flat.select(*cols).groupBy(key).agg(F.min(first).alias("_best"))
    batch_best.write.parquet(new_attempt(f"{state}/cambios/batch={version}"))


def _entity(entity: str) -> tuple[list[str], str, list[str]]:
    if entity == "persons":
        return bk.PERSON_COLUMNS, "ID_PERSONA", ["NOMBRE_PERSONA", "EDAD", "SALARIO"]
    if entity == "companies":
        return bk.COMPANY_COLUMNS, "ID_EMPRESA", ["NOMBRE_EMPRESA"]
    raise ValueError(f"unknown entity {entity}")


def stream_upsert(
    feed: DataFrame, out: str, checkpoint: str, entity: str, until_done: bool = True
) -> StreamingQuery:
    """Maintain the cardholder (``entity="persons"``) or merchant
    (``"companies"``) table by id as arrival batches come in.

    The survivor per id (first by the ordering rule over every row seen) is
    a streaming ``min`` kept in Spark's state store, so a batch costs in
    proportion to the batch, not the table. Each batch appends the
    survivors of the ids it touched to a change log (``cambios``). Survivors
    only ever move down in the ordering, so the current table is the
    minimum per id over the log (``current_table``): re-applying a batch
    changes nothing, and a replayed batch's extra attempt is harmless.
    """
    cols, key, order = _entity(entity)
    first = rules.first_row_struct(cols, [key], order)
    survivors = bk.flatten_feed(feed).select(*cols).groupBy(key).agg(F.min(first).alias("_best"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(new_attempt(f"{out}/cambios/batch={batch_id}"))

    writer = survivors.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(publish)
    return run_stream(writer, until_done, stateful=True)


def _log_since_snapshot(spark: SparkSession, out: str) -> DataFrame:
    """Change-log rows still to read: the newest committed snapshot (if any)
    plus the log entries of later batches. Columns as written, with ``batch``."""
    snapshot_batch, snapshot = None, None
    folder = f"{out}/instantanea"
    if path_exists(spark, folder):
        listing = spark.read.format("binaryFile").load(folder)
        if "upto" in listing.columns:
            marks = listing.select("upto", "attempt").distinct().orderBy(F.col("upto").desc(), "attempt").collect()
            for r in marks:
                path = f"{folder}/upto={r['upto']}/attempt={r['attempt']}"
                if path_exists(spark, f"{path}/_SUCCESS"):
                    snapshot_batch, snapshot = r["upto"], spark.read.parquet(path)
                    break
    log = spark.read.parquet(f"{out}/cambios")
    if snapshot is None:
        return log.drop("attempt")
    later = log.filter(F.col("batch") > snapshot_batch).drop("attempt")
    return snapshot.unionByName(later)


def current_table(spark: SparkSession, out: str, entity: str, clean: bool = True, only: DataFrame | None = None) -> DataFrame:
    """The table maintained by ``stream_upsert``: one survivor per id, then
    (with ``clean``) validated like the batch cleaning rules. ``only`` names the
    ids wanted, in a column called like the key."""
    cols, key, _ = _entity(entity)
    log = _log_since_snapshot(spark, out)
    if only is not None:
        log = log.join(only, key, "left_semi")
    best = log.groupBy(key).agg(F.min("_best").alias("_best"))
    survivors = rules.unpack_first_row(best, "_best", cols, [key])
    if not clean:
        return survivors
    if entity == "persons":
        return survivors.filter(bk.passes_all(bk.person_checks()))
    return survivors.filter(F.col(key).isNotNull())


def compact_survivors(spark: SparkSession, out: str, entity: str, upto_batch: int) -> str:
    """Write a snapshot of the survivor log up to ``upto_batch``.

    Later reads combine the newest snapshot with the log entries after it,
    so read cost stops growing with the number of batches. Nothing is
    removed: older log entries stay where they are and are no longer read.
    """
    _, key, _ = _entity(entity)
    log = _log_since_snapshot(spark, out).filter(F.col("batch") <= upto_batch)
    snapshot = log.groupBy(key).agg(F.min("_best").alias("_best")).withColumn("batch", F.lit(upto_batch))
    path = new_attempt(f"{out}/instantanea/upto={upto_batch}")
    snapshot.write.parquet(path)
    return path


# --------------------------------------------------------- segment reports

def stream_segment_reports(
    feed: DataFrame, risk: DataFrame, state: str, checkpoint: str, until_done: bool = True
) -> StreamingQuery:
    """Keep the three segment reports current as records arrive.

    Per batch: cardholder and merchant survivors are merged through their
    change logs (see ``upsert_batch``), and purchases that can reach a report
    (valid, MONTO above the report minimum) are appended. A later record can
    change or remove earlier report rows, because it can change a survivor. So
    the report rows are worked out again for the cardholders in the batch who
    have purchases at the report's merchant, and for those with purchases at a
    merchant that gained or lost its name, and appended as their newest state;
    nobody else's are touched.
    ``current_reports`` reads the reports.
    """
    spark = feed.sparkSession
    scored = bk.weighted_risk(risk)

    def step(batch: DataFrame, batch_id: int) -> None:
        flat = bk.flatten_feed(batch)
        upsert_batch(flat, f"{state}/personas", batch_id, "persons")
        upsert_batch(flat, f"{state}/empresas", batch_id, "companies")
        candidates = bk.valid_transactions(bk.model_transactions(flat)).filter(F.col("MONTO") > bk.REPORT_MIN_AMOUNT)
        candidates.dropDuplicates().write.parquet(new_attempt(f"{state}/transacciones/batch={batch_id}"))
        purchases = spark.read.parquet(f"{state}/transacciones").filter(F.col("batch") <= batch_id).select(*bk.TX_COLUMNS)

        companies = current_table(spark, f"{state}/empresas", "companies").filter(F.col("NOMBRE_EMPRESA") == bk.REPORT_MERCHANT)
        renamed = _renamed(spark, f"{state}/empresas", batch_id).withColumn("renamed", F.lit(True))
        # Report rows come, and came before this batch, from purchases at these merchants only.
        named = companies.select("ID_EMPRESA").join(renamed, "ID_EMPRESA", "full")
        sent = flat.select("ID_PERSONA").distinct().withColumn("sent", F.lit(True))
        buyers = purchases.join(named, "ID_EMPRESA").join(sent, "ID_PERSONA", "left")
        touched = stage_parquet(buyers.filter("sent or renamed").select("ID_PERSONA").distinct(), "tocados", state)
        persons = current_table(spark, f"{state}/personas", "persons", only=touched)
        # Copies from a replayed batch's attempts fall away with the duplicates.
        tx = purchases.join(touched, "ID_PERSONA", "left_semi").join(companies, "ID_EMPRESA", "left_semi").dropDuplicates()
        rows = bk.reports_union(bk.filter_merchant_amount(bk.wide_table(tx, persons, companies, scored)))
        # A cardholder without report rows leaves one without a report, which replaces earlier ones.
        newest = touched.join(rows, "ID_PERSONA", "left").withColumn("lote", F.lit(batch_id))
        newest.write.parquet(new_attempt(f"{state}/reportes/batch={batch_id}"))

    writer = feed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(step)
    return run_stream(writer, until_done)


def _renamed(spark: SparkSession, companies: str, batch_id: int) -> DataFrame:
    """Merchants that batch ``batch_id`` gave the report's name or took it from."""
    log = _log_since_snapshot(spark, companies)
    named = lambda best: F.coalesce(best["v_NOMBRE_EMPRESA"] == bk.REPORT_MERCHANT, F.lit(False))
    before = F.min(F.when(F.col("batch") < batch_id, F.col("_best")))
    both = log.groupBy("ID_EMPRESA").agg(before.alias("before"), F.min("_best").alias("after"))
    return both.filter(named(F.col("before")) != named(F.col("after"))).select("ID_EMPRESA")


REPORT_LOG = ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in bk.REPORT_SCHEMA), "REPORTE INT", "lote INT"])


def current_reports(spark: SparkSession, state: str) -> DataFrame:
    """The report rows kept by ``stream_segment_reports``: each cardholder's newest."""
    log = _committed(spark, f"{state}/reportes", "batch", schema=REPORT_LOG)
    newest = log.groupBy("ID_PERSONA").agg(F.max("lote").alias("lote"))
    return log.filter("REPORTE is not null").join(newest, ["ID_PERSONA", "lote"], "left_semi").select("REPORTE", *bk.WIDE_COLUMNS)


# ------------------------------------------------------- landed JSON lines

def stream_feed_json_ingest(
    lines: DataFrame, out: str, checkpoint: str, until_done: bool = True
) -> StreamingQuery:
    """Parse landed JSON-lines files as they arrive.

    Each batch parses its lines once and writes parsed rows and quarantined
    lines together under ``batch=N/attempt=<id>``, split by ``estado``; a
    replayed batch writes a new attempt, readers take one attempt per batch,
    and the file source's checkpoint never skips or repeats a landed file.
    Read the results with ``ingested_rows`` and ``quarantined_lines``.
    """
    from feedsmith.sources import landed

    fields = list(zip(bk.FLAT_COLUMNS, bk.FLAT_PATHS, bk.FLAT_TYPES))

    def step(batch: DataFrame, batch_id: int) -> None:
        tagged = landed.sort_json_lines(batch.select("file_name", "line_no", "line"), fields)
        tagged.write.partitionBy("estado").parquet(new_attempt(f"{out}/lineas/batch={batch_id}"))

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(step)
    return run_stream(writer, until_done)


INGESTED = ", ".join(["file_name STRING, line_no BIGINT, line STRING, estado STRING", *map(" ".join, zip(bk.FLAT_COLUMNS, bk.FLAT_TYPES))])


def ingested_rows(spark: SparkSession, out: str) -> DataFrame:
    """Parsed feed rows written by ``stream_feed_json_ingest``."""
    table = _committed(spark, f"{out}/lineas", "batch", schema=INGESTED)
    return table.filter(F.col("estado") == "ok").select("file_name", "line_no", *bk.FLAT_COLUMNS)


def quarantined_lines(spark: SparkSession, out: str) -> DataFrame:
    """Malformed lines written by ``stream_feed_json_ingest``."""
    table = _committed(spark, f"{out}/lineas", "batch", schema=INGESTED)
    return table.filter(F.col("estado") == "cuarentena").select("file_name", "line_no", "line")
