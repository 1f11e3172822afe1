"""End-to-end banking jobs: plain, staged, restartable and from landed files.

All of them produce the same three segment reports from the same rules;
they differ in what they write on the way and how much of the work a rerun
or a lost executor has to repeat.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsmith.operators import layout
from feedsmith.operators.joins import keep_listed
from feedsmith.plans import banking as bk
from feedsmith.session import committed_attempt, new_attempt
from feedsmith.sources import files, landed

REPORT_FOLDERS = {n: f"reporte_{n}" for n, *_ in bk.SEGMENTS}


@dataclass
class JobResult:
    """What a banking job leaves behind: the reports (as a table with a
    REPORTE column), the folders it wrote, and by folder what went wrong
    with audits, which never stop a job."""

    reports: DataFrame
    folders: dict[str, str] = field(default_factory=dict)
    failures: dict[str, str] = field(default_factory=dict)


def run_together(*actions: Callable[[], object]) -> list:
    """Run independent Spark actions as concurrent jobs and wait for all.

    Jobs submitted from separate threads share the cluster: while one job
    waits on a shuffle or a commit, the others' tasks use the free cores.
    The first failure is raised after every action has finished.
    """
    if len(actions) <= 1:
        return [a() for a in actions]
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [pool.submit(a) for a in actions]
        return [f.result() for f in futures]


def write_reports(filtered: DataFrame, out_dir: str, mode: str = "errorifexists") -> dict[str, str]:
    """Write the three segment reports as ``|``-separated ISO-8859-1 CSV
    (three concurrent jobs over the same filtered table)."""
    written = {REPORT_FOLDERS[n]: f"{out_dir}/{REPORT_FOLDERS[n]}" for n, *_ in bk.SEGMENTS}
    run_together(
        *[
            (lambda n=n: files.sink_csv_report(bk.report_segment(filtered, n), written[REPORT_FOLDERS[n]], mode=mode))
            for n, *_ in bk.SEGMENTS
        ]
    )
    return written


def read_reports(spark: SparkSession, out_dir: str) -> DataFrame:
    """The three reports as read back from their CSV folders, with REPORTE.

    A report written by a restartable run is read from its committed attempt.
    """

    def path(n: int) -> str:
        folder = f"{out_dir}/{REPORT_FOLDERS[n]}"
        return committed_attempt(spark, folder) or folder

    parts = [
        files.read_csv_report(spark, path(n), bk.REPORT_SCHEMA).select(
            F.lit(n).cast("int").alias("REPORTE"), *bk.WIDE_COLUMNS
        )
        for n, *_ in bk.SEGMENTS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.union(p)
    return out


def filtered_wide(flat: DataFrame, risk: DataFrame) -> DataFrame:
    """Clean, score, join and keep large purchases at the report merchant.

    The merchant's ids are looked up first: purchases elsewhere can then be
    dropped while scanning, before duplicates are sought. Both steps look at
    one transaction row at a time, so the reports are the same.
    """
    companies = bk.clean_companies(bk.model_companies(flat))
    wanted = companies.filter(F.col("NOMBRE_EMPRESA") == bk.REPORT_MERCHANT)
    large = bk.model_transactions(flat).filter(F.col("MONTO") > bk.REPORT_MIN_AMOUNT)
    tx = bk.clean_transactions(keep_listed(large, wanted.select("ID_EMPRESA"), "ID_EMPRESA").select(*bk.TX_COLUMNS))
    persons = bk.clean_persons(bk.model_persons(flat))
    return bk.filter_merchant_amount(bk.wide_table(tx, persons, wanted, bk.weighted_risk(risk)))


def report_changes(feed: DataFrame, risk: DataFrame, since: datetime) -> DataFrame:
    """Report rows that occur more or less often than they did before ``since``.

    The reports are worked out over the records received before that moment
    and over all; ``veces_antes`` and ``veces_ahora`` count each distinct row.
    """
    before = feed.filter(F.col("RECIBIDO") < F.lit(since))
    runs = [bk.reports_union(filtered_wide(bk.flatten_feed(f), risk)).withColumn("_now", F.lit(now)) for f, now in ((before, False), (feed, True))]
    counts = runs[0].unionByName(runs[1]).groupBy("REPORTE", *bk.WIDE_COLUMNS).agg(
        F.count_if(~F.col("_now")).alias("veces_antes"), F.count_if("_now").alias("veces_ahora")
    )
    return counts.filter("veces_antes != veces_ahora")


def attempt(action: Callable[[], object]) -> str | None:
    """Run an action that must not stop the job; the error's text if it failed."""
    try:
        action()
    except Exception as error:
        return f"{type(error).__name__}: {error}"
    return None


def run_basic(spark: SparkSession, feed: DataFrame, risk: DataFrame, out_dir: str) -> JobResult:
    """The plain job: profile, clean, score, join, filter, segment, write.

    Writes the quality audit (four profiles) and both duplicate lists as
    Parquet before the reports; they inform and never stop the run. The
    filtered wide table is the one fan-out point, so it is written once to
    Parquet and the three reports (and the returned table) read it, instead
    of recomputing the joins three times.
    """
    flat = bk.flatten_feed(feed)
    filtered_path = f"{out_dir}/tablon_filtrado"

    audits = {
        "perfiles": lambda: bk.quality_audit(flat, risk),
        "duplicados_transacciones": lambda: bk.duplicate_transactions(bk.model_transactions(flat)),
        "duplicados_empresas": lambda: bk.duplicate_companies(bk.model_companies(flat)),
    }
    _, *errors = run_together(
        lambda: filtered_wide(flat, risk).write.parquet(filtered_path),
        *[lambda name=name, audit=audit: attempt(lambda: audit().write.parquet(f"{out_dir}/{name}")) for name, audit in audits.items()],
    )
    failures = {name: error for name, error in zip(audits, errors, strict=True) if error}
    filtered = spark.read.parquet(filtered_path)
    folders = write_reports(filtered, out_dir) | {"tablon_filtrado": filtered_path}
    folders |= {name: f"{out_dir}/{name}" for name in audits if name not in failures}
    return JobResult(bk.reports_union(filtered), folders, failures)


STAGES = ("transacciones_limpias", "empresas_limpias", "personas_limpias", "riesgo", "tablon_filtrado")
# What each stage reads of the flat feed.
STAGE_COLUMNS = {"transacciones_limpias": bk.TX_COLUMNS, "empresas_limpias": bk.COMPANY_COLUMNS, "personas_limpias": bk.PERSON_COLUMNS}


def run_staged(
    spark: SparkSession,
    feed: DataFrame,
    risk: DataFrame,
    out_dir: str,
    stage_dir: str,
    rows_per_partition: int = 10_000,
    steps: int | None = None,
) -> JobResult | None:
    """The staged job: the same reports, with intermediate tables written to
    Parquet and re-read, and partitions sized by row count.

    Clean transactions, merchants, cardholders, the bureau table and the
    filtered wide table are each staged under ``stage_dir``; the flat feed,
    the clean transactions and the filtered wide table are laid out in
    ``max(1, ceil(rows / rows_per_partition))`` partitions. Nothing is left
    cached.

    The job is restartable: every stage and report is written to an
    ``attempt=<id>`` subfolder, a committed attempt (it holds ``_SUCCESS``)
    is reused as it is, and a stage or report without one is written again
    to a new attempt. Nothing from a stopped run is deleted or read, so a
    rerun after a stop at any point ends with exactly one complete copy of
    every report (read it with ``read_reports``). ``steps`` stops after that many
    stages (for staged rollouts); ``None`` runs everything.
    """
    rows = feed.count()
    flat = layout.resize_by_rows(bk.flatten_feed(feed), rows_per_partition, rows=rows)

    def stage(name: str, df: DataFrame) -> DataFrame:
        return layout.stage_once(spark, df, f"{stage_dir}/{name}")

    plan = [
        ("transacciones_limpias", lambda flat: bk.clean_transactions(bk.model_transactions(flat))),
        ("empresas_limpias", lambda flat: bk.clean_companies(bk.model_companies(flat))),
        ("personas_limpias", lambda flat: bk.clean_persons(bk.model_persons(flat))),
        ("riesgo", lambda _: risk.select(*bk.RISK_COLUMNS)),
    ]
    todo = plan if steps is None else plan[:steps]
    unfinished = [name for name, _ in todo if committed_attempt(spark, f"{stage_dir}/{name}") is None]
    needed = {c for name in unfinished for c in STAGE_COLUMNS.get(name, [])}
    # The laid-out feed is read by every unfinished entity stage: keep what they
    # need of it (spilling to disk when needed) while they build, so the
    # repartition runs once.
    with layout.kept(flat.select(*[c for c in flat.columns if c in needed]), "memory_and_disk") as read:
        results = run_together(
            *[(lambda name=name, build=build: stage(name, build(read if name in unfinished else flat))) for name, build in todo]
        )
    staged: dict[str, DataFrame] = {name: df for (name, _), df in zip(todo, results)}
    if len(todo) < len(plan):
        return None
    tx = staged["transacciones_limpias"]
    tx = layout.resize_by_rows(tx, rows_per_partition, rows=tx.count())
    scored = bk.weighted_risk(staged["riesgo"])
    wide = bk.wide_table(tx, staged["personas_limpias"], staged["empresas_limpias"], scored)
    if steps is not None and steps <= len(plan):
        return None
    filtered = stage("tablon_filtrado", bk.filter_merchant_amount(wide))
    filtered = layout.resize_by_rows(filtered, rows_per_partition, rows=filtered.count())
    folders = {REPORT_FOLDERS[n]: f"{out_dir}/{REPORT_FOLDERS[n]}" for n, *_ in bk.SEGMENTS}

    def write_report(n: int) -> None:
        folder = folders[REPORT_FOLDERS[n]]
        if committed_attempt(spark, folder) is None:
            files.sink_csv_report(bk.report_segment(filtered, n), new_attempt(folder))

    run_together(*[(lambda n=n: write_report(n)) for n, *_ in bk.SEGMENTS])
    folders.update({name: f"{stage_dir}/{name}" for name in STAGES})
    return JobResult(bk.reports_union(filtered), folders)


def ingest_feed_lines(lines: DataFrame, out_dir: str, mode: str = "errorifexists") -> tuple[DataFrame, DataFrame]:
    """Parse landed JSON-lines feed lines and write the flat feed and the
    quarantine of malformed lines in one pass over the lines, as one Parquet
    table partitioned by ``estado``; returns (parsed rows, quarantined lines)
    read back from it."""
    spark = lines.sparkSession
    fields = list(zip(bk.FLAT_COLUMNS, bk.FLAT_PATHS, bk.FLAT_TYPES))
    keys = [c for c in lines.columns if c != "line"]
    tagged = landed.sort_json_lines(lines, fields)
    tagged.write.mode(mode).partitionBy("estado").parquet(f"{out_dir}/lineas")
    # Blank input leaves no file to read the columns from.
    table = spark.read.schema(tagged.schema).parquet(f"{out_dir}/lineas")
    parsed = table.filter(F.col("estado") == landed.ACCEPTED).select(*keys, *bk.FLAT_COLUMNS)
    quarantine = table.filter(F.col("estado") == landed.QUARANTINED).select(*keys, "line")
    return parsed, quarantine


RISK_CSV_COLUMNS = [("ID_CLIENTE", "int"), ("RIESGO_CENTRAL_1", "double"), ("RIESGO_CENTRAL_2", "double"), ("RIESGO_CENTRAL_3", "double")]


def parse_risk_lines(lines: DataFrame) -> DataFrame:
    """Typed bureau rows from ``;``-separated line tables (bad cells null)."""
    return landed.parse_csv_lines(lines, RISK_CSV_COLUMNS)


def ingest_risk_lines(lines: DataFrame, out_dir: str, mode: str = "errorifexists") -> str:
    """Parse bureau CSV lines and write the typed table as Parquet."""
    parse_risk_lines(lines).write.mode(mode).parquet(f"{out_dir}/riesgo")
    return f"{out_dir}/riesgo"


def delivered_scores(lines: DataFrame, *per: Column) -> DataFrame:
    """What delivered bureau files say of each client, for each value of ``per``:
    the last good line by file name and then line number. Lines without an id
    and bad lines are left out."""
    good = landed.parse_csv_lines(landed.csv_good_lines(lines, RISK_CSV_COLUMNS), RISK_CSV_COLUMNS)
    last = F.max_by(F.struct(*bk.RISK_COLUMNS[1:]), F.struct("file_name", "line_no")).alias("_last")
    sent = good.filter("ID_CLIENTE is not null").groupBy(F.col("ID_CLIENTE").cast("bigint").alias("ID_CLIENTE"), *per).agg(last)
    return sent.select("*", "_last.*").drop("_last")


def update_risk(risk: DataFrame, lines: DataFrame, out_dir: str) -> str:
    """Apply delivered bureau files to the bureau table; returns the new table's path.

    The last good line of a client, by file name and then line number, replaces
    all that the table holds of the client. Lines without an id change nothing,
    nor do bad lines, which are written to ``cuarentena``. Applying the same
    files again changes nothing.
    """
    sent = delivered_scores(lines)
    kept = risk.withColumn("ID_CLIENTE", F.col("ID_CLIENTE").cast("bigint")).join(sent.select("ID_CLIENTE"), "ID_CLIENTE", "left_anti")
    table = sent.unionByName(kept.select(*bk.RISK_COLUMNS))
    run_together(
        lambda: table.write.parquet(f"{out_dir}/riesgo"),
        lambda: landed.csv_bad_lines(lines, RISK_CSV_COLUMNS).write.parquet(f"{out_dir}/cuarentena"),
    )
    return f"{out_dir}/riesgo"


def run_from_files(spark: SparkSession, feed_lines: DataFrame, risk_lines: DataFrame, out_dir: str) -> JobResult:
    """The reports straight from landed files: the JSON-lines feed (malformed
    lines quarantined) and the ``;`` bureau CSV, then the plain job's rules."""
    (parsed, _), risk_path = run_together(
        lambda: ingest_feed_lines(feed_lines, out_dir), lambda: ingest_risk_lines(risk_lines, out_dir)
    )
    flat = parsed.select(*bk.FLAT_COLUMNS)
    risk = spark.read.parquet(risk_path).select(*bk.RISK_COLUMNS)
    filtered_path = f"{out_dir}/tablon_filtrado"
    filtered_wide(flat, risk).write.parquet(filtered_path)
    filtered = spark.read.parquet(filtered_path)
    folders = write_reports(filtered, out_dir)
    folders.update(lineas=f"{out_dir}/lineas", riesgo=risk_path, tablon_filtrado=filtered_path)
    return JobResult(bk.reports_union(filtered), folders)
