"""Named jobs over a folder of tables, each ``(spark, data_dir) -> DataFrame``.

``data_dir`` holds one Parquet table per name (``bank_feed.parquet``,
``credit_risk.parquet``, ``feed_json_lines.parquet``, ``risk_csv_lines.parquet``,
``ventas_producto.parquet``). Jobs that write files put them in a fresh
folder under the session's shared work folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsmith import functions
from feedsmith.functions import parse_number
from feedsmith.operators import approx, layout, model, profile, score
from feedsmith.operators.drift import monthly_drift
from feedsmith.operators.joins import join_dimension
from feedsmith.operators.overlap import shared_members
from feedsmith.operators.visits import join_visits
from feedsmith.plans import banking as bk
from feedsmith.plans import cardholders, daily_table, pipelines, risk
from feedsmith.session import new_folder
from feedsmith.sources import files, landed
from feedsmith.sources.files import read_table


# ------------------------------------------------------------------ inputs

def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return files.read_table(spark, data_dir, "bank_feed")


def flat_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return bk.flatten_feed(feed(spark, data_dir))


def risk_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return files.read_table(spark, data_dir, "credit_risk").select(*bk.RISK_COLUMNS)


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return files.read_table(spark, data_dir, "feed_json_lines")


def risk_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return files.read_table(spark, data_dir, "risk_csv_lines")


def sales_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    return files.read_table(spark, data_dir, "ventas_producto")


# ---------------------------------------------------------- model and clean

def flatten_feed(spark, data_dir):
    return flat_feed(spark, data_dir)


def model_transactions(spark, data_dir):
    return bk.model_transactions(flat_feed(spark, data_dir))


def model_persons(spark, data_dir):
    return bk.model_persons(flat_feed(spark, data_dir))


def model_companies(spark, data_dir):
    return bk.model_companies(flat_feed(spark, data_dir))


def clean_transactions(spark, data_dir):
    return bk.clean_transactions(model_transactions(spark, data_dir))


def clean_companies(spark, data_dir):
    return bk.clean_companies(model_companies(spark, data_dir))


def dedup_persons(spark, data_dir):
    return bk.dedup_persons(model_persons(spark, data_dir))


def clean_persons(spark, data_dir):
    return bk.clean_persons(model_persons(spark, data_dir))


def reject_transactions(spark, data_dir):
    """Rejected transactions, also written apart from the clean ones."""
    tx = model_transactions(spark, data_dir)
    out = new_folder(spark, "transacciones")
    pipelines.run_together(
        lambda: bk.clean_transactions(tx).write.parquet(f"{out}/limpias"),
        lambda: bk.reject_transactions(tx).write.parquet(f"{out}/rechazadas"),
    )
    return spark.read.parquet(f"{out}/rechazadas")


def reject_persons(spark, data_dir):
    return bk.reject_persons(model_persons(spark, data_dir))


def conform_persons_schema(spark, data_dir):
    from pyspark.sql import types as T

    record = T.StructType(
        [
            T.StructField("ID_PERSONA", T.LongType()),
            T.StructField("NOMBRE_PERSONA", T.StringType()),
            T.StructField("EDAD", T.IntegerType()),
            T.StructField("SALARIO", T.DoubleType()),
        ]
    )
    return model.conform_schema(flat_feed(spark, data_dir), record)


def persons_age_plus_five(spark, data_dir):
    return model.derive_column(clean_persons(spark, data_dir), "EDAD_MAS_5", F.col("EDAD") + F.lit(5))


def preview_feed(spark, data_dir):
    f = feed(spark, data_dir)
    flat = f.select("RECIBIDO", *[F.col(p).alias(p.split(".")[-1]) for p in bk.FLAT_PATHS])
    order = [F.col("RECIBIDO").asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in bk.FLAT_COLUMNS]
    return model.preview_rows(flat, 20, order)


# ---------------------------------------------------------------- profiles

def profile_transactions(spark, data_dir):
    return bk.profile_transactions(model_transactions(spark, data_dir))


def profile_persons(spark, data_dir):
    return bk.profile_persons(model_persons(spark, data_dir))


def profile_companies(spark, data_dir):
    return bk.profile_companies(model_companies(spark, data_dir))


def profile_risk(spark, data_dir):
    return bk.profile_risk(risk_table(spark, data_dir))


def banking_quality_audit(spark, data_dir, out: str | None = None):
    """The four profiles as one table. They and both duplicate lists are written
    to folders under ``out``, by default a new one in the shared work folder."""
    flat = flat_feed(spark, data_dir)
    out = out or new_folder(spark, "auditoria")
    pipelines.run_together(
        lambda: bk.duplicate_transactions(bk.model_transactions(flat)).write.parquet(f"{out}/duplicados_transacciones"),
        lambda: bk.duplicate_companies(bk.model_companies(flat)).write.parquet(f"{out}/duplicados_empresas"),
        lambda: bk.quality_audit(flat, risk_table(spark, data_dir)).write.parquet(f"{out}/perfiles"),
    )
    return spark.read.parquet(f"{out}/perfiles")


def duplicate_transactions(spark, data_dir):
    return bk.duplicate_transactions(model_transactions(spark, data_dir))


def duplicate_companies(spark, data_dir):
    return bk.duplicate_companies(model_companies(spark, data_dir))


def duplicate_person_total(spark, data_dir):
    return bk.duplicate_person_total(model_persons(spark, data_dir))


def feed_column_profile(spark, data_dir):
    return bk.feed_column_profile(flat_feed(spark, data_dir))


def merchant_amount_summary(spark, data_dir):
    tx = model_transactions(spark, data_dir)
    return profile.agg_grouped(
        tx,
        ["ID_EMPRESA"],
        [
            F.count("MONTO").alias("n_montos"),
            F.sum("MONTO").alias("monto_total"),
            F.max("MONTO").alias("monto_maximo"),
        ],
    )


def person_attribute_conflicts(spark, data_dir):
    """Ids sent with more than one (name, age, salary) version.

    Counted in two aggregates (versions per id, then ids) so a heavily
    active id is reduced map-side instead of gathered in one task.
    """
    persons = model_persons(spark, data_dir).filter(F.col("ID_PERSONA").isNotNull())
    versions = persons.groupBy(*bk.PERSON_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_id = versions.groupBy("ID_PERSONA").agg(
        F.count(F.lit(1)).alias("versiones"), F.sum("n").cast("bigint").alias("filas")
    )
    return per_id.filter(F.col("versiones") > 1)


def approx_distinct_profile(spark, data_dir):
    return approx.approx_distinct(flat_feed(spark, data_dir), bk.FLAT_COLUMNS)


def approx_amount_quantiles(spark, data_dir):
    return approx.approx_quantiles(
        clean_transactions(spark, data_dir), "ID_EMPRESA", "MONTO", [0.5, 0.9, 0.99], ["p50", "p90", "p99"]
    )


def merchant_daily_amounts(spark, data_dir):
    return clean_transactions(spark, data_dir).groupBy("ID_EMPRESA", "FECHA").agg(
        F.count(F.lit(1)).alias("transacciones"), F.sum("MONTO").alias("monto_total")
    )


# ------------------------------------------------------------ score & joins

def weighted_risk(spark, data_dir):
    return bk.weighted_risk(risk_table(spark, data_dir))


def weighted_risk_formula():
    """The weighted risk as a plain Python row function, as a caller would
    write it: the same sum and half-even rounding of its shortest decimal text.

    Built inside a function so it travels to the executors by value.
    """
    from decimal import ROUND_HALF_EVEN, Context, Decimal
    import math

    def formula(r1: float, r2: float, r3: float) -> float:
        s = (2.0 * r1 + 3.0 * r2 + 2.0 * r3) / 7.0
        if not math.isfinite(s):
            return s
        return float(Decimal(repr(s)).quantize(Decimal("0.1"), rounding=ROUND_HALF_EVEN, context=Context(prec=400)))

    return formula


def risk_score_user_function(spark, data_dir):
    r = risk_table(spark, data_dir)
    scored = score.scalar_udf(r, "RIESGO_PONDERADO", weighted_risk_formula(), bk.RISK_COLUMNS[1:])
    return scored.select(F.col("ID_CLIENTE").cast("bigint").alias("ID_CLIENTE"), "RIESGO_PONDERADO")


def _entities(spark, data_dir):
    flat = flat_feed(spark, data_dir)
    return (
        flat,
        bk.clean_transactions(bk.model_transactions(flat)),
        bk.clean_persons(bk.model_persons(flat)),
        bk.clean_companies(bk.model_companies(flat)),
    )


def join_person(spark, data_dir):
    flat, tx, persons, _ = _entities(spark, data_dir)
    return bk.join_person(tx, persons)


def join_company(spark, data_dir):
    flat, tx, persons, companies = _entities(spark, data_dir)
    return bk.join_company(bk.join_person(tx, persons), companies)


def join_risk(spark, data_dir):
    flat, tx, persons, companies = _entities(spark, data_dir)
    scored = bk.weighted_risk(risk_table(spark, data_dir))
    return bk.wide_table(tx, persons, companies, scored)


def filter_merchant_amount(spark, data_dir):
    return pipelines.filtered_wide(flat_feed(spark, data_dir), risk_table(spark, data_dir))


def report_segment_1(spark, data_dir):
    return bk.report_segment(filter_merchant_amount(spark, data_dir), 1)


def report_segment_2(spark, data_dir):
    return bk.report_segment(filter_merchant_amount(spark, data_dir), 2)


def report_segment_3(spark, data_dir):
    return bk.report_segment(filter_merchant_amount(spark, data_dir), 3)


def write_segment_reports(spark, data_dir):
    """Write the three reports as CSV and return them as read back."""
    out = new_folder(spark, "reportes")
    filtered_path = f"{out}/tablon_filtrado"
    filter_merchant_amount(spark, data_dir).write.parquet(filtered_path)
    pipelines.write_reports(spark.read.parquet(filtered_path), out)
    return pipelines.read_reports(spark, out)


def segment_assignment(spark, data_dir):
    return bk.assign_segment(join_risk(spark, data_dir))


def segment_summary(spark, data_dir):
    """Rows, cardholders, total amount and mean risk per report; three rows always."""
    reports = bk.reports_union(filter_merchant_amount(spark, data_dir))
    stats = reports.groupBy("REPORTE").agg(
        F.count(F.lit(1)).alias("filas"),
        F.count_distinct("ID_PERSONA").alias("personas"),
        F.sum("MONTO").alias("monto_total"),
        F.avg("RIESGO_PONDERADO").alias("riesgo_medio"),
    )
    numbers = spark.createDataFrame([(n,) for n, *_ in bk.SEGMENTS], "REPORTE INT")
    return numbers.join(F.broadcast(stats), "REPORTE", "left").select(
        "REPORTE",
        F.coalesce("filas", F.lit(0)).cast("bigint").alias("filas"),
        F.coalesce("personas", F.lit(0)).cast("bigint").alias("personas"),
        F.coalesce("monto_total", F.lit(0.0)).alias("monto_total"),
        "riesgo_medio",
    )


def segment_counts_all_merchants(spark, data_dir):
    """Large purchases per merchant and segment, for every merchant.

    Transactions above the report amount are first counted per (merchant,
    cardholder), then joined to the cardholder's segment and bureau fan-out:
    the fact table shrinks to distinct pairs before any join on cardholder.
    """
    flat, tx, persons, companies = _entities(spark, data_dir)
    big = tx.filter(F.col("MONTO") > bk.REPORT_MIN_AMOUNT)
    pairs = big.groupBy("ID_EMPRESA", "ID_PERSONA").agg(F.count(F.lit(1)).alias("n"))
    segment = F.coalesce(*[F.when(bk.segment_condition(n), F.lit(n)) for n, *_ in bk.SEGMENTS])
    tagged = persons.select("ID_PERSONA", segment.alias("REPORTE")).filter(F.col("REPORTE").isNotNull())
    fanout = _risk_fanout(risk_table(spark, data_dir))
    rows = pairs.join(tagged, "ID_PERSONA").join(fanout, "ID_PERSONA")
    named = join_dimension(rows, companies, "ID_EMPRESA")
    return named.groupBy("ID_EMPRESA", "NOMBRE_EMPRESA", F.col("REPORTE").cast("int").alias("REPORTE")).agg(
        F.sum(F.col("n") * F.col("k")).cast("bigint").alias("filas")
    ).select("ID_EMPRESA", "NOMBRE_EMPRESA", "REPORTE", "filas")


def _joined_per_person(spark, data_dir):
    """Per cardholder of the joined table (clean transactions with a clean
    merchant and a clean cardholder): row count ``rows`` and spend ``spend``.

    Transactions are aggregated per cardholder right after the merchant
    join, before the cardholder join, so the fact table never meets the
    cardholder table row by row.
    """
    flat, tx, persons, companies = _entities(spark, data_dir)
    with_company = join_dimension(tx, companies.select("ID_EMPRESA"), "ID_EMPRESA")
    per_person = with_company.groupBy("ID_PERSONA").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("MONTO").alias("spend")
    )
    return per_person.join(persons.select("ID_PERSONA"), "ID_PERSONA")


def person_spend_with_risk(spark, data_dir):
    """Per cardholder: purchases and spend from the joined table, score range
    from the bureau rows. Both sides are aggregated per cardholder before they
    meet, so the join is one row against one."""
    spend = _joined_per_person(spark, data_dir).select(
        "ID_PERSONA", F.col("rows").alias("transacciones"), F.col("spend").alias("monto_total")
    )
    scores = bk.weighted_risk(risk_table(spark, data_dir)).groupBy("ID_CLIENTE").agg(
        F.min("RIESGO_PONDERADO").alias("riesgo_min"), F.max("RIESGO_PONDERADO").alias("riesgo_max")
    )
    return spend.join(scores, spend["ID_PERSONA"] == scores["ID_CLIENTE"], "left").select(
        "ID_PERSONA", "transacciones", "monto_total", "riesgo_min", "riesgo_max"
    )


def risk_coverage_audit(spark, data_dir):
    """How the uncleaned bureau table drops, multiplies or blanks wide-table rows.

    Both sides are reduced to one row per cardholder first (rows in the
    joined table; bureau rows and null-score rows per id), so the audit is
    a join of two per-key summaries and a single global aggregate.
    """
    rows = _joined_per_person(spark, data_dir).select("ID_PERSONA", "rows")
    scored = bk.weighted_risk(risk_table(spark, data_dir)).filter(F.col("ID_CLIENTE").isNotNull())
    per_id = scored.groupBy(F.col("ID_CLIENTE").alias("ID_PERSONA")).agg(
        F.count(F.lit(1)).alias("k"), F.count_if(F.col("RIESGO_PONDERADO").isNull()).alias("k_null")
    )
    both = rows.join(per_id, "ID_PERSONA", "left").select(
        "rows", F.coalesce("k", F.lit(0)).alias("k"), F.coalesce("k_null", F.lit(0)).alias("k_null")
    )
    m = both.agg(
        F.count_if(F.col("k") == 0).alias("personas_sin_riesgo"),
        F.count_if(F.col("k") >= 2).alias("personas_riesgo_repetido"),
        F.coalesce(F.sum(F.when(F.col("k") == 0, F.col("rows"))), F.lit(0)).alias("filas_sin_riesgo"),
        F.coalesce(F.sum(F.when(F.col("k") >= 1, F.col("rows") * (F.col("k") - 1))), F.lit(0)).alias(
            "filas_extra_por_repeticion"
        ),
        F.coalesce(F.sum(F.col("rows") * F.col("k_null")), F.lit(0)).alias("filas_riesgo_nulo"),
    )
    names = ["personas_sin_riesgo", "personas_riesgo_repetido", "filas_sin_riesgo", "filas_extra_por_repeticion", "filas_riesgo_nulo"]
    entries = [F.struct(F.lit(n).alias("medida"), F.col(n).cast("bigint").alias("valor")) for n in names]
    return m.select(F.explode(F.array(*entries)).alias("r")).select("r.*")


def step_row_counts(spark, data_dir):
    """Row counts at every stage of the report job, as (ETAPA, filas).

    The joined stages are never built row by row. Clean transactions meet
    the merchants once and are counted per cardholder (all, and those that
    pass the report filter); each cardholder's counts are then multiplied by
    the number of bureau rows for that id (the risk join's fan-out) and
    summed, per segment where the cardholder's age and salary fall. The
    fact table is reduced per cardholder map-side before any further join.
    """
    flat, tx, persons, companies = _entities(spark, data_dir)
    risk = risk_table(spark, data_dir)
    per_person = _report_counts_per_person(tx, companies, ["ID_PERSONA"])
    fanout = _risk_fanout(risk)
    people = per_person.join(persons.select("ID_PERSONA", "EDAD", "SALARIO"), "ID_PERSONA").join(
        fanout, "ID_PERSONA", "left"
    ).withColumn("k", F.coalesce("k", F.lit(0)))
    wide_rows = F.col("n") * F.col("k")
    report_rows = F.col("n_report") * F.col("k")
    joined = people.agg(
        F.sum("n").alias("tablon"),
        F.sum(wide_rows).alias("tablon_riesgo"),
        F.sum(report_rows).alias("tablon_filtrado"),
        *[
            F.sum(F.when(bk.segment_condition(n), report_rows)).alias(f"reporte_{n}")
            for n, *_ in bk.SEGMENTS
        ],
    )
    singles = [
        ("feed", flat),
        ("transacciones_limpias", tx),
        ("empresas_limpias", companies),
        ("personas_limpias", persons),
        ("riesgo", risk),
    ]
    parts = [df.agg(F.count(F.lit(1)).alias("filas")).select(F.lit(name).alias("ETAPA"), "filas") for name, df in singles]
    later = ["tablon", "tablon_riesgo", "tablon_filtrado"] + [f"reporte_{n}" for n, *_ in bk.SEGMENTS]
    entries = [F.struct(F.lit(n).alias("ETAPA"), F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias("filas")) for n in later]
    parts.append(joined.select(F.explode(F.array(*entries)).alias("r")).select("r.*"))
    return model.union_all(*parts)


def _report_counts_per_person(tx, companies, keys):
    """Clean transactions of known merchants counted per ``keys``: all of
    them (``n``) and those above the report amount at the report merchant
    (``n_report``)."""
    flagged = companies.select("ID_EMPRESA", (F.col("NOMBRE_EMPRESA") == bk.REPORT_MERCHANT).alias("report_merchant"))
    with_company = join_dimension(tx, flagged, "ID_EMPRESA")
    is_report = (F.col("MONTO") > bk.REPORT_MIN_AMOUNT) & F.col("report_merchant")
    return with_company.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(is_report).alias("n_report")
    )


def _risk_fanout(risk):
    """Bureau rows per client id: how many wide rows each transaction becomes."""
    return risk.filter(F.col("ID_CLIENTE").isNotNull()).groupBy(
        F.col("ID_CLIENTE").cast("bigint").alias("ID_PERSONA")
    ).agg(F.count(F.lit(1)).alias("k"))


# ------------------------------------------------------- behaviour over time

def null_flag(spark, data_dir):
    """Feed rows per combination of missing fields."""
    flags = [functions.null_flag(F.col(c)).alias(f"{c}_NULO") for c in bk.FLAT_COLUMNS]
    flagged = flat_feed(spark, data_dir).select(*flags)
    return flagged.groupBy(*flagged.columns).agg(F.count(F.lit(1)).alias("filas"))


def unusual_purchases(spark, data_dir):
    """Purchases more than three standard deviations above their cardholder's mean."""
    return bk.unusual_purchases(clean_transactions(spark, data_dir))


def cardholder_retention(spark, data_dir):
    """Of the cardholders who started in a month, how many bought in each later month."""
    return bk.cardholder_retention(clean_transactions(spark, data_dir))


def merchant_affinity(spark, data_dir):
    """Which merchants share cardholders, and how large a part of them."""
    return bk.merchant_affinity(bk.valid_transactions(model_transactions(spark, data_dir)))


def persons_history(spark, data_dir):
    """Which name, age and salary each cardholder id was sent with, from when to when."""
    return bk.persons_history(read_table(spark, data_dir, "bank_feed"))


# ------------------------------------------------------- layout and staging

def resize_by_rows(spark, data_dir, rows_per_partition: int = 10_000):
    return layout.resize_by_rows(clean_transactions(spark, data_dir), rows_per_partition)


def rebalance_table(spark, data_dir, partitions: int = 10):
    """The flat feed dealt evenly over a number of partitions."""
    return layout.rebalance_table(flat_feed(spark, data_dir), partitions)


def compact_table(spark, data_dir, partitions: int = 5):
    """Large purchases at the report merchant, written as few files and read back."""
    return layout.stage_parquet(layout.compact_table(filter_merchant_amount(spark, data_dir), partitions), "compras_grandes")


def stage_parquet(spark, data_dir):
    return layout.stage_parquet(clean_transactions(spark, data_dir), "transacciones_limpias")


def checkpoint_table(spark, data_dir):
    return layout.checkpoint_table(join_company(spark, data_dir))


def reuse_table_level(spark, data_dir, level: str = "memory_and_disk"):
    """Keep the filtered wide table while the three reports read it, then release it."""
    filtered = filter_merchant_amount(spark, data_dir)
    out = new_folder(spark, "reportes")
    with layout.kept(filtered, level) as table:
        pipelines.write_reports(table, out)
        result_path = f"{out}/tablon_filtrado"
        table.write.parquet(result_path)
    return spark.read.parquet(result_path)


# ------------------------------------------------------------ whole jobs

def banking_reports_basic(spark, data_dir):
    out = new_folder(spark, "banca")
    return pipelines.run_basic(spark, feed(spark, data_dir), risk_table(spark, data_dir), out).reports


def banking_reports_staged(spark, data_dir):
    out = new_folder(spark, "banca_etapas")
    res = pipelines.run_staged(spark, feed(spark, data_dir), risk_table(spark, data_dir), out, f"{out}/etapas")
    return res.reports


def banking_reports_from_files(spark, data_dir):
    out = new_folder(spark, "banca_archivos")
    return pipelines.run_from_files(spark, feed_lines(spark, data_dir), risk_lines(spark, data_dir), out).reports


# ------------------------------------------------------------ landed files

def feed_json_ingest(spark, data_dir):
    out = new_folder(spark, "ingesta_feed")
    parsed, _ = pipelines.ingest_feed_lines(feed_lines(spark, data_dir), out)
    return parsed


def feed_json_quarantine(spark, data_dir):
    _, quarantine = landed.parse_json_lines(
        feed_lines(spark, data_dir), list(zip(bk.FLAT_COLUMNS, bk.FLAT_PATHS, bk.FLAT_TYPES))
    )
    return quarantine


def infer_feed_schema(spark, data_dir):
    return landed.infer_json_schema(feed_lines(spark, data_dir))


def risk_csv_ingest(spark, data_dir):
    out = new_folder(spark, "ingesta_riesgo")
    return spark.read.parquet(pipelines.ingest_risk_lines(risk_lines(spark, data_dir), out))


def incremental_risk_upsert(spark, data_dir):
    """The bureau table brought up to date with the delivered files."""
    out = new_folder(spark, "riesgo_al_dia")
    return spark.read.parquet(pipelines.update_risk(risk_table(spark, data_dir), risk_lines(spark, data_dir), out))


def risk_csv_bad_lines(spark, data_dir):
    return landed.csv_bad_lines(risk_lines(spark, data_dir), pipelines.RISK_CSV_COLUMNS)


def scan_risk_csv_header(spark, data_dir):
    lines = risk_lines(spark, data_dir)
    names = landed.header_names(lines, bk.RISK_COLUMNS)
    return landed.csv_text_cells(lines, names)


def scan_risk_csv_infer(spark, data_dir):
    lines = risk_lines(spark, data_dir)
    names = landed.header_names(lines, bk.RISK_COLUMNS)
    return landed.infer_text_types(landed.csv_text_cells(lines, names), names)


# ------------------------------------------------------------ sales sheet

SALES_VIEW = "ventas_por_producto"


def product_sales_view(spark, data_dir):
    """Define (or replace) a named view of total sales per product and select it."""
    sales_sheet(spark, data_dir).createOrReplaceTempView("ventas_producto_texto")
    spark.sql(
        f"""
        CREATE OR REPLACE TEMP VIEW {SALES_VIEW} AS
        SELECT producto,
               sum(CASE WHEN trim(ventas) RLIKE '^[+-]?([0-9]+\\\\.?[0-9]*|\\\\.[0-9]+)([eE][+-]?[0-9]+)?$'
                        THEN try_cast(trim(ventas) AS DOUBLE) END) AS total_ventas
        FROM ventas_producto_texto
        GROUP BY producto
        """
    )
    return spark.table(SALES_VIEW)


def sales_above_threshold(spark, data_dir, threshold: float = 1000.0):
    sales = sales_sheet(spark, data_dir)
    return sales.filter(parse_number("ventas") > F.lit(threshold)).select("producto", "ventas")


# ---------------------------------------------------------- diagnostics

def fecha_formats(spark, data_dir):
    return bk.fecha_formats(flat_feed(spark, data_dir))


def merchant_name_variants(spark, data_dir):
    return bk.merchant_name_variants(model_companies(spark, data_dir))


def late_arrivals(spark, data_dir):
    return bk.late_arrivals(feed(spark, data_dir))


def delivery_repeats(spark, data_dir):
    return bk.delivery_repeats(feed(spark, data_dir))


# ---------------------------------------------------- risk and behaviour

def risk_at_purchase(spark, data_dir):
    """Each purchase with the credit risk known on its day."""
    return risk.risk_at_purchase(clean_transactions(spark, data_dir), risk_table(spark, data_dir), risk_lines(spark, data_dir))


def estimated_risk(spark, data_dir):
    """Credit risk of cardholders whom the bureaus don't score."""
    return risk.estimate_risk(clean_transactions(spark, data_dir), weighted_risk(spark, data_dir))


def report_changes(spark, data_dir, since: datetime = datetime(2025, 7, 1, tzinfo=timezone.utc)):
    """Report rows that appeared, vanished or changed in number since an earlier run."""
    return pipelines.report_changes(feed(spark, data_dir), risk_table(spark, data_dir), since)


def monthly_merchant_ranking(spark, data_dir):
    return bk.monthly_merchant_ranking(clean_transactions(spark, data_dir), clean_companies(spark, data_dir))


def feed_drift(spark, data_dir):
    """How far amounts, ages and salaries move from one month of arrival to the next."""
    columns = {"MONTO": "TRANSACCION.MONTO", "EDAD": "PERSONA.EDAD", "SALARIO": "PERSONA.SALARIO"}
    rows = feed(spark, data_dir).select("RECIBIDO", *[F.col(path).alias(name) for name, path in columns.items()])
    return monthly_drift(rows, F.trunc(bk.arrival_day(), "month"), list(columns))


def linked_cardholders(spark, data_dir):
    """People who are probably recorded under several cardholder ids."""
    return cardholders.linked_cardholders(dedup_persons(spark, data_dir))


def cardholder_groups(spark, data_dir):
    """Cardholders in five groups that are alike, for targeted offers."""
    return cardholders.group_cardholders(join_person(spark, data_dir))


def event_visits(spark, data_dir):
    """The visits that each user's events form."""
    return join_visits(files.read_table(spark, data_dir, "events").distinct(), "user_id", "ts")


def shared_cardholders(spark, data_dir, merchant: str = bk.REPORT_MERCHANT):
    """Each merchant's cardholders, and how many of them also buy at ``merchant``, estimated."""
    named = join_dimension(clean_transactions(spark, data_dir), clean_companies(spark, data_dir), "ID_EMPRESA")
    found = shared_members(named, "ID_EMPRESA", "ID_PERSONA", F.col("NOMBRE_EMPRESA") == merchant)
    return join_dimension(found, clean_companies(spark, data_dir), "ID_EMPRESA").select("ID_EMPRESA", "NOMBRE_EMPRESA", "miembros", "compartidos")


# ------------------------------------------------------------ stored feed

def feed_by_merchant_and_date(spark, data_dir, files: int = 64):
    """The flat feed stored so that lookups by merchant, purchase date or both skip most files."""
    dated = flat_feed(spark, data_dir).withColumn("dia", bk.purchase_date())
    return layout.store_for_lookups(dated, new_folder(spark, "feed_consultas"), "dia", "ID_EMPRESA", files)


def expire_personal_data(spark, data_dir, days: int = 365):
    """The daily feed table, rewritten without the personal data of cardholders inactive for a year."""
    loaded = new_folder(spark, "feed_diario")
    daily_table.load_days(feed(spark, data_dir), loaded)
    return daily_table.expire_personal_data(spark, loaded, new_folder(spark, "feed_sin_datos_personales"), days)
