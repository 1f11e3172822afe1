"""The card-feed banking job: entities, cleaning rules, risk score, wide table,
segment reports and data-quality profiles.

The feed delivers one nested record per card purchase: the merchant
(EMPRESA), the cardholder (PERSONA) and the purchase (TRANSACCION). The job
splits it into a fact table and two dimensions, cleans each, scores every
cardholder from three credit bureaus, joins everything into a wide table and
reports large purchases at one merchant for three age and salary segments.
Field names are the source system's own (Spanish) names.

Only this module knows the names, thresholds and labels; everything it does
is a composition of the generic operators.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedsmith.functions import double_text, range_label, truncate_to_int
from feedsmith.operators import model, profile, rules
from feedsmith.operators.joins import join_dimension
from feedsmith.operators.score import weighted_sum

# ------------------------------------------------------------------ schemas

FEED_SCHEMA = T.StructType(
    [
        T.StructField("RECIBIDO", T.TimestampType()),
        T.StructField(
            "EMPRESA",
            T.StructType([T.StructField("ID_EMPRESA", T.LongType()), T.StructField("NOMBRE_EMPRESA", T.StringType())]),
        ),
        T.StructField(
            "PERSONA",
            T.StructType(
                [
                    T.StructField("ID_PERSONA", T.LongType()),
                    T.StructField("NOMBRE_PERSONA", T.StringType()),
                    T.StructField("EDAD", T.LongType()),
                    T.StructField("SALARIO", T.DoubleType()),
                ]
            ),
        ),
        T.StructField(
            "TRANSACCION",
            T.StructType([T.StructField("FECHA", T.StringType()), T.StructField("MONTO", T.DoubleType())]),
        ),
    ]
)

# Leaves of the nested record, in flat-table order.
FLAT_PATHS = [
    "EMPRESA.ID_EMPRESA",
    "EMPRESA.NOMBRE_EMPRESA",
    "PERSONA.ID_PERSONA",
    "PERSONA.NOMBRE_PERSONA",
    "PERSONA.EDAD",
    "PERSONA.SALARIO",
    "TRANSACCION.FECHA",
    "TRANSACCION.MONTO",
]
FLAT_TYPES = ["bigint", "string", "bigint", "string", "bigint", "double", "string", "double"]
FLAT_COLUMNS = [p.split(".")[-1] for p in FLAT_PATHS]
NUMERIC_FLAT = ["ID_EMPRESA", "ID_PERSONA", "EDAD", "SALARIO", "MONTO"]

TX_COLUMNS = ["ID_PERSONA", "ID_EMPRESA", "FECHA", "MONTO"]
PERSON_COLUMNS = ["ID_PERSONA", "NOMBRE_PERSONA", "EDAD", "SALARIO"]
COMPANY_COLUMNS = ["ID_EMPRESA", "NOMBRE_EMPRESA"]
RISK_COLUMNS = ["ID_CLIENTE", "RIESGO_CENTRAL_1", "RIESGO_CENTRAL_2", "RIESGO_CENTRAL_3"]
RISK_SCHEMA = "ID_CLIENTE INT, RIESGO_CENTRAL_1 DOUBLE, RIESGO_CENTRAL_2 DOUBLE, RIESGO_CENTRAL_3 DOUBLE"

PERSON_JOIN_COLUMNS = ["ID_PERSONA", "NOMBRE_PERSONA", "EDAD", "SALARIO", "ID_EMPRESA", "FECHA", "MONTO"]
COMPANY_JOIN_COLUMNS = [
    "ID_PERSONA", "NOMBRE_PERSONA", "EDAD", "SALARIO", "ID_EMPRESA", "NOMBRE_EMPRESA", "FECHA", "MONTO",
]
WIDE_COLUMNS = [
    "ID_PERSONA", "NOMBRE_PERSONA", "EDAD", "SALARIO", "RIESGO_PONDERADO",
    "ID_EMPRESA", "NOMBRE_EMPRESA", "FECHA", "MONTO",
]
REPORT_SCHEMA = T.StructType(
    [
        T.StructField("ID_PERSONA", T.LongType()),
        T.StructField("NOMBRE_PERSONA", T.StringType()),
        T.StructField("EDAD", T.LongType()),
        T.StructField("SALARIO", T.DoubleType()),
        T.StructField("RIESGO_PONDERADO", T.DoubleType()),
        T.StructField("ID_EMPRESA", T.LongType()),
        T.StructField("NOMBRE_EMPRESA", T.StringType()),
        T.StructField("FECHA", T.StringType()),
        T.StructField("MONTO", T.DoubleType()),
    ]
)

# ------------------------------------------------------------------- rules

AMOUNT_RANGE = (0, 100_000)  # allowed MONTO, inclusive
SALARY_RANGE = (0, 100_000)  # allowed SALARIO, inclusive
AGE_RANGE = (1, 59)  # allowed EDAD, inclusive (the 0 and 60 limits applied strictly)
REPORT_MERCHANT = "Amazon"  # merchant of the reports, compared exactly
REPORT_MIN_AMOUNT = 500  # reports keep MONTO strictly above this
RISK_WEIGHTS = (2.0, 3.0, 2.0)  # bureau 1, 2, 3 weights of the score

# Report segments: (number, min age, max age, min salary, max salary), inclusive.
SEGMENTS = [
    (1, 30, 39, 1000.0, 5000.0),
    (2, 40, 49, 2500.0, 7000.0),
    (3, 50, 60, 3500.0, 10000.0),
]

# Reasons a row fails cleaning, first failing check wins.
TX_REASONS = ("ID_PERSONA nulo", "ID_EMPRESA nulo", "MONTO fuera de rango")
PERSON_REASONS = ("ID_PERSONA nulo", "SALARIO fuera de rango", "EDAD fuera de rango")


# ------------------------------------------------------------ model steps

def flatten_feed(feed: DataFrame) -> DataFrame:
    """Eight flat columns from the nested record, one row per feed row."""
    return model.flatten_structs(feed, FLAT_PATHS)


def model_transactions(flat: DataFrame) -> DataFrame:
    return flat.select(*TX_COLUMNS)


def model_persons(flat: DataFrame) -> DataFrame:
    return flat.select(*PERSON_COLUMNS)


def model_companies(flat: DataFrame) -> DataFrame:
    return flat.select(*COMPANY_COLUMNS)


# --------------------------------------------------------------- cleaning

def transaction_checks() -> list[tuple[Column, str]]:
    return [
        (F.col("ID_PERSONA").isNotNull(), TX_REASONS[0]),
        (F.col("ID_EMPRESA").isNotNull(), TX_REASONS[1]),
        (rules.between("MONTO", *AMOUNT_RANGE), TX_REASONS[2]),
    ]


def person_checks() -> list[tuple[Column, str]]:
    return [
        (F.col("ID_PERSONA").isNotNull(), PERSON_REASONS[0]),
        (rules.between("SALARIO", *SALARY_RANGE), PERSON_REASONS[1]),
        (rules.between("EDAD", *AGE_RANGE), PERSON_REASONS[2]),
    ]


def passes_all(checks: Sequence[tuple[Column, str]]) -> Column:
    """True when every check passes; a null check result counts as failing."""
    cond = None
    for c, _ in checks:
        cond = c if cond is None else cond & c
    return F.coalesce(cond, F.lit(False))


def valid_transactions(tx: DataFrame) -> DataFrame:
    """Rows with both ids and MONTO 0 to 100000 (null and NaN fail), repeats kept."""
    return tx.filter(passes_all(transaction_checks()))


def clean_transactions(tx: DataFrame) -> DataFrame:
    """Valid rows first, then one row per distinct (ids, FECHA, MONTO) tuple."""
    return rules.dedup_rows(valid_transactions(tx)).select(*TX_COLUMNS)


def reject_transactions(tx: DataFrame) -> DataFrame:
    """Every row failing the validity rule, with the first failing check as MOTIVO."""
    reason = rules.first_failure(transaction_checks())
    return tx.select(*TX_COLUMNS, reason.alias("MOTIVO")).filter(F.col("MOTIVO").isNotNull())


def dedup_persons(persons: DataFrame) -> DataFrame:
    """One row per ID_PERSONA (null id included): the first by name, age, salary."""
    return rules.dedup_by_key(persons.select(*PERSON_COLUMNS), ["ID_PERSONA"], ["NOMBRE_PERSONA", "EDAD", "SALARIO"])


def clean_persons(persons: DataFrame) -> DataFrame:
    """Deduplicate first, then validate the survivor: a cardholder whose
    surviving row is invalid disappears with all of their purchases."""
    return dedup_persons(persons).filter(passes_all(person_checks()))


def reject_persons(persons: DataFrame) -> DataFrame:
    """Survivors of the dedup that validation drops, with the first failing check."""
    reason = rules.first_failure(person_checks())
    return (
        dedup_persons(persons)
        .select(*PERSON_COLUMNS, reason.alias("MOTIVO"))
        .filter(F.col("MOTIVO").isNotNull())
    )


def dedup_companies(companies: DataFrame) -> DataFrame:
    return rules.dedup_by_key(companies.select(*COMPANY_COLUMNS), ["ID_EMPRESA"], ["NOMBRE_EMPRESA"])


def clean_companies(companies: DataFrame) -> DataFrame:
    """One row per merchant id (smallest name by code point wins), then the
    null id is dropped."""
    return dedup_companies(companies).filter(F.col("ID_EMPRESA").isNotNull())


# ------------------------------------------------------------------ score

def risk_score() -> Column:
    """``(2*R1 + 3*R2 + 2*R3) / 7`` rounded half-even to one decimal."""
    return weighted_sum(RISK_COLUMNS[1:], RISK_WEIGHTS, scale=1)


def weighted_risk(risk: DataFrame) -> DataFrame:
    """One scored row per bureau row; repeated and null ids kept."""
    return risk.select(F.col("ID_CLIENTE").cast("bigint").alias("ID_CLIENTE"), risk_score().alias("RIESGO_PONDERADO"))


# ------------------------------------------------------------------ joins

def join_person(tx: DataFrame, persons: DataFrame) -> DataFrame:
    """Each clean transaction with its cardholder's name, age and salary."""
    return join_dimension(tx, persons, "ID_PERSONA").select(*PERSON_JOIN_COLUMNS)


def join_company(joined: DataFrame, companies: DataFrame) -> DataFrame:
    """Adds the surviving merchant name of clean_companies."""
    return join_dimension(joined, companies, "ID_EMPRESA").select(*COMPANY_JOIN_COLUMNS)


def join_risk(joined: DataFrame, scored: DataFrame) -> DataFrame:
    """Adds RIESGO_PONDERADO on ID_PERSONA = ID_CLIENTE; a client listed k
    times gives k rows, an unlisted one drops out."""
    return join_dimension(joined, scored, "ID_PERSONA", "ID_CLIENTE").select(*WIDE_COLUMNS)


def wide_table(
    tx: DataFrame,
    persons: DataFrame,
    companies: DataFrame,
    scored: DataFrame,
) -> DataFrame:
    """The joined wide table (join_risk), planned for one fact shuffle per key.

    Cardholder attributes and scores are joined to each other first (both
    keyed by cardholder and far smaller than the fact), so the fact table
    meets them in a single join on ID_PERSONA instead of two. The merchant
    join comes first because a filter on the merchant name shrinks the fact
    before the larger cardholder join. Inner joins commute, so the rows are
    exactly those of transactions x persons x merchants x scores.
    """
    person_risk = persons.join(
        scored.withColumnRenamed("ID_CLIENTE", "ID_PERSONA"), "ID_PERSONA", "inner"
    )
    with_company = join_dimension(tx, companies, "ID_EMPRESA")
    return join_dimension(with_company, person_risk, "ID_PERSONA").select(*WIDE_COLUMNS)


def filter_merchant_amount(wide: DataFrame) -> DataFrame:
    """Purchases above 500 at the merchant named exactly 'Amazon'."""
    return wide.filter((F.col("MONTO") > REPORT_MIN_AMOUNT) & (F.col("NOMBRE_EMPRESA") == REPORT_MERCHANT))


def segment_condition(number: int) -> Column:
    _, amin, amax, smin, smax = next(s for s in SEGMENTS if s[0] == number)
    return rules.between("EDAD", amin, amax) & rules.between("SALARIO", smin, smax)


def report_segment(filtered: DataFrame, number: int) -> DataFrame:
    """Rows of one age and salary segment; no aggregation, repeats kept."""
    return filtered.filter(segment_condition(number)).select(*WIDE_COLUMNS)


def reports_union(filtered: DataFrame) -> DataFrame:
    """All three reports as one table with a REPORTE column."""
    parts = [
        report_segment(filtered, n).select(F.lit(n).cast("int").alias("REPORTE"), *WIDE_COLUMNS)
        for n, *_ in SEGMENTS
    ]
    return model.union_all(*parts)


def segment_lookup(spark) -> DataFrame:
    """The segments as a three-row literal table."""
    return spark.createDataFrame(
        SEGMENTS, "SEGMENTO INT, EDAD_MIN BIGINT, EDAD_MAX BIGINT, SALARIO_MIN DOUBLE, SALARIO_MAX DOUBLE"
    )


def assign_segment(wide: DataFrame) -> DataFrame:
    """Every row with SEGMENTO from the literal lookup, or null.

    The lookup has three rows by construction, so it is broadcast and each
    row is tested against its three bands where it is; the wide table never
    moves.
    """
    lookup = F.broadcast(segment_lookup(wide.sparkSession))
    cond = (
        (F.col("EDAD") >= F.col("EDAD_MIN"))
        & (F.col("EDAD") <= F.col("EDAD_MAX"))
        & (F.col("SALARIO") >= F.col("SALARIO_MIN"))
        & (F.col("SALARIO") <= F.col("SALARIO_MAX"))
    )
    return wide.join(lookup, cond, "left").select(*WIDE_COLUMNS, "SEGMENTO")


# ---------------------------------------------------------------- profiles

TX_PROFILE_LABELS = [
    "Total de registros",
    "ID_PERSONA nulos",
    "ID_EMPRESA nulos",
    "Monto mínimo",
    "Monto máximo",
    "Fechas nulas",
    "Rango de monto",
]
COMPANY_PROFILE_LABELS = ["ID_EMPRESA nulos"]
PERSON_PROFILE_LABELS = [
    "Total de registros",
    "ID_PERSONA nulos",
    "Salario mínimo",
    "Salario máximo",
    "Edad mínimo",
    "Edad máximo",
    "Rango de salario",
    "Rango de edad",
    "Total registros duplicados",
]
RISK_PROFILE_LABELS = [
    "Total de registros",
    "ID_CLIENTE nulos",
    "Rango Riesgo Central 1",
    "Rango Riesgo Central 2",
    "Rango Riesgo Central 3",
]


def transaction_metrics() -> tuple[list[Column], list[Column]]:
    """Aggregates of the transaction profile and the text value of each metric
    over the aggregated row (shared by the batch and streaming profiles)."""
    aggs = [
        F.count(F.lit(1)).alias("tx_rows"),
        profile.null_count("ID_PERSONA").alias("tx_null_person"),
        profile.null_count("ID_EMPRESA").alias("tx_null_company"),
        F.min("MONTO").alias("tx_min_amount"),
        F.max("MONTO").alias("tx_max_amount"),
        profile.null_count("FECHA").alias("tx_null_date"),
    ]
    values = [
        F.col("tx_rows"),
        F.col("tx_null_person"),
        F.col("tx_null_company"),
        double_text("tx_min_amount"),
        double_text("tx_max_amount"),
        F.col("tx_null_date"),
        range_label(F.lit(0), F.coalesce(F.col("tx_max_amount"), F.lit(0.0)), ")"),
    ]
    return aggs, values


def _company_metrics() -> tuple[list[Column], list[Column]]:
    return [profile.null_count("ID_EMPRESA").alias("co_null_company")], [F.col("co_null_company")]


def _person_metrics() -> tuple[list[Column], list[Column]]:
    aggs = [
        F.count(F.lit(1)).alias("pe_rows"),
        profile.null_count("ID_PERSONA").alias("pe_null_person"),
        F.min("SALARIO").alias("pe_min_salary"),
        F.max("SALARIO").alias("pe_max_salary"),
        F.min("EDAD").alias("pe_min_age"),
        F.max("EDAD").alias("pe_max_age"),
    ]
    values = [
        F.col("pe_rows"),
        F.col("pe_null_person"),
        double_text("pe_min_salary"),
        double_text("pe_max_salary"),
        F.col("pe_min_age"),
        F.col("pe_max_age"),
        range_label(F.lit(0), F.coalesce(F.col("pe_max_salary"), F.lit(0.0)), "]"),
        range_label(F.coalesce(F.col("pe_min_age"), F.lit(0)), F.coalesce(F.col("pe_max_age"), F.lit(0)), "]"),
    ]
    return aggs, values


def _risk_metrics() -> tuple[list[Column], list[Column]]:
    aggs = [F.count(F.lit(1)).alias("rk_rows"), profile.null_count("ID_CLIENTE").alias("rk_null_id")]
    values = [F.col("rk_rows"), F.col("rk_null_id")]
    for i in (1, 2, 3):
        c = f"RIESGO_CENTRAL_{i}"
        aggs += [F.min(c).alias(f"rk_min_{i}"), F.max(c).alias(f"rk_max_{i}")]
        lo = F.coalesce(truncate_to_int(F.col(f"rk_min_{i}")), F.lit(0))
        hi = F.coalesce(truncate_to_int(F.col(f"rk_max_{i}")), F.lit(0))
        values.append(range_label(lo, hi, "]"))
    return aggs, values


def _metric_rows(row: DataFrame, labels: Sequence[str], values: Sequence[Column], perfil: str | None = None) -> DataFrame:
    out = profile.metrics_to_rows(row, list(zip(labels, values)))
    if perfil is not None:
        out = out.select(F.lit(perfil).alias("PERFIL"), "Metrica", "Valor")
    return out


def profile_transactions(tx: DataFrame) -> DataFrame:
    """Seven labelled text metrics of the uncleaned transactions (one scan)."""
    aggs, values = transaction_metrics()
    return _metric_rows(tx.agg(*aggs), TX_PROFILE_LABELS, values)


def profile_companies(companies: DataFrame) -> DataFrame:
    """The count of null merchant ids as a labelled text metric."""
    aggs, values = _company_metrics()
    return _metric_rows(companies.agg(*aggs), COMPANY_PROFILE_LABELS, values)


def duplicate_person_total(persons: DataFrame) -> DataFrame:
    """Rows whose ID_PERSONA occurs more than once (null id is one value)."""
    return profile.duplicate_total(persons, "ID_PERSONA", "Total_Registros_Duplicados")


def profile_persons(persons: DataFrame) -> DataFrame:
    """Nine labelled text metrics of the uncleaned cardholder rows, in one scan.

    Rows are summed up per id first, which shows the repeated ids; all metrics
    follow from these sums.
    """
    extremes = {"pe_min_salary": (F.min, "SALARIO"), "pe_max_salary": (F.max, "SALARIO"), "pe_min_age": (F.min, "EDAD"), "pe_max_age": (F.max, "EDAD")}
    per_id = persons.groupBy("ID_PERSONA").agg(F.count(F.lit(1)).alias("n"), *[f(c).alias(name) for name, (f, c) in extremes.items()])
    rows = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))
    row = per_id.agg(
        rows(F.lit(True)).alias("pe_rows"),
        rows(F.col("ID_PERSONA").isNull()).alias("pe_null_person"),
        rows(F.col("n") > 1).alias("pe_repeated"),
        *[f(name).alias(name) for name, (f, _) in extremes.items()],
    )
    return _metric_rows(row, PERSON_PROFILE_LABELS, [*_person_metrics()[1], F.col("pe_repeated")])


def profile_risk(risk: DataFrame) -> DataFrame:
    """Row and null-id counts and integer-truncated score ranges per bureau."""
    aggs, values = _risk_metrics()
    return _metric_rows(risk.agg(*aggs), RISK_PROFILE_LABELS, values)


def quality_audit(flat: DataFrame, risk: DataFrame) -> DataFrame:
    """All four profiles of the uncleaned inputs as (PERFIL, Metrica, Valor).

    The transaction, merchant and cardholder metrics all read the same feed
    rows, so they come from one aggregate over one scan; the duplicate
    total adds one grouped aggregate and the bureau profile one scan of the
    bureau table.
    """
    tx_aggs, tx_values = transaction_metrics()
    co_aggs, co_values = _company_metrics()
    pe_aggs, pe_values = _person_metrics()
    row = flat.agg(*tx_aggs, *co_aggs, *pe_aggs)
    labels = (
        [("transacciones", l) for l in TX_PROFILE_LABELS]
        + [("empresas", l) for l in COMPANY_PROFILE_LABELS]
        + [("personas", l) for l in PERSON_PROFILE_LABELS[:-1]]
    )
    values = [v.cast("string") for v in tx_values + co_values + pe_values]
    wide = row.select(*[v.alias(f"m{i}") for i, v in enumerate(values)])
    args = ", ".join(f"'{p}', '{l}', m{i}" for i, (p, l) in enumerate(labels))
    feed_rows = wide.selectExpr(f"stack({len(labels)}, {args}) as (PERFIL, Metrica, Valor)")
    dup = duplicate_person_total(model_persons(flat)).select(
        F.lit("personas").alias("PERFIL"),
        F.lit(PERSON_PROFILE_LABELS[-1]).alias("Metrica"),
        F.col("Total_Registros_Duplicados").cast("string").alias("Valor"),
    )
    rk_aggs, rk_values = _risk_metrics()
    risk_rows = _metric_rows(risk.agg(*rk_aggs), RISK_PROFILE_LABELS, rk_values, "riesgo")
    return feed_rows.unionByName(dup).unionByName(risk_rows)


def duplicate_transactions(tx: DataFrame) -> DataFrame:
    """Transaction tuples seen more than once, with their count (nulls equal)."""
    return profile.duplicate_rows(tx, ["ID_PERSONA", "ID_EMPRESA", "MONTO", "FECHA"])


def duplicate_companies(companies: DataFrame) -> DataFrame:
    """Merchant ids in more than one row, whatever names came with them."""
    return profile.duplicate_keys(companies, "ID_EMPRESA")


def feed_column_profile(flat: DataFrame) -> DataFrame:
    """Null count and numeric range of every flat column, in one aggregate."""
    aggs = []
    for c in FLAT_COLUMNS:
        aggs.append(profile.null_count(c).alias(f"{c}__nulos"))
        if c in NUMERIC_FLAT:
            aggs += [F.min(c).cast("double").alias(f"{c}__min"), F.max(c).cast("double").alias(f"{c}__max")]
    row = flat.agg(*aggs)
    entries = []
    for c in FLAT_COLUMNS:
        lo = F.col(f"{c}__min") if c in NUMERIC_FLAT else F.lit(None).cast("double")
        hi = F.col(f"{c}__max") if c in NUMERIC_FLAT else F.lit(None).cast("double")
        entries.append(
            F.struct(F.lit(c).alias("columna"), F.col(f"{c}__nulos").alias("nulos"), lo.alias("minimo"), hi.alias("maximo"))
        )
    return row.select(F.explode(F.array(*entries)).alias("r")).select("r.*")


# ------------------------------------------------------- feed diagnostics

# Purchase-date text forms the feed is known to send, as (label, pattern).
FECHA_FORMS = [
    ("YYYY-MM-DD", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
    ("DD/MM/YYYY", r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"),
    ("YYYYMMDD", r"^[0-9]{8}$"),
    ("YYYY-MM-DDT00:00:00", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$"),
]


def purchase_date(fecha: str = "FECHA") -> Column:
    """FECHA parsed as a date from any of the known text forms; null otherwise."""
    c = F.col(fecha)
    return F.coalesce(
        F.try_to_date(c, "yyyy-MM-dd"),
        F.try_to_date(c, "dd/MM/yyyy"),
        F.try_to_date(c, "yyyyMMdd"),
        F.try_to_date(c, "yyyy-MM-dd'T'HH:mm:ss"),
    )


def fecha_formats(flat: DataFrame) -> DataFrame:
    """Feed rows per purchase-date text form ('otro' for anything else, null
    for a missing date): FECHA is compared as text, so one day written two
    ways counts as two transactions."""
    form = F.lit("otro")
    for label, pattern in reversed(FECHA_FORMS):
        form = F.when(F.col("FECHA").rlike(pattern), F.lit(label)).otherwise(form)
    form = F.when(F.col("FECHA").isNull(), F.lit(None).cast("string")).otherwise(form)
    return flat.groupBy(form.alias("formato")).agg(F.count(F.lit(1)).alias("filas"))


def merchant_name_variants(companies: DataFrame) -> DataFrame:
    """Merchant ids sent with more than one exact name spelling: number of
    spellings, rows, and the name the merchant survivor keeps.

    Spellings are counted per map task first (an aggregate on id and name),
    so the busiest merchant is never gathered in one task.
    """
    spellings = companies.filter(F.col("ID_EMPRESA").isNotNull()).groupBy("ID_EMPRESA", "NOMBRE_EMPRESA").agg(
        F.count(F.lit(1)).alias("n")
    )
    first = F.min(F.struct(F.col("NOMBRE_EMPRESA").isNull().alias("missing"), F.col("NOMBRE_EMPRESA").alias("name")))
    per_id = spellings.groupBy("ID_EMPRESA").agg(
        F.count(F.lit(1)).alias("variantes"),
        F.sum("n").cast("bigint").alias("filas"),
        first.alias("_first"),
    )
    return per_id.filter(F.col("variantes") > 1).select(
        "ID_EMPRESA", "variantes", "filas", F.col("_first.name").alias("nombre_elegido")
    )


def arrival_day() -> Column:
    """The day of RECIBIDO in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds("RECIBIDO") / F.lit(86400)).cast("int"))


def late_arrivals(feed: DataFrame, days: int = 1) -> DataFrame:
    """Per arrival month: feed rows, rows that reached the landing zone more
    than ``days`` days after their purchase date, and the longest delay.
    Rows whose purchase date cannot be read count as rows only."""
    arrivals = feed.select(arrival_day().alias("dia_llegada"), F.col("TRANSACCION.FECHA").alias("FECHA"))
    return arrivals.select(
        F.trunc("dia_llegada", "month").alias("mes_llegada"),
        F.datediff("dia_llegada", purchase_date()).alias("retraso"),
    ).groupBy("mes_llegada").agg(
        F.count(F.lit(1)).alias("filas"),
        F.count_if(F.col("retraso") > days).alias("tardias"),
        F.max("retraso").alias("max_dias_retraso"),
    )


def merchant_affinity(tx: DataFrame) -> DataFrame:
    """Pairs of merchants with cardholders in common: how many, and their share
    of all who bought at either.

    Purchases are first cut to one row per merchant and cardholder. Pairs are
    counted where the join makes them, so what is shuffled grows with the
    number of merchant pairs and not with the cardholders behind them.
    """
    customers = tx.select("ID_EMPRESA", "ID_PERSONA").distinct()
    totals = customers.groupBy("ID_EMPRESA").agg(F.count(F.lit(1)).alias("personas"))
    one, other = (customers.withColumnRenamed("ID_EMPRESA", f"ID_EMPRESA_{i}") for i in (1, 2))
    pairs = (
        one.join(other, "ID_PERSONA")
        .filter("ID_EMPRESA_1 < ID_EMPRESA_2")
        .groupBy("ID_EMPRESA_1", "ID_EMPRESA_2")
        .agg(F.count(F.lit(1)).alias("personas_comunes"))
    )
    for i in (1, 2):
        pairs = pairs.join(totals.toDF(f"ID_EMPRESA_{i}", f"personas_{i}"), f"ID_EMPRESA_{i}")
    either = F.col("personas_1") + F.col("personas_2") - F.col("personas_comunes")
    return pairs.select("ID_EMPRESA_1", "ID_EMPRESA_2", "personas_comunes", (F.col("personas_comunes") / either).alias("similitud"))


def delivery_repeats(feed: DataFrame) -> DataFrame:
    """How often the feed repeats a record, as (medida, valor).

    'copias_identicas': rows that repeat an earlier row exactly, arrival
    stamp included (a file delivered twice). 'reenvios': extra arrival stamps
    of the same record content (a record re-sent later). Two genuine
    purchases equal in every field are indistinguishable from a repeat.
    Counted in two aggregates, copies first, so a heavily repeated record is
    reduced map-side.
    """
    flat = feed.select("RECIBIDO", *[F.col(p).alias(p.split(".")[-1]) for p in FLAT_PATHS])
    stamps = flat.groupBy("RECIBIDO", *FLAT_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_record = stamps.groupBy(*FLAT_COLUMNS).agg(F.count(F.lit(1)).alias("stamps"), F.sum("n").alias("rows"))
    totals = per_record.agg(
        F.coalesce(F.sum(F.col("rows") - F.col("stamps")), F.lit(0)).cast("bigint").alias("copias_identicas"),
        F.coalesce(F.sum(F.col("stamps") - F.lit(1)), F.lit(0)).cast("bigint").alias("reenvios"),
    )
    entries = [F.struct(F.lit(n).alias("medida"), F.col(n).alias("valor")) for n in ("copias_identicas", "reenvios")]
    return totals.select(F.explode(F.array(*entries)).alias("r")).select("r.*")


# ---------------------------------------------------- behaviour over time

def unusual_purchases(tx: DataFrame, deviations: float = 3.0) -> DataFrame:
    """Transactions whose amount exceeds their cardholder's mean by more than
    ``deviations`` sample standard deviations, with both figures. Cardholders
    whose amounts are all equal have no unusual one."""
    usual = (
        tx.groupBy("ID_PERSONA")
        .agg(F.avg("MONTO").alias("media"), F.stddev_samp("MONTO").alias("desviacion"), (F.min("MONTO") < F.max("MONTO")).alias("varia"))
        .filter("varia")
        .drop("varia")
    )
    above = F.col("MONTO") > F.col("media") + F.lit(deviations) * F.col("desviacion")
    return tx.join(usual, "ID_PERSONA").filter(above).select(*TX_COLUMNS, "media", "desviacion")


def cardholder_retention(tx: DataFrame) -> DataFrame:
    """Per starting month and months since: cardholders who bought, and their
    share of all who started then. Purchases without a readable date drop out."""
    months = tx.select("ID_PERSONA", F.trunc(purchase_date(), "month").alias("mes")).filter("mes is not null").distinct()
    starts = months.groupBy("ID_PERSONA").agg(F.min("mes").alias("cohorte"))
    since = F.months_between("mes", "cohorte").cast("int").alias("meses")
    bought = months.join(starts, "ID_PERSONA").groupBy("cohorte", since).agg(F.count(F.lit(1)).alias("personas"))
    sizes = starts.groupBy("cohorte").agg(F.count(F.lit(1)).alias("_inicio"))
    return bought.join(sizes, "cohorte").select("cohorte", "meses", "personas", (F.col("personas") / F.col("_inicio")).alias("retencion"))


def monthly_merchant_ranking(tx: DataFrame, companies: DataFrame) -> DataFrame:
    """Merchants by the money spent there each calendar month, with their place
    in the month before. Purchases without a readable date drop out.

    Amounts are summed exactly, so that equal totals share a place on every run.
    """
    month = F.trunc(purchase_date(), "month").alias("mes")
    total = F.round(F.sum(F.col("MONTO").cast("decimal(18,6)")), 2).cast("double").alias("monto_total")
    totals = tx.select(month, "ID_EMPRESA", "MONTO").filter("mes is not null").groupBy("mes", "ID_EMPRESA").agg(total)
    ranked = totals.withColumn("puesto", F.rank().over(Window.partitionBy("mes").orderBy(F.desc("monto_total"))).cast("bigint"))
    by_month = Window.partitionBy("ID_EMPRESA").orderBy("mes")
    before = F.when(F.lag("mes").over(by_month) == F.add_months("mes", -1), F.lag("puesto").over(by_month))
    return ranked.withColumn("puesto_anterior", before).join(companies, "ID_EMPRESA").select(
        "mes", "ID_EMPRESA", "NOMBRE_EMPRESA", "monto_total", "puesto", "puesto_anterior"
    )


def persons_history(feed: DataFrame) -> DataFrame:
    """One row per period in which a cardholder id kept its attributes.

    Of rows received at the same moment the first by name, age and salary
    counts. Changes are looked for month by month, each month starting from
    what held at the end of the one before, so that an id that is active all
    the time is not sorted in one task.
    """
    attributes = ["NOMBRE_PERSONA", "EDAD", "SALARIO"]
    sent = feed.select("RECIBIDO", *[F.col(f"PERSONA.{c}").alias(c) for c in PERSON_COLUMNS]).filter("ID_PERSONA is not null")
    rows = rules.dedup_by_key(sent, ["ID_PERSONA", "RECIBIDO"], attributes)
    rows = rows.select("ID_PERSONA", "RECIBIDO", F.date_trunc("month", "RECIBIDO").alias("_mes"), F.struct(*attributes).alias("_now"))
    by_month = Window.partitionBy("ID_PERSONA").orderBy("_mes")
    month_ends = (
        rows.groupBy("ID_PERSONA", "_mes").agg(F.max_by("_now", "RECIBIDO").alias("_end"))
        .select("ID_PERSONA", "_mes", F.lag("_end").over(by_month).alias("_held"))
    )
    within = Window.partitionBy("ID_PERSONA", "_mes").orderBy("RECIBIDO")
    before = F.coalesce(F.lag("_now").over(within), F.col("_held"))
    starts = rows.join(month_ends, ["ID_PERSONA", "_mes"]).withColumn("_before", before)
    # A struct is null only where nothing came before; its fields may be null.
    starts = starts.filter(F.col("_before").isNull() | ~F.col("_before").eqNullSafe(F.col("_now")))
    ends = F.lead("RECIBIDO").over(Window.partitionBy("ID_PERSONA").orderBy("RECIBIDO"))
    return starts.select("ID_PERSONA", "_now.*", F.col("RECIBIDO").alias("desde"), ends.alias("hasta"))
