"""Credit risk over time and for cardholders that no bureau scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedsmith.operators.layout import stage_parquet
from feedsmith.plans import banking as bk
from feedsmith.plans.pipelines import delivered_scores


def scores_over_time(risk: DataFrame, lines: DataFrame) -> DataFrame:
    """Every bureau row with the days on which it held: from ``desde`` on and before ``hasta``.

    A delivered file counts from the first day of the month that the first six
    digits in its name give (YYYYMM); files without a month are ignored. What a
    file says of a client replaces all rows held of the client until then.
    """
    month = F.try_to_date(F.concat(F.regexp_extract("file_name", "[0-9]{6}", 0), F.lit("01")), "yyyyMMdd")
    sent = delivered_scores(lines, month.alias("desde")).filter("desde is not null")
    next_month = F.lead("desde").over(Window.partitionBy("ID_CLIENTE").orderBy("desde"))
    later = sent.withColumn("hasta", next_month)
    first = sent.groupBy("ID_CLIENTE").agg(F.min("desde").alias("hasta"))
    held = risk.withColumn("ID_CLIENTE", F.col("ID_CLIENTE").cast("bigint")).join(first, "ID_CLIENTE", "left")
    rows = held.withColumn("desde", F.lit(None).cast("date")).unionByName(later)
    return rows.select("ID_CLIENTE", bk.risk_score().alias("RIESGO_PONDERADO"), "desde", "hasta")


def risk_at_purchase(tx: DataFrame, risk: DataFrame, lines: DataFrame) -> DataFrame:
    """Each purchase with the scores that the bureau table held on its day.

    A client listed k times that day gives k rows, an unlisted one a null
    score; purchases without a readable date drop out. Only a client's own
    few score rows are compared by date.
    """
    scores = scores_over_time(risk, lines)
    held = F.coalesce(F.col("dia") >= F.col("desde"), F.lit(True)) & F.coalesce(F.col("dia") < F.col("hasta"), F.lit(True))
    dated = tx.select(*bk.TX_COLUMNS, bk.purchase_date().alias("dia")).filter("dia is not null")
    return dated.join(scores, (F.col("ID_PERSONA") == F.col("ID_CLIENTE")) & held, "left").select(*bk.TX_COLUMNS, "dia", "RIESGO_PONDERADO")


def estimate_risk(tx: DataFrame, scored: DataFrame, tolerance: float = 5e-5) -> DataFrame:
    """Risk of the cardholders without a score, from the merchants they buy at.

    A merchant's risk is the mean over its cardholders, known or estimated; an
    estimate is the mean over the cardholder's merchants. Two guesses start at
    the smallest and the largest known risk. Each round brings both closer to
    the solution, which always lies between them, and rounds end once they
    agree to within ``tolerance`` of the value. Cardholders that no chain of
    purchases connects with a known risk get null.

    A round reads only the purchases of unscored cardholders, once per
    merchant, and keeps two numbers for each merchant.
    """
    score = F.nanvl("RIESGO_PONDERADO", F.lit(None))
    known = scored.groupBy(F.col("ID_CLIENTE").alias("ID_PERSONA")).agg(F.avg(score).alias("conocido")).filter("conocido is not null")
    links = stage_parquet(tx.select("ID_EMPRESA", "ID_PERSONA").distinct().join(known, "ID_PERSONA", "left"), "enlaces")
    unscored = stage_parquet(links.filter("conocido is null").select("ID_EMPRESA", "ID_PERSONA"), "enlaces_sin_riesgo")
    per_merchant = links.groupBy("ID_EMPRESA").agg(F.coalesce(F.sum("conocido"), F.lit(0.0)).alias("total"), F.count(F.lit(1)).alias("n"), F.count("conocido").alias("n_known"))
    fixed = stage_parquet(per_merchant, "comercios")
    ends = links.agg(F.min("conocido").alias("lo"), F.max("conocido").alias("hi")).first()
    merchants = fixed.select("ID_EMPRESA", *[F.lit(ends[c]).cast("double").alias(c) for c in ("lo", "hi")], (F.col("n_known") > 0).alias("reached"))
    before = -1
    while True:
        guesses = unscored.join(merchants, "ID_EMPRESA").groupBy("ID_PERSONA").agg(F.avg("lo").alias("lo"), F.avg("hi").alias("hi"), F.max("reached").alias("reached"))
        sums = unscored.join(guesses, "ID_PERSONA").groupBy("ID_EMPRESA").agg(F.sum("lo").alias("lo"), F.sum("hi").alias("hi"), F.max("reached").alias("reached"))
        mean = lambda c: ((F.col("total") + F.coalesce(c, F.lit(0.0))) / F.col("n")).alias(c)
        reached = ((F.col("n_known") > 0) | F.coalesce("reached", F.lit(False))).alias("reached")
        merchants = stage_parquet(fixed.join(sums, "ID_EMPRESA", "left").select("ID_EMPRESA", mean("lo"), mean("hi"), reached), "riesgo_comercios")
        apart = F.col("hi") - F.col("lo") > tolerance * F.least(F.abs("lo"), F.abs("hi")) + 1e-9
        now = merchants.filter("reached").agg(F.count(F.lit(1)).alias("n"), F.count_if(apart).alias("apart")).first()
        if now.n == before and not now.apart:
            break
        before = now.n
    middle = F.when(F.col("reached"), (F.col("lo") + F.col("hi")) / 2)
    return unscored.join(merchants, "ID_EMPRESA").groupBy("ID_PERSONA").agg(F.count(F.lit(1)).alias("comercios"), F.avg(middle).alias("riesgo_estimado"))
