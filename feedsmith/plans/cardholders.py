"""Cardholders compared with each other: people recorded under several ids,
and groups of cardholders that are alike."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from feedsmith.operators.layout import stage_parquet


def _plain(name: str | None) -> str:
    for _ in range(2):  # a folded letter may come apart again
        name = "".join(c for c in unicodedata.normalize("NFD", (name or "").casefold()) if unicodedata.category(c)[0] != "M")
    return " ".join(sorted(name.split()))


@F.pandas_udf(StringType())
def plain_name(names: pd.Series) -> pd.Series:
    """The words of each name in order, without case, accents or extra spaces; blank if there are none."""
    return names.map(_plain)


def agreeing_names(names: DataFrame) -> DataFrame:
    """Pairs of different names of which one word differs by one character, as ``nombre, otro``.

    ``names`` has one column ``nombre`` of distinct plain names. Two such words
    are equal once a character is taken out of one or both, so names meet on the
    hash of their other words and each shortened form of the word in question;
    the words themselves are then compared.
    """
    without = lambda w: F.transform(F.sequence(F.lit(1), F.length(w)), lambda i: F.concat(F.substr(w, F.lit(1), i - 1), F.substr(w, i + 1)))
    words = names.select("nombre", F.split("nombre", " ").alias("w")).select("nombre", "w", F.posexplode("w").alias("i", "palabra"))
    rest = F.array_join(F.filter("w", lambda _, k: k != F.col("i")), " ")
    forms = F.array_distinct(F.array_append(without(F.col("palabra")), F.col("palabra")))
    keyed = words.select("nombre", "palabra", rest.alias("resto"), F.explode(forms).alias("forma")).select(
        "nombre", "palabra", "resto", F.xxhash64("resto", "forma").alias("clave")
    )
    other = keyed.toDF("otro", "otra_palabra", "otro_resto", "clave")
    near = (F.col("resto") == F.col("otro_resto")) & (F.levenshtein("palabra", "otra_palabra", 1) == 1)
    return keyed.join(other, "clave").filter(near).select("nombre", "otro").distinct()


def linked_cardholders(persons: DataFrame) -> DataFrame:
    """Pairs of ids that probably belong to one person, with the names as sent.

    Names agree if they have the same words, or if one word differs by one
    character (``letras`` 1); ages may differ by one year, and the smaller
    salary must be at least 80% of the larger. Names are compared once each,
    however many cardholders share them, and cardholders then meet on name
    and age.
    """
    usable = persons.filter("ID_PERSONA is not null and EDAD is not null and SALARIO > 0 and not isnan(SALARIO)")
    rows = stage_parquet(usable.withColumn("nombre", plain_name("NOMBRE_PERSONA")).filter("nombre != ''"), "nombres")
    names = rows.select("nombre").distinct()
    pairs = names.select("nombre", F.col("nombre").alias("otro"), F.lit(0).alias("letras")).unionByName(agreeing_names(names).withColumn("letras", F.lit(1)))
    one = rows.join(pairs, "nombre").select(
        F.col("ID_PERSONA").alias("ID_PERSONA_1"), F.col("NOMBRE_PERSONA").alias("NOMBRE_1"), F.col("SALARIO").alias("salario_1"),
        F.col("otro").alias("nombre"), "letras", F.explode(F.array(*[F.col("EDAD") + d for d in (-1, 0, 1)])).alias("EDAD"),
    )
    alike = (F.col("ID_PERSONA_1") < F.col("ID_PERSONA")) & (5 * F.least("salario_1", "SALARIO") >= 4 * F.greatest("salario_1", "SALARIO"))
    return one.join(rows, ["nombre", "EDAD"]).filter(alike).select(
        "ID_PERSONA_1", F.col("ID_PERSONA").alias("ID_PERSONA_2"), "NOMBRE_1", F.col("NOMBRE_PERSONA").alias("NOMBRE_2"), "letras"
    )


def group_cardholders(joined: DataFrame, groups: int = 5, starts: int = 5) -> DataFrame:
    """Cardholders in ``groups`` groups that are alike in purchases, spending, age and salary.

    ``joined`` has one row per purchase with its cardholder's attributes. The
    traits are scaled to weigh the same and grouped by k-means; of several
    ``starts`` the one with the tightest groups counts.
    """
    people = stage_parquet(
        joined.groupBy("ID_PERSONA").agg(F.count(F.lit(1)).alias("compras"), F.avg("MONTO").alias("gasto_medio"), F.first("EDAD").alias("EDAD"), F.first("SALARIO").alias("SALARIO")),
        "cardholders",
    )
    traits = {"t0": F.log("compras"), "t1": F.log1p("gasto_medio"), "t2": F.log1p("SALARIO"), "t3": F.col("EDAD").cast("double")}
    measured = people.select("*", *[t.alias(name) for name, t in traits.items()])
    spread = measured.agg(F.count(F.lit(1)).alias("n"), *[f(t).alias(f"{t}_{f.__name__}") for t in traits for f in (F.avg, F.stddev_pop)]).first()
    if not spread.n:
        return people.withColumn("grupo", F.lit(1))
    scaled = [(F.col(t) - spread[f"{t}_avg"]) / spread[f"{t}_stddev_pop"] if spread[f"{t}_stddev_pop"] > 1e-12 else F.lit(0.0) for t in traits]
    points = stage_parquet(measured.select(*people.columns, F.array(*scaled).alias("rasgos")), "traits").withColumn("features", array_to_vector("rasgos"))
    kinds = [r.rasgos for r in points.select("rasgos").distinct().limit(groups + 1).collect()]
    if len(kinds) <= groups:  # each different cardholder is a group of its own
        return points.select(*people.columns, F.array_position(F.array(*[F.array(*map(F.lit, k)) for k in kinds]), F.col("rasgos")).cast("int").alias("grupo"))
    models = [KMeans(k=groups, seed=seed, initSteps=5, maxIter=100, tol=1e-5).fit(points) for seed in range(starts)]
    best = min(models, key=lambda m: m.summary.trainingCost)
    return best.transform(points).select(*people.columns, (F.col("prediction") + 1).alias("grupo"))
