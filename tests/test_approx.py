"""Approximate jobs against exact answers computed by brute force."""

import math
import os

from pyspark.sql import functions as F

from feedsmith.plans import banking as bk
from feedsmith.plans import jobs


def test_distinct_estimates_within_five_percent(spark, data_root):
    for dataset in ("sf0.001", "odd"):
        data_dir = os.path.join(data_root, dataset)
        flat = jobs.flat_feed(spark, data_dir)
        exact = flat.agg(*[F.count_distinct(c).alias(c) for c in bk.FLAT_COLUMNS]).first().asDict()
        for r in jobs.approx_distinct_profile(spark, data_dir).collect():
            truth = exact[r.columna]
            assert abs(r.distintos - truth) <= 0.05 * truth, (dataset, r.columna, r.distintos, truth)


def test_quantile_ranks_within_one_percent(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    tx = jobs.clean_transactions(spark, data_dir)
    est = jobs.approx_amount_quantiles(spark, data_dir)
    exact_rows = tx.groupBy("ID_EMPRESA").count().withColumnRenamed("count", "n")
    assert sorted(est.select("ID_EMPRESA", "filas").collect()) == sorted(exact_rows.collect())
    for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
        ranks = (
            tx.join(est.select("ID_EMPRESA", "filas", F.col(name).alias("p")), "ID_EMPRESA")
            .groupBy("ID_EMPRESA", "filas", "p")
            .agg(
                F.count_if(F.col("MONTO") < F.col("p")).alias("below"),
                F.count_if(F.col("MONTO") == F.col("p")).alias("equal"),
            )
            .collect()
        )
        for r in ranks:
            assert r.equal >= 1, (name, r)
            target = math.ceil(q * r.filas)
            tol = math.ceil(0.01 * r.filas)
            lo, hi = r.below + 1, r.below + r.equal
            assert lo - tol <= target <= hi + tol, (name, r, target, tol)
