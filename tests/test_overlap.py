"""Estimated overlaps of groups against exact ones."""

import os

from pyspark.sql import functions as F

from feedsmith.operators.overlap import shared_members
from feedsmith.plans import banking as bk
from feedsmith.plans import jobs


def test_overlaps_of_large_groups_are_near_the_truth(spark):
    """Group g holds the members from 10,000 * g to 10,000 * g + 40,000, some twice."""
    rows = spark.range(45_000).select(F.explode(F.array(*map(F.lit, range(5)))).alias("g"), (F.col("id") % 40_000).alias("n"))
    rows = rows.select("g", (F.col("n") + 10_000 * F.col("g")).alias("m")).unionByName(spark.createDataFrame([(9, None)], "g INT, m BIGINT"))
    got = {r.g: (r.miembros, r.compartidos) for r in shared_members(rows, "g", "m", F.col("g") == 0, lg_k=12).collect()}
    assert got.pop(9) == (0, 0) and set(got) == set(range(5))
    for g, (members, shared) in got.items():
        truth = 40_000 - 10_000 * g
        # Four standard errors.
        assert abs(members - 40_000) <= 4 * 40_000 / 64
        assert abs(shared - truth) <= 4 * (truth * (80_000 - truth)) ** 0.5 / 64


def test_small_groups_are_exact(spark, data_root):
    for dataset in ("sf0.001", "odd"):
        data_dir = os.path.join(data_root, dataset)
        holders, wanted = {}, set()
        names = {r.ID_EMPRESA: r.NOMBRE_EMPRESA for r in jobs.clean_companies(spark, data_dir).collect()}
        for r in jobs.clean_transactions(spark, data_dir).select("ID_EMPRESA", "ID_PERSONA").distinct().collect():
            holders.setdefault(r.ID_EMPRESA, set()).add(r.ID_PERSONA)
            if names[r.ID_EMPRESA] == bk.REPORT_MERCHANT:
                wanted.add(r.ID_PERSONA)
        got = {tuple(r) for r in jobs.shared_cardholders(spark, data_dir).collect()}
        assert got == {(i, names[i], len(h), len(h & wanted)) for i, h in holders.items()}
