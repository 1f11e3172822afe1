"""How many files of the stored feed a lookup can skip."""

import os
from collections import defaultdict

from pyspark.sql import functions as F

from feedsmith.operators.layout import store_for_lookups
from feedsmith.plans import jobs


def _skipped(files: list, wanted: list[dict]) -> float:
    """Mean share of ``files`` whose value ranges rule out a match; ``wanted`` maps columns to (lowest, highest)."""
    out = lambda f, want: any(f[c] is None or f[c][1] < lo or f[c][0] > hi for c, (lo, hi) in want.items())
    return sum(out(f, want) for want in wanted for f in files) / len(wanted) / len(files)


def _ranges(df, *columns) -> list[dict]:
    found = df.groupBy(F.input_file_name()).agg(*[F.struct(F.min(c), F.max(c)).alias(c) for c in columns])
    return [{c: None if r[c][0] is None else tuple(r[c]) for c in columns} for r in found.collect()]


def test_lookups_skip_most_files(spark, data_root):
    stored = jobs.feed_by_merchant_and_date(spark, os.path.join(data_root, "sf0.001"))
    files = _ranges(stored, "ID_EMPRESA", "dia")
    assert len(files) == 64
    days, months = defaultdict(set), defaultdict(set)
    for merchant, day in stored.select("ID_EMPRESA", "dia").distinct().collect():
        if merchant is not None:
            days[merchant].add(day)
        if day is not None:
            months[day.year, day.month].add(day)
    merchants = [{"ID_EMPRESA": (m, m)} for m in days]
    spans = [{"dia": (min(d), max(d))} for d in months.values()]
    assert _skipped(files, merchants) >= 0.5
    assert _skipped(files, spans) >= 0.5
    assert _skipped(files, [m | s for m in merchants for s in spans]) >= 0.75


def test_one_frequent_key_is_divided(spark, tmp_path):
    rows = spark.range(4000).select(F.lit(7).alias("k"), F.when(F.col("id") % 9 > 0, F.col("id") % 50).alias("t"), "id")
    stored = store_for_lookups(rows, str(tmp_path / "one"), "t", "k", 9)
    sizes = [r["count"] for r in stored.groupBy(F.input_file_name()).count().collect()]
    assert len(sizes) == 9 and max(sizes) < 1000 and stored.exceptAll(rows).count() == 0 and sum(sizes) == 4000
    single = store_for_lookups(rows.filter("id < 0"), str(tmp_path / "none"), "t", "k", 1)
    assert single.count() == 0 and store_for_lookups(rows.filter("t is null"), str(tmp_path / "undated"), "t", "k", 4).count() == 445
