"""Quality rules whose cutoffs keep good documents with a stated guarantee.

A rule rejects documents in which any measure lies above its cutoff. Cutoffs
are not set by hand: a quarter of the labelled good documents, picked by a hash
of their id, proposes cutoffs for all measures together, in steps from loose to
strict. On the others, per stratum, an exact binomial test must show that a step
wrongly rejects at most ``max_loss`` of the good documents. A step loses all that
looser ones lose, so testing them in order costs no error, and only the strata
share it (Bonferroni): with probability ``1 - error`` all rules hold at once.

A stratum with too few labels to prove a rule takes one that is proven on all
strata together, loosened to what its own good documents need.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedsmith.llm.common import stage

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5

# Measures in which low quality shows as a high value, each per word or per line.
MEASURES = {
    "symbols_per_word": "n_symbols / n_words",
    "repeated_word_share": "n_repeat_words / n_words",
    "repeated_line_share": "n_dup_lines / n_lines",
    "mean_word_length": "word_chars / n_words",
}
# How long words are depends on the language, so this measure's cutoffs hold only where they were proven.
OF_THE_STRATUM = "mean_word_length"
# Steps from loose to strict: first above the highest good value, by parts of its distance
# from the median, then at quantiles that lose these parts of the allowed loss.
ABOVE = (1.0, 0.5, 0.25, 0.1)
LOST = (0.0, 0.02, 0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.8, 1.0)


def bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` worked out once, also inside lambdas."""
    return F.transform(F.array(value), use)[0]


def _repeat_words(hashes: Column) -> Column:
    """Words covered by 5-word windows that occur twice or more in the text."""

    def window(h: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(h) - WINDOW)
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW)]))

    def covered(w: Column) -> Column:
        ordered = F.sort_array(F.transform(w, lambda x, i: F.struct(x.alias("h"), i.alias("at"))))

        def repeats(s: Column) -> Column:
            same = lambda x, i: F.coalesce(F.get(s, i - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(
                F.get(s, i + 1)["h"] == x["h"], F.lit(False)
            )
            return F.sort_array(F.transform(F.filter(s, same), lambda x: x["at"]))

        # Each repeated window adds the words that the one before it did not cover.
        step = lambda a, at: F.struct(
            (a["n"] + F.least(F.lit(WINDOW), at - a["last"])).cast("long").alias("n"), at.cast("int").alias("last")
        )
        zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-WINDOW).alias("last"))
        return F.aggregate(bound(ordered, repeats), zero, step, lambda a: a["n"])

    any_twice = lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(F.lit(0).cast("long"))
    return F.when(F.size(hashes) > WINDOW, bound(window(hashes), any_twice)).otherwise(F.lit(0).cast("long"))


def measure(text: Column) -> Column:
    """Counts over the whole text (null: no words), as one struct."""
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, SPACES), "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))

    def counts(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            bound(F.transform(w, lambda x: F.xxhash64(x)), _repeat_words).alias("n_repeat_words"),
        )

    of_lines = lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")
    )
    return F.struct(
        bound(words, counts).alias("of_words"),
        bound(lines, of_lines).alias("of_lines"),
        (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
    )


def _log_factorial(n: Column) -> Column:
    """ln n! by Stirling's series at n + 9, stepped back to n."""
    y = n + F.lit(9.0)
    series = (y - 0.5) * F.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y * y * y)
    return series - sum((F.log(n + F.lit(float(j))) for j in range(2, 9)), F.log(n + F.lit(1.0)))


def binomial_tail(k: Column, n: Column, p: float, terms: int = 20_000) -> Column:
    """P(X <= k) for X binomial(n, p) and k <= n * p, never too low: the terms
    fall from k downwards, and what lies beyond ``terms`` counts as a geometric rest."""
    odds = (1 - p) / p
    k, n = k.cast("double"), n.cast("double")
    log_top = _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k) + k * math.log(p) + (n - k) * math.log1p(-p)
    last = F.greatest(k - terms, F.lit(0.0))
    ratio = lambda i: i / (n - i + 1) * odds
    steps = F.filter(F.sequence(k.cast("long"), last.cast("long")), lambda i: i > last)
    zero = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("sum"))

    def add(a: Column, i: Column) -> Column:
        term = a["term"] * ratio(i.cast("double"))
        return F.struct(term.alias("term"), (a["sum"] + term).alias("sum"))

    rest = lambda a: a["sum"] + F.when(last > 0, a["term"] * ratio(last) / (1 - ratio(last))).otherwise(0.0)
    return F.least(F.lit(1.0), F.exp(log_top) * F.aggregate(steps, zero, add, rest))


def _values() -> dict[str, Column]:
    """The measures of a document; null where one does not apply."""
    return {name: F.try_divide(*map(F.col, ratio.split(" / "))) for name, ratio in MEASURES.items()}


def _steps(value: Column, max_loss: float) -> Column:
    """Cutoffs for ``value``, from loose to strict."""
    found = F.percentile_approx(value, [0.5, *(1 - max_loss * x for x in LOST)], 10_000)
    above = lambda q: F.array(*[q[1] + (q[1] - q[0]) * x for x in ABOVE])
    return bound(found, lambda q: F.concat(above(q), F.slice(q, 2, len(LOST))))


def safe_cutoffs(good: DataFrame, max_loss: float, error: float) -> DataFrame:
    """``pooled, stratum, cutoffs, needed``: the strictest cutoffs proven safe, by measure.

    ``good`` holds measured good documents with ``doc_id`` and ``stratum``. One
    row is ``pooled``, for all strata together. ``cutoffs`` is null where none is
    proven, and ``needed`` has the values that ``1 - max_loss`` of the stratum's good
    documents do not exceed.
    """
    scopes = F.array(F.struct(F.lit(False).alias("pooled"), "stratum"), F.struct(F.lit(True).alias("pooled"), F.lit(None).alias("stratum")))
    tested = F.pmod(F.xxhash64("doc_id", F.lit("holdout")), F.lit(4)) > 0
    values = good.select("stratum", tested.alias("tested"), *[v.alias(name) for name, v in _values().items()])
    values = stage(values.withColumn("scope", F.explode(scopes)).drop("stratum"), "quality_labels")
    proposed = values.groupBy("scope").agg(
        *[_steps(F.when(~F.col("tested"), F.col(name)), max_loss).alias(f"{name}_steps") for name in MEASURES],
        F.create_map(*[x for name in MEASURES for x in (F.lit(name), F.percentile_approx(name, 1 - max_loss, 10_000))]).alias("needed"),
    )
    proposed = stage(proposed.withColumn(f"{OF_THE_STRATUM}_steps", F.when(~F.col("scope.pooled"), F.col(f"{OF_THE_STRATUM}_steps"))), "quality_steps")

    steps = len(ABOVE) + len(LOST)
    passed = lambda name: F.coalesce(F.size(F.filter(f"{name}_steps", lambda cutoff: cutoff >= F.col(name))), F.lit(steps))
    held = values.filter("tested").join(F.broadcast(proposed.drop("needed").withColumnRenamed("scope", "_scope")), F.col("scope").eqNullSafe(F.col("_scope")))
    held = held.select("scope", F.least(*[F.when(F.col(name).isNotNull() & F.col(f"{name}_steps").isNotNull(), passed(name)).otherwise(steps) for name in MEASURES]).alias("passed"))
    lost = F.array(*[F.count_if(F.col("passed") <= i) for i in range(steps)])
    tests = held.groupBy("scope").agg(F.count(F.lit(1)).alias("n"), lost.alias("lost"))
    # Strata in which even a rule that loses nothing would prove nothing are not tested and take no share of the error.
    tests = tests.filter(F.col("n") * math.log1p(-max_loss) <= math.log(error)).withColumn("tests", F.count(F.lit(1)).over(Window.partitionBy(F.lit(0))))
    proven = (
        tests.select("scope", "n", "tests", F.posexplode("lost").alias("step", "k"))
        .filter(F.col("k") <= F.col("n") * max_loss)
        .filter(binomial_tail(F.col("k"), F.col("n"), max_loss) <= F.lit(error) / F.col("tests"))
        .groupBy("scope")
        .agg(F.max("step").alias("step"))
        .withColumnRenamed("scope", "_scope")
    )
    cutoffs = F.create_map(*[x for name in MEASURES for x in (F.lit(name), F.get(f"{name}_steps", F.col("step")))])
    return proposed.join(proven, F.col("scope").eqNullSafe(F.col("_scope")), "left").select(
        "scope.*", F.when(F.col("step").isNotNull(), cutoffs).alias("cutoffs"), "needed"
    )


def judge_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_loss: float = 0.01,
    error: float = 0.05,
    doc_id: str = "doc_id",
    text: str = "text",
    stratum: str = "lang",
) -> DataFrame:
    """Measure every document and say whether it is kept.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept``, ``failed``, the names of the rules it
    failed, and ``rule``, whose cutoffs judged it: ``own`` of its stratum, those
    ``shared`` by all strata, or ``none``. ``base_failed`` means fewer than 10 words or more than 20% of
    them repeated. A null text has no words and fails. A null stratum is one
    of its own. ``labels`` holds ``doc_id`` and ``quality`` (1 good, 0 bad);
    rows with a null in either are not used. A stratum that can't prove a rule
    of its own, or has no labels, takes the one proven on all strata together,
    whose loss is bounded over all of them and not in each; if there are too few
    labels for that too, only the base rules reject. Repeated rows are judged alike.
    """
    m = docs.select(F.col(doc_id).alias("doc_id"), F.col(stratum).alias("stratum"), measure(F.col(text)).alias("m"))
    measured = stage(m.select("doc_id", "stratum", "m.of_words.*", "m.of_lines.*", "m.n_symbols"), "quality_measures")
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    good = labels.filter("doc_id is not null and quality is not null").groupBy("doc_id").agg((F.min("quality") == 1).alias("good"))
    labelled = measured.filter(~base_failed).join(good.filter("good"), "doc_id")
    rules = stage(safe_cutoffs(labelled, max_loss, error), "quality_rules")
    own = rules.filter("not pooled").select(F.col("stratum").alias("_stratum"), F.col("cutoffs").alias("own"), "needed")
    # One row, also without labels.
    pooled = rules.filter("pooled").agg(F.first("cutoffs").alias("shared"))

    def cutoff(name: str) -> Column:
        of = lambda column: F.element_at(column, F.lit(name))
        loosened = F.when(of("shared").isNotNull(), F.greatest(of("shared"), of("needed")))
        return F.when(F.col("own").isNotNull(), of("own")).otherwise(loosened)

    failed = F.array_compact(F.array(*[F.when(value > cutoff(name), F.lit(name)) for name, value in _values().items()]))
    return (
        measured.join(own, F.col("stratum").eqNullSafe(F.col("_stratum")), "left")
        .crossJoin(F.broadcast(pooled))
        .withColumns({"base_failed": base_failed, "failed": failed})
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
            (~F.col("base_failed") & (F.size("failed") == 0)).alias("kept"), "failed",
            F.when(F.col("own").isNotNull(), "own").when(F.col("shared").isNotNull(), "shared").otherwise("none").alias("rule"),
        )
    )
