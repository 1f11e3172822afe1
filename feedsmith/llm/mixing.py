"""Mixing sources to target weights with a low-discrepancy schedule.

Each source's documents are shuffled onto a line of words and the line is cut
into equal blocks. Slot ``n`` of the mix takes the fractional part of ``n``
times the golden ratio, a sequence that fills the unit interval evenly at
every length, and the source whose share of the interval holds that point
supplies the slot's next block, starting over when its line ends. Any stretch
of the mix therefore holds the sources close to their targets. Slots that the
sequence leaves a small source short of follow at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedsmith.llm.common import WORD, line_positions, stage

# The golden ratio's fractional part in units of 2**-32, and how it advances every 2**31 slots.
GOLDEN = 2654435769
GOLDEN_FAR = GOLDEN * 2**31 % 2**32
# Cells of the unit interval by which slots find their source.
CELLS = 4096


def source_targets(sized: DataFrame, weights: tuple[float, ...], max_repeats: float) -> DataFrame:
    """One row per source: ``source_no``, ``source``, ``source_size``, ``target``.

    Sources in code-point order, null last, weigh ``weights`` in turn and share
    all words in proportion. A target stops at ``max_repeats`` times its
    source's size; the excess is shared among the others by weight, until none
    is above. That is one water level: target = min(cap, weight * level).
    """
    everything = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.row_number().over(everything)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn - 1) % len(weights) + 1)
    sources = (
        sized.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .select("source", "source_size", turn.alias("source_no"), weight.alias("weight"))
        .withColumn("cap", F.col("source_size") * F.lit(float(max_repeats)))
    )
    by_fill = Window.orderBy(F.col("cap") / F.col("weight"), "source_no")
    capped = F.coalesce(F.sum("cap").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_fill.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(Window.partitionBy(F.lit(0)))
    levels = sources.withColumn("level", (total - capped) / open_weight)
    # The first source, in order of filling, that its level does not overfill sets the level of all.
    fits = F.when(F.col("level") <= F.col("cap") / F.col("weight"), F.struct(F.col("cap") / F.col("weight"), "source_no", "level"))
    level = F.min(fits).over(Window.partitionBy(F.lit(0)))["level"]
    return levels.select(
        "source_no", "source", "source_size",
        F.coalesce(F.least(F.col("cap"), F.col("weight") * level), F.lit(0.0)).alias("target"),
    )


def _point(slot: Column) -> Column:
    near, far = slot % F.lit(2**31), F.floor(slot / F.lit(2**31)) % F.lit(2**31)
    return ((near * F.lit(GOLDEN)) % F.lit(2**32) + (far * F.lit(GOLDEN_FAR)) % F.lit(2**32)) % F.lit(2**32) / F.lit(float(2**32))


def schedule(sources: DataFrame, block_words: int, max_repeats: int) -> DataFrame:
    """The mix in order: ``slot``, ``source_no`` and ``block``, the part of the
    source's line that the slot takes.

    ``sources`` holds ``source_no``, ``source_size``, ``target`` and ``blocks``.
    """
    width = F.col("source_size") / F.col("blocks")
    slots = F.least(F.round(F.col("target") / width), F.col("blocks") * max_repeats).cast("long")
    wanted = sources.filter("source_size > 0").withColumn("slots", slots)
    line = Window.orderBy("source_no")
    share = F.sum("slots").over(Window.partitionBy(F.lit(0)))
    ends = F.sum("slots").over(line)
    spans = wanted.filter("slots > 0").select(
        "source_no", "slots", "blocks", ((ends - F.col("slots")) / share).alias("lo"), (ends / share).alias("hi")
    )
    cells = spans.withColumn(
        "cell", F.explode(F.sequence(F.floor(F.col("lo") * CELLS), F.least(F.floor(F.col("hi") * CELLS), F.lit(CELLS - 1))))
    )
    total = wanted.agg(F.coalesce(F.sum("slots"), F.lit(0))).first()[0]
    # A few more slots than needed, so that most sources the sequence serves late still get theirs in turn.
    length = total + total // 64 + 64 if total else 0
    points = sources.sparkSession.range(length).select(
        F.col("id").alias("slot"), _point(F.col("id")).alias("u")
    )
    drawn = points.withColumn("cell", F.floor(F.col("u") * CELLS)).join(cells, "cell").filter("u >= lo and u < hi")
    ranked = line_positions(drawn, ["source_no"], F.floor(F.col("slot") / 4096), ["slot"], F.lit(1), "rank")
    served = drawn.groupBy("source_no").agg(F.count(F.lit(1)).alias("served"))
    short = spans.join(served, "source_no", "left").withColumn("served", F.coalesce("served", F.lit(0))).filter("served < slots")
    at = F.lit(length) + F.sum(F.col("slots") - F.col("served")).over(line) - F.col("slots")
    late = short.withColumn("at", at).withColumn("rank", F.explode(F.sequence("served", F.col("slots") - 1)))
    every = ranked.filter("rank < slots").select("slot", "source_no", "rank", "blocks").unionByName(
        late.select((F.col("at") + F.col("rank")).alias("slot"), "source_no", "rank", "blocks")
    )
    return every.select("slot", "source_no", (F.col("rank") % F.col("blocks")).alias("block"))


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (1, 2, 3),
    max_repeats: int = 3,
    block_words: int = 128,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """How much of each document the mix takes.

    Returns ``doc_id, size, source_size, target, taken, first_slot, last_slot``:
    words in the document (null text: 0), in its source, the source's target, the
    words of the document in the mix, repeats counted, and the slots of the mix in
    which the document first and last appears (null if it doesn't). Read in the order of
    ``first_slot``, every stretch holds the sources close to their targets. A document of no words takes
    part with 0; null is a source like any other. Repeated rows count each for
    itself. No document is taken more than ``max_repeats`` times. Reruns give
    the same mix.
    """
    sized = stage(
        docs.select(
            F.col(doc_id).alias("doc_id"),
            F.col(source).alias("source"),
            F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            F.crc32(F.coalesce(F.col(text), F.lit("")).cast("binary")).alias("crc"),
        ),
        "mix_sizes",
    )
    blocks = F.greatest(F.lit(1), F.round(F.col("source_size") / block_words)).cast("long")
    sources = stage(source_targets(sized, weights, max_repeats).withColumn("blocks", blocks), "mix_sources")
    times = schedule(sources, block_words, max_repeats).groupBy("source_no", "block").agg(F.count(F.lit(1)).alias("times"), F.min("slot").alias("first"), F.max("slot").alias("last"))

    known = sized.withColumnRenamed("source", "_source").join(sources, F.col("_source").eqNullSafe(F.col("source")))
    shuffled = F.xxhash64("doc_id", "crc", F.lit("mix"))
    placed = line_positions(known, ["source_no"], F.pmod(shuffled, F.lit(1024)), ["doc_id", "crc"], F.col("size"), "start")
    width = F.col("source_size") / F.col("blocks")
    edge = lambda k: F.when(k >= F.col("blocks"), F.col("source_size")).otherwise(F.floor(k * width))
    end = F.col("start") + F.col("size")
    first = F.greatest(F.floor(F.col("start") / width) - 1, F.lit(0))
    last = F.least(F.floor(end / width) + 1, F.col("blocks") - 1)
    pieces = (
        placed.filter("size > 0")
        .withColumn("block", F.explode(F.sequence(first, last)))
        .withColumn("words", F.least(end, edge(F.col("block") + 1)) - F.greatest(F.col("start"), edge(F.col("block"))))
        .filter("words > 0")
    )
    columns = ["doc_id", "size", "source_size", "target"]
    taken = (
        pieces.join(times, ["source_no", "block"], "left")
        .groupBy("source_no", "start", *columns)
        .agg(F.sum(F.col("words") * F.coalesce("times", F.lit(0))).cast("long").alias("taken"), F.min("first").alias("first_slot"), F.max("last").alias("last_slot"))
    )
    nowhere = [F.lit(None).cast("long").alias(c) for c in ("first_slot", "last_slot")]
    wordless = known.filter("size = 0").select(*columns, F.lit(0).cast("long").alias("taken"), *nowhere)
    return taken.select(*columns, "taken", "first_slot", "last_slot").unionByName(wordless)
