"""Conversations from messages that quote each other.

A reply often repeats what it answers, each line behind one more ``>``. Quoted
passages are hashed without their markers, white space and case, and joined to
the message that wrote them. That gives every reply its parent, and the quotes
can go: what remains is each message's own text, in reply order. Where several
messages wrote the same words, the deeper quote beside them tells which is meant,
and if that leaves several too, the latest before the reply is taken.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedsmith.llm.common import line_positions, stage
from feedsmith.llm.components import connected

MARKS = re.compile(r"^(?:[ \t]*>)*[ \t]?")
# A line such as "On 3 May, Ana wrote:" that announces a quote.
ANNOUNCES = re.compile(r"^On .*wrote:\s*$")
QUOTE = ("passage", "key", "size")


def passages(text: str) -> list[tuple[int, str]]:
    """Paragraphs with their quote level: runs of lines of one level without a blank line."""
    found: list[tuple[int, list[str]]] = []
    open_ = -1
    for line in text.splitlines():
        marks = MARKS.match(line)[0]
        level, rest = marks.count(">"), line[len(marks) :]
        if not rest.strip():
            open_ = -1
        elif level == open_:
            found[-1][1].append(rest)
        else:
            found.append((level, [rest]))
            open_ = level
    return [(level, "\n".join(lines)) for level, lines in found]


def passage_key(*passages: str) -> int:
    """Equal for passages that differ only in white space and case."""
    return xxhash.xxh3_64_intdigest("\n".join(" ".join(p.lower().split()) for p in passages)) - 2**63


def keys_at(parts: list[tuple[int, str]], level: int) -> set[tuple[int, int, int]]:
    """Passage, key and size of every passage at ``level``: once by its words
    alone, and once with each passage beside it that is quoted one level deeper."""
    found = set()
    for i, (own, passage) in enumerate(parts):
        if own == level:
            answered = [q for deeper, q in parts[max(i - 1, 0) : i + 2] if deeper == level + 1]
            alone = passage_key(passage)
            found |= {(alone, key, len(passage)) for key in (alone, *(passage_key(passage, q) for q in answered))}
    return found


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        own, wrote, quotes, depth = [], [], [], []
        for text in batch.column("text").to_pylist():
            parts = passages(text or "")
            follows = [level for level, _ in [*parts, (0, "")][1:]]
            parts = [(level, p) for (level, p), after in zip(parts, follows, strict=True) if not (after > level and ANNOUNCES.match(p))]
            own.append("\n\n".join(p for level, p in parts if level == 0))
            wrote.append(sorted({key for _, key, _ in keys_at(parts, 0)}))
            quotes.append(sorted(keys_at(parts, 1)))
            depth.append(max((level for level, _ in parts), default=0))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), batch.column("sent"), pa.array(own, pa.string()), pa.array(wrote, pa.list_(pa.int64())),
             pa.array([[dict(zip(QUOTE, q, strict=True)) for q in found] for found in quotes], pa.list_(pa.struct([(c, pa.int64()) for c in QUOTE]))),
             pa.array(depth, pa.int32())],
            ["id", "sent", "own", "wrote", "quotes", "depth"],
        )


def earlier_writers(wrote: DataFrame, quoted: DataFrame) -> DataFrame:
    """``key, sent, first, latest`` for every key and time in ``quoted``: who wrote the key before that time.

    ``wrote`` holds ``key``, ``sent`` and ``by``, which orders as ``sent`` does. Writers
    are never paired with those who quote them: each key's times are laid in order
    and cut into parts, as in ``line_positions``, so that common words need no large task.
    """
    nobody = F.lit(None).cast(wrote.schema["by"].dataType)
    both = wrote.select("key", "sent", "by", F.lit(False).alias("asked")).unionByName(quoted.select("key", "sent", nobody.alias("by"), F.lit(True).alias("asked")))
    times = both.groupBy("key", "sent").agg(F.min("by").alias("first"), F.max("by").alias("latest"), F.max("asked").alias("asked"))
    times = stage(times.repartitionByRange("sent", "key").withColumn("part", F.spark_partition_id()), "passage_times")
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    parts, within = before(Window.partitionBy("key").orderBy("part")), before(Window.partitionBy("key", "part").orderBy("sent"))
    totals = times.groupBy("key", "part").agg(F.min("first").alias("first"), F.max("latest").alias("latest"))
    totals = totals.select("key", "part", F.min("first").over(parts).alias("_first"), F.max("latest").over(parts).alias("_latest"))
    here = times.withColumns({"first": F.min("first").over(within), "latest": F.max("latest").over(within)})
    return (
        here.filter("asked").join(totals, ["key", "part"])
        .select("key", "sent", F.coalesce("_first", "first").alias("first"), F.coalesce("latest", "_latest").alias("latest"))
        .filter("latest is not null")
    )


def build_conversations(messages: DataFrame, message_id: str = "message_id", sent: str = "sent", text: str = "text") -> DataFrame:
    """Link replies to what they quote and order each conversation.

    Returns ``conversation_id, position, message_id, parent_id, quote_depth,
    text``: the smallest message id of the conversation, the place in it from
    0, and the text without quotes. ``message_id`` and ``sent`` are whole
    numbers; a message can only answer an earlier one. Of several messages
    quoted, the parent is the one quoted most, by characters, then the latest.
    A passage that more than one earlier message wrote links to the one that wrote
    it beside the same deeper quote, or else to the latest of them; passages with a
    single earlier writer decide first, then those with the same deeper quote. A null
    text is empty. Rows that repeat an id count as one message, and rows without
    an id or time are left out: they have no place in an order.
    """
    rows = messages.select(F.col(message_id).cast("long").alias("id"), F.col(sent).cast("long").alias("sent"), F.col(text).alias("text"))
    once = rows.filter("id is not null and sent is not null").groupBy("id").agg(F.min(F.struct("sent", "text")).alias("m")).select("id", "m.*")
    schema = "id long, sent long, own string, wrote array<long>, quotes array<struct<passage: long, key: long, size: long>>, depth int"
    parsed = stage(once.mapInArrow(_parse, schema), "messages")

    wrote = parsed.select(F.explode("wrote").alias("key"), "sent", F.struct("sent", "id").alias("by"))
    quoted = parsed.select("id", "sent", F.explode("quotes").alias("q")).select("id", "sent", "q.*")
    clear = F.when(F.col("first") == F.col("latest"), 2).when(F.col("key") != F.col("passage"), 1).otherwise(0)
    # A passage found by several keys counts once, for the clearest.
    found = quoted.join(earlier_writers(wrote, quoted), ["key", "sent"]).groupBy("id", "passage", "size").agg(F.max(F.struct(clear.alias("clear"), F.col("latest").alias("by"))).alias("of"))
    size = lambda least: F.sum(F.when(F.col("of.clear") >= least, F.col("size")).otherwise(0))
    votes = found.groupBy("id", F.col("of.by").alias("by")).agg(F.array(size(2), size(1), size(0)).alias("sizes"))
    parents = stage(votes.groupBy("id").agg(F.max(F.struct("sizes", "by"))["by"]["id"].alias("parent_id")), "parents")

    roots = connected(parents.select("id", "parent_id")).withColumnRenamed("node", "id")
    placed = (
        parsed.join(parents, "id", "left").join(roots, "id", "left")
        .withColumn("conversation_id", F.coalesce("root", "id"))
        .select("conversation_id", "id", "sent", "parent_id", "depth", "own")
    )
    # Parts hold ranges of time, so that a long conversation is ordered in many tasks, also if much of it was sent at once.
    in_time = stage(placed.repartitionByRange("sent", "id").withColumn("part", F.spark_partition_id()), "conversation_parts")
    ordered = line_positions(in_time, ["conversation_id"], F.col("part"), ["sent", "id"], F.lit(1), "position")
    return ordered.select(
        "conversation_id", "position", F.col("id").alias("message_id"), "parent_id", F.col("depth").alias("quote_depth"), F.col("own").alias("text")
    )
