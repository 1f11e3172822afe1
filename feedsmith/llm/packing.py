"""Packing documents into as few sequences as possible.

Only lengths matter, and there are at most ``capacity`` of them, so the whole
plan is made from counts per length, however many documents there are:

1. Linear grouping: long pieces, ordered by length, are cut into groups of
   equal cardinality, and each counts as long as the longest of its group.
2. Configurations of these few sizes are chosen, fullest first, each used as
   often as its groups last.
3. Actual pieces take the places of their group; they are no longer than it.
4. Short pieces go, longest first, where they leave the least room.

Pieces find their sequence by their rank among pieces of equal length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedsmith.llm.common import bound_batches, line_positions, stage
from feedsmith.llm.tokens import encode_documents


def fullest(sizes: list[int], counts: list[int], room: int) -> list[int]:
    """How many of each size fill ``room`` best. ``sizes`` ascend."""
    reach, steps = 1, []
    mask = (1 << (room + 1)) - 1
    for size, count in zip(sizes, counts, strict=True):
        for _ in range(min(count, room // size)):
            steps.append((size, reach))
            reach |= (reach << size) & mask
    left, used = reach.bit_length() - 1, dict.fromkeys(sizes, 0)
    for size, before in reversed(steps):  # long pieces first: they are harder to place later
        if left >= size and before >> (left - size) & 1:
            used[size] += 1
            left -= size
    return [used[s] for s in sizes]


@dataclass
class LongPlan:
    """Places for long pieces: the piece of rank ``starts[i] + k`` in line,
    below ``starts[i + 1]``, goes to sequence ``first[i] + k // per[i]``."""

    before: np.ndarray  # by length: long pieces ahead of that length in the line
    starts: np.ndarray
    first: np.ndarray
    per: np.ndarray
    sequences: int


def plan_long(counts: np.ndarray, capacity: int, shortest: int, groups: int) -> LongPlan:
    """``counts[n]``: pieces of length n; those from ``shortest`` up to below ``capacity`` are planned."""
    lengths = [n for n in range(shortest, capacity) if counts[n]]
    total = sum(int(counts[n]) for n in lengths)
    before = np.zeros(capacity + 1, np.int64)
    before[shortest:] = np.cumsum(counts[shortest:]) - counts[shortest:]
    ends = sorted({-(-total * (g + 1) // groups) for g in range(groups)}) if total else []
    # Size and line range of each group: equal cardinality, rounded up to its longest piece.
    heads = [int(before[n]) for n in lengths]
    longest = [lengths[bisect_left(heads, end) - 1] for end in ends]
    begin = [0, *ends][:-1]
    left: dict[int, list[list[int]]] = {}
    for size, lo, hi in zip(longest, begin, ends, strict=True):
        left.setdefault(size, []).append([lo, hi])
    for size, runs in left.items():  # groups of one size are neighbours in line
        left[size] = [runs[0][0], runs[-1][1]]
    rows, sequences = [], 0
    while left:
        sizes = sorted(left)
        have = [left[s][1] - left[s][0] for s in sizes]
        top = sizes[-1]
        have[-1] -= 1
        use = fullest(sizes, have, capacity - top)
        use[-1] += 1
        have[-1] += 1
        times = min(h // u for h, u in zip(have, use, strict=True) if u)
        for size, u in zip(sizes, use, strict=True):
            if u:
                rows.append((left[size][0], sequences, u))
                left[size][0] += times * u
                if left[size][0] == left[size][1]:
                    del left[size]
        sequences += times
    starts, first, per = (np.array(c, np.int64) for c in zip(*sorted(rows), strict=True)) if rows else (np.zeros(0, np.int64),) * 3
    return LongPlan(before, starts, first, per, sequences)


@dataclass
class ShortPlan:
    """Places for short pieces: rank k of length n, from ``starts[i]`` up, goes to
    the sequence of rank ``rank[i] + k - starts[i]`` among those with room
    ``room[i]``, or to a new sequence of that number where ``room`` is -1."""

    starts: np.ndarray  # length * 2**40 + rank
    room: np.ndarray
    rank: np.ndarray


def plan_short(counts: np.ndarray, rooms: dict[int, int], capacity: int) -> ShortPlan:
    """Best fit, longest first, over counts: sequences with equal room move together."""
    runs = {room: [(room, 0, n)] for room, n in rooms.items() if room > 0}
    open_rooms, new, rows = sorted(runs), 0, []
    for length in range(len(counts) - 1, 0, -1):
        rank, n = 0, int(counts[length])
        while rank < n:
            at = bisect_left(open_rooms, length)
            if at == len(open_rooms):
                more = -(-(n - rank) // (capacity // length))
                runs[capacity] = [(-1, new, new + more)]
                open_rooms.append(capacity)
                new += more
            room = open_rooms[at]
            was, lo, hi = runs[room].pop()
            take = min(n - rank, hi - lo)
            rows.append((length * 2**40 + rank, was, lo))
            if take < hi - lo:
                runs[room].append((was, lo + take, hi))
            if not runs[room]:
                del runs[room]
                open_rooms.pop(at)
            if rest := room - length:
                if rest not in runs:
                    runs[rest] = []
                    insort(open_rooms, rest)
                runs[rest].append((was, lo, lo + take))
            rank += take
    return ShortPlan(*(np.array(c, np.int64) for c in zip(*sorted(rows), strict=True))) if rows else ShortPlan(*(np.zeros(0, np.int64),) * 3)


def cut_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int, doc_id: str, text: str) -> DataFrame:
    """Encode documents and cut the long ones: ``doc_id, piece, start, length,
    ids_crc32, part`` and ``own``, the rank among pieces of that length in the part."""
    bound_batches(docs.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, part = np.zeros(capacity + 1, np.int64), TaskContext.get().partitionId()
        for rows, ids in encode_documents(batches, "text", tokenizer, end_id):
            n = np.fromiter(map(len, ids), np.int64, len(ids))
            pieces = -(-n // capacity)
            doc = np.repeat(np.arange(len(n)), pieces)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * capacity
            length = np.minimum(n[doc] - start, capacity)
            order = np.argsort(length, kind="stable")
            ordered = length[order]
            own = np.empty(len(doc), np.int64)
            own[order] = np.arange(len(doc)) - np.searchsorted(ordered, ordered)
            own += seen[length]
            seen += np.bincount(length, minlength=capacity + 1)
            crc = [zlib.crc32(ids[d][s : s + capacity]) for d, s in zip(doc, start, strict=True)]
            yield pa.RecordBatch.from_pydict({
                "doc_id": rows.column("doc_id").take(pa.array(doc)), "piece": piece.astype(np.int32), "start": start, "length": length,
                "ids_crc32": np.array(crc, np.int64), "part": np.full(len(doc), part), "own": own,
            })

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, part long, own long"
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return stage(rows.mapInArrow(cut, schema), "pack_pieces")


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = 2048, groups: int = 256, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    Returns per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id,
    offset``. A null text is empty and leaves its ``end_id``. Only documents
    longer than a sequence are cut. Repeated rows are packed each for itself;
    an empty table gives no rows.
    """
    pieces = cut_pieces(docs, tokenizer, end_id, capacity, doc_id, text)
    shortest = capacity // 8
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    per_part = pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n"))
    ahead = per_part.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("ahead"))
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in per_part.groupBy("length").agg(F.sum("n")).collect():  # at most one row per possible length
        counts[length] = n
    plan = plan_long(counts, capacity, shortest, groups)

    def place_long(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            line = plan.before[length] + rank
            at = np.searchsorted(plan.starts, line, "right") - 1
            where = np.where(length == capacity, -1 - rank, 0)  # a full piece is a sequence of its own
            long = (length >= shortest) & (length < capacity)
            where[long] = (plan.first[at] + (line - plan.starts[at]) // plan.per[at])[long] if len(plan.starts) else 0
            yield batch.append_column("sequence_id", pa.array(where, mask=length < shortest))

    ranked = pieces.join(ahead, ["part", "length"]).withColumn("rank", F.col("ahead") + F.col("own")).drop("part", "own", "ahead")
    schema = "length long, doc_id long, piece int, start long, ids_crc32 long, rank long, sequence_id long"
    placed = stage(ranked.mapInArrow(place_long, schema), "pack_long")
    rooms = (
        placed.filter("sequence_id >= 0").groupBy("sequence_id").agg((F.lit(capacity) - F.sum("length")).alias("room")).filter("room > 0")
    )
    rooms = stage(line_positions(rooms, ["room"], F.floor(F.col("sequence_id") / 4096), ["sequence_id"], F.lit(1), "room_rank"), "pack_rooms")
    fill = plan_short(counts[:shortest], dict(rooms.groupBy("room").count().collect()), capacity)

    def place_short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = batch.column("length").to_numpy() * 2**40 + batch.column("rank").to_numpy()
            at = np.searchsorted(fill.starts, key, "right") - 1
            yield batch.append_column("room", pa.array(fill.room[at])).append_column("room_rank", pa.array(fill.rank[at] + key - fill.starts[at]))

    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    short = placed.filter("sequence_id is null").drop("sequence_id")
    short = short.mapInArrow(place_short, "length long, doc_id long, piece int, start long, ids_crc32 long, rank long, room long, room_rank long")
    filled = short.join(rooms, ["room", "room_rank"], "left").withColumn(
        "sequence_id", F.coalesce("sequence_id", F.col("room_rank") + plan.sequences)
    )
    together = placed.filter("sequence_id is not null").select(*columns, "sequence_id").unionByName(filled.select(*columns, "sequence_id"))
    # A sequence holds at most ``capacity`` pieces, so this window is bounded.
    inside = Window.partitionBy("sequence_id").orderBy("doc_id", "piece").rowsBetween(Window.unboundedPreceding, -1)
    return together.withColumn("offset", F.coalesce(F.sum("length").over(inside), F.lit(0)))
