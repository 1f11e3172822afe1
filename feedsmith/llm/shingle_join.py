"""Joining documents that share most of their word sequences.

Two documents link when the Jaccard similarity of their sets of 5-word
shingles reaches a threshold. The join is exact:

1. With all shingles ordered from rare to frequent, two linked sets share a
   shingle among the first few of each. A shingle of one set alone links
   nothing, so a document whose first few are all its own is done. The others
   are gathered into groups that share such shingles.
2. Groups are cut into blocks of bounded size. In a block, a signature tree
   holds sets at its leaves and, in each node above, the OR of the bitmaps and
   the range of sizes below it. The tree is matched with itself from the top:
   a pair of nodes whose bitmaps and sizes allow no sufficient overlap is left
   out with all that is below. Remaining pairs are compared in full, unless
   links found before connect them already.
3. A group of several blocks goes on with one set of each connected part, which
   settles large groups of copies; what is still apart meets every block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsmith.llm.common import line_positions, stage
from feedsmith.llm.components import connected
from feedsmith.llm.corpus_counts import count_keys, follow, told, with_counts, word_hashes, write_chunks

WORDS = 5
FANOUT = 8
BITS = 2048
# Shingles in one block of sets; each set counts as 1,000 more.
BLOCK_SHINGLES = 400_000


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes, one text after another, and how many each text has.
    Fewer than five words make one shingle; no words make none."""
    words, n = word_hashes(texts)
    ends = np.cumsum(n)
    made = np.where(n >= WORDS, n - WORDS + 1, np.minimum(n, 1))
    doc = np.repeat(np.arange(len(n)), made)
    at = np.arange(len(doc)) - np.repeat(np.cumsum(made) - made, made) + (ends - n)[doc]
    hashes = np.zeros(len(doc), np.uint64)
    for k in range(WORDS):
        inside = at + k < ends[doc]
        hashes[inside] = follow(hashes[inside], words[at[inside] + k])
    order = np.lexsort((hashes, doc))
    doc, hashes = doc[order], hashes[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (hashes[1:] != hashes[:-1])
    return hashes[new], np.bincount(doc[new], minlength=len(n))


def _names(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One number per set: equal for equal sets."""
    return np.array([xxhash.xxh3_64_intdigest(s.tobytes()) for s in np.split(hashes, np.cumsum(sizes)[:-1])], np.uint64).view(np.int64)


def _distinct(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Names and sizes of all sets, which documents are the first with their set, and the
    shingles of these."""
    hashes, sizes = shingle_sets(texts)
    names = _names(hashes, sizes)
    first = np.zeros(len(names), bool)
    first[np.unique(names, return_index=True)[1]] = True
    first &= sizes > 0
    return names, sizes, first, hashes[np.repeat(first, sizes)]


def _coarse(hashes: np.ndarray) -> np.ndarray:
    """Half of each hash: enough to tell rare from frequent, and cheap to send."""
    return hashes >> np.uint64(32) << np.uint64(32)


def _ask(role: int, texts: pa.Array) -> dict:
    keys, n = np.unique(_coarse(_distinct(texts)[3]), return_counts=True)
    return {"shingle": (keys, [n])}


def required(size: np.ndarray, percent: int) -> np.ndarray:
    """The least overlap of a set of this size with any set it links to."""
    return -(-size * percent // 100)


def _candidates(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Per document its id, set name and size; with the first of each set in the chunk also
    the set and those of its rare shingles that others share, if any."""
    for batch in batches:
        for i in range(len(batch)):
            names, sizes, first, hashes = _distinct(batch.column("texts")[i].values)
            own = sizes[first]
            doc = np.repeat(np.arange(len(own)), own)
            keys, at = np.unique(_coarse(hashes), return_inverse=True)
            users = told(batch.column("told")[i].as_py())["shingle"][0][at] if len(keys) else np.zeros(0, np.int64)
            order = np.lexsort((hashes, users, doc))
            place = np.arange(len(doc)) - np.repeat(np.cumsum(own) - own, own)
            ahead = order[(place <= (own - required(own, percent))[doc]) & (users[order] > 1)]
            shared = np.bincount(doc[ahead], minlength=len(own))
            rare = np.split(hashes[ahead].view(np.int64), np.cumsum(shared)[:-1]) if len(own) else []
            sets = np.split(hashes, np.cumsum(own)[:-1]) if len(own) else []
            row = np.full(len(names), -1)
            row[first] = np.where(shared > 0, np.arange(len(own)), -1)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("ids")[i].values, "n_shingles": sizes, "name": pa.array(names, mask=sizes == 0),
                "rare": pa.array([rare[r] if r >= 0 else None for r in row], pa.list_(pa.int64())),
                "shingles": pa.array([sets[r].tobytes() if r >= 0 else None for r in row], pa.binary()),
            })


class SignatureTree:
    """Levels of nodes from the sets up to one root; every node covers ``FANOUT`` of the level below."""

    def __init__(self, owner: np.ndarray, tokens: np.ndarray, sizes: np.ndarray):
        bits = np.zeros((len(sizes), BITS), bool)
        bits[owner, tokens % np.uint64(BITS)] = True
        maps = np.packbits(bits, axis=1).view(np.uint64)
        # Shingles beyond a set's own bits may share any of them.
        hidden = sizes - np.bitwise_count(maps).sum(1)
        self.levels = [(maps, sizes, sizes, hidden)]
        while len(maps) > 1:
            at = np.arange(0, len(maps), FANOUT)
            maps, low, high, hidden = (f.reduceat(a, at) for f, a in zip((np.bitwise_or, np.minimum, np.maximum, np.maximum), self.levels[-1], strict=True))
            self.levels.append((maps, low, high, hidden))

    def pairs(self, percent: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of sets that may overlap enough to link."""
        a = b = np.zeros(1, np.int64)
        for level in range(len(self.levels) - 1, -1, -1):
            maps, low, high, hidden = self.levels[level]
            if level < len(self.levels) - 1:
                child = np.arange(FANOUT)
                a, b = (np.broadcast_to(x, (len(a), FANOUT, FANOUT)).ravel() for x in ((a[:, None] * FANOUT + child)[:, :, None], (b[:, None] * FANOUT + child)[:, None, :]))
                real = (a <= b) & (b < len(maps))
                a, b = a[real], b[real]
            keep = (100 * high[a] >= percent * low[b]) & (100 * high[b] >= percent * low[a])
            a, b = a[keep], b[keep]
            keep = np.zeros(len(a), bool)
            for at in range(0, len(a), 8192):
                x, y = a[at : at + 8192], b[at : at + 8192]
                most = np.bitwise_count(maps[x] & maps[y]).sum(1) + np.minimum(hidden[x], hidden[y])
                most = np.minimum(most, np.minimum(high[x], high[y]))
                keep[at : at + 8192] = most * (100 + percent) >= percent * (low[x] + low[y])
            a, b = a[keep], b[keep]
        return a[a < b], b[a < b]


def link_sets(sets: list[bytes], part: np.ndarray, percent: int) -> np.ndarray:
    """Join sets, of which those with the same ``part`` are connected already; returns new parts."""
    sizes = np.array([len(s) // 8 for s in sets])
    order = np.argsort(sizes, kind="stable")
    sizes = sizes[order]
    tokens = np.frombuffer(b"".join(sets[i] for i in order), np.uint64)
    starts = np.cumsum(sizes) - sizes
    a, b = SignatureTree(np.repeat(np.arange(len(sizes)), sizes), tokens, sizes).pairs(percent)
    by = np.argsort(a, kind="stable")
    a, b = a[by], b[by]
    cuts = np.searchsorted(a, np.arange(len(sizes) + 1))
    number = np.unique(tokens, return_inverse=True)[1]
    held = np.zeros(number.max(initial=0) + 1, bool)
    root = part[order]
    for i in np.unique(a).tolist():
        others = b[cuts[i] : cuts[i + 1]]
        others = others[root[others] != root[i]]
        if not len(others):
            continue
        own = number[starts[i] : starts[i] + sizes[i]]
        held[own] = True
        n = sizes[others]
        at = np.repeat(starts[others] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        overlap = np.add.reduceat(held[number[at]].astype(np.int64), np.cumsum(n) - n)
        held[own] = False
        linked = others[100 * overlap >= percent * (n + sizes[i] - overlap)]
        if len(linked):
            joined = np.unique(np.append(root[linked], root[i]))
            root[np.isin(root, joined)] = joined[0]
    result = np.empty_like(root)
    result[order] = root
    return result


def _join_blocks(sets: DataFrame, keys: list[str], percent: int) -> DataFrame:
    """Links ``name, root`` between the sets of each block; ``keys`` tell the block."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        key = None

        def links() -> pa.RecordBatch:
            names, parts = (np.concatenate([b.column(c).to_numpy() for b in held]) for c in ("name", "part"))
            root = link_sets([s for b in held for s in b.column("shingles").to_pylist()], parts, percent)
            return pa.RecordBatch.from_pydict({"name": names, "root": root}).filter(pa.array(names != root))

        for batch in batches:
            marks = np.stack([batch.column(k).to_numpy() for k in keys])
            cuts = [0, *(np.flatnonzero((marks[:, 1:] != marks[:, :-1]).any(0)) + 1).tolist(), len(batch)]
            for lo, hi in zip(cuts, cuts[1:], strict=False):
                if held and tuple(marks[:, lo]) != key:
                    yield links()
                    held = []
                key = tuple(marks[:, lo])
                held.append(batch.slice(lo, hi - lo))
        if held:
            yield links()

    in_blocks = sets.select(*keys, "name", "part", "shingles").repartition(*keys).sortWithinPartitions(*keys)
    return stage(in_blocks.mapInArrow(join, "name long, root long"), "set_links")


def _blocks(sets: DataFrame, size: int) -> DataFrame:
    """Cut every group into blocks of sets of similar size."""
    n = F.octet_length("shingles") / 8
    laid = line_positions(sets, ["group"], F.floor(F.log2(n) * 4), ["name"], n + 1000, "at")
    return laid.withColumn("block", F.floor(F.col("at") / size)).drop("at")


def _parts(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Sets with ``part``, the smallest name that links connect them to."""
    roots = connected(links).withColumnRenamed("node", "name")
    return sets.drop("part").join(roots, "name", "left").withColumn("part", F.coalesce("root", "name")).drop("root")


def join_similar(docs: DataFrame, percent: int = 80, doc_id: str = "doc_id", text: str = "text", block: int = BLOCK_SHINGLES) -> DataFrame:
    """Group documents connected by links of at least ``percent`` similarity.

    Returns ``doc_id, n_shingles, component_id``, the smallest id of the group.
    Only A-Z are lower-cased. A text without words, or null, has no shingles
    and stays alone. Copies are compared once and not paired up. Rows that
    repeat an id are grouped each by its text; a null id is never a group's id
    unless all are null.
    """
    chunks = write_chunks(docs.select(F.col(doc_id).alias("id"), F.lit(0).alias("role"), F.col(text).alias("text")))
    asked = with_counts(chunks, count_keys(chunks, _ask)).select("ids", "texts", "told")
    schema = "doc_id long, n_shingles long, name long, rare array<long>, shingles binary"
    members = stage(asked.mapInArrow(lambda batches: _candidates(batches, percent), schema), "shingle_sets")

    shared = members.filter("rare is not null").select("name", F.explode("rare").alias("shingle"))
    least = shared.groupBy("shingle").agg(F.min("name").alias("first"), F.max("name").alias("last")).filter("first < last")
    groups = connected(shared.join(least, "shingle").filter("name != first").select("name", "first"))
    every = groups.select(F.explode(F.array("node", "root")).alias("name"), F.col("root").alias("group")).distinct()
    sets = members.filter("shingles is not null").groupBy("name").agg(F.first("shingles").alias("shingles"))
    sets = stage(_blocks(sets.join(every, "name"), block).withColumn("part", F.col("name")), "set_blocks")

    links = found = _join_blocks(sets, ["group", "block"], percent)
    split = sets.filter("block > 0").select("group").distinct()
    open_ = sets.join(split, "group", "left_semi")
    several = left = open_.count()
    # One set per connected part goes on, as long as that at least halves them. It is the
    # one that hangs on no other, as each set was in one block.
    while left:
        heads = stage(_blocks(open_.join(found, "name", "left_anti").drop("block"), block), "set_blocks")
        found = _join_blocks(heads, ["group", "block"], percent)
        links = links.unionByName(found)
        before, left = left, heads.join(heads.filter("block > 0").select("group").distinct(), "group", "left_semi").count()
        if left > before / 2:
            break
        open_ = heads
    if several:
        links = links.unionByName(_join_rest(sets.join(split, "group", "left_semi"), links, percent, block))

    roots = connected(links).withColumnRenamed("node", "name")
    grouped = members.select("doc_id", "n_shingles", "name").join(roots, "name", "left").withColumn("root", F.coalesce("root", "name"))
    first = grouped.filter("root is not null").groupBy("root").agg(F.min("doc_id").alias("first"))
    return grouped.join(first, "root", "left").select("doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("component_id"))


def _join_rest(sets: DataFrame, links: DataFrame, percent: int, block: int) -> DataFrame:
    """Compare what is not in its group's largest connected part with all of the group, block by block."""
    parts = stage(_parts(sets, links), "set_parts")
    sizes = parts.groupBy("group", "part").agg(F.count(F.lit(1)).alias("n"))
    largest = sizes.groupBy("group").agg(F.max(F.struct("n", "part"))["part"].alias("largest"))
    apart = parts.join(largest, "group").filter("part != largest").drop("largest", "block")
    apart = stage(_blocks(apart, block), "set_blocks")
    n = F.octet_length("shingles") / 8
    spans = lambda df, name: df.groupBy("group", F.col("block").alias(name)).agg(F.min(n).alias(f"{name}_low"), F.max(n).alias(f"{name}_high"))
    met = (
        spans(apart, "few").join(spans(parts, "many"), "group")
        .filter((100 * F.col("few_high") >= percent * F.col("many_low")) & (100 * F.col("many_high") >= percent * F.col("few_low")))
        .select("group", "few", "many")
    )
    columns = ["group", "few", "many", "name", "part", "shingles"]
    one = apart.withColumnRenamed("block", "few").join(met, ["group", "few"]).select(*columns)
    other = parts.withColumnRenamed("block", "many").join(met, ["group", "many"]).select(*columns)
    return _join_blocks(one.unionByName(other), ["group", "few", "many"], percent)
